"""Statistical-area boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrosense.functions.geo import area_bbox, polygons_from_wkt

DEFAULT_STATE = "Victoria"


def region_boundaries(regions: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Regions of one state (all when ``state`` is None) with their WKT parsed
    into parts, rings and points, and a bounding box."""
    if state is not None:
        regions = regions.where(F.col("ste_name21") == state)
    parsed = regions.select("sa2_code21", "sa2_name21", "ste_name21",
                            polygons_from_wkt(F.col("geometry_wkt")).alias("polygons"))
    min_x, min_y, max_x, max_y = area_bbox(F.col("polygons"))
    return parsed.select("sa2_code21", "sa2_name21", "ste_name21", "polygons",
                         min_x.alias("min_x"), min_y.alias("min_y"),
                         max_x.alias("max_x"), max_y.alias("max_y"))
