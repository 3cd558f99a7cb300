"""Spatial joins: region centroids, nearest region of a line, nearest
station of a point.

Neither nearest-neighbour join compares all pairs. Both search a grid in
levels: at each level a row is joined only with the candidates in nearby
cells, and its best candidate is accepted only when it is provably nearer
than anything outside the searched block. Rows not settled go on to the next,
coarser level; the last level's block covers the whole globe, so every row is
settled and the answer is exact. Ties are broken on the distance rounded to
9 decimals, then on the candidate's id columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrosense.functions.geo import (EARTH_RADIUS_KM, area_edges_sql, haversine_km, line_segments_sql,
                                      ray_crossing_sql, segment_distance_sql, shoelace_totals_sql)
from metrosense.session import materialize

# Grid cell sizes (degrees) of the nearest-station search; each divides 360.
STATION_LEVELS = (1.0, 10.0, 180.0)
#: Where a cell holds more stations than this, the search starts on finer levels, down to the last size.
CELL_STATIONS, FINEST_CELL = 64, 1 / 1024
# Search margins (degrees) of the nearest-region search.
#: Distances are compared after rounding to 9 decimals, so candidates this much farther can still tie.
ROUNDING = 2e-9
REGION_MARGINS = (0.1, 2.0, 1000.0)
REGION_MIN_CELL = 0.25
ROUND_DIGITS = 9


def region_centroids(boundaries: DataFrame) -> DataFrame:
    """Planar area-weighted centroid and area of each region; rows with null
    polygons or zero area give no row."""
    sums = boundaries.where(F.col("polygons").isNotNull()).select(
        "sa2_code21", F.expr(shoelace_totals_sql("polygons")).alias("t"))
    rows = sums.select("sa2_code21", F.col("t.area").alias("area_deg2"),
                       (F.col("t.y0") + F.col("t.my") / F.col("t.area")).alias("centroid_lat"),
                       (F.col("t.x0") + F.col("t.mx") / F.col("t.area")).alias("centroid_lon"))
    rows = rows.where((F.col("area_deg2") != 0) & F.col("area_deg2").isNotNull())
    return rows.select("sa2_code21", "centroid_lat", "centroid_lon", "area_deg2")


# ---------------------------------------------------------------- stations

def _deg_km(deg: Column) -> Column:
    return F.radians(deg) * EARTH_RADIUS_KM


def _cell_row(lat: Column, g: float) -> Column:
    return F.floor((lat + 90.0) / g).cast("int")


def _cell_column(lon: Column, g: float) -> Column:
    return F.pmod(F.floor((lon + 180.0) / g).cast("int"), F.lit(int(round(360.0 / g))))


def levels_for(candidates: DataFrame, lat: str, lon: str, levels=STATION_LEVELS) -> tuple[float, ...]:
    """The levels with finer ones before them, each a quarter of the next, until
    the fullest cell holds at most ``CELL_STATIONS``. A point in a dense
    area then settles among the stations of a few small cells."""
    levels = tuple(levels)
    while levels[0] > FINEST_CELL:
        g = levels[0]
        cells = candidates.groupBy(_cell_row(F.col(lat), g), _cell_column(F.col(lon), g)).count()
        if (cells.agg(F.max("count")).first()[0] or 0) <= CELL_STATIONS:
            break
        levels = (g / 4, *levels)
    return levels


def nearest_station(points: DataFrame, keys: list[str], lat: str, lon: str,
                    candidates: DataFrame, cand_lat: str, cand_lon: str, cand_cols: list[str],
                    distance_name: str = "distance_km", levels=STATION_LEVELS) -> DataFrame:
    """For every point, the candidate with the smallest great-circle distance
    (km, rounded to 9 decimals), ties to the smallest ``cand_cols`` in order.

    Points or candidates with null coordinates take no part; with no
    candidates there is no row."""
    pts = points.select(*keys, F.col(lat).alias("_plat"), F.col(lon).alias("_plon")) \
        .where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    cands = candidates.select(*cand_cols, F.col(cand_lat).alias("_clat"), F.col(cand_lon).alias("_clon")) \
        .where(F.col("_clat").isNotNull() & F.col("_clon").isNotNull())
    # Both sides are dimension-sized; each level reuses them, so they are
    # computed once, and every level's leftovers are materialised so the plan
    # does not grow with the number of levels.
    pts, cands = materialize(pts), materialize(cands)
    total = pts.count()
    settled: list[DataFrame] = []
    done = 0
    remaining = pts
    for g in levels_for(cands, "_clat", "_clon", levels):
        ncols = int(round(360.0 / g))
        nrows = int(math.floor(180.0 / g)) + 1
        c = cands.select("*", _cell_row(F.col("_clat"), g).alias("_ci"), _cell_column(F.col("_clon"), g).alias("_cj"))
        p = remaining.select("*", _cell_row(F.col("_plat"), g).alias("_pi"), _cell_column(F.col("_plon"), g).alias("_pj"))
        near = F.array_distinct(F.flatten(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda di: F.transform(
            F.array(F.lit(-1), F.lit(0), F.lit(1)),
            lambda dj: F.struct((F.col("_pi") + di).alias("ci"),
                                F.pmod(F.col("_pj") + dj, F.lit(ncols)).alias("cj"))))))
        p = p.select("*", F.explode(near).alias("_cell"))
        p = p.select(*[x for x in p.columns if x != "_cell"], F.col("_cell.ci").alias("_ci"),
                     F.col("_cell.cj").alias("_cj"))
        j = p.join(c, ["_ci", "_cj"])
        km = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon"))
        j = j.select(*keys, "_plat", "_plon", "_pi", "_pj",
                     F.struct(F.round(km, ROUND_DIGITS).alias("rk"), *[F.col(x) for x in cand_cols],
                              km.alias("km")).alias("_m"))
        best = j.groupBy(*keys, "_plat", "_plon", "_pi", "_pj").agg(F.min("_m").alias("_b"))
        # Lower bound (km) on the distance to any candidate outside the block.
        lat_lo = (F.col("_pi") - 1) * g - 90.0
        lat_hi = (F.col("_pi") + 2) * g - 90.0
        inf = F.lit(float("inf"))
        south = F.when(lat_lo <= -90.0, inf).otherwise(_deg_km(F.col("_plat") - lat_lo))
        north = F.when(lat_hi >= 90.0, inf).otherwise(_deg_km(lat_hi - F.col("_plat")))
        if ncols <= 3 or nrows <= 3:
            east_west = inf
        else:
            lon_lo = (F.col("_pj") - 1) * g - 180.0
            lon_hi = (F.col("_pj") + 2) * g - 180.0
            off = F.least(F.col("_plon") - lon_lo, lon_hi - F.col("_plon"))
            off = F.least(off, F.lit(90.0))
            east_west = EARTH_RADIUS_KM * F.asin(F.cos(F.radians(F.col("_plat"))) * F.sin(F.radians(off)))
        if ncols <= 3 and nrows <= 3:
            bound = inf
        else:
            bound = F.least(south, north, east_west)
        ok = best.where(F.col("_b.km") + 1e-6 <= bound)
        ok = materialize(ok.select(*keys, *[F.col("_b")[x].alias(x) for x in cand_cols],
                                   F.col("_b.km").alias(distance_name)))
        settled.append(ok)
        done += ok.count()
        if done >= total:
            break
        remaining = remaining.join(ok.select(*keys), keys, "left_anti")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


# ----------------------------------------------------------------- regions

SAMPLE_POINTS = 16


def _sample(points: Column, k: int = SAMPLE_POINTS) -> Column:
    """At most about ``k`` points of an array, evenly strided."""
    stride = F.greatest(F.lit(1), F.ceil(F.size(points) / k).cast("int"))
    return F.filter(points, lambda p, i: i % stride == 0)


def _line_prep(lines: DataFrame, key: str) -> DataFrame:
    xs = F.transform(F.col("line"), lambda p: p["x"])
    ys = F.transform(F.col("line"), lambda p: p["y"])
    return lines.where(F.col("line").isNotNull() & (F.size("line") > 0)).select(
        key, "line", F.array_min(xs).alias("l_minx"), F.array_max(xs).alias("l_maxx"),
        F.array_min(ys).alias("l_miny"), F.array_max(ys).alias("l_maxy"),
        F.col("line")[0]["x"].alias("fx"), F.col("line")[0]["y"].alias("fy"),
        _sample(F.col("line")).alias("l_sample"))


def _cells(lo: Column, hi: Column, g: float) -> Column:
    return F.sequence(F.floor(lo / g).cast("int"), F.floor(hi / g).cast("int"))


def _bbox_gap(ax0, ax1, ay0, ay1, bx0, bx1, by0, by1) -> Column:
    """Planar distance between two boxes (0 when they overlap)."""
    dx = F.greatest(F.lit(0.0), bx0 - ax1, ax0 - bx1)
    dy = F.greatest(F.lit(0.0), by0 - ay1, ay0 - by1)
    return F.hypot(dx, dy)


def line_region_distances(pairs: DataFrame, edges: DataFrame, key: str) -> DataFrame:
    """Exact planar distance for candidate (line, region) pairs.

    ``pairs`` carries the line, its box, its first vertex and ``bound``, an
    upper bound on the line's distance to its nearest region. Each pair meets
    its region's edges one row per edge, and only two kinds of edge do any
    work: edges within ``bound`` of the line's box (only they can hold the
    winning distance; each scans the line's segments with array functions),
    and edges crossing the horizontal through the first vertex (they decide
    the even-odd inside test). The distance is 0 when a segment touches or
    crosses an edge, or when the first vertex is inside (then, with no
    crossing, the whole line is). A region farther than ``bound`` may get a
    larger distance than its true one, but it cannot win."""
    j = pairs.join(edges, "sa2_code21")
    e = F.col("e")
    near = _bbox_gap(F.col("l_minx"), F.col("l_maxx"), F.col("l_miny"), F.col("l_maxy"),
                     F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]),
                     F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])) <= F.col("bound") + ROUNDING
    on_ray = (e["ay"] > F.col("fy")) != (e["by"] > F.col("fy"))
    j = j.where(near | on_ray).select(key, "sa2_code21", "line", "fx", "fy", "e", near.alias("near"))
    segs = line_segments_sql("line")
    per_edge = j.select(
        key, "sa2_code21",
        F.when(F.col("near"), F.expr(
            f"aggregate({segs}, CAST('Infinity' AS DOUBLE), (acc, s) -> least(acc, "
            f"{segment_distance_sql('s', 'e')}))")).otherwise(F.lit(float("inf"))).alias("d"),
        F.expr(ray_crossing_sql("fx", "fy", "e")).alias("ray"))
    g = per_edge.groupBy(key, "sa2_code21").agg(F.min("d").alias("d"), F.sum("ray").alias("ray"))
    return g.select(key, "sa2_code21",
                    F.when(F.col("ray") % 2 == 1, F.lit(0.0)).otherwise(F.col("d")).alias("distance_deg"))


def nearest_region(lines: DataFrame, key: str, boundaries: DataFrame,
                   margins=REGION_MARGINS) -> DataFrame:
    """For every line (``key``, ``line``), the region at the smallest planar
    distance in degrees (rounded to 9 decimals), ties to the smallest code.

    Per search level: regions whose box lies within the margin of the line's
    box are candidates (grid-cell equi-join, no all-pairs join); the smallest
    distance between sampled line and region vertices bounds the answer from
    above and drops candidates whose box is farther; the rest get the exact
    distance."""
    ln = materialize(_line_prep(lines, key))
    all_points = F.flatten(F.flatten(F.col("polygons")))
    regions = materialize(boundaries.where(F.col("polygons").isNotNull()).select(
        "sa2_code21", "polygons", "min_x", "min_y", "max_x", "max_y", _sample(all_points).alias("r_sample")))
    edges = materialize(regions.select("sa2_code21", F.explode(F.expr(area_edges_sql("polygons"))).alias("e")))
    settled: list[DataFrame] = []
    total, done = ln.count(), 0
    remaining = ln
    for m in margins:
        g = max(m, REGION_MIN_CELL)
        lc = remaining.select(key, F.explode(_cells(F.col("l_minx") - m, F.col("l_maxx") + m, g)).alias("cx"),
                              "l_miny", "l_maxy")
        lc = lc.select(key, "cx", F.explode(_cells(F.col("l_miny") - m, F.col("l_maxy") + m, g)).alias("cy"))
        rc = regions.select("sa2_code21", F.explode(_cells(F.col("min_x"), F.col("max_x"), g)).alias("cx"),
                            "min_y", "max_y")
        rc = rc.select("sa2_code21", "cx", F.explode(_cells(F.col("min_y"), F.col("max_y"), g)).alias("cy"))
        cand = lc.join(rc, ["cx", "cy"]).select(key, "sa2_code21").distinct()
        cand = (cand.join(remaining.select(key, "l_minx", "l_maxx", "l_miny", "l_maxy", "l_sample"), key)
                .join(regions.select("sa2_code21", "min_x", "min_y", "max_x", "max_y", "r_sample"), "sa2_code21"))
        gap = _bbox_gap(F.col("l_minx"), F.col("l_maxx"), F.col("l_miny"), F.col("l_maxy"),
                        F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y"))
        sample_ub = F.aggregate(
            F.col("l_sample"), F.lit(float("inf")),
            lambda acc, p: F.least(acc, F.aggregate(F.col("r_sample"), F.lit(float("inf")),
                                                    lambda a2, q: F.least(a2, F.hypot(p["x"] - q["x"], p["y"] - q["y"])))))
        cand = cand.where(gap <= m).select(key, "sa2_code21", gap.alias("gap"), sample_ub.alias("ub"))
        bound = cand.groupBy(key).agg(F.min("ub").alias("bound"))
        pairs = (cand.join(bound, key).where(F.col("gap") <= F.col("bound") + ROUNDING)
                 .select(key, "sa2_code21", "bound")
                 .join(remaining.select(key, "line", "fx", "fy", "l_minx", "l_maxx", "l_miny", "l_maxy"), key))
        dist = line_region_distances(pairs, edges, key)
        best = dist.groupBy(key).agg(F.min(F.struct(F.round("distance_deg", ROUND_DIGITS).alias("rd"),
                                                    "sa2_code21", "distance_deg")).alias("b"))
        ok = best.where(F.col("b.distance_deg") <= m - 1e-9).select(
            key, F.col("b.sa2_code21").alias("sa2_code21"), F.col("b.distance_deg").alias("distance_deg"))
        ok = materialize(ok)
        settled.append(ok)
        done += ok.count()
        if done >= total:
            break
        remaining = remaining.join(ok.select(key), key, "left_anti")
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out
