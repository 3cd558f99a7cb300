"""Row selections: by station, by calendar period, by freeway name, by
geometry kind, and the projections the analysis steps need."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrosense.functions.geo import coordinate_pairs, linestring_first_point, pairs_are_line, pairs_to_line
from metrosense.functions.periods import (MELBOURNE, Period, in_local_period, in_zoned_period,
                                          text_range, zoned_bounds)
from metrosense.functions.text import first_key_word, words
from metrosense.functions.timeparse import compact_local, iso_instant

WEATHER_OBS_COLUMNS = ["obs_id", "wmo", "name", "local_date_time_full", "air_temp", "wind_spd_kmh"]


def weather_local_time(docs: DataFrame) -> Column:
    return compact_local(docs["local_date_time_full"])


def _weather_projection(docs: DataFrame) -> DataFrame:
    return docs.select("obs_id", "wmo", "name", weather_local_time(docs).alias("local_date_time_full"),
                       "air_temp", "wind_spd_kmh")


def station_filter(docs: DataFrame, wmo_ids: list[int]) -> DataFrame:
    """Stored weather observations of the given WMO numbers (pushed to the
    scan as an IN filter; null WMOs never match)."""
    if not wmo_ids:
        return _weather_projection(docs).limit(0)
    return _weather_projection(docs.where(F.col("wmo").isin([int(w) for w in wmo_ids])))


def station_filter_frame(docs: DataFrame, wmo_ids: DataFrame) -> DataFrame:
    """The same for a frame of WMO numbers (column ``wmo``) of any size: a
    semi join, which AQE broadcasts when the id list is small."""
    ids = wmo_ids.select(F.col("wmo").cast("int").alias("wmo")).where(F.col("wmo").isNotNull())
    return _weather_projection(docs.join(ids, "wmo", "left_semi"))


def air_site_filter(air: DataFrame, site_ids: list[str]) -> DataFrame:
    """Stored PM2.5 readings of the given sites, ids compared exactly (pushed to
    the scan as an IN filter; null ids never match)."""
    rows = air.where(F.col("site_id").isin(list(site_ids))) if site_ids else air.limit(0)
    return rows.select("obs_id", "site_id", "site_name", iso_instant(F.col("since")).alias("since"), "averageValue")


def weather_period_rows(docs: DataFrame, period: Period) -> DataFrame:
    """Weather docs whose local time lies in ``period``. The fixed-width text
    range is added so Parquet can skip row groups; the parsed test decides."""
    pushed = text_range(F.col("local_date_time_full"), period, "%Y%m%d%H%M%S")
    if pushed is not None:
        docs = docs.where(pushed)
    return docs.where(in_local_period(compact_local(F.col("local_date_time_full")), period))


def weather_period_filter(docs: DataFrame, period: Period) -> DataFrame:
    return _weather_projection(weather_period_rows(docs, period))


def since_text_range(period: Period, zone: str = MELBOURNE) -> Column | None:
    """Pushable date-prefix range on the ISO ``since`` text, one day wider
    than the converted period on each side (so any zone offset is safe)."""
    b = zoned_bounds(period, zone)
    if b is None:
        return None
    lo = (b[0] - timedelta(days=1)).strftime("%Y-%m-%d")
    hi = (b[1] + timedelta(days=1)).strftime("%Y-%m-%d")
    return (F.col("since") >= lo) & (F.col("since") < hi)


def air_period_rows(air: DataFrame, period: Period, zone: str = MELBOURNE) -> DataFrame:
    pushed = since_text_range(period, zone)
    if pushed is not None:
        air = air.where(pushed)
    return air.where(in_zoned_period(iso_instant(F.col("since")), period, zone))


def air_zoned_period_filter(air: DataFrame, period: Period, zone: str = MELBOURNE) -> DataFrame:
    rows = air_period_rows(air, period, zone)
    return rows.select("obs_id", "site_id", iso_instant(F.col("since")).alias("since"), "averageValue")


def freeway_name_match(traffic: DataFrame, key: str) -> DataFrame:
    """Rows whose freeway name has the key's first word as a whole word,
    ignoring case (so 'West' does not match 'Western')."""
    probe = first_key_word(key).lower()
    return (traffic.where(F.col("freewayName").isNotNull() &
                          F.array_contains(words(F.col("freewayName")), probe))
            .select("obs_id", "freewayName"))


def freeway_name_matches(traffic: DataFrame, keys: DataFrame) -> DataFrame:
    """Many keys at once: (``freeway_key``, ``obs_id``, ``freewayName``) for
    every row whose name has the key's first word as a whole word. Names are
    exploded into words and equi-joined with the keys' probe words, so no
    row meets every key."""
    probes = keys.select("freeway_key", F.lower(F.split_part(F.col("freeway_key"), F.lit("_"), F.lit(1))).alias("word"))
    named = traffic.where(F.col("freewayName").isNotNull()).select(
        "obs_id", "freewayName", F.explode(F.array_distinct(words(F.col("freewayName")))).alias("word"))
    return named.join(probes, "word").select("freeway_key", "obs_id", "freewayName")


def name_matches(name: Column, freeway: str, match: str = "exact") -> Column:
    if match == "exact":
        return name == F.lit(freeway)
    if match == "token":
        return F.array_contains(words(name), first_key_word(freeway).lower())
    raise ValueError(f"match must be 'exact' or 'token', got {match!r}")


def missing_air_metadata(air: DataFrame) -> DataFrame:
    """Stored PM2.5 rows without both site id and site name."""
    return (air.where(F.col("site_id").isNull() & F.col("site_name").isNull())
            .select("obs_id", "since", "until", "averageValue",
                    F.substring("obs_id", 1, 36).alias("candidate_site_id")))


def with_stored_pairs(traffic: DataFrame, *keep: str) -> DataFrame:
    """LineString rows with their coordinates parsed once (``pairs``);
    rows whose coordinates are not a list of number pairs are dropped.

    The check runs inside an outer generator rather than a filter: Catalyst
    would push a filter below the parse's projection and inline the parse
    into it, parsing every row twice."""
    rows = traffic.where(F.col("geometry.type") == "LineString").select(*keep, "geometry")
    rows = rows.select(*keep, coordinate_pairs(F.col("geometry.coordinates")).alias("_p"))
    checked = F.explode_outer(F.when(pairs_are_line(F.col("_p")), F.array(F.col("_p"))))
    return rows.select(*keep, checked.alias("pairs")).where(F.col("pairs").isNotNull())


def freeway_lines(traffic: DataFrame) -> DataFrame:
    rows = with_stored_pairs(traffic, "obs_id", "freewayName", "segmentName")
    return rows.select("obs_id", "freewayName", "segmentName", pairs_to_line(F.col("pairs")).alias("line"))


REGRESSION_FEATURES = ["max_congestion_index", "actual_travel_time", "max_wind_speed_kmh",
                       "avg_temperature", "num_mot_veh_per_dwg_tot_dwgs"]
REGRESSION_TARGET = "avg_pm25"


def complete_cases(profile: DataFrame, features: list[str] = REGRESSION_FEATURES,
                   target: str = REGRESSION_TARGET, key: str = "Segment") -> DataFrame:
    return profile.na.drop(subset=features + [target]).select(key, *features, target)


def line_start_points(profile: DataFrame) -> DataFrame:
    """First vertex of each profile row's WKT line, as a map point."""
    p = linestring_first_point(F.col("geometry"))
    return (profile.select("Segment", F.col("freewayName").alias("road"), "segment_name", p.alias("p"))
            .where(F.col("p").isNotNull())
            .select("Segment", "road", "segment_name", F.col("p.y").alias("lat"), F.col("p.x").alias("lon")))


WEATHER_METRICS = ["avg_temperature", "max_temperature", "min_temperature",
                   "avg_wind_speed_kmh", "max_wind_speed_kmh", "min_wind_speed_kmh"]


def melt_metrics(wide: DataFrame, ids: list[str], metrics: list[str],
                 var_name: str = "metric", value_name: str = "value") -> DataFrame:
    """Wide to long, one row per id set and metric; nulls kept."""
    return wide.unpivot(ids or None, metrics, var_name, value_name) if ids else \
        wide.select(*metrics).unpivot([], metrics, var_name, value_name)
