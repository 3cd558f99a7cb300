"""How completely stations were observed, by local month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrosense.functions.periods import MELBOURNE, truncate_local
from metrosense.functions.timeparse import compact_utc, iso_instant
from metrosense.operators.summaries import local_wall_clock

_STATION = ["kind", "station_id"]


def _hour(instant: Column) -> Column:
    """Whole hours since 1970 in UTC."""
    return F.floor(F.unix_seconds(instant) / 3600)


def _first_hour(month: Column, zone: str) -> Column:
    """The UTC hour in which a local month starts."""
    start = F.convert_timezone(F.lit(zone), F.lit("UTC"), month)
    return F.timestamp_diff("HOUR", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), start)


def station_coverage(air: DataFrame, docs: DataFrame, zone: str = MELBOURNE) -> DataFrame:
    """Per air site or weather station and local month, from its first observed
    month to its last: the month's hours, the hours with a measure, and the
    longest run of hours without one."""
    seen = (air.where(F.col("averageValue").isNotNull())
            .select(F.lit("air").alias("kind"), F.col("site_id").alias("station_id"), _hour(iso_instant(F.col("since"))).alias("hour"))
            .union(docs.where(F.col("air_temp").isNotNull())
                   .select(F.lit("weather"), F.col("wmo").cast("string"), _hour(compact_utc(F.col("aifstime_utc")))))
            .dropna().distinct())
    month = truncate_local(local_wall_clock(F.timestamp_seconds(F.col("hour") * 3600), zone), "month")
    before = F.lag("hour").over(Window.partitionBy(*_STATION, "month_start").orderBy("hour"))
    months = seen.withColumn("month_start", month).withColumn("gap", F.col("hour") - before - 1).groupBy(*_STATION, "month_start").agg(
        F.count("*").alias("observed"), F.min("hour").alias("first"), F.max("hour").alias("last"), F.max("gap").alias("gap"))
    every = months.groupBy(*_STATION).agg(F.min("month_start").alias("a"), F.max("month_start").alias("z")).select(
        *_STATION, F.explode(F.sequence("a", "z", F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    start = _first_hour(F.col("month_start"), zone)
    end = _first_hour(F.col("month_start") + F.expr("INTERVAL 1 MONTH"), zone)
    longest = F.greatest(F.col("first") - start, F.col("gap"), end - F.col("last") - 1)
    return every.join(months, [*_STATION, "month_start"], "left").select(
        *_STATION, "month_start", (end - start).cast("int").alias("hours_expected"),
        F.coalesce("observed", F.lit(0)).cast("int").alias("hours_observed"),
        F.when(F.col("observed").isNull(), end - start).otherwise(longest).cast("int").alias("longest_gap_hours"))
