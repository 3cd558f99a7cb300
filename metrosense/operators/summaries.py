"""Per-station statistics over calendar periods, and period series.

Summaries keep every station of the store, with null statistics where the
period has no rows. That is done with conditional aggregates in one pass
(``avg(when(in_period, x))``), so there is one scan and one partially
aggregated shuffle, and no join back to a station list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrosense.functions.periods import (MELBOURNE, Period, in_local_period, in_zoned_period,
                                          ntz_literal, truncate_local)
from metrosense.functions.timeparse import compact_local, iso_instant

GRAINS = ("hour", "day", "month")


def _weather_stats(in_period: Column) -> list[Column]:
    t = F.when(in_period, F.col("air_temp"))
    w = F.when(in_period, F.col("wind_spd_kmh"))
    return [F.avg(t).alias("avg_temperature"), F.max(t).cast("double").alias("max_temperature"),
            F.min(t).cast("double").alias("min_temperature"),
            F.avg(w).alias("avg_wind_speed_kmh"), F.max(w).cast("double").alias("max_wind_speed_kmh"),
            F.min(w).cast("double").alias("min_wind_speed_kmh")]


def weather_summary(docs: DataFrame, period: Period) -> DataFrame:
    """avg/max/min air temperature and wind per WMO over a local period."""
    ts = compact_local(F.col("local_date_time_full"))
    start, end = period.echo()
    g = (docs.where(F.col("wmo").isNotNull())
         .groupBy("wmo").agg(*_weather_stats(in_local_period(ts, period))))
    return g.select("wmo", ntz_literal(start).alias("period_start"), ntz_literal(end).alias("period_end"),
                    *[c for c in g.columns if c != "wmo"])


def pm25_summary(air: DataFrame, period: Period, zone: str = MELBOURNE) -> DataFrame:
    """avg/max/min hourly PM2.5 per site over a local period of ``zone``."""
    ts = iso_instant(F.col("since"))
    v = F.when(in_zoned_period(ts, period, zone), F.col("averageValue"))
    start, end = period.echo()
    g = (air.where(F.col("site_id").isNotNull()).groupBy("site_id")
         .agg(F.avg(v).alias("avg_pm25"), F.max(v).alias("max_pm25"), F.min(v).alias("min_pm25")))
    return g.select("site_id", ntz_literal(start).alias("period_start"), ntz_literal(end).alias("period_end"),
                    "avg_pm25", "max_pm25", "min_pm25")


def air_category_means(air: DataFrame, period: Period, zone: str = MELBOURNE) -> DataFrame:
    """Mean, maximum and minimum PM2.5 per site over a local period, one row
    each, with the number of readings behind them. Sites without readings in the
    period keep their rows."""
    v = F.when(in_zoned_period(iso_instant(F.col("since")), period, zone), F.col("averageValue"))
    sites = air.where(F.col("site_id").isNotNull()).groupBy("site_id").agg(
        F.avg(v).alias("avg_pm25"), F.max(v).alias("max_pm25"), F.min(v).alias("min_pm25"), F.count(v).alias("n"))
    return sites.unpivot(["site_id", "n"], ["avg_pm25", "max_pm25", "min_pm25"], "metric", "value").select(
        "site_id", "metric", "value", "n")


def category_means(docs: DataFrame, period: Period, metrics=("air_temp", "wind_spd_kmh")) -> DataFrame:
    """Mean and non-null count of each metric per station over a period,
    in long form (the numbers behind the bar charts)."""
    from metrosense.operators.filters import weather_period_rows
    rows = weather_period_rows(docs.where(F.col("wmo").isNotNull()), period)
    long = rows.select("wmo", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics])).alias("m"))
    return (long.groupBy("wmo", F.col("m.metric").alias("metric"))
            .agg(F.avg("m.v").alias("mean"), F.count("m.v").alias("n")))


def _check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    return grain


def weather_period_series(docs: DataFrame, grain: str = "day") -> DataFrame:
    ts = compact_local(F.col("local_date_time_full"))
    rows = docs.where(F.col("wmo").isNotNull()).select("wmo", "air_temp", "wind_spd_kmh", ts.alias("ts"))
    rows = rows.where(F.col("ts").isNotNull())
    g = rows.groupBy("wmo", truncate_local(F.col("ts"), _check_grain(grain)).alias("period_start"))
    return g.agg(*_weather_stats(F.lit(True)), F.count(F.lit(1)).alias("n_obs"))


def local_wall_clock(instant: Column, zone: str = MELBOURNE) -> Column:
    """An instant as zoneless wall-clock time in ``zone``, whatever the
    session zone: the UTC wall clock is built from epoch microseconds (plain
    arithmetic, no zone), then converted from UTC to ``zone``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def pm25_period_series(air: DataFrame, grain: str = "day", zone: str = MELBOURNE) -> DataFrame:
    local = local_wall_clock(iso_instant(F.col("since")), zone)
    rows = air.where(F.col("site_id").isNotNull()).select("site_id", "averageValue", local.alias("ts"))
    rows = rows.where(F.col("ts").isNotNull())
    g = rows.groupBy("site_id", truncate_local(F.col("ts"), _check_grain(grain)).alias("period_start"))
    return g.agg(F.avg("averageValue").alias("avg_pm25"), F.max("averageValue").alias("max_pm25"),
                 F.min("averageValue").alias("min_pm25"), F.count(F.lit(1)).alias("n_obs"))


def pm25_exceedances(air: DataFrame, threshold: float = 25.0, zone: str = MELBOURNE) -> DataFrame:
    """Per site and local day: readings, readings above ``threshold``
    (µg/m³) and the day's highest hourly value."""
    local = local_wall_clock(iso_instant(F.col("since")), zone)
    rows = air.where(F.col("site_id").isNotNull()).select("site_id", "averageValue", local.alias("ts"))
    rows = rows.where(F.col("ts").isNotNull())
    g = rows.groupBy("site_id", F.col("ts").cast("date").alias("local_date"))
    return g.agg(F.count(F.lit(1)).alias("n_readings"),
                 F.count(F.when(F.col("averageValue") > threshold, True)).alias("n_above"),
                 F.max("averageValue").alias("max_pm25"))
