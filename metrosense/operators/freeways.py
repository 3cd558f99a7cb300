"""Freeway rankings, peak congestion and congestion series.

The peak of a group is an arg-max with a tie-break (largest index, then
earliest time, then smallest id). The largest index comes from a hash
aggregation of numbers; only the rows that reach it go into a ``min`` over a struct with
their texts, for which Spark has to sort. Both aggregate partially before the shuffle,
so a freeway that holds a large share of the rows never lands in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from metrosense.functions.geo import line_from_json
from metrosense.functions.periods import Period, in_local_period, text_range, truncate_local
from metrosense.functions.text import key_of_name
from metrosense.functions.timeparse import iso_local
from metrosense.operators.filters import name_matches
from metrosense.session import materialize

#: Tables of at most this many groups are broadcast; larger ones are joined by shuffle.
BROADCAST_GROUPS = 100_000
PEAK_FIELDS = ["max_congestion_index", "segment_name", "actual_travel_time", "published_time",
               "obs_id", "geometry_type", "line"]


def top_freeways(traffic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with most rows over all time, ties by name."""
    counts = (traffic.where(F.col("freewayName").isNotNull())
              .groupBy("freewayName").agg(F.count(F.lit(1)).alias("doc_count")))
    top = counts.orderBy(F.desc("doc_count"), F.asc("freewayName")).limit(k)
    # k rows at most: numbering them needs no shuffle of the fact table.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("doc_count"), F.asc("freewayName"))))
    return ranked.select(F.col("rank").cast("int").alias("rank"), key_of_name(F.col("freewayName")).alias("freeway_key"),
                         "freewayName", "doc_count")


def _peak_candidate(ts: Column) -> Column:
    """Struct ordered so that ``min`` picks the peak row; null (ignored by
    ``min``) for rows that do not count."""
    # The coordinates travel as text; only the winning row's are parsed.
    cand = F.struct(
        F.negative(F.col("congestionIndex")).alias("neg_index"), ts.alias("published_time"),
        F.col("obs_id").alias("obs_id"), F.col("segmentName").alias("segment_name"),
        F.col("actualTravelTime").alias("actual_travel_time"), F.col("geometry.type").alias("geometry_type"),
        F.col("geometry.coordinates").alias("coords"))
    return F.when(F.col("congestionIndex").isNotNull() & ts.isNotNull(), cand)


def _unpack_peak(best: str = "peak") -> list[Column]:
    b = F.col(best)
    return [F.negative(b["neg_index"]).alias("max_congestion_index"), b["segment_name"].alias("segment_name"),
            b["actual_travel_time"].alias("actual_travel_time"), b["published_time"].alias("published_time"),
            b["obs_id"].alias("obs_id"), b["geometry_type"].alias("geometry_type"),
            F.when(b["geometry_type"] == "LineString", line_from_json(b["coords"])).alias("line")]


def period_rows(traffic: DataFrame, period: Period) -> DataFrame:
    pushed = text_range(F.col("publishedTime"), period, "%Y-%m-%dT%H:%M:%S")
    if pushed is not None:
        traffic = traffic.where(pushed)
    return traffic.where(in_local_period(iso_local(F.col("publishedTime")), period))


def peaks_by(traffic: DataFrame, keys: list[str]) -> DataFrame:
    """Peak row per group of the columns ``keys``, which are not null (already filtered to the period)."""
    ts = iso_local(F.col("publishedTime"))
    highest = materialize(traffic.groupBy(*keys).agg(F.max(F.when(ts.isNotNull(), F.col("congestionIndex"))).alias("highest")))
    few = F.broadcast if highest.count() <= BROADCAST_GROUPS else lambda table: table
    reached = traffic.join(few(highest), keys).where(F.col("congestionIndex") == F.col("highest"))
    peaks = reached.groupBy(*keys).agg(F.min(_peak_candidate(ts)).alias("peak"))
    return highest.join(peaks, keys, "left").select(*keys, *_unpack_peak())


def peak_congestion(traffic: DataFrame, freeway: str = "Merrow Fwy", period: Period = Period(2024, 5),
                    match: str = "exact") -> DataFrame:
    """Exactly one row: the peak of one freeway in a local period."""
    rows = period_rows(traffic.where(name_matches(F.col("freewayName"), freeway, match)), period)
    ts = iso_local(F.col("publishedTime"))
    g = rows.agg(F.min(_peak_candidate(ts)).alias("peak"))
    return g.select(F.lit(freeway).alias("freewayName"), *_unpack_peak())


def freeway_peaks(traffic: DataFrame, period: Period = Period(2024, 5), k: int = 10) -> DataFrame:
    """Peak in one local period for each of the top-``k`` freeways (all-time
    counts), including those without rows in the period."""
    top = top_freeways(traffic, k)
    # The top list holds at most k rows, so broadcasting it is bounded.
    rows = period_rows(traffic, period).join(F.broadcast(top.select("freewayName")), "freewayName", "left_semi")
    peaks = peaks_by(rows, ["freewayName"])
    out = F.broadcast(top).join(peaks, "freewayName", "left")
    return out.select("rank", "freeway_key", "freewayName", *PEAK_FIELDS)


def monthly_freeway_peaks(traffic: DataFrame) -> DataFrame:
    """Peak per freeway and local calendar month with any parseable row."""
    ts = iso_local(F.col("publishedTime"))
    rows = traffic.where(F.col("freewayName").isNotNull() & ts.isNotNull())
    return peaks_by(rows.withColumn("month_start", truncate_local(ts, "month")), ["freewayName", "month_start"])


def congestion_period_series(traffic: DataFrame, grain: str = "hour") -> DataFrame:
    if grain not in ("hour", "day", "month"):
        raise ValueError(f"grain must be 'hour', 'day' or 'month', got {grain!r}")
    ts = iso_local(F.col("publishedTime"))
    rows = traffic.where(F.col("freewayName").isNotNull()).select(
        "freewayName", "congestionIndex", "actualTravelTime", ts.alias("ts")).where(F.col("ts").isNotNull())
    g = rows.groupBy("freewayName", truncate_local(F.col("ts"), grain).alias("period_start"))
    return g.agg(F.avg("congestionIndex").alias("avg_congestion_index"),
                 F.max("congestionIndex").alias("max_congestion_index"),
                 F.avg("actualTravelTime").alias("avg_travel_time"),
                 F.count(F.lit(1)).alias("n_obs"))


def freeway_peak_hours(traffic: DataFrame, period: Period = Period(2024)) -> DataFrame:
    """Per freeway, the local hour of day with the highest mean congestion
    index over a period (ties to the earlier hour), with that mean and the
    number of observations behind it."""
    rows = period_rows(traffic.where(F.col("freewayName").isNotNull() & F.col("congestionIndex").isNotNull()),
                       period)
    hourly = rows.groupBy("freewayName", F.hour(iso_local(F.col("publishedTime"))).alias("hour")).agg(
        F.avg("congestionIndex").alias("mean_congestion_index"), F.count(F.lit(1)).alias("n_obs"))
    best = hourly.groupBy("freewayName").agg(F.min(F.struct(
        F.negative("mean_congestion_index").alias("neg"), "hour", "n_obs")).alias("b"))
    return best.select("freewayName", F.col("b.hour").alias("peak_hour"),
                       F.negative(F.col("b.neg")).alias("mean_congestion_index"), F.col("b.n_obs").alias("n_obs"))


def segment_travel_reliability(traffic: DataFrame) -> DataFrame:
    """Per segment and local hour of day: mean, median and 95th percentile of
    travel time, and the share of the mean to add so as to arrive in time on
    nineteen days of twenty. The name is the segment's latest."""
    ts = iso_local(F.col("publishedTime"))
    rows = traffic.where(F.col("obs_id").contains("---") & F.col("actualTravelTime").isNotNull()).select(
        F.substring_index("obs_id", "---", 1).alias("segment_id"), ts.alias("ts"), "obs_id", "segmentName", "actualTravelTime")
    hourly = rows.where((F.col("segment_id") != "None") & F.col("ts").isNotNull()).groupBy(
        "segment_id", F.hour("ts").alias("hour_of_day")).agg(
        F.count("*").alias("n_obs"), F.avg("actualTravelTime").alias("mean"),
        F.percentile("actualTravelTime", F.array(F.lit(0.5), F.lit(0.95))).alias("q"),
        F.max(F.when(F.col("segmentName").isNotNull(), F.struct("ts", "obs_id", "segmentName"))).alias("latest"))
    latest = F.max("latest").over(Window.partitionBy("segment_id"))
    return hourly.withColumn("latest", latest).select(
        "segment_id", "hour_of_day", F.col("latest.segmentName").alias("segment_name"), "n_obs",
        F.col("mean").alias("mean_travel_time"), F.col("q")[0].alias("median_travel_time"), F.col("q")[1].alias("p95_travel_time"),
        ((F.col("q")[1] - F.col("mean")) / F.nullif("mean", F.lit(0.0))).alias("buffer_index"))
