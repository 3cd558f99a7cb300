"""Tables that follow the feeds: the current state of every freeway segment, the
weather store with late corrections, and hourly totals per station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrosense.functions.periods import MELBOURNE, Period, in_local_period, ntz_literal, truncate_local, zoned_bounds
from metrosense.functions.timeparse import compact_local, iso_instant
from metrosense.operators.keyed import KeyedTable, latest
from metrosense.operators.loads import Staging
from metrosense.operators.store import append_rejects
from metrosense.operators.summaries import local_wall_clock
from metrosense.plans.harvest import (WEATHER_STORE_SCHEMA, retype_weather_store, traffic_candidates, weather_candidates,
                                      weather_key_date, with_register)
from metrosense.schemas import WEATHER_STORE_COLUMNS

# ---------------------------------------------------------- current traffic

STATE_COLUMNS = ["id", "freewayName", "segmentName", "publishedTime", "condition", "actualTravelTime", "averageSpeed",
                 "congestionIndex", "fetched_at"]
#: A later row replaces an earlier one; the last two settle ties.
STATE_ORDER = ["publishedTime", "fetched_at", "payload_id", "position"]
STATE_SCHEMA = (
    "id string, freewayName string, segmentName string, publishedTime timestamp_ntz, condition string, "
    "actualTravelTime int, averageSpeed int, congestionIndex double, fetched_at timestamp, payload_id bigint, position int")
STATE_BUCKETS = 16


def traffic_states(spark: SparkSession, path: str) -> KeyedTable:
    """The table of current states; segments are dealt to buckets by id."""
    bucket = F.pmod(F.xxhash64("id"), F.lit(STATE_BUCKETS)).cast("string")
    return KeyedTable(spark, path, STATE_SCHEMA, bucket)


def update_traffic_states(table: KeyedTable, payloads: DataFrame, run: str, rejects_path: str) -> None:
    """Bring a batch of collections into the table: per segment, the state that was
    published last counts, whenever it arrives."""
    if run in table.log.done():
        return
    with Staging(table.spark) as stage:
        features, rejects = traffic_candidates(payloads, stage)
        append_rejects(rejects, rejects_path)
        newest = lambda rows: latest(rows.select(*table.schema.names), ["id"], STATE_ORDER)
        table.merge(run, newest(features), lambda stored, changes: newest(stored.unionByName(changes)))


# --------------------------------------------------------- corrected weather

CHANGE_SCHEMA = T.StructType([*WEATHER_STORE_SCHEMA.fields, T.StructField("change", T.StringType())])


def corrected_weather(spark: SparkSession, path: str) -> KeyedTable:
    """The weather store by local day, which each correction rewrites as a whole."""
    return KeyedTable(spark, path, CHANGE_SCHEMA, F.date_format(weather_key_date(F.col("obs_id")), "yyyy-MM-dd"))


def merge_weather(table: KeyedTable, payloads: DataFrame, register_lines: DataFrame, stored_docs: DataFrame, run: str,
                  rejects_path: str) -> None:
    """Let the last fetched version of each observation replace the stored one.
    A new table starts from the stored observations."""
    values = [c for c in WEATHER_STORE_COLUMNS if c != "obs_id"]

    def replace(stored: DataFrame, changes: DataFrame) -> DataFrame:
        old = stored.select("obs_id", F.struct(*values).alias("old"))
        new = changes.select("obs_id", F.struct(*values).alias("new"))
        chosen = F.coalesce("new", "old")
        change = F.when(F.col("new").isNull(), "kept").when(F.col("old").isNull(), "new").otherwise("updated")
        return old.join(new, "obs_id", "full").select("obs_id", *(chosen[v].alias(v) for v in values), change.alias("change"))

    if run in table.log.done():
        return
    with Staging(table.spark) as stage:
        good, rejects = weather_candidates(payloads, stage)
        append_rejects(rejects, rejects_path)
        fetched = [c for c in good.columns if c in WEATHER_STORE_COLUMNS]
        order = ["fetched_at", "payload_id", "position"]
        last = latest(good.select(*fetched, *order), ["obs_id"], order)
        table.merge(run, with_register(last, register_lines).select(*WEATHER_STORE_COLUMNS), replace,
                    base=retype_weather_store(stored_docs)[0])


def weather_with_changes(table: KeyedTable) -> DataFrame:
    """The merged store; ``change`` tells what the last merge did to each row."""
    return (table.in_last_run().withColumn("change", F.when(F.col("rewritten"), F.col("change")).otherwise("kept"))
            .select(*CHANGE_SCHEMA.names))


# -------------------------------------------------------------- hour totals

TOTALS_SCHEMA = ("measure string, station_id string, hour_start timestamp_ntz, n_values bigint, "
                 "total double, minimum double, maximum double")
TOTALS_KEY = ["measure", "station_id", "hour_start"]


def hour_totals(spark: SparkSession, path: str) -> KeyedTable:
    """Totals per measure, station and hour, in parts of one month."""
    return KeyedTable(spark, path, TOTALS_SCHEMA, F.date_format("hour_start", "yyyy-MM"))


def _add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TOTALS_KEY).agg(F.sum("n_values").alias("n_values"), F.sum("total").alias("total"),
                                         F.min("minimum").alias("minimum"), F.max("maximum").alias("maximum"))


def _totals(rows: DataFrame, station: str, time: Column, measures: dict[str, str]) -> DataFrame:
    """Totals of each measure by the hour of ``time``; rows without station or time are left out."""
    value = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("v")) for m, c in measures.items())))
    rows = rows.select(F.col(station).cast("string").alias("station_id"), truncate_local(time, "hour").alias("hour_start"), value.alias("m"))
    return (rows.where(F.col("station_id").isNotNull() & F.col("hour_start").isNotNull())
            .groupBy(F.col("m.measure").alias("measure"), "station_id", "hour_start")
            .agg(F.count("m.v").alias("n_values"), F.sum("m.v").alias("total"), F.min("m.v").alias("minimum"), F.max("m.v").alias("maximum")))


def weather_totals(rows: DataFrame) -> DataFrame:
    """By local hour; times as in the stored table (text) or in the harvest's rows."""
    time = F.col("local_date_time_full")
    if dict(rows.dtypes)["local_date_time_full"] == "string":
        time = compact_local(time)
    return _totals(rows, "wmo", time, {"air_temp": "air_temp", "wind_spd_kmh": "wind_spd_kmh"})


def air_totals(rows: DataFrame) -> DataFrame:
    """By UTC hour."""
    since = F.col("since") if dict(rows.dtypes)["since"] == "timestamp" else iso_instant(F.col("since"))
    return _totals(rows, "site_id", local_wall_clock(since, "UTC"), {"pm25": "averageValue"})


def add_totals(table: KeyedTable, totals: DataFrame, run: str) -> None:
    """Add the totals of newly stored rows, once per run."""
    table.merge(run, totals, lambda stored, changes: _add_up(stored.unionByName(changes)))


def _statistics(totals: DataFrame, measure: str, inside: Column, name: str) -> list[Column]:
    """avg, max and min of one measure over the hours inside a period."""
    here = inside & (F.col("measure") == measure)
    mean = F.try_divide(F.sum(F.when(here, F.col("total"))), F.sum(F.when(here, F.col("n_values"))))
    return [mean.alias(f"avg_{name}"), F.max(F.when(here, F.col("maximum"))).alias(f"max_{name}"),
            F.min(F.when(here, F.col("minimum"))).alias(f"min_{name}")]


def _summary(totals: DataFrame, measures: dict[str, str], inside: Column, station: str, kind: str, period: Period) -> DataFrame:
    if period.grain in (None, "minute"):
        raise ValueError("hourly totals answer a year, month, day or hour")
    statistics = [c for measure, name in measures.items() for c in _statistics(totals, measure, inside, name)]
    start, end = period.echo()
    g = totals.where(F.col("measure").isin(*measures)).groupBy("station_id").agg(*statistics)
    return g.select(F.col("station_id").cast(kind).alias(station), ntz_literal(start).alias("period_start"),
                    ntz_literal(end).alias("period_end"), *[c for c in g.columns if c != "station_id"])


def weather_summary_of_totals(totals: DataFrame, period: Period) -> DataFrame:
    """The weather summary from hourly totals alone."""
    return _summary(totals, {"air_temp": "temperature", "wind_spd_kmh": "wind_speed_kmh"},
                    in_local_period(F.col("hour_start"), period), "wmo", "int", period)


def pm25_summary_of_totals(totals: DataFrame, period: Period, zone: str = MELBOURNE) -> DataFrame:
    """The PM2.5 summary from hourly totals alone, for zones that are whole hours from UTC."""
    start, end = zoned_bounds(period, zone) or (None, None)
    inside = (F.col("hour_start") >= ntz_literal(start)) & (F.col("hour_start") < ntz_literal(end))
    return _summary(totals, {"pm25": "pm25"}, inside, "site_id", "string", period)
