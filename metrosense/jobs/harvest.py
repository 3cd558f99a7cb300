"""Harvest and repair jobs. Each run writes into a fresh folder under the
shared folder (``spark.checkpoint.dir``): the appended store rows
partitioned by date, the rejects with their reasons, and for streams the
stream checkpoint. The returned DataFrame reads back what was written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from metrosense.operators.store import LoadPlan, ObservationStore, load_run
from metrosense.plans import harvest as hv
from metrosense.schemas import AIR_COLUMNS, AIR_PAYLOADS, TRAFFIC_COLUMNS, TRAFFIC_PAYLOADS, WEATHER_PAYLOADS, \
    WEATHER_STORE_COLUMNS
from metrosense.session import new_run_dir
from metrosense.sources.air_feed import air_site_names
from metrosense.sources.tables import read_table
from metrosense.streaming.harvest import payload_stream, start_harvest


@dataclass(frozen=True)
class Feed:
    """How one feed's payloads become rows of its store."""
    payloads: str
    payload_schema: str
    stored: str
    store_schema: StructType
    columns: list[str]
    date_of: Callable[[DataFrame], Column]
    date_of_key: Callable[[Column], Column]
    plan: Callable[..., tuple[DataFrame, DataFrame]]
    reference: str | None = None

    def plan_for(self, spark: SparkSession, base_dir: str) -> LoadPlan:
        if self.reference is None:
            return self.plan
        reference = read_table(spark, base_dir, self.reference)
        return lambda payloads, keys, stage: self.plan(payloads, reference, keys, stage)

    def open_store(self, spark: SparkSession, base_dir: str, folder: str) -> ObservationStore:
        """The feed's store in ``folder``, new or as earlier runs left it, on top of the stored table."""
        return ObservationStore(spark, f"{folder}/store", self.store_schema, base=read_table(spark, base_dir, self.stored))


FEEDS = {
    "weather": Feed("weather_payloads", WEATHER_PAYLOADS, "weather_docs", hv.WEATHER_STORE_SCHEMA, WEATHER_STORE_COLUMNS,
                    hv.weather_date, hv.weather_key_date, hv.weather_load_plan, "station_lines"),
    "air": Feed("air_payloads", AIR_PAYLOADS, "air_docs", hv.AIR_STORE_SCHEMA, AIR_COLUMNS,
                hv.air_date, hv.air_key_date, hv.air_load_plan),
    "traffic": Feed("traffic_payloads", TRAFFIC_PAYLOADS, "traffic_docs", hv.TRAFFIC_STORE_SCHEMA, TRAFFIC_COLUMNS,
                    hv.traffic_date, hv.traffic_key_date, hv.traffic_load_plan),
}


def _load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    feed, run = FEEDS[name], new_run_dir(spark, f"{name}-harvest")
    store = feed.open_store(spark, base_dir, run)
    load_run(read_table(spark, base_dir, feed.payloads), feed.plan_for(spark, base_dir), store, feed.date_of, f"{run}/rejects")
    return store.appended().select(*feed.columns)


def weather_harvest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of weather payloads into a fresh store; returns the appended rows."""
    return _load(spark, base_dir, "weather")


def air_harvest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of air-site payloads into a fresh store; returns the appended rows."""
    return _load(spark, base_dir, "air")


def traffic_harvest_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch load of freeway collections into a fresh store; returns the appended rows."""
    return _load(spark, base_dir, "traffic")


def table_stream(spark: SparkSession, base_dir: str, table: str, schema: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of the files that land in it."""
    read_table(spark, base_dir, table)  # fails if there is no such table
    # the pattern stands for the table's own path, be it one file or a folder of files
    return payload_stream(spark, f"{base_dir.rstrip('/')}/{table}.parque[t]", schema, None, max_files_per_trigger)


def _stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    feed, run = FEEDS[name], new_run_dir(spark, f"{name}-stream")
    store = feed.open_store(spark, base_dir, run)
    stream = table_stream(spark, base_dir, feed.payloads, feed.payload_schema, max_files_per_trigger)
    q = start_harvest(stream, feed.plan_for(spark, base_dir), store, feed.date_of, f"{run}/rejects", f"{run}/checkpoint")
    q.awaitTermination()
    return store.appended().select(*feed.columns)


def weather_harvest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming load of weather payloads; returns every row it appended."""
    return _stream(spark, base_dir, "weather")


def air_harvest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming load of air-site payloads; returns every row it appended."""
    return _stream(spark, base_dir, "air")


def traffic_harvest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming load of freeway collections; returns every row it appended."""
    return _stream(spark, base_dir, "traffic")


#: Payloads fetched before the first time are run 1, and so on.
RUN_CUTOFFS = tuple(datetime(2024, month, 1, tzinfo=timezone.utc) for month in (4, 7, 10))


def harvest_runs(spark: SparkSession, base_dir: str, store_dir: str | None = None,
                 cutoffs: tuple[datetime, ...] = RUN_CUTOFFS) -> DataFrame:
    """Poll all three feeds into one lasting store, run after run, and report what
    each run took and appended.

    The cutoffs split each feed's payloads by fetch time into runs; a last run takes
    all of them again, which appends nothing. ``store_dir`` names the store to go on
    with (default: a new one in the shared folder). Runs that it has taken are not
    repeated, and one that was stopped is."""
    store_dir = store_dir or new_run_dir(spark, "harvest")
    report = []
    for name, feed in FEEDS.items():
        store = feed.open_store(spark, base_dir, f"{store_dir}/{name}")
        store.index_base(feed.date_of_key)
        payloads, plan = read_table(spark, base_dir, feed.payloads), feed.plan_for(spark, base_dir)
        number = sum(((F.col("fetched_at") >= F.lit(c)).cast("int") for c in cutoffs), F.lit(1))
        stored = store.base.count()
        for run in range(1, len(cutoffs) + 3):
            taken = payloads.where(number == run) if run < len(cutoffs) + 2 else payloads
            stored += load_run(taken, plan, store, feed.date_of, f"{store_dir}/{name}/rejects", str(run))
            done = store.log.done()[str(run)]
            report.append((name, run, done["payloads"], done["appended"], stored))
    return spark.createDataFrame(report, "feed string, run int, payloads bigint, appended bigint, stored bigint")


def weather_store_retype(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather store copied with corrected types; rejects listed."""
    run = new_run_dir(spark, "weather-retype")
    typed, rejects = hv.retype_weather_store(read_table(spark, base_dir, "weather_docs"))
    typed.write.parquet(f"{run}/weather_obs")
    rejects.write.parquet(f"{run}/rejects")
    return spark.read.parquet(f"{run}/weather_obs")


def air_metadata_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """The PM2.5 store with lost site ids and names repaired."""
    run = new_run_dir(spark, "air-backfill")
    names = air_site_names(read_table(spark, base_dir, "air_site_lists"))
    repaired, errors = hv.backfill_site_metadata(read_table(spark, base_dir, "air_docs"), names)
    repaired.write.parquet(f"{run}/air_obs")
    errors.write.parquet(f"{run}/errors")
    return spark.read.parquet(f"{run}/air_obs")


# Reference SQL (DuckDB): each load is the first arrival per id among the
# readable candidates, minus the ids already stored.

def _reference_sql():
    from metrosense.jobs.feeds import (PM25_READINGS_SQL, STATION_CATALOGUE_SQL, TRAFFIC_OBSERVATIONS_SQL,
                                       WEATHER_OBSERVATIONS_SQL)
    from metrosense.schemas import WEATHER_FIELDS
    weather = f"""
WITH o AS ({WEATHER_OBSERVATIONS_SQL}),
raw AS (SELECT payload_id, CAST(i AS INTEGER) AS position,
               json_extract_string(body, '$.observations.data[' || i || '].aifstime_utc') AS t
        FROM weather_payloads, range(CAST(json_array_length(body, '$.observations.data') AS BIGINT)) x(i)
        WHERE body IS NOT NULL AND json_valid(body) AND json_type(body, '$.observations.data') = 'ARRAY'),
c AS (SELECT o.*, CAST(o.wmo AS VARCHAR) || '--' || raw.t AS obs_id FROM o JOIN raw USING (payload_id, position)
      WHERE o.wmo IS NOT NULL AND o.aifstime_utc IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY fetched_at, payload_id, position) AS rn FROM c)
SELECT k.obs_id, {", ".join("k." + n for n, _ in WEATHER_FIELDS)}, g.lat AS precise_lat, g.lon AS precise_lon
FROM k LEFT JOIN ({STATION_CATALOGUE_SQL}) g ON g.wmo = k.wmo
WHERE k.rn = 1 AND k.obs_id NOT IN (SELECT obs_id FROM weather_docs)
"""
    air = f"""
WITH r AS ({PM25_READINGS_SQL}),
c AS (SELECT r.*, p.fetched_at FROM r JOIN air_payloads p USING (payload_id)
      WHERE r.since IS NOT NULL AND r.until IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY fetched_at, payload_id) AS rn FROM c)
SELECT obs_id, site_id, site_name, latitude, longitude, averageValue, unit, since, until, confidence, totalSample,
       healthAdvice FROM k WHERE rn = 1 AND obs_id NOT IN (SELECT obs_id FROM air_docs)
"""
    traffic = f"""
WITH o AS ({TRAFFIC_OBSERVATIONS_SQL}),
c AS (SELECT o.*, p.fetched_at FROM o JOIN traffic_payloads p USING (payload_id)
      WHERE o.id IS NOT NULL AND o.obs_id IS NOT NULL AND o.publishedTime IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY fetched_at, payload_id, position) AS rn FROM c)
SELECT obs_id, freewayName, segmentName, publishedTime, condition, actualTravelTime, averageSpeed, congestionIndex,
       geometry_type, line FROM k WHERE rn = 1 AND obs_id NOT IN (SELECT obs_id FROM traffic_docs)
"""
    return weather, air, traffic


WEATHER_HARVEST_LOAD_SQL, AIR_HARVEST_LOAD_SQL, TRAFFIC_HARVEST_LOAD_SQL = _reference_sql()

AIR_METADATA_BACKFILL_SQL = """
WITH ok AS (SELECT list_id, fetched_at, body FROM air_site_lists
            WHERE json_valid(body) AND json_type(body, '$.records') = 'ARRAY'),
r AS (SELECT list_id, fetched_at, unnest(from_json(json_extract(body, '$.records'),
             '[{"siteID": "VARCHAR", "siteName": "VARCHAR"}]')) AS rec FROM ok),
s AS (SELECT rec.siteID AS sid, rec.siteName AS sname,
             row_number() OVER (PARTITION BY rec.siteID ORDER BY fetched_at DESC, list_id DESC) AS rn
      FROM r WHERE rec.siteID IS NOT NULL),
n AS (SELECT sid, sname FROM s WHERE rn = 1)
SELECT a.obs_id,
       CASE WHEN a.site_id IS NULL AND a.site_name IS NULL AND n.sid IS NOT NULL THEN n.sid ELSE a.site_id END AS site_id,
       CASE WHEN a.site_id IS NULL AND a.site_name IS NULL AND n.sid IS NOT NULL THEN n.sname ELSE a.site_name END
         AS site_name,
       a.latitude, a.longitude, a.averageValue, a.unit, a.since, a.until, a.confidence, a.totalSample, a.healthAdvice
FROM air_docs a LEFT JOIN n ON a.site_id IS NULL AND a.site_name IS NULL AND n.sid = substr(a.obs_id, 1, 36)
"""


def _retype_sql() -> str:
    from metrosense.schemas import WEATHER_FIELDS
    cols = ["obs_id"]
    for name, kind in WEATHER_FIELDS:
        if name in ("local_date_time_full", "aifstime_utc"):
            t = f"nullif(nullif({name}, '-'), '')"
            cols.append(f"CASE WHEN regexp_matches({t}, '^[0-9]{{14}}$') THEN try_strptime({t}, '%Y%m%d%H%M%S') END AS {name}")
        elif name == "rain_trace":
            cols.append(f"TRY_CAST(nullif(nullif({name}, '-'), '') AS DOUBLE) AS {name}")
        elif kind == "string":
            cols.append(f"nullif(nullif({name}, '-'), '') AS {name}")
        else:
            cols.append(name)
    cols += ["precise_lat", "precise_lon"]
    return f"SELECT {', '.join(cols)} FROM weather_docs"


WEATHER_STORE_RETYPE_SQL = _retype_sql()


def rejects_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected payloads and records per feed and reason."""
    t = lambda n: read_table(spark, base_dir, n)
    return hv.rejects_summary(t("weather_payloads"), t("station_lines"), t("air_payloads"), t("traffic_payloads"))
