"""Harvest loads: landed payloads -> new rows of the observation stores.

Each ``*_load_plan`` is a pure function of a batch of payloads and the
store's existing keys (a frame, or ``ObservationStore.keys_for``, which reads
only the batch's date partitions); it returns the rows to append and the
rejects (with a reason). The parsed records are used more than once (rows,
rejects, the key probe); ``stage`` lets the caller write them once, so every
payload is parsed once. The batch jobs and the streaming jobs share these
plans, so a stream read in one micro-batch equals the batch load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrosense.functions.periods import MELBOURNE
from metrosense.functions.text import dash_to_null
from metrosense.functions.timeparse import compact_local, compact_utc, iso_instant, iso_local
from metrosense.operators.store import absent_from, first_arrivals
from metrosense.operators.summaries import local_wall_clock
from metrosense.schemas import AIR_COLUMNS, TRAFFIC_COLUMNS, WEATHER_FIELDS, WEATHER_STORE_COLUMNS
from metrosense.sources.air_feed import parsed_air_payloads, readings_of_parsed
from metrosense.sources.traffic_feed import features_of_parsed, parsed_traffic_payloads
from metrosense.sources.weather_feed import parsed_weather_payloads, records_of_parsed, station_register

REJECT_SCHEMA = "payload_id bigint, position int, reason string"

_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType()}

WEATHER_STORE_SCHEMA = T.StructType(
    [T.StructField("obs_id", T.StringType())] + [T.StructField(n, _TYPES[k]) for n, k in WEATHER_FIELDS]
    + [T.StructField("precise_lat", T.DoubleType()), T.StructField("precise_lon", T.DoubleType())])

AIR_STORE_SCHEMA = T.StructType([
    T.StructField("obs_id", T.StringType()), T.StructField("site_id", T.StringType()),
    T.StructField("site_name", T.StringType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("averageValue", T.DoubleType()),
    T.StructField("unit", T.StringType()), T.StructField("since", T.TimestampType()),
    T.StructField("until", T.TimestampType()), T.StructField("confidence", T.DoubleType()),
    T.StructField("totalSample", T.IntegerType()), T.StructField("healthAdvice", T.StringType())])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
TRAFFIC_STORE_SCHEMA = T.StructType([
    T.StructField("obs_id", T.StringType()), T.StructField("freewayName", T.StringType()),
    T.StructField("segmentName", T.StringType()), T.StructField("publishedTime", T.TimestampNTZType()),
    T.StructField("condition", T.StringType()), T.StructField("actualTravelTime", T.IntegerType()),
    T.StructField("averageSpeed", T.IntegerType()), T.StructField("congestionIndex", T.DoubleType()),
    T.StructField("geometry_type", T.StringType()), T.StructField("line", T.ArrayType(POINT))])


def _rejects(df: DataFrame, reason: Column, position: Column | None = None) -> DataFrame:
    pos = position if position is not None else F.lit(None).cast("int")
    return df.select(F.col("payload_id"), pos.alias("position"), reason.alias("reason")).where(F.col("reason").isNotNull())


# ------------------------------------------------------------------ weather

def weather_date(rows: DataFrame) -> Column:
    """Local (Melbourne) date of the observation's UTC time, which is part of
    its key; so rows with the same key share a partition."""
    return local_wall_clock(F.col("aifstime_utc"), MELBOURNE).cast("date")


def weather_key_date(key: Column) -> Column:
    """:func:`weather_date` from the key alone, which ends in the UTC time."""
    return local_wall_clock(compact_utc(F.substring_index(key, "--", -1)), MELBOURNE).cast("date")


def _identity(df: DataFrame) -> DataFrame:
    return df


def _store_keys(existing_keys, candidates: DataFrame, date: Column) -> DataFrame:
    """``existing_keys`` is a keys frame, or a function of the candidates and
    their partition date returning the keys that could collide."""
    return existing_keys(candidates, date) if callable(existing_keys) else existing_keys


def weather_candidates(payloads: DataFrame, stage=_identity) -> tuple[DataFrame, DataFrame]:
    """Records that can be stored, with their ``obs_id``, and the rejects."""
    recs = stage(records_of_parsed(parsed_weather_payloads(payloads), keep_raw=True, keep_unread=True))
    is_record = F.col("position").isNotNull()
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(is_record & F.col("wmo").isNull(), F.lit("null wmo"))
              .when(is_record & F.col("aifstime_utc").isNull(), F.lit("unparseable aifstime_utc")))
    good = recs.where(is_record & reason.isNull()).withColumn(
        "obs_id", F.concat(F.col("wmo").cast("string"), F.lit("--"), F.col("aifstime_raw")))
    return good, _rejects(recs, reason, F.col("position"))


def with_register(rows: DataFrame, register_lines: DataFrame) -> DataFrame:
    """Add the register's coordinates; it is a bounded reference table (one row per station)."""
    reg = station_register(register_lines).select("wmo", F.col("lat").alias("precise_lat"),
                                                  F.col("lon").alias("precise_lon"))
    return rows.join(F.broadcast(reg), "wmo", "left")


def weather_load_plan(payloads: DataFrame, register_lines: DataFrame,
                      existing_keys: DataFrame, stage=_identity) -> tuple[DataFrame, DataFrame]:
    good, rejects = weather_candidates(payloads, stage)
    values = [n for n, _ in WEATHER_FIELDS]
    first = first_arrivals(good, "obs_id", ["fetched_at", "payload_id", "position"], values)
    new = absent_from(first, _store_keys(existing_keys, good, weather_date(good)), "obs_id")
    return with_register(new, register_lines).select(*WEATHER_STORE_COLUMNS), rejects


# ---------------------------------------------------------------------- air

def air_date(rows: DataFrame) -> Column:
    """UTC date of the reading's start."""
    return local_wall_clock(F.col("since"), "UTC").cast("date")


def air_key_date(key: Column) -> Column:
    """:func:`air_date` from the key alone, which ends in the two times."""
    start = F.substring_index(F.substring_index(key, "--", -2), "--", 1)
    return local_wall_clock(iso_instant(start), "UTC").cast("date")


def air_load_plan(payloads: DataFrame, existing_keys: DataFrame, stage=_identity) -> tuple[DataFrame, DataFrame]:
    parsed = stage(parsed_air_payloads(payloads))
    readings = readings_of_parsed(parsed)
    bad_time = F.when(F.col("since").isNull() | F.col("until").isNull(), F.lit("unparseable since or until"))
    no_position = F.lit(None).cast("int").alias("position")
    rejects = (parsed.where(F.col("reason").isNotNull()).select("payload_id", no_position, "reason")
               .unionByName(parsed.where(F.col("reason").isNull() & F.col("r").isNull()).select(
                   "payload_id", no_position, F.lit("no current hourly PM2.5 reading").alias("reason")))
               .unionByName(_rejects(readings, bad_time)))
    good = readings.where(bad_time.isNull())
    values = [c for c in AIR_COLUMNS if c != "obs_id"]
    first = first_arrivals(good, "obs_id", ["fetched_at", "payload_id"], values)
    new = absent_from(first, _store_keys(existing_keys, good, air_date(good)), "obs_id").select(*AIR_COLUMNS)
    return new, rejects


# ------------------------------------------------------------------ traffic

def traffic_date(rows: DataFrame) -> Column:
    return F.col("publishedTime").cast("date")


def traffic_key_date(key: Column) -> Column:
    """:func:`traffic_date` from the key alone, which ends in the published time."""
    return iso_local(F.substring_index(key, "---", -1)).cast("date")


def traffic_candidates(payloads: DataFrame, stage=_identity) -> tuple[DataFrame, DataFrame]:
    """Features that can be stored, and the rejects."""
    feats = stage(features_of_parsed(parsed_traffic_payloads(payloads), keep_unread=True))
    is_feature = F.col("position").isNotNull()
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(is_feature & F.col("id").isNull(), F.lit("null id"))
              .when(is_feature & F.col("published_raw").isNull(), F.lit("null publishedTime"))
              .when(is_feature & F.col("publishedTime").isNull(), F.lit("unparseable publishedTime")))
    return feats.where(is_feature & reason.isNull()), _rejects(feats, reason, F.col("position"))


def traffic_load_plan(payloads: DataFrame, existing_keys: DataFrame,
                      stage=_identity) -> tuple[DataFrame, DataFrame]:
    good, rejects = traffic_candidates(payloads, stage)
    values = [c for c in TRAFFIC_COLUMNS if c != "obs_id"]
    first = first_arrivals(good, "obs_id", ["fetched_at", "payload_id", "position"], values)
    new = absent_from(first, _store_keys(existing_keys, good, traffic_date(good)), "obs_id").select(*TRAFFIC_COLUMNS)
    return new, rejects


# ------------------------------------------------------------ repair steps

def retype_weather_store(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored weather rows with corrected types, and (obs_id, column) for
    every value that could not be converted (it becomes null)."""
    cols, failures = [F.col("obs_id")], []
    for name, kind in WEATHER_FIELDS + [("precise_lat", "double"), ("precise_lon", "double")]:
        src = F.col(name)
        stype = dict((f.name, f.dataType) for f in docs.schema.fields)[name]
        if isinstance(stype, T.StringType):
            text = dash_to_null(src)
            if kind == "timestamp_ntz":
                value = compact_local(text)
            elif kind == "timestamp":
                value = compact_utc(text)
            elif kind == "string":
                value = text
            else:
                value = text.try_cast(kind)
            failed = text.isNotNull() & value.isNull()
        else:
            value = src.cast(kind)
            failed = src.isNotNull() & value.isNull()
        cols.append(value.alias(name))
        failures.append(F.when(failed, F.lit(name)))
    typed = docs.select(*cols)
    rejects = docs.select("obs_id", F.explode(F.filter(F.array(*failures), lambda c: c.isNotNull())).alias("column"))
    return typed, rejects


def backfill_site_metadata(air: DataFrame, site_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fill site id and name of rows that lost both, from the record id's
    first 36 characters and the site list; unknown ids stay as they were
    and are listed as errors."""
    missing = F.col("site_id").isNull() & F.col("site_name").isNull()
    cand = F.substring("obs_id", 1, 36)
    names = site_names.select(F.col("site_id").alias("_cid"), F.col("site_name").alias("_cname"),
                              F.lit(True).alias("_known"))
    j = air.withColumn("_cid", F.when(missing, cand)).join(names, "_cid", "left")
    # The flag is fixed before either column changes.
    j = j.withColumn("_fix", F.col("_cid").isNotNull() & F.col("_known").isNotNull())
    fixed = (j.withColumn("site_id", F.when(F.col("_fix"), F.col("_cid")).otherwise(F.col("site_id")))
             .withColumn("site_name", F.when(F.col("_fix"), F.col("_cname")).otherwise(F.col("site_name"))))
    repaired = fixed.select(*air.columns)
    errors = (j.where(F.col("_cid").isNotNull() & F.col("_known").isNull())
              .select("obs_id", F.col("_cid").alias("candidate_site_id")))
    return repaired, errors


def rejects_summary(weather_payloads: DataFrame, register_lines: DataFrame, air_payloads: DataFrame,
                    traffic_payloads: DataFrame) -> DataFrame:
    """Rejected payloads and records per feed and reason, with how many
    payloads they came from: the quality view of the landed feeds."""
    none = weather_payloads.sparkSession.createDataFrame([], "obs_id string")
    parts = [("weather", weather_load_plan(weather_payloads, register_lines, none)[1]),
             ("air", air_load_plan(air_payloads, none)[1]),
             ("traffic", traffic_load_plan(traffic_payloads, none)[1])]
    out = None
    for feed, rej in parts:
        g = rej.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rejects"),
                                      F.count_distinct("payload_id").alias("n_payloads"))
        g = g.select(F.lit(feed).alias("feed"), "reason", "n_rejects", "n_payloads")
        out = g if out is None else out.unionByName(g)
    return out
