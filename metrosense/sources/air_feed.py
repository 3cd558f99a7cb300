"""Air-quality feed: fetched site lists and per-site detail payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrosense.functions.text import whole_number
from metrosense.functions.timeparse import iso_instant
from metrosense.schemas import AIR_PARAMETER, AIR_PAYLOAD_SCHEMA, AIR_SERIES, AIR_SITE_LIST_SCHEMA, JSON_OPTIONS


def air_site_names(site_lists: DataFrame) -> DataFrame:
    """One row per site id over all readable lists, named as in the latest
    fetched list that contains it (larger ``list_id`` on ties)."""
    doc = F.from_json("body", AIR_SITE_LIST_SCHEMA, JSON_OPTIONS)
    lists = (site_lists.select("list_id", "fetched_at", doc.alias("doc"))
             .where(F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
                    & F.col("doc.records").isNotNull()))
    recs = lists.select("list_id", "fetched_at", F.explode("doc.records").alias("r"))
    recs = recs.select(F.col("r.siteID").alias("site_id"), F.col("r.siteName").alias("site_name"),
                       "list_id", "fetched_at").where(F.col("site_id").isNotNull())
    latest = recs.groupBy("site_id").agg(
        F.max_by(F.struct("site_name", "list_id"), F.struct("fetched_at", "list_id")).alias("b"))
    return latest.select("site_id", "b.site_name", "b.list_id")


def _payload_reason() -> Column:
    return (F.when(F.col("body").isNull(), F.lit("null body"))
            .when(F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull(), F.lit("unreadable json")))


def _current_reading(doc: Column) -> Column:
    """The site's current hourly PM2.5 reading, or null.

    Only ``Standard`` sites count. Within the first ``PM2.5`` parameter, the
    ``1HR_AV`` series are walked in order taking each one's first reading;
    the walk stops at a first reading with ``totalSample`` 0, and the last
    reading taken is the result."""
    parameters = F.transform(doc["parameters"], lambda p: F.from_json(p, AIR_PARAMETER))
    pm25 = F.get(F.filter(parameters, lambda p: p["name"] == "PM2.5"), 0)
    hourly = F.filter(F.transform(pm25["timeSeriesReadings"], lambda s: F.from_json(s, AIR_SERIES)),
                      lambda s: s["timeSeriesName"] == "1HR_AV")
    firsts = F.filter(F.transform(hourly, lambda s: F.get(s["readings"], 0)), lambda r: r.isNotNull())
    stop = F.array_position(F.transform(firsts, lambda r: F.coalesce(whole_number(r["totalSample"]) == 0, F.lit(False))), True)
    last_taken = (F.when(stop == 0, F.element_at(firsts, -1))
                  .when(stop > 1, F.element_at(firsts, (stop - 1).cast("int"))))
    return F.when((doc["siteType"] == "Standard") & (F.size(firsts) > 0), last_taken)


def parsed_air_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload parsed once: ``reason`` (null when readable), site name,
    coordinates and ``r``, its current reading (null when none)."""
    doc = F.from_json("body", AIR_PAYLOAD_SCHEMA, JSON_OPTIONS)
    parsed = payloads.select("payload_id", "site_id", "fetched_at", "body", doc.alias("doc"))
    return parsed.select("payload_id", "site_id", "fetched_at", _payload_reason().alias("reason"),
                         F.col("doc.siteName").alias("site_name"),
                         F.get(F.col("doc.geometry.coordinates"), 0).alias("latitude"),
                         F.get(F.col("doc.geometry.coordinates"), 1).alias("longitude"),
                         _current_reading(F.col("doc")).alias("r"))


def readings_of_parsed(parsed: DataFrame) -> DataFrame:
    rows = parsed.where(F.col("reason").isNull() & F.col("r").isNotNull())
    return rows.select(
        "payload_id", "fetched_at",
        F.concat(F.col("site_id"), F.lit("--"), F.col("r.since"), F.lit("--"), F.col("r.until")).alias("obs_id"),
        "site_id", "site_name", "latitude", "longitude",
        F.col("r.averageValue").try_cast("double").alias("averageValue"), F.col("r.unit").alias("unit"),
        iso_instant(F.col("r.since")).alias("since"), iso_instant(F.col("r.until")).alias("until"),
        F.col("r.confidence").try_cast("double").alias("confidence"), whole_number(F.col("r.totalSample")).alias("totalSample"),
        F.col("r.healthAdvice").alias("healthAdvice"),
        F.col("r.since").alias("since_raw"), F.col("r.until").alias("until_raw"))


def air_readings(payloads: DataFrame) -> DataFrame:
    """At most one reading per readable payload (see :func:`_current_reading`),
    with the site's name and coordinates; ``since_raw``/``until_raw`` keep the
    original texts that form the observation id."""
    return readings_of_parsed(parsed_air_payloads(payloads))


def air_payload_rejects(payloads: DataFrame) -> DataFrame:
    return (parsed_air_payloads(payloads).select("payload_id", "reason")
            .where(F.col("reason").isNotNull()))
