"""Freeway feed: landed GeoJSON feature collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrosense.functions.geo import coordinate_pairs, pairs_are_line, pairs_to_line
from metrosense.functions.text import whole_number
from metrosense.functions.timeparse import iso_local
from metrosense.schemas import JSON_OPTIONS, TRAFFIC_FEATURE, TRAFFIC_PAYLOAD_SCHEMA


def _payload_reason() -> Column:
    return (F.when(F.col("body").isNull(), F.lit("null body"))
            .when(F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull(), F.lit("unreadable json"))
            .when(F.col("doc.features").isNull(), F.lit("no features array")))


def _parsed(payloads: DataFrame) -> DataFrame:
    return payloads.select("payload_id", "fetched_at", "body",
                           F.from_json("body", TRAFFIC_PAYLOAD_SCHEMA, JSON_OPTIONS).alias("doc"))


def parsed_traffic_payloads(payloads: DataFrame) -> DataFrame:
    """Each collection parsed once: ``reason`` (null when readable) and its
    ``features``."""
    return _parsed(payloads).select("payload_id", "fetched_at", _payload_reason().alias("reason"),
                                            F.col("doc.features").alias("features"))


def features_of_parsed(parsed: DataFrame, keep_unread: bool = False) -> DataFrame:
    """One row per feature of :func:`parsed_traffic_payloads`. ``keep_unread``
    keeps a row without position for each payload without features, and the column ``reason``."""
    kept = ["payload_id", "fetched_at"] + ["reason"] * keep_unread
    explode = F.posexplode_outer if keep_unread else F.posexplode
    feats = parsed.select(*kept, explode(F.when(F.col("reason").isNull(), F.col("features"))).alias("position", "text"))
    feats = feats.select(*kept, "position", F.from_json("text", TRAFFIC_FEATURE).alias("f"))
    p = F.col("f.properties")
    gtype = F.col("f.geometry.type")
    # The coordinates are parsed in their own projection: the check and the
    # conversion below both use the parse, so it is not inlined twice.
    feats = feats.select(
        *kept, F.col("position").cast("int").alias("position"),
        p["id"].alias("id"),
        F.concat(p["id"], F.lit("---"), p["publishedTime"]).alias("obs_id"),
        p["freewayName"].alias("freewayName"), p["segmentName"].alias("segmentName"),
        iso_local(p["publishedTime"]).alias("publishedTime"),
        p["condition"].alias("condition"), whole_number(p["actualTravelTime"]).alias("actualTravelTime"),
        whole_number(p["averageSpeed"]).alias("averageSpeed"), p["congestionIndex"].try_cast("double").alias("congestionIndex"),
        gtype.alias("geometry_type"),
        F.when(gtype == "LineString", coordinate_pairs(F.col("f.geometry.coordinates"))).alias("_pairs"),
        p["publishedTime"].alias("published_raw"))
    line = F.when(pairs_are_line(F.col("_pairs")), pairs_to_line(F.col("_pairs")))
    keep = [c for c in feats.columns if c not in ("_pairs", "published_raw")]
    return feats.select(*keep, line.alias("line"), "published_raw")


def traffic_features(payloads: DataFrame) -> DataFrame:
    """One row per feature of every readable collection, with 0-based
    ``position``; the line is kept only for LineString geometry."""
    return features_of_parsed(parsed_traffic_payloads(payloads))


def traffic_payload_rejects(payloads: DataFrame) -> DataFrame:
    return (_parsed(payloads).select("payload_id", _payload_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))
