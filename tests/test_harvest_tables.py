"""The harvest load plans over the landed payload tables equal a plain
Python reading of the same rules."""

import json
import re
from datetime import datetime

import pytest

from metrosense.plans import harvest as hv
from metrosense.sources.tables import read_table


def _loads(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _compact_ok(text):
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{14}", text):
        return False
    try:
        datetime.strptime(text, "%Y%m%d%H%M%S")
        return True
    except ValueError:
        return False


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


def _rows(spark, base, table, order):
    return sorted(read_table(spark, base, table).collect(), key=lambda r: tuple(r[c] for c in order))


def test_weather_load_matches_python(spark, tables):
    sf001 = tables
    stored = {r.obs_id for r in read_table(spark, sf001, "weather_docs").select("obs_id").collect()}
    first = {}
    for p in _rows(spark, sf001, "weather_payloads", ["fetched_at", "payload_id"]):
        doc = _loads(p.body)
        data = doc.get("observations", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("observations"), dict) else None
        if not isinstance(data, list):
            continue
        for rec in data:
            if not isinstance(rec, dict):
                continue
            wmo, t = _int(rec.get("wmo")), rec.get("aifstime_utc")
            if wmo is None or not _compact_ok(t):
                continue
            first.setdefault(f"{wmo}--{t}", rec)
    expected = {k: v for k, v in first.items() if k not in stored}
    new, _ = hv.weather_load_plan(read_table(spark, sf001, "weather_payloads"),
                                  read_table(spark, sf001, "station_lines"), read_table(spark, sf001, "weather_docs"))
    got = {r.obs_id: r for r in new.collect()}
    assert set(got) == set(expected)
    for k, rec in expected.items():
        temp = rec.get("air_temp")
        assert got[k].air_temp == (temp if isinstance(temp, (int, float)) and not isinstance(temp, bool) else None)
        name = rec.get("name")
        assert got[k].name == (None if name in ("-", "") else name)


def _air_reading(doc):
    if not isinstance(doc, dict) or doc.get("siteType") != "Standard":
        return None
    params = [p for p in doc.get("parameters") or [] if isinstance(p, dict) and p.get("name") == "PM2.5"]
    if not params:
        return None
    result = None
    for series in params[0].get("timeSeriesReadings") or []:
        if series.get("timeSeriesName") != "1HR_AV":
            continue
        readings = series.get("readings") or []
        if not readings:
            continue
        if readings[0].get("totalSample") == 0:
            return result
        result = readings[0]
    return result


def _iso_ok(text):
    try:
        datetime.fromisoformat(text.replace("Z", "+00:00"))
        return isinstance(text, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", text)
    except (ValueError, AttributeError):
        return False


def test_air_load_matches_python(spark, tables):
    sf001 = tables
    stored = {r.obs_id for r in read_table(spark, sf001, "air_docs").select("obs_id").collect()}
    first = {}
    for p in _rows(spark, sf001, "air_payloads", ["fetched_at", "payload_id"]):
        r = _air_reading(_loads(p.body))
        if r is None or not _iso_ok(r.get("since")) or not _iso_ok(r.get("until")):
            continue
        first.setdefault(f"{p.site_id}--{r['since']}--{r['until']}", r)
    expected = {k: v for k, v in first.items() if k not in stored}
    new, _ = hv.air_load_plan(read_table(spark, sf001, "air_payloads"), read_table(spark, sf001, "air_docs"))
    got = {r.obs_id: r for r in new.collect()}
    assert set(got) == set(expected)
    for k, r in expected.items():
        assert got[k].averageValue == r.get("averageValue") and got[k].totalSample == r.get("totalSample")


def test_traffic_load_matches_python(spark, tables):
    sf001 = tables
    stored = {r.obs_id for r in read_table(spark, sf001, "traffic_docs").select("obs_id").collect()}
    first = {}
    for p in _rows(spark, sf001, "traffic_payloads", ["fetched_at", "payload_id"]):
        doc = _loads(p.body)
        feats = doc.get("features") if isinstance(doc, dict) else None
        if not isinstance(feats, list):
            continue
        for f in feats:
            props = (f or {}).get("properties") or {}
            fid, t = props.get("id"), props.get("publishedTime")
            if fid is None or t is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", str(t)):
                continue
            first.setdefault(f"{fid}---{t}", f)
    expected = {k: v for k, v in first.items() if k not in stored}
    new, _ = hv.traffic_load_plan(read_table(spark, sf001, "traffic_payloads"), read_table(spark, sf001, "traffic_docs"))
    got = {r.obs_id: r for r in new.collect()}
    assert set(got) == set(expected)
    for k, f in expected.items():
        geom = f.get("geometry") or {}
        if geom.get("type") == "LineString":
            assert [(q.x, q.y) for q in got[k].line] == [tuple(c) for c in geom["coordinates"]]
        else:
            assert got[k].line is None
        assert got[k].congestionIndex == f["properties"].get("congestionIndex")


def test_rejects_summary_counts(spark, tables):
    from metrosense.jobs import harvest as jobs
    got = {(r.feed, r.reason): r for r in jobs.rejects_summary(spark, tables).collect()}
    for feed, table in (("weather", "weather_payloads"), ("air", "air_payloads"), ("traffic", "traffic_payloads")):
        rows = read_table(spark, tables, table).collect()
        nulls = sum(1 for r in rows if r.body is None)
        bad = sum(1 for r in rows if r.body is not None and _loads(r.body) is None)
        assert (got[(feed, "null body")].n_rejects if (feed, "null body") in got else 0) == nulls
        assert (got[(feed, "unreadable json")].n_rejects if (feed, "unreadable json") in got else 0) == bad
    weather_nulls = 0
    for p in read_table(spark, tables, "weather_payloads").collect():
        doc = _loads(p.body)
        data = doc.get("observations", {}).get("data") if isinstance(doc, dict) and isinstance(doc.get("observations"), dict) else None
        if isinstance(data, list):
            weather_nulls += sum(1 for rec in data if isinstance(rec, dict) and _int(rec.get("wmo")) is None)
    assert (got[("weather", "null wmo")].n_rejects if ("weather", "null wmo") in got else 0) == weather_nulls


def test_weather_stream_restart_equals_batch(spark, sf001, scratch_dir):
    import os
    from metrosense.operators.store import ObservationStore
    from metrosense.schemas import WEATHER_PAYLOADS
    from metrosense.streaming.harvest import payload_stream, start_harvest
    payloads = read_table(spark, sf001, "weather_payloads")
    register = read_table(spark, sf001, "station_lines")
    base = read_table(spark, sf001, "weather_docs")
    landing = os.path.join(scratch_dir, "landing")
    cut = payloads.selectExpr("percentile_approx(payload_id, 0.5)").first()[0]
    payloads.where(f"payload_id <= {cut}").coalesce(1).write.parquet(os.path.join(landing, "a"))
    store_dir, ck = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "ck")
    plan = lambda batch, keys, stage: hv.weather_load_plan(batch, register, keys, stage)

    def run():
        store = ObservationStore(spark, store_dir, hv.WEATHER_STORE_SCHEMA, base=base)
        q = start_harvest(payload_stream(spark, landing + "/*", WEATHER_PAYLOADS, "*.parquet"), plan, store,
                          hv.weather_date, os.path.join(scratch_dir, "rejects"), ck)
        q.awaitTermination()
        return store

    run()
    payloads.where(f"payload_id > {cut}").coalesce(1).write.parquet(os.path.join(landing, "b"))
    streamed_rows = [r.obs_id for r in run().appended().select("obs_id").collect()]
    streamed = set(streamed_rows)
    assert len(streamed_rows) == len(streamed)
    batch, _ = hv.weather_load_plan(payloads, register, base)
    batch_ids = [r.obs_id for r in batch.select("obs_id").collect()]
    # Every key once; the same key set as one batch over everything.
    assert len(batch_ids) == len(set(batch_ids)) and streamed == set(batch_ids)
