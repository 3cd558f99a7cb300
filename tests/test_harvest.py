import json
import os
import tempfile
from datetime import datetime


from metrosense.operators.store import ObservationStore
from metrosense.plans import harvest as hv
from metrosense.schemas import TRAFFIC_COLUMNS, TRAFFIC_PAYLOADS
from metrosense.streaming.harvest import payload_stream, start_harvest


def _collection(features):
    return json.dumps({"type": "FeatureCollection", "features": features})


def _feature(fid, t, index, name="Made Up Fwy"):
    return {"type": "Feature", "properties": {"id": fid, "freewayName": name, "segmentName": "A to B",
                                              "publishedTime": t, "congestionIndex": index, "actualTravelTime": 90},
            "geometry": {"type": "LineString", "coordinates": [[144.9, -37.8], [144.95, -37.85]]}}


def _payloads(spark):
    # Made-up feed collections: a repeat within one collection, a later copy
    # with a corrected value, an id already stored, a feature without an id.
    return spark.createDataFrame([
        (1, datetime(2024, 5, 1, 0, 0), _collection([_feature("1", "2024-05-01T10:00:00", 1.0),
                                                     _feature("1", "2024-05-01T10:00:00", 1.0),
                                                     _feature("2", "2024-05-01T10:00:00", 0.5)])),
        (2, datetime(2024, 5, 1, 0, 5), _collection([_feature("2", "2024-05-01T10:00:00", 9.0),
                                                     _feature("3", "2024-05-02T10:00:00", 0.0),
                                                     _feature(None, "2024-05-02T10:00:00", 0.0)])),
        (3, datetime(2024, 5, 1, 0, 9), '{"type": "FeatureCollection", "features": [{"type": '),
    ], TRAFFIC_PAYLOADS)


def _existing(spark):
    return spark.createDataFrame([("3---2024-05-02T10:00:00",)], "obs_id string")


def test_batch_load_first_arrival_and_replay(spark, scratch_dir):
    store = ObservationStore(spark, os.path.join(scratch_dir, "store"), hv.TRAFFIC_STORE_SCHEMA, base=_existing(spark))
    new, rejects = hv.traffic_load_plan(_payloads(spark), store.keys())
    store.append(new, hv.traffic_date(new))
    got = {r.obs_id: r.congestionIndex for r in store.appended().collect()}
    assert got == {"1---2024-05-01T10:00:00": 1.0, "2---2024-05-01T10:00:00": 0.5}
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["null id", "unreadable json"]
    again, _ = hv.traffic_load_plan(_payloads(spark), store.keys())
    assert again.count() == 0
    dates = {r.obs_date for r in store.appended().select("obs_date").collect()}
    assert dates == {datetime(2024, 5, 1).date()}


def test_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "landing")
    payloads = _payloads(spark)
    payloads.where("payload_id = 1").coalesce(1).write.parquet(os.path.join(src, "part=1"))
    base = _existing(spark)

    def run(store_dir, checkpoint):
        store = ObservationStore(spark, store_dir, hv.TRAFFIC_STORE_SCHEMA, base=base)
        stream = payload_stream(spark, src + "/*", TRAFFIC_PAYLOADS, "*.parquet", max_files_per_trigger=1)
        q = start_harvest(stream, hv.traffic_load_plan, store, hv.traffic_date,
                          os.path.join(store_dir, "_rejects"), checkpoint)
        q.awaitTermination()
        return store

    store_dir, ck = os.path.join(scratch_dir, "stream_store"), os.path.join(scratch_dir, "ck")
    run(store_dir, ck)
    first = store_dir and ObservationStore(spark, store_dir, hv.TRAFFIC_STORE_SCHEMA).appended().count()
    assert first == 2
    # More payloads land; the restarted stream reads only those.
    payloads.where("payload_id > 1").coalesce(1).write.parquet(os.path.join(src, "part=2"))
    store = run(store_dir, ck)
    rows = store.appended().select(*TRAFFIC_COLUMNS).collect()
    assert sorted(r.obs_id for r in rows) == ["1---2024-05-01T10:00:00", "2---2024-05-01T10:00:00"]
    # One micro-batch over everything equals the batch load.
    batch_store = ObservationStore(spark, os.path.join(scratch_dir, "batch"), hv.TRAFFIC_STORE_SCHEMA, base=base)
    new, _ = hv.traffic_load_plan(payloads, batch_store.keys())
    assert sorted(map(tuple, new.collect())) == sorted(map(tuple, rows))


def test_retype_rejects_failed_conversions(spark):
    from metrosense.schemas import WEATHER_FIELDS
    cols = ", ".join(f"{n} {'string' if n in ('local_date_time_full', 'aifstime_utc', 'rain_trace') else k}"
                     for n, k in WEATHER_FIELDS)
    schema = f"obs_id string, {cols}, precise_lat double, precise_lon double"
    names = [f.split()[0] for f in schema.split(", ")]
    # Made-up stored rows: one clean, one with '-' and unparseable texts.
    base = {n: None for n in names}
    good = dict(base, obs_id="a", wmo=1, local_date_time_full="20240501100000", aifstime_utc="20240501000000",
                rain_trace="0.2", cloud="-")
    bad = dict(base, obs_id="b", wmo=1, local_date_time_full="-", aifstime_utc="2024xx", rain_trace="trace")
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in (good, bad)], schema)
    typed, rejects = hv.retype_weather_store(df)
    rows = {r.obs_id: r for r in typed.collect()}
    assert rows["a"].rain_trace == 0.2 and rows["a"].cloud is None
    assert rows["a"].local_date_time_full == datetime(2024, 5, 1, 10)
    assert rows["b"].local_date_time_full is None and rows["b"].rain_trace is None
    assert sorted((r.obs_id, r.column) for r in rejects.collect()) == [("b", "aifstime_utc"), ("b", "rain_trace")]


def test_backfill_site_metadata(spark):
    sid = "0" * 35 + "1"
    air = spark.createDataFrame([
        (f"{sid}--t1--t2", None, None), (f"{'9' * 36}--t1--t2", None, None), (f"{sid}--t3--t4", sid, None),
    ], "obs_id string, site_id string, site_name string")
    names = spark.createDataFrame([(sid, "Made Up Site")], "site_id string, site_name string")
    repaired, errors = hv.backfill_site_metadata(air, names)
    got = {r.obs_id: (r.site_id, r.site_name) for r in repaired.collect()}
    assert got[f"{sid}--t1--t2"] == (sid, "Made Up Site")
    assert got[f"{'9' * 36}--t1--t2"] == (None, None)
    assert got[f"{sid}--t3--t4"] == (sid, None)
    assert [r.obs_id for r in errors.collect()] == [f"{'9' * 36}--t1--t2"]


def test_keys_for_reads_only_batch_dates(spark, scratch_dir):
    store = ObservationStore(spark, os.path.join(scratch_dir, "pruned"), hv.TRAFFIC_STORE_SCHEMA)
    new, _ = hv.traffic_load_plan(_payloads(spark), store.keys())
    store.append(new, hv.traffic_date(new))
    # Made-up candidate with a key already stored on 2024-05-01.
    cand = spark.createDataFrame([("1---2024-05-01T10:00:00", datetime(2024, 5, 1, 10))],
                                 "obs_id string, publishedTime timestamp_ntz")
    keys = store.keys_for(cand, hv.traffic_date(cand))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = keys._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(obs_date" in plan and "2024-05-01" in plan
    assert sorted(r.obs_id for r in keys.collect()) == ["1---2024-05-01T10:00:00", "2---2024-05-01T10:00:00"]
    assert store.keys_for(cand.where("false"), hv.traffic_date(cand)).count() == 0


from hypothesis import given, settings
from hypothesis import strategies as st


@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 3), st.floats(0, 5, allow_nan=False)),
                min_size=1, max_size=12),
       st.randoms(use_true_random=False))
@settings(max_examples=6, deadline=None)
def test_load_ignores_order_and_replays(spark, feats, rnd):
    # Made-up collections: (payload, feature id, index); ids repeat across payloads.
    by_payload = {}
    for pid, fid, idx in feats:
        by_payload.setdefault(pid, []).append(_feature(str(fid), "2024-05-01T10:00:00", idx))
    rows = [(pid, datetime(2024, 5, 1, 0, pid % 3), _collection(fs)) for pid, fs in by_payload.items()]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = spark.createDataFrame(rows, TRAFFIC_PAYLOADS)
    b = spark.createDataFrame(shuffled, TRAFFIC_PAYLOADS).repartition(3)
    none = spark.createDataFrame([], "obs_id string")
    first, _ = hv.traffic_load_plan(a, none)
    second, _ = hv.traffic_load_plan(b, none)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    store = ObservationStore(spark, tempfile.mkdtemp(prefix="metrosense-prop-"), hv.TRAFFIC_STORE_SCHEMA)
    new, _ = hv.traffic_load_plan(a, store.keys())
    store.append(new, hv.traffic_date(new))
    again, _ = hv.traffic_load_plan(b, store.keys_for)
    assert again.count() == 0
