"""Lasting stores: runs that go on with what earlier ones wrote, are repeated
after a stop, and leave nothing twice."""

import os

import pytest
from pyspark.sql import functions as F

from metrosense.jobs import harvest
from metrosense.operators.loads import Staging
from metrosense.operators.store import ObservationStore, load_run
from metrosense.plans import harvest as hv
from metrosense.session import shared_dir
from tests.test_harvest import _existing, _payloads


def _rows(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_runs_append_to_what_earlier_ones_left(spark, odd_dir, scratch_dir):
    first = harvest.harvest_runs(spark, odd_dir, store_dir=scratch_dir).collect()
    assert [(r["feed"], r["run"]) for r in first] == [(f, n) for f in ("weather", "air", "traffic") for n in range(1, 6)]
    for name, feed in harvest.FEEDS.items():
        mine = [r for r in first if r["feed"] == name]
        payloads, stored = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in (feed.payloads, feed.stored))
        assert sum(r["payloads"] for r in mine[:4]) == mine[4]["payloads"] == payloads.count()
        assert mine[4]["appended"] == 0 and mine[0]["stored"] == stored.count() + mine[0]["appended"]
        assert all(b["stored"] == a["stored"] + b["appended"] for a, b in zip(mine, mine[1:]))
        # the store holds the rows of one load of all payloads, and each reject once
        store = feed.open_store(spark, odd_dir, f"{scratch_dir}/{name}")
        at_once = harvest._load(spark, odd_dir, name)
        assert _rows(store.appended(), feed.columns) == _rows(at_once, feed.columns)
        rejects = spark.read.parquet(f"{scratch_dir}/{name}/rejects")
        assert rejects.count() == rejects.distinct().count()
    assert harvest.harvest_runs(spark, odd_dir, store_dir=scratch_dir).collect() == first  # a later session


def test_a_stopped_run_is_repeated_without_loss_or_repeats(spark, scratch_dir):
    store = ObservationStore(spark, f"{scratch_dir}/store", hv.TRAFFIC_STORE_SCHEMA, base=_existing(spark))
    rejects = f"{scratch_dir}/rejects"
    finish = store.log.finish
    store.log.finish = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        load_run(_payloads(spark), hv.traffic_load_plan, store, hv.traffic_date, rejects, "night")
    assert store.appended().count() == 0
    store.log.finish = finish
    assert load_run(_payloads(spark), hv.traffic_load_plan, store, hv.traffic_date, rejects, "night") == 2
    assert load_run(_payloads(spark), hv.traffic_load_plan, store, hv.traffic_date, rejects, "night") == 2
    assert store.appended().count() == 2 == store.appended("night").count()
    assert spark.read.parquet(rejects).count() == 2


def test_keys_of_the_base_are_read_by_month(spark, scratch_dir):
    base = spark.createDataFrame([("1---2024-05-01T10:00:00",), ("2---2024-07-01T10:00:00",), ("no time",)], "obs_id string")
    store = ObservationStore(spark, scratch_dir, hv.TRAFFIC_STORE_SCHEMA, base=base)
    store.index_base(hv.traffic_key_date)
    store.index_base(hv.traffic_key_date)
    batch = spark.sql("select '1---2024-05-01T10:00:00' as obs_id, timestamp_ntz'2024-05-01 10:00:00' as publishedTime")
    assert [r[0] for r in store.keys_for(batch, hv.traffic_date(batch)).collect()] == ["1---2024-05-01T10:00:00"]
    assert store.keys().count() == 3


def test_staged_copies_are_deleted(spark):
    with Staging(spark) as stage:
        staged = stage(spark.range(3).withColumn("x", F.lit("a")))
        assert staged.count() == 3
        folder = stage.folders[0]
        assert os.path.exists(folder) and folder.startswith(shared_dir(spark))
    assert not os.path.exists(folder)
