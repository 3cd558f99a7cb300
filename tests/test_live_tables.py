"""Tables that follow the feeds: any order of arrival, restarts and repeated runs."""

import itertools
import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from metrosense.functions.periods import Period
from metrosense.jobs import harvest, live
from metrosense.operators import summaries
from metrosense.plans import live as plans
from metrosense.schemas import TRAFFIC_PAYLOADS, WEATHER_STORE_COLUMNS


def _collection(*features):
    """A made-up feed collection of (id, published time, speed)."""
    return json.dumps({"features": [{"properties": {"id": i, "publishedTime": t, "averageSpeed": v}} for i, t, v in features]})


def test_the_state_published_last_counts_in_any_order(spark, tmp_path):
    ten, eleven = "2024-05-01T10:00:00", "2024-05-01T11:00:00"
    rows = [(1, datetime(2024, 5, 1, 1), _collection(("a", eleven, 70), ("b", ten, 50), (None, ten, 1))),
            (2, datetime(2024, 5, 1, 2), _collection(("a", ten, 10), ("b", ten, None), ("b", ten, 60))),
            (3, datetime(2024, 5, 1, 2), _collection(("b", ten, None)))]
    want = {("a", 70), ("b", None)}
    for n, order in enumerate(itertools.permutations(rows)):
        table = plans.traffic_states(spark, f"{tmp_path}/{n}")
        for run, row in enumerate(order[:2]):
            plans.update_traffic_states(table, spark.createDataFrame([row], TRAFFIC_PAYLOADS), str(run), f"{tmp_path}/{n}-rejects")
        later = plans.traffic_states(spark, f"{tmp_path}/{n}")  # another session goes on
        for run in ("1", "2"):  # the first of them was done before
            plans.update_traffic_states(later, spark.createDataFrame([order[2]], TRAFFIC_PAYLOADS), run, f"{tmp_path}/{n}-rejects")
        assert {(r["id"], r["averageSpeed"]) for r in later.current().collect()} == want
        if n == 1:
            break


@pytest.mark.parametrize("table", ["sf0001", "odd_dir"])
def test_current_traffic_equals_a_ranking_of_all_features(spark, request, tmp_path, table):
    base = request.getfixturevalue(table)
    got = live.current_traffic_stream(spark, base, str(tmp_path)).collect()
    from metrosense.sources.traffic_feed import traffic_features
    every = traffic_features(spark.read.parquet(f"{base}/traffic_payloads.parquet")).where("obs_id is not null and publishedTime is not null")
    rows = sorted(every.collect(), key=lambda r: (r["publishedTime"], r["fetched_at"], r["payload_id"], r["position"]))
    last = {r["id"]: tuple(r[c] for c in plans.STATE_COLUMNS) for r in rows}
    assert sorted(map(tuple, got), key=str) == sorted(last.values(), key=str)
    assert sorted(live.current_traffic_stream(spark, base, str(tmp_path)).collect(), key=str) == sorted(got, key=str)


def test_the_last_fetched_version_replaces_the_stored_one(spark, sf0001, tmp_path):
    first = {r["obs_id"]: r for r in live.weather_store_merge(spark, sf0001, str(tmp_path)).collect()}
    stored = {r["obs_id"]: r for r in harvest.weather_store_retype(spark, sf0001).collect()}
    from metrosense.plans.harvest import weather_candidates
    good = weather_candidates(spark.read.parquet(f"{sf0001}/weather_payloads.parquet"))[0].collect()
    last = {r["obs_id"]: r for r in sorted(good, key=lambda r: (r["fetched_at"], r["payload_id"], r["position"]))}
    assert set(first) == set(stored) | set(last)
    for key, row in first.items():
        source = last.get(key) or stored[key]
        assert all(row[c] == source[c] for c in WEATHER_STORE_COLUMNS if not c.startswith("precise"))
        assert row["change"] == ("kept" if key not in last else "updated" if key in stored else "new")
    again = {r["obs_id"]: r for r in live.weather_store_merge(spark, sf0001, str(tmp_path), run="2").collect()}
    assert {k: r[:-1] for k, r in again.items()} == {k: r[:-1] for k, r in first.items()}
    assert {r["change"] for k, r in again.items() if k in last} == {"updated"}
    assert {r["change"] for k, r in again.items() if k not in last} == {"kept"}


def test_a_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    part = F.substring("id", 1, 1)
    from metrosense.operators.keyed import KeyedTable
    table = KeyedTable(spark, str(tmp_path), "id string, n bigint", part)
    add = lambda stored, changes: stored.unionByName(changes).groupBy("id").agg(F.sum("n").alias("n"))
    frame = lambda *ids: spark.createDataFrame([(i, 1) for i in ids], "id string, n bigint")
    table.merge("first", frame("a1", "a2", "b1"), add)
    held = table.parts()
    table.merge("second", frame("b1", "c1"), add)
    table.merge("second", frame("b1", "c1"), add)
    assert table.parts()["a"] == held["a"] and table.parts()["b"] != held["b"]
    log, table.log.finish = table.log.finish, lambda *_, **__: (_ for _ in ()).throw(RuntimeError("stopped"))
    with pytest.raises(RuntimeError):
        table.merge("third", frame("a1"), add)
    table.log.finish = log
    assert {tuple(r) for r in table.current().collect()} == {("a1", 1), ("a2", 1), ("b1", 2), ("c1", 1)}
    table.merge("third", frame("a1"), add)
    assert {tuple(r) for r in table.current().collect()} == {("a1", 2), ("a2", 1), ("b1", 2), ("c1", 1)}


def test_hour_totals_answer_the_summaries(spark, sf0001, tmp_path):
    totals = live.station_hour_totals(spark, sf0001, str(tmp_path)).cache()
    assert totals.count() == totals.select("measure", "station_id", "hour_start").distinct().count()
    stores = {}
    for name, time, shape in (("weather", "local_date_time_full", "yyyyMMddHHmmss"), ("air", "since", None)):
        feed = harvest.FEEDS[name]
        base = spark.read.parquet(f"{sf0001}/{feed.stored}.parquet")
        new = feed.open_store(spark, sf0001, f"{tmp_path}/{name}").appended()
        text = F.date_format(time, shape) if shape else F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'")
        stores[name] = base.select(*WANTED[name]).unionByName(new.withColumn(time, text).select(*WANTED[name]))

    def same(a, b):
        a, b = (sorted(map(tuple, rows.collect()), key=str) for rows in (a, b))
        assert len(a) == len(b) > 0
        for x, y in zip(a, b):
            assert all(p == q or p == pytest.approx(q, rel=1e-9) for p, q in zip(x, y))

    for period in (Period(2024), Period(2024, 5), Period(2024, 10, 6), Period(2024, 4, 7, 2)):
        same(plans.weather_summary_of_totals(totals, period), summaries.weather_summary(stores["weather"], period))
        same(plans.pm25_summary_of_totals(totals, period), summaries.pm25_summary(stores["air"], period))
    with pytest.raises(ValueError):
        plans.weather_summary_of_totals(totals, Period(2024, 5, 1, 1, 1))


WANTED = {"weather": ["wmo", "local_date_time_full", "air_temp", "wind_spd_kmh"], "air": ["site_id", "since", "averageValue"]}
