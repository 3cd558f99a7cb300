"""Inputs at the edges of the rules: folder tables as streams, second 60,
periods without a year, few stations, ids by site."""

import os

import pytest
from pyspark.sql import functions as F

from metrosense.functions.periods import Period
from metrosense.functions.timeparse import compact_local, compact_utc, iso_local
from metrosense.jobs import harvest
from metrosense.operators import filters, stats
from metrosense.plans.profile import CSV_OPTIONS
from metrosense.sources.census import vehicle_census
from metrosense.sources.tables import read_table


@pytest.mark.parametrize("feed", ["weather", "air", "traffic"])
def test_a_stream_reads_a_table_stored_as_a_folder(spark, sf0001, scratch_dir, feed):
    for name in os.listdir(sf0001):
        if name.startswith((feed, "station_lines")) and not name.startswith(f"{feed}_payloads"):
            os.symlink(os.path.join(sf0001, name), os.path.join(scratch_dir, name))
    read_table(spark, sf0001, f"{feed}_payloads").repartition(3).write.parquet(f"{scratch_dir}/{feed}_payloads.parquet")
    loaded = getattr(harvest, f"{feed}_harvest_load")(spark, scratch_dir).select("obs_id")
    streamed = getattr(harvest, f"{feed}_harvest_stream")(spark, scratch_dir).select("obs_id")
    assert loaded.count() == streamed.count() > 0 and loaded.exceptAll(streamed).isEmpty()


def test_a_stream_without_its_table_fails(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        harvest.traffic_harvest_stream(spark, scratch_dir)


def test_second_60_is_unparseable(spark):
    row = spark.range(1).select(compact_local(F.lit("20240407120060")), compact_utc(F.lit("20240407120060")),
                                iso_local(F.lit("2024-04-07T12:00:60")), compact_local(F.lit("20240407120059"))).first()
    assert row[:3] == (None, None, None) and row[3] is not None


def test_no_year_keeps_every_row(spark):
    docs = spark.createDataFrame([("a", 1, "n", t, 1.0, 1.0) for t in ("20240407120000", "-", None)],
                                 "obs_id string, wmo int, name string, local_date_time_full string, air_temp double, wind_spd_kmh double")
    assert filters.weather_period_filter(docs, Period()).count() == 3


def test_few_stations_make_few_clusters(spark):
    points = spark.createDataFrame([("a", 1.0, 2.0), ("b", 1.0, 2.0)], "s string, latitude double, longitude double")
    assert [r.cluster for r in stats.kmeans_fixed_point(points)[0].collect()] == [0, 0]
    assert stats.kmeans_fixed_point(points.limit(0))[0].count() == 0


def test_census_codes_lose_all_outer_white_space(spark):
    records = spark.createDataFrame([(1, '{" sa2_code_2021": "\\t201 \\n", " total_dwellings": 5}')], "record_id bigint, body string")
    assert vehicle_census(records).first().sa2_code == "201"


def test_csv_keeps_text_as_it_is(spark, scratch_dir):
    rows = [(1, "  outer "), (2, ""), (3, None), (4, 'a "quoted"\nline, two')]
    spark.createDataFrame(rows, "n int, t string").write.options(**CSV_OPTIONS).csv(f"{scratch_dir}/csv")
    back = spark.read.schema("n int, t string").options(**CSV_OPTIONS, multiLine=True).csv(f"{scratch_dir}/csv")
    assert sorted(map(tuple, back.collect())) == rows
