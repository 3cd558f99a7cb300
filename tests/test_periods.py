from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from metrosense.functions.periods import Period, local_to_utc, zoned_bounds
from metrosense.functions.timeparse import compact_local, compact_utc, iso_instant, iso_local
from metrosense.operators.filters import weather_period_filter


def test_leap_february_and_ignored_parts():
    assert Period(2024, 2).bounds() == (datetime(2024, 2, 1), datetime(2024, 3, 1))
    assert Period(2024, 2, 29).bounds() == (datetime(2024, 2, 29), datetime(2024, 3, 1))
    # A day without a month is ignored: the period is the whole year.
    assert Period(2024, None, 5).bounds() == (datetime(2024, 1, 1), datetime(2025, 1, 1))
    assert Period().bounds() is None
    assert Period(2024, 5, 1, 0).bounds() == (datetime(2024, 5, 1, 0), datetime(2024, 5, 1, 1))
    assert Period(2024, 12).echo() == (datetime(2024, 12, 1), datetime(2024, 12, 31, 23, 59, 59))


@pytest.mark.parametrize("period,part", [(Period(2024, 13), "month"), (Period(2023, 2, 29), "day"),
                                         (Period(2024, 1, 1, 24), "hour"), (Period(2024, 1, 1, 1, 60), "minute")])
def test_out_of_range_parts_name_the_part(period, part):
    with pytest.raises(ValueError, match=part):
        period.bounds()


def test_melbourne_clock_changes_read_as_standard_time():
    utc = timezone.utc
    # 25-hour local day when daylight saving ends.
    assert zoned_bounds(Period(2024, 4, 7)) == (datetime(2024, 4, 6, 13, tzinfo=utc), datetime(2024, 4, 7, 14, tzinfo=utc))
    # 23-hour local day when it starts.
    assert zoned_bounds(Period(2024, 10, 6)) == (datetime(2024, 10, 5, 14, tzinfo=utc), datetime(2024, 10, 6, 13, tzinfo=utc))
    # The repeated and the skipped 02:30 are both read as UTC+10.
    assert local_to_utc(datetime(2024, 4, 7, 2, 30)) == datetime(2024, 4, 6, 16, 30, tzinfo=utc)
    assert local_to_utc(datetime(2024, 10, 6, 2, 30)) == datetime(2024, 10, 5, 16, 30, tzinfo=utc)


def test_time_texts_parse_or_become_null(spark):
    df = spark.createDataFrame([("20240229235959", "2024-02-29T23:59:59", "2024-02-29T13:00:00Z"),
                                ("20230229000000", "2024-13-01T00:00:00", "garbage"),
                                ("-", None, "2024-02-29T13:00:00.5Z")], "c string, i string, z string")
    rows = df.select(compact_local(F.col("c")).alias("a"), compact_utc(F.col("c")).alias("b"),
                     iso_local(F.col("i")).alias("c"), iso_instant(F.col("z")).alias("d")).collect()
    assert rows[0]["a"] == datetime(2024, 2, 29, 23, 59, 59) and rows[0]["c"] == datetime(2024, 2, 29, 23, 59, 59)
    assert rows[1]["a"] is None and rows[1]["c"] is None and rows[1]["d"] is None
    assert rows[2]["a"] is None and rows[2]["c"] is None
    assert rows[2]["d"] is not None


def test_period_filter_keeps_hour_zero_and_last_second(spark):
    # Made-up store rows for the test.
    docs = spark.createDataFrame([
        ("a", 1, "x", "20240507000000", 1.0, 1), ("b", 1, "x", "20240507235959", 2.0, 2),
        ("c", 1, "x", "20240508000000", 3.0, 3), ("d", 1, "x", "-", 4.0, 4), ("e", None, None, None, None, None),
    ], "obs_id string, wmo int, name string, local_date_time_full string, air_temp double, wind_spd_kmh int")
    day = sorted(r.obs_id for r in weather_period_filter(docs, Period(2024, 5, 7)).collect())
    assert day == ["a", "b"]
    hour0 = [r.obs_id for r in weather_period_filter(docs, Period(2024, 5, 7, 0)).collect()]
    assert hour0 == ["a"]
    assert len(weather_period_filter(docs, Period()).collect()) == 5  # no year: every row


def test_truncation_ignores_session_zone(spark):
    from metrosense.functions.periods import truncate_local
    df = spark.sql("SELECT timestamp_ntz'2024-10-06 02:30:00' AS ts")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Melbourne")
    try:
        row = df.select(*[truncate_local(F.col("ts"), g).alias(g) for g in ("hour", "day", "month")]).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.hour, row.day, row.month) == (datetime(2024, 10, 6, 2), datetime(2024, 10, 6), datetime(2024, 10, 1))


def test_station_filter_by_frame(spark):
    from metrosense.operators.filters import station_filter, station_filter_frame
    # Made-up store rows for the test.
    docs = spark.createDataFrame([("a", 1, "x", "20240507000000", 1.0, 1), ("b", 2, "y", "-", 2.0, 2),
                                  ("c", None, None, None, None, None)],
                                 "obs_id string, wmo int, name string, local_date_time_full string, air_temp double, wind_spd_kmh int")
    ids = spark.createDataFrame([(2,), (None,), (9,)], "wmo int")
    assert [r.obs_id for r in station_filter_frame(docs, ids).collect()] == ["b"]
    assert sorted(r.obs_id for r in station_filter(docs, [1, 2]).collect()) == ["a", "b"]
    assert station_filter(docs, []).count() == 0
