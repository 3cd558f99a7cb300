"""Physical plans: filters reach the Parquet scan, scans read only the
columns used, and no job runs Python per row."""

import pytest

from metrosense.jobs import  spatial, stats, weather


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_filter_is_pushed(spark, sf001):
    p = plan(weather.station_filter(spark, sf001))
    assert "PushedFilters: [In(wmo" in p or "PushedFilters: [IsNotNull(wmo), In(wmo" in p
    assert "ReadSchema: struct<obs_id:string,wmo:int,name:string,local_date_time_full:string,air_temp:double,wind_spd_kmh:int>" in p


def test_summary_reads_four_columns(spark, sf001):
    p = plan(weather.weather_summary(spark, sf001))
    assert "ReadSchema: struct<wmo:int,local_date_time_full:string,air_temp:double,wind_spd_kmh:int>" in p
    assert "partial_avg" in p


@pytest.mark.parametrize("job", [weather.weather_summary,
                                 
                                 spatial.region_centroids, stats.column_profile])
def test_no_python_in_plans(spark, sf001, job):
    p = plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p
