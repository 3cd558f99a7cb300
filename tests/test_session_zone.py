"""Results do not depend on the session time zone."""

import pytest

from metrosense.jobs import  weather
from tests.compare import spark_rows


@pytest.mark.parametrize("job", [weather.weather_summary, weather.weather_period_series
                                 
                                 ])
def test_same_rows_in_any_session_zone(spark, sf001, job):
    old = spark.conf.get("spark.sql.session.timeZone")
    utc = sorted(spark_rows(job(spark, sf001)), key=repr)
    try:
        for zone in ("Australia/Melbourne", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert sorted(spark_rows(job(spark, sf001)), key=repr) == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
