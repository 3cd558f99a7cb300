"""The freeway profile and the analyses and reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrosense.functions.periods import Period
from metrosense.operators import filters
from metrosense.plans import profile as pp
from metrosense.plans import reports
from metrosense.session import ensure_checkpoint_dir, new_run_dir
from metrosense.sources.tables import read_table


def _tables(spark: SparkSession, base_dir: str):
    t = lambda n: read_table(spark, base_dir, n)
    return t("traffic_docs"), t("sa2_regions"), t("air_docs"), t("weather_docs"), t("census_records")


def profile_frame(spark: SparkSession, base_dir: str, period: Period = Period(2024, 5)) -> DataFrame:
    """The freeway profile of the top freeways, as a lazy plan."""
    traffic, sa2, air, docs, census = _tables(spark, base_dir)
    return pp.build_profile(spark, pp.top_freeway_peaks(traffic, period), sa2, air, docs, census)


def freeway_profile_build(spark: SparkSession, base_dir: str, period: Period = Period(2024, 5),
                          csv_dir: str | None = None) -> DataFrame:
    """The flagship profile. It is computed once (checkpointed to the shared
    folder), written as CSV with a header and WKT geometry, and returned."""
    ensure_checkpoint_dir(spark)
    prof = profile_frame(spark, base_dir, period).checkpoint(eager=True)
    pp.write_profile_csv(prof, csv_dir or new_run_dir(spark, "freeway-profile-csv"))
    return prof


def all_freeway_profiles(spark: SparkSession, base_dir: str, period: Period = Period(2024, 5)) -> DataFrame:
    """The freeway profile for every observed freeway."""
    traffic, sa2, air, docs, census = _tables(spark, base_dir)
    return pp.build_profile(spark, pp.every_freeway_peaks(traffic, period), sa2, air, docs, census)


def profile_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile written as CSV and read back with declared types."""
    path = new_run_dir(spark, "profile-roundtrip")
    pp.write_profile_csv(profile_frame(spark, base_dir), path)
    return pp.read_profile_csv(spark, path)


def complete_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile rows with every regression feature and the target."""
    return filters.complete_cases(profile_frame(spark, base_dir))


def line_start_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first vertex of each profile line, as a map point."""
    return filters.line_start_points(profile_frame(spark, base_dir))


def air_station_report(spark: SparkSession, base_dir: str, period: Period = reports.REPORT_PERIOD) -> DataFrame:
    """Air sites in the Melbourne box with one month's PM2.5 statistics."""
    return reports.air_station_report(read_table(spark, base_dir, "air_docs"), period)


def weather_station_report(spark: SparkSession, base_dir: str, period: Period = reports.REPORT_PERIOD) -> DataFrame:
    """Weather stations in the Melbourne box with one month's statistics."""
    return reports.weather_station_report(read_table(spark, base_dir, "weather_docs"), period)


def station_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chosen weather and air stations' summaries, stacked in one table."""
    return reports.station_comparison(spark, read_table(spark, base_dir, "weather_docs"),
                                      read_table(spark, base_dir, "air_docs"))


def map_marker_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Air, weather and freeway markers for the combined map."""
    return reports.marker_layer(air_station_report(spark, base_dir), weather_station_report(spark, base_dir),
                                profile_frame(spark, base_dir))


# Reference SQL (DuckDB) for the default parameters (local May 2024).

def _reference_sql():
    from metrosense.jobs.air import PM25_SUMMARY_SQL
    from metrosense.jobs.weather import WEATHER_STATIONS_SQL, WEATHER_SUMMARY_SQL
    box = "latitude BETWEEN -38.1 AND -37.5 AND longitude BETWEEN 144.5 AND 145.5"
    air_report = f"""
SELECT s.site_id, s.site_name, s.latitude, s.longitude, DATE '2024-05-01' AS period_start,
       p.avg_pm25, p.max_pm25, p.min_pm25
FROM (SELECT DISTINCT site_id, site_name, latitude, longitude FROM air_docs
      WHERE site_id IS NOT NULL AND site_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL) s
LEFT JOIN ({PM25_SUMMARY_SQL}) p ON p.site_id = s.site_id
WHERE {box}
"""
    weather_report = f"""
SELECT s.wmo, s.name, s.latitude, s.longitude, w.period_start, w.period_end, w.avg_temperature,
       w.max_temperature, w.min_temperature, w.avg_wind_speed_kmh, w.max_wind_speed_kmh, w.min_wind_speed_kmh
FROM ({WEATHER_STATIONS_SQL}) s LEFT JOIN ({WEATHER_SUMMARY_SQL}) w ON w.wmo = s.wmo
WHERE {box}
"""
    comparison = f"""
WITH ws AS (SELECT * FROM (VALUES (80001), (80002)) t(wmo)),
am AS (SELECT DISTINCT site_id FROM air_docs
       WHERE site_id IS NOT NULL AND site_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
       ORDER BY site_id LIMIT 2)
SELECT 'weather' AS kind, CAST(ws.wmo AS VARCHAR) AS station_id, 'weather:' || CAST(ws.wmo AS VARCHAR) AS label,
       TIMESTAMP '2024-05-01 00:00:00' AS period_start, TIMESTAMP '2024-05-31 23:59:59' AS period_end,
       w.avg_temperature, w.max_temperature, w.min_temperature, w.avg_wind_speed_kmh, w.max_wind_speed_kmh,
       w.min_wind_speed_kmh, NULL::DOUBLE AS avg_pm25, NULL::DOUBLE AS max_pm25, NULL::DOUBLE AS min_pm25
FROM ws LEFT JOIN ({WEATHER_SUMMARY_SQL}) w ON w.wmo = ws.wmo
UNION ALL
SELECT 'air', am.site_id, 'air:' || am.site_id, TIMESTAMP '2024-05-01 00:00:00', TIMESTAMP '2024-05-31 23:59:59',
       NULL, NULL, NULL, NULL, NULL, NULL, p.avg_pm25, p.max_pm25, p.min_pm25
FROM am LEFT JOIN ({PM25_SUMMARY_SQL}) p ON p.site_id = am.site_id
"""
    return air_report, weather_report, comparison


AIR_STATION_REPORT_SQL, WEATHER_STATION_REPORT_SQL, STATION_COMPARISON_SQL = _reference_sql()
