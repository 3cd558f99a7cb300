"""Statistics jobs: column profiles and distributions of the weather store,
and the correlation, regression and clustering analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrosense.jobs.profile import profile_frame
from metrosense.operators import filters, stations, stats
from metrosense.schemas import WEATHER_FIELDS
from metrosense.session import materialize
from metrosense.sources.tables import read_table

QUANTILE_COLUMNS = ["air_temp", "wind_spd_kmh", "rel_hum", "press"]


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, count and distribution statistics of every weather store column."""
    return stats.column_profile(read_table(spark, base_dir, "weather_docs"))


def value_histogram(spark: SparkSession, base_dir: str, column: str = "air_temp", bins: int = 30) -> DataFrame:
    """Equal-width histogram of a weather column, empty bins included."""
    return stats.value_histogram(read_table(spark, base_dir, "weather_docs"), column, bins)


def density_curve(spark: SparkSession, base_dir: str, column: str = "air_temp", bins: int = 30) -> DataFrame:
    """Gaussian kernel density of a weather column on a 200-point grid."""
    return stats.density_curve(read_table(spark, base_dir, "weather_docs"), column, bins)


def column_quantiles_approx(spark: SparkSession, base_dir: str, columns: list[str] = QUANTILE_COLUMNS) -> DataFrame:
    """Approximate quartiles of the main weather measures."""
    return stats.column_quantiles_approx(read_table(spark, base_dir, "weather_docs"), columns)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric profile columns."""
    return stats.correlation_matrix(profile_frame(spark, base_dir))


def _cases(spark: SparkSession, base_dir: str) -> DataFrame:
    return materialize(filters.complete_cases(profile_frame(spark, base_dir)))


def _pm25_regression_fit(spark: SparkSession, base_dir: str):
    cases = _cases(spark, base_dir)
    return cases, stats.fit_least_squares(cases, filters.REGRESSION_FEATURES, filters.REGRESSION_TARGET)


def pm25_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of average PM2.5, predicted on the training rows."""
    cases, fit = _pm25_regression_fit(spark, base_dir)
    if fit.n == 0:
        return cases.select("Segment", "avg_pm25", F.lit(None).cast("double").alias("predicted_pm25")).limit(0)
    return stats.predict(cases, fit, "predicted_pm25").select("Segment", "avg_pm25", "predicted_pm25")


def pm25_regression_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """The intercept and coefficients of the PM2.5 fit."""
    cases, fit = _pm25_regression_fit(spark, base_dir)
    return stats.coefficients_frame(cases, fit)


def calibration_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight line of predicted against actual PM2.5."""
    return stats.calibration_line(materialize(pm25_regression(spark, base_dir)))


def station_clusters(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """k-means clusters of weather stations by latitude and longitude."""
    st = materialize(stations.weather_stations(read_table(spark, base_dir, "weather_docs")))
    labelled, centres = stats.kmeans_fixed_point(st, k)
    table = spark.createDataFrame([(i, cx, cy) for i, (cx, cy) in enumerate(centres)],
                                  "cluster int, centre_lat double, centre_lon double")
    return (labelled.join(F.broadcast(table), "cluster", "left")
            .select("wmo", "name", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"),
                    "centre_lat", "centre_lon"))


# Reference SQL (DuckDB) for the default parameters.

_STORED_WEATHER_TYPES = [("obs_id", "string")] + [
    (n, "string" if n in ("local_date_time_full", "aifstime_utc", "rain_trace")
     else ("string" if k.startswith("timestamp") else k)) for n, k in WEATHER_FIELDS
] + [("precise_lat", "double"), ("precise_lon", "double")]


def _profile_select(name: str, kind: str) -> str:
    if kind in ("int", "double"):
        c = f"CAST({name} AS DOUBLE)"
        return (f"SELECT '{name}' AS \"column\", '{kind}' AS spark_type, count({name}) AS non_null, avg({c}) AS mean, "
                f"CASE WHEN count({name}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS min, "
                f"quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, "
                f"max({c}) AS max FROM weather_docs")
    return (f"SELECT '{name}' AS \"column\", '{kind}' AS spark_type, count({name}) AS non_null, NULL::DOUBLE AS mean, "
            "NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, "
            "NULL::DOUBLE AS p75, NULL::DOUBLE AS max FROM weather_docs")


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_select(n, k) for n, k in _STORED_WEATHER_TYPES)

VALUE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(air_temp AS DOUBLE) AS x FROM weather_docs WHERE air_temp IS NOT NULL),
b0 AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi
      FROM b0 WHERE lo IS NOT NULL),
w AS (SELECT lo, hi, (hi - lo) / 30 AS width FROM b),
k0 AS (SELECT x, lo, hi, width, least(greatest(CAST(floor((x - lo) / width) AS INTEGER) + 1, 1), 30) AS k FROM v, w),
k1 AS (SELECT CASE WHEN x < lo + (k - 1) * width AND k > 1 THEN k - 1
                   WHEN x >= lo + k * width AND k < 30 THEN k + 1 ELSE k END AS bin FROM k0),
c AS (SELECT bin, count(*) AS n FROM k1 GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31))
SELECT g.bin, w.lo + (g.bin - 1) * w.width AS lower,
       CASE WHEN g.bin = 30 THEN w.hi ELSE w.lo + g.bin * w.width END AS upper, coalesce(c.n, 0) AS count
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

DENSITY_CURVE_SQL = """
WITH v AS (SELECT CAST(air_temp AS DOUBLE) AS x FROM weather_docs WHERE air_temp IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM v),
p AS (SELECT n, lo, hi, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND lo < hi),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + (hi - lo) * i / 199 AS gx, n, lo, hi, h FROM p, range(200) t(i)),
k AS (SELECT point, gx, n, lo, hi, h, sum(exp(-pow((gx - v.x) / h, 2) / 2)) AS ksum FROM g, v
      GROUP BY point, gx, n, lo, hi, h)
SELECT point, gx AS x, ksum / (n * h * sqrt(2 * pi())) AS density,
       ksum / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 30 AS scaled FROM k
"""
