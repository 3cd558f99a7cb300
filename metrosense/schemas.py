"""Declared schemas of the stored observation tables and landed payloads.

Every input is read with a declared type; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

INT, DBL, STR = T.IntegerType(), T.DoubleType(), T.StringType()

# The 35 fields of a weather observation record, in store column order, with
# the type they are stored as after typing.
WEATHER_FIELDS: list[tuple[str, str]] = [
    ("sort_order", "int"), ("wmo", "int"), ("name", "string"), ("history_product", "string"),
    ("local_date_time", "string"), ("local_date_time_full", "timestamp_ntz"),
    ("aifstime_utc", "timestamp"), ("lat", "double"), ("lon", "double"),
    ("apparent_t", "double"), ("cloud", "string"), ("cloud_base_m", "double"),
    ("cloud_oktas", "double"), ("cloud_type", "string"), ("cloud_type_id", "double"),
    ("delta_t", "double"), ("gust_kmh", "int"), ("gust_kt", "int"), ("air_temp", "double"),
    ("dewpt", "double"), ("press", "double"), ("press_msl", "double"), ("press_qnh", "double"),
    ("press_tend", "string"), ("rain_trace", "double"), ("rel_hum", "int"),
    ("sea_state", "string"), ("swell_dir_worded", "string"), ("swell_height", "double"),
    ("swell_period", "double"), ("vis_km", "string"), ("weather", "string"),
    ("wind_dir", "string"), ("wind_spd_kmh", "int"), ("wind_spd_kt", "int"),
]


def weather_record_json_schema() -> T.StructType:
    """A weather record as it appears in the feed JSON. Every field is read as
    text and converted by itself, so that a value of the wrong kind costs only itself."""
    return T.StructType([T.StructField(name, STR) for name, _ in WEATHER_FIELDS] + [T.StructField("_corrupt_record", STR)])


WEATHER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("observations", T.StructType([
        T.StructField("data", T.ArrayType(STR)),
    ])),
    T.StructField("_corrupt_record", STR),
])

# Numbers are read as text and converted one by one, so that a value of the wrong kind costs only itself.
AIR_READING = T.StructType([
    T.StructField("since", STR), T.StructField("until", STR),
    T.StructField("averageValue", STR), T.StructField("unit", STR),
    T.StructField("confidence", STR), T.StructField("totalSample", STR),
    T.StructField("healthAdvice", STR),
])

AIR_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("siteID", STR), T.StructField("siteName", STR), T.StructField("siteType", STR),
    T.StructField("geometry", T.StructType([
        T.StructField("type", STR), T.StructField("coordinates", T.ArrayType(DBL))])),
    T.StructField("parameters", T.ArrayType(STR)),
    T.StructField("_corrupt_record", STR),
])
# Parameters and their series are parsed one by one, so that an odd one leaves the others alone.
AIR_PARAMETER = T.StructType([T.StructField("name", STR), T.StructField("timeSeriesReadings", T.ArrayType(STR))])
AIR_SERIES = T.StructType([T.StructField("timeSeriesName", STR), T.StructField("readings", T.ArrayType(AIR_READING))])

AIR_SITE_LIST_SCHEMA = T.StructType([
    T.StructField("records", T.ArrayType(T.StructType([
        T.StructField("siteID", STR), T.StructField("siteName", STR)]))),
    T.StructField("_corrupt_record", STR),
])

# Features are parsed one by one as well.
TRAFFIC_PAYLOAD_SCHEMA = T.StructType([T.StructField("features", T.ArrayType(STR)), T.StructField("_corrupt_record", STR)])
TRAFFIC_FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("id", STR), T.StructField("freewayName", STR),
        T.StructField("segmentName", STR), T.StructField("publishedTime", STR),
        T.StructField("condition", STR), T.StructField("actualTravelTime", STR),
        T.StructField("averageSpeed", STR), T.StructField("congestionIndex", STR),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", STR), T.StructField("coordinates", STR)])),
])

CENSUS_BODY_SCHEMA = T.StructType([
    T.StructField(" sa2_code_2021", STR),
    T.StructField(" total_dwellings", T.LongType()),
    T.StructField("num_mot_veh_per_dwg_tot_dwgs", T.LongType()),
])

WEATHER_PAYLOADS = "payload_id bigint, fetched_at timestamp, url string, body string"
AIR_PAYLOADS = "payload_id bigint, site_id string, fetched_at timestamp, body string"
TRAFFIC_PAYLOADS = "payload_id bigint, fetched_at timestamp, body string"

JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

TRAFFIC_COLUMNS = ["obs_id", "freewayName", "segmentName", "publishedTime", "condition",
                   "actualTravelTime", "averageSpeed", "congestionIndex", "geometry_type", "line"]
AIR_COLUMNS = ["obs_id", "site_id", "site_name", "latitude", "longitude", "averageValue", "unit",
               "since", "until", "confidence", "totalSample", "healthAdvice"]
WEATHER_STORE_COLUMNS = ["obs_id"] + [n for n, _ in WEATHER_FIELDS] + ["precise_lat", "precise_lon"]
