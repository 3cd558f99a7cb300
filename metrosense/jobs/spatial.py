"""Spatial and region jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrosense.operators import spatial
from metrosense.plans import regions as rj
from metrosense.sources.census import vehicle_census as parse_census
from metrosense.sources.regions import region_boundaries as parse_regions
from metrosense.session import materialize
from metrosense.sources.tables import read_table


def _parsed_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regions parsed once for jobs that use them several times (a bounded
    reference table, checkpointed to the shared folder)."""
    return materialize(region_boundaries(spark, base_dir))


def region_boundaries(spark: SparkSession, base_dir: str, state: str = "Victoria") -> DataFrame:
    """Statistical-area polygons of one state, with bounding boxes."""
    return parse_regions(read_table(spark, base_dir, "sa2_regions"), state)


def region_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planar area-weighted centroid and area of each statistical area."""
    return spatial.region_centroids(region_boundaries(spark, base_dir))


def vehicle_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """One census row per statistical-area code."""
    return parse_census(read_table(spark, base_dir, "census_records"))


def nearest_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per road segment, the nearest statistical area by planar distance."""
    lines = rj.segment_lines(read_table(spark, base_dir, "traffic_docs"))
    bounds = _parsed_regions(spark, base_dir)
    return rj.nearest_region(lines, "segment_id", bounds, spatial.region_centroids(bounds))


def region_overrides(spark: SparkSession, base_dir: str, overrides: dict[str, str] = rj.DEFAULT_OVERRIDES) -> DataFrame:
    """Hand-picked statistical areas for some freeways, with centroids."""
    bounds = _parsed_regions(spark, base_dir)
    return rj.region_overrides(spark, bounds, spatial.region_centroids(bounds), overrides)


def nearest_air_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statistical area, the nearest air site to its centroid."""
    return rj.nearest_air_station(region_centroids(spark, base_dir), read_table(spark, base_dir, "air_docs"))


def nearest_weather_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statistical area, the nearest weather station to its centroid."""
    return rj.nearest_weather_station(region_centroids(spark, base_dir), read_table(spark, base_dir, "weather_docs"))


def attach_station_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statistical area, the yearly statistics of its nearest stations."""
    bounds = _parsed_regions(spark, base_dir)
    return rj.attach_station_stats(bounds, materialize(spatial.region_centroids(bounds)),
                                   read_table(spark, base_dir, "weather_docs"), read_table(spark, base_dir, "air_docs"))


def attach_vehicle_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per statistical area, the census dwelling counts."""
    return rj.attach_vehicle_census(region_boundaries(spark, base_dir), vehicle_census(spark, base_dir))


# Reference SQL (DuckDB) for the default parameters.

VEHICLE_CENSUS_SQL = """
WITH r AS (SELECT record_id, trim(json_extract_string(body, '$." sa2_code_2021"')) AS sa2_code,
                  TRY_CAST(json_extract(body, '$." total_dwellings"') AS INTEGER) AS total_dwellings,
                  TRY_CAST(json_extract(body, '$.num_mot_veh_per_dwg_tot_dwgs') AS INTEGER)
                    AS num_mot_veh_per_dwg_tot_dwgs
           FROM census_records),
k AS (SELECT *, row_number() OVER (PARTITION BY sa2_code ORDER BY record_id DESC) AS rn
      FROM r WHERE sa2_code IS NOT NULL AND sa2_code <> '')
SELECT sa2_code, total_dwellings, num_mot_veh_per_dwg_tot_dwgs FROM k WHERE rn = 1
"""

ATTACH_VEHICLE_CENSUS_SQL = f"""
SELECT g.sa2_code21, g.sa2_name21, c.total_dwellings AS Total_Dwellings,
       CAST(c.num_mot_veh_per_dwg_tot_dwgs AS DOUBLE) AS num_mot_veh_per_dwg_tot_dwgs
FROM sa2_regions g LEFT JOIN ({VEHICLE_CENSUS_SQL}) c ON c.sa2_code = g.sa2_code21
WHERE g.ste_name21 = 'Victoria'
"""


def _region_sql() -> tuple[str, str]:
    num = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
    boundaries = f"""
WITH r AS (SELECT sa2_code21, sa2_name21, ste_name21, trim(geometry_wkt) AS w FROM sa2_regions
           WHERE ste_name21 = 'Victoria'),
k AS (SELECT *, upper(regexp_extract(w, '^([A-Za-z]+)', 1)) AS kind,
             trim(regexp_replace(w, '^[A-Za-z]+\\s*', '')) AS body FROM r),
m AS (SELECT *, CASE WHEN kind = 'POLYGON' THEN '(' || body || ')' ELSE body END AS mb FROM k),
i AS (SELECT *, regexp_extract(mb, '^\\(\\s*\\(\\s*\\(([\\s\\S]*)\\)\\s*\\)\\s*\\)$', 1) AS inner_text FROM m),
a AS (SELECT *, list_transform(string_split_regex(inner_text, '\\)\\s*\\)\\s*,\\s*\\(\\s*\\('), lambda part:
          list_transform(string_split_regex(part, '\\)\\s*,\\s*\\('), lambda ring:
            list_transform(string_split(ring, ','), lambda pt: string_split_regex(trim(pt), '\\s+')))) AS raw FROM i),
v AS (SELECT *, coalesce(kind IN ('POLYGON', 'MULTIPOLYGON') AND regexp_full_match(body, '[0-9eE+\\-.,()\\s]+')
        AND length(inner_text) > 0
        AND list_bool_and(list_transform(raw, lambda part: list_bool_and(list_transform(part, lambda ring:
              list_bool_and(list_transform(ring, lambda p: len(p) = 2 AND regexp_full_match(p[1], '{num}')
                                                           AND regexp_full_match(p[2], '{num}'))))))), false) AS ok
      FROM a),
p AS (SELECT sa2_code21, sa2_name21, ste_name21,
             CASE WHEN ok THEN list_transform(raw, lambda part: list_transform(part, lambda ring:
               list_transform(ring, lambda q: {{'x': CAST(q[1] AS DOUBLE), 'y': CAST(q[2] AS DOUBLE)}}))) END AS polygons
      FROM v)
SELECT sa2_code21, sa2_name21, ste_name21, polygons,
  list_min(flatten(flatten(list_transform(polygons, lambda pa: list_transform(pa, lambda rg: list_transform(rg, lambda q: q.x)))))) AS min_x,
  list_min(flatten(flatten(list_transform(polygons, lambda pa: list_transform(pa, lambda rg: list_transform(rg, lambda q: q.y)))))) AS min_y,
  list_max(flatten(flatten(list_transform(polygons, lambda pa: list_transform(pa, lambda rg: list_transform(rg, lambda q: q.x)))))) AS max_x,
  list_max(flatten(flatten(list_transform(polygons, lambda pa: list_transform(pa, lambda rg: list_transform(rg, lambda q: q.y)))))) AS max_y
FROM p
"""
    px = lambda i: f"(rg[({i}) % len(rg) + 1].x - x0)"
    py = lambda i: f"(rg[({i}) % len(rg) + 1].y - y0)"
    cr = f"({px('j')} * {py('j + 1')} - {px('j + 1')} * {py('j')})"
    ring = (f"{{'a': list_sum(list_transform(range(len(rg)), lambda j: {cr})), "
            f"'mx': list_sum(list_transform(range(len(rg)), lambda j: ({px('j')} + {px('j + 1')}) * {cr})), "
            f"'my': list_sum(list_transform(range(len(rg)), lambda j: ({py('j')} + {py('j + 1')}) * {cr})), "
            f"'sgn': CASE WHEN ri = 1 THEN 1.0 ELSE -1.0 END}}")
    centroids = f"""
WITH b AS ({boundaries}),
c AS (SELECT sa2_code21, polygons, polygons[1][1][1].x AS x0, polygons[1][1][1].y AS y0 FROM b
      WHERE polygons IS NOT NULL),
s AS (SELECT sa2_code21, x0, y0, flatten(list_transform(polygons, lambda pa: list_transform(pa, lambda rg, ri: {ring})))
        AS rings FROM c),
t AS (SELECT sa2_code21, x0, y0,
             list_sum(list_transform(rings, lambda q: q.sgn * abs(q.a) / 2)) AS area,
             list_sum(list_transform(rings, lambda q: q.sgn * sign(q.a) * q.mx / 6)) AS mx,
             list_sum(list_transform(rings, lambda q: q.sgn * sign(q.a) * q.my / 6)) AS my FROM s)
SELECT sa2_code21, y0 + my / area AS centroid_lat, x0 + mx / area AS centroid_lon, area AS area_deg2
FROM t WHERE area <> 0
"""
    return boundaries, centroids


REGION_BOUNDARIES_SQL, REGION_CENTROIDS_SQL = _region_sql()


def _station_sql() -> tuple[str, str, str, str]:
    from metrosense.jobs.air import AIR_STATIONS_SQL, PM25_SUMMARY_SQL
    from metrosense.jobs.weather import WEATHER_STATIONS_SQL, WEATHER_SUMMARY_SQL

    def km(lat1, lon1, lat2, lon2):
        a = (f"least(greatest(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
             f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 0), 1)")
        return f"2 * 6371 * atan2(sqrt({a}), sqrt(1 - {a}))"

    def nearest(cands, cid, cname):
        return f"""
WITH c AS ({REGION_CENTROIDS_SQL}), s AS ({cands}),
d AS (SELECT c.sa2_code21, s.{cid} AS cid, s.{cname} AS cname,
             {km('c.centroid_lat', 'c.centroid_lon', 's.latitude', 's.longitude')} AS km FROM c, s),
k AS (SELECT *, row_number() OVER (PARTITION BY sa2_code21 ORDER BY round(km, 9), cid, cname) AS rn FROM d)
SELECT sa2_code21, cid AS {cid}, cname AS {cname}, km AS distance_km FROM k WHERE rn = 1
"""
    air = nearest(AIR_STATIONS_SQL, "site_id", "site_name")
    weather = nearest(WEATHER_STATIONS_SQL, "wmo", "name")
    overrides = f"""
WITH o AS (SELECT * FROM (VALUES ('Ashby_Bypass', '200001444'), ('Tarrin_Hwy', '200001037')) t(freeway_key, sa2_code21)),
b AS (SELECT sa2_code21, sa2_name21 FROM sa2_regions WHERE ste_name21 = 'Victoria'),
c AS ({REGION_CENTROIDS_SQL})
SELECT o.freeway_key, o.sa2_code21, b.sa2_name21, c.centroid_lat, c.centroid_lon
FROM o LEFT JOIN b USING (sa2_code21) LEFT JOIN c USING (sa2_code21)
"""
    year_wx = WEATHER_SUMMARY_SQL.replace("2024-05-01 00:00:00' AND", "2024-01-01 00:00:00' AND").replace(
        "< TIMESTAMP '2024-06-01 00:00:00'", "< TIMESTAMP '2025-01-01 00:00:00'")
    year_aq = PM25_SUMMARY_SQL.replace("TIMESTAMP '2024-04-30 14:00:00'", "TIMESTAMP '2023-12-31 13:00:00'").replace(
        "< TIMESTAMP '2024-05-31 14:00:00'", "< TIMESTAMP '2024-12-31 13:00:00'")
    stats = f"""
WITH b AS (SELECT sa2_code21 FROM sa2_regions WHERE ste_name21 = 'Victoria'),
w AS ({weather}), a AS ({air}), ws AS ({year_wx}), ps AS ({year_aq})
SELECT b.sa2_code21, w.wmo, a.site_id, ws.avg_temperature, ws.max_temperature, ws.min_temperature,
       ws.avg_wind_speed_kmh, ws.max_wind_speed_kmh, ws.min_wind_speed_kmh, ps.avg_pm25, ps.max_pm25, ps.min_pm25
FROM b LEFT JOIN w USING (sa2_code21) LEFT JOIN a USING (sa2_code21)
LEFT JOIN ws ON ws.wmo = w.wmo LEFT JOIN ps ON ps.site_id = a.site_id
"""
    return air, weather, overrides, stats


NEAREST_AIR_STATION_SQL, NEAREST_WEATHER_STATION_SQL, REGION_OVERRIDES_SQL, ATTACH_STATION_STATS_SQL = _station_sql()
