import json


from metrosense.schemas import AIR_PAYLOADS, TRAFFIC_PAYLOADS
from metrosense.sources.air_feed import air_readings, air_site_names
from metrosense.sources.census import vehicle_census
from metrosense.sources.traffic_feed import traffic_features, traffic_payload_rejects
from datetime import datetime


def _record(**kw):
    rec = {"sort_order": 0, "wmo": 80001, "name": "Made Up Hill", "history_product": "IDV0",
           "local_date_time": "01/10:00am", "local_date_time_full": "20240501100000",
           "aifstime_utc": "20240501000000", "lat": -37.8, "lon": 144.9, "air_temp": 12.5,
           "wind_spd_kmh": 10, "rain_trace": "0.4", "cloud": "-", "vis_km": ""}
    rec.update(kw)
    return rec


def _payload(records):
    return json.dumps({"observations": {"notice": [], "header": [], "data": records}})


REGISTER = [
    "Made-up station register for the test                         \r",
    "\r",
    "   Site  Dist  Site name                                 Start     End      Lat       Lon Source         STA Height (m)   Bar_ht    WMO\r",
    "------- ----- ---------------------------------------- ------- ------- -------- --------- -------------- --- ---------- -------- ------\r",
    " 086001 86    FIRST PLACE                                 1900      .. -37.8000  144.9000 GPS            VIC       10.0       ..  80001\r",
    " 086002 86    NO WMO HERE                                 1950      .. -37.7000  145.0000 GPS            VIC       10.0       ..     ..\r",
    " 086003 86    OLDER SITE                                  1950    1990 -37.6000  145.1000 GPS            VIC       10.0       ..  80002\r",
    " 086004 86    NEWER SITE                                  1991      .. -37.6100  145.1100 GPS            VIC       10.0       ..  80002\r",
    "\r",
    "4 stations\r",
]


def _air(site_type="Standard", params=None, geometry=True):
    body = {"siteID": "s", "siteName": "Made Up Site", "siteType": site_type, "parameters": params or []}
    if geometry:
        body["geometry"] = {"type": "Point", "coordinates": [-37.9, 145.1]}
    return json.dumps(body)


def _reading(since, n=5, value=1.0):
    return {"since": since, "until": since.replace(":00:00Z", ":59:59Z"), "averageValue": value, "unit": "u",
            "confidence": 90.0, "totalSample": n, "healthAdvice": "Good"}


def test_current_pm25_reading_rules(spark):
    pm = lambda *series: [{"name": "O3", "timeSeriesReadings": []}, {"name": "PM2.5", "timeSeriesReadings": list(series)}]
    hr = lambda *readings: {"timeSeriesName": "1HR_AV", "readings": list(readings)}
    day = {"timeSeriesName": "24HR_AV", "readings": [_reading("2024-05-01T00:00:00Z")]}
    # Made-up site payloads covering each rule.
    rows = [
        (1, "site-1", datetime(2024, 5, 1), _air(params=pm(hr(_reading("2024-05-01T01:00:00Z"), _reading("2024-05-01T00:00:00Z"))))),
        (2, "site-2", datetime(2024, 5, 1), _air(site_type="Other", params=pm(hr(_reading("2024-05-01T01:00:00Z"))))),
        (3, "site-3", datetime(2024, 5, 1), _air(params=[{"name": "PM10", "timeSeriesReadings": [hr(_reading("2024-05-01T01:00:00Z"))]}])),
        (4, "site-4", datetime(2024, 5, 1), _air(params=pm(hr(_reading("2024-05-01T01:00:00Z", n=0))))),
        (5, "site-5", datetime(2024, 5, 1), _air(params=pm(day, hr(_reading("2024-05-01T02:00:00Z", value=2.0)),
                                                             hr(_reading("2024-05-01T03:00:00Z", value=3.0))))),
        (6, "site-6", datetime(2024, 5, 1), _air(params=pm(hr(_reading("2024-05-01T02:00:00Z", value=2.0)),
                                                             hr(_reading("2024-05-01T03:00:00Z", n=0))), geometry=False)),
        (7, "site-7", datetime(2024, 5, 1), '{"siteID": "s", "parameters": [{"name": '),
    ]
    got = {r.payload_id: r for r in air_readings(spark.createDataFrame(rows, AIR_PAYLOADS)).collect()}
    assert set(got) == {1, 5, 6}
    assert got[1].obs_id == "site-1--2024-05-01T01:00:00Z--2024-05-01T01:59:59Z" and got[1].latitude == -37.9
    assert got[5].averageValue == 3.0
    assert got[6].averageValue == 2.0 and got[6].latitude is None


def test_site_names_latest_list_wins(spark):
    # Made-up site lists, the last one truncated.
    lists = spark.createDataFrame([
        (1, datetime(2024, 1, 1), json.dumps({"records": [{"siteID": "a", "siteName": "Old"}, {"siteID": "b", "siteName": "B"}]})),
        (2, datetime(2024, 2, 1), json.dumps({"records": [{"siteID": "a", "siteName": "NEW "}]})),
        (3, datetime(2024, 3, 1), '{"records": [{"siteID": "a", "siteName": "Trunc'),
    ], "list_id bigint, fetched_at timestamp, body string")
    got = {r.site_id: (r.site_name, r.list_id) for r in air_site_names(lists).collect()}
    assert got == {"a": ("NEW ", 2), "b": ("B", 1)}


def test_traffic_features(spark):
    # Made-up feed features: no id, a Point, a repeat, an unparseable time; one truncated body.
    line = {"type": "LineString", "coordinates": [[144.9, -37.8], [144.91, -37.81]]}
    feat = lambda fid, geom, t="2024-05-01T08:00:00": {"type": "Feature", "properties": {
        "id": fid, "freewayName": "Made Up Fwy", "segmentName": "A to B", "publishedTime": t,
        "congestionIndex": 1.5, "actualTravelTime": 100}, "geometry": geom}
    body = json.dumps({"type": "FeatureCollection", "features": [
        feat("1", line), feat(None, line), feat("3", {"type": "Point", "coordinates": [144.9, -37.8]}),
        feat("1", line), feat("5", None, "not a time")]})
    payloads = spark.createDataFrame([(1, datetime(2024, 5, 1), body), (2, datetime(2024, 5, 1), body[:40])],
                                     TRAFFIC_PAYLOADS)
    rows = traffic_features(payloads).orderBy("position").collect()
    assert [r.position for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0].line[1].x == 144.91 and rows[0].averageSpeed is None
    assert rows[1].obs_id is None and rows[2].line is None and rows[2].geometry_type == "Point"
    assert rows[4].publishedTime is None and rows[4].obs_id == "5---not a time"
    assert [r.payload_id for r in traffic_payload_rejects(payloads).collect()] == [2]


def test_vehicle_census_last_record_wins(spark):
    # Made-up census records: a repeated code (with a leading space) and a blank code.
    recs = spark.createDataFrame([
        (1, json.dumps({" sa2_code_2021": "200001", " total_dwellings": 10, "num_mot_veh_per_dwg_tot_dwgs": 7})),
        (2, json.dumps({" sa2_code_2021": " 200001", " total_dwellings": None, "num_mot_veh_per_dwg_tot_dwgs": 9})),
        (3, json.dumps({" sa2_code_2021": "  ", " total_dwellings": 1, "num_mot_veh_per_dwg_tot_dwgs": 1})),
    ], "record_id bigint, body string")
    got = [tuple(r) for r in vehicle_census(recs).collect()]
    assert got == [("200001", None, 9)]


def _python_links(html):
    from html.parser import HTMLParser

    class Links(HTMLParser):
        def __init__(self):
            super().__init__()
            self.hrefs, self.port, self.depth = [], set(), 0

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            if tag == "table" and (self.depth or a.get("id") == "tPORT"):
                self.depth += 1
            if tag == "a" and a.get("href") is not None:
                self.hrefs.append(a["href"])
                if self.depth:
                    self.port.add(a["href"])

        def handle_endtag(self, tag):
            if tag == "table" and self.depth:
                self.depth -= 1

    p = Links()
    p.feed(html)
    kept = []
    for h in p.hrefs:
        if "/products/IDV" in h and h not in p.port and "products/" in h and ".shtml" in h[h.index("products/"):]:
            start = h.index("products/") + len("products/")
            kept.append("/fwo/" + h[start:h.rindex(".shtml")] + ".json")
    return kept


def test_a_value_of_the_wrong_kind_costs_only_itself(spark):
    # Made-up payloads: a fractional speed among features, a text value under another parameter.
    feature = '{"properties": {"id": "%s", "publishedTime": "2024-05-01T00:00:00", "averageSpeed": %s, "congestionIndex": 0.5}, "geometry": null}'
    body = '{"type": "FeatureCollection", "features": [' + ", ".join([feature % ("a", 80), feature % ("b", 80.5), feature % ("c", 70)]) + "]}"
    rows = traffic_features(spark.createDataFrame([(1, None, body)], "payload_id bigint, fetched_at timestamp, body string"))
    assert [(r.id, r.averageSpeed, r.congestionIndex) for r in rows.collect()] == [("a", 80, 0.5), ("b", None, 0.5), ("c", 70, 0.5)]
    parameter = ('{"name": "%s", "timeSeriesReadings": [{"timeSeriesName": "1HR_AV", "readings": '
                 '[{"since": "2024-05-01T00:00:00Z", "until": "2024-05-01T01:00:00Z", "averageValue": %s, "totalSample": 4}]}]}')
    body = '{"siteType": "Standard", "parameters": [' + parameter % ("O3", '"low"') + ", " + parameter % ("PM2.5", 7.25) + "]}"
    rows = air_readings(spark.createDataFrame([(1, "s", None, body)], "payload_id bigint, site_id string, fetched_at timestamp, body string"))
    assert [(r.averageValue, r.totalSample) for r in rows.collect()] == [(7.25, 4)]
