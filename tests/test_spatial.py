import math
import random

import pytest

from metrosense.operators import spatial
from metrosense.sources.regions import region_boundaries


def _square(x0, y0, x1, y1, reverse=False):
    pts = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    pts = pts[::-1] if reverse else pts
    return "(" + ", ".join(f"{x} {y}" for x, y in pts) + ")"


# Made-up regions: a square with a (reversed) hole, a multipolygon with an
# island, a neighbour, and a far-away square; one row has broken geometry.
REGIONS = [
    ("r1", "One", "S", f"POLYGON ({_square(0, 0, 2, 2)}, {_square(0.5, 0.5, 1, 1, reverse=True)})"),
    ("r2", "Two", "S", f"MULTIPOLYGON (({_square(3, 0, 4, 1, reverse=True)}), ({_square(5, 5, 5.5, 5.5)}))"),
    ("r3", "Three", "S", f"POLYGON ({_square(2, 0, 3, 2)})"),
    ("r4", "Four", "S", f"POLYGON ({_square(40, 40, 41, 41)})"),
    ("r5", "Five", "S", "POLYGON ((1 2, 3 4"),
    ("r6", "Other state", "T", f"POLYGON ({_square(0, 0, 1, 1)})"),
]


@pytest.fixture(scope="module")
def bounds(spark):
    df = spark.createDataFrame(REGIONS, "sa2_code21 string, sa2_name21 string, ste_name21 string, geometry_wkt string")
    return region_boundaries(df, "S")


def test_boundaries_parse(bounds):
    rows = {r.sa2_code21: r for r in bounds.collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4", "r5"}
    assert rows["r5"].polygons is None and rows["r5"].min_x is None
    assert len(rows["r1"].polygons[0]) == 2 and len(rows["r2"].polygons) == 2
    assert (rows["r2"].min_x, rows["r2"].max_y) == (3.0, 5.5)


def test_centroids_with_hole_and_island(bounds):
    rows = {r.sa2_code21: r for r in spatial.region_centroids(bounds).collect()}
    assert set(rows) == {"r1", "r2", "r3", "r4"}
    # Square of area 4 minus a hole of 0.25 centred at (0.75, 0.75).
    area = 4 - 0.25
    cx = (4 * 1 - 0.25 * 0.75) / area
    assert rows["r1"].area_deg2 == pytest.approx(area)
    assert rows["r1"].centroid_lon == pytest.approx(cx) and rows["r1"].centroid_lat == pytest.approx(cx)
    a2 = 1 + 0.25
    assert rows["r2"].centroid_lon == pytest.approx((1 * 3.5 + 0.25 * 5.25) / a2)
    assert rows["r2"].centroid_lat == pytest.approx((1 * 0.5 + 0.25 * 5.25) / a2)


# ---- brute force reference for line-to-area distance

def _seg_point(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _cross(a, b, c, d):
    o = lambda p, q, r: (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
    return o(c, d, a) * o(c, d, b) < 0 and o(a, b, c) * o(a, b, d) < 0


def _inside(p, rings):
    hits = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if (ay > p[1]) != (by > p[1]) and p[0] < (bx - ax) * (p[1] - ay) / (by - ay) + ax:
                hits += 1
    return hits % 2 == 1


def _distance(line, polygons):
    rings = [[(q.x, q.y) for q in ring] for part in polygons for ring in part]
    if any(_inside(p, rings) for p in line):
        return 0.0
    segs = list(zip(line, line[1:])) or [(line[0], line[0])]
    best = math.inf
    for ring in rings:
        for c, d in zip(ring, ring[1:] + ring[:1]):
            for a, b in segs:
                if _cross(a, b, c, d):
                    return 0.0
                best = min(best, _seg_point(*a, *c, *d), _seg_point(*b, *c, *d),
                           _seg_point(*c, *a, *b), _seg_point(*d, *a, *b))
    return best


def test_nearest_region_equals_brute_force(spark, bounds):
    rnd = random.Random(11)
    lines = [
        ("inside", [(0.2, 0.2), (0.3, 0.3)]),
        ("in_hole", [(0.7, 0.7), (0.8, 0.8)]),          # inside the hole: outside r1
        ("crossing", [(-1.0, 1.5), (5.0, 1.5)]),         # crosses r1 and r3 with no vertex inside
        ("shared_edge", [(2.0, 0.5), (2.0, 1.5)]),       # on the r1/r3 border: tie, smallest code
        ("gap", [(3.5, 1.5)]),
        ("far", [(30.0, 30.0), (31.0, 30.5)]),
    ]
    for i in range(25):
        x, y = rnd.uniform(-2, 8), rnd.uniform(-2, 8)
        lines.append((f"rand{i}", [(x, y), (x + rnd.uniform(-1, 1), y + rnd.uniform(-1, 1))]))
    df = spark.createDataFrame([(k, [{"x": x, "y": y} for x, y in pts]) for k, pts in lines],
                               "segment_id string, line array<struct<x:double,y:double>>")
    got = {r.segment_id: (r.sa2_code21, r.distance_deg) for r in spatial.nearest_region(df, "segment_id", bounds).collect()}
    regions = [(r.sa2_code21, r.polygons) for r in bounds.collect() if r.polygons is not None]
    for key, pts in lines:
        dists = sorted((round(_distance(pts, poly), 9), code) for code, poly in regions)
        assert got[key][0] == dists[0][1], key
        assert got[key][1] == pytest.approx(dists[0][0], abs=1e-9), key
    assert got["in_hole"][0] == "r1" and got["in_hole"][1] > 0
    assert got["crossing"][1] == 0.0 and got["shared_edge"] == ("r1", 0.0)


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    a = min(max(a, 0.0), 1.0)
    return 2 * 6371 * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def test_nearest_station_equals_brute_force(spark):
    rnd = random.Random(5)
    stations = [(f"s{i:02d}", f"name{i}", rnd.uniform(-45, -10), rnd.uniform(110, 155)) for i in range(40)]
    stations += [("z1", "east", 0.0, 179.9), ("z0", "twin", -30.0, 140.0), ("z9", "twin", -30.0, 140.0),
                 ("zz", "no position", None, None)]
    points = [(f"p{i}", rnd.uniform(-50, 0), rnd.uniform(100, 160)) for i in range(60)]
    points += [("anti", 0.0, -179.95), ("twin", -30.0, 140.0), ("far", 80.0, -20.0), ("nopos", None, 1.0)]
    pts = spark.createDataFrame(points, "k string, lat double, lon double")
    cands = spark.createDataFrame(stations, "site_id string, site_name string, latitude double, longitude double")
    got = {r.k: r for r in spatial.nearest_station(pts, ["k"], "lat", "lon", cands, "latitude", "longitude",
                                                   ["site_id", "site_name"]).collect()}
    assert "nopos" not in got
    for k, lat, lon in points:
        if lat is None:
            continue
        best = min((round(_haversine(lat, lon, a, b), 9), sid, name) for sid, name, a, b in stations if a is not None)
        assert (got[k].site_id, got[k].distance_km) == (best[1], pytest.approx(best[0], abs=1e-6)), k
    assert got["anti"].site_id == "z1" and got["twin"].site_id == "z0"


def test_no_candidates_gives_no_rows(spark):
    pts = spark.createDataFrame([("p", 1.0, 1.0)], "k string, lat double, lon double")
    cands = spark.createDataFrame([], "site_id string, site_name string, latitude double, longitude double")
    assert spatial.nearest_station(pts, ["k"], "lat", "lon", cands, "latitude", "longitude", ["site_id"]).count() == 0


def _star(cx, cy, r, n, rnd, hole=False):
    pts = []
    for k in range(n):
        a = 2 * math.pi * k / n
        rr = r * rnd.uniform(0.5, 1.0)
        pts.append((round(cx + rr * math.cos(a), 6), round(cy + rr * math.sin(a), 6)))
    rings = [pts + [pts[0]]]
    if hole:
        h = [(round(cx + 0.2 * r * math.cos(-2 * math.pi * k / 6), 6), round(cy + 0.2 * r * math.sin(-2 * math.pi * k / 6), 6))
             for k in range(6)]
        rings.append(h + [h[0]])
    return "POLYGON (" + ", ".join("(" + ", ".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings) + ")"


def test_nearest_region_detailed_boundaries_equal_brute_force(spark):
    rnd = random.Random(23)
    # Made-up detailed areas: star-shaped outlines with many vertices, some with holes.
    regions = [(f"z{i:02d}", f"Area {i}", "S", _star(rnd.uniform(0, 3), rnd.uniform(0, 3), rnd.uniform(0.1, 0.5),
                                                        rnd.randint(20, 80), rnd, hole=i % 3 == 0))
               for i in range(25)]
    df = spark.createDataFrame(regions, "sa2_code21 string, sa2_name21 string, ste_name21 string, geometry_wkt string")
    bounds = region_boundaries(df, "S")
    lines = []
    for i in range(40):
        x, y = rnd.uniform(-0.5, 3.5), rnd.uniform(-0.5, 3.5)
        pts = [(x, y)]
        for _ in range(rnd.randint(0, 12)):
            x, y = x + rnd.uniform(-0.1, 0.1), y + rnd.uniform(-0.1, 0.1)
            pts.append((x, y))
        lines.append((f"l{i}", pts))
    ldf = spark.createDataFrame([(k, [{"x": a, "y": b} for a, b in pts]) for k, pts in lines],
                                "segment_id string, line array<struct<x:double,y:double>>")
    got = {r.segment_id: (r.sa2_code21, r.distance_deg) for r in spatial.nearest_region(ldf, "segment_id", bounds).collect()}
    polys = [(r.sa2_code21, r.polygons) for r in bounds.collect()]
    for key, pts in lines:
        best = min((round(_distance(pts, poly), 9), code) for code, poly in polys)
        assert got[key] == (best[1], pytest.approx(best[0], abs=1e-9)), key


def test_dense_areas_are_searched_in_small_cells(spark):
    import numpy as np
    from metrosense.operators.spatial import CELL_STATIONS, STATION_LEVELS, levels_for, nearest_station
    rng = np.random.default_rng(8)
    city = rng.normal((-37.8, 145.0), 0.05, (3000, 2))  # made-up stations, nearly all within one degree
    places = np.concatenate([city, rng.uniform((-60, -179), (60, 179), (40, 2))])
    stations = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(places)], "id int, lat double, lon double")
    wanted = np.concatenate([rng.normal((-37.8, 145.0), 0.06, (150, 2)), rng.uniform((-80, -179), (80, 179), (50, 2))])
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(wanted)], "p int, y double, x double")

    levels = levels_for(stations, "lat", "lon")
    assert levels[-3:] == STATION_LEVELS and levels[0] < 0.1
    side = np.floor((places + (90, 180)) / levels[0])
    assert np.unique(side, axis=0, return_counts=True)[1].max() <= CELL_STATIONS
    assert levels_for(stations.where("id >= 3000"), "lat", "lon") == STATION_LEVELS
    assert levels_for(stations.where("false"), "lat", "lon") == STATION_LEVELS

    a, b = np.radians(wanted)[:, None], np.radians(places)[None]
    h = np.sin((b[..., 0] - a[..., 0]) / 2) ** 2 + np.cos(a[..., 0]) * np.cos(b[..., 0]) * np.sin((b[..., 1] - a[..., 1]) / 2) ** 2
    got = {r["p"]: r["id"] for r in nearest_station(points, ["p"], "y", "x", stations, "lat", "lon", ["id"]).collect()}
    assert got == dict(enumerate(h.argmin(axis=1).tolist()))
