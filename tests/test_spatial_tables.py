"""Spatial jobs over the stored tables equal straightforward Python
computations of the same rules."""

import math

import pytest

from metrosense.jobs import spatial
from metrosense.plans import regions as rj
from metrosense.sources.tables import read_table
from tests.test_spatial import _distance


def _shoelace(polygons):
    x0, y0 = polygons[0][0][0].x, polygons[0][0][0].y
    area = mx = my = 0.0
    for part in polygons:
        for ri, ring in enumerate(part):
            a = sx = sy = 0.0
            pts = [(p.x - x0, p.y - y0) for p in ring]
            for (xa, ya), (xb, yb) in zip(pts, pts[1:] + pts[:1]):
                c = xa * yb - xb * ya
                a, sx, sy = a + c, sx + (xa + xb) * c, sy + (ya + yb) * c
            sign = (1 if ri == 0 else -1) * (1 if a > 0 else -1 if a < 0 else 0)
            area += (1 if ri == 0 else -1) * abs(a) / 2
            mx, my = mx + sign * sx / 6, my + sign * sy / 6
    return area, x0 + mx / area, y0 + my / area


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    return sf001 if request.param == "sf0.01" else odd_dir


@pytest.fixture(scope="module")
def bounds(spark, tables):
    return [r for r in spatial.region_boundaries(spark, tables).collect()]


def test_centroids_match_python(spark, tables, bounds):
    sf001 = tables
    got = {r.sa2_code21: r for r in spatial.region_centroids(spark, sf001).collect()}
    for b in bounds:
        if b.polygons is None:
            assert b.sa2_code21 not in got
            continue
        area, cx, cy = _shoelace(b.polygons)
        if area == 0:
            continue
        r = got[b.sa2_code21]
        assert (r.area_deg2, r.centroid_lon, r.centroid_lat) == (pytest.approx(area), pytest.approx(cx), pytest.approx(cy))


def test_nearest_region_matches_python(spark, tables, bounds):
    sf001 = tables
    lines = {r.segment_id: [(p.x, p.y) for p in r.line]
             for r in rj.segment_lines(read_table(spark, sf001, "traffic_docs")).collect()}
    got = {r.segment_id: r for r in spatial.nearest_region(spark, sf001).collect()}
    assert set(got) == set(lines)
    regions = [(b.sa2_code21, b.polygons) for b in bounds if b.polygons is not None]
    for seg, pts in lines.items():
        best = min((round(_distance(pts, poly), 9), code) for code, poly in regions)
        assert (got[seg].sa2_code21, got[seg].distance_deg) == (best[1], pytest.approx(best[0], abs=1e-9))


def test_results_ignore_order_and_partitioning(spark, sf001):
    from pyspark.sql import functions as F
    from metrosense.operators import freeways, summaries
    from metrosense.functions.periods import Period
    traffic = read_table(spark, sf001, "traffic_docs")
    shuffled = traffic.repartition(7).orderBy(F.rand(3))
    a = sorted(map(tuple, freeways.freeway_peaks(traffic, Period(2024, 5)).collect()), key=str)
    b = sorted(map(tuple, freeways.freeway_peaks(shuffled, Period(2024, 5)).collect()), key=str)
    assert a == b
    docs = read_table(spark, sf001, "weather_docs")
    s1 = {r.wmo: r for r in summaries.weather_summary(docs, Period(2024, 5)).collect()}
    s2 = {r.wmo: r for r in summaries.weather_summary(docs.repartition(5), Period(2024, 5)).collect()}
    assert s1.keys() == s2.keys()
    for k in s1:
        assert s1[k].max_temperature == s2[k].max_temperature
        assert s1[k].avg_temperature == pytest.approx(s2[k].avg_temperature)
