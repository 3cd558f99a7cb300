from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metrosense.functions.geo import haversine_km, polygons_from_wkt
from metrosense.functions.periods import Period, local_to_utc

MELB = ZoneInfo("Australia/Melbourne")


def test_haversine_known_distance(spark):
    # A region centroid and its nearest air site in a saved analysis: 8.656178839 km.
    df = spark.createDataFrame([(-37.726894247759084, 144.9004149405928, -37.80266189575195, 144.8778076171875)],
                               "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert km == pytest.approx(8.656178839, abs=1e-9)


@given(st.integers(1900, 2100), st.one_of(st.none(), st.integers(1, 12)), st.one_of(st.none(), st.integers(1, 28)),
       st.one_of(st.none(), st.integers(0, 23)), st.one_of(st.none(), st.integers(0, 59)))
def test_period_bounds_are_one_grain_long(year, month, day, hour, minute):
    p = Period(year, month, day, hour, minute)
    start, end = p.bounds()
    grain = p.grain
    nxt = {"year": datetime(start.year + 1, 1, 1),
           "month": datetime(start.year + (start.month == 12), start.month % 12 + 1, 1),
           "day": start + timedelta(days=1), "hour": start + timedelta(hours=1),
           "minute": start + timedelta(minutes=1)}[grain]
    assert end == nxt
    assert p.echo()[1] == end - timedelta(seconds=1)


@given(st.datetimes(min_value=datetime(2020, 1, 1), max_value=datetime(2030, 12, 31)))
@settings(max_examples=300)
def test_local_to_utc_round_trips_or_is_standard_time(local):
    local = local.replace(microsecond=0)
    utc = local_to_utc(local)
    back = utc.astimezone(MELB).replace(tzinfo=None)
    if back == local:
        # Ambiguous times read as standard time: offset +10.
        if local.replace(tzinfo=MELB, fold=0).utcoffset() != local.replace(tzinfo=MELB, fold=1).utcoffset():
            assert local - utc.replace(tzinfo=None) == timedelta(hours=10)
    else:
        # Skipped local time: read with the standard offset.
        assert local - utc.replace(tzinfo=None) == timedelta(hours=10)
    assert utc.tzinfo == timezone.utc


coord = st.floats(-180, 180, allow_nan=False, allow_infinity=False).map(lambda v: round(v, 6))
ring = st.lists(st.tuples(coord, coord), min_size=3, max_size=8).map(lambda pts: pts + [pts[0]])
area = st.lists(st.lists(ring, min_size=1, max_size=3), min_size=1, max_size=3)


def _wkt(parts):
    text = lambda r: "(" + ", ".join(f"{x} {y}" for x, y in r) + ")"
    poly = lambda rings: "(" + ", ".join(text(r) for r in rings) + ")"
    if len(parts) == 1:
        return "POLYGON " + poly(parts[0])
    return "MULTIPOLYGON (" + ", ".join(poly(p) for p in parts) + ")"


@given(st.lists(area, min_size=1, max_size=5))
@settings(max_examples=10, deadline=None)
def test_wkt_parse_round_trip(spark, areas):
    rows = [(_wkt(a),) for a in areas] + [("POLYGON EMPTY",), (None,), ("POLYGON ((1 2, 3",)]
    got = spark.createDataFrame(rows, "w string").select(polygons_from_wkt(F.col("w")).alias("p")).collect()
    for a, r in zip(areas, got):
        assert [[[(q.x, q.y) for q in ring] for ring in part] for part in r.p] == [[list(map(tuple, rg)) for rg in part] for part in a]
    assert [r.p for r in got[len(areas):]] == [None, None, None]
