"""Jobs without reference SQL, over the stored tables, against direct
Python/NumPy/pandas computations of their rules."""

import math

import numpy as np
import pytest
from metrosense.jobs import profile, spatial, stats, weather
from tests.compare import canon


@pytest.fixture(scope="module")
def prof(spark, sf001):
    return profile.profile_frame(spark, sf001).toPandas()


def test_station_clusters_fixed_point(spark, sf001):
    rows = stats.station_clusters(spark, sf001).collect()
    centres = sorted({(r.cluster, r.centre_lat, r.centre_lon) for r in rows})
    assert [c[0] for c in centres] == list(range(len(centres)))
    assert [c[1:] for c in centres] == sorted(c[1:] for c in centres)
    for k, cl, co in centres:
        members = [(r.latitude, r.longitude) for r in rows if r.cluster == k]
        assert members and np.allclose(np.mean(members, axis=0), (cl, co))
    for r in rows:
        d = [(r.latitude - cl) ** 2 + (r.longitude - co) ** 2 for _, cl, co in centres]
        assert r.cluster == int(np.argmin(d))


def test_overrides_name_existing_regions(spark, sf001):
    names = {r.sa2_code21: r.sa2_name21 for r in spatial.region_boundaries(spark, sf001).collect()}
    for r in spatial.region_overrides(spark, sf001).collect():
        assert r.sa2_name21 == names.get(r.sa2_code21)
        assert (r.centroid_lat is None) == (r.sa2_code21 not in names)


def test_csv_round_trip_of_the_profile(spark, sf001):
    a = sorted(map(canon, profile.profile_frame(spark, sf001).collect()), key=repr)
    b = sorted(map(canon, profile.profile_csv_roundtrip(spark, sf001).collect()), key=repr)
    assert a == b


def test_start_points_and_cases(spark, sf001, prof):
    pts = {r.Segment: r for r in profile.line_start_points(spark, sf001).collect()}
    for _, row in prof.iterrows():
        g = row["geometry"]
        if isinstance(g, str) and g.startswith("LINESTRING ("):
            x, y = map(float, g[len("LINESTRING ("):].split(",")[0].split())
            assert (pts[row["Segment"]].lon, pts[row["Segment"]].lat) == (x, y)
        else:
            assert row["Segment"] not in pts
    cases = profile.complete_cases(spark, sf001).toPandas()
    cols = ["max_congestion_index", "actual_travel_time", "max_wind_speed_kmh", "avg_temperature",
            "num_mot_veh_per_dwg_tot_dwgs", "avg_pm25"]
    assert sorted(cases["Segment"]) == sorted(prof.dropna(subset=cols)["Segment"])


def test_profile_correlation_matches_pandas(spark, sf001, prof):
    got = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(spark, sf001).collect()}
    num = prof.select_dtypes("number")
    for (a, b), r in got.items():
        pair = num[[a, b]].dropna() if a != b else num[[a]].dropna()
        x, y = pair[a], pair[b if a != b else a]
        assert r.n_pairs == len(pair)
        if len(pair) < 2 or x.nunique() < 2 or y.nunique() < 2:
            assert r.corr is None
        else:
            assert r.corr == pytest.approx(x.corr(y), abs=1e-9)


def test_profile_regression_matches_numpy(spark, sf001):
    cases = profile.complete_cases(spark, sf001).toPandas()
    feats = ["max_congestion_index", "actual_travel_time", "max_wind_speed_kmh", "avg_temperature",
             "num_mot_veh_per_dwg_tot_dwgs"]
    X, y = cases[feats].to_numpy(float), cases["avg_pm25"].to_numpy(float)
    coef = np.linalg.lstsq(X - X.mean(axis=0), y - y.mean(), rcond=None)[0]
    intercept = y.mean() - X.mean(axis=0) @ coef
    pred = {r.Segment: r.predicted_pm25 for r in stats.pm25_regression(spark, sf001).collect()}
    for seg, row in zip(cases["Segment"], X):
        assert pred[seg] == pytest.approx(intercept + row @ coef, rel=1e-6, abs=1e-6)
    line = stats.calibration_line(spark, sf001).collect()[0]
    p = np.array([pred[s] for s in cases["Segment"]])
    if len(set(y)) >= 2:
        slope, icpt = np.polyfit(y, p, 1)
        assert line.slope == pytest.approx(slope, rel=1e-6) and line.intercept == pytest.approx(icpt, rel=1e-6)
    assert (line.actual_min, line.actual_max, line.n) == (y.min(), y.max(), len(y))


def test_marker_layer_counts(spark, sf001):
    rows = profile.map_marker_layer(spark, sf001).collect()
    kinds = {k: sum(1 for r in rows if r.kind == k) for k in ("air", "weather", "traffic")}
    assert kinds["air"] == profile.air_station_report(spark, sf001).count()
    assert kinds["weather"] == profile.weather_station_report(spark, sf001).count()
    assert kinds["traffic"] == profile.line_start_points(spark, sf001).count()
    for r in rows:
        if r.kind == "air":
            assert r.popup.startswith(r.tooltip + " (PM2.5: ") and r.colour == "blue"
            value = r.popup.split("(PM2.5: ")[1].split(" ")[0]
            assert value == "nan" or not math.isnan(float(value))
