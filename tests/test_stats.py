import math

import numpy as np
import pytest

from metrosense.operators import stats


@pytest.fixture(scope="module")
def values(spark):
    rnd = np.random.default_rng(3)
    xs = list(np.round(rnd.normal(15, 5, 400), 1)) + [None, None]
    rows = [(float(x) if x is not None else None, i, 7.0, float(i % 5) if i % 3 else None) for i, x in enumerate(xs)]
    return spark.createDataFrame(rows, "v double, i int, c double, w double"), [x for x in xs if x is not None]


def test_histogram_matches_numpy(values):
    df, xs = values
    got = stats.value_histogram(df, "v", 30).orderBy("bin").collect()
    counts, edges = np.histogram(xs, bins=30, range=(min(xs), max(xs)))
    assert [r["count"] for r in got] == list(counts)
    assert got[0].lower == min(xs) and got[-1].upper == max(xs)
    const = stats.value_histogram(df, "c", 4).orderBy("bin").collect()
    assert [(r.lower, r["count"]) for r in const] == [(6.5, 0), (6.75, 0), (7.0, 402), (7.25, 0)]


def test_density_matches_numpy(values):
    df, xs = values
    x = np.array(xs)
    n, s = len(x), x.std(ddof=1)
    h = s * n ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = stats.density_curve(df, "v").orderBy("point").collect()
    assert np.allclose([r.density for r in got], dens, rtol=1e-9)
    assert got[5].scaled == pytest.approx(dens[5] * n * (x.max() - x.min()) / 30)
    assert stats.density_curve(df, "c").count() == 0


def test_column_profile_matches_numpy(values):
    df, xs = values
    rows = {r.column: r for r in stats.column_profile(df).collect()}
    v = rows["v"]
    assert v.spark_type == "double" and v.non_null == len(xs)
    assert v.p25 == pytest.approx(np.percentile(xs, 25)) and v.p75 == pytest.approx(np.percentile(xs, 75))
    assert v.std == pytest.approx(np.std(xs, ddof=1))
    assert rows["i"].spark_type == "int"


def test_quantiles_within_rank_error(values):
    df, xs = values
    srt = sorted(xs)
    for r in stats.column_quantiles_approx(df, ["v"]).collect():
        ranks = [i + 1 for i, x in enumerate(srt) if x == r.value]
        assert min(abs(k - r.quantile * r.n) for k in ranks) <= 0.01 * r.n


def test_correlation_pairwise_complete_and_constant(values):
    df, _ = values
    got = {(r.col_a, r.col_b): r for r in stats.correlation_matrix(df, ["v", "i", "c", "w"]).collect()}
    pdf = df.toPandas()
    assert got[("v", "w")].corr == pytest.approx(pdf["v"].corr(pdf["w"]))
    assert got[("w", "v")].n_pairs == pdf[["v", "w"]].dropna().shape[0]
    assert got[("c", "v")].corr is None and got[("v", "v")].corr == pytest.approx(1.0)
    assert len(got) == 16


def test_least_squares_min_norm_with_collinear_feature(spark):
    rnd = np.random.default_rng(1)
    x1, x2 = rnd.normal(size=30), rnd.normal(size=30)
    y = 3 + 2 * x1 - x2 + rnd.normal(scale=0.1, size=30)
    rows = [(f"r{i}", float(a), float(b), float(2 * a), float(t)) for i, (a, b, t) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "Segment string, a double, b double, a2 double, y double")
    fit = stats.fit_least_squares(df, ["a", "b", "a2"], "y")
    X = np.column_stack([x1, x2, 2 * x1])
    Xc, yc = X - X.mean(axis=0), y - y.mean()
    coef = np.linalg.lstsq(Xc, yc, rcond=None)[0]
    assert np.allclose(fit.coefficients, coef, atol=1e-8)
    assert fit.intercept == pytest.approx(y.mean() - X.mean(axis=0) @ coef)
    predicted = stats.predict(df, fit, "p")
    pred = predicted.toPandas()
    line = stats.calibration_line(predicted, "y", "p").collect()[0]
    slope, intercept = np.polyfit(pred["y"], pred["p"], 1)
    assert line.slope == pytest.approx(slope) and line.intercept == pytest.approx(intercept) and line.n == 30


def test_kmeans_is_a_fixed_point(spark):
    rnd = np.random.default_rng(2)
    pts = [(float(x), float(y)) for c in [(0, 0), (5, 5), (0, 8)] for x, y in rnd.normal(c, 0.5, size=(15, 2))]
    df = spark.createDataFrame(pts, "latitude double, longitude double")
    labelled, centres = stats.kmeans_fixed_point(df, 3)
    rows = labelled.collect()
    assert centres == sorted(centres)
    for k, (cx, cy) in enumerate(centres):
        members = [(r.latitude, r.longitude) for r in rows if r.cluster == k]
        assert members
        assert np.allclose(np.mean(members, axis=0), (cx, cy))
    for r in rows:
        d = [(r.latitude - cx) ** 2 + (r.longitude - cy) ** 2 for cx, cy in centres]
        assert r.cluster == int(np.argmin(d))


def test_prediction_carries_the_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9)], "x double, y double")
    fit = stats.fit_least_squares(df, ["x"], "y")
    meta = stats.predict(df, fit, "p").schema["p"].metadata
    assert meta["intercept"] == pytest.approx(fit.intercept) and meta["coefficients"]["x"] == pytest.approx(fit.coefficients[0])


def test_column_profile_approximate_option(values):
    df, xs = values
    exact = {r.column: r for r in stats.column_profile(df).collect()}
    approx = {r.column: r for r in stats.column_profile(df, approx_accuracy=10000).collect()}
    assert approx["v"].mean == exact["v"].mean and abs(approx["v"].p50 - exact["v"].p50) <= 0.5
