"""Statistics over tables: column profiles, histograms, kernel density,
quantiles, correlation, least squares and k-means.

Every data pass is a Spark aggregation with partial (map-side) aggregation.
Only fixed-size results reach the Spark driver: a handful of scalars (bounds,
moments) or a k-by-k matrix; the rows never do."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from metrosense.session import materialize

NUMERIC = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def exact_quantiles(df: DataFrame, columns: list[str], quantiles: list[float]) -> DataFrame:
    """``column`` and ``values``, its exact quantiles, interpolated between
    neighbours; a column without values has no row.

    Selection by rank: distinct values are counted, dealt out by range and stored, so
    that each task holds a stretch of the order. Counts per stretch tell where a rank
    lies, and only there values are numbered. No task holds all values of a column."""
    value = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns)))
    counts = df.select(value.alias("v")).select("v.*").where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    stretches = materialize(counts.repartitionByRange("column", "value").withColumn("stretch", F.spark_partition_id()))

    in_order = Window.partitionBy("column").orderBy("stretch")
    totals = (stretches.groupBy("column", "stretch").agg(F.sum("n").alias("held"))
              .withColumn("before", F.sum("held").over(in_order) - F.col("held"))
              .withColumn("all", F.sum("held").over(Window.partitionBy("column"))))
    place = F.explode(F.array(*map(F.lit, quantiles))) if quantiles else F.explode(F.array().cast("array<double>"))
    ranks = (totals.select("*", place.alias("quantile")).withColumn("place", F.col("quantile") * (F.col("all") - 1))
             .select("*", F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))).alias("rank"))
             .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("held"))))
    here = stretches.join(ranks.select("column", "stretch", "before").distinct(), ["column", "stretch"])
    until = F.col("before") + F.sum("n").over(Window.partitionBy("column", "stretch").orderBy("value"))
    numbered = here.withColumn("until", until).select("column", "stretch", "value", (F.col("until") - F.col("n")).alias("first"), "until")
    found = (ranks.select("column", "stretch", "quantile", "place", "rank").join(numbered, ["column", "stretch"])
             .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
             .groupBy("column", "quantile", "place").agg(F.min("value").alias("low"), F.max("value").alias("high")))
    part = F.col("place") - F.floor("place")
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - part) * F.col("low") + part * F.col("high"))
    return found.groupBy("column").agg(F.array_sort(F.collect_list(F.struct("quantile", between.alias("value")))).alias("q")).select(
        "column", F.transform("q", lambda q: q["value"]).alias("values"))


def column_profile(df: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Type and non-null count of every column; for numeric columns also
    mean, sample deviation, min, exact interpolated quartiles and max. With
    ``approx_accuracy`` the quartiles come from bounded sketches
    (``percentile_approx``) in the same pass as the rest."""
    nums = numeric_columns(df)
    aggs: list[Column] = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(c).alias(f"n{i}"))
        if f.name in nums:
            d = c.cast("double")
            aggs += [F.avg(d).alias(f"mean{i}"), F.stddev_samp(d).alias(f"std{i}"), F.min(d).alias(f"min{i}"), F.max(d).alias(f"max{i}")]
            if approx_accuracy is not None:
                aggs.append(F.percentile_approx(d, [0.25, 0.5, 0.75], approx_accuracy).cast("array<double>").alias(f"q{i}"))
    wide = df.agg(*aggs)
    none, rows = F.lit(None).cast("double"), []
    for i, f in enumerate(df.schema.fields):
        is_number = f.name in nums
        stats = {"mean": F.col(f"mean{i}"), "std": F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")), "min": F.col(f"min{i}"),
                 "max": F.col(f"max{i}")} if is_number else dict.fromkeys(("mean", "std", "min", "max"), none)
        quartiles = F.col(f"q{i}") if is_number and approx_accuracy is not None else F.lit(None).cast("array<double>")
        rows.append(F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("spark_type"), F.col(f"n{i}").alias("non_null"),
                             *[c.alias(n) for n, c in stats.items()], quartiles.alias("values")))
    profile = wide.select(F.inline(F.array(*rows)))
    if approx_accuracy is None and nums:
        profile = profile.drop("values").join(exact_quantiles(df, nums, [0.25, 0.5, 0.75]), "column", "left")
    return profile.select("column", "spark_type", "non_null", "mean", "std", "min",
                          *(F.get("values", i).alias(f"p{q}") for i, q in enumerate((25, 50, 75))), "max")


def _scalar_bounds(df: DataFrame, column: str):
    c = F.col(column).cast("double")
    return df.agg(F.count(c).alias("n"), F.min(c).alias("lo"), F.max(c).alias("hi"),
                  F.stddev_samp(c).alias("s")).first()


def value_histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins kept.

    The two bounds are computed first (one small aggregation) and enter the
    counting pass as literals."""
    spark = df.sparkSession
    b = _scalar_bounds(df, column)
    schema = "bin int, lower double, upper double, count bigint"
    if b is None or b["n"] == 0:
        return spark.createDataFrame([], schema)
    lo, hi = float(b["lo"]), float(b["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(column).cast("double")
    lower = lambda k: F.lit(lo) + (k - 1) * F.lit(width)
    k0 = F.least(F.greatest(F.floor((x - lo) / width).cast("int") + 1, F.lit(1)), F.lit(bins))
    # Correct the float estimate so that lower(k) <= x < upper(k) holds exactly.
    k1 = F.when((x < lower(k0)) & (k0 > 1), k0 - 1).when((x >= lower(k0 + 1)) & (k0 < bins), k0 + 1).otherwise(k0)
    counts = df.where(x.isNotNull()).groupBy(k1.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select("bin", lower(F.col("bin")).alias("lower"),
                      F.when(F.col("bin") == bins, F.lit(hi)).otherwise(lower(F.col("bin") + 1)).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def density_curve(df: DataFrame, column: str, bins: int = 30, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, bandwidth
    ``s * n^(-1/5)``; ``scaled`` matches histogram counts.

    Values are first reduced to (value, multiplicity); the grid's sums are
    then ``points`` aggregate columns of one partially aggregated pass."""
    spark = df.sparkSession
    b = _scalar_bounds(df, column)
    schema = "point int, x double, density double, scaled double"
    # A constant column has zero deviation; test it exactly (min = max), since
    # the computed deviation may carry rounding noise.
    if b is None or b["n"] < 2 or b["lo"] == b["hi"] or not b["s"]:
        return spark.createDataFrame([], schema)
    n, lo, hi, s = int(b["n"]), float(b["lo"]), float(b["hi"]), float(b["s"])
    h = s * n ** (-0.2)
    grid = [lo + (hi - lo) * i / (points - 1) for i in range(points)]
    vals = (df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
            .groupBy("v").agg(F.count(F.lit(1)).alias("w")))
    sums = vals.agg(*[F.sum(F.col("w") * F.exp(-F.pow((F.lit(x) - F.col("v")) / h, 2) / 2)).alias(f"k{i}")
                      for i, x in enumerate(grid)])
    norm = n * h * math.sqrt(2 * math.pi)
    scale = n * (hi - lo) / bins
    rows = [F.struct(F.lit(i).alias("point"), F.lit(x).alias("x"), (F.col(f"k{i}") / norm).alias("density"))
            for i, x in enumerate(grid)]
    out = sums.select(F.inline(F.array(*rows)))
    return out.select("point", "x", "density", (F.col("density") * scale).alias("scaled"))


def column_quantiles_approx(df: DataFrame, columns: list[str], quantiles=(0.25, 0.5, 0.75),
                            accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantile sketches (``percentile_approx``), rank error
    about ``1 / accuracy`` of n, plus the exact non-null count."""
    aggs = []
    for i, c in enumerate(columns):
        d = F.col(c).cast("double")
        aggs += [F.percentile_approx(d, list(quantiles), accuracy).alias(f"q{i}"), F.count(d).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(float(q)).alias("quantile"),
                     F.col(f"q{i}")[j].alias("value"), F.col(f"n{i}").alias("n"))
            for i, c in enumerate(columns) for j, q in enumerate(quantiles)]
    return wide.select(F.inline(F.array(*rows)))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns on
    pairwise-complete rows; null when fewer than two rows or a constant column.

    Each row is turned into one row per pair, and one small aggregation by pair
    computes the co-moments (Welford style, so large offsets such as station
    numbers keep their precision) before the shuffle. Constancy is tested exactly, as min < max."""
    cols = columns or numeric_columns(df)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    values = df.select(F.array(*(F.col(f"`{c}`").cast("double") for c in cols)).alias("v"))
    names = F.array(*map(F.lit, cols))
    places = F.array(*(F.struct(F.lit(cols.index(a)).alias("i"), F.lit(cols.index(b)).alias("j")) for a, b in pairs))
    both = values.select("v", F.explode(places).alias("p")).select(
        "p.*", F.get("v", F.col("p.i")).alias("x"), F.get("v", F.col("p.j")).alias("y")).where("x is not null and y is not null")
    moments = both.groupBy("i", "j").agg(
        F.count("*").alias("n_pairs"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varies"))
    every = df.sparkSession.range(1, numPartitions=1).select(F.inline(places))  # pairs without rows keep theirs
    spread = F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when((F.col("n_pairs") >= 2) & F.col("varies") & (spread > 0), F.col("sxy") / spread)
    rows = every.join(moments, ["i", "j"], "left").select("i", "j", corr.alias("corr"), F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"))
    turned = F.when(F.col("i") == F.col("j"), F.array(F.struct("i", "j"))).otherwise(
        F.array(F.struct("i", "j"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"))))
    return rows.select(F.explode(turned).alias("p"), "corr", "n_pairs").select(
        F.get(names, F.col("p.i")).alias("col_a"), F.get(names, F.col("p.j")).alias("col_b"), "corr", "n_pairs")


@dataclass(frozen=True)
class LinearFit:
    intercept: float | None
    coefficients: tuple[float, ...]
    features: tuple[str, ...]
    n: int


def fit_least_squares(df: DataFrame, features: list[str], target: str) -> LinearFit:
    """Ordinary least squares with an intercept: the minimum-norm solution
    on centred features and target.

    Spark computes the means, then the centred cross-product matrix, in two
    aggregation passes; only the (p+1)-square matrix reaches the Spark driver,
    where NumPy's pseudo-inverse solves it."""
    cols = features + [target]
    m = df.agg(F.count(F.lit(1)).alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    n = int(m["n"])
    if n == 0:
        return LinearFit(None, tuple(), tuple(features), 0)
    means = {c: float(m[c]) for c in cols}
    centred = {c: F.col(c).cast("double") - F.lit(means[c]) for c in cols}
    prods = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    s = df.agg(*[F.sum(centred[a] * centred[b]).alias(f"{i}") for i, (a, b) in enumerate(prods)]).first()
    p = len(cols)
    mat = np.zeros((p, p))
    for i, (a, b) in enumerate(prods):
        ia, ib = cols.index(a), cols.index(b)
        mat[ia, ib] = mat[ib, ia] = float(s[f"{i}"])
    xtx, xty = mat[:-1, :-1], mat[:-1, -1]
    coef = np.linalg.pinv(xtx) @ xty
    intercept = means[target] - float(np.dot([means[c] for c in features], coef))
    return LinearFit(intercept, tuple(float(v) for v in coef), tuple(features), n)


def predict(df: DataFrame, fit: LinearFit, name: str = "prediction") -> DataFrame:
    """Adds the fitted values; the fit (intercept and coefficients) travels
    with the result as the column's metadata."""
    expr = F.lit(fit.intercept)
    for f, c in zip(fit.features, fit.coefficients):
        expr = expr + F.lit(c) * F.col(f).cast("double")
    meta = {"intercept": fit.intercept, "coefficients": dict(zip(fit.features, fit.coefficients)), "n": fit.n}
    return df.withColumn(name, expr.alias(name, metadata=meta))


def coefficients_frame(df: DataFrame, fit: LinearFit) -> DataFrame:
    rows = [("intercept", fit.intercept)] + list(zip(fit.features, fit.coefficients))
    return df.sparkSession.createDataFrame(rows, "term string, value double")


def calibration_line(pred: DataFrame, actual: str = "avg_pm25", predicted: str = "predicted_pm25") -> DataFrame:
    """Least-squares line ``predicted = slope * actual + intercept`` and the
    range of actual values; null slope with fewer than two distinct actuals."""
    y, p = F.col(actual), F.col(predicted)
    g = pred.agg(F.regr_sxy(p, y).alias("sxy"), F.regr_sxx(p, y).alias("sxx"), F.regr_avgx(p, y).alias("mx"),
                 F.regr_avgy(p, y).alias("my"), F.min(y).alias("actual_min"), F.max(y).alias("actual_max"),
                 F.min(F.when(p.isNotNull(), y)).alias("ymin"), F.max(F.when(p.isNotNull(), y)).alias("ymax"),
                 F.count(F.lit(1)).alias("n"))
    slope = F.when((F.col("sxx") > 0) & (F.col("ymin") < F.col("ymax")), F.col("sxy") / F.col("sxx"))
    return g.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    "actual_min", "actual_max", "n")


def kmeans_fixed_point(points: DataFrame, k: int = 3, x: str = "latitude", y: str = "longitude",
                       seed: int = 7) -> tuple[DataFrame, list[tuple[float, float]]]:
    """k-means on raw (x, y) refined to an exact fixed point.

    Spark ML's k-means|| gives the start; Lloyd rounds then run as Spark
    aggregations (k centres on the Spark driver) until assignments stop changing.
    Labels are ordered by centre x, then y; ties go to the lower label."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    distinct = pts.select(x, y).distinct().count()
    if distinct < 2:  # Spark ML needs two clusters
        centres = [(float(r[x]), float(r[y])) for r in pts.select(x, y).distinct().collect()]
        return pts.withColumn("cluster", F.lit(0)), centres
    kk = min(k, distinct)
    vec = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(pts.select(x, y))
    model = KMeans(k=kk, seed=seed, featuresCol="_features", maxIter=50, tol=0.0).fit(vec)
    centres = sorted((float(c[0]), float(c[1])) for c in model.clusterCenters())

    def assign(cs):
        d = [F.pow(F.col(x) - cx, 2) + F.pow(F.col(y) - cy, 2) for cx, cy in cs]
        best = F.lit(0)
        best_d = d[0]
        for i in range(1, len(cs)):
            best = F.when(d[i] < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, d[i])
        return best

    while True:
        stats = pts.groupBy(assign(centres).alias("c")).agg(F.avg(x).alias("cx"), F.avg(y).alias("cy")).collect()
        moved = {int(r["c"]): (float(r["cx"]), float(r["cy"])) for r in stats}
        new = [moved.get(i, centres[i]) for i in range(len(centres))]
        if len(moved) < len(centres) and distinct >= len(centres):
            # Reseed an empty cluster with the point farthest from its centre.
            far = pts.select(x, y, assign(new).alias("c")).orderBy(
                F.desc(F.least(*[F.pow(F.col(x) - cx, 2) + F.pow(F.col(y) - cy, 2) for cx, cy in new])),
                x, y).first()
            missing = [i for i in range(len(new)) if i not in moved][0]
            new[missing] = (float(far[x]), float(far[y]))
        new = sorted(new)
        still = all(abs(a - b) <= 1e-12 for p, q in zip(new, centres) for a, b in zip(p, q))
        if still:
            break
        centres = new
    labelled = pts.select("*", assign(centres).alias("cluster"))
    return labelled, centres
