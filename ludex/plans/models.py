"""Model families over the price features, with their sweeps.

Built-in Spark ML learners are used where Spark has them (linear, ridge and
lasso regression, logistic regression, naive Bayes, decision trees, linear
SVM, K-means), fitted on identical rows collapsed into weighted points.
Forests are bootstrap-weighted trees (``ludex.plans.forest``).  Where
Spark has no learner, the work is still distributed: k-nearest neighbours
and the Euclidean silhouette compare blocks of distinct feature points
(``ludex.plans.points``); neural networks take their steps by gradients that
Spark sums over all tasks.
"""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes)
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.prices import FREE_BELOW
from ludex.operators.ranking import top_n
from ludex.operators.scalars import attach, exact_quantiles
from ludex.plans import features as FE
from ludex.plans.leveled_forest import grow, score_depths
from ludex.plans.metrics import classification_metrics, regression_metrics
from ludex.plans.forest import MAX_TREE_DEPTH, POINTS_PER_PARTITION, BaggedForest, bootstrap_points
from ludex.plans.clusters import fit_kmeans, label_points, ward_labels, ward_tree
from ludex.plans.points import knn_predictions, silhouette, silhouettes
from ludex.plans.price_model import SEED
from ludex.session import output_dir
from ludex.sources.sinks import new_run_path, read_latest, replace_table
from ludex.sources.tables import read_table

SPLITS = ("train", "validation", "test")
# Independent model fits submitted to Spark at the same time.
PARALLEL_FITS = 8


# ---------------------------------------------------------------- inputs

def regression_rows(spark: SparkSession, data_dir: str, n_pc: int | None, seed: int = SEED) -> DataFrame:
    """Rows with a price: codes over those rows, split, scaled on train rows,
    optionally projected onto ``n_pc`` principal components of train rows.
    Columns: split, eur, x1..xm."""
    p = read_table(spark, data_dir, "purchases", with_row_key=True).where(F.col("eur").isNotNull())
    feats, _, _ = FE.encode_price_features(p)
    return _prepare(FE.assign_split(feats, seed), FE.PRICE_FEATURES, n_pc, ["eur"])


def classification_rows(spark: SparkSession, data_dir: str, cols, n_pc: int, seed: int = SEED) -> DataFrame:
    """All rows labelled expensive: codes over all rows, split, scaled on
    train rows, projected onto ``n_pc`` components.  Columns: split, eur,
    label, x1..xm."""
    p = FE.expensive_label(read_table(spark, data_dir, "purchases", with_row_key=True), "label")
    feats, _, _ = FE.encode_price_features(p)
    return _prepare(FE.assign_split(feats, seed), cols, n_pc, ["eur", "label"])


def code_points(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The rows that :func:`classification_rows` gives for the two codes and two
    components, equal ones as one with their number in ``rows``.

    They are counted before anything is encoded, so what follows handles about
    one row per game and split.  Columns: split, label, x1, x2, rows."""
    p = FE.expensive_label(read_table(spark, data_dir, "purchases", with_row_key=True), "label")
    own, codes = ["developers", "genres", "release_date"], ["developers_code", "genres_code"]
    counted = FE.assign_split(p, seed).groupBy("split", "label", *own).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
    feats, _, _ = FE.encode_price_features(counted)
    points = feats.groupBy("split", "label", *codes).agg(F.sum("rows").alias("rows")).checkpoint(eager=True)
    train, scaled = F.col("split") == "train", [f"scaled_{c}" for c in codes]
    points = FE.apply_scaler(points, FE.fit_counted_scaler(points.where(train), codes, "rows"), codes)
    means, dirs, _ = FE.fit_pca(points, scaled, 2, train, "rows")
    return FE.apply_pca(points, scaled, means, dirs, prefix="x").select("split", "label", "x1", "x2", "rows").checkpoint(eager=True)


def _with_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with the number of rows each stands for, one unless they say so."""
    return rows if "rows" in rows.columns else rows.withColumn("rows", F.lit(1))


def _prepare(rows: DataFrame, cols, n_pc: int | None, keep) -> DataFrame:
    cols = list(cols)
    rows = rows.select("split", *keep, *cols).checkpoint(eager=True)
    train = F.col("split") == "train"
    scaled = FE.apply_scaler(rows, FE.fit_scaler(rows, cols, train), cols)
    sc = [f"scaled_{c}" for c in cols]
    if n_pc:
        means, dirs, _ = FE.fit_pca(scaled, sc, n_pc, train)
        scaled = FE.apply_pca(scaled, sc, means, dirs, prefix="x")
        xs = [f"x{i + 1}" for i in range(n_pc)]
    else:
        scaled = scaled.select("*", *[F.col(c).alias(f"x{i + 1}") for i, c in enumerate(sc)])
        xs = [f"x{i + 1}" for i in range(len(sc))]
    out = VectorAssembler(inputCols=xs, outputCol="features").transform(scaled.select("split", *keep, *xs))
    return out.checkpoint(eager=True)


def _xs(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("x") and c[1:].isdigit()]


def weighted_points(rows: DataFrame, label: str, xs=None, count: str | None = None) -> DataFrame:
    """Identical (features, label) rows collapsed into one point weighted by
    its row count.  Every learner fitted on these points with ``weightCol``
    minimises the same sum over rows, but each optimiser pass reads about
    one point per game instead of every purchase row.  ``count`` names the
    column that says how many rows each of ``rows`` stands for, one if not given."""
    xs = list(xs or _xs(rows))
    pts = rows.groupBy(*xs, label).agg(F.sum(count or F.lit(1)).cast("double").alias("w"))
    return VectorAssembler(inputCols=xs, outputCol="features").transform(pts)


def stored_for_passes(points: DataFrame) -> DataFrame:
    """``points`` stored for many passes, in no more partitions than they need."""
    points = points.checkpoint(eager=True)
    return points.coalesce(max(1, -(-points.count() // POINTS_PER_PARTITION))).checkpoint(eager=True)


def _per_split(pred: DataFrame, metric, splits, label: str, prediction: str = "prediction") -> DataFrame:
    parts = [metric(pred.where(F.col("split") == s), label, prediction).select(F.lit(s).alias("split"), "*")
             for s in splits]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- regression

def _least_squares(rows: DataFrame):
    """Exact least squares (normal equations) on the train rows."""
    return LinearRegression(featuresCol="features", labelCol="eur", regParam=0.0, solver="normal",
                            standardization=False, weightCol="w").fit(
        weighted_points(rows.where("split = 'train'"), "eur"))


def linear_price_regression(rows: DataFrame) -> DataFrame:
    """Metrics of the least-squares model on every split."""
    return _per_split(_least_squares(rows).transform(rows), regression_metrics, SPLITS, "eur")


def linear_price_call(rows: DataFrame, predictions_path: str) -> DataFrame:
    """Accuracy of the least-squares model as a cheap-or-expensive call on the
    test rows: both price and prediction are cut at the median prediction.
    Writes eur and prediction of every test row to ``predictions_path``."""
    pred = replace_table(_least_squares(rows).transform(rows.where("split = 'test'")).select("eur", "prediction"),
                         predictions_path)
    called, expensive = (F.col(c) >= F.col("threshold") for c in ("prediction", "eur"))
    return attach(pred, exact_quantiles(pred, "prediction", [0.5], ["threshold"])).agg(
        F.count(F.lit(1)).alias("rows"), F.max("threshold").alias("threshold"),
        F.count_if(called).alias("called_expensive"), F.count_if(expensive).alias("expensive"),
        F.avg((called == expensive).cast("double")).alias("accuracy"))


def _penalised(rows: DataFrame, alphas, l1: bool) -> DataFrame:
    train = rows.where("split = 'train'")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("eur").alias("sy")).first()
    train = weighted_points(train, "eur").checkpoint(eager=True)
    out = []
    for alpha in alphas:
        if l1:
            lr = LinearRegression(featuresCol="features", labelCol="eur", elasticNetParam=1.0, regParam=alpha,
                                  standardization=False, maxIter=1000, tol=1e-12, weightCol="w")
        else:
            lr = LinearRegression(featuresCol="features", labelCol="eur", elasticNetParam=0.0,
                                  regParam=alpha * stats.sy / stats.n, standardization=False, solver="normal",
                                  weightCol="w")
        model = lr.fit(train)
        m = regression_metrics(model.transform(rows.where("split = 'test'")), "eur", "prediction")
        nz = int(np.count_nonzero(model.coefficients.toArray()))
        out.append(m.select(F.lit(float(alpha)).alias("alpha"), "rmse", "mae", "r2", F.lit(nz).alias("nonzero")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    best = top_n(res, 1, [F.asc("rmse"), F.asc("alpha")], rank_col=None).select("alpha", F.lit(True).alias("best"))
    return res.join(best, "alpha", "left").withColumn("best", F.coalesce("best", F.lit(False))).orderBy("alpha")


ALPHAS = (0.01, 0.1, 1.0, 10.0, 100.0)


def ridge_alpha_sweep(rows: DataFrame, alphas=ALPHAS) -> DataFrame:
    """Ridge (sum of squared residuals + alpha * squared slopes) per alpha.

    Spark's normal-equation solver standardises the label internally, so
    the penalty alpha maps to regParam = alpha * std(y) / n."""
    return _penalised(rows, alphas, l1=False).drop("nonzero")


def lasso_alpha_sweep(rows: DataFrame, alphas=ALPHAS) -> DataFrame:
    """Lasso ((1/2n) sum of squared residuals + alpha * absolute slopes)."""
    return _penalised(rows, alphas, l1=True)


# ---------------------------------------------------------------- classifiers

def logistic_expensive_classifier(rows: DataFrame, c: float = 1.0) -> DataFrame:
    """L2 logistic regression with strength C: regParam = 1 / (C * n)."""
    train = weighted_points(rows.where("split = 'train'"), "label").checkpoint(eager=True)
    n = train.agg(F.sum("w")).first()[0]
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c * n),
                               elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-10,
                               weightCol="w").fit(train)
    return _per_split(model.transform(rows), classification_metrics, ("validation", "test"), "label")


def gaussian_nb_classifier(rows: DataFrame) -> DataFrame:
    model = NaiveBayes(featuresCol="features", labelCol="label", modelType="gaussian", weightCol="w") \
        .fit(weighted_points(rows.where("split = 'train'"), "label"))
    return _per_split(model.transform(rows), classification_metrics, ("validation", "test"), "label")


def tree_rules(debug: str, depth: int) -> str:
    """The rules of a tree's debug text down to ``depth`` levels (Spark
    indents the root split by two blanks and each deeper level by one more)."""
    keep = []
    for line in debug.splitlines()[1:]:
        level = len(line) - len(line.lstrip(" ")) - 1
        if level <= depth:
            keep.append(line)
    return "\n".join(keep)


def expensive_tree_classifier(rows: DataFrame, rules_path: str | None = None) -> DataFrame:
    model = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="gini", maxDepth=5,
                                   maxBins=256, seed=SEED, weightCol="w").fit(
        weighted_points(rows.where("split = 'train'"), "label"))
    if rules_path:
        spark = rows.sparkSession
        text = spark.createDataFrame([(line,) for line in tree_rules(model.toDebugString, 3).splitlines()],
                                     "value string")
        text.coalesce(1).write.text(new_run_path(rules_path))
    return _per_split(model.transform(rows), classification_metrics, ("validation", "test"), "label")


def radial_features(df: DataFrame, xs, gamma: float, dims: int = 200, seed: int = SEED) -> DataFrame:
    """Random Fourier features approximating the radial kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2 * gamma), size=(dims, len(xs)))
    b = rng.uniform(0, 2 * np.pi, size=dims)
    scale = float(np.sqrt(2.0 / dims))
    feats = [F.lit(scale) * F.cos(sum(F.col(x) * F.lit(float(w[i, j])) for j, x in enumerate(xs)) + F.lit(float(b[i])))
             for i in range(dims)]
    wide = df.drop("features").select("*", *[f.alias(f"r{i}") for i, f in enumerate(feats)])
    return VectorAssembler(inputCols=[f"r{i}" for i in range(dims)], outputCol="features").transform(wide)


def svm_kernel_comparison(rows: DataFrame, c: float = 1.0, rff_dims: int = 200) -> DataFrame:
    """Soft-margin classifiers with linear, radial and cubic kernels.

    Spark has a linear SVM only; the radial kernel is approximated by random
    Fourier features and the cubic one by explicit degree-3 terms, each fed
    to the linear SVM, which is the standard way to scale kernel SVMs to
    many rows.  ``rows`` may be counted ones, as from :func:`code_points`."""
    xs = _xs(rows)
    counted = _with_counts(rows).groupBy("split", "label", *xs).agg(F.sum("rows").alias("rows")).checkpoint(eager=True)
    train = counted.where("split = 'train'")
    n = train.agg(F.sum("rows")).first()[0]
    means = train.agg(*[(F.sum(F.col(x) * F.col("rows")) / n).alias(x) for x in xs]).first()
    var = np.mean(train.agg(*[F.sum(F.pow(F.col(x) - F.lit(means[x]), F.lit(2)) * F.col("rows")) / n for x in xs]).first())
    gamma = 1.0 / (len(xs) * var) if var > 0 else 1.0
    points = stored_for_passes(weighted_points(train, "label", xs, "rows").drop("features"))
    maps = {
        "linear": lambda df: VectorAssembler(inputCols=xs, outputCol="features").transform(df),
        "rbf": lambda df: radial_features(df, xs, gamma, rff_dims, SEED),
        "poly": lambda df: PolynomialExpansion(degree=3, inputCol="base", outputCol="features").transform(
            VectorAssembler(inputCols=xs, outputCol="base").transform(df)),
    }
    test = counted.where("split = 'test'").select("label", "rows", *xs)
    out = []
    for name, mapping in maps.items():
        data = mapping(points).select("label", "w", "features").checkpoint(eager=True)
        svc = LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (c * n), maxIter=200,
                        standardization=name != "linear", tol=1e-6, weightCol="w")
        start = time.perf_counter()
        model = svc.fit(data)
        secs = time.perf_counter() - start
        m = classification_metrics(model.transform(mapping(test)), "label", "prediction", "rows").checkpoint(eager=True)
        out.append(m.select(F.lit(name).alias("kernel"), "accuracy", "precision", "recall", "f1",
                            F.lit(secs).alias("fit_seconds")))
    res = out[0].unionByName(out[1]).unionByName(out[2])
    fastest = top_n(res, 1, [F.asc("fit_seconds"), F.asc("kernel")], rank_col=None).select(
        "kernel", F.lit(True).alias("fastest"))
    return res.join(fastest, "kernel", "left").withColumn("fastest", F.coalesce("fastest", F.lit(False)))


# ---------------------------------------------------------------- knn

def knn_k_sweep(rows: DataFrame, ks=range(1, 21)) -> DataFrame:
    """Validation accuracy for each k, and test metrics of the best.  ``rows``
    may be counted ones, as from :func:`code_points`."""
    xs, rows = _xs(rows), _with_counts(rows)
    held = rows.where("split <> 'train'").groupBy("split", "label", *xs).agg(F.sum("rows").alias("rows"))
    preds = knn_predictions(rows.where("split = 'train'"), held, xs, ks, count="rows")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)
    scored = held.join(preds, xs).groupBy("split", "k", "label", "prediction").agg(
        F.sum("rows").alias("rows"), F.sum(hit).alias("hits")).checkpoint(eager=True)
    val = scored.where("split = 'validation'").groupBy("k").agg(
        (F.sum("hits") / F.sum("rows")).alias("validation_accuracy"))
    best = top_n(val, 1, [F.desc("validation_accuracy"), F.asc("k")], rank_col=None).select("k")
    test = classification_metrics(scored.where("split = 'test'").join(best, "k"), "label", "prediction", "rows")
    chosen = best.crossJoin(test.drop("rows")).withColumn("chosen", F.lit(True))
    return val.join(chosen, "k", "left").select(
        "k", "validation_accuracy", F.coalesce("chosen", F.lit(False)).alias("chosen"),
        "accuracy", "precision", "recall", "f1").orderBy("k")


# ---------------------------------------------------------------- k-means

def projected_prices(purchases: DataFrame, *keep: str) -> DataFrame:
    """x1 and x2 of every row with a price: (developers, genres, eur, release)
    standardised over these rows and projected onto two components.  Codes are
    numbered over all purchase rows.  A ``row_key`` and the columns ``keep`` stay."""
    feats, _, _ = FE.encode_price_features(purchases)
    feats = feats.where(F.col("eur").isNotNull())
    cols = ["developers_code", "genres_code", "eur", "release_ordinal"]
    kept = [F.col(c).alias(f"kept_{c}") for c in keep]
    keys = [c for c in purchases.columns if c == "row_key"]
    rows = feats.select(*keys, *kept, *[F.col(c).cast("double").alias(c) for c in cols]).checkpoint(eager=True)
    scaled = FE.apply_scaler(rows, FE.fit_scaler(rows, cols), cols)
    sc = [f"scaled_{c}" for c in cols]
    means, dirs, _ = FE.fit_pca(scaled, sc, 2)
    return FE.apply_pca(scaled, sc, means, dirs, prefix="x").select(
        *keys, *[F.col(f"kept_{c}").alias(c) for c in keep], "x1", "x2")


def kmeans_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct projected points with their row counts."""
    points = projected_prices(read_table(spark, data_dir, "purchases"))
    return points.groupBy("x1", "x2").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def kmeans_k_sweep(points: DataFrame, ks=range(2, 11), starts: int = 10, labels_path: str | None = None) -> DataFrame:
    """Best of ``starts`` K-means runs per k (weighted by row counts), with
    inertia and Euclidean silhouette of the assigned labels."""
    xs, spark = ["x1", "x2"], points.sparkSession
    fits = fit_kmeans(points, xs, ks, starts, SEED)
    labelled = label_points(points, xs, fits).checkpoint(eager=True)

    def error(k: int):
        gaps = [F.pow(F.col(x) - F.element_at(F.array(*[F.lit(float(c)) for c in fits[k][:, i]]), F.col(f"k{k}") + 1), 2)
                for i, x in enumerate(xs)]
        return F.coalesce(F.sum(F.col("n") * (gaps[0] + gaps[1])), F.lit(0.0)).alias(f"k{k}")

    inertia = labelled.agg(*[error(k) for k in ks]).first()
    scores = {r.labelling: r.silhouette for r in silhouettes(labelled, xs, [f"k{k}" for k in ks]).collect()}
    results = [(k, float(inertia[f"k{k}"]), scores[f"k{k}"]) for k in ks]
    chosen_k = max(results, key=lambda r: (r[2] if r[2] is not None else -2, -r[0]))[0]
    if labels_path:
        replace_table(labelled.select(*xs, "n", F.col(f"k{chosen_k}").alias("cluster")), labels_path)
    return spark.createDataFrame([(*r, r[0] == chosen_k) for r in results],
                                 "k int, inertia double, silhouette double, chosen boolean").orderBy("k")


def game_segments(purchases: DataFrame, labels_dir: str) -> DataFrame:
    """Every priced game (developers, genres, release day, price) in a K-means
    and a Ward segment, with as many of both as the silhouette chooses."""
    own, xs = ["developers", "genres", "release_ordinal", "eur"], ["x1", "x2"]
    texts = [FE.text_or_missing(c).alias(c) for c in own[:2]]
    games = (projected_prices(purchases, *own).select(*texts, *own[2:], *xs)
             .groupBy(*own, *xs).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True))
    points = games.groupBy(*xs).agg(F.sum("rows").alias("n")).checkpoint(eager=True)
    chosen = kmeans_k_sweep(points, labels_path=labels_dir).where("chosen").first().k
    segments = read_latest(purchases.sparkSession, labels_dir).select(*xs, F.col("cluster").alias("kmeans_cluster"))
    wards = ward_labels(ward_tree(points, xs), chosen, "ward_cluster").select(*xs, "ward_cluster")
    return games.join(segments, xs).join(wards, xs).select(*own, "rows", "kmeans_cluster", "ward_cluster")


# ---------------------------------------------------------------- forests

def forest_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Outlier-filtered, encoded, unscaled rows split 70 / 30."""
    p = read_table(spark, data_dir, "purchases", with_row_key=True)
    feats, _, _ = FE.encode_price_features(FE.price_iqr_filter(p))
    rows = FE.assign_split(feats, seed, shares=(0.7, 0.3), names=("train", "test"))
    rows = rows.select("split", "eur", *[F.col(c).cast("double").alias(c) for c in FE.PRICE_FEATURES])
    return VectorAssembler(inputCols=list(FE.PRICE_FEATURES), outputCol="features").transform(rows) \
        .checkpoint(eager=True)


def rf_depth_sweep(rows: DataFrame, depths=range(1, 50), trees: int = 25) -> DataFrame:
    """Forests of 25 trees for every maximum depth.

    One forest is grown, level by level; its first d levels are the forest of
    depth d, and ``fit_seconds`` is the time by which these were grown.  Depths
    beyond its last level give that level's row."""
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    points = bootstrap_points(train, list(FE.PRICE_FEATURES), "eur", trees, SEED)
    forest = grow(points, FE.PRICE_FEATURES, "eur", trees, min(max(depths), MAX_TREE_DEPTH))
    scores = score_depths(forest, test, "eur", FREE_BELOW).set_index("depth")
    out = []
    for d in depths:
        grown = min(d, forest.depth)
        out.append((d, *map(float, scores.loc[grown, ["rmse", "mae", "r2"]]), forest.seconds[grown - 1]))
    res = rows.sparkSession.createDataFrame(out, "depth int, rmse double, mae double, r2 double, fit_seconds double")
    top = top_n(res, 3, [F.asc("rmse"), F.asc("depth")], rank_col=None).select("depth", F.lit(True).alias("top3"))
    return res.join(top, "depth", "left").withColumn("top3", F.coalesce("top3", F.lit(False))).orderBy("depth")


def rf_trees_sweep(rows: DataFrame, sizes=range(100, 201)) -> DataFrame:
    """Forests of 100..200 trees.  One forest of the largest size is grown;
    the forest of n trees is its first n trees (every tree is an independent
    bootstrap fit, so any n of them form an n-tree forest), scored in one
    pass over the test rows."""
    sizes = list(sizes)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    points = bootstrap_points(train, list(FE.PRICE_FEATURES), "eur", max(sizes), SEED)
    forest = BaggedForest.fit(points, FE.PRICE_FEATURES, "eur", max(sizes), MAX_TREE_DEPTH)
    xs = list(FE.PRICE_FEATURES)
    scored = test.groupBy(*xs, "eur").agg(F.count(F.lit(1)).alias("n")).join(forest.tree_values(test, xs), xs)

    def errors(batches):
        for batch in batches:
            if len(batch):
                guess = np.cumsum(np.stack(batch["values"].to_numpy()), axis=1)[:, np.array(sizes) - 1] / np.array(sizes)
                gap, n = np.where(guess < FREE_BELOW, 0.0, guess) - batch["eur"].to_numpy()[:, None], batch["n"].to_numpy()
                yield pd.DataFrame({"trees": sizes, "squares": n @ gap ** 2, "gaps": n @ abs(gap)})

    sums = (scored.select("eur", "n", "values").mapInPandas(errors, "trees int, squares double, gaps double")
            .groupBy("trees").agg(F.sum("squares"), F.sum("gaps")).orderBy("trees").collect())
    spread, count = test.agg(F.var_pop("eur"), F.count("eur")).first()
    out = [(n, float(np.sqrt(squares / count)), gaps / count, 1 - squares / (spread * count) if spread else None) for n, squares, gaps in sums]
    res = rows.sparkSession.createDataFrame(out, "trees int, rmse double, mae double, r2 double")
    top = top_n(res, 3, [F.asc("rmse"), F.asc("trees")], rank_col=None).select("trees", F.lit(True).alias("top3"))
    return res.join(top, "trees", "left").withColumn("top3", F.coalesce("top3", F.lit(False))).orderBy("trees")


# ---------------------------------------------------------------- neural network

def _init_layers(sizes, rng):
    ws, bs = [], []
    for a, b in zip(sizes[:-1], sizes[1:]):
        lim = np.sqrt(6.0 / (a + b))
        ws.append(rng.uniform(-lim, lim, size=(a, b)))
        bs.append(np.zeros(b))
    return ws, bs


def _flatten(ws, bs):
    return np.concatenate([x.ravel() for pair in zip(ws, bs) for x in pair])


def _unflatten(vec, sizes):
    ws, bs, i = [], [], 0
    for a, b in zip(sizes[:-1], sizes[1:]):
        ws.append(vec[i:i + a * b].reshape(a, b))
        i += a * b
        bs.append(vec[i:i + b])
        i += b
    return ws, bs


def _forward(ws, bs, x):
    acts = [x]
    for i, (w, b) in enumerate(zip(ws, bs)):
        z = acts[-1] @ w + b
        acts.append(np.maximum(z, 0) if i < len(ws) - 1 else z)
    return acts


def _gradient(vec: np.ndarray, sizes, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Gradient of half the weighted squared error, summed over the points."""
    ws, bs = _unflatten(vec, sizes)
    acts = _forward(ws, bs, x)
    delta = (weight * (acts[-1][:, 0] - y))[:, None]
    grads = []
    for layer in range(len(ws) - 1, -1, -1):
        grads = [acts[layer].T @ delta, delta.sum(axis=0), *grads]
        if layer:
            delta = (delta @ ws[layer].T) * (acts[layer] > 0)
    return _flatten(grads[::2], grads[1::2])


def train_mlps(train: DataFrame, xs, label: str, specs, epochs: int = 200, alpha: float = 1e-4,
               lr: float = 0.05, seed: int = SEED, group: str | None = None, count: str | None = None) -> list:
    """Fully connected ReLU regressors, trained by passes over weighted distinct points.

    ``specs`` lists (hidden sizes, member value or None).  In each pass every
    task gives the gradient over its points for every network (only of rows
    whose ``group`` equals the network's member value, or of all rows for None).
    Spark adds these up, so the driver gets one sum for each weight, and takes
    one step of Adam.  Networks thus share every pass, and come out the same
    however the points are spread over tasks.  ``count`` is as in :func:`weighted_points`.
    """
    xs, by = list(xs), [group] if group else []
    data = stored_for_passes(train.groupBy(*xs, label, *by).agg(F.sum(count or F.lit(1)).alias("w")))
    means = data.groupBy(*by).agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col(label)).alias("total")).toPandas()
    sizes, members = [[len(xs), *hidden, 1] for hidden, _ in specs], [member for _, member in specs]
    rng = np.random.default_rng(seed)
    vecs, rows = [], []
    for size, member in zip(sizes, members):
        own = means if member is None else means[means[group] == member]
        rows.append(max(1, int(own["n"].sum())))
        ws, bs = _init_layers(size, rng)
        bs[-1][:] = own["total"].sum() / rows[-1]
        vecs.append(_flatten(ws, bs))
    decayed = [_flatten(ws, [np.zeros_like(b) for b in bs]) != 0 for ws, bs in map(_unflatten, vecs, sizes)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in vecs]
    for epoch in range(1, epochs + 1):
        def gradients(batches, vecs=tuple(vecs)):
            sums = [np.zeros_like(v) for v in vecs]
            for batch in batches:
                x, y, w = batch[xs].to_numpy(float), batch[label].to_numpy(float), batch["w"].to_numpy(float)
                for k, vec in enumerate(vecs):
                    keep = slice(None) if members[k] is None else batch[group].to_numpy() == members[k]
                    sums[k] += _gradient(vec, sizes[k], x[keep], y[keep], w[keep])
            for k, total in enumerate(sums):
                yield pd.DataFrame({"k": k, "at": np.arange(len(total)), "slope": total})

        slopes = data.mapInPandas(gradients, "k int, at int, slope double").groupBy("k", "at").agg(F.sum("slope").alias("slope")).toPandas()
        rate = lr * (1 + np.cos(np.pi * epoch / (epochs + 1))) / 2
        for k, own in slopes.sort_values("at").groupby("k"):
            slope = (own["slope"].to_numpy() + alpha * vecs[k] * decayed[k]) / rows[k]
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            vecs[k] = vecs[k] - rate * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.999 ** epoch)) + 1e-8)
    return vecs


def train_mlp(train: DataFrame, xs, label: str, hidden, epochs: int = 200, **kw) -> np.ndarray:
    return train_mlps(train, xs, label, [(hidden, None)], epochs, **kw)[0]


def mlp_predict(df: DataFrame, vec: np.ndarray, xs, hidden) -> DataFrame:
    spark = df.sparkSession
    sizes = [len(xs), *hidden, 1]
    bv = spark.sparkContext.broadcast(vec)

    def run(batches):
        ws, bs = _unflatten(bv.value, sizes)
        for pdf in batches:
            out = pdf.copy()
            out["prediction"] = _forward(ws, bs, pdf[list(xs)].to_numpy(float))[-1][:, 0] if len(pdf) else []
            yield out

    schema = T.StructType([*df.schema.fields, T.StructField("prediction", T.DoubleType())])
    return df.mapInPandas(run, schema)


ARCHITECTURES = {"10": (10,), "50,20": (50, 20)}


def mlp_price_regressor(rows: DataFrame, epochs: int = 200) -> DataFrame:
    xs = _xs(rows)
    base = rows.select("split", "eur", *xs)
    names = list(ARCHITECTURES)
    vecs = train_mlps(base.where("split = 'train'"), xs, "eur", [(ARCHITECTURES[n], None) for n in names], epochs)
    out = []
    for name, vec in zip(names, vecs):
        pred = mlp_predict(base.where("split = 'test'"), vec, xs, ARCHITECTURES[name])
        out.append(regression_metrics(pred, "eur", "prediction").select(F.lit(name).alias("layers"), "*"))
    return out[0].unionByName(out[1])


# ---------------------------------------------------------------- jobs

def linear_price_regression_job(spark, data_dir):
    return linear_price_regression(regression_rows(spark, data_dir, 3))


def linear_price_call_job(spark, data_dir):
    return linear_price_call(regression_rows(spark, data_dir, 3),
                             os.path.join(output_dir(spark, data_dir), "linear_predictions"))


def ridge_alpha_sweep_job(spark, data_dir):
    return ridge_alpha_sweep(regression_rows(spark, data_dir, 2))


def lasso_alpha_sweep_job(spark, data_dir):
    return lasso_alpha_sweep(regression_rows(spark, data_dir, 2))


def mlp_price_regressor_job(spark, data_dir):
    return mlp_price_regressor(regression_rows(spark, data_dir, None))


def _codes2(spark, data_dir):
    return classification_rows(spark, data_dir, ["developers_code", "genres_code"], 2)


def logistic_expensive_classifier_job(spark, data_dir):
    return logistic_expensive_classifier(_codes2(spark, data_dir))


def gaussian_nb_classifier_job(spark, data_dir):
    return gaussian_nb_classifier(_codes2(spark, data_dir))


def svm_kernel_comparison_job(spark, data_dir):
    return svm_kernel_comparison(code_points(spark, data_dir))


def knn_k_sweep_job(spark, data_dir):
    return knn_k_sweep(code_points(spark, data_dir))


def expensive_tree_classifier_job(spark, data_dir):
    rows = classification_rows(spark, data_dir, list(FE.PRICE_FEATURES), 3)
    return expensive_tree_classifier(rows, os.path.join(output_dir(spark, data_dir), "tree_rules"))


def kmeans_k_sweep_job(spark, data_dir):
    return kmeans_k_sweep(kmeans_points(spark, data_dir),
                          labels_path=os.path.join(output_dir(spark, data_dir), "kmeans_labels"))


def game_segments_job(spark, data_dir):
    return game_segments(read_table(spark, data_dir, "purchases"), os.path.join(output_dir(spark, data_dir), "segment_labels"))


def rf_depth_sweep_job(spark, data_dir):
    return rf_depth_sweep(forest_rows(spark, data_dir))


def rf_trees_sweep_job(spark, data_dir):
    return rf_trees_sweep(forest_rows(spark, data_dir))
