"""Cross-validation, the model comparison table, and Ward clustering."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n
from ludex.operators.sequence import sequential_index
from ludex.plans import features as FE
from ludex.plans import models as MD
from ludex.plans.clusters import fit_kmeans, label_points, ward_labels, ward_tree
from ludex.plans.metrics import classification_metrics, regression_metrics
from ludex.plans.fold_models import forest_scores, linear_scores, naive_bayes_scores
from ludex.plans.price_model import SEED, train_price_model
from ludex.session import output_dir
from ludex.sources.sinks import replace_table
from ludex.sources.tables import read_table

FOLDS = 5
#: Trees of a forest in cross-validation.
CV_TREES = 10
CODES = ("developers_code", "genres_code")
CLASSIFIERS = ("DecisionTree", "KNN", "LogisticRegression", "NaiveBayes", "SVM")
REGRESSORS = ("LinearRegression", "Ridge", "Lasso", "RandomForest", "NeuralNetwork")


# ---------------------------------------------------------------- folds

def assign_folds(df: DataFrame, seed: int, folds: int = FOLDS, stratify: str | None = None) -> DataFrame:
    """fold 1..folds for every row; sizes differ by at most one (per class
    of ``stratify`` when given).  Rows are put in a seeded hash order and
    numbered without a single-task window."""
    h = F.xxhash64(F.col("row_key.high"), F.col("row_key.low"), F.lit(seed))
    keyed = df.withColumn("_h", h)
    order = ([F.col(stratify)] if stratify else []) + [F.col("_h"), F.col("row_key.high"), F.col("row_key.low")]
    numbered = sequential_index(keyed, order, name="_i", start=0)
    if stratify:
        first = numbered.groupBy(stratify).agg(F.min("_i").alias("_i0"))
        numbered = numbered.join(F.broadcast(first), stratify).withColumn("_i", F.col("_i") - F.col("_i0")).drop("_i0")
    return numbered.withColumn("fold", (F.col("_i") % folds + 1).cast("int")).drop("_h", "_i")


def cv_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Rows with a price, codes over them, the expensive label, two fold
    assignments (plain and stratified by label)."""
    p = read_table(spark, data_dir, "purchases", with_row_key=True).where(F.col("eur").isNotNull())
    p = FE.expensive_label(p, "label")
    feats, _, _ = FE.encode_price_features(p)
    feats = feats.select("row_key", "eur", "label", *[F.col(c).cast("double").alias(c) for c in FE.PRICE_FEATURES])
    plain = assign_folds(feats, seed).withColumnRenamed("fold", "fold_plain")
    both = assign_folds(plain, seed + 1, stratify="label").withColumnRenamed("fold", "fold_strat")
    return both.drop("row_key").checkpoint(eager=True)


def cv_points(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The K-means points of every fold (x1, x2, fold) with their row counts."""
    rows = MD.projected_prices(read_table(spark, data_dir, "purchases", with_row_key=True))
    return assign_folds(rows, seed).groupBy("fold", "x1", "x2").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)


def _counted(rows: DataFrame, *cols: str) -> DataFrame:
    """``rows`` that are equal in ``cols`` as one, with their number in ``rows``."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)


def _accuracy(pred: DataFrame) -> float:
    return classification_metrics(pred, "label", "prediction", "rows").first().accuracy


def _classifier_fold(counted: DataFrame, f: int):
    """Held-out accuracies of the classifiers that are fitted fold by fold."""
    own, xs = F.col("fold_strat") == f, [f"scaled_{c}" for c in CODES]
    scaled = FE.apply_scaler(counted, FE.fit_counted_scaler(counted.where(~own), CODES, "rows"), CODES)
    data = VectorAssembler(inputCols=xs, outputCol="features").transform(scaled).checkpoint(eager=True)
    train, test = data.where(~own), data.where(own)
    points = MD.stored_for_passes(MD.weighted_points(train, "label", xs, "rows"))
    n = points.agg(F.sum("w")).first()[0]
    fits = {
        "DecisionTree": DecisionTreeClassifier(labelCol="label", impurity="gini", maxDepth=5, maxBins=256,
                                               seed=SEED, weightCol="w"),
        "LogisticRegression": LogisticRegression(labelCol="label", regParam=1.0 / n, standardization=False,
                                                 maxIter=1000, tol=1e-10, weightCol="w"),
    }
    out = [(name, f, "accuracy", _accuracy(est.fit(points).transform(test))) for name, est in fits.items()]
    # the features are centred on these rows
    variance = float(np.mean(points.agg(*[F.sum(F.col("w") * F.col(x) * F.col(x)) / F.sum("w") for x in xs]).first()))
    gamma = 1.0 / (len(xs) * variance) if variance > 0 else 1.0
    radial = MD.radial_features(points, xs, gamma).select("label", "w", "features").checkpoint(eager=True)
    svm = LinearSVC(labelCol="label", regParam=1.0 / n, maxIter=200, tol=1e-6, weightCol="w").fit(radial)
    out.append(("SVM", f, "accuracy", _accuracy(svm.transform(MD.radial_features(test, xs, gamma)))))
    preds = MD.knn_predictions(train, test, xs, ks=[5], count="rows")
    out.append(("KNN", f, "accuracy", _accuracy(test.join(preds, xs))))
    return out


def _cluster_fold(points: DataFrame, f: int, k: int = 4, starts: int = 10):
    """Silhouette of the best of ``starts`` K-means runs on one fold's own points."""
    xs = ["x1", "x2"]
    own = points.where(F.col("fold") == f).select(*xs, "n").checkpoint(eager=True)
    labelled = label_points(own, xs, fit_kmeans(own, xs, [k], starts, SEED))
    return [("KMeans", f, "silhouette", MD.silhouette(labelled, xs, f"k{k}").first()[0])]


def cross_validate_models(rows: DataFrame, points: DataFrame, mlp_epochs: int = 200) -> DataFrame:
    """Per model family and fold, the held-out score; fold 0 is the mean.

    Independent fits are submitted to Spark side by side.  Purchases of one game
    are alike in price and features, so fits and scores take equal rows as one."""
    spark = rows.sparkSession
    coded = _counted(rows, "fold_strat", "label", *CODES)
    tasks = [(_cv_mlp, _counted(rows, "fold_plain", "eur", *FE.PRICE_FEATURES), mlp_epochs),
             (forest_scores, rows, FE.PRICE_FEATURES, "eur", "fold_plain", CV_TREES, SEED)]
    tasks += [(job, data, f) for job, data in ((_classifier_fold, coded), (_cluster_fold, points)) for f in range(1, FOLDS + 1)]
    tasks += [(linear_scores, rows, FE.PRICE_FEATURES, "eur", "fold_plain"),
              (naive_bayes_scores, rows, CODES, "label", "fold_strat")]
    with ThreadPoolExecutor(max_workers=MD.PARALLEL_FITS) as pool:
        parts = list(pool.map(lambda t: t[0](*t[1:]), tasks))
    out = [row for part in parts for row in part]
    res = spark.createDataFrame(out, "model string, fold int, kind string, score double")
    means = res.groupBy("model", "kind").agg(F.avg("score").alias("score")).select(
        "model", F.lit(0).alias("fold"), "kind", "score")
    return res.unionByName(means).orderBy("model", "fold")


def _cv_mlp(counted: DataFrame, epochs: int):
    """Neural network per fold.  Each fold scales on its own training part;
    the five folds' networks train together, one data pass per epoch, each
    on the rows tagged with its fold."""
    xs = [f"scaled_{c}" for c in FE.PRICE_FEATURES]
    scaled = []
    for f in range(1, FOLDS + 1):
        scaler = FE.fit_counted_scaler(counted.where(F.col("fold_plain") != f), FE.PRICE_FEATURES, "rows")
        scaled.append(FE.apply_scaler(counted, scaler, FE.PRICE_FEATURES)
                      .select(F.lit(f).alias("task"), "fold_plain", "eur", "rows", *xs))
    stacked = scaled[0]
    for df in scaled[1:]:
        stacked = stacked.unionByName(df)
    train = stacked.where(F.col("fold_plain") != F.col("task"))
    vecs = MD.train_mlps(train, xs, "eur", [((10,), f) for f in range(1, FOLDS + 1)], epochs, group="task", count="rows")
    out = []
    for f, vec in zip(range(1, FOLDS + 1), vecs):
        test = scaled[f - 1].where(F.col("fold_plain") == f)
        pred = MD.mlp_predict(test.select("eur", "rows", *xs), vec, xs, (10,))
        out.append(("NeuralNetwork", f, "r2", regression_metrics(pred, "eur", "prediction", "rows").first().r2))
    return out


def cross_validate_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    with ThreadPoolExecutor(max_workers=2) as pool:
        rows, points = pool.map(lambda read: read(spark, data_dir), (cv_rows, cv_points))
    return cross_validate_models(rows, points)


# ---------------------------------------------------------------- comparison

def compare_models(classifier_rows: dict[str, DataFrame], regressor_rows: dict[str, DataFrame]) -> DataFrame:
    """One table of classifier and regressor test metrics; best marks the
    highest f1 and the lowest rmse (ties by model name)."""
    parts = []
    for name, df in classifier_rows.items():
        parts.append(df.select(F.lit("classification").alias("task"), F.lit(name).alias("model"), "accuracy",
                               "precision", "recall", "f1", F.lit(None).cast("double").alias("rmse"),
                               F.lit(None).cast("double").alias("mae"), F.lit(None).cast("double").alias("r2")))
    for name, df in regressor_rows.items():
        parts.append(df.select(F.lit("regression").alias("task"), F.lit(name).alias("model"),
                               *[F.lit(None).cast("double").alias(c) for c in ("accuracy", "precision", "recall", "f1")],
                               "rmse", "mae", "r2"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    table = table.checkpoint(eager=True)
    best_c = top_n(table.where("task = 'classification'"), 1, [F.desc("f1"), F.asc("model")], rank_col=None)
    best_r = top_n(table.where("task = 'regression'"), 1, [F.asc("rmse"), F.asc("model")], rank_col=None)
    best = best_c.select("model").unionByName(best_r.select("model")).withColumn("best", F.lit(True))
    return table.join(best, "model", "left").select(
        "task", "model", "accuracy", "precision", "recall", "f1", "rmse", "mae", "r2",
        F.coalesce("best", F.lit(False)).alias("best")).orderBy("task", "model")


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the source jobs side by side (they are independent) and tables
    their test rows.  Jobs with the same input share it."""
    test = "split = 'test'"
    inputs = (lambda: MD._codes2(spark, data_dir), lambda: MD.code_points(spark, data_dir),
              lambda: MD.regression_rows(spark, data_dir, 2))
    with ThreadPoolExecutor(max_workers=len(inputs)) as pool:
        codes, counted_codes, projected = pool.map(lambda read: read(), inputs)
    jobs = {
        "mlp": lambda: MD.mlp_price_regressor(MD.regression_rows(spark, data_dir, None)),
        "svm": lambda: MD.svm_kernel_comparison(counted_codes),
        "random_forest": lambda: train_price_model(spark, data_dir).where(test),
        "decision_tree": lambda: MD.expensive_tree_classifier(
            MD.classification_rows(spark, data_dir, list(FE.PRICE_FEATURES), 3)).where(test),
        "logistic_regression": lambda: MD.logistic_expensive_classifier(codes).where(test),
        "gaussian_nb": lambda: MD.gaussian_nb_classifier(codes).where(test),
        "knn": lambda: MD.knn_k_sweep(counted_codes).where("chosen"),
        "linear_regression": lambda: MD.linear_price_regression(MD.regression_rows(spark, data_dir, 3)).where(test),
        "ridge": lambda: MD.ridge_alpha_sweep(projected).where("best"),
        "lasso": lambda: MD.lasso_alpha_sweep(projected).where("best"),
    }  # those that take longest first
    with ThreadPoolExecutor(max_workers=MD.PARALLEL_FITS) as pool:
        done = dict(zip(jobs, pool.map(lambda fn: fn().checkpoint(eager=True), jobs.values())))
    classifiers = {k: done[k] for k in ("decision_tree", "logistic_regression", "gaussian_nb")}
    for kernel in ("linear", "rbf", "poly"):
        classifiers[f"svm_{kernel}"] = done["svm"].where(F.col("kernel") == kernel)
    classifiers["knn"] = done["knn"]
    regressors = {k: done[k] for k in ("linear_regression", "ridge", "lasso", "random_forest")}
    for layers in MD.ARCHITECTURES:
        regressors[f"mlp_{layers.replace(',', '_')}"] = done["mlp"].where(F.col("layers") == layers)
    return compare_models(classifiers, regressors)


# ---------------------------------------------------------------- ward

def ward_clusters(points: DataFrame, clusters: int = 4, labels_path: str | None = None) -> DataFrame:
    """Ward hierarchy of distinct feature points (x1, x2 and their number n).

    Returns the merge table of the tree's top, as a dendrogram shows it; its
    leaves are the branches that were merged before.  With ``labels_path``
    every point's cluster is written when the tree is cut into ``clusters``.
    The table is empty without points."""
    merge_schema = "step int, left long, right long, distance double, size long"
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], merge_schema)
    tree = ward_tree(points, ["x1", "x2"])
    if labels_path:
        replace_table(ward_labels(tree, clusters), labels_path)
    return points.sparkSession.createDataFrame(tree.merges, merge_schema)


def ward_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ward_clusters(MD.kmeans_points(spark, data_dir),
                         labels_path=os.path.join(output_dir(spark, data_dir), "ward_labels"))

