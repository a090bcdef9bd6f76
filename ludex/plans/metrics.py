"""Quality metrics of price predictions and of cheap-or-expensive calls.

Each metric is one aggregation over (label, prediction) pairs.  The
registered jobs score stand-in predictions built from purchases (the mean
price of the row's developer group), so the metrics can be checked against
plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.scalars import attach, exact_quantiles, safe_ratio
from ludex.plans.features import expensive_label
from ludex.sources.tables import read_table


def regression_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
                       count: str | None = None) -> DataFrame:
    """rows, rmse, mae, r2 (null when the labels are constant).  ``count`` names
    the column that says how many equal pairs each one stands for, one if not given."""
    err = F.col(prediction) - F.col(label)
    if count:
        n, y = F.col(count), F.col(label)
        spread = F.sum(n * y * y) / F.sum(n) - F.pow(F.sum(n * y) / F.sum(n), F.lit(2))
        s = pairs.agg(F.coalesce(F.sum(n), F.lit(0)).alias("rows"), (F.sum(n * err * err) / F.sum(n)).alias("mse"),
                      (F.sum(n * F.abs(err)) / F.sum(n)).alias("mae"), F.sum(n * err * err).alias("sse"),
                      F.when(F.min(y) < F.max(y), spread).alias("v"))
    else:
        s = pairs.agg(F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                      F.sum(err * err).alias("sse"), F.var_pop(label).alias("v"))
    r2 = F.when(F.col("v") > 0, F.lit(1.0) - F.col("sse") / (F.col("v") * F.col("rows")))
    return s.select("rows", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def classification_metrics(pairs: DataFrame, label: str = "label", prediction: str = "prediction",
                           count: str | None = None) -> DataFrame:
    """rows, accuracy, precision, recall, f1 of class 1 (0 on empty
    denominators); ``count`` as in :func:`regression_metrics`."""
    y, p = F.col(label) == 1, F.col(prediction) == 1

    def rows(which):
        return F.coalesce(F.sum(F.when(which, F.col(count) if count else F.lit(1))), F.lit(0))

    c = pairs.agg(rows(F.lit(True)).alias("rows"), rows(y & p).alias("tp"), rows(~y & p).alias("fp"),
                  rows(y & ~p).alias("fn"), rows(~y & ~p).alias("tn"))
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("rows", safe_ratio(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"),
                    safe_ratio(2 * precision * recall, precision + recall).alias("f1"))


def median_threshold_accuracy(pairs: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of pairs on the same side of the median prediction."""
    med = exact_quantiles(pairs, prediction, [0.5], ["median_prediction"])
    same = (F.col(label) > F.col("median_prediction")) == (F.col(prediction) > F.col("median_prediction"))
    return attach(pairs, med).agg(
        F.count(F.lit(1)).alias("rows"), F.max("median_prediction").alias("median_prediction"),
        F.avg(same.cast("double")).alias("accuracy")) \
        .select("rows", "median_prediction", "accuracy")


def developer_mean_pairs(p: DataFrame) -> DataFrame:
    """Stand-in predictions: the mean non-null price of the row's developer
    group (null developers form one group), for rows with a price.  The
    group means are one aggregation joined back null-safely."""
    means = p.groupBy("developers").agg(F.avg("eur").alias("prediction"))
    priced = p.where(F.col("eur").isNotNull())
    return priced.join(means, priced["developers"].eqNullSafe(means["developers"]), "left") \
        .select(priced["eur"].alias("label"), "prediction")


def regression_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(developer_mean_pairs(read_table(spark, data_dir, "purchases")))


def median_threshold_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_threshold_accuracy(developer_mean_pairs(read_table(spark, data_dir, "purchases")))


def classification_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    p = expensive_label(read_table(spark, data_dir, "purchases"), "label")
    means = p.groupBy("developers").agg(F.avg("eur").alias("group_mean"))
    med = exact_quantiles(p, "eur", [0.5], ["_median"])
    pairs = attach(p.join(means, p["developers"].eqNullSafe(means["developers"]), "left"), med) \
        .select("label", F.coalesce(F.col("group_mean") > F.col("_median"), F.lit(False)).cast("int").alias("prediction"))
    return classification_metrics(pairs)


_PAIRS = ("WITH m AS (SELECT developers, avg(eur) AS prediction FROM purchases GROUP BY developers),"
          " pairs AS (SELECT p.eur AS label, m.prediction FROM purchases p LEFT JOIN m"
          " ON p.developers IS NOT DISTINCT FROM m.developers WHERE p.eur IS NOT NULL)")

REGRESSION_METRICS_SQL = (
    _PAIRS + " SELECT count(*) AS rows, sqrt(avg((prediction - label) ^ 2)) AS rmse,"
    " avg(abs(prediction - label)) AS mae,"
    " CASE WHEN var_pop(label) > 0 THEN 1 - sum((prediction - label) ^ 2) / (var_pop(label) * count(*)) END AS r2"
    " FROM pairs")

MEDIAN_THRESHOLD_ACCURACY_SQL = (
    _PAIRS + ", med AS (SELECT quantile_cont(prediction, 0.5) AS m FROM pairs)"
    " SELECT count(*) AS rows, any_value(med.m) AS median_prediction,"
    " avg(CASE WHEN (label > med.m) = (prediction > med.m) THEN 1.0 ELSE 0.0 END) AS accuracy FROM pairs, med")

CLASSIFICATION_METRICS_SQL = (
    "WITH med AS (SELECT quantile_cont(eur, 0.5) AS m FROM purchases),"
    " g AS (SELECT developers, avg(eur) AS gm FROM purchases GROUP BY developers),"
    " pairs AS (SELECT coalesce(p.eur > med.m, false)::INT AS y, coalesce(g.gm > med.m, false)::INT AS yhat"
    "   FROM purchases p CROSS JOIN med LEFT JOIN g ON p.developers IS NOT DISTINCT FROM g.developers),"
    " c AS (SELECT count(*) AS n, count_if(y = 1 AND yhat = 1) AS tp, count_if(y = 0 AND yhat = 1) AS fp,"
    "   count_if(y = 1 AND yhat = 0) AS fn, count_if(y = 0 AND yhat = 0) AS tn FROM pairs),"
    " r AS (SELECT n, (tp + tn) / n AS accuracy,"
    "   CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS prec,"
    "   CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rec FROM c)"
    " SELECT n AS rows, accuracy, prec AS precision, rec AS recall,"
    " CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM r")
