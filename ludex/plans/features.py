"""Feature preparation for the price models.

Thresholds (quartiles, median) are exact interpolated quantiles kept as
one-row DataFrames and attached by broadcast.  Category codes come from
distributed code tables (distinct values numbered in code-point order).
Train / validation / test assignment is a pure function of the row's place
in its source file and a seed, so it is the same however Spark partitions
the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.dates import day_ordinal, release_day
from ludex.operators.scalars import attach, exact_quantiles
from ludex.operators.sequence import dense_codes

PRICE_FEATURES = ("developers_code", "genres_code", "release_ordinal")
MISSING_TEXT = "nan"



# ---------------------------------------------------------------- filters

def price_quartiles(p: DataFrame) -> DataFrame:
    return exact_quantiles(p, "eur", [0.25, 0.75], ["q1", "q3"])


def price_iqr_filter(p: DataFrame, k: float = 1.5) -> DataFrame:
    """Rows with eur within k interquartile ranges of the quartiles."""
    q = price_quartiles(p).select(
        (F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))).alias("_hi"))
    return attach(p, q).where(F.col("eur").between(F.col("_lo"), F.col("_hi"))).drop("_lo", "_hi")


def expensive_label(p: DataFrame, col: str = "expensive") -> DataFrame:
    """Add 1 when eur is above the median eur of all rows, else 0."""
    med = exact_quantiles(p, "eur", [0.5], ["_median"])
    return attach(p, med).withColumn(col, F.coalesce(F.col("eur") > F.col("_median"), F.lit(False)).cast("int")) \
        .drop("_median")


# ---------------------------------------------------------------- codes

def text_or_missing(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(MISSING_TEXT))


def fit_code_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(developers code table, genres code table) over ``rows``."""
    dev = dense_codes(rows.select(text_or_missing("developers").alias("developers")), "developers",
                      "developers_code")
    gen = dense_codes(rows.select(text_or_missing("genres").alias("genres")), "genres", "genres_code")
    return dev, gen


def apply_codes(rows: DataFrame, dev: DataFrame, gen: DataFrame, unknown: int | None = 0) -> DataFrame:
    """Add developers_code, genres_code (values unknown to the tables get
    ``unknown``) and release_ordinal."""
    d = dev.withColumnRenamed("developers", "_dk")
    g = gen.withColumnRenamed("genres", "_gk")
    out = rows.withColumn("_dk", text_or_missing("developers")).withColumn("_gk", text_or_missing("genres")) \
        .join(d, "_dk", "left").join(g, "_gk", "left").drop("_dk", "_gk")
    if unknown is not None:
        out = out.withColumn("developers_code", F.coalesce("developers_code", F.lit(unknown))) \
            .withColumn("genres_code", F.coalesce("genres_code", F.lit(unknown)))
    return out.withColumn("release_ordinal", day_ordinal(release_day("release_date")))


def encode_price_features(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(features, developers codes, genres codes) fitted on ``rows``."""
    dev, gen = fit_code_tables(rows)
    return apply_codes(rows, dev, gen), dev, gen


# ---------------------------------------------------------------- split

def uniform_of_row(seed: int, key: str = "row_key") -> Column:
    """A number in [0, 1) per row, from a seeded hash of the row's key."""
    return F.shiftrightunsigned(F.xxhash64(f"{key}.high", f"{key}.low", F.lit(seed)), 11) / F.lit(float(1 << 53))


def assign_split(df: DataFrame, seed: int = 42, shares=(0.70, 0.15, 0.15),
                 names=("train", "validation", "test"), key: str = "row_key") -> DataFrame:
    u = uniform_of_row(seed, key)
    edges = np.cumsum(shares)
    split = F.when(u < float(edges[0]), names[0])
    for edge, name in zip(edges[1:-1], names[1:-1]):
        split = split.when(u < float(edge), name)
    return df.withColumn("split", split.otherwise(names[-1]))


def sample_rows(df: DataFrame, n: int, seed: int, key: str = "row_key") -> DataFrame:
    """Exactly min(n, rows) rows, those with the smallest seeded hash of their
    values: the same rows for the same table and seed, however it is stored.

    Rows far above the n-th smallest hash are left out before the ordered
    limit; should too few stay, the limit takes them from all rows.
    """
    ranked = df.withColumn("_u", uniform_of_row(seed, key))
    total = df.count()
    likely = ranked.where(F.col("_u") < 3.0 * n / max(total, 1))
    if likely.count() >= min(n, total):
        ranked = likely
    return ranked.orderBy("_u", f"{key}.high", f"{key}.low").limit(n).drop("_u")


# ---------------------------------------------------------------- scaling

def fit_scaler(df: DataFrame, cols, where: Column | None = None) -> DataFrame:
    """One row: mean and population std of each column over the rows
    (train rows when ``where`` is given)."""
    src = df.where(where) if where is not None else df
    return src.agg(*[x for c in cols for x in (F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std"))])


def fit_counted_scaler(df: DataFrame, cols, count: str) -> DataFrame:
    """What :func:`fit_scaler` gives for rows that each stand for ``count`` equal ones."""
    means = df.agg(*[(F.sum(F.col(c) * F.col(count)) / F.sum(count)).alias(f"{c}__mean") for c in cols])
    spreads = [F.sqrt(F.sum(F.pow(F.col(c) - F.col(f"{c}__mean"), F.lit(2)) * F.col(count)) / F.sum(count)).alias(f"{c}__std") for c in cols]
    return attach(means, attach(df, means).agg(*spreads))


def apply_scaler(df: DataFrame, stats: DataFrame, cols, prefix: str = "scaled_") -> DataFrame:
    """(f - mean) / std, or f - mean when std is 0."""
    out = attach(df, stats)
    for c in cols:
        centred = F.col(c) - F.col(f"{c}__mean")
        out = out.withColumn(f"{prefix}{c}", F.when(F.col(f"{c}__std") > 0, centred / F.col(f"{c}__std"))
                             .otherwise(centred))
    return out.drop(*[f"{c}__{s}" for c in cols for s in ("mean", "std")])


def fit_pca(df: DataFrame, cols, n: int, where: Column | None = None, count: str | None = None):
    """(means, directions) of the first n principal components of ``cols``.

    The covariance matrix (len(cols) squared numbers) is aggregated by Spark;
    only that small matrix is decomposed locally.  Each direction's
    largest-magnitude entry is made positive.  ``count`` names the column that
    says how many rows each one stands for; ``cols`` must then be standardised.
    """
    src = df.where(where) if where is not None else df
    k = len(cols)

    def mean(value: Column) -> Column:
        return F.sum(value * F.col(count)) / F.sum(count) if count else F.avg(value)

    def spread(a: str, b: str) -> Column:
        return mean(F.col(a) * F.col(b)) - mean(F.col(a)) * mean(F.col(b)) if count else F.covar_pop(a, b)

    aggs = [mean(F.col(c)).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [spread(cols[i], cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)]
    row = src.agg(*aggs).first()
    means = np.array([row[f"m{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"]
    means, cov = np.nan_to_num(means), np.nan_to_num(cov)  # without rows
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(-vals, kind="stable")[:n]
    dirs = vecs[:, order].T
    for d in dirs:
        if d[np.argmax(np.abs(d))] < 0:
            d *= -1
    return means, dirs, vals[order]


def apply_pca(df: DataFrame, cols, means, dirs, prefix: str = "pc") -> DataFrame:
    out = df
    for i, d in enumerate(dirs):
        expr = sum((F.col(c) - F.lit(float(m))) * F.lit(float(w)) for c, m, w in zip(cols, means, d))
        out = out.withColumn(f"{prefix}{i + 1}", expr)
    return out
