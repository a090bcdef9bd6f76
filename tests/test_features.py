"""Feature preparation and metrics against SQL and NumPy statements."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.plans import features as FE
from ludex.plans import metrics as M
from ludex.plans import price_model as PM
from ludex.sources.tables import read_table
from tests.oracle import check, duck


@pytest.mark.parametrize("job,sql", [
    (M.regression_metrics_job, M.REGRESSION_METRICS_SQL),
    (M.classification_metrics_job, M.CLASSIFICATION_METRICS_SQL),
    (M.median_threshold_accuracy_job, M.MEDIAN_THRESHOLD_ACCURACY_SQL),
], ids=["regression_metrics", "classification_metrics", "median_threshold_accuracy"])
def test_metrics_match_sql(spark, sf001, job, sql):
    check(job(spark, sf001), sql, sf001)


def test_iqr_filter_and_label_match_sql(spark, sf001):
    got = PM.price_iqr_filter_job(spark, sf001).count()
    want = duck(sf001).execute(
        "WITH q AS (SELECT quantile_cont(eur, 0.25) AS a, quantile_cont(eur, 0.75) AS b FROM purchases)"
        " SELECT count(*) FROM purchases, q WHERE eur BETWEEN a - 1.5 * (b - a) AND b + 1.5 * (b - a)").fetchone()[0]
    assert got == want
    lab = PM.expensive_label_job(spark, sf001).agg(F.sum("expensive"), F.count(F.lit(1))).first()
    want = duck(sf001).execute(
        "SELECT sum(coalesce(eur > (SELECT quantile_cont(eur, 0.5) FROM purchases), false)::INT), count(*)"
        " FROM purchases").fetchone()
    assert tuple(lab) == tuple(want)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "eur double")
    q = FE.price_quartiles(df).first()
    assert q.q1 == 1.75 and q.q3 == 4.75


def test_codes_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "developers string") \
        .withColumn("genres", F.lit("[]"))
    dev, _ = FE.fit_code_tables(df)
    assert [tuple(r) for r in dev.orderBy("developers_code").collect()] == [("B", 0), ("a", 1), ("b", 2), ("nan", 3)]


def test_split_shares_and_repeatability(spark, sf001):
    p = read_table(spark, sf001, "purchases", with_row_key=True)
    a = FE.assign_split(p, 7)
    b = FE.assign_split(p.repartition(5), 7)
    shares = {r.split: r["count"] / p.count() for r in a.groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.70) < 0.01 and abs(shares["validation"] - 0.15) < 0.01
    key = F.concat_ws(":", "row_key.high", "row_key.low")
    ja = {r.k: r.split for r in a.select(key.alias("k"), "split").collect()}
    jb = {r.k: r.split for r in b.select(key.alias("k"), "split").collect()}
    assert ja == jb
    other = {r.k: r.split for r in FE.assign_split(p, 8).select(key.alias("k"), "split").collect()}
    assert other != ja


def test_sample_is_repeatable_sub_multiset(spark, sf001):
    p = read_table(spark, sf001, "purchases", with_row_key=True)
    s1 = FE.sample_rows(p, 1000, 3).drop("row_key")
    s2 = FE.sample_rows(p.repartition(7), 1000, 3).drop("row_key")
    r1 = sorted(map(tuple, s1.collect()), key=repr)
    assert len(r1) == 1000 and r1 == sorted(map(tuple, s2.collect()), key=repr)
    assert FE.sample_rows(p, 10 ** 9, 3).count() == p.count()


def test_scaler_and_pca_match_numpy(spark, sf001):
    scaled = PM.standard_scale_job(spark, sf001)
    cols = [f"scaled_{c}" for c in FE.PRICE_FEATURES]
    tr = np.array([[r[c] for c in cols] for r in scaled.where("split = 'train'").collect()])
    assert np.allclose(tr.mean(axis=0), 0, atol=1e-9) and np.allclose(tr.std(axis=0), 1, atol=1e-9)
    pcs = PM.pca_projection_job(spark, sf001).where("split = 'train'").select("pc1", "pc2").collect()
    pcs = np.array([[r.pc1, r.pc2] for r in pcs])
    vals = np.linalg.eigvalsh(np.cov(tr.T, bias=True))[::-1]
    assert abs(pcs[:, 0].var() - vals[0]) < 1e-6 * max(1, vals[0])
    assert abs(pcs[:, 1].var() - vals[1]) < 1e-6 * max(1, vals[1])
