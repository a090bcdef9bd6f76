"""Learners against NumPy statements of their objectives, on the smallest tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ludex.plans import evaluate as EV
from ludex.plans import models as MD
from ludex.sources.sinks import read_latest


def _arrays(df, cols):
    rows = df.select(*cols).collect()
    return np.array([[r[c] for c in cols] for r in rows], dtype=float)


@pytest.fixture(scope="module")
def reg3(spark, sf0001):
    return MD.regression_rows(spark, sf0001, 3)


@pytest.fixture(scope="module")
def reg2(spark, sf0001):
    return MD.regression_rows(spark, sf0001, 2)


@pytest.fixture(scope="module")
def cls2(spark, sf0001):
    return MD._codes2(spark, sf0001)


def _rmse(x, y, w, b):
    return float(np.sqrt(np.mean((x @ w + b - y) ** 2)))


def test_linear_regression_is_exact_least_squares(reg3):
    tr = _arrays(reg3.where("split = 'train'"), ["x1", "x2", "x3", "eur"])
    te = _arrays(reg3.where("split = 'test'"), ["x1", "x2", "x3", "eur"])
    a = np.c_[tr[:, :3], np.ones(len(tr))]
    sol = np.linalg.lstsq(a, tr[:, 3], rcond=None)[0]
    got = {r.split: r.rmse for r in MD.linear_price_regression(reg3).collect()}
    assert abs(got["test"] - _rmse(te[:, :3], te[:, 3], sol[:3], sol[3])) < 1e-6 * max(1, got["test"])


def test_ridge_matches_closed_form(reg2):
    tr = _arrays(reg2.where("split = 'train'"), ["x1", "x2", "eur"])
    te = _arrays(reg2.where("split = 'test'"), ["x1", "x2", "eur"])
    got = {r.alpha: r.rmse for r in MD.ridge_alpha_sweep(reg2).collect()}
    xm, ym = tr[:, :2].mean(axis=0), tr[:, 2].mean()
    xc, yc = tr[:, :2] - xm, tr[:, 2] - ym
    for alpha in MD.ALPHAS:
        w = np.linalg.solve(xc.T @ xc + alpha * np.eye(2), xc.T @ yc)
        want = _rmse(te[:, :2], te[:, 2], w, ym - xm @ w)
        assert abs(got[alpha] - want) < 1e-6 * max(1, want), alpha


def _lasso_cd(x, y, alpha, iters=20000):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    n = len(y)
    w = np.zeros(x.shape[1])
    for _ in range(iters):
        for j in range(len(w)):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n
            w[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / z
    return w, ym - xm @ w


def test_lasso_matches_coordinate_descent(reg2):
    tr = _arrays(reg2.where("split = 'train'"), ["x1", "x2", "eur"])
    te = _arrays(reg2.where("split = 'test'"), ["x1", "x2", "eur"])
    got = {r.alpha: (r.rmse, r.nonzero) for r in MD.lasso_alpha_sweep(reg2).collect()}
    for alpha in MD.ALPHAS:
        w, b = _lasso_cd(tr[:, :2], tr[:, 2], alpha, iters=300)
        want = _rmse(te[:, :2], te[:, 2], w, b)
        assert abs(got[alpha][0] - want) < 1e-4 * max(1, want), alpha
        assert got[alpha][1] == int(np.count_nonzero(np.abs(w) > 1e-9))


def test_logistic_matches_newton(cls2):
    tr = _arrays(cls2.where("split = 'train'"), ["x1", "x2", "label"])
    te = _arrays(cls2.where("split = 'test'"), ["x1", "x2", "label"])
    a = np.c_[tr[:, :2], np.ones(len(tr))]
    w = np.zeros(3)
    reg = np.diag([1.0, 1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-a @ w))
        g = a.T @ (p - tr[:, 2]) + reg @ w
        h = a.T @ (a * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(h, g)
    pred = (1 / (1 + np.exp(-(np.c_[te[:, :2], np.ones(len(te))] @ w))) > 0.5).astype(int)
    got = {r.split: r.accuracy for r in MD.logistic_expensive_classifier(cls2).collect()}
    assert abs(got["test"] - np.mean(pred == te[:, 2])) < 2.0 / len(te)


def test_gaussian_nb_matches_numpy(cls2):
    tr = _arrays(cls2.where("split = 'train'"), ["x1", "x2", "label"])
    te = _arrays(cls2.where("split = 'test'"), ["x1", "x2", "label"])
    ll = []
    for c in (0, 1):
        x = tr[tr[:, 2] == c, :2]
        mu, var = x.mean(axis=0), x.var(axis=0)
        ll.append(np.log(len(x) / len(tr)) - 0.5 * (np.log(2 * np.pi * var) + (te[:, :2] - mu) ** 2 / var).sum(axis=1))
    pred = (ll[1] > ll[0]).astype(int)
    got = {r.split: r.accuracy for r in MD.gaussian_nb_classifier(cls2).collect()}
    assert abs(got["test"] - np.mean(pred == te[:, 2])) < 2.0 / len(te)


def test_knn_matches_exhaustive_search(cls2):
    tr = _arrays(cls2.where("split = 'train'"), ["x1", "x2", "label"])
    va = _arrays(cls2.where("split = 'validation'"), ["x1", "x2", "label"])
    got = {r.k: r.validation_accuracy for r in MD.knn_k_sweep(cls2).collect()}
    for k in (1, 2, 5, 20):
        hits = 0
        for q in va:
            d = np.sqrt(((tr[:, :2] - q[:2]) ** 2).sum(axis=1))
            order = np.lexsort((-tr[:, 2], tr[:, 1], tr[:, 0], d))[:k]
            lab = tr[order, 2]
            ones = lab.sum()
            pred = 1 if ones * 2 > k else 0 if ones * 2 < k else lab[0]
            hits += pred == q[2]
        assert abs(got[k] - hits / len(va)) < 1e-12, k


def test_silhouette_matches_pairwise(spark):
    rng = np.random.default_rng(1)
    pts = np.r_[rng.normal(0, 1, (30, 2)), rng.normal(5, 1, (30, 2))].round(1)
    lab = (pts[:, 0] > 2.5).astype(int)
    df = spark.createDataFrame([(float(a), float(b), int(c)) for (a, b), c in zip(pts, lab)],
                               "x1 double, x2 double, cluster int")
    grouped = df.groupBy("x1", "x2", "cluster").agg(F.count(F.lit(1)).alias("n"))
    got = MD.silhouette(grouped, ["x1", "x2"]).first()[0]
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1)
        b = d[i, ~own].mean()
        s.append((b - a) / max(a, b))
    assert abs(got - np.mean(s)) < 1e-9


@pytest.mark.parametrize("size", [15, 120])
def test_ward_finds_separate_groups_at_any_number_of_points(spark, tmp_path, size):
    rng = np.random.default_rng(5)
    rows = [(float(20 * g + x), float(y), 1 + i % 3) for g in range(4) for i, (x, y) in enumerate(rng.normal(0, 1, (size, 2)))]
    points = spark.createDataFrame(rows, "x1 double, x2 double, n long")
    merges = EV.ward_clusters(points, labels_path=str(tmp_path)).orderBy("step").collect()
    assert merges[-1]["size"] == sum(n for _, _, n in rows)
    labels = read_latest(spark, str(tmp_path)).select(F.round(F.col("x1") / 20).alias("group"), "cluster").distinct().collect()
    assert len(labels) == len({r["cluster"] for r in labels}) == 4
    assert EV.ward_clusters(points.where("false")).count() == 0


def test_tree_rules_depth():
    text = "Tree\n  If (a)\n   Predict: 1\n  Else (a)\n   If (b)\n    If (c)\n     Predict: 0\n"
    assert MD.tree_rules(text, 2).splitlines() == ["  If (a)", "   Predict: 1", "  Else (a)", "   If (b)"]


def test_linear_price_call_agrees_with_written_predictions(spark, sf0001, tmp_path):
    got = MD.linear_price_call(MD.regression_rows(spark, sf0001, 3), str(tmp_path)).first()
    pairs = spark.read.parquet(str(tmp_path)).toPandas()
    threshold = pairs["prediction"].median()
    called, expensive = pairs["prediction"] >= threshold, pairs["eur"] >= threshold
    assert tuple(got) == (len(pairs), pytest.approx(threshold), called.sum(), expensive.sum(),
                          pytest.approx((called == expensive).mean()))
    assert 2 * got.called_expensive >= got.rows > 0


def test_cross_validation_scores_every_family_and_fold(spark, sf0001):
    rows, points = EV.cv_rows(spark, sf0001), EV.cv_points(spark, sf0001)
    sizes = [r["n"] for r in points.groupBy("fold").agg(F.sum("n").alias("n")).collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    got = EV.cross_validate_models(rows, points, mlp_epochs=2).toPandas()
    assert len(got) == 11 * 6 and not got.duplicated(["model", "fold"]).any()
    for (model, kind), part in got.groupby(["model", "kind"]):
        scores = part.set_index("fold")["score"]
        assert scores[0] == pytest.approx(scores.drop(0).mean()), model
        assert kind == "r2" or scores.between(-1 if kind == "silhouette" else 0, 1).all()


def test_network_is_the_same_on_any_number_of_partitions(reg3):
    train = reg3.where("split = 'train'").select("x1", "x2", "x3", "eur")
    one, many = (MD.train_mlp(train.repartition(n), ["x1", "x2", "x3"], "eur", (10,), epochs=15) for n in (1, 8))
    assert np.allclose(one, many, rtol=1e-6, atol=1e-8)


def test_network_gradient_is_the_slope_of_the_error():
    rng = np.random.default_rng(2)
    sizes, x, y, w = [3, 5, 4, 1], rng.normal(size=(30, 3)), rng.normal(size=30), rng.integers(1, 5, 30).astype(float)
    vec = MD._flatten(*MD._init_layers(sizes, rng))
    vec += 0.1 * rng.normal(size=len(vec))

    def error(v):
        return 0.5 * (w * (MD._forward(*MD._unflatten(v, sizes), x)[-1][:, 0] - y) ** 2).sum()

    steps = np.eye(len(vec)) * 1e-6
    assert np.allclose(MD._gradient(vec, sizes, x, y, w), [(error(vec + s) - error(vec - s)) / 2e-6 for s in steps], atol=1e-4)


def test_counted_rows_are_those_of_all_purchases(spark, sf0001, cls2):
    counted = MD.code_points(spark, sf0001)
    assert counted.count() < cls2.count()
    for split, own in cls2.groupBy("split", "label").count().toPandas().groupby("split"):
        got = counted.where(F.col("split") == split).groupBy("label").agg(F.sum("rows").alias("n")).collect()
        assert {r.label: r.n for r in got} == dict(zip(own["label"], own["count"]))
    same = ["k", "validation_accuracy", "chosen"]
    assert MD.knn_k_sweep(counted, [1, 4]).select(same).collect() == MD.knn_k_sweep(cls2, [1, 4]).select(same).collect()


def test_few_points_are_passed_over_by_few_tasks(spark):
    stored = MD.stored_for_passes(spark.range(100).repartition(9))
    assert stored.count() == 100 and stored.rdd.getNumPartitions() == 1
