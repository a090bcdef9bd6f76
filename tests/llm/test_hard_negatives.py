"""Hard negatives against plain Python, on small made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from ludex.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, score string, slot string"


def plain(rows, every, limits=hn.Limits()):
    best = {}
    for i, label, vector, *_ in rows:
        if None in (i, label, vector) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        if i not in best or (label, vector) < best[i]:
            best[i] = (label, vector)
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in best.items()}
    out = set()
    for a, (label, v) in rows.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:limits.positives]:
            fit = [(n, i) for n, i, same in scored if not same and limits.low_percent * -p <= 100 * -n <= limits.high_percent * -p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:limits.negatives], 1)}
    return out


def mined(spark, rows, every, **options):
    table = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(r) for r in hn.mine_hard_negatives(table, F.col("vec_id") % every == 0, **options).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_plain_search(spark):
    rng = np.random.RandomState(5)
    # few different values, so that scores tie often; a third of the rows share one vector
    rows = [(i, int(rng.randint(3)), [float(x) for x in (rng.randint(0, 4, 6) / 4 if i % 3 else np.ones(6))], "x", "y")
            for i in range(400)]
    rows += [(401, 1, None, "", ""), (402, None, [1.0] * 6, "", ""), (500, 1, [float("nan")] * 6, "", ""),
             (510, 1, [None] * 6, "", ""), (520, 1, [float("-inf")] * 6, "", ""), (530, 2, [0.5, 0.5], "", ""), (540, 2, [], "", ""),
             (None, 1, [1.0] * 6, "", ""), rows[10], (20, 0, [0.25] * 6, "", "")]
    expected = plain(rows, 10)
    assert len(expected) > 1000 and mined(spark, rows, 10) == expected
    narrow = hn.Limits(low_percent=50, high_percent=60, positives=3, negatives=2)
    assert mined(spark, rows, 10, limits=narrow) == plain(rows, 10, narrow)


def test_nothing_to_find(spark):
    assert mined(spark, [], 10) == set()
    assert mined(spark, [(0, 1, [1.0], "", "")], 10) == set()
    assert mined(spark, [(0, 1, [1.0], "", ""), (1, 2, [0.5], "", "")], 10) == set()


def test_products_stay_exact_for_large_vectors():
    a, b = np.array([[2.0 ** 40, 3.0]]), np.array([[2.0 ** 20, 1.0], [2.0 ** 40, 5.0]])
    assert hn.inner_products(a, b).tolist() == [[2 ** 60 + 3, 2 ** 63 - 1]]
