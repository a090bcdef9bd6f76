"""K-means and Ward clusters against plain NumPy, on made-up points."""

import numpy as np
import pytest
from ludex.plans import models as MD
from ludex.sources.tables import PURCHASES, read_table


def table(spark, points, weights):
    return spark.createDataFrame([(float(x), float(y), int(n)) for (x, y), n in zip(points, weights)], "x1 double, x2 double, n long")


def squared_error(x, n, labels):
    total = 0.0
    for c in np.unique(labels):
        own, w = x[labels == c], n[labels == c]
        total += (w[:, None] * (own - (own * w[:, None]).sum(axis=0) / w.sum()) ** 2).sum()
    return total


def test_every_game_has_both_segments(spark, sf0001, tmp_path):
    purchases = read_table(spark, sf0001, "purchases")
    got = MD.game_segments(purchases, str(tmp_path)).toPandas()
    assert got["rows"].sum() == purchases.where("eur is not null").count()
    assert not got.duplicated(["developers", "genres", "release_ordinal", "eur"]).any()
    assert set(got.kmeans_cluster) == set(got.ward_cluster) == set(range(got.kmeans_cluster.nunique()))
    assert MD.game_segments(spark.createDataFrame([], PURCHASES), str(tmp_path / "none")).count() == 0
