"""Batch pricing rules on top of a model trained on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.functions.dates import day_ordinal, release_day
from ludex.plans import features as FE
from ludex.plans import price_model as PM
from ludex.sources.tables import PURCHASES


@pytest.fixture(scope="module")
def model(spark, sf0001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    PM.train_price_model(spark, sf0001, path).collect()
    return PM.PriceModel.load(spark, path)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, title string, developer string, genres string, "
                                       "release_date string, requested_at timestamp")


def test_predict_price_rules(spark, model):
    known = [r.genres for r in model.gen.where("genres like '[%' and genres not like '%,%' "
                                               "and genres <> '[]'").limit(2).collect()]
    a, b = known[0][2:-2], known[1][2:-2]
    reqs = _requests(spark, [
        (1, "t", None, a, "2020-01-01", None),                       # one known name: a known combination
        (2, "t", "unknown", f" {a} , Nope,{b},", "2020-01-01", None),  # unknown combination, two known names
        (3, "t", None, "Nope, Never", "bad", None),                    # nothing known
    ])
    got = {r.request_id: r for r in PM.predict_price_batch(reqs, model).collect()}
    assert got[1].basis == "combination" and got[1].error is None
    assert got[2].basis == "single_genres"
    assert got[3].basis == "none" and got[3].predicted_price is None and "['Nope', 'Never']" in got[3].error
    singles = reqs.sparkSession.createDataFrame([(f"['{a}']",), (f"['{b}']",)], "genres string") \
        .join(model.gen, "genres").select(F.lit(0).alias("developers_code"), "genres_code",
                                          day_ordinal(release_day(F.lit("2020-01-01"))).alias("release_ordinal"))
    want = sum(r.prediction for r in model.predict(singles).collect()) / 2
    assert abs(got[2].predicted_price - want) < 1e-9
    opt = {r.request_id: r.optimized_price for r in PM.optimize_price_batch(PM.predict_price_batch(reqs, model))
           .collect()}
    assert opt[3] == 0.49


def test_catalog_check_flags_unknown_values(spark, sf0001, model):
    cat = spark.read.parquet(os.path.join(sf0001, "catalog.parquet"))
    rows = PM.catalog_price_check(cat.withColumn("developers", F.lit("Nobody Studio")), model).collect()
    assert rows and not any(r.known for r in rows)
    assert all(r.predicted_price >= 0 for r in rows)


def test_counted_points_stand_for_all_rows(spark):
    """Training on counted points sees the rows, codes and scaling that single rows give."""
    day = ["2020-01-01", "1 Jan, 2020", "2021-05-05", None]  # made up; the first two are one day
    rows = [(i % 40, "X", i % 4, "t", "AB"[i % 2], "['Indie']", 5.0 + i % 3, day[i % 4], i % 2, 5) for i in range(400)]
    purchases = read_table_of(spark, rows)
    counted, dev, gen = PM.counted_points(purchases)
    assert counted.count() <= 3 * 12
    feats, _, _ = FE.encode_price_features(FE.price_iqr_filter(purchases))
    plain = FE.assign_split(feats).select("split", "eur", *FE.PRICE_FEATURES)
    single = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(*plain.columns)
    assert single.exceptAll(plain).isEmpty() and plain.exceptAll(single).isEmpty()
    got, want = FE.fit_counted_scaler(counted, FE.PRICE_FEATURES, "rows").first(), FE.fit_scaler(plain, FE.PRICE_FEATURES).first()
    assert got.asDict() == pytest.approx(want.asDict())


def read_table_of(spark, rows):
    """Purchases with these rows, each with the key that readers add."""
    df = spark.createDataFrame(rows, PURCHASES)
    return df.withColumn("row_key", F.struct(F.xxhash64(F.lit(1), *df.columns).alias("high"), F.xxhash64(F.lit(2), *df.columns).alias("low")))
