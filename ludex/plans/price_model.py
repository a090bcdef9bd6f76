"""The production price model: a random forest over developer code,
genre-text code and release day number.

Training filters price outliers, encodes, splits, scales on the train rows
and grows the forest on bootstrap-weighted distinct points
(``ludex.plans.forest``).  The code tables, the scaler statistics
and the forest are saved side by side in one model folder; scoring jobs
load that folder once and score whole DataFrames.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import day_ordinal, release_day
from ludex.functions.genres import form_names, genre_literal
from ludex.functions.prices import charm_price, clamp_free
from ludex.plans import features as FE
from ludex.plans.catalog import first_listings
from ludex.plans.forest import MAX_TREE_DEPTH, BaggedForest, bootstrap_points
from ludex.plans.metrics import regression_metrics
from ludex.session import output_dir
from ludex.sources.sinks import latest_run, mark_ready, new_run_path, replace_table
from ludex.sources.tables import read_table

FOREST_TREES = 25
FOREST_DEPTH = 43
SEED = 42
# Developer text of price requests that name no studio.
UNKNOWN_DEVELOPER = "unknown"
SCALED = [f"scaled_{c}" for c in FE.PRICE_FEATURES]


def prepared_rows(spark: SparkSession, data_dir: str, seed: int = SEED):
    """Outlier-filtered, encoded and split purchase rows, with the code
    tables they were encoded with."""
    p = read_table(spark, data_dir, "purchases", with_row_key=True)
    feats, dev, gen = FE.encode_price_features(FE.price_iqr_filter(p))
    return FE.assign_split(feats, seed), dev, gen


def counted_points(purchases: DataFrame, seed: int = SEED):
    """The rows of :func:`prepared_rows` with equal split, price and features
    as one, with their number in ``rows``; and the code tables.

    Purchases of one game are alike in these, so only about one row per game
    and split is encoded, scaled and scored."""
    own = ["developers", "genres", "release_date", "eur", "split"]
    counted = FE.assign_split(FE.price_iqr_filter(purchases), seed).groupBy(*own).agg(F.count(F.lit(1)).alias("rows"))
    feats, dev, gen = FE.encode_price_features(counted.checkpoint(eager=True))
    points = feats.groupBy("split", "eur", *FE.PRICE_FEATURES).agg(F.sum("rows").alias("rows"))
    return points.checkpoint(eager=True), dev, gen


class PriceModel:
    """Code tables, scaler statistics and forest of a trained price model."""

    def __init__(self, dev: DataFrame, gen: DataFrame, scaler: DataFrame, forest: BaggedForest):
        self.dev, self.gen, self.scaler, self.forest = dev, gen, scaler, forest

    def save(self, model_dir: str) -> str:
        """Save as a new run of ``model_dir``; the run becomes visible to
        ``load`` only once every part is written."""
        spark = self.dev.sparkSession
        run = new_run_path(model_dir)
        self.dev.write.parquet(os.path.join(run, "developers_codes"))
        self.gen.write.parquet(os.path.join(run, "genres_codes"))
        self.scaler.write.parquet(os.path.join(run, "scaler"))
        self.forest.save(os.path.join(run, "forest"))
        mark_ready(spark, run)
        return run

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "PriceModel":
        """The newest complete run of ``model_dir``."""
        run = latest_run(spark, model_dir, marker="_READY")
        if run is None:
            raise FileNotFoundError(f"no saved price model in {model_dir}")
        return cls(spark.read.parquet(os.path.join(run, "developers_codes")),
                   spark.read.parquet(os.path.join(run, "genres_codes")),
                   spark.read.parquet(os.path.join(run, "scaler")),
                   BaggedForest.load(spark, os.path.join(run, "forest")))

    def predict(self, coded: DataFrame) -> DataFrame:
        """Add prediction (clamped: below 1 gives 0) to rows that carry the
        three raw features."""
        scaled = FE.apply_scaler(coded, self.scaler, FE.PRICE_FEATURES)
        scored = self.forest.predict(scaled, SCALED)
        return scored.withColumn("prediction", clamp_free(F.col("raw_prediction"))) \
            .drop("raw_prediction", *SCALED)


def train_price_model(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                      seed: int = SEED) -> DataFrame:
    """Train, evaluate on validation and test rows, save the model and the
    test predictions.  Returns (split, rows, rmse, mae, r2)."""
    out = model_dir or os.path.join(output_dir(spark, data_dir), "price_model")
    counted, dev, gen = counted_points(read_table(spark, data_dir, "purchases", with_row_key=True), seed)
    train = F.col("split") == "train"
    scaler = FE.fit_counted_scaler(counted.where(train), FE.PRICE_FEATURES, "rows").checkpoint(eager=True)
    scaled = FE.apply_scaler(counted.where(train), scaler, FE.PRICE_FEATURES)
    points = bootstrap_points(scaled, SCALED, "eur", FOREST_TREES, seed, count="rows")
    start = time.perf_counter()
    forest = BaggedForest.fit(points, SCALED, "eur", FOREST_TREES, FOREST_DEPTH)
    fit_seconds = time.perf_counter() - start
    model = PriceModel(dev, gen, scaler, forest)
    run = model.save(out)
    held = model.predict(counted.where(~train)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    written = replace_table(held.select("split", *FE.PRICE_FEATURES, "eur", "prediction"),
                            os.path.join(out, "heldout_predictions"))
    spark.createDataFrame([(run, fit_seconds, FOREST_TREES, min(FOREST_DEPTH, MAX_TREE_DEPTH))],
                          "model_run string, fit_seconds double, trees int, max_depth int") \
        .write.parquet(new_run_path(os.path.join(out, "fit_log")))
    per_split = []
    for name in ("validation", "test"):
        m = regression_metrics(written.where(F.col("split") == name), "eur", "prediction")
        per_split.append(m.select(F.lit(name).alias("split"), "rows", "rmse", "mae", "r2"))
    return per_split[0].unionByName(per_split[1])


def ensure_model(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved price model for ``data_dir``, trained when absent."""
    path = os.path.join(output_dir(spark, data_dir), "price_model")
    if latest_run(spark, path, marker="_READY") is None:
        train_price_model(spark, data_dir, path).collect()
    return path


def price_feature_importance(model: PriceModel) -> DataFrame:
    spark = model.dev.sparkSession
    imp = model.forest.feature_importances()
    rows = [(name, float(v)) for name, v in zip(FE.PRICE_FEATURES, imp)]
    return spark.createDataFrame(rows, "feature string, importance double") \
        .orderBy(F.desc("importance"), F.asc("feature"))


# ---------------------------------------------------------------- scoring

def predict_price_batch(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Price each request: the model's output for the genre combination
    when the combination is known, else the mean over its known single
    genres, else no price and an error."""
    names = form_names("genres")
    req = requests.select("request_id", "developer", "release_date", names.alias("names"))
    req = req.withColumn("combo", genre_literal(F.col("names")))
    combo = req.select("request_id", "developer", "release_date", F.lit("combination").alias("kind"),
                       F.col("combo").alias("genres"))
    singles = req.select("request_id", "developer", "release_date", F.lit("single").alias("kind"),
                         F.explode("names").alias("name")) \
        .select("request_id", "developer", "release_date", "kind",
                F.concat(F.lit("['"), F.col("name"), F.lit("']")).alias("genres"))
    cand = combo.unionByName(singles).join(model.gen, "genres", "inner")
    # null and 'unknown' developers are never looked up: they get code 0
    devs = model.dev.where(~F.col("developers").isin(FE.MISSING_TEXT, UNKNOWN_DEVELOPER))
    cand = cand.join(devs.withColumnRenamed("developers", "developer"), "developer", "left") \
        .withColumn("developers_code", F.coalesce("developers_code", F.lit(0))) \
        .withColumn("release_ordinal", day_ordinal(release_day("release_date")))
    scored = model.predict(cand)
    per = scored.groupBy("request_id").agg(
        F.max(F.when(F.col("kind") == "combination", F.col("prediction"))).alias("p_combo"),
        F.avg(F.when(F.col("kind") == "single", F.col("prediction"))).alias("p_single"))
    out = req.join(per, "request_id", "left")
    basis = F.when(F.col("p_combo").isNotNull(), "combination") \
        .when(F.col("p_single").isNotNull(), "single_genres").otherwise("none")
    return out.select(
        "request_id", F.coalesce("p_combo", "p_single").alias("predicted_price"), basis.alias("basis"),
        F.when(F.col("p_combo").isNull() & F.col("p_single").isNull(),
               F.concat(F.lit("unknown genre combination: "), F.col("combo"))).alias("error"))


def optimize_price_batch(predictions: DataFrame) -> DataFrame:
    """Charm price (.49, .79 or .99) of each predicted price; failures count as 0."""
    p = F.coalesce(F.col("predicted_price"), F.lit(0.0))
    return predictions.select("request_id", p.alias("predicted_price"), charm_price(p).alias("optimized_price"))


def catalog_price_check(catalog: DataFrame, model: PriceModel) -> DataFrame:
    """Listed versus predicted price of every catalog game."""
    g = first_listings(catalog).select("gameid", "developers", "genres", "release_date", "eur")
    coded = FE.apply_codes(g, model.dev, model.gen, unknown=None)
    coded = coded.withColumn("known", F.col("developers_code").isNotNull() & F.col("genres_code").isNotNull()) \
        .withColumn("developers_code", F.coalesce("developers_code", F.lit(0))) \
        .withColumn("genres_code", F.coalesce("genres_code", F.lit(0)))
    scored = model.predict(coded)
    return scored.select("gameid", "eur", F.col("prediction").alias("predicted_price"),
                         (F.col("eur") - F.col("prediction")).alias("gap"), "known")


# ---------------------------------------------------------------- jobs

def train_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_price_model(spark, data_dir)


def price_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_feature_importance(PriceModel.load(spark, ensure_model(spark, data_dir)))


def predict_price_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = PriceModel.load(spark, ensure_model(spark, data_dir))
    out = predict_price_batch(read_table(spark, data_dir, "price_requests"), model)
    return replace_table(out, os.path.join(output_dir(spark, data_dir), "price_predictions"))


def optimize_price_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = PriceModel.load(spark, ensure_model(spark, data_dir))
    return optimize_price_batch(predict_price_batch(read_table(spark, data_dir, "price_requests"), model))


def catalog_price_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    model = PriceModel.load(spark, ensure_model(spark, data_dir))
    return catalog_price_check(read_table(spark, data_dir, "catalog"), model)


# ---------------------------------------------------------------- feature jobs

def price_training_sample_job(spark: SparkSession, data_dir: str, n: int = 50000, seed: int = SEED) -> DataFrame:
    p = read_table(spark, data_dir, "purchases", with_row_key=True)
    return FE.sample_rows(p, n, seed).drop("row_key")


def price_iqr_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.price_iqr_filter(read_table(spark, data_dir, "purchases"))


def expensive_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.expensive_label(read_table(spark, data_dir, "purchases"))


def encode_price_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(output_dir(spark, data_dir), "price_codes")
    rows = FE.price_iqr_filter(read_table(spark, data_dir, "purchases"))
    feats, dev, gen = FE.encode_price_features(rows)
    replace_table(dev, os.path.join(out, "developers_codes"))
    replace_table(gen, os.path.join(out, "genres_codes"))
    return feats.select("developers", "genres", "release_date", "eur", *FE.PRICE_FEATURES)


def train_split_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    rows, _, _ = prepared_rows(spark, data_dir, seed)
    return rows.select(*FE.PRICE_FEATURES, "eur", "split")


def _scaled(spark: SparkSession, data_dir: str, seed: int = SEED):
    rows, _, _ = prepared_rows(spark, data_dir, seed)
    scaler = FE.fit_scaler(rows, FE.PRICE_FEATURES, F.col("split") == "train")
    return FE.apply_scaler(rows, scaler, FE.PRICE_FEATURES), scaler


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled, scaler = _scaled(spark, data_dir)
    replace_table(scaler, os.path.join(output_dir(spark, data_dir), "scaler"))
    return scaled.select("split", "eur", *SCALED)


def pca_projection_job(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    scaled, _ = _scaled(spark, data_dir)
    scaled = scaled.select("split", "eur", *SCALED).checkpoint(eager=True)
    means, dirs, _ = FE.fit_pca(scaled, SCALED, n, F.col("split") == "train")
    return FE.apply_pca(scaled, SCALED, means, dirs).select("split", "eur", *[f"pc{i + 1}" for i in range(n)])


