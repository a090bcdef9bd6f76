"""Curated purchases: the raw export read with a fixed schema, validated,
and enriched with parsed genre, date and achievement fields."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import release_day
from ludex.functions.genres import genre_list
from ludex.session import output_dir
from ludex.sources.sinks import replace_table
from ludex.sources.tables import PURCHASES, read_table


def curate_purchases(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(curated rows, quarantined rows with a reason)."""
    day = release_day("release_date", trim=True)
    pct = F.when(F.col("total_achievements") != 0,
                 F.lit(100.0) * F.col("achievements_unlocked") / F.col("total_achievements"))
    good = raw.where(F.col("playerid").isNotNull()).select(
        *PURCHASES.fieldNames(), genre_list("genres").alias("genre_list"), day.alias("release_day"),
        F.year(day).alias("release_year"), pct.alias("achievement_pct"))
    bad = raw.where(F.col("playerid").isNull()).withColumn("reason", F.lit("null playerid"))
    return good, bad


def ingest_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate the schema (before any row is read), write quarantined rows
    and the curated table, and return the curated table.  Both are published,
    as curated_purchases and purchases_quarantine."""
    out = out_dir or os.path.join(output_dir(spark, data_dir), "curated")
    raw = read_table(spark, data_dir, "purchases")
    good, bad = curate_purchases(raw)
    replace_table(bad, os.path.join(out, "purchases_quarantine"), publish_as="purchases_quarantine")
    return replace_table(good, os.path.join(out, "purchases"), publish_as="curated_purchases")
