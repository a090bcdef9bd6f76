"""The games dimension built from the catalog listing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import release_day
from ludex.functions.genres import clean_tokens
from ludex.functions.text import image_url, name_key
from ludex.session import output_dir
from ludex.sources.sinks import replace_table
from ludex.sources.tables import read_table


def first_listings(catalog: DataFrame) -> DataFrame:
    """One row per gameid: the listing with the smallest line_no.

    An aggregate (``min_by``) rather than a window, so the choice is made in
    partial aggregation before the shuffle and a game listed many times
    costs nothing extra.
    """
    cols = [c for c in catalog.columns if c != "gameid"]
    best = catalog.groupBy("gameid").agg(F.min_by(F.struct(*cols), F.col("line_no")).alias("r"))
    return best.select("gameid", "r.*")


def games_dimension(catalog: DataFrame) -> DataFrame:
    """First listing per game with its derived matching key, cleaned genre
    tokens, parsed release day and image address."""
    g = first_listings(catalog)
    return g.select(
        "gameid", "title", "developers", "genres", "eur", "release_date", "line_no",
        F.when(F.col("title").isNotNull(), name_key("title")).alias("name_key"),
        clean_tokens("genres").alias("genre_tokens"),
        release_day("release_date").alias("release_day"),
        image_url("img", "header_image").alias("image_url"))


def ingest_catalog(catalog: DataFrame, out_path: str) -> DataFrame:
    """Build the games dimension and write it, replacing the previous one."""
    return replace_table(games_dimension(catalog), out_path)


def ingest_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(output_dir(spark, data_dir), "games")
    return ingest_catalog(read_table(spark, data_dir, "catalog"), out)


def developer_catalog_coverage(catalog: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per developer group of the catalog: games listed, games that appear in
    purchases, and the share of listed games that were bought.  Each game
    counts once, with the developers of its first listing."""
    games = first_listings(catalog).where(F.col("developers").isNotNull()).select("gameid", "developers")
    bought = purchases.where(F.col("gameid").isNotNull()).select("gameid").distinct() \
        .withColumn("bought", F.lit(1))
    g = games.join(bought, "gameid", "left").groupBy("developers").agg(
        F.count(F.lit(1)).alias("listed_games"), F.count("bought").alias("games_with_purchases"))
    return g.select("developers", "listed_games", "games_with_purchases",
                    (F.col("games_with_purchases") / F.col("listed_games")).alias("coverage")).orderBy("developers")


def developer_catalog_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return developer_catalog_coverage(read_table(spark, data_dir, "catalog"), read_table(spark, data_dir, "purchases"))


# Plain-SQL statement of developer_catalog_coverage, for DuckDB over the same tables.
DEVELOPER_CATALOG_COVERAGE_SQL = (
    "WITH g AS (SELECT gameid, developers FROM (SELECT gameid, developers,"
    "   row_number() OVER (PARTITION BY gameid ORDER BY line_no) AS rn FROM catalog) WHERE rn = 1),"
    " b AS (SELECT DISTINCT gameid FROM purchases WHERE gameid IS NOT NULL)"
    " SELECT g.developers, count(*) AS listed_games, count(b.gameid) AS games_with_purchases,"
    " count(b.gameid) / count(*) AS coverage"
    " FROM g LEFT JOIN b ON g.gameid = b.gameid WHERE g.developers IS NOT NULL"
    " GROUP BY g.developers ORDER BY g.developers")

