"""The published developer dashboard: six market panels refreshed together."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n
from ludex.plans import market
from ludex.session import checkpoint_dir, output_dir
from ludex.sources.sinks import replace_table
from ludex.sources.tables import read_table

PANELS = ("genre_price_popularity", "developers", "countries", "expensive_games", "most_played",
          "profitable_games")


def dashboard_panels(p: DataFrame) -> dict[str, DataFrame]:
    """The six panels over one purchases DataFrame.  The three title panels
    share one aggregation per title, which is worked out and stored here: each
    panel is written on its own and would work it out again."""
    checkpoint_dir(p.sparkSession)
    per_title = market._title_price_stats(p).checkpoint()
    most_played = top_n(per_title.withColumnRenamed("unique_players", "players"), 20,
                               [F.desc("players"), F.asc("title")]).select("rank", "title", "players")
    return {
        "genre_price_popularity": market.price_vs_popularity_by_genre(p),
        "developers": market.top_developers(p),
        "countries": market.players_per_country(p),
        "expensive_games": market.top_expensive_games(p, stats=per_title.select("title", "max_price")),
        "most_played": most_played,
        "profitable_games": market.top_profitable_games(p, stats=per_title),
    }


def developer_dashboard(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the six panel tables from one snapshot of purchases.

    The needed columns are read once and kept (memory, spilling to disk)
    while the panels are computed, so every panel sees the same rows.  The pass
    that sums up titles is the first and fills what is kept.  Each
    panel is published as dashboard_<panel>, replaced whole by the next run.
    Returns (panel, rows written).
    """
    out = out_dir or os.path.join(output_dir(spark, data_dir), "dashboard")
    cols = ["playerid", "country", "title", "developers", "genres", "eur"]
    snap = read_table(spark, data_dir, "purchases").select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = []
        for name, df in dashboard_panels(snap).items():
            written = replace_table(df, os.path.join(out, name), publish_as=f"dashboard_{name}")
            counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("panel"), "rows"))
    finally:
        snap.unpersist()
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
