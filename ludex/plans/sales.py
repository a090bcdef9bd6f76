"""Reports on sales over time and on games that are owned together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.dates import utc_month
from ludex.operators.parts import parts_of
from ludex.operators.sequence import sequential_index
from ludex.plans.catalog import first_listings
from ludex.sources.tables import read_table


def monthly_sales(times: DataFrame) -> DataFrame:
    """Sales, revenue, players and first-time players of every UTC month from
    the first sale to the last; rows that repeat a sale_id count once.

    Sales are summed per player and month before anything else, so the window
    that finds a player's first month holds one row per month of that player.
    """
    sales = times.select("sale_id", "playerid", "eur", utc_month("purchased_at").alias("month"))
    per_player = sales.dropDuplicates(["sale_id"]).groupBy("playerid", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("eur").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("playerid"))
    months = per_player.withColumn("first", first).groupBy("month").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("month") == F.col("first")).alias("new_players"))
    spine = sales.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    return spine.join(months, "month", "left").fillna(0).orderBy("month")


def also_owned_games(purchases: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """For every game the ``limit`` catalog games whose owners overlap most
    with its own (owners of both / owners of either).

    A player's games are sorted by their number of owners.  Each game is sent
    with those after it, so pairs are made and counted where the less owned game
    is, and never shuffled one by one.  A player's pairs grow with the square of
    their own games, which the catalog bounds, never with the number of rows.
    Games are dealt out by the number of purchases, so a task has room for the
    pairs, and most pairs that a single player makes are left out of the ranking.
    """
    bought = purchases.where(F.col("gameid").isNotNull()).select("playerid", "gameid")
    owners = bought.distinct().groupBy("gameid").agg(F.count(F.lit(1)).alias("owners"))
    listings = first_listings(catalog.select("gameid", "title", "line_no")).select("gameid", "title", F.lit(1).alias("listed"))
    # a mark holds a game's owners, its place by gameid, and whether it is listed
    mark = F.shiftleft("owners", 32) + 2 * F.col("place") + F.coalesce("listed", F.lit(0))
    games = sequential_index(owners, ["gameid"], name="place", start=0).join(listings, "gameid", "left") \
        .select("gameid", "title", mark.alias("mark")).checkpoint()
    lists = bought.join(games.select("gameid", "mark"), "gameid").groupBy("playerid").agg(F.array_sort(F.collect_set("mark")).alias("marks"))
    after = F.slice("marks", F.col("at") + 2, F.size("marks"))
    # A game related through one player only ranks below all less owned games of that player.
    # So it can be among the best only up to the player's listed game ``last``, which has ``limit`` before it.
    last = F.get(F.filter("marks", lambda mark: mark.bitwiseAND(F.lit(1)) == 1), F.lit(limit))
    sales = games.agg(F.sum(F.shiftright("mark", 32))).first()[0] or 0
    pairs = lists.select("marks", last.alias("last"), F.posexplode("marks").alias("at", "a")).where(F.col("at") + 1 < F.size("marks")) \
        .select("a", "last", after.alias("others")).repartition(parts_of(sales), "a") \
        .select("a", "last", F.explode("others").alias("b")).groupBy("a", "b") \
        .agg(F.count(F.lit(1)).alias("shared_players"), F.max("last").alias("last"))
    either = F.shiftright("a", 32) + F.shiftright("b", 32) - F.col("shared_players")
    scored = pairs.select("shared_players", "last", (F.col("shared_players") / either).alias("similarity"), F.explode(F.array(
        F.struct(F.col("a").alias("game"), F.col("b").alias("related")),
        F.struct(F.col("b").alias("game"), F.col("a").alias("related")))).alias("p")) \
        .where(F.col("p.related").bitwiseAND(F.lit(1)) == 1).where("shared_players > 1 or last is null or p.related <= last") \
        .select("p.*", "shared_players", "similarity")
    # games equal in both have equally many owners, so their marks are in the order of gameid
    order = Window.partitionBy("game").orderBy(F.desc("similarity"), F.desc("shared_players"), "related")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    related = games.select(F.col("mark").alias("related"), F.col("gameid").alias("related_gameid"), F.col("title").alias("related_title"))
    return best.join(related, "related").join(games.select("gameid", F.col("mark").alias("game")), "game").select(
        "gameid", "rank", "related_gameid", "related_title", "shared_players", "similarity")


def player_recommendations(purchases: DataFrame, related: DataFrame, catalog: DataFrame, limit: int = 10) -> DataFrame:
    """For every player the ``limit`` games that the player's own games are most
    often owned with, and the game behind each.

    ``related`` has the rows of :func:`also_owned_games`, at most ten for a game,
    so candidates grow in line with the purchases.  A game's candidates are sent
    to its players as one row, and parted only there.  The players are dealt out
    by the number of purchases, so a task has room to sort their candidates."""
    owned = purchases.where("gameid is not null").select("playerid", F.col("gameid").alias("because_gameid")).distinct()
    pointed = related.groupBy(F.col("gameid").alias("because_gameid")).agg(
        F.collect_list(F.struct("related_gameid", "similarity")).alias("p")) \
        .select("because_gameid", F.col("p.related_gameid").alias("games"), F.col("p.similarity").alias("similarities"))
    # the game itself comes along without a similarity, to leave out what the player owns
    offered = owned.join(pointed, "because_gameid", "left").repartition(parts_of(purchases.count()), "playerid").select(
        "playerid", "because_gameid", F.explode(F.arrays_zip(
            F.concat(F.array("because_gameid"), F.coalesce("games", F.array().cast("array<long>"))).alias("gameid"),
            F.concat(F.array(F.lit(None).cast("double")), F.coalesce("similarities", F.array().cast("array<double>"))).alias("similarity")))
        .alias("c")).select("playerid", "because_gameid", F.col("c.gameid").alias("gameid"), F.col("c.similarity").alias("similarity"))
    found = (offered.groupBy("playerid", "gameid")
             .agg(F.round(F.sum("similarity"), 9).alias("score"), F.count_if(F.col("similarity").isNull()).alias("own"),
                  F.max_by("because_gameid", F.struct("similarity", -F.col("because_gameid"))).alias("because_gameid"))
             .where("own = 0"))
    order = Window.partitionBy("playerid").orderBy(F.desc("score"), "gameid")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    titles = first_listings(catalog.select("gameid", "title", "line_no")).select("gameid", "title")
    return best.join(titles, "gameid", "left").select("playerid", "rank", "gameid", "title", "score", "because_gameid")


def player_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, catalog = (read_table(spark, data_dir, name) for name in ("purchases", "catalog"))
    return player_recommendations(purchases, also_owned_games(purchases, catalog).checkpoint(), catalog)


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(read_table(spark, data_dir, "purchase_times"))


def also_owned_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return also_owned_games(read_table(spark, data_dir, "purchases"), read_table(spark, data_dir, "catalog"))


MONTHLY_SALES_SQL = """
WITH sales AS (
    SELECT DISTINCT ON (sale_id) sale_id, playerid, eur,
           CAST(date_trunc('month', purchased_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM purchase_times),
firsts AS (SELECT playerid, min(month) AS month FROM sales GROUP BY playerid),
new AS (SELECT month, count(*) AS new_players FROM firsts GROUP BY month),
spine AS (
    SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month
    FROM (SELECT min(month) AS a, max(month) AS b FROM sales))
SELECT spine.month, count(sale_id) AS sales, coalesce(sum(eur), 0) AS revenue,
       count(DISTINCT playerid) AS players, coalesce(any_value(new_players), 0) AS new_players
FROM spine LEFT JOIN sales USING (month) LEFT JOIN new USING (month)
GROUP BY spine.month ORDER BY spine.month
"""

ALSO_OWNED_GAMES_SQL = """
WITH owned AS (SELECT DISTINCT playerid, gameid FROM purchases WHERE gameid IS NOT NULL),
owners AS (SELECT gameid, count(*) AS n FROM owned GROUP BY gameid),
listed AS (SELECT gameid, arg_min_null(title, line_no) AS title FROM catalog GROUP BY gameid),
pairs AS (
    SELECT a.gameid, b.gameid AS related_gameid, count(*) AS shared_players
    FROM owned a JOIN owned b ON a.playerid = b.playerid AND a.gameid <> b.gameid GROUP BY ALL),
scored AS (
    SELECT p.*, l.title AS related_title, shared_players / (x.n + y.n - shared_players) AS similarity
    FROM pairs p JOIN listed l ON l.gameid = related_gameid
    JOIN owners x ON x.gameid = p.gameid JOIN owners y ON y.gameid = related_gameid),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY gameid
                                 ORDER BY similarity DESC, shared_players DESC, related_gameid) AS rank
    FROM scored)
SELECT gameid, rank, related_gameid, related_title, shared_players, similarity FROM ranked WHERE rank <= 10
"""

PLAYER_RECOMMENDATIONS_SQL = f"""
WITH related AS ({ALSO_OWNED_GAMES_SQL}),
owned AS (SELECT DISTINCT playerid, gameid FROM purchases WHERE gameid IS NOT NULL),
found AS (
    SELECT playerid, related_gameid AS gameid, round(sum(similarity), 9) AS score,
           arg_max(gameid, (similarity, -gameid)) AS because_gameid
    FROM owned JOIN related USING (gameid) GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY playerid ORDER BY score DESC, gameid) AS rank
    FROM found ANTI JOIN owned USING (playerid, gameid)),
titles AS (SELECT gameid, arg_min_null(title, line_no) AS title FROM catalog GROUP BY gameid)
SELECT playerid, rank, gameid, title, score, because_gameid FROM ranked LEFT JOIN titles USING (gameid) WHERE rank <= 10
"""
