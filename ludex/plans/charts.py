"""Best-seller charts by week, and how many players come back after their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.dates import utc_month, utc_week
from ludex.plans.catalog import first_listings
from ludex.sources.tables import read_table

CHART_PLACES = 20


def weekly_charts(times: DataFrame, catalog: DataFrame, limit: int = CHART_PLACES) -> DataFrame:
    """The ``limit`` games sold most in each UTC week, with their place the week
    before, their best place and their number of weeks on the chart so far.

    Sales are counted per week and game before places are given out, and all
    that looks back reads the charts only."""
    sales = (times.where("gameid is not null").select("sale_id", "gameid", utc_week("purchased_at").alias("week"))
             .dropDuplicates(["sale_id"]).groupBy("week", "gameid").agg(F.count(F.lit(1)).alias("sales")))
    place = Window.partitionBy("week").orderBy(F.desc("sales"), "gameid")
    charts = sales.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= limit)
    history = Window.partitionBy("gameid").orderBy("week")
    week_before = F.lag("week").over(history) == F.date_sub("week", 7)
    titles = first_listings(catalog.select("gameid", "title", "line_no")).select("gameid", "title")
    return (charts.withColumn("previous_rank", F.when(week_before, F.lag("rank").over(history)))
            .withColumn("peak_rank", F.min("rank").over(history)).withColumn("weeks_on_chart", F.row_number().over(history))
            .join(titles, "gameid", "left")
            .select("week", "rank", "gameid", "title", "sales", "previous_rank", "peak_rank", "weeks_on_chart"))


def player_retention(times: DataFrame) -> DataFrame:
    """For the players who first bought in a UTC month, how many buy in each
    month from then on, and what they spend."""
    monthly = (times.select("sale_id", "playerid", "eur", utc_month("purchased_at").alias("month")).dropDuplicates(["sale_id"])
               .groupBy("playerid", "month").agg(F.sum("eur").alias("revenue")))
    cohort = F.min("month").over(Window.partitionBy("playerid"))
    found = (monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
             .agg(F.count(F.lit(1)).alias("players"), F.sum("revenue").alias("revenue")))
    sizes = found.where("month = cohort").select("cohort", F.col("players").alias("size"))
    months = sizes.crossJoin(F.broadcast(found.agg(F.max("month").alias("last")))).select(
        "cohort", "size", F.explode(F.expr("sequence(cohort, last, interval 1 month)")).alias("month"))
    players = F.coalesce("players", F.lit(0)).cast("long")
    return (months.join(found, ["cohort", "month"], "left")
            .select("cohort", F.round(F.months_between("month", "cohort")).cast("int").alias("months_later"), players.alias("players"),
                    (players / F.col("size")).alias("share"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def weekly_charts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_charts(read_table(spark, data_dir, "purchase_times"), read_table(spark, data_dir, "catalog"))


def player_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_retention(read_table(spark, data_dir, "purchase_times"))


WEEKLY_CHARTS_SQL = """
WITH sales AS (
    SELECT DISTINCT ON (sale_id) sale_id, gameid, CAST(date_trunc('week', purchased_at AT TIME ZONE 'UTC') AS DATE) AS week
    FROM purchase_times WHERE gameid IS NOT NULL),
counted AS (SELECT week, gameid, count(*) AS sales FROM sales GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY sales DESC, gameid) AS rank FROM counted),
charts AS (SELECT * FROM ranked WHERE rank <= 20),
listed AS (SELECT gameid, arg_min_null(title, line_no) AS title FROM catalog GROUP BY gameid)
SELECT c.week, c.rank, c.gameid, title, c.sales,
       (SELECT rank FROM charts p WHERE p.gameid = c.gameid AND p.week + 7 = c.week) AS previous_rank,
       (SELECT min(rank) FROM charts p WHERE p.gameid = c.gameid AND p.week <= c.week) AS peak_rank,
       (SELECT count(*) FROM charts p WHERE p.gameid = c.gameid AND p.week <= c.week) AS weeks_on_chart
FROM charts c LEFT JOIN listed USING (gameid)
"""

PLAYER_RETENTION_SQL = """
WITH sales AS (
    SELECT DISTINCT ON (sale_id) sale_id, playerid, eur,
           CAST(date_trunc('month', purchased_at AT TIME ZONE 'UTC') AS DATE) AS month
    FROM purchase_times),
cohorts AS (SELECT playerid, min(month) AS cohort FROM sales GROUP BY playerid),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort),
spine AS (
    SELECT cohort, size, CAST(unnest(generate_series(cohort, (SELECT max(month) FROM sales), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sizes),
bought AS (
    SELECT cohort, month, count(DISTINCT playerid) AS players, sum(eur) AS revenue
    FROM sales JOIN cohorts USING (playerid) GROUP BY ALL)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, coalesce(players, 0) AS players,
       coalesce(players, 0) / size AS share, coalesce(revenue, 0) AS revenue
FROM spine LEFT JOIN bought USING (cohort, month)
"""
