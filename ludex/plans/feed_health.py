"""Monthly report on the app's event feeds: repeated, late, unknown and invalid events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import utc_month
from ludex.plans.users import valid_rating
from ludex.sources.tables import read_table

#: Seconds after which an event counts as late.
LATE_SECONDS = 24 * 3600


def feed_health(feeds: dict[str, DataFrame], users: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row for each feed and UTC month of arrival.  An event that was
    delivered several times counts once in all columns but ``deliveries``."""
    known_users = users.select("username").distinct().withColumn("known_user", F.lit(True))
    known_games = catalog.select("gameid").distinct().withColumn("known_game", F.lit(True))
    seconds = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    reports = []
    for name, events in feeds.items():
        invalid = ~valid_rating() if "rating" in events.columns else F.lit(False)
        once = (events.select("event_id", "username", "gameid", utc_month("received_at").alias("month"),
                              seconds.alias("delay"), invalid.alias("invalid"))
                .groupBy("event_id").agg(F.count(F.lit(1)).alias("deliveries"),
                                         F.first(F.struct("username", "gameid", "month", "delay", "invalid")).alias("event"))
                .select("deliveries", "event.*"))
        reports.append(
            once.join(known_users, "username", "left").join(known_games, "gameid", "left")
            .groupBy(F.lit(name).alias("feed"), "month")
            .agg(F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("known_user").isNull()).alias("unknown_users"),
                 F.count_if(F.col("known_game").isNull()).alias("unknown_games"),
                 F.count_if("invalid").alias("invalid_ratings"),
                 F.count_if(F.col("delay") >= LATE_SECONDS).alias("late"), F.max("delay").alias("longest_delay")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out


def feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = {name: read_table(spark, data_dir, name) for name in ("rating_events", "library_adds")}
    return feed_health(feeds, read_table(spark, data_dir, "users"), read_table(spark, data_dir, "catalog"))


FEED_HEALTH_SQL = """
WITH feeds AS (
    SELECT 'rating_events' AS feed, event_id, username, gameid, event_time, received_at,
           coalesce(rating NOT BETWEEN 1 AND 5, true) AS invalid FROM rating_events
    UNION ALL SELECT 'library_adds', event_id, username, gameid, event_time, received_at, false FROM library_adds),
monthly AS (SELECT *, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month FROM feeds),
deliveries AS (SELECT feed, month, count(*) AS deliveries FROM monthly GROUP BY ALL),
events AS (SELECT DISTINCT ON (feed, event_id) *, epoch_us(received_at) / 1e6 - epoch_us(event_time) / 1e6 AS delay FROM monthly)
SELECT feed, month, any_value(deliveries) AS deliveries, count(*) AS events,
       count(*) FILTER (username NOT IN (SELECT username FROM users)) AS unknown_users,
       count(*) FILTER (gameid NOT IN (SELECT gameid FROM catalog)) AS unknown_games,
       count(*) FILTER (invalid) AS invalid_ratings, count(*) FILTER (delay >= 86400) AS late, max(delay) AS longest_delay
FROM events JOIN deliveries USING (feed, month) GROUP BY feed, month
"""
