"""Listed games to hold a predicted price against."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.genres import clean_tokens
from ludex.plans.catalog import first_listings
from ludex.plans.points import meeting_blocks
from ludex.sources.tables import read_table


def _closest_sets(limit: int):
    """For each set of genres that is asked for, the ``limit`` closest of a block of listed sets."""
    def closest(asked: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        listed = listed.sort_values(["players", "gameid"], ascending=[False, True])
        place = {genre: i for i, genre in enumerate(sorted({genre for own in asked["genres"] for genre in own}))}

        def marks(sets: pd.Series) -> np.ndarray:
            found = np.zeros((len(sets), len(place)))
            for row, own in zip(found, sets):
                row[[place[genre] for genre in own if genre in place]] = 1
            return found

        shared = marks(asked["genres"]) @ marks(listed["genres"]).T
        similarity = shared / (asked["genres"].map(len).to_numpy()[:, None] + listed["genres"].map(len).to_numpy() - shared)
        first = np.argsort(-similarity, axis=1, kind="stable")[:, :limit]
        row, column = np.repeat(np.arange(len(asked)), first.shape[1]), first.ravel()
        row, column = row[shared[row, column] > 0], column[shared[row, column] > 0]
        best = listed.iloc[column]
        return pd.DataFrame({"wanted": asked["genres"].to_numpy()[row], "own": best["genres"].to_numpy(), "similarity": similarity[row, column],
                             "players": best["players"].to_numpy(), "gameid": best["gameid"].to_numpy()})
    return closest


def comparable_games(requests: DataFrame, catalog: DataFrame, purchases: DataFrame, limit: int = 10) -> DataFrame:
    """For each price request the ``limit`` listed games closest in genre
    (genres of both / genres of either), with their prices and players.

    Requests that name the same genres are answered once.  Games of the same
    genres are equally close, so sets of genres are compared, not games, and a
    set's first ``limit`` games stand for it."""
    genres = F.array_sort(F.array_distinct(F.transform(clean_tokens("genres"), F.lower)))
    players = purchases.where("gameid is not null").groupBy("gameid").agg(F.countDistinct("playerid").alias("players"))
    games = (first_listings(catalog).where("eur is not null").join(players, "gameid", "left")
             .select("gameid", "title", "eur", F.coalesce("players", F.lit(0)).cast("long").alias("players"), genres.alias("own")))
    popular = [F.desc("players"), F.asc("gameid")]
    alike = Window.partitionBy("own").orderBy(*popular)
    games = games.where(F.size("own") > 0).withColumn("place", F.row_number().over(alike)).where(F.col("place") <= limit).checkpoint()
    asked = requests.select("request_id", genres.alias("wanted"))
    sets = meeting_blocks(asked.where(F.size("wanted") > 0).select(F.col("wanted").alias("genres")).distinct(),
                          games.where("place = 1").select(F.col("own").alias("genres"), "players", "gameid"), ["genres"])
    schema = "wanted array<string>, own array<string>, similarity double, players long, gameid long"
    order = Window.partitionBy("wanted").orderBy(F.desc("similarity"), *popular)
    closest = (sets.applyInPandas(_closest_sets(limit), schema).withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= limit).select("wanted", "own", "similarity"))
    best = closest.join(games, "own").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return asked.join(best, "wanted").select("request_id", "rank", "gameid", "title", "eur", "players", "similarity")


def comparable_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable_games(*(read_table(spark, data_dir, name) for name in ("price_requests", "catalog", "purchases")))


COMPARABLE_GAMES_SQL = """
WITH parts AS (
    SELECT 'request' AS kind, request_id AS id, unnest(string_split(regexp_replace(genres, '[\\[\\]''"]', '', 'g'), ',')) AS part
    FROM price_requests
    UNION ALL SELECT 'game', gameid, unnest(string_split(regexp_replace(genres, '[\\[\\]''"]', '', 'g'), ','))
    FROM (SELECT gameid, arg_min_null(genres, line_no) AS genres FROM catalog GROUP BY gameid)),
genres AS (SELECT DISTINCT kind, id, lower(trim(part)) AS genre FROM parts WHERE trim(part) <> ''),
sizes AS (SELECT kind, id, count(*) AS n FROM genres GROUP BY ALL),
shared AS (
    SELECT r.id AS request_id, g.id AS gameid, count(*) AS shared
    FROM genres r JOIN genres g ON r.kind = 'request' AND g.kind = 'game' AND r.genre = g.genre GROUP BY ALL),
listed AS (SELECT gameid, arg_min_null(title, line_no) AS title, arg_min_null(eur, line_no) AS eur FROM catalog GROUP BY gameid),
owners AS (SELECT gameid, count(DISTINCT playerid) AS players FROM purchases GROUP BY gameid),
scored AS (
    SELECT request_id, s.gameid, title, eur, coalesce(players, 0) AS players, shared / (a.n + b.n - shared) AS similarity
    FROM shared s JOIN listed USING (gameid) LEFT JOIN owners USING (gameid)
    JOIN sizes a ON a.kind = 'request' AND a.id = request_id JOIN sizes b ON b.kind = 'game' AND b.id = s.gameid
    WHERE eur IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY similarity DESC, players DESC, gameid) AS rank FROM scored)
SELECT request_id, rank, gameid, title, eur, players, similarity FROM ranked WHERE rank <= 10
"""
