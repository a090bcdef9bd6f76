"""The user and developer tables kept current by the app's feeds.

Users change in monthly batches: registrations, preferred genres, ratings,
libraries, in this order.  The state after every batch is kept.

A ledger holds every feed row that was ever delivered, once.  A month's state is
named after all rows applied up to it.  So a run in the middle of a month, rows
that come late, and rows that are delivered again all lead to the same end: a
month whose rows have changed is applied anew to the state of the month before,
with those after it, and nothing else is.  A run that broke off is picked up at
the last state that was written whole.

A user's ratings and library are kept in that user's row; both are bounded by
the number of games.  A batch is reduced to one row per user before it meets
the state.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.dates import utc_month
from ludex.functions.genres import form_names
from ludex.operators.sequence import sequential_index
from ludex.plans import users as U
from ludex.session import output_dir
from ludex.sources.sinks import folder_exists, latest_run, new_run_path, read_latest, replace_table
from ludex.sources.tables import read_table

#: The feeds and the time that puts a row into a month.
FEED_TIMES = {"signups": "requested_at", "genre_picks": "picked_at", "rating_events": "received_at",
              "library_adds": "received_at"}
FEED_KEYS = {"signups": "request_id", "genre_picks": "pick_id", "rating_events": "event_id", "library_adds": "event_id"}


def initial_state(users: DataFrame) -> DataFrame:
    """State rows of stored users.  ``ratings`` maps a game to its rating and the
    event that set it; null stands for no ratings and for an empty library."""
    rating = F.struct("rating", "genres", F.lit(None).cast("timestamp").alias("event_time"),
                      F.lit(None).cast("long").alias("event_id"))
    ratings = U.normalise_user_ratings(users).groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("gameid", rating))).alias("ratings"))
    library = U.stored_library(users).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "gameid")))["gameid"].alias("library"))
    return users.select("user_id", "username", "genres").join(ratings, "user_id", "left").join(library, "user_id", "left")


def _with_accounts(state: DataFrame, signups: DataFrame) -> DataFrame:
    no_developers = state.sparkSession.createDataFrame([], "developer_id long, username string")
    accepted = U.register_accounts(signups, state, no_developers).where("accepted")
    return state.unionByName(accepted.select(F.col("new_id").alias("user_id"), "username", F.lit("").alias("genres")),
                             allowMissingColumns=True)


def _latest_picks(picks: DataFrame) -> DataFrame:
    valid = picks.withColumn("names", form_names("genres")).where(F.size("names") == 3)
    return valid.groupBy("username").agg(
        F.array_join(F.max_by("names", F.struct("picked_at", "pick_id")), ",").alias("picked"))


def _latest_ratings(events: DataFrame, game_genres: DataFrame) -> DataFrame:
    winners = events.where(U.valid_rating()).groupBy("username", "gameid").agg(
        F.max(F.struct("event_time", "event_id", "rating")).alias("w"))
    genres = F.coalesce("game_genres", F.array().cast("array<string>")).alias("genres")
    rating = F.struct("w.rating", genres, "w.event_time", "w.event_id")
    return winners.join(game_genres, "gameid", "left").groupBy("username").agg(
        F.map_from_entries(F.collect_list(F.struct("gameid", rating))).alias("rated"))


def _first_clicks(adds: DataFrame) -> DataFrame:
    first = adds.groupBy("username", "gameid").agg(F.min(F.struct("event_time", "event_id")).alias("at"))
    return first.groupBy("username").agg(
        F.array_sort(F.collect_list(F.struct("at", "gameid")))["gameid"].alias("added"))


def _newer(_, old: Column, new: Column) -> Column:
    def at(rating: Column) -> Column:
        return F.struct(rating["event_time"], rating["event_id"])

    keep = new.isNull() | (old.isNotNull() & old["event_time"].isNotNull() & (at(old) >= at(new)))
    return F.when(keep, old).otherwise(new)


def apply_batch(state: DataFrame, batch: dict[str, DataFrame], game_genres: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next state, quarantined rating events) from one batch of every feed."""
    state = _with_accounts(state, batch["signups"])
    events = batch["rating_events"]
    bad = U.known_user_events(events.where(~U.valid_rating()), state)
    changed = state.join(_latest_picks(batch["genre_picks"]), "username", "left") \
        .join(_latest_ratings(events, game_genres), "username", "left") \
        .join(_first_clicks(batch["library_adds"]), "username", "left")
    ratings = F.coalesce(F.map_zip_with("ratings", "rated", _newer), "ratings", "rated")
    library = F.coalesce(F.concat("library", F.array_except("added", "library")), "library", "added")
    return changed.select("user_id", "username", F.coalesce("picked", "genres").alias("genres"),
                          ratings.alias("ratings"), library.alias("library")), bad


def _delivered(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows of one feed that the ledger has, with their month."""
    if not folder_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)


def deliver(feeds: dict[str, DataFrame], state_dir: str) -> dict[str, DataFrame]:
    """Enter the rows that the ledger lacks, and give the whole ledger of each feed."""
    spark = feeds["signups"].sparkSession
    feeds = {name: feeds[name].withColumn("month", utc_month(time)).where("month is not null")
             for name, time in FEED_TIMES.items()}
    months = [m for m, in reduce(DataFrame.unionAll, [f.select("month") for f in feeds.values()]).distinct().collect()]
    ledger = {}
    for name, feed in feeds.items():
        folder, key = os.path.join(state_dir, "delivered", name), FEED_KEYS[name]
        known = _delivered(spark, folder, feed.schema).where(F.col("month").isin(months)).select(key)
        feed.dropDuplicates([key]).join(known, key, "left_anti").select(*feed.columns) \
            .write.partitionBy("month").parquet(new_run_path(folder))
        ledger[name] = _delivered(spark, folder, feed.schema)
    return ledger


def _versions(ledger: dict[str, DataFrame]) -> dict:
    """For every month, in order, a name that stands for all rows delivered up to its end."""
    contents = reduce(DataFrame.unionAll, [
        rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(FEED_KEYS[name])).alias("keys"))
        .select("month", F.lit(name), "rows", "keys") for name, rows in ledger.items()]).collect()
    versions, last = {}, ""
    for month in sorted({row.month for row in contents}):
        own = sorted(tuple(map(str, row)) for row in contents if row.month == month)
        last = hashlib.sha256(repr((last, own)).encode()).hexdigest()[:20]
        versions[month] = last
    return versions


def update_user_state(users: DataFrame, catalog: DataFrame, feeds: dict[str, DataFrame], state_dir: str) -> DataFrame:
    """Enter ``feeds`` into the state in ``state_dir``.

    A new state starts from ``users``.  ``feeds`` may hold all rows, only new
    ones, or part of a month.  Gives one row per user: user_id, username,
    genres, ratings by game, and library in order.
    """
    spark = users.sparkSession
    ledger = deliver(feeds | {"signups": feeds["signups"].where("role = 'user'")}, state_dir)

    def folder(version: str) -> str:
        return os.path.join(state_dir, "users", version)

    if latest_run(spark, folder("start")) is None:
        replace_table(initial_state(users), folder("start"))
    versions = _versions(ledger)
    waiting, kept = [], "start"
    for month, version in reversed(versions.items()):
        if latest_run(spark, folder(version)):
            kept = version
            break
        waiting.insert(0, month)
    state = read_latest(spark, folder(kept))
    if waiting:
        game_genres = replace_table(U.game_genre_tokens(catalog), os.path.join(state_dir, "game_genres"))
    for month in waiting:
        batch = {name: rows.where(F.col("month") == F.lit(month)).drop("month") for name, rows in ledger.items()}
        following, bad = apply_batch(state, batch, game_genres)
        replace_table(bad, os.path.join(state_dir, "quarantine", versions[month]))
        state = replace_table(following, folder(versions[month]))
    ratings = F.array_sort(F.transform(F.map_entries("ratings"), lambda e: F.struct(
        e["key"].alias("gameid"), e["value"]["rating"].alias("rating"), e["value"]["genres"].alias("genres"))))
    return state.select(
        "user_id", "username", "genres",
        F.coalesce(ratings, F.array().cast("array<struct<gameid:bigint,rating:int,genres:array<string>>>")).alias("ratings"),
        F.coalesce("library", F.array().cast("array<bigint>")).alias("library"))


def update_user_state_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All months of the feeds, applied to the stored users; without
    ``state_dir`` in a new state of their own."""
    feeds = {name: read_table(spark, data_dir, name) for name in FEED_TIMES}
    return update_user_state(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "catalog"), feeds,
                             state_dir or new_run_path(os.path.join(output_dir(spark, data_dir), "user_state")))


def update_developer_state(developers: DataFrame, signups: DataFrame, state_dir: str) -> DataFrame:
    """Enter developers' registrations into the table kept in ``state_dir``.

    A new table starts from ``developers``.  The first request for a name that
    isn't taken gets the next id, in order of time.  Requests that come again
    find their name taken, so they change nothing.  Gives developer_id, username
    and registered_at, null for accounts that were there at the start.
    """
    spark = developers.sparkSession
    if latest_run(spark, state_dir) is None:
        replace_table(developers.select("developer_id", "username", F.lit(None).cast("timestamp").alias("registered_at")), state_dir)
    state = read_latest(spark, state_dir)
    first = (signups.where("role = 'developer'").groupBy("username")
             .agg(F.min(F.struct("requested_at", "request_id")).alias("asked")).join(state, "username", "left_anti"))
    highest = state.agg(F.max("developer_id")).first()[0] or 0
    added = sequential_index(first, ["asked.requested_at", "asked.request_id"], name="developer_id", start=highest + 1)
    return replace_table(state.unionByName(added.select("developer_id", "username", F.col("asked.requested_at").alias("registered_at"))),
                         state_dir)


def update_developer_state_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """All registrations, entered into the stored developers; without ``state_dir`` in a new table."""
    return update_developer_state(read_table(spark, data_dir, "developers"), read_table(spark, data_dir, "signups"),
                                  state_dir or new_run_path(os.path.join(output_dir(spark, data_dir), "developer_state")))
