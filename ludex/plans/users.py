"""User state: stored ratings and libraries, rating and library events,
registrations and preferred-genre picks.

The app keeps ratings and libraries as JSON text inside the users table and
updates them by read-modify-write.  Here they are normalised into long
tables, and updates are deterministic folds of event tables: repeated
deliveries collapse because the fold keeps one winner per key, which makes
every job safe to rerun.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.functions.genres import clean_tokens, form_names
from ludex.plans.catalog import first_listings
from ludex.operators.sequence import sequential_index
from ludex.session import output_dir
from ludex.sources.sinks import replace_table
from ludex.sources.tables import read_table

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# ---------------------------------------------------------------- parsing

def _rating_value(entry: Column) -> Column:
    """Rating of one stored entry (its JSON text): a JSON number truncated
    toward zero, or integer text; anything else is null."""
    v = F.try_variant_get(F.try_parse_json(entry), "$.rating", "variant")
    kind = F.schema_of_variant(v)
    number = F.try_variant_get(v, "$", "double").try_cast("long")
    text = F.try_variant_get(v, "$", "string")
    as_int = F.when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES), number) \
        .when(kind == "STRING", F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("long")))
    return F.when(as_int.between(-2147483648, 2147483647), as_int.cast("int"))


def stored_rating_entries(users: DataFrame) -> DataFrame:
    """One row per readable entry of users.ratings, with its position.

    Columns: user_id, username, pos (0-based order of first appearance in
    the JSON text), gameid, rating, genres.  A key repeated inside one
    object keeps its last entry at the position of its first appearance.
    """
    # read as the only item of a list: text after the object, or a second object, makes it unreadable
    listed = F.from_json(F.concat(F.lit("["), "ratings", F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    m = F.when(F.size(listed) == 1, listed[0])
    ex = users.select("user_id", "username", F.posexplode(m).alias("p", "key", "entry"))
    ex = ex.withColumn("gameid", F.expr("try_cast(key AS BIGINT)")).where(F.col("gameid").isNotNull())
    per_key = ex.groupBy("user_id", "username", "gameid").agg(
        F.min("p").alias("pos"), F.max_by("entry", "p").alias("entry"))
    items = F.try_variant_get(F.try_parse_json(F.col("entry")), "$.genres", "array<variant>")
    names = F.transform(F.filter(items, lambda g: F.schema_of_variant(g) == "STRING"),
                        lambda g: F.try_variant_get(g, "$", "string"))
    genres = F.coalesce(names, F.array().cast("array<string>"))
    out = per_key.select("user_id", "username", "pos", "gameid",
                         _rating_value(F.col("entry")).alias("rating"), genres.alias("genres"))
    return out.where(F.col("rating").isNotNull())


def normalise_user_ratings(users: DataFrame) -> DataFrame:
    """users.ratings as one row per rated game."""
    return stored_rating_entries(users).select("user_id", "username", "gameid", "rating", "genres")


def stored_library(users: DataFrame) -> DataFrame:
    """Integer elements of users.library read as a JSON array, in order.

    Columns: user_id, username, pos (1-based position in the array), gameid.
    Strings (quoted ids), fractions and other values are skipped but keep
    their positions; null or text that is not a JSON array gives no rows.
    """
    arr = F.try_variant_get(F.try_parse_json(F.col("library")), "$", "array<variant>")
    ex = users.select("user_id", "username", F.posexplode(arr).alias("p", "e"))
    ex = ex.where(F.schema_of_variant("e").isin(*_INTEGER_TYPES))
    return ex.select("user_id", "username", (F.col("p") + 1).cast("int").alias("pos"),
                     F.try_variant_get("e", "$", "bigint").alias("gameid"))


# ---------------------------------------------------------------- reads

def user_library(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Library entries that name a catalog game, with title and image."""
    from ludex.functions.text import image_url
    games = first_listings(catalog).select("gameid", "title", image_url("img", "header_image").alias("image_url"))
    lib = stored_library(users)
    return lib.join(games, "gameid", "inner").select("username", "pos", "gameid", "title", "image_url")


# ---------------------------------------------------------------- ratings

def known_user_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events whose username is exactly a registered username; each
    event_id once."""
    names = users.select("username").distinct()
    return events.dropDuplicates(["event_id"]).join(names, "username", "left_semi")


def valid_rating(col: str = "rating") -> Column:
    return F.col(col).isNotNull() & F.col(col).between(1, 5)


def latest_ratings(events: DataFrame) -> DataFrame:
    """Winning event per (username, gameid): latest event_time, ties by the
    larger event_id.  An aggregate, so repeated deliveries of one event
    cannot change the winner."""
    key = F.struct("event_time", "event_id")
    return events.groupBy("username", "gameid").agg(
        F.max_by(F.struct("rating", "event_time"), key).alias("w")) \
        .select("username", "gameid", F.col("w.rating").alias("rating"), F.col("w.event_time").alias("updated_at"))


def game_genre_tokens(catalog: DataFrame) -> DataFrame:
    return first_listings(catalog).select("gameid", clean_tokens("genres").alias("game_genres"))


def fold_ratings(stored: DataFrame, winners: DataFrame, catalog: DataFrame) -> DataFrame:
    """Next state of the ratings table: event winners replace stored entries
    of the same (username, gameid) and carry their game's catalog genres."""
    fresh = winners.join(game_genre_tokens(catalog), "gameid", "left").select(
        "username", "gameid", "rating",
        F.coalesce("game_genres", F.array().cast("array<string>")).alias("genres"), "updated_at")
    kept = stored.join(winners.select("username", "gameid"), ["username", "gameid"], "left_anti") \
        .select("username", "gameid", "rating", "genres", F.lit(None).cast("timestamp").alias("updated_at"))
    return kept.unionByName(fresh)


def upsert_ratings(users: DataFrame, events: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(next ratings table, quarantined events) from stored ratings and a
    batch of rating events."""
    ev = known_user_events(events, users)
    bad = ev.where(~valid_rating()).withColumn(
        "reason", F.when(F.col("rating").isNull(), "null rating").otherwise("rating out of range"))
    good = ev.where(valid_rating())
    table = fold_ratings(normalise_user_ratings(users), latest_ratings(good), catalog)
    return table, bad


def upsert_ratings_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or os.path.join(output_dir(spark, data_dir), "ratings_batch")
    users = read_table(spark, data_dir, "users")
    table, bad = upsert_ratings(users, read_table(spark, data_dir, "rating_events"),
                                read_table(spark, data_dir, "catalog"))
    replace_table(bad, os.path.join(out, "quarantine"))
    return replace_table(table, os.path.join(out, "ratings"))


# ---------------------------------------------------------------- library

def append_library(users: DataFrame, adds: DataFrame) -> DataFrame:
    """Stored library followed by new games in click order.

    The first click per (user, game) is found by aggregation; games already
    stored are dropped; the rest are numbered per user after the stored
    entries.  A user's numbering window holds at most one row per distinct
    game, whatever the number of clicks.
    """
    stored = stored_library(users)
    stored_n = stored.groupBy("username").agg(F.count(F.lit(1)).alias("n_stored"))
    stored_rows = stored.withColumn("rn", F.row_number().over(Window.partitionBy("username").orderBy("pos"))) \
        .select("username", F.col("rn").cast("int").alias("pos"), "gameid",
                F.lit(None).cast("timestamp").alias("added_at"))
    first = known_user_events(adds, users).groupBy("username", "gameid") \
        .agg(F.min(F.struct("event_time", "event_id")).alias("k"))
    new = first.join(stored.select("username", "gameid"), ["username", "gameid"], "left_anti")
    w = Window.partitionBy("username").orderBy(F.col("k.event_time"), F.col("k.event_id"))
    new = new.withColumn("rn", F.row_number().over(w)).join(stored_n, "username", "left")
    new_rows = new.select("username", (F.coalesce("n_stored", F.lit(0)) + F.col("rn")).cast("int").alias("pos"),
                          "gameid", F.col("k.event_time").alias("added_at"))
    return stored_rows.unionByName(new_rows)


def append_library_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or os.path.join(output_dir(spark, data_dir), "library_batch")
    table = append_library(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "library_adds"))
    return replace_table(table, out)


# ---------------------------------------------------------------- accounts

def register_accounts(signups: DataFrame, users: DataFrame, developers: DataFrame) -> DataFrame:
    """Accept or reject each registration request and number accepted ones.

    A request is accepted when its exact username is not registered for its
    role and no earlier request of that role asked for it.  Accepted
    requests get the role's next ids in request order.
    """
    taken = users.select(F.lit("user").alias("role"), "username") \
        .unionByName(developers.select(F.lit("developer").alias("role"), "username"))
    first = signups.groupBy("role", "username").agg(F.min("request_id").alias("first_id"))
    s = signups.join(first, ["role", "username"]).join(
        taken.distinct().withColumn("_taken", F.lit(True)), ["role", "username"], "left")
    s = s.withColumn("accepted", (F.col("request_id") == F.col("first_id")) & F.col("_taken").isNull())
    maxes = users.agg(F.max("user_id").alias("m")).select(F.lit("user").alias("role"), "m") \
        .unionByName(developers.agg(F.max("developer_id").alias("m")).select(F.lit("developer").alias("role"), "m"))
    acc = s.where("accepted").select("request_id", "role")
    numbered = sequential_index(acc, [F.col("role"), F.col("request_id")], name="seq", start=0)
    role_start = numbered.groupBy("role").agg(F.min("seq").alias("seq0"))
    ids = numbered.join(F.broadcast(role_start), "role").join(F.broadcast(maxes), "role") \
        .select("request_id", (F.coalesce("m", F.lit(0)) + F.col("seq") - F.col("seq0") + 1).alias("new_id"))
    return s.join(ids, "request_id", "left").select(
        "request_id", "role", "username", "accepted", F.col("new_id").cast("long").alias("new_id"))


def apply_registrations(decisions: DataFrame, users: DataFrame, developers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next users and developers tables with the accepted accounts appended.

    Accounts whose id is already present are not added again, so rerunning
    the same requests against the new tables changes nothing.
    """
    acc = decisions.where("accepted")
    new_users = acc.where(F.col("role") == "user").select(
        F.col("new_id").alias("user_id"), "username", F.lit("").alias("genres"), F.lit("{}").alias("ratings"),
        F.lit("[]").alias("library")).join(users.select("username"), "username", "left_anti")
    new_devs = acc.where(F.col("role") == "developer").select(
        F.col("new_id").alias("developer_id"), "username").join(developers.select("username"), "username", "left_anti")
    return users.unionByName(new_users.select(*users.columns)), \
        developers.unionByName(new_devs.select(*developers.columns))


def register_accounts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or os.path.join(output_dir(spark, data_dir), "accounts")
    users = read_table(spark, data_dir, "users")
    devs = read_table(spark, data_dir, "developers")
    decisions = replace_table(register_accounts(read_table(spark, data_dir, "signups"), users, devs),
                              os.path.join(out, "decisions"))
    new_users, new_devs = apply_registrations(decisions, users, devs)
    replace_table(new_users, os.path.join(out, "users"))
    replace_table(new_devs, os.path.join(out, "developers"))
    return decisions


# ---------------------------------------------------------------- genres

def apply_genre_picks(users: DataFrame, picks: DataFrame) -> DataFrame:
    """Users with their preferred genres set from the latest valid pick.

    A pick is valid when its form text names exactly three genres and its
    username is registered; the latest by picked_at (ties by pick_id) wins.
    """
    names = picks.withColumn("names", form_names("genres")).where(F.size("names") == 3)
    best = names.groupBy("username").agg(
        F.max_by("names", F.struct("picked_at", "pick_id")).alias("names"))
    out = users.join(best, "username", "left")
    return out.select("user_id", "username",
                      F.when(F.col("names").isNotNull(), F.array_join("names", ",")).otherwise(F.col("genres"))
                      .alias("genres"),
                      F.col("names").isNotNull().alias("changed"))


def apply_genre_picks_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or os.path.join(output_dir(spark, data_dir), "users_genres")
    users = read_table(spark, data_dir, "users")
    decided = apply_genre_picks(users, read_table(spark, data_dir, "genre_picks"))
    updated = users.drop("genres").join(decided.select("user_id", "genres"), "user_id").select(*users.columns)
    replace_table(updated, out)
    return decided


# ---------------------------------------------------------------- jobs

def normalise_user_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = os.path.join(output_dir(spark, data_dir), "ratings")
    return replace_table(normalise_user_ratings(read_table(spark, data_dir, "users")), out)


def user_library_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_library(read_table(spark, data_dir, "users"), read_table(spark, data_dir, "catalog"))
