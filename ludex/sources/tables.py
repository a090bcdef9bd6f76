"""Schemas of the game-store tables and checked readers for them.

Every reader validates column names and types against the declared schema
before any row is read (a parquet footer or CSV header is all that is
touched), then selects the declared columns in declared order.  Integer and
float columns may be stored in a narrower type and are widened; any other
mismatch fails the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PURCHASES = T.StructType([
    T.StructField("playerid", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("gameid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("developers", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("eur", T.DoubleType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("achievements_unlocked", T.IntegerType()),
    T.StructField("total_achievements", T.IntegerType()),
])

CATALOG = T.StructType([
    T.StructField("gameid", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("developers", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("eur", T.DoubleType()),
    T.StructField("img", T.StringType()),
    T.StructField("header_image", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("ratings", T.StringType()),
    T.StructField("library", T.StringType()),
])

DEVELOPERS = T.StructType([
    T.StructField("developer_id", T.LongType()),
    T.StructField("username", T.StringType()),
])

RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("gameid", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

LIBRARY_ADDS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("gameid", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SIGNUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

GENRE_PICKS = T.StructType([
    T.StructField("pick_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("picked_at", T.TimestampType()),
])

PRICE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

PURCHASE_TIMES = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("playerid", T.LongType()),
    T.StructField("gameid", T.LongType()),
    T.StructField("eur", T.DoubleType()),
    T.StructField("purchased_at", T.TimestampType()),
])

SCHEMAS = {
    "purchases": PURCHASES,
    "catalog": CATALOG,
    "users": USERS,
    "developers": DEVELOPERS,
    "rating_events": RATING_EVENTS,
    "library_adds": LIBRARY_ADDS,
    "signups": SIGNUPS,
    "genre_picks": GENRE_PICKS,
    "price_requests": PRICE_REQUESTS,
    "purchase_times": PURCHASE_TIMES,
}

# Columns the app adds to an older users table, with the value they start at.
USER_DEFAULTS = {"genres": "", "ratings": "{}", "library": "[]"}

_WIDENS = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores one in an unreadable type."""


def _conform_cols(df: DataFrame, schema: T.StructType, table: str,
                  defaults: dict | None = None) -> list:
    found = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in found:
            if defaults and field.name in defaults:
                cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
                continue
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        have = found[field.name]
        if have == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(have, _WIDENS.get(type(field.dataType), ())):
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(
                f"{table}: column {field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    return cols


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, with_row_key: bool = False) -> DataFrame:
    """Read one parquet table of the store, checked against its schema.

    ``with_row_key`` adds ``row_key``: two hashes of the row's values.  They
    don't depend on the files that hold the table or on their partitions, so
    sampling and splitting by them is repeatable; equal rows have equal keys.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(base_dir, name))
    defaults = USER_DEFAULTS if name == "users" else None
    cols = _conform_cols(df, schema, name, defaults)
    if with_row_key:
        values = schema.fieldNames()
        cols.append(F.struct(F.xxhash64(F.lit(1), *values).alias("high"),
                             F.xxhash64(F.lit(2), *values).alias("low")).alias("row_key"))
    return df.select(*cols)


def read_purchases_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a purchases export written as CSV with a header line.

    The schema is fixed rather than inferred, the header's column names are
    checked against it, and empty fields read as null.
    """
    header = spark.read.option("header", True).csv(path).schema.fieldNames()
    missing = [f.name for f in PURCHASES.fields if f.name not in header]
    if missing:
        raise SchemaMismatch(f"purchases csv: missing columns {missing}")
    typed = T.StructType([T.StructField(c, PURCHASES[c].dataType if c in PURCHASES.fieldNames()
                                        else T.StringType()) for c in header])
    df = (spark.read.schema(typed).option("header", True).option("mode", "FAILFAST")
          .option("enforceSchema", False).csv(path))
    return df.select(*PURCHASES.fieldNames())
