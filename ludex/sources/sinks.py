"""Table sinks.

A table is a folder of runs: every write goes to a new, time-ordered
``run=...`` folder and nothing already there is ever overwritten or
deleted.  Rerunning a job therefore gives a whole new table, never a
doubled one, readers of an older run are never disturbed, and readers that
want the current table take the newest complete run.  A run is complete
once its ``_SUCCESS`` marker (written by Spark's committer) or, for model
folders, its ``_READY`` marker exists.

Published tables also have a name in Spark's catalog: a view of the newest run.
``spark.table`` and SQL read it like any table.  A rerun turns the view over to
the new run in one step, so readers see one whole run, the old or the new.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

RUN_PREFIX = "run="
#: Setting that names the catalog database of published tables.
DATABASE_CONF = "spark.ludex.database"


def new_run_path(table_dir: str) -> str:
    """A fresh folder for the next run of a table (sorts after older runs)."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds))
    return f"{table_dir.rstrip('/')}/{RUN_PREFIX}{stamp}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, table_dir: str, partition_by: list[str] | None = None,
                  publish_as: str | None = None) -> DataFrame:
    """Write ``df`` as a new run of the table and return it read back (later
    actions read the written files, not the plan again).  With ``publish_as``
    the table of that name becomes this run."""
    target = new_run_path(table_dir)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if publish_as:
        publish(df.sparkSession, publish_as, f"SELECT * FROM {parquet_path(target)}")
    return df.sparkSession.read.parquet(target)


def published_name(spark: SparkSession, table: str) -> str:
    """The full catalog name of a published table."""
    return f"`{spark.conf.get(DATABASE_CONF, 'ludex')}`.`{table}`"


def parquet_path(path: str) -> str:
    """A folder of parquet files as a relation in SQL."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish(spark: SparkSession, table: str, query: str) -> None:
    """Let the published table show what ``query`` gives."""
    name = published_name(spark, table)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def list_runs(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> list[str]:
    """Complete runs of a table, oldest first."""
    fs, p, jvm = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    runs = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(RUN_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                runs.append(status.getPath().toString())
    return sorted(runs)


def latest_run(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> str | None:
    runs = list_runs(spark, table_dir, marker)
    return runs[-1] if runs else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    path = latest_run(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no complete run of {table_dir}")
    return spark.read.parquet(path)


def mark_ready(spark: SparkSession, run_dir: str, marker: str = "_READY") -> None:
    """Write the empty marker that makes a multi-part run (a model) visible."""
    fs, p, jvm = _fs(spark, os.path.join(run_dir, marker))
    fs.create(p, False).close()
