"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir

#: Texts handled at once inside a task, in bytes; a longer text goes alone.
SLICE_BYTES = 1 << 20


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, what: str) -> str:
    """A fresh folder name below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{what}-{uuid.uuid4().hex}"


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor costs at most the
    tasks it was running, and the planner knows the table's true size.
    """
    path = new_folder(df.sparkSession, what)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``dropped``."""
    return docs.join(dropped.select(key), key, "left_anti").select(*docs.columns)


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Lets an operator on documents have inner columns whose names begin with an
    underscore: such columns of the documents get other names meanwhile."""
    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        others = {c: f"kept {c}" for c in docs.columns if c.startswith("_")}
        return operator(docs.withColumnsRenamed(others), *args, **options).withColumnsRenamed({v: k for k, v in others.items()})

    return run


def text_column(name: str = "text"):
    """The column as text, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0).to_numpy(
            zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)
