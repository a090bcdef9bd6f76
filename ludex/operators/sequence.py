"""Consecutive numbering of rows in a global order, without funnelling the
rows through one task.

Rows are range-partitioned on the order key and sorted inside each
partition; ``monotonically_increasing_id`` then carries the partition number
and the position inside the partition.  The tagged rows are checkpointed to
the shared checkpoint folder so the sampled range bounds are fixed once;
per-partition counts (one small row per partition) give each partition's
offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def sequential_index(df: DataFrame, order: Sequence[Column | str], name: str = "idx",
                     start: int = 1, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = start, start+1, ... in ``order`` (which should be
    unique; ties get consecutive numbers in an unspecified order)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    # without an explicit count, AQE may merge adjacent ranges of a small
    # input; merged partitions stay in key order
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (ranged.sortWithinPartitions(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = tagged.withColumn("_pid", part).join(F.broadcast(offsets), "_pid")
    idx = F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)
    return out.withColumn(name, idx.cast("long")).drop("_pid", "_mid", "_off")


def dense_codes(values: DataFrame, col: str, code: str, start: int = 0) -> DataFrame:
    """Code table of the distinct values of ``col``: ``code`` numbers them
    start, start+1, ... in code-point order."""
    distinct = values.select(col).distinct()
    return sequential_index(distinct, [F.col(col).asc()], name=code, start=start) \
        .select(col, F.col(code).cast("int").alias(code))
