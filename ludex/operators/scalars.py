"""Whole-table scalars (quantiles, medians, maxima) used as thresholds.

A scalar is kept as a one-row DataFrame and attached to the rows with a
broadcast cross join of that single row, so thresholds never travel through
the driver and the plan stays one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row holding the exact, linearly interpolated quantiles of ``col``.

    Spark's ``percentile`` keeps a value-to-count map per partition and merges
    the maps, so its memory follows the number of distinct values, not rows.
    Nulls are skipped; all-null input gives nulls.
    """
    arr = F.percentile(F.col(col), F.array(*[F.lit(float(q)) for q in qs]))
    row = df.agg(arr.alias("_q"))
    return row.select(*[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row DataFrame to every row of ``df``."""
    return df.crossJoin(F.broadcast(one_row))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))
