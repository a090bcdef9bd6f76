"""Top-k and arg-max operators.

A top-k is ``orderBy(...).limit(n)``, which Catalyst plans as
``TakeOrderedAndProject``: each partition keeps its own n best rows and only
those are merged, so no full sort or shuffle of the input happens.  The rank
column is numbered after the limit, over at most n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str | None = "rank") -> DataFrame:
    """The n first rows of ``df`` in ``order``, numbered 1..n in ``rank_col``.

    ``order`` must end in a unique key so the result is deterministic.
    """
    best = df.orderBy(*order).limit(n)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rows_of_keys(detail: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``detail`` whose ``on`` value is among ``keys`` (a top-k list).

    ``keys`` is the result of a limit, so its size is bounded by that limit
    and broadcasting it is safe whatever the size of ``detail``.
    """
    return detail.join(F.broadcast(keys), on=on, how="inner")
