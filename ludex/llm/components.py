"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludex.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """doc_id and component_id (the smallest id of its component) for every id
    that occurs in ``edges`` (a, b).

    Every round ties each node's larger neighbours to its smallest one, then
    the smaller ones, until all edges point at their component's smallest id.
    That takes a number of rounds that grows with the logarithm of the size of
    the largest component, and no node's neighbours are ever gathered in a list.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a")
                   .select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                           F.col("least").alias("b")))
        links = stored(smaller.where("a > b").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
            .unionAll(links.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id"))).distinct())
