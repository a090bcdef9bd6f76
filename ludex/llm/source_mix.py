"""Mixing sources to target weights by Poisson replication.

Each source has a target rate: how often its documents should occur on average
so that the mix has the wanted shares.  A document's number of copies is drawn
from the Poisson distribution of that mean by inverting it at a number hashed
from the document's id and a seed, so every run, however partitioned, draws the
same copies.  The copies are then dealt to partitions and ordered within them
by another hash, which is a global shuffle.

Defined cases: a null source is a source of its own; sources without a weight
are left out; rows that repeat an id get equally many copies; empty input gives
an empty mix.  Columns of the input stay as they are, but for one named ``copy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.tables import keeps_columns, read_corpus

#: A mean above this is drawn as a sum of draws with at most this mean.
LARGEST_MEAN = 16
#: Terms of the distribution that can be told from 1 at that mean.
_TERMS = 80
SEED = 17


def _uniform(*parts: Column | str) -> Column:
    """A number in [0, 1) from a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def smoothed_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """source and weight: each source's document count to the power ``exponent``.

    1 keeps the shares of the input, 0 makes all sources equal.
    """
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def replication_rates(docs: DataFrame, weights: DataFrame, total: int | None = None) -> DataFrame:
    """Per source the mean number of copies of a document.

    ``weights`` (source, weight) needn't sum to 1.  The mix has ``total``
    documents on average, or as many as the input.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    known = (counts.join(weights.select(F.col("source").alias("weighted"), "weight"),
                         F.col("source").eqNullSafe(F.col("weighted"))).where("weight > 0"))
    sums = known.agg(F.sum("weight").alias("all_weight")).crossJoin(counts.agg(F.sum("n").alias("all_n")))
    size = F.col("all_n") if total is None else F.lit(total)
    return known.crossJoin(sums).select("source", (F.col("weight") / F.col("all_weight") * size / F.col("n")).alias("rate"))


def poisson_copies(rate: Column, *key: Column | str) -> Column:
    """Number of copies: the Poisson distribution of mean ``rate`` inverted at a hash of ``key``."""
    parts = F.greatest(F.lit(1), F.ceil(rate / LARGEST_MEAN)).cast("int")

    def draw(part: Column) -> Column:
        start = F.exp(-rate / parts)
        # add terms until the running sum passes the hashed number
        end = F.aggregate(
            F.sequence(F.lit(1), F.lit(_TERMS)),
            F.struct(F.lit(0).alias("n"), start.alias("term"), (_uniform(F.lit(SEED), part, *key) - start).alias("rest")),
            lambda s, k: F.when(s["rest"] < 0, s).otherwise(F.struct(
                k.alias("n"), (s["term"] * rate / parts / k).alias("term"),
                (s["rest"] - s["term"] * rate / parts / k).alias("rest"))))
        return end["n"]

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda n, part: n + draw(part))


@keeps_columns
def mix_sources(docs: DataFrame, weights: DataFrame | None = None, total: int | None = None) -> DataFrame:
    """The mix: every copy as a row of ``docs`` with its number in ``copy``, in random order."""
    rates = replication_rates(docs, smoothed_weights(docs) if weights is None else weights, total)
    rated = docs.join(rates.select(F.col("source").alias("_source"), F.col("rate").alias("_rate")),
                      F.col("source").eqNullSafe(F.col("_source")))
    copies = poisson_copies(F.col("_rate"), "doc_id")
    place = F.xxhash64(F.lit(SEED + 1), "doc_id", "copy")
    return (rated.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to source weights that grow with the root of each source's size."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))
