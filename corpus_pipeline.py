"""From raw documents to a training mix, stage by stage.

Each stage gets the documents that the one before has left, and all but the
last return the columns of ``documents``.  ``run`` writes every stage's result
to the session's shared folder, so a lost executor never costs more than the
stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.decontamination import remove_contamination
from ludex.llm.near_duplicates import drop_near_duplicates
from ludex.llm.quality_rules import drop_low_quality
from ludex.llm.secret_scan import redact_secrets
from ludex.llm.source_mix import mix_sources
from ludex.llm.tables import read_corpus, stored


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_chars renewed after their texts changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _measured(remove_contamination(docs, read_corpus(spark, sf_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return _measured(redact_secrets(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target weights, and shuffle."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("secrets", secrets),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
