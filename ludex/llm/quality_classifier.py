"""Document quality by co-training two views.

One classifier sees a document's text, the other only its metadata: source,
language and length.  Both start from the labelled documents.  In every round
each labels the unlabelled documents it is surest of, and the other one learns
from these.  In the end both views are calibrated and weighed on labelled
documents that neither has seen, and all documents are scored.

Training uses at most ``LABELLED`` labelled and ``POOL`` unlabelled documents;
scoring covers every document.

Defined cases: null texts, sources and languages are values like others; a null
or repeated label row counts as no label or once; with labels of fewer than two
kinds every document scores 0.5 and is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.quality_rules import ngrams
from ludex.llm.tables import read_corpus, slices, stored
from ludex.llm.words import mix, text_bytes

LABELLED = 10_000
POOL = 10_000
ROUNDS = 5
#: Documents that a view hands over in a round, for each kind.
SHARED = 200
#: Least certainty of such a label.
CERTAIN = 0.95
TEXT_SIZE, SOURCES, LANGUAGES, LENGTHS = 512, 64, 16, 24


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed character trigrams, one row per text."""
    data, bounds = text_bytes(texts)
    rows, size = len(texts), np.diff(bounds)
    if not len(data):
        return np.zeros((rows, TEXT_SIZE), np.float32)
    bucket = mix(np.arange(1 << 18, dtype=np.uint64)) % np.uint64(TEXT_SIZE)
    cell = np.repeat(np.arange(rows), size) * TEXT_SIZE + bucket[ngrams(data, bounds) & ((1 << 18) - 1)].astype(np.int64)
    counts = np.bincount(cell, minlength=rows * TEXT_SIZE).reshape(rows, TEXT_SIZE)
    return np.sqrt(counts / np.maximum(1, size)[:, None]).astype(np.float32) * 10


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """One mark each for hashed source, hashed language and length class."""
    rows = np.arange(batch.num_rows)
    view = np.zeros((batch.num_rows, SOURCES + LANGUAGES + LENGTHS), np.float32)
    start = 0
    for name, size in (("source", SOURCES), ("lang", LANGUAGES)):
        names, which = np.unique(batch.column(name).fill_null("").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        codes = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
        view[rows, start + (mix(codes + np.uint64(1)) % np.uint64(size)).astype(int)[which]] = 1
        start += size
    length = np.maximum(0, batch.column("n_chars").fill_null(0).to_numpy())
    view[rows, start + np.minimum(LENGTHS - 1, np.log2(1.0 + length)).astype(int)] = 1
    return view


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a penalised logistic regression, the constant last."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * weights)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def margin(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return x @ weights[:-1].astype(np.float32) + weights[-1]


class Views(NamedTuple):
    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray  #: weights of both views' calibrated margins, and a constant
    text_scale: np.ndarray
    metadata_scale: np.ndarray


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, rounds: int = ROUNDS) -> Views | None:
    """Both classifiers from their views of the same documents; label -1 is unknown."""
    known = np.flatnonzero(labels >= 0)
    held = np.concatenate([np.flatnonzero(labels == kind)[::4] for kind in (0, 1)])
    learnt = np.setdiff1d(known, held)
    if min(len(np.unique(labels[held])), len(np.unique(labels[learnt]))) < 2:
        return None
    given = [np.full(len(labels), -1), np.full(len(labels), -1)]
    for own in given:
        own[learnt] = labels[learnt]
    for turn in range(rounds + 1):
        weights = [fit_logistic(x[own >= 0], own[own >= 0]) for x, own in zip(views, given)]
        if turn == rounds:
            break
        for me, other in ((0, 1), (1, 0)):
            p = 1 / (1 + np.exp(-np.clip(margin(weights[me], views[me]), -30, 30)))
            free = np.flatnonzero((labels < 0) & (given[other] < 0))
            for kind, sure in ((1, p[free]), (0, 1 - p[free])):
                best = np.argsort(-sure, kind="stable")[:SHARED]
                given[other][free[best[sure[best] >= CERTAIN]]] = kind
    margins = [margin(w, x)[held] for w, x in zip(weights, views)]
    scales = [fit_logistic(m[:, None], labels[held], 1e-3) for m in margins]
    calibrated = np.column_stack([s[0] * m + s[1] for s, m in zip(scales, margins)])
    return Views(*weights, fit_logistic(calibrated, labels[held], 1e-3), *scales)


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column("label"), *(pa.array([row.tobytes() for row in view], pa.binary())
                                      for view in (text_view(batch.column("text")), metadata_view(batch)))],
            ["label", "text_view", "metadata_view"])


def _typed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.col("n_chars").cast("long"))


def train(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, pool: int = POOL) -> Views | None:
    """Classifiers from ``labels`` (doc_id, quality) and the documents they name."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    free = docs.select(F.col("doc_id").cast("long")).join(known, "doc_id", "left_anti").distinct()
    chosen = stored(known.orderBy(*order).limit(labelled).select("doc_id", "label").unionAll(
        free.orderBy(*order).limit(pool).select("doc_id", F.lit(-1).alias("label"))), "chosen")
    rows = (_typed(docs).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_views, "label int, text_view binary, metadata_view binary")).toArrow()
    if not rows.num_rows:
        return None
    views = tuple(np.frombuffer(b"".join(rows.column(c).to_pylist()), np.float32).reshape(rows.num_rows, -1)
                  for c in ("text_view", "metadata_view"))
    return co_train(views, rows.column("label").to_numpy())


def _score(views: Views | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if views is None:
                scores = [np.full(batch.num_rows, 0.5)] * 3
            else:
                text = margin(views.text, text_view(batch.column("text"))) * views.text_scale[0] + views.text_scale[1]
                meta = margin(views.metadata, metadata_view(batch)) * views.metadata_scale[0] + views.metadata_scale[1]
                both = views.combined[0] * text + views.combined[1] * meta + views.combined[2]
                scores = [1 / (1 + np.exp(-np.clip(m, -30, 30))) for m in (text, meta, both)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(s, pa.float64()) for s in scores), pa.array(scores[2] >= 0.5)],
                ["doc_id", "text_score", "metadata_score", "score", "kept"])

    return run


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of good quality for every document, by each view and by both."""
    return _typed(docs).mapInArrow(
        _score(train(docs, labels)), "doc_id long, text_score double, metadata_score double, score double, kept boolean")


def classify_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    return classify_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))
