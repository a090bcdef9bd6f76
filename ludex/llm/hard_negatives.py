"""Hard negatives for training embedding models.

An anchor's positives are the most similar rows of its own label.  A row of
another label is a hard negative of one positive if its score lies in a window
below that positive's score.  The windows of an anchor's positives overlap, so
they are not searched one by one: their upper limits cut the scores into slots
that do not overlap.  Every task keeps the best rows of each slot, those are
merged over all tasks, and a window's answer is read from its own slot and the
ones below it, best first.

Anchors and rows meet in blocks, as matrix products.  Scores are exact: vectors
are rounded down to whole steps first, so sums come out the same on every
machine.

Defined cases: rows with a null id or label, a null vector, or a null or
non-finite component take no part; of rows that share an id the first by label,
then by vector, counts; vectors shorter than others are filled up with zeros;
scores beyond 64 bits are held at their ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.llm.tables import stored

#: Steps in a vector component of 1.
STEPS = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOW_PERCENT, HIGH_PERCENT = 30, 90
BLOCK_ROWS = 4096
ANCHOR_ROWS = 1024
#: Rows compared with a block of anchors at once.
TILE_ROWS = 512
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors`` (vec_id, label, embedding) that take part, one for each id."""
    sound = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(sound)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
            .agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
            .select("vec_id", "row.label", "row.embedding"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, ``width`` columns each."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(STEPS * values)
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, as 64-bit integers."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, int(_LEAST) + 1, int(_MOST)).astype(np.int64)


def _packed(rows: DataFrame, size: int, width: int) -> DataFrame:
    """Rows in blocks of up to ``size``, each column of a block in one binary value."""
    names = [c for c in rows.columns if c != "embedding"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                columns = [part.column(c) for c in names]
                columns = [np.array(c.to_pylist(), np.int64) if pa.types.is_list(c.type) else c.to_numpy()
                           for c in columns]
                columns.append(_matrix(part.column("embedding"), width))
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                                 [*names, "embedding"])

    return rows.mapInArrow(pack, ", ".join(f"{c} binary" for c in [*names, "embedding"]))


class _Best:
    """The best ``keep`` scores of each of ``n`` groups: higher first, then by smaller id."""

    def __init__(self, n: int, keep: int):
        self.score = np.full((n, keep), _LEAST)
        self.id = np.full((n, keep), _MOST)

    def offer(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        good = score >= self.score[group, -1]
        group, score, ids = group[good], score[good], ids[good]
        if not len(group):
            return
        keep, touched = self.score.shape[1], np.unique(group)
        group = np.concatenate([np.repeat(touched, keep), group])
        score = np.concatenate([self.score[touched].ravel(), score])
        ids = np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, ~score, group))  # ~ turns the order of integers around
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        first = place < keep
        self.score[group[first], place[first]] = score[first]
        self.id[group[first], place[first]] = ids[first]


def _search(same_label: bool, slots: int, keep: int, width: int):
    """Best rows for each anchor and slot, from pairs of blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, tuple[np.ndarray, _Best]] = {}
        for batch in batches:
            for pair in range(batch.num_rows):
                block = {c: np.frombuffer(batch.column(c)[pair].as_buffer(), np.float64 if "embedding" in c else np.int64)
                         for c in batch.schema.names}
                anchors, limits = block["anchor_id"], block["limits"].reshape(-1, slots)
                vectors = block["anchor_embedding"].reshape(-1, width)
                best = found.setdefault(anchors.tobytes(), (anchors, _Best(len(anchors) * slots, keep)))[1]
                for at in range(0, len(block["vec_id"]), TILE_ROWS):
                    ids, labels = (block[c][at:at + TILE_ROWS] for c in ("vec_id", "label"))
                    score = inner_products(vectors, block["embedding"].reshape(-1, width)[at:at + TILE_ROWS])
                    # the slot is the last limit that the score doesn't pass
                    slot = sum((score <= limits[:, i:i + 1]).astype(np.int64) for i in range(slots)) - 1
                    fits = (slot >= 0) & ((block["anchor_label"][:, None] == labels) == same_label)
                    if same_label:
                        fits &= anchors[:, None] != ids
                    row, column = np.nonzero(fits)
                    best.offer(row * slots + slot[row, column], score[row, column], ids[column])
        for anchors, best in found.values():
            group, place = np.nonzero(best.id != _MOST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[group // slots]), pa.array(group % slots), pa.array(best.score[group, place]),
                 pa.array(best.id[group, place])], ["anchor_id", "slot", "score", "vec_id"])

    return run


def _best_of_slots(blocks: DataFrame, anchors: DataFrame, width: int, same_label: bool, slots: int,
                   keep: int) -> DataFrame:
    """The ``keep`` best rows for each of ``anchors`` (vec_id, label, embedding, limits) and slot,
    with their rank."""
    few = _packed(anchors, ANCHOR_ROWS, width).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
        F.col("embedding").alias("anchor_embedding"), "limits")
    pairs = blocks.crossJoin(stored(few, "anchors"))  # of blocks, not of rows
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(_search(same_label, slots, keep, width),
                             "anchor_id long, slot long, score long, vec_id long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep))


class Limits(NamedTuple):
    """Which negatives suit a positive, and how many of both are taken."""

    low_percent: int = LOW_PERCENT
    high_percent: int = HIGH_PERCENT
    positives: int = POSITIVES
    negatives: int = NEGATIVES


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, limits: Limits = Limits()) -> DataFrame:
    """For each anchor and positive, the best rows of other labels within the window.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on
    vec_id.  Returns anchor_id, positive_id, rank, negative_id, positive_score
    and negative_score.
    """
    rows = usable_vectors(vectors)
    chosen = stored(rows.where(is_anchor), "anchor-rows")
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    width = max(1, width or 0)
    blocks = stored(_packed(rows, BLOCK_ROWS, width), "vector-blocks")
    dealt = chosen.repartition(max(1, math.ceil(chosen.count() / ANCHOR_ROWS)), "vec_id")

    open_limit = F.array(F.lit(int(_MOST)))
    positives = stored(_best_of_slots(blocks, dealt.withColumn("limits", open_limit), width, True, 1, limits.positives)
                       .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                       "positives")

    wide = F.col("positive_score").cast("decimal(20,0)")
    upper = F.floor(wide * F.lit(limits.high_percent) / F.lit(100)).cast("long")
    # descending, and filled up with a limit that no score meets
    tops = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.reverse(F.array_sort(F.collect_list(upper))).alias("tops"))
    filled = F.slice(F.concat("tops", F.array_repeat(F.lit(int(_LEAST)), limits.positives)), 1, limits.positives)
    kept = _best_of_slots(blocks, dealt.join(tops, "vec_id").withColumn("limits", filled).drop("tops"), width, False,
                          limits.positives, limits.negatives)

    # slots in order are one list, best first; a window begins at its own slot
    merged = kept.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
        "slot", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")))).alias("found"))
    suffix = F.slice(F.filter("found", lambda x: x["negative_score"] <= F.col("upper")), 1, limits.negatives)
    return (positives.withColumn("upper", upper).join(merged, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(suffix).alias("place", "found"))
            .where(wide * F.lit(limits.low_percent) <= F.col("found.negative_score").cast("decimal(20,0)") * F.lit(100))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), "found.negative_id",
                    "positive_score", "found.negative_score"))
