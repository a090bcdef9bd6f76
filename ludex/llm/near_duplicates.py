"""Near-duplicate documents by compressed MinHash registers.

Each document's set of five-word shingles is summed up in 480 one-byte
registers.  A register keeps the leading-zero count and the next mantissa bits
of the smallest hash that fell into its bucket.  Bands of six registers bring
similar documents together; within a band, register agreement, corrected for
chance collisions, estimates the similarity; pairs that may reach the
threshold are then confirmed on the full shingle sets, and linked documents
form one group.

Work is kept in proportion to different texts: documents with equal shingle
sets count as one from the start, a set of documents that meets in several
bands is compared once, and inside a band a document already tied to the
largest group is not compared again.  Members of a band are dealt in blocks,
so no task holds a band whole, however large.

Defined cases: a null or empty text has no shingles and links with nothing; a
text of fewer than five words is one shingle; equal texts always link; among
linked rows the smallest id stays.  Rows that repeat an id count as one
document if their texts agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.components import connected_components
from ludex.llm.tables import read_corpus, slices, stored, without
from ludex.llm.words import SPACED, mix, windows, words_of

SHINGLE_WORDS = 5
BANDS, ROWS = 80, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 4
#: Chance that two different smallest hashes leave the same register value.
COLLISION = 1 / 3 / 2 ** MANTISSA_BITS
#: Standard errors between the threshold and the least estimate that is confirmed.
MARGIN = 4
#: Documents of one band that a task compares with as many others.
BLOCK = 4096
_REHASHES = 3
_SALTS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) << np.uint64(20))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The 480 registers of a set of shingle hashes.

    Buckets left empty by the first throw are filled by throwing all shingles
    again, and at last by hashing them once for each bucket still empty, so
    that any two sets agree in a bucket with their Jaccard similarity.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    empty = np.ones(REGISTERS, bool)
    thrown = shingles
    for _ in range(_REHASHES):
        bucket = ((thrown >> np.uint64(40)) % np.uint64(REGISTERS)).astype(np.int64)
        fresh = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(fresh, bucket, mix(thrown))
        least[empty] = fresh[empty]
        hit = np.zeros(REGISTERS, bool)
        hit[bucket] = True
        empty &= ~hit
        if not empty.any():
            break
        thrown = mix(thrown + np.uint64(0x632BE59BD9B4E019))
    rest = np.flatnonzero(empty)
    for part in np.array_split(shingles, len(shingles) // 4096 + 1) if len(rest) else ():
        least[rest] = np.minimum(least[rest], mix(part[:, None] ^ _SALTS[rest]).min(axis=0))
    # position of the leading one, then the bits after it, of the upper 52 bits
    fraction, exponent = np.frexp((least >> np.uint64(12)).astype(np.float64) + 0.5)
    mantissa = ((fraction * 2 - 1) * 2 ** MANTISSA_BITS).astype(np.int64)
    return (((52 - exponent) % 16 << MANTISSA_BITS) | mantissa).astype(np.uint8)


def similarity(agreeing: np.ndarray | float) -> np.ndarray | float:
    """Jaccard estimate from the share of agreeing registers."""
    return (agreeing - COLLISION) / (1 - COLLISION)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted."""
    words = words_of(texts, SPACED, fold_case=True)
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = words.hash[a:b]
        yield np.unique(windows(own, min(SHINGLE_WORDS, len(own))) if len(own) else own)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, left, right, sketches = [], [], [], []
        for own in shingle_sets(batch.column("text")):
            sizes.append(len(own))
            left.append(int(own.sum().astype(np.int64)))
            right.append(int(mix(own ^ np.uint64(0xA0761D6478BD642F)).sum().astype(np.int64)))
            sketches.append(registers(own).tobytes() if len(own) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(left, pa.int64()),
             pa.array(right, pa.int64()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])


def _bands_agree(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    return (sketches == one).reshape(len(sketches), BANDS, ROWS).all(axis=2)


def _block_pairs(sketches: np.ndarray, sizes: np.ndarray, known: np.ndarray, threshold: float,
                 doubts_each: int | None) -> np.ndarray:
    """Index pairs of one block that are worth confirming.

    ``known`` has the group that each document is known to be in.  Every
    document outside the block's largest group is compared with all.

    With ``doubts_each``, pairs estimated well above the threshold join groups
    at once, and of those only as many are given as hold the groups together;
    of the uncertain pairs between groups, each document's ``doubts_each`` most
    similar ones are given.  Without it no estimate joins groups, since it may
    prove wrong: every pair between known groups that may reach the threshold
    is given.  A pair that meets in several bands is given where it meets
    first, as far as the block can tell.
    """
    spread = MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)
    sure = np.inf if doubts_each is None else threshold + spread
    group = np.unique(known, return_inverse=True)[1]
    members = np.bincount(group)
    together = _bands_agree(sketches, sketches[0]).all(axis=0)
    waiting = np.ones(len(sketches), bool)
    ties, doubts = [], [np.zeros((0, 2), np.int64)]
    while True:
        left = waiting & (group != members.argmax()) if members.max() > 1 else waiting
        i = int(left.argmax())
        if not left[i]:
            break
        waiting[i] = False
        fits = np.minimum(sizes, sizes[i]) >= threshold * np.maximum(sizes, sizes[i])
        near = np.flatnonzero(fits & (group != group[i]))
        alike = similarity((sketches[near] == sketches[i]).mean(axis=1))
        for j in near[alike >= sure]:
            if group[j] != group[i]:
                ties.append((i, j))
                small, large = sorted((group[i], group[j]), key=members.__getitem__)
                members[large] += members[small]
                members[small] = 0
                group[group == small] = large
        unsure = np.flatnonzero((alike >= threshold - spread) & (alike < sure))
        unsure = near[unsure[np.argsort(-alike[unsure], kind="stable")][:doubts_each]]
        unsure = unsure[together[_bands_agree(sketches[unsure], sketches[i]).argmax(axis=1)]]
        doubts.append(np.column_stack([np.full(len(unsure), i), unsure]))
    doubts = np.concatenate(doubts)
    return np.concatenate([np.array(ties, np.int64).reshape(-1, 2),
                           doubts[group[doubts[:, 0]] != group[doubts[:, 1]]]])


def _candidates(threshold: float, doubts_each: int | None):
    """Pairs from rows that come sorted by ``meeting``, the block they meet in."""
    spread = MARGIN * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def pairs_of(ids, sizes, known, sketches, cuts) -> pa.RecordBatch:
        lengths = np.diff(cuts)
        a = cuts[:-1][lengths == 2]  # most blocks hold two documents: all of those at once
        near = ((similarity((sketches[a] == sketches[a + 1]).mean(axis=1)) >= threshold - spread)
                & (np.minimum(sizes[a], sizes[a + 1]) >= threshold * np.maximum(sizes[a], sizes[a + 1]))
                & (known[a] != known[a + 1]))
        found = [np.column_stack([ids[a[near]], ids[a[near] + 1]])]
        for k in np.flatnonzero(lengths > 2):
            s = slice(cuts[k], cuts[k + 1])
            found.append(ids[s][_block_pairs(sketches[s], sizes[s], known[s], threshold, doubts_each)])
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            part = [batch.column(c).to_numpy() for c in ("meeting", "doc_id", "n_shingles", "component_id")]
            part.append(np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, REGISTERS))
            if held is not None:
                part = [np.concatenate(x) for x in zip(held, part)]
            cuts = np.flatnonzero(np.diff(part[0])) + 1
            if len(cuts):  # the last block may go on in the next batch
                yield pairs_of(*(x[:cuts[-1]] for x in part[1:]), np.concatenate([[0], cuts]))
                part = [x[cuts[-1]:] for x in part]
            held = part
        if held is not None:
            yield pairs_of(*held[1:], np.array([0, len(held[0])]))

    return run


def _confirm(threshold: float):
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("set_of_a"), batch.column("set_of_b")):
                left, right = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([left, right])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        packed = [own.tobytes() for own in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())],
                                         ["doc_id", "shingles"])


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """The group of every row of ``docs`` (doc_id, text).

    Gives doc_id, n_shingles, component_id (the smallest id among all documents
    reachable over links of at least ``threshold``) and kept, true for the row
    that stands for its group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketched = stored(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same_set)
                     .agg(F.min(F.struct("doc_id", "sketch")).alias("first"))
                     .select(*same_set, "first.*"), "classes")

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    keyed = classes.select("doc_id", "sketch", band.alias("band")).select(
        "doc_id", F.xxhash64("band", F.expr(f"substring(sketch, band * {ROWS} + 1, {ROWS})")).alias("key"))
    # a band key stands for its set of documents; equal sets are compared once
    meetings = (keyed.groupBy("key")
                .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                     F.bit_xor(F.xxhash64("doc_id")).alias("content"))
                .where("n > 1").groupBy("n", "low", "high", "content").agg(F.min("key").alias("key"))
                .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    met = stored(keyed.join(meetings, "key")
                 .select("doc_id", "key", block.alias("own"), other.alias("other"))
                 .select("doc_id", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
                         .alias("meeting")), "meetings")
    sized = classes.select("doc_id", "n_shingles", "sketch")

    def links(meeting: DataFrame, doubts_each: int | None) -> DataFrame:
        """Confirmed pairs among documents that meet and aren't yet known to be in one group."""
        rows = meeting.join(sized, "doc_id").repartition("meeting").sortWithinPartitions("meeting", "doc_id")
        pairs = stored(rows.mapInArrow(_candidates(threshold, doubts_each), "a long, b long").distinct(), "pairs")
        involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "involved")
        sets = texts.join(involved, "doc_id", "left_semi").mapInArrow(_pack_sets, "doc_id long, shingles binary")
        return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_of_a")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_of_b")), "b")
                .mapInArrow(_confirm(threshold), "a long, b long"))

    # first the likeliest links, then whatever could still tie two groups together
    groups = connected_components(links(met.withColumn("component_id", F.col("doc_id")), 1))
    placed = met.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    open_ones = (placed.groupBy("meeting").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
                 .where("low < high").select("meeting"))
    more = links(placed.join(open_ones, "meeting"), None)
    groups = connected_components(
        groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b")).unionAll(more))

    grouped = (classes.select(*same_set, "doc_id").join(groups, "doc_id", "left")
               .select(*same_set, F.coalesce("component_id", "doc_id").alias("component_id")))
    return (sketched.select("doc_id", *same_set).join(grouped, same_set, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    return without(docs, near_duplicates(docs).where("not kept"))
