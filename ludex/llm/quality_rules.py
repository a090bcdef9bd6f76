"""Quality rules: text statistics and n-gram perplexity bands.

A character 4-gram model with modified Kneser-Ney smoothing is counted over
all documents.  Bytes fall into 64 symbols, so an n-gram packs into 24 bits:
the model can't outgrow 16.8 million entries however large the corpus, and
usually has some hundred thousand.  It is kept as arrays of sorted n-gram keys
beside their log probabilities and read by binary search.

A document is rejected if one of two measures lies far outside what its
language's documents show, on either side.  One is its perplexity.  That alone
misses junk that is odd in one place and all too regular in the next, such as
words between bars.  So the other compares every symbol's surprise with what the
model expects after the symbols before it; the mean of that excess scatters with
the root of a text's length and is taken in that measure.

Defined cases: null or empty text has no words and fails; a null language is a
language of its own; a language whose documents all score alike rejects only
what chance can't explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.tables import read_corpus, slices, stored, without
from ludex.llm.words import SPACED, mix, span_hashes, windows, words_of

ORDER = 4
BITS = 6
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Width of the accepted band on either side of the median log perplexity, in
#: distances from there to the quartile on that side.
BAND_WIDTH = 6.0
#: The same for the excess of surprise, which scatters less.
EXCESS_WIDTH = 4.0
#: Extra width for chance, in nats; it shrinks with the root of the text's length.
CHANCE_WIDTH = 1.0
_SYMBOLS = "#*$%&|<>"


def _symbol_table() -> np.ndarray:
    """Byte to symbol: small letters 1-26, capitals 27-52, white space 53,
    digits 54, sentence marks 55, counted symbols 56, other ASCII 57, and six
    symbols for the bytes of other characters.  0 stands before the text."""
    table = np.full(256, 57, np.uint32)
    for i in range(26):
        table[ord("a") + i], table[ord("A") + i] = 1 + i, 27 + i
    table[~SPACED] = 53
    table[ord("0"):ord("9") + 1] = 54
    table[[ord(c) for c in ".,;:!?'\"-()"]] = 55
    table[[ord(c) for c in _SYMBOLS]] = 56
    table[128:] = 58 + np.arange(128) % 6
    return table


_SYMBOL_OF = _symbol_table()


def ngrams(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For every byte the packed key of the 4-gram that ends there, within its text."""
    symbols = _SYMBOL_OF[data]
    keys = symbols.copy()
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, ORDER):
        keys[back:] |= np.where(place[back:] >= back, symbols[:-back], 0).astype(np.uint32) << np.uint32(BITS * back)
    return keys


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << ORDER * BITS, np.uint32)
    total = 0
    for batch in slices(batches):
        words = words_of(batch.column("text"), SPACED, fold_case=False)
        keys, n = np.unique(ngrams(words.data, words.bounds), return_counts=True)
        counts[keys] += n.astype(np.uint32)
        total += int(n.sum())
        if total > 1 << 31:  # hand over before a count could overflow
            yield _counted(counts)
            counts[:] = 0
            total = 0
    yield _counted(counts)


def _counted(counts: np.ndarray) -> pa.RecordBatch:
    keys = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(counts[keys].astype(np.int64))],
                                      ["ngram", "n"])


class Level(NamedTuple):
    keys: np.ndarray  #: sorted n-gram keys
    score: np.ndarray  #: natural log probability of the last symbol after the others
    contexts: np.ndarray  #: sorted keys of the symbols before the last
    backoff: np.ndarray  #: log weight left to the next lower level
    expected: np.ndarray  #: mean surprise of the symbol after each context


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Interpolated modified Kneser-Ney levels, highest order first.

    ``keys`` are distinct 4-grams, sorted.  Lower levels count in how many
    different ways an n-gram is continued to the left.
    """
    tables = [(keys.astype(np.int64), counts.astype(np.float64))]
    for order in range(ORDER - 1, 0, -1):
        found, n = np.unique(tables[-1][0] & ((1 << BITS * order) - 1), return_counts=True)
        tables.append((found, n.astype(np.float64)))
    levels: list[Level] = []
    for found, n in reversed(tables):
        one, two, three, four = (max(1, int((n == k).sum())) for k in (1, 2, 3, 4))
        rate = one / (one + 2 * two)
        cuts = np.clip([0, 1 - 2 * rate * two / one, 2 - 3 * rate * three / two, 3 - 4 * rate * four / three],
                       [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])
        cut = cuts[np.minimum(n, 3).astype(int)]
        contexts, at = np.unique(found >> BITS, return_inverse=True)
        total = np.bincount(at, n)
        left = np.bincount(at, cut) / total
        below = np.full(len(found), 1 / (1 << BITS)) if not levels else np.exp(
            look_up(levels, found & ((1 << BITS * len(levels)) - 1)))
        level = Level(found, np.log((n - cut) / total[at] + left[at] * below), contexts, np.log(left), np.zeros(0))
        levels.insert(0, level._replace(expected=_entropy([level, *levels])))
    return levels


def _entropy(levels: list[Level]) -> np.ndarray:
    """Mean surprise of the next symbol after each context of the highest level."""
    parts = [np.zeros(0)]
    for start in range(0, len(levels[0].contexts), 4096):
        keys = (levels[0].contexts[start:start + 4096, None] << BITS) + np.arange(1 << BITS)
        score = look_up(levels, keys.ravel()).reshape(keys.shape)
        chance = np.exp(score)
        parts.append(-(chance * score).sum(axis=1) / chance.sum(axis=1))
    return np.concatenate(parts)


def expected_surprise(levels: list[Level], contexts: np.ndarray) -> np.ndarray:
    """Mean surprise of the symbol after each context; unseen contexts are shortened."""
    level = levels[0]
    at = np.minimum(np.searchsorted(level.contexts, contexts), len(level.contexts) - 1)
    mean = level.expected[at]
    unseen = np.flatnonzero(level.contexts[at] != contexts)
    if len(unseen):
        mean[unseen] = expected_surprise(levels[1:], contexts[unseen] & ((1 << BITS * (len(levels) - 2)) - 1))
    return mean


def look_up(levels: list[Level], keys: np.ndarray) -> np.ndarray:
    """Log probability of each n-gram's last symbol; unseen n-grams fall back."""
    if not levels:
        return np.full(len(keys), -BITS * np.log(2))
    level = levels[0]
    at = np.minimum(np.searchsorted(level.keys, keys), len(level.keys) - 1)
    score = level.score[at]
    unseen = np.flatnonzero(level.keys[at] != keys)
    if len(unseen):
        rest = keys[unseen]
        context = np.minimum(np.searchsorted(level.contexts, rest >> BITS), len(level.contexts) - 1)
        weight = np.where(level.contexts[context] == rest >> BITS, level.backoff[context], 0)
        score[unseen] = weight + look_up(levels[1:], rest & ((1 << BITS * (len(levels) - 1)) - 1))
    return score


def _per_text(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``marks`` between neighbouring bounds."""
    total = np.zeros(len(marks) + 1, np.float64 if marks.dtype.kind == "f" else np.int64)
    np.cumsum(marks, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _score(levels: list[Level]):
    symbol = np.zeros(256, bool)
    symbol[[ord(c) for c in _SYMBOLS]] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = words_of(batch.column("text"), SPACED, fold_case=False)
            data, bounds, rows = words.data, words.bounds, batch.num_rows
            n_words = np.diff(words.first)
            characters = _per_text(SPACED[data] & ((data & 0xC0) != 0x80), bounds)
            codes, where = np.unique(ngrams(data, bounds), return_inverse=True)
            surprise = excess = np.zeros(rows)
            if len(data):
                codes = codes.astype(np.int64)
                each = -look_up(levels, codes)
                surprise = _per_text(each[where], bounds)
                excess = _per_text((each - expected_surprise(levels, codes >> BITS))[where], bounds)
            length = np.maximum(1, np.diff(bounds))
            columns = {
                "n_words": n_words, "word_chars": characters, "n_symbols": _per_text(symbol[data], bounds),
                "n_dup_lines": _repeated_lines(words, rows), "n_repeat_words": _repeated_words(words, rows),
                "n_bytes": np.diff(bounds), "log_perplexity": surprise / length, "excess": excess / length}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), *(pa.array(c) for c in columns.values())],
                ["doc_id", "lang", *columns])

    return run


def _repeated_lines(words, rows: int) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    data, bounds = words.data, words.bounds
    breaks = np.flatnonzero(data == 0x0A)
    start = np.union1d(bounds[:-1], breaks + 1)
    start = start[start < len(data)]
    if not len(start):
        return np.zeros(rows, np.int64)
    end = np.append(start[1:], len(data))
    end -= data[end - 1] == 0x0A  # the break itself is no part of the line
    filled = np.searchsorted(words.start, start) < np.searchsorted(words.start, end)
    start, end = start[filled], end[filled]
    text = np.searchsorted(bounds, start, side="right") - 1
    once = np.unique(span_hashes(data, start, end) ^ mix(text.astype(np.uint64)), return_index=True)[1]
    return np.bincount(text, minlength=rows) - np.bincount(text[once], minlength=rows)


def _repeated_words(words, rows: int) -> np.ndarray:
    """Words within three-word windows that occur twice or more in their text."""
    text = np.repeat(np.arange(rows), np.diff(words.first))
    runs = windows(words.hash, 3)
    whole = np.flatnonzero(text[:len(runs)] == text[2:]) if len(runs) else np.zeros(0, np.int64)
    keys = runs[whole] ^ mix(text[whole].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(text), bool)
    for i in range(3):
        covered[whole[again] + i] = True
    return np.bincount(text[covered], minlength=rows)


def fit_model(docs: DataFrame) -> list[Level]:
    """The n-gram model of all texts of ``docs``."""
    counts = (docs.select(F.col("text").cast("string")).mapInArrow(_count, "ngram int, n long")
              .groupBy("ngram").agg(F.sum("n").alias("n"))).toArrow()
    keys, n = counts.column("ngram").to_numpy(), counts.column("n").to_numpy()
    order = np.argsort(keys)
    return kneser_ney(keys[order], n[order]) if len(keys) else []


def quality_rules(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every row of ``docs`` (doc_id, text, lang).

    ``base_failed`` marks texts of under 50 words and those in which over half
    of the words repeat; ``kept`` is false for these and for texts outside
    their language's bands.
    """
    levels = fit_model(docs)
    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
                    .mapInArrow(_score(levels), "doc_id long, lang string, n_words long, word_chars long, "
                                "n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, "
                                "log_perplexity double, excess double"), "scores")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = scored.withColumn("base_failed", failed)
    passed = scored.where("not base_failed")
    centers = passed.groupBy(F.col("lang").alias("center_lang")).agg(
        F.percentile_approx("excess", 0.5, 1000).alias("center"))
    root = F.sqrt(F.greatest(F.lit(1), "n_bytes"))
    scaled = (F.col("excess") - F.col("center")) * root

    def quartiles(of: Column | str, name: str) -> Column:
        return F.percentile_approx(of, [0.25, 0.5, 0.75], 1000).alias(name)

    def within(value: Column, name: str, width: float, chance: Column) -> Column:
        low, middle, high = (F.col(name)[i] for i in range(3))
        return value.between(middle - width * (middle - low) - chance, middle + width * (high - middle) + chance)

    bands = (passed.join(centers, F.col("lang").eqNullSafe(F.col("center_lang")))
             .groupBy(F.col("lang").alias("band_lang"), "center")
             .agg(quartiles("log_perplexity", "perplexities"), quartiles(scaled, "excesses")))
    inside = (within(F.col("log_perplexity"), "perplexities", BAND_WIDTH, CHANCE_WIDTH / root)
              & within(scaled, "excesses", EXCESS_WIDTH, F.lit(CHANCE_WIDTH)))
    return (scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "log_perplexity"))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdict of all documents."""
    return quality_rules(read_corpus(spark, data_dir, "documents"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that the quality rules reject."""
    return without(docs, quality_rules(docs).where("not kept"))
