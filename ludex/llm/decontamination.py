"""Benchmark decontamination with an FM-index per shard of training text.

Every task indexes its shard: the words that occur in benchmark phrases keep a
symbol each, any other word and any end of a text is a break that no phrase
can cross, and stretches too short to hold a phrase are left out since none
can occur there.  The shard's suffixes are sorted, the Burrows-Wheeler
transform goes into a wavelet tree, and all phrases are searched backwards at
once by rank queries.  Sampled suffix positions then locate the occurrences,
whose spans are merged per document.

Benchmarks are searched in blocks of bounded size, one after the other over
the same pass, so a large benchmark needs no more memory than a small one.

Defined cases: null or empty texts have no words and no hits; an item shorter
than a window is searched as a whole; null items are skipped; items with the
same id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludex.llm.tables import keeps_columns, read_corpus, slices
from ludex.llm.words import ALPHANUMERIC, words_of

WINDOW = 10
#: Most benchmark text that is searched at once, in characters.
BLOCK_CHARS = 4_000_000
#: Every so many text positions one is kept in the index.
SAMPLING = 16
#: Columns added to documents: their word count, items found, and spans to remove.
WORDS, ITEMS, SPANS = "_benchmark_words", "_benchmark_items", "_benchmark_spans"


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            set_here = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(set_here)]).astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[set_here == 0], symbols[set_here == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs in the first ``before`` places."""
        first = np.zeros_like(before)
        for level, ones in enumerate(self.ones):
            right = (symbol >> (len(self.ones) - 1 - level)) & 1 == 1
            before = np.where(right, self.zeros[level] + ones[before], before - ones[before])
            first = np.where(right, self.zeros[level] + ones[first], first - ones[first])
        return before - first


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text``, in sorted order, by doubling prefixes."""
    rank, step = text.astype(np.int64), 1
    while True:
        after = np.zeros(len(text), np.int64)
        after[:-step] = rank[step:] + 1
        key = rank * (len(text) + int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty(len(text), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        step *= 2
        if rank[order[-1]] == len(text) - 1 or step >= len(text):
            return order


class FMIndex:
    """Searches phrases in a sequence of symbols of at least 1."""

    def __init__(self, text: np.ndarray, highest: int):
        text = np.append(text, 0)  # an end smaller than all symbols
        order = suffix_order(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last, max(1, int(highest).bit_length()))
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        self.sampled = order % SAMPLING == 0
        self.samples = order[self.sampled]
        self.nth_sample = np.concatenate([[0], np.cumsum(self.sampled)])

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the sorted suffixes that begin with each phrase (0 pads on the left)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            used = (symbol > 0) & (low < high)
            low = np.where(used, self.smaller[symbol] + self.tree.rank(symbol, low), low)
            high = np.where(used, self.smaller[symbol] + self.tree.rank(symbol, high), high)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, walking back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(walking := np.flatnonzero(~self.sampled[rows])):
            symbol = self.last[rows[walking]]
            rows[walking] = self.smaller[symbol] + self.tree.rank(symbol, rows[walking])
            steps[walking] += 1
        return self.samples[self.nth_sample[rows]] + steps


class Phrases:
    """The windows of a block of benchmark items, as rows of word symbols."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = words_of(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, fold_case=True)
        self.vocabulary = np.unique(words.hash)
        symbols = np.searchsorted(self.vocabulary, words.hash) + 2  # 0 ends, 1 breaks
        rows, owners = [], []
        for item, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(window, b - a)
            for i in range(a, b - size + 1 if size else a):
                rows.append(np.pad(symbols[i:i + size], (window - size, 0)))
                owners.append(item)
        windows = np.array(rows, np.int64).reshape(-1, window)
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        self.lengths = (self.windows > 0).sum(axis=1)
        self.names = [str(name) for name, _ in items]
        order = np.argsort(which.ravel(), kind="stable")
        self.owners = np.array(owners, np.int64)[order]  #: items of window w: owners[first[w]:first[w + 1]]
        self.first = np.searchsorted(which.ravel()[order], np.arange(len(self.windows) + 1))

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 2, 1)


def occurrences(phrases: Phrases, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence in a shard's texts.

    ``hashes`` are the words of all texts and ``first`` the texts' bounds.
    """
    none = np.zeros(0, np.int64)
    if not len(phrases.windows) or not len(hashes):
        return none, none
    symbols = phrases.symbols(hashes)
    # stretches of known words within one text that can hold the shortest phrase
    edge = np.zeros(len(hashes) + 1, bool)
    edge[first] = True
    known = symbols > 1
    begins = known & (edge[:-1] | ~np.concatenate([[False], known[:-1]]))
    ends = known & (edge[1:] | ~np.concatenate([known[1:], [False]]))
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    long_enough = end - start >= phrases.lengths.min()
    start, size = start[long_enough], (end - start)[long_enough]
    if not len(start):
        return none, none
    begin = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
    place = np.repeat(start - begin, size + 1) + np.arange((size + 1).sum())
    text = symbols[np.minimum(place, len(symbols) - 1)]
    text[begin + size] = 1
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.find(phrases.windows)
    found = np.maximum(0, high - low)
    rows = np.repeat(low - np.concatenate([[0], np.cumsum(found)])[:-1], found) + np.arange(found.sum())
    return place[index.locate(rows)], np.repeat(np.arange(len(found)), found)


def _search(phrases: Phrases, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=8 << 20):
            words = words_of(batch.column("text"), ALPHANUMERIC, fold_case=True)
            at, window = occurrences(phrases, words.hash, words.first)
            text = np.searchsorted(words.first, at, side="right") - 1
            # merge: a word is covered while more occurrences began than ended
            change = np.bincount(at, minlength=len(words.hash) + 1) - np.bincount(
                at + phrases.lengths[window], minlength=len(words.hash) + 1)
            covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
            opens, closes = np.flatnonzero(np.diff(covered) == 1), np.flatnonzero(np.diff(covered) == -1)
            items, spans = batch.column(ITEMS).to_pylist(), batch.column(SPANS).to_pylist()
            for row in np.unique(text):
                hit = np.unique(window[text == row])
                items[row] = items[row] + [phrases.names[i] for i in np.unique(np.concatenate(
                    [phrases.owners[phrases.first[w]:phrases.first[w + 1]] for w in hit]))]
                a, b = words.first[row], words.first[row + 1]
                # spans of neighbouring texts may touch, so they are cut at the text's bounds
                for k in range(np.searchsorted(closes, a, side="right"), np.searchsorted(opens, b)):
                    s, e = max(opens[k], a), min(closes[k], b)
                    spans[row] = spans[row] + [{
                        "first_word": int(s - a), "end_word": int(e - a),
                        "start": int(words.start[s] - words.bounds[row]),
                        "end": int(words.end[e - 1] - words.bounds[row])}]
            done = {WORDS: pa.array(np.diff(words.first), pa.int64()),
                    ITEMS: pa.array(items, schema.field(ITEMS).type),
                    SPANS: pa.array(spans, schema.field(SPANS).type)}
            yield pa.RecordBatch.from_arrays([done[n] if n in done else batch.column(n) for n in schema.names], schema.names)

    return run


def benchmark_blocks(benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[str, str]]]:
    """Items (id, text) in blocks of bounded size, streamed partition by partition."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where(
            "item_id is not null and text is not null").toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with their number of words, the ids of benchmark items found in each text and
    the spans to remove, in words and in bytes of the text."""
    out = (docs.withColumn(WORDS, F.lit(0).cast("long"))
           .withColumn(ITEMS, F.array().cast("array<string>"))
           .withColumn(SPANS, F.array().cast("array<struct<first_word:long,end_word:long,start:long,end:long>>")))
    schema = out.schema
    for block in benchmark_blocks(benchmark, block_chars):
        out = out.mapInArrow(_search(Phrases(block, window), to_arrow_schema(schema)), schema)
    return out


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document how many words lie in benchmark passages, and of which items."""
    found = find_contamination(docs.select("doc_id", F.col("text").cast("string")), benchmark)
    # spans of different blocks may overlap: a word counts once
    merged = F.aggregate(F.array_sort(SPANS), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("to")),
                         lambda s, x: F.struct(
                             (s["n"] + F.greatest(F.lit(0), x["end_word"] - F.greatest(x["first_word"], s["to"]))).alias("n"),
                             F.greatest(s["to"], x["end_word"]).alias("to")))
    items = F.array_sort(F.array_distinct(ITEMS))
    return (found.select("doc_id", F.col(WORDS).alias("n_words"), merged["n"].alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                         F.sha2(F.array_join(items, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def contamination_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination_report(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for row, spans in enumerate(batch.column(SPANS).to_pylist()):
            if spans:
                data, out, done = texts[row].encode(), [], 0
                for span in sorted(spans, key=lambda s: s["start"]):
                    out.append(data[done:max(done, span["start"])])
                    done = max(done, span["end"])
                texts[row] = b"".join([*out, data[done:]]).decode()
        kept = [n for n in batch.schema.names if n not in (WORDS, ITEMS, SPANS)]
        yield pa.RecordBatch.from_arrays([pa.array(texts, batch.column(n).type) if n == "text" else batch.column(n)
                                          for n in kept], kept)


@keeps_columns
def remove_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with benchmark passages cut out of their texts; other texts stay as they are."""
    found = find_contamination(docs, benchmark)
    return found.mapInArrow(_cut, docs.schema)
