"""Secrets in text: known patterns, and a linear-chain conditional random field.

Patterns find assigned passwords and tokens, access keys and long hex strings.
The random field tags every token of a text as the beginning of a secret, its
inside, or outside, from the token's shape, its neighbours and marks of the
whole text, so it also finds secrets that no pattern names.  It learns from a
bounded sample of documents in which the patterns tag the secrets.

Only the tokens that the transition weights could still turn into a secret are
decoded: a token whose own score for "outside" leads by more than any two
transitions can make up is outside on every best path, so the chain is cut
there without changing the result.

Defined cases: null counts as the empty text; without any secret in the sample
the field finds none; equal rows get equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ludex.llm.tables import keeps_columns, read_corpus, slices, stored
from ludex.llm.words import ALPHANUMERIC, Words, text_bytes, words_of

#: Kind, pattern and least length of the captured secret; the last group is the secret.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 6),
    ("access", re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    ("hex", re.compile(r"([0-9a-f]{24,})"), 24),
)
KINDS = [kind for kind, _, _ in PATTERNS] + ["tagged"]
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
REDACTED = "<secret>"
#: Column that lists the findings.
FOUND = "_secrets"

#: Documents from which the random field learns, at most.
SAMPLE_DOCS = 5000
#: Tokens in a training sequence.
SEQUENCE = 24
BEGIN, INSIDE, OUTSIDE = range(3)

_TOKEN = ALPHANUMERIC.copy()
_TOKEN[[ord(c) for c in "+/_.-"]] = True
#: Sizes of the feature groups: shape, class changes, first characters, word
#: before, the one before that, word after, mark before, density of code marks.
_GROUPS = (256, 16, 512, 1024, 1024, 512, 8, 4)
_OFFSETS = np.concatenate([[0], np.cumsum(_GROUPS)])[:-1]


class Field(NamedTuple):
    weights: np.ndarray  #: feature x tag
    moves: np.ndarray  #: tag x next tag


def pattern_spans(text: str, long_token: bool = True) -> list[tuple[int, int, int, int]]:
    """(start, end, kind, start of the secret itself) of every pattern match, in order."""
    found = []
    lowered = text.lower()
    wanted = (any(k in lowered for k in _KEYWORDS), "AKIA" in text, long_token)
    for kind, (_, pattern, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text) if wanted[kind] else ():
            start, end = m.span(m.lastindex)
            if end - start >= least:
                found.append((m.start(), m.end(), kind, start))
    return sorted(found)


def features(texts: pa.Array) -> tuple[np.ndarray, Words]:
    """Feature numbers of all tokens, one column per group, and the tokens."""
    raw, bounds = text_bytes(texts)
    tokens = words_of(texts, _TOKEN, fold_case=True)
    n = len(tokens.hash)
    if not n:
        return np.zeros((0, len(_GROUPS)), np.int32), tokens
    start, end = tokens.start, tokens.end

    def within(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int32)])
        return total[end] - total[start]

    digit = (raw >= 48) & (raw <= 57)
    upper = (raw >= 65) & (raw <= 90)
    lower = (raw >= 97) & (raw <= 122)
    length = end - start
    digits, uppers, lowers = within(digit), within(upper), within(lower)
    classes = (digits > 0) + 2 * (uppers > 0) + 4 * (lowers > 0) + 8 * (digits + uppers + lowers < length)
    turns = np.zeros(len(raw), bool)
    turns[1:] = digit[1:] != digit[:-1]
    changes = within(turns) - turns[start]
    first = tokens.first
    place = np.arange(n) - np.repeat(first[:-1], np.diff(first))
    back = np.repeat(first[1:], np.diff(first)) - np.arange(n)

    def neighbour(step: int, size: int) -> np.ndarray:
        there = place >= -step if step < 0 else back > step
        word = np.roll(tokens.hash, -step)
        return np.where(there, 1 + word % np.uint64(size - 1), 0).astype(np.int32)

    mark = np.zeros(256, np.int32)
    for i, c in enumerate("=:\"' \n", 1):
        mark[ord(c)] = i
    before = np.where(start > np.repeat(bounds[:-1], np.diff(first)), mark[raw[start - 1]], 7)
    code = np.concatenate([[0], np.cumsum(np.isin(raw, np.frombuffer(b"={}[];", np.uint8)))])
    density = 200 * np.diff(code[bounds]) // np.maximum(1, np.diff(bounds))
    heads = raw[np.minimum(start[:, None] + np.arange(3), len(raw) - 1)].astype(np.int64) @ [1, 37, 1369]
    columns = (np.minimum(length // 3, 15) * 16 + classes, np.minimum(changes, 15), heads % _GROUPS[2],
               neighbour(-1, _GROUPS[3]), neighbour(-2, _GROUPS[4]), neighbour(1, _GROUPS[5]), before,
               np.repeat(np.minimum(density, 3), np.diff(first)))
    return (np.column_stack(columns) + _OFFSETS).astype(np.int32), tokens


def decode(field: Field, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Best tags (Viterbi) of the tokens of all texts; each text starts and ends outside."""
    tags = np.full(len(scores), OUTSIDE)
    reach = 2 * (field.moves.max() - field.moves.min())
    doubtful = scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) <= reach
    edge = np.zeros(len(scores) + 1, bool)
    edge[first] = True
    start = np.flatnonzero(doubtful & (edge[:-1] | ~np.concatenate([[False], doubtful[:-1]])))
    end = np.flatnonzero(doubtful & (edge[1:] | ~np.concatenate([doubtful[1:], [False]]))) + 1
    order = np.argsort(start - end, kind="stable")  # longest stretch first
    start, size = start[order], (end - start)[order]
    if not len(start):
        return tags
    came = np.zeros((len(scores), 3), np.int8)
    best = np.tile(field.moves[OUTSIDE], (len(start), 1)) + scores[start]
    for step in range(1, size[0]):
        going = np.searchsorted(-size, -step)  # stretches longer than step
        paths = best[:going, :, None] + field.moves
        came[start[:going] + step] = paths.argmax(axis=1)
        best[:going] = paths.max(axis=1) + scores[start[:going] + step]
    tag = (best + field.moves[:, OUTSIDE]).argmax(axis=1)
    for step in range(size[0] - 1, -1, -1):
        going = np.searchsorted(-size, -step)
        at = start[:going] + step
        tags[at] = tag[:going]
        tag[:going] = came[at, tag[:going]]
    return tags


def fit_field(sequences: np.ndarray, tags: np.ndarray, rounds: int = 120, penalty: float = 1e-3) -> Field:
    """Maximum-likelihood weights for sequences (n x length x features) and their tags."""
    n, length, groups = sequences.shape
    weights, moves = np.zeros((sum(_GROUPS), 3)), np.zeros((3, 3))
    if not (tags != OUTSIDE).any():
        return Field(weights + [0, 0, 1], moves)
    flat = sequences.reshape(-1, groups)
    truth = np.eye(3)[tags]
    true_moves = np.einsum("ntj,ntk->jk", truth[:, :-1], truth[:, 1:])
    seen = [np.zeros_like(weights) + 1e-8, np.zeros_like(moves) + 1e-8]
    for _ in range(rounds):
        scores = weights[flat].sum(axis=1).reshape(n, length, 3)
        scale = np.exp(scores - scores.max(axis=2, keepdims=True))
        step = np.exp(moves)
        ahead, behind = np.empty_like(scale), np.ones_like(scale)
        ahead[:, 0] = scale[:, 0] / scale[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            ahead[:, t] = (ahead[:, t - 1] @ step) * scale[:, t]
            ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            behind[:, t] = (behind[:, t + 1] * scale[:, t + 1]) @ step.T
            behind[:, t] /= behind[:, t].sum(axis=1, keepdims=True)
        share = ahead * behind
        share /= share.sum(axis=2, keepdims=True)
        pair = ahead[:, :-1, :, None] * step * (scale * behind)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        error = (truth - share).reshape(-1, 3)
        slope = np.column_stack([np.bincount(flat.ravel(), np.repeat(error[:, k], groups), len(weights))
                                 for k in range(3)]) / n - penalty * weights
        slopes = (slope, (true_moves - pair.sum(axis=(0, 1))) / n - penalty * moves)
        for value, part, total in zip((weights, moves), slopes, seen):
            total += part ** 2
            value += 0.3 * part / np.sqrt(total)
    return Field(weights, moves)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training sequences of the texts: around each secret, and one from elsewhere."""
    for batch in slices(batches):
        numbers, tokens = features(batch.column("text"))
        tags = np.full(len(numbers), OUTSIDE)
        centres = []
        for row, text in enumerate(batch.column("text").to_pylist()):
            a, b = tokens.first[row], tokens.first[row + 1]
            if b - a < SEQUENCE:
                continue
            centres.append(a + tokens.hash[a] % np.uint64(b - a))
            for _, end, _, start in pattern_spans(text):
                at = tokens.bounds[row] + np.array([len(text[:start].encode()), len(text[:end].encode())])
                i, j = np.searchsorted(tokens.end[a:b], at[0], side="right") + a, np.searchsorted(tokens.start[a:b], at[1]) + a
                tags[i:j], tags[i:i + 1] = INSIDE, BEGIN
                centres.append(i)
        rows = np.searchsorted(tokens.first, centres, side="right") - 1
        start = np.clip(np.array(centres, np.int64) - SEQUENCE // 2, tokens.first[rows], tokens.first[rows + 1] - SEQUENCE)
        for s in start:
            yield pa.RecordBatch.from_arrays(
                [pa.array([numbers[s:s + SEQUENCE].astype(np.int32).tobytes()]),
                 pa.array([tags[s:s + SEQUENCE].astype(np.int8).tobytes()])], ["numbers", "tags"])


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Field:
    """A random field fitted to the patterns' findings in ``sample_docs`` documents."""
    sample = stored(docs.where("doc_id is not null").select("doc_id").distinct()
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs), "sample")
    rows = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id", "left_semi")
            .where("text is not null").select("text").mapInArrow(_sequences, "numbers binary, tags binary").toArrow())
    numbers = np.frombuffer(b"".join(rows.column("numbers").to_pylist()), np.int32)
    tags = np.frombuffer(b"".join(rows.column("tags").to_pylist()), np.int8)
    return fit_field(numbers.reshape(-1, SEQUENCE, len(_GROUPS)), tags.reshape(-1, SEQUENCE).astype(int))


def _scan(field: Field, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            numbers, tokens = features(batch.column("text"))
            scores = np.zeros((len(numbers), 3), np.float32)
            for group in numbers.T:
                scores += weights[group]
            tags = decode(field, scores, tokens.first)
            begins = np.flatnonzero((tags == BEGIN) | ((tags == INSIDE) & (np.concatenate([[OUTSIDE], tags[:-1]]) == OUTSIDE)))
            owner = np.searchsorted(tokens.first, begins, side="right") - 1
            long_token = np.zeros(batch.num_rows, bool)
            long_token[np.searchsorted(tokens.first, np.flatnonzero(tokens.end - tokens.start >= 24), side="right") - 1] = True
            found = []
            for row, text in enumerate(batch.column("text").to_pylist()):
                text = text or ""
                spans = pattern_spans(text, long_token[row])
                for i in begins[np.searchsorted(owner, row):np.searchsorted(owner, row, side="right")]:
                    j = i + 1
                    while j < tokens.first[row + 1] and tags[j] == INSIDE:
                        j += 1
                    offset = tokens.bounds[row]
                    start, end = (len(text.encode()[:x - offset].decode()) for x in (tokens.start[i], tokens.end[j - 1]))
                    if all(end <= s or start >= e for s, e, *_ in spans):
                        spans.append((start, end, len(PATTERNS), start))
                found.append([{"kind": KINDS[k], "start": s, "end": e, "secret": v} for s, e, k, v in sorted(spans)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, schema.field(FOUND).type)], schema.names)

    weights = field.weights.astype(np.float32)
    return run


def find_secrets(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """``docs`` with ``_secrets``: kind, start and end of each finding in code
    points, and where the secret itself begins.  Trains on ``docs`` without a field."""
    typed = docs.withColumn("text", F.col("text").cast("string"))
    schema = typed.withColumn(FOUND, F.array().cast(
        "array<struct<kind:string,start:long,end:long,secret:long>>")).schema
    return typed.mapInArrow(_scan(field or train(docs), to_arrow_schema(schema)), schema)


def secret_report(docs: DataFrame) -> DataFrame:
    """Findings of every row of ``docs`` (doc_id, text), counted and listed."""
    found = find_secrets(docs.select("doc_id", "text"))
    base = F.filter(FOUND, lambda s: s["kind"] != KINDS[-1])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(FOUND, lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in KINDS]
    counts = [(F.size(kinds) - others).cast("long").alias(f"n_{kind}") for kind, others in zip(KINDS, counts)]
    return found.select("doc_id", *counts[:-1], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(FOUND).alias("spans"), counts[-1])


def secret_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(read_corpus(spark, data_dir, "documents"))


@keeps_columns
def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by a mark; other text stays as it is."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for row, secrets in enumerate(batch.column(FOUND).to_pylist()):
                out, done = [], 0
                for s in sorted(secrets, key=lambda s: s["secret"]):
                    if s["end"] > done:
                        out += [texts[row][done:max(done, s["secret"])], REDACTED] if s["secret"] >= done else []
                        done = s["end"]
                if out:
                    texts[row] = "".join([*out, texts[row][done:]])
            names = [n for n in batch.schema.names if n != FOUND]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.column(n).type) if n == "text" else batch.column(n) for n in names], names)

    return find_secrets(docs).mapInArrow(redact, docs.schema)
