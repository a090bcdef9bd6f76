"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Word boundaries are ASCII characters, so they can be found byte by byte.  A
word is known by a 64-bit hash of its bytes: sums of table value times power
of an odd base, taken from one running sum over the whole batch, then mixed.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ALL = np.arange(256)
#: Bytes of words that end at white space: all but space and tab to carriage return.
SPACED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
#: Bytes of words made of letters, digits and non-ASCII characters.
ALPHANUMERIC = (((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A))
                | ((_ALL >= 0x61) & (_ALL <= 0x7A)) | (_ALL >= 0x80))
#: ASCII capitals to small letters; other bytes stay.
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.RandomState(7).randint(1, 2 ** 63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    first: np.ndarray  #: index of each text's first word, and the number of words at the end
    start: np.ndarray  #: first byte of each word, within ``data``
    end: np.ndarray  #: byte after each word
    hash: np.ndarray  #: 64-bit hash of each word
    data: np.ndarray  #: bytes of all texts, one after the other
    bounds: np.ndarray  #: where each text begins in ``data``, and the end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 2 ** 64))):
            column = np.full(n, base, np.uint64)
            column[0] = 1
            _powers[i] = np.multiply.accumulate(column)
    return _powers[0][:n], _powers[1][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and each text's bounds; null is the empty text."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end)."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def words_of(texts: pa.Array, letters: np.ndarray, fold_case: bool) -> Words:
    """All words of ``texts``: longest runs of the bytes marked in ``letters``."""
    data, bounds = text_bytes(texts)
    if fold_case:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    if len(data):  # a word never runs on into the next text
        edge = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edge] = inside[1:-1][edge]
        ends[edge - 1] = inside[1:-1][edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, bounds), start, end, span_hashes(data, start, end), data, bounds)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words; shorter input gives none."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)
