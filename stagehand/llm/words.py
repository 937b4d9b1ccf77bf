"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

The UTF-8 bytes of all texts of a slice are looked up in a 256-entry table that folds
A-Z and turns separators into 0. A running sum of ``value[byte] * BASE**position``
then gives the hash of any byte range as a difference, so no word becomes a Python
object. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Texts are hashed in slices of about this many bytes, to bound memory.
SLICE_BYTES = 500_000


def folding_table(separators: bytes) -> np.ndarray:
    """Byte to byte: A-Z to a-z, separators to 0; a zero byte becomes one that UTF-8 never uses."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = folding_table(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = folding_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n-1)`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


class Words(NamedTuple):
    hashes: np.ndarray   # uint64 per word
    doc: np.ndarray      # index of the word's text in the slice
    first: np.ndarray    # per text, its first word; one more entry at the end
    start: np.ndarray    # byte positions in the slice
    end: np.ndarray
    sums: np.ndarray     # running sums, for hashes of parts of words

    def prefix(self, n: int) -> np.ndarray:
        """Hashes of the first ``n`` bytes of each word, of all of a shorter one."""
        return range_hashes(self.sums, self.start, np.minimum(self.start + n, self.end))


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def split_words(texts: pa.Array, table: np.ndarray = SPACED) -> Words:
    """All words of a string column without nulls."""
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    if n == 0 or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, np.zeros(n + 1, np.int64), none, none, np.zeros(1, np.uint64))
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    folded = table[raw]
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * powers(BASE, len(folded)), out=sums[1:])
    word = folded != 0
    begins, ends = word.copy(), np.zeros(len(word) + 1, bool)
    begins[1:] &= ~word[:-1]
    ends[1:-1] = word[:-1] & ~word[1:]
    ends[-1] = word[-1]
    # A text's first and last byte also bound words.
    inner = offsets[(offsets > 0) & (offsets < len(word))]
    begins[inner] |= word[inner]
    ends[inner] |= word[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(n), np.diff(first))
    return Words(range_hashes(sums, start, end), doc, first, start, end, sums)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` with about ``size`` bytes of text each, and at most 65,536 rows."""
    texts = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    at = 0
    while at < len(texts):
        to = min(at + 65_536, max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1))
        yield batch.slice(at, to - at)
        at = to


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within one text, and the index of each run's first word."""
    n = len(words.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(words.doc[:n] == words.doc[k - 1:])
    total = np.zeros(len(at), np.uint64)
    for i in range(k):
        total = total * np.uint64(BASE) + words.hashes[at + i]
    return mix(total), at
