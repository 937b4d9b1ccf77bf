"""Fingerprints of texts from their most improbable byte windows.

Every run of 64 bytes has an entropy. Windows whose entropy is rare in the corpus say most
about a text, so each stretch of 64 neighbouring windows votes for its rarest one, and
windows with enough votes are the text's features. Features go into Bloom filters in text
order; a full filter starts the next one. Two texts are as alike as the overlap of their
filters beyond what chance gives.

Votes depend on nearby bytes only, so an edit changes the features around it and no others.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import text_of
from .words import mix

WINDOW = 64
#: A window is a feature if it is the rarest of at least this many of the 64 stretches it is in.
VOTES = 16
BITS = 2048
#: Features a filter takes, each setting five bits.
FULL = 160
PROBES = 5
#: Positions handled at once, to bound memory on long texts.
BLOCK = 1 << 19
#: Windows below one bit of entropy (gaps, rulers) are taken only where a text has no others.
DULL = 5 * WINDOW
NONE = np.iinfo(np.int64).max

_units = np.array([round(n * np.log2(max(n, 1)) * 2**20) for n in range(WINDOW + 1)], np.int64)
_step = np.diff(_units)


class Digest(NamedTuple):
    features: int
    filters: np.ndarray  # uint8, a row of BITS / 8 for each filter


def window_classes(raw: np.ndarray, start: int, end: int) -> np.ndarray:
    """Entropy class, 0 (all bytes differ) to 384 (all equal), of the windows at ``start`` to ``end``.

    The sum of n log n over a window's byte counts changes by one step for the byte that
    leaves and one for the byte that enters; whole-number steps make it exact. ``raw`` must
    reach WINDOW bytes beyond ``end``.
    """
    part = raw[start:end + WINDOW]
    before, after = np.zeros(len(part), np.uint8), np.zeros(len(part), np.uint8)
    for back in range(1, WINDOW):
        same = (part[back:] == part[:-back]).view(np.uint8)
        before[back:] += same
        after[:-back] += same
    sums = np.empty(end - start, np.int64)
    sums[0] = _units[np.bincount(part[:WINDOW])].sum()
    n = end - start - 1
    sums[1:] = _step[before[WINDOW:WINDOW + n]] - _step[after[:n]]
    return np.cumsum(sums) >> 20


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes with room for windows at the end, each text's bounds, and where whole windows start."""
    offsets = np.cumsum([0, *map(len, texts)])
    raw = np.frombuffer(b"".join([*texts, bytes(2 * WINDOW)]), np.uint8)
    whole = np.ones(offsets[-1], bool)
    sizes = np.diff(offsets)
    for back in range(1, WINDOW):
        whole[offsets[1:][sizes >= back] - back] = False
    return raw, offsets, whole


def features(raw: np.ndarray, whole: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of the windows with enough votes; ``ranks`` gives each entropy class its rarity."""
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(whole), BLOCK):
        to = min(at + BLOCK, len(whole))
        start, end = max(at - WINDOW + 1, 0), min(to + WINDOW - 1, len(whole))
        order = np.full(to - at + 2 * WINDOW - 2, NONE)
        own = order[start - at + WINDOW - 1:][:end - start]
        own[:] = np.where(whole[start:end], (ranks[window_classes(raw, start, end)] << 40) + np.arange(start, end), NONE)
        width = 1
        while width < WINDOW:  # the smallest of twice as many neighbours each time; ties go to the first
            order = np.minimum(order[:-width], order[width:])
            width *= 2
        change = np.flatnonzero(np.r_[True, order[1:] != order[:-1]])
        votes = np.diff(np.r_[change, len(order)])
        winner = order[change]
        position = winner & ((1 << 40) - 1)
        found.append(position[(winner != NONE) & (votes >= VOTES) & (position >= at) & (position < to)])
    return np.concatenate(found)


def window_hashes(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """64-bit hashes of up to WINDOW bytes at each start."""
    place = np.arange(WINDOW)
    parts = np.where(place < size[:, None], raw[start[:, None] + place], 0).astype(np.uint8).view("<u8")
    hashes = size.astype(np.uint64)
    for column in parts.T:
        hashes = mix(hashes ^ column) + np.uint64(1)
    return mix(hashes)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[Digest]:
    """The digest of each text. A text shorter than a window is one feature, an empty one has none."""
    raw, offsets, whole = joined(texts)
    sizes = np.diff(offsets)
    short = offsets[:-1][(sizes > 0) & (sizes < WINDOW)]
    start = np.sort(np.r_[features(raw, whole, ranks), short])
    doc = np.searchsorted(offsets, start, side="right") - 1
    hashes = window_hashes(raw, start, np.minimum(sizes[doc], WINDOW))
    order = np.lexsort((start, hashes, doc))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (doc[order][1:] != doc[order][:-1])
    first = np.sort(order[fresh])
    doc, hashes = doc[first], hashes[first]
    counts = np.bincount(doc, minlength=len(texts))
    begin = np.r_[0, np.cumsum(counts)]
    filters = np.r_[0, np.cumsum(-(-counts // FULL))]
    own = filters[doc] + (np.arange(len(doc)) - begin[doc]) // FULL
    bits = np.zeros((filters[-1], BITS), bool)
    for probe in range(PROBES):
        bits[own, (hashes >> np.uint64(11 * probe)).astype(np.int64) % BITS] = True
    packed = np.packbits(bits, axis=1)
    return [Digest(int(n), packed[filters[i]:filters[i + 1]]) for i, n in enumerate(counts)]


def written(digest: Digest) -> str:
    return f"{digest.features}:{base64.b64encode(digest.filters.tobytes()).decode()}"


def parsed(text: str) -> Digest:
    count, _, filters = text.partition(":")
    return Digest(int(count), np.frombuffer(base64.b64decode(filters), np.uint8).reshape(-1, BITS // 8))


def overlap(one: Digest, other: Digest) -> float:
    """0 to 1: mean over the smaller digest's filters of their best match in the larger one."""
    if not one.features or not other.features:
        return float(one.features == other.features)
    small, large = sorted((one, other), key=lambda d: d.features)
    set_bits = np.bitwise_count(large.filters).sum(axis=1, dtype=np.int64)
    total = 0.0
    for i, filled in enumerate(small.filters):
        own = int(np.bitwise_count(filled).sum())
        shared = np.bitwise_count(large.filters & filled).sum(axis=1, dtype=np.int64)
        chance = own * set_bits / BITS
        best = ((shared - chance) / (np.minimum(own, set_bits) - chance)).max()
        total += max(0.0, best) * min(FULL, small.features - i * FULL)
    return min(1.0, total / small.features)


def rarity(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Rank of each entropy class, rarest first, by the windows of all texts.

    Keep the ranks with the fingerprints: only fingerprints made with the same ranks compare.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(6 * WINDOW + 1, np.int64)
        for batch in batches:
            for texts in portions(text.as_py() for text in batch.column(0)):
                raw, _, whole = joined(texts)
                for at in range(0, len(whole), BLOCK):
                    to = min(at + BLOCK, len(whole))
                    seen += np.bincount(window_classes(raw, at, to)[whole[at:to]], minlength=len(seen))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], names=["class", "n"])

    totals = np.zeros(6 * WINDOW + 1, np.int64)
    counted = docs.select(text_of(docs, text_col).alias("text")).mapInArrow(count, "class long, n long")
    for row in counted.groupBy("class").agg(F.sum("n").alias("n")).collect():  # at most 385 rows
        totals[row["class"]] = row.n
    dull = np.arange(len(totals)) > DULL
    ranks = np.empty(len(totals), np.int64)
    ranks[np.lexsort((np.arange(len(totals)), totals, dull))] = np.arange(len(totals))
    return ranks.tolist()


def portions(texts: Iterator[str], size: int = 4_000_000) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8, about ``size`` bytes at a time."""
    part, total = [], 0
    for text in texts:
        part.append(text.encode("utf8"))
        total += len(part[-1])
        if total >= size:
            yield part
            part, total = [], 0
    if part:
        yield part


def fingerprint(text: Column, ranks: list[int]) -> Column:
    """The fingerprint of a text as a string; equal texts have equal ones, a missing text counts as empty."""
    @F.pandas_udf("string")
    def make(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.array(ranks, np.int64)
        for series in texts:
            yield pd.Series([written(d) for part in portions(series) for d in digests(part, table)], dtype=object)

    return make(F.coalesce(text.cast("string"), F.lit("")))


def likeness(one: Column, other: Column) -> Column:
    """How much of the smaller text's features the other has too, 0 to 1; null if a fingerprint is missing."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([overlap(parsed(x), parsed(y)) if x is not None and y is not None else None
                          for x, y in zip(a, b, strict=True)], dtype="float64")

    return compare(one, other)
