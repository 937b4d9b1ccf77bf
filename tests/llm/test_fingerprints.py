"""Text fingerprints against a plain reading of the method. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stagehand.llm import fingerprints as P


def prose(draw, n):
    return " ".join("".join(draw.choice("etaoinshrdluéç") for _ in range(draw.randint(2, 9))) for _ in range(n))


def plain_features(text: bytes, ranks) -> list[int]:
    """Votes counted stretch by stretch, entropies from byte counts."""
    starts = range(len(text) - P.WINDOW + 1)
    units = lambda n: round(n * np.log2(n) * 2**20)
    order = {s: (ranks[sum(units(n) for n in np.unique(list(text[s:s + P.WINDOW]), return_counts=True)[1]) >> 20], s) for s in starts}
    votes = dict.fromkeys(starts, 0)
    for stretch in range(-P.WINDOW + 1, len(text)):
        inside = [order[s] for s in range(stretch, stretch + P.WINDOW) if s in order]
        if inside:
            votes[min(inside)[1]] += 1
    return [s for s, n in votes.items() if n >= P.VOTES]


def test_features_equal_direct_votes(monkeypatch):
    draw = random.Random(1)
    texts = [prose(draw, n).encode() for n in (40, 0, 3, 90, 11, 12)] + [b"=" * 200, b"ab" * 32]
    ranks = np.array(draw.sample(range(385), 385))
    raw, offsets, whole = P.joined(texts)
    want = [int(at) + s for at, text in zip(offsets, texts) for s in plain_features(text, ranks)]
    assert P.features(raw, whole, ranks).tolist() == want
    monkeypatch.setattr(P, "BLOCK", 100)
    assert P.features(raw, whole, ranks).tolist() == want


def test_likeness_follows_shared_text(spark, make_docs):
    draw = random.Random(2)
    one, two = prose(draw, 2000), prose(draw, 2000)
    texts = {1: one, 2: one, 3: one[:len(one) // 2] + two[:len(two) // 2], 4: two, 5: "", 6: None, 7: "short", 8: "brief", 9: one[2000:8000]}
    docs = make_docs(list(texts.items()))
    ranks = P.rarity(docs)
    marks = docs.select("doc_id", P.fingerprint(docs["text"], ranks).alias("mark"))
    pairs = marks.alias("a").join(marks.alias("b"), F.lit(True)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), P.likeness(F.col("a.mark"), F.col("b.mark")).alias("near"))
    near = {(r.a, r.b): r.near for r in pairs.collect()}
    assert all(near[i, i] == 1 for i in texts) and near[1, 2] == 1 and near[5, 6] == 1
    assert near[1, 4] < 0.1 and near[7, 8] < 0.1 and near[1, 5] == 0
    assert 0.35 < near[1, 3] < 0.65 and near[1, 9] > 0.6
    assert all(near[a, b] == near[b, a] for a, b in near)
    empty = docs.limit(0)
    assert len(set(P.rarity(empty))) == 385 and empty.select(P.fingerprint(empty["text"], ranks)).count() == 0
