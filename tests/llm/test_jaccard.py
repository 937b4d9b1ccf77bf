"""Near-duplicate groups against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from stagehand.llm import jaccard
from stagehand.llm.jaccard import keep_one_of_each, near_duplicates


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def brute_force(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    part, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                old, new = part[i], part[j]
                part = [new if p == old else p for p in part]
    least = {}
    for (doc_id, _), p in zip(rows, part):
        least[p] = min(least.get(p, doc_id), doc_id)
    return sorted((doc_id, len(s), least[p], k) for (doc_id, _), s, p, k in zip(rows, sets, part, links))


def edited(draw, words):
    words = list(words)
    for _ in range(draw.randint(0, 3)):
        words[draw.randrange(len(words))] = f"w{draw.randint(0, 50)}"
    return words


@pytest.mark.parametrize("block", [256, 5])
def test_groups_and_links_equal_those_of_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    draw = random.Random(7)
    passage = [f"p{i}" for i in range(25)]
    rows = []
    for family in range(8):
        base = [f"w{draw.randint(0, 3000)}" for _ in range(draw.randint(5, 90))]
        for _ in range(draw.choice([1, 2, 12])):
            text = edited(draw, base) + passage * (family % 3 == 0)
            rows.append((draw.randint(0, 10**6), draw.choice([" ", "\n ", "\t"]).join(text).upper()))
    for k in range(12):  # a shared passage with more and more text of its own
        rows.append((2 * 10**6 + k, " ".join(passage + [f"own{k}_{i}" for i in range(k)])))
    rows += [(10**7, None), (10**7 + 1, ""), (10**7 + 2, " \n"), (10**7 + 3, "One two"), (10**7 + 4, "one  two"), (10**7 + 5, "two one")]
    for percent in (80, 60):
        got = sorted(tuple(r) for r in near_duplicates(make_docs(rows), 5, percent).collect())
        assert got == brute_force(rows, 5, percent)


def test_one_of_each_group_stays(make_docs):
    text = " ".join(map(str, range(40)))
    docs = make_docs([(3, text), (2, text), (1, "other"), (None, text), (3, "unique"), (2, text), (None, "no id"), (None, "no id")])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id"), (1, "other"), (2, text), (3, "unique")]
    assert near_duplicates(make_docs([])).count() == 0


def test_texts_whose_hashes_agree_in_half_their_bits_are_not_linked(make_docs):
    rows = [(1, "item 419380566320 sold 71801"), (2, "item 508286391062 sold 162018"), (3, "Item 419380566320 sold 71801")]
    assert {r.doc_id: (r.component_id, r.n_links) for r in near_duplicates(make_docs(rows)).collect()} == {1: (1, 1), 2: (2, 0), 3: (1, 1)}


def test_near_copies_are_found_through_the_most_typical_one(make_docs, monkeypatch):
    """Copies with three changes each are like the unchanged text, which comes late, but not like each other."""
    base, rows = [f"b{i}" for i in range(150)], []
    for i in range(60):
        words = list(base)
        for at in range(20 + i % 9, 150, 50) if i != 50 else ():
            words[at] = f"own{i}_{at}"
        rows.append((i, " ".join(words)))
    compared = []
    verified = jaccard.verified
    monkeypatch.setattr(jaccard, "verified", lambda pairs, *rest: compared.append(pairs.count()) or verified(pairs, *rest))
    assert sorted(tuple(r) for r in near_duplicates(make_docs(rows)).collect()) == brute_force(rows, 5, 80)
    assert sum(compared) < 2 * len(rows)
