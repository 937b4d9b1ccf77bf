"""Packing against the tokenizers library and small exhaustive packings."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from stagehand.llm.bins import least_bins, pack_sizes
from stagehand.llm.packing import assembled, pack_documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fewest_bins(sizes, capacity):
    """Exhaustive search over assignments."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + sizes[i] <= capacity:
                place(i + 1, bins[:k] + [bins[k] + sizes[i]] + bins[k + 1:])
        place(i + 1, bins + [sizes[i]])
    place(0, [])
    return best


def test_few_items_need_no_more_bins_than_the_best_assignment():
    draw = random.Random(3)
    for _ in range(60):
        sizes = [draw.randint(1, 20) for _ in range(draw.randint(0, 8))]
        counts = np.bincount(sizes, minlength=21) if sizes else np.zeros(21, np.int64)
        plan = pack_sizes(counts, 20)
        placed = sorted(itertools.chain(*(f * n for f, n in plan)))
        assert placed == sorted(sizes)
        assert all(sum(f) <= 20 for f, _ in plan)
        assert sum(n for _, n in plan) == fewest_bins(sorted(sizes, reverse=True), 20)
        assert least_bins(counts, 20) <= fewest_bins(sizes, 20)


def test_many_short_items_fill_bins_better_than_best_fit():
    draw = random.Random(8)
    counts = np.bincount([draw.randint(100, 250) for _ in range(20_000)], minlength=1025)
    plan = pack_sizes(counts, 1024)
    assert (np.bincount([s for f, n in plan for s in f for _ in range(n)], minlength=1025) == counts).all()
    assert all(sum(f) <= 1024 for f, _ in plan)
    assert sum(n for _, n in plan) <= 1.002 * least_bins(counts, 1024)


def test_pieces_hold_the_library_ids_and_fill_sequences_without_gaps(make_docs):
    draw = random.Random(5)
    texts = [" ".join(draw.choice(["alpha", "béta", "x1,", "\n", "", "the"]) for _ in range(draw.randint(0, 90)))
             for _ in range(60)]
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (None, "no id"), (902, "a<|endoftext|>b "), (902, "again")]
    capacity = 32
    got = pack_documents(make_docs(rows), VOCABULARY, capacity).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        start = 0
        for piece, length in enumerate([len(ids) % capacity or capacity] + [capacity] * ((len(ids) - 1) // capacity)):
            part = np.array(ids[start:start + length], "<u4").tobytes()
            expected.append((doc_id, piece, start, length, zlib.crc32(part)))
            start += length
    by_key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted((tuple(r)[:5] for r in got), key=by_key) == sorted(expected, key=by_key)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-sum(r.length for r in got) // capacity) + 2


def test_sequences_hold_the_ids_of_their_pieces(make_docs):
    texts = {i: "alpha béta " * i for i in range(12)}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = defaultdict(dict)
    for r in assembled(pack_documents(make_docs(list(texts.items())), VOCABULARY, 32)).collect():
        assert len(r.ids) == sum(p.length for p in r.pieces) <= 32
        for p in r.pieces:
            found[p.doc_id][p.start] = r.ids[p.offset:p.offset + p.length]
    for i, text in texts.items():
        ids = [x for _, part in sorted(found[i].items()) for x in part]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]


def test_no_documents_give_no_pieces(make_docs):
    assert pack_documents(make_docs([]), VOCABULARY).count() == 0
