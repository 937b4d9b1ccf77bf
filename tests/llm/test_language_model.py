"""Word scores against direct counts; the model against its own probabilities and a held-out text."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagehand.llm.attention import STEP, emissions, log_probabilities, new_model, train
from stagehand.llm.language_model import fit, score_texts
from stagehand.llm.subwords import encoder

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_next_token_probabilities_add_up_and_training_helps():
    draw = random.Random(2)
    text = lambda n: np.array([2 + (i % 3) if draw.random() < 0.9 else draw.randint(2, 6) for i in range(n)])
    texts = [text(40) for _ in range(50)]
    model = new_model(np.bincount(np.concatenate(texts), minlength=9), mixtures=8)
    trained = train(model, texts, 2, 150)
    score = lambda m, t: log_probabilities(m, emissions(m), [np.array(t)], 2)[0]
    for length in (0, 3, STEP, 2 * STEP + 5):
        start = text(length).tolist()
        before = score(trained, start) if start else 0.0
        assert sum(10 ** (score(trained, start + [i]) - before) for i in range(9)) == pytest.approx(1, abs=1e-3)
    fresh = text(300)
    assert score(trained, fresh) > score(model, fresh) + 50


def test_word_scores_equal_direct_counts(make_docs):
    draw = random.Random(4)
    rows = [(i, " ".join(draw.choice(["The", "the", "é", "x\ny", "rare%d" % i, "\x00"]) for _ in range(draw.randint(0, 30))))
            for i in range(80)] + [(100, None), (101, ""), (None, "the end"), (102, "the"), (102, "the")]
    docs = make_docs(rows)
    got = score_texts(docs, docs["doc_id"] % 4 == 0, VOCABULARY, rounds=1, steps=5).collect()
    words = lambda t: (t or "").encode().lower().split() + [None]
    train_rows = [words(t) for i, t in rows if i is None or i % 4]
    counts = Counter(w for t in train_rows for w in t)
    total = sum(counts.values())
    scale = total + 0.1 * (len(counts) + 1)
    expected = sorted((-1 if i is None else i, len(words(t)), sum(counts[w] > 0 for w in words(t)), total,
                       round(sum(math.log10((counts[w] + 0.1) / scale) for w in words(t)), 6)) for i, t in rows)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in got) == expected
    assert all(r.score < 0 for r in got)


def test_empty_table_and_nothing_to_learn_from(make_docs):
    assert score_texts(make_docs([]), F.lit(False), VOCABULARY).count() == 0
    row = score_texts(make_docs([(1, "a b")]), F.lit(True), VOCABULARY).first()
    assert row.train_tokens == 0 and row.n_known == 0 and row.score < 0


def test_every_subword_of_every_training_text_is_learnt(make_docs):
    texts = [f"entry {i} of {i * 7919}" for i in range(300)] + ["long " * 500 + "zebra"]
    with open(VOCABULARY, encoding="utf8") as file:
        vocabulary = file.read()
    model = fit(make_docs(list(enumerate(texts))).select("text"), vocabulary, 2, rounds=2, steps=2)
    used = set(np.frombuffer(b"".join(encoder(vocabulary).encode(t) for t in texts), np.uint32).tolist()) | {2}
    assert set(np.flatnonzero(model["index"]).tolist()) == used


def test_training_goes_through_all_windows():
    texts = [np.full(STEP, i) for i in range(1, 3001)]  # one window each, with a token of its own
    model = new_model(np.r_[0, np.ones(3000, int)], mixtures=2)
    trained = train(model, texts, 1, steps=1, batch=100)
    assert (trained["own"] != model["own"]).any(1)[1:].all()
