"""Deleting repeated passages, against a search over all runs of lines."""

from __future__ import annotations

import random

from stagehand.llm.repeats import remove_repeats


def brute_force(texts, min_words):
    """Keep every line outside all runs of enough words that started earlier too."""
    sequences = [[(i, line) for i, line in enumerate((t or "").split("\n")) if line.split()] for t in texts]
    seen, out = {}, []
    for d, lines in enumerate(sequences):
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                seen.setdefault(tuple(line for _, line in lines[i:j]), (d, i))
    for d, (text, lines) in enumerate(zip(texts, sequences)):
        gone = set()
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[i:j])
                if sum(len(line.split()) for line in run) >= min_words and seen[run] < (d, i):
                    gone |= {at for at, _ in lines[i:j]}
        left = "\n".join(line for i, line in enumerate((text or "").split("\n")) if i not in gone)
        if not gone:
            out.append(text)
        elif left.split():
            out.append(left)
    return out


def test_later_copies_go_and_everything_else_stays(make_docs):
    draw = random.Random(11)
    lines = ["a b", "c d e", "f", "g h i j", "", "  ", "k l m n o p"]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randint(0, 9))) for _ in range(60)] + [None, "", "\n", "f"]
    for min_words in (1, 6, 9):
        docs = make_docs(list(enumerate(texts))).coalesce(1)
        got = [r.text for r in remove_repeats(docs, min_words).orderBy("doc_id").collect()]
        assert got == brute_force(texts, min_words)


def test_empty_table_and_clashing_columns(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
    docs = make_docs([(None, "x " * 60), (1, "x " * 60)]).selectExpr("*", "1 as row", "2 as line", "3 as removed")
    assert [r.removed for r in remove_repeats(docs).collect()] == [3]
