"""Near words against a comparison of all pairs. All words are made up."""

from __future__ import annotations

import random

from stagehand.llm.spellings import counted, letter_runs, spelling_forms


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_forms_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choice("aabéz") for _ in range(draw.randint(1, 7))): draw.randint(1, 60) for _ in range(900)}
    counts |= {"y" * 3000: 5, "y" * 2999: 50, "y" * 2998: 200}
    got = {r.word: r for r in spelling_forms(spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")).collect()}
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    best = {a: min(near[a], key=lambda b: (-counts[b], b)) if near[a] else None for a in counts}
    form = {a: b if b and counts[b] >= 2 * counts[a] else None for a, b in best.items()}
    assert got.keys() == counts.keys()
    for word, row in got.items():
        root = word
        while form[root]:
            root = form[root]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_latin_letters(make_docs):
    docs = make_docs([(1, "Ärger ÄRGER ärger2ärger_ΩTable日table"), (2, None), (3, ""), (4, "table x"), (4, "table x")])
    assert {(r.word, r.n) for r in counted(letter_runs(docs), "run", 5, 2).collect()} == {("Ärger", 2), ("ärger", 2), ("table", 4)}
