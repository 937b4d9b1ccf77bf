"""Personal data against Python's regular expressions, and disclosing terms. All data is made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from stagehand.llm.privacy import find_private, sanitise, texts_with_words

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_spans_equal_those_of_a_plain_search(make_docs):
    texts = ["a@b.com_c@d.org x@y@z.net 𝄞 é@x.yy", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.1", "4111 1111-1111 1111, 4111111111111112",
             "+1 (234) 567-8901 +12 +1 2 3 4 5 6 7 8 9 ++49 30 1234567", "", None, "no data", "a" * 50_000, "1" * 50_000,
             "1 " * 20_000, "a@b" + ".c" * 20_000, "+1" + "(" * 20_000]
    got = {r.rec.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_private(make_docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


def test_terms_that_only_occur_beside_a_value_are_removed(make_docs):
    filler = "common words stand here in every single text of this corpus and mean nothing "
    rows = [(i, f"{filler * 5} number {i} for Zorblatt write to zed@mail.test please {filler * 5}") for i in range(6)]
    rows += [(10 + i, filler * 10 + " write please number") for i in range(40)] + [(99, None)]
    clean = {r.doc_id: r.text for r in sanitise(make_docs(rows)).collect()}
    assert len(clean) == len(rows)
    assert all("Zorblatt" not in clean[i] and "[EMAIL]" in clean[i] and "common words" in clean[i] for i in range(6))
    assert all(clean[i] == text for i, text in rows if i >= 10)


def test_a_name_goes_everywhere_in_texts_that_hold_the_value(make_docs):
    def filler(i):
        return " ".join(f"word{chr(97 + (i * k) % 23)}" for k in range(1, 60))
    held = ["Zorblatt: {} zed@mail.test", "zed@mail.test {} signed Zorblatt", "{0} ZED@mail.test {0} thanks, Bo Zorblatt",
            "Bo {0} zed@mail.test {0} Zorblatt", "Bo and zorblatt {} zed@mail.test"]
    rows = [(i, held[i % 5].format(filler(i % 5))) for i in range(500)]  # five texts, each a hundred times
    rows += [(1000 + i, filler(i) + f" thanks signed and {i}") for i in range(300)] + [(2000, "Zorblatt " + filler(3)), (2001, ""), (2002, None)]
    docs = make_docs(rows).selectExpr("*", "1 as row", "'x' as entities", "'y' as words")
    clean = {r.doc_id: r.text for r in sanitise(docs).collect()}
    for i in range(500):
        assert not re.search(r"zorblatt|\bbo\b|zed", clean[i], re.I) and filler(i % 5) in clean[i]
    assert all(clean[i] == text for i, text in rows if i >= 1000)
    assert sanitise(docs.limit(0)).count() == 0


def test_words_are_counted_once_per_different_text(make_docs):
    texts = ["one two two", "one two two", "ONE three", "", "two", "one two two", "two", "1 2 3"]
    rows = make_docs(list(enumerate(texts))).select(F.col("doc_id").alias("row"), "text", F.xxhash64("text").alias("copy"))
    assert {r.word: r.with_word for r in texts_with_words(rows).collect()} == {"one": 2, "two": 2, "three": 1}
