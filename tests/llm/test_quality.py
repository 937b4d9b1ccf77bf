"""Quality counts and boilerplate removal against a plain version. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stagehand.llm.quality import COUNTS, judge, remove_boilerplate

GAP = "[\x20\x09-\x0d]+"


def words(text):
    return [w for w in re.split(GAP, text) if w]


def plain(rows, limit):
    """``(counts, clean text, words left)`` of each (text, host) row."""
    key = lambda host, line: (host, tuple(words(line.lower())))
    seen = Counter(k for text, host in rows for k in {key(host, line) for line in (text or "").split("\n") if words(line)})
    for text, host in rows:
        own, lines = words(text or ""), [line for line in (text or "").split("\n") if words(line)]
        windows = [tuple(own[i:i + 5]) for i in range(len(own) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        left = None if text is None else "\n".join(line for line in text.split("\n") if seen[key(host, line)] <= limit)
        yield ((len(own), sum(map(len, own)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)),
               left, len(words(left or "")))


def test_counts_and_clean_texts_equal_a_plain_version(make_docs):
    draw = random.Random(3)
    parts = ["menu home  about", "Menu Home About", "a b c d e f", "", " \t", "x #1 $2 <p> & 𝄞é", "all day long and then some more", "\x0b\r", "  z"]
    texts = ["\n".join(draw.choices(parts, k=draw.randrange(9))) + draw.choice(["", "\n"]) for _ in range(80)]
    rows = [(text, draw.choice(["h", "g", None])) for text in [*texts, None, "", "w " * 30_000]]
    docs = make_docs([(i, *row) for i, row in enumerate(rows)])
    got = {r.rec.doc_id: (tuple(r[c] for c in COUNTS), r.clean_text, r.words_left) for r in judge(docs, most_documents=12).collect()}
    assert got == dict(enumerate(plain(rows, 12)))


def test_depleted_documents_go_and_others_lose_the_notice(make_docs):
    notice = "this notice stands on every page of the host again and again"
    own = {i: " ".join(f"own{i}x{k}" for k in range(30)) for i in range(1, 9)}
    rows = [(0, notice, "h"), *((i, f"{notice}\n{text}\n{notice.upper()}", "h") for i, text in own.items()),
            (50, notice, "other"), (51, None, "h")]
    # Names of extra columns may equal those of the operator's own.
    docs = make_docs(rows).withColumns({"row": F.lit(1), "lines": F.lit("x"), "kept": F.lit(None).cast("boolean")})
    left = remove_boilerplate(docs, most_documents=5)
    assert left.columns == docs.columns
    assert {r.doc_id: r.text for r in left.collect()} == own | {50: notice}
    assert remove_boilerplate(docs.limit(0)).count() == 0
