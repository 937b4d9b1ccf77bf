"""Source divergence against direct sums over all terms. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from stagehand.llm import divergence as D


def direct(rows, fewest, most):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= fewest]
        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        own = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            far = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            typical = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(far)), ("term", sorted(typical)[:most])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def test_distances_equal_direct_sums(spark, monkeypatch):
    draw = random.Random(3)
    words = [f"{a}{b}" for a in "aäBcdeΩ日" for b in "xyzuvé"]
    rows = [(" ".join(draw.choices(words, range(1, len(words) + 1), k=draw.randint(0, 30))), draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "S3", "", None, "ß"])) for _ in range(300)]
    rows += [(None, "en", "silent"), ("1 2 3", "xx", "a"), ("", "xx", "b"), ("once", "fr", "only")] + [("ax ax", "en", "s1")] * 3
    docs = spark.createDataFrame([(i, *row, "extra") for i, row in enumerate(rows)], "doc_id long, text string, lang string, source string, count string")
    for block, tile, held in ((D.BLOCK, D.TILE, D.HELD), (7, 2, 50)):
        monkeypatch.setattr(D, "HELD", held)
        monkeypatch.setattr(D, "BLOCK", block)
        monkeypatch.setattr(D, "TILE", tile)
        got = D.source_divergence(docs, fewest_docs=8, most_terms=9)
        assert sorted(map(tuple, got.collect())) == direct(rows, 8, 9)
    assert D.source_divergence(docs.limit(0)).count() == 0
