"""The whole corpus preparation on a small folder. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from stagehand.session import shared_dir


def words(draw, n, kind):
    return " ".join(f"{kind}{w}" for w in draw.integers(0, 4000, n))


def test_sequences_hold_the_documents_that_remain(spark, make_docs, scratch_dir):
    draw = np.random.default_rng(7)
    clean = {i: words(draw, 60, "w") for i in range(200)}
    toxic = {i: words(draw, 40, "w") + " grumbleword" * 3 for i in range(200, 260)}
    near = {300: clean[5] + " end", 301: clean[5]}
    private = {400: "write to zed@mail.test " + words(draw, 40, "v")}
    rows = {**clean, **toxic, **near, **private, 500: None, 501: "x"}
    make_docs(list(rows.items())).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 0) for i in range(100)] + [(i, 1) for i in range(200, 240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")

    decode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).decode
    found = {}
    for sequence in corpus_pipeline.run(spark, scratch_dir).collect():
        assert len(sequence.ids) == sum(p.length for p in sequence.pieces) <= 1024
        for p in sequence.pieces:
            ids = sequence.ids[p.offset:p.offset + p.length]
            assert ids[-1] == 2 and p.doc_id not in found
            found[p.doc_id] = decode(ids[:-1], skip_special_tokens=False)
    copies = {5, 300, 301}
    assert len(copies & found.keys()) == 1
    assert not toxic.keys() & found.keys()
    assert {i: found.get(i) for i in clean if i != 5} == {i: t for i, t in clean.items() if i != 5}
    assert "zed@mail.test" not in found[400]
    left = [f"{top}/{name}" for top, _, names in os.walk(shared_dir(spark).removeprefix("file:")) for name in names if "corpus-" in top]
    assert all("corpus-packing" in path for path in left)
