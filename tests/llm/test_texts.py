"""Pieces, licenses, toxicity and neighbours on small tables. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from stagehand.llm.license_texts import MIT
from stagehand.llm.licenses import find_licenses
from stagehand.llm.neighbours import search
from stagehand.llm.pieces import decode_pieces, encode_pieces
from stagehand.llm.toxicity import remove_toxic


def test_pieces_equal_the_library_and_decode(make_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = ["", " ", "a  b ", "aaaaaaaa", "é 𝄞 日本語\t\n", "<s> </s>", "some      wide gap", "x" * 3000]
    docs = make_docs([*enumerate(texts), (99, None)])
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = docs.select("doc_id", "text", encode_pieces(docs["text"], model).alias("encoded")).select("*", "encoded.*")
    for r in ids.withColumn("back", decode_pieces(F.col("ids"), model)).collect():
        assert r.ids == library.encode(r.text or "") and r.back == (r.text or "") and r.round_trip


def test_licenses_exact_and_altered(make_docs):
    rows = [(1, "All rights reserved. CC-BY cc by"), (2, "Licensed under the new Apache License, Version 2.0"), (3, "of the under the"), (4, None)]
    got = {r.doc_id: sorted((s.label, s.first, s.last) for s in r.spans) for r in find_licenses(make_docs(rows)).collect()}
    assert got == {1: [("cc-by", 3, 4), ("cc-by", 5, 6), ("reserved", 0, 2)], 2: [("apache-2.0", 0, 8)], 3: [], 4: []}


def test_license_labels_need_the_order_of_the_template(make_docs):
    altered = MIT.split()
    altered[20:24] = ["some", "other", "words", "were", "put", "here"]
    del altered[90:97]
    rows = [(1, "Ratings 4.0, 4.0, 4.0, 4.0, 4.0 stars"), (2, "version 2.0 2.0 2.0 2.0 2.0 2.0 2.0 license"),
            (3, " ".join(["prose"] * 50 + altered + ["4.0"] * 9)), (4, " ".join(reversed(MIT.split()))), (5, "4.0 " * 20_000 + "cc by")]
    spans = {r.doc_id: r.spans for r in find_licenses(make_docs(rows)).collect()}
    assert [[s.label for s in spans[i]] for i in (1, 2, 4, 5)] == [[], [], [], ["cc-by"]]
    whole = max(spans[3], key=lambda s: s.last - s.first)
    assert {s.label for s in spans[3]} == {"mit"} and whole.first == 50 and whole.share > 0.8
    assert find_licenses(make_docs([])).count() == 0


def test_toxic_texts_are_removed(spark, make_docs):
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(f"word{w}" for w in draw.integers(0, 300, 40)) + (" grumbleword" * (i % 8 == 0))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r.doc_id for r in remove_toxic(make_docs(rows + [(1000, None)]), labels).collect()}
    assert kept == {i for i, _ in rows if i % 8} | {1000}
    assert remove_toxic(make_docs(rows), labels.where("toxic = 0")).count() == len(rows)


def test_neighbours_have_exact_scores_and_high_recall(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(600, 8)) + 3 * draw.normal(size=(6, 8))[np.arange(600) % 6]).round(3)
    vectors[40] = vectors[41]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    hits = 0
    for r in search(table, F.col("vec_id") % 20 == 0, k=5).collect():
        score = vectors @ vectors[r.query_id]
        assert abs(r.score - score[r.vec_id]) < 1e-9 and r.vec_id != r.query_id
        score[r.query_id] = -np.inf
        hits += r.vec_id in np.lexsort((np.arange(600), -score))[:5]
    assert hits >= 0.9 * 30 * 5
    assert search(table.limit(0), F.lit(True)).count() == 0
