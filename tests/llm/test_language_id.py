"""Held-out accuracy and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from flightdeck.llm.language_id import predict_languages, train_language_model
from flightdeck.sources.tables import read_table


def test_held_out_accuracy(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    held = F.pmod("doc_id", F.lit(4)) == 1
    model = train_language_model(docs.where(~held))
    found = predict_languages(docs.where(held), model).join(docs, "doc_id")
    right, n = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("lang")).first()
    assert right / n > 0.95
    odd = [(1, None, "x"), (2, "", "x"), (3, "12 !", "x"), (4, "é", "x"), (5, "the thing " * 9000, "x")]
    got = predict_languages(spark.createDataFrame(odd, "doc_id long, text string, score string"), model).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert train_language_model(docs) is None
    assert predict_languages(docs, None).first().lang_pred == "und"
    assert predict_languages(docs.limit(0), None).count() == 0


def test_rare_languages_and_shared_headers(spark):
    # Made-up languages: each has letters of its own, after a header that all texts share.
    rng = random.Random(2)
    prose = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(300))
    header = "the same long notice stands above every text " * 30
    kinds = ["abcdef"] * 2000 + ["ghijkl"] * 20
    rows = [(i, header + prose(k), k) for i, k in enumerate(kinds)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs, sample=60)
    assert model.languages == ["abcdef", "ghijkl"]
    new = [(1, prose("abcdef")), (2, prose("ghijkl"))]
    found = predict_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "abcdef", 2: "ghijkl"}
