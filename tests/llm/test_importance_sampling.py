"""Importance resampling against a plain version that keeps all scores in memory."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightdeck.llm import importance_sampling
from flightdeck.llm.importance_sampling import bracket, draw_like_target, hashed_features

DOCS = "doc_id long, text string, score string, rank int"


def plain_features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10_000 for r in runs)


def plain_draw(docs, target, percent):
    corpus, wanted = Counter(), Counter()
    for _, text, *_ in docs:
        corpus += plain_features(text)[1]
    for text in target:
        wanted += plain_features(text)[1]
    s_all, t_all = corpus.total(), wanted.total()
    scored = []
    for doc_id, text, *_ in docs:
        n_words, features = plain_features(text)
        weight = sum(
            n * math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
            for b, n in features.items()
        )
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append([doc_id, n_words, features.total(), weight, score, None])
    able = [s for s in scored if s[1] >= 20]
    able.sort(key=lambda s: (-s[4], s[0] is None, s[0] or 0, s[2], s[1]))
    for rank, row in enumerate(able[: percent * len(able) // 100]):
        row[5] = rank + 1
    return sorted(map(str, scored))


def made_up_docs(n, rng):
    words = ["Sea", "ship", "É", "harbour-", "42", "the", "日本", "of\x7f", "wind\n", "x_y", "\0"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 20, 40, 90]))) for _ in range(n)]
    return [(i, t, "x", 1) for i, t in enumerate(texts)] + [(n, None, None, None), (None, "a " * 30, "", 0), (3, texts[3], "", 0)]


@pytest.mark.parametrize("percent", [5, 50, 100])
def test_draw_matches_plain_version(spark, percent):
    docs = made_up_docs(300, random.Random(5))
    target = ["The ship, the sea and the wind of 1842", None, ""]
    found = draw_like_target(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), percent
    )
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(str(list(r)) for r in found.collect()) == plain_draw(docs, target, percent)


def test_empty_tables(spark):
    nothing, target = spark.createDataFrame([], DOCS), spark.createDataFrame([("a",)], "text string")
    assert draw_like_target(nothing, target).count() == 0
    docs = spark.createDataFrame([(i, "word " * 20, "", 0) for i in range(40)], DOCS)
    assert draw_like_target(docs, target.limit(0)).where("rank is not null").count() == 2


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(random.Random(2).choices(["one", "Two", "3", "vier"], k=500))
    monkeypatch.setattr(importance_sampling, "PIECE", 7)
    pieces = list(hashed_features(text))
    assert len(pieces) > 50
    assert (sum(n for n, _ in pieces), Counter(np.concatenate([b for _, b in pieces]).tolist())) == plain_features(text)


def test_bracket_is_widened_until_it_holds(spark, monkeypatch):
    scores = spark.range(5000).select((F.col("id") % 50).alias("score")).cache()
    monkeypatch.setattr(importance_sampling, "BRACKET", 1e-9)
    for k in (1, 99, 101, 2500, 5000):
        low, high, above = bracket(scores, 5000, k)
        assert above == scores.where(F.col("score") > high).count()
        assert above < k <= scores.where(F.col("score") >= low).count()
