"""Repeated substrings and passages against a brute-force count of windows.
The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from flightdeck.llm.seed_extend import remove_repeated_passages
from flightdeck.llm.suffix_buckets import remove_repeated_substrings

SCHEMA = "doc_id long, text string, lang string, id string, first int"


def _corpus(seed: int) -> list[tuple]:
    """Texts that share passages, copies, near copies, periodic text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéß ") for _ in range(rng.randint(1, 6))).strip() or "x"
    prose = lambda n: [word() for _ in range(n)]
    shared = [prose(rng.randint(5, 60)) for _ in range(6)]
    texts: list[str | None] = [None, "", " \n\t ", "a", "ab " * 90, "ab " * 90, "ab" * 200, "ab " * 41 + "c"]
    for _ in range(40):
        body = []
        for _ in range(rng.randint(1, 5)):
            body += prose(rng.randint(0, 30)) + rng.choice(shared)
        texts.append(rng.choice([" ", "  ", "\n"]).join(body))
        if rng.random() < 0.3:
            copy = body[:]
            copy[rng.randrange(len(copy))] = "edited"
            texts += [" ".join(copy), texts[-1]]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, None, "clash", 1) for i, t in zip(ids, texts, strict=True)]


def _bytes_expected(rows, length):
    count = Counter()
    data = {i: (t or "").encode() for i, t, *_ in rows}
    for d in data.values():
        count.update(d[p : p + length] for p in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if count[d[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out[i] = (bytes(b for b, g in zip(d, gone, strict=True) if not g), len(d), sum(gone), spans)
    return out


def _words_expected(rows, length):
    held = defaultdict(set)
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    for i, w in words.items():
        for p in range(len(w) - length + 1):
            held[tuple(w[p : p + length])].add(i)
    out = {}
    for i, w in words.items():
        gone = [False] * len(w)
        for p in range(len(w) - length + 1):
            if min(held[tuple(w[p : p + length])]) < i:
                gone[p : p + length] = [True] * length
        out[i] = (" ".join(x for x, g in zip(w, gone, strict=True) if not g), len(w), sum(gone))
    return out


def test_repeated_substrings_match_brute_force(spark):
    for seed, length in ((1, 40), (2, 65), (3, 2)):
        rows = _corpus(seed)
        got = remove_repeated_substrings(spark.createDataFrame(rows, SCHEMA), length=length).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == _bytes_expected(rows, length)


def test_repeated_passages_match_brute_force(spark):
    for seed, length in ((4, 10), (5, 25), (6, 1)):
        rows = _corpus(seed)
        got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=length).collect()
        assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == _words_expected(rows, length)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_substrings(none).count() == 0
    assert remove_repeated_passages(none).count() == 0
