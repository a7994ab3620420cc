"""Repeated lines against a brute-force count. The texts are made up."""

from __future__ import annotations

import random
import string
from collections import defaultdict

from flightdeck.llm.line_dedup import drop_repeated_lines

SCHEMA = "doc_id long, text string, key string, n_lines string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_lines_match_brute_force(spark):
    rng = random.Random(1)
    common = ["Überschrift Über " + "x" * n for n in range(8)]
    common += [x.upper() for x in common] + [f"\t {x}\x0b" for x in common] + ["", " "]
    rows = [(i, None if i == 3 else "\n".join(rng.choices(common, k=rng.randint(0, 6))), None, "n") for i in range(40)]
    held = defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    want = {}
    for i, t, *_ in rows:
        lines = (t or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 5 or max(held[key(x)]) == i]
        want[i] = ("\n".join(stay), len(lines), len(lines) - len(stay))
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), min_chars=20).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got} == want
    assert any(w[2] for w in want.values())


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
