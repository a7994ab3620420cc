"""Vector search against all products, and benchmark items in made-up texts."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from flightdeck.llm.decontamination import find_benchmark_items
from flightdeck.llm.vector_search import top_by_inner_product


def test_search_matches_all_products(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 0.2) * (1 + i % 3) for _ in range(8)], 1) for i in range(900)]
    rows += [(1000 + i, [0.5] * 8, 1) for i in range(300)]
    rows += [(2000, None, 1), (2010, [], 1), (2020, [0.1, None], 1), (2030, [math.nan] * 8, 1), (2040, [math.inf] * 8, 1), (2050, [0.3], 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    whole = {
        r.vec_id: [math.floor(256 * x) for x in r.embedding]
        for r in docs.collect()
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)
    }
    want = set()
    for q in [i for i in whole if i % 10 == 0]:
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    got = top_by_inner_product(docs, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert top_by_inner_product(docs.limit(0), F.lit(True)).count() == 0
    assert top_by_inner_product(docs.limit(1), F.lit(True)).count() == 0


def test_benchmark_items(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join(f"w{min(int(rng.paretovariate(0.6)), 5000)}" for _ in range(n))
    items = [(i, f"{prose(rng.randint(12, 50))}?\n{prose(rng.choice([1, 3, 9]))}", None) for i in range(60)]
    items += [(70, None, None), (71, " \n", None), (72, items[0][1], None)]
    docs, want = [(-1, None, "x"), (-2, "", "x"), (-3, "w1", "x")], set()
    for i in range(200):
        item = rng.choice(items[:60])
        if i % 4 == 0:
            docs.append((i, f"{prose(rng.randint(0, 300))} {item[1].upper()} {prose(rng.randint(0, 300))}", "x"))
            want |= {(i, item[0])} | ({(i, 72)} if item[0] == 0 else set())
        else:
            docs.append((i, prose(400) + " " + " ".join(item[1].split()[:6]), "x"))
    benchmark = spark.createDataFrame(items, "item_id long, text string, id string")
    documents = spark.createDataFrame(docs, "doc_id long, text string, item string")
    got = find_benchmark_items(documents, benchmark)
    assert {(r.doc_id, r.item_id) for r in got.collect()} == want
    assert find_benchmark_items(documents, benchmark.limit(0)).count() == 0
    assert find_benchmark_items(documents.limit(0), benchmark).count() == 0


def test_short_answers(spark):
    question = "which of the seven rivers in the old northern valley runs dry in late summer"
    answers = ["Ostra", 'the "Ostra."', "about 3.14", "wait...", "the small river Østra", "one of the two that meet under the old mill"]
    items = [(i, f"{question} {i}{i}{i}? {a}") for i, a in enumerate(answers)]
    texts = [t for _, t in items]
    # Made-up changes: marks glued to the answer, and one other word in a longer one.
    texts += [f"so: {t}.%%% and on" for t in texts] + [texts[4].replace("small", "smal").upper(), texts[5].replace("meet", "met")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert {(i, n) for i, n in enumerate([*range(6), *range(6), 4, 5])} <= found


def test_long_items(spark):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    items = [(n, f"{prose(n)}. {prose(12)}? {prose(3)}") for n in (100, 250, 450, 3000)]
    docs = [(n, f"{prose(500)} {text} {prose(90)}") for n, text in items]
    docs += [(-n, f"{prose(50)} {' '.join(text.split()[: n // 3])} {prose(50)}") for n, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(n, n) for n, _ in items]
