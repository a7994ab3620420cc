"""The corpus stages on rows that lack labels or ids. Texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_language_stage_without_labels(spark):
    rows = [(1, "some words", None, "a"), (2, None, None, "a"), (3, "12 !", None, "a"), (4, "é", None, None)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_null_and_repeated_ids(spark, tmp_path):
    prose = [" ".join(f"w{n * i * i % 997}" for i in range(3, 40)) for n in range(1, 9)]
    rows = [(None, prose[0], "x", "a"), (None, prose[1], "x", "a"), (7, prose[2], "x", "a"), (7, prose[2], "x", "a"), (7, prose[3], "x", "a")]
    rows += [(None, prose[4], "x", "a"), (3, prose[4], "x", "a"), (8, prose[5], "x", "a"), (7, "12 !", "x", "a"), (None, None, "x", "a")]
    spark.createDataFrame([(1, prose[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/0")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        stage(spark, spark.read.parquet(f"{tmp_path}/{number}"), str(tmp_path)).write.parquet(f"{tmp_path}/{number + 1}")
        kept.append(Counter((r.doc_id, r.text) for r in spark.read.parquet(f"{tmp_path}/{number + 1}").collect()))
    assert kept[0] == Counter((i, t) for i, t, *_ in rows[:8])
    one_each = [(None, prose[0]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (3, prose[4])]
    assert kept[1] == Counter([*one_each, (8, prose[5])])
    assert kept[2] == Counter(one_each)
    # One source gives one and a half times its words, and no document more than two copies.
    assert sum(kept[3].values()) in (7, 8) and max(kept[3].values()) <= 2


def test_dropping_few_documents_moves_no_texts(spark, tmp_path, capsys):
    item = " ".join(f"w{i * i % 997}" for i in range(3, 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, item, "x", "a"), (2, "other words", "x", "a")], SCHEMA).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.decontaminate(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert [r.doc_id for r in kept.collect()] == [2]
    capsys.readouterr()
    kept.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
