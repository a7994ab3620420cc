"""Removing long substrings that a corpus repeats, by refining suffix buckets.

The method is bucket-pointer refinement, as in suffix-array construction.
Positions start in buckets by a short gram. A bucket of one position is
settled. Any other is refined by the identifiers of the text that follows its
members at later offsets, and what is known of the longer strings is used
again at the next level, until strings of the full length are told apart.

Two things make it fit a cluster. Identifiers are content hashes, so a task
computes those of later offsets from the text it holds, and nothing needs a
global order of suffixes. Only sampled positions enter the first buckets
(see :mod:`flightdeck.llm.windows`); the others are looked at where a bucket
holds different continuations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import single_bytes
from flightdeck.llm.windows import anchored_runs, covered, cut_pieces, shorter_runs
from flightdeck.sources.tables import checkpoint_root

# Windows in a run at the second level; the third has single windows.
PART = 16


def _refine(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One level: the runs (id, first, last) whose windows all occur
    elsewhere too, and one run of each distinct text in the unsettled buckets,
    with the number ``n`` of runs it stands for."""
    buckets = (
        runs.groupBy("bucket")
        .agg(F.sum("n").alias("members"), F.min("around").alias("low"), F.max("around").alias("high"))
        .where("members > 1")
        .select("bucket", (F.col("low") == F.col("high")).alias("settled"))
    )
    shared = runs.join(buckets, "bucket").checkpoint()
    open_runs = shared.where("not settled").drop("settled")
    texts = open_runs.groupBy("bucket", "around").agg(
        F.sum("n").alias("n"), F.min(F.struct("id", "first", "last", "at")).alias("run")
    )
    alike = open_runs.join(texts.where("n > 1").select("bucket", "around"), ["bucket", "around"], "left_semi")
    repeated = shared.where("settled").select("id", "first", "last").union(alike.select("id", "first", "last"))
    return repeated, texts.select("run.*", "n")


def remove_repeated_substrings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 400
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts
    at two places or more, in one document or in several. All copies go.
    Strings overlap freely, are judged on the texts as given and never cross
    from one document into the next.

    Returns the id, ``kept`` (the remaining bytes; a cut may split a
    character), ``n_bytes`` before, ``n_removed`` and ``n_spans``, the number
    of removed stretches. A null text is empty. Ids must be unique and not
    null. Other columns are not returned."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    runs = anchored_runs(texts, single_bytes, length, max(length // 4, 1)).withColumn("n", F.lit(1).cast("long"))
    repeated, unsettled = _refine(runs)
    pieces = cut_pieces(texts, unsettled, single_bytes, length).checkpoint()
    parts, unsettled_parts = _refine(shorter_runs(pieces, single_bytes, length, min(PART, length)))
    # A part's piece is cut from that of the run it comes from.
    part = unsettled_parts.select("id", "at", F.col("first").alias("from"), F.col("last").alias("to"), F.col("n").alias("m"))
    smaller = pieces.join(part, ["id", "at"]).where("from >= first and to <= last").select(
        "id",
        F.col("from").alias("first"),
        F.col("to").alias("last"),
        "at",
        F.col("m").alias("n"),
        F.expr(f"substring(piece, int(from - first + 1), int(to - from + {length}))").alias("piece"),
    )
    single, _ = _refine(shorter_runs(smaller, single_bytes, length, 1))
    spans = repeated.union(parts).union(single)
    removed = spans.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                gone = np.zeros(len(data), bool)
                if spans.is_valid:
                    first, last = (np.asarray(x) for x in spans.values.flatten())
                    gone = covered(first, last, length, len(data))
                starts = int((gone[1:] & ~gone[:-1]).sum()) + int(gone[:1].sum())
                rows.append((data[~gone].tobytes(), len(data), int(gone.sum()), starts))
            kept, size, n, stretches = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (size, n, stretches))],
                names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.join(removed, "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(cut, f"id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")
        .withColumnRenamed("id", id_column)
    )
