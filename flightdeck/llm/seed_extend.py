"""Removing passages that an earlier document already has, by seed and extend.

Every window of words has a winnowed anchor, the seed. Documents are joined
on their seeds: each seed is looked up in the earliest document that holds
it. The match is then extended to both sides, over all windows that share the
seed. If the words there are the same, the match is complete. Where documents
with the same seed differ around it, each possible extension to the left and
right is looked up by its words. Overlapping matches make up the maximal
repeats, none shorter than a window.

A seed's documents are never paired with each other, so a passage that is in
a million of them costs one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import slices, words
from flightdeck.llm.windows import anchored_runs, covered, cut_pieces, shorter_runs
from flightdeck.sources.tables import checkpoint_root


def _extend(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs (id, first, last) whose windows all are in a document with a
    smaller id, and those (id, first, last, at, n) for which that is open."""
    seeds = (
        runs.groupBy("bucket")
        .agg(
            F.min("id").alias("earliest"),
            F.max("id").alias("latest"),
            F.min("around").alias("low"),
            F.max("around").alias("high"),
        )
        .where("earliest < latest")
        .select("bucket", "earliest", (F.col("low") == F.col("high")).alias("same"))
    )
    matched = runs.join(seeds, "bucket").checkpoint()
    differ = matched.where("not same").drop("same", "earliest")
    around = differ.groupBy("bucket", "around").agg(F.min("id").alias("earliest"))
    compared = differ.join(around, ["bucket", "around"])
    repeated = matched.where("same and id > earliest").select("id", "first", "last")
    return (
        repeated.union(compared.where("id > earliest").select("id", "first", "last")),
        compared.where("id = earliest").select("id", "first", "last", "at", F.lit(1).cast("long").alias("n")),
    )


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50
) -> DataFrame:
    """Remove every word covered by a passage of ``length`` words that also
    starts in a document with a smaller id. The first document to hold a
    passage keeps it, repeats within it included. Passages are judged on the
    texts as given; words are compared unchanged and end at ASCII white space.

    Returns the id, ``text`` (the kept words joined by single spaces),
    ``n_words`` before and ``n_removed``. A null text has no words. Ids must
    be unique and not null. Other columns are not returned."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    repeated, unclear = _extend(anchored_runs(texts, words, length, max(length // 2, 1)))
    pieces = cut_pieces(texts, unclear, words, length)
    single, _ = _extend(shorter_runs(pieces, words, length, 1))
    removed = (
        repeated.union(single).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, size, gone = [], [], []
            for texts in slices(batch.column("text")):
                own = words(texts)
                data = texts.data.tobytes()
                for row, spans in enumerate(batch.column("spans").slice(texts.first, len(texts.starts))):
                    begin, end = own.bounds[row], own.bounds[row + 1]
                    drop = np.zeros(end - begin, bool)
                    if spans.is_valid:
                        first, last = (np.asarray(x) for x in spans.values.flatten())
                        drop = covered(first, last, length, end - begin)
                    size.append(len(drop))
                    gone.append(int(drop.sum()))
                    stay = np.flatnonzero(~drop) + begin
                    kept.append(
                        b" ".join(
                            data[b:e]
                            for b, e in zip(own.start[stay].tolist(), own.end[stay].tolist(), strict=True)
                        )
                    )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(size, pa.int64()),
                    pa.array(gone, pa.int64()),
                ],
                names=["id", "text", "n_words", "n_removed"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return (
        texts.join(removed, "id", "left")
        .select("id", "text", "spans")
        .mapInArrow(cut, f"id {kind}, text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_column)
    )
