"""Finding equal windows (fixed-length substrings) in a corpus, exactly.

A window is represented by an anchor: of the shorter grams inside it, the one
with the smallest hash. Equal windows have equal anchors at equal offsets, so
they always meet in the bucket of that anchor. Neighbouring windows mostly
share their anchor and form one run, which makes about one row for every
hundred positions instead of one for each.

Buckets are aggregated, never listed. Where all runs of a bucket have the
same text around the anchor, they share the same windows. Only the distinct
texts of the other buckets go on, cut into shorter runs by their offset to
the anchor, down to single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import Hashes, Texts, Units, first_minimum, mix, slices

UnitsOf = Callable[[Texts], Units]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def anchored_runs(texts: DataFrame, units_of: UnitsOf, window: int, gram: int) -> DataFrame:
    """Of texts (id, text), the runs of windows that share an anchor: ``id``,
    the ``first`` and ``last`` window's position, the anchor's position
    ``at``, its hash ``bucket`` and the hash ``around`` of the whole run.
    Positions count units from the text's start. Texts shorter than a window
    have no run."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                units = units_of(texts)
                n = len(units.hash) - window + 1
                if n <= 0:
                    continue
                hashes = Hashes(units.hash)
                starts = np.arange(n + window - gram)
                grams = hashes.of(starts, starts + gram)
                anchor = first_minimum(grams, window - gram + 1)
                row = units.rows()
                whole = np.flatnonzero(row[:n] == row[window - 1 :])
                if not len(whole):
                    continue
                anchor, row = anchor[whole], row[whole]
                new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(row, prepend=-1))
                first, last = whole[new], whole[np.append(new[1:], len(whole)) - 1]
                anchor, row = anchor[new], row[new]
                offset = units.bounds[row]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row + texts.first)),
                        pa.array(first - offset),
                        pa.array(last - offset),
                        pa.array(anchor - offset),
                        _long(grams[anchor]),
                        _long(mix(hashes.of(first, last + window) + (anchor - first).astype(np.uint64))),
                    ],
                    names=["id", "first", "last", "at", "bucket", "around"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        runs, f"id {kind}, first long, last long, at long, bucket long, around long"
    )


def cut_pieces(texts: DataFrame, runs: DataFrame, units_of: UnitsOf, window: int) -> DataFrame:
    """Add to runs (id, first, last, at, n) their ``piece`` of the text."""
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("runs")
            for texts in slices(batch.column("text")):
                units = units_of(texts)
                own = wanted.slice(texts.first, len(texts.starts))
                row = np.repeat(np.arange(len(own)), np.asarray(own.value_lengths()))
                first, last, at, n = own.flatten().flatten()
                begin = units.start[units.bounds[row] + np.asarray(first)]
                end = units.end[units.bounds[row] + np.asarray(last) + window - 1]
                data = texts.data.tobytes()
                pieces = [data[b:e] for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row + texts.first)), first, last, at, n, pa.array(pieces, pa.binary())],
                    names=["id", "first", "last", "at", "n", "piece"],
                )

    wanted = runs.groupBy("id").agg(F.collect_list(F.struct("first", "last", "at", "n")).alias("runs"))
    return texts.join(wanted, "id").select("id", "text", "runs").mapInArrow(
        cut, f"id {kind}, first long, last long, at long, n long, piece binary"
    )


def shorter_runs(pieces: DataFrame, units_of: UnitsOf, window: int, length: int) -> DataFrame:
    """Cut runs (id, first, last, at, n, piece) into runs of at most
    ``length`` windows, at the same offsets to the anchor everywhere. The new
    bucket is the text that all windows of such a part have in common."""
    kind = pieces.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last, at, n = (np.asarray(batch.column(c)) for c in ("first", "last", "at", "n"))
            for texts in slices(batch.column("piece")):
                units = units_of(texts)
                hashes = Hashes(units.hash)
                own = np.arange(texts.first, texts.first + len(texts.starts))
                least, most = (at[own] - last[own]) // length, (at[own] - first[own]) // length
                counts = most - least + 1
                row = np.repeat(own, counts)
                part = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts - least, counts)
                near = np.maximum(part * length, at[row] - last[row])
                far = np.minimum(part * length + length - 1, at[row] - first[row])
                base = units.bounds[row - texts.first] - first[row]
                begin, end = at[row] - far, at[row] - near
                common = hashes.of(
                    base + at[row] - part * length, base + at[row] - (part + 1) * length + 1 + window
                )
                around = hashes.of(base + begin, base + end + window)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(row)),
                        pa.array(begin),
                        pa.array(end),
                        pa.array(at[row]),
                        pa.array(n[row]),
                        _long(mix(common + part.astype(np.uint64))),
                        _long(mix(around + (near * (1 << 20) + far).astype(np.uint64))),
                    ],
                    names=["id", "first", "last", "at", "n", "bucket", "around"],
                )

    return pieces.mapInArrow(
        cut, f"id {kind}, first long, last long, at long, n long, bucket long, around long"
    )


def covered(first: np.ndarray, last: np.ndarray, window: int, size: int) -> np.ndarray:
    """Which of a text's ``size`` units lie in a window that starts between
    any pair of positions."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + window, -1)
    return np.cumsum(edges[:-1]) > 0
