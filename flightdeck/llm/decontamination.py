"""Finding benchmark items in training documents.

The items are indexed with BM25 weights, long ones in parts that fit into a
passage, and every passage of every document is a query against them. A part's
weights are divided by the score that it gives itself, so a score is the share
of the part that a passage contains, and all parts above one threshold are
retrieved.

Most passages are settled by upper bounds, as in block-max WAND: first the sum
of each term's largest weight anywhere, then of its largest weight in each
block of parts. Only parts in the blocks that remain are scored. The item of a
retrieved part is then verified: where the whole item would lie around the
passages, the document must have most word n-grams of its question and of its
answer. Punctuation at the ends of words does not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.text_arrays import Hashes, Units, slices, words

# Parts of items in one index, which every task holds; more are looked up in several passes.
INDEXED_PARTS = 20_000
BLOCK_PARTS = 16
PASSAGE = 128
# Passages start so many words apart. A part of an item has no more, so one passage holds all of it.
STEP = 64
K1, B = 1.2, 0.75
# Scores that a task holds at a time.
SCORES = 1 << 20


class Index(NamedTuple):
    """``terms`` are sorted hashes. The postings ``starts[t]:starts[t + 1]``
    of a term have its largest ``weight`` in a ``block``, and the
    ``part`` postings its weight in each part. ``parts`` has each part's item
    and how many of the item's words come before and after it. ``items`` has
    each item's id and the words of its question and answer."""

    terms: np.ndarray
    best: np.ndarray
    starts: np.ndarray
    block: np.ndarray
    weight: np.ndarray
    part_starts: np.ndarray
    part: np.ndarray
    part_weight: np.ndarray
    parts: list[tuple[int, int, int]]
    items: list[tuple[int, np.ndarray, np.ndarray]]


def _words(texts: list[str]) -> list[np.ndarray]:
    """The hashes of each text's words in lower case."""
    found = []
    for part in slices(pc.utf8_lower(pa.array(texts, pa.string()))):
        own = words(part, bare=True)
        found += [own.hash[a:b] for a, b in zip(own.bounds[:-1], own.bounds[1:], strict=True)]
    return found


def _overlap(side: np.ndarray, own: np.ndarray, n: int) -> float:
    """The share of the n-grams of a question or answer that a sequence of
    words has. Short ones have shorter n-grams, so that one changed word never
    takes most of them. Single words must stand together."""
    n = min(max(len(side) // n, 1), n)
    if n > 1:
        wanted, held = (Hashes(x).of(at := np.arange(max(len(x) - n + 1, 0)), at + n) for x in (side, own))
        return float(np.isin(np.unique(wanted), held).mean())
    terms, width = np.unique(side), min(len(side) + 2, len(own))
    before = np.zeros((len(terms), len(own) + 1), np.int64)
    np.cumsum(terms[:, None] == own, axis=1, out=before[:, 1:])
    return float((before[:, width:] > before[:, : before.shape[1] - width]).mean(0).max())


def _sides(text: str) -> tuple[str, str]:
    """An item's question and answer, which is its last line or sentence. Both
    have letters or digits; an item without two such parts is both in one."""
    for end in reversed([m.end() for m in re.finditer(r"(?<=[.?!])\s+|\n", text)]):
        if re.search(r"\w", text[end:]) and re.search(r"\w", text[:end]):
            return text[:end], text[end:]
    return text, text


def build_index(items: list[tuple[int, str]]) -> Index:
    """Index (id, text) items."""
    wholes, questions, answers = map(_words, zip(*((t, *_sides(t)) for _, t in items), strict=True)) if items else ([], [], [])
    texts, parts = [], []
    for place, whole in enumerate(wholes):
        before = 0
        for text in np.array_split(whole, -(-len(whole) // STEP)):
            texts.append(text)
            parts.append((place, before, len(whole) - before - len(text)))
            before += len(text)
    length = sum(map(len, texts)) / max(len(texts), 1)
    counted = [np.unique(t, return_counts=True) for t in texts]
    terms, df = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in counted)]), return_counts=True)
    rarity = np.log(1 + (len(texts) - df + 0.5) / (df + 0.5))
    postings, exact = {}, [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for place, ((own, n), text) in enumerate(zip(counted, texts, strict=True)):
        at = np.searchsorted(terms, own)
        weight = rarity[at] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(text) / length))
        weight /= weight.sum()
        exact.append((at, np.full(len(at), place), weight))
        for t, w in zip(at.tolist(), weight.tolist(), strict=True):
            key = (t, place // BLOCK_PARTS)
            postings[key] = max(postings.get(key, 0.0), w)
    keys = sorted(postings)
    weight = np.array([postings[k] for k in keys])
    term = np.array([t for t, _ in keys], np.int64)
    best = np.zeros(len(terms))
    np.maximum.at(best, term, weight)
    part_term, part, part_weight = map(np.concatenate, zip(*exact, strict=True))
    order = np.argsort(part_term, kind="stable")
    every = np.arange(len(terms) + 1)
    return Index(
        terms, best,
        np.searchsorted(term, every), np.array([b for _, b in keys], np.int64), weight,
        np.searchsorted(part_term[order], every), part[order], part_weight[order], parts,
        [(i, q, a) for (i, _), q, a in zip(items, questions, answers, strict=True)],
    )


def _sums(starts, groups, weights, passage, term, shape) -> np.ndarray:
    """For each passage and group, the sum of the weights that its terms have there."""
    n = starts[term + 1] - starts[term]
    at = np.arange(n.sum()) + np.repeat(starts[term] - np.cumsum(n) + n, n)
    return np.bincount(np.repeat(passage, n) * shape[1] + groups[at], weights[at], shape[0] * shape[1]).reshape(shape)


def _retrieve(index: Index, own: Units, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, first word, last word, part, score) of all passages and parts above the threshold."""
    place = np.minimum(np.searchsorted(index.terms, own.hash), len(index.terms) - 1)
    known = index.terms[place] == own.hash
    bound = np.append(0.0, np.cumsum(np.where(known, index.best[place], 0.0)))
    passages = -(-np.maximum(np.diff(own.bounds) - (PASSAGE - STEP), 1) // STEP)
    row = np.repeat(np.arange(len(passages)), passages)
    begin = own.bounds[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages))
    end = np.minimum(begin + PASSAGE, own.bounds[row + 1])
    least = threshold - 1e-9
    left = np.flatnonzero(bound[end] - bound[begin] >= least)
    blocks = -(-len(index.parts) // BLOCK_PARTS)
    together = max(SCORES // len(index.parts), 1)
    for start in range(0, len(left), together):
        some = left[start : start + together]
        length = end[some] - begin[some]
        word = np.arange(length.sum()) + np.repeat(begin[some] - np.cumsum(length) + length, length)
        pairs = np.repeat(np.arange(len(some)), length) * len(index.terms) + place[word]
        passage, term = np.divmod(np.unique(pairs[known[word]]), len(index.terms))
        reach = _sums(index.starts, index.block, index.weight, passage, term, (len(some), blocks))
        open_ = (reach >= least).any(1)[passage]
        scores = _sums(
            index.part_starts, index.part, index.part_weight, passage[open_], term[open_], (len(some), len(index.parts))
        )
        for i, part in np.argwhere(scores >= least).tolist():
            yield int(row[some[i]]), int(begin[some[i]]), int(end[some[i]]), part, float(scores[i, part])


def _places(index: Index, own: Units, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
    """(text, first word, last word, item, score) of all places that may hold an
    item. Passages with parts of one item make one place if they meet."""
    found = []
    for row, a, b, part, score in _retrieve(index, own, threshold):
        item, before, after = index.parts[part]
        a, b = max(a - STEP - before, own.bounds[row]), min(b + STEP + after, own.bounds[row + 1])
        found.append((row, item, int(a), int(b), score))
    found.sort()
    while found:
        row, item, a, b, score = found.pop()
        while found and found[-1][:2] == (row, item) and found[-1][3] >= a:
            _, _, a, end, other = found.pop()
            b, score = max(b, end), max(score, other)
        yield row, a, b, item, score


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    threshold: float = 0.6,
    overlap: float = 0.6,
    n_words: int = 5,
) -> DataFrame:
    """The benchmark items that each document contains: the document's id, the
    item's id, ``score`` (the largest share of the item, or of one part of a
    long item, in a passage), and the ``question_overlap`` and
    ``answer_overlap``, the shares of their n-grams where the item lies, with
    half a passage around it. Both are at least ``overlap``. The n-grams have
    ``n_words`` words, or a ``n_words``-th of a shorter question's or answer's.

    Documents without an item are not returned. Null and blank texts and items
    match nothing. Items of one text are all found. Rows that share an id count
    as documents of their own."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_id_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).where(
        F.col("text").rlike(r"[^ \t-\r]")
    )
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, item long, score double, question_overlap double, answer_overlap double"
    parts = F.ceil(F.regexp_count("text", F.lit(r"[^ \t-\r]+")) / STEP)
    passes = max(-(-(items.agg(F.sum(parts)).first()[0] or 0) // INDEXED_PARTS), 1)
    found = []
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        index = build_index([(r.item, r.text) for r in part.collect()])
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows: dict[tuple[int, int], tuple] = {}
                for part in slices(pc.utf8_lower(batch.column("text"))) if index.items else ():
                    own = words(part, bare=True)
                    for row, a, b, item, score in _places(index, own, threshold):
                        name, *sides = index.items[item]
                        question, answer = (_overlap(s, own.hash[a:b], n_words) for s in sides)
                        if min(question, answer) >= overlap:
                            key = (part.first + row, item)
                            rows[key] = max(rows.get(key, (name, 0.0)), (name, score, question, answer))
                at = pa.array([r for r, _ in rows], pa.int64())
                columns = list(zip(*rows.values(), strict=True)) or [[]] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(at), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.float64()) for c in columns[1:])],
                    names=["id", "item", "score", "question_overlap", "answer_overlap"],
                )

        found.append(texts.mapInArrow(search, schema))
    return reduce(DataFrame.union, found).withColumnsRenamed({"id": id_column, "item": item_id_column})
