"""Aligning the tokens of two tokenizers.

A byte-level BPE (A) and a SentencePiece model (B) cut the same text into
different tokens. Where tokens of both end at the same byte, the text falls
into groups: the smallest stretches that both spell with whole tokens. Tokens
of one group are linked, and counting over a corpus in how many documents two
ids are linked gives a dictionary between the vocabularies.

Texts are tokenised whole. All tokens of some documents are then aligned at
once, by the bytes at which they end."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.llm.token_store import BYTE_CHARACTERS
from flightdeck.sources.tables import new_work_dir

# Groups with up to this many links have them listed one by one.
SMALL_GROUP = 64
# Documents are aligned together up to this many, or until they have so many characters.
TOGETHER = 128
CHARACTERS = 1 << 18
# Ids of A stand above this many bits of a linked pair, ids of B below.
ID_BITS = 32
# Linked pairs that are sent to every task, at most: the most common ones.
COMMON_PAIRS = 200_000
# How byte-level vocabularies split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(tokenizer_file: str) -> dict[bytes, int]:
    """The bytes and ids of a byte-level BPE in a tokenizers file.

    Raises ValueError unless ids follow the order of merges and texts are split
    the usual way, since tokens could not be found by their bytes otherwise."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = json.load(file)
    model, split = settings["model"], settings["pre_tokenizer"] or {}
    spelling = {chr(c): b for b in range(256) for c in [BYTE_CHARACTERS.get(b, b)]}
    added = {t["content"] for t in settings["added_tokens"]}
    ids = {token: i for token, i in model["vocab"].items() if token not in added}
    merged = [ids.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in model["merges"]]
    usual = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if None in merged or merged != sorted(merged) or not usual or settings["normalizer"] or not set("".join(ids)) <= set(spelling):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE")
    return {bytes(spelling[c] for c in token): i for token, i in ids.items()}


class Aligner:
    """Tokenises texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_level_file: str, pieces_file: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        vocabulary = byte_vocabulary(byte_level_file)
        self._a = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self._b = SentencePieceProcessor(model_file=pieces_file)
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = token
        self._bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        ]
        self._lengths = [np.array([len(t) for t in tokens]) for tokens in (self._bytes_a, self._bytes_b)]
        # Each id as text, with what follows it inside its group and at the end of its side: A's ids, then B's.
        self._written = [f"{i}{mark}" for n, end in zip(map(len, self._lengths), "|;", strict=True) for i in range(n) for mark in ("," + end)]

    def tokenise(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for a space and the text; none if the
        text is empty or the ids do not spell it exactly."""
        if not text:
            return [], []
        spelled = b" " + text.encode()
        a, b = self._a.encode_ordinary(" " + text), self._b.encode(text, num_threads=1)
        # A byte-level BPE keeps every byte; the other can change characters.
        return (a, b) if b"".join(map(self._bytes_b.__getitem__, b)) == spelled else ([], [])

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """Each text's number of tokens of A and of B, its number of groups, the
        groups as text, the pairs of ids that are linked, and how often."""
        tokens = list(zip(*[self.tokenise(t or "") for t in texts], strict=True))
        ids = [np.fromiter(chain.from_iterable(x), np.int64) for x in tokens]
        bounds = [np.cumsum([0, *map(len, x)]) for x in tokens]
        ends = [np.cumsum(lengths[x]) for lengths, x in zip(self._lengths, ids, strict=True)]
        # Tokens of both spell the same bytes, so a text's last ones end together too.
        last = [np.isin(x, y, assume_unique=True, kind="table") if len(x) else np.zeros(0, bool) for x, y in (ends, ends[::-1])]
        # Group g has the tokens first[g]:first[g + 1] of each side.
        first = [np.append(0, np.flatnonzero(x) + 1) for x in last]
        sizes = [np.diff(x) for x in first]
        groups = [np.searchsorted(f, b) for f, b in zip(first, bounds, strict=True)][0]
        group_of = [np.repeat(np.arange(len(n)), n) for n in sizes]

        # In writing, a group's ids of A stand before its ids of B.
        marked = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        marked[np.arange(len(ids[0])) + first[1][group_of[0]]] = 2 * ids[0] + last[0]
        marked[np.arange(len(ids[1])) + first[0][group_of[1] + 1]] = 2 * (ids[1] + len(self._lengths[0])) + last[1]

        # Each token of A in a small group meets all of the group's tokens of B.
        small = sizes[0] * sizes[1] <= SMALL_GROUP
        met = np.where(small, sizes[1], 0)[group_of[0]]
        until = np.append(0, np.cumsum(met))
        partner = np.arange(until[-1]) + np.repeat(first[1][group_of[0]] - until[:-1], met)
        pairs = np.repeat(ids[0] << ID_BITS, met) | ids[1][partner]
        large = np.flatnonzero(~small)

        for row in range(len(texts)):
            (a, to_a), (b, to_b), (group, to_group) = (x[row : row + 2].tolist() for x in (*bounds, groups))
            written = "".join(map(self._written.__getitem__, marked[a + b : to_a + to_b].tolist()))[:-1]
            linked, times = np.unique(pairs[until[a] : until[to_a]], return_counts=True)
            own = large[np.searchsorted(large, group) : np.searchsorted(large, to_group)]
            if len(own):
                more = [self._large_group(*(x[f[g] : f[g + 1]] for x, f in zip(ids, first, strict=True))) for g in own]
                linked, times = map(np.concatenate, zip((linked, times), *more, strict=True))
                linked, place = np.unique(linked, return_inverse=True)
                times, some = np.zeros(len(linked), np.int64), times
                np.add.at(times, place, some)
            yield to_a - a, to_b - b, to_group - group, written, linked, times

    @staticmethod
    def _large_group(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of a group that repeats its ids, and how often each is linked."""
        (a, times_a), (b, times_b) = (np.unique(x, return_counts=True) for x in (a, b))
        return (a[:, None] << ID_BITS | b).ravel(), (times_a[:, None] * times_b).ravel()


@lru_cache(maxsize=1)
def _aligner(byte_level_file: str, pieces_file: str) -> Aligner:
    """The worker process's aligner, which serves all its tasks."""
    return Aligner(byte_level_file, pieces_file)


def align_tokens(
    docs: DataFrame, byte_level_file: str, pieces_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's alignment: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``groups``, and ``links``, the linked pairs of ids with their number.

    ``groups`` has the ids of A and B in order, as in ``a1,a2|b1;a3|b2,b3``.
    Special tokens in a text are plain text. Null and empty texts, and texts
    that a tokenizer changes, have no tokens and no groups. Ids may be null or
    repeated, and other columns are left out. Both files must be readable on
    every executor."""
    kind = docs.schema[id_column].dataType.simpleString()
    link = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, pieces_file)
        for batch in batches:
            start = 0
            while start < len(batch):
                texts, size = [], 0
                for text in batch.column("text").slice(start, TOGETHER):
                    texts.append(text.as_py())
                    size += len(texts[-1] or "")
                    if size >= CHARACTERS:
                        break
                n_a, n_b, n_groups, groups, linked, times = zip(*aligner.align(texts), strict=True)
                ends = np.cumsum([0, *map(len, linked)])
                pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (linked, times)], fields=list(link.value_type))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(start, len(texts)),
                        *[pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)],
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs),
                    ],
                    names=[id_column, "n_a", "n_b", "n_groups", "groups", "links"],
                )
                start += len(texts)

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        align,
        f"`{id_column}` {kind}, n_a long, n_b long, n_groups long, groups string, "
        "links array<struct<pair: long, times: long>>",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """The dictionary that alignments give: for each linked pair of ids ``a``
    and ``b`` the number of ``documents`` that hold it, and whether no other
    partner of ``a`` has more (``best``)."""
    counts = aligned.select(F.inline("links")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    # An id of A has no more partners than B has ids.
    partners = Window.partitionBy("a")
    return counts.select(
        "pair",
        F.shiftright("pair", ID_BITS).cast("int").alias("a"),
        F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int").alias("b"),
        "documents",
    ).withColumn("best", F.col("documents") == F.max("documents").over(partners))


def link_agreement(aligned: DataFrame) -> DataFrame:
    """How well each document's links agree with the whole corpus: the columns
    of ``aligned`` but for ``links``, with ``n_links``, ``n_best`` (links to the
    best partner of their id of A) and ``count_sum`` (the sum of their pairs'
    numbers of documents).

    Alignments are written once to the checkpoint folder. Common pairs occur in
    nearly every document, so their counts go to every task; those of the others
    are joined, and none of these has more than a small part of all links."""
    spark = aligned.sparkSession
    folder = new_work_dir(spark, "alignments")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    count_links(rows).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs").select("pair", "documents", "best")
    held = pairs.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    # Pairs held by this many documents are at most COMMON_PAIRS.
    common = F.broadcast(pairs.where(F.col("documents") * COMMON_PAIRS >= held))
    rare = pairs.where(F.col("documents") * COMMON_PAIRS < held)
    links = rows.select("_row", F.inline("links"))
    counted = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))
    sums = counted.groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return rows.join(sums, "_row", "left").select(
        *[c for c in aligned.columns if c != "links"],
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")],
    )
