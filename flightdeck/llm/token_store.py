"""Token ids of a corpus in a compact binary format.

Documents are tokenised in ascending id order. Their ids are cut into blocks
of fixed size. Each block is transposed into byte planes (all lowest bytes,
then all second bytes, and so on), which puts similar bytes side by side, and
each plane is compressed with zstandard on its own.

A store is a Parquet dataset, so it can lie wherever Spark can write. Each row
is a chunk of whole documents: ``shard`` and ``first`` (the chunk's place among
the shard's ids), ``doc_id`` and ``n_ids`` of its documents, ``data`` (all
compressed planes), and the chunk index ``blocks``, which has each block's
number of ids and the length of each of its planes. A reader can take any
chunk, block or plane without the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PLANES = 4
# After so many characters of new words, a worker process forgets those that it has not met since the last time.
REMEMBERED = 1 << 21
# Texts encoded at a time.
TOGETHER = 256
# Words encoded at a time.
MERGED = 256
# Latin letters with up to three marks after them, or several such words, each on a line of its own.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ɏ]+[!#$%&*,.:;?]{0,3}"
PLAIN_WORDS = re.compile(f"(?<= ){_LETTERS}(?:\n{_LETTERS})*(?![^ ])")
# Byte-level vocabularies spell each byte as a character: visible ones of Latin-1 as themselves, the others from 256 on.
_HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
_SPELLING = np.array([BYTE_CHARACTERS.get(byte, byte) for byte in range(256)], "<u4")
SPACE = chr(BYTE_CHARACTERS[ord(" ")])


class Encoder:
    """Encodes texts with a byte-level BPE of the tokenizers library.

    Such a tokenizer never merges across a space that a word follows. So the
    ids of a text are those of its words, each with the space before it, and
    most words have been seen before. It also never merges letters with marks
    or a line break, so plain words go straight to the merge step, many at a
    time, and each begins at the next id that starts with a space."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._merges = Tokenizer(self._tokenizer.model)
        vocabulary = self._merges.get_vocab()
        self._after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self._after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._size = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _after_spaces(self, words: list[str]) -> list[bytes]:
        """The ids of any words, each with a space before it."""
        return self._encode([" " + w for w in words])

    def _merge(self, words: list[str]) -> list[bytes]:
        """The ids of plain words, each with a space before it."""
        data = np.frombuffer(f" {' '.join(words)}".encode(), np.uint8)
        text = _SPELLING[data].tobytes().decode("utf-32-le")
        ids = np.array(self._merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        bounds = [*(4 * np.flatnonzero(self._after_space[ids])).tolist(), 4 * len(ids)]
        found = ids.tobytes()
        return [found[a:b] for a, b in pairwise(bounds)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        parts = [re.split(r" (?=\S)", t) if re.search(r" \s", t) else t.split(" ") for t in texts]
        first = self._encode([p.pop(0) for p in parts])
        if self._size > REMEMBERED:
            self._older, self._known, self._size = self._known, {}, 0
        new = set(filterfalse(self._known.__contains__, chain.from_iterable(parts)))
        self._size += sum(map(len, new))
        again = set(filter(self._older.__contains__, new))
        self._known.update(zip(again, map(self._older.__getitem__, again), strict=True))
        new -= again
        plain = PLAIN_WORDS.findall(f" {' '.join(new)}")
        for words, encode in ((plain, self._merge), (list(new.difference(plain)), self._after_spaces)):
            for i in range(0, len(words), MERGED):
                some = words[i : i + MERGED]
                self._known.update(zip(some, encode(some), strict=True))
        return [a + b"".join(map(self._known.__getitem__, p)) for a, p in zip(first, parts, strict=True)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """The worker process's encoder, which keeps its words from task to task."""
    return Encoder(tokenizer_file)


def pack_ids(ids: np.ndarray) -> tuple[bytes, list[dict]]:
    """Compressed byte planes of each block of ids, and the chunk index."""
    pack = zstandard.ZstdCompressor(level=3)
    data, index = [], []
    for start in range(0, len(ids), BLOCK_IDS):
        block = ids[start : start + BLOCK_IDS].astype("<u4")
        planes = [pack.compress(p.tobytes()) for p in block.view(np.uint8).reshape(-1, PLANES).T]
        data += planes
        index.append({"n_ids": len(block), "plane_bytes": [len(p) for p in planes]})
    return b"".join(data), index


def unpack_ids(data: bytes, index: list[dict]) -> np.ndarray:
    """The ids that :func:`pack_ids` packed."""
    unpack = zstandard.ZstdDecompressor()
    blocks, at = [np.zeros(0, "<u4")], 0
    for block in index:
        planes = np.empty((block["n_ids"], PLANES), np.uint8)
        for i, size in enumerate(block["plane_bytes"]):
            planes[:, i] = np.frombuffer(unpack.decompress(data[at : at + size]), np.uint8)
            at += size
        blocks.append(planes.reshape(-1).view("<u4"))
    return np.concatenate(blocks)


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Tokenise whole texts, end each document with ``end_id`` and write the
    store to a new folder. A null text is empty. Documents that share an id
    are stored one after the other. Other columns are not stored.

    The tokenizer file must be readable on every executor."""
    kind = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    blocks = pa.list_(pa.struct([("n_ids", pa.int32()), ("plane_bytes", pa.list_(pa.int32()))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = _encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            begin, size, texts = 0, 0, []
            for i in range(len(batch)):
                if i % TOGETHER == 0:
                    encoded = encoder.encode([t or "" for t in batch.column("text").slice(i, TOGETHER).to_pylist()])
                texts.append(encoded[i % TOGETHER] + end)
                size += len(texts[-1]) // 4
                if size < CHUNK_IDS and i + 1 < len(batch):
                    continue
                data, index = pack_ids(np.frombuffer(b"".join(texts), "<u4"))
                ids = batch.column("id").slice(begin, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard], pa.int32()),
                        pa.array([first], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                        pa.array([index], blocks),
                        pa.array([data], pa.binary()),
                    ],
                    names=["shard", "first", "doc_id", "n_ids", "blocks", "data"],
                )
                first, begin, texts, size = first + size, i + 1, [], 0

    (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
        .mapInArrow(
            encode,
            f"shard int, first long, doc_id array<{kind}>, n_ids array<long>, "
            "blocks array<struct<n_ids: int, plane_bytes: array<int>>>, data binary",
        )
        .write.option("compression", "none")
        .parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The store's documents: ``doc_id``, ``start`` (the ids of all documents
    before it) and ``ids``, little-endian unsigned 32-bit integers."""
    chunks = spark.read.parquet(path)
    kind = chunks.schema["doc_id"].dataType.elementType.simpleString()
    lengths = chunks.groupBy("shard").agg(
        F.sum(F.aggregate("n_ids", F.lit(0).cast("long"), lambda a, b: a + b)).alias("length")
    )
    # One row for each shard, so that this window stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = lengths.select("shard", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                chunk = {name: batch.column(name)[row] for name in batch.schema.names}
                data = unpack_ids(chunk["data"].as_py(), chunk["blocks"].as_py()).tobytes()
                ends = np.cumsum(chunk["n_ids"].values.to_numpy())
                starts = ends - chunk["n_ids"].values.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        chunk["doc_id"].values,
                        pa.array(starts + chunk["first"].as_py() + chunk["base"].as_py()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return chunks.join(F.broadcast(shards), "shard").mapInArrow(decode, f"doc_id {kind}, start long, ids binary")
