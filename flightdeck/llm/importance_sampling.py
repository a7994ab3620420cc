"""Drawing documents that resemble a target, by importance resampling.

A text's features are its runs of one to three words, hashed into a fixed
number of buckets. A bucket's gain is the logarithm of how much more common it
is in the target than in the corpus, and a document's weight is the sum over
its features. Gumbel noise added to the weights makes the highest scores a
draw without replacement, in which a document's chance follows its weight.

The lowest score to draw is found without sorting the corpus. A quantile sketch
gives a bracket around it, exact counts above and inside show whether it lies
there, and only the bracket is sorted."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.numbering import number_rows
from flightdeck.sources.tables import checkpoint_root

N_BUCKETS = 10_000
LONGEST_RUN = 3
# Scores are whole thousandths.
SCALE = 1000
# Bytes of a text whose words are held at a time.
PIECE = 1 << 20
# How far, as a share of all rows, the first bracket reaches to each side.
BRACKET = 0.002

# Letters of ASCII in lower case, digits and whatever is not ASCII belong to words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def hashed_features(text: str | None, n_buckets: int = N_BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words and the buckets of all features of a text, piece by
    piece. A run's bucket is the CRC-32 of its words, joined by a space."""
    data = (text or "").encode().translate(WORD_BYTES)
    before: list[bytes] = []
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        new = data[at:end].split()
        words = before + new
        spaced = [b" " + w for w in words]
        runs, found = list(map(crc32, words)), []
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:
                # A run's checksum continues that of the run without its last word.
                runs = list(map(crc32, spaced[length - 1 :], runs))
            found += runs[max(len(before) - length + 1, 0) :]
        yield len(new), np.array(found, np.int64) % n_buckets
        before, at = words[1 - LONGEST_RUN :], end


def count_features(docs: DataFrame, text_column: str = "text", n_buckets: int = N_BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one
    number for each bucket, whatever the size of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, buckets in hashed_features(text.as_py(), n_buckets):
                    counts += np.bincount(buckets, minlength=n_buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(n_buckets), "features": counts})

    parts = docs.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, features long")
    totals = np.zeros(n_buckets, np.int64)
    for bucket, features in parts.groupBy("bucket").agg(F.sum("features")).collect():
        totals[bucket] = features
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain, with one feature added to every bucket of both sides."""
    all_corpus, all_target, n = float(corpus.sum()), float(target.sum()), float(len(corpus))
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
            for s, t in zip(corpus.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(name: str, seed: int) -> int:
    """Gumbel noise that depends on a document's id and the seed alone."""
    h = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / 2**32)))


def score_documents(
    docs: DataFrame, gains: np.ndarray, seed: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's id, ``n_words``, ``n_features``, ``weight`` and ``score``."""
    kind = docs.schema[id_column].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for name, text in zip(batch.column("name"), batch.column("text"), strict=True):
                n_words = n_features = weight = 0
                for words, buckets in hashed_features(text.as_py(), len(gains)):
                    n_words += words
                    n_features += len(buckets)
                    weight += int(gains[buckets].sum())
                found.append((n_words, n_features, weight, weight + noise(name.as_py() or "", seed)))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c) for c in columns]],
                names=[id_column, "n_words", "n_features", "weight", "score"],
            )

    named = docs.select(
        F.col(id_column).alias("id"), F.col(id_column).cast("string").alias("name"), F.col(text_column).alias("text")
    )
    return named.mapInArrow(score, f"`{id_column}` {kind}, n_words long, n_features long, weight long, score long")


def bracket(scores: DataFrame, total: int, k: int) -> tuple[int, int, int]:
    """Two scores that the ``k``-th highest lies between, or on, and the number
    of rows above both.

    The sketch's error is only expected, so exact counts validate the bracket,
    and it is widened until they do. At its widest it holds all rows."""
    reach = BRACKET
    while True:
        ends = [max(0.0, 1 - k / total - reach), min(1.0, 1 - k / total + reach)]
        low, high = scores.approxQuantile("score", ends, min(reach / 2, 0.01))
        above, inside = scores.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < k <= above + inside:
            return int(low), int(high), above
        reach *= 4


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words,
    those that resemble the texts of ``target`` most likely.

    Returns every document's id, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3 and so on by score, null if not drawn.
    Ties go to the smaller id, null last. A null or empty text has no features
    and weight 0, and a null id gets the noise of an empty one. Documents that
    share an id are separate documents with the same noise. If ``target`` is
    empty, or has no words, the weights only favour features that are rare in
    the corpus. Other columns are left out; join by id to get the texts."""
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(count_features(docs, text_column), count_features(target, text_column))
    scored = score_documents(docs, gains, seed, id_column, text_column).checkpoint()
    long_enough = scored.where(F.col("n_words") >= min_words)
    total = long_enough.count()
    k = percent * total // 100
    if k == 0:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    order = [F.desc("score"), F.asc_nulls_last(id_column), F.asc("n_features"), F.asc("n_words")]
    low, high, above = bracket(long_enough, total, k)
    last = number_rows(long_enough.where(F.col("score").between(low, high)), order).where(F.col("number") == k - above - 1).first()
    tied = F.lit(True) if last[id_column] is None else F.coalesce(F.col(id_column) <= F.lit(last[id_column]), F.lit(False))
    reaches = (F.col("n_words") >= min_words) & (
        (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & tied)
    )
    drawn = number_rows(scored.where(reaches), order).select(
        *scored.columns, F.when(F.col("number") < k, F.col("number") + 1).alias("rank")
    )
    return drawn.unionByName(scored.where(~reaches).withColumn("rank", F.lit(None).cast("long")))
