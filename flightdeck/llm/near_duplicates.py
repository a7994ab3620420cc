"""Near-duplicate documents: an exact Jaccard join on word n-grams.

A document is the set of its shingles, runs of a few words, as 64-bit
hashes. Two documents are linked when their sets are similar enough. Sets go
by a signature, so documents with equal sets count as one.

Shingles are computed again from the texts wherever they are needed, as
hashing is much cheaper than moving all hashes between machines.

The join filters by prefixes with an adaptive number of matches. Sets are
ordered by how common a shingle is, rare ones first. If two of them are
similar, then their prefixes share a shingle, and prefixes with ``m - 1`` more
shingles share ``m``. Longer prefixes cost more to compare but let through far
fewer false candidates, so prefixes grow with the number of candidates that a
document is estimated to have, and only pairs with that many shared shingles
are verified on the whole sets.

Documents that share a shingle of their prefixes are in one bucket. Small
buckets are compared pair by pair. In a large one, as a big group of copies
makes, all documents are first compared with one of them, the hub. Those
linked to it need no further comparison with each other, as only components
are asked for. Those that are not, documents just below the threshold as a
rule, are compared with the bucket in blocks of bounded size, and each block
returns no more links than it has documents.

Before any whole set is moved, each pair is tested on two sketches, of about a
bit or two for each shingle. A bit tells whether an odd number of the set's
shingles fall on it, so two sketches differ in no more bits than the sets have
shingles that only one of them holds. Too many different bits rule a pair out
for sure. The halves of a sketch, combined by exclusive or, are the set's
sketch of half the size, so sets of different sizes can be compared.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightdeck.llm.components import components
from flightdeck.llm.text_arrays import Hashes, slices, words
from flightdeck.sources.tables import checkpoint_root, new_work_dir

# A prefix can be lengthened by one shingle in so many.
EXTENSION = 20
# Documents in a bucket that are still compared pair by pair.
SMALL_BUCKET = 16
# Documents in a block of a larger one.
BLOCK = 1024
# Bits of a shingle that name its bucket. Shingles that agree in them by chance only add pairs to compare.
BUCKET_BITS = 40
# So many of the most common shingles are known to all tasks and come last in
# every set. This only makes prefixes selective; results don't depend on it.
COMMON_SHINGLES = 1 << 16
# Size of the filter for sets that are compared, in bits. Sets that pass it by chance are not used.
FILTER_BITS = 1 << 23
# Size of the smallest sketches. Sizes are powers of two.
SKETCH_BITS = 512


def _hashed(batch: pa.RecordBatch, n_words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted distinct shingles of each text, slice by slice."""
    for texts in slices(batch.column("text")):
        own = words(texts, lower_case=True)
        at = np.arange(len(own.hash))
        end = np.minimum(at + n_words, own.bounds[1:][own.rows()])
        shingles = Hashes(own.hash).of(at, end).view(np.int64)
        found = []
        for begin, stop in zip(own.bounds[:-1].tolist(), own.bounds[1:].tolist(), strict=True):
            found.append(np.unique(shingles[begin : max(stop - n_words + 1, min(begin + 1, stop))]))
        yield texts.first, found


def _common_shingles(texts: DataFrame, n_words: int) -> np.ndarray:
    """The most common shingles, the least common of them first. Each batch
    reports what it has at least twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.concatenate(sets) for _, sets in _hashed(batch, n_words)]
            every = np.concatenate([np.zeros(0, np.int64), *found])
            del found
            every.sort()
            # Few shingles come again, so only those are copied.
            shingles, again = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(again + 1)], names=["shingle", "n"])

    top = (
        texts.mapInArrow(count, "shingle long, n long")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= SMALL_BUCKET)
        .orderBy(F.desc("n"), "shingle")
        .limit(COMMON_SHINGLES)
        .select("shingle")
    )
    return np.array([r.shingle for r in top.collect()], np.int64)[::-1]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the number of shingles that fall on each bit."""
    size = max(SKETCH_BITS, 1 << len(shingles).bit_length())
    odd = np.bincount(shingles & (size - 1), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _rare_first(common: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Puts the common shingles of a set last, the most common at the end."""
    order = np.argsort(common)
    ranked = common[order]

    def arrange(shingles: np.ndarray) -> np.ndarray:
        if not len(ranked):
            return shingles
        place = np.minimum(np.searchsorted(ranked, shingles), len(ranked) - 1)
        rank = np.where(ranked[place] == shingles, order[place], -1)
        return shingles[np.argsort(rank, kind="stable")]

    return arrange


def _shingle_sets(
    texts: DataFrame, n_words: int, keep: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray | None = None
) -> DataFrame:
    """Of texts (id, text) the ``signature`` of the set of shingles, the number
    ``n`` of them, and as ``kept`` what ``keep`` makes of the set. With a
    filter ``wanted``, only sets that pass it, and once in each task."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, found in _hashed(batch, n_words):
                rows, signatures, kept = [], [], []
                for row, shingles in enumerate(found):
                    signature = int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True)
                    if wanted is not None:
                        slot = signature % FILTER_BITS
                        if signature in seen or not wanted[slot // 8] >> slot % 8 & 1:
                            continue
                        seen.add(signature)
                    kept.append(keep(shingles))
                    rows.append(row)
                    signatures.append(signature)
                lengths = np.cumsum([0, *map(len, kept)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array([first + r for r in rows], pa.int64())),
                        pa.array(signatures, pa.int64()),
                        pa.array([len(found[r]) for r in rows], pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(lengths, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *kept]))
                        ),
                    ],
                    names=["id", "signature", "n", "kept"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sets, f"id {kind}, signature long, n long, kept array<long>")


def _filter(signatures: DataFrame) -> np.ndarray:
    """A filter of fixed size that lets all given signatures pass."""
    slot = F.pmod("signature", F.lit(FILTER_BITS)) + 1
    parts = (
        signatures.groupBy(F.bitmap_bucket_number(slot).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part.bits, np.uint8)
        wanted[(part.part - 1) * len(bits) :][: len(bits)] = bits
    return wanted


def _by_signature(sets: DataFrame) -> DataFrame:
    """One row (id, n, shingles) for each signature, written in buckets of the
    signature. Later joins on it then leave these rows where they are."""
    spark = sets.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_work_dir(spark, "shingle-sets")
    table = f"shingle_sets_{uuid.uuid4().hex}"
    (
        sets.repartition(buckets, "signature")
        .groupBy("signature")
        .agg(F.first("n").alias("n"), F.first("kept").alias("shingles"))
        .withColumnRenamed("signature", "id")
        .write.bucketBy(buckets, "id")
        .sortBy("id")
        .saveAsTable(table, path=path)
    )
    whole = spark.table(table)
    # The files stay; only the name was needed, as Spark keeps buckets of named tables alone.
    spark.sql(f"DROP TABLE {table}")
    return whole


def _block_candidates(percent: int):
    """Compares the sketches of two blocks of documents (hub, i, j, id, n,
    sketch) and returns those of either side that may have a link to the other."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own, n = right["id"].to_numpy(), right["n"].to_numpy()
        some, partners = np.zeros(len(left), bool), np.zeros(len(right), bool)
        # The right side's sketches by their size in words, with each also at half its size.
        sketches = [np.asarray(x.values).view(np.uint64) for x in right["sketch"]]
        words = np.array([len(x) for x in sketches], np.int64)
        by_size = {}
        for size in np.unique(words).tolist():
            rows = np.flatnonzero(words == size)
            bits = np.stack([sketches[row] for row in rows])
            by_size[size] = rows, {size: bits, size // 2: bits[:, : size // 2] ^ bits[:, size // 2 :]}
        for row, (name, size, sketch) in enumerate(zip(left["id"].to_pylist(), left["n"].to_pylist(), left["sketch"], strict=True)):
            near = (np.minimum(n, size) * 100 >= np.maximum(n, size) * percent) & (own != name)
            bits = np.asarray(sketch.values).view(np.uint64)
            half = len(bits) // 2
            for own_bits, right_size in ((bits, len(bits)), (bits, 2 * len(bits)), (bits[:half] ^ bits[half:], half)):
                if right_size in by_size:
                    rows, others = by_size[right_size]
                    differ = np.bitwise_count(others[len(own_bits)] ^ own_bits).sum(axis=1, dtype=np.int64)
                    near[rows] &= differ * (100 + percent) <= (n[rows] + size) * (100 - percent)
            some[row] = near.any()
            partners |= near
        found = [
            x.select(["hub", "i", "j", "id"]).filter(pa.array(keep)).append_column("side", pa.array([side] * keep.sum(), pa.int32()))
            for side, (x, keep) in enumerate(((left, some), (right, partners)))
        ]
        return pa.concat_tables(found)

    return compare


def _block_links(percent: int):
    """Compares two blocks of documents (id, n, shingles) and returns the
    links (a, b) of a spanning forest of all links between them."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, n = [], [], right["n"].to_numpy()
        sets = right["shingles"].combine_chunks()
        tokens = sets.flatten().to_numpy()
        order = np.argsort(tokens, kind="stable")
        tokens, owner = tokens[order], np.repeat(np.arange(len(n)), sets.value_lengths())[order]
        group = np.arange(len(n))
        for i, shingles in enumerate(left["shingles"]):
            own = np.asarray(shingles.values)
            begin, end = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            held = np.concatenate([owner[x:y] for x, y in zip(begin, end, strict=True)])
            shared = np.bincount(held, minlength=len(n))
            linked = np.flatnonzero(shared * 100 >= (len(own) + n - shared) * percent)
            groups, first = np.unique(group[linked], return_index=True)
            a += [i] * len(first)
            b += linked[first].tolist()
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
        return pa.table({"a": left["id"].take(pa.array(a, pa.int64())), "b": right["id"].take(pa.array(b, pa.int64()))})

    return compare


def _links(texts: DataFrame, sketches: DataFrame, common: np.ndarray, n_words: int, percent: int) -> DataFrame:
    """Links (a, b) between signatures that join all similar sets into the
    same components. ``sketches`` has one row (id, n, sketch) for each signature."""
    rare_first = _rare_first(common)

    def shortest_prefix(shingles: np.ndarray) -> np.ndarray:
        n = len(shingles)
        return rare_first(shingles)[: n - (n * percent + 99) // 100 + 1] & ((1 << BUCKET_BITS) - 1)

    def whole_sets(signatures: DataFrame) -> DataFrame:
        return _by_signature(_shingle_sets(texts, n_words, rare_first, wanted=_filter(signatures)))

    # The key comes last, where its empty bits compress with the start of the next row.
    every = _shingle_sets(texts, n_words, shortest_prefix).select(
        F.col("signature").alias("id"), "n", F.explode("kept").alias("key")
    )
    # Most shingles are in one document only. They go first, by a count of the keys alone.
    shared_keys = every.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("key")
    buckets = every.join(shared_keys, "key", "left_semi").distinct().checkpoint()
    sizes = (
        buckets.groupBy("key")
        .agg(F.min(F.struct("n", "id")).alias("hub"), F.count(F.lit(1)).alias("members"))
        .where("members > 1")
        .select("key", F.col("hub.id").alias("hub"), "members")
    )
    small = buckets.join(sizes.where(F.col("members") <= SMALL_BUCKET).select("key"), "key")
    within = (
        small.join(small.select("key", F.col("id").alias("hub"), F.col("n").alias("hub_n")), "key")
        .where("n > hub_n or n = hub_n and id > hub")
        .where(F.col("n") * percent <= F.col("hub_n") * 100)
        .groupBy("id", "hub")
        .agg(F.lit(SMALL_BUCKET).cast("long").alias("cost"), F.lit(False).alias("large"))
    )
    to_hub = (
        buckets.join(sizes.where(F.col("members") > SMALL_BUCKET), "key")
        .where("id <> hub")
        .groupBy("id", "hub")
        .agg(F.max("members").alias("cost"), F.lit(True).alias("large"))
    )
    pairs = within.union(to_hub).checkpoint()

    def with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs with the columns of both sides' sets. A hub with many
        members gets copies, so that they meet it in several tasks."""
        copies = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("copies")).checkpoint()
        hubs = sets.select(F.col("id").alias("hub"), *[F.col(c).alias(f"hub_{c}") for c in sets.columns if c != "id"])
        copied = hubs.join(copies, "hub").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
        placed = pairs.join(copies, "hub").withColumn("copy", F.pmod(F.xxhash64("id"), F.col("copies"))).drop("copies")
        return placed.join(sets, "id").join(copied.drop("copies"), ["hub", "copy"])

    words = F.least(F.size("sketch"), F.size("hub_sketch"))

    def folded(sketch: str) -> Column:
        halves = F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words)
        return F.when(F.size(sketch) == 2 * words, F.zip_with(*halves, lambda a, b: a.bitwiseXOR(b))).otherwise(F.col(sketch))

    differ = F.aggregate(
        F.zip_with(folded("sketch"), folded("hub_sketch"), lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        F.lit(0),
        lambda total, x: total + x,
    )
    may_link = differ * (100 + percent) <= (F.col("n") + F.col("hub_n")) * (100 - percent)
    sizes_fit = F.least("n", "hub_n") * 100 >= F.greatest("n", "hub_n") * percent
    compared = (
        with_both(pairs, sketches)
        # Sketches of very different sizes can't be compared, and rule nothing out.
        .withColumn("near", sizes_fit & F.coalesce(may_link, F.lit(True)))
        .select("id", "hub", "cost", "large", "near")
        .where("near or large")
        .checkpoint()
    )
    near = compared.where("near")
    whole = whole_sets(near.select(F.col("id").alias("signature")).union(near.select("hub")))
    matches = 1 + F.least(F.floor(F.log2("cost")), F.floor(F.least("n", "hub_n") / EXTENSION))

    def prefix(side: str) -> Column:
        n = F.col(f"{side}n")
        return F.slice(f"{side}shingles", F.lit(1), (n - F.ceil(n * percent / 100) + matches).cast("int"))

    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    links = (
        with_both(near, whole)
        .where(
            (F.size(F.array_intersect(prefix(""), prefix("hub_"))) >= matches)
            & (shared * 100 >= (F.col("n") + F.col("hub_n") - shared) * percent)
        )
        .select(F.col("id").alias("a"), F.col("hub").alias("b"))
        .checkpoint()
    )

    members = compared.where("large").select("id", "hub")
    rest = members.join(links.select(F.col("a").alias("id"), F.col("b").alias("hub")), ["id", "hub"], "left_anti")
    count = lambda rows, name: rows.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    blocks = count(rest, "left_blocks").join(count(members, "right_blocks"), "hub")
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    spread = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rest.join(blocks, "hub").select("hub", "id", place("left_blocks").alias("i"), spread("right_blocks").alias("j"))
    right = members.join(blocks, "hub").select("hub", "id", spread("left_blocks").alias("i"), place("right_blocks").alias("j"))
    key = ["hub", "i", "j"]

    def by_block(left: DataFrame, right: DataFrame, sets: DataFrame, compare: Callable, schema: str) -> DataFrame:
        columns = [*key, *sets.columns]
        # toDF() gives the two sides columns of their own, as both come from the same tables.
        sides = [x.join(sets, "id").select(*columns).toDF(*columns).groupBy(*key) for x in (left, right)]
        return sides[0].cogroup(sides[1]).applyInArrow(compare, schema)

    open_pairs = by_block(
        left, right, sketches, _block_candidates(percent), "hub long, i long, j long, id long, side int"
    ).checkpoint()
    further = by_block(
        open_pairs.where("side = 0").drop("side"),
        open_pairs.where("side = 1").drop("side"),
        whole_sets(open_pairs.select(F.col("id").alias("signature"))),
        _block_links(percent),
        "a long, b long",
    )
    return links.union(further)


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    n_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Two documents are linked when their distinct shingles of ``n_words``
    words have a Jaccard similarity of at least ``percent`` / 100. Words end
    at ASCII white space, with A-Z read as a-z. A text of fewer words is one
    shingle. Returns the id, ``n_shingles`` and ``component_id``, the
    smallest id that a document reaches over links, which is its own if it has
    none. A text without words, or null, has no shingles and no links. Ids
    must be unique and not null. Other columns are not returned."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    common = _common_shingles(texts, n_words)
    members = _shingle_sets(texts, n_words, _sketch).withColumnRenamed("kept", "sketch").checkpoint()
    sketches = members.groupBy(F.col("signature").alias("id")).agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch")
    )
    links = _links(texts, sketches.checkpoint(), common, n_words, percent)
    found = members.drop("sketch").join(
        components(links).withColumnRenamed("id", "signature"), "signature", "left"
    ).withColumn("component", F.coalesce("component", "signature"))
    first = found.groupBy("component").agg(F.min("id").alias("first_id"))
    return found.join(first, "component").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("id")).alias("component_id"),
    )
