"""Mixing the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words. Documents then get rates, the
expected number of copies, that stay as close to one copy each as the target
allows: of all rates that meet it, those with the least relative entropy.
They have the form ``exp(tilt * size)``, held at the largest number of
copies. The tilts minimise the convex dual of that problem. Newton's method
finds all of them at once, one aggregation for each step; a step that
leaves the interval known to hold the solution is replaced by its middle.

Rates depend on a document's source and size alone, so every step runs over
counts of documents by source and size, not over the documents. All work is
built-in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.sources.tables import checkpoint_root

WORD = r"[^ \t-\r]+"
# Copies of equally large documents are dealt out within so many groups.
STRATA = 64
TOLERANCE = 1e-7


def source_targets(
    sources: DataFrame, weights: tuple[float, ...], epochs: float, max_copies: int
) -> DataFrame:
    """Add ``target`` to rows (source, source_size): ``epochs`` times all
    words, shared by weight. Sources take the weights in turn, in code-point
    order with null last. A target stops at ``max_copies`` times its source's
    size; the rest is shared among the others by weight."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    shares = F.array(*[F.lit(float(w)) for w in weights])
    capped = Window.orderBy("level", F.col("source").asc_nulls_last())
    rows = (
        sources.withColumn("weight", shares[(F.row_number().over(order) - 1) % len(weights)])
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("level", F.col("most") / F.col("weight"))
    )
    # With the sources up to here at their limits, the words left for each unit of weight.
    left = F.sum("source_size").over(everything) * float(epochs) - F.sum("most").over(capped)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(capped)
    rows = rows.withColumn("left", left + F.col("most")).withColumn(
        "unit", F.col("left") / (open_weight + F.col("weight"))
    )
    # Holding a source at its limit too early only lowers the unit, so the right one is the largest.
    unit = F.max(F.when(F.col("unit") <= F.col("level"), F.col("unit"))).over(everything)
    return rows.withColumn("target", F.least("most", F.coalesce(unit * F.col("weight"), F.col("most")))).select(
        "source", "source_size", "target"
    )


def _tilts(cells: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """The tilt of each source, from cells (source, size, n) with a size."""
    most = F.log(F.lit(float(max_copies)))
    wanted = F.log(F.col("target") / F.col("source_size"))
    state = (
        cells.groupBy("source")
        .agg(F.min("size").alias("least"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .select(
            "source",
            "target",
            (F.least(wanted, F.lit(0.0)) / F.col("least")).alias("low"),
            F.when(wanted > 0, most / F.col("least")).otherwise(0.0).alias("high"),
        )
        .withColumn("tilt", F.when(F.col("target") <= 0, F.col("low")).otherwise(F.lit(0.0)))
        .checkpoint()
    )
    exponent = F.col("tilt") * F.col("size")
    words = F.col("n") * F.col("size") * F.exp(F.least(exponent, most))
    while True:
        moved = (
            cells.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.first("target").alias("target"),
                F.first("low").alias("low"),
                F.first("high").alias("high"),
                F.first("tilt").alias("tilt"),
                F.sum(words).alias("words"),
                F.sum(F.when(exponent < most, words * F.col("size")).otherwise(0.0)).alias("slope"),
            )
            .withColumn("gap", F.col("words") / F.col("target") - 1)
            .withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn(
                "newton",
                F.col("tilt")
                - F.try_divide(F.log(F.col("words") / F.col("target")) * F.col("words"), F.col("slope")),
            )
            .withColumn("done", F.abs("gap") < TOLERANCE)
            .select(
                F.col("of").alias("source"),
                "target",
                "low",
                "high",
                F.when(F.col("done"), F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2)
                .alias("tilt"),
                (F.col("done") | (F.col("high") - F.col("low") <= F.abs("high") * 1e-12)).alias("done"),
            )
            .checkpoint()
        )
        state = moved.drop("done")
        if moved.where("not done").isEmpty():
            return state.select("source", "tilt")


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    epochs: float = 1.5,
    max_copies: int = 2,
    row_column: str | None = None,
) -> DataFrame:
    """How often each document enters a mix of ``epochs`` times the corpus in
    which the sources have the given weights (see :func:`source_targets`).

    Returns the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's words in the mix), ``rate`` and ``copies``, at
    most ``max_copies``. Copies are rounded from rates along each source's
    documents by size, so a source misses its target by a few documents'
    words at most. The same rows always give the same copies.

    A null source is a source of its own. A null or blank text has size 0 and
    rate 1. Rows without an id, or sharing one, are documents like others;
    ``row_column``, which is returned too, can tell them apart."""
    checkpoint_root(docs.sparkSession)
    row = [row_column] if row_column else []
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        *row,
    ).withColumn("stratum", F.pmod(F.xxhash64("id", "size"), F.lit(STRATA)).cast("int"))
    sizes = sizes.checkpoint()
    cells = sizes.groupBy("source", "size", "stratum").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, epochs, max_copies).checkpoint()
    filled = cells.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    tilts = _tilts(filled, targets, max_copies)

    # Up to each cell, the sum of its source's rates; a document's copies are the whole numbers its rate passes.
    before = Window.partitionBy("source").orderBy("size", "stratum").rowsBetween(Window.unboundedPreceding, -1)
    exponent = F.least(F.coalesce("tilt", F.lit(0.0)) * F.col("size"), F.log(F.lit(float(max_copies))))
    rated = (
        cells.join(F.broadcast(tilts.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("rate", F.exp(exponent))
        .withColumn("passed", F.coalesce(F.sum(F.col("rate") * F.col("n")).over(before), F.lit(0.0)))
        .select("source", "size", "stratum", "rate", "passed")
    )
    plan = rated.join(
        F.broadcast(targets.withColumnRenamed("source", "of")), F.col("source").eqNullSafe(F.col("of"))
    ).select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("stratum").alias("t"),
        "rate", "passed", "source_size", "target",
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "stratum").orderBy("id", *row))
    end = F.col("passed") + F.col("rate") * F.col("place") + 0.5
    copies = F.floor(end) - F.floor(end - F.col("rate"))
    return (
        sizes.withColumn("place", place)
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("stratum") == F.col("t")))
        .select(
            F.col("id").alias(id_column), "source", "size", "source_size", "target", "rate",
            F.least(copies, F.lit(max_copies)).cast("int").alias("copies"), *row,
        )
    )
