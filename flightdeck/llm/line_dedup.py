"""Dropping lines that many documents repeat (menus, licences, footers).

Lines are compared by a key: the line without white space at its ends and
with A-Z read as a-z. Keys travel as 64-bit hashes, one for each document
that holds the line, so a line on every page is counted before the shuffle
and no line's documents ever meet in one task.

All work is built-in DataFrame expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text: Column, min_chars: int) -> Column:
    """Per line of the text its hashed key, null for a shorter line."""

    def key(line: Column) -> Column:
        bare = F.trim(line, F.lit(WHITE_SPACE))
        # lower() is several times as fast, and the same where all characters are ASCII.
        lowered = F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
            F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
        )
        return F.when(F.length(bare) >= min_chars, F.xxhash64(lowered))

    return F.transform(F.split(text, "\n"), key)


def drop_repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_chars: int = 40,
    min_docs: int = 5,
) -> DataFrame:
    """Drop lines whose key has at least ``min_chars`` code points and is in
    at least ``min_docs`` documents, everywhere but in the largest id that
    holds it.

    Returns the id, ``text`` (the lines that stay, in order), ``n_lines``
    before dropping and ``n_dropped``. A null or empty text is one empty
    line. Several copies of a line in one document count as one document and
    stay or go together. Rows that share an id count as one document; a row
    without an id keeps all its lines. Other columns are not returned."""
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    held = texts.where("id is not null").select(
        "id", F.explode(F.array_distinct(F.array_compact(_line_keys(F.col("text"), min_chars)))).alias("key")
    )
    repeated = (
        held.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last_id"), F.min("id").alias("first_id"))
        .where((F.col("n") >= min_docs) & (F.col("first_id") < F.col("last_id")))
        .select("key", "last_id")
    )
    dropped = (
        held.join(repeated, "key")
        .where("id < last_id")
        .groupBy("id")
        .agg(F.collect_set("key").alias("dropped_keys"))
    )
    lines = F.split("text", "\n")
    marked = F.arrays_zip(lines.alias("line"), _line_keys(F.col("text"), min_chars).alias("key"))
    kept = F.filter(
        marked, lambda x: x["key"].isNull() | ~F.array_contains("dropped_keys", x["key"])
    )
    return (
        texts.join(dropped, "id", "left")
        .select(
            "id",
            "text",
            F.size(lines).cast("long").alias("n_lines"),
            F.when(F.col("dropped_keys").isNotNull(), F.transform(kept, lambda x: x["line"])).alias("kept"),
        )
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("kept").isNull(), F.col("text"))
            .otherwise(F.array_join("kept", "\n"))
            .alias("text"),
            "n_lines",
            F.when(F.col("kept").isNull(), F.lit(0))
            .otherwise(F.col("n_lines") - F.size("kept"))
            .cast("long")
            .alias("n_dropped"),
        )
    )
