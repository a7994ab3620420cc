"""Resolving codes in the fact table to names in a dimension.

Dimensions are small (airlines, airports), but nothing in the data enforces
that. ``bounded_broadcast`` proves the bound before hinting a broadcast: it
counts the rows of the projected dimension, which Parquet answers from its
metadata. Past the
bound the join is left to Catalyst and adaptive execution, which plan a
shuffled join instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor. A
# code-to-name projection is under 100 bytes a row, so the broadcast stays
# below roughly 100 MB.
DEFAULT_BROADCAST_ROWS = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows."""
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its row count is proven small."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def name_lookup(
    dimension: DataFrame,
    code_column: str = "iata_code",
    name_column: str = "airline",
    code_alias: str = "_code",
    name_alias: str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The dimension's (code, name) pairs, renamed and ready to join.

    Duplicate dimension rows are kept on purpose: a code listed twice
    multiplies the fact rows that match it, as an inner join does."""
    projected = dimension.select(
        F.col(code_column).alias(code_alias), F.col(name_column).alias(name_alias or name_column)
    )
    return bounded_broadcast(projected, max_rows)


def join_names(
    fact: DataFrame,
    fact_code: str | Column,
    dimension: DataFrame,
    code_column: str = "iata_code",
    name_column: str = "airline",
    name_alias: str | None = None,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Inner equi-join of ``fact`` to a dimension on an exact code match,
    adding the dimension's name column. Unmatched and NULL codes drop out;
    the code column of the dimension is not kept."""
    alias = "_lookup_code"
    lookup = name_lookup(dimension, code_column, name_column, alias, name_alias, max_rows)
    key = F.col(fact_code) if isinstance(fact_code, str) else fact_code
    return fact.join(lookup, key == lookup[alias], "inner").drop(alias)
