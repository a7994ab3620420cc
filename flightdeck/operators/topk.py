"""Top-k rows per group that stays balanced when one group is huge.

A window partitioned by the group key alone puts a whole group into one task.
Here each group is first split into ``salt_buckets`` sub-groups by a hash of
the row; each sub-group keeps its own top k, and only those survivors (at most
``k * salt_buckets`` per group) meet in the final window. The result is exact:
every row of the true top k is in the top k of its sub-group. The salt is a
hash of the whole row, so a recomputed task sends each row to the same
sub-group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    group_by: list[str],
    order_by: list[Column],
    k: int,
    rank_alias: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` with
    ``row_number``, so rows that tie, exact repeats included, take separate
    ranks."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group_by, "_salt").orderBy(*order_by)
    survivors = salted.withColumn("_local_rank", F.row_number().over(local)).where(
        F.col("_local_rank") <= k
    )
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (
        survivors.withColumn(rank_alias, F.row_number().over(final))
        .where(F.col(rank_alias) <= k)
        .drop("_salt", "_local_rank")
    )
