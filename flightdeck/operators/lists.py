"""Ordered string lists per group, as ``LISTAGG ... WITHIN GROUP (ORDER BY)``.

Callers deduplicate before listing, so each group holds few items: at most
the number of distinct labels per code that share one name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_list(label: str, order_by: str | None = None, separator: str = ",") -> Column:
    """Aggregate expression joining ``label`` with ``separator``, ordered by
    ``order_by`` (by the label itself when omitted), in binary order, then by
    the label to settle ties. Repeats are kept."""
    if order_by is None or order_by == label:
        items = F.array_sort(F.collect_list(F.col(label)))
        return F.array_join(items, separator)
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_by).alias("k"), F.col(label).alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), separator)
