"""Ordered lists per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_ordered(
    rows: DataFrame,
    key: Sequence[str],
    value: Column,
    sort_keys: Sequence[Column],
    out: str,
) -> DataFrame:
    """One row per key with every non-NULL ``value`` in ``sort_keys`` order.

    The list is built with a partially aggregated ``collect_list`` of
    ``(sort keys..., value)`` structs and sorted once per key, so the map side
    does the gathering. A key whose values are all NULL gets an empty list.
    """
    fields = [k.alias(f"_k{i}") for i, k in enumerate(sort_keys)] + [value.alias("_v")]
    item = F.when(value.isNotNull(), F.struct(*fields))
    grouped = rows.groupBy(*key).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return grouped.select(*key, F.transform("_items", lambda s: s["_v"]).alias(out))
