"""Newest versions per key, and differences between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values.

    This is the result of merging the rows into a keyed table one by one in
    ``order`` (later replaces earlier), done as one partially aggregated
    ``max_by``; a key with many versions never gathers them in one task.
    """
    cols = [c for c in rows.columns]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), ordering).alias("_row"))
    return best.select("_row.*")


def null_safe_diff(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Classify every key present in ``old`` or ``new``: 'added', 'removed',
    'changed' (with the sorted names of differing columns, NULL equal to
    NULL) or 'unchanged'."""
    o = old.select(key, F.struct(*columns).alias("_o"))
    n = new.select(key, F.struct(*columns).alias("_n"))
    j = o.join(n, key, "full")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")), F.lit(c)) for c in sorted(columns)]))
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        key, change.alias("change"),
        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
