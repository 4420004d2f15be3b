"""Time between consecutive events of a key (for example crimes in a ZIP code).

Ordering a key's rows with a window would put every row of a hot key in one
task. Instead the work splits into two aggregations that stay bounded:

1. One row per distinct ``(key, timestamp)`` with its multiplicity and its
   smallest tie-break value (partially aggregated, so hot keys collapse
   map-side). Only these are ordered per key; their number per key is bounded
   by the time resolution of the data, not by its volume.
2. Exact copies of a row collapse into one row with a ``copies`` count.

Each row then takes the previous distinct timestamp when it is the first of
its timestamp (in tie-break order) and its own timestamp otherwise, so equal
times give a gap of zero. The key's mean gap follows from step 1 alone: the
sum of the rounded gaps between consecutive distinct timestamps divided by
the number of timed rows minus one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SECONDS_PER_DAY = 86400


def rounded_days(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` divided by 86,400, rounded
    half up to a whole number; NULL if either is NULL. Zone-free for
    ``timestamp_ntz`` input."""
    seconds = F.timestamp_diff("SECOND", earlier, later)
    return F.round(seconds / F.lit(SECONDS_PER_DAY), 0)


def _distinct_stamps(rows: DataFrame, key: list[str], ts: str, order: list[str], copies: str | None) -> DataFrame:
    weight = F.col(copies) if copies else F.lit(1)
    stamps = (
        rows.where(F.col(ts).isNotNull())
        .groupBy(*key, ts)
        .agg(F.sum(weight).alias("_n"), F.min(F.struct(*order)).alias("_first"))
    )
    w = Window.partitionBy(*key).orderBy(ts)
    prev = F.lag(ts).over(w)
    return stamps.withColumn("_prev", prev).withColumn("_gap", rounded_days(F.col("_prev"), F.col(ts)))


def _means(stamps: DataFrame, key: list[str], mean_col: str) -> DataFrame:
    agg = stamps.groupBy(*key).agg(F.coalesce(F.sum("_gap"), F.lit(0.0)).alias("_gaps"), F.sum("_n").alias("_timed"))
    return agg.select(
        *key,
        F.col("_timed").alias("_timed"),
        F.when(F.col("_timed") > 1, F.round(F.col("_gaps") / (F.col("_timed") - 1), 0)).alias(mean_col),
    )


def mean_gap_by_key(
    rows: DataFrame,
    key: Sequence[str],
    ts: str,
    mean_col: str = "mtbc_in_days",
    copies: str | None = None,
) -> DataFrame:
    """One row per key that has a timed row: ``timed_rows`` (rows with a
    timestamp) and the rounded mean of the rounded day gaps between
    consecutive rows in time order (NULL with fewer than two timed rows)."""
    key = list(key)
    stamps = _distinct_stamps(rows, key, ts, [ts], copies)
    return _means(stamps, key, mean_col).withColumnRenamed("_timed", "timed_rows")


def time_between_events(
    rows: DataFrame,
    key: Sequence[str],
    ts: str,
    order: Sequence[str] | None = None,
    copies: str | None = None,
    prev_col: str = "previous_date",
    diff_col: str = "diff_days",
    mean_col: str = "mtbc_in_days",
) -> DataFrame:
    """Add the previous event time, the gap in days and the key's mean gap.

    Within each key rows are ordered by ``ts`` (NULLs first) and then by the
    ``order`` columns (default: all other columns). ``prev_col`` is the prior
    row's timestamp, NULL for the first; ``diff_col`` is the rounded day gap;
    ``mean_col`` is the rounded mean of the key's non-NULL gaps, repeated on
    every row. ``copies``, when given, names a column holding how many copies
    of the row there are; the output then holds one row per copy. One output
    row per input row (per copy).
    """
    key = list(key)
    data_cols = [c for c in rows.columns if c != copies]
    if order is None:
        order = [c for c in data_cols if c not in key and c != ts]
    order = list(order)
    if copies is None:
        grouped = rows.groupBy(*data_cols).agg(F.count(F.lit(1)).alias("_copies"))
        copies_col = "_copies"
    else:
        grouped, copies_col = rows, copies
    stamps = _distinct_stamps(grouped, key, ts, order, copies_col)
    # One row per key. No broadcast hint: adaptive execution measures the
    # materialised aggregate and broadcasts it only when it is small.
    means = _means(stamps, key, mean_col).drop("_timed")
    joined = grouped.join(stamps.select(*key, ts, "_first", "_prev"), [*key, ts], "left")
    is_first = F.struct(*order).eqNullSafe(F.col("_first"))
    expanded = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies_col).cast("int"))))
    prev = (
        F.when(F.col(ts).isNull(), F.lit(None))
        .when(is_first & (F.col("_copy") == 1), F.col("_prev"))
        .otherwise(F.col(ts))
    )
    out = (
        expanded.withColumn(prev_col, prev.cast("timestamp_ntz"))
        .withColumn(diff_col, rounded_days(F.col(prev_col), F.col(ts)))
        .join(means, key, "left")
    )
    return out.select(*data_cols, prev_col, diff_col, mean_col)
