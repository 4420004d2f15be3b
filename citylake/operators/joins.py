"""Joins to lookup tables whose size is checked before anything is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows.
MAX_BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage, so it is
    computed once and survives the loss of the executors that built it."""
    return df.checkpoint(eager=True)


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    salts: int = 32,
) -> DataFrame:
    """Join a large, possibly skewed table to ``lookup`` (at most one row per key).

    ``lookup`` should be materialised: its row count is checked, and it is
    broadcast only when that count is at most ``max_broadcast_rows``. Beyond
    that the join shuffles both sides; every key of ``big`` that holds more than
    a quarter of a task's even share of rows (so at most four keys a task) is
    salted: their rows spread over ``salts`` buckets by a hash of the whole
    row, and their lookup rows are copied to every bucket.
    """
    on = list(on)
    if lookup.count() <= max_broadcast_rows:
        return big.join(F.broadcast(lookup), on, how)
    counts = big.groupBy(*on).count()
    total = big.count()
    threshold = max(1, total // (4 * max(1, big.sparkSession.sparkContext.defaultParallelism)))
    hot = (
        counts.where(F.col("count") >= threshold)
        .select(*on, F.lit(True).alias("_hot"))
        .checkpoint(eager=True)  # both sides must salt the same keys
    )
    salted_big = (
        big.join(F.broadcast(hot), on, "left")
        .withColumn(
            "_salt",
            F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)))
            .otherwise(F.lit(0)),
        )
        .drop("_hot")
    )
    salted_lookup = (
        lookup.join(F.broadcast(hot), on, "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return salted_big.join(salted_lookup, on + ["_salt"], how).drop("_salt")
