"""Table sinks: whole-table overwrites in Parquet (or another file format)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] | None = None,
    num_files: int | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Overwrite the table at ``path``.

    ``num_files`` asks for exactly that many data files (a round-robin
    repartition, so upstream work stays parallel); ``partition_by`` writes one
    folder per value. For partitioned writes rows are range-partitioned on
    the partition columns first, which splits a large value over many tasks
    while keeping the number of files per task small.
    """
    if num_files is not None:
        df = df.repartition(num_files)
    elif partition_by:
        df = df.repartitionByRange(*partition_by, *[c for c in df.columns if c not in partition_by][:1])
    w = df.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    w.save(path)


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`. Passing the schema keeps
    partition columns at their declared type instead of an inferred one."""
    r = spark.read.format(fmt)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)
