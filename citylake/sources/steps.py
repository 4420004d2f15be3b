"""Tables of a job that works in steps and may stop at any moment.

Each step writes its tables to a folder of its own and then, last of all, one line
that names the folder. A step without that line never happened; the next start goes
on from the last one that has it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citylake.sources.sinks import write_table

PROGRESS = "step long, folder string"


def read_if_present(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, without rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def finished_steps(spark: SparkSession, path: str) -> list[str]:
    """The folders of all finished steps, oldest first."""
    rows = read_if_present(spark, f"{path}/progress", PROGRESS, "json").orderBy("step").collect()
    return [r.folder for r in rows]


def save_step(spark: SparkSession, path: str, done: list[str], tables: Mapping[str, DataFrame]) -> list[str]:
    """Store a step after the steps ``done``; returns them with the new one."""
    folder = f"{path}/steps/{len(done) + 1:06d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        write_table(table, f"{folder}/{name}")
    spark.createDataFrame([(len(done) + 1, folder)], PROGRESS).coalesce(1).write.mode("append").json(f"{path}/progress")
    return [*done, folder]


def save_line(spark: SparkSession, path: str, **values: object) -> None:
    """Add a row to the JSON table at ``path`` in a file of its own. A Spark job for so
    little would take a hundred times as long."""
    file = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{uuid.uuid4().hex}.json")
    out = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file, False)
    out.writeBytes(json.dumps(values) + "\n")
    out.close()


def read_step(spark: SparkSession, done: list[str], name: str, schema: StructType | str) -> DataFrame:
    """A table as the last step left it, without rows before the first one."""
    return spark.read.schema(schema).parquet(f"{done[-1]}/{name}") if done else spark.createDataFrame([], schema)


def read_all_steps(spark: SparkSession, done: list[str], name: str, schema: StructType | str) -> DataFrame:
    """The rows that all steps have written to a table."""
    return spark.read.schema(schema).parquet(*(f"{f}/{name}" for f in done)) if done else spark.createDataFrame([], schema)


def new_files(landing: DataFrame, dataset: str, applied: DataFrame) -> DataFrame:
    """The landing files of a dataset whose ``fetch_id`` no step has applied."""
    return landing.where(F.col("dataset") == dataset).join(applied.select("fetch_id"), "fetch_id", "left_anti")
