"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write materialised intermediates and their managed tables below it, so
    that a lost executor never takes data that is still needed with it.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs"
        )
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job run."""
    return f"{shared_dir(spark)}/citylake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder and read back.

    Unlike a checkpoint, which keeps the size estimate of its plan, this has its
    true size. In loops of joins the estimates multiply to numbers so long that
    planning comes to a halt.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
