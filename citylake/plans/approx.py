"""Approximate aggregates for very large feeds, and crime hotspots.

HyperLogLog distinct counts and top-k over pre-aggregated counts: every
partial result is a small sketch or a per-key count merged across
partitions, so no group's raw rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citylake.functions.parsing import valid_point
from citylake.operators.components import connected_components
from citylake.sources import feeds


def approx_top_codes_by_area(spark: SparkSession, data_dir: str, k: int = 3, rsd: float = 0.005) -> DataFrame:
    """The ``k`` most reported crime codes per area with estimated report
    counts (HyperLogLog per area and code; ranking over the small result)."""
    c = feeds.crime_reports(spark, data_dir)
    est = c.groupBy("area", "crm_cd").agg(F.approx_count_distinct("dr_no", rsd).alias("reports_est"))
    w = Window.partitionBy("area").orderBy(F.desc("reports_est"), F.asc("crm_cd"))
    return est.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "area", F.col("rank").cast("int").alias("rank"), "crm_cd", "reports_est")


def _crime_points(c: DataFrame) -> DataFrame:
    lat, lon = valid_point("lat", "lon")
    return c.withColumn("_lat", lat).withColumn("_lon", lon).where(
        F.col("_lat").isNotNull() & ~((F.col("_lat") == 0) & (F.col("_lon") == 0)))


def approx_distinct_points_by_area(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per area: estimated distinct incident locations."""
    p = _crime_points(feeds.crime_reports(spark, data_dir))
    return p.groupBy("area").agg(F.approx_count_distinct(F.struct("_lat", "_lon"), rsd).alias("points_est"))


def crime_hotspot_components(spark: SparkSession, data_dir: str, min_reports: int = 50,
                             cells_per_degree: int = 200) -> DataFrame:
    """Connected groups of hot grid cells (cells of 1/``cells_per_degree``
    degree holding at least ``min_reports`` distinct reports); edge-sharing
    cells connect. One row per group: its smallest cell, cell count and
    distinct reports."""
    p = _crime_points(feeds.crime_reports(spark, data_dir))
    p = p.select(
        "dr_no",
        F.floor(F.col("_lat") * cells_per_degree + F.lit(1e-9)).cast("int").alias("row"),
        F.floor(F.col("_lon") * cells_per_degree + F.lit(1e-9)).cast("int").alias("col"),
    ).distinct()
    per_cell = p.groupBy("row", "col").agg(F.count(F.lit(1)).alias("_reports"))
    hot = per_cell.where(F.col("_reports") >= min_reports).select("row", "col")
    hot = hot.checkpoint(eager=True)
    nodes = hot.select(F.struct("row", "col").alias("node"))
    right = hot.select(F.struct("row", "col").alias("src"), F.struct("row", (F.col("col") + 1).alias("col")).alias("dst"))
    down = hot.select(F.struct("row", "col").alias("src"), F.struct((F.col("row") + 1).alias("row"), "col").alias("dst"))
    edges = right.unionByName(down).join(nodes.withColumnRenamed("node", "dst"), "dst")
    labels = connected_components(nodes, edges)
    cells = labels.select(F.col("node.row").alias("row"), F.col("node.col").alias("col"), "component")
    groups = cells.groupBy("component").agg(F.count(F.lit(1)).alias("cells"))
    reports = p.join(cells, ["row", "col"]).select("component", "dr_no").distinct().groupBy("component").agg(
        F.count(F.lit(1)).alias("reports"))
    return groups.join(reports, "component").select(
        F.col("component.row").alias("anchor_row"), F.col("component.col").alias("anchor_col"), "cells", "reports")
