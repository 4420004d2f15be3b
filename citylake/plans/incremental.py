"""Per-ZIP mean time between crimes kept current as crime exports arrive.

The mean needs only the sum of the gaps and their number, and both add up from
months: the gaps within each month and those from the last crime of one month to the
first of the next. So a ZIP code's months are summed up apart. A new file adds its
versions of the reports to the stored ones, sums up only the months that those
versions come into or leave, and carries on with the stored summaries of all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.operators.joins import materialize
from citylake.operators.merge import latest_per_key
from citylake.operators.recurrence import rounded_days
from citylake.plans import silver
from citylake.session import new_work_path
from citylake.sources import feeds
from citylake.sources.landing import audit_landing, parse_landing
from citylake.sources.steps import finished_steps, new_files, read_all_steps, read_step, save_step

ORDER = ("fetched_at", "fetch_id", "record_no")
BACKLOG = 3
# Every version of a report that was the newest one when it came; no ZIP code if silver leaves it out.
VERSIONS = ("id_crime string, fetched_at timestamp_ntz, fetch_id long, record_no long, zip_code string, "
            "occur_timestamp timestamp_ntz, month string")
MONTHS = ("zip_code string, month string, reports long, timed long, first timestamp_ntz, last timestamp_ntz, gaps double")


def month_summaries(crimes: DataFrame) -> DataFrame:
    """Per ZIP code and month: reports, those with a time, first and last time, and the sum of the rounded day gaps."""
    moment = F.col("occur_timestamp")
    stamps = crimes.groupBy("zip_code", "month", moment).agg(F.count("*").alias("n"))
    before = F.lag(moment).over(Window.partitionBy("zip_code", "month").orderBy(moment))
    return stamps.withColumn("gap", rounded_days(before, moment)).groupBy("zip_code", "month").agg(
        F.sum("n").alias("reports"), F.sum(F.when(moment.isNotNull(), F.col("n")).otherwise(0)).alias("timed"),
        F.min(moment).alias("first"), F.max(moment).alias("last"), F.coalesce(F.sum("gap"), F.lit(0.0)).alias("gaps"))


def zip_result(months: DataFrame) -> DataFrame:
    """``zip_code, reports, mtbc_in_days`` from the summaries of a ZIP code's months."""
    before = F.lag("last").over(Window.partitionBy("zip_code").orderBy("month"))
    joined = months.withColumn("between", rounded_days(before, F.col("first"))).groupBy("zip_code").agg(
        F.sum("reports").alias("reports"), F.sum("timed").alias("timed"),
        (F.sum("gaps") + F.coalesce(F.sum("between"), F.lit(0.0))).alias("gaps"))
    return joined.select("zip_code", "reports", F.when(F.col("timed") > 1, F.round(F.col("gaps") / (F.col("timed") - 1), 0)).alias("mtbc_in_days"))


def _newest_versions(records: DataFrame, segments: DataFrame, known: DataFrame) -> DataFrame:
    """The records that replace a known version or are new, each with its ZIP code and month."""
    best = latest_per_key(records, ["dr_no"], ORDER)
    held = latest_per_key(known.join(best.select(F.col("dr_no").alias("id_crime")), "id_crime", "left_semi"), ["id_crime"], ORDER)
    held = held.select(F.col("id_crime").alias("dr_no"), F.struct(*ORDER).alias("held"))
    newer = materialize(best.join(held, "dr_no", "left").where(F.col("held").isNull() | (F.struct(*ORDER) > F.col("held"))).drop("held"))
    placed = silver.crimes_with_zip(newer, segments).select("id_crime", "zip_code", "occur_timestamp")
    return newer.select(F.col("dr_no").alias("id_crime"), *ORDER).join(placed, "id_crime", "left").withColumn(
        "month", F.coalesce(F.date_format("occur_timestamp", "yyyy-MM"), F.lit("")))


def merge_exports_by_zip(spark: SparkSession, landing: DataFrame, segments: DataFrame, path: str) -> DataFrame:
    """Merge the accepted crime files that no earlier call has merged into the state
    below ``path``, step by step, and return the result per ZIP code.

    The newest version of a report counts, also when an older file arrives late. A step
    takes the next file; of a backlog, ``BACKLOG`` times as many files as are merged
    already, since it also reads what they left. So the work grows with the files and not
    with their square. A call that stops loses at most the step at work.
    """
    done = finished_steps(spark, path)
    applied = read_all_steps(spark, done, "files", "fetch_id long")
    new, merged = new_files(landing, "crimes", applied), applied.count()
    audit = materialize(audit_landing(new))
    place = ["zip_code", "month"]
    waiting = [r.fetch_id for r in audit.where("accepted").orderBy("fetched_at", "fetch_id").select("fetch_id").collect()]
    while waiting:
        files = waiting[:max(1, BACKLOG * merged)]
        waiting, merged = waiting[len(files):], merged + len(files)
        known = read_all_steps(spark, done, "versions", VERSIONS)
        came = materialize(_newest_versions(parse_landing(new.where(F.col("fetch_id").isin(files)), "crimes", audit), segments, known))
        left = known.join(came, "id_crime", "left_semi")
        touched = materialize(left.select(place).unionByName(came.select(place)).where("zip_code IS NOT NULL").distinct())
        every = known.unionByName(came.select(known.columns))
        # A version counts unless its report has a newer one, wherever that lies.
        there = every.join(touched, place, "left_semi").select("id_crime").distinct()
        current = latest_per_key(every.join(there, "id_crime", "left_semi"), ["id_crime"], ORDER)
        fresh = month_summaries(current.join(touched, place, "left_semi"))
        months = read_step(spark, done, "months", MONTHS).join(touched, place, "left_anti").unionByName(fresh)
        done = save_step(spark, path, done, {
            "versions": came, "months": months, "files": spark.createDataFrame([(f,) for f in files], "fetch_id long")})
    return zip_result(read_step(spark, done, "months", MONTHS))


def incremental_zip_mtbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ZIP reports and mean days between crimes after merging every accepted crime export in turn."""
    return merge_exports_by_zip(spark, feeds.landing_files(spark, data_dir), feeds.street_segments(spark, data_dir),
                                new_work_path(spark, "incremental-zip-mtbc"))
