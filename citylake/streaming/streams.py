"""Continuous versions of the crime, review and landing jobs.

Every job reads its feed with the file stream source, keeps its state in a
checkpoint folder (so a restarted query resumes where it stopped) and writes
its result table with idempotent writes keyed by the micro-batch id. No
watermark drops late rows: state that must cover all history does so.
``run_until_caught_up`` drives a query with the available-now trigger, which
processes everything present and stops; the same query runs continuously with
a processing-time trigger. Pass the same ``state_dir`` again to resume a job;
without one, a job starts anew in a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from citylake.functions.occurrence import occurrence_time
from citylake.functions.parsing import integer_text, is_integer_text
from citylake.operators.recurrence import mean_gap_by_key
from citylake.plans import silver
from citylake.session import new_work_path
from citylake.sources import feeds
from citylake.sources.bronze import write_bronze_csv
from citylake.sources.feeds import CRIME_COLUMNS, FEED_COLUMNS
from citylake.sources.landing import audit_landing, parse_landing
from citylake.sources.sinks import read_table_at


def feed_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A feed table's files as a stream (new files are picked up as they
    land next to it)."""
    schema: StructType = feeds.read_table(spark, data_dir, table).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")  # a pattern, so that one file will do as well as a folder


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run the query until all available input is processed, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _state_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What batches before ``batch_id`` have written below ``path``, in folders
    ``batch=<id>``; None for the first. A batch that is tried again doesn't see
    its own earlier attempt."""
    return spark.read.parquet(path).where(F.col("batch") < batch_id) if batch_id else None


def _overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_exact_dedup_crimes(spark: SparkSession, data_dir: str, max_files: int | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Each distinct incident row once (all 28 columns, NULL equal to NULL),
    whichever copy arrives first. State holds the rows seen so far."""
    root = state_dir or new_work_path(spark, "stream-dedup-crimes")
    s = feed_stream(spark, data_dir, "crime_reports", max_files).dropDuplicates(list(CRIME_COLUMNS))
    run_until_caught_up(s.writeStream.format("parquet").option("path", f"{root}/out").outputMode("append"),
                        f"{root}/checkpoint")
    return read_table_at(spark, f"{root}/out", s.schema)


def stream_daily_crime_counts(spark: SparkSession, data_dir: str, max_files: int | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Distinct reports per occurrence date and area, maintained as rows
    stream in: report keys are de-duplicated in state, then counted."""
    root = state_dir or new_work_path(spark, "stream-daily-crimes")
    s = feed_stream(spark, data_dir, "crime_reports", max_files).select(
        F.to_date(occurrence_time("date_occ", "time_occ")).alias("occurrence_date"), "area", "dr_no")
    counts = (
        s.where(F.col("occurrence_date").isNotNull()).dropDuplicates(["occurrence_date", "area", "dr_no"])
        .groupBy("occurrence_date", "area").agg(F.count(F.lit(1)).alias("reports"))
    )
    out = f"{root}/out"
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(out)),
                        f"{root}/checkpoint")
    return spark.read.parquet(out)


def stream_reviews_per_listing(spark: SparkSession, data_dir: str, max_files: int | None = None,
                               state_dir: str | None = None) -> DataFrame:
    """Per-listing review lists maintained as reviews stream in; equal to the
    silver comments of everything received."""
    root = state_dir or new_work_path(spark, "stream-reviews")
    s = feed_stream(spark, data_dir, "guest_reviews", max_files).where(is_integer_text("listing_id"))
    rid = integer_text("id")
    item = F.when(F.col("comments").isNotNull(), F.struct(rid.isNull().alias("_k0"), rid.alias("_k1"),
                                                           F.col("comments").alias("_k2"), F.col("comments").alias("_v")))
    agg = s.groupBy("listing_id").agg(F.collect_list(item).alias("_items"))
    out = f"{root}/out"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("listing_id", F.transform(F.array_sort("_items"), lambda x: x["_v"]).alias("all_comments")).write.mode(
            "overwrite").parquet(out)

    run_until_caught_up(agg.writeStream.outputMode("complete").foreachBatch(write), f"{root}/checkpoint")
    return spark.read.parquet(out)


def stream_mtbc_by_zip(spark: SparkSession, data_dir: str, max_files: int | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """Per ZIP code: distinct reports and mean days between crimes, kept
    current as incident rows stream in.

    Each micro-batch is geocoded (against the static street table) and
    reduced to two small partial tables written under the checkpoint folder
    with the batch id in their path: timestamp counts per (ZIP, time) and
    report ids per ZIP. A retried batch overwrites its own partials, so each
    is applied once. The result is recomputed from the partials of the ZIPs
    the batch touched and written with the others' as a new version, so a
    batch that fails leaves the version before it whole.
    """
    root = state_dir or new_work_path(spark, "stream-mtbc")
    segments = feeds.street_segments(spark, data_dir)
    out = f"{root}/out"

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = silver.crimes_with_zip(batch, segments)
        stamps = kept.where(F.col("occur_timestamp").isNotNull()).groupBy("zip_code", "occur_timestamp").agg(
            F.sum("_copies").alias("n"))
        ids = kept.select("zip_code", "id_crime").distinct()
        stamps.write.mode("overwrite").parquet(f"{root}/state/stamps/batch={batch_id}")
        ids.write.mode("overwrite").parquet(f"{root}/state/ids/batch={batch_id}")
        touched = ids.select("zip_code").distinct()
        all_stamps = spark.read.parquet(f"{root}/state/stamps").where(F.col("batch") <= batch_id).join(touched, "zip_code", "left_semi")
        all_ids = spark.read.parquet(f"{root}/state/ids").where(F.col("batch") <= batch_id).join(touched, "zip_code", "left_semi")
        reports = all_ids.select("zip_code", "id_crime").distinct().groupBy("zip_code").agg(
            F.count(F.lit(1)).alias("reports"))
        stamp_rows = all_stamps.groupBy("zip_code", "occur_timestamp").agg(F.sum("n").alias("n"))
        means = mean_gap_by_key(stamp_rows, ["zip_code"], "occur_timestamp", copies="n").drop("timed_rows")
        fresh = reports.join(means, "zip_code", "left").select("zip_code", "reports", "mtbc_in_days")
        old = _state_before(spark, out, batch_id)
        if old is not None:
            newest = old.agg(F.max("batch")).first()[0]
            old = old.where(F.col("batch") == newest).drop("batch")
            fresh = old.join(touched, "zip_code", "left_anti").unionByName(fresh)
        fresh.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    s = feed_stream(spark, data_dir, "crime_reports", max_files)
    run_until_caught_up(s.writeStream.foreachBatch(update), f"{root}/checkpoint")
    versions = spark.read.parquet(out)
    return versions.where(F.col("batch") == versions.agg(F.max("batch")).first()[0]).drop("batch")


def stream_landing_ingest(spark: SparkSession, data_dir: str, max_files: int | None = None,
                          state_dir: str | None = None) -> DataFrame:
    """Landing files ingested into bronze as they arrive, exactly once each.

    Each micro-batch is audited; its accepted files are appended to bronze side by
    side, each under a folder named by its fetch id (an overwrite, so a retried batch
    cannot append twice), and a ledger row per file records the outcome. Files
    already in the ledger are skipped, also after a restart. Returns per
    dataset: accepted files, rejected files and records appended.
    """
    root = state_dir or new_work_path(spark, "stream-landing")
    ledger = f"{root}/ledger"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        seen = _state_before(spark, ledger, batch_id)
        if seen is not None:
            batch = batch.join(seen.select("fetch_id"), "fetch_id", "left_anti")
        batch = batch.checkpoint(eager=True)
        audit = audit_landing(batch).checkpoint(eager=True)
        for ds in FEED_COLUMNS:
            records = parse_landing(batch, ds, audit).sortWithinPartitions("fetch_id", "record_no")
            write_bronze_csv(records.select("fetch_id", *FEED_COLUMNS[ds]), f"{root}/bronze/{ds}", part="fetch_id")
        audit.select("fetch_id", "dataset", "accepted", F.coalesce("records", F.lit(0)).alias("records")).write.mode(
            "overwrite").parquet(f"{ledger}/batch={batch_id}")

    s = feed_stream(spark, data_dir, "landing_files", max_files)
    run_until_caught_up(s.writeStream.foreachBatch(ingest), f"{root}/checkpoint")
    led = spark.read.parquet(ledger).dropDuplicates(["fetch_id"])
    return led.groupBy("dataset").agg(
        F.count_if("accepted").alias("files"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.sum(F.when(F.col("accepted"), F.col("records")).otherwise(0)).alias("records"),
    )
