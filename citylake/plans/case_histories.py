"""How long cases stay open, and what happened around a guest's stay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citylake.functions.parsing import integer_text
from citylake.operators.joins import lookup_join, materialize
from citylake.operators.recurrence import SECONDS_PER_DAY
from citylake.plans import silver
from citylake.plans import sqlparts as q
from citylake.plans.reviews import valid_reviews
from citylake.plans.zip_reports import kept_crimes
from citylake.sources import feeds

OPEN_STATUS = "IC"


def case_durations(versions: DataFrame, open_status: str = OPEN_STATUS) -> DataFrame:
    """One row per report that was ever open: ``crm_cd, days, clears``.

    A report opens with its first version of ``open_status`` and clears with the
    first later version of another status; reopening changes nothing. ``days``
    are whole days from opening to clearing or, for reports that never clear, to
    the newest version of the whole table. Versions without status or report
    number are left out. A report with very many versions is never gathered:
    both steps keep one smallest version per report and task.
    """
    order = F.struct("revised_at", "revision_id")
    known = versions.where("dr_no IS NOT NULL AND status IS NOT NULL")
    opened = materialize(known.where(F.col("status") == open_status).groupBy("dr_no").agg(
        F.min(order).alias("_opened"), F.min_by("crm_cd", order).alias("crm_cd")))
    later = lookup_join(known.where(F.col("status") != open_status).select("dr_no", order.alias("_at")),
                        opened.select("dr_no", "_opened"), ["dr_no"], "inner").where("_at > _opened")
    cleared = later.groupBy("dr_no").agg(F.min("_at.revised_at").alias("_cleared"))
    newest = F.lit(versions.agg(F.max("revised_at").cast("string")).first()[0]).cast(versions.schema["revised_at"].dataType)
    seconds = F.timestamp_diff("SECOND", F.col("_opened.revised_at"), F.coalesce("_cleared", newest))
    return opened.join(cleared, "dr_no", "left").select(
        "crm_cd", F.floor(seconds / SECONDS_PER_DAY).cast("int").alias("days"), F.col("_cleared").isNotNull().alias("clears"))


def open_shares(durations: DataFrame, key: Sequence[str]) -> DataFrame:
    """The Kaplan-Meier estimate of the share still open, per ``key`` and number of days.

    ``durations`` holds ``days`` and ``clears`` (false if the end is not known
    yet). Rows are counted per day first, so the windows see days, not cases.
    """
    key = list(key)
    daily = durations.groupBy(*key, "days").agg(F.count("*").alias("_n"), F.count_if("clears").alias("cleared"))
    by_day = Window.partitionBy(*key).orderBy("days")
    at_risk = daily.withColumn("at_risk", F.sum("_n").over(Window.partitionBy(*key).orderBy(F.desc("days"))))
    return at_risk.where("cleared > 0").select(
        *key, "days", "at_risk", "cleared", F.product(1 - F.col("cleared") / F.col("at_risk")).over(by_day).alias("open_share"))


def crime_clearance_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime code, the share of cases still open after each number of days."""
    return open_shares(case_durations(feeds.read_table(spark, data_dir, "crime_revisions")), ["crm_cd"])


def reports_before(crimes: DataFrame, dates: DataFrame, days: int = 30) -> DataFrame:
    """``zip_code, date, reports``: distinct reports of the ``days`` days before each date.

    ``crimes`` holds ``zip_code, id_crime, day`` and ``dates`` holds ``zip_code,
    date``. A crime counts for the dates that follow it, so each report adds one
    where such a run of dates begins and takes one where it ends; a running sum
    over a ZIP code's calendar gives the counts. No crime meets a date in a join.
    """
    days_of = crimes.where("day IS NOT NULL").select("zip_code", "id_crime", "day").distinct()
    last = F.lag("day").over(Window.partitionBy("zip_code", "id_crime").orderBy("day"))
    # Where two runs of one report overlap, the later one begins at the end of the earlier.
    runs = days_of.select("zip_code", F.greatest(F.date_add("day", 1), F.date_add(last, days + 1)).alias("_from"),
                          F.date_add("day", days + 1).alias("_to"))
    change = lambda date, by: F.struct(F.col(date).alias("date"), F.lit(by).alias("_change"))
    changes = runs.select("zip_code", F.explode(F.array(change("_from", 1), change("_to", -1))).alias("c")).select("zip_code", "c.*")
    asked = dates.select("zip_code", "date").distinct().withColumns({"_change": F.lit(0), "_asked": F.lit(True)})
    calendar = changes.withColumn("_asked", F.lit(False)).unionByName(asked).groupBy("zip_code", "date").agg(
        F.sum("_change").alias("_change"), F.max("_asked").alias("_asked"))
    running = F.sum("_change").over(Window.partitionBy("zip_code").orderBy("date"))
    return calendar.withColumn("reports", running).where("_asked").select("zip_code", "date", "reports")


def stay_crime_exposure(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Per guest review, the crime reports in the listing's ZIP code in the days before it."""
    listings = silver.build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir))
    homes = materialize(listings.select(F.col("id").alias("listing_id"), integer_text("id").alias("_listing"), "zip_code").distinct())
    reviews = valid_reviews(feeds.guest_reviews(spark, data_dir)).where("_date IS NOT NULL").select(
        integer_text("listing_id").alias("_listing"), F.col("id").alias("review_id"), F.col("_date").alias("review_date"))
    stays = materialize(lookup_join(reviews, homes, ["_listing"], "inner").drop("_listing").distinct())
    crimes = kept_crimes(spark, data_dir).select("zip_code", "id_crime", F.to_date("occur_timestamp").alias("day"))
    counted = reports_before(crimes, stays.select("zip_code", F.col("review_date").alias("date")), days)
    return stays.join(counted.withColumnRenamed("date", "review_date"), ["zip_code", "review_date"]).select(
        "listing_id", "review_id", "review_date", "zip_code", "reports")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CRIME_CLEARANCE_CURVES_SQL = """
WITH o AS (
  SELECT dr_no, min((revised_at, revision_id)) AS opened, arg_min(crm_cd, (revised_at, revision_id)) AS crm_cd
  FROM crime_revisions WHERE status = 'IC' AND dr_no IS NOT NULL GROUP BY dr_no
),
d AS (
  SELECT o.dr_no, any_value(o.crm_cd) AS crm_cd, any_value(o.opened[1]) AS opened, min(r.revised_at) AS cleared
  FROM o LEFT JOIN crime_revisions r ON r.dr_no = o.dr_no AND r.status <> 'IC' AND (r.revised_at, r.revision_id) > o.opened
  GROUP BY o.dr_no
),
t AS (
  SELECT crm_cd, cleared IS NOT NULL AS clears,
         CAST(floor(date_diff('second', opened, coalesce(cleared, (SELECT max(revised_at) FROM crime_revisions))) / 86400) AS INT) AS days
  FROM d
),
c AS (SELECT crm_cd, days, count(*) AS cleared FROM t WHERE clears GROUP BY ALL),
r AS (
  SELECT c.crm_cd, c.days, count(*) AS at_risk, any_value(c.cleared) AS cleared
  FROM c JOIN t ON t.crm_cd IS NOT DISTINCT FROM c.crm_cd AND t.days >= c.days GROUP BY ALL
)
SELECT crm_cd, days, at_risk, cleared, product(1 - cleared / at_risk) OVER (PARTITION BY crm_cd ORDER BY days) AS open_share FROM r
"""

STAY_CRIME_EXPOSURE_SQL = f"""
WITH {silver.SILVER_CRIMES_CTE},
{silver.SILVER_LISTINGS_CTE},
g AS (
  SELECT DISTINCT l.id AS listing_id, r.id AS review_id, CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) AS review_date, l.zip_code
  FROM guest_reviews r JOIN silver_l l ON TRY_CAST(l.id AS BIGINT) = TRY_CAST(r.listing_id AS BIGINT)
  WHERE {q.integer_text('r.id')} AND {q.integer_text('r.listing_id')} AND regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(r.date, '%Y-%m-%d') IS NOT NULL
)
SELECT g.listing_id, g.review_id, g.review_date, g.zip_code, count(DISTINCT s.id_crime) AS reports
FROM g LEFT JOIN silver s ON s.zip_code = g.zip_code AND s.occur_timestamp >= g.review_date - 30 AND s.occur_timestamp < g.review_date
GROUP BY ALL
"""
