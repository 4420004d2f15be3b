"""Reports over the review export and the listing snapshot.

A review is a row whose ``id`` and ``listing_id`` are integer text; listing
ids match listings by integer value (``007`` names listing ``7``). Listings
and reviews meet in equi-joins on that integer key; review-side distinct
counts are taken over de-duplicated keys first, so the hot listing's rows are
aggregated map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.parsing import integer_text, is_integer_text, whole_date
from citylake.plans import sqlparts as q
from citylake.sources import feeds


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Rows whose id and listing_id are integer text, with ``_lid`` (the
    listing id as a number) and ``_date`` (the review date when valid)."""
    return reviews.where(is_integer_text("id") & is_integer_text("listing_id")).withColumn(
        "_lid", integer_text("listing_id")).withColumn("_date", whole_date("date"))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_reviews(feeds.guest_reviews(spark, data_dir))


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.rental_listings(spark, data_dir).withColumn("_lid", integer_text("id"))


def review_stats_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing id of the reviews: distinct reviews and reviewers, first and
    last review date."""
    r = _reviews(spark, data_dir)
    return r.groupBy("listing_id").agg(
        F.count_distinct("id").alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )


def approx_distinct_reviewers(spark: SparkSession, data_dir: str, log2_size: int = 14) -> DataFrame:
    """Per listing id of the reviews: estimated distinct reviewers (HyperLogLog
    sketches merged across partitions). A sketch starts small and grows to at
    most ``2 ** log2_size`` registers: a relative standard error of 0.8 %."""
    r = _reviews(spark, data_dir)
    return r.groupBy("listing_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("reviewer_id", log2_size)).alias("reviewers_est"))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (listing_id, id) of reviews naming no listing of the snapshot."""
    r = _reviews(spark, data_dir).select("listing_id", "id", "_lid").distinct()
    ids = _listings(spark, data_dir).where(F.col("_lid").isNotNull()).select("_lid").distinct()
    return r.join(ids, "_lid", "left_anti").select("listing_id", "id")


def listings_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that no review names, with their claimed review count."""
    named = _reviews(spark, data_dir).select("_lid").distinct()
    l = _listings(spark, data_dir)
    return l.join(named, "_lid", "left_anti").select("id", "number_of_reviews")


def _per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _reviews(spark, data_dir)
    return r.groupBy("_lid").agg(F.count_distinct("id").alias("actual_reviews"), F.max("_date").alias("actual_last"))


def listing_review_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed review count and last review date of each listing against what
    the review feed holds."""
    l = _listings(spark, data_dir)
    t = F.trim("number_of_reviews")
    claimed = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    out = l.join(_per_listing(spark, data_dir), "_lid", "left").select(
        "id",
        claimed.alias("claimed_reviews"),
        F.coalesce("actual_reviews", F.lit(0)).alias("actual_reviews"),
        whole_date("last_review").alias("claimed_last"),
        "actual_last",
    )
    return out.withColumn(
        "matches", F.coalesce(F.col("claimed_reviews") == F.col("actual_reviews"), F.lit(False)))


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listings, neighbourhoods, host names and the largest claimed
    listing count."""
    l = feeds.rental_listings(spark, data_dir)
    t = F.trim("calculated_host_listings_count")
    claimed = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    return l.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("neighbourhood").alias("neighbourhoods"),
        F.count_distinct("host_name").alias("names"),
        F.max(claimed).alias("claimed_count"),
    )


def host_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: distinct reviews of their listings and listings reviewed."""
    l = _listings(spark, data_dir).select("host_id", "_lid")
    pairs = _reviews(spark, data_dir).select("_lid", "id").distinct()
    # The reviews are the large, skewed side: as the left side of an inner join they can be split.
    reviewed = pairs.where(F.col("id").isNotNull()).join(l, "_lid").groupBy("host_id").agg(
        F.count_distinct("id").alias("reviews"), F.count_distinct("_lid").alias("listings_reviewed"))
    hosts = l.select("host_id").distinct().alias("h")
    return hosts.join(reviewed.alias("r"), F.col("h.host_id").eqNullSafe(F.col("r.host_id")), "left").select(
        "h.host_id", F.coalesce("reviews", F.lit(0)).alias("reviews"),
        F.coalesce("listings_reviewed", F.lit(0)).alias("listings_reviewed"))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: distinct reviews, distinct listings, first and last date."""
    r = _reviews(spark, data_dir).where(F.col("reviewer_id").isNotNull())
    return r.groupBy("reviewer_id").agg(
        F.count_distinct("id").alias("reviews"),
        F.count_distinct("listing_id").alias("listings"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
    )


def clean_text(c) -> F.Column:
    """HTML line breaks and line ends become spaces, white-space runs (Unicode
    included) one space, trimmed; an empty result is NULL."""
    t = F.regexp_replace(c, r"(?i)<br(>| ?/>)", " ")
    t = F.regexp_replace(t, r"[\r\n]", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    t = F.regexp_replace(t, r"^ | $", "")
    return F.nullif(t, F.lit(""))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised review text and its word count, per distinct (id, comments)."""
    r = _reviews(spark, data_dir).select("id", "comments").distinct()
    c = clean_text(F.col("comments"))
    return r.select(
        "id", c.alias("clean_text"),
        F.when(c.isNull(), F.lit(0)).otherwise(F.size(F.split(c, " "))).cast("long").alias("words"))


def reviews_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews and reviewed listings per month of review."""
    r = _reviews(spark, data_dir).where(F.col("_date").isNotNull())
    return r.groupBy(F.date_format("_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("id").alias("reviews"), F.count_distinct("listing_id").alias("listings"))


def neighbourhood_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighbourhood: listings and distinct reviews of those listings."""
    l = _listings(spark, data_dir).select("neighbourhood_group", "neighbourhood", "_lid")
    listings = l.groupBy("neighbourhood_group", "neighbourhood").agg(F.count(F.lit(1)).alias("listings"))
    pairs = _reviews(spark, data_dir).select("_lid", "id").distinct()
    reviews = l.join(pairs, "_lid").groupBy("neighbourhood_group", "neighbourhood").agg(
        F.count_distinct("id").alias("reviews"))
    out = listings.join(reviews, ["neighbourhood_group", "neighbourhood"], "left")
    return out.select("neighbourhood_group", "neighbourhood", "listings", F.coalesce("reviews", F.lit(0)).alias("reviews"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_R = f"""
r AS (
  SELECT *, CAST(listing_id AS BIGINT) AS lid, {q.ymd('date')} AS d FROM guest_reviews
  WHERE {q.integer_text('id')} AND {q.integer_text('listing_id')}
),
l AS (SELECT *, CASE WHEN {q.integer_text('id')} THEN CAST(id AS BIGINT) END AS lid FROM rental_listings)"""

REVIEW_STATS_PER_LISTING_SQL = f"""
WITH {_R}
SELECT listing_id, count(DISTINCT id) AS reviews, count(DISTINCT reviewer_id) AS reviewers, min(d) AS first_date, max(d) AS last_date
FROM r GROUP BY listing_id
"""

ORPHAN_REVIEWS_SQL = f"""
WITH {_R}
SELECT DISTINCT listing_id, id FROM r WHERE lid NOT IN (SELECT lid FROM l WHERE lid IS NOT NULL)
"""

LISTINGS_WITHOUT_REVIEWS_SQL = f"""
WITH {_R}
SELECT id, number_of_reviews FROM l WHERE lid IS NULL OR lid NOT IN (SELECT lid FROM r)
"""

LISTING_REVIEW_CONSISTENCY_SQL = f"""
WITH {_R},
a AS (SELECT lid, count(DISTINCT id) AS actual_reviews, max(d) AS actual_last FROM r GROUP BY lid),
x AS (
  SELECT l.id,
         CASE WHEN regexp_full_match(trim(l.number_of_reviews), '[0-9]+') THEN TRY_CAST(trim(l.number_of_reviews) AS BIGINT) END AS claimed_reviews,
         coalesce(a.actual_reviews, 0) AS actual_reviews, {q.ymd('l.last_review')} AS claimed_last, a.actual_last
  FROM l LEFT JOIN a ON a.lid = l.lid
)
SELECT *, coalesce(claimed_reviews = actual_reviews, false) AS matches FROM x
"""

HOST_PORTFOLIO_SQL = """
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood) AS neighbourhoods, count(DISTINCT host_name) AS names,
       max(CASE WHEN regexp_full_match(trim(calculated_host_listings_count), '[0-9]+')
                THEN TRY_CAST(trim(calculated_host_listings_count) AS BIGINT) END) AS claimed_count
FROM rental_listings GROUP BY host_id
"""

HOST_REVIEW_TOTALS_SQL = f"""
WITH {_R}
SELECT l.host_id, count(DISTINCT r.id) AS reviews, count(DISTINCT CASE WHEN r.id IS NOT NULL THEN l.lid END) AS listings_reviewed
FROM l LEFT JOIN r ON r.lid = l.lid GROUP BY l.host_id
"""

REVIEWER_ACTIVITY_SQL = f"""
WITH {_R}
SELECT reviewer_id, count(DISTINCT id) AS reviews, count(DISTINCT listing_id) AS listings, min(d) AS first_date, max(d) AS last_date
FROM r WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

REVIEWS_BY_MONTH_SQL = f"""
WITH {_R}
SELECT strftime(d, '%Y-%m') AS month, count(DISTINCT id) AS reviews, count(DISTINCT listing_id) AS listings
FROM r WHERE d IS NOT NULL GROUP BY 1
"""

NEIGHBOURHOOD_REVIEW_VOLUME_SQL = f"""
WITH {_R},
n AS (SELECT neighbourhood_group, neighbourhood, count(*) AS listings FROM l GROUP BY ALL),
v AS (SELECT l.neighbourhood_group, l.neighbourhood, count(DISTINCT r.id) AS reviews FROM l JOIN r ON r.lid = l.lid GROUP BY ALL)
SELECT n.neighbourhood_group, n.neighbourhood, n.listings, coalesce(v.reviews, 0) AS reviews
FROM n LEFT JOIN v ON n.neighbourhood_group IS NOT DISTINCT FROM v.neighbourhood_group
                  AND n.neighbourhood IS NOT DISTINCT FROM v.neighbourhood
"""
