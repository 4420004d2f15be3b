"""ZIP-code level tables built on the silver tables, and the gold table.

Aggregates that need only per-ZIP figures start from the geocoded crime rows
(exact copies collapsed, with a ``_copies`` count) and the distinct-timestamp
summary of the recurrence operator, so they never expand rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.parsing import is_integer_text, parse_price, valid_point
from citylake.operators.geocode import METRES_PER_DEGREE
from citylake.operators.recurrence import mean_gap_by_key
from citylake.plans import silver
from citylake.plans import sqlparts as q
from citylake.session import new_work_path, stored
from citylake.sources import feeds
from citylake.sources.sinks import read_table_at, write_table


def kept_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.crimes_with_zip(feeds.crime_reports(spark, data_dir), feeds.street_segments(spark, data_dir))


def zip_crime_stats(kept: DataFrame) -> DataFrame:
    """Per ZIP: incidents (rows), reports (distinct id_crime), first and last
    occurrence and the mean time between crimes."""
    kept = stored(kept.select("zip_code", "id_crime", "occur_timestamp", "_copies"), "placed-crimes")
    base = kept.groupBy("zip_code").agg(
        F.sum("_copies").alias("incidents"),
        F.min("occur_timestamp").alias("first_occurrence"),
        F.max("occur_timestamp").alias("last_occurrence"),
    )
    reports = kept.select("zip_code", "id_crime").distinct().groupBy("zip_code").agg(F.count(F.lit(1)).alias("reports"))
    mtbc = mean_gap_by_key(kept, ["zip_code"], "occur_timestamp", copies="_copies").drop("timed_rows")
    return base.join(reports, "zip_code").join(mtbc, "zip_code", "left")


def zip_crime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code: incidents, reports, first and last occurrence, mean days
    between crimes."""
    s = zip_crime_stats(kept_crimes(spark, data_dir))
    return s.select("zip_code", "incidents", "reports", "first_occurrence", "last_occurrence", "mtbc_in_days")


def crime_code_mix_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP and crime code: distinct reports and their share of the ZIP's."""
    kept = kept_crimes(spark, data_dir)
    per_code = kept.select("zip_code", "crime_code", "id_crime").distinct().groupBy("zip_code", "crime_code").agg(
        F.count(F.lit(1)).alias("reports"))
    per_zip = kept.select("zip_code", "id_crime").distinct().groupBy("zip_code").agg(F.count(F.lit(1)).alias("_zip"))
    return per_code.join(per_zip, "zip_code").select(
        "zip_code", "crime_code", "reports", (F.col("reports") / F.col("_zip")).alias("share"))


def monthly_crimes_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per ZIP code and month of occurrence."""
    kept = kept_crimes(spark, data_dir).where(F.col("occur_timestamp").isNotNull())
    m = kept.select("zip_code", F.date_format("occur_timestamp", "yyyy-MM").alias("month"), "id_crime").distinct()
    return m.groupBy("zip_code", "month").agg(F.count(F.lit(1)).alias("reports"))


def yearly_mtbc_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code and year: distinct reports and mean days between crimes
    within that year."""
    kept = kept_crimes(spark, data_dir).where(F.col("occur_timestamp").isNotNull())
    kept = kept.withColumn("year", F.year("occur_timestamp"))
    reports = kept.select("zip_code", "year", "id_crime").distinct().groupBy("zip_code", "year").agg(
        F.count(F.lit(1)).alias("reports"))
    mtbc = mean_gap_by_key(kept, ["zip_code", "year"], "occur_timestamp", copies="_copies").drop("timed_rows")
    return reports.join(mtbc, ["zip_code", "year"]).select("zip_code", "year", "reports", "mtbc_in_days")


def approx_gap_quantiles_by_zip(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the day gaps per ZIP code
    (mergeable quantile sketches, so a large ZIP is summarised map-side)."""
    s = silver.build_silver_crimes(feeds.crime_reports(spark, data_dir), feeds.street_segments(spark, data_dir))
    g = s.where(F.col("diff_days").isNotNull()).groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("diff_days", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("zip_code", "gaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir))


def zip_listing_stats(listings: DataFrame) -> DataFrame:
    p = parse_price("price")
    entire = F.lower(F.trim("room_type")) == "entire home/apt"
    return listings.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(p).alias("priced"),
        F.avg(p).alias("mean_price"),
        F.count_if(F.coalesce(entire, F.lit(False))).alias("entire_homes"),
    )


def zip_listing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code: cleaned listings, listings with a usable price, mean price
    and entire homes."""
    return zip_listing_stats(_silver_listings(spark, data_dir))


def _review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts per listing, counted without gathering them."""
    rows = feeds.guest_reviews(spark, data_dir).where(is_integer_text("listing_id"))
    return rows.groupBy(F.col("listing_id").alias("id")).agg(F.count("comments").alias("reviews"))


def listing_crime_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing with its ZIP's crime count and mean days between
    crimes, and its review count: the joined silver table."""
    listings = _silver_listings(spark, data_dir).select("id", "zip_code")
    crimes = zip_crime_stats(kept_crimes(spark, data_dir)).select(
        "zip_code", F.col("reports").alias("zip_reports"), "mtbc_in_days")
    out = listings.join(crimes, "zip_code", "left").join(_review_counts(spark, data_dir), "id", "left")
    return out.select(
        "id", "zip_code", F.coalesce("zip_reports", F.lit(0)).alias("zip_reports"), "mtbc_in_days",
        F.coalesce("reviews", F.lit(0)).alias("reviews"))


def zip_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP code and year, the mean days between crimes beside those of the
    year before; ``worse`` when crimes follow each other faster."""
    t = F.col("occur_timestamp")
    years = kept_crimes(spark, data_dir).where(t.isNotNull()).groupBy("zip_code", F.year(t).alias("year")).agg(
        F.sum("_copies").alias("n"), F.min(t).alias("first"), F.max(t).alias("last")).where("n > 1")
    gaps = years.select("zip_code", "year", (
        F.timestamp_diff("SECOND", F.col("first"), F.col("last")) / 86400 / (F.col("n") - 1)).alias("mean_gap_days"))
    before = gaps.select("zip_code", (F.col("year") + 1).alias("year"), F.col("mean_gap_days").alias("previous_gap_days"))
    change = F.round(F.col("mean_gap_days") - F.col("previous_gap_days"), 6)
    return gaps.join(before, ["zip_code", "year"]).select(
        "zip_code", "year", "mean_gap_days", "previous_gap_days", change.alias("change_days"), (change < 0).alias("worse"))


def host_crime_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host, the mean crime count and mean days between crimes over the
    ZIP codes of their listings; each listing counts once."""
    hosts = feeds.rental_listings(spark, data_dir).select("host_id", "id")
    exposed = listing_crime_exposure(spark, data_dir).select("id", "zip_reports", "mtbc_in_days", F.lit(1).alias("_one"))
    return hosts.join(exposed, "id", "left").groupBy("host_id").agg(
        F.count("_one").alias("listings"), F.avg("zip_reports").alias("mean_zip_reports"),
        F.avg("mtbc_in_days").alias("mean_mtbc_in_days"))


def build_zip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    crimes = zip_crime_stats(kept_crimes(spark, data_dir)).select("zip_code", "reports", "mtbc_in_days")
    listings = _silver_listings(spark, data_dir)
    lstats = listings.groupBy("zip_code").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(parse_price("price")).alias("mean_price"))
    reviews = listings.select("id", "zip_code").join(_review_counts(spark, data_dir), "id").groupBy("zip_code").agg(
        F.sum("reviews").alias("reviews"))
    out = crimes.join(lstats, "zip_code", "full").join(reviews, "zip_code", "left")
    return out.select(
        "zip_code",
        F.coalesce("reports", F.lit(0)).alias("reports"),
        "mtbc_in_days",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        "mean_price",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
    )


def zip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold table per ZIP code (crime frequency, mean days between crimes,
    listing supply, mean price, review volume), written and read back."""
    df = build_zip_profile(spark, data_dir)
    path = new_work_path(spark, "gold-zip-profile")
    write_table(df, path)
    return read_table_at(spark, path, df.schema)


def crimes_near_listings(spark: SparkSession, data_dir: str, radius_m: float = 250.0) -> DataFrame:
    """For each cleaned listing, distinct crime reports within ``radius_m``.

    Listings are spread over the grid cells their radius touches and meet the
    distinct crime points of those cells. Reports recorded at one point only
    (nearly all) are counted through per-point counts, so a point holding a
    large share of all reports is never expanded per listing; the few
    reports recorded at several points are de-duplicated per listing exactly.
    """
    listings = _silver_listings(spark, data_dir).select("id", F.col("latitude").alias("llat"), F.col("longitude").alias("llon"))
    crimes = feeds.crime_reports(spark, data_dir)
    lat, lon = valid_point("lat", "lon")
    pts = crimes.select("dr_no", lat.alias("plat"), lon.alias("plon")).where(
        F.col("plat").isNotNull() & ~((F.col("plat") == 0) & (F.col("plon") == 0))).distinct()
    points_per_report = pts.groupBy("dr_no").agg(F.count(F.lit(1)).alias("_npts"))
    tagged = pts.join(points_per_report, "dr_no")
    per_point = tagged.groupBy("plat", "plon").agg(
        F.count_if(F.col("_npts") == 1).alias("_single"))
    multi = tagged.where(F.col("_npts") > 1).select("plat", "plon", "dr_no")

    cell = radius_m / METRES_PER_DEGREE
    pad_lon = F.lit(radius_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(F.least(F.abs("llat") + cell, F.lit(89.9)))))
    around = (
        listings.withColumn("cell_r", F.explode(F.sequence(F.floor((F.col("llat") - cell) / cell), F.floor((F.col("llat") + cell) / cell))))
        .withColumn("cell_c", F.explode(F.sequence(F.floor((F.col("llon") - pad_lon) / cell), F.floor((F.col("llon") + pad_lon) / cell))))
    )
    pcell = per_point.withColumn("cell_r", F.floor(F.col("plat") / cell)).withColumn("cell_c", F.floor(F.col("plon") / cell))
    dist = F.sqrt(
        F.pow((F.col("plat") - F.col("llat")) * METRES_PER_DEGREE, 2)
        + F.pow((F.col("plon") - F.col("llon")) * METRES_PER_DEGREE * F.cos(F.radians("llat")), 2))
    pairs = around.join(pcell, ["cell_r", "cell_c"]).where(dist <= radius_m).select("id", "plat", "plon", "_single")
    single = pairs.groupBy("id").agg(F.sum("_single").alias("_single"))
    multiple = pairs.select("id", "plat", "plon").join(multi, ["plat", "plon"]).select("id", "dr_no").distinct().groupBy(
        "id").agg(F.count(F.lit(1)).alias("_multi"))
    out = listings.select("id").join(single, "id", "left").join(multiple, "id", "left")
    return out.select("id", (F.coalesce("_single", F.lit(0)) + F.coalesce("_multi", F.lit(0))).cast("long").alias("reports"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SILVER = silver.SILVER_CRIMES_CTE
_LISTINGS = silver.SILVER_LISTINGS_CTE

ZIP_CRIME_SUMMARY_SQL = f"""
WITH {_SILVER}
SELECT zip_code, count(*) AS incidents, count(DISTINCT id_crime) AS reports, min(occur_timestamp) AS first_occurrence,
       max(occur_timestamp) AS last_occurrence, any_value(mtbc_in_days) AS mtbc_in_days
FROM silver GROUP BY zip_code
"""

CRIME_CODE_MIX_BY_ZIP_SQL = f"""
WITH {_SILVER},
z AS (SELECT zip_code, count(DISTINCT id_crime) AS n FROM silver GROUP BY zip_code)
SELECT s.zip_code, s.crime_code, count(DISTINCT s.id_crime) AS reports, count(DISTINCT s.id_crime) / any_value(z.n) AS share
FROM silver s JOIN z USING (zip_code) GROUP BY s.zip_code, s.crime_code
"""

MONTHLY_CRIMES_BY_ZIP_SQL = f"""
WITH {_SILVER}
SELECT zip_code, strftime(occur_timestamp, '%Y-%m') AS month, count(DISTINCT id_crime) AS reports
FROM silver WHERE occur_timestamp IS NOT NULL GROUP BY ALL
"""

YEARLY_MTBC_BY_ZIP_SQL = f"""
WITH {_SILVER},
y AS (
  SELECT zip_code, CAST(year(occur_timestamp) AS INTEGER) AS year, id_crime,
         round(date_diff('second', lag(occur_timestamp) OVER (PARTITION BY zip_code, year(occur_timestamp)
               ORDER BY occur_timestamp, id_crime), occur_timestamp) / 86400.0, 0) AS gap
  FROM silver WHERE occur_timestamp IS NOT NULL
)
SELECT zip_code, year, count(DISTINCT id_crime) AS reports, CAST(round(avg(gap), 0) AS DOUBLE) AS mtbc_in_days
FROM y GROUP BY zip_code, year
"""

ZIP_LISTING_SUMMARY_SQL = f"""
WITH {_LISTINGS}
SELECT zip_code, count(*) AS listings, count({q.price('price')}) AS priced, avg({q.price('price')}) AS mean_price,
       count(*) FILTER (WHERE lower(trim(room_type)) = 'entire home/apt') AS entire_homes
FROM silver_l GROUP BY zip_code
"""

_ZIP_PARTS = f"""
{_SILVER},
{_LISTINGS},
zc AS (SELECT zip_code, count(DISTINCT id_crime) AS reports, any_value(mtbc_in_days) AS mtbc_in_days FROM silver GROUP BY zip_code),
rc AS (
  SELECT listing_id, count(comments) AS reviews FROM guest_reviews WHERE {q.integer_text('listing_id')} GROUP BY listing_id
)"""

LISTING_CRIME_EXPOSURE_SQL = f"""
WITH {_ZIP_PARTS}
SELECT l.id, l.zip_code, coalesce(zc.reports, 0) AS zip_reports, zc.mtbc_in_days, coalesce(rc.reviews, 0) AS reviews
FROM silver_l l LEFT JOIN zc USING (zip_code) LEFT JOIN rc ON rc.listing_id = l.id
"""

ZIP_PROFILE_SQL = f"""
WITH {_ZIP_PARTS},
zl AS (
  SELECT l.zip_code, count(*) AS listings, avg({q.price('l.price')}) AS mean_price, sum(coalesce(rc.reviews, 0)) AS reviews
  FROM silver_l l LEFT JOIN rc ON rc.listing_id = l.id GROUP BY l.zip_code
)
SELECT coalesce(zc.zip_code, zl.zip_code) AS zip_code, coalesce(zc.reports, 0) AS reports, zc.mtbc_in_days,
       coalesce(zl.listings, 0) AS listings, zl.mean_price, CAST(coalesce(zl.reviews, 0) AS BIGINT) AS reviews
FROM zc FULL JOIN zl ON zc.zip_code = zl.zip_code
"""

CRIMES_NEAR_LISTINGS_SQL = f"""
WITH {_LISTINGS},
cp AS (
  SELECT DISTINCT dr_no, {q.valid_lat('lat', 'lon')} AS plat, {q.valid_lon('lat', 'lon')} AS plon FROM crime_reports
),
c AS (SELECT * FROM cp WHERE plat IS NOT NULL AND NOT (plat = 0 AND plon = 0))
SELECT l.id, count(DISTINCT c.dr_no) AS reports
FROM silver_l l LEFT JOIN c
  ON abs(c.plat - l.latitude) < 0.01 AND abs(c.plon - l.longitude) < 0.01
 AND sqrt(pow((c.plat - l.latitude) * 111320.0, 2) + pow((c.plon - l.longitude) * 111320.0 * cos(radians(l.latitude)), 2)) <= 250
GROUP BY l.id
"""
