"""Questions across feeds, answered per ZIP code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citylake.functions.parsing import integer_text, is_integer_text, parse_price
from citylake.operators.joins import lookup_join, materialize
from citylake.operators.recurrence import mean_gap_by_key
from citylake.plans import silver
from citylake.plans import sqlparts as q
from citylake.plans.zip_reports import kept_crimes
from citylake.sources import feeds

SAFETY_TERMS = ("safe", "safety", "unsafe", "dangerous", "seguro", "segura", "peligroso", "peligrosa")


def _silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir))


def weekly_spikes(counts: DataFrame, least: int = 5, weeks: int = 8, deviations: int = 3) -> DataFrame:
    """Weeks whose count exceeds the mean of the ``weeks`` before by more than
    ``deviations`` standard deviations.

    ``counts`` holds ``zip_code, week_start, reports`` for weeks with reports;
    others count as 0. The first ``weeks`` weeks of the table have no baseline.
    The comparison is in whole numbers, so equality is never an alert.
    """
    counts = materialize(counts)
    first = counts.agg(F.min("week_start")).first()[0]
    n, total, squares = F.col("reports"), F.coalesce("_sum", F.lit(0)), F.coalesce("_squares", F.lit(0))
    before = Window.partitionBy("zip_code").orderBy("_week").rangeBetween(-weeks, -1)
    seen = counts.withColumn("_week", F.floor(F.date_diff("week_start", F.lit(first)) / 7)).withColumn(
        "_sum", F.sum("reports").over(before)).withColumn("_squares", F.sum(n * n).over(before))
    above = n * weeks - total
    return seen.where((F.col("_week") >= weeks) & (n >= least) & (above > 0)
                      & (above * above > deviations**2 * (squares * weeks - total * total))).select(
        "zip_code", "week_start", "reports", (total / weeks).alias("baseline_mean"))


def zip_crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP codes and weeks with far more crimes than in the eight weeks before."""
    rows = kept_crimes(spark, data_dir).where("occur_timestamp IS NOT NULL").select(
        "zip_code", F.date_trunc("week", "occur_timestamp").cast("date").alias("week_start"), "id_crime")
    return weekly_spikes(rows.distinct().groupBy("zip_code", "week_start").agg(F.count("id_crime").alias("reports")))


def safety_mentions_by_zip(spark: SparkSession, data_dir: str, terms: Sequence[str] = SAFETY_TERMS) -> DataFrame:
    """Per ZIP code with listings: reviews, those with one of ``terms`` as a word,
    and the mean days between crimes."""
    listings = materialize(_silver_listings(spark, data_dir).select("zip_code", integer_text("id").alias("_listing")).distinct())
    word = rf"(?<!\p{{L}})(?:{'|'.join(terms)})(?!\p{{L}})"
    reviews = feeds.guest_reviews(spark, data_dir).where(is_integer_text("id") & is_integer_text("listing_id")).select(
        integer_text("listing_id").alias("_listing"), "id", F.coalesce(F.lower("comments").rlike(word), F.lit(False)).alias("_says"))
    found = lookup_join(reviews, listings, ["_listing"], "inner").groupBy("zip_code", "id").agg(F.max("_says").alias("_says"))
    said = found.groupBy("zip_code").agg(F.count("id").alias("reviews"), F.count_if("_says").alias("mentions"))
    gaps = mean_gap_by_key(kept_crimes(spark, data_dir), ["zip_code"], "occur_timestamp", copies="_copies")
    return listings.select("zip_code").distinct().join(said, "zip_code", "left").join(gaps, "zip_code", "left").select(
        "zip_code", F.coalesce("reviews", F.lit(0)).alias("reviews"), F.coalesce("mentions", F.lit(0)).alias("mentions"),
        (F.col("mentions") / F.col("reviews")).alias("mention_share"), "mtbc_in_days")


def least_squares(rows: DataFrame) -> DataFrame:
    """Fit ``y = intercept + log_reports * ln(1 + zip_reports) + entire_home * entire``.

    ``rows`` holds ``y``, ``zip_reports`` and ``entire`` (0 or 1). Only variances
    and covariances are gathered, in one aggregate. Estimates are NULL unless
    both kinds occur and one of them with different ``zip_reports``; else they
    would not be unique.
    """
    x, h, y = F.log1p("zip_reports"), F.col("entire").cast("double"), F.col("y")
    of = lambda kind: F.when(F.col("entire") == kind, F.col("zip_reports"))
    s = rows.agg(
        F.count("y").alias("n"), F.avg(x).alias("x"), F.avg(h).alias("h"), F.avg(y).alias("y"),
        F.var_pop(x).alias("xx"), F.var_pop(h).alias("hh"), F.var_pop(y).alias("yy"),
        F.covar_pop(x, h).alias("xh"), F.covar_pop(x, y).alias("xy"), F.covar_pop(h, y).alias("hy"),
        *[f(of(k)).alias(f"{f.__name__}{k}") for k in (0, 1) for f in (F.min, F.max)])
    s = s.withColumn("d", F.expr("IF(min0 < max0 AND min1 IS NOT NULL OR min1 < max1 AND min0 IS NOT NULL, xx * hh - xh * xh, NULL)"))
    s = s.selectExpr("*", "(hh * xy - xh * hy) / d AS bx", "(xx * hy - xh * xy) / d AS bh")
    s = s.selectExpr("*", "IF(n > 3, greatest(yy - bx * xy - bh * hy, 0D) / nullif(n - 3, 0), NULL) AS v")
    return s.selectExpr("""stack(3,
        'intercept', y - bx * x - bh * h, sqrt(v * (1 + (x * x * hh - 2 * x * h * xh + h * h * xx) / d)), n,
        'log_reports', bx, sqrt(v * hh / d), n,
        'entire_home', bh, sqrt(v * xx / d), n) AS (term, estimate, std_error, listings)""")


def price_crime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How nightly prices vary with the crimes in a listing's ZIP code."""
    crimes = kept_crimes(spark, data_dir).select("zip_code", "id_crime").distinct().groupBy("zip_code").agg(
        F.count("id_crime").alias("_reports"))
    entire = F.coalesce(F.lower(F.trim("room_type")) == "entire home/apt", F.lit(False)).cast("int")
    priced = _silver_listings(spark, data_dir).where(parse_price("price") > 0)
    return least_squares(priced.join(crimes, "zip_code", "left").select(
        F.log(parse_price("price")).alias("y"), F.coalesce("_reports", F.lit(0)).alias("zip_reports"), entire.alias("entire")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ZIP_CRIME_SPIKES_SQL = f"""
WITH {silver.SILVER_CRIMES_CTE},
c AS (
  SELECT zip_code, CAST(date_trunc('week', occur_timestamp) AS DATE) AS week_start, count(DISTINCT id_crime) AS reports
  FROM silver WHERE occur_timestamp IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT c.zip_code, c.week_start, c.reports, coalesce(sum(p.reports), 0) AS s, coalesce(sum(p.reports * p.reports), 0) AS s2
  FROM c LEFT JOIN c p ON p.zip_code = c.zip_code AND p.week_start < c.week_start AND p.week_start >= c.week_start - 56
  GROUP BY ALL
)
SELECT zip_code, week_start, reports, s / 8 AS baseline_mean FROM b
WHERE reports >= 5 AND week_start - 56 >= (SELECT min(week_start) FROM c)
  AND 8 * reports > s AND (8 * reports - s) * (8 * reports - s) > 9 * (8 * s2 - s * s)
"""

SAFETY_MENTIONS_BY_ZIP_SQL = f"""
WITH {silver.SILVER_CRIMES_CTE},
{silver.SILVER_LISTINGS_CTE},
r AS (
  SELECT l.zip_code, g.id,
         max(coalesce(len(list_intersect(regexp_extract_all(lower(g.comments), '\\p{{L}}+'), {list(SAFETY_TERMS)})) > 0, false)) AS says
  FROM guest_reviews g JOIN silver_l l ON TRY_CAST(l.id AS BIGINT) = TRY_CAST(g.listing_id AS BIGINT)
  WHERE {q.integer_text('g.id')} AND {q.integer_text('g.listing_id')} GROUP BY ALL
),
m AS (SELECT zip_code, count(*) AS reviews, count(*) FILTER (WHERE says) AS mentions FROM r GROUP BY zip_code),
z AS (SELECT zip_code, any_value(mtbc_in_days) AS mtbc_in_days FROM silver GROUP BY zip_code)
SELECT l.zip_code, coalesce(m.reviews, 0) AS reviews, coalesce(m.mentions, 0) AS mentions,
       m.mentions / m.reviews AS mention_share, z.mtbc_in_days
FROM (SELECT DISTINCT zip_code FROM silver_l) l LEFT JOIN m USING (zip_code) LEFT JOIN z USING (zip_code)
"""
