"""Silver tables: cleaned, geocoded and documented crimes, listings and reviews.

* crimes   one row per incident row with a victim sex and a ZIP code, with the
           previous incident time in its ZIP, the gap in days and the ZIP's
           mean gap (mean time between crimes);
* listings one row per listing whose point parses and geocodes to a ZIP code;
* comments one row per integer listing id with all its review texts in review
           id order.

Points are geocoded once each (distinct points, materialised) and joined back
through a size-checked, skew-aware lookup join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from citylake.functions.occurrence import occurrence_time
from citylake.functions.parsing import integer_text, is_integer_text, plain_decimal, valid_point
from citylake.operators.collect import collect_ordered
from citylake.operators.geocode import reverse_geocode
from citylake.operators.joins import lookup_join, materialize
from citylake.operators.metadata import describe_columns
from citylake.operators.recurrence import time_between_events
from citylake.plans import sqlparts as q
from citylake.session import new_work_path, stored
from citylake.sources import feeds
from citylake.sources.sinks import read_table_at, write_table

CRIME_COMMENTS = {
    "id_crime": "Report number of the crime or incident.",
    "crime_code": "Code of the crime category.",
    "crime_description": "Text of the crime category.",
    "vict_age": "Age of the victim as reported.",
    "vict_sex": "Sex of the victim as reported.",
    "latitude": "Latitude of the incident in decimal degrees, as reported.",
    "longitude": "Longitude of the incident in decimal degrees, as reported.",
    "crime_address": "Street address interpolated from the nearest street segment.",
    "zip_code": "Five-digit ZIP code of the incident location.",
    "occur_timestamp": "When the incident happened (no time zone).",
    "previous_date": "When the preceding incident in the same ZIP code happened.",
    "diff_days": "Whole days since the preceding incident in the same ZIP code.",
    "mtbc_in_days": "Mean time between crimes in the ZIP code, in whole days.",
}

LISTING_COMMENTS = {
    "id": "Listing identifier.",
    "description": "Listing title.",
    "latitude": "Latitude of the listing in decimal degrees.",
    "longitude": "Longitude of the listing in decimal degrees.",
    "room_type": "Kind of accommodation offered.",
    "price": "Nightly price as published.",
    "listing_address": "Street address interpolated from the nearest street segment.",
    "zip_code": "Five-digit ZIP code of the listing location.",
}

COMMENT_COMMENTS = {
    "listing_id": "Listing identifier the reviews belong to.",
    "all_comments": "Every guest review text of the listing, in review id order.",
}

SILVER_CRIME_COLUMNS = tuple(CRIME_COMMENTS)
SILVER_LISTING_COLUMNS = tuple(LISTING_COMMENTS)
SILVER_COMMENT_COLUMNS = tuple(COMMENT_COMMENTS)


def geocode_lookup(points: DataFrame, segments: DataFrame, radius_m: float = 400.0) -> DataFrame:
    """Distinct ``(_lat, _lon)`` points geocoded once and materialised."""
    distinct = points.where(F.col("_lat").isNotNull()).select("_lat", "_lon").distinct()
    geo = reverse_geocode(distinct, segments, radius_m, lat="_lat", lon="_lon")
    return materialize(geo)


def crimes_with_zip(crimes: DataFrame, segments: DataFrame, radius_m: float = 400.0,
                    time_col=occurrence_time, also: Sequence[str] = ()) -> DataFrame:
    """Crime rows that name a victim sex, with address and ZIP, before the
    time-between step. Exact copies are collapsed into ``_copies``. Columns
    named in ``also`` are carried along."""
    lat, lon = valid_point("lat", "lon")
    rows = crimes.select(
        F.col("dr_no").alias("id_crime"),
        F.col("crm_cd").alias("crime_code"),
        F.col("crm_cd_desc").alias("crime_description"),
        "vict_age",
        "vict_sex",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        time_col("date_occ", "time_occ").alias("occur_timestamp"),
        lat.alias("_lat"),
        lon.alias("_lon"),
        *also,
    ).where(F.col("vict_sex").isNotNull() & (F.col("vict_sex") != "None"))
    # Stored once, since both the points to geocode and the rows to join are read from them.
    rows = stored(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies")), "cleaned-crimes")
    geo = geocode_lookup(rows, segments, radius_m).withColumnRenamed("address", "crime_address")
    joined = lookup_join(rows, geo.drop("seg_id"), ["_lat", "_lon"], "inner")
    return joined.where(F.col("zip_code").isNotNull()).drop("_lat", "_lon")


def build_silver_crimes(crimes: DataFrame, segments: DataFrame, radius_m: float = 400.0,
                        time_col=occurrence_time) -> DataFrame:
    """Silver crimes (13 documented columns) from the raw incident feed."""
    kept = crimes_with_zip(crimes, segments, radius_m, time_col)
    order = ["id_crime", "crime_code", "crime_description", "vict_age", "vict_sex",
             "latitude", "longitude", "crime_address"]
    out = time_between_events(kept, ["zip_code"], "occur_timestamp", order=order, copies="_copies")
    return describe_columns(out.select(*SILVER_CRIME_COLUMNS), CRIME_COMMENTS)


def build_silver_listings(listings: DataFrame, segments: DataFrame, radius_m: float = 400.0,
                          null_text: str | None = None) -> DataFrame:
    """Silver listings from the raw listing snapshot.

    Coordinates must be plain decimals; other rows are dropped. Points out of
    range or without a ZIP code within ``radius_m`` are dropped too.
    ``null_text`` (for example ``'None'``) replaces missing titles and room
    types, as older silver data did.
    """
    lat, lon = valid_point("latitude", "longitude")
    rows = listings.select(
        "id",
        F.col("name").alias("description"),
        plain_decimal("latitude").alias("latitude"),
        plain_decimal("longitude").alias("longitude"),
        "room_type",
        "price",
        lat.alias("_lat"),
        lon.alias("_lon"),
    ).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = stored(rows, "cleaned-listings")
    geo = geocode_lookup(rows, segments, radius_m).withColumnRenamed("address", "listing_address")
    out = lookup_join(rows, geo.drop("seg_id"), ["_lat", "_lon"], "inner").where(F.col("zip_code").isNotNull())
    if null_text is not None:
        out = out.withColumn("description", F.coalesce("description", F.lit(null_text))).withColumn(
            "room_type", F.coalesce("room_type", F.lit(null_text))
        )
    return describe_columns(out.select(*SILVER_LISTING_COLUMNS), LISTING_COMMENTS)


def build_silver_comments(reviews: DataFrame, key_bits: int = 64, null_text: str | None = None) -> DataFrame:
    """Silver comments: every review text per integer listing id.

    ``key_bits=32`` keeps only ids in the 32-bit range, and ``null_text``
    puts that text in place of a missing review, as older silver data did.
    Texts are ordered by review id as an integer, then by text; reviews whose
    id is not an integer come last.
    """
    rows = reviews.where(is_integer_text("listing_id", key_bits))
    rid = integer_text("id")
    value = F.col("comments") if null_text is None else F.coalesce("comments", F.lit(null_text))
    out = collect_ordered(rows, ["listing_id"], value, [rid.isNull(), rid, value], "all_comments")
    return describe_columns(out, COMMENT_COMMENTS)


def write_silver(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Overwrite a silver table in the file format ``fmt`` and return it as read
    back from storage, with the types and column comments stored there."""
    write_table(df, path, fmt, **options)
    return read_table_at(df.sparkSession, path, fmt=fmt)


def silver_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver crimes written to (and read back from) a fresh silver folder."""
    df = build_silver_crimes(feeds.crime_reports(spark, data_dir), feeds.street_segments(spark, data_dir))
    return write_silver(df, new_work_path(spark, "silver-crimes"))


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver listings written to (and read back from) a fresh silver folder."""
    df = build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir))
    return write_silver(df, new_work_path(spark, "silver-listings"))


def silver_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver comments written to (and read back from) a fresh silver folder."""
    df = build_silver_comments(feeds.guest_reviews(spark, data_dir))
    return write_silver(df, new_work_path(spark, "silver-comments"))


def silver_listings_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver listings with missing titles and room types written as 'None'."""
    return build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir),
                                 null_text="None")


def silver_comments_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver comments limited to 32-bit listing ids, missing reviews as 'None'."""
    return build_silver_comments(feeds.guest_reviews(spark, data_dir), key_bits=32, null_text="None")


def silver_column_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the three written silver tables with its stored
    type and description, read back from storage."""
    tables = {
        "listings": silver_listings(spark, data_dir),
        "crimes": silver_crimes(spark, data_dir),
        "comments": silver_comments(spark, data_dir),
    }
    rows = [
        (name, f.name, f.dataType.simpleString(), f.metadata.get("comment"))
        for name, df in tables.items()
        for f in df.schema.fields
    ]
    schema = StructType([StructField(n, StringType()) for n in ("silver_table", "column_name", "data_type", "column_comment")])
    return spark.createDataFrame(rows, schema)


def silver_crimes_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver crimes partitioned by ZIP code, read it back, and count
    the rows found in each ZIP partition."""
    df = build_silver_crimes(feeds.crime_reports(spark, data_dir), feeds.street_segments(spark, data_dir))
    path = new_work_path(spark, "silver-crimes-by-zip")
    write_table(df, path, partition_by=["zip_code"])
    back = read_table_at(spark, path, df.schema)
    return back.groupBy("zip_code").agg(F.count(F.lit(1)).alias("rows"))


def silver_storage_formats(spark: SparkSession, data_dir: str, formats: Sequence[str] = ("parquet", "orc")) -> DataFrame:
    """Write the three silver tables in each of ``formats`` and count the rows
    and non-NULL values that are read back."""
    tables = {"listings": silver_listings(spark, data_dir), "crimes": silver_crimes(spark, data_dir),
              "comments": silver_comments(spark, data_dir)}
    counts = []
    for fmt in formats:
        for name, df in tables.items():
            back = write_silver(df, new_work_path(spark, f"silver-{name}-{fmt}"), fmt)
            filled = sum((F.count(c) for c in back.columns), F.lit(0))
            counts.append(back.agg(F.count(F.lit(1)).alias("rows"), filled.alias("filled")).select(
                F.lit(fmt).alias("storage_format"), F.lit(name).alias("silver_table"), "rows", "filled"))
    return reduce(DataFrame.unionByName, counts)


def silver_compacted_write(spark: SparkSession, data_dir: str, num_files: int = 4) -> DataFrame:
    """Write silver crimes as ``num_files`` data files and report the rows held
    by each file, read back through the file metadata column."""
    df = build_silver_crimes(feeds.crime_reports(spark, data_dir), feeds.street_segments(spark, data_dir))
    path = new_work_path(spark, "silver-crimes-compact")
    write_table(df, path, num_files=num_files)
    back = read_table_at(spark, path, df.schema)
    return back.groupBy(F.col("_metadata.file_path")).agg(F.count(F.lit(1)).alias("file_rows")).select("file_rows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the silver jobs return.

_CRIME_ROWS = f"""
crime_rows AS (
  SELECT dr_no AS id_crime, crm_cd AS crime_code, crm_cd_desc AS crime_description, vict_age, vict_sex,
         lat AS latitude, lon AS longitude,
         {q.occurrence_time('date_occ', 'time_occ')} AS occur_timestamp,
         {q.valid_lat('lat', 'lon')} AS _lat, {q.valid_lon('lat', 'lon')} AS _lon
  FROM crime_reports WHERE vict_sex IS NOT NULL AND vict_sex <> 'None'
),
crime_pts AS (SELECT DISTINCT _lat AS latitude, _lon AS longitude FROM crime_rows WHERE _lat IS NOT NULL),
{q.geocoded_points('crime_pts', 400.0)},
kept AS (
  SELECT c.*, g.address AS crime_address, g.zip_code
  FROM crime_rows c JOIN geo g ON c._lat = g.latitude AND c._lon = g.longitude
  WHERE g.zip_code IS NOT NULL
),
ordered AS (
  SELECT *, lag(occur_timestamp) OVER (
      PARTITION BY zip_code ORDER BY occur_timestamp NULLS FIRST, id_crime NULLS FIRST, crime_code NULLS FIRST,
      crime_description NULLS FIRST, vict_age NULLS FIRST, vict_sex NULLS FIRST, latitude NULLS FIRST,
      longitude NULLS FIRST, crime_address NULLS FIRST) AS previous_date
  FROM kept
),
gaps AS (
  SELECT *, round(date_diff('second', previous_date, occur_timestamp) / 86400.0, 0) AS diff_days FROM ordered
),
silver AS (
  SELECT id_crime, crime_code, crime_description, vict_age, vict_sex, latitude, longitude, crime_address, zip_code,
         occur_timestamp, previous_date, CAST(diff_days AS DOUBLE) AS diff_days,
         CAST(round(avg(diff_days) OVER (PARTITION BY zip_code), 0) AS DOUBLE) AS mtbc_in_days
  FROM gaps
)"""

SILVER_CRIMES_CTE = _CRIME_ROWS

SILVER_CRIMES_SQL = f"""
WITH {_CRIME_ROWS}
SELECT * FROM silver
"""

_LISTING_ROWS = f"""
listing_rows AS (
  SELECT id, name AS description, {q.plain_decimal('latitude')} AS latitude, {q.plain_decimal('longitude')} AS longitude,
         room_type, price, {q.valid_lat('latitude', 'longitude')} AS _lat, {q.valid_lon('latitude', 'longitude')} AS _lon
  FROM rental_listings
  WHERE {q.plain_decimal('latitude')} IS NOT NULL AND {q.plain_decimal('longitude')} IS NOT NULL
),
listing_pts AS (SELECT DISTINCT _lat AS latitude, _lon AS longitude FROM listing_rows WHERE _lat IS NOT NULL),
{q.geocoded_points('listing_pts', 400.0).replace('geo', 'lgeo')},
silver_l AS (
  SELECT l.id, l.description, l.latitude, l.longitude, l.room_type, l.price, g.address AS listing_address, g.zip_code
  FROM listing_rows l JOIN lgeo g ON l._lat = g.latitude AND l._lon = g.longitude
  WHERE g.zip_code IS NOT NULL
)"""

SILVER_LISTINGS_CTE = _LISTING_ROWS

SILVER_LISTINGS_SQL = f"""
WITH {_LISTING_ROWS}
SELECT * FROM silver_l
"""

SILVER_LISTINGS_LEGACY_SQL = f"""
WITH {_LISTING_ROWS}
SELECT id, coalesce(description, 'None') AS description, latitude, longitude, coalesce(room_type, 'None') AS room_type,
       price, listing_address, zip_code
FROM silver_l
"""


def _comments_sql(int_check: str, value: str) -> str:
    rid = f"(CASE WHEN {q.integer_text('id')} THEN CAST(id AS BIGINT) END)"
    return f"""
SELECT listing_id,
       coalesce(list({value} ORDER BY {rid} IS NULL, {rid}, {value}) FILTER (WHERE {value} IS NOT NULL), []) AS all_comments
FROM guest_reviews
WHERE {int_check}
GROUP BY listing_id
"""


SILVER_COMMENTS_SQL = _comments_sql(q.integer_text("listing_id"), "comments")

SILVER_COMMENTS_LEGACY_SQL = _comments_sql(
    "coalesce(regexp_full_match(listing_id, '-?[0-9]+') AND TRY_CAST(listing_id AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)",
    "coalesce(comments, 'None')",
)

SILVER_CRIMES_PARTITIONED_SQL = f"""
WITH {_CRIME_ROWS}
SELECT zip_code, count(*) AS rows FROM silver GROUP BY zip_code
"""
