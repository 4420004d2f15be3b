"""The raw feed tables and their column layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of the incident feed.
CRIME_COLUMNS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex",
    "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc",
    "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4",
    "location", "cross_street", "lat", "lon",
)

# Column order of the listing snapshot.
LISTING_COLUMNS = (
    "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "latitude", "longitude", "room_type", "price", "minimum_nights",
    "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm",
    "license",
)

# Column order of the review export.
REVIEW_COLUMNS = ("listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments")

FEED_COLUMNS = {
    "crimes": CRIME_COLUMNS,
    "listings": LISTING_COLUMNS,
    "reviews": REVIEW_COLUMNS,
}

FEED_TABLES = {
    "crimes": "crime_reports",
    "listings": "rental_listings",
    "reviews": "guest_reviews",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_reports")


def rental_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rental_listings")


def guest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "guest_reviews")


def street_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "street_segments")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
