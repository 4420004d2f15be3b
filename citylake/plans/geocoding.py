"""Geocoding jobs over the crime and listing points.

* ``distinct_points_geocoded``  every distinct valid point, geocoded once;
* ``geocode_expanding_radius``  the same with a radius widened step by step;
* ``geocode_coverage``          rows with a usable point, address and ZIP.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.parsing import valid_point
from citylake.operators.geocode import reverse_geocode, reverse_geocode_expanding
from citylake.operators.joins import lookup_join, materialize
from citylake.plans import sqlparts as q
from citylake.sources import feeds


def all_points(crimes: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct valid points of the crime feed and the listing snapshot."""
    clat, clon = valid_point("lat", "lon")
    llat, llon = valid_point("latitude", "longitude")
    pts = crimes.select(clat.alias("latitude"), clon.alias("longitude")).unionByName(
        listings.select(llat.alias("latitude"), llon.alias("longitude"))
    )
    return pts.where(F.col("latitude").isNotNull()).distinct()


def distinct_points_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid crime or listing point with the nearest street
    segment within 400 m: ``seg_id``, interpolated address and ZIP code."""
    pts = all_points(feeds.crime_reports(spark, data_dir), feeds.rental_listings(spark, data_dir))
    return reverse_geocode(pts, feeds.street_segments(spark, data_dir), 400.0)


def geocode_expanding_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode with radii 400, 800, 1600 and 3200 m in turn; ``radius_m`` is
    the first radius that found a segment (NULL when none did)."""
    pts = all_points(feeds.crime_reports(spark, data_dir), feeds.rental_listings(spark, data_dir))
    out = reverse_geocode_expanding(pts, feeds.street_segments(spark, data_dir))
    return out.select("latitude", "longitude", "radius_m", "seg_id", "address", "zip_code")


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source ('crimes', 'listings'): all rows, rows with a valid point,
    rows whose point gets an address, rows whose point gets a ZIP code."""
    crimes = feeds.crime_reports(spark, data_dir)
    listings = feeds.rental_listings(spark, data_dir)
    clat, clon = valid_point("lat", "lon")
    llat, llon = valid_point("latitude", "longitude")
    rows = crimes.select(F.lit("crimes").alias("source"), clat.alias("latitude"), clon.alias("longitude")).unionByName(
        listings.select(F.lit("listings").alias("source"), llat.alias("latitude"), llon.alias("longitude"))
    )
    # Collapse rows sharing a point first: the lookup join then sees one row
    # per (source, point) with a count, whatever the skew of the feed.
    per_point = rows.groupBy("source", "latitude", "longitude").agg(F.count(F.lit(1)).alias("n"))
    geo = materialize(reverse_geocode(per_point.where(F.col("latitude").isNotNull()).select("latitude", "longitude").distinct(),
                                      feeds.street_segments(spark, data_dir)))
    j = lookup_join(per_point, geo, ["latitude", "longitude"], "left")
    return j.groupBy("source").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("latitude").isNotNull(), F.col("n")).otherwise(0)).alias("valid_points"),
        F.sum(F.when(F.col("address").isNotNull(), F.col("n")).otherwise(0)).alias("with_address"),
        F.sum(F.when(F.col("zip_code").isNotNull(), F.col("n")).otherwise(0)).alias("with_zip"),
    )


_POINTS = f"""
pts AS (
  SELECT DISTINCT latitude, longitude FROM (
    SELECT {q.valid_lat('lat', 'lon')} AS latitude, {q.valid_lon('lat', 'lon')} AS longitude FROM crime_reports
    UNION ALL
    SELECT {q.valid_lat('latitude', 'longitude')}, {q.valid_lon('latitude', 'longitude')} FROM rental_listings
  ) WHERE latitude IS NOT NULL
)"""

DISTINCT_POINTS_GEOCODED_SQL = f"""
WITH {_POINTS},{q.geocoded_points('pts', 400.0)}
SELECT latitude, longitude, seg_id, address, zip_code FROM geo
"""

GEOCODE_COVERAGE_SQL = f"""
WITH {_POINTS},{q.geocoded_points('pts', 400.0)},
src AS (
  SELECT 'crimes' AS source, {q.valid_lat('lat', 'lon')} AS latitude, {q.valid_lon('lat', 'lon')} AS longitude FROM crime_reports
  UNION ALL
  SELECT 'listings', {q.valid_lat('latitude', 'longitude')}, {q.valid_lon('latitude', 'longitude')} FROM rental_listings
)
SELECT s.source, count(*) AS rows, count(s.latitude) AS valid_points,
       count(g.address) AS with_address, count(g.zip_code) AS with_zip
FROM src s LEFT JOIN geo g ON s.latitude = g.latitude AND s.longitude = g.longitude
GROUP BY s.source
"""


def _expanding_sql() -> str:
    parts = []
    for r in (400, 800, 1600, 3200):
        body = q.geocoded_points("pts", float(r)).replace("geo_", f"geo{r}_").replace("\ngeo AS", f"\ngeo{r} AS")
        parts.append(body)
    return f"""
WITH {_POINTS},{','.join(parts)}
SELECT p.latitude, p.longitude,
       CASE WHEN g400.seg_id IS NOT NULL THEN 400 WHEN g800.seg_id IS NOT NULL THEN 800
            WHEN g1600.seg_id IS NOT NULL THEN 1600 WHEN g3200.seg_id IS NOT NULL THEN 3200 END AS radius_m,
       coalesce(g400.seg_id, g800.seg_id, g1600.seg_id, g3200.seg_id) AS seg_id,
       coalesce(g400.address, g800.address, g1600.address, g3200.address) AS address,
       CASE WHEN g400.seg_id IS NOT NULL THEN g400.zip_code WHEN g800.seg_id IS NOT NULL THEN g800.zip_code
            WHEN g1600.seg_id IS NOT NULL THEN g1600.zip_code ELSE g3200.zip_code END AS zip_code
FROM pts p
LEFT JOIN geo400 g400 USING (latitude, longitude)
LEFT JOIN geo800 g800 USING (latitude, longitude)
LEFT JOIN geo1600 g1600 USING (latitude, longitude)
LEFT JOIN geo3200 g3200 USING (latitude, longitude)
"""


GEOCODE_EXPANDING_RADIUS_SQL = _expanding_sql()
