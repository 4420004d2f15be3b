"""Crimes that are soon followed nearby, and nearby listings in safer places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylake.functions.occurrence import occurrence_time
from citylake.functions.parsing import parse_price, valid_point
from citylake.operators.geocode import METRES_PER_DEGREE
from citylake.operators.joins import materialize
from citylake.plans import silver, zip_reports
from citylake.plans import sqlparts as q
from citylake.sources import feeds


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Metres between two points on a plane that fits the first one."""
    return F.sqrt(
        F.pow((other_lat - lat) * METRES_PER_DEGREE, 2)
        + F.pow((other_lon - lon) * METRES_PER_DEGREE * F.cos(F.radians(lat)), 2))


def _columns_per_degree(row: Column, cell_m: float) -> Column:
    """Cells per degree of longitude in a row of cells, so that none is wider than ``cell_m``."""
    nearest = F.least(F.abs(row), F.abs(row + 1)) * (cell_m / METRES_PER_DEGREE)
    return F.cos(F.radians(nearest)) * (METRES_PER_DEGREE / cell_m)


def cell_of(lat: Column, lon: Column, cell_m: float) -> Column:
    """The cell of a point in a grid of cells at most ``cell_m`` wide and high."""
    row = F.floor(lat * (METRES_PER_DEGREE / cell_m))
    return F.struct(row.alias("r"), F.floor(lon * _columns_per_degree(row, cell_m)).alias("c"))


def cells_around(lat: Column, lon: Column, cell_m: float, radius_m: float) -> Column:
    """All cells that hold a point within ``radius_m`` of the given one."""
    scale, pad = METRES_PER_DEGREE / cell_m, radius_m / METRES_PER_DEGREE
    # A metre more than the radius makes up for rounding; near a pole the whole row is meant.
    wide = F.least((radius_m + 1) / (METRES_PER_DEGREE * F.cos(F.radians(lat))), F.lit(360.0))
    rows = F.sequence(F.floor((lat - pad) * scale - 1e-6), F.floor((lat + pad) * scale + 1e-6))
    return F.flatten(F.transform(rows, lambda r: F.transform(
        F.sequence(F.floor((lon - wide) * _columns_per_degree(r, cell_m)), F.floor((lon + wide) * _columns_per_degree(r, cell_m))),
        lambda c: F.struct(r.alias("r"), c.alias("c")))))


def followed_events(events: DataFrame, kind: str, key: str, radius_m: float, seconds: int) -> DataFrame:
    """``kind, key, followed``: whether another key of the same kind follows within ``seconds`` and ``radius_m``.

    ``events`` has the two columns and ``lat``, ``lon`` and ``at`` (seconds). It only
    matters whether there is a follower, so crowds don't meet pair by pair. Cells are so
    small that all their events are close: there the next other event in time decides.
    An event that has none in its cell is the last there for the whole time span, and so
    few are left that each of the others meets a handful of them in the wider cells around.
    """
    cell_m = radius_m / 1.42
    group = [kind, "lat", "lon", "at"]
    events = materialize(events.select(*group, key).distinct().withColumn("cell", cell_of(F.col("lat"), F.col("lon"), cell_m)))
    range_of = lambda rows, by: rows.groupBy(*by).agg(F.min(key).alias("least"), F.max(key).alias("most"))

    # Per cell and moment: the next moment, and the first one later on that holds any other key.
    moments = range_of(events, [kind, "cell", "at"])
    later = Window.partitionBy(kind, "cell").orderBy(F.desc("at"))
    only = F.when(F.col("least") == F.col("most"), F.col("least"))
    moments = moments.withColumn("only", only).withColumn("next_only", F.lag("only").over(later)).withColumn("next_at", F.lag("at").over(later))
    other = F.when(F.col("next_only").isNull() | ~F.col("next_only").eqNullSafe(F.col("only")), F.col("next_at"))
    moments = moments.withColumn("other_at", F.last(other, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, 0)))
    moments = moments.withColumn("after_next", F.lag("other_at").over(later))
    follower = F.when(F.col("next_only").eqNullSafe(F.col(key)), F.col("after_next")).otherwise(F.col("next_at"))
    near = events.join(moments.select(kind, "cell", "at", "next_only", "next_at", "after_next"), [kind, "cell", "at"])
    near = materialize(near.select(*group, key, F.coalesce(follower - F.col("at") <= seconds, F.lit(False)).alias("followed")))

    # Here cells and spans are wide, so that an event visits few of them: six instead of thirty.
    wide_m, span = 2 * radius_m, lambda at: F.floor(at / (2 * seconds))
    left = near.where(~F.col("followed")).select(
        kind, key, "lat", "lon", "at", F.explode(F.array_distinct(F.array(span(F.col("at")), span(F.col("at") + seconds)))).alias("span"),
        cells_around(F.col("lat"), F.col("lon"), wide_m, radius_m).alias("cells")).withColumn("cell", F.explode("cells")).drop("cells")
    others = range_of(events, group).withColumn("cell", cell_of(F.col("lat"), F.col("lon"), wide_m)).withColumn("span", span(F.col("at")))
    a, b = left.alias("a"), others.alias("b")
    found = a.join(b, (
        (F.col(f"a.{kind}") == F.col(f"b.{kind}")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.span") == F.col("b.span"))
        & (F.col("b.at") > F.col("a.at")) & (F.col("b.at") - F.col("a.at") <= seconds)
        & ((F.col("b.least") != F.col(f"a.{key}")) | (F.col("b.most") != F.col(f"a.{key}")))
        & (distance_m(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) <= radius_m)), "left_semi")
    every = near.select(kind, key, "followed").unionByName(found.select(kind, key, F.lit(True).alias("followed")))
    return every.groupBy(kind, key).agg(F.max("followed").alias("followed"))


def near_repeat_crimes(spark: SparkSession, data_dir: str, radius_m: float = 250.0, days: int = 14) -> DataFrame:
    """Per crime code, how many reports another one of the same code follows soon and close by."""
    lat, lon = valid_point("lat", "lon")
    crimes = feeds.crime_reports(spark, data_dir).select(
        "crm_cd", "dr_no", lat.alias("lat"), lon.alias("lon"),
        F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), occurrence_time("date_occ", "time_occ")).alias("at"))
    usable = crimes.where(F.col("lat").isNotNull() & F.col("at").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
    found = followed_events(usable, "crm_cd", "dr_no", radius_m, days * 86400)
    return found.groupBy("crm_cd").agg(F.count("*").alias("reports"), F.count_if("followed").alias("followed")).withColumn(
        "followed_share", F.col("followed") / F.col("reports"))


def nearest_alternatives(listings: DataFrame, radius_m: float, count: int, rings: int = 4) -> DataFrame:
    """Up to ``count`` nearest listings of the same ``kind`` with no higher ``price`` and a lower ``crimes``.

    ``listings`` has ``id`` (unique), ``lat``, ``lon`` and these three columns, none of them null. The
    search widens in rings: a listing that has found enough nearby takes no part in the
    next one. It visits only cells that hold a cheaper and safer listing at all.
    """
    listings = materialize(listings)
    left, found = listings, []
    for ring in range(rings):
        radius = radius_m / 2 ** (rings - 1 - ring)
        there = listings.withColumn("cell", cell_of(F.col("lat"), F.col("lon"), radius))
        # What a cell has to offer; few rows, as listings of a ZIP code share their crime count.
        offers = there.groupBy("cell", "kind", "crimes").agg(F.min("price").alias("lowest"))
        seeking = left.select("id", "kind", "lat", "lon", "price", "crimes", F.explode(
            cells_around(F.col("lat"), F.col("lon"), radius, radius)).alias("cell"))
        visits = seeking.alias("a").join(offers.alias("o"), (
            (F.col("a.cell") == F.col("o.cell")) & (F.col("a.kind") == F.col("o.kind"))
            & (F.col("o.crimes") < F.col("a.crimes")) & (F.col("o.lowest") <= F.col("a.price")))).select("a.*", F.col("o.crimes").alias("offered"))
        b = there.select(F.col("id").alias("alternative_id"), "cell", "kind", F.col("crimes").alias("offered"),
                         F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.col("price").alias("b_price"))
        pairs = visits.join(b, ["cell", "kind", "offered"]).where(F.col("b_price") <= F.col("price")).select(
            "id", "alternative_id", distance_m(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon")).alias("distance_m"))
        # Only the best few of each listing leave a task.
        position = F.row_number().over(Window.partitionBy("id").orderBy("distance_m", "alternative_id"))
        best = materialize(pairs.where(F.col("distance_m") <= radius).withColumn("position", position).where(F.col("position") <= count))
        enough = best.where(F.col("position") == count).select("id")
        if ring < rings - 1:
            found.append(best.join(enough, "id", "left_semi"))
            left = materialize(left.join(enough, "id", "left_anti"))
        else:
            found.append(best)
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select("id", "position", "alternative_id", "distance_m")


def safer_listing_alternatives(spark: SparkSession, data_dir: str, radius_m: float = 2000.0, count: int = 3) -> DataFrame:
    """For each listing, the nearest ones of its kind that cost no more, in a ZIP code with fewer crimes."""
    listings = silver.build_silver_listings(feeds.rental_listings(spark, data_dir), feeds.street_segments(spark, data_dir))
    crimes = zip_reports.kept_crimes(spark, data_dir).select("zip_code", "id_crime").distinct().groupBy("zip_code").agg(
        F.count("*").alias("crimes"))
    known = listings.join(crimes, "zip_code", "left").select(
        "id", F.lower(F.trim("room_type")).alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        parse_price("price").alias("price"), F.coalesce("crimes", F.lit(0)).alias("crimes"))
    return nearest_alternatives(known.where(F.col("price").isNotNull() & F.col("kind").isNotNull()), radius_m, count)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all pairs.

NEAR_REPEAT_CRIMES_SQL = f"""
WITH p AS (
  SELECT DISTINCT crm_cd, dr_no, {q.valid_lat('lat', 'lon')} AS lat, {q.valid_lon('lat', 'lon')} AS lon,
         {q.occurrence_time('date_occ', 'time_occ')} AS moment
  FROM crime_reports
),
c AS (SELECT * FROM p WHERE lat IS NOT NULL AND moment IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
f AS (
  SELECT DISTINCT a.crm_cd, a.dr_no FROM c a JOIN c b
    ON a.crm_cd = b.crm_cd AND a.dr_no <> b.dr_no AND b.moment > a.moment AND b.moment <= a.moment + INTERVAL 14 DAY
   AND sqrt(pow((b.lat - a.lat) * 111320.0, 2) + pow((b.lon - a.lon) * 111320.0 * cos(radians(a.lat)), 2)) <= 250
)
SELECT c.crm_cd, count(DISTINCT c.dr_no) AS reports, count(DISTINCT f.dr_no) AS followed,
       count(DISTINCT f.dr_no) / count(DISTINCT c.dr_no) AS followed_share
FROM c LEFT JOIN f USING (crm_cd, dr_no) GROUP BY c.crm_cd
"""

SAFER_LISTING_ALTERNATIVES_SQL = f"""
WITH {silver.SILVER_CRIMES_CTE},
{silver.SILVER_LISTINGS_CTE},
z AS (SELECT zip_code, count(DISTINCT id_crime) AS reports FROM silver GROUP BY zip_code),
l AS (
  SELECT id, lower(trim(room_type)) AS kind, latitude AS lat, longitude AS lon, {q.price('price')} AS price, coalesce(z.reports, 0) AS crimes
  FROM silver_l LEFT JOIN z USING (zip_code)
),
d AS (
  SELECT a.id, b.id AS alternative_id,
         sqrt(pow((b.lat - a.lat) * 111320.0, 2) + pow((b.lon - a.lon) * 111320.0 * cos(radians(a.lat)), 2)) AS distance_m
  FROM l a JOIN l b ON a.kind = b.kind AND b.price <= a.price AND b.crimes < a.crimes
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, alternative_id) AS INTEGER) AS position, alternative_id, distance_m
FROM d WHERE distance_m <= 2000
QUALIFY position <= 3
"""
