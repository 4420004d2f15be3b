"""Offline reverse geocoding: nearest street segment, interpolated house number.

Points are matched to street centre-line segments through a grid: each point
falls in one cell, each segment is listed under every cell its bounding box
touches once padded by the search radius, and the two meet in an equi-join on
the cell. The segment table is a fixed-size lookup, so its cell list is
broadcast behind a row-count check; the points side is never shuffled for the
match. Distances are in metres on a local flat projection around the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.functions.address import format_address
from citylake.operators.joins import MAX_BROADCAST_ROWS

# Metres per degree of latitude (and of longitude at the equator).
METRES_PER_DEGREE = 111320.0
# Distances closer than this are ties, resolved to the smaller seg_id.
TIE_METRES = 0.001

SEGMENT_COLUMNS = ("seg_id", "street", "from_no", "to_no", "lat1", "lon1", "lat2", "lon2", "city", "state", "zip")


def _cell(c: Column, cell_deg: float) -> Column:
    return F.floor(c / F.lit(cell_deg)).cast("long")


GEOMETRY_COLUMNS = ("seg_id", "lat1", "lon1", "lat2", "lon2")


def segment_cells(segments: DataFrame, radius_m: float, cell_deg: float) -> DataFrame:
    """Every (cell, segment) pair where a point in the cell may lie within
    ``radius_m`` of the segment; geometry only, so the list stays small."""
    pad_lat = radius_m / METRES_PER_DEGREE
    lo_lat = F.least("lat1", "lat2") - F.lit(pad_lat)
    hi_lat = F.greatest("lat1", "lat2") + F.lit(pad_lat)
    far_lat = F.least(F.greatest(F.abs(lo_lat), F.abs(hi_lat)), F.lit(89.9))
    pad_lon = F.lit(radius_m) / (F.lit(METRES_PER_DEGREE) * F.cos(F.radians(far_lat)))
    lo_lon = F.least("lon1", "lon2") - pad_lon
    hi_lon = F.greatest("lon1", "lon2") + pad_lon
    return (
        segments.select(*GEOMETRY_COLUMNS)
        .withColumn("cell_r", F.explode(F.sequence(_cell(lo_lat, cell_deg), _cell(hi_lat, cell_deg))))
        .withColumn("cell_c", F.explode(F.sequence(_cell(lo_lon, cell_deg), _cell(hi_lon, cell_deg))))
    )


def nearest_segment(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float = 400.0,
    cell_deg: float | None = None,
    lat: str = "latitude",
    lon: str = "longitude",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """For each distinct point, the nearest segment within ``radius_m``.

    Returns only matched points: their columns plus ``seg_id, dist_m, t`` (the
    fraction from end 1 to the closest point) and the segment attributes.
    """
    if cell_deg is None:
        cell_deg = max(2 * radius_m / METRES_PER_DEGREE, 1e-4)
    cells = segment_cells(segments, radius_m, cell_deg)
    if cells.count() <= max_broadcast_rows:
        cells = F.broadcast(cells)
    # Each point fans out to its candidate segments, so spread the points over
    # the cluster first; a small distinct-point set would otherwise be
    # coalesced into a few tasks that then do all of the distance work.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = points.repartition(parts, lat, lon)
    p = p.withColumn("cell_r", _cell(F.col(lat), cell_deg)).withColumn("cell_c", _cell(F.col(lon), cell_deg))
    # Offsets in metres from the point: end 1 (ax, ay) and the segment
    # direction (dx, dy). Kept as small expressions so that whole-stage
    # codegen compiles the distance step (a guarded division, not try_divide).
    kx = F.lit(METRES_PER_DEGREE) * F.cos(F.radians(F.col(lat)))
    cand = p.join(cells, ["cell_r", "cell_c"]).select(
        *points.columns, "seg_id",
        ((F.col("lon1") - F.col(lon)) * kx).alias("_ax"),
        ((F.col("lat1") - F.col(lat)) * METRES_PER_DEGREE).alias("_ay"),
        ((F.col("lon2") - F.col("lon1")) * kx).alias("_dx"),
        ((F.col("lat2") - F.col("lat1")) * METRES_PER_DEGREE).alias("_dy"),
    )
    cand = cand.withColumn("t", F.expr(
        "coalesce(least(1.0, greatest(0.0, -(_ax * _dx + _ay * _dy) / "
        "CASE WHEN _dx * _dx + _dy * _dy > 0 THEN _dx * _dx + _dy * _dy END)), 0.0)"))
    cand = cand.withColumn("dist_m", F.expr("sqrt(pow(_ax + t * _dx, 2) + pow(_ay + t * _dy, 2))")).where(
        F.col("dist_m") <= radius_m)
    # Candidates per point are bounded by the street geometry (segments within
    # the radius), so each point's list is small. One aggregate gathers it;
    # the nearest distance and the smallest seg_id among near-ties are then
    # picked with array functions, without a sort of all candidates.
    grouped = cand.groupBy(lat, lon).agg(F.collect_list(F.struct("seg_id", "t", "dist_m")).alias("_c"))
    dmin = F.array_min(F.transform("_c", lambda x: x["dist_m"]))
    near = F.filter("_c", lambda x: x["dist_m"] <= dmin + F.lit(TIE_METRES))
    best = grouped.select(lat, lon, F.array_min(near).alias("_best")).select(lat, lon, "_best.*")
    # Segment attributes for the chosen segment only; the segment table is a
    # fixed-size lookup (one row per segment), broadcast behind its count.
    attrs = segments.select(*SEGMENT_COLUMNS)
    if segments.count() <= max_broadcast_rows:
        attrs = F.broadcast(attrs)
    best = best.join(attrs, "seg_id")
    others = [c for c in points.columns if c not in (lat, lon)]
    if others:
        best = best.join(points, [lat, lon])
    return best.select(*points.columns, *SEGMENT_COLUMNS, "t", "dist_m")


def address_columns(matched: DataFrame) -> DataFrame:
    """Add ``address`` and ``zip_code`` to the output of :func:`nearest_segment`."""
    number = F.col("from_no") + F.floor(F.col("t") * (F.col("to_no") - F.col("from_no")))
    return matched.withColumn(
        "address", format_address(number.cast("long"), F.col("street"), F.col("city"), F.col("state"), F.col("zip"))
    ).withColumn("zip_code", F.when(F.col("state") == "CA", F.col("zip")))


def reverse_geocode(
    points: DataFrame,
    segments: DataFrame,
    radius_m: float = 400.0,
    lat: str = "latitude",
    lon: str = "longitude",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Each distinct point with ``seg_id, address, zip_code`` of its nearest
    segment within ``radius_m``, or NULLs. One row per input point."""
    matched = address_columns(
        nearest_segment(points.select(lat, lon), segments, radius_m, lat=lat, lon=lon,
                        max_broadcast_rows=max_broadcast_rows)
    ).select(lat, lon, "seg_id", "address", "zip_code")
    return points.select(lat, lon).join(matched, [lat, lon], "left")


def reverse_geocode_expanding(
    points: DataFrame,
    segments: DataFrame,
    radii: Sequence[float] = (400.0, 800.0, 1600.0, 3200.0),
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """Like :func:`reverse_geocode`, widening the radius step by step for the
    points that found nothing; ``radius_m`` is the step that matched.

    Each step uses a grid whose cell grows with the radius, so the segment cell
    list stays the same size at every step.
    """
    pts = points.select(lat, lon)
    todo = pts
    found = []
    for r in radii:
        m = address_columns(nearest_segment(todo, segments, r, lat=lat, lon=lon)).select(
            lat, lon, F.lit(int(r)).alias("radius_m"), "seg_id", "address", "zip_code"
        )
        m = m.checkpoint(eager=True)
        found.append(m)
        todo = todo.join(m.select(lat, lon), [lat, lon], "left_anti")
    out = found[0]
    for m in found[1:]:
        out = out.unionByName(m)
    return pts.join(out, [lat, lon], "left")
