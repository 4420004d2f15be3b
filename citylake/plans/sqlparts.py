"""DuckDB SQL pieces shared by the reference SQL of several jobs.

The reference SQL states, independently of the Spark code, what a job
returns; tests run it in DuckDB over the same tables and compare. The pieces
here restate the parsing rules of ``citylake.functions`` in SQL.
"""

from __future__ import annotations

PLAIN_DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?"
INTEGER_RE = r"-?[0-9]+"


def plain_decimal(col: str) -> str:
    """The trimmed text as a double when it is a plain decimal."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{PLAIN_DECIMAL_RE}') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    )


def integer_text(col: str) -> str:
    """True when the text is integer text within the signed 64-bit range."""
    return f"(coalesce(regexp_full_match({col}, '{INTEGER_RE}') AND TRY_CAST({col} AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807, false))"


def point_ok(lat: str, lon: str) -> str:
    la, lo = plain_decimal(lat), plain_decimal(lon)
    return f"(coalesce({la} BETWEEN -90 AND 90 AND {lo} BETWEEN -180 AND 180, false))"


def valid_lat(lat: str, lon: str) -> str:
    return f"(CASE WHEN {point_ok(lat, lon)} THEN {plain_decimal(lat)} END)"


def valid_lon(lat: str, lon: str) -> str:
    return f"(CASE WHEN {point_ok(lat, lon)} THEN {plain_decimal(lon)} END)"


def ymd(col: str) -> str:
    """Date from the first 10 characters when they are a valid yyyy-MM-dd."""
    d = f"substr({col}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END)"


def occurrence_time(date_col: str, time_col: str) -> str:
    t = f"trim({time_col})"
    hh = f"TRY_CAST(substr(lpad({t}, 4, '0'), 1, 2) AS INTEGER)"
    mm = f"TRY_CAST(substr(lpad({t}, 4, '0'), 3, 2) AS INTEGER)"
    d = f"CAST({ymd(date_col)} AS TIMESTAMP)"
    return (
        f"(CASE WHEN {time_col} IS NULL THEN {d} "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,4}}') AND {hh} <= 23 AND {mm} <= 59 "
        f"THEN {d} + to_hours({hh}) + to_minutes({mm}) END)"
    )


def legacy_occurrence_time(date_col: str, time_col: str) -> str:
    hs, ms = f"substr({time_col}, 1, 2)", f"substr({time_col}, 3, 2)"
    hh, mm = f"TRY_CAST({hs} AS INTEGER)", f"TRY_CAST({ms} AS INTEGER)"
    d = f"CAST({ymd(date_col)} AS TIMESTAMP)"
    return (
        f"(CASE WHEN {time_col} IS NULL THEN {d} "
        f"WHEN regexp_full_match({hs}, '[0-9]{{1,2}}') AND regexp_full_match({ms}, '[0-9]{{1,2}}') "
        f"AND {hh} <= 23 AND {mm} <= 59 THEN {d} + to_hours({hh}) + to_minutes({mm}) END)"
    )


def price(col: str) -> str:
    t = f"replace(regexp_replace(trim({col}), '^\\$', ''), ',', '')"
    return f"(CASE WHEN regexp_full_match({t}, '{PLAIN_DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def geocoded_points(points_cte: str, radius_m: float = 400.0) -> str:
    """CTEs ending in ``geo`` (latitude, longitude, seg_id, address, zip_code):
    brute-force nearest segment for every row of ``points_cte``."""
    return f"""
geo_a AS (
  SELECT p.latitude, p.longitude, s.seg_id, s.street, s.from_no, s.to_no, s.city, s.state, s.zip,
         (s.lon1 - p.longitude) * 111320.0 * cos(radians(p.latitude)) AS ax,
         (s.lat1 - p.latitude) * 111320.0 AS ay,
         (s.lon2 - s.lon1) * 111320.0 * cos(radians(p.latitude)) AS dx,
         (s.lat2 - s.lat1) * 111320.0 AS dy
  FROM {points_cte} p JOIN street_segments s
    ON abs(s.lat1 - p.latitude) < {radius_m / 111320.0 + 0.05}
   AND abs(s.lon1 - p.longitude) < {radius_m / 111320.0 * 2 + 0.05}
),
geo_b AS (
  SELECT *, dx * dx + dy * dy AS dd FROM geo_a
),
geo_c AS (
  SELECT *, CASE WHEN dd > 0 THEN greatest(0.0, least(1.0, -(ax * dx + ay * dy) / dd)) ELSE 0.0 END AS t FROM geo_b
),
geo_d AS (
  SELECT *, sqrt((ax + t * dx) * (ax + t * dx) + (ay + t * dy) * (ay + t * dy)) AS dist FROM geo_c
),
geo_e AS (
  SELECT *, min(dist) OVER (PARTITION BY latitude, longitude) AS dmin FROM geo_d WHERE dist <= {radius_m}
),
geo_f AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY seg_id) AS rn
  FROM geo_e WHERE dist <= dmin + 0.001
),
geo AS (
  SELECT p.latitude, p.longitude, f.seg_id,
         CAST(f.from_no + floor(f.t * (f.to_no - f.from_no)) AS BIGINT) || ' ' || f.street || ', ' || f.city
           || ', ' || f.state || coalesce(' ' || f.zip, '') || ', USA' AS address,
         CASE WHEN f.state = 'CA' THEN f.zip END AS zip_code
  FROM {points_cte} p LEFT JOIN geo_f f
    ON f.rn = 1 AND f.latitude = p.latitude AND f.longitude = p.longitude
)"""
