"""Reports straight from the incident feed (no geocoding).

Repeated rows and revised versions of a report share a ``dr_no``, so counts
of reports are distinct ``dr_no`` counts. Distinct counts are written as
aggregations over pre-deduplicated keys, which Spark aggregates partially on
the map side: a hot area, code or hour never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.occurrence import legacy_occurrence_time, occurrence_time
from citylake.functions.parsing import valid_point, yyyy_mm_dd
from citylake.operators.recurrence import time_between_events
from citylake.plans import sqlparts as q
from citylake.session import new_work_path
from citylake.sources import feeds
from citylake.sources.feeds import CRIME_COLUMNS
from citylake.sources.sinks import read_table_at, write_table


def _crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.crime_reports(spark, data_dir)


def crime_occurrence_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (dr_no, date_occ, time_occ) with the padded
    occurrence timestamp."""
    c = _crimes(spark, data_dir).select("dr_no", "date_occ", "time_occ").distinct()
    return c.withColumn("occur_timestamp", occurrence_time("date_occ", "time_occ"))


def legacy_occurrence_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (dr_no, date_occ, time_occ) with the timestamp of
    the earlier slicing rule, for parity checks against old silver data."""
    c = _crimes(spark, data_dir).select("dr_no", "date_occ", "time_occ").distinct()
    return c.withColumn("occur_timestamp", legacy_occurrence_time("date_occ", "time_occ"))


def crime_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per hour of occurrence, all 24 hours."""
    c = _crimes(spark, data_dir).select("dr_no", F.hour(occurrence_time("date_occ", "time_occ")).alias("hour"))
    per_hour = c.where(F.col("hour").isNotNull()).distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("reports"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(F.broadcast(per_hour), "hour", "left").select("hour", F.coalesce("reports", F.lit(0)).cast("long").alias("reports"))


def _delays(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _crimes(spark, data_dir).select(
        "area", "dr_no", yyyy_mm_dd("date_occ").alias("occurrence_date"), yyyy_mm_dd("date_rptd").alias("report_date")
    )
    c = c.where(F.col("occurrence_date").isNotNull() & F.col("report_date").isNotNull())
    return c.withColumn("delay_days", F.datediff("report_date", "occurrence_date"))


def report_delay_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: reports, mean and largest delay from occurrence to report in
    days, and reports arriving more than 30 days late."""
    d = _delays(spark, data_dir).distinct()
    return d.groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > 30).alias("late_30"),
    )


def late_reports(spark: SparkSession, data_dir: str, min_days: int = 365) -> DataFrame:
    """Reports filed more than ``min_days`` days after the incident."""
    d = _delays(spark, data_dir).where(F.col("delay_days") > min_days)
    return d.select("dr_no", "occurrence_date", "report_date", "delay_days").distinct()


def _points(c: DataFrame) -> DataFrame:
    lat, lon = valid_point("lat", "lon")
    return c.withColumn("latitude", lat).withColumn("longitude", lon).where(
        F.col("latitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    )


def repeat_location_incidents(spark: SparkSession, data_dir: str, min_reports: int = 100) -> DataFrame:
    """Exact points (unknown 0,0 left out) with at least ``min_reports``
    distinct reports, and how many distinct location texts they carry."""
    p = _points(_crimes(spark, data_dir)).select("latitude", "longitude", "dr_no", "location")
    reports = p.select("latitude", "longitude", "dr_no").distinct().groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("reports"))
    hot = reports.where(F.col("reports") >= min_reports)
    locs = (
        p.where(F.col("location").isNotNull()).select("latitude", "longitude", "location").distinct()
        .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("locations"))
    )
    return hot.join(locs, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "reports", F.coalesce("locations", F.lit(0)).alias("locations"))


def victim_age_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime code: reports, reports with a stated age (1 to 120) and the
    mean, smallest and largest stated age."""
    c = _crimes(spark, data_dir).select("crm_cd", "dr_no", "vict_age").distinct()
    t = F.trim("vict_age")
    age = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))
    c = c.withColumn("_age", F.when(age.between(1, 120), age))
    return c.groupBy("crm_cd").agg(
        F.count_distinct("dr_no").alias("reports"),
        F.count_distinct(F.when(F.col("_age").isNotNull(), F.col("dr_no"))).alias("known_age"),
        F.avg("_age").alias("mean_age"),
        F.min("_age").alias("min_age"),
        F.max("_age").alias("max_age"),
    )


def duplicate_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on more than one row: rows, distinct versions over all
    columns, and the sorted distinct statuses."""
    versions = _crimes(spark, data_dir).groupBy(*CRIME_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per = versions.groupBy("dr_no").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return per.where(F.col("rows") > 1)


def _normal_description(c) -> F.Column:
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def crime_code_description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crime codes with more than one raw description: the sorted variants,
    the number of normal forms and the most used normal form."""
    per = (
        _crimes(spark, data_dir).where(F.col("crm_cd_desc").isNotNull())
        .groupBy("crm_cd", "crm_cd_desc").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_norm", _normal_description(F.col("crm_cd_desc")))
    )
    norms = per.groupBy("crm_cd", "_norm").agg(F.sum("_n").alias("_rows"))
    canonical = norms.groupBy("crm_cd").agg(
        F.min_by(F.col("_norm"), F.struct(-F.col("_rows"), F.col("_norm"))).alias("canonical"),
        F.count(F.lit(1)).alias("normal_forms"),
    )
    variants = per.groupBy("crm_cd").agg(F.array_sort(F.collect_list("crm_cd_desc")).alias("variants"))
    return (
        variants.where(F.size("variants") > 1)
        .join(canonical, "crm_cd")
        .select("crm_cd", "variants", "normal_forms", "canonical")
    )


def weapon_involvement_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: distinct reports and the share recording a weapon."""
    c = _crimes(spark, data_dir).select("area", "dr_no", F.col("weapon_used_cd").isNotNull().alias("_w"))
    per = c.groupBy("area", "dr_no").agg(F.max("_w").alias("_w"))
    out = per.groupBy("area").agg(F.count(F.lit(1)).alias("reports"), F.count_if("_w").alias("with_weapon"))
    return out.withColumn("share", F.col("with_weapon") / F.col("reports"))


def mocode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reports per modus-operandi code."""
    c = _crimes(spark, data_dir).select("dr_no", F.explode(F.split("mocodes", r"\s+")).alias("mocode"))
    c = c.where(F.col("mocode") != "").distinct()
    return c.groupBy("mocode").agg(F.count(F.lit(1)).alias("reports"))


def mtbc_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between incidents per reporting district, on every row."""
    c = _crimes(spark, data_dir).select("dr_no", "rpt_dist_no", occurrence_time("date_occ", "time_occ").alias("occur_timestamp"))
    out = time_between_events(c, ["rpt_dist_no"], "occur_timestamp", order=["dr_no"])
    return out.select("dr_no", "rpt_dist_no", "occur_timestamp", "previous_date", "diff_days", "mtbc_in_days")


QUARANTINE_RULES = ("bad_date", "bad_time", "bad_point", "no_victim_sex")


def crime_rule_failures(crimes: DataFrame) -> DataFrame:
    """Every crime row that breaks a rule, once per broken rule, with the
    rule's name in ``reason``."""
    t = F.trim("time_occ")
    padded = F.lpad(t, 4, "0")
    time_ok = t.rlike(r"^[0-9]{1,4}\z") & (F.substring(padded, 1, 2).try_cast("int") <= 23) & (
        F.substring(padded, 3, 2).try_cast("int") <= 59)
    lat, lon = valid_point("lat", "lon")
    checks = {
        "bad_date": yyyy_mm_dd("date_occ").isNull(),
        "bad_time": F.col("time_occ").isNotNull() & ~F.coalesce(time_ok, F.lit(False)),
        "bad_point": lat.isNull() | ((lat == 0) & (lon == 0)),
        "no_victim_sex": F.col("vict_sex").isNull() | (F.col("vict_sex") == "None"),
    }
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda x: x.isNotNull())
    return crimes.withColumn("reason", F.explode(reasons))


def quarantine_crime_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every failing crime row with its reason to a quarantine table,
    then count failing rows per (dr_no, reason) from it."""
    failing = crime_rule_failures(_crimes(spark, data_dir))
    path = new_work_path(spark, "quarantine-crimes")
    write_table(failing, path)
    back = read_table_at(spark, path, failing.schema)
    return back.groupBy("dr_no", "reason").agg(F.count(F.lit(1)).alias("rows"))


def crime_revisions_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report number: exact repeats collapse, and among revised
    versions the one furthest along is kept. The feed has no revision
    timestamp, so a version whose status is no longer the open 'IC' wins over
    an open one, then the later report date, then the larger row values."""
    versions = _crimes(spark, data_dir).distinct()
    rank = F.struct(
        F.coalesce(F.col("status") != "IC", F.lit(False)),
        yyyy_mm_dd("date_rptd"),
        F.struct(*CRIME_COLUMNS),
    )
    best = versions.groupBy("dr_no").agg(F.max_by(F.struct(*CRIME_COLUMNS), rank).alias("_v"))
    return best.select("_v.*")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CRIME_OCCURRENCE_TIME_SQL = f"""
SELECT dr_no, date_occ, time_occ, {q.occurrence_time('date_occ', 'time_occ')} AS occur_timestamp
FROM (SELECT DISTINCT dr_no, date_occ, time_occ FROM crime_reports)
"""

LEGACY_OCCURRENCE_TIME_SQL = f"""
SELECT dr_no, date_occ, time_occ, {q.legacy_occurrence_time('date_occ', 'time_occ')} AS occur_timestamp
FROM (SELECT DISTINCT dr_no, date_occ, time_occ FROM crime_reports)
"""

CRIME_HOUR_PROFILE_SQL = f"""
WITH h AS (SELECT DISTINCT dr_no, hour({q.occurrence_time('date_occ', 'time_occ')}) AS hour FROM crime_reports)
SELECT CAST(g.hour AS INTEGER) AS hour, count(h.dr_no) AS reports
FROM range(24) g(hour) LEFT JOIN h ON h.hour = g.hour
GROUP BY g.hour
"""

_DELAYS = f"""
d AS (
  SELECT area, dr_no, {q.ymd('date_occ')} AS occurrence_date, {q.ymd('date_rptd')} AS report_date FROM crime_reports
),
dd AS (
  SELECT DISTINCT area, dr_no, occurrence_date, report_date, CAST(report_date - occurrence_date AS INTEGER) AS delay_days
  FROM d WHERE occurrence_date IS NOT NULL AND report_date IS NOT NULL
)"""

REPORT_DELAY_BY_AREA_SQL = f"""
WITH {_DELAYS}
SELECT area, count(*) AS reports, avg(delay_days) AS mean_delay_days, max(delay_days) AS max_delay_days,
       count(*) FILTER (WHERE delay_days > 30) AS late_30
FROM dd GROUP BY area
"""

LATE_REPORTS_SQL = f"""
WITH {_DELAYS}
SELECT DISTINCT dr_no, occurrence_date, report_date, delay_days FROM dd WHERE delay_days > 365
"""

_CRIME_POINTS = f"""
p AS (
  SELECT *, {q.valid_lat('lat', 'lon')} AS latitude, {q.valid_lon('lat', 'lon')} AS longitude FROM crime_reports
),
pp AS (SELECT * FROM p WHERE latitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0))"""

REPEAT_LOCATION_INCIDENTS_SQL = f"""
WITH {_CRIME_POINTS}
SELECT latitude, longitude, count(DISTINCT dr_no) AS reports, count(DISTINCT location) AS locations
FROM pp GROUP BY latitude, longitude HAVING count(DISTINCT dr_no) >= 100
"""

VICTIM_AGE_BY_CODE_SQL = """
WITH d AS (SELECT DISTINCT crm_cd, dr_no, vict_age FROM crime_reports),
a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(vict_age), '[0-9]+') AND TRY_CAST(trim(vict_age) AS INTEGER) BETWEEN 1 AND 120
                 THEN TRY_CAST(trim(vict_age) AS INTEGER) END AS age FROM d
)
SELECT crm_cd, count(DISTINCT dr_no) AS reports, count(DISTINCT dr_no) FILTER (WHERE age IS NOT NULL) AS known_age,
       avg(age) AS mean_age, min(age) AS min_age, max(age) AS max_age
FROM a GROUP BY crm_cd
"""

DUPLICATE_CRIME_REPORTS_SQL = f"""
WITH v AS (SELECT {', '.join(CRIME_COLUMNS)}, count(*) AS n FROM crime_reports GROUP BY ALL)
SELECT dr_no, sum(n) AS rows, count(*) AS versions,
       list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM v GROUP BY dr_no HAVING sum(n) > 1
"""

CRIME_CODE_DESCRIPTION_CONFLICTS_SQL = """
WITH r AS (
  SELECT crm_cd, crm_cd_desc, upper(regexp_replace(trim(crm_cd_desc), '\\s+', ' ', 'g')) AS norm
  FROM crime_reports WHERE crm_cd_desc IS NOT NULL
),
n AS (SELECT crm_cd, norm, count(*) AS rows FROM r GROUP BY crm_cd, norm),
c AS (SELECT crm_cd, arg_min(norm, (-rows, norm)) AS canonical, count(*) AS normal_forms FROM n GROUP BY crm_cd),
v AS (SELECT crm_cd, list_sort(list(DISTINCT crm_cd_desc)) AS variants FROM r GROUP BY crm_cd)
SELECT v.crm_cd, v.variants, c.normal_forms, c.canonical
FROM v JOIN c USING (crm_cd) WHERE len(v.variants) > 1
"""

WEAPON_INVOLVEMENT_BY_AREA_SQL = """
SELECT area, count(DISTINCT dr_no) AS reports,
       count(DISTINCT dr_no) FILTER (WHERE weapon_used_cd IS NOT NULL) AS with_weapon,
       count(DISTINCT dr_no) FILTER (WHERE weapon_used_cd IS NOT NULL) / count(DISTINCT dr_no) AS share
FROM crime_reports GROUP BY area
"""

MOCODE_FREQUENCY_SQL = """
WITH m AS (SELECT dr_no, unnest(regexp_split_to_array(mocodes, '\\s+')) AS mocode FROM crime_reports WHERE mocodes IS NOT NULL)
SELECT mocode, count(DISTINCT dr_no) AS reports FROM m WHERE mocode <> '' GROUP BY mocode
"""

MTBC_BY_DISTRICT_SQL = f"""
WITH o AS (
  SELECT dr_no, rpt_dist_no, {q.occurrence_time('date_occ', 'time_occ')} AS occur_timestamp FROM crime_reports
),
l AS (
  SELECT *, lag(occur_timestamp) OVER (PARTITION BY rpt_dist_no ORDER BY occur_timestamp NULLS FIRST, dr_no NULLS FIRST) AS previous_date
  FROM o
),
g AS (SELECT *, round(date_diff('second', previous_date, occur_timestamp) / 86400.0, 0) AS diff_days FROM l)
SELECT dr_no, rpt_dist_no, occur_timestamp, previous_date, CAST(diff_days AS DOUBLE) AS diff_days,
       CAST(round(avg(diff_days) OVER (PARTITION BY rpt_dist_no), 0) AS DOUBLE) AS mtbc_in_days
FROM g
"""

QUARANTINE_CRIME_REPORTS_SQL = f"""
WITH r AS (
  SELECT dr_no,
         {q.ymd('date_occ')} IS NULL AS bad_date,
         time_occ IS NOT NULL AND NOT coalesce(regexp_full_match(trim(time_occ), '[0-9]{{1,4}}')
             AND TRY_CAST(substr(lpad(trim(time_occ), 4, '0'), 1, 2) AS INTEGER) <= 23
             AND TRY_CAST(substr(lpad(trim(time_occ), 4, '0'), 3, 2) AS INTEGER) <= 59, false) AS bad_time,
         {q.valid_lat('lat', 'lon')} IS NULL OR ({q.valid_lat('lat', 'lon')} = 0 AND {q.valid_lon('lat', 'lon')} = 0) AS bad_point,
         vict_sex IS NULL OR vict_sex = 'None' AS no_victim_sex
  FROM crime_reports
),
u AS (
  SELECT dr_no, 'bad_date' AS reason FROM r WHERE bad_date
  UNION ALL SELECT dr_no, 'bad_time' FROM r WHERE bad_time
  UNION ALL SELECT dr_no, 'bad_point' FROM r WHERE bad_point
  UNION ALL SELECT dr_no, 'no_victim_sex' FROM r WHERE no_victim_sex
)
SELECT dr_no, reason, count(*) AS rows FROM u GROUP BY dr_no, reason
"""
