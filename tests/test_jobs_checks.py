"""Jobs without exact SQL: checked against exact or brute-force versions."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citylake.operators.components import connected_components
from citylake.operators.joins import lookup_join
from citylake.plans import approx, reviews, silver, zip_reports
from citylake.sources import feeds
from citylake.streaming import streams
from tests.conftest import duck


def test_approx_distinct_reviewers_within_bound(spark, odd_dir):
    got = {r.listing_id: r.reviewers_est for r in reviews.approx_distinct_reviewers(spark, odd_dir).collect()}
    exact = {r.listing_id: r.reviewers for r in reviews.review_stats_per_listing(spark, odd_dir).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= max(2, 0.05 * e)


def test_approx_distinct_points_within_bound(spark, small_dir):
    got = {r.area: r.points_est for r in approx.approx_distinct_points_by_area(spark, small_dir).collect()}
    p = approx._crime_points(feeds.crime_reports(spark, small_dir))
    exact = {r.area: r.n for r in p.select("area", "_lat", "_lon").distinct().groupBy("area").agg(F.count("*").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(got[k] - e) <= max(1, 0.05 * e)


def test_approx_top_codes_within_bound(spark, small_dir):
    c = feeds.crime_reports(spark, small_dir)
    exact = c.select("area", "crm_cd", "dr_no").distinct().groupBy("area", "crm_cd").count().collect()
    by_area = {}
    for r in exact:
        by_area.setdefault(r.area, {})[r.crm_cd] = r["count"]
    n_area = {r.area: r.n for r in c.groupBy("area").agg(F.count_distinct("dr_no").alias("n")).collect()}
    got = approx.approx_top_codes_by_area(spark, small_dir).collect()
    for area, codes in by_area.items():
        rows = [r for r in got if r.area == area]
        assert len(rows) == min(3, len(codes))
        c3 = sorted(codes.values(), reverse=True)[2] if len(codes) >= 3 else 0
        n = n_area[area]
        for r in rows:
            assert abs(r.reports_est - codes[r.crm_cd]) <= 0.01 * n
            assert codes[r.crm_cd] >= c3 - 0.02 * n
        for code, cnt in codes.items():
            if cnt > c3 + 0.02 * n:
                assert code in {r.crm_cd for r in rows}


def test_gap_quantiles_rank_rule(spark, small_dir):
    s = silver.build_silver_crimes(feeds.crime_reports(spark, small_dir), feeds.street_segments(spark, small_dir))
    gaps = {}
    for r in s.where(F.col("diff_days").isNotNull()).select("zip_code", "diff_days").collect():
        gaps.setdefault(r.zip_code, []).append(r.diff_days)
    for r in zip_reports.approx_gap_quantiles_by_zip(spark, small_dir).collect():
        vals = sorted(gaps[r.zip_code])
        n = len(vals)
        assert r.gaps == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_connected_components_brute_force(spark):
    cells = [(0, 0), (0, 1), (1, 1), (5, 5), (5, 6), (9, 0), (3, 3), (4, 3), (4, 4), (2, 1)]
    nodes = spark.createDataFrame([(r, c) for r, c in cells], "row int, col int").select(F.struct("row", "col").alias("node"))
    pairs = [((r, c), (r, c + 1)) for r, c in cells if (r, c + 1) in cells] + [((r, c), (r + 1, c)) for r, c in cells if (r + 1, c) in cells]
    edges = spark.createDataFrame(
        [(a[0], a[1], b[0], b[1]) for a, b in pairs], "r1 int, c1 int, r2 int, c2 int"
    ).select(F.struct(F.col("r1").alias("row"), F.col("c1").alias("col")).alias("src"),
             F.struct(F.col("r2").alias("row"), F.col("c2").alias("col")).alias("dst"))
    got = {(r.node.row, r.node.col): (r.component.row, r.component.col) for r in connected_components(nodes, edges).collect()}
    parent = {c: c for c in cells}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    expected = {c: min(g) for g in groups.values() for c in g}
    assert got == expected


def test_salted_lookup_join_equals_broadcast(spark):
    big = spark.createDataFrame([(i % 3 if i % 10 else i, f"v{i}") for i in range(300)], "k long, v string")
    lookup = spark.createDataFrame([(k, f"name{k}") for k in range(300)], "k long, name string")
    a = lookup_join(big, lookup, ["k"], "left").collect()
    b = lookup_join(big, lookup, ["k"], "left", max_broadcast_rows=0, salts=4).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(b) == 300


def _split_copy(spark, src_dir, table, parts, tmp_path):
    """A folder where ``table`` is split over several Parquet files."""
    target = tmp_path / f"{table}.parquet"
    target.mkdir()
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), str(target / f"part-{i:03d}.parquet"))
    shutil.copy(os.path.join(src_dir, "street_segments.parquet"), tmp_path / "street_segments.parquet")
    return str(tmp_path)


def test_stream_mtbc_over_many_batches(spark, small_dir, tmp_path):
    d = _split_copy(spark, small_dir, "crime_reports", 4, tmp_path)
    got = streams.stream_mtbc_by_zip(spark, d, max_files=1)
    want = zip_reports.zip_crime_summary(spark, small_dir).select("zip_code", "reports", "mtbc_in_days")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_dedup_over_many_batches(spark, small_dir, tmp_path):
    d = _split_copy(spark, small_dir, "crime_reports", 3, tmp_path)
    got = streams.stream_exact_dedup_crimes(spark, d, max_files=1)
    want = feeds.crime_reports(spark, small_dir).distinct()
    assert got.count() == want.count() and want.exceptAll(got).count() == 0


def test_stream_reviews_over_many_batches(spark, odd_dir, tmp_path):
    d = _split_copy(spark, odd_dir, "guest_reviews", 3, tmp_path)
    got = streams.stream_reviews_per_listing(spark, d, max_files=1)
    want = silver.build_silver_comments(feeds.guest_reviews(spark, odd_dir))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_silver_comments_column_comments_survive_storage(spark, small_dir):
    df = silver.silver_column_comments(spark, small_dir).collect()
    assert len(df) == 23 and all(r.column_comment for r in df)


def test_a_table_stored_without_comments_has_none(spark, tmp_path):
    from pyspark.sql import functions as F

    bare = spark.range(1).select(F.col("id").cast("string").alias("id"))
    silver.write_silver(bare, str(tmp_path / "t"))
    described = bare.select(F.col("id").alias("id", metadata={"comment": "made up"}))
    assert silver.write_silver(described, str(tmp_path / "u")).schema["id"].metadata == {"comment": "made up"}
    assert silver.read_table_at(spark, str(tmp_path / "t")).schema["id"].metadata == {}


def test_compacted_write_file_count(spark, small_dir):
    rows = [r.file_rows for r in silver.silver_compacted_write(spark, small_dir).collect()]
    n = silver.build_silver_crimes(feeds.crime_reports(spark, small_dir), feeds.street_segments(spark, small_dir)).count()
    assert len(rows) == 4 and sum(rows) == n


def test_clean_review_text_brute_force(spark, odd_dir):
    import re

    con = duck(odd_dir)
    raw = con.execute("SELECT DISTINCT id, comments FROM guest_reviews WHERE regexp_full_match(id, '-?[0-9]+') "
                      "AND regexp_full_match(listing_id, '-?[0-9]+')").fetchall()

    def clean(s):
        if s is None:
            return None
        for tag in ("<br>", "<br/>", "<br />"):
            s = re.sub(re.escape(tag), " ", s, flags=re.IGNORECASE)
        s = re.sub(r"[\r\n]", " ", s)
        s = re.sub(r"\s+", " ", s).strip(" ")
        return s or None

    want = sorted(((i, clean(c), len(clean(c).split(" ")) if clean(c) else 0) for i, c in raw), key=repr)
    got = sorted((tuple(r) for r in reviews.clean_review_text(spark, odd_dir).collect()), key=repr)
    assert got == want


def test_crime_trend_from_silver_rows(spark, small_dir):
    rows = silver.build_silver_crimes(feeds.crime_reports(spark, small_dir), feeds.street_segments(spark, small_dir))
    times = {}
    for r in rows.where("occur_timestamp IS NOT NULL").select("zip_code", "occur_timestamp").collect():
        times.setdefault((r.zip_code, r.occur_timestamp.year), []).append(r.occur_timestamp)
    gap = {k: (max(t) - min(t)).total_seconds() / 86400 / (len(t) - 1) for k, t in times.items() if len(t) > 1}
    got = {(r.zip_code, r.year): r.change_days for r in zip_reports.zip_crime_trend(spark, small_dir).collect()}
    assert set(got) == {(z, y) for z, y in gap if (z, y - 1) in gap}
    assert all(abs(got[z, y] - (gap[z, y] - gap[z, y - 1])) < 1e-5 for z, y in got)


def test_crime_trend_does_not_depend_on_the_time_zone(spark, small_dir):
    rows = lambda: sorted(map(tuple, zip_reports.zip_crime_trend(spark, small_dir).collect()))
    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert rows() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
