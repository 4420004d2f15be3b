"""Tables kept over several runs, fetched sources, storage formats and typed feeds."""

import datetime
import functools
import hashlib

import pytest

from citylake.plans import quality, silver
from citylake.sources import feeds
from citylake.sources.fetch import check_sources, fetch_report, fetch_sources, request

feeds_schema = "fetch_id long, dataset string, source_url string, fetched_at timestamp_ntz, http_status int, content binary"


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_fetching(spark, tmp_path):
    # Made-up sources: two files, a host that answers 503 and a missing file.
    (tmp_path / "a.csv").write_bytes(b"x,y\r\n1,2\r\n")
    (tmp_path / "b.csv.gz").write_bytes(b"\x1f\x8b\x00raw")
    urls = [f"file://{tmp_path}/{n}" for n in ("a.csv", "b.csv.gz", "none.csv")] + ["made-up:busy"]
    sources = spark.createDataFrame([("crimes", u) for u in urls + urls[:1]], "dataset string, source_url string")

    def fetch(url):
        return (503, b"<html>") if url == "made-up:busy" else request(url)

    for _ in range(2):
        landed = fetch_sources(sources, str(tmp_path / "landing"), fetch)
        got = {r.source_url: r for r in fetch_report(landed).collect()}
        assert landed.count() == 4 and [got[u].http_status for u in urls] == [200, 200, 0, 503]
        assert got[urls[1]].sha256 == hashlib.sha256(b"\x1f\x8b\x00raw").hexdigest() and got[urls[0]].bytes == 10
        assert got[urls[3]].bytes is None and got[urls[3]].sha256 is None
    with pytest.raises(ConnectionError, match="busy .HTTP 503"):
        check_sources(fetch_report(landed))


def test_formats_hold_the_same_values(spark, odd_dir):
    rows = {(r.storage_format, r.silver_table): (r.rows, r.filled) for r in silver.silver_storage_formats(spark, odd_dir).collect()}
    assert len(rows) == 6
    assert all(rows["parquet", t] == rows["orc", t] for t in ("listings", "crimes", "comments"))


def test_typed_columns(spark, tmp_path):
    rows = [("0845", "0", "a ", None), ("845", "-0", "NA", "NaN"), ("9007199254740993", "1e3", "a", ""), (None, "2.5", "", None)]
    raw = spark.createDataFrame(rows, "i string, d string, s string, none string")
    types = {r.column_name: r.inferred_type for r in quality.profile_columns(raw, "t").collect()}
    assert types == {"i": "bigint", "d": "double", "s": "string", "none": "string"}
    typed = quality.type_columns(raw, types)
    got = {r.column_name: tuple(r)[2:] for r in quality.summarize_columns(typed, "t").collect()}
    assert got == {"i": ("bigint", 3, 2, 845.0, 9007199254740992.0), "d": ("double", 4, 3, 0.0, 1000.0),
                   "s": ("string", 2, 2, None, None), "none": ("string", 0, 0, None, None)}
    assert typed.where("i = 9007199254740993").count() == 1
