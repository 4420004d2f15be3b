"""Landing files: audit and parsing on made-up fetched bodies."""

import datetime as dt
import gzip

import pytest

from citylake.sources.feeds import REVIEW_COLUMNS
from citylake.sources.landing import audit_landing, check_statuses, parse_landing, parse_pieces

HEADER = ",".join(REVIEW_COLUMNS)
# Made-up review exports for the test, with the awkward shapes real exports have.
PLAIN = (HEADER + "\n"
         + '7,1,2020-01-01,9,Ana,"line one\nline two"\n'
         + '7,2,2020-01-02,9,Ana,"she said ""wow"", twice"\n'
         + "8,3,,,, padded \n")
CRLF = "﻿" + "comments,id,listing_id,date,reviewer_id,reviewer_name\r\n" + '"a\r\nb",4,9,2020-02-02,1,Bo\r\n'
BAD = "listing_id,id,date\n1,2,2020-01-01\n"


def landing_rows(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, "reviews", "https://example.test/a.csv", t, 200, bytearray(PLAIN.encode())),
        (2, "reviews", "https://gz.example.test/b.csv", t + dt.timedelta(days=1), 200, bytearray(gzip.compress(CRLF.encode()))),
        (3, "reviews", "https://example.test/c.csv.gz", t + dt.timedelta(days=2), 503, bytearray(b"<html>busy</html>")),
        (4, "reviews", "https://example.test/d.csv", t + dt.timedelta(days=3), 200, bytearray(BAD.encode())),
        (5, "reviews", "https://example.test/e.csv", t + dt.timedelta(days=4), 200, bytearray(b"\xff\xfe\x00bad")),
    ]
    return spark.createDataFrame(
        rows, "fetch_id long, dataset string, source_url string, fetched_at timestamp_ntz, http_status int, content binary")


def test_audit(spark):
    got = {r.fetch_id: r for r in audit_landing(landing_rows(spark)).collect()}
    assert (got[1].accepted, got[1].reason, got[1].records, got[1].gzipped) == (True, "ok", 3, False)
    assert (got[2].accepted, got[2].reason, got[2].records, got[2].gzipped) == (True, "ok", 1, True)
    assert (got[3].accepted, got[3].reason, got[3].records) == (False, "http_status", None)
    assert (got[4].accepted, got[4].reason) == (False, "bad_header")
    assert (got[5].accepted, got[5].reason) == (False, "bad_header")


def test_parse_binds_by_header_and_keeps_text(spark):
    recs = {(r.fetch_id, r.record_no): r for r in parse_landing(landing_rows(spark), "reviews").collect()}
    assert len(recs) == 4
    assert recs[(1, 1)].comments == "line one\nline two"
    assert recs[(1, 2)].comments == 'she said "wow", twice'
    assert recs[(1, 3)].date is None and recs[(1, 3)].comments == " padded "
    r = recs[(2, 1)]
    assert (r.listing_id, r.id, r.comments, r.reviewer_name) == ("9", "4", "a\r\nb", "Bo")


def test_status_check_names_failed_fetches(spark):
    with pytest.raises(ConnectionError, match="fetch 3"):
        check_statuses(audit_landing(landing_rows(spark)))


def test_landing_table_records_match_audit(spark, small_dir):
    from citylake.sources import feeds

    landing = feeds.landing_files(spark, small_dir)
    audit = {r.fetch_id: r.records for r in audit_landing(landing).collect()}
    for ds in ("crimes", "listings", "reviews"):
        counts = parse_landing(landing, ds).groupBy("fetch_id").count().collect()
        for r in counts:
            assert audit[r.fetch_id] == r["count"]


# Made up to be hard to cut: a byte-order mark, quotes inside plain fields, line ends of
# both kinds inside quotes, a lone CR, blank lines, signs of several bytes, a last line without end.
TANGLED = ("﻿listing_id,date,id,reviewer_id,reviewer_name,comments\r\n"
           '1,,10,5,"Bo ""B"" X","a\r\nb\n,""c"""\r\n\r\n\n'
           '2,d,11,5,5" pipe,no "quote" here\n'
           "3,,12,,é🙂,cr\rinside\x1a and \x1a\x1b\n"
           '4,,13,"x"y,"",""""\n\n5,,14,"tail\n", end').encode()


def test_a_file_cut_anywhere_gives_the_same_records(spark):
    n = len(TANGLED)
    cuts = {k: [0, k] for k in range(1, n)} | {n + k: list(range(0, n, k)) for k in (1, 2, 3, 7, 50)} | {0: [0]}
    pieces = [(k, a, bytearray(TANGLED[a:b])) for k, starts in cuts.items() for a, b in zip(starts, [*starts[1:], n])]
    cut = spark.createDataFrame(pieces, "fetch_id long, start long, content binary").repartition(8)
    found = {}
    for r in parse_pieces(cut, "reviews").collect():
        found.setdefault(r.fetch_id, {})[r.record_no] = tuple(r)[2:]
    wanted = {1: ("1", "10", None, "5", 'Bo "B" X', 'a\r\nb\n,"c"'), 2: ("2", "11", "d", "5", '5" pipe', 'no "quote" here'),
              3: ("3", "12", None, None, "é🙂", "cr\rinside\x1a and \x1a\x1b"), 4: ("4", "13", None, "xy", None, '"'),
              5: ("5", "14", None, "tail\n", " end", None)}
    assert found == dict.fromkeys(cuts, wanted)


def test_large_bodies_are_shared_out(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(k, "reviews", "u", t, 200, bytearray(body)) for k, body in enumerate([TANGLED, gzip.compress(TANGLED * 1), PLAIN.encode(), CRLF.encode()])]
    landing = spark.createDataFrame(rows, landing_rows(spark).schema)
    whole, shared = (sorted(map(str, parse_landing(landing, "reviews", piece_bytes=size).collect())) for size in (1 << 20, 20))
    assert whole == shared and len(whole) == 5 + 5 + 3 + 1
    assert {r.fetch_id: r.records for r in audit_landing(landing).collect()} == {0: 5, 1: 5, 2: 3, 3: 1}
