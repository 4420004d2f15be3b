"""Bodies that land in pieces over transfers that break and jobs that stop."""

from __future__ import annotations

import hashlib
import os

import pytest

from citylake.sources.downloads import TASKS_PER_CORE, Reply, land_bodies, landing_report, request_from

# Made up: bodies of every awkward length, a busy host and one that breaks at once now and then.
BODIES = {"empty": b"", "short": b"abc", "even": b"0123456789" * 100, "long": os.urandom(12_345)}


def hosts(log: str):
    def ask(url: str, start: int) -> Reply:
        with open(log, "a") as f:
            f.write(f"{url} {start}\n")
        if url == "busy":
            return Reply(503, 0, ())

        def chunks():
            body = BODIES[url][start:start + 1000]
            yield body[:300]
            yield body[300:]
            if len(body) == 1000:
                raise OSError("connection lost")

        return Reply(200, len(BODIES[url]), chunks())

    return ask


def test_landing_goes_on_after_breaks_and_stops(spark, tmp_path):
    sources = spark.createDataFrame([("d", u) for u in [*BODIES, "busy", "busy"]], "dataset string, source_url string")
    ask, path, log = hosts(str(tmp_path / "log")), str(tmp_path / "landed"), tmp_path / "log"
    for _ in range(3):
        land_bodies(sources, path, ask, round_bytes=2000, piece_bytes=700, rounds=1)
    pieces = land_bodies(sources, path, ask, round_bytes=2000, piece_bytes=700)
    asked = log.read_text().splitlines()
    assert len(asked) == len(set(asked))  # nothing is fetched twice
    found = {r.source_url: r for r in landing_report(pieces).collect()}
    assert {u: (r.http_status, r.bytes, r.sha256) for u, r in found.items()} == {
        "busy": (503, None, None), **{u: (200, len(b), hashlib.sha256(b).hexdigest()) for u, b in BODIES.items()}}
    assert sum(r.connections for r in found.values()) == len(asked)
    land_bodies(sources, path, ask)
    assert log.read_text().splitlines() == asked


def test_many_sources_share_few_files(spark, tmp_path):
    urls = [f"u{k}" for k in range(150)]  # made up
    sources = spark.createDataFrame([("d", u) for u in urls], "dataset string, source_url string")
    ask = lambda url, start: Reply(200, 40, [(url * 20).encode()[start:40]])
    found = {r.source_url: r.sha256 for r in landing_report(land_bodies(sources, str(tmp_path / "landed"), ask, round_bytes=60)).collect()}
    assert found == {u: hashlib.sha256((u * 20).encode()[:40]).hexdigest() for u in urls}
    land_bodies(sources, str(tmp_path / "at-once"), ask)
    assert len(list((tmp_path / "at-once").glob("part-*"))) <= TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def test_a_source_that_sends_nothing_more_is_an_error(spark, tmp_path):
    sources = spark.createDataFrame([("d", "u")], "dataset string, source_url string")
    with pytest.raises(ConnectionError, match="1 sources"):
        land_bodies(sources, str(tmp_path / "landed"), lambda url, start: Reply(200, 10, [b"12345"[start:]]))


def test_request_reads_from_a_byte_on(tmp_path):
    (tmp_path / "body").write_bytes(BODIES["long"])
    reply = request_from((tmp_path / "body").as_uri(), 5000)
    assert (reply.status, reply.length, b"".join(reply.chunks)) == (200, 12_345, BODIES["long"][5000:])
