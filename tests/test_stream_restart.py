"""A stream that stops after a batch's work but before its commit loses and repeats nothing."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from citylake.sources.bronze import read_bronze_csv
from citylake.sources.feeds import FEED_COLUMNS
from citylake.streaming import streams

JOBS = {
    "stream_exact_dedup_crimes": "crime_reports",
    "stream_daily_crime_counts": "crime_reports",
    "stream_reviews_per_listing": "guest_reviews",
    "stream_mtbc_by_zip": "crime_reports",
    "stream_landing_ingest": "landing_files",
}


@pytest.mark.parametrize("job", JOBS)
def test_restart_before_commit(spark, small_dir, tmp_path, job):
    table = pq.read_table(os.path.join(small_dir, f"{JOBS[job]}.parquet"))
    os.makedirs(tmp_path / f"{JOBS[job]}.parquet")
    half = len(table) // 2 + 1
    for k in range(2):
        pq.write_table(table.slice(k * half, half), str(tmp_path / f"{JOBS[job]}.parquet" / f"part-{k}.parquet"))
    shutil.copy(os.path.join(small_dir, "street_segments.parquet"), tmp_path)
    state = str(tmp_path / "state")
    run = getattr(streams, job)
    want = sorted(run(spark, str(tmp_path), 1, state).collect(), key=repr)
    for name in ("1", ".1.crc"):  # the second batch becomes uncommitted
        os.remove(f"{state}/checkpoint/commits/{name}")
    assert want and sorted(run(spark, str(tmp_path), 1, state).collect(), key=repr) == want


def test_files_that_arrive_together_are_written_together(spark, small_dir, tmp_path, monkeypatch):
    written, write = [], streams.write_bronze_csv
    monkeypatch.setattr(streams, "write_bronze_csv", lambda *a, **k: written.append(a[1]) or write(*a, **k))
    found = streams.stream_landing_ingest(spark, small_dir, state_dir=str(tmp_path)).collect()
    assert len(written) == len(found) == 3
    for r in found:
        bronze = tmp_path / "bronze" / r.dataset
        assert len(list(bronze.glob("fetch_id=*"))) == r.files
        assert read_bronze_csv(spark, str(bronze), FEED_COLUMNS[r.dataset]).count() == r.records
