"""Fetching named sources into the landing table.

Each URL is requested inside a Spark task, so downloads run side by side and no
body passes through the Spark driver.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.sources.sinks import read_table_at, write_table

# Stands for "no reply at all" where a HTTP status is expected.
NO_REPLY = 0


def request(url: str, timeout: float = 300.0) -> tuple[int, bytes]:
    """Status and body of one URL; ``file:`` URLs count as status 200."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as reply:
            return reply.status or 200, reply.read()
    except urllib.error.HTTPError as e:
        return e.code, b""


def fetch_sources(sources: DataFrame, path: str, fetch: Callable[[str], tuple[int, bytes]] = request) -> DataFrame:
    """Request every distinct (``dataset, source_url``) and overwrite the landing
    table at ``path`` with the replies.

    Returns the table as stored: ``fetch_id, dataset, source_url, fetched_at,
    http_status, content``. Bodies stay as they came, compressed ones included;
    ``content`` is NULL unless the status is 200. A source that can't be reached
    has status 0 and keeps no other from landing. ``fetch`` may run again for a
    URL when a task is repeated; one reply is kept.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dataset, url in zip(batch["dataset"], batch["source_url"]):
                try:
                    status, body = fetch(url)
                except OSError:
                    status, body = NO_REPLY, b""
                yield pd.DataFrame({"dataset": [dataset], "source_url": [url], "http_status": [status],
                                    "content": [body if status == 200 else None]})

    named = sources.select("dataset", "source_url").distinct()
    replies = named.repartition(max(1, named.count())).mapInPandas(
        ask, "dataset string, source_url string, http_status int, content binary")
    write_table(replies.select(
        F.xxhash64("dataset", "source_url").alias("fetch_id"), "dataset", "source_url",
        F.current_timestamp().cast("timestamp_ntz").alias("fetched_at"), "http_status", "content"), path)
    return read_table_at(sources.sparkSession, path)


def fetch_report(landed: DataFrame) -> DataFrame:
    """Per source: status, and length and SHA-256 digest of the landed body."""
    return landed.select("dataset", "source_url", "http_status", F.octet_length("content").cast("long").alias("bytes"),
                         F.sha2("content", 256).alias("sha256"))


def check_sources(report: DataFrame) -> None:
    """Raise an error that names every source with a status other than 200."""
    bad = report.where(F.col("http_status") != 200).orderBy("dataset", "source_url").collect()
    if bad:
        raise ConnectionError("sources not fetched: " + ", ".join(
            f"{r.dataset} {r.source_url} (HTTP {r.http_status})" for r in bad))
