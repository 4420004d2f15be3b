"""Fetching bodies that are too large for one transfer, or for memory.

Bodies land in pieces. Each round asks every unfinished source for what is missing,
passes the pieces on as they arrive and stores them; a broken transfer goes on from
its first missing byte. The stored pieces are the only record of progress, so a job
that stops at any moment goes on from there when it is started again.
"""

from __future__ import annotations

import hashlib
import http.client
import re
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.sources.pieces import PIECE_BYTES
from citylake.sources.steps import read_if_present

# The bytes a task may land in one round; what its loss can cost.
ROUND_BYTES = 1 << 30
# Sources are dealt out to so many tasks per core. Each task stores one file, however many sources it has.
TASKS_PER_CORE = 4
# Pieces are large rows: their size is checked after each, so that a writer holds few of them.
LARGE_ROWS = {"parquet.block.size": 32 << 20, "parquet.block.size.row.check.min": 1, "parquet.page.size.row.check.min": 1}
# A request that brings nothing is repeated so often before its source has to wait for the next round.
TRIES = 3

PIECES = ("dataset string, source_url string, http_status int, start long, size long, total long, "
          "connections long, content binary")


class Reply(NamedTuple):
    """An answer: the status, the length of the whole body and the bytes from the wanted one on."""

    status: int
    length: int
    chunks: Iterable[bytes]


def request_from(url: str, start: int, timeout: float = 300.0) -> Reply:
    """Ask for a URL's body from the byte ``start`` on; a server that always sends all of it is read up to there."""
    asked = urllib.request.Request(url, headers={"Range": f"bytes={start}-"} if start else {})
    try:
        answer = urllib.request.urlopen(asked, timeout=timeout)
    except urllib.error.HTTPError as e:
        return Reply(e.code, 0, ())
    place = re.fullmatch(r"bytes (\d+)-\d+/(\d+)", answer.headers.get("Content-Range") or "")
    skip = start - int(place[1]) if place else start
    length = int(place[2]) if place else int(answer.headers["Content-Length"])

    def chunks() -> Iterator[bytes]:
        with answer:
            left = skip
            while chunk := answer.read(min(left, 1 << 20) or 1 << 20):
                if left:
                    left -= len(chunk)
                else:
                    yield chunk

    return Reply(200, length, chunks())


def _fetch(dataset: str, url: str, start: int, total: int | None, ask: Callable[[str, int], Reply], round_bytes: int,
           piece_bytes: int) -> Iterator[tuple]:
    """The next pieces of one body, at most ``round_bytes``, with the connections that each of them took."""
    connections, held, stop, idle = 0, bytearray(), start + round_bytes, 0
    while idle < TRIES:
        at, connections = start + len(held), connections + 1
        reply = None
        try:
            reply = ask(url, at)
            if reply.status != 200:
                break
            if total is not None and reply.length != total:
                raise ValueError(f"{url} changed while it was fetched: {total} bytes, then {reply.length}")
            total = reply.length
            for chunk in reply.chunks:
                held += chunk
                while len(held) >= piece_bytes:
                    yield dataset, url, 200, start, piece_bytes, total, connections, bytes(held[:piece_bytes])
                    start, connections = start + piece_bytes, 0
                    del held[:piece_bytes]
                if start >= stop:
                    break
        except (OSError, http.client.HTTPException):
            pass  # the transfer broke; what arrived is kept
        if start >= stop or start + len(held) == total:
            break
        idle = idle + 1 if start + len(held) == at else 0
    if reply is not None and reply.status != 200:
        # A source that answered before keeps what it has landed and is asked again.
        if total is None:
            yield dataset, url, reply.status, 0, 0, 0, connections, None
    elif total is not None and (held or connections):
        yield dataset, url, 200, start, len(held), total, connections, bytes(held)


def landed_sources(pieces: DataFrame) -> DataFrame:
    """Per source: ``http_status``, ``connections``, the bytes landed (``got``) and the whole length (``total``)."""
    return pieces.groupBy("dataset", "source_url").agg(
        F.min("http_status").alias("http_status"), F.sum("connections").alias("connections"),
        F.sum("size").alias("got"), F.max("total").alias("total"))


def land_bodies(sources: DataFrame, path: str, ask: Callable[[str, int], Reply] = request_from,
                round_bytes: int = ROUND_BYTES, piece_bytes: int = PIECE_BYTES, rounds: int | None = None) -> DataFrame:
    """Land every distinct (``dataset, source_url``) below ``path`` and return the pieces stored there.

    A call continues what an earlier one with this ``path`` left unfinished; landed bytes
    are not fetched again. A status other than 200 is stored without a body and is final.
    ``ask`` may raise OSError or end early when a transfer breaks. Raises an error when a
    round brings nothing for the sources that are left. ``rounds`` stops after so many. A task
    that has landed ``round_bytes`` leaves its other sources to the next round.
    """
    spark = sources.sparkSession
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    wanted, before = sources.select("dataset", "source_url").distinct(), None

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        room = round_bytes
        for batch in batches:
            for dataset, url, got, total in zip(batch["dataset"], batch["source_url"], batch["got"], batch["total"]):
                if room <= 0:
                    continue
                known = None if pd.isna(total) else int(total)
                for piece in _fetch(dataset, url, int(got), known, ask, room, piece_bytes):
                    room -= piece[4]
                    yield pd.DataFrame([piece], columns=["dataset", "source_url", "http_status", "start", "size", "total", "connections", "content"])

    while rounds is None or rounds > 0:
        landed = landed_sources(read_pieces(spark, path).drop("content"))
        left = wanted.join(landed, ["dataset", "source_url"], "left").where("total IS NULL OR got < total")
        count, got = left.agg(F.count("*"), F.sum(F.coalesce("got", F.lit(0)))).first()
        if not count:
            break
        if (count, got) == before:
            raise ConnectionError(f"{count} sources send nothing more")
        before = count, got
        left.select("dataset", "source_url", F.coalesce("got", F.lit(0)).alias("got"), "total").repartition(min(count, tasks)).mapInPandas(
            fetch, PIECES).write.mode("append").options(**LARGE_ROWS).parquet(path)
        rounds = None if rounds is None else rounds - 1
    return read_pieces(spark, path)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    return read_if_present(spark, path, PIECES)


def landing_report(pieces: DataFrame) -> DataFrame:
    """Per source: status, connections, and length and SHA-256 digest of the whole body, read piece by piece."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, body = None, None
        row = lambda: pd.DataFrame([(*source, body.hexdigest())], columns=["dataset", "source_url", "sha256"])
        for batch in batches:
            for dataset, url, content in zip(batch["dataset"], batch["source_url"], batch["content"]):
                if (dataset, url) != source:
                    if source:
                        yield row()
                    source, body = (dataset, url), hashlib.sha256()
                body.update(content)
        if source:
            yield row()

    bodies = pieces.where("http_status = 200").select("dataset", "source_url", "start", "content")
    digests = bodies.repartition("dataset", "source_url").sortWithinPartitions("dataset", "source_url", "start").mapInPandas(
        digest, "dataset string, source_url string, sha256 string")
    return landed_sources(pieces.drop("content")).join(digests, ["dataset", "source_url"], "left").select(
        "dataset", "source_url", "http_status", "connections", F.when(F.col("http_status") == 200, F.col("got")).alias("bytes"), "sha256")
