"""Fetched landing files: audit and parse into bronze records.

Each landing row holds one fetched response body. Bodies are judged and
parsed inside Spark tasks (``mapInPandas``), one file at a time, so the work
spreads over the cluster by file and no body ever passes through the Spark
driver. A gzip body is recognised by its magic bytes, never by its URL.
Parsed records come out in chunks, so a large file never sits in memory as
one pandas frame.
"""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from citylake.sources.feeds import FEED_COLUMNS
from citylake.sources.pieces import GZIP_MAGIC, PIECE_BYTES, cut_bodies, numbered, whole_records

CHUNK_RECORDS = 20_000
# The CSV reader's own limit of 131,072 characters is below that of a long review.
MAX_FIELD = 2**31 - 1
# A CR without LF is data, but the CSV reader ends lines there. It passes as a sign
# of its own; that sign, where a text has it, passes doubled.
LONE_CR = re.compile(r"\r(?!\n)")
HIDDEN = "\x1a"
HIDDEN_CR = "\x1a\x1b"
HIDDEN_SIGNS = re.compile("\x1a[\x1a\x1b]")

AUDIT_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("gzipped", BooleanType()),
    StructField("accepted", BooleanType()),
    StructField("reason", StringType()),
    StructField("records", LongType()),
])


def _lines(content: bytes, encoding: str = "utf-8-sig") -> Iterator[str]:
    """The body's lines, ended by LF alone: gunzipped when it starts with the gzip
    magic bytes, decoded as strict UTF-8, without a leading byte-order mark."""
    body = io.BytesIO(content)
    if content[:2] == GZIP_MAGIC:
        body = gzip.GzipFile(fileobj=body)
    return io.TextIOWrapper(body, encoding=encoding, newline="\n")


def _records(lines: Iterable[str]) -> Iterator[list[str]]:
    """CSV records: quoted fields may hold commas, doubled quotes, CR and LF;
    lines end in LF or CRLF; blank lines are not records."""
    csv.field_size_limit(MAX_FIELD)
    # The reader takes any CR outside quotes for a line end, so others go in disguise.
    hidden = (LONE_CR.sub(HIDDEN_CR, line.replace(HIDDEN, HIDDEN + HIDDEN)) if "\r" in line or HIDDEN in line else line for line in lines)
    for rec in csv.reader(hidden, strict=False):
        if rec:
            yield [HIDDEN_SIGNS.sub(lambda m: "\r" if m[0] == HIDDEN_CR else HIDDEN, f) if HIDDEN in f else f for f in rec]


def _judge(dataset: str, status: int, content: bytes) -> tuple[bool, str, int | None, bool]:
    gz = content[:2] == GZIP_MAGIC
    if status != 200:
        return False, "http_status", None, gz
    expected = FEED_COLUMNS.get(dataset)
    try:
        it = _records(_lines(content))
        header = next(it, None)
        if header is None or expected is None or len(header) != len(expected) or set(header) != set(expected):
            return False, "bad_header", None, gz
        return True, "ok", sum(1 for _ in it), gz
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return False, "bad_header", None, gz


def _audit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for fid, ds, st, body in zip(pdf["fetch_id"], pdf["dataset"], pdf["http_status"], pdf["content"]):
            ok, reason, n, gz = _judge(ds, int(st), bytes(body or b""))
            out.append((int(fid), gz, ok, reason, n))
        yield pd.DataFrame(out, columns=[f.name for f in AUDIT_SCHEMA.fields]).astype({"records": "Int64"})


def _spread(landing: DataFrame) -> DataFrame:
    """A few files per partition: bodies are large cells, so parallelism comes
    from the number of files."""
    n = landing.select("fetch_id").count()
    return landing.repartition(max(1, n), "fetch_id")


def audit_landing(landing: DataFrame) -> DataFrame:
    """One row per landing file: ``fetch_id, dataset, fetched_at, http_status,
    gzipped, accepted, reason, records``. A file is accepted when its status
    is 200, its body decodes as UTF-8 CSV and its header names exactly the
    feed's columns (any order); ``reason`` is 'ok', 'http_status' (checked
    first) or 'bad_header'; ``records`` counts data records of accepted files.
    """
    judged = _spread(landing.select("fetch_id", "dataset", "http_status", "content")).mapInPandas(
        _audit_batches, AUDIT_SCHEMA)
    meta = landing.select("fetch_id", "dataset", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                          "http_status")
    return meta.join(judged, "fetch_id").select(
        "fetch_id", "dataset", "fetched_at", "http_status", "gzipped", "accepted", "reason", "records")


def rejected_files(audit: DataFrame) -> DataFrame:
    return audit.where(~F.col("accepted"))


def check_statuses(audit: DataFrame) -> None:
    """Raise naming every file whose HTTP status is not 200."""
    bad = audit.where(F.col("http_status") != 200).select("fetch_id", "http_status").orderBy("fetch_id").collect()
    if bad:
        names = ", ".join(f"fetch {r.fetch_id} (HTTP {r.http_status})" for r in bad)
        raise ConnectionError(f"landing files with a failed fetch: {names}")


def record_schema(dataset: str) -> StructType:
    return StructType(
        [StructField("fetch_id", LongType()), StructField("record_no", LongType()), StructField("fetched_at", StringType())]
        + [StructField(c, StringType()) for c in FEED_COLUMNS[dataset]]
    )


def _field_texts(record: list[str], positions: list[int]) -> list[str | None]:
    return [(record[i] or None) if i < len(record) else None for i in positions]


def _parse_batches(dataset: str):
    columns = FEED_COLUMNS[dataset]
    names = ["fetch_id", "record_no", "fetched_at", *columns]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fid, at, body in zip(pdf["fetch_id"], pdf["fetched_at"], pdf["content"]):
                it = _records(_lines(bytes(body)))
                header = next(it)
                pos = [header.index(c) for c in columns]
                rows = []
                for no, rec in enumerate(it, start=1):
                    rows.append([int(fid), no, at, *_field_texts(rec, pos)])
                    if len(rows) >= CHUNK_RECORDS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return parse


def parse_pieces(pieces: DataFrame, dataset: str) -> DataFrame:
    """``fetch_id, record_no`` and the feed columns of accepted files that come in
    pieces (``fetch_id, start, content``, unpacked), as :func:`parse_landing` reads
    whole ones. Many tasks share a file."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fetch_id, start, across, text in batch.itertuples(index=False):
                rows = enumerate(_records(_lines(text, "utf-8-sig" if start < 0 else "utf-8")), start=1)
                while some := [(fetch_id, start, across, k, r) for k, r in islice(rows, CHUNK_RECORDS)]:
                    yield pd.DataFrame(some, columns=["fetch_id", "start", "across", "place", "fields"])

    read = whole_records(pieces).mapInPandas(parse, "fetch_id long, start long, across boolean, place long, fields array<string>")
    lines = numbered(read, "fetch_id", ["start", "across"], "place")
    headers = lines.where("record_no = 1").select("fetch_id", F.col("fields").alias("header"))
    field = lambda c: F.nullif(F.get("fields", (F.array_position("header", c) - 1).cast("int")), F.lit("")).alias(c)
    return lines.where("record_no > 1").join(headers, "fetch_id").select(
        "fetch_id", (F.col("record_no") - 1).alias("record_no"), *map(field, FEED_COLUMNS[dataset]))


def parse_landing(landing: DataFrame, dataset: str, audit: DataFrame | None = None, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Every data record of the accepted ``dataset`` files: ``fetch_id,
    record_no`` (1-based position in the file), ``fetched_at`` and the feed
    columns bound by header name, each the exact field text (empty is NULL).
    Bodies of more than ``piece_bytes`` are shared out in pieces of that size."""
    if audit is None:
        audit = audit_landing(landing)
    ok = audit.where(F.col("accepted") & (F.col("dataset") == dataset)).select("fetch_id")
    at = F.col("fetched_at").cast("timestamp_ntz").cast("string").alias("fetched_at")
    bodies = landing.where(F.col("dataset") == dataset).select("fetch_id", "content", at)
    large = F.octet_length("content") > piece_bytes
    parsed = _spread(bodies.where(~large).join(ok, "fetch_id", "left_semi")).mapInPandas(_parse_batches(dataset), record_schema(dataset))
    if not bodies.where(large).isEmpty():
        some = bodies.where(large).join(ok, "fetch_id", "left_semi")
        records = parse_pieces(cut_bodies(some, piece_bytes), dataset)
        parsed = parsed.unionByName(records.join(some.select("fetch_id", "fetched_at"), "fetch_id"))
    return parsed.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")).select(
        "fetch_id", "record_no", "fetched_at", *FEED_COLUMNS[dataset])
