"""WARC archives of web pages with a two-level capture index.

Pages are sorted by a key with the host reversed (``org,example)/path``), so
captures of a site lie together. Each task writes one archive of gzipped
records and one index file: lines of key, page, offset and length in compressed
blocks. A sparse directory has one row per block. To look up a URL, the
directory and then the block are searched by bisection, and only the record's
own bytes are read from the archive.

Archives are written to and read from any store that ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache

import pandas as pd
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.operators.joins import lookup_join
from citylake.session import stored

# Captures per index block; the directory has one row for as many captures and
# is held in memory: about 50 MB for a thousand million captures.
BLOCK = 3000
# Equal payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 1000

# Digests of repeated payloads (some 100 bytes each) that are sent to all tasks;
# more are joined by a shuffle of the pages.
MAX_BROADCAST_DIGESTS = 200_000

RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def url_key(url: Column) -> Column:
    """``http://www.example.org/a?b`` becomes ``org,example,www)/a?b``; null becomes an empty key."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^[^/?#]*", 0))
    path = F.regexp_replace(bare, r"^[^/?#]*", "")
    return F.when(bare == "", F.lit("")).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path))


def open_store(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder[5:].lstrip("/")
    return pafs.FileSystem.from_uri(folder)


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def warc_record(page_id, url: str | None, payload: bytes, sha1: str, refers_to, date: str) -> bytes:
    """A ``response`` record, or a ``revisit`` of page ``refers_to`` that leaves the payload out."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + body + b"\r\n\r\n"


def read_record(data: bytes) -> tuple:
    """Columns of ``RECORD``; raises ``ValueError`` if the payload doesn't match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = rest[: int(field["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := field.get(name, "")[10:-1]) else None
    digest = base64.b32decode(field["WARC-Payload-Digest"][5:]).hex()
    size = int(http.rsplit(b": ", 1)[1])
    if field["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {field['WARC-Record-ID']}")
    url = field.get("WARC-Target-URI")
    return (page("WARC-Record-ID"), url and url.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%"),
            field["WARC-Type"], page("WARC-Refers-To"), size, digest, payload if field["WARC-Type"] == "response" else None)


def write_archives(pages: DataFrame, folder: str, min_shared: int = MIN_SHARED_BYTES, page_id: str = "page_id",
                   url: str = "url", html: str = "html") -> None:
    """Write one record per row of ``pages`` to ``folder``, with the index.

    Null pages have an empty payload. Of equal payloads of at least
    ``min_shared`` bytes, the one of largest page id is stored and the others
    refer to it. ``folder`` must be new. A task that is tried again writes new
    files; only those of finished tasks are in the directory.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("html"),
                        F.sha1(F.encode(body, "utf-8")).alias("sha1"), F.octet_length(body).alias("size"), url_key(F.col(url)).alias("key"))
    shared = (rows.where(F.col("size") >= min_shared).groupBy("sha1")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").select("sha1", "original").checkpoint())
    refers = F.when((F.col("size") >= min_shared) & (F.col("original") != F.col("page_id")), F.col("original"))
    ordered = (lookup_join(rows, shared, ["sha1"], max_broadcast_rows=MAX_BROADCAST_DIGESTS).select("key", "page_id", "url", "html", "sha1", refers.alias("refers_to"))
               .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, blocks, lines = uuid.uuid4().hex, [], []
        at = index_at = 0
        whole = lambda x: None if pd.isna(x) else int(x)

        def end_block(index) -> None:
            nonlocal index_at
            data = _member("\n".join(json.dumps(x) for x in lines).encode())
            index.write(data)
            blocks.append((lines[0][0], lines[-1][0], f"{name}", index_at, len(data)))
            index_at += len(data)
            lines.clear()

        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        with (store.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as archive,
              store.open_output_stream(f"{base}/{name}.cdx.gz", compression=None) as index):
            while first is not None:
                for r in first.itertuples(index=False):
                    data = _member(warc_record(whole(r.page_id), r.url, r.html.encode(), r.sha1, whole(r.refers_to), date))
                    archive.write(data)
                    lines.append((r.key, whole(r.page_id), at, len(data)))
                    at += len(data)
                    if len(lines) == BLOCK:
                        end_block(index)
                first = next(batches, None)
            if lines:
                end_block(index)
        yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "start", "size"])

    # The directory is gathered in a step of its own, so that every partition writes its archive in a task of its own.
    blocks = stored(ordered.mapInPandas(write, "first_key string, last_key string, file string, start long, size long"), "archive-blocks")
    blocks.coalesce(64).write.parquet(f"{folder}/directory")


@lru_cache(maxsize=2)
def _directory(folder: str) -> tuple[list[bytes], list[bytes], list[tuple[str, int, int]]]:
    """First keys, last keys and places of all blocks, in the order of their keys."""
    store, base = open_store(folder)
    rows = pq.read_table(f"{base}/directory", filesystem=store).to_pylist()
    rows = sorted((r["first_key"].encode(), r["last_key"].encode(), (r["file"], r["start"], r["size"])) for r in rows)
    return [r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows]


def look_up(spark: SparkSession, folder: str, urls: DataFrame, url: str = "url") -> DataFrame:
    """All captures of the given URLs, one row per record with the columns of ``RECORD``.

    Revisits have no ``payload``; ``refers_to`` is the page that has it.
    Repeated URLs count once, null finds the pages without URL, and URLs
    without captures give no row.
    """
    keys = urls.select(url_key(F.col(url)).alias("key")).distinct()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, last, places = _directory(folder)
        for batch in batches:
            found = []
            for key in batch["key"]:
                k = key.encode()
                found += [(key, *places[b]) for b in range(bisect_left(last, k), bisect_right(first, k))]
            yield pd.DataFrame(found, columns=["key", "file", "start", "size"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = open_store(folder)
        for batch in batches:
            for block in batch.itertuples(index=False):
                with store.open_input_file(f"{base}/{block.file}.cdx.gz") as f:
                    lines = [json.loads(x) for x in zlib.decompress(f.read_at(block.size, block.start), 31).split(b"\n")]
                held, out = [x[0].encode() for x in lines], []
                with store.open_input_file(f"{base}/{block.file}.warc.gz") as archive:
                    for key in sorted(block.keys):
                        k = key.encode()
                        for _, _, at, size in lines[bisect_left(held, k) : bisect_right(held, k)]:
                            out.append(read_record(zlib.decompress(archive.read_at(size, at), 31)))
                            if len(out) == 500:
                                yield _table(out)
                                out = []
                yield _table(out)

    blocks = (keys.mapInPandas(find, "key string, file string, start long, size long")
              .groupBy("file", "start", "size").agg(F.collect_set("key").alias("keys")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(tasks).mapInPandas(read, RECORD)


def _table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=[c.split(" ")[0] for c in RECORD.split(", ")])
    return table.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})
