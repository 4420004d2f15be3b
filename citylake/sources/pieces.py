"""Reading one large CSV file in many tasks.

A file comes as numbered pieces, cut anywhere. Where a record begins can't be seen
from a piece alone, since a line end inside quotes ends nothing. So each piece is
first read for every state in which it may begin: what state it leaves behind, and
whether a record ends in it. These short answers, put together in order, tell the
state in which each piece really begins. Then all pieces are parsed side by side;
a record that lies across a cut is put together from its parts.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.operators.joins import materialize

PIECE_BYTES = 8 << 20
GZIP_MAGIC = b"\x1f\x8b"

# States between two bytes: at the start of a field, inside a plain one, inside quotes,
# and after a quote that either ends the field or is the first of two.
START, PLAIN, QUOTED, QUOTE = range(4)
STATES = (START, PLAIN, QUOTED, QUOTE)
# What a quote, a comma, a line end and any other byte lead to.
NEXT = {
    34: (QUOTED, PLAIN, QUOTE, QUOTED),
    44: (START, START, QUOTED, START),
    10: (START, START, QUOTED, START),
    120: (PLAIN, PLAIN, QUOTED, PLAIN),
}
_SIGNS = bytes(b if b in NEXT else 120 for b in range(256))


def read_from_all_states(content: bytes) -> tuple[tuple[int, bool], ...]:
    """For each state to begin in, the state after the piece and whether a record ends in it."""
    now, known = tuple((s, False) for s in STATES), {}
    for sign in re.sub(b"xx+", b"x", content.translate(_SIGNS)):
        after = known.get((now, sign))
        if after is None:
            after = known[now, sign] = tuple((NEXT[sign][s], ended or (sign == 10 and s != QUOTED)) for s, ended in now)
        now = after
    return now


def record_ends(content: bytes, state: int) -> tuple[int, int]:
    """The places after the first and the last record end of a piece, -1 if it has none."""
    first = last = -1
    for part in re.finditer(rb'[",\n]|[^",\n]+', content):
        sign = content[part.start()]
        if sign == 10 and state != QUOTED:
            last = part.end()
            first = last if first < 0 else first
        state = NEXT.get(sign, NEXT[120])[state]
    return first, last


def cut_bodies(landing: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """``fetch_id, start, content``: the bodies in pieces, unpacked if they are gzip. An unpacked body is never held whole."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fetch_id, content in zip(batch["fetch_id"], batch["content"]):
                body = io.BytesIO(content)
                body, start = gzip.GzipFile(fileobj=body) if content[:2] == GZIP_MAGIC else body, 0
                while piece := body.read(piece_bytes):
                    yield pd.DataFrame({"fetch_id": [fetch_id], "start": [start], "content": [piece]})
                    start += len(piece)

    return landing.select("fetch_id", "content").mapInPandas(cut, "fetch_id long, start long, content binary")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        read = [read_from_all_states(c) for c in batch["content"]]
        yield pd.DataFrame({"fetch_id": batch["fetch_id"], "start": batch["start"], "after": [[s for s, _ in r] for r in read],
                            "ended": [[e for _, e in r] for r in read]})


def _connect(pieces: pd.DataFrame) -> pd.DataFrame:
    """The state in which each piece of a file begins, and the piece in which its first record does."""
    pieces = pieces.sort_values("start")
    # The first record of a file begins before all pieces, so that it has a place of its own.
    state, begun, rows = START, -1, []
    for fetch_id, start, after, ended in pieces.itertuples(index=False):
        rows.append((fetch_id, start, state, begun))
        begun = start if ended[state] else begun
        state = after[state]
    return pd.DataFrame(rows, columns=["fetch_id", "start", "state", "begun"])


def whole_records(pieces: DataFrame) -> DataFrame:
    """``fetch_id, start, across, text``: the text of all pieces, cut between records instead.

    ``pieces`` has ``fetch_id``, ``start`` (its first byte's place in the file) and
    ``content``. Rows of a file in order of ``start`` and ``across`` are the file. The
    text of a record that lies across cuts is a row of its own, with ``across`` true.
    """
    states = pieces.mapInPandas(_read, "fetch_id long, start long, after array<int>, ended array<boolean>").groupBy(
        "fetch_id").applyInPandas(_connect, "fetch_id long, start long, state int, begun long")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for fetch_id, start, content, state, begun in batch.itertuples(index=False):
                first, last = record_ends(content, state)
                if first < 0:
                    rows.append((fetch_id, begun, start, True, content))
                else:
                    rows.append((fetch_id, begun, start, True, content[:first]))
                    rows.append((fetch_id, start, start, False, content[first:last]))
                    rows.append((fetch_id, start, start, True, content[last:]))
            yield pd.DataFrame(rows, columns=["fetch_id", "start", "place", "across", "text"])

    parts = materialize(pieces.join(states, ["fetch_id", "start"]).select("fetch_id", "start", "content", "state", "begun").mapInPandas(
        cut, "fetch_id long, start long, place long, across boolean, text binary"))
    # Few and short: one record for each cut.
    glued = parts.where("across").groupBy("fetch_id", "start").agg(
        F.array_sort(F.collect_list(F.struct("place", "text"))).alias("parts")).select(
        "fetch_id", "start", F.lit(True).alias("across"),
        F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["text"])).alias("text"))
    every = parts.where(~F.col("across")).select("fetch_id", "start", "across", "text").unionByName(glued)
    return every.where(F.octet_length("text") > 0)


def numbered(records: DataFrame, file: str, part: list[str], place: str) -> DataFrame:
    """Add ``record_no``, counted through all parts of a file. Only the parts' sizes are put in order."""
    records = materialize(records)
    order = Window.partitionBy(file).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    before = records.groupBy(file, *part).agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(order), F.lit(0)))
    return records.join(before.drop("_n"), [file, *part]).withColumn("record_no", F.col("_before") + F.col(place)).drop("_before")
