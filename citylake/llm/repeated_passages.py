"""Remove passages that an earlier document, or the same one, already holds.

A byte goes when a string of ``length`` bytes that covers it also starts earlier:
in a document of smaller ``doc_id`` or further left in the same one. Strings are
judged on the input, so removing one passage never makes another one new.

Sorting all suffixes of a corpus in one place is out of reach, so they are sorted
bucket by bucket. The bucket of a suffix is named by the rarest 16 bytes within
its first ``length`` bytes: equal strings have the same, and its neighbours mostly
too, so text travels in short regions instead of suffix by suffix. Within a bucket
a sparse cover of positions (every eighth byte, counted from those 16 bytes) is
ranked first, by doubling. Two suffixes then compare by the up to seven bytes
before their next covered position and by the rank there, however long they agree.

Bytes that very many documents share can't overfill a bucket: 16 bytes count as
rare by a table of fixed size over the whole corpus, so a string is named by common
bytes only if it has no others, and equal regions of one batch travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LENGTH = 100
# Bytes that name a bucket, and the bits of the table that counts them.
NAME = 16
COUNT_BITS = 18
# Documents are read in pieces of at most this many bytes.
PIECE = 1 << 20
# Bytes of text whose regions are packed together.
PACK = 12 << 20
# Bytes of regions in a bucket, about.
BUCKET = 24 << 20
COVER = 8

COUNTS = "part int, task int, counts binary"
REGIONS = "bucket long, facts binary, text binary"
SPANS = "id long, twin int, begin long, end long"
# What a region carries: its document, where its first string begins, how many there
# are, and where the bytes that name it lie, or that it is a known repeat.
FACTS = ["id", "twin", "begin", "windows", "named"]
KNOWN = -1
_PARTS = 16
# Tables of counts that one task adds up.
_ADDED = 128
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_at(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one integer each."""
    return np.ndarray((max(len(raw) - 7, 0),), "<u8", raw, 0, (1,))


def names(raw: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every position on."""
    eight = words_at(raw)
    if len(raw) < NAME:
        return np.zeros(0, np.uint64)
    mixed = eight[:-8] * _ODD
    mixed ^= mixed >> np.uint64(29)
    mixed += eight[8:]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD
    return mixed


def pieces(batch: pa.RecordBatch, overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in order of id, laid end to end up to ``PIECE`` bytes; longer ones in overlapping parts.

    Yields the bytes, where each part begins in them, its row and where it begins in its text.
    """
    ids, twins = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "twin"))
    text = batch.column("text").cast(pa.large_binary())
    held, size, begins, rows, starts = [], 0, [], [], []
    for row in np.lexsort((twins, ids)):
        raw = text[row].as_buffer()
        for start in range(0, max(len(raw) - overlap, 1), PIECE):
            part = np.frombuffer(raw, np.uint8)[start:start + PIECE + overlap]
            if size and size + len(part) > PIECE:
                yield np.concatenate(held), np.array(begins), np.array(rows), np.array(starts)
                held, size, begins, rows, starts = [], 0, [], [], []
            held.append(part), begins.append(size), rows.append(row), starts.append(start)
            size += len(part)
    if size:
        yield np.concatenate(held), np.array(begins), np.array(rows), np.array(starts)


def count_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often 16 bytes with each hash prefix occur in a partition."""
    total = np.zeros(1 << COUNT_BITS, np.int64)
    for batch in batches:
        for raw, *_ in pieces(batch, 0):
            total += np.bincount((names(raw) >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(total))
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(range(_PARTS), pa.int32()), "task": pa.array([TaskContext.get().partitionId()] * _PARTS, pa.int32()),
        "counts": [c.tobytes() for c in np.split(total, _PARTS)]})


def add_counts(key: tuple, table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(c.as_buffer(), np.int64) for c in table.column("counts"))
    part, task = (pa.array([k.as_py()], pa.int32()) for k in key)
    return pa.table({"part": part, "task": task, "counts": [total.tobytes()]})


def corpus_counts(texts: DataFrame) -> np.ndarray:
    """The counts of all partitions; tables of fixed size, added in three steps."""
    counts = texts.mapInArrow(count_names, COUNTS)
    for _ in range(3):
        counts = counts.withColumn("task", F.floor(F.col("task") / _ADDED).cast("int"))
        counts = counts.groupBy("part", "task").applyInArrow(add_counts, COUNTS)
    found = counts.groupBy("part").applyInArrow(lambda key, table: add_counts((*key, key[0]), table), COUNTS).orderBy("part").collect()
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in found] or [np.zeros(1 << COUNT_BITS, np.int64)])


def commonness(counts: np.ndarray) -> np.ndarray:
    """0 for hash prefixes that are about as frequent as they would be by chance, then one more for each doubling."""
    return np.clip(np.log2(np.maximum(counts, 1) / max(counts.mean(), 1.0)), 0, 63).astype(np.uint64)


def regions(raw: np.ndarray, begins: np.ndarray, common: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings that are named by the same bytes.

    Returns where each run begins, its number of strings, the place of its name and the name.
    """
    name = names(raw)
    n = len(raw) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    # Order by rarity, then by hash, then from left to right.
    key = common[(name >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(58)
    key |= (name & np.uint64((1 << 34) - 1)) << np.uint64(24)
    key |= np.arange(len(name), dtype=np.uint64)
    span, least = 1, key
    wanted = length - NAME + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < wanted:
        least = np.minimum(least[:len(least) - (wanted - span)], least[wanted - span:])
    place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    # A string that reaches into the next text is none.
    whole = np.ones(n, bool)
    for end in begins[1:]:
        whole[max(end - length + 1, 0):end] = False
    at = np.flatnonzero(whole)
    if not len(at):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(place[at]) != 0)])
    first = at[new]
    return first, np.diff(np.r_[new, len(at)]), place[first], name[place[first]]


def slices(raw: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``raw[first:first + size]`` of all regions, laid end to end."""
    ends = np.cumsum(sizes)
    return raw[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)]


def region_hashes(raw: np.ndarray, first: np.ndarray, sizes: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:len(raw)])])
    return (sums[first + sizes] - sums[first]) * inverse[first]


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)


def cut_regions(batches: Iterator[pa.RecordBatch], common: np.ndarray, length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Regions of all texts, packed by bucket."""
    base = 0x2545F4914F6CDD1D
    powers, inverse = (_powers(b, PIECE + length) for b in (base, pow(base, -1, 1 << 64)))
    for batch in batches:
        ids, twins = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "twin"))
        found, texts, size = [], [], 0
        for raw, begins, rows, starts in pieces(batch, length - 1):
            first, windows, place, name = regions(raw, begins, common, length)
            part = np.searchsorted(begins, first, "right") - 1
            mark = region_hashes(raw, first, windows + length - 1, powers, inverse) ^ name ^ windows.astype(np.uint64)
            found.append((ids[rows[part]], twins[rows[part]], first - begins[part] + starts[part], windows, place - first, name, mark, first + size))
            texts.append(raw)
            size += len(raw)
            if size > PACK:
                yield pack_regions(found, texts, length, buckets)
                found, texts, size = [], [], 0
        if found:
            yield pack_regions(found, texts, length, buckets)


def pack_regions(found: list[tuple], texts: list[np.ndarray], length: int, buckets: int) -> pa.RecordBatch:
    """One row per bucket. Regions that occur before in the same texts are known repeats and travel without text."""
    id_, twin, begin, windows, named, name, mark, at = (np.concatenate(c) for c in zip(*found))
    raw = np.concatenate(texts)
    _, original, which = np.unique(mark, return_index=True, return_inverse=True)
    earlier = original[which]
    # A repeated row is no repeat of itself.
    again = np.flatnonzero((id_ != id_[earlier]) | (twin != twin[earlier]) | (begin != begin[earlier]))
    # Neighbouring repeats of one text are one span.
    before, after = again[:-1], again[1:]
    joined = (after == before + 1) & (id_[after] == id_[before]) & (twin[after] == twin[before]) & (begin[after] == (begin + windows)[before])
    heads = np.flatnonzero(np.r_[True, ~joined][:len(again)])
    spans, last = again[heads], again[np.r_[heads[1:], len(again)] - 1] if len(again) else again

    # Known repeats need no company, so they are dealt out evenly.
    bucket = np.r_[(name[original] % np.uint64(buckets)).astype(np.int64), (id_[spans] + begin[spans]) % buckets]
    count = np.r_[windows[original], (begin + windows)[last] - begin[spans]]
    named = np.r_[named[original], np.full(len(spans), KNOWN)]
    which = np.r_[original, spans]
    order = np.lexsort((which, bucket))
    bucket, count, named, which = bucket[order], count[order], named[order], which[order]
    cuts = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket) != 0][:len(bucket)]), len(bucket)]
    facts = pa.RecordBatch.from_arrays(
        [pa.array(id_[which]), pa.array(twin[which]), pa.array(begin[which]), pa.array(count, pa.int32()), pa.array(named, pa.int32())], FACTS)
    rows = {"bucket": bucket[cuts[:-1]], "facts": [], "text": []}
    codec = pa.Codec("zstd", 3)
    for a, b in zip(cuts, cuts[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, facts.schema, options=pa.ipc.IpcWriteOptions(compression=codec)) as stream:
            stream.write_batch(facts.slice(a, b - a))
        rows["facts"].append(sink.getvalue().to_pybytes())
        new = named[a:b] != KNOWN
        rows["text"].append(codec.compress(slices(raw, at[which[a:b]][new], count[a:b][new] + length - 1).tobytes(), asbytes=True))
    return pa.RecordBatch.from_pydict(rows, pa.schema([("bucket", pa.int64()), ("facts", pa.binary()), ("text", pa.binary())]))


def rank_cover(cells: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the covered positions: by as many bytes as any two equal strings share there, and by at least ``length``."""
    rank = np.unique(cells, return_inverse=True)[1]
    span, shared = 1, None
    while True:
        if shared is None and 2 * span * COVER + COVER - 1 > length:
            shared = rank
        if span * COVER >= length:
            return shared, rank
        after = np.r_[rank[span:], np.zeros(min(span, len(rank)), rank.dtype)]
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        span *= 2


def repeated_strings(text: np.ndarray, sizes: np.ndarray, windows: np.ndarray, named: np.ndarray, order: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Spans of strings in these regions that a region of smaller order holds too.

    Returns the region of each span, its first string and the number of strings.
    """
    # Lay the regions so that their names, and with them all equal strings, meet the cover alike.
    lead = -named % COVER
    room = (lead + sizes + COVER - 1) // COVER * COVER
    base = np.cumsum(room) - room + COVER
    raw = np.zeros(int(room.sum()) + length + 2 * COVER, np.uint8)
    raw = raw[:len(raw) // COVER * COVER]
    ends = np.cumsum(sizes)
    raw[np.arange(ends[-1]) + np.repeat(base + lead - (ends - sizes), sizes)] = text
    cells = raw.view(">u8").astype(np.uint64)
    shared, rank = rank_cover(cells, length)

    ends = np.cumsum(windows)
    owner = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(ends[-1]) + np.repeat(base + lead - (ends - windows), windows)
    covered = (at + COVER - 1) // COVER
    often = np.bincount(shared)[shared[covered]] > 1
    at, owner, covered = at[often], owner[often], covered[often]
    if not len(at):
        return (np.zeros(0, np.int64),) * 3
    ahead = (covered * COVER - at).astype(np.uint64)
    # The bytes before the covered position, and how many they are.
    before = (cells[covered - 1] & ((np.uint64(1) << (ahead * np.uint64(8))) - np.uint64(1))) << np.uint64(8) | ahead
    sort = np.lexsort((rank[covered], before))
    at, owner, covered, before = at[sort], owner[sort], covered[sort], before[sort]
    equal = (before[1:] == before[:-1]) & (shared[covered[1:]] == shared[covered[:-1]])
    strings = np.lib.stride_tricks.sliding_window_view(raw, length)
    maybe = np.flatnonzero(equal)
    for k in range(0, len(maybe), 1 << 16):
        some = maybe[k:k + (1 << 16)]
        equal[some] = (strings[at[some]] == strings[at[some + 1]]).all(axis=1)
    groups = np.flatnonzero(np.r_[True, ~equal])
    least = np.repeat(np.minimum.reduceat(order[owner], groups), np.diff(np.r_[groups, len(at)]))
    hit = order[owner] > least
    at, owner = at[hit], owner[hit]
    sort = np.argsort(at)
    at, owner = at[sort], owner[sort]
    heads = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(owner) != 0)]) if len(at) else np.zeros(0, np.int64)
    region = owner[heads]
    return region, at[heads] - (base + lead)[region], np.diff(np.r_[heads, len(at)])


def search_bucket(table: pa.Table, length: int) -> pa.Table:
    """The repeated spans of one bucket of regions."""
    codec, facts, texts = pa.Codec("zstd"), [], []
    for packed, text in zip(table.column("facts"), table.column("text")):
        some = pa.ipc.open_stream(packed.as_buffer()).read_all()
        facts.append([some.column(c).to_numpy().astype(np.int64) for c in FACTS])
        *_, windows, named = facts[-1]
        size = int((windows[named != KNOWN] + length - 1).sum())
        texts.append(np.frombuffer(codec.decompress(text.as_buffer(), size), np.uint8) if size else np.zeros(0, np.uint8))
    id_, twin, begin, windows, named = (np.concatenate(c) for c in zip(*facts))
    known = named == KNOWN
    spans = [(id_[known], twin[known], begin[known], (begin + windows)[known] + length - 1)]
    id_, twin, begin, windows, named = (c[~known] for c in (id_, twin, begin, windows, named))
    if len(id_):
        raw, sizes = np.concatenate(texts), windows + length - 1
        del facts, texts
        first = np.cumsum(sizes) - sizes
        eight = words_at(raw)
        name = eight[first + named] * _ODD ^ eight[first + named + 8]
        # A region whose name no other one has holds nothing that repeats.
        _, which, often = np.unique(name, return_inverse=True, return_counts=True)
        shared = np.flatnonzero(often[which] > 1)
        shared = shared[np.argsort(which[shared], kind="stable")]
        rank = np.lexsort((begin[shared], twin[shared], id_[shared]))
        new = np.r_[False, (np.diff(id_[shared][rank]) != 0) | (np.diff(twin[shared][rank]) != 0) | (np.diff(begin[shared][rank]) != 0)]
        order = np.empty(len(shared), np.int64)
        order[rank] = np.cumsum(new[:len(shared)])
        # Sort a few million bytes at a time, whole names always together.
        size = np.cumsum(sizes[shared])
        starts = np.flatnonzero(np.r_[True, np.diff(which[shared]) != 0]) if len(shared) else []
        cuts = [0]
        for start, end in zip(starts, np.r_[starts[1:], len(shared)] if len(shared) else []):
            if start > cuts[-1] and size[end - 1] - (size[cuts[-1]] - sizes[shared[cuts[-1]]]) > PIECE * 2:
                cuts.append(start)
        for a, b in zip(cuts, [*cuts[1:], len(shared)]):
            if b > a:
                some = shared[a:b]
                region, offset, count = repeated_strings(
                    slices(raw, first[some], sizes[some]), sizes[some], windows[some], named[some], order[a:b], length)
                region = some[region]
                spans.append((id_[region], twin[region], begin[region] + offset, begin[region] + offset + count + length - 1))
    kinds = {"id": pa.int64(), "twin": pa.int32(), "begin": pa.int64(), "end": pa.int64()}
    return pa.table({k: pa.array(np.concatenate(c), kind) for (k, kind), c in zip(kinds.items(), zip(*spans))})


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each text's spans, joined where they touch."""
    for batch in batches:
        spans, kept, size = [], [], []
        for text, found in zip(batch.column("_bytes"), batch.column("_spans")):
            raw, runs = text.as_py(), []
            for begin, end in sorted((s["begin"], s["end"]) for s in found.as_py() or ()):
                if runs and begin <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], end)
                else:
                    runs.append([begin, end])
            ends = [0, *(e for _, e in runs)]
            kept.append(b"".join(raw[a:b] for a, b in zip(ends, [*(b for b, _ in runs), len(raw)])) if runs else raw)
            spans.append([{"begin": b, "end": e} for b, e in runs])
            size.append(len(raw))
        yield pa.RecordBatch.from_arrays([
            batch.column("_row"), pa.array(size, pa.int64()), pa.array([n - len(k) for n, k in zip(size, kept)], pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["_row", "n_bytes", "n_removed", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``removed`` (maximal spans) and ``kept``, the bytes that stay.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; columns named like the new ones
    are replaced, all others stay. Texts are read as UTF-8, a null text as an empty one; a
    cut may fall within a character. A null id comes before all others. Rows of equal id
    and text are one document and give equal results; of rows with equal ids and different
    texts, either may count as the earlier one, always the same.
    """
    if length < 2 * NAME:
        raise ValueError(f"length must be at least {2 * NAME}")
    spark = docs.sparkSession
    text = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    facts = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.hash("text").alias("twin")]
    texts = docs.select(*facts, text.alias("text"))
    counts = corpus_counts(texts)
    buckets = int(counts.sum()) * 4 // BUCKET + 1
    packed = texts.mapInArrow(partial(cut_regions, common=commonness(counts), length=length, buckets=buckets), REGIONS)
    spans = packed.groupBy("bucket").applyInArrow(lambda table: search_bucket(table, length), SPANS)
    by_text = spans.groupBy("id", "twin").agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), *facts).join(by_text, ["id", "twin"], "left")
    new = ["n_bytes", "n_removed", "removed", "kept"]
    added = StructType.fromDDL("n_bytes long, n_removed long, removed array<struct<begin:long,end:long>>, kept binary")
    schema = StructType(rows.select("_row").schema.fields + added.fields)
    found = rows.select("_row", F.encode(F.coalesce("_row.text", F.lit("")), "utf-8").alias("_bytes"), "_spans").mapInArrow(cut_spans, schema)
    return found.select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c not in new), *new)
