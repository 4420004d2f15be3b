"""Find passages of benchmark items in training documents with an FM-index per shard.

A shard is one batch of documents inside a task. Its words become a sequence
of symbols with a Burrows-Wheeler transform, held as a wavelet matrix. Each
window of benchmark words is searched backwards through the matrix's ranks,
its occurrences are located by sampled suffix positions, and overlapping
occurrences merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.columns import spares

WINDOW = 13
SAMPLE = 32
# Benchmark text that one pass over the documents searches for, in characters.
# Every Python worker holds a block, which takes some 40 bytes a character.
BLOCK_CHARS = 4_000_000

# A word is a run of digits, letters and anything beyond ASCII; A-Z count as a-z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class Phrases:
    """Windows of benchmark words as symbols, right-aligned in ``windows`` and padded with -1.

    ``owners[k]`` are the items (indexes into ``items``) with window ``k``.
    """

    symbols: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[int]]
    items: list[str]


def phrases(items: list[tuple[str, str | None]], window: int = WINDOW) -> Phrases:
    """Windows of ``window`` consecutive words; a shorter item with words is one window."""
    symbols: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[int]] = {}
    names = sorted({i for i, _ in items})
    index = {n: k for k, n in enumerate(names)}
    for item, text in items:
        ids = [symbols.setdefault(w, len(symbols) + 1) for w in words(text)]
        for at in range(max(1, len(ids) - window + 1) if ids else 0):
            found.setdefault(tuple(ids[at : at + window]), set()).add(index[item])
    table = np.full((len(found), window), -1, np.int64)
    for row, w in enumerate(found):
        table[row, window - len(w) :] = w
    return Phrases(symbols, table, np.array([len(w) for w in found], np.int64), [sorted(o) for o in found.values()], names)


class FMIndex:
    """Index of a symbol sequence; 0 ends a segment, and no search crosses it."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        n = len(text)
        ends = text == 0
        m = int(ends.sum())
        # Segment ends are distinct and smallest, so suffixes differ at the next end at the latest.
        rank = np.where(ends, np.cumsum(ends) - 1, text.astype(np.int64) + m)
        step = 1
        while True:
            key = rank * (int(rank.max()) + 2)
            key[:-step] += rank[step:] + 1
            order = np.argsort(key, kind="stable")
            new = np.empty(n, np.int64)
            new[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            rank, step = new, step * 2
            if rank.max() == n - 1 or step >= n:
                break
        self.bwt = text[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        self.levels, row = [], self.bwt
        for bit in range(max(1, int(n_symbols).bit_length()) - 1, -1, -1):
            ones = (row >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            row = np.concatenate([row[~ones], row[ones]])
        # Positions at the start of a segment are sampled as well: no walk leaves its segment.
        kept = (order % SAMPLE == 0) | (self.bwt == 0)
        self.kept, self.sample_at, self.samples = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` is among the first ``end`` entries of the transform."""
        low = np.zeros_like(end)
        for bit, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            total = zeros[-1]
            low = np.where(one, total + low - zeros[low], zeros[low])
            end = np.where(one, total + end - zeros[end], zeros[end])
        return end - low

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of ``windows`` that occur, with their first and last + 1 suffix."""
        alive = np.arange(len(windows))
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.bwt), np.int64)
        for column in range(windows.shape[1] - 1, -1, -1):
            c = windows[alive, column]
            there = c >= 0
            base = self.first[np.maximum(c, 0)]
            low = np.where(there, base + self.rank(np.maximum(c, 0), low), low)
            high = np.where(there, base + self.rank(np.maximum(c, 0), high), high)
            some = low < high
            alive, low, high = alive[some], low[some], high[some]
        return alive, low, high

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text until a sampled one."""
        at, steps, todo = suffix.copy(), np.zeros(len(suffix), np.int64), np.arange(len(suffix))
        while len(todo := todo[~self.kept[at[todo]]]):
            c = self.bwt[at[todo]]
            at[todo] = self.first[c] + self.rank(c, at[todo])
            steps[todo] += 1
        return self.samples[self.sample_at[at]] + steps


def search_shard(texts: list[str | None], wanted: Phrases) -> tuple[np.ndarray, list[np.ndarray], dict[int, set[int]]]:
    """Words per text, a mask of hit words per text, and the items found by text."""
    symbol = wanted.symbols.get
    coded = [np.fromiter((symbol(w, 0) for w in words(t)), np.int64) for t in texts]
    sizes = np.array([len(c) for c in coded], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    flat = np.zeros(int((sizes + 1).sum()), np.int64)
    for c, at in zip(coded, starts, strict=True):
        flat[at : at + len(c)] = c
    hit = np.zeros(len(flat) + 1, np.int64)
    items: dict[int, set[int]] = {}
    # A window can only lie in a run of benchmark words; runs shorter than every window are left out.
    known = np.concatenate([[0], (flat > 0).astype(np.int8), [0]])
    turns = np.flatnonzero(np.diff(known))
    begin, end = turns[::2], turns[1::2]
    long = end - begin >= (wanted.lengths.min() if len(wanted.lengths) else 1)
    begin, end = begin[long], end[long] + 1  # with the 0 that ends the run
    if len(begin) and len(wanted.lengths):
        sizes_of = end - begin
        place = np.arange(int(sizes_of.sum())) + np.repeat(begin - (np.cumsum(sizes_of) - sizes_of), sizes_of)
        index = FMIndex(flat[place], len(wanted.symbols))
        rows, low, high = index.search(wanted.windows)
        count = high - low
        which = np.repeat(rows, count)
        suffix = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
        at = place[index.locate(suffix)] if len(suffix) else suffix
        np.add.at(hit, at, 1)
        np.add.at(hit, at + wanted.lengths[which], -1)
        for text, row in set(zip((np.searchsorted(starts, at, side="right") - 1).tolist(), which.tolist(), strict=True)):
            items.setdefault(text, set()).update(wanted.owners[row])
    mask = np.cumsum(hit)[:-1] > 0
    return sizes, [mask[a : a + n] for a, n in zip(starts, sizes, strict=True)], items


def char_spans(text: str, mask: np.ndarray) -> list[dict[str, int]]:
    """Merged spans of hit words in code points, ``end`` exclusive."""
    if not mask.any():
        return []
    places = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [{"start": places[a][0], "end": places[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]


FOUND = "struct<n_words: long, n_hit: long, mask: binary, items: array<string>, spans: array<struct<start: int, end: int>>>"


def _searcher(wanted: Broadcast):
    """A function of a text and of what earlier blocks have found in it (hit words and items)."""

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        names = wanted.value.items
        for texts, masks, known in batches:
            _, hits, items = search_shard(list(texts), wanted.value)
            out = []
            for k, (t, mask, before, other) in enumerate(zip(texts, hits, masks, known, strict=True)):
                if before:
                    mask = mask | np.unpackbits(np.frombuffer(before, np.uint8), count=len(mask)).astype(bool)
                ids = sorted({names[i] for i in items.get(k, ())} | set(other if other is not None else ()))
                some = mask.any()
                out.append((len(mask), int(mask.sum()), np.packbits(mask).tobytes() if some else b"", ids,
                            char_spans(t, mask) if some else []))
            yield pd.DataFrame(out, columns=["n_words", "n_hit", "mask", "items", "spans"])

    return search


@spares("_found")
def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", one_in: int = 20) -> DataFrame:
    """``docs`` with what they share with ``benchmark``.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``items`` (ids of the items found, sorted as strings), ``spans`` to remove
    (code points) and ``contaminated``: some word is hit, and at least one in
    ``one_in`` of all words. Null texts have no words; items without id count as id ''.
    Columns of these names are replaced, all others and repeated rows stay.

    The benchmark is searched in blocks of bounded size, one pass over the
    documents each, so it may be of any length.
    """
    spark = docs.sparkSession
    named = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("words"))
    total = named.select(F.sum(F.char_length("words"))).first()[0] or 0
    blocks = total // BLOCK_CHARS + 1
    found = docs.withColumn("_found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        search = _searcher(spark.sparkContext.broadcast(phrases([(r[0], r[1]) for r in rows], window)))
        found = found.withColumn("_found", search(F.col(text), F.col("_found.mask"), F.col("_found.items")))
    for c in ("n_words", "n_hit", "items", "spans"):
        found = found.withColumn(c, F.col(f"_found.{c}"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).drop("_found")
