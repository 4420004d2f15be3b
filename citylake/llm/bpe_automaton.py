"""Byte-pair encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging can
produce. It starts with one state per byte and every arc between them. Each
merge ``(u, v) -> w``, in rank order, adds a gadget:

* the arc ``u -> v`` goes, since the pair is now always merged;
* ``w`` gets a state with the arcs that ``v`` had before the merge;
* ``w`` can follow whatever ``u`` can follow after the merge.

A word has one accepted path, its encoding. :class:`ArcTable` holds the finished
automaton, in which most of the arcs between all pairs of tokens exist, by the
arcs that each state lacks.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.columns import spares
from citylake.llm.vocabulary import Vocabulary, read_vocabulary, vocabulary_text

# Words kept per Python worker, to bound its memory.
KNOWN_WORDS = 1 << 18
# Texts that are encoded and decoded before their results leave the worker.
TEXTS_AT_ONCE = 256


def arc_labels(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of every token by its id; decoding needs nothing else."""
    return [vocabulary.pieces.get(i, b"") for i in range(max(vocabulary.pieces) + 1)]


def join_labels(labels: list[bytes], ids: bytes) -> str:
    """The labels of the arcs that ``ids`` name, joined; broken UTF-8 becomes U+FFFD."""
    return b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


class WordMemory(dict):
    """Encodings by word, made by ``encode`` when first asked for.

    At most ``size`` words are kept. When half of them are new, those not used
    since the last such moment go, so frequent words stay.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int):
        super().__init__()
        self._encode, self._half, self._older = encode, size // 2, {}

    def __missing__(self, word: str | int) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[word] = ids
        return ids


class Descent:
    """Tokens in an order that keeps each one together with what later merges made of it.

    ``parent`` gives, by merge, the part (left or right) that the merged token
    inherits its arcs from. A token is followed by its heirs, the latest first,
    so the heirs that a merge reaches stand in one range behind their token.
    """

    def __init__(self, vocabulary: Vocabulary, parent: list[int]):
        made = [w for _, _, w in vocabulary.merges]
        self._size = size = dict.fromkeys([*vocabulary.byte_ids, *made], 1)
        self._heirs: dict[int, tuple[list[int], list[int]]] = {}
        for step, (w, p) in enumerate(zip(made, parent, strict=True)):
            steps, heirs = self._heirs.setdefault(p, ([], []))
            steps.append(step)
            heirs.append(w)
        for w, p in zip(reversed(made), reversed(parent), strict=True):
            size[p] += size[w]
        self.place, at = {}, 0
        for t in vocabulary.byte_ids:
            self.place[t] = at
            at += size[t]
        for t in [*vocabulary.byte_ids, *made]:
            at = self.place[t] + 1
            for heir in reversed(self._heirs.get(t, ((), ()))[1]):
                self.place[heir] = at
                at += size[heir]

    def reach(self, token: int, step: int) -> tuple[int, int]:
        """Places of ``token`` and of its heirs made at ``step`` or later."""
        steps, heirs = self._heirs.get(token, ((), ()))
        k = bisect_left(steps, step)
        return self.place[token], self.place[heirs[k]] + self._size[heirs[k]] if k < len(heirs) else self.place[token] + 1


class ArcTable:
    """The finished automaton's transition table.

    The arc that a merge takes away is also missing from all states that copy the
    two tokens' arcs afterwards. In the orders of two :class:`Descent` that is a
    rectangle, so a state's missing arcs are a few ranges (a million in all for
    50,000 tokens), and one binary search tells whether an arc exists.
    """

    def __init__(self, vocabulary: Vocabulary):
        merges = vocabulary.merges
        before, after = Descent(vocabulary, [v for _, v, _ in merges]), Descent(vocabulary, [u for u, _, _ in merges])
        # A token made by this very merge still ends like v, but no longer begins with a u that v could follow.
        gone = np.array([(*before.reach(u, step + 1), *after.reach(v, step)) for step, (u, v, _) in enumerate(merges)], np.int64).reshape(-1, 4)
        width, n = gone[:, 1] - gone[:, 0], len(before.place)
        state = np.repeat(gone[:, 0] - np.cumsum(width) + width, width) + np.arange(width.sum())
        begin, end = state * n + np.repeat(gone[:, 2], width), state * n + np.repeat(gone[:, 3], width)
        begin, end = np.sort(begin), np.sort(end)
        # The pair of a merge that can happen is taken away by that merge alone.
        pair = np.array([before.place[u] * n + after.place[v] for u, v, _ in merges], np.int64)
        once = np.searchsorted(begin, pair, "right") - np.searchsorted(end, pair, "right") == 1
        self.tokens = set(vocabulary.byte_ids)
        for (u, v, w), possible in zip(merges, once.tolist(), strict=True):
            if possible and u in self.tokens and v in self.tokens:
                self.tokens.add(w)
        # Ranges lie apart or within each other: an outer one begins where none is open.
        outer = np.arange(len(begin)) == np.searchsorted(end, begin, "right")
        edges = np.stack([begin[outer], end[np.append(np.flatnonzero(outer)[1:], len(begin)) - 1]], 1).ravel() if len(begin) else begin
        self._edges = array("q", edges.tobytes())
        size = max(vocabulary.pieces) + 1
        self._row, self._column = array("q", bytes(8 * size)), array("q", bytes(8 * size))
        for t, at in before.place.items():
            self._row[t], self._column[t] = at * n, after.place[t]

    def follows(self, p: int, t: int) -> bool:
        """Whether token ``t`` can follow token ``p``."""
        return not bisect_right(self._edges, self._row[p] + self._column[t]) & 1


class TokenAutomaton:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        if len({w for _, _, w in vocabulary.merges} - set(vocabulary.byte_ids)) < len(vocabulary.merges):
            raise ValueError("two merges make the same token; their automaton is not deterministic")
        self._split = vocabulary.split
        self._known = WordMemory(self._word_ids, KNOWN_WORDS)
        self.labels = arc_labels(vocabulary)
        self._size = [len(x) for x in self.labels]
        arcs = ArcTable(vocabulary)
        self.follows = arcs.follows
        # Spelling table: from a node, a byte leads to the next node; some nodes end a token.
        # Tokens enter by rank, so that the nodes of frequent ones lie together in memory.
        self._next: dict[int, int] = {}
        self._token = [-1]
        ranked = [t for t in [*vocabulary.byte_ids, *(w for _, _, w in vocabulary.merges)] if t in arcs.tokens]
        for t in ranked:
            node = 0
            for b in self.labels[t]:
                node = self._next.setdefault(node << 8 | b, len(self._token))
                if node == len(self._token):
                    self._token.append(-1)
            self._token[node] = t
        # By token: the longest other token that it begins with.
        self._shorter = [-1] * len(self.labels)
        for t in ranked:
            self._shorter[t] = self._longest(self.labels[t][:-1], 0)

    def _longest(self, word: bytes, at: int) -> int:
        """The longest token that begins at ``at``."""
        step, token, node, found = self._next.get, self._token, 0, -1
        for b in word[at:]:
            node = step(node << 8 | b)
            if node is None:
                break
            if token[node] >= 0:
                found = token[node]
        return found

    def encode_word(self, word: bytes) -> list[int]:
        """Follow the arcs to the end of ``word``, long tokens first.

        Each place that a path reaches is reached in one state only, so a place
        left without success is never tried again.
        """
        size, shorter, follows = self._size, self._shorter, self.follows
        n, path, seen, before = len(word), [], {0}, -1
        at, t = 0, self._longest(word, 0)
        while True:
            end = at + size[t]
            if end not in seen and (before < 0 or follows(before, t)):
                path.append(t)
                if end == n:
                    return path
                seen.add(end)
                at, before, t = end, t, self._longest(word, end)
                continue
            t = shorter[t]
            while t < 0:
                t = path.pop()
                at -= size[t]
                before = path[-1] if path else -1
                t = shorter[t]

    def _word_ids(self, word: str | int) -> bytes:
        """Ids of a word, or of a special string that the splitter has replaced by its id."""
        path = [word] if isinstance(word, int) else self.encode_word(word.encode())
        return pack(f"<{len(path)}I", *path)

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._known.__getitem__, self._split(text)))

    def decode(self, ids: bytes) -> str:
        """See :func:`join_labels`."""
        return join_labels(self.labels, ids)


@lru_cache(maxsize=2)
def _automaton(content: str) -> TokenAutomaton:
    return TokenAutomaton(read_vocabulary(content))


@lru_cache(maxsize=2)
def _labels(content: str) -> list[bytes]:
    return arc_labels(read_vocabulary(content))


def encode_texts(docs: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (binary, 4 little-endian bytes per id) and ``n_tokens``.

    Null and empty texts have no tokens. Special strings inside a text become
    their own ids. Columns of the two names are replaced, all others stay.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_text(docs.sparkSession, vocabulary_path))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(content.value)
        for texts in batches:
            yield pd.Series([automaton.encode(t) if t else b"" for t in texts], dtype=object)

    coded = docs.withColumn("token_ids", encode(F.col(text)))
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def decode_tokens(coded: DataFrame, vocabulary_path: str, to: str = "decoded") -> DataFrame:
    """``coded`` with the text of its ``token_ids`` in column ``to``; null ids give an empty text."""
    content = coded.sparkSession.sparkContext.broadcast(vocabulary_text(coded.sparkSession, vocabulary_path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels = _labels(content.value)
        for ids in batches:
            yield pd.Series([join_labels(labels, i) if i else "" for i in ids], dtype=object)

    return coded.withColumn(to, decode(F.col("token_ids")))


def coded_pieces(automaton: TokenAutomaton, batches: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
    """``token_ids`` and ``decoded`` of all texts, a few at a time, so that no batch's results are held whole."""
    for texts in batches:
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            ids = [automaton.encode(t.as_py() or "") for t in texts.slice(at, TEXTS_AT_ONCE)]
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), pa.array(map(automaton.decode, ids), pa.string())], ["token_ids", "decoded"])


@spares("_both")
def encode_and_decode(docs: DataFrame, vocabulary_path: str, text: str = "text", to: str = "decoded") -> DataFrame:
    """What :func:`encode_texts` and :func:`decode_tokens` add, made in one pass by one automaton per worker."""
    content = docs.sparkSession.sparkContext.broadcast(vocabulary_text(docs.sparkSession, vocabulary_path))

    @F.arrow_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return coded_pieces(_automaton(content.value), batches)

    coded = docs.select("*", both(F.col(text)).alias("_both"))
    size = (F.octet_length(F.col("_both.token_ids")) / 4).cast("long")
    return coded.withColumns({"token_ids": F.col("_both.token_ids"), "n_tokens": size, to: F.col("_both.decoded")}).drop("_both")
