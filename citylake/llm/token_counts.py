"""Count byte-pair tokens without producing them.

Each distinct word is merged with a heap of adjacent pairs over a linked list
of symbols: the pair of lowest rank merges first, the leftmost of equals. A
word's count is its bytes minus its merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citylake.llm.vocabulary import Vocabulary, read_vocabulary, vocabulary_text

# Words kept per Python worker (some 100 MB); a full memory is emptied and refills.
KNOWN_WORDS = 1 << 19


class PairCounter:
    """Token counts of texts under one vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._split = vocabulary.split
        self._byte_ids = vocabulary.byte_ids
        # A pair's rank and merged id in one number, which orders pairs by rank.
        self._merge = {(a, b): rank << 32 | merged for rank, (a, b, merged) in enumerate(vocabulary.merges)}
        self._known: dict[str | int, int] = {i: 1 for i in vocabulary.special.values()}
        self._special = dict(self._known)

    def count(self, text: str) -> int:
        known, total = self._known, 0
        words = self._split(text)
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            pass
        for w in words:
            n = known.get(w)
            if n is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                    known.update(self._special)
                n = known[w] = self.count_word(w.encode())
            total += n
        return total

    def count_word(self, word: bytes) -> int:
        merge, n = self._merge.get, len(word)
        symbol = [self._byte_ids[b] for b in word]
        if n == 1:
            return 1
        heap = [(m, i, symbol[i], symbol[i + 1]) for i in range(n - 1)
                if (m := merge((symbol[i], symbol[i + 1]))) is not None]
        if not heap:
            return n
        heapify(heap)
        after, before, count = [*range(1, n), -1], list(range(-1, n - 1)), n
        while heap:
            m, i, left, right = heappop(heap)
            j = after[i]
            if symbol[i] != left or j < 0 or symbol[j] != right:
                continue  # one of the two has merged with another neighbour
            symbol[i], symbol[j] = (merged := m & 0xFFFFFFFF), -1
            count -= 1
            k = after[i] = after[j]
            if k >= 0:
                before[k] = i
                if (m := merge((merged, symbol[k]))) is not None:
                    heappush(heap, (m, i, merged, symbol[k]))
            h = before[i]
            if h >= 0 and (m := merge((symbol[h], merged))) is not None:
                heappush(heap, (m, h, symbol[h], merged))
        return count


@lru_cache(maxsize=2)
def _counter(content: str) -> PairCounter:
    return PairCounter(read_vocabulary(content))


def token_count(spark, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of a text column; null and empty texts have 0.

    Special strings inside a text count as one token each; no begin or end
    token is added and nothing is truncated.
    """
    content = spark.sparkContext.broadcast(vocabulary_text(spark, vocabulary_path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(content.value)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 512, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns of these names are replaced; all others, and repeated rows, stay.
    """
    counted = docs.withColumn("n_tokens", token_count(docs.sparkSession, F.col(text), vocabulary_path))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
