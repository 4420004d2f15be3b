"""Sparse features of a text: hashed words and bucketed structure statistics."""

from __future__ import annotations

from collections import Counter
from math import log2
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 18
BUCKETS = 16

# Byte classes: 0 white space, 1 lower case, 2 upper case, 3 digits,
# 4 sentence signs, 5 other signs and controls, 6 beyond ASCII.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 4
_CLASS[128:] = 6
TO_WORDS = bytes(b if _CLASS[b] in (1, 2, 3, 6) else 32 for b in range(256))

STATISTICS = (
    "white", "lower", "upper", "digits", "sentence_signs", "other_signs", "beyond_ascii",
    "n_chars", "word_length", "line_length", "distinct_words", "top_word", "distinct_lines",
)
N_FEATURES = (1 << WORD_BITS) + len(STATISTICS) * BUCKETS


def word_counts(text: str) -> Counter:
    """Occurrences of each lower-cased word (letters, digits, anything beyond ASCII), as bytes."""
    return Counter(text.lower().encode("utf-8", "replace").translate(TO_WORDS).split())


def word_features(counts: Counter) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the words and 1 + ln(occurrences); words that share a bucket appear twice."""
    n = len(counts)
    mask = (1 << WORD_BITS) - 1
    ids = np.fromiter((crc32(w) & mask for w in counts), np.int32, n)
    return ids, 1 + np.log(np.fromiter(counts.values(), np.float32, n))


def structure_features(text: str, counts: Counter) -> np.ndarray:
    """One feature per statistic: the bucket its value falls into."""
    raw = text.encode("utf-8", "replace")
    n, words, lines = max(len(raw), 1), sum(counts.values()), text.split("\n")
    shares = np.bincount(_CLASS[np.frombuffer(raw, np.uint8)], minlength=7) / n
    # Shares on a log scale, since a few percent of signs already tell a lot.
    levels = [min(BUCKETS - 1, int(-2 * log2(s))) if s > 0 else BUCKETS - 1 for s in shares]
    size = lambda x: min(BUCKETS - 1, int(log2(1 + x)))
    part = lambda x: min(BUCKETS - 1, int(x * BUCKETS))
    levels += [
        size(len(text)),
        min(BUCKETS - 1, int(n / max(words, 1))),
        size(n / len(lines)),
        part(len(counts) / max(words, 1)),
        part(max(counts.values(), default=0) / max(words, 1)),
        part(len(set(lines)) / len(lines)),
    ]
    return (1 << WORD_BITS) + np.arange(len(levels), dtype=np.int32) * BUCKETS + np.array(levels, np.int32)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, each text once per label
    (but for repeated rows).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``label``. Those
    with the smallest text hashes are taken, which is random but repeatable. Only hashes
    move to make the choice, and only the chosen texts are read again.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash"))
    chosen = (hashed.join(labels.where("label IS NOT NULL"), "doc_id").groupBy("hash", "label").agg(F.min("doc_id").alias("doc_id"))
              .orderBy("hash", "label").limit(max_rows))
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), "text")
    return texts.join(F.broadcast(chosen), ["doc_id", "hash"]).select("text", "label")
