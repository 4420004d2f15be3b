"""Severity of toxic language by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, higher is worse. All thresholds share one
weight per word: ``P(grade > j) = logistic(w . x - theta_j)`` with
``theta_0 < theta_1 < ...``, and the expected severity is the sum of these
probabilities over ``j``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.columns import spares
from citylake.llm.text_features import word_counts

GRADES = 4
# Labelled texts that a model learns from, at most.
MAX_ROWS = 16384
# Bytes of a word that count as its stem, so that inflected insults share evidence.
STEM = 4


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and stems, valued 1 + ln(occurrences) of the word."""
    counts = word_counts(text or "")
    n = len(counts)
    words = np.fromiter((crc32(w) for w in counts), np.uint32, n)
    stems = np.fromiter((crc32(w[:STEM], 1) for w in counts), np.uint32, n)
    values = 1 + np.log(np.fromiter(counts.values(), np.float32, n))
    return np.concatenate([words, stems]), np.concatenate([values, values])


def _places(words: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``ids`` are in the sorted ``words``, and where."""
    if not len(words):
        return np.zeros(len(ids), bool), np.zeros(0, int)
    at = np.minimum(np.searchsorted(words, ids), len(words) - 1)
    known = words[at] == ids
    return known, at[known]


@dataclass
class OrdinalModel:
    """``weights`` of the sorted hashes ``words`` (others have none) and increasing ``thresholds``."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, text: str | None) -> np.ndarray:
        """P(grade > 0), P(grade > 1), ...; a text without words has the clean baseline."""
        ids, values = features(text)
        known, at = _places(self.words, ids)
        return _logistic(float(self.weights[at] @ values[known]) - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_words(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, least: float = 6.0,
                  share: float = 0.02) -> np.ndarray:
    """Sorted hashes of words and stems that toxic texts hold far more often than chance allows.

    ``least`` is the smallest z-score of the difference between both shares of
    texts, ``share`` the smallest part of the toxic texts that must hold a word,
    so that one much copied text proves nothing. Long texts hold thousands of
    words; without this choice their many chance weights would add up.
    """
    def texts_with(kind: bool) -> tuple[np.ndarray, np.ndarray]:
        held = [np.unique(ids) for (ids, _), t in zip(rows, toxic, strict=True) if t == kind]
        return np.unique(np.concatenate([np.zeros(0, np.uint32), *held]), return_counts=True)

    (words, bad), (clean_words, clean) = texts_with(True), texts_with(False)
    n_bad, n_clean = max(int(toxic.sum()), 1), max(int((~toxic).sum()), 1)
    good = np.zeros(len(words))
    known, at = _places(words, clean_words)
    good[at] = clean[known]
    p = (bad + good) / (n_bad + n_clean)
    z = (bad / n_bad - good / n_clean) / (np.sqrt(p * (1 - p) * (1 / n_bad + 1 / n_clean)) + 1e-12)
    return words[(z >= least) & (bad >= np.maximum(5, share * n_bad))]


def severity_grades(rows: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, words: np.ndarray,
                    grades: int = GRADES) -> np.ndarray:
    """Grades for texts marked only toxic or not.

    Clean texts get 0. Toxic ones are split into equal parts, 1 to
    ``grades - 1``, by how much telling language they hold.
    """
    amount = np.array([np.exp(x[_places(words, ids)[0]] - 1).sum() for ids, x in rows])
    out = np.zeros(len(rows), int)
    if toxic.any():
        cuts = np.quantile(amount[toxic], np.arange(1, grades - 1) / (grades - 1))
        out[toxic] = 1 + np.searchsorted(cuts, amount[toxic], side="left")
    return out


def fit(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, words: np.ndarray, top: int = GRADES,
        steps: int = 300, rate: float = 0.2, decay: float = 1e-6) -> OrdinalModel:
    """Full-batch Adam on the summed logistic losses of all thresholds."""
    x = np.zeros((len(rows), len(words)), np.float32)
    for r, (ids, values) in enumerate(rows):
        known, at = _places(words, ids)
        np.add.at(x[r], at, values[known])
    above = (grades[:, None] > np.arange(top - 1)).astype(np.float32)
    # Thresholds are a first value plus positive gaps, so they stay in order.
    p = np.concatenate([np.zeros(len(words)), [1.0], np.zeros(top - 2)])
    m, s = np.zeros_like(p), np.zeros_like(p)
    k = len(words)
    for step in range(1, steps + 1):
        theta = np.cumsum(np.concatenate([[p[k]], np.exp(p[k + 1 :])]))
        error = _logistic((x @ p[:k])[:, None] - theta) - above
        by_theta = -error.mean(0)
        tail = np.cumsum(by_theta[::-1])[::-1]
        g = np.concatenate([x.T @ error.sum(1) / max(len(rows), 1) + decay * p[:k], tail[:1], tail[1:] * np.exp(p[k + 1 :])])
        m, s = 0.9 * m + 0.1 * g, 0.999 * s + 0.001 * g**2
        p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(words, p[:k].astype(np.float32), np.cumsum(np.concatenate([[p[k]], np.exp(p[k + 1 :])])))


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> OrdinalModel:
    """Fit on the labelled texts, which one machine must be able to hold.

    ``label`` is 1 for toxic and 0 for clean texts; rows without one are left
    out, and copies of a text count once. :func:`text_features.training_rows` chooses
    rows from more.
    """

    @F.pandas_udf("struct<ids: binary, vals: binary>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        made = [features(t) for t in texts]
        return pd.DataFrame({"ids": [i.tobytes() for i, _ in made], "vals": [x.tobytes() for _, x in made]})

    known = labelled.where(F.col(label).isNotNull())
    found = known.select(F.xxhash64(text).alias("hash"), extract(text).alias("f"), (F.col(label) > 0).alias("label")).select(
        "hash", "f.*", "label").toPandas().sort_values(["hash", "label"]).drop_duplicates()
    rows = [(np.frombuffer(i, np.uint32), np.frombuffer(x, np.float32)) for i, x in zip(found["ids"], found["vals"], strict=True)]
    toxic = found["label"].to_numpy(bool)
    words = telling_words(rows, toxic)
    return fit(rows, severity_grades(rows, toxic, words), words)


@spares("_scored")
def score_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text", cut: float = 0.25) -> DataFrame:
    """``docs`` with ``severity`` (expected grade), ``grade`` and ``toxic``.

    ``grade`` is the highest one that the text reaches with a probability of at
    least ``cut``; ``toxic`` means grade 1 or more. Whole texts are scored;
    null counts as empty, which is clean. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity: double, grade: int>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ordinal = shared.value
        for texts in batches:
            p = np.array([ordinal.exceedance(t) for t in texts]).reshape(len(texts), -1)
            yield pd.DataFrame({"severity": p.sum(1), "grade": (p >= cut).sum(1).astype("int32")})

    scored = docs.withColumn("_scored", score(F.col(text)))
    return (scored.withColumn("severity", F.col("_scored.severity")).withColumn("grade", F.col("_scored.grade"))
            .withColumn("toxic", F.col("_scored.grade") >= 1).drop("_scored"))
