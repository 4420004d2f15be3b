"""Quality classifier: a factorisation machine over hashed words and text structure.

The score is the logistic of ``w0 + sum(w_i x_i) + sum_{i<j} <v_i, v_j> x_i x_j``.
The pairwise part costs one pass over a text's features, by the identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.text_features import N_FEATURES, STATISTICS, structure_features, word_counts, word_features

FACTORS = 8
# Share of a text's squared feature norm that its words hold; structure has the rest.
WORD_SHARE = 0.5
# Labelled texts that a model learns from, at most.
MAX_ROWS = 8192


@dataclass
class FactorisationMachine:
    """``bias``, ``weights`` (one per feature) and ``factors`` (FACTORS per feature)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, ids: np.ndarray, values: np.ndarray) -> float:
        v = self.factors[ids] * values[:, None]
        total = v.sum(0)
        return float(self.bias + self.weights[ids] @ values + 0.5 * (total @ total - np.einsum("ij,ij->", v, v)))

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.raw(*features(text or "")), -30, 30))))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and values of a text; an empty one has its structure features alone."""
    counts = word_counts(text)
    ids, values = word_features(counts)
    norm = float(np.sqrt((values**2).sum())) or 1.0
    shape = structure_features(text, counts)
    return (np.concatenate([ids, shape]),
            np.concatenate([values * (WORD_SHARE**0.5 / norm),
                            np.full(len(shape), ((1 - WORD_SHARE) / len(STATISTICS)) ** 0.5)]).astype(np.float32))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int | None = None, batch: int = 64,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, minimised with AdaGrad steps on small batches.

    Without ``epochs``, few rows are read more often than many: 5 to 50 times.
    """
    epochs = epochs or min(50, max(5, 40_000 // max(len(rows), 1)))
    rng = np.random.default_rng(seed)
    w, v = np.zeros(N_FEATURES, np.float32), rng.normal(0, 0.05, (N_FEATURES, FACTORS)).astype(np.float32)
    sum_w, sum_v, sum_b = np.full(N_FEATURES, 1e-6, np.float32), np.full(v.shape, 1e-6, np.float32), 1e-6
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    bias = float(np.log(share / (1 - share)))
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            ids = np.concatenate([rows[i][0] for i in chosen])
            x = np.concatenate([rows[i][1] for i in chosen])[:, None]
            starts = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
            of = np.repeat(np.arange(len(chosen)), np.diff([*starts, len(ids)]))
            vx = v[ids] * x
            total = np.add.reduceat(vx, starts)
            raw = bias + np.add.reduceat(w[ids] * x[:, 0] - 0.5 * (vx**2).sum(1), starts) + 0.5 * (total**2).sum(1)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]).astype(np.float32)
            # One gradient row per feature of the batch.
            each = error[of][:, None] * x
            grad = np.concatenate([each, each * (total[of] - vx)], axis=1)
            sort = np.argsort(ids, kind="stable")
            feature, first = np.unique(ids[sort], return_index=True)
            grad = np.add.reduceat(grad[sort], first) / len(chosen)
            g_w, g_v = grad[:, 0] + decay * w[feature], grad[:, 1:] + decay * v[feature]
            sum_w[feature] += g_w**2
            sum_v[feature] += g_v**2
            w[feature] -= rate * g_w / np.sqrt(sum_w[feature])
            v[feature] -= 0.3 * rate * g_v / np.sqrt(sum_v[feature])
            g_b = float(error.mean())
            sum_b += g_b**2
            bias -= rate * g_b / sum_b**0.5
    return FactorisationMachine(bias, w, v)


def train(labelled: DataFrame, text: str = "text", label: str = "label") -> FactorisationMachine:
    """Fit on the labelled texts, which one machine must be able to hold.

    :func:`text_features.training_rows` chooses rows from more. Rows without a label are
    left out; without any rows every text scores 0.5.
    """

    @F.pandas_udf("struct<ids: binary, vals: binary>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        made = [features(t or "") for t in texts]
        return pd.DataFrame({"ids": [i.tobytes() for i, _ in made], "vals": [x.tobytes() for _, x in made]})

    known = labelled.where(F.col(label).isNotNull())
    rows = known.select(F.xxhash64(text).alias("hash"), extract(text).alias("f"), F.col(label).cast("int").alias("label")).select(
        "hash", "f.*", "label").toPandas().sort_values(["hash", "label"])
    made = [(np.frombuffer(i, np.int32), np.frombuffer(x, np.float32)) for i, x in zip(rows["ids"], rows["vals"], strict=True)]
    return fit(made, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, threshold: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null counts as empty. The two columns replace any
    of the same name; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = shared.value
        for texts in batches:
            # Only one text at a time becomes a string.
            yield pa.array([machine.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn("score", score(F.col(text))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
