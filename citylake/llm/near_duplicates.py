"""Near-duplicate documents by improved consistent weighted sampling.

A text is a set of word shingles weighted by occurrences and inverse document
frequency. Weighted MinHash samples are banded to find candidates, and the
weighted Jaccard similarity of the whole texts decides. Linked documents form
classes; copies of a text are one member, however many there are. No candidates
are dropped: any two that share a bucket end in one class or have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.text_features import TO_WORDS
from citylake.operators.components import connected_components
from citylake.session import stored

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
# Document frequencies are counted per hash bucket, so their size is fixed.
FREQUENCY_BITS = 16
# Part of a shingle's weight that its rarity decides. A small part keeps large
# groups of near copies together, whose shared shingles are frequent by that very fact.
IDF_PART = 0.2
# Each bucket has this many leaders, of which every document first meets the likeliest.
LEADERS = 4
# Members of a bucket that are still in different classes are compared in blocks of about
# so many characters, two at a time.
BLOCK = 1 << 20
# Words are hashed in pieces of about this many bytes.
PIECE = 1 << 20

_MASK = np.uint64((1 << 64) - 1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and those of its inverse."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    one = np.ones(n, np.uint64)
    up, down = one.copy(), one.copy()
    up[1:], down[1:] = _BASE, inverse
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash per word (letters, digits, anything beyond ASCII; lower case), in order."""
    raw, found, start = (" " + text.lower() + " ").encode("utf-8", "replace").translate(TO_WORDS), [], 0
    while start < len(raw) - 1:
        # The space at the end of a piece begins the next one.
        end = raw.find(b" ", start + PIECE)
        end = len(raw) - 1 if end < 0 else end
        piece = np.frombuffer(raw, np.uint8, end + 1 - start, start)
        up, down = _powers(1 << max(12, (len(piece) - 1).bit_length()))
        edges = np.flatnonzero(np.diff(piece != 32)) + 1
        first, after = edges[::2], edges[1::2]
        sums = np.cumsum(piece * up[: len(piece)], dtype=np.uint64)
        found.append(_mix((sums[after - 1] - sums[first - 1]) * down[first]))
        start = end
    return np.concatenate(found)


def shingles(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted, and their occurrences; a shorter text is one shingle."""
    h = word_hashes(text or "")
    if not len(h):
        return h, np.zeros(0)
    size = min(size, len(h))
    total = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        total = _mix(total * _BASE + h[k : k + len(total)])
    return np.unique(total, return_counts=True)


def weights(hashes: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[hashes >> np.uint64(64 - FREQUENCY_BITS)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller over the sum of the larger weights of sorted, weighted sets."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum() + b[1].sum())
    return both / (total - float(np.minimum(a[1][i], b[1][j]).sum())) if total else 0.0


def links_between(sets: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Pairs of similar sets that join all classes which any two of the weighted sets link."""
    ends = np.cumsum([len(h) for h, _ in sets])
    starts, weight = ends - [len(h) for h, _ in sets], np.concatenate([w for _, w in sets])
    values, at = np.unique(np.concatenate([h for h, _ in sets]), return_inverse=True)
    total, held, found = np.add.reduceat(weight, starts), np.zeros(len(values)), []
    classes = np.unique(classes, return_inverse=True)[1]
    for k in range(len(sets) - 1):
        if (classes[k + 1:] == classes[k]).all():
            continue
        own, rest = slice(starts[k], ends[k]), slice(ends[k], None)
        held[at[own]] = weight[own]
        both = np.add.reduceat(np.minimum(held[at[rest]], weight[rest]), starts[k + 1:] - ends[k])
        held[at[own]] = 0
        for other in k + 1 + np.flatnonzero(both / (total[k] + total[k + 1:] - both) >= similarity):
            if classes[other] != classes[k]:
                found.append((k, int(other)))
                classes[classes == classes[other]] = classes[k]
    return found


class WeightedSampler:
    """Improved consistent weighted sampling, ``BANDS * ROWS`` samples at once.

    The random numbers of a shingle come from three fixed tables, each read at
    another part of its hash; together they tell 2^36 shingles apart.
    """

    def __init__(self, size: int = 1 << 12, seed: int = 11):
        rng = np.random.default_rng(seed)
        shape = (size, BANDS * ROWS)
        self.r = rng.gamma(2, 1, shape).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, shape)).astype(np.float32)
        self.beta = rng.random(shape, np.float32)
        self._bits = size.bit_length() - 1

    def bands(self, hashes: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One hash per band of the samples (shingle, level) drawn from a weighted set."""
        best = np.full(BANDS * ROWS, np.inf, np.float32)
        drawn = np.zeros(BANDS * ROWS, np.uint64)
        mask = np.uint64((1 << self._bits) - 1)
        columns = np.arange(BANDS * ROWS)
        for at in range(0, len(hashes), 2048):
            h, log_w = hashes[at : at + 2048], np.log(weight[at : at + 2048]).astype(np.float32)[:, None]
            r, beta, cost = (table.take(((h >> np.uint64(shift)) & mask).astype(np.intp), 0)
                             for table, shift in ((self.r, 0), (self.beta, 12), (self.log_c, 24)))
            # In place: level = floor(log_w / r + beta), cost = log_c - r * (level - beta + 1).
            level = log_w / r
            level += beta
            np.floor(level, out=level)
            np.subtract(level, beta, out=beta)
            beta += 1
            beta *= r
            cost -= beta
            first = cost.argmin(0)
            least = cost[first, columns]
            better = least < best
            best = np.where(better, least, best)
            sample = _mix(h[first] + level[first, columns].astype(np.int64).astype(np.uint64))
            drawn = np.where(better, sample, drawn)
        out = np.zeros(BANDS, np.uint64)
        for k in range(ROWS):
            out = _mix(out * _BASE + drawn[k::ROWS] + np.uint64(1))
        return out


@lru_cache(maxsize=1)
def _sampler() -> WeightedSampler:
    return WeightedSampler()


def inverse_frequencies(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Weight factor per frequency bucket, from the shingles of all documents.

    Each task counts into a fixed number of buckets, so what is shuffled is a
    small, constant part of what the task has read.
    """
    buckets = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(buckets, np.int64), 0
        for batch in batches:
            n += len(batch)
            # Only one text at a time becomes a string.
            for t in batch.column(0):
                held[np.unique(shingles(t.as_py())[0] >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)] += 1
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"bucket": np.append(some, buckets).astype(np.int32), "n": np.append(held[some], n)})

    counted = (docs.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    held = np.zeros(buckets + 1)
    held[counted["bucket"]] = counted["n"]
    n = held[-1] + 1
    return 1 + IDF_PART * np.log(n / (held[:-1] + 1)) / max(np.log(n), 1e-9)


def signatures(docs: DataFrame, idf: Broadcast) -> DataFrame:
    """``doc_id, bands`` of every row; texts without words have null bands.

    A condition on ``bands`` in the same step would have Spark sample every text twice, in
    two Python workers per task. Store the result first, or explode it, which drops nulls.
    """

    @F.arrow_udf("array<long>")
    def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for t in texts:
                h, n = shingles(t.as_py())
                out.append(_sampler().bands(h, weights(h, n, idf.value)).view(np.int64) if len(h) else None)
            yield pa.array(out, pa.list_(pa.int64()))

    return docs.select("doc_id", signature("text").alias("bands"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY, exact: bool = True) -> DataFrame:
    """One row per document with its class: ``doc_id, class_id, similar_to``.

    ``class_id`` is the smallest id of the class; ``similar_to`` the smallest
    id with exactly the same text. Documents are linked if their texts are
    equal or their weighted Jaccard similarity is at least ``similarity``.
    Texts without words are linked to equal texts only. Null counts as an empty
    text. Rows of equal id are one document, linked to all that any of its texts is like;
    rows without id are left out.

    Each document first meets its likeliest partner among a few leaders, which links most of
    a large group. Members of a bucket that are then in different classes are all compared,
    block by block, so a task never holds more than two blocks. This takes time with the
    square of a large group of texts that are alike but not enough; without ``exact`` it is
    left out, and classes may stay apart.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    idf = spark.sparkContext.broadcast(inverse_frequencies(rows))

    def weighted(t: str) -> tuple[np.ndarray, np.ndarray]:
        h, n = shingles(t)
        return h, weights(h, n, idf.value)

    @F.pandas_udf("double")
    def compare(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = lru_cache(maxsize=256)(weighted)
        for left, right in batches:
            yield pd.Series([weighted_jaccard(known(a), known(b)) for a, b in zip(left, right, strict=True)], dtype="float64")

    def compare_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between the classes of each run of rows with equal ``block``."""
        rows = (r for batch in batches for r in zip(batch["block"], batch["doc_id"], batch["component"], batch["text"]))
        for _, run in groupby(rows, key=lambda r: r[0]):
            ids, classes, sets = zip(*((i, c, weighted(t)) for _, i, c, t in run))
            # Another text of an id may have no words.
            some = [k for k, (h, _) in enumerate(sets) if len(h)]
            found = links_between([sets[k] for k in some], np.array([classes[k] for k in some]), similarity) if some else []
            if found:
                yield pd.DataFrame([(ids[some[a]], ids[some[b]]) for a, b in found], columns=["src", "dst"])

    # Copies of a text collapse to the one of smallest id, before anything else.
    copies = rows.select("doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), F.col("text")).alias("t2"))
    first = copies.groupBy("t1", "t2").agg(F.min("doc_id").alias("similar_to"))
    members = (copies.join(first, ["t1", "t2"]).groupBy("doc_id")
               .agg(F.min("similar_to").alias("similar_to"), F.max("similar_to").alias("also"), F.collect_set("similar_to").alias("all"))
               .select("doc_id", "similar_to", F.when(F.col("also") > F.col("similar_to"), F.col("all")).alias("all")).checkpoint())
    # An id with several texts links what they are copies of.
    several = stored(members.where("all IS NOT NULL").select(F.col("similar_to").alias("src"), F.explode("all").alias("dst")), "texts-of-one-id")
    members = members.select("doc_id", "similar_to")
    singles = members.where("doc_id = similar_to").select("doc_id")

    signed = signatures(rows, idf).join(singles, "doc_id").checkpoint()
    bands = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = bands.join(shared, "band").distinct().checkpoint()

    nodes = buckets.select(F.col("doc_id").alias("node")).union(several.select("src")).union(several.select("dst")).distinct()
    texts = stored(rows.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    # The member with most company in its buckets leads: the source of a group of edited copies.
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    slot = F.pmod(F.xxhash64("doc_id", "band"), F.lit(LEADERS))
    rank = F.col("company") * (1 << 24) + F.xxhash64("doc_id").bitwiseAND((1 << 24) - 1)
    leaders = (buckets.join(company, "doc_id").groupBy("band", slot.alias("slot"))
               .agg(F.max_by("doc_id", rank).alias("leader")).select("band", "leader"))
    likeliest = F.col("common") * (1 << 24) + F.xxhash64("doc_id", "leader").bitwiseAND((1 << 24) - 1)
    best = (buckets.join(leaders, "band").where("doc_id <> leader").groupBy("doc_id", "leader").agg(F.count("*").alias("common"))
            .groupBy("doc_id").agg(F.max_by("leader", likeliest).alias("leader")))
    near = (best.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("other")), "leader")
            .where(compare("text", "other") >= similarity).select(F.col("doc_id").alias("src"), F.col("leader").alias("dst")))
    near = stored(several.unionByName(near), "links")
    classes = connected_components(nodes, near)

    if exact:
        # The largest class of a bucket has slots of its own, which meet only those of the others.
        placed = buckets.select("doc_id", "band").join(classes.withColumnRenamed("node", "doc_id"), "doc_id").join(
            texts.groupBy("doc_id").agg(F.sum(F.char_length("text")).alias("size")), "doc_id")
        sizes = placed.groupBy("band", "component").agg(F.sum("size").alias("size"))
        slots = lambda size: F.ceil(size / BLOCK)
        mixed = (sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("size"), F.count("*").alias("n"))
                 .where("n > 1").select("band", F.col("largest.component").alias("largest"), slots(F.col("size") - F.col("largest.size")).alias("others"),
                                        slots(F.col("largest.size")).alias("own")))
        alone = F.col("component") != F.col("largest")
        part = lambda n: F.pmod(F.xxhash64("doc_id"), n)
        slot = F.when(alone, part(F.col("others"))).otherwise(F.col("others") + part(F.col("own")))
        meets = F.sequence(F.lit(0), F.col("others") - 1 + F.when(alone, F.col("own")).otherwise(0))
        blocks = (placed.join(mixed, "band").select("doc_id", "component", "band", slot.alias("slot"), F.explode(meets).alias("other")).where("slot <> other")
                  .select("doc_id", "component", F.xxhash64("band", F.least("slot", "other"), F.greatest("slot", "other")).alias("block")))
        ids = rows.schema["doc_id"].dataType.simpleString()
        found = (blocks.join(texts, "doc_id").repartition("block").sortWithinPartitions("block")
                 .mapInPandas(compare_blocks, f"src {ids}, dst {ids}"))
        near = stored(near.unionByName(found), "links")
        classes = connected_components(nodes, near)
    return (members.join(classes.withColumnRenamed("node", "similar_to"), "similar_to", "left")
            .select("doc_id", F.coalesce("component", "similar_to").alias("class_id"), "similar_to"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with only the document of smallest id of each class; rows without id stay."""
    others = near_duplicate_classes(docs, doc_id, text, similarity).where("doc_id <> class_id")
    return docs.join(others.select(F.col("doc_id").alias(doc_id)), doc_id, "left_anti").select(docs.columns)
