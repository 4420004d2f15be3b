"""How far the word use of each source departs from the others of its language.

Every language keeps the terms that occur in enough of its documents. A source, and
the language as a whole, gives each kept term a smoothed share p of a thousand million.
How far p lies from another share q is ``(p - q)² / q``, rounded down; over all terms
that is the chi-square distance of two sources. All sums are exact integers.

Most terms are rare, so many have the same counts in every source. Terms of equal
counts become one row that knows how many they are. The rows are put in an order in
which equal counts lie together, and each source's column is kept as runs of equal
shares. A pair of sources then needs one step per run in which neither changes, not
one per term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citylake.operators.joins import lookup_join
from citylake.session import stored

UNIT = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Rows of different counts that one task compares.
ROWS = 50_000
# Terms are letters and all beyond ASCII; the rest parts them.
TO_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
PIECE = 1 << 20

COUNTS = "lang string, source string, term string, n long, documents long"
DISTANCES = "lang string, source string, item string, value long"


def terms_of(text: str) -> Counter:
    """Occurrences of each term, as UTF-8; long texts are read in pieces."""
    raw, found, start = text.encode("utf-8", "replace").translate(TO_TERMS), Counter(), 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        found.update(raw[start:end].split())
        start = end
    return found


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, summed over the documents of a batch."""
    for batch in batches:
        total, documents = defaultdict(Counter), defaultdict(Counter)
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            found = terms_of(text)
            total[lang, source].update(found)
            documents[lang, source].update(found.keys())
        for (lang, source), counts in total.items():
            size = len(counts)
            held = documents[lang, source]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                pa.array(counts.keys(), pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                pa.array([held[t] for t in counts], pa.int64())], ["lang", "source", "term", "n", "documents"])


def shares(counts: np.ndarray, size: int) -> np.ndarray:
    """``1 + UNIT * (count + 1) // size``, by long division so that no product overflows."""
    share, rest = np.divmod(counts + 1, size)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digit
    return share + 1


def runs_of(rows: np.ndarray, counts: np.ndarray, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a source's share changes along the rows, and its new value there."""
    column = np.zeros(n_rows, np.int64)
    column[rows] = counts
    starts = np.flatnonzero(np.r_[True, np.diff(column) != 0])
    return starts, shares(column[starts], size)


def distances(key: tuple, vectors: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances of all pairs of a language's sources over some of its terms."""
    names, sizes = groups.column("source").to_pylist(), groups.column("size").to_pylist()
    pairs = {"source": [], "item": [], "value": []}
    n_rows = len(vectors)
    columns = {}
    if n_rows:
        lists = vectors.column("counts").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy())
        entries = lists.flatten()
        places = {name: k for k, name in enumerate(names)}
        source = np.array([places[s] for s in entries.field("source").to_pylist()])
        count = entries.field("n").to_numpy()
        row = np.repeat(np.arange(n_rows), lengths)
        # Equal counts of the largest sources lie together.
        largest = np.argsort(np.bincount(source, minlength=len(names)))[-8:]
        keys = np.zeros((len(largest), n_rows), np.int64)
        for k, s in enumerate(largest):
            keys[k, row[source == s]] = count[source == s]
        order = np.lexsort(keys)
        place = np.empty(n_rows, np.int64)
        place[order] = np.arange(n_rows)
        before = np.r_[0, np.cumsum(vectors.column("terms").to_numpy()[order])]
        by_source = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[by_source], np.arange(len(names) + 1))
        for k, size in enumerate(sizes):
            mine = by_source[cuts[k]:cuts[k + 1]]
            columns[k] = runs_of(place[row[mine]], count[mine], n_rows, size)
    for a in range(len(names)):
        for b in range(a):
            there = back = 0
            if columns:
                (starts_a, p_a), (starts_b, p_b) = columns[a], columns[b]
                starts = np.union1d(starts_a, starts_b)
                p = p_a[np.searchsorted(starts_a, starts, "right") - 1]
                q = p_b[np.searchsorted(starts_b, starts, "right") - 1]
                length, apart = np.diff(before[np.r_[starts, n_rows]]), (p - q) ** 2
                there, back = int((apart // q * length).sum()), int((apart // p * length).sum())
            for source_, item, value in ((names[a], names[b], there), (names[b], names[a], back)):
                pairs["source"].append(source_), pairs["item"].append(item), pairs["value"].append(value)
    lang = pa.array([key[0].as_py()] * len(pairs["value"]), pa.string())
    return pa.table([lang, pa.array(pairs["source"], pa.string()), pa.array(pairs["item"], pa.string()),
                     pa.array(pairs["value"], pa.int64())], ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for all sources of each language.

    Part ``pair`` ranks the other sources of the language by distance, all of them. Part
    ``term`` ranks the terms that a source uses more than its language does, up to
    ``top_terms``. Equal values go by item. ``docs`` needs ``text``, ``lang`` and
    ``source``; nulls count as empty, other columns are not read. Sources without a
    kept term take part with distances like any other; in a language without any, all
    are 0. An empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One shuffle serves both sums.
    counted = (texts.mapInArrow(count_terms, COUNTS).repartition("lang", "term")
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
               .groupBy("lang", "term").agg(
                   F.sum("documents").alias("documents"), F.sum("n").alias("n"),
                   F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts")))
    kept = stored(counted.where(F.col("documents") >= min_documents).drop("documents"), "source-terms")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), (F.sum("n") + F.count("*")).alias("lang_size"))
    used = kept.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = stored(
        texts.select("lang", "source").distinct().join(languages, "lang", "left").join(used, ["lang", "source"], "left")
        .select("lang", "source", "lang_size", F.coalesce("terms", F.lit(0)).alias("terms"),
                (F.coalesce("n", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("size")), "source-sizes")

    slices = F.floor(F.col("terms") / ROWS).cast("int")
    vectors = (kept.join(groups.groupBy("lang").agg(F.first("terms").alias("terms")), "lang")
               .groupBy("lang", "counts", slices.alias("slices")).agg(F.count("*").alias("terms"))
               .select("lang", "counts", "terms", F.pmod(F.xxhash64("counts"), F.col("slices") + 1).cast("int").alias("slice")))
    members = groups.select("lang", "source", "size", F.explode(F.sequence(F.lit(0), slices)).alias("slice"))
    pairs = (vectors.groupBy("lang", "slice").cogroup(members.groupBy("lang", "slice")).applyInArrow(distances, DISTANCES)
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    share = lambda n, size: F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0))) div {size}")
    by_source = kept.select("lang", F.col("term").alias("item"), F.col("n").alias("in_lang"), F.inline("counts"))
    terms = (lookup_join(by_source, groups, ["lang", "source"], "inner")
             .select("lang", "source", "item", share("n", "size").alias("p"), share("in_lang", "lang_size").alias("q"))
             .where("p > q").selectExpr("lang", "source", "item", "((p - q) * (p - q)) div q as value"))
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).withColumn("rank", ranked).select(columns)
            .unionByName(terms.withColumn("rank", ranked).where(F.col("rank") <= top_terms)
                         .withColumn("part", F.lit("term")).select(columns)))
