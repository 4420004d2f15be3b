"""Drop lines that an earlier document already holds.

Line hashes live in sorted runs, arranged in levels. Each batch of documents
merge-anti-joins the runs, so only lines not seen before remain, and these
become a new run of level 0. When a level has ``FANOUT`` runs they are merged
into one run of the next level, which keeps the number of runs logarithmic.
A run is a table bucketed and sorted by hash: joins read it as it lies.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm.columns import spares

FANOUT = 2
WHITE = " \t\n\v\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LAST_ID = (1 << 63) - 1


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() is much faster than translate() but also changes letters beyond ASCII.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keyed_lines(docs: DataFrame, min_length: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines long enough to compare: ``doc``, ``row`` (hashes naming the row), ``pos`` and hashes ``h1``, ``h2``."""
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))
    lines = docs.select(doc.alias("doc"), *row_hashes(doc_id, text), F.posexplode(text_lines(F.col(text))).alias("pos", "line"))
    return (lines.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= min_length)
            .select("doc", "r1", "r2", "pos", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")))


def row_hashes(doc_id: str, text: str) -> list[Column]:
    return [F.xxhash64(doc_id, text).alias("r1"), F.hash(text, doc_id).alias("r2")]


class LineRuns:
    """Levelled sorted runs of ``h1, h2, owner``, the first document with each line.

    Runs are tables of the session's catalog, in its warehouse folder. Batches
    must come in the order in which documents have the right to keep a line.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self._spark = spark
        self._name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._made = 0
        self.levels: list[list[str]] = [[]]

    def _store(self, run: DataFrame) -> str:
        table = f"{self._name}_{self._made}"
        self._made += 1
        (run.repartition(self._buckets, "h1").write.format("parquet")
         .bucketBy(self._buckets, "h1").sortBy("h1", "h2").saveAsTable(table))
        return table

    def runs(self) -> list[DataFrame]:
        return [self._spark.table(t) for level in self.levels for t in level]

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch that no run holds yet."""
        fresh = lines.groupBy("h1", "h2").agg(F.min("doc").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run, ["h1", "h2"], "left_anti")
        self.levels[0].append(self._store(fresh))

    def compact(self) -> None:
        """Merge full levels into one run of the next level and drop the merged runs."""
        for k, level in enumerate(self.levels):
            if len(level) < FANOUT:
                continue
            if k + 1 == len(self.levels):
                self.levels.append([])
            self.levels[k + 1].append(self._store(reduce(DataFrame.unionByName, map(self._spark.table, level))))
            self.levels[k] = []
            for table in level:
                self._spark.sql(f"DROP TABLE {table}")

    def owners(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.runs())


@spares("r1", "r2", "_gone")
def dedup_lines(docs: DataFrame, min_length: int = 10, batches: int = 3, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """``docs`` without lines that a document of smaller id holds as well.

    Lines compare by :func:`line_key`; shorter keys than ``min_length`` code
    points always stay, and so do repeats within the first document. Rows of
    equal id are one document; rows without id are one document after all
    others. Adds ``n_lines`` (before dropping) and ``n_dropped``; texts without
    dropped lines stay as they are, except that null becomes empty.
    """
    spark = docs.sparkSession
    doc = F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))
    cuts = docs.select(F.percentile_approx(doc, [k / batches for k in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns(spark)
    edges = [None, *sorted(set(cuts)), None]
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        batch = docs if low is None else docs.where(doc > low)
        runs.add(keyed_lines(batch if high is None else batch.where(doc <= high), min_length, doc_id, text))
        if k < len(edges) - 2:
            runs.compact()
    dropped = (keyed_lines(docs, min_length, doc_id, text).join(runs.owners(), ["h1", "h2"])
               .where(F.col("doc") != F.col("owner"))
               .groupBy("r1", "r2").agg(F.sort_array(F.collect_set("pos")).alias("_gone")))
    marked = docs.select("*", *row_hashes(doc_id, text)).join(dropped, ["r1", "r2"], "left").drop("r1", "r2")
    lines, gone = text_lines(F.col(text)), F.col("_gone")
    # One character per line up to the last dropped one, 1 where the line goes.
    mask = F.split(F.array_join(F.transform(gone, lambda p, i: F.concat(
        F.repeat(F.lit("0"), p - F.when(i == 0, F.lit(-1)).otherwise(F.get(gone, i - 1)) - 1), F.lit("1"))), ""), "")
    kept = F.array_join(F.zip_with(lines, mask, lambda line, m: F.when(F.coalesce(m, F.lit("0")) == "0", line)), "\n")
    return (marked.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .withColumn(text, F.when(gone.isNull(), F.coalesce(F.col(text), F.lit(""))).otherwise(kept))
            .drop("_gone"))
