"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
one before has kept and returns those that stay; the last returns their tokens.
``run`` writes each result to the shared folder and reads it again for the next
stage, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import bpe_automaton, decontamination, line_dedup, near_duplicates, quality
from citylake.llm.jobs import labelled, table, vocabulary_path
from citylake.session import new_work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train(labelled(docs, table(spark, data_dir, "labels"), "quality", quality.MAX_ROWS))
    return quality.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    kept = line_dedup.dedup_lines(docs)
    return (kept.where((F.col("n_dropped") == 0) | (F.btrim("text") != ""))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark text to a twentieth or more."""
    found = decontamination.find_contamination(docs, table(spark, data_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, checked by decoding them."""
    coded = bpe_automaton.encode_and_decode(docs, vocabulary_path())
    return coded.select("doc_id", "n_tokens", "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs, folder = table(spark, data_dir, "documents"), new_work_path(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
