"""The operators as jobs over a folder of corpus tables, with their usual parameters.

The folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html) as
Parquet. Jobs return one row per document or page with counts and digests that
tell whether two runs made the same output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.llm import (
    bpe_automaton,
    decontamination,
    infilling,
    line_dedup,
    near_duplicates,
    quality,
    repeated_passages,
    source_divergence,
    token_counts,
    toxicity,
    web_archive,
)
from citylake.llm.text_features import training_rows
from citylake.session import new_work_path

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from training, by a checksum of its id."""
    return F.crc32(F.encode(doc_id.cast("string"), "utf-8")) % 5 == 0


def labelled(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of labelled documents that are not held out, at most ``max_rows``."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    return training_rows(docs, known, max_rows)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near duplicates."""
    return near_duplicates.near_duplicate_classes(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read every page back through the capture index."""
    pages, folder = table(spark, data_dir, "pages"), new_work_path(spark, "web-archive")
    web_archive.write_archives(pages, folder)
    return web_archive.look_up(spark, folder, pages).drop("payload")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(labelled(docs, table(spark, data_dir, "labels"), "toxic", toxicity.MAX_ROWS))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items."""
    found = decontamination.find_contamination(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "spans")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe_automaton.encode_and_decode(docs, vocabulary_path(tokenizer_dir)).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "utf-8"), 256).alias("decoded_sha256"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out ones."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(labelled(docs, table(spark, data_dir, "labels"), "quality", quality.MAX_ROWS))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one holds; counts and a digest of the rest."""
    kept = line_dedup.dedup_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "utf-8"), 256).alias("kept_sha256"))


def counted_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary_path(tokenizer_dir)).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", "over_limit")


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and put together again."""
    made = infilling.rearrange(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.encode("output", "utf-8"), 256).alias("output_sha256"),
        F.sha2(F.encode(infilling.restore(F.col("output"), F.col("form")), "utf-8"), 256).alias("restored_sha256"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 100 bytes or more that occur earlier; counts and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, its distance from the others of its language and the terms that set it apart."""
    return source_divergence.audit_sources(table(spark, data_dir, "documents"))
