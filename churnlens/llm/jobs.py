"""Runnable corpus jobs: each takes (spark, data folder) and returns a DataFrame.

A data folder holds one Parquet dataset per table: ``documents``, ``labels``, ``benchmark``,
``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, jaccard, licences, packing, quality, substrings, token_counts, topk, toxicity, urls

COUNT_TOKENIZER, PACK_TOKENIZER, PACK_END = "byte_bpe_50k.json", "word_bpe_49k.json", 2
TOXIC = 0.7  # scores from here on count as toxic


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and its edits."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return jaccard.similar_classes(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document after all repeated 35-word passages are cut."""
    return substrings.kept_digest(table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1,024 tokens."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), COUNT_TOKENIZER, limit=1024)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document from models that never see a third of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit(toxicity.learning_rows(docs, table(spark, data_dir, "labels")), "text", F.col("_toxic"))
    scored = toxicity.toxicity(docs, model, score_col="score")
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), PACK_TOKENIZER, PACK_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences.licence_scan(table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of each document; labelled good ones are the trusted text."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where("quality = 1").select("doc_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, judged by its URL."""
    return urls.judge_urls(table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scoring other vectors for every twentieth one."""
    return topk.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)
