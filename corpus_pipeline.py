"""From raw documents to packed training sequences, one written table per stage.

Toxic documents go, one document of each class of near-duplicates stays, passages that
repeat across the corpus are cut, documents that hold benchmark items go, and what is left
is packed. Each stage takes (spark, documents, data folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, jaccard, packing, substrings, toxicity
from churnlens.llm.jobs import PACK_END, PACK_TOKENIZER, TOXIC, table
from churnlens.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit; the models learn from the labelled ones."""
    model = toxicity.fit(toxicity.learning_rows(docs, table(spark, sf_dir, "labels")), "text", F.col("_toxic"))
    return toxicity.toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC).drop("_toxicity")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each class of near-duplicates, that with the least id.

    Rows with the same id and text are one document, delivered again. A row without an id
    stays only where no row of its class has one.
    """
    copy = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_copy", copy)
    kept = jaccard.similar_classes(keyed, "_copy").where("_copy = component_id").select("_copy").distinct()
    return keyed.dropDuplicates(["_copy"]).join(kept, "_copy", "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that also stand elsewhere; emptied ones go."""
    cut = substrings.remove_repeats(docs, keep_spacing=True)
    return cut.where("n_removed < n_words OR n_words = 0").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, nor what the stage before has left of one.

    Every row is judged by its own text, whatever its id.
    """
    return decontamination.without_items(docs, table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in training sequences."""
    return packing.pack(docs, PACK_TOKENIZER, PACK_END)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
