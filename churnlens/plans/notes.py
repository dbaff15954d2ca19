"""Words in service agents' notes that mark customers who leave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.metrics import churned_flag
from churnlens.sources.sinks import write_table

PRIOR = 100.0  # notes of each kind that every word is taken to have been looked up in beforehand


def churn_note_terms(clean: DataFrame, run_dir: str, prior: float = PRIOR) -> DataFrame:
    """Per word: how much commoner it is in notes of customers who left, surest first.

    Words are runs of letters in lower case, counted once a note. ``lift`` is drawn towards 1
    for rare words, ``lift_low`` is its lower 95% limit. The counts are written under
    ``run_dir``, so the notes are read once for the words and the totals.
    """
    spark = clean.sparkSession
    notes = clean.where("agent_notes IS NOT NULL").select(churned_flag().alias("c"), F.lower("agent_notes").alias("note"))
    words = F.array_distinct(F.regexp_extract_all("note", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    # The empty word stands for the note itself.
    rows = notes.select("c", F.explode(F.concat(F.array(F.lit("")), words)).alias("word"))
    rows = rows.groupBy("word").agg(F.count_if("c").alias("churned_notes"), F.count_if(~F.col("c")).alias("other_notes"))
    counts = spark.read.schema(rows.schema).parquet(write_table(rows, f"{run_dir}/note_words"))
    total = counts.where("word = ''").first()
    n1, n0 = (float(total.churned_notes), float(total.other_notes)) if total else (0.0, 0.0)
    p = (F.col("churned_notes") + F.col("other_notes")) / max(n1 + n0, 1.0)
    a1, a0 = F.col("churned_notes") + prior * p, F.col("other_notes") + prior * p
    lift = (a1 / (n1 + prior)) / (a0 / (n0 + prior))
    return (counts.where("word != ''").select(
        "word", "churned_notes", "other_notes", lift.alias("lift"),
        (lift * F.exp(-1.96 * F.sqrt(1 / a1 + 1 / a0))).alias("lift_low"))
        .orderBy(F.desc("lift_low"), "word"))
