"""Quality rules: keep the documents that read like trusted text rather than like the rest.

Base rules look at a text's words, lines and repetition. Beyond them, hashed one- and
two-token expressions are counted over the trusted documents and over the whole corpus; a
document's log-likelihood ratio between the two, divided by its length, decides. Only
DataFrame functions are used.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
_BROADCAST_ROWS = 4_000_000  # ids, 8 bytes each


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Base measures of each text; every step is its own column, so arrays are built once."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    has_word = r"[^\x20\x09-\x0D]"
    rows = rows.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    rows = rows.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(has_word)))
    rows = rows.withColumn("runs", F.expr("if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), i -> struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS h, i AS i)))"))
    rows = rows.withColumn("runs", F.sort_array("runs"))
    rows = rows.withColumn("again", F.expr("sort_array(transform(filter(runs, (x, k) -> (k > 0 AND runs[greatest(k - 1, 0)].h = x.h) OR (k + 1 < size(runs) AND runs[least(k + 1, size(runs) - 1)].h = x.h)), x -> x.i))"))
    return rows.select(
        "id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(transform(again, (x, k) -> if(k + 1 < size(again), least(3, again[least(k + 1, size(again) - 1)] - x), 3)), 0, (a, x) -> a + x)").cast("long").alias("n_repeat_words"),
    )


def _expressions(text: Column) -> Column:
    """Letters, numbers and runs of symbols, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)"), F.lit(1))


def _bucketed(rows: DataFrame) -> DataFrame:
    """``buckets``: the hashed expressions of one and of two tokens."""
    rows = rows.withColumn("tokens", _expressions(F.col("text")))
    return rows.withColumn("buckets", F.expr(f"concat(transform(tokens, x -> pmod(xxhash64(x), {BUCKETS})), if(size(tokens) < 2, array(), transform(sequence(0, size(tokens) - 2), i -> pmod(xxhash64(tokens[i], tokens[i + 1]), {BUCKETS}))))")).drop("tokens")


def log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Per bucket, the log of its rate in the trusted documents over its rate in all.

    ``trusted`` holds ids in its first column. Counts cover every row; one is added to each
    bucket. The result has ``BUCKETS`` numbers at every corpus size.
    """
    ids = trusted.select(F.col(f"`{trusted.columns[0]}`").alias("_trusted")).where("_trusted IS NOT NULL").distinct()
    if ids.count() <= _BROADCAST_ROWS:
        ids = F.broadcast(ids)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).join(ids, F.col("id") == F.col("_trusted"), "left")
    # explode() would add a filter on the array, which Spark then works out anew for each element.
    counted = _bucketed(rows).select(F.explode_outer("buckets").alias("bucket"), F.col("_trusted").isNotNull().cast("long").alias("trusted")).groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("m")).collect()
    found = {r.bucket: (r.n + 1, r.m + 1) for r in counted}
    n = [found.get(i, (1, 1)) for i in range(BUCKETS)]
    all_, own = sum(a for a, _ in n), sum(b for _, b in n)
    return [log(b / own) - log(a / all_) for a, b in n]


def quality_verdicts(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, max_repeat_percent: int = 50, threshold: float = -0.3) -> DataFrame:
    """Base measures, ``log_ratio`` and the verdict ``kept`` for each row of ``docs``.

    A text fails at once (``base_failed``) under ``min_words`` words or where more than
    ``max_repeat_percent`` of its words lie in three-word runs it repeats. Otherwise it is
    kept if its log ratio per expression is at least ``threshold``. NULL and empty texts have
    no words and fail; repeated rows get equal verdicts; an empty table gives none.
    """
    ratios = log_ratios(docs, trusted, id_col, text_col)
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    rows = _bucketed(_measured(docs, id_col, text_col))
    total = F.aggregate("buckets", F.lit(0.0), lambda a, b: a + F.get(table, b.cast("int")))
    rows = rows.withColumn("log_ratio", F.try_divide(total, F.size("buckets")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return rows.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & (F.coalesce("log_ratio", F.lit(0.0)) >= threshold)).alias("kept"), "log_ratio")
