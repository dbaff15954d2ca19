"""Hard negatives for training: rows of another label that score close to a positive.

For each anchor and positive, negatives must score within a window below the positive's own
score. The windows of an anchor overlap, so their upper limits cut the scores into slots that
don't. Every task keeps the best rows of each slot; a window's best rows are then the best of
its own slot and all lower ones, down to the window's lower limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scoring import LEAST, PICKED, Cell, best, in_cells, whole_vectors
from churnlens.llm.storage import stored


def _same_label(cell: Cell, part: slice, passing: dict[str, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """Slot 0 for positives."""
    return np.where((passing["label"] == cell.labels[part, None]) & (passing["row"] != cell.rows[part, None]), 0, -1)


def _slot(cell: Cell, part: slice, passing: dict[str, np.ndarray], scores: np.ndarray) -> np.ndarray:
    """How many upper limits a negative keeps to, less one; ``marks`` holds the lowest lower limit, then all upper ones."""
    slot = np.full(scores.shape, -1)
    for limit in cell.marks[part, 1:].T:
        slot += scores <= limit[:, None]
    slot[(scores < cell.marks[part, :1]) | (passing["label"] == cell.labels[part, None])] = -1
    return slot


def hard_negatives(table: DataFrame, is_anchor: Column, positives: int, k: int, window: tuple[int, int], scale: int, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    An anchor's positives are its ``positives`` best-scoring other rows of the same label. For
    each, the ``k`` best-scoring rows of other labels are returned whose score lies between the
    two percentages ``window`` of the positive's. Components x count as floor(``scale`` * x); a
    score is the inner product, equal ones go to the smaller id.

    Rows with a NULL id, label or vector, or a component that is NULL or not finite, take no
    part; where vectors differ in length, missing components count as 0. Rows that repeat an id
    are rows of their own, and repeated anchors each give a result. A positive below 0 has no
    negatives. An empty table gives no rows.
    """
    rows = table.where(F.col(f"`{label_col}`").isNotNull())
    vectors = stored(whole_vectors(rows, id_col, vector_col, F.col(f"`{label_col}`"), is_anchor, scale), "vectors")
    anchors = vectors.where("is_query")
    close = in_cells(anchors.withColumn("marks", F.array(F.lit(0).cast("long"))), vectors, scale, best(1, positives, _same_label), PICKED)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    # Upper limits fall with the score, so a positive's place is also that of its limit.
    close = close.withColumn("place", place).where((F.col("place") <= positives) & (F.col("score") >= 0))
    low, high = (F.col("score").cast("decimal(38,0)") * p / 100 for p in window)
    close = stored(close.select("query", "place", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.ceil(low).cast("long").alias("low"), F.floor(high).cast("long").alias("high")), "positives")

    limits = F.expr(f"transform(sequence(1, {positives}), p -> coalesce(element_at(map_from_entries(collect_list(struct(place, high))), p), {LEAST - 1}))")
    marks = close.groupBy(F.col("query").alias("row")).agg(F.concat(F.array(F.min("low")), limits).alias("marks"))
    found = in_cells(anchors.join(marks, "row"), vectors, scale, best(positives, k, _slot), PICKED)
    merged = found.join(close, "query").where("place <= slot + 1")
    ranked = merged.withColumn("rank", F.row_number().over(Window.partitionBy("query", "place").orderBy(F.desc("score"), "id")))
    return ranked.where(f"rank <= {k} AND score >= low").select(F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
