"""The k best-scoring vectors for each query vector, exactly.

Every score is counted into a histogram of its query, and the histograms of all tasks are
added up. The bin that holds the k-th best score is split again until few enough scores lie
above its lower edge, or it holds a single value. Only scores from there on are then ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.scoring import LEAST, PICKED, Cell, best, in_cells, whole_vectors
from churnlens.llm.storage import stored

_BITS = 7  # a histogram splits a range of scores into 2**_BITS bins
_SPARE = 8  # k-th bins are split until at most this many times k scores are left to rank


def _counts(k: int):
    """Work for ``in_cells``: how many scores fall into each bin, ``marks`` being the range's start and the bins' bits.

    Bins below the one where a task alone has found ``k`` scores can't hold the k-th best.
    """

    def work(cell: Cell) -> Iterator[pa.RecordBatch]:
        bins = 1 << _BITS
        total = np.zeros((len(cell.rows), bins), np.int64)
        for part, passing, scores in cell.tiles:
            low, bits = cell.marks[part, :1], cell.marks[part, 1:]
            at = (scores - low) >> bits
            take = (at >= 0) & (at < bins) & (passing["row"] != cell.rows[part, None])
            n = part.stop - part.start
            total[part] += np.bincount((np.arange(n)[:, None] * bins + at)[take], minlength=n * bins).reshape(n, bins)
        above = np.cumsum(total[:, ::-1], axis=1)[:, ::-1] - total
        query, place = np.nonzero((total > 0) & (above < k))
        yield pa.record_batch([pa.array(cell.rows[query]), pa.array(place), pa.array(total[query, place])], names=["query", "bin", "n"])

    return work


def _located(queries: DataFrame, vectors: DataFrame, k: int, scale: int) -> DataFrame:
    """``row`` and ``low`` for each query: a score at or below its k-th best, with few others above it."""
    most = F.lit(vectors.agg(F.max("reach")).first()[0] or 0.0)
    limit = F.least(F.ceil(F.least(F.col("reach") * most, F.lit(4e18))) + 1, F.lit(-LEAST))
    splits = F.ceil((F.floor(F.log2(2.0 * limit + 2)) + 1) / _BITS)  # of the whole range, down to single values
    state = stored(queries.select("row", (-limit).alias("low"), ((splits - 1) * _BITS).cast("long").alias("bits"), F.lit(0).cast("long").alias("above"), F.lit(False).alias("done")), "score-ranges")
    down = Window.partitionBy("query").orderBy(F.desc("bin"))
    while state.where("NOT done").limit(1).count():
        open_ranges = state.where("NOT done").select("row", F.array("low", "bits").alias("marks"))
        counts = in_cells(queries.join(open_ranges, "row"), vectors, scale, _counts(k), "query long, bin long, n long")
        counts = counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).withColumn("upto", F.sum("n").over(down))
        found = counts.join(state.select(F.col("row").alias("query"), F.col("above").alias("before")), "query").where(f"before + upto >= {k}")
        found = found.groupBy("query").agg(F.max_by(F.struct("bin", "n", "upto"), "bin").alias("at"))
        step = state.join(found, F.col("row") == F.col("query"), "left")
        low = F.col("low") + F.expr("shiftleft(at.bin, cast(bits AS int))")
        enough = F.expr(f"bits = 0 OR above + at.upto <= {_SPARE * k}")
        state = stored(step.select(
            "row",
            F.when(F.col("done"), F.col("low")).when(F.col("at").isNull(), LEAST).otherwise(low).alias("low"),
            (F.col("bits") - _BITS).alias("bits"),
            F.coalesce(F.expr("above + at.upto - at.n"), "above").alias("above"),
            (F.col("done") | F.col("at").isNull() | enough).alias("done")), "score-ranges")
    return state.select("row", "low")


def _from_low(cell: Cell, part: slice, passing: dict[str, np.ndarray], scores: np.ndarray) -> np.ndarray:
    return np.where((scores >= cell.marks[part]) & (passing["row"] != cell.rows[part, None]), 0, -1)


def nearest(table: DataFrame, is_query: Column, k: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id and ``score`` of the ``k`` best rows for each query.

    Components x count as floor(``scale`` * x); a score is the inner product, equal ones go to
    the smaller id. A query never finds its own row, but it finds other rows with its id, and
    repeated query rows each give a result. Rows with a NULL id, a NULL vector or a component
    that is NULL or not finite take no part; where vectors differ in length, missing components
    count as 0. Fewer than ``k`` other rows give all of them; an empty table gives none.
    """
    vectors = stored(whole_vectors(table, id_col, vector_col, F.lit(None), is_query, scale), "vectors")
    queries = vectors.where("is_query")
    marked = queries.join(_located(queries, vectors, k, scale).select("row", F.array("low").alias("marks")), "row")
    found = in_cells(marked, vectors, scale, best(1, k, _from_low), PICKED)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
