"""Integer inner products of query vectors with all vectors of a table, in blocks.

Queries are dealt into groups and vectors into shards, both of bounded size; each task
holds one group and streams one shard past it. No task sees all queries, none holds all
vectors, and only what a caller picks from the scores is shuffled.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST = -(1 << 62)  # no score is smaller, and none is greater than -LEAST
PICKED = "query long, query_id long, slot int, id long, score long"
_GROUP_BYTES = 32 << 20  # query vectors held by a task
_SHARD = 1 << 20  # vectors that a task streams past them
_TILE = 1 << 21  # scores computed at a time
_PENDING = 1 << 20  # scores that pile up before the best of them are picked


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, label: Column, is_query: Column, scale: int) -> DataFrame:
    """``row``, ``id``, ``label``, ``vector``, ``is_query`` and ``reach`` of each row that can be scored.

    ``row`` tells rows with equal ids apart; write the result before using it twice.
    ``reach`` is at least the length of the vector of floor(``scale`` * x). Rows with a NULL
    id or vector, or with a NULL, NaN or infinite component, are left out.
    """
    x = F.col("vector").cast("array<double>")
    rows = table.select(F.col(f"`{id_col}`").cast("long").alias("id"), label.cast("long").alias("label"), F.col(f"`{vector_col}`").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where("id IS NOT NULL AND vector IS NOT NULL").where(~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    reach = F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + (F.abs(v) * scale + 1) * (F.abs(v) * scale + 1)))
    return rows.select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector", "is_query", reach.alias("reach"))


@dataclass(frozen=True)
class Cell:
    """The queries that a task holds, and the scores of the vectors that pass them.

    ``tiles`` gives a slice of the queries, the passing vectors (columns row, id, label) and
    their scores, one line per query.
    """

    rows: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    marks: np.ndarray
    tiles: Iterator[tuple[slice, dict[str, np.ndarray], np.ndarray]]


def in_cells(queries: DataFrame, vectors: DataFrame, scale: int, work: Callable[[Cell], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``work`` gives for every group of queries and every shard of vectors.

    ``queries`` has the columns of ``vectors`` and ``marks``, an array of as many longs in
    each row. Every query meets every vector once, itself included.
    """
    spark = vectors.sparkSession
    found = queries.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups = max(1, -(-found[0] * max(found[1] or 1, 16) * 8 // _GROUP_BYTES))
    shards = max(1, -(-vectors.count() // _SHARD), -(-spark.sparkContext.defaultParallelism // groups))
    deal = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["row", "id", "label", "vector"]
    held = queries.select(*columns, "marks", deal(groups).alias("g"), each(shards).alias("s"))
    passing = vectors.select(*columns, F.lit(None).cast("array<long>").alias("marks"), deal(shards).alias("s"), each(groups).alias("g"))
    cells = held.unionByName(passing).withColumn("cell", F.col("g") * shards + F.col("s")).drop("g", "s")
    dealt = cells.repartitionById(groups * shards, "cell").sortWithinPartitions("cell", F.col("marks").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in _runs(batch))
        for _, own in itertools.groupby(parts, key=lambda part: part[0]):
            yield from _cell(own, scale, work)

    return dealt.mapInArrow(run, schema)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of a batch that belong to one cell and are all queries or all vectors."""
    if not batch.num_rows:
        return
    cell, passing = batch.column("cell").to_numpy(), batch.column("marks").is_null().to_numpy(zero_copy_only=False)
    cuts = np.flatnonzero((cell[1:] != cell[:-1]) | (passing[1:] != passing[:-1])) + 1
    for start, stop in itertools.pairwise([0, *cuts.tolist(), batch.num_rows]):
        yield int(cell[start]), bool(passing[start]), batch.slice(start, stop - start)


def _cell(parts: Iterator[tuple[int, bool, pa.RecordBatch]], scale: int, work: Callable[[Cell], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    held = []
    for _, passing, part in parts:
        if not passing:
            held.append(part)
        elif held:
            table = pa.Table.from_batches(held).combine_chunks()
            own, matrix = _columns(table), _whole_numbers(table["vector"].chunk(0), scale)
            marks = table["marks"].chunk(0).flatten().to_numpy().reshape(len(matrix), -1)
            passing_by = itertools.chain([part], (p for _, _, p in parts))
            yield from work(Cell(own["row"], own["id"], own["label"], marks, _tiles(matrix, passing_by, scale)))
            return


def _columns(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    """Row, id and label; a label that is NULL, which no caller compares, as 0."""
    return {c: rows.column(c).fill_null(0).to_numpy() for c in ("row", "id", "label")}


def _whole_numbers(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    flat = np.floor(np.clip(vectors.flatten().to_numpy().astype(np.float64), -1e300, 1e300) * scale)
    wide = int(sizes.max(initial=0))
    if (sizes == wide).all():
        return flat.reshape(len(sizes), wide)
    out = np.zeros((len(sizes), wide))
    out[np.arange(wide) < sizes[:, None]] = flat
    return out


def _tiles(held: np.ndarray, parts: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[slice, dict[str, np.ndarray], np.ndarray]]:
    width = 64  # few vectors at first: what they score soon keeps most later ones out
    for part in parts:
        start = 0
        while start < part.num_rows:
            few = part.slice(start, width)
            start, width = start + width, min(2 * width, 4096)
            columns, matrix = _columns(few), _whole_numbers(few.column("vector"), scale)
            step = max(1, _TILE // len(matrix))
            for at in range(0, len(held), step):
                yield slice(at, min(at + step, len(held))), columns, products(held[at : at + step], matrix)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; those past the limits count as the limits."""
    n = min(a.shape[1], b.shape[1])
    a, b = a[:, :n], b[:, :n]
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * n
    if most < 1 << 24:
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if most < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in m.tolist()] for m in (a, b)]
    return np.array([[max(LEAST, min(-LEAST, sum(map(int.__mul__, x, y)))) for y in whole[1]] for x in whole[0]], np.int64)


def best(slots: int, k: int, slot_of: Callable[[Cell, slice, dict[str, np.ndarray], np.ndarray], np.ndarray]) -> Callable[[Cell], Iterator[pa.RecordBatch]]:
    """Work for ``in_cells``: the ``k`` best vectors in each of a query's slots, as ``PICKED`` rows.

    ``slot_of`` names the slot of each score, -1 for none. Equal scores go to the smaller id.
    """

    def work(cell: Cell) -> Iterator[pa.RecordBatch]:
        floor = np.full(len(cell.rows) * slots, LEAST)  # a later score below this is not among the best
        kept, pending = [np.zeros(0, np.int64)] * 3, []

        def settle() -> None:
            nonlocal kept, pending
            key, score, name = (np.concatenate([kept[i], *(p[i] for p in pending)]) for i in range(3))
            order = np.lexsort((name, -score, key))
            key, score, name = key[order], score[order], name[order]
            start = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if len(key) else np.zeros(0, np.int64)
            place = np.arange(len(key)) - np.repeat(start, np.diff(np.append(start, len(key))))
            floor[key[place == k - 1]] = score[place == k - 1]
            kept, pending = [x[place < k] for x in (key, score, name)], []

        waiting = 0
        for part, passing, scores in cell.tiles:
            slot = slot_of(cell, part, passing, scores)
            key = np.arange(part.start, part.stop)[:, None] * slots + slot
            take = (slot >= 0) & (scores >= floor[key])
            pending.append((key[take], scores[take], np.broadcast_to(passing["id"], take.shape)[take]))
            waiting += len(pending[-1][0])
            if waiting > max(_PENDING, len(kept[0])):
                settle()
                waiting = 0
        settle()
        of = kept[0] // slots
        for at in range(0, len(of), 100_000):
            few = slice(at, at + 100_000)
            yield pa.record_batch([pa.array(cell.rows[of[few]]), pa.array(cell.ids[of[few]]), pa.array((kept[0][few] % slots).astype(np.int32)), pa.array(kept[2][few]), pa.array(kept[1][few])], names=["query", "query_id", "slot", "id", "score"])

    return work
