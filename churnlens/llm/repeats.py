"""Find which hashes of each row also occur elsewhere, with one small shuffle.

Map side, the hashes of many rows are packed by group into one binary row for each
group. A hash that one task sees twice is settled there; only one marker of it
travels on, so a hash that a third of all rows share reaches its group once for each
slice of input, not once for each row. Each group is then sorted on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

U8 = np.uint64
#: Row for one group from one slice of the input. ``ids``/``counts`` say whose the ``hashes``
#: are; the last ``markers`` hashes belong to nobody and are known to repeat;
#: ``settled`` are hashes already known to repeat, with their rows.
PACKED = "part long, ids binary, counts binary, hashes binary, markers long, settled_ids binary, settled_counts binary, settled binary"
FOUND = "id long, hashes binary"


def _runs(values: np.ndarray) -> np.ndarray:
    """Start of each run of equal values."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(starts, total))


def _by_row(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows' ids, how many hashes each has, and the distinct hashes in that order."""
    order = np.lexsort((hashes, ids))
    ids, hashes = ids[order], hashes[order]
    if len(ids):
        new = np.concatenate(([True], (ids[1:] != ids[:-1]) | (hashes[1:] != hashes[:-1])))
        ids, hashes = ids[new], hashes[new]
    starts = _runs(ids)
    return ids[starts], _lengths(starts, len(ids)), hashes


def _repeated(hashes: np.ndarray, ids: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort by hash; order, run starts, run lengths, and whether each run repeats."""
    order = np.argsort(hashes, kind="stable")
    starts = _runs(hashes[order])
    lengths = _lengths(starts, len(order))
    if within:
        many = lengths > 1
    elif len(starts):
        own = ids[order]
        many = np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts)
    else:
        many = np.zeros(0, bool)
    return order, starts, lengths, many


def pack(ids: np.ndarray, hashes: np.ndarray, parts: np.ndarray, within: bool) -> Iterator[tuple]:
    """Rows of ``PACKED`` for parallel arrays of row id, hash and group.

    ``within``: a hash that occurs twice in one row repeats, too.
    """
    order, starts, lengths, many = _repeated(hashes, ids, within)
    ids, hashes, parts = ids[order], hashes[order], parts[order]
    settled = np.repeat(many, lengths)
    first = np.zeros(len(ids), bool)
    first[starts] = True
    kind = np.where(settled, 2, 0)  # 0: travels with its row; 1: a marker; 2: settled here
    take = np.concatenate((np.arange(len(ids)), np.flatnonzero(first & settled)))
    kinds = np.concatenate((kind, np.ones(int((first & settled).sum()), kind.dtype)))
    by = np.lexsort((kinds, parts[take]))
    take, kinds = take[by], kinds[by]
    cuts = _runs(parts[take])
    for start, stop in zip(cuts, np.append(cuts[1:], len(take)), strict=True):
        rows, of = take[start:stop], kinds[start:stop]
        own, own_n, own_h = _by_row(ids[rows[of == 0]], hashes[rows[of == 0]])
        marks = hashes[rows[of == 1]]
        done, done_n, done_h = _by_row(ids[rows[of == 2]], hashes[rows[of == 2]])
        yield (int(parts[rows[0]]), own.tobytes(), own_n.astype(np.int32).tobytes(), np.concatenate((own_h, marks)).tobytes(), len(marks), done.tobytes(), done_n.astype(np.int32).tobytes(), done_h.tobytes())


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


def settle(within: bool) -> Callable[[pa.Table], pa.Table]:
    """For one group's ``PACKED`` rows: each row's hashes that repeat, as ``FOUND`` rows."""

    def run(table: pa.Table) -> pa.Table:
        ids, hashes, known = [], [], []
        for a, n, h, m in zip(*(table[c].to_pylist() for c in ("ids", "counts", "hashes", "markers")), strict=True):
            h = np.frombuffer(h, U8)
            ids.append(np.repeat(np.frombuffer(a, np.int64), np.frombuffer(n, np.int32)))
            hashes.append(h[: len(h) - m])
            known.append(h[len(h) - m :])
        own, found, marks = np.concatenate(ids), np.concatenate(hashes), np.unique(np.concatenate(known))
        order, _, lengths, many = _repeated(found, own, within)
        repeats = np.zeros(len(found), bool)
        repeats[order] = np.repeat(many, lengths)
        if len(marks):
            at = np.minimum(np.searchsorted(marks, found), len(marks) - 1)
            repeats |= marks[at] == found
        done = np.repeat(_joined(table["settled_ids"], np.int64), _joined(table["settled_counts"], np.int32))
        rows, n, values = _by_row(np.concatenate((own[repeats], done)), np.concatenate((found[repeats], _joined(table["settled"], U8))))
        ends = np.cumsum(n)
        return pa.table({"id": pa.array(rows, pa.int64()), "hashes": pa.array([values[e - k : e].tobytes() for e, k in zip(ends, n, strict=True)], pa.binary())})

    return run


def dealt(packed: DataFrame, tasks: int) -> DataFrame:
    """``PACKED`` rows dealt to ``tasks`` tasks by group, where that is more than the session's own number.

    So what a task reads stays the same as a corpus grows.
    """
    return packed.repartition(tasks, "part") if tasks > int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions")) else packed


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    """``PACKED`` rows as one Arrow batch."""
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [x.split()[0] for x in PACKED.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
