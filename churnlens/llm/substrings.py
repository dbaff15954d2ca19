"""Remove passages that occur more than once in a corpus, by hashes of word windows.

Every run of ``min_words`` words is a window, named by a 64-bit hash. Windows are dealt into
groups by the few words in them that hash least. Neighbouring windows mostly share those, so
a document meets few groups, and gets few answers, however large the corpus is. Where many
windows share them, their own hashes split them further, so that a group fits a task's
memory. A hash that a group holds twice is a passage that repeats. The words of all such
windows go; those that touch or overlap in a document make one removed span, which as a
whole may occur nowhere else.

Two different sequences share a hash with probability 2**-64 for each pair of windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import repeats
from churnlens.llm.words import least_runs, run_hashes, slices, utf8, word_hashes

_MARK = 4  # words that decide a window's group
_CELLS = 4096  # classes of marks that are weighed for the plan
_GROUPS = 256  # groups at least: as many as a document meets, so that more of them mean no more answers
_SLICE = 4_000_000  # bytes of text that a task packs at a time
_KEY, _TEXT = "_row_key", "_row_text"


def _windows(texts: list[str | None], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text: class of the mark, and hash, of every window."""
    for text in texts:
        words = word_hashes(utf8(text))
        yield (least_runs(words, min(_MARK, size), size) % np.uint64(_CELLS)).astype(np.int64), run_hashes(words, size)


def _weights(rows: DataFrame, size: int) -> np.ndarray:
    """Number of windows in each class of marks, over the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_CELLS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for cells, _ in _windows([text.as_py()], size):
                    total += np.bincount(cells, minlength=_CELLS)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["cell", "n"])

    out = np.zeros(_CELLS, np.int64)
    for row in rows.select(_TEXT).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():  # at most _CELLS rows
        out[row.cell] = row.n
    return out


def _plan(weights: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """First group of each class, and over how many groups its windows' hashes split it."""
    split = np.maximum(1, -(-weights // capacity))
    first, group, filled = np.zeros(_CELLS, np.int64), 0, 0
    for cell, (weight, n) in enumerate(zip(weights.tolist(), split.tolist(), strict=True)):
        if filled and (n > 1 or filled + weight > capacity):
            group, filled = group + 1, 0
        first[cell] = group
        if n > 1:
            group += n
        else:
            filled += weight
    return first, split


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 35, group_windows: int = 2_000_000, keep_spacing: bool = False) -> DataFrame:
    """Cut every word that lies in a ``min_words``-word sequence found elsewhere, too.

    "Elsewhere" is any other start, in the same text or another; all occurrences go, and
    windows are judged on the input. Returns the columns of ``docs`` with ``text_col``
    holding the kept words joined by one space (``keep_spacing``: with the white space that
    followed each kept word), plus ``n_words``, ``n_removed`` and ``removed_spans``, the
    runs of removed words as word positions (start, end). Columns of those names are replaced.

    NULL texts have no words and stay NULL; texts under ``min_words`` words lose nothing;
    repeated rows repeat each other; ids may be NULL or repeat; an empty table gives none.
    """
    rows = docs.select(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias(_KEY), F.col(f"`{text_col}`").alias(_TEXT))
    weights = _weights(rows, min_words)
    first, split = _plan(weights, max(1, min(group_windows, int(weights.sum()) // _GROUPS)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            for part in slices([len(t) if (t := x.as_py()) else 1 for x in texts], _SLICE):
                found = list(_windows(texts[part].to_pylist(), min_words))
                cells, labels = (np.concatenate([x[k] for x in found]) for k in (0, 1))
                ids = np.repeat(keys[part], [len(x[1]) for x in found])
                parts = first[cells] + (labels % split[cells].astype(np.uint64)).astype(np.int64)
                if len(ids):
                    yield repeats.packed_batch(list(repeats.pack(ids, labels, parts, within=True)))

    found = repeats.dealt(rows.mapInArrow(pack, repeats.PACKED), int(weights.sum()) // group_windows).groupBy("part").applyInArrow(repeats.settle(within=True), repeats.FOUND)
    found = found.groupBy(F.col("id").alias("_found_key")).agg(F.collect_list("hashes").alias("_found"))

    names = [c for c in docs.columns if c not in ("n_words", "n_removed", "removed_spans")]
    kept = docs.select(*(F.col(f"`{c}`") for c in names)).withColumn(_KEY, F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")))
    joined = kept.join(found, F.col(_KEY) == F.col("_found_key"), "left").drop(_KEY, "_found_key")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != _KEY), "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts, total, removed, spans = [], [], [], []
            for text, hashes in zip(batch.column(text_col), batch.column("_found"), strict=True):
                text, hashes = text.as_py(), hashes.as_py()
                out, n, gone, passages = _cut(text, hashes, min_words, keep_spacing)
                texts.append(out)
                total.append(n)
                removed.append(gone)
                spans.append(passages)
            columns = [pa.array(texts, batch.column(c).type) if c == text_col else batch.column(c) for c in names]
            yield pa.record_batch([*columns, pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, kinds)], names=[*names, "n_words", "n_removed", "removed_spans"])

    return joined.mapInArrow(cut, schema)


def _cut(text: str | None, found: list[bytes] | None, size: int, keep_spacing: bool) -> tuple[str | None, int, int, list[dict]]:
    """The text without its repeated words, its words, how many went, and the removed spans."""
    if text is None:
        return None, 0, 0, []
    data = utf8(text)
    words = data.split()
    if not found:
        return (text if keep_spacing else b" ".join(words).decode("utf-8", "surrogatepass")), len(words), 0, []
    hit = np.isin(run_hashes(word_hashes(data), size), np.frombuffer(b"".join(found), np.uint64))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(hit), 1)
    np.subtract.at(edges, np.flatnonzero(hit) + size, 1)
    covered = np.cumsum(edges[:-1]) > 0
    turns = np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))
    passages = [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)]
    if keep_spacing:
        out = _spaced(data, covered)
    else:
        out = b" ".join(w for w, gone in zip(words, covered.tolist(), strict=True) if not gone)
    return out.decode("utf-8", "surrogatepass"), len(words), int(covered.sum()), passages


def _spaced(data: bytes, covered: np.ndarray) -> bytes:
    """The bytes of the words that stay, each with the white space behind it."""
    raw = np.frombuffer(data, np.uint8)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    start = ~space & np.concatenate(([True], space[:-1]))
    word = np.cumsum(start) - 1  # white space before the first word belongs to none
    return raw[(word < 0) | ~covered[np.maximum(word, 0)]].tobytes()


def kept_digest(docs: DataFrame) -> DataFrame:
    """Per document: its words, how many repeats cost it, and the SHA-256 of what is left."""
    return remove_repeats(docs.select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
