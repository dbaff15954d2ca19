"""Find benchmark items inside documents, small edits included.

An item of m characters that appears with at most k edits leaves at least
m - q + 1 - k*q of its q-grams intact, all within k diagonals of each other. So shared
q-grams are counted in overlapping bands of diagonals, bands below that number are
dropped, and what stays is verified by an alignment inside the band.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.words import mix

U8 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BITS = 20
_BLOCK = 4_000_000  # characters of benchmark text that a pass over the documents looks for


def plain(text: str | None) -> str:
    """Lower case, one space for any white space."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(U8)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """A hash of every run of ``q`` characters, from runs of powers of two."""
    if len(codes) < q:
        return np.zeros(0, U8)
    out, done, run, size, n = None, 0, codes + U8(1), 1, len(codes) - q + 1
    power = _BASE
    while True:
        if q & size:
            out = run[:n].copy() if out is None else out * U8(power) + run[done : done + n]
            done += size
        if 2 * size > q:
            return mix(out)
        run = run[:-size] * U8(power) + run[size:]
        power, size = power * power % 2**64, 2 * size


@dataclass(frozen=True)
class Index:
    """The q-grams of a block of benchmark items."""

    ids: list
    texts: list[str]
    edits: np.ndarray  # allowed for each item
    least: np.ndarray  # q-grams that must be left
    grams: np.ndarray  # sorted hashes, with item and position of each
    item: np.ndarray
    place: np.ndarray
    q: int

    @staticmethod
    def build(ids: list, texts: list[str | None], q: int, share: float) -> Index:
        kept = [(i, t) for i, t in zip(ids, map(plain, texts), strict=True) if len(t) >= q]
        sizes = np.array([len(t) for _, t in kept], np.int64)
        edits = np.minimum((sizes * share).astype(np.int64), (sizes - q) // q)
        found = [_grams(_codes(t), q) for _, t in kept]
        grams = np.concatenate([np.zeros(0, U8), *found])
        order = np.argsort(grams, kind="stable")
        item = np.repeat(np.arange(len(kept)), [len(g) for g in found])
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in found)])
        return Index([i for i, _ in kept], [t for _, t in kept], edits, sizes - q + 1 - edits * q, grams[order], item[order], place[order], q)

    @functools.cached_property
    def filter(self) -> np.ndarray:
        out = np.zeros(1 << _BITS, bool)
        out[self.grams >> U8(64 - _BITS)] = True
        return out

    def matches(self, text: str) -> list[tuple[int, int, int]]:
        """Item, start in the plain text and edits of each item found, at its best place."""
        grams = _grams(_codes(text), self.q)
        at = np.flatnonzero(self.filter[grams >> U8(64 - _BITS)])
        low, high = (np.searchsorted(self.grams, grams[at], side) for side in ("left", "right"))
        size = high - low
        if not size.any():
            return []
        entry = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        item, diagonal = self.item[entry], np.repeat(at, size) - self.place[entry]
        band = diagonal // (self.edits[item] + 1)
        keys, count = np.unique(np.stack((np.tile(item, 2), np.concatenate((band, band - 1)))), axis=1, return_counts=True)
        best: dict[int, tuple[int, int]] = {}
        for i, b in keys[:, count >= np.maximum(1, self.least[keys[0]])].T.tolist():
            k = int(self.edits[i])
            first = b * (k + 1) - k  # a path that starts in the band strays at most k from it
            from_ = max(0, first)
            found = align(self.texts[i], text[from_ : max(0, first + 4 * k + 2 + len(self.texts[i]))], first - from_, 4 * k + 2, k)
            if found and (found[0], from_ + found[1]) < best.get(i, (k + 1, 0)):
                best[i] = (found[0], from_ + found[1])
        return [(i, start, edits) for i, (edits, start) in best.items()]


@functools.lru_cache(maxsize=256)  # copies of a document ask the same
def align(item: str, region: str, first: int, width: int, most: int) -> tuple[int, int] | None:
    """Fewest edits that make ``item`` out of a part of ``region``, and where that part ends less the item's length.

    Only ``width`` diagonals from ``first`` on are filled. None if it takes over ``most``.
    """
    start = region.find(item)
    if start >= 0:
        return 0, start
    codes = np.full(len(item) + width + max(0, -first), -1, np.int64)
    text = _codes(region).astype(np.int64)[max(0, first) :]
    shift = max(0, -first)
    text = text[: len(codes) - shift]
    codes[shift : shift + len(text)] = text
    steps, row = np.arange(width), np.zeros(width, np.int64)
    for i, c in enumerate(_codes(item).astype(np.int64)):
        new = row + (codes[i : i + width] != c)
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > most:
            return None
    return int(row.min()), max(0, first + int(row.argmin()))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", q: int = 12, edit_share: float = 0.05) -> DataFrame:
    """A row for each document and benchmark item found in it: ``id_col``, ``item_col``, ``start``, ``edits``.

    Both texts are compared in lower case with white space folded; ``start`` counts characters
    of that form. Up to ``edit_share`` of an item's characters may be edited. Items under
    ``q`` characters, NULL and empty texts match nothing. Equal items each get their row, and
    so do repeated documents. A benchmark too large for one block is looked for in several.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    out = None
    for index, kind in _indexes(benchmark, item_col, item_text_col, q, edit_share):
        kinds = f"`{id_col}` {rows.schema[0].dataType.simpleString()}, `{item_col}` {benchmark.schema[item_col].dataType.simpleString()}, start long, edits long"
        found = rows.mapInArrow(_search(index, kind, [id_col, item_col, "start", "edits"]), kinds)
        out = found if out is None else out.unionByName(found)
    return out


def pieces(text: str | None, size: int) -> list[str]:
    """Parts of ``size`` characters, each a quarter further on, and the last one at the end; the whole of a shorter text."""
    text = plain(text)
    last = max(0, len(text) - size)
    return [text[at : at + size] for at in (*range(0, last, max(1, size // 4)), last)]


def without_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_text_col: str = "text", piece: int = 96, q: int = 12, edit_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item and no large part of one.

    An item is looked for as by ``contaminated``, but in pieces of ``piece`` characters, so it
    is still found where other steps have cut some of it away. Each row is judged by its own text, so NULL and repeated ids make no difference. NULL and
    empty texts stay, and so does everything if the benchmark is empty.
    """
    for index, _ in _indexes(benchmark, item_text_col, item_text_col, q, edit_share, piece):
        clean = F.arrow_udf(lambda texts, index=index: pa.array([not (x.as_py() and index.matches(plain(x.as_py()))) for x in texts], pa.bool_()), "boolean")
        docs = docs.where(clean(F.col(f"`{text_col}`")))
    return docs


def _indexes(benchmark: DataFrame, item_col: str, text_col: str, q: int, edit_share: float, piece: int | None = None) -> Iterator[tuple[Index, pa.DataType]]:
    """Blocks of the benchmark of bounded size, whole items or pieces, and the type of the ids."""
    items = benchmark.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{text_col}`").alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        ids, texts = part["item"].to_pylist(), part["text"].to_pylist()
        if piece:
            texts = sorted({p for text in texts for p in pieces(text, piece)})
            ids = texts
        yield Index.build(ids, texts, q, edit_share), part.schema.field("item").type


def _search(index: Index, kind: pa.DataType, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(n, *hit) for n, text in enumerate(batch.column(1)) if text.as_py() for hit in index.matches(plain(text.as_py()))]
            columns = list(zip(*found, strict=True)) or [()] * 4
            yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array([index.ids[i] for i in columns[1]], kind), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int64())], names=names)

    return run
