"""Pack examples into training sequences under several limits at once.

Every sequence holds at most ``length`` tokens, ``max_segments`` pieces and ``max_loss``
tokens that bear loss. Examples and what is left of a sequence are vectors of these three;
the example whose vector has the largest dot product with the free room goes in next, so
long examples meet roomy sequences and many short ones share what is left. When no whole
example fits, one is cut to fill the rest exactly.

Each task packs the rows it reads: nothing is shuffled, a lost task is redone alone. What
is left at a task's end goes into sequences whose lengths are powers of two, unpadded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.encoding import encoder

_POOL = 2048  # examples that wait for a place at a time
_COLUMNS = "start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"


class Packer:
    """Sequences for one task's examples; ``emit`` gets (example, start, length, sequence, offset)."""

    def __init__(self, length: int, max_segments: int, max_loss: int) -> None:
        self.length, self.max_segments, self.max_loss = length, max_segments, max_loss
        self.keys: list[int] = []
        self.new: list[tuple[int, int, int]] = []
        self.left = np.zeros((3, 0), np.int64)  # next token, end, first token with loss
        self.total = 0
        self.sequence = 0

    def add(self, key: int, size: int, prompt: int) -> None:
        self.keys.append(key)
        self.new.append((0, size, prompt))
        self.total += size

    def waiting(self) -> int:
        return len(self.keys)

    def tokens(self) -> int:
        return self.total

    def fill(self, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        """One sequence of up to ``length`` tokens."""
        if self.new:
            self.left = np.concatenate((self.left, np.array(self.new, np.int64).T), 1)
            self.new = []
        starts, ends, losses = self.left
        size, bearing = ends - starts, ends - np.maximum(starts, losses).clip(None, ends)
        tokens, segments, loss, offset = length, self.max_segments, self.max_loss, 0
        open_ = np.ones(len(size), bool)
        while tokens and segments and open_.any():
            fits = open_ & (size <= tokens) & (bearing <= loss)
            # Every example is one segment, so that part of the dot product is the same for all.
            product = size * (tokens / self.length**2) + bearing * (loss / self.max_loss**2)
            k = int(np.where(fits if fits.any() else open_, product, -1.0).argmax())
            start, end, first = self.left[:, k].tolist()
            stop = min(end, start + tokens, max(start, first) + loss)
            open_[k] = False
            if stop == start:
                continue  # only tokens with loss are left of it, and no room for them
            yield self.keys[k], start, stop - start, self.sequence, offset
            tokens, segments, loss = tokens - (stop - start), segments - 1, loss - max(0, stop - max(start, first))
            offset += stop - start
            self.left[0, k] = stop
        self.total -= offset
        self.sequence += 1
        stay = self.left[0] < self.left[1]
        self.keys = [key for key, s in zip(self.keys, stay.tolist(), strict=True) if s]
        self.left = self.left[:, stay]


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None, length: int = 4096, max_segments: int = 128, max_loss: int | None = None) -> DataFrame:
    """Pieces of the examples' token ids and their places in sequences.

    An example is its prompt's ids (no loss; none without ``prompt_col``), its text's ids and
    ``end_id``. Returns per piece: ``id_col``, ``start`` in the example, ``length``, ``ids``
    (little-endian unsigned 32-bit), ``loss_tokens``, ``doc_tokens`` of the whole example,
    ``sequence_id`` and ``offset`` in the sequence. Every id lies in exactly one piece.
    NULL and empty texts are just ``end_id``; ids may be NULL or repeat.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    if max_segments < 1 or max_loss is not None and max_loss < 1:
        raise ValueError("a sequence needs room for a segment and for a token with loss")
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"), F.col(f"`{prompt_col}`") if prompt_col else F.lit(None).cast("string").alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packer = encoder(tokenizer), Packer(length, max_segments, length if max_loss is None else max_loss)
        first = TaskContext.get().partitionId() << 40
        held: dict[int, tuple] = {}
        kind, n, out = None, 0, []

        def place(size: int) -> None:
            for key, start, taken, sequence, offset in packer.fill(size):
                name, ids, prompt = held[key]
                out.append((name, start, taken, ids[4 * start : 4 * (start + taken)], taken - max(0, min(prompt, start + taken) - start), len(ids) // 4, first + sequence, offset))
                if 4 * (start + taken) == len(ids):
                    del held[key]

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out, strict=True)) or [()] * 8
            types = [kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            found = pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[id_col, *(x.split()[0] for x in _COLUMNS.split(", "))])
            out.clear()
            return found

        for rows in batches:
            kind = rows.schema[0].type
            for name, text, prompt in zip(*rows.columns, strict=True):
                ahead = own.ids(prompt.as_py() or "")
                ids = ahead + own.ids(text.as_py() or "") + end_id.to_bytes(4, "little")
                held[n] = (name.as_py(), ids, len(ahead) // 4)
                packer.add(n, len(ids) // 4, len(ahead) // 4)
                n += 1
                while packer.waiting() >= _POOL and packer.tokens() >= 2 * length or packer.tokens() >= _POOL * length:
                    place(length)
                if len(out) >= 2000:
                    yield batch()
        while left := packer.tokens():
            place(min(length, 1 << (left.bit_length() - 1)))
            if len(out) >= 2000:
                yield batch()
        if out:
            yield batch()

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {_COLUMNS}")
