"""Token counts of documents of any length, encoded in overlapping chunks.

A long text is cut into chunks that overlap. Where two chunks meet, the count is spliced
at a boundary both of them have: a place beside white space from which on their tokens
agree to the end of the overlap. If they never agree, the overlap is doubled, in the end
up to the whole text, so no count is ever guessed. Memory follows the chunk, not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.encoding import Encoder, encoder

_AGREE = 4  # boundaries in a row that both chunks must have


def _blocks(own: Encoder, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets at which tokens or groups of tokens start, and how many tokens start there."""
    units = own.units(text) if own.spaced else None
    if units is None:
        at = np.array([start for start, _ in own.tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)
        return np.unique(at, return_counts=True)
    sizes = np.array([len(u) for u in units], np.int64)
    return np.cumsum(sizes) - sizes, np.array([len(ids) // 4 for ids in own.each(units)], np.int64)


def _splice(text: str, left: tuple, right: tuple, start: int, spaced: bool) -> int | None:
    """The first offset of ``text`` from which on both chunks agree up to the left one's end.

    It stands before white space, or behind it where tokens leave white space out. The left chunk's last block may be cut short, so it has no say.
    """
    (a, n), (b, m) = left, right
    a, n, b = a[:-1], n[:-1], b + start
    lo, hi = np.searchsorted(a, start, "right"), np.searchsorted(b, a[-1], "right") if len(a) else 0
    x, nx, y, ny = a[lo:], n[lo:], b[:hi], m[:hi]
    size = min(len(x), len(y))
    if not size:
        return None
    same = (x[len(x) - size :] == y[len(y) - size :]) & (nx[len(nx) - size :] == ny[len(ny) - size :])
    wrong = np.flatnonzero(~same)
    agreed = x[len(x) - size :][wrong[-1] + 1 if len(wrong) else 0 :]
    agreed = agreed[: max(0, len(agreed) - _AGREE + 1)]
    return next((int(p) for p in agreed if text[p if spaced else p - 1].isspace()), None)


def count(own: Encoder, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time."""
    if len(text) <= chunk:
        return len(own.ids(text)) // 4
    total, begin, end = 0, 0, chunk
    left, base = _blocks(own, text[:chunk]), 0
    while end < len(text):
        width = overlap
        while True:
            start = max(base, end - width)
            stop = min(len(text), end + chunk)
            right = _blocks(own, text[start:stop])
            at = _splice(text, (left[0] + base, left[1]), right, start, own.spaced) if start > base else None
            if at is not None:
                total += int(left[1][(left[0] + base >= begin) & (left[0] + base < at)].sum())
                begin = at
                break
            if start == base:  # the overlap reaches the chunk's start: encode both as one
                break
            width *= 2
        left, base, end = right, start, stop
    return total + int(left[1][left[0] + base >= begin].sum())


def token_counts(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id", text_col: str = "text", chunk: int = 1 << 16, overlap: int = 512) -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    ``tokenizer`` is a file of the tokenizers library, a bare name being looked up in
    ``TOKENIZER_DIR``. Strings of special tokens inside a text count as the library takes
    them. NULL and empty texts have no bytes and no tokens; ids may be NULL or repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        for batch in batches:
            sizes, counts = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sizes.append(len(text.encode("utf-8", "surrogatepass")))
                counts.append(count(own, text, chunk, overlap))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], names=[id_col, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
