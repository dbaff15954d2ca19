"""Words of a text and 64-bit hashes of them and of their runs, computed in whole arrays.

A word is a maximal run of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), taken from the text's UTF-8 bytes. Hashes
depend on the bytes alone, so every task and every run gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_MULTIPLIER, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_KEPT = 1 << 16  # longer texts must not leave larger tables behind
_tables = {_MULTIPLIER: _powers(_MULTIPLIER, _KEPT), _INVERSE: _powers(_INVERSE, _KEPT)}


def _first_powers(base: int, n: int) -> np.ndarray:
    return _tables[base][:n] if n <= _KEPT else _powers(base, n)


def word_hashes(data: bytes) -> np.ndarray:
    """The hash of each word of the UTF-8 text ``data``, in order."""
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    space = _SPACE[raw]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64)
    codes = _CODE[raw]
    codes[space] = 0
    codes *= _first_powers(_MULTIPLIER, len(raw))
    return mix(np.add.reduceat(codes, starts) * _first_powers(_INVERSE, len(raw))[starts])


def least_runs(words: np.ndarray, run: int, size: int) -> np.ndarray:
    """For every ``size`` consecutive words, the least hash of ``run`` consecutive words among them."""
    found, wide, span = run_hashes(words, run), 1, size - run + 1
    while 2 * wide <= span:
        found, wide = np.minimum(found[:-wide], found[wide:]), 2 * wide
    return np.minimum(found[: len(found) - (span - wide)], found[span - wide :])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words; none if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factors = _powers(_MULTIPLIER, size)
    if size <= 8:
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += words[k : k + n] * factors[k]
        return mix(total)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _first_powers(_MULTIPLIER, len(words)), dtype=np.uint64)))
    return mix((sums[size:] - sums[:-size]) * _first_powers(_INVERSE, len(words))[:n])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingle hashes, ascending; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    if len(words) < size:
        return mix(run_hashes(words, len(words)) + np.uint64(len(words)))
    found = np.sort(run_hashes(words, size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))]


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for NULL."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def slices(weights: list[int], limit: int) -> Iterator[slice]:
    """Cut a batch into consecutive slices of about ``limit`` total weight, at least one row each."""
    start = total = 0
    for i, weight in enumerate(weights):
        if i > start and total + weight > limit:
            yield slice(start, i)
            start, total = i, 0
        total += weight
    if start < len(weights):
        yield slice(start, len(weights))
