"""Token ids of texts from a public tokenizer file, each distinct word encoded once.

Loaded inside tasks. A word's ids are remembered, so running text costs a lookup a word;
those not met while a fixed number of others were are forgotten.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

_KEEP = 300_000  # words met before older ones are forgotten; a Python worker remembers up to twice as many
#: A white-space character goes with the word behind it; further ones before it stand alone.
_SPACED = re.compile(r"\s\S+|\S+|\s+(?=\s\S)|\s+")
#: Where a word ends and its punctuation starts.
_STOPS = [(re.compile(rf"{re.escape(c)}(?<=[^\W_]{re.escape(c)})"), f" {c}") for c in ".,"]
#: How byte-level vocabularies write the bytes that have no visible character.
_BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
_SEPARATORS = re.compile("[\x1c-\x1f]")  # white space to Python, not to the tokenizers


def tokenizer_path(path: str) -> str:
    """``path``, a bare file name being looked up in the folder ``TOKENIZER_DIR`` names."""
    return path if "/" in path else os.path.join(os.environ["TOKENIZER_DIR"], path)


class Encoder:
    """Ids of texts as ``tokenizers`` gives them, without added tokens at the ends.

    ``spaced``: the tokenizer keeps white space and never joins it to the text before it;
    otherwise white space only separates words.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = not self.tokenizer.encode(" ", add_special_tokens=False).ids == []
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.folds = ids("ÉA b") == ids("éa b")
        self.parts = not self.spaced and ids("ab.") == ids("ab") + ids(".")
        #: Latin words may skip the steps before the model, which leave them as they are.
        self.direct = self.parts and self.folds and all(ids(w) == self._model_ids(w) for w in ("ab", "été", "straße"))
        self.known = _Known(self._encoded, {})

    def units(self, text: str) -> list[str] | None:
        """Pieces whose ids do not depend on each other; None if that isn't certain."""
        if _SEPARATORS.search(text) or self.spaced and any(s in text for s in self.special):
            return None
        if self.folds and "Σ" not in text:  # its lower case depends on its place, but not to the tokenizers
            text = text.lower()
        if self.parts:
            for stop, apart in _STOPS:
                text = stop.sub(apart, text)
        return _SPACED.findall(text) if self.spaced else text.split()

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_BYTES))]

    def _encoded(self, word: str) -> bytes:
        if self.direct and word.isalpha() and word == word.lower() and (word.isascii() or max(word) < "\u0250" and unicodedata.is_normalized("NFC", word)):
            return _bytes(self._model_ids(word))
        return _bytes(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def each(self, units: list[str]) -> Iterator[bytes]:
        """The ids of every unit, in order."""
        if len(self.known) > _KEEP:
            self.known = _Known(self._encoded, self.known)
        return map(self.known.__getitem__, units)

    def ids(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        units = self.units(text)
        if units is None:
            return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return b"".join(self.each(units))


class _Known(dict[str, bytes]):
    """Ids of words; of a word not yet in it they are taken from an older such table, or found by ``encode``."""

    def __init__(self, encode: Callable[[str], bytes], older: dict[str, bytes]) -> None:
        self.encode, self.older = encode, dict(older)

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        self[word] = found = self.encode(word) if found is None else found
        return found


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
