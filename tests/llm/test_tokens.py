"""Token counts and packing against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import encoding, packing, token_counts
from churnlens.llm.encoding import Encoder

COUNTED, PACKED = "byte_bpe_50k.json", "word_bpe_49k.json"


def made_texts():
    """Made-up texts with odd spacing, special strings, symbols, other scripts, one endless word."""
    rng = random.Random(8)
    words = ["the", "don't", "we'll", "Été", "naïve,", "42", "3.14", "“so”", "日本語", "é", "ß", "a-b", "...", "<|endoftext|>", "x" * 40, "İ", "ΣΑΣ", "🙂🙃"]
    gaps = [" "] * 12 + ["  ", "\n", "\n\n", "\t", " \n ", " ", "\x1c", "   "]
    out = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(1, 400))) for _ in range(60)]
    out += ["".join(rng.choice([w for w in words if "<" not in w]) + rng.choice(gaps[:-2]) for _ in range(3000)), "ab" * 5000, " " * 3000 + "end", "word " * 4000]
    return [*out, None, "", " ", "\n\n"]


@pytest.mark.parametrize("tokenizer", [COUNTED, PACKED])
def test_counts_match_the_library_for_any_chunk(spark, tokenizer):
    texts = made_texts()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenizer))
    want = {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    for chunk, overlap in ((1 << 16, 512), (700, 20)):
        got = token_counts.token_counts(df, tokenizer, 100, chunk=chunk, overlap=overlap).collect()
        assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
        assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_remembered_words_give_the_library_ids():
    for path in (COUNTED, PACKED):
        own, whole = Encoder(path), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], path))
        for text in made_texts():
            assert np.frombuffer(own.ids(text or ""), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_words_in_use_are_remembered_and_others_forgotten(monkeypatch):
    monkeypatch.setattr(encoding, "_KEEP", 3)
    own = Encoder(PACKED)
    want = own.ids("common")
    for n in range(40):
        own.ids(f"common {'rare' * (n + 1)}")
    assert len(own.known) + len(own.known.older) <= 2 * (3 + 2)
    own.known.encode = None  # the word must be found without it
    assert own.ids("common") == want


def test_pieces_make_up_every_document(spark):
    texts = made_texts()
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], PACKED))
    rows = packing.pack(df, PACKED, 2, length=256, max_segments=6).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(docs[i], key=lambda r: r.start)
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1].tolist()]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2] and pieces[0].doc_tokens == len(ids)
    padding = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        total = sum(p.length for p in pieces)
        assert [p.offset for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1].tolist()]
        assert total <= 256 and len(pieces) <= 6
        padding += 0 if total & (total - 1) == 0 else 256 - total
    assert padding <= 0.05 * sum(r.length for r in rows)


def test_loss_limit_counts_only_answers(spark):
    df = spark.createDataFrame([(i, "answer words here " * (i % 7), "a longer question comes first " * (i % 5)) for i in range(80)], "doc_id long, text string, prompt string")
    rows = packing.pack(df, PACKED, 2, prompt_col="prompt", length=128, max_loss=60).collect()
    loss = defaultdict(int)
    for r in rows:
        loss[r.sequence_id] += r.loss_tokens
    assert max(loss.values()) <= 60
    assert sum(loss.values()) == sum(3 * (i % 7) + 1 for i in range(80))
    assert packing.pack(df.limit(0), PACKED, 2).count() == token_counts.token_counts(df.limit(0), COUNTED, 1).count() == 0
