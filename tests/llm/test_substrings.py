"""Repeated passages against a direct count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from churnlens.llm import substrings


def brute(texts, size):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def made_texts():
    """Made-up texts: shared passages, copies, one word over and over, odd white space, none at all."""
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("abcdefghij") + rng.choice("xyz") + str(rng.randrange(40)) for _ in range(n))
    passage, long = say(50), say(3000)
    texts = [say(80) + " " + passage + "\n" + say(10), passage, say(20) + "\t" + passage[:150], say(60), say(60), None, "", "  \n", "na " * 90, "é ü " * 50, long, long[3000:9000], say(34)]
    return texts + [texts[0], texts[3] + " end"] * 2


def test_matches_a_count_of_every_window(spark):
    texts = made_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)
    for capacity in (2_000_000, 50):  # 50: nearly every group is split
        got = {r.doc_id: r for r in substrings.remove_repeats(df, min_words=12, group_windows=capacity).collect()}
        for i, (n, gone, left) in enumerate(brute(texts, 12)):
            assert (got[i].n_words, got[i].n_removed, got[i].text or "") == (n, gone, left), i
            assert sum(s.end - s.start for s in got[i].removed_spans) == gone


def test_spacing_is_kept_on_request(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(1, f"one\n\n two {passage}\nthree"), (None, f"{passage} four"), (None, None)], "doc_id long, text string")
    got = sorted(r.text or "" for r in substrings.remove_repeats(df, min_words=12, keep_spacing=True).collect())
    assert got == ["", "four", "one\n\n two three"]


def test_digest_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a  b\tc"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.kept_sha256 for r in substrings.kept_digest(df).collect()}
    assert rows == {1: hashlib.sha256(b"a b c").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
    assert substrings.kept_digest(df.limit(0)).count() == 0
