"""Classes of similar documents against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np

from churnlens.llm import jaccard
from churnlens.llm.components import components


def brute(rows, size=5, percent=80):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return {(key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows)}


def made_rows():
    """Made-up texts: copies, copies with edits, chains of edits, a line that most have, short ones."""
    rng = random.Random(3)
    say = lambda n: [f"{rng.choice('abcdefgh')}{rng.randrange(300)}" for _ in range(n)]
    common, rows = say(30), []
    for size in (20, 60, 200):
        base = say(size) + common
        for k in range(25):
            w = list(base)
            for _ in range(k % 5):
                w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(w).upper() if k == 3 else " ".join(w))
        for _ in range(12):  # each a little further from the first
            base = base[:-2] + say(2) if rng.random() < 0.5 else base[3:]
            rows.append("\t".join(base))
    rows += [" ".join(say(25) + common) for _ in range(30)] + [" ".join(common + [x]) for x in say(30)]
    rows += [None, "", " \n", "one two", "one  TWO", "one two three", "a b c d e", "a b c d e", "x " * 400, "é É ü ö ß ñ", "é é ü ö ß ñ"]
    return [(i * 7 % 1009, text) for i, text in enumerate(rows)]


def test_matches_every_pair(spark, monkeypatch):
    rows = made_rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n string, set_key int").repartition(4)
    for limit in (jaccard._GROUP, 900):  # 900: groups are cut and must still meet
        monkeypatch.setattr(jaccard, "_GROUP", limit)
        assert {tuple(r) for r in jaccard.similar_classes(df).collect()} == brute(rows)


def test_empty_tables_and_null_ids(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_classes(df).collect()), key=str)
    assert got == [(4, 2, 4), (None, 0, None), (None, 2, 4)]
    assert jaccard.similar_classes(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 139)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)} | {200: 100}


def test_only_sets_that_can_have_a_partner_are_dealt_out_whole(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(200)) for _ in range(300)]
    texts.append(texts[0].replace(" ", " new ", 1))  # all made up; the last is like the first
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2)
    sizes = jaccard._sets(df, 5).drop("id")
    marks, tokens = jaccard._possible(jaccard._found(df, 5, 1), sizes, 80, 1 << 16)
    keys = [jaccard._key(jaccard._set(texts[k], 5)) % (1 << 16) for k in (0, 300)]
    assert all(int(marks[k // 64]) >> k % 64 & 1 for k in keys)
    assert tokens < 5 * 200  # of 60,000


def test_one_rare_token_in_common_does_not_open_groups(spark):
    sets = [range(100), [*range(90), *range(200, 210)], [15, *range(1000, 1099)]]  # the first two are alike
    rows = [(bytearray(np.array(x, np.uint64).tobytes()), 100, 100, g, g, True) for g, x in enumerate(sets)]
    grouped = spark.createDataFrame(rows, "tokens binary, n long, r long, g long, side long, linked boolean")
    assert [tuple(r) for r in jaccard._pairs(grouped, 80).collect()] == [(0, 1)]
