"""Benchmark items in documents against an alignment with every place."""

from __future__ import annotations

import random

from churnlens.llm.decontamination import contaminated, pieces, plain, without_items


def fewest_edits(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_finds_items_within_the_edit_budget(spark):
    rng = random.Random(11)
    say = lambda n: " ".join(rng.choice(["the", "and", "inter", "ation", "über", "on"]) + rng.choice(["", "ly", "ing", "ed"]) for _ in range(n))
    items = [(i, say(rng.randrange(15, 40))) for i in range(12)] + [(20, None), (21, ""), (22, "tiny"), (23, "a dozen chars")]
    docs = [(0, None), (1, ""), (2, "tiny"), (3, items[0][1].upper().replace(" ", " \n ")), (4, "so: A  dozen\tchars!")]
    for k in range(60):
        text = list(items[k % 12][1])
        for _ in range(k // 6):
            at, what = rng.randrange(len(text)), rng.randrange(3)
            text[at : at + (what != 0)] = [] if what == 1 else ["z"]
        docs.append((10 + k, say(k % 9) + " " + "".join(text) + " " + say(k % 5)))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {(r.doc_id, r.item_id): r.edits for r in contaminated(df, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {}
    for d, text in docs:
        for i, item in items:
            item, share = plain(item), int(len(plain(item)) * 0.05)
            if len(item) >= 12 and text and (edits := fewest_edits(item, plain(text))) <= min(share, (len(item) - 12) // 12):
                want[d, i] = edits
    assert got == want and len(want) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text that is long enough")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text that is long enough")], "item_id long, text string")
    assert contaminated(docs, items).count() == 1
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0
    assert without_items(docs, items).count() == 0
    assert without_items(docs.limit(0), items).count() == 0
    assert without_items(docs, items.limit(0)).count() == 1


def test_rows_are_judged_one_by_one_and_parts_of_items_are_found(spark):
    item = " ".join(f"word{i:03}" for i in range(60))
    left = " ".join(item.split()[:20])  # what is left after most of it was cut
    rows = [(None, f"so {item.upper()} it goes"), (None, "clean"), (7, f"{left} and on"), (7, "clean, too"), (7, " ".join(item.split()[3:9])), (8, None), (9, "")] * 2
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string").repartition(3)
    got = without_items(docs, spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"))
    assert sorted(map(str, got.collect())) == sorted(str(r) for r in docs.collect() if r.text in ("clean", "clean, too", None, "", rows[4][1]))


def test_pieces_reach_the_end():
    assert pieces("abcdefghij", 4) == ["abcd", "bcde", "cdef", "defg", "efgh", "fghi", "ghij"]
    assert pieces(" A\n b ", 96) == ["a b"] and pieces(None, 5) == [""]
    text = "".join(map(chr, range(0x4E00, 0x4E00 + 200)))
    assert all(any(p in text[at : at + 12] for p in pieces(text, 10)) for at in range(189))
