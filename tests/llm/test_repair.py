"""Repair of conversations against a search over all lists of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from churnlens.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, copy int, cost string"
SOUND = re.compile(r"(s?(ua)+)?")


def made_rows(seed, talks=250):
    """Made-up damaged conversations: odd roles, blanks, copies, cut texts, gaps, NULLs."""
    rng = random.Random(seed)
    rows = []
    for talk in range(talks):
        for turn in range(rng.randrange(8)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice(["Yes.", "No!", "So?", "cut", "cut off ", "", " \n", "Ends. \n", "a.b", None, f"Turn {turn}."])
            rows += [(talk, rng.choice([turn, 2 * turn, None]), role, text, 1, "x")] * rng.choice([1, 1, 1, 2])
    return rows


def brute(rows):
    """Cheapest first, then by letters: the first sound end of a search over all edits."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    seen, faults = set(), []
    for _, _, role, text, *_ in rows:
        role, text = role or "", text or ""
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, initials, lines = heapq.heappop(heap)
        if at == len(rows) and SOUND.fullmatch(initials):
            break
        # Only the last initial matters for what may follow.
        if (at, initials[-1:]) in done:
            continue
        done.add((at, initials[-1:]))
        ways = [("I", i, f"{role}:", 3, 0) for i, role in (("u", "user"), ("a", "assistant"))]
        if at < len(rows):
            role, text, extra = rows[at][2] or "", rows[at][3] or "", 3 * (faults[at] == "truncated")
            ways.append(("D", "", None, 4, 1))
            if faults[at] not in ("blank", "duplicate"):
                ways.append(("K", role[:1] or "?", f"{role}:{text}", extra, 1))
                ways += [("R", i, f"{new}:{text}", 3 + extra, 1) for i, new in (("u", "user"), ("a", "assistant"))]
        for edit, initial, line, price, step in ways:
            now = initials + initial
            if re.fullmatch(r"(s?(ua)*u?)?", now):
                heapq.heappush(heap, (cost + price, audit + edit, at + step, now, lines if line is None else (*lines, line)))
    turns = [r[1] for r in rows if r[1] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    pairs = sum((a[2] or "")[:1] + (b[2] or "")[:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), pairs, cost, audit, digest, lines


@pytest.mark.parametrize("block", [1, repair._BLOCK])
def test_matches_a_search_over_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "_BLOCK", block)  # 1: the steps leave the task row by row
    rows = made_rows(block % 97)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    talks = defaultdict(list)
    for row in rows:
        talks[row[0]].append(row)
    want = {talk: brute(own) for talk, own in talks.items()}
    found = repair.repairs(turns)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {talk: x[:-1] for talk, x in want.items()}
    lines = defaultdict(list)
    for r in sorted(repair.repaired_turns(turns, found).collect()):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert {talk: tuple(own) for talk, own in lines.items()} == {talk: x[-1] for talk, x in want.items() if x[-1]}


def test_null_ids_long_texts_and_empty_tables(spark):
    long = "word " * 300_000 + "end."
    turns = spark.createDataFrame([(None, 1, "user", long, 1, ""), (None, 2, "assistant", "Fine.", 1, ""), (2**60 + 1, None, "user", "Hm", 1, "")], SCHEMA)
    got = {r.conv_id: r for r in repair.repairs(turns).collect()}
    assert got[None].audit == "KK" and got[None].cost == 0
    assert got[None].repaired_sha256 == hashlib.sha256(f"user:{long}\nassistant:Fine.".encode()).hexdigest()
    assert (got[2**60 + 1].audit, got[2**60 + 1].cost, got[2**60 + 1].truncated) == ("D", 4, 1)
    assert repair.repairs(turns.limit(0)).count() == 0
