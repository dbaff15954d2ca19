"""Cheapest repair of the turn structure of damaged conversations.

A sound conversation is an optional system turn and then pairs of user and assistant turns.
Rows are dealt out by conversation and sorted by turn, and a dynamic programme runs over them
as they stream by, whatever Arrow batch they come in. It keeps, for each of four states, the
cheapest edits that lead there, as a cost, a rank and the digest of the repaired text so far;
how it got there is four bytes a row, and those leave the task as rows of bounded size. A
second pass walks them backwards and spells out the edits. So a task never holds a whole
conversation, only its edits, one character a row.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3  # what edits and kept truncated turns cost
_SPACE = r"\x20\x09-\x0D"
_EDITS = "DKR"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # nothing said yet, or who spoke last
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KEEPS = {"s": {_START: _SYSTEM}, "u": {s: _USER for s in (_START, _SYSTEM, _ASSISTANT)}, "a": {_USER: _ASSISTANT}}
_HOPELESS = 7  # a state that costs this much more than another can't win: two inserts or one and a deletion catch up
_BLOCK = 1 << 18  # rows whose steps leave the task together
_SUMS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
_FAULTS = ("", "blank", "duplicate", "truncated")

#: Costs above the least and ranks of the edits so far, by state; None: out of reach.
State = tuple[tuple[int, int] | None, ...]
_BEGIN: State = ((0, 0), None, None, None)


@functools.cache
def _step(state: State, initial: str, fault: str) -> tuple[State, int, bytes, tuple]:
    """One row: the new state, what the least cost rises by, the way back, and what each state adds to the text.

    Of equally cheap edits the least in ASCII win. Two lists of edits that end with the same
    row and differ in state also differ in a character, so ranks settle their order.
    """
    best: dict[int, tuple] = {}
    for start, known in enumerate(state):
        if known is None:
            continue
        at, inserted = start, []
        for n in range(3):
            if n:
                at = _NEXT[at]
                inserted.append(_ROLES[at])
            ways = [("D", at, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault == "truncated" else 0
                ways.append(("R", _NEXT[at], REROLE + extra))
                if at in _KEEPS.get(initial, {}):
                    ways.append(("K", _KEEPS[initial][at], extra))
            for edit, end, cost in ways:
                way = (known[0] + n * INSERT + cost, known[1], "I" * n + edit, start, tuple(inserted))
                best[end] = min(best.get(end, way), way)
    least = min(way[0] for way in best.values())
    best = {end: way for end, way in best.items() if way[0] - least <= _HOPELESS}
    order = sorted(best, key=lambda end: best[end][1:3])
    new = tuple((best[s][0] - least, order.index(s)) if s in best else None for s in range(4))
    back = bytes(best[s][3] | (len(best[s][2]) - 1) << 2 | _EDITS.index(best[s][2][-1]) << 4 if s in best else 255 for s in range(4))
    said = tuple((s, best[s][3], best[s][4], best[s][2][-1], _ROLES.get(s)) for s in best)
    return new, least, back, said


def _end(state: State) -> tuple[int, int, int]:
    """Cost, last state and inserted turns of the cheapest way to end a conversation here."""
    missing = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
    cost, _, at = min((known[0] + missing[s] * INSERT, known[1], s) for s, known in enumerate(state) if known)
    return cost, at, missing[at]


class _Talk:
    """What is carried along of one conversation."""

    def __init__(self) -> None:
        self.state, self.cost, self.back, self.block = _BEGIN, 0, bytearray(), 0
        self.texts = {_START: hashlib.sha256()}
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        self.state, cost, back, said = _step(self.state, role[:1], fault)
        self.cost += cost
        self.back += back
        texts = {}
        for end, start, inserted, edit, new_role in said:
            lines = [f"{r}:" for r in inserted]
            if edit != "D":
                lines.append(f"{role if edit == 'K' else new_role}:{text}")
            texts[end] = _written(self.texts[start], start, lines)
        self.texts = texts

    def row(self, name: str, last: bool) -> tuple:
        """The steps since the last row, and after the last one the sums as well."""
        self.block, steps = self.block + 1, bytes(self.back)
        self.back.clear()
        if not last:
            return name, self.block, steps, None, *[0] * 6, None
        cost, at, missing = _end(self.state)
        lines, end = [], at
        for _ in range(missing):
            end = _NEXT[end]
            lines.append(f"{_ROLES[end]}:")
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        digest = _written(self.texts[at], at, lines).hexdigest()
        return name, self.block, steps, f"{at}{'I' * missing}", gaps, *(self.faults[f] for f in _FAULTS[1:]), self.illegal, self.cost + cost, digest


def _written(text: hashlib._Hash, state: int, lines: list[str]) -> hashlib._Hash:
    """The digest of a text with more lines; only at the start is there no line before them."""
    if not lines:
        return text
    text = text.copy()
    text.update((("" if state == _START else "\n") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
    return text


def _steps(block: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of up to ``block`` steps for each conversation, the last with its sums."""
    names = ["name", "block", "steps", "end", *(x.split()[0] for x in _SUMS.split(", ")), "repaired_sha256"]
    name = talk = None
    for batch in batches:
        out = []
        for own, has_turn, turn, role, text, fault in zip(*(batch[c].tolist() for c in ("name", "has_turn", "turn", "role", "text", "fault")), strict=True):
            if talk is None or own != name:
                if talk is not None:
                    out.append(talk.row(name, last=True))
                name, talk = own, _Talk()
            talk.add(turn if has_turn else None, role, text, fault)
            if len(talk.back) >= 4 * block:
                out.append(talk.row(name, last=False))
        yield pd.DataFrame(out, columns=names)
    if talk is not None:
        yield pd.DataFrame([talk.row(name, last=True)], columns=names)


def _spelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The edits of each conversation, from its steps with the last ones first."""
    names = [*(x.split()[0] for x in _SUMS.split(", ")), "repaired_sha256"]
    ways = [(b & 3, "I" * (b >> 2 & 3) + _EDITS[(b >> 4) % 3]) for b in range(256)]
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.end is not None:
                head, at, parts = row, int(row.end[0]), [row.end[1:]]
            edits = []
            for i in range(len(row.steps) - 4, -1, -4):
                at, edit = ways[row.steps[i + at]]
                edits.append(edit)
            parts.append("".join(reversed(edits)))
            if row.block == 1:
                out.append((row.name, "".join(reversed(parts)), *(getattr(head, n) for n in names)))
        yield pd.DataFrame(out, columns=["name", "audit", *names])


def repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: its faults, and the cheapest edits that make it sound.

    Rows are taken by turn, NULL turns first, equal ones by role, then text. Each counts under
    its first fault: ``blank`` (nothing but white space), ``duplicate`` (role and text seen
    earlier in the conversation), ``truncated`` (doesn't end with ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other.

    ``audit`` has a letter for each edit in order: Keep, Rerole to user or assistant, Delete,
    or Insert an empty turn. Blank and duplicate rows must go. Of equally cheap lists of edits
    the least in ASCII wins; ``cost`` is what it costs. ``repaired_sha256`` is the hex digest of
    the repaired conversation, one ``role:text`` line for each turn.

    A NULL role or text counts as empty; a NULL id names one conversation; texts may have any
    length; an empty table gives no rows.
    """
    c = lambda name: F.col(f"`{name}`")
    rows = turns.select(c(conv_col).cast("string").alias("name"), c(turn_col).cast("long").alias("turn"), F.coalesce(c(role_col), F.lit("")).alias("role"), F.coalesce(c(text_col), F.lit("")).alias("text"))
    copy = F.row_number().over(Window.partitionBy("name", "role", "text").orderBy("turn"))
    blank, whole = ~F.col("text").rlike(f"[^{_SPACE}]"), F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    fault = F.when(blank, "blank").when(F.col("copy") > 1, "duplicate").when(~whole, "truncated").otherwise("")
    rows = rows.withColumn("copy", copy).select("name", F.col("turn").isNotNull().alias("has_turn"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "copy", fault.alias("fault"))
    rows = rows.repartition("name").sortWithinPartitions("name", "has_turn", "turn", "role", "text", "copy")
    block = _BLOCK
    steps = rows.mapInPandas(lambda batches: _steps(block, batches), f"name string, block long, steps binary, end string, {_SUMS}, repaired_sha256 string")
    steps = steps.repartition("name").sortWithinPartitions("name", F.desc("block"))
    found = steps.mapInPandas(_spelled, f"name string, audit string, {_SUMS}, repaired_sha256 string")
    return found.select(F.col("name").cast(turns.schema[conv_col].dataType).alias(conv_col), *(x.split()[0] for x in _SUMS.split(", ")), "audit", "repaired_sha256")


def _applied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repaired turns from sorted rows, each conversation's edits before its turns."""
    state = place = at = 0
    audit = ""
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal state, place, at
            while audit[at : at + 1] == "I":
                state, place, at = _NEXT[state], place + 1, at + 1
                out.append((name, place, "I", _ROLES[state], ""))

        for name, edits, role, text in zip(*(batch[c].tolist() for c in ("name", "audit", "role", "text")), strict=True):
            if edits is not None:
                audit, state, place, at = edits, _START, 0, 0
            else:
                edit, at = audit[at], at + 1
                if edit != "D":
                    state = _KEEPS[role[:1]][state] if edit == "K" else _NEXT[state]
                    place += 1
                    out.append((name, place, edit, role if edit == "K" else _ROLES[state], text))
            insert()
        yield pd.DataFrame(out, columns=["name", "place", "edit", "role", "text"])


def repaired_turns(turns: DataFrame, found: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of the repaired conversations, ``place`` counting from 1 in each, with the edit that made them.

    ``found`` is what ``repairs`` gave for the same turns. NULL and empty input as there.
    """
    c = lambda name: F.col(f"`{name}`")
    rows = turns.select(c(conv_col).cast("string").alias("name"), F.lit(None).cast("string").alias("audit"), c(turn_col).cast("long").alias("turn"), F.coalesce(c(role_col), F.lit("")).alias("role"), F.coalesce(c(text_col), F.lit("")).alias("text"))
    edits = found.select(c(conv_col).cast("string").alias("name"), "audit", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    both = rows.unionByName(edits).repartition("name").sortWithinPartitions("name", F.col("audit").isNull(), "turn", "role", "text")
    out = both.mapInPandas(_applied, "name string, place long, edit string, role string, text string")
    return out.select(F.col("name").cast(turns.schema[conv_col].dataType).alias(conv_col), "place", "edit", F.col("role").alias(role_col), F.col("text").alias(text_col))
