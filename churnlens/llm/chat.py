"""Final chats from event logs, rendered with a template that can be read back.

A log has one row per event of a conversation. ``message`` starts a message, ``delta`` adds
to it, ``edit`` replaces its text, and ``regenerate`` voids what that message and all later
ones had said before. Events are dealt out by conversation and sorted by message, then by
sequence, and each message is folded and rendered as its events stream by: a task holds one
message and one part of a chat, however long the chat is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": (" ", "</s>"), "system": ("[SYS] ", " [/SYS]")}
#: What a text must not hold as it is, with any backslashes that escaping has put in.
_CONTROL = re.compile(r"([<\[])(\\*)(?=/?(?:s>|INST\]|SYS\]|ROLE[ \]]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?(?:s>|INST\]|SYS\]|ROLE[ \]]))")
_TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]| (?P<assistant>.*?)</s>|\[SYS\] (?P<system>.*?) \[/SYS\]|\[ROLE (?P<role>(?:[^\\\]]|\\.)*)\](?P<other>.*?)\[/ROLE\]", re.DOTALL)
_PART = 1 << 20  # characters of a chat in one row, unless one message has more
CHAT = "part long, text string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    """``text`` with a backslash inside every control string."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn, and where the text stands in it."""
    before, after = _MARKS.get(role) or ("[ROLE " + re.sub(r"([\\\]])", r"\\\1", role) + "]", "[/ROLE]")
    body = escape(text)
    return before + body + after, len(before), len(before) + len(body)


def turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a rendered chat or part of one."""
    for found in _TURN.finditer(text):
        role = found.lastgroup if found["role"] is None else re.sub(r"\\(.)", r"\1", found["role"], flags=re.DOTALL)
        yield role, unescape(found["other"] if found["role"] is not None else found[found.lastgroup])


def _messages(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Conversation, role and text of the final messages, from sorted events."""
    at, events, void = None, [], None

    def fold() -> Iterator[tuple]:
        nonlocal void
        cuts = [seq for seq, kind, _, _ in events if kind == "regenerate" and seq is not None]
        void = max([*cuts, *([] if void is None else [void])], default=None)
        open_: list | None = None
        for seq, kind, role, text in events:
            if kind == "regenerate" or void is not None and (seq is None or seq < void):
                continue
            if kind in ("delta", "edit") and open_ is not None:
                open_[1] = text if kind == "edit" else open_[1] + text
                continue
            if open_ is not None:
                yield at[0], *open_
            open_ = [role, text]
        if open_ is not None:
            yield at[0], *open_

    for conversation, message, seq, kind, role, text in rows:
        if (conversation, message) != at:
            if at is not None:
                yield from fold()
            void = void if at is not None and at[0] == conversation else None
            at, events = (conversation, message), []
        events.append((seq, kind, role or "", text or ""))
    if at is not None:
        yield from fold()


def format_chats(events: DataFrame, conversation: str = "conv_id", message: str = "message", sequence: str = "seq", kind: str = "kind", role: str = "role", text: str = "text") -> DataFrame:
    """Rendered chats: ``conversation``, ``part``, ``text`` and ``loss``.

    A long chat has several rows; the parts of a chat follow each other in their partition, are
    numbered from 0 and are cut between turns. ``loss`` spans the assistant's texts in ``text``,
    without marks. Rows that say ``message`` for one number are turns of their own, ordered by
    sequence, role and text. NULL roles and texts are empty, NULL sequences come first, NULL
    conversations are one conversation; no events give no rows.
    """
    rows = events.select(*(F.col(f"`{c}`").alias(a) for a, c in (("conversation", conversation), ("message", message), ("seq", sequence), ("kind", kind), ("role", role), ("text", text))))
    of = rows.schema["conversation"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, out, spans, size, types = None, 0, [], [], 0, None

        def ready() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current], types), pa.array([part], pa.int64()), pa.array(["".join(out)]), pa.array([spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], names=[conversation, "part", "text", "loss"])

        def read() -> Iterator[tuple]:
            nonlocal types
            for batch in batches:
                types = batch.schema[0].type
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        for chat, who, said in _messages(read()):
            if out and (chat != current or size >= _PART):
                yield ready()
                part, out, spans, size = (part + 1 if chat == current else 0), [], [], 0
            current = chat
            turn, start, end = render(who, said)
            if who == "assistant":
                spans.append({"start": size + start, "end": size + end})
            out.append(turn)
            size += len(turn)
        if out:
            yield ready()

    dealt = rows.repartition("conversation").sortWithinPartitions("conversation", "message", "seq", "role", "text")
    return dealt.mapInArrow(run, f"`{conversation}` {of}, {CHAT}")


def chat_digest(chats: DataFrame) -> DataFrame:
    """What a reader gets back from rendered chats: turns, text under the loss mask and sizes.

    Takes the result of ``format_chats`` as it comes, with the parts of a chat in order.
    """
    name = chats.columns[0]
    schema = f"`{name}` {chats.schema[0].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for chat, part, text, loss in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if part == 0:
                    done += [state] if state else []
                    state = [chat, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in loss:
                    said = unescape(text[span["start"] : span["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode("utf-8", "surrogatepass"))
                state[5] += len(text)
            kind = batch.schema[0].type
            yield _digests(done, kind, name)
        if state:
            yield _digests([state], kind, name)

    return chats.mapInArrow(run, schema)


def _digests(states: list[list], kind: pa.DataType, name: str) -> pa.RecordBatch:
    rows = [(c, n, a.hexdigest(), m, b.hexdigest(), size) for c, n, a, m, b, size in states]
    columns = list(zip(*rows, strict=True)) or [()] * 6
    types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=[name, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def messages_as_events(conversations: DataFrame) -> DataFrame:
    """A table with one row per turn as an event log."""
    return conversations.select("conv_id", F.col("turn").alias("message"), F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
