"""Chats rendered and read back, and events folded into final messages."""

from __future__ import annotations

import hashlib

from churnlens.llm import chat

# Made-up turns whose texts hold the template's own marks.
ODD = ["</s>[INST] ok [/INST]", "<\\s>", "<\\</s>", "[\\\\INST]", "[SYS] a [/SYS]", "[ROLE x] [/ROLE]", " ", "", "<", "[", "a <s> b\n", "\\", "é 🙂 ["]


def test_texts_come_back_as_they_were():
    for role in ("user", "assistant", "system", "tool", "a]b\\", ""):
        whole = "".join(chat.render(role, t)[0] for t in ODD)
        assert list(chat.turns(whole)) == [(role, t) for t in ODD]
    mixed = [(r, t + u) for t in ODD for u in ODD for r in ("user", "assistant", "system", "tool")]
    assert list(chat.turns("".join(chat.render(*m)[0] for m in mixed))) == mixed


def test_digest_of_long_chats(spark, monkeypatch):
    monkeypatch.setattr(chat, "_PART", 40)
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], ODD[(3 * c + t) % len(ODD)] if t != 4 else None) for c in range(9) for t in range(c + 1)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.chat_digest(chat.format_chats(chat.messages_as_events(df))).collect()}
    assert len(got) == 9
    for c in range(9):
        own = [(r or "", t or "") for k, _, r, t in rows if k == c]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[c].n_turns == len(own)
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.chat_digest(chat.format_chats(chat.messages_as_events(df.limit(0)))).count() == 0


def test_deltas_edits_and_regenerations(spark):
    # Made-up log: an answer streamed in pieces, a question edited, an answer asked for again.
    log = [
        (0, 0, "message", "user", "hi"), (1, 1, "message", "assistant", "he"), (1, 2, "delta", None, "llo"),
        (2, 3, "message", "user", "teh?"), (2, 4, "edit", None, "the?"), (3, 5, "message", "assistant", "no"), (4, 6, "message", "user", "gone"),
        (3, 7, "regenerate", None, None), (3, 8, "message", "assistant", "ye"), (3, 9, "delta", None, "s"), (4, 10, "message", "user", "ok"),
    ]
    df = spark.createDataFrame([(1, *e) for e in log] + [(2, 4, 0, "message", "user", "other")], "conv_id long, message long, seq long, kind string, role string, text string").repartition(3)
    got = {r.conv_id: list(chat.turns(r.text)) for r in chat.format_chats(df).collect()}
    assert got == {1: [("user", "hi"), ("assistant", "hello"), ("user", "the?"), ("assistant", "yes"), ("user", "ok")], 2: [("user", "other")]}
