"""Toxicity and quality on made-up corpora, base measures against a direct count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from churnlens.llm import quality, toxicity


def test_toxicity_learns_what_marks_a_class(spark):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "klmnrst"]

    def made(toxic):  # made-up insults among made-up words
        text = [rng.choice(words) for _ in range(rng.randrange(20, 200))]
        for _ in range(toxic * (1 + len(text) // 30)):
            text.insert(rng.randrange(len(text)), rng.choice(["zwonk", "grubbler"]))
        return " ".join(text)

    rows = [(i, made(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3)
    model = toxicity.fit(df.where("doc_id < 400"), "text", F.col("label"))
    scored = toxicity.toxicity(df.where("doc_id >= 400").withColumn("toxicity", F.lit("x")), model).collect()
    assert sum((r.toxicity >= 0.5) == r.label for r in scored) >= 0.98 * len(scored)
    odd = toxicity.toxicity(spark.createDataFrame([(None,), ("",), ("Zwonk!",)], "text string"), model).collect()
    assert odd[0].toxicity == odd[1].toxicity < odd[2].toxicity
    assert toxicity.fit(df.limit(0), "text", F.col("label")).score("any") == 0.5


def test_rare_words_mark_toxic_text_in_a_large_corpus(spark):
    rows = [("one two three four " * 20_000, int(i % 5 == 0)) for i in range(100)]  # 1.6 million words of them toxic
    rows += [(f"{a}{b} {word}", label) for a in "bcdf" for b in "aei" for word, label in (("zwonk", 1), ("table", 0))]  # "zwonk" is a made-up insult
    df = spark.createDataFrame(rows, "text string, label int").repartition(4)
    model = toxicity.fit(df, "text", F.col("label"))
    assert model.score("zwonk") > model.score("table") == model.score("three")


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


def test_quality_measures_and_verdicts(spark):
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choice("one two three four five six seven eight nine ten".split()) + rng.choice(["", "s", "ly"]) for _ in range(n))
    good = [say(120) + ".\n" + say(30) for _ in range(40)]
    junk = [" ".join(w + "%%%" for w in say(150).split()) for _ in range(12)]
    odd = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "x\ny\nx\nx\n \n ", "é é <b>&|#$%*</b>", "go on " * 300, say(49)]
    rows = list(enumerate(good + junk + odd))
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, words int").repartition(3)
    trusted = spark.createDataFrame([(i,) for i in range(0, 40, 2)] + [(None,), (0,)], "doc_id long")
    got = {r.doc_id: r for r in quality.quality_verdicts(df, trusted).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), i
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (i < 40)
    assert quality.quality_verdicts(df.limit(0), trusted).count() == 0


def test_word_counts_do_not_depend_on_how_much_text_is_sorted_at_a_time(spark, monkeypatch):
    rows = spark.createDataFrame([("one two one", 0), (None, 1), ("two three", 1), ("", 0), ("one two", 1)] * 5, "text string, toxic int").coalesce(1)
    among = np.sort(toxicity._words("one two"))

    def counted(size):
        monkeypatch.setattr(toxicity, "_SLICE", size)
        return [sorted(map(tuple, toxicity._counts(rows, *a).groupBy("word").agg(F.sum("n0"), F.sum("n1")).collect())) for a in ((), (among,))]

    assert counted(7) == counted(10**9)
