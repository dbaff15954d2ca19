"""Stages of the corpus pipeline in sequence, on documents that were delivered more than once."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture
def folder(spark, scratch_dir):
    """Writes made-up tables for all stages and returns their folder."""

    def write(docs, labels=(), items=()):
        rows = [(i, t, "en", "made up", len(t or "")) for i, t in docs]
        spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch_dir}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
        return scratch_dir

    return write


def test_an_item_that_also_repeats_in_part_is_still_dropped(spark, folder):
    words = [f"w{i:03}" for i in range(200)]
    item = " ".join(words[:60])
    data = folder([(1, f"so {item} it goes"), (None, f"{' '.join(words[100:140])} {' '.join(words[:36])} end"), (3, " ".join(words[150:190]))], items=[(1, item)])
    docs = spark.read.parquet(f"{data}/documents.parquet")
    cut = corpus_pipeline.cut_repeats(spark, docs, data)
    assert cut.where("doc_id = 1").first().text.split()[1] == "w036"
    left = corpus_pipeline.drop_leaks(spark, cut, data)
    assert sorted((r.doc_id for r in left.collect()), key=str) == [3, None]


def test_toxic_documents_go_and_odd_rows_stay(spark, folder):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "klmnrst"]
    plain = lambda: " ".join(rng.choice(words) for _ in range(30))
    rows = [(i, plain() + (" zwonk" if i % 3 == 0 else "")) for i in range(300)]  # "zwonk" is a made-up insult
    odd = [(None, None), (1000, ""), (1, rows[1][1]), (None, plain())]
    data = folder(rows + odd, labels=[(i, 1, int(i % 3 == 0)) for i in range(200)] + [(None, None, None), (250, 1, None)])
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, data)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.collect())) == sorted(str(r) for r in docs.collect() if "zwonk" not in (r.text or ""))


def test_empty_tables_go_through_all_stages(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_repeated_rows_leave_one_document_each(spark):
    rng = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in "klmnrst"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))  # made-up text
    twice, unnamed, copied, half_named, one, other = (say(60) for _ in range(6))
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (4, copied), (3, copied), (3, copied), (None, half_named), (5, half_named), (6, one), (6, other), (7, ""), (7, ""), (8, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int").repartition(3)
    want = [(1, twice), (None, unnamed), (3, copied), (5, half_named), (6, one), (6, other), (7, ""), (8, None)]
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats):
        docs = stage(spark, docs, "")
        assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(want, key=str), stage.__name__
