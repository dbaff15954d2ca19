"""Toxicity scores from two Kneser-Ney language models, one of toxic and one of ordinary text.

As in the lower order of any Kneser-Ney model, an expression counts once for each different
word it follows, so a text copied a thousand times weighs as much as one. An expression
keeps counts of its own in the class models only where toxic text has it more often beyond
chance; every other one backs off to counts that both classes share, so rare names, topics
and boilerplate say nothing about toxicity. A text's score compares its log-likelihoods
under the two models, divided by its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.words import mix, slices, utf8, word_hashes

U8 = np.uint64
_DISCOUNT = 0.75
_CHANCE = 15.0  # least G-squared of a difference between the classes
_TIMES = 3  # and least factor by which toxic text has more than its part
_PLAIN = bytes.maketrans(bytes(range(128)), bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower())
_PAIR = U8(0x9E3779B97F4A7C15)
_SLICE = 4_000_000  # characters of text whose words are sorted at a time


def _words(text: str | None) -> np.ndarray:
    """Hashes of the text's words, lower-cased, ASCII punctuation taken as white space."""
    return word_hashes(utf8(text and text.lower()).translate(_PLAIN))


def _pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the one before it."""
    return mix(np.concatenate((np.zeros(1, U8), words[:-1])) * _PAIR + words)


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands among sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class Model:
    """Log-likelihood ratios per word, toxic over ordinary."""

    words: np.ndarray
    gain: np.ndarray
    other: float  # of words without counts of their own
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def features(self, text: str | None) -> tuple[float, float]:
        """Mean ratio per word, and the ratio over the root of the length."""
        words = _words(text)
        if not len(words):
            return 0.0, 0.0
        at, found = _lookup(self.words, words)
        total = float(self.gain[at[found]].sum() + self.other * np.count_nonzero(~found))
        return total / len(words), total / len(words) ** 0.5

    def score(self, text: str | None) -> float:
        a, b, c = self.weights
        mean, root = self.features(text)
        return float(1 / (1 + np.exp(-np.clip(a + b * mean + c * root, -30, 30))))


def _counts(rows: DataFrame, among: np.ndarray | None = None) -> DataFrame:
    """``word``, ``n0``, ``n1``: occurrences of every word in both classes.

    With ``among``: of those words only, how many different words each follows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([len(t) if (t := x.as_py()) else 1 for x in batch.column(0)], _SLICE):
                found: tuple[list, list] = ([], [])
                for text, toxic in zip(batch.column(0)[part], batch.column(1)[part], strict=True):
                    words = _words(text.as_py())
                    if len(words):
                        keep = slice(None) if among is None else _lookup(among, words)[1]
                        found[toxic.as_py()].append((words[keep], words[keep] if among is None else _pairs(words)[keep]))
                for label, parts in enumerate(found):
                    if parts:
                        pair, at, n = np.unique(np.concatenate([x[1] for x in parts]), return_index=True, return_counts=True)
                        word = np.concatenate([x[0] for x in parts])[at]
                        yield pa.record_batch([pa.array(word.astype(np.int64)), pa.array(pair.astype(np.int64)), pa.array(n * (label == 0)), pa.array(n * (label == 1))], names=["word", "pair", "n0", "n1"])

    counted = rows.mapInArrow(run, "word long, pair long, n0 long, n1 long").groupBy("word", "pair").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    if among is None:
        return counted.drop("pair")
    return counted.groupBy("word").agg(F.count_if(F.col("n0") > 0).alias("n0"), F.count_if(F.col("n1") > 0).alias("n1"))


def _local(counted: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = counted.toArrow()
    keys = found["word"].to_numpy().astype(U8)
    order = np.argsort(keys)
    return keys[order], np.stack((found["n0"].to_numpy(), found["n1"].to_numpy()), 1)[order].astype(float)


def _differ(n: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """G-squared of each expression's counts against equal rates; 0 if toxic text hasn't far more."""
    expected = n.sum(1, keepdims=True) * totals / totals.sum()
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(n[:, 1] > _TIMES * expected[:, 1], 2 * np.where(n > 0, n * np.log(n / expected), 0).sum(1), 0)


def _differs(totals: np.ndarray) -> Column:
    """The same test on the columns ``n0`` and ``n1``, made where the counts lie."""
    both, parts = F.col("n0") + F.col("n1"), (totals / totals.sum()).tolist()
    terms = [F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (both * part))).otherwise(0.0) for n, part in zip(("n0", "n1"), parts, strict=True)]
    return (F.col("n1") > _TIMES * both * parts[1]) & (2 * (terms[0] + terms[1]) >= _CHANCE)


def _gain(n: np.ndarray, totals: np.ndarray, kinds: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, float]:
    """Kneser-Ney log ratios of the expressions that differ, and of all the others."""
    back = np.minimum(_DISCOUNT * kinds / totals, 0.5).min()  # what discounts free for the shared model
    p = np.maximum(n - _DISCOUNT, 0) / totals + back * shared[:, None]
    rest = np.maximum(1 - p.sum(0), 1e-9)
    return np.log(p[:, 1] / p[:, 0]), float(np.log(rest[1] / rest[0]))


def fit(rows: DataFrame, text_col: str, label: Column, calibration_rows: int = 20_000) -> Model:
    """Models of both classes from all ``rows`` whose ``label`` is 0 or 1.

    At most about ``calibration_rows`` of them, picked by a hash of the text, set the three
    numbers that turn log ratios into a score from 0 to 1. Without rows of both classes every
    text scores 0.5.
    """
    rows = rows.select(F.col(f"`{text_col}`").alias("text"), label.cast("int").alias("toxic")).where("toxic IN (0, 1)")
    size = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    none = np.zeros(0)
    if len(size) < 2:
        return Model(none.astype(U8), none, 0.0)
    counted = stored(_counts(rows), "word-counts")
    sums = np.array([x or 0 for x in counted.agg(F.sum("n0"), F.sum("n1"), F.count_if(F.col("n0") > 0), F.count_if(F.col("n1") > 0)).first()], float)
    totals, kinds = np.maximum(sums[:2], 1), np.maximum(sums[2:], 1)
    words, _ = _local(counted.where(_differs(totals)))  # however rare: their number grows with the corpus
    words, n = _local(_counts(rows, words))
    keep = _differ(n, totals) >= _CHANCE
    gain, other = _gain(n[keep], totals, kinds, (n[keep].sum(1) + 1) / totals.sum())
    model = Model(words[keep], gain, other)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([model.features(x.as_py()) for x in batch.column(0)]).reshape(-1, 2)
            yield pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1]), batch.column(1)], names=["mean", "root", "toxic"])

    share = min(1.0, calibration_rows / sum(size.values()))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)).mapInArrow(measure, "mean double, root double, toxic int").toArrow()
    x = np.stack([np.ones(len(sample)), sample["mean"].to_numpy(), sample["root"].to_numpy()], 1)
    return Model(model.words, gain, other, tuple(_logistic(x, sample["toxic"].to_numpy().astype(float))))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly pulled to zero."""
    scale = np.maximum(np.abs(x).max(0, initial=0), 1e-9)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (y - p) - 1e-2 * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w / scale


def toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``: 0 to 1, higher where toxic text is likelier.

    NULL and empty texts get the score of a text that says nothing; a column of the same name
    is replaced; an empty table stays empty.
    """
    score = F.arrow_udf(lambda texts: pa.array([model.score(x.as_py()) for x in texts], pa.float64()), "double")
    return docs.withColumn(score_col, score(F.col(f"`{text_col}`")))


def learning_rows(docs: DataFrame, labels: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Labelled documents that a model may learn from: all but the third that is held out.

    Of more than ``most`` of them about so many are taken, picked by a hash of their id. So their
    ids fit every task, and no text is shuffled to meet its label.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
    share = most / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("_labelled"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_labelled"))


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
