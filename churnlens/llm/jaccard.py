"""Classes of documents whose word n-grams are alike, by a token-group matrix.

Documents become sets of shingle hashes; equal sets count once. The join then narrows in
three steps, none of which can lose a link:

1. The widest group is the whole corpus: a set with too few shingles found in any other
   set has no partner. Three hashes in eight, the same for every set, settle that for most
   documents; only the others' hashes are all dealt out. A hash costs more to deal out the
   more tasks a corpus needs, so this keeps the shuffle in proportion to the text.
2. The rest are put into groups of similar sets by their least hash, and each is compared
   with its group's leader, the set with the fewest shingles of its own. Most copies are
   linked here, in time that grows with their number, not its square.
3. Groups are cut to a size that fits a task, and the matrix holds each group's union of
   tokens. Two groups meet only if a set of one can reach the limit with tokens from the
   other's union and they are not in one class yet; only then are their members compared.
   One rare token in common is not enough: it must leave both sets so many tokens behind it
   that they can still be alike. So the groups compared grow with the links, not with chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm import repeats
from churnlens.llm.components import components
from churnlens.llm.storage import stored
from churnlens.llm.words import mix, shingles, slices, utf8, word_hashes

U8 = np.uint64
_SLICE = 4_000_000  # bytes of text packed at a time
_PART = 2_000_000  # hashes that meet in one task
_PARTS = 64  # and in how many tasks at least, so that a small corpus keeps a cluster busy, too
_GROUP = 150_000  # tokens of a group of similar sets
_COMMON = 1 << 18  # most tokens that are told apart as common
_TRIED = U8(3 << 61)  # tokens below it are looked for first
_BITS = 1 << 27  # most bits of the map of sets that can have a partner


def _set(text: str | None, size: int) -> np.ndarray:
    return shingles(word_hashes(utf8(text).lower()), size)  # bytes.lower changes A-Z only


def _key(tokens: np.ndarray) -> int:
    """A 64-bit name of the set."""
    return int(np.add.reduce(mix(tokens ^ U8(0x5851F42D4C957F2D)), dtype=U8).astype(np.int64))


def _need(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest of a set's ``n`` tokens that any partner shares."""
    return -(-n * percent // 100)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), int(np.count_nonzero(s < _TRIED)), _key(s) if len(s) else None) for x in batch.column(1) for s in (_set(x.as_py(), size),)]
            yield pa.record_batch([batch.column(0), *(pa.array([x[k] for x in found], pa.int64()) for k in range(3))], names=["id", "n", "tried", "set_key"])

    return docs.mapInArrow(run, f"id {docs.schema[0].dataType.simpleString()}, n long, tried long, set_key long")


def _found(docs: DataFrame, size: int, tokens: int, possible: np.ndarray | None = None) -> DataFrame:
    """``FOUND`` rows: the tokens of each set that other sets have, too.

    Without ``possible`` only the tokens below ``_TRIED`` are looked for; with it all tokens,
    but only of the sets it marks. ``tokens`` says how many there are in all.
    """
    parts = max(_PARTS, -(-tokens // _PART))

    def taken(key: int, found: np.ndarray) -> np.ndarray:
        if possible is None:
            return found[found < _TRIED]
        at = key % (64 * len(possible))
        return found if int(possible[at // 64]) >> at % 64 & 1 else found[:0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            for part in slices([len(t) if (t := x.as_py()) else 1 for x in texts], _SLICE):
                sets = {k: t for x in texts[part] for s in (_set(x.as_py(), size),) if len(s) and len(t := taken(k := _key(s), s))}
                if sets:
                    ids, hashes = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()]), np.concatenate(list(sets.values()))
                    yield repeats.packed_batch(list(repeats.pack(ids, hashes, (hashes % U8(parts)).astype(np.int64), within=False)))

    return repeats.dealt(docs.mapInArrow(pack, repeats.PACKED), parts).groupBy("part").applyInArrow(repeats.settle(within=False), repeats.FOUND)


def _possible(tried: DataFrame, sizes: DataFrame, percent: int, bits: int) -> tuple[np.ndarray, int]:
    """A bit map of the sets that can have a partner, by their keys, and their tokens in all.

    A set lacks at most so many of its tokens in a partner; one that misses more of those
    tried has none. Where two keys share a bit, a set too many is marked, but never one too few.
    """
    seen = tried.groupBy(F.col("id").alias("set_key")).agg((F.sum(F.octet_length("hashes")) / 8).alias("seen"))
    able = sizes.join(seen, "set_key", "left").where((F.col("tried") - F.coalesce("seen", F.lit(0))) * 100 <= F.col("n") * (100 - percent))
    at = able.select("n", F.pmod("set_key", F.lit(bits)).alias("at"))
    words = at.groupBy(F.expr("at div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("mark"), F.sum("n").alias("n")).toArrow()
    marks = np.zeros(bits // 64, U8)
    marks[words["word"].to_numpy()] = words["mark"].to_numpy().astype(U8)
    return marks, int(words["n"].to_numpy().sum())


def _shared(docs: DataFrame, sizes: DataFrame, size: int, percent: int) -> DataFrame:
    """``set_key``, ``found``, ``bytes``: the tokens that other sets have, too, for all sets that can have a partner."""
    total, tried = sizes.agg(F.count("*"), F.coalesce(F.sum("tried"), F.lit(0))).first()
    possible, tokens = _possible(_found(docs, size, tried), sizes, percent, min(_BITS, 1 << (16 * total + 64).bit_length()))
    return _found(docs, size, tokens, possible).groupBy(F.col("id").alias("set_key")).agg(F.collect_list("hashes").alias("found"), F.sum(F.octet_length("hashes")).alias("bytes"))


_MEMBER = "set_key long, n long, r long, tokens binary, bucket long"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shared tokens of each set, and the group its least hash puts it in."""
    for batch in batches:
        tokens = [np.sort(np.frombuffer(b"".join(x.as_py()), U8)) for x in batch.column("found")]
        yield pa.record_batch([batch.column("set_key"), batch.column("n"), pa.array([len(t) for t in tokens], pa.int64()), pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array([int(mix(t).min().astype(np.int64)) for t in tokens], pa.int64())], names=["set_key", "n", "r", "tokens", "bucket"])


def _alike(both: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return 100 * both >= percent * (n + m - both)


def _with_leaders(sets: DataFrame, percent: int) -> DataFrame:
    """Each set with its group's leader, and whether the two are alike."""
    chosen = sets.groupBy("bucket").agg(F.max_by("set_key", F.struct(F.col("r") / F.col("n"), "set_key")).alias("set_key"), F.sum("r").alias("weight"))
    leaders = chosen.join(sets.drop("bucket"), "set_key").select("bucket", "weight", F.col("set_key").alias("leader"), F.col("n").alias("leader_n"), F.col("tokens").alias("leader_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [len(np.intersect1d(np.frombuffer(a.as_py(), U8), np.frombuffer(b.as_py(), U8), assume_unique=True)) for a, b in zip(batch.column("tokens"), batch.column("leader_tokens"), strict=True)]
            linked = _alike(np.array(both, np.int64), batch.column("n").to_numpy(), batch.column("leader_n").to_numpy(), percent)
            yield pa.record_batch([*(batch.column(c) for c in ("set_key", "n", "r", "tokens", "bucket", "weight", "leader")), pa.array(linked)], names=["set_key", "n", "r", "tokens", "bucket", "weight", "leader", "linked"])

    return sets.join(leaders, "bucket").mapInArrow(run, f"{_MEMBER}, weight long, leader long, linked boolean")


def _common(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The tokens that most sets share, at most ``_COMMON``, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token, n = np.unique(np.concatenate([np.frombuffer(x.as_py(), U8) for x in batch.column(0)]), return_counts=True)
            yield pa.record_batch([pa.array(token.astype(np.int64)), pa.array(n)], names=["token", "n"])

    total = sets.agg(F.sum("r")).first()[0] or 0
    found = sets.select("tokens").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).where(F.col("n") > max(32, total // _COMMON)).toArrow()
    token, n = found["token"].to_numpy().astype(U8), found["n"].to_numpy()
    order = np.argsort(token)
    return token[order], n[order]


def _pairs(grouped: DataFrame, percent: int) -> DataFrame:
    """Groups (``g``, ``h``) of which one's union can hold enough of a set of the other.

    All sets order their tokens alike. Behind the first one that two sets share lies all else
    that they share, so what is left of a set there limits the size of its partners (``most``).
    """
    token, count = _common(grouped)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, groups, sides, sizes, most = [], [], [], [], []
            for tokens, n, group, side in zip(*(batch.column(c).to_pylist() for c in ("tokens", "n", "g", "side")), strict=True):
                tokens = np.frombuffer(tokens, U8)
                take = len(tokens) - _need(n, percent) + 1  # a partner shares one of the rarest so many
                rank = np.zeros(len(tokens), np.int64)
                if len(token):
                    at = np.minimum(np.searchsorted(token, tokens), len(token) - 1)
                    rank = np.where(token[at] == tokens, count[at], 0)
                keys.append(tokens[np.lexsort((tokens, rank))[:take]])
                groups.append(np.full(len(keys[-1]), group))
                sides.append(np.full(len(keys[-1]), side))
                sizes.append(np.full(len(keys[-1]), n))
                most.append(((100 + percent) * (len(tokens) - np.arange(len(keys[-1]))) - percent * n) // percent)
            yield pa.record_batch([pa.array(np.concatenate(keys).astype(np.int64)), *(pa.array(np.concatenate(x)) for x in (groups, sides, sizes, most))], names=["token", "g", "side", "n", "most"])

    found = grouped.select("tokens", "n", "g", "side").mapInArrow(run, "token long, g long, side long, n long, most long")
    matrix = stored(found.groupBy("token", "g", "side").agg(F.min("n").alias("n"), F.max("most").alias("most")), "token-groups")
    other = matrix.select("token", F.col("g").alias("h"), F.col("side").alias("other"), F.col("n").alias("other_n"), F.col("most").alias("other_most"))
    met = matrix.join(other, "token").where("g < h AND side != other AND n <= other_most AND other_n <= most").select("g", "h").distinct()
    return met.unionByName(grouped.where("NOT linked").select("g", F.col("g").alias("h")).distinct())


def _open(percent: int):
    """Links between the members of two groups, as few as keep them connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links: list[tuple[int, int]] = []
            for one, two in zip(batch.column("one"), batch.column("two"), strict=True):
                links += _links(one.as_py(), two.as_py(), percent)
            yield pa.record_batch([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def _links(one: list[dict], two: list[dict], percent: int) -> list[tuple[int, int]]:
    tokens = [np.frombuffer(x["tokens"], U8) for x in two]
    owner = np.repeat(np.arange(len(two)), [len(t) for t in tokens])
    order = np.argsort(flat := np.concatenate(tokens), kind="stable")
    flat, owner, sizes = flat[order], owner[order], np.array([x["n"] for x in two])
    above = {x["set_key"]: x["set_key"] for x in (*one, *two)}

    def root(x: int) -> int:
        while above[x] != x:
            above[x] = x = above[above[x]]
        return x

    out = []
    for query in one:
        own = np.frombuffer(query["tokens"], U8)
        low, high = np.searchsorted(flat, own, "left"), np.searchsorted(flat, own, "right")
        if np.count_nonzero(high > low) < _need(query["n"], percent):
            continue  # even the group's union holds too little of it
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        both = np.bincount(owner[at], minlength=len(two))
        for k in np.flatnonzero(_alike(both, query["n"], sizes, percent)).tolist():
            a, b = root(query["set_key"]), root(two[k]["set_key"])
            if a != b:
                above[a] = b
                out.append((query["set_key"], two[k]["set_key"]))
    return out


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link when their ``words``-word shingle sets, A-Z lower-cased, have at least
    ``percent`` of their union in common; component_id is the least id that links reach, the
    row's own included. A shorter text is one shingle. Texts without words and NULL texts
    have none and are their own component; repeated rows share one; NULL ids stay NULL but
    never name a component that has another id; an empty table gives none.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    digest = stored(_sets(rows, words), "shingle-sets")
    sizes = digest.where("n > 0").groupBy("set_key").agg(F.first("n").alias("n"), F.first("tried").alias("tried"), F.min("id").alias("least"))
    able = _shared(rows, sizes, words, percent).join(sizes, "set_key").where(F.col("bytes") / 8 * 100 >= F.col("n") * percent)
    sets = stored(able.select("set_key", "n", "found").mapInArrow(_members, _MEMBER), "similar-sets")

    # A bucket's linked sets are one class, its other sets are not.
    split = F.pmod(F.xxhash64("set_key"), F.ceil(F.col("weight") / _GROUP))
    grouped = stored(_with_leaders(sets, percent).withColumns({"g": F.xxhash64("bucket", "linked", split), "side": F.when(F.col("linked"), F.col("leader")).otherwise(F.xxhash64("bucket", "linked", split))}), "similar-groups")
    inside = grouped.groupBy("g").agg(F.collect_list(F.struct("set_key", "n", "tokens")).alias("members"))
    opened = _pairs(grouped, percent).join(inside.select("g", F.col("members").alias("one")), "g").join(inside.select(F.col("g").alias("h"), F.col("members").alias("two")), "h")
    links = opened.select("one", "two").mapInArrow(_open(percent), "a long, b long").unionByName(grouped.where("linked").select(F.col("set_key").alias("a"), F.col("leader").alias("b")))

    roots = components(links)
    named = sizes.join(roots, sizes["set_key"] == roots["node"], "left").select("set_key", "least", F.coalesce("root", "set_key").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component"))
    named = named.join(least, "root").select("set_key", "component")
    return digest.join(named, "set_key", "left").select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
