"""URL filters: host rules first, then a judgement of the words in host and path.

Host names run words together. A unigram model of the words in the pages' texts splits them:
each distinct host is joined with the counts of its own substrings only, so no corpus-wide
word list travels to the tasks, and the likeliest split is found by dynamic programming. The
words of ``UNWANTED`` have a fixed rate in it, whether or not any page holds them. A
multinomial naive Bayes over host and path words then judges what no rule covers. It
learns from all pages. The bad ones are those whose host holds a word of ``UNWANTED``, or
whose text uses several of them; so hosts with harmless names are found, too, by the
words they share with others whose pages say what they sell.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Host and path, and what becomes of the URLs they cover; the longest that fits decides.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Host words of sites that no corpus wants.
UNWANTED = ("ads", "adult", "bets", "casino", "escort", "jackpot", "malware", "pills", "poker", "porn", "spam", "torrent", "viagra", "warez", "xxx")
_BUCKETS = 1 << 16
_LONGEST = 20  # letters of a word
_LISTED = 5e-5  # rate of an unwanted word: four letters of it stand out even beside an unknown word
_MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^<>]*>|&#?\w+;"
_ADDRESS = r"(?<![\w.-])[\w-]++\.[\w-][\w.-]*+"  # names hosts, whose words run together
_SEVERAL = 3  # different unwanted words in the text of a bad page
_FLOOR = 1e-6  # rate of a word that a class has never seen: in both alike, whatever their sizes


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that covers a URL, or NULL."""
    found = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        name, _, rest = rule.partition("/")
        found.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), F.lit(1))


def page_text(html: Column) -> Column:
    """The text of a page without markup, scripts and host names."""
    return F.regexp_replace(F.regexp_replace(html, _MARKUP, " "), _ADDRESS, " ")


def _says(html: Column, unwanted: Sequence[str]) -> Column:
    """Whether a page's text uses several of the unwanted words; few pages even hold their letters."""
    letters = sum((F.contains(F.lower(html), F.lit(w)).cast("int") for w in unwanted), F.lit(0))
    used = F.size(F.array_intersect(_words(page_text(html)), F.array(*(F.lit(w) for w in unwanted)).cast("array<string>")))
    return F.coalesce(F.when(letters >= _SEVERAL, used >= _SEVERAL), F.lit(False))


def split_name(name: str, counts: dict[str, float], total: int) -> list[str]:
    """The likeliest words that make up ``name``; unknown ones get rarer with every letter."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - _LONGEST), end):
            n = counts.get(name[start:end])
            cost = -log(n / total) if n else log(total + 1) + 2.5 * (end - start)
            ways.append((best[start][0] + cost, start))
        best.append(min(ways))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1] : end])
        end = best[end][1]
    return out[::-1]


def _with_listed(name: str, counts: dict[str, float], total: int, listed: Sequence[str]) -> dict[str, float]:
    """``counts`` with the listed words of ``name``, each likelier than any split of it."""
    found = {}
    for word in listed:
        if word in name:
            parts = split_name(word, {w: n for w, n in counts.items() if w != word}, total)
            found[word] = total * max(_LISTED, 1.01 * prod(counts.get(w, 0) / total for w in parts) if len(parts) > 1 else 0)
    return counts | found


def host_words(hosts: DataFrame, texts: DataFrame, listed: Sequence[str] = ()) -> DataFrame:
    """``host`` and its ``words`` for every distinct host, by the word counts of ``texts``.

    The words of ``listed`` count at a fixed rate instead, or more where their pieces are
    common, so they are found whatever the texts hold.
    """
    counts = stored(texts.select(F.explode(_words(F.col(texts.columns[0]))).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "page-words")
    total = max(counts.agg(F.sum("n")).first()[0] or 0, 1000)  # with fewer, single letters would pass for words
    hosts = hosts.select(F.col(hosts.columns[0]).alias("host")).where("host IS NOT NULL").distinct()
    pieces = f"flatten(transform(sequence(1, greatest(length(host), 1)), i -> transform(sequence(1, {_LONGEST}), k -> substring(host, i, k))))"
    found = hosts.select("host", F.explode_outer(F.array_distinct(F.expr(pieces))).alias("word")).join(counts, "word").groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("known"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        out = []
        for name, counts in zip(names, known, strict=True):
            counts = _with_listed(name, dict(counts or {}), total, listed)
            parts = "".join(c if c.isalpha() else " " for c in name).split()
            out.append([w for part in parts for w in split_name(part, counts, total)])
        return pd.Series(out)

    return hosts.join(found, "host", "left").select("host", split("host", "known").alias("words"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", rules: Sequence[tuple[str, str]] = RULES, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each page.

    ``verdict`` is the rule's, or ``block`` where ``score``, the log odds of being unwanted, is
    over 0. URLs without a host have no words and are judged by the share of unwanted pages
    alone. Repeated pages get equal verdicts; an empty table gives none.
    """
    host, path = url_parts(F.col(f"`{url_col}`"))
    text = page_text(F.col(f"`{html_col}`"))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), host.alias("host"), path.alias("path"), _says(F.col(f"`{html_col}`"), unwanted).alias("says"))
    words = host_words(rows.select("host"), pages.select(text.alias("text")), unwanted)
    split = rows.join(words, "host", "left").withColumn("bad", F.col("says") | F.coalesce(F.arrays_overlap("words", F.array(*(F.lit(w) for w in unwanted)).cast("array<string>")), F.lit(False)))
    split = split.withColumn("buckets", F.transform(F.concat(F.coalesce("words", F.array().cast("array<string>")), _words(F.col("path"))), lambda w: F.pmod(F.xxhash64(w), F.lit(_BUCKETS))))
    counted = split.select(F.explode_outer("buckets").alias("bucket"), F.coalesce("bad", F.lit(False)).alias("bad")).groupBy("bucket", "bad").count().collect()  # 2 * _BUCKETS rows at most
    n = np.zeros((2, _BUCKETS))
    for r in counted:
        if r.bucket is not None:
            n[int(r.bad), r.bucket] += r["count"]
    size = {r.bad: r["count"] for r in split.groupBy(F.coalesce("bad", F.lit(False)).alias("bad")).count().collect()}
    prior = log((size.get(True, 0) + 1) / (size.get(False, 0) + 1))
    rates = n / np.maximum(n.sum(1, keepdims=True), 1) + _FLOOR
    gain = np.log(rates[1] / rates[0])
    score = F.pandas_udf(lambda buckets: buckets.map(lambda b: prior + float(gain[np.asarray(b, np.int64)].sum())).astype(float), "double")
    judged = split.select("id", "host", "path", rule_for(F.col("host"), F.col("path"), rules).alias("rule"), score("buckets").alias("score"))
    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules), F.when(F.col("score") > 0, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "score")
