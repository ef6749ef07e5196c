"""Verdicts on web addresses from rules and from the words in their names.

Where a rule fits an address, the longest one decides. Other addresses are judged by
their words: names run together, such as `cheappills`, are split by the most
probable sequence of words, and a multinomial naive Bayes model scores the words of
host and path. It learns from the addresses that rules block, from those that hold a
word of a short list, and from all others, and so learns which words keep bad company.

Words are counted in the pages' text, all of them. A bitmap of them travels to the
names and picks the parts that may be words; a join then gives each name the counts of
its own parts, so no task holds the whole vocabulary.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bitmaps import bitmap
from ledgerline.sources.staging import stage

_TAG = re.compile(rb"<(script|style)\b.*?</\1>|<[^>]*>", re.S)
_LETTERS = re.compile(rb"[a-z]+")
_PARTS = r"[a-z]+|[0-9]+|[^\x00-\x7f]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BITMAP_BITS = 26


def word_counts(pages: DataFrame, html: str) -> DataFrame:
    """(word, n) of all words in the pages' visible text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for page in batch["html"].cast(pa.binary()):
                found.update(_LETTERS.findall(_TAG.sub(b" ", (page.as_py() or b"").lower())))
            yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (pages.select(F.col(html).alias("html")).mapInArrow(count, "word binary, n long")
            .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))


def split_name(name: str, counts: Mapping[str, float], total: float) -> list[str]:
    """The most probable words that make up a name.

    A letter outside any word costs more than the rarest word; such letters stay together.
    """
    best, back = [0.0], [0]
    lengths = sorted({len(w) for w in counts})
    letter = math.log(10 * total + 10)
    for end in range(1, len(name) + 1):
        ways = [(best[end - 1] + letter, end - 1)]
        for length in lengths:
            if length > end:
                break
            n = counts.get(name[end - length : end])
            if n:
                ways.append((best[end - length] + math.log(total / n), end - length))
        cost, start = min(ways)
        best.append(cost)
        back.append(start)
    words, end, loose = [], len(name), False
    while end:
        word = name[back[end] : end]
        unknown = word not in counts
        if unknown and loose:
            words[-1] = word + words[-1]
        else:
            words.append(word)
        end, loose = back[end], unknown
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """(name, words) of all distinct `names`, split by the counted words of two letters and more."""
    words = counts.where(F.length("word") > 1)
    lengths = sorted(r[0] for r in words.select(F.length("word")).distinct().collect())
    total = float(words.agg(F.sum("n")).first()[0] or 1)
    known = names.sparkSession.sparkContext.broadcast(
        bitmap(words.select(F.call_function("shiftleft", F.crc32(F.col("word").cast("binary")), F.lit(32)).alias("place")), _BITMAP_BITS))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                inner = sorted({name[i : i + n] for n in lengths if n <= len(name) for i in range(len(name) - n + 1)})
                places = np.array([zlib.crc32(w.encode()) for w in inner], np.uint64) << np.uint64(32)
                likely = [w for w, held in zip(inner, known.value.holds(places), strict=True) if held]
                yield pa.record_batch([pa.array([name] * len(likely), pa.string()), pa.array(likely, pa.string())], ["name", "word"])

    def split(name: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([split_name(n, {w["word"]: w["n"] for w in f if w is not None}, total) for n, f in zip(name, found, strict=True)], dtype=object)

    distinct = names.select("name").distinct()
    own = (distinct.mapInArrow(parts, "name string, word string").join(words, "word")
           .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found")))
    return (distinct.join(own, "name", "left").withColumn("found", F.coalesce("found", F.array().cast("array<struct<word: string, n: bigint>>")))
            .select("name", F.pandas_udf(split, "array<string>")("name", "found").alias("words")))


def address_parts(url: str) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty without `://`."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def address_words(addresses: DataFrame, counts: DataFrame) -> DataFrame:
    """(host, path, word, n) of distinct addresses: their words, marked by where they stand; any number is one word."""
    text = F.explode(F.create_map(F.lit("host"), "host", F.lit("path"), F.translate("path", _UPPER, _LOWER))).alias("place", "text")
    named = (addresses.select("host", "path", text)
             .select("host", "path", "place", F.explode(F.regexp_extract_all("text", F.lit(f"({_PARTS})"), 1)).alias("name")))
    apart = split_names(named.where(F.col("name").rlike("^[a-z]+$")), counts)
    words = F.coalesce("words", F.array(F.when(F.col("name").rlike("^[0-9]+$"), "#").otherwise(F.col("name"))))
    return (named.join(apart, "name", "left").select("host", "path", "place", F.explode(words).alias("word"))
            .groupBy("host", "path", F.concat_ws(":", "place", "word").alias("word")).agg(F.count("*").alias("n")))


def score_addresses(addresses: DataFrame, counts: DataFrame, blocked: Column, unwanted: Sequence[str]) -> DataFrame:
    """(host, path, score) of distinct addresses: above zero where their words are rather those of bad ones.

    Bad ones are those for which `blocked` holds and those with a word of `unwanted` in their host.
    """
    words = stage(address_words(addresses, counts), "address-words")
    marks = [f"host:{word}" for word in unwanted]
    bad = F.coalesce(blocked, F.lit(False)) | F.coalesce("marked", F.lit(False))
    marked = words.where(F.col("word").isin(marks)).select("host", "path", F.lit(True).alias("marked")).distinct()
    judged = stage(addresses.join(marked, ["host", "path"], "left").select("host", "path", bad.cast("int").alias("bad")), "judged")
    n_bad, n_all = judged.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    found = (words.join(judged, ["host", "path"]).groupBy("word")
             .agg(F.sum(F.col("n") * F.col("bad")).alias("bad"), F.sum(F.col("n") * (1 - F.col("bad"))).alias("good")))
    found = stage(found, "word-company")
    all_bad, all_good = found.agg(F.coalesce(F.sum(F.col("bad") + 1), F.lit(1)), F.coalesce(F.sum(F.col("good") + 1), F.lit(1))).first()
    ratio = F.log((F.col("bad") + 1) / (F.col("good") + 1)) + math.log(all_good / all_bad)
    sums = (words.join(found.select("word", ratio.alias("ratio")), "word")
            .groupBy("host", "path").agg(F.sum(F.col("n") * F.col("ratio")).alias("sum")))
    prior = math.log((n_bad + 1) / (n_all - n_bad + 1))
    return judged.join(sums, ["host", "path"], "left").select("host", "path", (F.coalesce("sum", F.lit(0.0)) + prior).alias("score"))


def judge_addresses(pages: DataFrame, rules: dict[str, str], unwanted: Sequence[str], key: str = "page_id",
                    url: str = "url", html: str = "html", share: float = 1e-5) -> DataFrame:
    """(key, host, path, rule, verdict, score) of every row.

    `rules` maps a host and path prefix, such as `example.org/en/`, to a verdict. A
    rule fits its host and all subdomains if the path starts with the rule's. Where
    none fits, the verdict is `block` if the words' score is above zero, else
    `allow`; the score is given for all rows. A NULL address, and one without
    `://`, has an empty host and path and is allowed. `unwanted` words count as this
    `share` of all text, since pages may lack them. Rows with one key are judged each
    by its own address; other columns are ignored.
    """
    host, path = address_parts(url)
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    rule = decided = F.lit(None).cast("string")
    for name in sorted(rules, key=len):
        domain, slash, prefix = name.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{domain}") & F.col("path").startswith(slash + prefix)
        rule = F.when(fits, name).otherwise(rule)
        decided = F.when(fits, rules[name]).otherwise(decided)
    counts = stage(word_counts(pages, html), "page-words")
    least = int(share * (counts.agg(F.sum("n")).first()[0] or 0)) + 1
    listed = pages.sparkSession.createDataFrame([(word, least) for word in unwanted], "word string, n long")
    counts = counts.union(listed).groupBy("word").agg(F.sum("n").alias("n"))
    scores = score_addresses(rows.select("host", "path").distinct(), counts, decided == "block", unwanted)
    judged = F.when((F.col("score") > 0) & (F.col("host") != ""), "block").otherwise("allow")
    return (rows.join(scores, ["host", "path"])
            .select(key, "host", "path", rule.alias("rule"), F.coalesce(decided, judged).alias("verdict"), "score"))
