"""Benchmark passages in training texts, through a positional inverted index.

The index holds postings: for a term and a text, the places of the term in it.
Each benchmark window of consecutive words looks for its rarest terms. The places
of the rarest, less its offset in the window, are the possible starts; they are
intersected with those of the next terms, rarest first, each shifted by its own
offset. What is left is compared word by word with the texts, which tells exact
phrases from near ones, where the rare terms stand within a few words of their
places.

Only terms that a window looks for are posted. A fixed-size bitmap of them goes to
every task, so neither the benchmark nor the index must fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.bitmaps import bitmap
from ledgerline.llm.words import PUNCTUATION, WordReader
from ledgerline.sources.staging import stage


def _reader() -> WordReader:
    return WordReader(PUNCTUATION, lower=True)


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def benchmark_windows(benchmark: DataFrame, item: str, text: str, length: int) -> DataFrame:
    """(window, terms, items): the distinct windows of all items, each with the items that hold it.

    An item of fewer than `length` words, but not none, is one window.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader()
        for batch in batches:
            words = reader.read(batch["text"])
            owner, terms = [], []
            for i, (a, b) in enumerate(zip(words.offsets, words.offsets[1:], strict=False)):
                for start in range(a, max(a + 1, b - length + 1) if b > a else a):
                    owner.append(i)
                    terms.append(words.hashes[start : min(start + length, b)].view(np.int64))
            yield pa.record_batch([batch["item"].take(pa.array(owner, pa.int64())), pa.array(terms, pa.list_(pa.int64()))],
                                  ["item", "terms"])

    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    return (rows.mapInArrow(read, "item string, terms array<long>").groupBy("terms")
            .agg(F.collect_set("item").alias("items")).withColumn("window", F.xxhash64("terms")))


def term_counts(texts: DataFrame, terms: DataFrame, bits: int) -> DataFrame:
    """(term, n): how often each of the `terms` (one bigint column) stands in all texts."""
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(terms, bits))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader()
        for batch in batches:
            hashes = reader.read(batch["text"]).hashes
            found, n = np.unique(hashes[wanted.value.holds(hashes)], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["term", "n"])

    return texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def postings(texts: DataFrame, terms: DataFrame, bits: int) -> DataFrame:
    """(term, key, places) for each of the `terms` and each text that holds it."""
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap(terms, bits))

    def post(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader()
        for batch in batches:
            words = reader.read(batch["text"])
            at = np.flatnonzero(wanted.value.holds(words.hashes))
            owner, term = words.owner()[at], words.hashes[at]
            order = np.lexsort((at, term, owner))
            at, owner, term = at[order], owner[order], term[order]
            first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (term[1:] != term[:-1])]) if len(at) else at
            places = (at - words.offsets[owner]).astype(np.int32)
            yield pa.record_batch([pa.array(term[first].view(np.int64)), batch["key"].take(pa.array(owner[first])),
                                   _lists(places, np.r_[first, len(at)])], ["term", "key", "places"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.select("key", "text").mapInArrow(post, f"term long, key {kind}, places array<int>")


def _starts(look: Column) -> Column:
    """Where the window would start for each place of the term looked for."""
    return F.transform("places", lambda place: place - look["offset"])


def _near(starts: Column, slack: int) -> Column:
    return F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s - slack, s + slack))))


def candidates(windows: DataFrame, index: DataFrame, rarest: int, slack: int) -> DataFrame:
    """(key, window, starts): where the `rarest` terms of a window stand within `slack` words of their places.

    `windows` has `looks`, the terms to look for as (n, offset, term), rarest first.
    """
    look = [F.col("looks")[F.least(F.lit(k), F.size("looks") - 1)] for k in range(rarest)]
    met = (windows.select("window", "looks", look[0]["term"].alias("term")).join(index, "term")
           .withColumn("starts", _starts(look[0])).drop("places", "term"))
    for k in range(1, rarest):
        met = (met.withColumn("term", look[k]["term"]).join(index, ["key", "term"])
               .withColumn("starts", F.array_intersect("starts", _near(_starts(look[k]), slack))).drop("places", "term")
               .where(F.size("starts") > 0))
    return met.select("key", "window", "starts")


def find_benchmark(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", length: int = 10, rarest: int = 3, slack: int = 2,
                   bitmap_bits: int = 23) -> DataFrame:
    """(key, n_words, n_hit, items, near_items) of every row of `documents`.

    Words are runs of letters and digits with A-Z lower-cased. n_hit counts the
    words inside any occurrence of a benchmark window of `length` words; `items`
    lists the benchmark items with such windows, as sorted text, and `near_items`
    those of which only the rare terms stand together. NULL texts and texts without
    words hit nothing; NULL items are ignored. Rows that repeat a key count as one
    text. The bitmaps have 2 ** `bitmap_bits` bits; larger benchmarks post more
    terms than needed, with the same result.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    windows = stage(benchmark_windows(benchmark.where(F.col(item).isNotNull()), item, text, length), "windows")
    offered = windows.select("window", F.posexplode("terms").alias("offset", "term"))
    counts = term_counts(texts, offered.select("term"), bitmap_bits)
    ordered = F.sort_array(F.collect_list(F.struct("n", "offset", "term")))
    looking = stage(offered.join(counts, "term").groupBy("window").agg(ordered.alias("looks"))
                    .join(windows, "window").where(F.size("looks") == F.size("terms"))
                    .withColumn("looks", F.slice("looks", 1, rarest)), "looks")
    terms = looking.select(F.explode("looks.term"))
    index = stage(postings(texts, terms, bitmap_bits), "postings")
    found = (candidates(looking, index, rarest, slack).join(looking.select("window", "terms", "items"), "window")
             .groupBy("key").agg(F.collect_set(F.struct("terms", "items", "starts")).alias("found")))

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _reader()
        for batch in batches:
            words = reader.read(batch["text"])
            hits, items, near = [], [], []
            for i, possible in enumerate(batch["found"]):
                own = words.hashes[words.offsets[i] : words.offsets[i + 1]].view(np.int64)
                hit, exact, close = np.zeros(len(own), bool), set(), set()
                for window in possible.as_py() or ():
                    phrase = np.array(window["terms"])
                    starts = np.array(window["starts"])
                    starts = starts[(starts >= 0) & (starts + len(phrase) <= len(own))]
                    places = starts[:, None] + np.arange(len(phrase))
                    places = places[(own[places] == phrase).all(1)]
                    hit[places] = True
                    (exact if len(places) else close).update(window["items"])
                hits.append(int(hit.sum()))
                items.append(sorted(exact))
                near.append(sorted(close - exact))
            strings = pa.list_(pa.string())
            yield pa.record_batch([batch["key"], pa.array(words.counts().astype(np.int64)), pa.array(hits, pa.int64()),
                                   pa.array(items, strings), pa.array(near, strings)],
                                  ["key", "n_words", "n_hit", "items", "near_items"])

    kind = texts.schema["key"].dataType.simpleString()
    return (texts.join(found, "key", "left").select("key", "text", "found")
            .mapInArrow(confirm, f"key {kind}, n_words long, n_hit long, items array<string>, near_items array<string>")
            .withColumnRenamed("key", key))
