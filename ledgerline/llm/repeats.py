"""Removal of passages that stand elsewhere in the corpus already.

A window is `length` consecutive words of one text. A window repeats if the same
words also start earlier: in a text with a smaller key, or before in the same
text. Every word that a repeating window covers is removed, so the first copy of
a passage stays whole.

The texts are dealt into shards of a few megabytes. First the recurring passages
are confirmed: each shard names every window once, and windows named by several
shards, or standing in one shard twice, recur. Then each shard compiles the
recurring passages that it holds into Aho-Corasick automata and streams all its
texts through them to locate every occurrence. A text thus passes the automata of
its own shard, not those of the whole corpus, and the work grows with the input.

Naming all windows would shuffle every word of the corpus. Two equal windows
share the phrase of `phrase` words with the smallest fingerprint in them, so only
these phrases are counted before (about one for seven words); windows whose phrase
occurs once cannot repeat. A fixed-size bitmap of the phrases that recur tells
each shard which windows to name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.bitmaps import Bitmap, bitmap
from ledgerline.llm.words import WordReader, Words

#: Runs of words that two characters can spell. Nodes of an automaton search their
#: branches one by one, so few characters make it fast.
_SPELLINGS = 1 << 16


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest (`pick`) of every `width` consecutive values."""
    reach, best = 1, values
    while reach < width:
        step = min(reach, width - reach)
        best = pick(best[:-step], best[step:])
        reach += step
    return best


def _window_starts(words: Words, length: int) -> np.ndarray:
    """Whether a window of `length` words of one text starts at each word."""
    left = np.repeat(words.offsets[1:], words.counts()) - np.arange(len(words.hashes))
    return left >= length


def _phrases(words: Words, length: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the phrases at every word, and the smallest one in the window starting there."""
    padded = Words(np.concatenate([words.hashes, np.zeros(length, np.uint64)]), np.array([0, len(words.hashes) + length]))
    phrases = padded.runs(phrase)[0]
    return phrases, _sliding(phrases, length - phrase + 1, np.minimum)[: len(words.hashes)]


def recurring_phrases(texts: DataFrame, length: int, phrase: int) -> DataFrame:
    """Fingerprints (one bigint column) of the windows' smallest phrases that occur at two places or more."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            words = reader.read(batch["text"])
            starts = _window_starts(words, length)
            if not starts.any():
                continue
            phrases, smallest = _phrases(words, length, phrase)
            span = length - phrase + 1
            known = np.concatenate([np.zeros(span - 1, np.uint64), np.where(starts, smallest, 0)])
            chosen = phrases[: len(starts) + span - 1]
            around = np.concatenate([known, np.zeros(span - 1, np.uint64)])
            found, n = np.unique(chosen[chosen == _sliding(around, span, np.maximum)[: len(chosen)]], return_counts=True)
            yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.minimum(n, 2).astype(np.int32))], ["phrase", "n"])

    return (texts.select("text").mapInArrow(count, "phrase long, n int")
            .groupBy("phrase").agg(F.sum("n").alias("n")).where("n > 1").select("phrase"))


def _spell(numbers: np.ndarray) -> str:
    """Two characters for every number: the first below 512, the second from 512 on."""
    return np.stack([numbers >> 8, (numbers & 255) + 512], axis=1).astype("<u4").tobytes().decode("utf-32-le")


class _Shard:
    """The texts of one shard in a fixed order, with the place of every word."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("key", "ascending"), ("text", "ascending")]).combine_chunks()
        self.words = WordReader().read(self.rows["text"])
        self.owner = self.words.owner()
        self.start = np.arange(len(self.owner)) - self.words.offsets[self.owner]
        keys = self.rows["key"].combine_chunks().dictionary_encode()
        self.text_number = keys.indices.fill_null(len(keys.dictionary)).to_numpy()[self.owner]


def _recurring_windows(shards: DataFrame, recurring, length: int, phrase: int) -> DataFrame:
    """(shard, word, earlier) of the windows to locate: `word` is where one starts first in its shard.

    `earlier` tells that it stands in another shard before that.
    """

    def name(rows: pa.Table) -> pa.Table:
        phrases: Bitmap = recurring.value
        shard = _Shard(rows)
        at = np.flatnonzero(_window_starts(shard.words, length))
        if len(at):
            at = at[phrases.holds(_phrases(shard.words, length, phrase)[1][at])]
        at = at[np.lexsort((shard.start[at], shard.text_number[at]))]
        fingerprints, window_at = shard.words.runs(length)
        found, first, n = np.unique(fingerprints[np.searchsorted(window_at, at)], return_index=True, return_counts=True)
        at = at[first]
        return pa.table({"window": found.view(np.int64), "shard": pa.repeat(rows["shard"][0], len(at)),
                         "key": shard.rows["key"].take(pa.array(shard.owner[at])), "start": shard.start[at].astype(np.int32),
                         "word": at.astype(np.int32), "again": n > 1})

    kind = shards.schema["key"].dataType.simpleString()
    order = Window.partitionBy("window").orderBy(F.col("key").asc_nulls_last(), "start")
    return (shards.groupBy("shard").applyInArrow(name, f"window long, shard int, key {kind}, start int, word int, again boolean")
            .select("shard", "word", "again", (F.rank().over(order) > 1).alias("earlier"))
            .where("again OR earlier").select("shard", "word", "earlier"))


def _locate(words: Words, passages: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every occurrence of the windows that start at the ascending words `passages`, as (first word, number of the passage).

    The automata read `step` words at once, spelled as two characters, so the
    texts pass them once for each offset. Two characters tell _SPELLINGS runs
    apart; one automaton takes the passages that cover no more words than that.
    """
    step = max(n for n in range(1, 6) if length % n == 0)
    size = length // step
    runs = np.zeros(len(words.hashes), np.uint64)
    found, at = words.runs(step)
    runs[at] = found
    covered = np.cumsum(np.minimum(np.diff(passages, prepend=-length), length))
    cuts = np.flatnonzero(np.diff(covered // (_SPELLINGS - length), prepend=-1, append=-1))
    for first, last in pairwise(cuts):
        patterns = runs[passages[first:last, None] + np.arange(0, length, step)]
        known, number = np.unique(patterns, return_inverse=True)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        spelled = _spell(number.ravel())
        for i in range(len(patterns)):
            automaton.add_word(spelled[2 * size * i : 2 * size * (i + 1)], int(first) + i)
        automaton.make_automaton()
        number = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        number[known[number] != runs] = _SPELLINGS
        for offset in range(step):
            text = number[offset::step]
            # Of neighbouring runs that no passage holds, one is enough to part the others.
            read = np.flatnonzero((text < _SPELLINGS) | (np.append(0, text[:-1]) < _SPELLINGS))
            hits = np.array(list(automaton.iter(_spell(text[read]))), np.int64).reshape(-1, 2)
            yield read[hits[:, 0] // 2 - size + 1] * step + offset, hits[:, 1]


def _repeating(shard: _Shard, passages: pa.Table, length: int) -> np.ndarray:
    """Whether a repeating window starts at each word of the shard."""
    repeats = np.zeros(len(shard.owner), bool)
    passages = passages.sort_by("word")
    first, earlier = passages["word"].to_numpy(), passages["earlier"].to_numpy()
    for at, passage in _locate(shard.words, first, length):
        home = first[passage]
        original = (shard.text_number[at] == shard.text_number[home]) & (shard.start[at] == shard.start[home])
        repeats[at[earlier[passage] | ~original]] = True
    return repeats & _window_starts(shard.words, length)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 20,
                   phrase: int = 8, bitmap_bits: int = 27, shard_bytes: int = 4 << 20) -> DataFrame:
    """Every row of `documents` as (key, n_words, n_removed, kept).

    `kept` is the text's words less those covered by a repeating window, joined
    by one space; words are split at ASCII white space and compared unchanged. A
    NULL or blank text has no words, and a text of fewer than `length` words
    loses none. Rows with one key count as one text: equal ones keep or lose the
    same words. Rows with a NULL key count as one text after all others. More than
    2 ** `bitmap_bits` recurring phrases make the job name more windows than
    needed, with the same result. A shard holds about `shard_bytes` of text.
    """
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = bitmap(recurring_phrases(texts, length, phrase), bitmap_bits)
    recurring = documents.sparkSession.sparkContext.broadcast(found)
    n_shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // shard_bytes
    shards = texts.withColumn("shard", F.pmod(F.xxhash64("key", "text"), F.lit(n_shards)).cast("int"))

    def keep(rows: pa.Table, passages: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        repeats = np.flatnonzero(_repeating(shard, passages, length))
        size = len(shard.owner) + 1
        covered = np.cumsum(np.bincount(repeats, minlength=size) - np.bincount(repeats + length, minlength=size)) > 0
        n_removed, kept = [], []
        for line, first, last in zip(shard.rows["text"].cast(pa.binary()), shard.words.offsets, shard.words.offsets[1:], strict=False):
            gone = covered[first:last]
            n_removed.append(int(gone.sum()))
            kept.append(b" ".join(compress((line.as_py() or b"").split(), (~gone).tolist())))
        return pa.table({"key": shard.rows["key"], "n_words": shard.words.counts().astype(np.int64),
                         "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = texts.schema["key"].dataType.simpleString()
    passages = _recurring_windows(shards, recurring, length, phrase)
    return (shards.groupBy("shard").cogroup(passages.groupBy("shard"))
            .applyInArrow(keep, f"key {kind}, n_words long, n_removed long, kept string")
            .withColumnRenamed("key", key))
