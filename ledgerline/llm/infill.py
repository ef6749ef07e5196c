"""Texts rearranged so that a language model learns to fill in a missing middle.

A text is cut into lines at two of its line boundaries. The offsets of all
boundaries are kept in a compressed sorted set, split by their upper bits into
containers. Each container has the smallest of three forms: a list of values, a
bitmap, or runs of consecutive values. Counts summed over the containers tell which
of them holds the k-th boundary, and the container then finds it by itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOW_BITS = 16
_WORDS = (1 << _LOW_BITS) // 64


class _Listed:
    """Values one by one, two bytes each."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = values.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self._values[rank])


class _Bitmap:
    """One bit for each possible value, with the number of values before each word."""

    def __init__(self, values: np.ndarray) -> None:
        self._words = np.zeros(_WORDS, np.uint64)
        np.bitwise_or.at(self._words, values >> 6, np.uint64(1) << (values & 63).astype(np.uint64))
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self._before, rank, "right")) - 1
        bits = np.unpackbits(self._words[word : word + 1].view(np.uint8), bitorder="little")
        return (word << 6) + int(np.flatnonzero(bits)[rank - self._before[word]])


class _Runs:
    """First values of runs of consecutive values, with the number of values before each run."""

    def __init__(self, values: np.ndarray, firsts: np.ndarray) -> None:
        self._starts, self._before = values[firsts].astype(np.uint16), firsts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self._before, rank, "right")) - 1
        return int(self._starts[run]) + rank - int(self._before[run])


def _container(values: np.ndarray) -> _Listed | _Bitmap | _Runs:
    firsts = np.concatenate([[0], np.flatnonzero(np.diff(values) != 1) + 1])
    smallest = min(2 * len(values), 4 * len(firsts), 8 * _WORDS)
    if smallest == 4 * len(firsts):
        return _Runs(values, firsts)
    return _Listed(values) if smallest == 2 * len(values) else _Bitmap(values)


class OffsetSet:
    """A sorted set of distinct offsets that finds its k-th member."""

    def __init__(self, offsets: np.ndarray) -> None:
        upper = offsets >> _LOW_BITS
        edges = [0, *(np.flatnonzero(np.diff(upper)) + 1).tolist(), len(offsets)]
        self._before = np.array(edges)
        self._upper = upper[edges[:-1]] if len(offsets) else upper
        low = offsets & ((1 << _LOW_BITS) - 1)
        self._containers = [_container(low[a:b]) for a, b in zip(edges, edges[1:], strict=False) if b > a]

    def __len__(self) -> int:
        return int(self._before[-1])

    def select(self, rank: int) -> int:
        """The member that `rank` others precede."""
        which = int(np.searchsorted(self._before, rank, "right")) - 1
        return (int(self._upper[which]) << _LOW_BITS) + self._containers[which].select(rank - int(self._before[which]))


def line_boundaries(text: str) -> OffsetSet:
    """Offsets, in characters, of the start of the text and of the end of each of its lines."""
    data = np.frombuffer(text.encode(), np.uint8)
    breaks = np.flatnonzero(data == 0x0A)
    ends = breaks + 1
    if len(data) != len(text):
        ends = ends - np.searchsorted(np.flatnonzero((data & 0xC0) == 0x80), breaks)
    last = [len(text)] if text and not text.endswith("\n") else []
    return OffsetSet(np.concatenate([[0], ends, last]).astype(np.int64))


def _cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Number of lines, and the offsets after two numbers of lines, each taken modulo all that are possible."""
    rows = []
    for text, a, b in zip(texts, one, other, strict=True):
        ends = line_boundaries(text)
        first, second = sorted((a % len(ends), b % len(ends)))
        rows.append((len(ends) - 1, ends.select(first), ends.select(second)))
    return pd.DataFrame(rows, columns=["units", "first", "second"])


class Markers(NamedTuple):
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def restore_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    last = F.substring_index(output, markers.middle, -1)
    before = F.substring_index(output, markers.middle, 1)
    prefix_first = F.concat(F.substring_index(F.substring_index(before, markers.prefix, -1), markers.suffix, 1), last,
                            F.substring_index(before, markers.suffix, -1))
    suffix_first = F.concat(F.substring_index(before, markers.prefix, -1), last,
                            F.substring_index(F.substring_index(before, markers.suffix, -1), markers.prefix, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
                   percent_suffix_first: int = 50, markers: Sequence[str] = Markers()) -> DataFrame:
    """(key, text, units, form, first, second, output) of every row.

    `percent` of the texts are cut into prefix, middle and suffix after two numbers
    of lines, `first` and `second` characters from the start, and put together as
    prefix, suffix, middle (`psm`) or suffix, prefix, middle (`spm`), each part behind
    its marker. Seed and key alone decide the cuts and the form, so that a repeated
    key gets the same ones and any run gives the same result. A text without
    characters, or with a marker in it, stays as it is (`plain`), with NULL offsets. A
    NULL text is empty, a NULL key counts as an empty one, and other columns are
    ignored.
    """
    markers = Markers(*markers)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    chance = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    rows = documents.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                            *[c.alias(f"chance_{k}") for k, c in enumerate(chance)])
    marked = F.col("text") == ""
    for marker in markers:
        marked = marked | F.col("text").contains(marker)
    form = (F.when(marked | (F.col("chance_2") % 100 >= percent), "plain")
            .when(F.col("chance_3") % 100 < percent_suffix_first, "spm").otherwise("psm"))
    cuts = F.pandas_udf(_cuts, "units long, first long, second long")
    rows = rows.withColumn("cuts", cuts("text", "chance_0", "chance_1")).withColumn("form", form)
    first, second = F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    prefix = F.concat(F.lit(markers.prefix), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(markers.middle), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(markers.suffix), F.substring("text", second + 1, F.char_length("text")))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")))
    cut = F.col("form") != "plain"
    return rows.select(F.col("key").alias(key), F.col("text").alias(text), F.col("cuts.units").alias("units"), "form",
                       F.when(cut, F.col("cuts.first")).alias("first"), F.when(cut, F.col("cuts.second")).alias("second"),
                       output.alias("output"))
