"""Words of whole texts as 64-bit fingerprints, computed on Arrow buffers without a loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: ASCII space and the controls tab to carriage return.
WHITE_SPACE = frozenset([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word of letters and digits: all of ASCII but 0-9, A-Z and a-z.
PUNCTUATION = frozenset(range(0x80)) - {*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 20


def _powers(base: np.uint64, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """Word fingerprints of consecutive texts; those of text i are hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owner(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self)), self.counts())

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of every `length` consecutive words of one text, and the number of the first word."""
        if len(self.hashes) < length:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        run = np.zeros(len(self.hashes) - length + 1, np.uint64)
        for k in range(length):
            run *= _STEP
            run += self.hashes[k : k + len(run)]
        owner = self.owner()
        start = np.flatnonzero(owner[: len(run)] == owner[length - 1 :])
        return mix(run[start]), start


def portions(batches: Iterable[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work whose memory grows with a batch's words."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


class WordReader:
    """Reads string columns into `Words`.

    A null text has no words. Lower-casing touches A-Z only.
    """

    def __init__(self, separators: frozenset[int] = WHITE_SPACE, lower: bool = False) -> None:
        self._ends = np.zeros(256, bool)
        self._ends[list(separators)] = True
        self._value = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
        if lower:
            self._value[0x41:0x5B] = self._value[0x61:0x7B]
        self._up = self._down = np.empty(0, np.uint64)

    def _slices(self, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of whole texts of about _SLICE_BYTES, so that the work arrays stay in the processor's cache."""
        first = 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE_BYTES, "right")) - 1)
            yield first, last
            first = last

    def read(self, column: pa.Array) -> Words:
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
        text = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        hashes, counts = [], []
        for first, last in self._slices(bounds):
            found, n = self._read(text[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
            hashes.append(found)
            counts.append(n)
        total = np.concatenate(counts) if counts else np.empty(0, np.int64)
        return Words(np.concatenate(hashes) if hashes else np.empty(0, np.uint64), np.concatenate([[0], np.cumsum(total)]))

    def _read(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(text):
            return np.empty(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
        if len(text) > len(self._up):
            self._up, self._down = _powers(_STEP, len(text)), _powers(_INVERSE, len(text))
        inside = ~self._ends[text]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < len(text)]
        begins[edges] = inside[edges]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.empty(0, np.uint64), np.zeros(len(bounds) - 1, np.int64)
        value = self._value[text]
        value *= self._up[: len(text)]
        value *= inside
        sums = np.add.reduceat(value, starts) * self._down[starts]
        return mix(sums), np.diff(np.searchsorted(starts, bounds))
