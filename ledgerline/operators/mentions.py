"""Records that mention one of many listed ids anywhere in their bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BASE = 0x9E3779B97F4A7C15
_PLACES = 24
_ROWS_AT_ONCE = 1_000


def _windows(data: np.ndarray, length: int) -> np.ndarray:
    """A place below 2 ** _PLACES for every `length` consecutive bytes, equal for equal bytes."""
    if len(data) < length:
        return np.empty(0, np.int64)
    up = np.full(len(data) + 1, _BASE, np.uint64)
    down = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.cumprod(up)[:-1])])
    starts = len(data) - length + 1
    found = (sums[length:] - sums[:-length]) * np.cumprod(down)[:starts]
    found ^= found >> np.uint64(31)
    return (found * np.uint64(_BASE) >> np.uint64(64 - _PLACES)).astype(np.int64)


def mentions(records: DataFrame, ids: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The distinct ``keys`` of records in which one of ``columns`` holds a listed id, byte for byte.

    ``ids`` has one string or binary column; NULL and empty ids match nothing. A table of
    fixed size, filled from the ids, picks the few stretches of each record that may be
    one, and a join compares these exactly. So the list may be long, and no record is
    compared with each id.
    """
    listed = ids.select(F.col(ids.columns[0]).cast("binary").alias("id")).where(F.octet_length("id") > 0).distinct()
    lengths = sorted(r[0] for r in listed.select(F.octet_length("id")).distinct().collect())

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(_windows(np.frombuffer(i, np.uint8), len(i))[0]) for i in batch["id"].to_pylist()]
            yield pa.record_batch([pa.array(found, pa.int64())], ["place"])

    held = np.zeros(1 << _PLACES, bool)
    held[listed.mapInArrow(place, "place long").distinct().toArrow()["place"].to_numpy()] = True
    packed = np.packbits(held)

    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed).astype(bool)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
                part = batch.slice(first, _ROWS_AT_ONCE)
                for column in columns:
                    values = [v or b"" for v in part[column].to_pylist()]
                    whole = b"".join(values)
                    ends = np.cumsum([len(v) for v in values])
                    for length in lengths:
                        start = np.flatnonzero(table[_windows(np.frombuffer(whole, np.uint8), length)])
                        owner = np.searchsorted(ends, start, "right")
                        inside = start + length <= ends[owner] if len(start) else np.zeros(0, bool)
                        start, owner = start[inside], owner[inside]
                        yield pa.record_batch([*(part[k].take(pa.array(owner)) for k in keys),
                                               pa.array([whole[s : s + length] for s in start.tolist()], pa.binary())], [*keys, "id"])

    schema = ", ".join(f"{k} {records.schema[k].dataType.simpleString()}" for k in keys)
    texts = records.select(*keys, *[F.col(c).cast("binary").alias(c) for c in columns])
    return texts.mapInArrow(likely, f"{schema}, id binary").join(listed, "id", "left_semi").select(*keys).distinct()
