"""Exact comparison of all members of a group, in blocks that no hot group can outgrow.

A group is cut into blocks by a hash of the key, and each pair of blocks is a task
of its own. What leaves a pair of blocks is one row per linked member, never a row
per pair: its number of links there and the smallest member it is joined to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOCK = 1024


def runs(batches: Iterable[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal values in the bigint `columns`, whole even across batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in columns], 1)
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        edges = [0, *cuts.tolist(), len(keys)]
        for a, b in zip(edges, edges[1:], strict=False):
            key = tuple(keys[a])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(a, b - a))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def roots(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric boolean matrix is joined to, over any number of links."""
    label = np.arange(len(linked))
    while True:
        around = np.where(linked, label, len(label)).min(1, initial=len(label))
        after = np.minimum(label, around)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def compare_groups(members: DataFrame, payload: str, links: Callable[[pa.Array, int], np.ndarray]) -> DataFrame:
    """(key, root, n_links) of members that link to others of their group.

    `members` has bigint `component`, `key`, `copies` and the column `payload`.
    `links(payloads, split)` tells which of the first `split` payloads link to
    which of the others, as a boolean matrix; with `split` 0 it compares all with
    all. n_links counts a linked member as often as it has copies. A member has a
    row for each pair of blocks in which it links.
    """
    sizes = members.groupBy("component").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    dealt = (members.join(sizes.select("component", blocks.alias("blocks")), "component")
             .withColumn("own", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("own", "other").cast("long").alias("low"),
                     F.greatest("own", "other").cast("long").alias("high"), "own", "key", "copies", payload))
    task = ["component", "low", "high"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, task):
            own, key, copies = (table[c].to_numpy() for c in ("own", "key", "copies"))
            order = np.lexsort((key, own))
            split = int((own == own.min()).sum()) if table["low"][0] != table["high"][0] else 0
            if table["low"][0] != table["high"][0] and split == len(own):
                continue
            key, copies = key[order], copies[order]
            found = links(table[payload].combine_chunks().take(pa.array(order)), split)
            if split:
                whole = np.zeros((len(key), len(key)), bool)
                whole[:split, split:] = found
                whole[split:, :split] = found.T
                found = whole
            np.fill_diagonal(found, False)
            some = found.any(1)
            if some.any():
                by_key = np.argsort(key, kind="stable")
                root = np.empty(len(key), np.int64)
                root[by_key] = key[by_key][roots(found[np.ix_(by_key, by_key)])]
                yield pa.record_batch([pa.array(key[some]), pa.array(root[some]), pa.array((found @ copies)[some])],
                                      ["key", "root", "n_links"])

    return (dealt.repartition(*task).sortWithinPartitions(*task)
            .mapInArrow(compare, "key long, root long, n_links long"))
