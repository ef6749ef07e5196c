"""Shards of documents along a Hilbert curve over their metadata.

Each dimension is cut into bins of about equal row counts that keep its order.
The bins of a row are a cell of a cube, and the Hilbert curve visits the cells so
that neighbours on the curve are neighbours in the cube. Rows sorted by their
place on the curve and cut into runs give files that each span a small range of
every dimension, so that filters on any of them skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.staging import stage


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of every row of `cells`, whose columns are coordinates of `bits` bits.

    Works from the coarsest bit to the finest: the part of the cube a point lies
    in mirrors or swaps the axes of the curve inside that part.
    """
    axes = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in axes:
            inside = (axis >> bit) & 1 == 1
            swap = np.where(inside, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(inside, lower, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    axes ^= turn
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << 1) | ((axis >> bit) & 1)
    return place


class Curve:
    """A Hilbert curve over some columns, with the bins that `rows` give.

    Bins of numbers come from approximate quantiles, those of text from the exact ranks
    of its values, so that values with a long common start are told apart.
    """

    def __init__(self, rows: DataFrame, dimensions: Sequence[str], bits: int = 4) -> None:
        self._bits = bits
        numbers = [c for c in dimensions if isinstance(rows.schema[c].dataType, T.NumericType)]
        shares = [k / (1 << bits) for k in range(1, 1 << bits)]
        cuts = rows.agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in numbers]).first() if numbers else {}
        self._limits = {c: sorted(set(cuts[c] or [])) if c in numbers else text_limits(rows, c, 1 << bits) for c in dimensions}

    def place(self, rows: DataFrame) -> Column:
        """The place of each row on the curve; NULLs lie in the first bin."""
        bits = self._bits

        def place(*cells: pd.Series) -> pd.Series:
            return pd.Series(hilbert_index(np.stack([c.to_numpy(np.int64) for c in cells], 1), bits))

        passed = [sum((F.coalesce(F.col(c) > F.lit(limit), F.lit(False)).cast("int") for limit in limits), F.lit(0))
                  for c, limits in self._limits.items()]
        return F.pandas_udf(place, "long")(*passed)


def text_limits(rows: DataFrame, column: str, bins: int) -> list[str]:
    """The values that end each of `bins` runs of about equal row counts, in the order of the text."""
    counts = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.count("*").alias("n"))
    laid = stage(counts.repartitionByRange("value").select("*", F.spark_partition_id().alias("range")), "values")
    before, starts = 0, []
    for number, size in sorted(laid.groupBy("range").agg(F.sum("n")).collect()):
        starts.append((number, before))
        before += size
    so_far = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    reached = laid.join(rows.sparkSession.createDataFrame(starts, "range int, before long"), "range").withColumn("so_far", so_far)
    ends = F.floor(F.col("so_far") * bins / max(before, 1)) > F.floor((F.col("so_far") - F.col("n")) * bins / max(before, 1))
    return sorted(r.value for r in reached.where(ends & (F.col("so_far") < before)).select("value").collect())


def ranked(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """`rows` with `rank`, their place from 0 in the order of the columns `order`, and their number.

    Rows are dealt out and sorted by range; the rank is the row's place in its
    range plus the sizes of the ranges before, so no task sees more than a range.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    laid = stage(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                 .select("*", F.spark_partition_id().alias("range"), in_range.alias("place")), "ranked")
    sizes = sorted((r["range"], r["count"]) for r in laid.groupBy("range").count().collect())
    before, offsets = 0, []
    for number, size in sizes:
        offsets.append((number, before))
        before += size
    starts = rows.sparkSession.createDataFrame(offsets, "range int, before long")
    return laid.join(starts, "range").withColumn("rank", F.col("before") + F.col("place")).drop("range", "place", "before"), before


_ORDER = ("_curve", "_checksum", "_key")


def _measured(documents: DataFrame, key: str, text: str) -> DataFrame:
    """`documents` with the bytes of the text plus one, its checksum and the key, under names of their own."""
    return documents.withColumns({
        "_key": F.col(key), "_size": (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long"),
        "_checksum": F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0).cast("long"))})


def _shards(rows: DataFrame, curve: Curve, shards: int) -> DataFrame:
    """(_key, _size, _checksum, _curve, shard, slot) of every measured row."""
    placed, count = ranked(rows.withColumn("_curve", curve.place(rows)).select(*_ORDER, "_size"), _ORDER)
    count = max(count, 1)
    return (placed.withColumn("shard", F.expr(f"cast(rank * {shards} div {count} as int)"))
            .withColumn("slot", F.col("rank") - F.expr(f"(shard * {count}L + {shards - 1}) div {shards}")))


def assign_shards(documents: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source"),
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, curve, shard, slot) of every row.

    The dimensions are those named and the size, which is the text's UTF-8 bytes
    plus one. Shards are runs of the curve whose row counts differ by one at
    most; slots count from 0 inside a shard. Rows in one cell are ordered by text
    checksum and key, so that equal texts lie together. A NULL text has no bytes.
    Rows with one key each get a slot of their own.
    """
    rows = _measured(documents, key, text)
    return _shards(rows, Curve(rows, [*dimensions, "_size"]), shards).select(
        F.col("_key").alias(key), F.col("_size").alias("size"), F.col("_checksum").alias("text_crc32"),
        F.col("_curve").alias("curve"), "shard", "slot")


def sort_into_shards(documents: DataFrame, shards: int, dimensions: Sequence[str] = ("lang", "source"),
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Whole rows in curve order with their `shard`; written out, each file holds a run of the curve.

    The shards are those of `assign_shards`, told to the rows by the first row of
    each shard, with which every row compares itself. A column of the name `shard` is
    replaced; all others keep their values.
    """
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"),
                             *dict.fromkeys([*dimensions, key, text]))
    rows = _measured(whole, key, text)
    curve = Curve(rows, [*dimensions, "_size"])
    firsts = _shards(rows, curve, shards).where("slot = 0 and shard > 0").orderBy("shard").select(*_ORDER).collect()
    rows = rows.withColumn("_curve", curve.place(rows))
    kinds = rows.select(*_ORDER).schema
    own = F.struct(*_ORDER)
    passed = [(own >= F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(first, kinds, strict=True)])).cast("int")
              for first in firsts]
    kept = [F.col(f"document.`{c}`").alias(c) for c in documents.columns if c.lower() != "shard"]
    return (rows.withColumn("_shard", sum(passed, F.lit(0)))
            .repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).select(*kept, F.col("_shard").alias("shard")))
