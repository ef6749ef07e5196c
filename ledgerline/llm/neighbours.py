"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours. The lists start from
vectors on the same side of random hyperplanes and improve in rounds: a vector's
neighbours, and those that list it, are probably near each other, so each round
compares them all and every list keeps its best. Rounds end when they bring few
new links to lists that have room for more.

A list filled with links is saturated: there may be more. Its vector is then
compared with everything it is joined to over links, however many that are. In
the end vectors are compared with all others until enough of them have links; if
too few of these were found, the search goes on from other hyperplanes, with lists
twice as long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerline.llm.blocks import compare_groups, roots, runs
from ledgerline.operators.graphs import connected_components
from ledgerline.sources.staging import stage

_BUCKET = 64
_FINER = 12
_AUDITED_AT_ONCE = 8_000
_PAIRS = "key long, other long, cosine double, linked boolean"


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of length one in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _nearest(groups: DataFrame, columns: list[str], keep: int, threshold: float) -> DataFrame:
    """The `keep` nearest others of every vector inside its group, and a link to its first root there."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, columns):
            if table.num_rows < 2:
                continue
            order = np.argsort(table["key"].to_numpy(), kind="stable")
            key = table["key"].to_numpy()[order]
            unit = _matrix(table["vector"])[order]
            cosine = unit @ unit.T
            root = roots(cosine >= threshold)
            np.fill_diagonal(cosine, -2)
            best = np.argpartition(-cosine, min(keep, len(key) - 1) - 1, axis=1)[:, :keep]
            rows = np.repeat(np.arange(len(key)), best.shape[1])
            joined = np.flatnonzero(root != np.arange(len(key)))
            a, b = np.concatenate([rows, joined]), np.concatenate([best.ravel(), root[joined]])
            other = key[a] != key[b]
            a, b = a[other], b[other]
            yield pa.record_batch([pa.array(key[a]), pa.array(key[b]), pa.array(cosine[a, b]),
                                   pa.array((np.arange(len(other)) >= len(rows))[other] | (cosine[a, b] >= threshold))],
                                  ["key", "other", "cosine", "linked"])

    return groups.repartition(*columns).sortWithinPartitions(*columns).select(*columns, "key", "vector").mapInArrow(compare, _PAIRS)


def code_length(count: int) -> int:
    """The number of hyperplanes that leave about 16 of `count` vectors on the same side of all."""
    return max(1, int(np.log2(max(count / 16, 2))))


def table_count(count: int, threshold: float, meet: float, least: int) -> int:
    """How many tables of hyperplanes let two vectors at the threshold share a bucket with the chance `meet`."""
    once = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** code_length(count)
    return max(least, int(np.ceil(np.log1p(-meet) / np.log1p(-once)))) if 0 < once < 1 else least


def _hyperplane_buckets(vectors: DataFrame, count: int, width: int, tables: int, seed: int) -> DataFrame:
    """(bucket, part, key, vector): vectors on the same side of all hyperplanes of a table, in parts of bounded size.

    A large bucket is split by more hyperplanes, which seldom part near vectors,
    and at random only where these leave too many together.
    """
    bits = code_length(count)
    planes = np.random.default_rng(seed).standard_normal((width, tables * (bits + _FINER)))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(bits + _FINER, dtype=np.int64)
        for batch in batches:
            unit = _matrix(batch["vector"])
            for first in range(0, len(unit), 1_000):
                code = (unit[first : first + 1_000] @ planes > 0).reshape(-1, tables, bits + _FINER) @ weights
                owner = pa.array(np.repeat(np.arange(first, first + len(code)), tables))
                yield pa.record_batch([pa.array(((code >> _FINER) * tables + np.arange(tables)).ravel()),
                                       pa.array((code & ((1 << _FINER) - 1)).ravel()), batch["key"].take(owner)],
                                      ["bucket", "finer", "key"])

    codes = stage(vectors.mapInArrow(deal, "bucket long, finer long, key long"), "buckets")
    more = F.least(F.lit(_FINER), F.ceil(F.log2(F.count("*") / _BUCKET))).cast("int")
    split = codes.groupBy("bucket").agg(F.greatest(F.lit(0), more).alias("more"))
    sides = codes.join(split, "bucket").select("bucket", "key", F.expr("finer & (shiftleft(1L, more) - 1)").alias("side"))
    parts = sides.groupBy("bucket", "side").agg(F.ceil(F.count("*") / _BUCKET).alias("parts"))
    part = F.pmod(F.xxhash64("key", "bucket"), "parts") * (1 << _FINER) + F.col("side")
    return (sides.join(parts, ["bucket", "side"]).withColumn("part", part)
            .join(vectors, "key").select("bucket", "part", "key", "vector"))


def _lists(pairs: DataFrame, length: int, threshold: float) -> DataFrame:
    """(key, other, cosine, full): each vector's `length` nearest of those found, and whether all of them are links."""
    best = F.slice(F.sort_array(F.collect_set(F.struct("cosine", "other")), asc=False), 1, length)
    full = F.coalesce(F.get("best", F.lit(length - 1))["cosine"] >= threshold, F.lit(False))
    return (pairs.groupBy("key").agg(best.alias("best")).select("key", full.alias("full"), F.inline("best"))
            .select("key", "other", "cosine", "full"))


def _descend(lists: DataFrame, vectors: DataFrame, length: int, threshold: float) -> DataFrame:
    """Pairs from comparing the neighbours of every vector, in both directions, with each other.

    Of those that list a vector about `length` are taken, by a hash of the pair.
    """
    listed = lists.groupBy("other").agg(F.count("*").alias("times"))
    chance = F.pmod(F.xxhash64("key", "other"), F.lit(1 << 20)) / float(1 << 20)
    back = (lists.join(listed, "other").where(chance * F.col("times") < length)
            .select(F.col("other").alias("centre"), "key"))
    around = (lists.select(F.col("key").alias("centre"), F.col("other").alias("key")).union(back)
              .union(lists.select(F.col("key").alias("centre"), "key")).distinct())
    return _nearest(around.join(vectors, "key"), ["centre"], max(2, length // 2), threshold)


def _link_within(threshold: float):
    def links(vectors: pa.Array, split: int) -> np.ndarray:
        unit = _matrix(vectors)
        return unit[: split or None] @ unit[split:].T >= threshold

    return links


def found_share(vectors: DataFrame, found: DataFrame, threshold: float, audited: int) -> float:
    """The mean share of its links that was found, over `audited` vectors that have any.

    Vectors are compared with all others, more and more at once, until so many have
    links or none is left. Copies of one vector are linked without a search, so
    links among them do not count.
    """
    place = F.pmod(F.xxhash64("key", F.lit("audit")), F.lit(1 << 40)) / float(1 << 40)
    count = vectors.count()
    start, size, seen, shares = 0.0, audited, 0, 0.0
    while start < 1 and seen < audited and count:
        end = start + size / count
        sample = vectors.where((place >= start) & (place < end)).select("key", "vector").toArrow()
        if sample.num_rows:
            some = _shares_of(sample, vectors, found, threshold)
            seen, shares = seen + some.seen, shares + (some.shares or 0.0)
        start, size = end, min(2 * size, _AUDITED_AT_ONCE)
    return shares / seen if seen else 1.0


def _shares_of(sample: pa.Table, vectors: DataFrame, found: DataFrame, threshold: float) -> Row:
    """(seen, shares): how many vectors of the sample have links, and the sum of the shares found of each one's."""
    keys, unit = sample["key"].to_numpy(), _matrix(sample["vector"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys), np.int64)
        for batch in batches:
            others, copies = _matrix(batch["vector"]).T, batch["copies"].to_numpy()
            for first in range(0, len(unit), 500):
                total[first : first + 500] += (unit[first : first + 500] @ others >= threshold) @ copies
        yield pa.record_batch([pa.array(keys), pa.array(total)], ["key", "n"])

    true = vectors.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    share = (F.col("linked") - F.col("copies") + 1) / (F.col("n") - F.col("copies"))
    return (true.join(vectors.select("key", "copies"), "key").where("n > copies").join(found.select("key", "linked"), "key")
            .agg(F.count("*").alias("seen"), F.sum(share).alias("shares")).first())


def near_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.9,
                 length: int = 8, tables: int = 8, meet: float = 0.9, rounds: int = 4, settled: float = 0.01,
                 recall: float = 0.97, audited: int = 500) -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Two vectors link if their cosine, in double precision, is `threshold` or more.
    n_links counts linked rows, component_id is the smallest key reached over
    links, and the row with that key is kept. A vector that is NULL, zero, or has
    a NULL or non-finite component links with nothing and is kept. All other
    vectors need one length. Equal vectors stand in the search once. Keys are
    bigints. The search starts from `tables` tables of hyperplanes, or from as many
    as two vectors at the threshold need to share a bucket with the chance `meet`.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"))
    sizes = [r[0] for r in rows.where(_usable("vector")).groupBy(F.size("vector")).count().orderBy(F.desc("count")).collect()]
    linked = [_links_of_one_length(rows.where(_usable("vector") & (F.size("vector") == size)), threshold, length, tables, meet,
                                   rounds, settled, recall, audited) for size in sizes]
    alone = rows.where(~_usable("vector")).select("key", F.lit(0).cast("long").alias("linked"), F.col("key").alias("component_id"))
    return (reduce(DataFrame.union, linked, alone)
            .select(F.col("key").alias(key), F.col("linked").cast("long").alias("n_links"), "component_id",
                    (F.col("key") == F.col("component_id")).alias("kept")))


def _links_of_one_length(usable: DataFrame, threshold: float, length: int, tables: int, meet: float, rounds: int,
                         settled: float, recall: float, audited: int) -> DataFrame:
    """(key, linked, component_id) of every row; all vectors have one length and a direction."""
    vectors = stage(usable.groupBy("vector").agg(F.min("key").alias("key"), F.count("*").alias("copies")), "vectors")
    first = vectors.first()
    count, width = vectors.count(), len(first.vector) if first else 1
    tables = table_count(count, threshold, meet, tables)
    known, met = [], []
    while True:
        buckets = _hyperplane_buckets(vectors.select("key", "vector"), count, width, tables, seed=length)
        pairs = stage(_nearest(buckets, ["bucket", "part"], length, threshold), "pairs")
        met.append(pairs.where("linked").select("key", "other"))
        lists = stage(_lists(reduce(DataFrame.union, [pairs.select("key", "other", "cosine"), *known]), length, threshold), "neighbours")
        for _ in range(rounds):
            pairs = stage(_descend(lists, vectors.select("key", "vector"), length, threshold), "pairs")
            met.append(pairs.where("linked").select("key", "other"))
            seen = lists.select("key", "other", "cosine")
            lists = stage(_lists(seen.union(pairs.select("key", "other", "cosine")), length, threshold), "neighbours")
            links = lists.where(F.col("cosine") >= threshold)
            open_links = links.where(~F.col("full"))
            new = open_links.join(seen, ["key", "other"], "left_anti").count()
            if new <= settled * open_links.count() and not links.isEmpty():
                break
        joined = connected_components(reduce(DataFrame.union, met), "key", "other").withColumnRenamed("vertex", "key")
        links = stage(compare_groups(vectors.join(joined, "key"), "vector", _link_within(threshold)), "links")
        counts = links.groupBy("key").agg(F.sum("n_links").alias("others"))
        found = stage(vectors.select("key", "copies").join(counts, "key", "left")
                      .select("key", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("linked")), "found")
        if length >= count or found_share(vectors, found, threshold, audited) >= recall:
            break
        length *= 2
        known, met = [lists.select("key", "other", "cosine")], [links.select("key", F.col("root").alias("other"))]
    components = connected_components(links, "key", "root").withColumnRenamed("vertex", "key")
    classes = (vectors.select("key", "vector").join(found, "key").join(components, "key", "left")
               .select("vector", "linked", F.coalesce("component", "key").alias("component_id")))
    return usable.join(classes, "vector").select("key", "linked", "component_id")
