"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Candidates come from a MinHash forest. Each tree is a trie of signatures, sequences of
minimum hashes, and texts meet in the branch of a common prefix. Two texts share a
minimum with the probability of their similarity, so short prefixes miss few pairs
and let many strangers meet. Each text therefore begins with long prefixes and
shortens them, first in the trees where its branches hold few texts, until a partner at
the threshold meets it with the wanted probability.

Pairs are compared exactly in the branch where they meet, and only in the first one, so
the work grows with the number of candidate pairs. Texts of the same words are joined
beforehand and stand in the forest once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.blocks import compare_groups
from ledgerline.llm.words import WordReader, Words, mix, portions
from ledgerline.operators.graphs import connected_components
from ledgerline.sources.staging import stage

LONGEST_PREFIX = 16
#: Prefix lengths that a text chooses from.
_DEPTHS = 4


def prefix_length(similarity: float, trees: int, recall: float) -> int:
    """The longest prefix by which a pair of this similarity meets in some tree with probability `recall`."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of `length` words and their bounds by text; a shorter text is one run."""
    found, start = words.runs(length)
    owner = words.owner()[start] if len(start) else np.empty(0, np.int64)
    count = words.counts()
    short = np.flatnonzero((count > 0) & (count < length))
    if len(short):
        whole = [mix(mix(words.hashes[words.offsets[i] : words.offsets[i + 1]] + np.arange(1, count[i] + 1, dtype=np.uint64))
                     .sum(keepdims=True, dtype=np.uint64))[0] for i in short]
        at = np.searchsorted(owner, short)
        found, owner = np.insert(found, at, np.array(whole, np.uint64)), np.insert(owner, at, short)
    return found, np.searchsorted(owner, np.arange(len(words) + 1))


def _sketches(texts: DataFrame, length: int, trees: int, shortest: int, longest: int) -> DataFrame:
    """(key, words_a, words_b, signatures): a 128-bit fingerprint of the word sequence, and for
    each tree the branches of all prefixes in use, from short to long; texts without words have neither."""
    factors = mix(np.arange(1, trees * longest + 1, dtype=np.uint64)) | np.uint64(1)
    depths = longest - shortest + 1

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in portions(batches):
            words = reader.read(batch["text"])
            some = np.flatnonzero(words.counts())
            place = (np.arange(len(words.hashes)) - words.offsets[words.owner()] + 1).astype(np.uint64)
            sequence = [np.add.reduceat(mix(words.hashes ^ mix(place + np.uint64(seed))), words.offsets[some])
                        if len(some) else np.empty(0, np.uint64) for seed in (0, 1 << 40)]
            found, bounds = shingles(words, length)
            branches = np.zeros((len(some), trees, depths), np.uint64)
            for tree in range(trees if len(some) else 0):
                branch = np.full(len(some), tree, np.uint64)
                for depth in range(1, longest + 1):
                    branch = mix(branch + np.minimum.reduceat(found * factors[tree * longest + depth - 1], bounds[some]))
                    if depth >= shortest:
                        branches[:, tree, depth - shortest] = branch
            fingerprints = [None] * 2
            for k, values in enumerate(sequence):
                whole = np.zeros(len(words), np.int64)
                whole[some] = values.view(np.int64)
                fingerprints[k] = pa.array(whole, mask=words.counts() == 0)
            offsets = np.concatenate([[0], np.cumsum((words.counts() > 0) * trees)]).astype(np.int32)
            prefixes = pa.FixedSizeListArray.from_arrays(pa.array(branches.ravel().view(np.int64)), depths).cast(pa.list_(pa.int64()))
            yield pa.record_batch([batch["key"], *fingerprints, pa.ListArray.from_arrays(pa.array(offsets), prefixes)],
                                  ["key", "words_a", "words_b", "signatures"])

    return texts.mapInArrow(sketch, "key long, words_a long, words_b long, signatures array<array<long>>")


def choose_depths(sizes: np.ndarray, trees: int, shortest: int, similarity: float, recall: float) -> np.ndarray:
    """The prefix that a text uses in each tree where its shortest branch holds others, counted from the shortest.

    `sizes` are the numbers of texts in its branches, a row for each such tree. In all
    other trees the shortest prefix costs nothing. Prefixes are as short as a limit on
    the size allows, and the limit rises until the recall is reached.
    """
    missed = (1 - similarity**shortest) ** (trees - len(sizes))
    for limit in np.unique(sizes):
        fits = sizes <= limit
        depth = np.where(fits.any(1), fits.argmax(1), sizes.shape[1] - 1)
        if 1 - missed * np.prod(1 - similarity ** (shortest + depth)) >= recall:
            return depth
    return np.zeros(len(sizes), np.int64)


def _meetings(distinct: DataFrame, trees: int, shortest: int, longest: int, similarity: float, recall: float) -> DataFrame:
    """(first, branches): the branches in which every text meets others; those with the same texts are joined to one."""
    names = [f"prefix_{k}" for k in range(shortest, longest + 1)]
    sizes = [F.count("*").over(Window.partitionBy(*names[: k + 1])).alias(f"size_{k}") for k in range(len(names))]
    standing = (distinct.select("first", F.explode("signatures").alias("branch"))
                .select("first", *[F.col("branch")[k].alias(name) for k, name in enumerate(names)])
                .select("first", F.array(*names).alias("branch"), *sizes).where("size_0 > 1")
                .select("first", F.struct("branch", F.array(*[f"size_{k}" for k in range(len(names))]).alias("size")).alias("tree")))
    standing = stage(standing.groupBy("first").agg(F.collect_list("tree").alias("trees")), "forest")

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = []
            for own in batch["trees"].to_pylist():
                size = np.array([t["size"] for t in own])
                depth = choose_depths(size, trees, shortest, similarity, recall)
                asked += [t["branch"][d] for t, d, n in zip(own, depth, size, strict=True) if n[d] > 1]
            yield pa.record_batch([pa.array(asked, pa.int64())], ["branch"])

    asked = standing.select("trees").mapInArrow(choose, "branch long").distinct()
    inner = F.filter(F.flatten(F.transform("trees", lambda t: F.arrays_zip(t["branch"].alias("branch"), t["size"].alias("size")))),
                     lambda b: b["size"] > 1)
    members = stage(standing.select("first", F.explode(F.transform(inner, lambda b: b["branch"])).alias("branch"))
                    .join(asked, "branch", "left_semi"), "branches")
    alike = members.groupBy("branch").agg(F.count("*").alias("n"), F.sum(F.xxhash64("first").cast("decimal(20,0)")).alias("who"))
    kept = alike.groupBy("n", "who").agg(F.min("branch").alias("branch")).select("branch")
    return members.join(kept, "branch", "left_semi").groupBy("first").agg(F.collect_set("branch").alias("branches"))


def _met_before(earlier: pa.ListArray) -> np.ndarray:
    """Which texts share a branch that comes before this one, as a boolean matrix."""
    met = np.zeros((len(earlier), len(earlier)), bool)
    owner, branch = np.repeat(np.arange(len(earlier)), earlier.value_lengths().to_numpy()), earlier.flatten().to_numpy()
    order = np.argsort(branch, kind="stable")
    for texts in np.split(owner[order], np.flatnonzero(np.diff(branch[order])) + 1):
        if len(texts) > 1:
            met[np.ix_(texts, texts)] = True
    return met


def _linker(length: int, similarity: float):
    """Tells which texts that meet for the first time have `similarity` or more, from their sets of runs."""

    def links(members: pa.StructArray, split: int) -> np.ndarray:
        found, bounds = shingles(WordReader().read(members.field("text")), length)
        sets = [np.unique(found[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
        size = np.array([len(s) for s in sets])
        _, number = np.unique(np.concatenate(sets), return_inverse=True)
        edges = np.concatenate([[0], np.cumsum(size)])
        asked = ~_met_before(members.field("earlier"))
        asked &= np.minimum.outer(size, size) >= similarity * np.maximum.outer(size, size)
        asked &= np.arange(len(size)) >= max(split, 1)
        held = np.zeros(int(number.max()) + 1, bool)
        out = np.zeros((len(size), len(size)), bool)
        for i in range(split or len(size)):
            others = np.flatnonzero(asked[i, i + 1 :]) + i + 1
            if not len(others):
                continue
            own = number[edges[i] : edges[i + 1]]
            held[own] = True
            starts = np.concatenate([[0], np.cumsum(size[others])[:-1]])
            common = np.add.reduceat(held[np.concatenate([number[edges[j] : edges[j + 1]] for j in others])], starts, dtype=np.int64)
            held[own] = False
            out[i, others] = common >= similarity * (size[i] + size[others] - common)
        return out[:split, split:] if split else out | out.T

    return links


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5,
                    similarity: float = 0.8, trees: int = 16, recall: float = 0.995) -> DataFrame:
    """(key, class_id, n_links) of every row.

    Two texts link if the Jaccard similarity of their sets of `length`-word runs is
    `similarity` or more; a text of fewer words is one run. n_links counts all
    linked rows, equal texts included, and class_id is the smallest key reached
    over links. A NULL or blank text links with nothing. Rows that repeat a key
    count as copies. Keys are bigints; other columns are ignored.
    """
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shortest = max(1, prefix_length(similarity, trees, recall) - 1)
    longest = shortest + _DEPTHS - 1
    sketches = stage(_sketches(texts, length, trees, shortest, longest), "sketches")
    words = ["words_a", "words_b"]
    firsts = stage(sketches.where("words_a is not null").groupBy(*words)
                   .agg(F.min("key").alias("first"), F.count("*").alias("copies"), F.any_value("signatures").alias("signatures")),
                   "distinct-texts")
    met = _meetings(firsts, trees, shortest, longest, similarity, recall)
    earlier = F.filter("branches", lambda b: b < F.col("component"))
    members = (texts.join(met.withColumnRenamed("first", "key"), "key").dropDuplicates(["key"])
               .join(firsts.select(F.col("first").alias("key"), "copies"), "key")
               .withColumn("component", F.explode("branches"))
               .select("component", "key", "copies", F.struct("text", earlier.alias("earlier")).alias("member")))
    linked = stage(compare_groups(members, "member", _linker(length, similarity)), "links")
    classes = connected_components(linked, "key", "root").select(F.col("vertex").alias("first"), "component")
    counts = linked.groupBy(F.col("key").alias("first")).agg(F.sum("n_links").alias("linked"))
    found = (firsts.join(classes, "first", "left").join(counts, "first", "left")
             .select(*words, F.coalesce("component", "first").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")))
    return (sketches.select("key", *words).join(found, words, "left")
            .select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"),
                    F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")))
