"""Mixing documents so that domains reach target shares of the tokens.

A classifier, learned from labelled documents, gives every document a probability
for each domain, so a document counts towards several domains in part. A rate says
how often a document is used. Projected-gradient least squares finds rates, none
below zero or above `most`, for which the expected tokens of each domain match its
target. Every step needs only one sum per domain from the cluster; the rates follow
from the few numbers that the steps so far have sent back.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import PUNCTUATION, WordReader, portions
from ledgerline.sources.staging import stage

_BUCKETS = 1 << 16


class _TermReader:
    """Distinct hashed words of texts, split at white space and, once more, at anything but letters and digits."""

    def __init__(self) -> None:
        self._whole, self._plain = WordReader(lower=True), WordReader(PUNCTUATION, lower=True)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The terms of all texts, where those of each text start, and its number of words."""
        whole, plain = self._whole.read(texts), self._plain.read(texts)
        codes = [w.owner() * _BUCKETS + (w.hashes >> np.uint64(48)).astype(np.int64) for w in (whole, plain)]
        code = np.unique(np.concatenate(codes))
        return code % _BUCKETS, np.searchsorted(code, np.arange(len(whole) + 1) * _BUCKETS), whole.counts()


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """Multinomial logistic regression on the words that a text holds; the last weight of a domain stands alone."""

    domains: list[str]
    weights: np.ndarray

    def probabilities(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.concatenate([np.zeros((1, len(self.domains))), np.cumsum(self.weights[terms], 0, dtype=np.float64)])
        return _softmax(sums[bounds[1:]] - sums[bounds[:-1]] + self.weights[-1])

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, domain: Column, key: str = "doc_id", text: str = "text",
            most_rows: int = 10_000, least_texts: int = 30, rounds: int = 40, step: float = 0.5,
            decay: float = 1e-3) -> DomainModel:
        """Learn from the documents that `labels` gives a `domain`.

        At most `most_rows` labels are used, those with the smallest hashes of the
        key, and of their words those in `least_texts` texts or more. Every weight
        has a step size of its own, which shrinks as it moves.
        """
        chosen = (labels.select(key, domain.cast("string").alias("_domain")).where("_domain is not null")
                  .orderBy(F.xxhash64(key), key).limit(most_rows))

        def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = _TermReader()
            for batch in portions(batches):
                terms, bounds, _ = reader.read(batch["text"])
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(terms.astype(np.int32)))
                yield pa.record_batch([batch["domain"], lists], ["domain", "terms"])

        rows = (documents.select(key, F.col(text).alias("text")).join(chosen, key)
                .select("text", F.col("_domain").alias("domain")).mapInArrow(read, "domain string, terms array<int>").toArrow())
        domains, label = np.unique(np.array(rows["domain"].to_pylist(), str), return_inverse=True)
        lists = rows["terms"].combine_chunks()
        terms, size = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(size)), size)
        common = (np.bincount(terms, minlength=_BUCKETS) >= least_texts)[terms]
        terms, owner = terms[common], owner[common]
        bounds = np.searchsorted(owner, np.arange(len(size) + 1))
        model = cls(domains.tolist(), np.zeros((_BUCKETS + 1, len(domains)), np.float32))
        truth, moved = np.eye(len(domains))[label], np.full(model.weights.shape, 1e-8)
        for _ in range(rounds if len(domains) > 1 else 0):
            error = model.probabilities(terms, bounds) - truth
            slope = np.stack([np.append(np.bincount(terms, e[owner], _BUCKETS), e.sum()) for e in error.T], 1) / len(label)
            slope += decay * model.weights
            moved += slope**2
            model.weights[:] -= step * slope / np.sqrt(moved)
        return model

    def domains_of(self, documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """(key, tokens, domains): the number of words of every text and its domain probabilities."""

        def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reader = _TermReader()
            for batch in portions(batches):
                terms, bounds, tokens = reader.read(batch["text"])
                shares = pa.FixedSizeListArray.from_arrays(self.probabilities(terms, bounds).ravel(), len(self.domains))
                yield pa.record_batch([batch["key"], pa.array(tokens.astype(np.int64)), shares.cast(pa.list_(pa.float64()))],
                                      ["key", "tokens", "domains"])

        rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        kind = rows.schema["key"].dataType.simpleString()
        return rows.mapInArrow(judge, f"key {kind}, tokens long, domains array<double>").withColumnRenamed("key", key)


def _rate(steps: list[list[float]], most: float, fixed: dict[int, float]) -> Column:
    """The rate after all steps, starting from 1 or a lower `most`; documents that are mostly of a `fixed` domain have its rate."""
    start = F.lit(min(1.0, most))

    def move(rate: Column, step: Column) -> Column:
        along = F.aggregate(F.zip_with("domains", step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate - along))

    rate = F.aggregate(F.array(*[F.array(*map(F.lit, g)) for g in steps]), start, move) if steps else start
    for domain, own in fixed.items():
        rate = F.when(F.array_position("domains", F.array_max("domains")) == domain + 1, F.lit(float(own))).otherwise(rate)
    return rate


def fit_rates(members: DataFrame, targets: list[float], most: float = math.inf, most_steps: int = 20,
              close: float = 0.01, fixed: dict[int, float] | None = None) -> tuple[Column, list[float]]:
    """The rate column for rows of (tokens, domains) that brings each domain to its share in `targets`, and the tokens reached.

    The total is such that the domain with the largest share, of those that have
    text, is used once; a domain that has less than its share of it is repeated,
    at rates up to `most`.
    Steps end when each domain is within `close` of its target, or after
    `most_steps`. Documents that are mostly of a domain in `fixed` have the rate
    given there, and only the other domains are brought to their targets.
    """
    fixed = fixed or {}
    if not any(targets):
        return F.lit(0.0), [0.0] * len(targets)
    share = [w / sum(targets) for w in targets]
    own = [F.col("domains")[d] * F.col("tokens") for d in range(len(targets))]

    def totals(steps: list[list[float]]) -> list[float]:
        rate = _rate(steps, most, fixed)
        return [v or 0.0 for v in members.agg(*[F.sum(x * rate) for x in own]).first()]

    steps: list[list[float]] = []
    reached = supply = totals(steps)
    lead = max(range(len(share)), key=lambda d: share[d] if supply[d] else 0.0)
    wanted = [supply[lead] / share[lead] * w if share[lead] else 0.0 for w in share]
    free = [d for d in range(len(share)) if d not in fixed]
    while len(steps) < most_steps and any(abs(reached[d] - wanted[d]) > close * max(wanted[d], 1.0) for d in free):
        steps.append([(reached[d] - wanted[d]) / supply[d] * min(1.0, most) if d in free and supply[d] else 0.0 for d in range(len(share))])
        reached = totals(steps)
    return _rate(steps, most, fixed), reached


def mix_documents(documents: DataFrame, model: DomainModel, weights: dict[str, float], key: str = "doc_id",
                  text: str = "text", most: float = math.inf, fixed: dict[str, float] | None = None) -> DataFrame:
    """(key, tokens, domains, rate, copies, gaps) of every row.

    `weights` gives each domain its share of the tokens; one not named gets none.
    `domains` maps names to probabilities. `copies` is the rate rounded up or down
    by a hash of the key, so that its mean is the rate; 0 leaves a row out. NULL
    and blank texts have no tokens and are judged like any other text. `fixed`
    gives the rate of all texts whose most probable domain it names. `gaps`, the
    same in every row, maps each domain to its target share less the share reached;
    it stays large where a domain has no text or `most` is too low.
    """
    members = stage(model.domains_of(documents, key, text), "domains")
    own = {d: fixed[name] for d, name in enumerate(model.domains) if name in fixed} if fixed else {}
    rate, reached = fit_rates(members, [weights.get(d, 0.0) for d in model.domains], most, fixed=own)
    shares = {d: n / (sum(reached) or 1.0) for d, n in zip(model.domains, reached, strict=True)}
    asked = sum(weights.values()) or 1.0
    gaps = [F.lit(x) for d in sorted({*shares, *weights}) for x in (d, weights.get(d, 0.0) / asked - shares.get(d, 0.0))]
    chance = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    names = F.array(*map(F.lit, model.domains))
    whole = F.floor("rate")
    return members.withColumn("rate", rate).select(
        key, "tokens", F.map_from_arrays(names, "domains").alias("domains"), "rate",
        (whole + (chance < F.col("rate") - whole).cast("int")).cast("int").alias("copies"),
        F.create_map(*gaps).alias("gaps"))
