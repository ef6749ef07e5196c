"""Learned models compared with plain loops on small made-up numbers."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.languages import LanguageModel, trigrams
from ledgerline.llm.mixing import fit_rates
from ledgerline.llm.quality import AdditiveModel, _tree


def test_mixture_shares_are_the_likeliest():
    """Three languages; all shares in steps of a hundredth are tried."""
    rng = random.Random(3)
    said = [" ".join("".join(rng.choices(letters, k=4)) for _ in range(80)) for letters in ("abcde", "cdefg", "vwxyz")]
    counts = np.zeros((1 << 16, 3))
    for k, text in enumerate(said):
        counts[:, k] = np.bincount(trigrams(text.encode()), minlength=1 << 16)
    model = LanguageModel(["a", "b", "c"], counts)
    grams = Counter(trigrams(f"{said[0][:200]} {said[1][:100]}".encode()).tolist())
    likelihood = np.array([[(counts[g, k] + 0.5) / (counts[:, k].sum() + 0.5 * (1 << 16)) for k in range(3)] for g in grams])
    times = np.array(list(grams.values()))
    shares, gain = model._fit(likelihood, times, 200)
    tried = {(a, b): float(times @ np.log(likelihood @ [a / 100, b / 100, (100 - a - b) / 100]))
             for a, b in itertools.product(range(101), repeat=2) if a + b <= 100}
    best = max(tried, key=tried.get)
    assert gain >= tried[best] - 1e-9 and np.abs(shares[:2] * 100 - best).max() <= 1


def test_scores_are_sums_of_table_entries():
    rng = np.random.default_rng(5)
    features = rng.integers(0, 12, (400, 4)).astype(float)
    label = ((features[:, 0] > 5) ^ (features[:, 1] > 5)).astype(float)
    model = AdditiveModel.fit(features, label, bins=8, pair_bins=4, cycles=40, n_pairs=2)
    for row, score in zip(features[:50], model.scores(features[:50]), strict=True):
        fine = [sum(x >= limit for limit in cuts) for x, cuts in zip(row, model.cuts, strict=True)]
        coarse = [sum(x >= limit for limit in cuts) for x, cuts in zip(row, model.coarse, strict=True)]
        total = model.start + sum(t[b] for t, b in zip(model.tables, fine, strict=True))
        total += sum(t[coarse[i], coarse[j]] for (i, j), t in model.pairs.items())
        assert score == pytest.approx(1 / (1 + math.exp(-total)))
    # Neither feature tells anything alone; only their pair does.
    assert (0, 1) in model.pairs and ((model.scores(features) > 0.5) == label).mean() > 0.8


def test_trees_cut_where_it_gains_most():
    rng = np.random.default_rng(6)
    for _ in range(30):
        gradient, weight = rng.normal(size=6), rng.random(6) + 0.1

        def gain(*edges, gradient=gradient, weight=weight):
            return sum(gradient[a:b].sum() ** 2 / weight[a:b].sum() for a, b in itertools.pairwise((0, *edges, 6)))

        first = max(range(1, 6), key=gain)
        second = max((k for k in range(1, 6) if k != first), key=lambda k: gain(*sorted((first, k))))
        want = np.concatenate([np.full(b - a, gradient[a:b].sum() / weight[a:b].sum())
                               for a, b in itertools.pairwise((0, *sorted((first, second)), 6))])
        assert _tree(gradient, weight, 0.0) == pytest.approx(want)


def test_rates_follow_the_gradient(spark):
    """The same steps in plain Python, and totals that match the targets."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        sound = rng.choice([0.02, 0.1, 0.9, 0.98])
        rows.append((i, rng.randint(1, 50), [sound, 1 - sound]))
    members = spark.createDataFrame(rows, "doc_id long, tokens long, domains array<double>")
    rate, reached = fit_rates(members, [0.8, 0.2])
    rates = {r.doc_id: r.rate for r in members.select("doc_id", rate.alias("rate")).collect()}
    totals = [sum(n * p[d] * rates[i] for i, n, p in rows) for d in range(2)]
    assert totals == pytest.approx(reached) and all(r >= 0 for r in rates.values())
    supply = [sum(n * p[d] for _, n, p in rows) for d in range(2)]
    wanted = [supply[0], supply[0] / 4]
    assert totals == pytest.approx(wanted, rel=0.011)
    plain = dict.fromkeys(rates, 1.0)
    for _ in range(20):
        now = [sum(n * p[d] * plain[i] for i, n, p in rows) for d in range(2)]
        if all(abs(now[d] - wanted[d]) <= 0.01 * wanted[d] for d in range(2)):
            break
        step = [(now[d] - wanted[d]) / supply[d] for d in range(2)]
        plain = {i: max(0.0, plain[i] - p[0] * step[0] - p[1] * step[1]) for i, _, p in rows}
    assert rates == pytest.approx(plain)
    assert members.where(F.lit(False)).select(fit_rates(members.where(F.lit(False)), [0.8, 0.2])[0]).count() == 0
