"""Personal data in small texts. All names, addresses and numbers here are made up for the test."""

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.personal import KINDS, Span, SpanField, Taken, candidates, find_personal_data, learn_spans, pattern_spans
from ledgerline.llm.queries import personal_data

CARDS = ("4111 1111 1111 1111", "5500-0000-0000-0004", "378282246310005")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def by_definition(text):
    """The patterns as plain expressions."""
    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [Span(*m.span(), k) for k, (rule, keep) in enumerate(rules) for m in re.finditer(rule, text) if keep(m[0])]
    return sorted(found, key=lambda s: (s.start, s.kind))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    parts = [*CARDS, "a.b@c-d.ef", "@", "x@y", "1.2.3.4", "1.2.3.400", "0001.2.3.4.5", "+1 (017) 555-7713", "+", "555", " ", ".", "-", "é",
             "word", "\n", "+49 170 5557713 ", "a_b@c.d_e@f.g", "12345678901234567", "(", ")", "2024-05-01 "]
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(600)]


def test_patterns_match_their_definition(texts):
    assert [pattern_spans(t) for t in texts] == [by_definition(t) for t in texts]
    assert pattern_spans("7" * 50_000 + "a" * 50_000) == []


def scores_of(field, spans):
    return [sum((field._weights[f] for f in s.features), np.zeros(len(KINDS))) for s in spans]


def test_field_matches_all_ways_to_mark_a_passage():
    rng = np.random.default_rng(2)
    text = "to +1 (2) 345 67 a@b.c"
    count, found = candidates(text)
    spans = list(found)
    field = SpanField({f: rng.normal(size=len(KINDS)) for s in spans for f in s.features})
    scores = scores_of(field, spans)
    ways = {}
    for n in range(4):
        for chosen in itertools.combinations(range(len(spans)), n):
            inside = sorted((spans[k].first, spans[k].last) for k in chosen)
            if all(a[1] < b[0] for a, b in itertools.pairwise(inside)):
                for kinds in itertools.product(range(len(KINDS)), repeat=n):
                    ways[tuple(zip(chosen, kinds, strict=True))] = sum(scores[k][kind] for k, kind in zip(chosen, kinds, strict=True))
    total = sum(map(math.exp, ways.values()))
    want = np.zeros((len(spans), len(KINDS)))
    for way, score in ways.items():
        for place in way:
            want[place] += math.exp(score) / total
    assert field._expected(count, spans) == pytest.approx(want)
    best = max(ways, key=ways.get)
    assert field.decode(text) == sorted(Span(spans[k].start, spans[k].end, kind) for k, kind in best)
    assert all(s.start >= 17 for s in field.decode("xxxxx" + text, Taken([Span(0, 22, 0)]), 0) if s.end <= 22) and len(spans) > 5


@pytest.fixture(scope="module")
def field(spark):
    rng = random.Random(9)
    rows = []
    for i in range(1500):
        card = "".join(rng.choices("0123456789", k=15))
        card += next(d for d in "0123456789" if luhn(card + d))
        number = "".join(rng.choices("0123456789", k=10))
        data = [f"{rng.choice(['ann', 'bo.li', 'x7'])}@{rng.choice(['mail', 'post-3'])}.example.{rng.choice(['com', 'org'])}",
                ".".join(str(rng.randint(0, 255)) for _ in range(4)), card, f"+1 ({number[:3]}) {number[3:6]}-{number[6:]}", "nothing 12"][i % 5]
        rows.append((i, f"some words {data} and more"))
    return learn_spans(spark.createDataFrame(rows, "doc_id long, text string"))


def test_other_spellings_are_found_and_other_numbers_left(field):
    personal = {"write to ann [at] example [dot] org soon": "ann [at] example [dot] org", "or bo(at)mail.example.com": "bo(at)mail.example.com",
                "call (212) 555-0142 now": "(212) 555-0142", "card 4111.1111.1111.1111.": "4111.1111.1111.1111", "from 10[.]20[.]30[.]4": "10[.]20[.]30[.]4"}
    for text, wanted in personal.items():
        assert [text[s.start : s.end] for s in field.decode(text)] == [wanted]
    for text in ("on 2024-05-01 at 12:30:05", "version 1.2.3", "in total 1,234,567.89", "years 1990-2000", "ask @someone at noon", "id 4111 1111 1111 1112"):
        assert field.decode(text) == []


def test_rows_and_digests(spark, field, texts, tmp_path):
    rows = [(i, t, "clash") for i, t in enumerate([*texts[:150], None, "", "call (212) 555-0142 now"])]
    table = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, personal string")
    found = find_personal_data(table, field).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        strict = [Span(s.start, s.end, KINDS.index(s.kind)) for s in r.personal if s.by_pattern]
        assert strict == by_definition(r.text or "")
        added = [s for s in r.personal if not s.by_pattern]
        assert all(a.end <= s.start or s.end <= a.start for a in added for s in r.personal if s is not a)
    assert [s.kind for s in found[152].personal] == ["phone"]
    assert find_personal_data(table.where(F.lit(False)), field).count() == 0

    table.write.parquet(f"{tmp_path}/documents.parquet")
    for r in personal_data(spark, str(tmp_path)).collect():
        strict = by_definition(dict((i, t or "") for i, t, _ in rows)[r.doc_id])
        names = [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in strict]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(s.kind == k for s in strict) for k in range(4))
        assert set(names) <= set(r.spans.split(",")) | {""}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert learn_spans(empty).decode("call (212) 555-0142") == []
