"""Pseudonyms, netted card amounts and class migration, against plain-Python calculations."""

import collections
from decimal import Decimal

import pytest

from ledgerline.functions.tokens import number_tokens
from ledgerline.plans import reports, warehouse

from . import brute
from .conftest import tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_tokens_keep_tables_joinable_and_hide_numbers(spark, scratch, scale):
    """Two keys that are made up for the test."""
    path, one, other = tables(scale), b"k" * 32, b"j" * 32
    cards = warehouse.pseudonymize_extracts(spark, path, one, f"{scratch}/one")
    assert cards.columns == ["customer", "card", "account", "prod_code", "card_sts", "open_date", "cred_limit", "bal", "risk_score", "segment", "etl_dt"]
    assets = spark.read.parquet(f"{scratch}/one/asset_info.parquet")
    assert "cust_name" not in assets.columns and assets.columns[0] == "customer"
    token = {}
    sources = {"uid": "customer", "card_no": "card", "acct_no": "account"}
    raw = {name: spark.read.parquet(f"{path}/{name}.parquet") for name in ("card_info", "asset_info")}
    for name, made in (("card_info", cards), ("asset_info", assets)):
        numbers = [c for c in sources if c in raw[name].columns]
        tokens = number_tokens(one)
        for r in raw[name].select(*numbers, *[tokens(c).alias(sources[c]) for c in numbers]).collect():
            for c in numbers:
                assert token.setdefault(r[c], r[sources[c]]) == r[sources[c]] and r[c] not in r[sources[c]]
        rest = [c for c in raw[name].columns if c not in (*sources, "cust_name")]
        want = raw[name].select(*[tokens(c).alias(sources[c]) for c in numbers], *rest)
        columns = want.columns
        assert collections.Counter(map(repr, made.select(*columns).collect())) == collections.Counter(map(repr, want.collect()))
    assert len(set(token.values())) == len(token)
    changed = {r.customer for r in warehouse.pseudonymize_extracts(spark, path, other, f"{scratch}/other").collect()}
    assert not changed & set(token.values())
    with pytest.raises(ValueError):
        number_tokens(b"short")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_card_reversal_netting(spark, scale):
    path = tables(scale)
    want = collections.defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for r in brute.detail_rows(brute.read_records(f"{path}/topic_records.parquet"), "djk"):
        row, side = want[r["tran_type"]], (r["tran_amt_sign"], r["rev_ind"])
        row[0] += 1
        if r["tran_amt"] is None or side[0] not in ("C", "D") or side[1] not in ("0", "1"):
            row[2] += 1
            continue
        row[1] += side[1] == "1"
        row[3 if side in (("D", "0"), ("C", "1")) else 4] += r["tran_amt"]
    got = {r.tran_type: list(r)[1:] for r in reports.card_reversal_netting(spark, path).collect()}
    assert got == {k: [*v, v[3] - v[4]] for k, v in want.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_loan_class_migration(spark, scale):
    path = tables(scale)
    history = collections.defaultdict(dict)
    for r in reports.contract_exposure_history(spark, path).collect():
        history[r.contract_no][r.as_of.strftime("%Y-%m"), r.as_of] = r.five_class, r.bal or Decimal(0)
    want = collections.defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for states in history.values():
        def at_end(month):
            known = [k for k in states if k[0] <= month]
            return states[max(known)] if known else None

        for month in range(2, 7):
            before, after = at_end(f"2024-{month - 1:02}"), at_end(f"2024-{month:02}")
            if before:
                row = want[f"2024-{month:02}", before[0], after[0]]
                row[0], row[1], row[2] = row[0] + 1, row[1] + before[1], row[2] + after[1]
    began = collections.Counter()
    for (month, start, _), row in want.items():
        began[month, start] += row[0]
    got = {tuple(r)[:3]: list(r)[3:] for r in reports.loan_class_migration(spark, path).collect()}
    assert got == {k: [*v, pytest.approx(v[0] / began[k[:2]])] for k, v in want.items()} and want
