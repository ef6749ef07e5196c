"""Reports over the detail tables, checked against plain-Python aggregates."""

import collections
import random
import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import graphs
from ledgerline.operators.graphs import connected_components
from ledgerline.operators.sessions import sessionize
from ledgerline.plans import loads, reports

from . import brute
from .conftest import tables

PATH = tables("odd")


@pytest.fixture(scope="module")
def recs():
    return brute.read_records(f"{PATH}/topic_records.parquet")


def _sum(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals, Decimal("0.00")) if vals else None


def _day(text):
    import re
    if text is None:
        return None
    for pat, fmt in ((r"^\d{8}$", "%Y%m%d"), (r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d")):
        if re.match(pat, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def test_card_reports(spark, recs):
    djk = brute.detail_rows(recs, "djk")
    by_type = collections.defaultdict(list)
    by_mer = collections.defaultdict(list)
    by_day = collections.defaultdict(list)
    for r in djk:
        by_type[r["tran_type"]].append(r)
        by_mer[r["mer_type"]].append(r)
        by_day[_day(r["tran_date"])].append(r)
    got = {r.tran_type: (r.n, r.total_amt) for r in reports.card_totals_by_type(spark, PATH).collect()}
    assert got == {k: (len(v), _sum(x["tran_amt"] for x in v)) for k, v in by_type.items()}
    got = {r.mer_type: (r.n, r.total_amt, r.customers)
           for r in reports.card_totals_by_merchant_type(spark, PATH).collect()}
    assert got == {k: (len(v), _sum(x["tran_amt"] for x in v),
                       len({x["uid"] for x in v if x["uid"] is not None})) for k, v in by_mer.items()}
    got = {r.tran_day: (r.n, r.total_amt) for r in reports.card_daily_totals(spark, PATH).collect()}
    assert got == {k: (len(v), _sum(x["tran_amt"] for x in v)) for k, v in by_day.items()}
    totals = collections.defaultdict(list)
    for r in djk:
        if r["uid"] is not None and r["tran_amt"] is not None:
            totals[r["uid"]].append(r["tran_amt"])
    ranked = sorted(((-sum(v), u) for u, v in totals.items()))[:10]
    got = [(r.rank, r.uid, r.total_amt) for r in reports.top_card_spenders(spark, PATH).collect()]
    assert sorted(got) == [(i + 1, u, -s) for i, (s, u) in enumerate(ranked)]


def test_approximate_card_reports(spark, recs):
    djk = brute.detail_rows(recs, "djk")
    by_type = collections.defaultdict(list)
    for r in djk:
        by_type[r["tran_type"]].append(r)
    for r in reports.approx_distinct_card_customers(spark, PATH).collect():
        rows = by_type[r.tran_type]
        exact = len({x["uid"] for x in rows if x["uid"] is not None})
        assert r.n == len(rows) and abs(r.customers_est - exact) <= 0.05 * exact
    for r in reports.approx_card_amount_quantiles(spark, PATH).collect():
        amts = sorted(float(x["tran_amt"]) for x in by_type[r.tran_type] if x["tran_amt"] is not None)
        n = len(amts)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(a <= v for a in amts) >= (q - 0.01) * n
            assert sum(a >= v for a in amts) >= (1 - q - 0.01) * n


def test_deposit_flows_and_latest_balance(spark, recs):
    sa = brute.detail_rows(recs, "sa")
    days = collections.defaultdict(list)
    for r in sa:
        days[_day(r["tran_date"])].append(r)
    got = {r.tran_day: (r.n, r.credit, r.debit, r.net) for r in reports.deposit_daily_flows(spark, PATH).collect()}
    for k, v in days.items():
        c, d = _sum(x["cr_amt"] for x in v), _sum(x["dr_amt"] for x in v)
        assert got[k] == (len(v), c, d, (c or 0) - (d or 0))
    assert len(got) == len(days)

    def order(x):
        key = (_day(x["tran_date"]), x["tran_time"], x["det_n"], x["bal"])
        return tuple((0, None) if k is None else (1, k) for k in key)
    latest = {}
    for r in sa:
        if r["acct_no"] is not None and (r["acct_no"] not in latest or order(r) > order(latest[r["acct_no"]])):
            latest[r["acct_no"]] = r
    got = {r.acct_no: (r.bal, r.tran_date, r.tran_time)
           for r in reports.latest_account_balance(spark, PATH).collect()}
    assert got == {a: (r["bal"], _day(r["tran_date"]), r["tran_time"]) for a, r in latest.items()}


def test_loan_reports(spark, recs):
    con = brute.detail_rows(recs, "contract")
    due = brute.detail_rows(recs, "duebill")
    known = {r["contract_no"] for r in con if r["contract_no"] is not None}
    orphan = collections.defaultdict(list)
    for r in due:
        if r["contract_no"] is not None and r["contract_no"] not in known:
            orphan[r["contract_no"]].append(r)
    got = {r.contract_no: (r.duebills, r.uids) for r in reports.duebills_without_contract(spark, PATH).collect()}
    assert got == {k: (len(v), len({x["uid"] for x in v if x["uid"] is not None})) for k, v in orphan.items()}
    per = collections.defaultdict(lambda: [set(), set(), [], [], []])
    for r in con:
        if r["uid"] is not None:
            p = per[r["uid"]]
            p[0].add(r["contract_no"]); p[2].append(r["bal"]); p[4].append(r["dlay_days"])
    for r in due:
        if r["uid"] is not None:
            p = per[r["uid"]]
            p[1].add(r["receipt_no"]); p[3].append(r["bal"]); p[4].append(r["dlay_days"])
    got = {r.uid: tuple(r)[1:] for r in reports.loan_exposure_per_customer(spark, PATH).collect()}
    exp = {}
    for u, p in per.items():
        days = [d for d in p[4] if d is not None]
        exp[u] = (len(p[0] - {None}), len(p[1] - {None}), _sum(p[2]), _sum(p[3]), max(days) if days else None)
    assert got == exp


def test_repayments(spark, recs):
    acc = collections.defaultdict(lambda: [Decimal("0.00"), Decimal("0.00"), 0])
    for kind, i in (("huanb", 0), ("huanx", 1)):
        for r in brute.detail_rows(recs, kind):
            if r["acct_no"] is not None:
                a = acc[r["acct_no"]]
                a[i] += r["tran_amt"] or 0
                a[2] += 1
    got = {r.acct_no: (r.principal, r.interest, r.repayments)
           for r in reports.repayments_per_account(spark, PATH).collect()}
    assert got == {k: tuple(v) for k, v in acc.items()}


def test_customer_event_profile(spark, recs):
    counts = collections.defaultdict(collections.Counter)
    for r in recs:
        et, body, reason = brute.classify(r["value"])
        if reason is None:
            uid = brute.project(et, body)[[f.name for f in brute.SCHEMAS[et].fields].index("uid")]
            if uid is not None:
                counts[uid][et] += 1
    got = {r.uid: (r.n_djk, r.n_sa, r.total) for r in reports.customer_event_profile(spark, PATH).collect()}
    assert got == {u: (c["djk"], c["sa"], sum(c.values())) for u, c in counts.items()}


def test_late_arrivals(spark, recs):
    exp = collections.Counter()
    for r in recs:
        et, body, reason = brute.classify(r["value"])
        if reason is None and et not in ("contract", "duebill"):
            row = dict(zip([f.name for f in brute.SCHEMAS[et].fields], brute.project(et, body)))
            d = _day(row["tran_date"])
            if d is not None:
                late = (r["timestamp"].date() - d).days
                if late >= 1:
                    exp[(r["partition"], r["offset"], et, d, r["timestamp"].date(), late)] += 1
    got = collections.Counter(tuple(x) for x in loads.late_arrivals(spark, PATH).collect())
    assert got == exp


def test_heavy_hitters_exact(spark, recs):
    keys = collections.Counter(r["key"].decode() for r in recs if r["key"] is not None)
    total = sum(keys.values())
    got = {r.key_uid: r.records for r in reports.heavy_hitter_customers(spark, PATH).collect()}
    assert got == {k: n for k, n in keys.items() if n >= 0.01 * total}


def test_sessions_match_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    # Event times made up for the test: gaps of exactly 30 min stay together,
    # equal times belong together, and sessions span chunk boundaries.
    offsets = [0, 10, 40, 71, 71, 200, 229, 259, 600, 601, 1000, 1030, 1061]
    rows = [("u1", base + dt.timedelta(minutes=m)) for m in offsets]
    rows += [("u2", base + dt.timedelta(minutes=m)) for m in (5, 50, 55)]
    df = spark.createDataFrame(rows, "uid string, ts timestamp")
    got = sorted((r.uid, r.session_start, r.session_end, r.events)
                 for r in sessionize(df, "uid", "ts", 1800, chunk_seconds=3600).collect())
    exp = []
    for uid in ("u1", "u2"):
        ts = sorted(t for u, t in rows if u == uid)
        cur = [ts[0]]
        for t in ts[1:]:
            if (t - cur[-1]).total_seconds() > 1800:
                exp.append((uid, cur[0], cur[-1], len(cur)))
                cur = []
            cur.append(t)
        exp.append((uid, cur[0], cur[-1], len(cur)))
    assert got == sorted(exp)


def test_components_match_union_find(spark):
    # A chain, a star, a self-loop and a repeated edge.
    edges = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(40)]
    edges += [("hub", f"s{i}") for i in range(10)] + [("x", "x"), ("b", "c"), ("c", "b")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == brute.components(edges)


@pytest.mark.parametrize("smallest_last", [False, True])
def test_long_chains_take_few_rounds(spark, smallest_last, monkeypatch):
    chain = list(range(1, 1200))
    random.Random(3).shuffle(chain)
    chain = [*chain, 0] if smallest_last else [0, *chain]
    rounds = []
    one = graphs._round
    monkeypatch.setattr(graphs, "_round", lambda *tables: rounds.append(1) or one(*tables))
    df = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    assert {r.component for r in connected_components(df).collect()} == {0}
    assert len(rounds) <= 15


def test_transfer_components(spark, recs):
    edges = []
    for r in brute.detail_rows(recs, "dsf"):
        if r["payer_acct_no"] is not None and r["payee_acct_no"] is not None:
            edges.append((r["payer_acct_no"], r["payee_acct_no"]))
    for r in brute.detail_rows(recs, "sa"):
        if r["acct_no"] is not None and r["oppo_acct_no"] is not None:
            edges.append((r["acct_no"], r["oppo_acct_no"]))
    comp = brute.components(edges)
    sizes = collections.Counter(comp.values())
    got = {r.acct_no: (r.component, r.size) for r in reports.transfer_account_components(spark, PATH).collect()}
    assert got == {v: (c, sizes[c]) for v, c in comp.items()}


def test_ebank_sessions_on_loaded_rows(spark, recs):
    events = collections.defaultdict(list)
    for t in ("grwy", "sjyh"):
        for r in brute.detail_rows(recs, t):
            d, tm = _day(r["tran_date"]), r["tran_time"]
            if r["uid"] is None or d is None or tm is None or not (len(tm) == 6 and tm.isdigit()):
                continue
            h, m, s = int(tm[:2]), int(tm[2:4]), int(tm[4:])
            if h < 24 and m < 60 and s < 60:
                events[r["uid"]].append(dt.datetime(d.year, d.month, d.day, h, m, s))
    exp = []
    for uid, ts in events.items():
        ts.sort()
        cur = [ts[0]]
        for t in ts[1:]:
            if (t - cur[-1]).total_seconds() > 1800:
                exp.append((uid, cur[0], cur[-1], len(cur)))
                cur = []
            cur.append(t)
        exp.append((uid, cur[0], cur[-1], len(cur)))
    got = sorted(tuple(r) for r in reports.ebank_sessions(spark, PATH).collect())
    assert got == sorted(exp)


@pytest.mark.parametrize("name", ["card_totals_by_merchant_type", "latest_account_balance",
                                  "loan_exposure_per_customer", "ebank_sessions"])
def test_results_do_not_depend_on_partitioning(spark, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("2", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(collections.Counter(tuple(r) for r in getattr(reports, name)(spark, PATH).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
