"""Suspicious transactions, statements and balances, compared with plain loops over all pairs."""

import collections
import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerline.operators.intervals import passed_on, trailing_totals
from ledgerline.plans import accounts, reviews
from ledgerline.plans.registry import schema

from . import brute
from .conftest import tables

EPOCH = dt.datetime(1970, 1, 1)


def distinct(rows, kind):
    names = schema(kind).fieldNames()
    return [dict(zip(names, values, strict=True)) for values in {tuple(r[n] for n in names) for r in rows}]


def day_of(text):
    for form in ("%Y%m%d", "%Y-%m-%d"):
        if len(text or "") == len(dt.date.min.strftime(form).zfill(8 if form == "%Y%m%d" else 10)):
            try:
                return dt.datetime.strptime(text, form)
            except ValueError:
                pass
    return None


def second_of(row):
    day, time = day_of(row["tran_date"]), row["tran_time"] or ""
    try:
        clock = dt.datetime.strptime(time, "%H%M%S") if len(time) == 6 and time.isdigit() else None
    except ValueError:
        return None
    return None if day is None or clock is None else int((day - EPOCH).total_seconds()) + clock.hour * 3600 + clock.minute * 60 + clock.second


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def source(request):
    path = tables(request.param)
    return path, brute.read_records(f"{path}/topic_records.parquet")


def test_unusual_card_transactions(spark, source):
    path, records = source
    spent = collections.defaultdict(list)
    for r in distinct(brute.detail_rows(records, "djk"), "djk"):
        at = second_of(r)
        if None not in (r["uid"], r["tran_amt"], at):
            spent[r["uid"]].append((at, r["tran_amt"], r["card_no"], r["tran_type"]))
    want = []
    for uid, rows in spent.items():
        for at, amount, card, kind in rows:
            before = [a for t, a, _, _ in rows if 0 < at - t <= 90 * 86_400]
            if len(before) >= 5 and amount * len(before) > 5 * sum(before):
                want.append((uid, card, kind, amount, EPOCH + dt.timedelta(seconds=at), len(before), float(sum(before)) / len(before)))
    got = [tuple(r) for r in reviews.unusual_card_transactions(spark, path).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert want or path.endswith("odd")


def test_pass_through_accounts(spark, source):
    path, records = source
    moved = collections.defaultdict(lambda: ([], []))
    for r in distinct(brute.detail_rows(records, "sa"), "sa"):
        at = second_of(r)
        if at is not None and r["acct_no"] is not None:
            for side, amount in enumerate((r["cr_amt"], r["dr_amt"])):
                if amount is not None and amount > 0:
                    moved[r["acct_no"]][side].append((at, amount))
    want = {}
    for account, (credits, debits) in moved.items():
        passed = [c for at, c in credits if any(0 < t - at <= 72 * 3600 and Decimal("0.9") * c <= d <= c for t, d in debits)]
        if passed:
            want[account] = (len(credits), sum(c for _, c in credits), len(passed), sum(passed))
    assert {r.acct_no: tuple(r)[1:] for r in reviews.pass_through_accounts(spark, path).collect()} == want
    assert want or path.endswith("odd")


def test_busy_keys_match_all_pairs(spark):
    """Two made-up keys with many rows at equal times, at the limits of the span and at the limits of the share."""
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        amount = Decimal(rng.choice(["0.81", "0.90", "1.00", "100.00", "90.00", "89.99", "81.00", "99.99", "1234567890123.45"]))
        rows.append((rng.choice("ab"), rng.choice([0, 5, 50, 100, 101, 150, 200]) + 10 * rng.randint(0, 30), amount, rng.random() < 0.5))
    table = spark.createDataFrame(rows, "k string, t long, a decimal(18,2), credit boolean")
    got = {(r.k, r.t, r.a): (r.n, r.passed) for r in passed_on(table.where("credit"), table.where("not credit"), "k", "t", "a", 100, Decimal("0.9")).collect()}
    credits = collections.Counter((k, t, a) for k, t, a, credit in rows if credit)
    debits = {(k, t, a) for k, t, a, credit in rows if not credit}
    want = {(k, t, a): (n, any(k == j and 0 < u - t <= 100 and Decimal("0.9") * a <= d <= a for j, u, d in debits)) for (k, t, a), n in credits.items()}
    assert got == want and {p for _, p in want.values()} == {True, False}

    totals = {(r.k, r.t): (r.earlier, r.earlier_amount) for r in trailing_totals(table, "k", "t", "a", 100, 20).collect()}
    for k, t in {r[:2] for r in rows}:
        before = [a for j, u, a, _ in rows if j == k and 0 < t - u <= 100]
        assert totals[k, t] == (len(before), sum(before))
    with pytest.raises(ValueError):
        trailing_totals(table, "k", "t", "a", 100, 30)


def last_balances(rows, unit):
    """account -> unit of time -> balance after the last movement in it."""
    last = collections.defaultdict(dict)
    for r in rows:
        order = (r["day"], r["tran_time"] is not None, r["tran_time"] or "", r["det_n"] is not None, r["det_n"] or "",
                 r["bal"] is not None, r["bal"] or 0)
        held = last[r["acct_no"]]
        if unit(r) not in held or order > held[unit(r)][0]:
            held[unit(r)] = order, r["bal"]
    return {a: {u: bal for u, (_, bal) in units.items()} for a, units in last.items()}


def movements(records):
    rows = distinct(brute.detail_rows(records, "sa"), "sa")
    return [r | {"day": day_of(r["tran_date"])} for r in rows if r["acct_no"] is not None and day_of(r["tran_date"])]


def test_account_statements(spark, source):
    path, records = source
    rows = movements(records)
    closing = last_balances(rows, lambda r: r["day"].strftime("%Y-%m"))
    want = {}
    for account, months in closing.items():
        opening = None
        for month in sorted(months):
            own = [r for r in rows if r["acct_no"] == account and r["day"].strftime("%Y-%m") == month]
            credits, debits = (sum((r[c] or Decimal(0) for r in own), Decimal(0)) for c in ("cr_amt", "dr_amt"))
            gap = None if None in (opening, months[month]) else months[month] - (opening + credits - debits)
            want[account, month] = (opening, credits, debits, months[month], gap, len(own))
            opening = months[month]
    got = {(r.acct_no, r.month): tuple(r)[2:] for r in accounts.account_statements(spark, path).collect()}
    assert got == want and any(w[4] is not None for w in want.values())


def test_average_daily_balances(spark, source):
    path, records = source
    held = last_balances([r for r in movements(records) if r["bal"] is not None], lambda r: r["day"])
    want = {}
    for account, days in held.items():
        day, balance = min(days), None
        totals = collections.defaultdict(list)
        while day <= dt.datetime(2024, 6, 30):
            balance = days.get(day, balance)
            if day >= dt.datetime(2024, 1, 1):
                totals[day.strftime("%Y-%m")].append(balance)
            day += dt.timedelta(days=1)
        want |= {(account, m): (len(b), pytest.approx(float(sum(b)) / len(b))) for m, b in totals.items()}
    got = {(r.acct_no, r.month): (r.days, r.avg_bal) for r in accounts.average_daily_balances(spark, path).collect()}
    assert got == want and want
