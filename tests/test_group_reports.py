"""Group-by reports checked against plain-Python grouping of brute-force detail rows."""

import collections

import pytest

from ledgerline.plans import loads, reports

from . import brute
from .conftest import tables
from .test_reports import _day, _sum

PATH = tables("odd")


@pytest.fixture(scope="module")
def recs():
    return brute.read_records(f"{PATH}/topic_records.parquet")


def _distinct(rows, col):
    return len({r[col] for r in rows if r[col] is not None})


def _count_if(rows, pred):
    return sum(1 for r in rows if pred(r))


def _month(r):
    d = _day(r["tran_date"])
    return None if d is None else d.strftime("%Y-%m")


def _bucket(days):
    if days is None:
        return "unknown"
    for label, low, high in reports.ARREARS_BUCKETS:
        if (low is None or days >= low) and (high is None or days <= high):
            return label


SPECS = {
    "loan_arrears_aging": ("duebill", lambda r: (r["ten_class"], _bucket(r["dlay_days"])),
                           lambda g: (len(g), _sum(x["bal"] for x in g), _sum(x["dlay_amt"] for x in g))),
    "payroll_by_employer": ("gzdf", lambda r: (r["ent_acct"],),
                            lambda g: (len(g), _distinct(g, "uid"), _sum(x["tran_amt"] for x in g))),
    "payroll_monthly": ("gzdf", lambda r: (_month(r),),
                        lambda g: (len(g), _sum(x["tran_amt"] for x in g))),
    "toll_totals_by_place": ("etc", lambda r: (r["tran_place"],),
                             lambda g: (len(g), _sum(x["tran_amt_fen"] for x in g),
                                        _sum(x["real_amt"] for x in g), _sum(x["conces_amt"] for x in g))),
    "insurance_payments_by_type": ("sbyb", lambda r: (r["tran_type"],),
                                   lambda g: (len(g), _sum(x["tran_amt_fen"] for x in g), _distinct(g, "uid"))),
    "utility_bills_by_type": ("sdrq", lambda r: (r["tran_type"], r["tran_sts"]),
                              lambda g: (len(g), _sum(x["tran_amt_fen"] for x in g),
                                         _distinct(g, "hosehld_no"))),
    "shop_sales_by_merchant": ("shop", lambda r: (r["shop_code"],),
                               lambda g: (len(g), _distinct(g, "order_code"), _sum(x["tran_amt"] for x in g),
                                          _count_if(g, lambda x: x["current_status"] == "REFUND"))),
    "transfers_by_payee_bank": ("dsf", lambda r: (r["payee_open_bank"],),
                                lambda g: (len(g), _sum(x["tran_amt"] for x in g), _distinct(g, "payer_acct_no"))),
    "loan_class_mix": ("contract", lambda r: (r["five_class"],),
                       lambda g: (len(g), _distinct(g, "contract_no"), _sum(x["bal"] for x in g),
                                  _count_if(g, lambda x: (x["dlay_days"] or 0) > 0))),
    "duebill_overdue_by_class": ("duebill", lambda r: (r["ten_class"],),
                                 lambda g: (len(g), _count_if(g, lambda x: (x["dlay_days"] or 0) > 0),
                                            _sum(x["dlay_amt"] for x in g), _sum(x["bal"] for x in g),
                                            max((x["dlay_days"] for x in g if x["dlay_days"] is not None),
                                                default=None))),
}


@pytest.mark.parametrize("name", sorted(SPECS))
def test_group_report(spark, recs, name):
    event_type, key, agg = SPECS[name]
    groups = collections.defaultdict(list)
    for r in brute.detail_rows(recs, event_type):
        groups[key(r)].append(r)
    exp = {k: agg(g) for k, g in groups.items()}
    df = getattr(reports, name)(spark, PATH)
    width = len(next(iter(exp)))
    got = {tuple(r)[:width]: tuple(r)[width:] for r in df.collect()}
    assert got == exp


def test_ebank_status(spark, recs):
    groups = collections.defaultdict(list)
    for t in ("grwy", "sjyh"):
        for r in brute.detail_rows(recs, t):
            groups[(t, r["mch_channel"], r["tran_sts"])].append(r)
    exp = {k: (len(g), _sum(x["tran_amt"] for x in g),
               _count_if(g, lambda x: x["tran_sts"] is not None and x["tran_sts"] != "0"))
           for k, g in groups.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.ebank_status_by_channel(spark, PATH).collect()}
    assert got == exp


def test_volume_and_type_mix(spark, recs):
    vol = collections.Counter()
    mix = collections.Counter()
    for r in recs:
        et, _, reason = brute.classify(r["value"])
        vol[(r["timestamp"].date(), et if reason is None else "rejected")] += 1
        if reason in (None, "unknown_type"):
            mix[et] += 1
    got = {(r.arrival_day, r.outcome): r.messages for r in loads.daily_event_volume(spark, PATH).collect()}
    assert got == dict(vol)
    got = {r.event_type: (r.messages, r.known) for r in loads.message_type_mix(spark, PATH).collect()}
    assert got == {k: (n, k in brute.EVENT_TYPES) for k, n in mix.items()}


def test_conversion_failures(spark, recs):
    exp = collections.Counter()
    for r in recs:
        et, body, reason = brute.classify(r["value"])
        if reason is not None or not isinstance(body, dict):
            continue
        for f, v in zip(brute.SCHEMAS[et].fields, brute.project(et, body)):
            raw = body.get(f.name)
            if f.dataType.simpleString() != "string" and raw is not None and v is None:
                exp[(f"dm_v_tr_{et}_mx", f.name)] += 1
    got = {(r.target_table, r.column_name): r.failures for r in loads.conversion_failures(spark, PATH).collect()}
    assert got == dict(exp)


def test_outcome_per_record(spark, recs):
    exp = collections.Counter()
    for r in recs:
        et, _, reason = brute.classify(r["value"])
        exp[(r["partition"], r["offset"], None if reason else f"dm_v_tr_{et}_mx", reason)] += 1
    got = collections.Counter(tuple(r) for r in loads.ingest_outcomes(spark, PATH).collect())
    assert got == exp
