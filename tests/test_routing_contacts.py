"""Header routing, phone checks, contact profiles and shared-phone groups."""

import collections

from pyspark.sql import functions as F

from ledgerline.functions.phones import is_phone, validate_phone
from ledgerline.operators.contacts import consolidate_contacts, incomplete_profiles
from ledgerline.operators.routing import route_by_header
from ledgerline.plans import contacts as contact_plans
from ledgerline.plans import loads

from . import brute
from .conftest import tables

HEADER_SCHEMA = "headers array<struct<key:string,value:binary>>, id int"


def _h(*pairs):
    return [(k, None if v is None else v.encode()) for k, v in pairs]


HEADER_CASES = [
    (None, "normal"),
    ([], "normal"),
    (_h(("x", "15")), "normal"),
    (_h(("groupno", "15")), "normal"),
    (_h(("groupNo", "15")), "special"),
    (_h(("groupNo", "7"), ("groupNo", "15")), "special"),
    (_h(("traceId", "ab"), ("groupNo", "15")), "special"),
    (_h(("groupNo", "15"), ("groupNo", "7")), "dropped"),
    (_h(("groupNo", "7")), "dropped"),
    (_h(("groupNo", "015")), "dropped"),
    (_h(("groupNo", None)), "dropped"),
]


def test_header_routes(spark):
    df = spark.createDataFrame([(h, i) for i, (h, _) in enumerate(HEADER_CASES)], HEADER_SCHEMA)
    got = {r.id: r.route for r in route_by_header(df).collect()}
    assert [got[i] for i in range(len(HEADER_CASES))] == [r for _, r in HEADER_CASES]


def test_routes_match_brute_force_and_add_up(spark):
    path = tables("odd")
    recs = brute.read_records(f"{path}/topic_records.parquet")
    exp = collections.Counter((r["partition"], r["offset"], brute.header_route(r["headers"]))
                              for r in recs)
    got = collections.Counter(tuple(r) for r in loads.route_by_header(spark, path).collect())
    assert got == exp
    counts = {r.route: r.records for r in loads.header_route_counts(spark, path).collect()}
    assert sum(counts.values()) == len(recs)


# Phone-like strings made up for the test.
PHONES_PASS = ["13812345678", "12812345678", "1234567", "025-83591234", "abc1234567",
               "12345678901234567890"]
PHONES_FAIL = ["555010", "1234567x", "138 1234 5678", "１３８１２３４５６７８", ""]


def test_phone_pattern(spark):
    df = spark.createDataFrame([(p,) for p in PHONES_PASS + PHONES_FAIL], "c string")
    got = [r.ok for r in df.select(is_phone(F.col("c")).alias("ok")).collect()]
    assert got == [True] * len(PHONES_PASS) + [False] * len(PHONES_FAIL)


def test_validate_phone_kinds(spark):
    rows = [("TEL", "555010"), ("MOB", "13812345678"), ("ADR", "555010"), (None, "x"),
            ("mob", "555010"), ("TEL", None)]
    df = spark.createDataFrame(rows, "k string, c string")
    got = [r.v for r in df.select(validate_phone(F.col("c"), F.col("k")).alias("v")).collect()]
    assert got == ["", "13812345678", "555010", "x", "555010", None]


# Contact rows made up for the test (one per kind/value case).
PROFILE_ROWS = [
    ("u1", "MOB", "13812345678"), ("u1", "MOB", "13812345678"), ("u1", "TEL", "025-83591234"),
    ("u1", "ADR", "1 Elm St"),
    ("u2", "MOB", "13900000000"),
    ("u3", "ADR", "2 Oak St"),
    ("u4", "TEL", "555010"), ("u4", "ADR", "3 Ash St"),
    ("u5", "OTH", "abc1234567"), ("u5", None, "4 Fir St"), ("u5", "ADR", "无"), ("u5", "ADR", "-"),
    ("u5", "ADR", ""), ("u5", "ADR", None),
    ("u6", "MOB", None),
    (None, "TEL", "7654321"), (None, "ADR", "5 Yew St"),
]


def test_profiles_literal(spark):
    df = spark.createDataFrame(PROFILE_ROWS, "uid string, con_type string, contact string")
    got = {r.uid: (r.contact_phone, r.contact_address) for r in consolidate_contacts(df).collect()}
    assert got == {"u1": ("025-83591234,13812345678", "1 Elm St"),
                   "u5": ("abc1234567", "4 Fir St"),
                   None: ("7654321", "5 Yew St")}
    inc = {r.uid: r.missing for r in incomplete_profiles(df).collect()}
    assert inc == {"u2": "address", "u3": "phone", "u4": "phone"}


def test_profiles_match_brute_force(spark):
    path = tables("odd")
    rows = brute.read_records(f"{path}/contact_info.parquet")
    exp = brute.profiles(rows)
    full = {u: v for u, v in exp.items() if v[0] and v[1]}
    got = {r.uid: (r.contact_phone, r.contact_address)
           for r in contact_plans.consolidate_contacts(spark, path).collect()}
    assert got == full
    inc = {r.uid: (r.contact_phone, r.contact_address)
           for r in contact_plans.incomplete_contact_profiles(spark, path).collect()}
    assert inc == {u: v for u, v in exp.items() if not (v[0] and v[1])}


def test_phone_validity_report_matches_brute_force(spark):
    path = tables("odd")
    rows = brute.read_records(f"{path}/contact_info.parquet")
    exp = collections.defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        e = exp[r["con_type"]]
        e[0] += 1
        ph = r["contact"] is None or r["contact"] in ("", "无", "-")
        e[1] += ph
        if r["con_type"] in ("TEL", "OTH", "MOB") and not ph:
            e[2 if brute.is_phone(r["contact"]) else 3] += 1
    got = {r.con_type: list(r)[1:] for r in contact_plans.phone_validity_report(spark, path).collect()}
    assert got == dict(exp)


def test_shared_contact_groups_match_union_find(spark):
    path = tables("odd")
    rows = brute.read_records(f"{path}/contact_info.parquet")
    edges = []
    for r in rows:
        c = r["contact"]
        if (r["uid"] is not None and r["con_type"] in ("TEL", "OTH", "MOB") and c is not None
                and c not in ("", "无", "-") and brute.is_phone(c)):
            edges.append(("u" + r["uid"], "p" + c))
    comp = brute.components(edges)
    members = collections.defaultdict(list)
    for v, root in comp.items():
        if v.startswith("u"):
            members[root].append(v[1:])
    exp = {}
    for uids in members.values():
        if len(uids) >= 2:
            for u in uids:
                exp[u] = (min(uids), len(uids))
    got = {r.uid: (r.group_id, r.group_size)
           for r in contact_plans.shared_contact_groups(spark, path).collect()}
    assert got == exp
