"""Message validation, classification and projection."""

import collections
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StringType

from ledgerline.functions.json_values import coerce_field, conversion_failed
from ledgerline.functions.phones import is_phone
from ledgerline.operators.envelopes import (classify_messages, extract_envelopes, project_event,
                                            rejects)
from ledgerline.plans import loads
from ledgerline.plans.registry import EVENT_TYPES, SCHEMAS

from . import brute
from .conftest import tables

ENVELOPE_CASES = [
    (None, "blank"),
    ("", "blank"),
    ("   ", "malformed"),
    ("{bad", "malformed"),
    ("{'eventType':'djk','eventBody':{}}", "malformed"),
    ('{"eventType":"djk","eventBody":{"a":NaN}}', "malformed"),
    ("NaN", "malformed"),
    ("null", "missing_type"),
    ("5", "missing_type"),
    ('[{"eventType":"djk","eventBody":{}}]', "missing_type"),
    ('{"eventType":null,"eventBody":{}}', "missing_type"),
    ('{"EventType":"djk","eventBody":{}}', "missing_type"),
    ('{"eventType":"djk"}', "missing_body"),
    ('{"eventType":"djk","eventBody":null}', "missing_body"),
    ('{"eventType":"DJK","eventBody":{}}', "unknown_type"),
    ('{"eventType":"","eventBody":{}}', "unknown_type"),
    ('{"eventType":7,"eventBody":{}}', "unknown_type"),
    ('{"eventType":{"x":1},"eventBody":{}}', "unknown_type"),
    ('{"eventType":"djk ","eventBody":{}}', "unknown_type"),
    ('{"eventType":"djk","eventBody":{}}', None),
    ('{"eventType":"djk","eventBody":"x"}', None),
    ('{"eventType":"djk","eventBody":[1]}', None),
    ('{"msgId":"1","eventBody":{"uid":"a"},"src":"core","eventType":"djk"}', None),
    ('{"eventType":"djk","eventBody":{"uid":"a"}} trailing junk', None),
    ('{"eventType":"djk","eventBody":{"uid":"a"}}{"eventType":"djk","eventBody":{}}', None),
    ('{\n  "eventType": "djk",\n  "eventBody": {"uid": "a"}\n}', None),
]


def _records(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, offset bigint")


def test_envelope_reasons(spark):
    df = classify_messages(_records(spark, [v for v, _ in ENVELOPE_CASES]))
    got = {r.offset: r.reject_reason for r in df.collect()}
    for i, (value, reason) in enumerate(ENVELOPE_CASES):
        assert got[i] == reason, value
        assert brute.classify(None if value is None else value.encode())[2] == reason, value


FIELD_CASES = [
    # (json value text, column type, expected)
    ('"007"', "string", "007"),
    ('""', "string", ""),
    ('"null"', "string", "null"),
    ("null", "string", None),
    ("true", "string", "true"),
    ("12345678901234567890", "string", "12345678901234567890"),
    ('{"z":1}', "string", '{"z":1}'),
    ("12.5", "decimal(18,2)", Decimal("12.50")),
    ('"12.50"', "decimal(18,2)", Decimal("12.50")),
    ("1234567890123456.78", "decimal(18,2)", Decimal("1234567890123456.78")),
    ('""', "decimal(18,2)", None),
    ('"abc"', "decimal(18,2)", None),
    ('"N/A"', "decimal(18,2)", None),
    ("1.005", "decimal(18,2)", Decimal("1.01")),
    ("-1.005", "decimal(18,2)", Decimal("-1.01")),
    ("12", "int", 12),
    ('"12"', "int", 12),
    ("12.7", "int", 12),
    ('"12.0"', "int", None),
    ("2147483648", "int", None),
]


def test_field_coercion(spark):
    from ledgerline.functions.json_values import coerce_field
    from pyspark.sql import types as T
    types = {"string": T.StringType(), "int": T.IntegerType(), "decimal(18,2)": T.DecimalType(18, 2)}
    values = [f'{{"f":{v}}}' for v, _, _ in FIELD_CASES]
    df = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.try_parse_json("v").alias("b"))
    cols = [coerce_field(F.col("b"), "f", types[t]).alias(f"c{i}")
            for i, (_, t, _) in enumerate(FIELD_CASES)]
    rows = df.select(*cols).collect()
    for i, (v, t, expected) in enumerate(FIELD_CASES):
        assert rows[i][f"c{i}"] == expected, (v, t)


def test_missing_field_and_absent_key(spark):
    recs = _records(spark, ['{"eventType":"djk","eventBody":{"uid":"a","tran_amt":null}}',
                            '{"eventType":"djk","eventBody":{"uid":"a","uid":"b"}}'])
    rows = project_event(classify_messages(recs), "djk").collect()
    assert [r.uid for r in rows] == ["a", "b"]
    assert all(r.tran_amt is None and r.card_no is None for r in rows)


def _brute_tables(path):
    recs = brute.read_records(path)
    exp = collections.defaultdict(collections.Counter)
    reasons = collections.Counter()
    for r in recs:
        et, body, reason = brute.classify(r["value"])
        if reason is None:
            exp[et][brute.project(et, body)] += 1
        else:
            reasons[reason] += 1
    return recs, exp, reasons


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_detail_tables_match_brute_force(spark, scale):
    path = tables(scale)
    recs, exp, _ = _brute_tables(f"{path}/topic_records.parquet")
    for t in EVENT_TYPES:
        got = collections.Counter(tuple(r) for r in getattr(loads, f"load_{t}_details")(spark, path).collect())
        assert got == exp[t], t
        df = getattr(loads, f"load_{t}_details")(spark, path)
        assert [f.name for f in df.schema.fields] == [f.name for f in SCHEMAS[t].fields]


def test_reconciliation_adds_up(spark):
    path = tables("odd")
    recs, exp, reasons = _brute_tables(f"{path}/topic_records.parquet")
    got = {r.target: r.rows for r in loads.ingest_reconciliation(spark, path).collect()}
    assert sum(got.values()) == len(recs)
    for t in EVENT_TYPES:
        assert got.get(f"dm_v_tr_{t}_mx", 0) == sum(exp[t].values())
    for reason, n in reasons.items():
        assert got[f"reject:{reason}"] == n


def test_rejects_and_envelopes_match_brute_force(spark):
    path = tables("odd")
    recs = brute.read_records(f"{path}/topic_records.parquet")
    exp_rej = collections.Counter()
    exp_env = collections.Counter()
    for r in recs:
        et, body, reason = brute.classify(r["value"])
        if reason is not None:
            text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
            exp_rej[(r["partition"], r["offset"], text, reason)] += 1
        if reason in (None, "unknown_type"):
            exp_env[(r["partition"], r["offset"], et, brute.body_json(r["value"]))] += 1
    got_rej = collections.Counter(tuple(x) for x in loads.message_rejects(spark, path).collect())
    assert got_rej == exp_rej
    got_env = collections.Counter(tuple(x) for x in loads.extract_envelopes(spark, path).collect())
    assert got_env == exp_env


def test_body_text_keeps_key_order_and_last_duplicate(spark):
    recs = _records(spark, ['{"eventType":"djk","eventBody":{"z":1,"a":0.00,"z":"2","b":{"y":1,"x":2}}}'])
    row = extract_envelopes(recs, keep=("offset",)).collect()[0]
    assert row.event_body == '{"z":"2","a":0.0,"b":{"y":1,"x":2}}'
    assert json.loads(row.event_body) == {"z": "2", "a": 0.0, "b": {"y": 1, "x": 2}}


def test_classification_parses_once_without_python(spark):
    plan = loads.load_djk_details(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rejects_keep_value_and_reason(spark):
    df = rejects(classify_messages(_records(spark, ["{bad", '{"eventType":"djk","eventBody":{}}'])))
    assert [tuple(r) for r in df.collect()] == [("{bad", "malformed")]


def test_unknown_type_policy_fail(spark):
    from ledgerline.operators.envelopes import reject_unknown_types
    df = reject_unknown_types(classify_messages(_records(spark, ['{"eventType":"x","eventBody":{}}'])),
                              policy="fail")
    with pytest.raises(Exception):
        df.collect()


@pytest.mark.parametrize("body, text", [
    ('{"a": 1234567890123456.78, "b": 0.50}', '{"a":1234567890123456.78,"b":0.5}'),
    ('{"a": [1e400, 1.0], "k": "1e5"}', '{"a":[1e400,1.0],"k":"1e5"}'),
    ('{"a": "x\\ud800y"}', '{"a":"x\\ud800y"}'),
    ('{"a": 12345678901234567890}', '{"a":12345678901234567890}')])
def test_bodies_keep_what_a_double_or_utf8_cannot_hold(spark, body, text):
    """Made-up bodies with numbers and characters at the limits."""
    df = spark.createDataFrame([(f'{{"eventType": "sa", "eventBody": {body}}}',)], "value string")
    assert [r.event_body for r in extract_envelopes(df, keep=()).collect()] == [text]


def test_json_booleans_do_not_convert(spark):
    doc = F.parse_json(F.lit('{"a": true, "b": false, "c": "true", "d": 1}'))
    row = spark.range(1).select(*[coerce_field(doc, f, t()).alias(f"{f}_{t.__name__}")
                                  for f in "abcd" for t in (IntegerType, DecimalType, StringType)],
                                conversion_failed(doc, "a", IntegerType()).alias("failed")).first()
    assert [row[f"{f}_IntegerType"] for f in "abcd"] == [None, None, None, 1]
    assert [row[f"{f}_DecimalType"] for f in "abcd"] == [None, None, None, Decimal(1)]
    assert row.a_StringType == "true" and row.failed


def test_phones_end_without_a_line_break(spark):
    phones = ["1234567", "1234567\n", "13812345678", "13812345678\n", "1234567\r\n", "1234567\u2028"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(phones)], "i int, p string")
    assert [r.i for r in df.where(is_phone(F.col("p"))).orderBy("i").collect()] == [0, 2]
