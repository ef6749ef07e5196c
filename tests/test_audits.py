"""Field inventory and table audits, against plain-Python counts."""

import collections

import pytest

from ledgerline.operators.envelopes import project_event
from ledgerline.plans import audits, loads
from ledgerline.plans.inputs import classified
from ledgerline.plans.registry import EVENT_TYPES, schema, table_name

from . import brute
from .conftest import tables


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_field_inventory(spark, scale):
    path = tables(scale)
    want = {(t, c): [True, 0, 0, 0, 0, 0] for t in EVENT_TYPES for c in schema(t).fieldNames()}
    for r in brute.read_records(f"{path}/topic_records.parquet"):
        kind, body, reason = brute.classify(r["value"])
        for field, value in body.items() if reason is None and isinstance(body, dict) else ():
            row = want.setdefault((kind, field), [False, 0, 0, 0, 0, 0])
            row[1] += 1
            row[2 if value is None else 4 if isinstance(value, brute.Raw) else 3 if isinstance(value, str) else 5] += 1
    got = {tuple(r)[:2]: list(r)[2:] for r in loads.message_field_inventory(spark, path).collect()}
    assert got == want and sum(r[0] for r in got.values()) == 321


def test_audit_finds_lost_doubled_and_changed_rows(spark, scratch):
    """The stored copy is deliberately damaged: one table is missing, rows of another are lost, doubled and changed."""
    path = tables("odd")
    messages = classified(spark, path)
    rows = {kind: project_event(messages, kind).collect() for kind in EVENT_TYPES}
    want = {}
    for kind in EVENT_TYPES:
        kept = rows[kind]
        if kind == "djk":
            kept = kept[3:] + kept[5:7] + [(None,) * len(schema(kind))]
        if kind != "sa":
            spark.createDataFrame(kept, schema(kind)).write.parquet(f"{scratch}/stored/{table_name(kind)}")
        before, after = (collections.Counter(map(tuple, r)) for r in (rows[kind], kept if kind != "sa" else []))
        want[table_name(kind)] = before.total(), after.total(), (before - after).total(), (after - before).total()
    found = audits.audit_detail_tables(spark, path, f"{scratch}/stored", f"{scratch}/findings").collect()
    assert {r.target_table: tuple(r)[1:] for r in found} == {t: w for t, w in want.items() if w[0] or w[1]}
    missing = spark.read.parquet(f"{scratch}/findings/missing/{table_name('sa')}")
    assert collections.Counter(map(tuple, missing.collect())) == collections.Counter(map(tuple, rows["sa"]))
    assert spark.read.parquet(f"{scratch}/findings/surplus/{table_name('djk')}").count() == want[table_name("djk")][3]
