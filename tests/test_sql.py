"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import collections
import datetime as dt
import math
from decimal import Decimal

import duckdb
import pytest

from ledgerline.plans import contacts, loads, reports, warehouse

from .conftest import tables

CASES = [
    (warehouse.deposit_mix, warehouse.DEPOSIT_MIX_SQL),
    (warehouse.dedup_warehouse_rows, warehouse.DISTINCT_CARD_ROWS_SQL),
    (warehouse.drop_null_rows, warehouse.COMPLETE_CARD_ROWS_SQL),
    (warehouse.column_null_profile, warehouse.CARD_COLUMN_NULLS_SQL),
    (warehouse.latest_asset_snapshot, warehouse.LATEST_ASSET_SNAPSHOT_SQL),
    (contacts.drop_placeholder_contacts, contacts.PLACEHOLDER_FREE_CONTACTS_SQL),
    (contacts.split_contact_kinds, contacts.CONTACT_KIND_SPLIT_SQL),
    (contacts.validate_phone, contacts.CHECKED_CONTACTS_SQL),
    (contacts.phone_validity_report, contacts.PHONE_VALIDITY_SQL),
    (contacts.consolidate_contacts, contacts.CONTACT_PROFILES_SQL),
    (contacts.incomplete_contact_profiles, contacts.INCOMPLETE_PROFILES_SQL),
    (loads.route_by_header, loads.HEADER_ROUTES_SQL),
    (loads.header_route_counts, loads.ROUTE_COUNTS_SQL),
    (loads.dedup_redelivered_records, loads.DISTINCT_RECORDS_SQL),
    (loads.duplicate_messages, loads.REPEATED_VALUES_SQL),
    (reports.heavy_hitter_customers, reports.HEAVY_HITTERS_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bytearray):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def _duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("topic_records", "contact_info", "card_info", "asset_info"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    path = tables(scale)
    df = query(spark, path)
    cols, rows = _duck(path, sql)
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    exp = collections.Counter(tuple(_norm(v) for v in r) for r in rows)
    assert got == exp
