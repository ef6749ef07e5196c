"""Erased customers, against plain search in every row."""

import collections

from pyspark.sql import functions as F

from ledgerline.operators.mentions import mentions
from ledgerline.plans import erasure

from . import brute
from .conftest import tables


def counted(rows):
    """Rows with their counts; points in time without the zone that the writer noted."""
    return collections.Counter(repr({k: str(v.replace(tzinfo=None)) if k == "timestamp" else v for k, v in r.items()}) for r in rows)


def test_listed_customers_are_gone_from_all_tables(spark, scratch):
    path = tables("odd")
    uids = sorted({r["uid"] for r in brute.read_records(f"{path}/card_info.parquet")})[::4]
    listed = spark.createDataFrame([(u,) for u in [*uids, None]], "uid string")
    got = {r.table_name: tuple(r)[1:] for r in erasure.erase_customers(spark, path, listed, f"{scratch}/one").collect()}
    wanted = [u.encode() for u in uids]
    for name in ("card_info", "contact_info", "asset_info", "topic_records"):
        rows = brute.read_records(f"{path}/{name}.parquet")
        gone = [any(u in (r[c] or b"") for u in wanted for c in ("key", "value")) if "value" in r else r["uid"] in uids for r in rows]
        assert got[name] == (sum(gone), len(rows) - sum(gone)) and any(gone)
        kept = [r for r, g in zip(rows, gone, strict=True) if not g]
        left = brute.read_records(f"{scratch}/one/{name}.parquet")
        assert counted(left) == counted(kept)
    again = erasure.erase_customers(spark, f"{scratch}/one", listed, f"{scratch}/two").collect()
    assert len(again) == 4 and not any(r.rows_removed for r in again)


def test_ids_of_any_length_are_found(spark):
    rows = [(i, v) for i, v in enumerate([b"ab", b"xabx", b"a", b"b", None, b"", b"\xff\x00id\x00", b"abab" * 5000 + b"END"])]
    records = spark.createDataFrame(rows, "n long, value binary").coalesce(1)
    ids = spark.createDataFrame([(b"ab",), (b"\x00id",), (b"END",), (b"",), (None,)], "id binary")
    assert {r.n for r in mentions(records, ids, ["value"], ["n"]).collect()} == {0, 1, 6, 7}
    assert mentions(records, ids.where(F.lit(False)), ["value"], ["n"]).count() == 0
