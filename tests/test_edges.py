"""Jobs on tables without rows, or without rows that count."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import  warehouse
from ledgerline.plans.inputs import detail_rows
from ledgerline.sources.warehouse import TableStore

from .conftest import tables

PATH = tables("odd")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    """All source tables without a row."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("topic_records", "card_info", "contact_info", "asset_info"):
        spark.read.parquet(f"{PATH}/{name}.parquet").where(F.lit(False)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_copies_report_tables_without_remaining_rows(spark, scratch, empty):
    cards = spark.read.parquet(f"{PATH}/card_info.parquet").withColumn("segment", F.lit(None).cast("string"))
    cards.write.parquet(f"{scratch}/source/card_info.parquet")
    spark.read.parquet(f"{empty}/asset_info.parquet").write.parquet(f"{scratch}/source/asset_info.parquet")
    copied = warehouse.copy_tables(spark, TableStore.parquet(f"{scratch}/source"), TableStore.parquet(f"{scratch}/target"),
                                   ["card_info", "asset_info"])
    assert {tuple(r) for r in copied.collect()} == {("card_info", cards.count(), 0), ("asset_info", 0, 0)}
    assert os.path.isdir(f"{scratch}/target/card_info.parquet")
    assert {tuple(r)[1:] for r in warehouse.copy_warehouse_tables(spark, empty).collect()} == {(0, 0)}
