"""Erasing customers on request from the warehouse extracts and the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.mentions import mentions
from ledgerline.plans.inputs import TOPIC_TABLE, warehouse_table
from ledgerline.plans.warehouse import WAREHOUSE_TABLES
from ledgerline.session import fresh_dir

RECORD = ("topic", "partition", "offset")


def erase_customers(spark: SparkSession, tables_dir: str, listed: DataFrame, target: str | None = None) -> DataFrame:
    """Write all source tables without the listed customers, and count what was removed.

    ``listed`` has one column of customer ids. An extract loses the rows with such a
    ``uid``; the archive loses every record whose key or value mentions one anywhere, even
    in a message that cannot be read. All other rows stay as they are. The tables go to
    the new folder ``target``; the source is not touched.
    """
    target = target or fresh_dir(spark, "erased")
    listed = listed.toDF("uid").where("uid is not null").distinct()
    counts = []
    for name in (*WAREHOUSE_TABLES, TOPIC_TABLE):
        rows = warehouse_table(spark, tables_dir, name)
        if name == TOPIC_TABLE:
            kept = rows.join(mentions(rows, listed, ("key", "value"), RECORD), list(RECORD), "left_anti")
        else:
            kept = rows.join(listed, "uid", "left_anti")
        path = f"{target.rstrip('/')}/{name}.parquet"
        kept.select(*rows.columns).write.parquet(path)
        left = spark.read.schema(rows.schema).parquet(path).count()
        counts.append((name, rows.count() - left, left))
    return spark.createDataFrame(counts, "table_name string, rows_removed bigint, rows_kept bigint")
