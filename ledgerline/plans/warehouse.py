"""Warehouse extracts: copy-and-clean jobs, profiling and latest-state tables."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.tokens import number_tokens
from ledgerline.operators.cleaning import (clean_table, column_null_profile as null_profile,
                                           dedup_rows, drop_null_rows as drop_nulls,
                                           strip_column_prefix)
from ledgerline.operators.snapshots import latest_per_key, merge_latest
from ledgerline.plans.inputs import warehouse_table
from ledgerline.session import configure, fresh_dir
from ledgerline.sources.warehouse import TableStore, append_table, scan_table

WAREHOUSE_TABLES = ("card_info", "contact_info", "asset_info")

COPY_STATS = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_written", T.LongType())])


def _observed(counted: Observation) -> int | None:
    """The count, or None where Spark dropped the counting step from a plan that had no rows left."""
    try:
        return counted.get["n"]
    except Py4JJavaError:
        return None


def copy_table(spark: SparkSession, source: TableStore, target: TableStore, table: str,
               target_table: str | None = None, dedup: bool = True,
               drop_nulls_rows: bool = True) -> tuple[str, int, int]:
    """Copy one table: read it with its own schema, strip ``<table>.`` prefixes,
    drop incomplete rows and exact duplicates, append to its target.

    Returns (table, rows_read, rows_written); both counts are observed while
    the copy runs, so the table is read once. Only where no row is left does Spark
    drop the observed steps from its plan; the table's rows are then counted again.
    """
    read_obs, write_obs = Observation(f"read_{table}"), Observation(f"written_{table}")
    raw = scan_table(spark, source, table).observe(read_obs, F.count(F.lit(1)).alias("n"))
    cleaned = clean_table(strip_column_prefix(raw, table), dedup, drop_nulls_rows)
    cleaned = cleaned.observe(write_obs, F.count(F.lit(1)).alias("n"))
    append_table(cleaned, target, target_table or table)
    read = _observed(read_obs)
    return table, scan_table(spark, source, table).count() if read is None else read, _observed(write_obs) or 0


def copy_tables(spark: SparkSession, source: TableStore, target: TableStore,
                tables: Iterable[str], dedup: bool = True, drop_nulls_rows: bool = True,
                target_names: dict[str, str] | None = None, parallel: int = 4) -> DataFrame:
    """Copy each table into its own target; returns (table_name, rows_read, rows_written).

    Tables are independent, so up to ``parallel`` copies run as concurrent
    Spark jobs and small tables do not leave the cluster idle.
    """
    configure(spark)
    tables = list(tables)
    names = target_names or {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(tables)))) as pool:
        jobs = [pool.submit(copy_table, spark, source, target, t, names.get(t), dedup, drop_nulls_rows)
                for t in tables]
        stats = [j.result() for j in jobs]
    return spark.createDataFrame(stats, COPY_STATS)


def copy_warehouse_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy and clean the card, contact and asset extracts into a fresh target folder."""
    target = TableStore.parquet(fresh_dir(spark, "warehouse-copy"))
    return copy_tables(spark, TableStore.parquet(tables_dir), target, WAREHOUSE_TABLES)


# Columns of the card and deposit extracts that name a customer, and what their tokens are called.
PSEUDONYMS = {"uid": "customer", "card_no": "card", "acct_no": "account", "cust_name": None}


def pseudonymized(rows: DataFrame, tokens: Callable[[str], Column]) -> DataFrame:
    """The rows with tokens for numbers and without names; all other columns as they are."""
    return rows.select(*[F.col(c) if c not in PSEUDONYMS else tokens(c).alias(PSEUDONYMS[c])
                         for c in rows.columns if PSEUDONYMS.get(c, c)])


def pseudonymize_extracts(spark: SparkSession, tables_dir: str, secret: bytes | None = None,
                          target: str | None = None) -> DataFrame:
    """Card and deposit extracts for analysts, with every customer, card and account number as a token.

    Both tables are written to ``target`` under their own names and still join on
    ``customer``; the card table is returned. Tokens depend on the key alone, so the same
    key gives the same tokens in any run. Without a key, one is drawn that nobody knows.
    """
    tokens = number_tokens(secret or secrets.token_bytes(32))
    store = TableStore.parquet(target or fresh_dir(spark, "pseudonymized"))
    for name in ("card_info", "asset_info"):
        pseudonymized(warehouse_table(spark, tables_dir, name), tokens).write.parquet(store.location(name))
    return scan_table(spark, store, "card_info")


def dedup_warehouse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the card extract (NULL = NULL, NaN = NaN)."""
    return dedup_rows(warehouse_table(spark, tables_dir, "card_info"))


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card rows with no NULL in any column and no NaN risk score."""
    return drop_nulls(warehouse_table(spark, tables_dir, "card_info"))


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty-string and NaN counts for every column of the card extract."""
    return null_profile(warehouse_table(spark, tables_dir, "card_info"))


def strip_table_prefix(df: DataFrame, table: str) -> DataFrame:
    """Column names of a warehouse read, ``<table>.<col>``, made plain; every name must carry it."""
    return strip_column_prefix(df, table, require_prefix=True)


# Deposit product columns of the asset extract.
DEPOSIT_PRODUCTS = ("demand_bal", "term_3m_bal", "term_6m_bal", "term_1y_bal", "term_3y_bal")


def deposit_mix_of(assets: DataFrame, products: Iterable[str] = DEPOSIT_PRODUCTS) -> DataFrame:
    """Per product: holders (balance above zero), total and average of those balances.

    One aggregation over the wide table, then an unpivot, so there is always
    one row per product and nothing is shuffled but one partial row per task.
    """
    products = tuple(products)
    aggs = []
    for p in products:
        pos = F.when(F.col(p) > 0, F.col(p))
        aggs.append(F.struct(F.lit(p).alias("product"), F.count(pos).alias("holders"),
                             F.coalesce(F.sum(pos), F.lit(0).cast("decimal(28,2)"))
                             .cast("decimal(28,2)").alias("total")).alias(p))
    row = assets.agg(*aggs)
    long = row.select(F.explode(F.array(*[F.col(p) for p in products])).alias("x")).select("x.*")
    avg = F.when(F.col("holders") > 0, F.col("total").cast("double") / F.col("holders"))
    return long.withColumn("average", avg)


def deposit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit products compared by holders and amounts, over every asset row."""
    return deposit_mix_of(warehouse_table(spark, tables_dir, "asset_info"))


def deposit_mix_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit products compared over each customer's latest snapshot only, so a
    customer with several snapshots counts once per product."""
    assets = warehouse_table(spark, tables_dir, "asset_info")
    return deposit_mix_of(latest_per_key(assets, "uid", ["etl_dt"]))


def card_utilization_of(cards: DataFrame) -> DataFrame:
    """Per customer segment (NULL and '' as they are), over each card's latest state:
    cards, active cards (status 'A'), total limit, total balance and utilization
    (balance over limit, for cards with a positive limit)."""
    latest = latest_per_key(cards, "card_no", ["etl_dt"])
    with_limit = F.col("cred_limit") > 0
    used = F.sum(F.when(with_limit, F.col("bal")))
    limit = F.sum(F.when(with_limit, F.col("cred_limit")))
    return latest.groupBy("segment").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.col("card_sts") == F.lit("A")).alias("active_cards"),
        F.sum("cred_limit").alias("total_limit"),
        F.sum("bal").alias("total_bal"),
        (used.cast("double") / limit.cast("double")).alias("utilization"))


def card_utilization_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card holdings and credit utilization per customer segment."""
    return card_utilization_of(warehouse_table(spark, tables_dir, "card_info"))


def latest_asset_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the asset extract into a table of each customer's latest snapshot."""
    assets = warehouse_table(spark, tables_dir, "asset_info")
    return merge_latest(spark, assets, target or fresh_dir(spark, "asset-latest"), "uid", ["etl_dt"])


def latest_card_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the card extract into a table of each card's latest state."""
    cards = warehouse_table(spark, tables_dir, "card_info")
    return merge_latest(spark, cards, target or fresh_dir(spark, "card-latest"), "card_no", ["etl_dt"])


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the warehouse queries return; the test suite compares each query with it.

DEPOSIT_MIX_SQL = """
SELECT product,
       count(bal) AS holders,
       CAST(coalesce(sum(bal), 0) AS DECIMAL(28,2)) AS total,
       CASE WHEN count(bal) > 0 THEN CAST(sum(bal) AS DOUBLE) / count(bal) END AS average
FROM (
    SELECT 'demand_bal' AS product, CASE WHEN demand_bal > 0 THEN demand_bal END AS bal FROM asset_info
    UNION ALL SELECT 'term_3m_bal', CASE WHEN term_3m_bal > 0 THEN term_3m_bal END FROM asset_info
    UNION ALL SELECT 'term_6m_bal', CASE WHEN term_6m_bal > 0 THEN term_6m_bal END FROM asset_info
    UNION ALL SELECT 'term_1y_bal', CASE WHEN term_1y_bal > 0 THEN term_1y_bal END FROM asset_info
    UNION ALL SELECT 'term_3y_bal', CASE WHEN term_3y_bal > 0 THEN term_3y_bal END FROM asset_info
) AS balances
GROUP BY product
"""

DISTINCT_CARD_ROWS_SQL = "SELECT DISTINCT * FROM card_info"

COMPLETE_CARD_ROWS_SQL = """
SELECT * FROM card_info
WHERE uid IS NOT NULL AND card_no IS NOT NULL AND acct_no IS NOT NULL AND cust_name IS NOT NULL
  AND prod_code IS NOT NULL AND card_sts IS NOT NULL AND open_date IS NOT NULL
  AND cred_limit IS NOT NULL AND bal IS NOT NULL AND risk_score IS NOT NULL
  AND NOT isnan(risk_score) AND segment IS NOT NULL AND etl_dt IS NOT NULL
"""

LATEST_ASSET_SNAPSHOT_SQL = """
SELECT DISTINCT a.*
FROM asset_info AS a
JOIN (SELECT uid, max(etl_dt) AS etl_dt FROM asset_info GROUP BY uid) AS newest
  ON a.uid = newest.uid AND a.etl_dt = newest.etl_dt
"""

CARD_COLUMN_NULLS_SQL = """
SELECT 'uid' AS column_name, count(*) FILTER (WHERE uid IS NULL) AS nulls,
       count(*) FILTER (WHERE uid = '') AS empties, 0 AS nans FROM card_info
UNION ALL SELECT 'card_no', count(*) FILTER (WHERE card_no IS NULL), count(*) FILTER (WHERE card_no = ''), 0 FROM card_info
UNION ALL SELECT 'acct_no', count(*) FILTER (WHERE acct_no IS NULL), count(*) FILTER (WHERE acct_no = ''), 0 FROM card_info
UNION ALL SELECT 'cust_name', count(*) FILTER (WHERE cust_name IS NULL), count(*) FILTER (WHERE cust_name = ''), 0 FROM card_info
UNION ALL SELECT 'prod_code', count(*) FILTER (WHERE prod_code IS NULL), count(*) FILTER (WHERE prod_code = ''), 0 FROM card_info
UNION ALL SELECT 'card_sts', count(*) FILTER (WHERE card_sts IS NULL), count(*) FILTER (WHERE card_sts = ''), 0 FROM card_info
UNION ALL SELECT 'open_date', count(*) FILTER (WHERE open_date IS NULL), count(*) FILTER (WHERE open_date = ''), 0 FROM card_info
UNION ALL SELECT 'cred_limit', count(*) FILTER (WHERE cred_limit IS NULL), 0, 0 FROM card_info
UNION ALL SELECT 'bal', count(*) FILTER (WHERE bal IS NULL), 0, 0 FROM card_info
UNION ALL SELECT 'risk_score', count(*) FILTER (WHERE risk_score IS NULL), 0,
       count(*) FILTER (WHERE isnan(risk_score)) FROM card_info
UNION ALL SELECT 'segment', count(*) FILTER (WHERE segment IS NULL), count(*) FILTER (WHERE segment = ''), 0 FROM card_info
UNION ALL SELECT 'etl_dt', count(*) FILTER (WHERE etl_dt IS NULL), count(*) FILTER (WHERE etl_dt = ''), 0 FROM card_info
"""
