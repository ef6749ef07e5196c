"""Warehouse tables: read a whole table with its discovered schema and append
cleaned rows to a target.

A ``TableStore`` says where tables live: a JDBC database, the session's
catalog (Hive and friends) or a folder of Parquet tables named
``<table>.parquet``. Reads and writes of all three are plain Spark I/O.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableStore:
    """Location of warehouse tables.

    ``kind`` is ``"jdbc"`` (``url`` and connection ``properties``), ``"catalog"``
    (optional ``database``) or ``"parquet"`` (``path`` holding one
    ``<table>.parquet`` folder or file per table). For a partitioned JDBC read
    give ``partition_column`` with bounds and ``num_partitions``.
    """

    kind: str
    url: str | None = None
    path: str | None = None
    database: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    partition_column: str | None = None
    lower_bound: int | str | None = None
    upper_bound: int | str | None = None
    num_partitions: int | None = None

    @staticmethod
    def parquet(path: str) -> "TableStore":
        return TableStore("parquet", path=path)

    @staticmethod
    def jdbc(url: str, **properties: str) -> "TableStore":
        return TableStore("jdbc", url=url, properties=dict(properties))

    @staticmethod
    def catalog(database: str | None = None) -> "TableStore":
        return TableStore("catalog", database=database)

    def location(self, table: str) -> str:
        if self.kind == "parquet":
            return f"{self.path.rstrip('/')}/{table}.parquet"
        if self.kind == "catalog" and self.database:
            return f"{self.database}.{table}"
        return table


def scan_table(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """Read a whole table; the schema is whatever the source reports."""
    if store.kind == "parquet":
        return spark.read.parquet(store.location(table))
    if store.kind == "catalog":
        return spark.table(store.location(table))
    if store.kind != "jdbc":
        raise ValueError(f"unknown table store kind {store.kind!r}")
    props = dict(store.properties)
    if store.partition_column:
        return spark.read.jdbc(store.url, table, column=store.partition_column,
                               lowerBound=store.lower_bound, upperBound=store.upper_bound,
                               numPartitions=store.num_partitions, properties=props)
    return spark.read.jdbc(store.url, table, properties=props)


def append_table(df: DataFrame, store: TableStore, table: str) -> None:
    """Append every row to a target table; running twice appends twice."""
    if store.kind == "parquet":
        df.write.mode("append").parquet(store.location(table))
    elif store.kind == "catalog":
        df.write.mode("append").saveAsTable(store.location(table))
    elif store.kind == "jdbc":
        df.write.mode("append").jdbc(store.url, table, properties=dict(store.properties))
    else:
        raise ValueError(f"unknown table store kind {store.kind!r}")


def read_source_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table from a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
