"""Shared inputs of the plans: the message topic and the warehouse extracts
kept as Parquet tables in one folder (``<folder>/<table>.parquet``), and the
detail rows, derived from the topic or read from tables loaded before."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_values import coerce_field
from ledgerline.operators.envelopes import classify_messages, project_event
from ledgerline.plans.registry import EVENT_TYPES, schema, table_name
from ledgerline.session import configure
from ledgerline.sources.paths import exists
from ledgerline.sources.topic import TopicRef, read_records, spread
from ledgerline.sources.warehouse import read_source_table

TOPIC_TABLE = "topic_records"


def topic_ref(tables_dir: str) -> TopicRef:
    return TopicRef.files(f"{tables_dir.rstrip('/')}/{TOPIC_TABLE}.parquet")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message topic as a bounded DataFrame of Kafka-shaped records."""
    configure(spark)
    return spread(read_records(spark, topic_ref(tables_dir)))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record with its event type, body, target table and reject reason."""
    return classify_messages(records(spark, tables_dir))


def _loaded_path(tables_dir: str, event_type: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table_name(event_type)}"


class LoadedTables(str):
    """A folder of detail tables that the ingest job has finished writing.

    Pass it to a report in place of a plain folder name: the report then reads the
    typed tables and parses no messages. A table that the folder lacks is an error,
    never an empty result.
    """


def _read_loaded(spark: SparkSession, tables: LoadedTables, event_type: str) -> DataFrame:
    path = _loaded_path(tables, event_type)
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} is missing; load it first or report from the topic")
    return spark.read.parquet(path).select(*schema(event_type).fieldNames())


def detail_rows(spark: SparkSession, tables_dir: str, event_type: str,
                keep: Iterable[str] = ()) -> DataFrame:
    """Rows of one detail table, as the ingest job writes them.

    They are derived from the topic, or read from the typed table if the caller
    passes ``LoadedTables``. Record columns (``keep``) exist only in the topic.
    """
    keep = tuple(keep)
    if not keep and isinstance(tables_dir, LoadedTables):
        configure(spark)
        return _read_loaded(spark, tables_dir, event_type)
    return project_event(classified(spark, tables_dir), event_type, keep=keep)


def _column_type(column: str, types: Iterable[str]) -> T.DataType:
    for t in types:
        if column in schema(t).fieldNames():
            return schema(t)[column].dataType
    raise KeyError(f"no layout of {list(types)} has column {column!r}")


def typed_rows(spark: SparkSession, tables_dir: str, types: Iterable[str],
               columns: Iterable[str]) -> DataFrame:
    """(event_type, *columns) over the detail rows of several event types.

    The rows come from one pass over the topic, parsing each message once for
    all types, or from the typed tables if the caller passes ``LoadedTables``. A column missing from a type's layout is
    NULL for that type.
    """
    types = tuple(types)
    columns = tuple(columns)
    dtypes = {c: _column_type(c, types) for c in columns}
    if isinstance(tables_dir, LoadedTables):
        configure(spark)
        parts = []
        for t in types:
            names = schema(t).fieldNames()
            df = _read_loaded(spark, tables_dir, t)
            parts.append(df.select(F.lit(t).alias("event_type"),
                                   *[(F.col(c) if c in names else F.lit(None).cast(dtypes[c])).alias(c)
                                     for c in columns]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    c = classified(spark, tables_dir)
    rows = c.where(F.col("reject_reason").isNull() & F.col("event_type").isin(*types))
    body = F.col("event_body")
    cols = []
    for col in columns:
        having = [t for t in types if col in schema(t).fieldNames()]
        value = coerce_field(body, col, dtypes[col])
        if len(having) < len(types):
            value = F.when(F.col("event_type").isin(*having), value)
        cols.append(value.alias(col))
    return rows.select("event_type", *cols)


def warehouse_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_source_table(spark, tables_dir, name)
