"""A second chance for quarantined messages whose envelope can be repaired.

Repaired messages go to the detail tables of the ingest target as further batches,
numbered below zero: the n-th run writes ``batch_id=-n``. What each run decided is
written last, to ``_repairs/run=<n>``, and is the run's commit. Later runs skip all
records that a committed run loaded. A run that failed before its commit is done again
under the same number and replaces its own partial output.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.json_values import parse_message
from ledgerline.operators.envelopes import project_event
from ledgerline.plans.registry import EVENT_TYPES, table_name
from ledgerline.session import configure
from ledgerline.sources.paths import child_names, exists
from ledgerline.sources.staging import StagedTable
from ledgerline.streaming.ingest import REJECTS

REPAIRS = "_repairs"
STAGED = "_staged"
_OUTCOME = "partition int, offset bigint, reason string, target_table string"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _field(doc: Column, name: str) -> Column:
    """The value of a key in any ASCII case; the exact spelling comes first."""
    others = F.filter(F.map_entries(F.try_variant_get(doc, "$", "map<string,variant>")), lambda e: _lower(e.key) == name.lower())
    return F.coalesce(F.try_variant_get(doc, f"$.{name}", "variant"), F.get(others, F.lit(0)).value)


def reread_rejects(rejects: DataFrame, types: Iterable[str] = EVENT_TYPES) -> DataFrame:
    """Quarantined messages with ``event_type``, ``event_body`` and, where they can be loaded now, ``target_table``.

    An array of exactly one element counts as that element. The keys and the type may be
    in any ASCII case, and the type may have white space around it. Everything else that
    keeps a message from loading stays an obstacle.
    """
    types = tuple(types)
    # The one-element explodes keep the optimizer from parsing the text once per use.
    parsed = rejects.select("*", F.explode(F.array(parse_message(F.col("value")))).alias("_doc"))
    first, second = (F.try_variant_get("_doc", f"$[{i}]", "variant") for i in (0, 1))
    inner = F.when(first.isNotNull() & second.isNull(), first).otherwise(F.col("_doc"))
    parsed = parsed.withColumn("_doc", F.explode(F.array(inner)))
    kind = _lower(F.trim(F.try_variant_get(_field(F.col("_doc"), "eventType"), "$", "string"), F.lit(" \t\r\n")))
    read = parsed.select(*rejects.columns, kind.alias("event_type"), _field(F.col("_doc"), "eventBody").alias("event_body"))
    loads = F.col("event_type").isin(*types) & F.col("event_body").isNotNull() & ~F.is_variant_null("event_body")
    return read.withColumn("target_table", F.when(loads, F.concat(F.lit("dm_v_tr_"), "event_type", F.lit("_mx"))))


def _committed(spark: SparkSession, target: str) -> list[str]:
    folder = f"{target.rstrip('/')}/{REPAIRS}"
    return [f"{folder}/{name}" for name in child_names(spark, folder) if exists(spark, f"{folder}/{name}/_SUCCESS")]


def read_repairs(spark: SparkSession, target: str) -> DataFrame:
    """What all committed runs decided: (partition, offset, reason, target_table)."""
    runs = _committed(spark, target)
    return spark.read.schema(_OUTCOME).parquet(*runs) if runs else spark.createDataFrame([], _OUTCOME)


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """Rejected messages that no run has loaded yet, with their reason: (partition, offset, value, reason)."""
    path = f"{target.rstrip('/')}/{REJECTS}"
    if not exists(spark, path):
        return spark.createDataFrame([], "partition int, offset bigint, value string, reason string")
    rejected = spark.read.parquet(path).select("partition", "offset", "value", "reason")
    if not _committed(spark, target):
        return rejected
    loaded = read_repairs(spark, target).where("target_table is not null").select("partition", "offset").distinct()
    return rejected.join(loaded, ["partition", "offset"], "left_anti")


def reprocess_rejects(spark: SparkSession, target: str, types: Iterable[str] = EVENT_TYPES, parallel_writes: int = 8) -> DataFrame:
    """Load the quarantined messages of an ingest folder that can be repaired; the rest stay in quarantine.

    Returns (partition, offset, reason, target_table) of every message looked at, with
    the reason of its rejection, and NULL for a table where it still cannot be loaded. A
    second run loads nothing again. Only one run at a time may work on a folder.

    The messages are read again once and staged by table below the ingest folder; each
    table is then written from its own messages.
    """
    configure(spark)
    target = target.rstrip("/")
    number = len(_committed(spark, target)) + 1
    body = F.when(F.col("target_table").isNotNull(), F.col("event_body"))
    staged = StagedTable(reread_rejects(quarantined(spark, target), types).withColumn("event_body", body).drop("value"),
                         "repairs", by="target_table", within=f"{target}/{STAGED}")
    read = staged.rows
    try:
        repaired = read.where("target_table is not null").withColumn("reject_reason", F.lit(None).cast("string"))
        present = {r[0] for r in repaired.select("event_type").distinct().collect()}

        def load(kind: str) -> None:
            own = repaired.where(F.col("target_table") == table_name(kind))
            project_event(own, kind).write.mode("overwrite").parquet(f"{target}/{table_name(kind)}/batch_id=-{number}")

        with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
            for done in [pool.submit(load, kind) for kind in sorted(present)]:
                done.result()
        run = f"{target}/{REPAIRS}/run={number}"
        read.select("partition", "offset", "reason", "target_table").write.mode("overwrite").parquet(run)
    finally:
        staged.drop()
    return spark.read.schema(_OUTCOME).parquet(run)
