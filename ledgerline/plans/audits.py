"""Stored detail tables checked row by row against the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.envelopes import project_event
from ledgerline.plans.inputs import classified
from ledgerline.plans.registry import EVENT_TYPES, schema, table_name
from ledgerline.session import fresh_dir
from ledgerline.sources.paths import exists
from ledgerline.sources.staging import StagedTable


def unmatched_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of both tables with ``expected`` and ``stored``, the number of times each has them.

    NULL equals NULL. Rows are counted in every task before they move.
    """
    columns = expected.columns
    sides = [side.select(F.struct(*columns).alias("row"), F.lit(int(side is expected)).alias("expects")) for side in (expected, stored)]
    return (sides[0].union(sides[1]).groupBy("row")
            .agg(F.sum("expects").alias("expected"), F.sum(1 - F.col("expects")).alias("stored")))


def audit_detail_tables(spark: SparkSession, tables_dir: str, stored_dir: str, findings: str | None = None) -> DataFrame:
    """Rows expected from the topic and rows stored, per detail table, with those that have no match.

    ``stored_dir`` has one Parquet table for each event type, named like the detail
    tables; a missing one counts as empty. Where k expected and m stored rows are equal,
    the smaller number match. The ``missing`` and ``surplus`` rows themselves are written
    to ``findings``, a folder for each kind and table.
    """
    findings = findings or fresh_dir(spark, "audit")
    messages = StagedTable(classified(spark, tables_dir).where("reject_reason is null").select("event_type", "event_body", "reject_reason"),
                           "messages", by="event_type")
    counts = []
    try:
        for kind in EVENT_TYPES:
            path, layout = f"{stored_dir.rstrip('/')}/{table_name(kind)}", schema(kind)
            stored = spark.read.parquet(path).select(*layout.fieldNames()) if exists(spark, path) else spark.createDataFrame([], layout)
            rows = unmatched_rows(project_event(messages.rows, kind), stored).persist()
            for name, more, less in (("missing", "expected", "stored"), ("surplus", "stored", "expected")):
                extra = rows.where(F.col(more) > F.col(less))
                repeated = extra.select("row", F.explode(F.sequence(F.lit(1), F.col(more) - F.col(less))))
                repeated.select("row.*").write.parquet(f"{findings}/{name}/{table_name(kind)}")
            totals = rows.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("expected", "stored")],
                              F.coalesce(F.sum(F.least("expected", "stored")), F.lit(0))).first()
            rows.unpersist()
            counts.append((table_name(kind), totals[0], totals[1], totals[0] - totals[2], totals[1] - totals[2]))
    finally:
        messages.drop()
    return spark.createDataFrame([c for c in counts if c[1] or c[2]],
                                 "target_table string, expected bigint, stored bigint, missing bigint, surplus bigint")
