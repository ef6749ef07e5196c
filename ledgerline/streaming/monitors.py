"""Running aggregates over the message stream.

Each query keeps its aggregate state in the checkpoint. The card totals
write the complete current table at every trigger to
``<output>/batch_id=<n>`` (:func:`read_current` reads the newest); the hourly
monitors write only the windows a trigger changed (update mode), and
:func:`read_updated` takes each window's newest row. State is one row per key
(transaction type, or hour window and type), so it stays small however long
the stream runs, and late records still count in their own window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.envelopes import classify_messages, project_event
from ledgerline.plans.reports import card_totals
from ledgerline.session import configure
from ledgerline.sources.paths import batch_ids, require_fresh_output
from ledgerline.sources.topic import TopicRef, read_records_stream


def _complete_to_folder(agg: DataFrame, output: str, checkpoint: str,
                        processing_time: str | None) -> StreamingQuery:
    spark = agg.sparkSession
    require_fresh_output(spark, checkpoint, output, lambda o: bool(batch_ids(spark, o)))
    writer = (agg.writeStream.outputMode("complete")
              .foreachBatch(lambda df, i: df.repartition(1).write.mode("overwrite")
                            .parquet(f"{output.rstrip('/')}/batch_id={i}"))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def _updates_to_folder(agg: DataFrame, output: str, checkpoint: str,
                       processing_time: str | None) -> StreamingQuery:
    spark = agg.sparkSession
    require_fresh_output(spark, checkpoint, output, lambda o: bool(batch_ids(spark, o)))
    writer = (agg.writeStream.outputMode("update")
              .foreachBatch(lambda df, i: df.repartition(1).write.mode("overwrite")
                            .parquet(f"{output.rstrip('/')}/batch_id={i}"))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def card_totals_stream(spark: SparkSession, source: TopicRef, output: str, checkpoint: str,
                       processing_time: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Credit-card totals per transaction type, complete result every trigger."""
    configure(spark)
    stream = read_records_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    agg = card_totals(project_event(classify_messages(stream.select("value")), "djk"))
    return _complete_to_folder(agg, output, checkpoint, processing_time)


def hourly_type_counts_stream(spark: SparkSession, source: TopicRef, output: str,
                              checkpoint: str, processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Loaded messages per event type in one-hour windows of record time."""
    configure(spark)
    stream = read_records_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    c = classify_messages(stream.select("value", "timestamp"))
    agg = (c.where(F.col("reject_reason").isNull())
           .groupBy(F.window("timestamp", "1 hour").alias("w"), "event_type")
           .agg(F.count(F.lit(1)).alias("messages"))
           .select(F.col("w.start").alias("window_start"), "event_type", "messages"))
    return _updates_to_folder(agg, output, checkpoint, processing_time)


def hourly_reject_counts_stream(spark: SparkSession, source: TopicRef, output: str,
                                checkpoint: str, processing_time: str | None = None,
                                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Rejected messages per reason in one-hour windows of record time."""
    configure(spark)
    stream = read_records_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    c = classify_messages(stream.select("value", "timestamp"))
    agg = (c.where(F.col("reject_reason").isNotNull())
           .groupBy(F.window("timestamp", "1 hour").alias("w"), F.col("reject_reason").alias("reason"))
           .agg(F.count(F.lit(1)).alias("rejects"))
           .select(F.col("w.start").alias("window_start"), "reason", "rejects"))
    return _updates_to_folder(agg, output, checkpoint, processing_time)


def read_current(spark: SparkSession, output: str) -> DataFrame:
    """The complete result of the latest trigger written to ``output``."""
    ids = batch_ids(spark, output)
    if not ids:
        raise FileNotFoundError(f"no results under {output}")
    return spark.read.parquet(f"{output.rstrip('/')}/batch_id={ids[-1]}")


def read_updated(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode monitor: per key, its row from the
    latest trigger that changed it."""
    if not batch_ids(spark, output):
        raise FileNotFoundError(f"no results under {output}")
    updates = spark.read.parquet(output)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col("batch_id")).alias("v")
    return updates.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
