"""Capture: archive a topic as UTF-8 lines in a normal and a special folder,
chosen by each record's ``groupNo`` header; and replay the normal archive.

Each micro-batch writes its lines to ``<archive>/route=<r>/batch_id=<n>``,
replacing that folder, plus per-route record counts under
``<archive>/_manifest/batch_id=<n>``. A batch that is re-run after a failure
or a restart therefore replaces its own partial output, and the checkpoint
makes the stream resume where it stopped: no record is lost or archived
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.routing import ROUTE_HEADER, SPECIAL_VALUE, captured_records
from ledgerline.session import configure
from ledgerline.sources.archive import read_lines, write_routes
from ledgerline.sources.topic import TopicRef, read_records_stream, write_topic
from ledgerline.sources.paths import batch_ids, exists, require_fresh_output
from ledgerline.streaming.runs import await_done

ROUTES = ("normal", "special")


def manifest_folder(archive: str) -> str:
    return f"{archive.rstrip('/')}/_manifest"


def _capture_batch(archive: str, key: str, wanted: bytes, records_to: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = captured_records(batch, key, wanted)
        if records_to:
            records = f"{records_to.rstrip('/')}/batch_id={batch_id}"
            routed.write.mode("overwrite").parquet(records)
            routed = batch.sparkSession.read.schema(routed.schema).parquet(records)
        counts = write_routes(routed, archive, batch_id, ROUTES)
        # The manifest comes last, once the lines it counts are in place.
        manifest = batch.sparkSession.createDataFrame(
            sorted((r, n) for r, n in counts.items() if n), "route string, records bigint")
        manifest.coalesce(1).write.mode("overwrite").parquet(
            f"{manifest_folder(archive)}/batch_id={batch_id}")
    return write


def start_capture(spark: SparkSession, source: TopicRef, archive: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None,
                  max_records_per_trigger: int | None = None,
                  max_files_per_trigger: int | None = None,
                  key: str = ROUTE_HEADER, wanted: bytes = SPECIAL_VALUE,
                  records_to: str | None = None) -> StreamingQuery:
    """Start the capture stream (source topic -> line archive).

    Lines cannot tell a line break inside a value from the end of a record.
    With ``records_to``, each micro-batch also writes its records there as
    Parquet rows of (route, value).
    """
    configure(spark)
    require_fresh_output(spark, checkpoint, archive,
                         lambda a: bool(batch_ids(spark, manifest_folder(a))))
    stream = read_records_stream(spark, source, max_records_per_trigger, max_files_per_trigger)
    writer = (stream.select("value", "headers").writeStream
              .foreachBatch(_capture_batch(archive, key, wanted, records_to))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True) if available_now else writer)
    return writer.start()


def capture_topic(spark: SparkSession, source: TopicRef, archive: str, checkpoint: str,
                  **options) -> StreamingQuery:
    """Capture everything available now into the archive and wait for it."""
    return await_done(start_capture(spark, source, archive, checkpoint, **options))


def archived_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Records archived per route over every committed micro-batch: (route, records)."""
    if not exists(spark, manifest_folder(archive)):
        return spark.createDataFrame([], "route string, records bigint")
    return (spark.read.parquet(manifest_folder(archive))
            .groupBy("route").agg(F.sum("records").cast("bigint").alias("records")))


def replay_archive(spark: SparkSession, archive: str, target: TopicRef,
                   producer_options: dict[str, str] | None = None) -> DataFrame:
    """Publish every line of the normal archive as one message (no key, no headers).

    Lines are split at line feeds, so a captured value with line breaks is
    published as several messages; special lines are never read. Returns the
    published values.
    """
    configure(spark)
    lines = read_lines(spark, archive, "normal")
    write_topic(lines, target, "value", producer_options)
    return lines
