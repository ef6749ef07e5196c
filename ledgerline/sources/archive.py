"""Line archives: UTF-8 text files, one message value per line, kept in one
folder per route (``route=normal``, ``route=special``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def route_folder(archive: str, route: str) -> str:
    return f"{archive.rstrip('/')}/route={route}"


def write_lines(lines: DataFrame, folder: str, value: str = "value") -> None:
    """Replace ``folder`` with the values as UTF-8 lines (one per value).

    A value holding line breaks spans several lines; an empty value is an
    empty line. Used per micro-batch with a folder per batch, so a retried
    batch replaces its own partial output.
    """
    lines.select(F.col(value).cast("string").alias("value")).write.mode("overwrite").text(folder)


def write_routes(records: DataFrame, archive: str, batch_id: int, routes: Iterable[str]) -> dict[str, int]:
    """Write (route, value) records as the lines of one batch, in one pass; records per route.

    Every task writes the lines it has read. The batch's folder of each route is
    replaced, and is there even if the route has no lines.
    """
    routes = tuple(routes)
    seen = Observation()
    lines = records.observe(seen, *[F.count_if(F.col("route") == r).alias(r) for r in routes])
    (lines.select("route", F.lit(batch_id).alias("batch_id"), F.col("value").cast("string").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("route", "batch_id").text(archive))
    counts = {r: seen.get[r] for r in routes}
    for route in (r for r in routes if not counts[r]):
        write_lines(records.sparkSession.createDataFrame([], "value string"), f"{route_folder(archive, route)}/batch_id={batch_id}")
    return counts


def read_lines(spark: SparkSession, archive: str, route: str = "normal") -> DataFrame:
    """All lines of one route of an archive, split at line feeds, as ``value``.

    Blank lines are kept. Only the requested route is read.
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .text(route_folder(archive, route)).select("value"))


def read_lines_stream(spark: SparkSession, archive: str, route: str = "normal",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The same lines as a stream that picks up new archive files as they land."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(route_folder(archive, route)).select("value")
