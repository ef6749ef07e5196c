"""Sessionization of per-customer activity with an idle-gap rule, built to
stay balanced when one customer has a large share of all events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str = "uid", ts: str = "ts",
               gap_seconds: int = 1800, chunk_seconds: int = 3600) -> DataFrame:
    """Sessions per key: (key, session_start, session_end, events).

    A new session starts when the gap to the previous event exceeds
    ``gap_seconds``; equal times belong together.

    Events are first sessionized inside fixed time chunks per key, so one
    busy key is spread over many tasks. A session that is neither the first
    nor the last of its chunk is already final. Only the first and last
    session of each chunk can continue into a neighbouring chunk; these few
    rows per chunk are merged in a second pass.
    """
    t = F.unix_micros(F.col(ts))
    gap = gap_seconds * 1_000_000
    e = events.select(F.col(key).alias("k"), t.alias("t")).where(F.col("t").isNotNull())
    e = e.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)))
    w = Window.partitionBy("k", "chunk").orderBy("t")
    starts = (F.col("t") - F.lag("t").over(w) > gap).cast("int")
    local = (e.withColumn("new", F.coalesce(starts, F.lit(1)))
             .withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    pieces = (local.groupBy("k", "chunk", "sid")
              .agg(F.min("t").alias("start"), F.max("t").alias("end"),
                   F.count(F.lit(1)).alias("n")))
    wc = Window.partitionBy("k", "chunk")
    pieces = pieces.withColumn("last_sid", F.max("sid").over(wc))
    edge = (F.col("sid") == 1) | (F.col("sid") == F.col("last_sid"))
    final = pieces.where(~edge).select("k", "start", "end", "n")
    border = pieces.where(edge).select("k", "start", "end", "n")
    wk = Window.partitionBy("k").orderBy("start")
    merged = (border.withColumn("new", F.coalesce((F.col("start") - F.lag("end").over(wk) > gap)
                                                  .cast("int"), F.lit(1)))
              .withColumn("gid", F.sum("new").over(wk.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("k", "gid")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                   F.sum("n").alias("n"))
              .select("k", "start", "end", "n"))
    return (final.unionByName(merged)
            .select(F.col("k").alias(key),
                    F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"),
                    F.col("n").cast("bigint").alias("events")))
