"""Routing topic records by header for the capture archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.headers import last_header

# Header that selects the capture route, and the value bytes that mark a
# record as special.
ROUTE_HEADER = "groupNo"
SPECIAL_VALUE = b"15"


def header_route(headers: Column, key: str = ROUTE_HEADER, wanted: bytes = SPECIAL_VALUE) -> Column:
    """``normal`` without the header, ``special`` when its last value is
    exactly ``wanted``, ``dropped`` otherwise (a NULL value included)."""
    h = last_header(headers, key)
    return (F.when(h.isNull(), F.lit("normal"))
            .when(h["value"] == F.lit(bytearray(wanted)), F.lit("special"))
            .otherwise(F.lit("dropped")))


def route_by_header(records: DataFrame, key: str = ROUTE_HEADER,
                    wanted: bytes = SPECIAL_VALUE) -> DataFrame:
    """Add ``route`` to every record."""
    return records.withColumn("route", header_route(F.col("headers"), key, wanted))


def captured_records(records: DataFrame, key: str = ROUTE_HEADER,
                     wanted: bytes = SPECIAL_VALUE) -> DataFrame:
    """Records kept by the capture: (route, value text), dropped routes and
    NULL values removed, empty values kept."""
    return (route_by_header(records.where(F.col("value").isNotNull()), key, wanted)
            .where(F.col("route") != F.lit("dropped"))
            .select("route", F.col("value").cast("string").alias("value")))
