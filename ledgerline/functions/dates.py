"""Dates and times stored as text in the event bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_date(text: Column) -> Column:
    """Read ``yyyyMMdd`` or ``yyyy-MM-dd`` text as a DATE; anything else gives NULL."""
    compact = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    dashed = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return F.coalesce(compact, dashed)


def text_time_seconds(text: Column) -> Column:
    """Seconds since midnight of ``HHmmss`` text; NULL when unreadable."""
    ok = text.rlike(r"^[0-9]{6}$")
    h = F.substring(text, 1, 2).cast("int")
    m = F.substring(text, 3, 2).cast("int")
    s = F.substring(text, 5, 2).cast("int")
    valid = ok & (h < 24) & (m < 60) & (s < 60)
    return F.when(valid, h * 3600 + m * 60 + s)


def event_time(date_text: Column, time_text: Column) -> Column:
    """UTC TIMESTAMP of a text date plus ``HHmmss`` time; NULL if either is unreadable."""
    day = text_date(date_text)
    secs = text_time_seconds(time_text)
    return F.when(day.isNotNull() & secs.isNotNull(),
                  F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + secs))
