"""Record headers: an ordered array of (key STRING, value BINARY) in which a
key may repeat, as the Kafka source delivers them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def last_header(headers: Column | str, key: str) -> Column:
    """The last header struct whose key is exactly ``key``, or NULL."""
    col = F.col(headers) if isinstance(headers, str) else headers
    matching = F.filter(col, lambda h: h["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))
