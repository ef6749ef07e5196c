"""Parsing message text and turning JSON body fields into typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def message_text(value: Column | str = "value") -> Column:
    """Message bytes decoded as UTF-8 text (a string column passes through)."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_message(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when the text is not JSON.

    Only the first JSON document counts and trailing text is ignored. Single
    quotes, bare ``NaN`` and blank text do not parse. Numbers keep their exact
    digits. A repeated key keeps its last value when the session sets
    ``spark.sql.variant.allowDuplicateKeys`` (see ``ledgerline.session``).
    """
    return F.try_parse_json(text)


def _path(field: str) -> str:
    return f"$.{field}" if field.isidentifier() else "$['" + field.replace("'", "\\'") + "']"


def raw_field(body: Column, field: str) -> Column:
    """The field as a VARIANT; NULL when absent or when the body is no object."""
    return F.try_variant_get(body, _path(field), "variant")


def field_present(body: Column, field: str) -> Column:
    """True when the body has the field with a value other than JSON null."""
    raw = raw_field(body, field)
    return raw.isNotNull() & ~F.is_variant_null(raw)


def coerce_field(body: Column, field: str, dtype: T.DataType) -> Column:
    """Read one body field as ``dtype``.

    Strings stay as they are; other JSON values become their JSON text in a
    STRING column. DECIMAL accepts numbers and numeric strings and rounds half
    up. INT accepts integers and integer strings and truncates fractional
    numbers. A missing field, JSON null, a non-object body or a value that
    cannot be converted, such as JSON true and false, gives NULL; nothing raises.
    """
    value = F.try_variant_get(body, _path(field), dtype.simpleString())
    if isinstance(dtype, T.StringType):
        return value
    return F.when(~F.try_variant_get(body, _path(field), "string").isin("true", "false"), value)


def conversion_failed(body: Column, field: str, dtype: T.DataType) -> Column:
    """True when a present, non-null value does not convert to ``dtype``."""
    if isinstance(dtype, T.StringType):
        return F.lit(False)
    return field_present(body, field) & coerce_field(body, field, dtype).isNull()


def empty_to_null(col: Column) -> Column:
    """Turn the empty string into NULL; every other value is kept."""
    return F.nullif(col, F.lit(""))
