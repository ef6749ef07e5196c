"""Messages to events: validation, classification and projection into the
typed detail layouts.

A message is loadable when it is non-empty, parses as JSON, is an object and
has ``eventType`` and ``eventBody`` keys (exact case) that are present and not
JSON null, and the type text is exactly one of the known event types. Every
other message is rejected with the first reason that applies.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable
from decimal import Decimal

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.json_values import (coerce_field, conversion_failed, message_text,
                                              parse_message)
from ledgerline.plans.registry import EVENT_TYPES, schema

# Reasons a message is rejected, in the order they are tested.
REJECT_REASONS = ("blank", "malformed", "missing_type", "missing_body", "unknown_type")

DOC = "_doc"


def drop_blank_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Drop NULL and zero-length messages."""
    return df.where(F.col(value).isNotNull() & (F.length(F.col(value)) > 0))


def parse_once(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed message as column ``_doc`` (VARIANT, NULL if not JSON).

    The parse sits in a one-element ``explode`` so that filters on the parsed
    document cannot be pushed below it; without it the optimizer copies the
    parse into every predicate and the JSON is parsed several times per row.
    """
    return df.select("*", F.explode(F.array(parse_message(message_text(value)))).alias(DOC))


def event_type_text(doc: Column) -> Column:
    """``eventType`` as text: a string as is, other JSON values as JSON text."""
    return F.try_variant_get(doc, "$.eventType", "string")


def event_body(doc: Column) -> Column:
    """``eventBody`` as a VARIANT (JSON null stays a VARIANT null)."""
    return F.try_variant_get(doc, "$.eventBody", "variant")


def reject_reason(value: Column, doc: Column, etype: Column, body: Column,
                  types: Iterable[str] = EVENT_TYPES) -> Column:
    """The first reason a message cannot be loaded, or NULL when it loads."""
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("blank"))
            .when(doc.isNull(), F.lit("malformed"))
            .when(etype.isNull(), F.lit("missing_type"))
            .when(body.isNull() | F.is_variant_null(body), F.lit("missing_body"))
            .when(~etype.isin(*types), F.lit("unknown_type")))


def classify_messages(records: DataFrame, value: str = "value",
                      types: Iterable[str] = EVENT_TYPES) -> DataFrame:
    """Add ``event_type``, ``event_body``, ``reject_reason`` and ``target_table``.

    Every input row is kept, so rows per table plus rejects per reason always
    add up to the input. ``event_type`` is the type text of any well-formed
    envelope (unknown types included), ``event_body`` the body as a VARIANT,
    ``target_table`` the detail table of a loadable message (NULL otherwise)
    and ``reject_reason`` the first failed check (NULL when it loads). The
    JSON is parsed once per message.
    """
    types = tuple(types)
    doc = F.col(DOC)
    etype = event_type_text(doc)
    body = event_body(doc)
    reason = reject_reason(F.col(value), doc, etype, body, types)
    target = F.when(reason.isNull(), F.concat(F.lit("dm_v_tr_"), etype, F.lit("_mx")))
    return (parse_once(records, value)
            .select("*", etype.alias("event_type"), body.alias("event_body"),
                    reason.alias("reject_reason"), target.alias("target_table"))
            .drop(DOC))


def loaded(classified: DataFrame) -> DataFrame:
    """Only the messages that load into a detail table."""
    return classified.where(F.col("reject_reason").isNull())


def project_body(events: DataFrame, layout: T.StructType, body: str = "event_body",
                 keep: Iterable[str] = ()) -> DataFrame:
    """One column per layout field, read from the body with the field's type.

    A missing field, JSON null or a body that is not an object gives NULL;
    extra body fields are ignored. ``keep`` names input columns (such as the
    record's partition and offset) carried in front of the layout columns.
    """
    b = F.col(body)
    cols = [F.col(c) for c in keep]
    cols += [coerce_field(b, f.name, f.dataType).alias(f.name) for f in layout.fields]
    return events.select(*cols)


def project_event(classified: DataFrame, event_type: str, keep: Iterable[str] = ()) -> DataFrame:
    """Rows of one detail table: loadable messages of ``event_type`` in its layout."""
    layout = schema(event_type)
    rows = classified.where(F.col("reject_reason").isNull() & (F.col("event_type") == event_type))
    return project_body(rows, layout, keep=keep)


def rejects(classified: DataFrame, value: str = "value", keep: Iterable[str] = ()) -> DataFrame:
    """Messages that cannot be loaded: (kept columns..., value text, reason)."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select(*[F.col(c) for c in keep], message_text(value).alias("value"),
                    F.col("reject_reason").alias("reason")))


def reject_unknown_types(classified: DataFrame, policy: str = "quarantine") -> DataFrame:
    """Handle messages whose type is not registered.

    ``quarantine`` keeps them as rejects with reason ``unknown_type`` (the
    default); ``fail`` makes the job fail on the first such message.
    """
    if policy == "quarantine":
        return classified
    if policy != "fail":
        raise ValueError(f"policy must be 'quarantine' or 'fail', not {policy!r}")
    unknown = F.col("reject_reason") == F.lit("unknown_type")
    return classified.withColumn(
        "reject_reason",
        F.when(unknown, F.raise_error(F.concat(F.lit("unknown event type: "), F.col("event_type"))))
        .otherwise(F.col("reject_reason")))


def failed_columns(types: Iterable[str] = EVENT_TYPES) -> Column:
    """Names of the columns whose present, non-null body values do not convert to the column's type.

    Each row checks only its own type's typed columns. STRING columns never fail.
    """
    b = F.col("event_body")
    et = F.col("event_type")
    failing = None
    for t in types:
        typed = [f for f in schema(t).fields if not isinstance(f.dataType, T.StringType)]
        if not typed:
            continue
        names = F.array(*[F.when(conversion_failed(b, f.name, f.dataType), F.lit(f.name))
                          for f in typed])
        failing = (F.when(et == F.lit(t), names) if failing is None
                   else failing.when(et == F.lit(t), names))
    if failing is None:
        failing = F.array().cast("array<string>")
    return F.filter(failing, lambda n: n.isNotNull())


def count_failures(rows: DataFrame, failed: Column) -> DataFrame:
    """(target_table, column_name, failures) for every column with at least one failure."""
    return (rows.select("target_table", F.explode(failed).alias("column_name"))
            .groupBy("target_table", "column_name")
            .agg(F.count(F.lit(1)).alias("failures")))


def conversion_failures(classified: DataFrame, types: Iterable[str] = EVENT_TYPES) -> DataFrame:
    """Count present, non-null body values that do not convert to their column type.

    Returns (target_table, column_name, failures) for every column with at
    least one failure; the few failing names are counted with partial aggregation.
    """
    return count_failures(loaded(classified), failed_columns(types))


class _Digits(str):
    """A number kept as it was written."""


def _number(digits: str) -> float | _Digits:
    """The number as a float if that keeps its value, else its digits."""
    value = float(digits)
    return value if math.isfinite(value) and Decimal(repr(value)) == Decimal(digits) else _Digits(digits)


_PLAIN, _EXACT = json.JSONDecoder(), json.JSONDecoder(parse_float=_number)
# Text in which a number may have more digits than a double keeps, or an exponent.
_LONG_NUMBER = re.compile(r"[\d.]{17}|\d[eE]")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _compact(value: object) -> str:
    """Compact JSON text of a value that may hold ``_Digits``."""
    if isinstance(value, _Digits):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{_compact(k)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _body_text(message: str | None) -> str | None:
    if message is None:
        return None
    start = len(message) - len(message.lstrip(" \t\r\n"))
    try:
        exact = _LONG_NUMBER.search(message) is not None
        doc, _ = (_EXACT if exact else _PLAIN).raw_decode(message, start)
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("eventBody") is None:
        return None
    body = doc["eventBody"]
    text = _compact(body) if exact else json.dumps(body, ensure_ascii=False, separators=(",", ":"))
    return _LONE_SURROGATE.sub(lambda c: f"\\u{ord(c[0]):04x}", text)


@F.pandas_udf(T.StringType())
def body_json_text(messages: pd.Series) -> pd.Series:
    """``eventBody`` of each message as compact JSON text.

    Keys keep their original order, a repeated key collapses to its last
    value (at its first position) and numbers are written in the standard
    JSON form of their value, or with their own digits where a double would
    change it. Half of a surrogate pair stays an escape. A VARIANT cannot give this text because it
    stores object keys sorted, so this small Arrow-batched helper re-reads
    the (already validated) message.
    """
    return messages.map(_body_text)


# Numbers that Java and Python write differently, or that a double would change.
_SPECIAL_NUMBER = r"[0-9]E|[:,\[]-?[0-9.]{16}"


def native_body_text(text: Column, body: Column) -> Column:
    """``eventBody`` as compact JSON text, or NULL where only ``body_json_text`` gets it right.

    The text comes straight from the message. It is right if it is as long as the parsed
    body written out, so that no key is repeated, and has neither escapes nor special numbers.
    """
    native = F.get_json_object(text, "$.eventBody")
    plain = ~text.contains("\\") & (F.length(native) == F.length(F.to_json(body))) & ~native.rlike(_SPECIAL_NUMBER)
    return F.when(plain, native)


def extract_envelopes(records: DataFrame, value: str = "value",
                      keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """Every well-formed envelope, whatever its type: (kept..., event_type, event_body).

    Unknown types are kept; malformed, blank and incomplete messages are not.
    ``event_body`` is the body as compact JSON text in its original key order. Most
    bodies are written by Spark itself; Python sees only the others.
    """
    classified = classify_messages(records, value)
    ok = F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit("unknown_type"))
    text = message_text(value)
    # The one-element explode keeps the optimizer from copying the expression into both uses.
    native = F.explode(F.array(native_body_text(text, F.col("event_body")))).alias("_native")
    rows = classified.where(ok).select(*[F.col(c) for c in keep], "event_type", text.alias("_text"), native)
    other = body_json_text(F.when(F.col("_native").isNull(), F.col("_text")))
    return rows.select(*[F.col(c) for c in keep], "event_type", F.coalesce("_native", other).alias("event_body"))
