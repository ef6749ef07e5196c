"""Cleaning warehouse extracts: column names, duplicates, NULLs and placeholders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.phones import PLACEHOLDERS


def strip_column_prefix(df: DataFrame, table: str, require_prefix: bool = False) -> DataFrame:
    """Rename ``<table>.<column>`` to ``<column>``, keeping column order.

    Only a leading ``<table>.`` is removed. Names without it stay unless
    ``require_prefix`` is set, in which case they are an error. Two columns
    that would get the same name are always an error. Renaming is positional,
    so dotted names never need quoting.
    """
    prefix = f"{table}."
    names = []
    for name in df.columns:
        if name.startswith(prefix):
            names.append(name[len(prefix):])
        elif require_prefix:
            raise ValueError(f"column {name!r} does not start with {prefix!r}")
        else:
            names.append(name)
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"two columns of {table!r} would both be named {n!r}")
        seen.add(n)
    return df.toDF(*names)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set of rows equal in every column.

    NULL equals NULL and NaN equals NaN; strings compare exactly. Partial
    de-duplication runs before the shuffle, so repeated rows cost little.
    """
    return df.dropDuplicates()


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with NULL in any column or NaN in a floating column.

    Empty strings, zeros and negative values stay. The test is written as one
    ``IS NOT NULL`` per column (and ``NOT isnan`` for floating columns) so the
    scan receives the NULL checks as pushed filters.
    """
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        cond = cond & c.isNotNull()
        if f.dataType.typeName() in ("double", "float"):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def drop_placeholders(df: DataFrame, column: str = "contact",
                      tokens: Iterable[str] = PLACEHOLDERS) -> DataFrame:
    """Drop rows whose ``column`` is NULL or exactly one of ``tokens`` (no trimming)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(*tuple(tokens)))


def require_non_empty(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every column is neither NULL nor ''."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.coalesce(F.col(c) != F.lit(""), F.lit(False))
    return df.where(cond)


def clean_table(df: DataFrame, dedup: bool = True, drop_nulls: bool = True) -> DataFrame:
    """Exact duplicates removed and incomplete rows dropped; both can be switched off.

    Incomplete rows are dropped first: the filter is row by row, so the
    result is the same, and the de-duplicating shuffle carries fewer rows.
    """
    out = df
    if drop_nulls:
        out = drop_null_rows(out)
    if dedup:
        out = dedup_rows(out)
    return out


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count, exact-'' count (strings) and NaN count (floating).

    One aggregation over the table computes every counter; the single result
    row is unpivoted to one row per column.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        empties = F.count_if(c == F.lit("")) if t == "string" else F.lit(0).cast("bigint")
        nans = F.count_if(F.isnan(c)) if t in ("double", "float") else F.lit(0).cast("bigint")
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.count_if(c.isNull()).alias("nulls"),
                             empties.alias("empties"), nans.alias("nans")).alias(f"c{len(aggs)}"))
    row = df.agg(*aggs)
    return (row.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(aggs))])).alias("p"))
            .select("p.column_name", "p.nulls", "p.empties", "p.nans"))
