"""Customer contact records: phone validation, phone/address split and one
consolidated contact profile per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.json_values import empty_to_null
from ledgerline.functions.phones import (PHONE_KINDS, PHONE_PATTERN, PLACEHOLDERS, is_phone,
                                         is_phone_kind, is_placeholder, validate_phone)
from ledgerline.operators.cleaning import drop_placeholders, strip_column_prefix


def with_checked_contact(df: DataFrame, pattern: str = PHONE_PATTERN,
                         kinds: tuple[str, ...] = PHONE_KINDS) -> DataFrame:
    """Add ``checked_contact``: failing phones blanked, everything else as is."""
    return df.withColumn("checked_contact",
                         validate_phone(F.col("contact"), F.col("con_type"), pattern, kinds))


def split_by_kind(df: DataFrame, value: str = "contact", kind: str = "con_type",
                  kinds: tuple[str, ...] = PHONE_KINDS) -> DataFrame:
    """(uid, contact_phone, contact_address): phone kinds fill the phone column,
    every other kind, NULL included, the address column."""
    phone = F.coalesce(F.col(kind).isin(*kinds), F.lit(False))
    return df.select("uid",
                     F.when(phone, F.col(value)).alias("contact_phone"),
                     F.when(~phone, F.col(value)).alias("contact_address"))


def _joined_sorted(col: Column, sep: str) -> Column:
    """Distinct non-NULL values sorted by code point and joined; NULL when none."""
    return empty_to_null(F.concat_ws(sep, F.array_sort(F.collect_set(col))))


def concat_distinct(df: DataFrame, key: str = "uid",
                    columns: tuple[str, ...] = ("contact_phone", "contact_address"),
                    sep: str = ",") -> DataFrame:
    """Per key, each column's distinct values joined with ``sep`` in code-point order.

    Sets are merged partially in each task before the shuffle on the key, so
    a key with many repeated rows sends only its distinct values.
    """
    return df.groupBy(key).agg(*[_joined_sorted(F.col(c), sep).alias(c) for c in columns])


def contact_profiles(contacts: DataFrame, pattern: str = PHONE_PATTERN,
                     kinds: tuple[str, ...] = PHONE_KINDS,
                     placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """Every customer's profile before the completeness filter (NULL uid is one group)."""
    checked = contacts.select("uid", "con_type",
                              validate_phone(F.col("contact"), F.col("con_type"), pattern,
                                             kinds).alias("contact"))
    kept = drop_placeholders(checked, "contact", placeholders)
    return concat_distinct(split_by_kind(kept, kinds=kinds))


def consolidate_contacts(contacts: DataFrame, table: str | None = None,
                         pattern: str = PHONE_PATTERN) -> DataFrame:
    """One complete contact profile per customer: (uid, contact_phone, contact_address).

    Phones that fail the check and placeholder contacts are dropped; only
    customers with both a phone and an address are returned. Column names
    prefixed with ``<table>.`` are accepted.
    """
    if table:
        contacts = strip_column_prefix(contacts, table)
    profiles = contact_profiles(contacts, pattern)
    return profiles.where(F.col("contact_phone").isNotNull() & F.col("contact_address").isNotNull())


def incomplete_profiles(contacts: DataFrame, pattern: str = PHONE_PATTERN) -> DataFrame:
    """Profiles lacking a phone or an address, with ``missing`` = phone/address/both."""
    p = contact_profiles(contacts, pattern)
    no_phone = F.col("contact_phone").isNull()
    no_addr = F.col("contact_address").isNull()
    missing = (F.when(no_phone & no_addr, "both").when(no_phone, "phone")
               .when(no_addr, "address"))
    return p.select("uid", "contact_phone", "contact_address", missing.alias("missing")) \
        .where(F.col("missing").isNotNull())


def phone_validity_report(contacts: DataFrame, pattern: str = PHONE_PATTERN,
                          kinds: tuple[str, ...] = PHONE_KINDS) -> DataFrame:
    """Per contact kind: rows, placeholders, and phones passing or failing the check."""
    c = F.col("contact")
    placeholder = is_placeholder(c)
    phone_kind = F.coalesce(is_phone_kind(F.col("con_type"), kinds), F.lit(False))
    checked = phone_kind & ~placeholder
    return contacts.groupBy("con_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(placeholder).alias("placeholders"),
        F.count_if(checked & is_phone(c, pattern)).alias("phone_pass"),
        F.count_if(checked & ~is_phone(c, pattern)).alias("phone_fail"))


def kept_phones(contacts: DataFrame, pattern: str = PHONE_PATTERN) -> DataFrame:
    """(uid, phone) for contacts kept as phones by the profile rules."""
    phone_kind = F.coalesce(is_phone_kind(F.col("con_type")), F.lit(False))
    c = F.col("contact")
    return (contacts.where(phone_kind & ~is_placeholder(c) & is_phone(c, pattern))
            .select("uid", c.alias("phone")))
