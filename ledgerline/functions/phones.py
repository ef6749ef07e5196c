"""Phone-number checks for contact records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default phone check, applied as a search: an 11-digit mobile number
# ('1', a digit 3-9, nine digits) or any text ending in seven ASCII digits.
# The second branch has no start anchor on purpose, so landlines with an
# area code such as 025-83591234 pass. Nothing may follow, not even a line break.
PHONE_PATTERN = r"^1[3-9]\d{9}\z|\d{7,8}\z"

# Contact kinds that hold phone numbers; matched exactly (case and spaces count).
PHONE_KINDS = ("TEL", "OTH", "MOB")

# Contact values that stand for "no contact": empty, '无' ("none") and '-'.
PLACEHOLDERS = ("", "无", "-")


def is_phone(contact: Column, pattern: str = PHONE_PATTERN) -> Column:
    """True when the text matches the phone pattern (a regex search)."""
    return contact.rlike(pattern)


def is_phone_kind(con_type: Column, kinds: tuple[str, ...] = PHONE_KINDS) -> Column:
    """True for phone kinds; NULL kinds give NULL, which callers treat as not a phone."""
    return con_type.isin(*kinds)


def is_placeholder(contact: Column, tokens: tuple[str, ...] = PLACEHOLDERS) -> Column:
    """True when the contact is NULL or exactly one of the placeholder tokens."""
    return contact.isNull() | contact.isin(*tokens)


def validate_phone(contact: Column, con_type: Column, pattern: str = PHONE_PATTERN,
                   kinds: tuple[str, ...] = PHONE_KINDS) -> Column:
    """Blank out phone contacts that fail the check.

    For phone kinds the contact is kept when it passes, becomes '' when it
    fails, and stays NULL when NULL. Other kinds, a NULL kind included, pass
    through unchanged.
    """
    phone_kind = F.coalesce(is_phone_kind(con_type, kinds), F.lit(False))
    return (F.when(phone_kind & contact.isNotNull() & ~is_phone(contact, pattern), F.lit(""))
            .otherwise(contact))
