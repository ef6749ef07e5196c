"""Tokens that stand in for customer, card and account numbers."""

from __future__ import annotations

import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters for the hex digits, so that no token can hold a number.
_LETTERS = str.maketrans("0123456789abcdef", "ABCDEFGHJKLMNPQR")


def number_tokens(secret: bytes) -> Callable[[str], Column]:
    """A function from a column name to the tokens of its numbers under this key.

    A token is the keyed SHA-256 digest (HMAC) of the number, so equal numbers have
    equal tokens, and nobody can test guesses without the key. NULL stays NULL. The key
    travels with a Python function and not as a literal, because literals appear in
    query plans and logs.
    """
    if len(secret) < 16:
        raise ValueError("the key must have 16 bytes or more")

    def digest(number: str | None) -> str | None:
        return None if number is None else hmac.digest(secret, number.encode(), "sha256").hex().translate(_LETTERS)

    def tokens(numbers: pd.Series) -> pd.Series:
        return numbers.map(digest)

    return F.pandas_udf(tokens, "string")
