"""Whitespace tokens and integer tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed. Vertical tab
# (U+000B) and no-break space (U+00A0) belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# An integer token: optional sign, then ASCII digits (leading zeros allowed). \A and \z
# anchor the whole token (Java's $ would also match before a trailing line separator).
INTEGER_TOKEN_PATTERN = r"\A[+-]?[0-9]+\z"


def tokens(value: Column) -> Column:
    """Array of the maximal runs of non-separator characters, as written."""
    return F.regexp_extract_all(value, F.lit(TOKEN_PATTERN), 0)


def int64_or_null(token: Column) -> Column:
    """The token's value when it is an integer token within signed 64 bits, else null."""
    return F.when(token.rlike(INTEGER_TOKEN_PATTERN), token.try_cast("bigint"))


def int32_or_null(token: Column) -> Column:
    """The token's value when it is an integer token within signed 32 bits, else null."""
    return F.when(token.rlike(INTEGER_TOKEN_PATTERN), token.try_cast("int"))


def int64_tokens(value: Column) -> Column:
    """Array of the line's tokens read as 64-bit integers (null where a token is not one)."""
    return F.transform(tokens(value), int64_or_null)


def has_null(values: Column) -> Column:
    return F.exists(values, lambda v: v.isNull())


def exact_sum(values: Column) -> Column:
    """Sum of a bigint array, 0 when empty, as a decimal that no order of terms overflows."""
    return F.aggregate(values, F.lit(0).cast("decimal(28,0)"), lambda acc, v: (acc + v).cast("decimal(28,0)"))
