"""Fields of 'user,item,rating' lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"\A[+-]?[0-9]+\z"
# A finite decimal number: digits with an optional fraction (no exponent, NaN or Infinity).
DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def rating_fields(value: Column) -> Column:
    """The comma-separated fields, each trimmed of spaces."""
    return F.transform(F.split(value, ","), lambda f: F.trim(f))


def integer_field(field: Column) -> Column:
    return F.when(field.rlike(INTEGER), field.try_cast("bigint"))


def decimal_field(field: Column) -> Column:
    """The number, or null if the field is none or too large for a double."""
    value = field.try_cast("double")
    return F.when(field.rlike(DECIMAL) & (F.abs(value) < float("inf")), value)
