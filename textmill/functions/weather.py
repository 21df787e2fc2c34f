"""Fixed-width weather observation fields.

Positions are 1-based characters: station ids 5-15, date and time 16-27 (year 16-19),
temperature sign 88, magnitude 89-92 in tenths of a degree, quality code 93. A missing
reading is written 9999.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_LENGTH = 92
MISSING = 9999
# Quality codes whose readings the quality-filtered statistics keep.
PASSING_QUALITY = ("0", "1", "4", "5", "9")


def magnitude_digits(value: Column) -> Column:
    return F.substring(value, 89, 4)


def is_usable(value: Column) -> Column:
    """At least 92 characters and four ASCII digits at 89-92."""
    return (F.length(value) >= MIN_LENGTH) & magnitude_digits(value).rlike(r"\A[0-9]{4}\z")


def temperature(value: Column) -> Column:
    """Signed reading in tenths of a degree; any sign other than '-' is positive."""
    digits = magnitude_digits(value).try_cast("int")
    return F.when(F.substring(value, 88, 1) == "-", -digits).otherwise(digits)


def year(value: Column) -> Column:
    return F.substring(value, 16, 4)


def month(value: Column) -> Column:
    return F.substring(value, 20, 2)


def quality(value: Column) -> Column:
    """The quality character, null on a line that ends before it."""
    return F.when(F.length(value) > MIN_LENGTH, F.substring(value, 93, 1))


def station(value: Column) -> Column:
    return F.substring(value, 5, 11)


def observed(value: Column) -> Column:
    """Date and time of the observation, yyyyMMddHHmm."""
    return F.substring(value, 16, 12)


def is_present(temperature_col: Column) -> Column:
    """The reading is not the 9999 sentinel, whatever its sign."""
    return F.abs(temperature_col) != MISSING


def passes_quality(temperature_col: Column, quality_col: Column) -> Column:
    """Not +9999 and a passing quality code (so -9999 with a passing code is kept)."""
    return (temperature_col != MISSING) & quality_col.isin(*PASSING_QUALITY)


def observed_minute(value: Column) -> Column:
    """Minutes since 1970 of the observation; null where that is no valid time."""
    text = observed(value)
    part = lambda start, width: F.substring(text, start, width).try_cast("int")
    hour, minute = part(9, 2), part(11, 2)
    day = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), F.lit(0), F.lit(0), F.lit(0))
    minutes = F.timestamp_diff("MINUTE", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), day) + hour * 60 + minute
    return F.when(text.rlike(r"\A[0-9]{12}\z") & (part(1, 4) > 0) & (hour < 24) & (minute < 60), minutes)
