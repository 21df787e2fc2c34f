"""Integer totals over whitespace-separated numbers, three ways, with quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import exact_sum, has_null, int64_tokens
from textmill.operators.barrier import evaluate_once
from textmill.operators.errors import keep_well_formed


def parse_number_lines(lines: DataFrame) -> DataFrame:
    """Add ``numbers`` (the line's tokens as bigint, null where a token is not one) and
    ``malformed`` (some token is not a signed 64-bit integer)."""
    parsed = evaluate_once(lines.withColumn("numbers", int64_tokens(F.col("value"))))
    return parsed.withColumn("malformed", has_null(F.col("numbers")))


def malformed_number_lines(lines: DataFrame) -> DataFrame:
    """(path, offset, value) of lines holding a token that is not a 64-bit integer."""
    return parse_number_lines(lines).where("malformed").select("path", "offset", "value")


def valid_numbers(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(path, offset, numbers) of the well-formed lines (``on_error='fail'`` raises instead)."""
    parsed = parse_number_lines(lines).withColumn("_ok", ~F.col("malformed"))
    return keep_well_formed(parsed, "_ok", "number", on_error).select("path", "offset", "numbers")


def _exact_line_sums(lines: DataFrame) -> DataFrame:
    return valid_numbers(lines).select("path", "offset", exact_sum(F.col("numbers")).alias("line_sum"))


def line_sums(lines: DataFrame) -> DataFrame:
    """(path, offset, line_sum) per well-formed line; 0 for a line without tokens."""
    return _exact_line_sums(lines).withColumn("line_sum", F.col("line_sum").cast("bigint"))


def exact_total(values: Column) -> Column:
    """Sum as a decimal, which has room for any number of 64-bit terms."""
    return F.sum(values.cast("decimal(28,0)"))


def total(values: Column) -> Column:
    """Sum as bigint. Terms are added as decimals, so only the total itself can leave the 64-bit
    range, which fails the job."""
    return exact_total(values).cast("bigint")


def _one_total(totals: DataFrame) -> DataFrame:
    # A global aggregate over no rows yields one null row; "no input" means no row.
    return totals.where(F.col("total").isNotNull())


def sum_numbers(lines: DataFrame) -> DataFrame:
    """One row ``total``: every integer token added, token by token.

    No row when no well-formed line has a token. A total outside the 64-bit range fails the
    job instead of wrapping.
    """
    values = valid_numbers(lines).select(F.explode("numbers").alias("v"))
    return _one_total(values.agg(total(F.col("v")).alias("total")))


def sum_by_line(lines: DataFrame) -> DataFrame:
    """One row ``total``: the sum of per-line subtotals (0 if lines exist but hold no token)."""
    return _one_total(_exact_line_sums(lines).agg(total(F.col("line_sum")).alias("total")))


def value_frequencies(lines: DataFrame) -> DataFrame:
    """(value, frequency): how often each integer value occurs; '+5', '05', '5' are one value."""
    values = valid_numbers(lines).select(F.explode("numbers").alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("frequency"))


def sum_by_frequency(lines: DataFrame) -> DataFrame:
    """One row ``total``: the sum over distinct values of value x frequency."""
    freq = value_frequencies(lines)
    return _one_total(freq.agg(F.sum(F.col("value").cast("decimal(19,0)") * F.col("frequency").cast("decimal(18,0)")).cast("bigint").alias("total")))


def totals_with_malformed(lines: DataFrame, way: str) -> DataFrame:
    """(malformed, total): the total and the malformed lines from one parse of the input.

    Each malformed line (path, offset, value) is a group of its own and all other lines form the
    one whose ``malformed`` is null; tasks add up before the shuffle. ``way`` says what is added:
    tokens, subtotals of lines, or distinct values times their frequency.
    """
    parsed = parse_number_lines(lines)
    bad = F.when(F.col("malformed"), F.struct("path", "offset", "value")).alias("malformed")
    numbers = F.when(~F.col("malformed"), F.col("numbers"))
    if way == "line":
        terms = parsed.select(bad, exact_sum(numbers).alias("v"))
    else:
        terms = parsed.select(bad, F.explode_outer(numbers).alias("v"))
    if way == "frequency":
        counts = terms.groupBy("malformed", "v").agg(F.count(F.lit(1)).alias("n"))
        terms = counts.select("malformed", (F.col("v").cast("decimal(19,0)") * F.col("n").cast("decimal(18,0)")).alias("v"))
    return terms.groupBy("malformed").agg(total(F.col("v")).alias("total"))
