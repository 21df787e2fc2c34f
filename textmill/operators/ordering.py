"""Integer pairs: parsing, secondary sort, partitioned sort, ordered groups, grouped report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import int32_or_null, tokens
from textmill.operators.barrier import evaluate_once
from textmill.operators.errors import keep_well_formed
from textmill.operators.positions import expand_runs

SEPARATOR = "-" * 48  # the line written before each group of the report


def parse_int_pairs(lines: DataFrame) -> DataFrame:
    """Add ``first``, ``second`` and ``malformed`` to lines that hold at least one token.

    ``second`` defaults to 0 when the line has one token; tokens after the second are
    ignored. A first or second token that is not a signed 32-bit integer makes the line
    malformed.
    """
    parsed = (
        lines.withColumn("_tokens", tokens(F.col("value")))
        .withColumn("first", int32_or_null(F.get(F.col("_tokens"), 0)))
        .withColumn(
            "second",
            F.when(F.size("_tokens") >= 2, int32_or_null(F.get(F.col("_tokens"), 1))).otherwise(
                F.lit(0)
            ),
        )
        .withColumn("_blank", F.size("_tokens") == 0)
        .withColumn("malformed", F.col("first").isNull() | F.col("second").isNull())
        .drop("_tokens")
    )
    return evaluate_once(parsed).where(~F.col("_blank")).drop("_blank")


def int_pairs(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """(path, offset, first, second) for readable lines with a token (``on_error='fail'``
    raises at the first unreadable line instead)."""
    parsed = parse_int_pairs(lines).withColumn("_ok", ~F.col("malformed"))
    return keep_well_formed(parsed, "_ok", "integer pair", on_error).select("path", "offset", "first", "second")


def malformed_pair_lines(lines: DataFrame) -> DataFrame:
    """(path, offset, value) of lines with an unreadable first or second token."""
    return parse_int_pairs(lines).where("malformed").select("path", "offset", "value")


def pairs_or_malformed(lines: DataFrame) -> DataFrame:
    """(path, offset, first, second, value): ``value`` is the line if it is unreadable, else null."""
    return parse_int_pairs(lines).select(
        "path", "offset", "first", "second", F.when(F.col("malformed"), F.col("value")).alias("value")
    )


def unsigned32(c: Column) -> Column:
    """Sort key that orders an int as an unsigned 32-bit number: 0, 1, ..., -2, -1."""
    return c.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))


def sort_keys(unsigned: bool) -> list[Column]:
    if unsigned:
        return [unsigned32(F.col("first")), unsigned32(F.col("second"))]
    return [F.col("first"), F.col("second")]


def counted_pairs(pairs: DataFrame) -> DataFrame:
    """(first, second, copies): each distinct pair once."""
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("copies"))


def secondary_sort(pairs: DataFrame, unsigned: bool = False) -> DataFrame:
    """(pos, first, second): all pairs ordered by first then second, duplicates kept.

    Distinct pairs are sorted with their counts and expanded after that, so neither a very common
    first value nor a very common pair meets in one task.
    """
    return expand_runs(counted_pairs(pairs), sort_keys(unsigned)).select("pos", "first", "second")


def partitioned_sort(pairs: DataFrame, num_partitions: int) -> DataFrame:
    """(first, second) laid out so each first value's rows sit in one partition, sorted.

    Hash partitioning on ``first``; no global order between partitions.
    """
    return (
        pairs.select("first", "second")
        .repartition(num_partitions, "first")
        .sortWithinPartitions("first", "second")
    )


def ordered_groups(pairs: DataFrame) -> DataFrame:
    """(first, seconds): each first value with all its second values, ascending.

    Equal (first, second) pairs are counted before the shuffle and expanded after it, so a
    group that repeats values ships one row per distinct value.
    """
    grouped = counted_pairs(pairs).groupBy("first").agg(
        F.sort_array(F.collect_list(F.struct("second", "copies"))).alias("_runs")
    )
    seconds = F.flatten(
        F.transform("_runs", lambda r: F.array_repeat(r["second"], r["copies"].cast("int")))
    )
    return grouped.select("first", seconds.alias("seconds"))


def group_sizes(pairs: DataFrame) -> DataFrame:
    """(first, pairs, min_second, max_second) per first value."""
    return pairs.groupBy("first").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.min("second").alias("min_second"),
        F.max("second").alias("max_second"),
    )


def grouped_report(pairs: DataFrame) -> DataFrame:
    """(line_no, value): sorted 'first<TAB>second' lines, a separator before each group.

    Separators are the distinct first values without a second one, which comes first in one global
    order of distinct pairs; lines are written out after that.
    """
    counted = counted_pairs(pairs)
    seps = counted.select("first").distinct().select("first", F.lit(None).cast("int").alias("second"), F.lit(1).cast("long").alias("copies"))
    numbered = expand_runs(seps.unionByName(counted), ["first", "second"], name="line_no")
    line = F.concat_ws("\t", F.col("first").cast("string"), F.col("second").cast("string"))
    return numbered.select("line_no", F.when(F.col("second").isNull(), SEPARATOR).otherwise(line).alias("value"))
