"""Jobs over whitespace-separated integers (table ``number_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import numbers as ops
from textmill.session import new_run_dir
from textmill.sources.lines import line_table
from textmill.sources.sinks import commit_table, write_text_lines

TABLE = "number_lines"


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, TABLE)


def _total_job(spark, data_dir, out_dir, label, way) -> DataFrame:
    """Quarantine malformed lines, compute the total, write it as one text line."""
    out = out_dir or new_run_dir(spark, label)
    sums = spark.read.parquet(commit_table(ops.totals_with_malformed(number_lines(spark, data_dir), way), f"{out}/sums"))
    commit_table(sums.where("malformed is not null").select("malformed.*"), f"{out}/quarantine")
    total = sums.where("malformed is null and total is not null").select("total")
    total = spark.read.parquet(commit_table(total, f"{out}/total"))
    write_text_lines(total.select(F.col("total").cast("string").alias("value")), f"{out}/text")
    return total


def number_total(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total of all integer tokens, token by token."""
    return _total_job(spark, data_dir, out_dir, "number_total", "token")


def number_total_by_line(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total as the sum of line subtotals."""
    return _total_job(spark, data_dir, out_dir, "number_total_by_line", "line")


def number_total_by_frequency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Total as the sum over distinct values of value x frequency."""
    return _total_job(spark, data_dir, out_dir, "number_total_by_frequency", "frequency")


def line_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.line_sums(number_lines(spark, data_dir))


def malformed_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.malformed_number_lines(number_lines(spark, data_dir))


def number_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_frequencies(number_lines(spark, data_dir))


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_PARSED_NUMBERS = r"""
    SELECT path, "offset", value, toks,
           coalesce(list_bool_or(list_transform(toks, lambda x:
               NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)), false) AS bad
    FROM (SELECT path, "offset", value, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks
          FROM (SELECT DISTINCT path, "offset", value FROM number_lines))
"""

_NUMBER_VALUES = f"""
    SELECT CAST(unnest(toks) AS BIGINT) AS v FROM ({_PARSED_NUMBERS}) WHERE NOT bad
"""

MALFORMED_NUMBER_LINES_SQL = f"""
SELECT path, "offset", value FROM ({_PARSED_NUMBERS}) WHERE bad
"""

LINE_SUMS_SQL = f"""
SELECT path, "offset",
       CAST(coalesce(list_sum(list_transform(toks, lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) AS line_sum
FROM ({_PARSED_NUMBERS}) WHERE NOT bad
"""

NUMBER_TOTAL_SQL = f"""
SELECT CAST(sum(v) AS BIGINT) AS total FROM ({_NUMBER_VALUES}) HAVING count(*) > 0
"""

NUMBER_TOTAL_BY_LINE_SQL = f"""
SELECT CAST(sum(line_sum) AS BIGINT) AS total FROM ({LINE_SUMS_SQL}) HAVING count(*) > 0
"""

NUMBER_VALUE_FREQUENCIES_SQL = f"""
SELECT v AS value, CAST(count(*) AS BIGINT) AS frequency FROM ({_NUMBER_VALUES}) GROUP BY v
"""
