"""Jobs over integer pairs (table ``pair_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textmill.operators import ordering as ops
from textmill.session import new_run_dir
from textmill.sources.lines import line_table
from textmill.sources.sinks import commit_table, write_text_lines

TABLE = "pair_lines"


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.int_pairs(line_table(spark, data_dir, TABLE))


def int_pair_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(spark, data_dir)


def secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.secondary_sort(pairs(spark, data_dir))


def secondary_sort_unsigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.secondary_sort(pairs(spark, data_dir), unsigned=True)


def ordered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ordered_groups(pairs(spark, data_dir))


def partitioned_sort(spark: SparkSession, data_dir: str, num_partitions: int | None = None) -> DataFrame:
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ops.partitioned_sort(pairs(spark, data_dir), n)


def pair_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.group_sizes(pairs(spark, data_dir))


def pair_secondary_sort_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines, build the grouped report and write it as text lines."""
    out = out_dir or new_run_dir(spark, "pair_secondary_sort_report")
    rows = ops.pairs_or_malformed(line_table(spark, data_dir, TABLE))
    parsed = spark.read.parquet(commit_table(rows, f"{out}/parsed"))
    commit_table(parsed.where("value is not null").select("path", "offset", "value"), f"{out}/quarantine")
    report = ops.grouped_report(parsed.where("value is null").select("first", "second"))
    report = spark.read.parquet(commit_table(report, f"{out}/report"))
    write_text_lines(report, f"{out}/text", "value", ["line_no"])
    return report


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_PAIRS = r"""
    SELECT path, "offset", first, second FROM (
        SELECT path, "offset",
               CASE WHEN regexp_full_match(toks[1], '[+-]?[0-9]+') THEN TRY_CAST(toks[1] AS INTEGER) END AS first,
               CASE WHEN len(toks) < 2 THEN 0
                    WHEN regexp_full_match(toks[2], '[+-]?[0-9]+') THEN TRY_CAST(toks[2] AS INTEGER) END AS second
        FROM (SELECT path, "offset", regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks
              FROM (SELECT DISTINCT path, "offset", value FROM pair_lines))
        WHERE len(toks) > 0)
    WHERE first IS NOT NULL AND second IS NOT NULL
"""

INT_PAIR_RECORDS_SQL = _PAIRS

SECONDARY_SORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first, second) AS BIGINT) AS pos, first, second FROM ({_PAIRS})
"""

SECONDARY_SORT_UNSIGNED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CAST(first AS BIGINT) & 4294967295,
                                        CAST(second AS BIGINT) & 4294967295) AS BIGINT) AS pos,
       first, second
FROM ({_PAIRS})
"""

ORDERED_GROUPS_SQL = f"""
SELECT first, list(second ORDER BY second) AS seconds FROM ({_PAIRS}) GROUP BY first
"""

PARTITIONED_SORT_SQL = f"SELECT first, second FROM ({_PAIRS})"

PAIR_GROUP_SIZES_SQL = f"""
SELECT first, CAST(count(*) AS BIGINT) AS pairs, min(second) AS min_second, max(second) AS max_second
FROM ({_PAIRS}) GROUP BY first
"""

PAIR_SECONDARY_SORT_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY first, tag, second NULLS FIRST) AS BIGINT) AS line_no, value
FROM (SELECT DISTINCT first, 0 AS tag, CAST(NULL AS INTEGER) AS second, repeat('-', 48) AS value FROM ({_PAIRS})
      UNION ALL
      SELECT first, 1, second, CAST(first AS VARCHAR) || chr(9) || CAST(second AS VARCHAR) FROM ({_PAIRS}))
"""
