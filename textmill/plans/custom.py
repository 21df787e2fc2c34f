"""Jobs that run user functions over the line tables, and the input audit."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from textmill.functions.text import TOKEN_PATTERN
from textmill.operators import custom, inventory
from textmill.operators.ordering import counted_pairs, int_pairs
from textmill.operators.table_functions import register_group_function
from textmill.plans.pairs import INT_PAIR_RECORDS_SQL
from textmill.sources.lines import line_table, read_table, spread

LINE_TABLES = ("text_lines", "number_lines", "pair_lines", "weather_lines", "access_lines", "rating_lines")


def _compile_tokens():
    # Per-task setup: the tokenizer is compiled once per task, not per row.
    return re.compile(TOKEN_PATTERN)


def _emit_tokens(row, tokenizer):
    for i, match in enumerate(tokenizer.finditer(row["value"]), start=1):
        yield (row["path"], row["offset"], i, match.group(0))


def flat_map_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the free text through a Python per-row function with per-task setup.

    Gives the same rows as ``word_tokens``; it shows how a custom parser plugs in.
    """
    lines = line_table(spark, data_dir, "text_lines")
    return custom.flat_map(
        lines,
        _emit_tokens,
        "path string, offset bigint, position int, token string",
        setup=_compile_tokens,
    )


def _group_profile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs, extremes and lower median of one first value's (second, copies) runs."""
    copies = rows["copies"].to_numpy()
    seconds = rows["second"].to_numpy()
    total = int(copies.sum())
    cumulative = copies.cumsum()
    median = int(seconds[(cumulative >= (total + 1) // 2).argmax()])
    return pd.DataFrame(
        {
            "first": [key[0]],
            "pairs": [total],
            "min_second": [int(seconds[0])],
            "max_second": [int(seconds[-1])],
            "median_second": [median],
        }
    )


def reduce_groups_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first value: pairs, smallest, largest and lower-median second value, computed by
    a Python function over each group's rows in ascending order of the second value.

    Equal pairs are counted before the shuffle, so a very common first value reaches the
    function as one row per distinct second value.
    """
    pairs = int_pairs(line_table(spark, data_dir, "pair_lines"))
    runs = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("copies"))
    return custom.reduce_groups(
        runs,
        ["first"],
        _group_profile,
        "first int, pairs bigint, min_second int, max_second int, median_second int",
        order_by=["second"],
    )


class Clusters:
    """How many clusters the ordered second values of a first value form, for each allowed gap."""

    def __init__(self, *gaps: int):
        self.gaps, self.counts, self.pairs, self.last = gaps, [0] * len(gaps), 0, None

    @staticmethod
    def columns(*gaps: int) -> StructType:
        out = StructType().add("first", IntegerType()).add("pairs", LongType())
        for gap in gaps:
            out.add(f"clusters_{gap}", LongType())
        return out

    def add(self, row) -> None:
        for i, gap in enumerate(self.gaps):
            self.counts[i] += self.last is None or row["second"] - self.last > gap
        self.first, self.last = row["first"], row["second"]
        self.pairs += row["copies"]

    def rows(self):
        yield (self.first, self.pairs, *self.counts)


def group_function_sql(spark: SparkSession, data_dir: str, gaps: tuple[int, ...] = (1, 10, 1000)) -> DataFrame:
    """Clusters of second values per first value, by a Python function called from SQL.

    There is a column for each gap that the call names. Equal pairs are counted first.
    """
    register_group_function(spark, "clusters", Clusters)
    counted = counted_pairs(int_pairs(line_table(spark, data_dir, "pair_lines")))
    arguments = ", ".join(str(int(gap)) for gap in gaps)
    return spark.sql(f"SELECT * FROM clusters(TABLE(SELECT * FROM {{pairs}}) PARTITION BY first ORDER BY (second), {arguments})", pairs=counted)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: spread(read_table(spark, data_dir, name)) for name in LINE_TABLES}
    return inventory.file_inventory(tables)


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
FILE_INVENTORY_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, path, CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(strlen(value) + 1) AS BIGINT) AS bytes,
           CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_lines,
           CAST(max(total_rows) - count(*) AS BIGINT) AS extra_copies
    FROM (SELECT DISTINCT l.path, l."offset", l.value, t.total_rows
          FROM {name} l JOIN (SELECT path, count(*) AS total_rows FROM {name} GROUP BY path) t USING (path))
    GROUP BY path
    """
    for name in LINE_TABLES
)

GROUP_FUNCTION_SQL = f"""
SELECT first, CAST(sum(copies) AS BIGINT) AS pairs, count(*) FILTER (WHERE gap IS NULL OR gap > 1) AS clusters_1,
       count(*) FILTER (WHERE gap IS NULL OR gap > 10) AS clusters_10, count(*) FILTER (WHERE gap IS NULL OR gap > 1000) AS clusters_1000
FROM (SELECT *, CAST(second AS BIGINT) - lag(second) OVER (PARTITION BY first ORDER BY second) AS gap
      FROM (SELECT first, second, count(*) AS copies FROM ({INT_PAIR_RECORDS_SQL}) GROUP BY 1, 2))
GROUP BY first
"""
