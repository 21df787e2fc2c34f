"""Audit of line tables: lines, bytes, empty lines and replayed copies per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def file_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, path, lines, bytes, empty_lines, extra_copies) per table and file.

    Lines are first reduced to (table, path, offset) with their copy count and size, so
    the second aggregate sees one row per distinct line; the line text never leaves the
    scan stage.
    """
    per_line = None
    for name, lines in tables.items():
        rows = lines.select(
            F.lit(name).alias("table_name"),
            "path",
            "offset",
            (F.octet_length("value") + 1).alias("size"),
            (F.col("value") == "").alias("empty"),
        )
        per_line = rows if per_line is None else per_line.unionByName(rows)
    distinct = per_line.groupBy("table_name", "path", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max("size").alias("size"), F.max("empty").alias("empty")
    )
    return distinct.groupBy("table_name", "path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_lines"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
    )
