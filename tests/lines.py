"""Build small line tables in tests."""

from __future__ import annotations

import os

from textmill.sources.lines import LINE_SCHEMA


def line_rows(lines: list[str], path: str = "f/a.txt") -> list[tuple]:
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return rows


def line_df(spark, lines: list[str], path: str = "f/a.txt"):
    return spark.createDataFrame(line_rows(lines, path), LINE_SCHEMA)


def write_table(spark, folder: str, table: str, rows: list[tuple]) -> str:
    """Write rows as ``<folder>/<table>.parquet`` (a folder of part files)."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
