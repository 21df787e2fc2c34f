"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
from pyspark.sql import Row

LINE_TABLES = ("text_lines", "number_lines", "pair_lines", "weather_lines", "access_lines", "rating_lines")


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in (*LINE_TABLES, "events"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return float(f"{value:.9g}") if math.isfinite(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows) -> list[tuple]:
    return sorted((normalize(tuple(r)) for r in rows), key=repr)


def assert_same_rows(spark_rows, duck_rows) -> None:
    left, right = as_bag(spark_rows), as_bag(duck_rows)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    for a, b in zip(left, right):
        assert a == b, f"first difference: {a} != {b}"
