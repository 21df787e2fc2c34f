"""Writers: text lines in a chosen order, delimited records and committed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.sources import files


def write_text_lines(
    df: DataFrame,
    path: str,
    value: str | Column = "value",
    order_by: Sequence[str | Column] | None = None,
    mode: str = "errorifexists",
    compression: str = "none",
) -> None:
    """Write one text line per row; ``compression`` is one that Spark's text source knows.

    With ``order_by`` the rows are range-partitioned and sorted, so reading the part files
    in name order gives the lines in that order. The default mode fails if ``path`` exists.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    out.select(value_col.alias("value")).write.mode(mode).text(path, compression=compression)


def delimited(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """``c1<sep>c2...`` with numbers in their decimal text form."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat_ws(sep, *parts)


def write_delimited(
    df: DataFrame,
    path: str,
    cols: Sequence[str | Column],
    sep: str = "\t",
    order_by: Sequence[str | Column] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>value`` (or key-only) text lines, optionally in a given order."""
    write_text_lines(df.withColumn("_line", delimited(cols, sep)), path, "_line", order_by, mode)


def commit_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` so that ``path`` is either absent or complete.

    The rows go to a fresh attempt folder that is renamed to ``path`` once Spark has
    committed it. A stopped run leaves only an attempt folder, which readers skip and a
    restart never reads. Raises before any work if ``path`` exists. Returns ``path``.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists; give each run a folder of its own")
    attempt = files.attempt_path(path)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(attempt)
    if not files.rename(spark, attempt, path):
        raise RuntimeError(f"could not commit {attempt} to {path}")
    return path
