"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps neither repeat its work nor
    depend on executors that may be lost."""
    path = f"{new_run_dir(df.sparkSession, label)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(column: str, divisor: int):
    """crc32 of an id's decimal text modulo ``divisor``; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % divisor
