"""Read text outputs of the jobs back into typed tables.

Layouts (a tab separates key and value):
    user vectors     'user<TAB>item:rating,item:rating'
    co-occurrence    'i:j<TAB>n'
    scores           'user<TAB>item,score'
    yearly values    'year<TAB>value'
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _key_value(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.substring_index("value", "\t", -1).alias("rest"),
    )


def read_user_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, items array<struct<item_id, rating>>) from user-vector lines."""
    kv = _key_value(spark, path)
    entries = F.transform(
        F.split("rest", ","),
        lambda e: F.struct(
            F.substring_index(e, ":", 1).cast("bigint").alias("item_id"),
            F.substring_index(e, ":", -1).cast("double").alias("rating"),
        ),
    )
    return kv.select(F.col("key").cast("bigint").alias("user_id"), entries.alias("items"))


def read_cooccurrence(spark: SparkSession, path: str) -> DataFrame:
    """(item_id, other_item_id, n) from 'i:j<TAB>n' lines."""
    kv = _key_value(spark, path)
    return kv.select(
        F.substring_index("key", ":", 1).cast("bigint").alias("item_id"),
        F.substring_index("key", ":", -1).cast("bigint").alias("other_item_id"),
        F.col("rest").cast("bigint").alias("n"),
    )


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, item_id, score) from 'user<TAB>item,score' lines."""
    kv = _key_value(spark, path)
    return kv.select(
        F.col("key").cast("bigint").alias("user_id"),
        F.substring_index("rest", ",", 1).cast("bigint").alias("item_id"),
        F.substring_index("rest", ",", -1).cast("double").alias("score"),
    )


def read_year_values(lines: DataFrame) -> DataFrame:
    """``lines`` of 'year<TAB>value' with the columns ``year`` and ``number``."""
    number = F.substring_index("value", "\t", -1)
    return lines.withColumns({
        "year": F.substring(F.col("value"), F.lit(1), F.length("value") - F.length(number) - 1), "number": number.cast("int")})
