"""As-of join: for each row the latest known value of its key, if it is recent enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_known(asked: DataFrame, known: DataFrame, key: str, time: str, within: int) -> DataFrame:
    """Add ``known``, a struct of a row of ``known``, to every row of ``asked``; null if there is none.

    It is the latest row with the same ``key`` whose ``time`` (a whole number) is at most that of the
    asked row and at most ``within`` earlier. ``known`` has one row per key and time.

    Values are carried forward inside (key, block of time), and the last one of each block is joined
    to the next. A block is longer than ``within``, so no other can matter, and a key with very many
    rows is spread over its blocks.
    """
    length = 8 * (within + 1)
    block = F.floor(F.col(time) / length)
    value = F.struct(F.col(time), *(c for c in known.columns if c != time))
    events = asked.select(key, time, F.struct("*").alias("asked"), F.lit(None).cast(known.select(value.alias("v")).schema["v"].dataType).alias("known"))
    events = events.unionByName(known.select(key, time, value.alias("known")), allowMissingColumns=True).withColumn("_block", block)
    until_now = Window.partitionBy(key, "_block").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("_inside", F.last("known", ignorenulls=True).over(until_now)).where("asked is not null")
    ends = known.select(key, (block + 1).alias("_block"), value.alias("v")).groupBy(key, "_block").agg(F.max("v").alias("_before"))
    found = F.coalesce("_inside", "_before")
    return carried.join(ends, [key, "_block"], "left").select("asked.*", F.when(F.col(time) - found[time] <= within, found).alias("known"))
