"""Global row positions without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one partition. Here the
rows are range-partitioned on the order instead and checkpointed (written to the shared
``spark.checkpoint.dir``), which pins the range bounds: each partition then counts its rows, a
running sum over the (tiny) table of partition counts gives each partition's first position,
and that table is broadcast back. Without the checkpoint, two reads of the range exchange may
sample different bounds and disagree.

Where many rows are equal, no range can part them. ``expand_runs`` therefore sorts each distinct row
once, with its number of copies, takes positions from running sums of these numbers, and makes the
copies last, in pieces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import checkpoint_root


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in the order of ``order_by``.

    Rows that tie on ``order_by`` get consecutive positions in no promised order, so the
    order columns should determine everything else a caller shows about a row.
    """
    n = _partitions(df, num_partitions)
    checkpoint_root(df.sparkSession)  # makes sure a checkpoint folder is set
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_index",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33),
        )
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    starts = _first_positions(counts)
    # One row per partition: a bounded broadcast.
    return (
        ranged.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_before") + F.col("_index") + 1)
        .drop("_part", "_index", "_before")
    )


def _first_positions(parts: DataFrame) -> DataFrame:
    """(_part, _before) from (_part, _rows): how many rows all earlier partitions have."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))


def expand_runs(
    counted: DataFrame,
    order_by: Sequence[str | Column],
    copies: str = "copies",
    name: str = "pos",
    num_partitions: int | None = None,
    piece: int = 1 << 18,
) -> DataFrame:
    """Every row of ``counted`` as often as its column ``copies`` says, numbered 1, 2, ... in the
    order of ``order_by``, which tells all rows of ``counted`` apart.

    A row with more than ``piece`` copies is made by several tasks.
    """
    n = _partitions(counted, num_partitions)
    checkpoint_root(counted.sparkSession)  # makes sure a checkpoint folder is set
    ranged = counted.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    starts = _first_positions(ranged.groupBy("_part").agg(F.sum(copies).alias("_rows")))
    inside = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    # One row per partition: a bounded broadcast.
    placed = ranged.withColumn("_inside", F.sum(copies).over(inside)).join(F.broadcast(starts), "_part").withColumn(
        "_end", F.col("_before") + F.col("_inside"))
    rows = [c for c in counted.columns if c != copies]
    first = F.col("_end") - F.col(copies) + 1
    short = placed.where(F.col(copies) <= piece).select(*rows, F.explode(F.sequence(first, F.col("_end"))).alias(name))
    pieces = placed.where(F.col(copies) > piece).select(*rows, "_end", F.explode(F.sequence(first, F.col("_end"), F.lit(piece).cast("long"))).alias("_from"))
    dealt = pieces.repartition(n, "_from")
    last = F.least(F.col("_from") + (piece - 1), F.col("_end"))
    return short.unionByName(dealt.select(*rows, F.explode(F.sequence(F.col("_from"), last)).alias(name)))


def with_group_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    name: str = "line_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group, in the order of ``order_by``.

    Unlike ``row_number`` over ``partitionBy(group)``, a huge group is spread over many
    tasks: positions are global first, then shifted by the group's first position.
    """
    positioned = with_position(df, [*group_by, *order_by], "_global", num_partitions)
    firsts = positioned.groupBy(*group_by).agg(F.min("_global").alias("_group_first"))
    return (
        positioned.join(firsts, list(group_by))
        .withColumn(name, F.col("_global") - F.col("_group_first") + 1)
        .drop("_global", "_group_first")
    )


def rank_rows(df: DataFrame, order_by: Sequence[str | Column], name: str = "rank") -> DataFrame:
    """Number a small, already limited result 1..N in the given order."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))
