"""Which lines of a file have been seen, kept as runs of lines instead of one entry per line.

A run is a stretch of lines that follow each other without a gap: the next line begins where the
one before ends, at its ``offset`` + its UTF-8 bytes + 1. It is stored as (path, first, last, next):
the offsets of its first and last line, and of the line that would continue it. A file read from
its beginning has one run, however long it is; every gap adds one. Where a line's bytes were not
UTF-8 and were replaced, the next line does not begin where expected, and a new run begins there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_SCHEMA = "path string, first bigint, last bigint, next bigint"
#: Lines and runs meet by file and block of so many bytes, so a huge file is spread over many tasks.
BLOCK_BYTES = 64 << 20


def _block(offset: Column, block_bytes: int) -> Column:
    return F.floor(offset / block_bytes)


def _joined(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Join runs with the same ``keys`` that share lines or follow each other without a gap."""
    in_file = Window.partitionBy(*keys).orderBy("first")
    before = F.max(F.struct("last", "next")).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    marked = runs.withColumn("_before", before)
    goes_on = (F.col("first") <= F.col("_before.last")) | (F.col("first") == F.col("_before.next"))
    numbered = marked.withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(in_file))
    end = F.max(F.struct("last", "next"))
    return numbered.groupBy(*keys, "_run").agg(F.min("first").alias("first"), end.alias("_end")).select(
        "path", "first", "_end.last", "_end.next")


def merge_runs(runs: DataFrame) -> DataFrame:
    """The fewest runs that hold the same lines."""
    return _joined(runs, ["path"])


def line_runs(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The runs that ``lines`` (path, offset, value) form; repeated lines change nothing.

    Runs are built inside blocks of a file first, and only these are joined across its blocks.
    """
    offset = F.col("offset")
    single = lines.select(
        "path", _block(offset, block_bytes).alias("_block"), offset.alias("first"), offset.alias("last"),
        (offset + F.octet_length("value") + 1).alias("next"))
    return merge_runs(_joined(single, ["path", "_block"]))


def not_covered(lines: DataFrame, runs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``lines`` that are in none of the ``runs``.

    Runs are dealt to the blocks they touch and gathered there, so each line looks at its own
    block only; what is gathered is bounded by the gaps of one block.
    """
    at = F.col("offset")
    blocks = F.sequence(_block(F.col("first"), block_bytes), _block(F.col("last"), block_bytes))
    seen = (
        runs.select("path", F.explode(blocks).alias("_block"), F.struct("first", "last").alias("run"))
        .groupBy("path", "_block").agg(F.collect_list("run").alias("_seen")))
    is_seen = F.exists("_seen", lambda run: (run["first"] <= at) & (at <= run["last"]))
    located = lines.withColumn("_block", _block(at, block_bytes)).join(seen, ["path", "_block"], "left")
    return located.where(~F.coalesce(is_seen, F.lit(False))).select(*lines.columns)
