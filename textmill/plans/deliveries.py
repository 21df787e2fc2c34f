"""Comparison of a delivery of line files with the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textmill.operators import deliveries as ops
from textmill.session import new_run_dir
from textmill.sources import files
from textmill.sources.sinks import commit_table


def compare_deliveries(old: DataFrame, new: DataFrame, out_dir: str | None = None, old_digests: str | None = None) -> DataFrame:
    """Lines (path, offset, value) that were added, removed or changed from ``old`` to ``new``.

    The digests of both are kept as ``<out_dir>/old`` and ``<out_dir>/new``. Give the latter as
    ``old_digests`` when the next delivery comes.
    """
    spark = old.sparkSession
    out = out_dir or new_run_dir(spark, "deliveries")
    if old_digests is None:
        old_digests = commit_table(ops.block_digests(old), f"{out}/old")
    elif not files.is_committed(spark, old_digests):
        raise FileNotFoundError(f"{old_digests} holds no digests")
    new_digests = commit_table(ops.block_digests(new), f"{out}/new")
    blocks = ops.differing_blocks(spark.read.parquet(old_digests), spark.read.parquet(new_digests))
    return ops.changed_lines(old, new, spark.read.parquet(commit_table(blocks, f"{out}/blocks")))
