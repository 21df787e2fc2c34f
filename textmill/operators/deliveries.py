"""Differences between two deliveries of the same files, found from the top down.

Every block of a file has a digest of its lines, and a file one of its blocks. Only files whose
digests differ are compared by block, and only lines of differing blocks are compared themselves.
Digests are small and can be kept, so an old delivery is read again just where it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def _block(block_bytes: int) -> Column:
    return F.floor(F.col("offset") / block_bytes).alias("block")


def block_digests(lines: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(path, block, lines, mixed, added): count and two digests of the lines of every block.

    Lines may come in any order. One that is repeated changes ``lines`` and ``added``, though it
    vanishes from ``mixed``; its block is then compared line by line.
    """
    return lines.groupBy("path", _block(block_bytes)).agg(
        F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("offset", "value")).alias("mixed"),
        F.sum(F.hash("value", "offset").cast("long")).alias("added"))


def _differing(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    digest = F.struct("lines", "mixed", "added")
    both = old.select(*keys, digest.alias("_old")).join(new.select(*keys, digest.alias("_new")), keys, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*keys)


def differing_blocks(old: DataFrame, new: DataFrame) -> DataFrame:
    """(path, block) of blocks whose digests differ or that one delivery lacks."""
    total = lambda digests: digests.groupBy("path").agg(
        F.sum("lines").alias("lines"), F.bit_xor("mixed").alias("mixed"), F.sum("added").alias("added"))
    files = _differing(total(old), total(new), ["path"])
    return _differing(*(x.join(files, "path", "left_semi") for x in (old, new)), ["path", "block"])


def changed_lines(old: DataFrame, new: DataFrame, blocks: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(path, offset, change, old_value, new_value) of the lines in ``blocks`` that differ.

    ``change`` is 'added', 'removed' or 'changed'; a value is null where the delivery lacks the line.
    """

    def side(lines: DataFrame, name: str) -> DataFrame:
        own = lines.select("path", "offset", "value", _block(block_bytes)).join(blocks, ["path", "block"], "left_semi")
        return own.select("path", "offset", F.col("value").alias(name), F.lit(True).alias(f"in_{name}")).distinct()

    both = side(old, "old_value").join(side(new, "new_value"), ["path", "offset"], "full")
    change = F.when(F.col("in_old_value").isNull(), "added").when(F.col("in_new_value").isNull(), "removed").when(
        ~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    return both.withColumn("change", change).where("change is not null").select("path", "offset", "change", "old_value", "new_value")
