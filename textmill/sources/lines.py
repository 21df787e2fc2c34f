"""Line tables: one row per line of one input file, as (path, offset, value).

``offset`` is the byte offset of the line in its file, so ``(path, offset)`` names a line.
Some feeds deliver runs of lines twice; such copies are identical rows and a job must count
each line once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "path string, offset bigint, value string"
LINE_KEY = ["path", "offset"]
SCAN_PARTITIONS = "spark.textmill.scanPartitions"

# Tables whose feeds never replay lines: no row occurs twice, so they are read without the
# de-duplicating shuffle.
REPLAY_FREE_TABLES = frozenset({"text_lines", "number_lines", "pair_lines"})


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(data_dir, table))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows out to as many partitions as the session setting SCAN_PARTITIONS says.

    A table stored as one large row group is read by a single task, which then parses all of
    it. Whoever runs a job over such tables can set the number of partitions; by default rows
    stay where they are read and are not shuffled.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per (path, offset).

    Copies of a line are identical rows, and every column a caller adds is computed from
    the line, so a plain ``distinct`` keeps exactly one row per line. It plans as a hash
    aggregate on all columns with a map-side partial step; ``dropDuplicates`` on the key
    alone would carry the other columns in ``first()`` buffers, which forces a sort-based
    aggregate for string columns. Callers filter and project first so that only the needed
    fields travel through the shuffle.
    """
    return lines.distinct()


def line_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    dedupe: bool | None = None,
) -> DataFrame:
    """Read a line table, counting each line once.

    ``dedupe=None`` de-duplicates unless the table is known to be replay-free.
    """
    lines = spread(read_table(spark, data_dir, table).select("path", "offset", "value"))
    if dedupe is None:
        dedupe = table not in REPLAY_FREE_TABLES
    return distinct_lines(lines) if dedupe else lines


def read_text_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Scan text files or folders (local, HDFS, object stores) into a row per line.

    Returns ``path``, ``value`` and ``line_order``, a key that orders the lines of one file
    as they were written (block start, then position inside the block). Spark's text source
    handles LF, CR LF and CR line ends.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("line_order"),
        "value",
    )


def parent_folder(path: Column) -> Column:
    """Name of the folder holding the file: 'a/b/c.txt' gives 'b'."""
    return F.element_at(F.split(path, "/"), -2)


def file_name(path: Column) -> Column:
    """Last component of a path."""
    return F.element_at(F.split(path, "/"), -1)


def tag_source(lines: DataFrame, path_col: str = "path") -> DataFrame:
    """Label each line with its parent folder's name, to route mixed inputs."""
    return lines.withColumn("source", parent_folder(F.col(path_col)))


def union_inputs(*inputs: DataFrame) -> DataFrame:
    """Treat several inputs as one bag of rows (UNION ALL by column name)."""
    if not inputs:
        raise ValueError("union_inputs needs at least one DataFrame")
    out = inputs[0]
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out
