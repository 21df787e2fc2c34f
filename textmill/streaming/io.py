"""Stream sources over line tables and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill.sources import files
from textmill.sources.lines import LINE_SCHEMA
from textmill.sources.sinks import commit_table

BATCH_COLUMN = "batch_id"
# Changes that a task adds up in memory.
ROWS_PER_TASK = 2_000_000


def stream_path(data_dir: str, table: str) -> str:
    """Files of a line table: a single ``<table>.parquet`` file or a folder of that name.

    A glob lets the file source accept a single file as well as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{table}.parquet*"


def line_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a line table as a stream: each newly arriving Parquet file is processed once."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(data_dir, table))


class BatchCommitter:
    """``foreachBatch`` sink that commits micro-batch N exactly once as ``<out>/batch_id=N``.

    The rows go to an attempt folder that is renamed into place after Spark commits it. When
    a restarted query replays batch N, an already committed ``batch_id=N`` is kept as is,
    so nothing is lost or written twice; attempt folders start with '_' and are skipped by
    readers. ``change`` makes the rows to write from those of the micro-batch.
    """

    def __init__(self, out_dir: str, change: Callable[[DataFrame], DataFrame] | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.change = change or (lambda batch: batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.out_dir}/{BATCH_COLUMN}={batch_id}"
        if files.is_committed(spark, target):
            return
        attempt = files.attempt_path(target)
        self.change(batch).write.mode("errorifexists").parquet(attempt)
        if not files.rename(spark, attempt, target) and not files.is_committed(spark, target):
            raise RuntimeError(f"could not commit batch {batch_id} to {target}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fold_batches(
    spark: SparkSession, out_dir: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The rows (``schema``) that ``fold`` makes of all committed batches.

    ``fold`` gets changes with their ``batch_id`` and must accept its own result among them. That
    is kept as ``<out_dir>-folded/batch_id=N``, so a later call reads it and newer batches only.
    """
    kept = f"{out_dir.rstrip('/')}-folded"
    last, done = (files.last_partition(spark, folder, BATCH_COLUMN) for folder in (out_dir, kept))
    if last is None:
        return spark.createDataFrame([], schema)
    if done != last:
        changes = spark.read.schema(f"{schema}, {BATCH_COLUMN} int").parquet(out_dir)
        if done is not None:
            before = spark.read.schema(schema).parquet(f"{kept}/{BATCH_COLUMN}={done}")
            changes = changes.where(F.col(BATCH_COLUMN) > done).unionByName(before.withColumn(BATCH_COLUMN, F.lit(done)))
        commit_table(fold(changes), f"{kept}/{BATCH_COLUMN}={last}")
    return spark.read.schema(schema).parquet(f"{kept}/{BATCH_COLUMN}={last}")


def latest_per_key(spark: SparkSession, out_dir: str, keys: str, values: str) -> DataFrame:
    """Newest ``values`` of each key in an update-mode change log; both are given with their types."""
    names = lambda columns: [c.split()[0] for c in columns.split(",") if c]

    def newest(changes: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*names(values)), F.col(BATCH_COLUMN)).alias("_latest")
        return changes.groupBy(*names(keys)).agg(latest).select(*names(keys), "_latest.*")

    return fold_batches(spark, out_dir, ", ".join(filter(None, (keys, values))), newest)


def added_up(spark: SparkSession, out_dir: str, keys: str, values: str) -> DataFrame:
    """Sums of ``values`` per key over all batches, each of which holds what its lines add."""
    names = lambda columns: [c.split()[0] for c in columns.split(",")]

    def add(changes: DataFrame) -> DataFrame:
        # A batch has few rows of a key, so sums made before a shuffle would only hold whole files in memory.
        parts = changes.count() // ROWS_PER_TASK + 1
        dealt = changes.repartition(parts, *names(keys)) if parts > 1 else changes
        return dealt.groupBy(*names(keys)).agg(*(F.sum(x).alias(x) for x in names(values)))

    return fold_batches(spark, out_dir, f"{keys}, {values}", add)
