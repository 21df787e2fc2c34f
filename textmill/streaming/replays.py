"""Streams over feeds that may deliver lines again, with every line counted once.

Each micro-batch is compared with the runs of lines seen before it (``operators.coverage``), so
what is kept grows with the gaps in the files, not with their lines. The runs are a table per
batch, ``<work>/seen/batch_id=N``; a batch that is repeated after a stop reads those of the batch
before it again, and so finds the same new lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from textmill.operators.coverage import RUN_SCHEMA, line_runs, merge_runs, not_covered
from textmill.sources import files
from textmill.streaming.io import BATCH_COLUMN, BatchCommitter, run_to_end


def commit_batch(rows: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Commit the rows of a batch once and return them as they were committed first."""
    BatchCommitter(out_dir)(rows, batch_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{BATCH_COLUMN}={batch_id}")


def process_new_lines(lines: DataFrame, work: str, process: Callable[[DataFrame, int], object]) -> None:
    """Run the stream ``lines`` to its end; ``process`` gets the new lines of each batch and its id.

    Lines repeated inside a batch are still repeated there. ``process`` writes with
    ``commit_batch``: the runs are committed after it, and until then a restart repeats the batch.
    """

    def one_batch(batch: DataFrame, batch_id: int) -> None:
        spark, seen = batch.sparkSession, f"{work}/seen"
        last = files.last_partition(spark, seen, BATCH_COLUMN)
        if last is None:
            before = spark.createDataFrame([], RUN_SCHEMA)
        elif last < batch_id:
            before = spark.read.schema(RUN_SCHEMA).parquet(f"{seen}/{BATCH_COLUMN}={last}")
        else:
            return
        process(batch if last is None else not_covered(batch, before), batch_id)
        commit_batch(merge_runs(before.unionByName(line_runs(batch))), seen, batch_id)

    run_to_end(
        lines.writeStream.foreachBatch(one_batch).option("checkpointLocation", f"{work}/_checkpoints/lines")
        .trigger(availableNow=True).start())
