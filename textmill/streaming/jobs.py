"""Streaming versions of the word, number, weather and access-log jobs.

Each job runs with an ``availableNow`` trigger: it processes every file that has arrived,
commits, and stops; calling it again with the same ``work_dir`` picks up only new files.
Where a feed never replays lines, or the result ignores replays, aggregates run in update mode
into a ``BatchCommitter`` change log and the current result is the newest row per key. Other jobs
skip lines seen in earlier batches (``streaming.replays``), commit what the new ones add, and sum
that up. Either result is kept, so the next call reads it and newer batches only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import logs as log_ops
from textmill.operators import numbers as number_ops
from textmill.operators import recommend as rating_ops
from textmill.operators import weather as weather_ops
from textmill.functions.logs import epoch_seconds
from textmill.functions.text import tokens
from textmill.session import new_run_dir
from textmill.sources.lines import distinct_lines
from textmill.streaming.io import (
    BATCH_COLUMN,
    BatchCommitter,
    added_up,
    fold_batches,
    latest_per_key,
    line_stream,
    run_to_end,
)
from textmill.streaming.replays import commit_batch, process_new_lines


def _start_changes(df: DataFrame, work: str, name: str):
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(BatchCommitter(f"{work}/{name}"))
        .option("checkpointLocation", f"{work}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
    )


def _start_append(df: DataFrame, work: str, name: str):
    """Append-only rows into a Parquet file sink (exactly-once through its commit log)."""
    return (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", f"{work}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start(f"{work}/{name}")
    )


def word_count_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Word counts maintained over arriving text files; the feed never replays lines."""
    work = work_dir or new_run_dir(spark, "word_count_stream")
    lines = line_stream(spark, data_dir, "text_lines", max_files_per_trigger)
    counts = (
        lines.select(F.explode(tokens(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    run_to_end(_start_changes(counts, work, "counts"))
    return latest_per_key(spark, f"{work}/counts", "word string", "n bigint")


def number_total_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running total of the integer tokens, with malformed lines quarantined.

    The total is kept as a decimal, so it may leave the 64-bit range between two batches; only a
    result outside that range fails.
    """
    work = work_dir or new_run_dir(spark, "number_total_stream")
    parsed = number_ops.parse_number_lines(line_stream(spark, data_dir, "number_lines", max_files_per_trigger))
    quarantine = _start_append(parsed.where("malformed").select("path", "offset", "value"), work, "quarantine")
    try:
        values = parsed.where(~F.col("malformed")).select(F.explode("numbers").alias("v"))
        totals = values.groupBy().agg(number_ops.exact_total(F.col("v")).alias("total"), F.count(F.lit(1)).alias("tokens"))
        run_to_end(_start_changes(totals, work, "totals"))
        run_to_end(quarantine)
    finally:
        quarantine.stop()
    latest = latest_per_key(spark, f"{work}/totals", "", "total decimal(38), tokens bigint").where("tokens > 0")
    return latest.select(F.col("total").cast("bigint").alias("total"))


def _weather_readings(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    lines = line_stream(spark, data_dir, "weather_lines", max_files_per_trigger)
    return weather_ops.present_readings(weather_ops.weather_records(lines))


def yearly_max_temperature_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Yearly maxima kept up to date; a maximum ignores replayed copies, so no state for them."""
    work = work_dir or new_run_dir(spark, "yearly_max_temperature_stream")
    maxima = weather_ops.max_temperature(_weather_readings(spark, data_dir, max_files_per_trigger))
    run_to_end(_start_changes(maxima, work, "maxima"))
    return latest_per_key(spark, f"{work}/maxima", "year string", "max_temperature int")


def yearly_mean_temperature_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Yearly truncated means from sums and counts, each line counted once."""
    work = work_dir or new_run_dir(spark, "yearly_mean_temperature_stream")

    def add(new: DataFrame, batch_id: int) -> None:
        readings = distinct_lines(weather_ops.present_readings(weather_ops.weather_records(new)))
        sums = readings.groupBy("year").agg(F.sum("temperature").alias("total"), F.count(F.lit(1)).alias("readings"))
        commit_batch(sums, f"{work}/sums", batch_id)

    process_new_lines(line_stream(spark, data_dir, "weather_lines", max_files_per_trigger), work, add)
    sums = added_up(spark, f"{work}/sums", "year string", "total bigint, readings bigint")
    return sums.select("year", F.expr("total div readings").cast("int").alias("avg_temperature"))


def access_log_cleaning_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cleaned log rows committed exactly once; malformed lines go to ``<work_dir>/quarantine``."""
    work = work_dir or new_run_dir(spark, "access_log_cleaning_stream")

    def clean(new: DataFrame, batch_id: int) -> None:
        parsed = commit_batch(distinct_lines(log_ops.cleaned_or_malformed(new)), f"{work}/parsed", batch_id)
        commit_batch(parsed.where("value is not null").select("path", "offset", "value"), f"{work}/quarantine", batch_id)

    process_new_lines(line_stream(spark, data_dir, "access_lines", max_files_per_trigger), work, clean)
    cleaned = "path string, offset bigint, ip string, time string, url string, value string"
    return spark.read.schema(cleaned).parquet(f"{work}/parsed").where("value is null").drop("value", BATCH_COLUMN)


def _page_views(lines: DataFrame, *columns: str) -> DataFrame:
    """The named columns of the page views, each line once."""
    views = log_ops.clean_access_log(log_ops.access_log_records(lines))
    return distinct_lines(views.select(*dict.fromkeys(("path", "offset", *columns)))).select(*columns)


def hourly_page_views_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Page views per hour of written time; late lines add to their hour's count."""
    work = work_dir or new_run_dir(spark, "hourly_page_views_stream")
    process_new_lines(
        line_stream(spark, data_dir, "access_lines", max_files_per_trigger), work,
        lambda new, batch_id: commit_batch(log_ops.hourly_page_views(_page_views(new, "ts")), f"{work}/hourly", batch_id))
    return added_up(spark, f"{work}/hourly", "window_start timestamp_ntz", "page_views bigint")


def hourly_status_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Well-formed requests per hour of written time and status, static ones included."""
    work = work_dir or new_run_dir(spark, "hourly_status_counts_stream")

    def add(new: DataFrame, batch_id: int) -> None:
        once = distinct_lines(log_ops.access_log_records(new).select("path", "offset", "ts", "status"))
        hours = once.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "status")
        commit_batch(hours.agg(F.count(F.lit(1)).alias("requests")), f"{work}/hourly", batch_id)

    process_new_lines(line_stream(spark, data_dir, "access_lines", max_files_per_trigger), work, add)
    return added_up(spark, f"{work}/hourly", "window_start timestamp_ntz, status string", "requests bigint")


def ip_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_seconds: int = 30 * 60,
) -> DataFrame:
    """Sessions per ip; a late view can extend earlier sessions or join two of them.

    Each batch is cut into sessions of its own, by the same two levels as in the batch job, and
    only these are added to the change log. Merging them with the earlier ones gives the result.
    """
    work = work_dir or new_run_dir(spark, "ip_sessions_stream")
    process_new_lines(
        line_stream(spark, data_dir, "access_lines", max_files_per_trigger), work,
        lambda new, batch_id: commit_batch(log_ops.session_spans(_page_views(new, "ip", "ts"), gap_seconds), f"{work}/spans", batch_id))
    merged = fold_batches(
        spark, f"{work}/spans", "ip string, start bigint, end bigint, n bigint",
        lambda spans: log_ops.merge_spans(spans.drop(BATCH_COLUMN), gap_seconds),
    )
    return log_ops.as_sessions(merged)


def closed_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    gap_seconds: int = 30 * 60,
    delay_seconds: int = 6 * 60 * 60,
) -> DataFrame:
    """Client sessions that are over, each committed once to ``<work_dir>/closed``.

    Views may come up to ``delay_seconds`` behind the latest one of earlier batches. That time is the
    watermark: a session that ended more than ``gap_seconds`` before it can't go on, so it is closed
    and no longer kept. Views older than the watermark go to ``<work_dir>/late`` and change nothing.
    """
    work = work_dir or new_run_dir(spark, "closed_sessions_stream")
    open_spans = "ip string, start bigint, end bigint, n bigint, closed boolean"

    def close(new: DataFrame, batch_id: int) -> None:
        session = new.sparkSession
        before = lambda name, schema: session.read.schema(schema).parquet(f"{work}/{name}/{BATCH_COLUMN}={batch_id - 1}")
        views = commit_batch(_page_views(new, "path", "offset", "ip", "ts"), f"{work}/views", batch_id)
        passed = before("watermark", "t bigint").first().t if batch_id else None
        at = epoch_seconds(F.col("ts"))
        on_time, known = views, session.createDataFrame([], open_spans)
        if batch_id:
            known = before("spans", open_spans).where("not closed")
        if passed is not None:
            on_time = views.where(at >= passed)
            commit_batch(views.where(at < passed), f"{work}/late", batch_id)
        latest = F.greatest(F.max(at) - delay_seconds, F.lit(passed).cast("bigint")).alias("t")
        now = commit_batch(views.agg(latest), f"{work}/watermark", batch_id).first().t
        spans = log_ops.merge_spans(known.drop("closed").unionByName(log_ops.session_spans(on_time.select("ip", "ts"), gap_seconds)), gap_seconds)
        over = F.coalesce(F.col("end") + gap_seconds < F.lit(now).cast("bigint"), F.lit(False))
        spans = commit_batch(spans.withColumn("closed", over), f"{work}/spans", batch_id)
        commit_batch(log_ops.as_sessions(spans.where("closed")), f"{work}/closed", batch_id)

    process_new_lines(line_stream(spark, data_dir, "access_lines", max_files_per_trigger), work, close)
    closed = "ip string, session_start timestamp_ntz, session_end timestamp_ntz, page_views bigint"
    return spark.read.schema(closed).parquet(f"{work}/closed").drop(BATCH_COLUMN)


def item_cooccurrence_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Item co-occurrence counts kept up to date as rating files arrive.

    A batch adds the products of its new ratings with each other and with the earlier ones of the
    same users. Earlier lines are not read again, only the counts made of them: how often a user
    rated an item, in ``<work_dir>/rated``. The sums over ``<work_dir>/cooccurrence`` are right
    after every batch. Rejected lines go to ``<work_dir>/quarantine``.
    """
    work = work_dir or new_run_dir(spark, "item_cooccurrence_stream")
    rated = "user_id bigint, item_id bigint, m bigint"

    def add(new: DataFrame, batch_id: int) -> None:
        lines = rating_ops.parse_rating_lines(new).select(
            "path", "offset", "user_id", "item_id", F.when(~F.col("valid"), F.col("value")).alias("value"))
        parsed = commit_batch(distinct_lines(lines), f"{work}/parsed", batch_id)
        commit_batch(parsed.where("value is not null").select("path", "offset", "value"), f"{work}/quarantine", batch_id)
        counts = commit_batch(rating_ops.multiplicities(parsed.where("value is null")), f"{work}/rated", batch_id)
        earlier = spark.read.schema(f"{rated}, {BATCH_COLUMN} int").parquet(f"{work}/rated").where(F.col(BATCH_COLUMN) < batch_id)
        commit_batch(rating_ops.added_cooccurrence(counts, earlier.drop(BATCH_COLUMN)), f"{work}/cooccurrence", batch_id)

    process_new_lines(line_stream(spark, data_dir, "rating_lines", max_files_per_trigger), work, add)
    return added_up(spark, f"{work}/cooccurrence", "item_id bigint, other_item_id bigint", "n bigint")
