"""Yearly weather statistics over fixed-width observation lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import weather as W
from textmill.operators.asof import last_known
from textmill.operators.positions import rank_rows
from textmill.sources.lines import distinct_lines


def weather_records(lines: DataFrame) -> DataFrame:
    """(path, offset, year, temperature, quality) for each usable line.

    Sentinel readings stay (+9999 gives 9999, -9999 gives -9999).
    """
    v = F.col("value")
    return lines.where(W.is_usable(v)).select(
        "path",
        "offset",
        W.year(v).alias("year"),
        W.temperature(v).alias("temperature"),
        W.quality(v).alias("quality"),
    )


def skipped_weather_lines(lines: DataFrame) -> DataFrame:
    """(path, offset, value) of lines that cannot yield a reading."""
    return lines.where(~W.is_usable(F.col("value"))).select("path", "offset", "value")


def present_readings(records: DataFrame) -> DataFrame:
    return records.where(W.is_present(F.col("temperature")))


def quality_readings(records: DataFrame) -> DataFrame:
    return records.where(W.passes_quality(F.col("temperature"), F.col("quality")))


def max_temperature(readings: DataFrame, keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """Largest reading per key. A maximum ignores repeated rows, so no de-duplication."""
    return readings.groupBy(*keys).agg(F.max("temperature").alias("max_temperature"))


def truncated_mean(readings: DataFrame, keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """(keys..., avg_temperature): sum div count, truncated toward zero (-3.5 gives -3).

    Sum and count are partial aggregates, merged after the shuffle.
    """
    return readings.groupBy(*keys).agg(
        F.expr("sum(temperature) div count(temperature)").cast("int").alias("avg_temperature")
    )


def among_largest(readings: DataFrame, n: int = 5) -> DataFrame:
    """Readings not below the ``n``-th largest distinct temperature.

    They hold the ``n`` largest readings, so copies of a line need to be dropped among these only.
    """
    largest = readings.select("temperature").distinct().orderBy(F.col("temperature").desc()).limit(n)
    return readings.where(F.col("temperature") >= largest.agg(F.min("temperature")).scalar())


def among_largest_per_year(readings: DataFrame, n: int = 5) -> DataFrame:
    """The same for each year."""
    w = Window.partitionBy("year").orderBy(F.col("temperature").desc())
    distinct = readings.select("year", "temperature").distinct()
    largest = distinct.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n)
    return readings.join(largest.groupBy("year").agg(F.min("temperature").alias("_least")), "year").where(
        F.col("temperature") >= F.col("_least")
    ).drop("_least")


def top_n(readings: DataFrame, n: int = 5, pad_zeros: bool = False) -> DataFrame:
    """(rank, temperature): the n largest readings, equal values kept as separate rows.

    ``pad_zeros`` adds n readings of 0 first, reproducing buffers that start full of zeros.
    Planned as a per-task top-n and one merge of n rows per task.
    """
    values = readings.select("temperature")
    if pad_zeros:
        spark = readings.sparkSession
        zeros = spark.range(n).select(F.lit(0).cast("int").alias("temperature"))
        values = values.unionByName(zeros)
    top = values.orderBy(F.col("temperature").desc()).limit(n)
    ranked = rank_rows(top, [F.col("temperature").desc()])
    return ranked.select(F.col("rank").cast("int"), "temperature")


def top_n_per_year(readings: DataFrame, n: int = 5) -> DataFrame:
    """(year, rank, temperature): each year's n largest readings.

    A ``row_number`` filter plans as a group limit applied before the shuffle too, so a
    year with many readings sends at most n rows per task.
    """
    w = Window.partitionBy("year").orderBy(F.col("temperature").desc())
    return (
        readings.select("year", "temperature")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("year", F.col("rank").cast("int"), "temperature")
    )


def station_records(lines: DataFrame, *more: Column) -> DataFrame:
    """Usable lines as (path, offset, station, year, temperature, quality) and ``more`` columns."""
    v = F.col("value")
    return lines.where(W.is_usable(v)).select(
        "path",
        "offset",
        W.station(v).alias("station"),
        W.year(v).alias("year"),
        W.temperature(v).alias("temperature"),
        W.quality(v).alias("quality"),
        *more,
    )


def monthly_readings(lines: DataFrame) -> DataFrame:
    """(path, offset, station, year, month, temperature) of the present readings."""
    rows = station_records(lines, W.month(F.col("value")).alias("month"))
    return present_readings(rows).select("path", "offset", "station", "year", "month", "temperature")


def monthly_anomalies(readings: DataFrame) -> DataFrame:
    """(station, year, month, mean_temperature, normal_temperature, anomaly).

    The normal is the mean of a station's readings in that calendar month of all years. Both
    means are truncated toward zero before they are subtracted. The normals are added up from
    one sum per station and month, so readings are shuffled once.
    """
    sums = readings.groupBy("station", "year", "month").agg(F.sum("temperature").alias("total"), F.count("*").alias("n"))
    years = Window.partitionBy("station", "month")
    all_years = sums.select("*", F.sum("total").over(years).alias("all_total"), F.sum("n").over(years).alias("all_n"))
    means = all_years.select(
        "station", "year", "month", F.expr("total div n").cast("int").alias("mean_temperature"),
        F.expr("all_total div all_n").cast("int").alias("normal_temperature"),
    )
    return means.withColumn("anomaly", F.col("mean_temperature") - F.col("normal_temperature"))


def yearly_statistics(records: DataFrame) -> DataFrame:
    """(year, max_temperature, avg_temperature, avg_quality_temperature) in one aggregation.

    The first two are over present readings, the last over those whose quality passes; a
    statistic without readings is null.
    """
    t = F.col("temperature")
    present = F.when(W.is_present(t), t)
    passing = F.when(W.passes_quality(t, F.col("quality")), t)
    sums = records.groupBy("year").agg(
        F.max(present).alias("max_temperature"), F.sum(present).alias("s"), F.count(present).alias("n"),
        F.sum(passing).alias("qs"), F.count(passing).alias("qn"),
    )
    mean = lambda total, n: F.when(F.col(n) > 0, F.expr(f"{total} div nullif({n}, 0)")).cast("int")
    return sums.select(
        "year", "max_temperature", mean("s", "n").alias("avg_temperature"), mean("qs", "qn").alias("avg_quality_temperature")
    )


def quality_summary(records: DataFrame) -> DataFrame:
    """(year, usable, present, quality_kept) counts per year."""
    t, q = F.col("temperature"), F.col("quality")
    return records.groupBy("year").agg(
        F.count(F.lit(1)).alias("usable"),
        F.count(F.when(W.is_present(t), 1)).alias("present"),
        F.count(F.when(W.passes_quality(t, q), 1)).alias("quality_kept"),
    )


def duplicate_reports(lines: DataFrame) -> DataFrame:
    """(station, observed, lines): observations written on two or more distinct lines.

    Only station and time cross the shuffle that counts a replayed line once.
    """
    v = F.col("value")
    obs = lines.where(W.is_usable(v)).select(
        "path", "offset", W.station(v).alias("station"), W.observed(v).alias("observed")
    ).distinct()
    return (
        obs.groupBy("station", "observed")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= 2)
    )


def late_lines(records: DataFrame) -> DataFrame:
    """(path, offset, year, file_year) of readings filed under another year's folder."""
    file_year = F.regexp_extract(F.col("path"), r"(?:^|/)ncdc/([^/]+)/", 1)
    return (
        records.withColumn("file_year", file_year)
        .where(F.col("year") != F.col("file_year"))
        .select("path", "offset", "year", "file_year")
    )


def median_approx(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """(year, median_temperature): a reading whose rank is within n/accuracy of n/2.

    Uses mergeable quantile summaries, so each task keeps a bounded sketch per year.
    """
    return readings.groupBy("year").agg(
        F.percentile_approx("temperature", 0.5, accuracy).cast("int").alias("median_temperature")
    )


def filled_temperatures(lines: DataFrame, minutes: int = 180) -> DataFrame:
    """(path, offset, station, observed, source_observed, filled_temperature) of missing readings.

    Each is filled with the station's last present reading of the ``minutes`` before it, from any
    file; of several at that time the one with the smallest path and offset counts. A repeated line
    counts once.
    """
    v = F.col("value")
    timed = station_records(lines, W.observed(v).alias("observed"), W.observed_minute(v).alias("minute")).where("minute is not null")
    first = F.struct("path", "offset", "observed", "temperature")
    present = present_readings(timed).groupBy("station", "minute").agg(F.min(first).alias("first"))
    known = present.select("station", "minute", F.col("first.observed").alias("observed"), F.col("first.temperature").alias("temperature"))
    missing = distinct_lines(timed.where(~W.is_present(F.col("temperature"))).select("path", "offset", "station", "observed", "minute"))
    return last_known(missing, known, "station", "minute", minutes).select(
        "path", "offset", "station", "observed", F.col("known.observed").alias("source_observed"), F.col("known.temperature").alias("filled_temperature"))


def temperature_trends(readings: DataFrame) -> DataFrame:
    """(station, years, trend): slope of the line through a station's yearly means, in the unit of
    the readings per year. Stations with one year are left out."""
    means = readings.groupBy("station", "year").agg(F.avg("temperature").alias("mean"))
    slope = F.regr_slope("mean", F.col("year").cast("double"))
    return means.groupBy("station").agg(F.count(F.lit(1)).alias("years"), slope.alias("trend")).where("years >= 2")
