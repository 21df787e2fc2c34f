"""Jobs over fixed-width weather observations (table ``weather_lines``).

Replayed copies of a line are dropped after parsing and filtering, so the de-duplicating
shuffle carries a few small columns rather than whole lines; maxima skip it entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import weather as ops
from textmill.session import new_run_dir
from textmill.sources.key_values import read_year_values
from textmill.sources.lines import distinct_lines, line_table, read_text_lines, tag_source, union_inputs
from textmill.sources.sinks import commit_table, delimited, write_delimited, write_text_lines

TABLE = "weather_lines"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather lines with replayed copies still in; callers decide where to de-duplicate."""
    return line_table(spark, data_dir, TABLE, dedupe=False)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.weather_records(raw_lines(spark, data_dir))


def _yearly_text(result: DataFrame, value_col: str, out: str) -> None:
    write_text_lines(
        result.withColumn("_line", delimited(["year", value_col])), f"{out}/text", "_line", ["year"]
    )


def _kept(spark: SparkSession, label: str, out_dir: str | None, result: DataFrame, value_col: str) -> DataFrame:
    """Commit a yearly result, write it as 'year<TAB>value' lines in year order, return it."""
    out = out_dir or new_run_dir(spark, label)
    table = spark.read.parquet(commit_table(result, f"{out}/result"))
    _yearly_text(table, value_col, out)
    return table


def weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(records(spark, data_dir))


def skipped_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.skipped_weather_lines(raw_lines(spark, data_dir)))


def yearly_max_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest present reading per year, written as 'year<TAB>max' lines in year order."""
    result = ops.max_temperature(ops.present_readings(records(spark, data_dir)))
    return _kept(spark, "yearly_max_temperature", out_dir, result, "max_temperature")


def yearly_mean_temperature(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Truncated mean of present readings per year, written as text lines in year order."""
    readings = distinct_lines(ops.present_readings(records(spark, data_dir)))
    result = ops.truncated_mean(readings)
    return _kept(spark, "yearly_mean_temperature", out_dir, result, "avg_temperature")


def yearly_quality_mean_temperature(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Truncated mean of quality-passing readings per year, written as text lines."""
    readings = distinct_lines(ops.quality_readings(records(spark, data_dir)))
    result = ops.truncated_mean(readings)
    return _kept(spark, "yearly_quality_mean_temperature", out_dir, result, "avg_temperature")


def _present_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.present_readings(records(spark, data_dir)))


def _largest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.among_largest(ops.present_readings(records(spark, data_dir)), 5))


def top_five_temperatures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five highest present readings, ranked; written as 'rank<TAB>temperature' lines."""
    out = out_dir or new_run_dir(spark, "top_five_temperatures")
    ranked = spark.read.parquet(commit_table(ops.top_n(_largest_once(spark, data_dir), 5), f"{out}/result"))
    write_text_lines(ranked.withColumn("_line", delimited(["rank", "temperature"])), f"{out}/text",
                     "_line", ["rank"])
    return ranked


def top_five_temperatures_padded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five of the present readings plus five zeros (so never negative)."""
    return ops.top_n(_largest_once(spark, data_dir), 5, pad_zeros=True)


def top_temperatures_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = ops.present_readings(records(spark, data_dir))
    return ops.top_n_per_year(distinct_lines(ops.among_largest_per_year(readings, 5)), 5)


def station_yearly_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = ops.present_readings(ops.station_records(raw_lines(spark, data_dir)))
    return ops.max_temperature(readings, ("station", "year"))


def station_yearly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean of present readings per station and year, each line counted once."""
    readings = distinct_lines(ops.present_readings(ops.station_records(raw_lines(spark, data_dir))))
    return ops.truncated_mean(readings, ("station", "year"))


def weather_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quality_summary(distinct_lines(records(spark, data_dir)))


def duplicate_weather_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.duplicate_reports(raw_lines(spark, data_dir))


def late_weather_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.late_lines(records(spark, data_dir)))


def yearly_median_temperature_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.median_approx(_present_once(spark, data_dir))


def station_monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much warmer or colder each month was than the station's mean for that calendar month."""
    return ops.monthly_anomalies(distinct_lines(ops.monthly_readings(raw_lines(spark, data_dir))))


def missing_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each missing temperature with the station's last present reading of the three hours before."""
    return ops.filled_temperatures(raw_lines(spark, data_dir))


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each station has warmed or cooled, in tenths of a degree per year."""
    readings = ops.present_readings(ops.station_records(raw_lines(spark, data_dir))).where(F.col("year").rlike(r"\A[0-9]{4}\z"))
    return ops.temperature_trends(distinct_lines(readings.select("path", "offset", "station", "year", "temperature")))


YEARLY_STATISTICS = ("max_temperature", "avg_temperature", "avg_quality_temperature")


def yearly_temperature_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly maximum, mean and quality-filtered mean, exchanged as text.

    Each statistic is written as 'year<TAB>value' lines in a folder of its own; the report is built
    from these files, read as one input and told apart by folder.
    """
    out = out_dir or new_run_dir(spark, "yearly_temperature_report")
    statistics = spark.read.parquet(commit_table(ops.yearly_statistics(distinct_lines(records(spark, data_dir))), f"{out}/statistics"))
    for name in YEARLY_STATISTICS:
        write_delimited(statistics.where(F.col(name).isNotNull()), f"{out}/{name}", ["year", name], order_by=["year"])
    written = union_inputs(*(tag_source(read_text_lines(spark, f"{out}/{name}")) for name in YEARLY_STATISTICS))
    return read_year_values(written).groupBy("year").agg(
        *(F.max(F.when(F.col("source") == name, F.col("number"))).alias(name) for name in YEARLY_STATISTICS))


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_WEATHER = r"""
    SELECT path, "offset", value,
           substr(value, 5, 11) AS station,
           substr(value, 16, 4) AS year,
           substr(value, 16, 12) AS observed,
           CASE WHEN substr(value, 88, 1) = '-' THEN -CAST(substr(value, 89, 4) AS INTEGER)
                ELSE CAST(substr(value, 89, 4) AS INTEGER) END AS temperature,
           CASE WHEN length(value) > 92 THEN substr(value, 93, 1) END AS quality
    FROM (SELECT DISTINCT path, "offset", value FROM weather_lines)
    WHERE length(value) >= 92 AND regexp_full_match(substr(value, 89, 4), '[0-9]{4}')
"""

_PRESENT = f"SELECT * FROM ({_WEATHER}) WHERE abs(temperature) <> 9999"
_QUALITY = f"""SELECT * FROM ({_WEATHER})
    WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')"""

WEATHER_RECORDS_SQL = f'SELECT path, "offset", year, temperature, quality FROM ({_WEATHER})'

SKIPPED_WEATHER_LINES_SQL = r"""
SELECT path, "offset", value FROM (SELECT DISTINCT path, "offset", value FROM weather_lines)
WHERE NOT (length(value) >= 92 AND regexp_full_match(substr(value, 89, 4), '[0-9]{4}'))
"""

YEARLY_MAX_TEMPERATURE_SQL = f"""
SELECT year, max(temperature) AS max_temperature FROM ({_PRESENT}) GROUP BY year
"""

YEARLY_MEAN_TEMPERATURE_SQL = f"""
SELECT year, CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS INTEGER) AS avg_temperature
FROM ({_PRESENT}) GROUP BY year
"""

YEARLY_QUALITY_MEAN_TEMPERATURE_SQL = f"""
SELECT year, CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS INTEGER) AS avg_temperature
FROM ({_QUALITY}) GROUP BY year
"""

TOP_FIVE_TEMPERATURES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature DESC) AS INTEGER) AS rank, temperature
FROM ({_PRESENT}) QUALIFY rank <= 5
"""

TOP_FIVE_TEMPERATURES_PADDED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY temperature DESC) AS INTEGER) AS rank, temperature
FROM (SELECT temperature FROM ({_PRESENT})
      UNION ALL SELECT 0 FROM range(5)) QUALIFY rank <= 5
"""

TOP_TEMPERATURES_PER_YEAR_SQL = f"""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY temperature DESC) AS INTEGER) AS rank,
       temperature
FROM ({_PRESENT}) QUALIFY rank <= 5
"""

STATION_YEARLY_MAX_TEMPERATURE_SQL = f"""
SELECT station, year, max(temperature) AS max_temperature FROM ({_PRESENT}) GROUP BY station, year
"""

WEATHER_QUALITY_SUMMARY_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS usable,
       CAST(count(*) FILTER (WHERE abs(temperature) <> 9999) AS BIGINT) AS present,
       CAST(count(*) FILTER (WHERE temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9')) AS BIGINT)
           AS quality_kept
FROM ({_WEATHER}) GROUP BY year
"""

DUPLICATE_WEATHER_REPORTS_SQL = f"""
SELECT station, observed, CAST(count(*) AS BIGINT) AS lines FROM ({_WEATHER})
GROUP BY station, observed HAVING count(*) >= 2
"""

LATE_WEATHER_LINES_SQL = f"""
SELECT path, "offset", year, file_year FROM (
    SELECT *, regexp_extract(path, '(^|/)ncdc/([^/]+)/', 2) AS file_year FROM ({_WEATHER}))
WHERE year <> file_year
"""

STATION_YEARLY_MEAN_TEMPERATURE_SQL = f"""
SELECT station, year, CAST(CAST(sum(temperature) AS BIGINT) // count(*) AS INTEGER) AS avg_temperature
FROM ({_PRESENT}) GROUP BY station, year
"""

STATION_MONTHLY_ANOMALIES_SQL = f"""
SELECT *, mean_temperature - normal_temperature AS anomaly FROM (
    SELECT station, year, month, CAST(total // n AS INTEGER) AS mean_temperature,
           CAST(CAST(sum(total) OVER w AS BIGINT) // CAST(sum(n) OVER w AS BIGINT) AS INTEGER) AS normal_temperature
    FROM (SELECT station, year, substr(value, 20, 2) AS month, CAST(sum(temperature) AS BIGINT) AS total, count(*) AS n
          FROM ({_PRESENT}) GROUP BY 1, 2, 3)
    WINDOW w AS (PARTITION BY station, month))
"""

YEARLY_TEMPERATURE_REPORT_SQL = f"""
SELECT year, max_temperature, m.avg_temperature, q.avg_temperature AS avg_quality_temperature
FROM ({YEARLY_MAX_TEMPERATURE_SQL}) JOIN ({YEARLY_MEAN_TEMPERATURE_SQL}) m USING (year)
FULL JOIN ({YEARLY_QUALITY_MEAN_TEMPERATURE_SQL}) q USING (year)
"""

_TIMED = f"""
    SELECT *, try_strptime(observed, '%Y%m%d%H%M') AS t FROM ({_WEATHER}) WHERE regexp_full_match(observed, '[0-9]{{12}}')
"""

MISSING_TEMPERATURE_FILL_SQL = f"""
SELECT m.path, m."offset", m.station, m.observed, p.observed AS source_observed, p.temperature AS filled_temperature
FROM ({_TIMED}) m LEFT JOIN ({_TIMED}) p
  ON abs(p.temperature) <> 9999 AND p.station = m.station AND p.t BETWEEN m.t - INTERVAL 3 HOURS AND m.t
WHERE abs(m.temperature) = 9999 AND m.t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.path, m."offset" ORDER BY p.t DESC, p.path, p."offset") = 1
"""

STATION_TEMPERATURE_TREND_SQL = f"""
SELECT station, count(*) AS years, regr_slope(mean, CAST(year AS DOUBLE)) AS trend
FROM (SELECT station, year, avg(temperature) AS mean FROM ({_PRESENT}) WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY 1, 2)
GROUP BY station HAVING count(*) >= 2
"""
