"""Jobs over the free-text lines (table ``text_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import text as ops
from textmill.operators.positions import with_position
from textmill.session import new_run_dir
from textmill.sources.lines import line_table
from textmill.sources.sinks import commit_table, write_text_lines

TABLE = "text_lines"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, TABLE)


def word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each token and write 'word<TAB>n' lines in byte order of the words.

    The counts are committed once as a table; the text export and the returned DataFrame
    both read that table, so the counting runs once.
    """
    out = out_dir or new_run_dir(spark, "word_count")
    counts = commit_table(ops.word_count(text_lines(spark, data_dir)), f"{out}/counts")
    result = spark.read.parquet(counts)
    write_text_lines(ops.word_count_line(result), f"{out}/text", order_by=["word"])
    return result


def word_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, value): the 'word<TAB>n' lines numbered in byte order of the words."""
    counts = ops.word_count(text_lines(spark, data_dir))
    lines = with_position(ops.word_count_line(counts), ["word"], "line_no")
    return lines.select("line_no", "value")


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, offset, position, token) for every token occurrence."""
    return ops.tokenize(text_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return ops.top_words(ops.word_count(text_lines(spark, data_dir)), n)


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.word_count_by_file(text_lines(spark, data_dir))


def distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    est = ops.distinct_words_approx(text_lines(spark, data_dir))
    return est.select(F.col("distinct_words_approx").cast("bigint"))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent tokens from one pass over the text, whose small summaries are kept as a table."""
    summaries = ops.word_summaries(text_lines(spark, data_dir))
    kept = commit_table(summaries, f"{new_run_dir(spark, 'frequent_words')}/summaries")
    return ops.frequent_words_approx(spark.read.parquet(kept))


def word_tfidf_by_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How characteristic each word is of each file; the counts per file are kept as a table."""
    out = out_dir or new_run_dir(spark, "word_tfidf_by_file")
    counts = commit_table(ops.word_count_by_file(text_lines(spark, data_dir)), f"{out}/counts")
    return ops.word_tfidf(spark.read.parquet(counts))


def word_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Index of the lines that hold each word, kept as ``<out_dir>/index``.

    The table is sorted by word over all its files, so a filter on ``word`` reads the few parts whose
    smallest and greatest word enclose it.
    """
    out = out_dir or new_run_dir(spark, "word_index")
    return spark.read.parquet(commit_table(ops.word_index(text_lines(spark, data_dir)).orderBy("word", "path"), f"{out}/index"))


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_TEXT_TOKENS = r"""
    SELECT path, "offset", regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks
    FROM (SELECT DISTINCT path, "offset", value FROM text_lines)
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest(toks) AS word FROM ({_TEXT_TOKENS}))
GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"""
SELECT path, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT path, unnest(toks) AS word FROM ({_TEXT_TOKENS}))
GROUP BY path, word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL})
QUALIFY rank <= 100
"""

WORD_COUNT_EXPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS line_no,
       word || chr(9) || CAST(n AS VARCHAR) AS value
FROM ({WORD_COUNT_SQL})
"""

WORD_TOKENS_SQL = f"""
SELECT path, "offset", CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token
FROM ({_TEXT_TOKENS})
"""

WORD_TFIDF_BY_FILE_SQL = f"""
SELECT path, word, n, files, n * ln((SELECT count(DISTINCT path) FROM ({WORD_COUNT_BY_FILE_SQL})) / files) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM ({WORD_COUNT_BY_FILE_SQL}))
"""

WORD_INDEX_SQL = f"""
SELECT word, path, list("offset" ORDER BY "offset") AS offsets
FROM (SELECT DISTINCT path, "offset", unnest(toks) AS word FROM ({_TEXT_TOKENS})) GROUP BY word, path
"""
