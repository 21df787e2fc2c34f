"""Free-text operators: tokens, word counts, rankings and bounded-memory summaries."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import tokens
from textmill.operators.positions import rank_rows


def tokenize(lines: DataFrame, col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token of ``col``: the ``keep`` columns, ``position`` (1-based) and ``token``.

    Case, punctuation and Unicode form are kept as written; blank lines give no row.
    """
    keep = keep if keep is not None else ["path", "offset"]
    return lines.select(*keep, F.posexplode(tokens(F.col(col))).alias("position", "token")).select(
        *keep, (F.col("position") + 1).cast("int").alias("position"), "token"
    )


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, n): occurrences of each distinct token.

    Tokens are exploded inside the scan stage and counted with a map-side partial
    aggregate, so only one (word, partial count) row per word and task is shuffled.
    """
    words = lines.select(F.explode(tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_by_file(lines: DataFrame, col: str = "value") -> DataFrame:
    """(path, word, n): occurrences of each token in each source file."""
    words = lines.select("path", F.explode(tokens(F.col(col))).alias("word"))
    return words.groupBy("path", "word").agg(F.count(F.lit(1)).alias("n"))


def word_tfidf(counts: DataFrame) -> DataFrame:
    """(path, word, n, files, weight) from (path, word, n): weight = n x ln(F / files).

    ``files`` is how many files hold the word, F how many hold any. The number of files of a word
    is joined back, so that words of every file are spread over many tasks by Spark's skew handling.
    """
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = counts.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.join(files, "word").select("path", "word", "n", "files", (F.col("n") * F.ln(all_files / F.col("files"))).alias("weight"))


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """(rank, word, n) for the ``n`` most frequent words; ties by word in byte order.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n plus one final merge of
    n rows per task, never a full sort.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(n)
    return rank_rows(top, order).select(F.col("rank").cast("int"), "word", "n")


def word_count_line(counts: DataFrame) -> DataFrame:
    """'word<TAB>n' text for each counted word (plus the word, for ordering)."""
    return counts.select("word", F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))


def distinct_words_approx(lines: DataFrame, col: str = "value", rsd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of the number of distinct tokens.

    ``rsd`` is the relative standard deviation; 0.005 keeps the estimate well within 2%.
    Each task keeps one fixed-size sketch, so memory does not grow with the data.
    """
    words = lines.select(F.explode(tokens(F.col(col))).alias("word"))
    return words.agg(F.approx_count_distinct("word", rsd).alias("distinct_words_approx"))


def _heavy_hitter_summaries(capacity: int):
    """Per-partition Misra-Gries summary of the ``token`` column, ``capacity`` counters.

    Each Arrow batch is counted exactly and merged into the summary; when it holds more than
    ``capacity`` words, the (capacity+1)-th largest count is subtracted from all and the
    non-positive ones dropped. Every subtraction removes at least capacity+1 units, so each
    word is undercounted by at most (partition tokens)/(capacity+1).
    """

    def summarize(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["token"]
            total += len(words)
            summary = summary.add(words.value_counts(), fill_value=0)
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame(
            {
                "word": pd.Series(list(summary.index) + [None], dtype=object),
                "count": pd.Series(list(summary.astype("int64").values) + [0], dtype="int64"),
                "tokens": pd.Series([0] * len(summary) + [total], dtype="int64"),
            }
        )

    return summarize


def word_summaries(lines: DataFrame, col: str = "value", error: float = 0.0001) -> DataFrame:
    """(word, count, tokens): a bounded summary of the tokens of each task, in one pass.

    A row with a null word holds the number of tokens that the task has read. Added up over the
    tasks, a word's count misses less than ``error`` of all tokens.
    """
    words = lines.select(F.explode(tokens(F.col(col))).alias("token"))
    return words.mapInPandas(_heavy_hitter_summaries(math.ceil(1.0 / error)), "word string, count bigint, tokens bigint")


def frequent_words_approx(summaries: DataFrame, support: float = 0.001, error: float = 0.0001) -> DataFrame:
    """(word, n_approx) for every token with at least ``support`` of all occurrences.

    ``summaries`` come from ``word_summaries`` with the same ``error``. They are read twice, so
    callers write them first. A word is reported when its added count reaches
    (support - error) x T, so every word at ``support`` appears and none below
    support - error does.
    """
    total = summaries.agg(F.sum("tokens")).scalar()
    merged = summaries.where("word is not null").groupBy("word").agg(F.sum("count").alias("n_approx"))
    return merged.where(F.col("n_approx") >= F.lit(support - error) * total)


def word_index(lines: DataFrame, col: str = "value") -> DataFrame:
    """(word, path, offsets): where the lines of each file are that hold a word, in order, each once."""
    words = lines.select("path", "offset", F.explode(F.array_distinct(tokens(F.col(col)))).alias("word"))
    return words.groupBy("word", "path").agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
