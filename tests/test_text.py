from __future__ import annotations

from pyspark.sql import functions as F

from tests.lines import line_df, line_rows, write_table
from textmill.operators import text as ops
from textmill.plans import text as jobs


def test_word_count_keeps_case_punctuation_and_vertical_tab(spark):
    lines = line_df(spark, ["red fox  red", "\tRed fox,", "", "a\x0bb red"])
    got = sorted(tuple(r) for r in ops.word_count(lines).collect())
    assert got == [("Red", 1), ("a\x0bb", 1), ("fox", 1), ("fox,", 1), ("red", 3)]


def test_separators_are_exactly_five_characters(spark):
    lines = line_df(spark, ["a\fb\rc\nd e f g"])
    got = sorted(r.word for r in ops.word_count(lines).collect())
    assert got == ["a", "b", "c", "d", "e f g"]


def test_composed_and_decomposed_accents_differ(spark):
    lines = line_df(spark, ["café café café"])
    got = dict(tuple(r) for r in ops.word_count(lines).collect())
    assert got == {"café": 2, "café": 1}


def test_counts_add_up_to_token_total(spark):
    lines = line_df(spark, ["a b c", "a  a", "", "   ", "b\tc"])
    counts = ops.word_count(lines)
    assert counts.agg(F.sum("n")).first()[0] == 7


def test_positions_of_tokens(spark):
    lines = line_df(spark, ["  x y", "", "z"])
    got = [tuple(r) for r in ops.tokenize(lines).orderBy("offset", "position").collect()]
    assert got == [("f/a.txt", 0, 1, "x"), ("f/a.txt", 0, 2, "y"), ("f/a.txt", 7, 1, "z")]


def test_top_words_ties_by_bytes(spark):
    lines = line_df(spark, ["b a c", "b a", "é Z"])
    got = [tuple(r) for r in ops.top_words(ops.word_count(lines), 3).collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "Z", 1)]


def test_word_count_job_writes_sorted_text(spark, scratch):
    data = write_table(spark, f"{scratch}/data", "text_lines", line_rows(["b a", "é a", "Z"]))
    out = f"{scratch}/out"
    jobs.word_count(spark, data, out)
    text = spark.read.text(f"{out}/text").collect()
    assert [r.value for r in text] == ["Z\t1", "a\t2", "b\t1", "é\t1"]


def test_export_numbers_lines_in_byte_order(spark, scratch):
    data = write_table(spark, f"{scratch}/data", "text_lines", line_rows(["b a", "é a", "Z"]))
    got = [tuple(r) for r in jobs.word_count_export(spark, data).orderBy("line_no").collect()]
    assert got == [(1, "Z\t1"), (2, "a\t2"), (3, "b\t1"), (4, "é\t1")]


def test_distinct_words_estimate_within_two_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    exact = jobs.word_count(spark, data).count()
    est = jobs.distinct_words_approx(spark, data).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_frequent_words_meet_their_bounds(spark, data_root):
    data = f"{data_root}/sf0.01"
    counts = {r.word: r.n for r in jobs.word_count(spark, data).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_approx for r in jobs.frequent_words_approx(spark, data).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert word in got
        if n < 0.0009 * total:
            assert word not in got
    for word, approx in got.items():
        assert abs(approx - counts[word]) <= 0.0001 * total


def test_frequent_words_summary_is_bounded_on_skewed_tokens(spark):
    # Many distinct rare words and one very common word, spread over several tasks.
    words = [f"w{i}" for i in range(30000)] + ["hot"] * 5000
    lines = spark.createDataFrame([(w,) for w in words], "value string").repartition(4)
    got = {r.word: r.n_approx for r in ops.frequent_words_approx(ops.word_summaries(lines), 0.001, 0.0001).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 5000) <= 0.0001 * len(words)


def test_flat_map_matches_built_in_tokens(spark, data_root):
    from textmill.plans import custom

    data = f"{data_root}/sf0.001"
    a = sorted(tuple(r) for r in custom.flat_map_udf(spark, data).collect())
    b = sorted(tuple(r) for r in jobs.word_tokens(spark, data).collect())
    assert a == b


def test_tfidf_weights(spark):
    import math

    rows = [("a", 0, "x x y"), ("b", 0, "x"), ("c", 0, " ")]  # the blank file does not count
    counts = ops.word_count_by_file(spark.createDataFrame(rows, "path string, offset bigint, value string"))
    got = sorted(tuple(r) for r in ops.word_tfidf(counts).collect())
    assert got == [("a", "x", 2, 2, 0.0), ("a", "y", 1, 1, math.log(2)), ("b", "x", 1, 2, 0.0)]
