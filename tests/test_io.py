"""Readers, writers, error modes and plan shapes."""

from __future__ import annotations

import pytest

from tests.lines import line_df, line_rows, write_table
from textmill.operators import logs, numbers, ordering, recommend
from textmill.plans import recommend as rec_jobs
from textmill.plans import text as text_jobs
from textmill.plans import weather as weather_jobs
from textmill.sources import key_values
from textmill.sources.lines import read_text_lines, tag_source, union_inputs
from textmill.sources.sinks import write_delimited


def test_text_files_in_order_with_sources(spark, scratch):
    folder = f"{scratch}/in/corpus"
    import os

    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", newline="") as f:
        f.write("﻿first\r\nsecond\rthird\n\nlast")
    lines = read_text_lines(spark, folder)
    got = [r.value for r in lines.orderBy("path", "line_order").collect()]
    assert got[1:] == ["second", "third", "", "last"] and got[0].endswith("first")
    assert {r.source for r in tag_source(lines).collect()} == {"corpus"}
    assert union_inputs(lines, lines).count() == 2 * lines.count()


def test_delimited_writer_fails_on_existing_path(spark, scratch):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    write_delimited(df, f"{scratch}/out", ["k", "v"], order_by=["k"])
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["1\ta", "2\tb"]
    with pytest.raises(Exception):
        write_delimited(df, f"{scratch}/out", ["k", "v"])


def test_recommender_text_round_trips(spark, scratch):
    rows = line_rows(["1,10,5.0", "1,20,3.5", "2,10,2.0"], "recommend/u00.csv") + line_rows(
        ["1,30,4.0"], "recommend/score-00.csv"
    )
    recs = recommend.rating_records(spark.createDataFrame(rows, "path string, offset bigint, value string"))
    vectors = recommend.user_vectors(recs)
    recommend.user_vector_lines(vectors).select("value").write.text(f"{scratch}/vectors")
    back = key_values.read_user_vectors(spark, f"{scratch}/vectors")
    assert sorted(map(str, back.collect())) == sorted(map(str, vectors.collect()))
    cooc = recommend.cooccurrence(recs)
    recommend.cooccurrence_lines(cooc).write.text(f"{scratch}/cooc")
    assert sorted(key_values.read_cooccurrence(spark, f"{scratch}/cooc").collect()) == sorted(cooc.collect())
    data = write_table(spark, f"{scratch}/data", "rating_lines", rows)
    scores = rec_jobs.run_recommender(spark, data, f"{scratch}/work")
    back = key_values.read_scores(spark, f"{scratch}/work/scores_text")
    assert sorted(back.collect()) == sorted(scores.collect())


@pytest.mark.parametrize(
    "parse, line",
    [
        (numbers.valid_numbers, "1 2.5"),
        (logs.access_log_records, "not a log line"),
        (recommend.rating_records, "user_id,item_id,rating"),
        (ordering.int_pairs, "1 x"),
    ],
)
def test_fail_mode_stops_at_a_malformed_line(spark, parse, line):
    lines = line_df(spark, [line])
    assert parse(lines).count() == 0
    with pytest.raises(Exception, match="malformed"):
        parse(lines, on_error="fail").collect()


def plan_of(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_plan_shapes(spark, data_root):
    data = f"{data_root}/sf0.001"
    top = weather_jobs.top_five_temperatures_padded(spark, data)
    assert "TakeOrderedAndProject" in top._jdf.queryExecution().executedPlan().toString()
    per_year = weather_jobs.top_temperatures_per_year(spark, data)
    assert "WindowGroupLimit" in per_year._jdf.queryExecution().executedPlan().toString()
    counts = text_jobs.word_count_by_file(spark, data)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "HashAggregate" in plan


@pytest.mark.parametrize(
    "job",
    [text_jobs.word_count_by_file, weather_jobs.yearly_median_temperature_approx, rec_jobs.recommendation_scores_all_users],
)
def test_built_in_jobs_run_no_python(spark, data_root, job):
    plan = plan_of(job(spark, f"{data_root}/sf0.001"))
    for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan
