"""Exact totals, session time zones, refused targets and narrow shuffles."""

from __future__ import annotations

import re

import pytest

from tests.lines import line_df
from textmill.operators import logs, numbers, recommend
from textmill.plans import logs as log_jobs
from textmill.plans import recommend as recommend_jobs
from textmill.sources.sinks import commit_table

LARGEST = 2**63 - 1


@pytest.mark.parametrize("total", [numbers.sum_numbers, numbers.sum_by_line, numbers.sum_by_frequency])
@pytest.mark.parametrize("order", [[f"{LARGEST} 1", "-1"], ["-1", f"1 {LARGEST}"], [f"{LARGEST}", "1", "-1"]])
def test_only_the_total_has_to_fit(spark, total, order):
    assert [r.total for r in total(line_df(spark, order)).collect()] == [LARGEST]
    with pytest.raises(Exception, match="(?i)overflow|out of range"):
        total(line_df(spark, [*order, "2"])).collect()


def test_infinite_ratings_are_rejected(spark):
    lines = line_df(spark, ["1,2," + "9" * 400, "1,2,4.5"])  # a made-up rating beyond any double
    assert [r.rating for r in recommend.rating_records(lines).collect()] == [4.5]
    assert recommend.rejected_rating_lines(lines).count() == 1


# Made-up requests; 02:30 on 8 March 2026 does not exist in New York.
REQUEST = '10.0.0.1 - - [08/Mar/2026:02:30:00 +0800] "GET /forum.php HTTP/1.1" 200 {}'


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_written_times_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        records = logs.access_log_records(line_df(spark, [REQUEST.format(7)]))
        views = logs.clean_access_log(records)
        assert [r.time for r in views.collect()] == ["20260308023000"]
        assert [str(r[0]) for r in logs.hourly_page_views(views).select("window_start").selectExpr("string(window_start)").collect()] == ["2026-03-08 02:00:00"]
        assert [r.date for r in logs.status_counts_by_day(records).collect()] == ["20260308"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_byte_counts_beyond_64_bits_fail(spark):
    served = lambda *sizes: logs.bytes_served_by_ip(logs.access_log_records(line_df(spark, [REQUEST.format(x) for x in sizes])))
    assert [r.total_bytes for r in served("5", "-", "7").collect()] == [12]
    with pytest.raises(Exception, match="(?i)overflow|out of range"):
        served("9" * 20).collect()


def test_an_existing_target_is_refused(spark, scratch):
    commit_table(spark.range(2), f"{scratch}/t")
    with pytest.raises(FileExistsError):
        commit_table(spark.range(3), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


@pytest.mark.parametrize("job", ["daily_page_views", "daily_bounce_ips", "status_counts_by_day", "ip_sessions", "late_log_lines", "top_client_ips"])
def test_long_texts_do_not_cross_the_shuffle(spark, data_root, job):
    plan = getattr(log_jobs, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert keys and not any(re.search(r"\b(request|url|value)#", k) for k in keys)


@pytest.mark.parametrize("job, columns", [("top_urls", {"url"}), ("access_log_export", {"ip", "time", "url"}), ("page_transitions", {"ip", "ts", "url"})])
def test_only_needed_columns_are_compared_for_repeats(spark, data_root, job, columns):
    repeats = getattr(log_jobs, {"access_log_export": "page_views"}.get(job, job))
    frame = repeats(spark, f"{data_root}/sf0.001", *(sorted(columns) if job == "access_log_export" else ()))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    first_shuffle = re.findall(r"hashpartitioning\(([^)]*)\)", plan)[-1]  # the lowest in the plan
    assert set(re.findall(r"(\w+)#", first_shuffle)) == {"path", "offset"} | columns


def test_recommender_texts_and_whole_matrix(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    matrix = recommend_jobs.item_cooccurrence(spark, data, f"{scratch}/c")
    text = {r.value for r in spark.read.text(f"{scratch}/c/text").collect()}
    assert text == {f"{r.item_id}:{r.other_item_id}\t{r.n}" for r in matrix.collect()}
    vectors = recommend_jobs.user_vectors(spark, data, f"{scratch}/v")
    text = {r.value for r in spark.read.text(f"{scratch}/v/text").collect()}
    assert text == {f"{r.user_id}\t" + ",".join(f"{x.item_id}:{x.rating}" for x in r["items"]) for r in vectors.collect()}
    recommend_jobs.item_recommendation(spark, data, f"{scratch}/r")
    kept = spark.read.parquet(f"{scratch}/r/cooccurrence")
    assert sorted(kept.collect()) == sorted(matrix.collect())


def test_hourly_status_stream_equals_the_daily_counts(spark, data_root):
    from textmill.streaming.jobs import hourly_status_counts_stream

    data = f"{data_root}/sf0.001"
    hourly = hourly_status_counts_stream(spark, data).selectExpr("date_format(window_start, 'yyyyMMdd') date", "status", "requests")
    daily = log_jobs.status_counts_by_day(spark, data)
    assert sorted(hourly.groupBy("date", "status").sum("requests").collect()) == sorted(daily.select("date", "status", "requests").collect())
