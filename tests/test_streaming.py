"""Streams resumed from their checkpoint give the batch result, with no double counting."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import as_bag
from tests.lines import line_df, line_rows
from textmill.operators import logs as log_ops
from textmill.operators.coverage import line_runs, merge_runs, not_covered
from textmill.plans import logs, numbers, recommend, text, weather
from textmill.sources.lines import LINE_SCHEMA
from textmill.streaming import io, jobs


def _number_total(spark, data):
    from textmill.operators import numbers as ops
    from textmill.sources.lines import line_table

    return ops.sum_numbers(line_table(spark, data, "number_lines"))


def _yearly_mean(spark, data):
    from textmill.operators import weather as ops

    return ops.truncated_mean(weather._present_once(spark, data))


def _yearly_max(spark, data):
    from textmill.operators import weather as ops

    return ops.max_temperature(ops.present_readings(weather.records(spark, data)))


def append_file(spark, folder, table, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def two_runs(spark, scratch, table, first, second, stream_job, batch_job):
    data, work = f"{scratch}/data", f"{scratch}/work"
    append_file(spark, data, table, first)
    stream_job(spark, data, work).collect()
    append_file(spark, data, table, second)
    resumed = stream_job(spark, data, work).collect()
    again = stream_job(spark, data, work).collect()  # nothing new: unchanged
    expected = batch_job(spark, data).collect()
    assert as_bag(resumed) == as_bag(expected) == as_bag(again)
    return resumed


def test_word_count_stream_resumes(spark, scratch):
    a = line_rows(["red fox", "red"], "corpus/t0/a.txt")
    b = line_rows(["fox fox", "blue"], "corpus/t0/b.txt")
    got = two_runs(spark, scratch, "text_lines", a, b, jobs.word_count_stream, text.word_count)
    assert sorted(tuple(r) for r in got) == [("blue", 1), ("fox", 3), ("red", 2)]


def test_number_total_stream_quarantines_and_resumes(spark, scratch):
    a = line_rows(["1 2", "3 x"], "numbers/n0.txt")
    b = line_rows(["-10", ""], "numbers/n1.txt")
    got = two_runs(spark, scratch, "number_lines", a, b, jobs.number_total_stream, _number_total)
    assert [r.total for r in got] == [-7]
    assert [r.value for r in spark.read.parquet(f"{scratch}/work/quarantine").collect()] == ["3 x"]


def test_later_runs_read_the_kept_result_and_newer_batches_only(spark, scratch):
    data, work = f"{scratch}/data", f"{scratch}/work"
    for i, words in enumerate(["red fox", "fox", "blue fox"]):
        append_file(spark, data, "text_lines", line_rows([words], f"corpus/t0/{i}.txt"))
        got = jobs.word_count_stream(spark, data, work)
        if i == 1:  # a made-up row, seen only by a run that reads old changes again
            spark.createDataFrame([("lost", 9)], "word string, n bigint").write.mode("overwrite").parquet(f"{work}/counts/batch_id=0")
    assert sorted(tuple(r) for r in got.collect()) == [("blue", 1), ("fox", 3), ("red", 1)]


def test_a_busy_client_is_cut_into_sessions_by_several_tasks(spark):
    views = spark.range(40_000).selectExpr("concat('10.0.0.', id % 1) as ip", "timestampadd(SECOND, id * 5, timestamp_ntz'2026-05-01 00:00:00') as ts")
    plan = log_ops.session_spans(views)._jdf.queryExecution().executedPlan().toString()
    assert "chunk" in re.findall(r"hashpartitioning\([^)]*", plan)[-1]  # the first shuffle is the lowest in the plan
    assert [(r.start % 86400, r.end - r.start, r.n) for r in log_ops.session_spans(views).collect()] == [(0, 199_995, 40_000)]


def test_overlapping_spans_merge(spark):
    spans = [("a", 0, 9000, 7), ("a", 100, 200, 2), ("a", 10_800, 10_900, 1), ("a", 12_701, 12_701, 1), ("b", 0, 0, 1)]
    merged = log_ops.merge_spans(spark.createDataFrame(spans, "ip string, start bigint, end bigint, n bigint"), 1800)
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 0, 10_900, 10), ("a", 12_701, 12_701, 1), ("b", 0, 0, 1)]


def weather_line(year, signed, quality="1"):
    return "0" * 15 + year + "0" * 68 + signed + quality


def test_weather_streams_count_replays_once(spark, scratch):
    a = line_rows([weather_line("2001", "+0010"), weather_line("2001", "-0020")], "ncdc/2001/s-2001")
    replay = a[1:]  # the second line delivered again in a later file
    b = replay + line_rows([weather_line("2002", "+0100")], "ncdc/2002/s-2002")
    got = two_runs(spark, scratch, "weather_lines", a, b, jobs.yearly_mean_temperature_stream,
                   _yearly_mean)
    assert sorted(tuple(r) for r in got) == [("2001", -5), ("2002", 100)]


def test_weather_max_stream(spark, scratch):
    a = line_rows([weather_line("2001", "+0010")], "ncdc/2001/s-2001")
    b = line_rows([weather_line("2001", "+0030"), weather_line("2003", "-0005")], "ncdc/2001/t-2001")
    two_runs(spark, scratch, "weather_lines", a, b, jobs.yearly_max_temperature_stream, _yearly_max)


def log_line(ip, t, target="/forum.php"):
    return f'{ip} - - [{t} +0800] "GET {target} HTTP/1.1" 200 5'


def test_log_streams_resume_with_late_and_replayed_lines(spark, scratch):
    a = line_rows([
        log_line("10.0.0.1", "01/May/2026:10:00:00"),
        log_line("10.0.0.1", "01/May/2026:10:50:00"),
        log_line("10.0.0.2", "01/May/2026:11:00:00", "/static/x.png"),
        "not a log line",
    ], "logs/web00/access_2026_05_01.log")
    # A replayed line and a late line that bridges the two sessions of 10.0.0.1.
    b = a[:1] + line_rows([log_line("10.0.0.1", "01/May/2026:10:25:00")], "logs/web01/access_2026_05_01.log")
    data, work = f"{scratch}/data", f"{scratch}/work"
    append_file(spark, data, "access_lines", a)
    for job in (jobs.access_log_cleaning_stream, jobs.ip_sessions_stream, jobs.hourly_page_views_stream):
        job(spark, data, f"{work}/{job.__name__}").collect()
    append_file(spark, data, "access_lines", b)
    cleaned = jobs.access_log_cleaning_stream(spark, data, f"{work}/access_log_cleaning_stream").collect()
    assert as_bag(cleaned) == as_bag(logs.page_views(spark, data).drop("ts").collect())
    sessions = jobs.ip_sessions_stream(spark, data, f"{work}/ip_sessions_stream").collect()
    assert as_bag(sessions) == as_bag(logs.ip_sessions(spark, data).collect())
    assert [r.page_views for r in sessions] == [3]
    hourly = jobs.hourly_page_views_stream(spark, data, f"{work}/hourly_page_views_stream").collect()
    assert sorted((r.window_start.hour, r.page_views) for r in hourly) == [(10, 3)]
    quarantine = spark.read.parquet(f"{work}/access_log_cleaning_stream/quarantine").collect()
    assert [r.value for r in quarantine] == ["not a log line"]


def test_total_may_leave_64_bits_between_batches(spark, scratch):
    a = line_rows(["9223372036854775807 1"], "numbers/n0.txt")
    data, work = f"{scratch}/data", f"{scratch}/work"
    append_file(spark, data, "number_lines", a)
    with pytest.raises(Exception, match="OVERFLOW|overflow"):
        jobs.number_total_stream(spark, data, work).collect()
    append_file(spark, data, "number_lines", line_rows(["-1"], "numbers/n1.txt"))
    assert [r.total for r in jobs.number_total_stream(spark, data, work).collect()] == [9223372036854775807]


def test_runs_of_lines_grow_with_gaps_only(spark):
    rng = random.Random(5)
    rows = line_rows(["é" * rng.randint(0, 9) for _ in range(500)])
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert [(r.first, r.last, r.next) for r in line_runs(lines, 64).collect()] == [(0, rows[-1][1], rows[-1][1] + len(rows[-1][2].encode()) + 1)]
    runs, seen = line_runs(lines.limit(0)), set()
    for block_bytes in (50, 1000, 1 << 20):
        for _ in range(3):  # pieces of the file in any order, some of them again
            begin = rng.randrange(500)
            part = rows[begin : begin + rng.randint(1, 150)]
            new = not_covered(spark.createDataFrame(part + part[:3], LINE_SCHEMA), runs, block_bytes).collect()
            assert {r.offset for r in new} == {r[1] for r in part} - seen
            seen |= {r[1] for r in part}
            runs = spark.createDataFrame(merge_runs(runs.unionByName(line_runs(spark.createDataFrame(part, LINE_SCHEMA), block_bytes))).collect(), runs.schema)
    offsets = [r[1] for r in rows]
    gaps = sum(x in seen and (i == 0 or offsets[i - 1] not in seen) for i, x in enumerate(offsets))
    assert runs.count() == gaps


def test_a_line_after_replaced_bytes_is_new(spark):
    # U+FFFD has three bytes but stands for one in this made-up file, so offsets are closer than they seem.
    lines = spark.createDataFrame([("f", 0, "a\ufffd"), ("f", 3, ""), ("f", 4, "b")], LINE_SCHEMA)
    runs = line_runs(lines.where("offset = 0"))
    assert sorted(r.offset for r in not_covered(lines, runs).collect()) == [3, 4]
    assert not_covered(lines, merge_runs(runs.unionByName(line_runs(lines)))).count() == 0


def test_replays_leave_little_behind(spark, scratch):
    data, work = f"{scratch}/data", f"{scratch}/work"
    rows = line_rows([log_line("10.0.0.1", f"01/May/2026:10:{i // 60:02}:{i % 60:02}") for i in range(900)], "logs/web00/a.log")
    for part in (rows[:300], rows[100:600], rows[:600], rows[600:]):
        append_file(spark, data, "access_lines", part)
        views = jobs.hourly_page_views_stream(spark, data, work)
    assert [r.page_views for r in views.collect()] == [900]
    assert spark.read.parquet(f"{work}/seen/batch_id=3").count() == 1


def test_cooccurrence_follows_arriving_ratings(spark, scratch):
    rng = random.Random(6)
    rows = line_rows(["user,item,rating", *(f"{rng.randint(1, 12)},{rng.randint(1, 9)},{rng.randint(1, 10) / 2}" for _ in range(400))], "recommend/u00.csv")
    data, work = f"{scratch}/data", f"{scratch}/work"
    for part in (rows[:150], rows[100:300], rows[:50] + rows[300:]):
        append_file(spark, data, "rating_lines", part)
        got = jobs.item_cooccurrence_stream(spark, data, work).collect()
        assert as_bag(got) == as_bag(recommend.item_cooccurrence(spark, data).collect())
    assert [r.value for r in spark.read.parquet(f"{work}/quarantine").collect()] == ["user,item,rating"]


def test_many_changes_are_added_up_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(io, "ROWS_PER_TASK", 100)
    for batch in range(2):
        spark.range(1000).selectExpr("id AS k", "id * 2 AS n").write.parquet(f"{scratch}/log/batch_id={batch}")
    sums = io.added_up(spark, f"{scratch}/log", "k bigint", "n bigint")
    assert sorted(tuple(r) for r in sums.collect()) == [(k, 4 * k) for k in range(1000)]
    assert sums.select(F.input_file_name()).distinct().count() == 21


def test_a_batch_stopped_before_its_end_is_repeated(spark, scratch):
    data, work = f"{scratch}/data", f"{scratch}/work"
    append_file(spark, data, "rating_lines", line_rows(["1,1,5", "1,2,5"], "recommend/u0.csv"))
    fail = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped on purpose"))
    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(jobs.rating_ops, "added_cooccurrence", fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            jobs.item_cooccurrence_stream(spark, data, work)
    append_file(spark, data, "rating_lines", line_rows(["1,1,5", "1,2,5", "1,1,4"], "recommend/u0.csv"))
    got = {(r.item_id, r.other_item_id): r.n for r in jobs.item_cooccurrence_stream(spark, data, work).collect()}
    assert got == {(1, 1): 4, (1, 2): 2, (2, 1): 2, (2, 2): 1}


def test_sessions_close_once_and_late_views_are_set_aside(spark, scratch):
    rng = random.Random(7)
    data, work = f"{scratch}/data", f"{scratch}/work"
    stamp = lambda t: f"01/May/2026:{t // 3600:02}:{t % 3600 // 60:02}:{t % 60:02}"
    rows, seen, latest, late = [], [], None, set()
    for batch, hour in enumerate((0, 5, 3, 12)):
        own = [(f"10.0.0.{rng.randint(1, 4)}", hour * 3600 + rng.randint(0, 4 * 3600)) for _ in range(40)]
        part = line_rows([log_line(ip, stamp(t)) for ip, t in own], f"logs/web0{batch}/a.log")
        late |= {(path, offset) for (path, offset, _), (_, t) in zip(part, own) if latest is not None and t < latest - 3600}
        latest = max(t for _, t in own + [("", latest or 0)])
        append_file(spark, data, "access_lines", part + rows[:5])
        rows += part
        closed = [tuple(r) for r in jobs.closed_sessions_stream(spark, data, work, delay_seconds=3600).collect()]
        assert set(seen) <= set(closed)
        seen = closed
    on_time = spark.createDataFrame([r for r in rows if r[:2] not in late], LINE_SCHEMA)
    expected = log_ops.sessions(log_ops.clean_access_log(log_ops.access_log_records(on_time))).collect()
    over = [tuple(r) for r in expected if r.session_end.hour * 3600 + r.session_end.minute * 60 + r.session_end.second + 1800 < latest - 3600]
    assert sorted(closed) == sorted(over) and len(over) > 3
    assert {(r.path, r.offset) for r in spark.read.parquet(f"{work}/late").collect()} == late != set()
