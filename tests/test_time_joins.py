"""Filled temperatures, open sessions, totals and sketches against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tests.compare import duckdb_rows
from tests.lines import line_df, line_rows
from textmill.operators import logs, weather
from textmill.plans import logs as log_jobs


def reading(station, observed, signed):
    return f"0000{station:>011}{observed}" + "0" * 60 + signed + "1"


def test_missing_temperatures_take_the_last_reading_of_three_hours(spark):
    rng = random.Random(1)
    start = dt.datetime(2001, 2, 27)
    lines = []
    for _ in range(900):
        at = start + dt.timedelta(minutes=10 * rng.randint(0, 1500))
        lines.append((rng.randint(1, 4), at, rng.choice(["+9999", "-9999", f"+{rng.randint(0, 400):04}", f"-{rng.randint(1, 400):04}"])))
    rows = line_rows([reading(s, f"{t:%Y%m%d%H%M}", x) for s, t, x in lines] + [reading(1, x, "+9999") for x in ("200102300000", "200101012400", "2001010100 0")])
    present = [(s, t, offset, int(x)) for (s, t, x), (_, offset, _) in zip(lines, rows) if abs(int(x)) != 9999]
    expected = {}
    for (s, t, x), (_, offset, _) in zip(lines, rows):
        if abs(int(x)) == 9999:
            near = [(u, -at, value) for own, u, at, value in present if own == s and t - dt.timedelta(hours=3) <= u <= t]
            best = max(near, default=None)
            expected[offset] = (f"{best[0]:%Y%m%d%H%M}", best[2]) if best else (None, None)
    df = spark.createDataFrame(rows + rows[:50], "path string, offset bigint, value string")
    got = weather.filled_temperatures(df).collect()
    assert {r.offset: (r.source_observed, r.filled_temperature) for r in got} == expected and len(got) == len(expected)
    assert None in {x for x, _ in expected.values()} and len({x for x, _ in expected.values()}) > 50


def test_peak_sessions_count_every_second(spark):
    rng = random.Random(2)
    spans = [(f"10.0.0.{i}", s := rng.randint(0, 30_000), s + rng.choice([0, 1, 900, 9000]), 1) for i in range(80)]
    spans += [("10.1.0.1", 40_000, 50_399, 1), ("10.1.0.2", 50_400, 50_400, 1)]  # one ends where an hour does, one is open for its first second
    open_at = Counter(t for _, s, e, _ in spans for t in range(s, e + 1))
    peaks = defaultdict(int)
    for t, n in open_at.items():
        peaks[t // 3600] = max(peaks[t // 3600], n)
    got = logs.peak_sessions(spark.createDataFrame(spans, "ip string, start bigint, end bigint, n bigint")).collect()
    assert {int((r.hour_start - dt.datetime(1970, 1, 1)).total_seconds()) // 3600: r.peak_sessions for r in got} == dict(peaks)


# Made-up requests.
REQUEST = '10.0.0.{} - - [{:02}/May/2026:10:00:00 +0800] "GET /forum.php HTTP/1.1" {} {}'


def test_totals_of_every_level(spark):
    lines = line_df(spark, [REQUEST.format(1, 1, 200, 5), REQUEST.format(1, 1, 404, "-"), REQUEST.format(2, 2, 200, 7), REQUEST.format(1, 2, 200, 1)])
    rows = {tuple(r) for r in logs.traffic_totals(logs.access_log_records(lines)).collect()}
    assert rows == {
        ("date_status", "20260501", "200", 1, 1, 5), ("date_status", "20260501", "404", 1, 1, 0), ("date_status", "20260502", "200", 2, 2, 8),
        ("date", "20260501", None, 2, 1, 5), ("date", "20260502", None, 2, 2, 8),
        ("status", None, "200", 3, 2, 13), ("status", None, "404", 1, 1, 0), ("all", None, None, 4, 2, 13)}
    assert logs.traffic_totals(logs.access_log_records(lines.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketches_answer_every_range_of_dates(spark, data_root, folder):
    exact = {x[:2]: x[2] for x in duckdb_rows(f"{data_root}/{folder}", log_jobs.EXACT_UNIQUE_IPS_BY_DATE_RANGE_SQL)}
    got = {(r.first_date, r.last_date): r.unique_ips_approx for r in log_jobs.unique_ips_by_date_range(spark, f"{data_root}/{folder}").collect()}
    assert got.keys() == exact.keys() and len(exact) > 1
    assert all(abs(got[x] - n) <= 0.05 * n for x, n in exact.items())
