from __future__ import annotations

import datetime as dt

from tests.lines import line_df
from textmill.operators import logs as ops

# Made-up log lines with documentation addresses.
FIXTURE = [
    '192.0.2.1 - - [30/May/2013:17:38:20 +0800] "GET /forum.php?tid=7 HTTP/1.1" 200 10',
    '192.0.2.2 - - [1/Jun/2013:00:00:05 +0800] "POST /login HTTP/1.1" 302 -',
    '192.0.2.3 - - [30/May/2013:17:38:20 +0800] "GET /static/a.png HTTP/1.1" 200 10',
    '192.0.2.4 - - [30/May/2013:17:38:20 +0800] "GET /database.php HTTP/1.1" 200 10',
    '192.0.2.5 - - [30/May/2013:17:38:20 +0800] "GET / HTTP/1.1" 200 10',
    '192.0.2.6 - - [30/May/2013:17:38:20 +0800] "GET / HTTP/1.0" 200 10',
    '192.0.2.7 - - [30/May/2013:17:38:20 +0800] "POST /static/up HTTP/1.1" 200 10',
    '192.0.2.8 - - [30/May/2013:17:38:20 +0800] "HEAD /x HTTP/1.1" 200 10',
    '192.0.2.9 - - [30/May/2013:17:38:20 +0800] "POST / HTTP/1.1" 200 10',
]

MALFORMED = [
    "",
    '192.0.2.10 - - [30/May/2013:17:38:20 +0000] "GET /a HTTP/1.1" 200 10',
    '192.0.2.11 - alice [30/May/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 10',
    '192.0.2.12 - - [30/May/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 10 "http://r" "agent"',
    '192.0.2.13 - - [32/May/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 10',
    '192.0.2.14 - - [30/June/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200 10',
    '192.0.2.15 - - [30/May/2013:17:38:20 +0800] "GET /a HTTP/1.1" 200',
]


def test_fixture_cleaning(spark):
    records = ops.access_log_records(line_df(spark, FIXTURE))
    got = sorted((r.ip, r.time, r.url) for r in ops.clean_access_log(records).collect())
    assert got == [
        ("192.0.2.1", "20130530173820", "forum.php?tid=7"),
        ("192.0.2.2", "20130601000005", "login"),
        ("192.0.2.6", "20130530173820", " HTTP/1.0"),
        ("192.0.2.7", "20130530173820", "static/up"),
        ("192.0.2.8", "20130530173820", "HEAD /x"),
        ("192.0.2.9", "20130530173820", ""),
    ]


def test_malformed_lines_and_coverage(spark):
    lines = line_df(spark, FIXTURE + MALFORMED + ["﻿" + FIXTURE[0]])
    bad = sorted(r.value for r in ops.malformed_access_lines(lines).collect())
    assert bad == sorted(MALFORMED)
    good = ops.access_log_records(lines).collect()
    assert len(good) + len(bad) == len(FIXTURE) + len(MALFORMED) + 1
    assert {r.ip for r in good} >= {"192.0.2.1"}


def test_quote_inside_target_and_dash_bytes(spark):
    line = '10.0.0.6 - - [02/May/2026:17:50:41 +0800] "GET /f?p=2"><b> HTTP/1.1" 200 -'
    rec = ops.access_log_records(line_df(spark, [line])).first()
    assert rec.request == 'GET /f?p=2"><b> HTTP/1.1' and rec.status == "200" and rec.bytes == "-"
    assert rec.ts == dt.datetime(2026, 5, 2, 17, 50, 41)


def views(spark, rows):
    lines = [f'{ip} - - [{t} +0800] "GET /{u} HTTP/1.1" 200 1' for ip, t, u in rows]
    return ops.clean_access_log(ops.access_log_records(line_df(spark, lines)))


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    rows = [
        ("a", "01/May/2026:10:00:00", "x"),
        ("a", "01/May/2026:10:30:00", "x"),  # exactly 30 minutes: same session
        ("a", "01/May/2026:11:00:01", "x"),  # 30 min 1 s: new session
        ("a", "01/May/2026:23:50:00", "x"),
        ("a", "02/May/2026:00:10:00", "x"),  # crosses midnight and an hour boundary
        ("b", "01/May/2026:10:00:00", "x"),
    ]
    got = sorted(
        (r.ip, r.session_start.strftime("%d %H:%M:%S"), r.session_end.strftime("%d %H:%M:%S"), r.page_views)
        for r in ops.sessions(views(spark, rows), chunk_seconds=600).collect()
    )
    assert got == [
        ("a", "01 10:00:00", "01 10:30:00", 2),
        ("a", "01 11:00:01", "01 11:00:01", 1),
        ("a", "01 23:50:00", "02 00:10:00", 2),
        ("b", "01 10:00:00", "01 10:00:00", 1),
    ]


def test_late_lines_across_blocks(spark):
    times = ["01/May/2026:10:00:00", "01/May/2026:12:00:00", "01/May/2026:11:00:00", "01/May/2026:13:00:00",
             "01/May/2026:09:00:00"]
    lines = [f'1.1.1.1 - - [{t} +0800] "GET /a HTTP/1.1" 200 1' for t in times]
    records = ops.access_log_records(line_df(spark, lines))
    for block in (1 << 20, 80):  # one block, and a block per line or two
        got = sorted((r.offset, r.lateness_seconds) for r in ops.late_lines(records, block).collect())
        width = len(lines[0]) + 1
        assert got == [(2 * width, 3600), (4 * width, 4 * 3600)]


def test_daily_report(spark):
    rows = [
        ("a", "01/May/2026:10:00:00", "member.php?mod=register"),
        ("a", "01/May/2026:11:00:00", "x"),
        ("b", "01/May/2026:12:00:00", "x"),
        ("c", "02/May/2026:12:00:00", "x"),
    ]
    got = sorted(tuple(r) for r in ops.daily_report(views(spark, rows)).collect())
    assert got == [("20260501", 3, 1, 2, 1), ("20260502", 1, 0, 1, 1)]


def test_sessions_do_not_depend_on_chunk_size(spark, data_root):
    from textmill.plans import logs as jobs

    views = jobs.page_views(spark, f"{data_root}/sf0.01")
    results = [sorted(tuple(r) for r in ops.sessions(views, chunk_seconds=c).collect()) for c in (60, 3600, 86400 * 40)]
    assert results[0] == results[1] == results[2]


def test_late_lines_do_not_depend_on_block_size(spark, data_root):
    from textmill.plans import logs as jobs

    records = jobs.records(spark, f"{data_root}/sf0.01")
    results = [sorted(tuple(r) for r in ops.late_lines(records, b).collect()) for b in (200, 1 << 20, 1 << 40)]
    assert results[0] == results[1] == results[2] and results[0]


def test_cleaned_text_is_written_per_file_in_offset_order(spark, scratch):
    import glob

    from tests.lines import line_rows, write_table
    from textmill.plans import logs as jobs

    first = [f'10.0.0.{i} - - [01/May/2026:10:00:{i:02d} +0800] "GET /p{i} HTTP/1.1" 200 1' for i in range(30)]
    second = [f'10.0.1.{i} - - [02/May/2026:10:00:{i:02d} +0800] "GET /q{i} HTTP/1.1" 200 1' for i in range(30)]
    rows = line_rows(first, "logs/web00/a.log") + line_rows(second, "logs/web01/b.log")
    rows = rows[::-1]  # stored in no particular order
    data = write_table(spark, f"{scratch}/data", "access_lines", rows + rows[:5])  # and some replays
    out = f"{scratch}/out"
    jobs.access_log_cleaning(spark, data, out)
    for name, lines in (("a.log", first), ("b.log", second)):
        (folder,) = [f for f in glob.glob(f"{out}/text/path=*") if f.endswith(name)]
        written = []
        for part in sorted(glob.glob(f"{folder}/part-*")):
            with open(part, encoding="utf-8") as f:
                written += f.read().splitlines()
        assert [w.split("\t ")[2] for w in written] == [line.split('"')[1][5:-9] for line in lines]


def test_daily_unique_ips_estimate_within_five_percent(spark, data_root):
    from textmill.plans import logs as jobs

    data = f"{data_root}/sf0.01"
    exact = {r.date: r.unique_ips for r in jobs.daily_unique_ips(spark, data).collect()}
    approx = {r.date: r.unique_ips_approx for r in jobs.daily_unique_ips_approx(spark, data).collect()}
    assert set(approx) == set(exact)
    for date, n in exact.items():
        assert abs(approx[date] - n) <= 0.05 * n


def request(ip: str, time: str, text: str) -> str:
    """A made-up log line of 1 or 2 May 2026."""
    return f'{ip} - - [{time} +0800] "{text}" 200 10'


FORUM_VISITS = [
    request("192.0.2.1", "01/May/2026:10:40:00", "GET /forum.php?mod=a&x=1 HTTP/1.1"),
    request("192.0.2.1", "01/May/2026:11:10:00", "GET /home.php HTTP/1.1"),  # the next hour, 30 minutes later
    request("192.0.2.1", "01/May/2026:11:40:01", "GET /forum.php?mod=a&x=2 HTTP/1.1"),  # one second too late
    request("192.0.2.1", "01/May/2026:11:40:01", "GET /home.php HTTP/1.1"),  # same time, later offset
    request("192.0.2.2", "02/May/2026:09:00:00", "GET /home.php HTTP/1.1"),
    request("192.0.2.1", "02/May/2026:09:00:00", "GET /static/a.png HTTP/1.1"),
    request("192.0.2.1", "03/May/2026:09:00:00", "GET /home.php HTTP/1.1"),
]


def test_transitions_and_retention(spark):
    views = ops.clean_access_log(ops.access_log_records(line_df(spark, FORUM_VISITS)))
    assert sorted(tuple(r) for r in ops.page_transitions(views).collect()) == [("forum.php?mod=a", "home.php", 2)]
    assert sorted(tuple(r) for r in ops.visitor_retention(views).collect()) == [
        ("20260501", 0, 1), ("20260501", 2, 1), ("20260502", 0, 1)]


def test_thread_activity(spark):
    lines = [
        request("192.0.2.1", "01/May/2026:10:00:00", "GET /forum.php?mod=viewthread&tid=07&tid=8 HTTP/1.1"),
        request("192.0.2.1", "01/May/2026:10:00:01", "GET /forum.php?mod=viewthread&tid=07 HTTP/1.1"),
        request("192.0.2.2", "01/May/2026:10:00:02", "POST /forum.php?mod=post&action=reply&fid=2&tid=07 HTTP/1.1"),
        request("192.0.2.2", "01/May/2026:10:00:03", "POST /forum.php?mod=post&action=reply&fid=2&tid=9 HTTP/1.1"),
        request("192.0.2.2", "01/May/2026:10:00:04", "GET /forum.php?mod=viewthread&tid=x&tid=8 HTTP/1.1"),
        request("192.0.2.2", "01/May/2026:10:00:05", "GET /forum.php?mod=forumdisplay&tid=8 HTTP/1.1"),
    ]
    requests = ops.thread_requests(ops.access_log_records(line_df(spark, lines)))
    assert sorted(tuple(r) for r in ops.thread_activity(requests).collect()) == [("07", 2, 1, 1), ("9", 0, 0, 1)]
