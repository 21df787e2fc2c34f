"""Web access-log operators: parsing, cleaning, daily reports, rankings, sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions import logs as L
from textmill.operators.barrier import evaluate_once
from textmill.operators.errors import keep_well_formed
from textmill.operators.positions import rank_rows, with_group_position


def parse_access_lines(lines: DataFrame, zone: str = L.DEFAULT_ZONE) -> DataFrame:
    """Add ip, ts, request, status, bytes and ``well_formed`` to each line.

    A well-formed line (after one leading U+FEFF) has a non-empty ip before the first
    '- -', '[TIME <zone>]' with a valid TIME, a request between the first and last double
    quote, and exactly two space-separated fields after the last quote. Each step is a
    projection over the previous one's columns, built from cheap string functions.
    """
    stripped = lines.select("path", "offset", "value", L.strip_bom(F.col("value")).alias("_line"))
    line = F.col("_line")
    located = stripped.select(
        "path",
        "offset",
        "value",
        "_line",
        L.first_quote(line).alias("_q1"),
        L.last_quote(line).alias("_q2"),
        L.time_text(line, zone).alias("_time"),
        L.has_ident_dashes(line).alias("_dashes"),
    )
    q1, q2 = F.col("_q1"), F.col("_q2")
    fields = F.split(F.trim(F.substring(line, q2 + 1, F.length(line))), " ")
    parsed = located.select(
        "path",
        "offset",
        "value",
        L.client_ip(line).alias("ip"),
        L.written_time(F.col("_time")).alias("ts"),
        F.substring(line, q1 + 1, q2 - q1 - 1).alias("request"),
        fields.alias("_fields"),
        (F.col("_dashes") & (q2 > q1)).alias("_shape"),
    )
    two = (F.size("_fields") == 2) & (F.get(F.col("_fields"), 0) != "") & (F.get(F.col("_fields"), 1) != "")
    return evaluate_once(
        parsed.select(
            "path",
            "offset",
            "value",
            "ip",
            "ts",
            "request",
            F.get(F.col("_fields"), 0).alias("status"),
            F.get(F.col("_fields"), 1).alias("bytes"),
            (F.col("_shape") & (F.col("ip") != "") & F.col("ts").isNotNull() & two).alias("well_formed"),
        )
    )


def access_log_records(lines: DataFrame, zone: str = L.DEFAULT_ZONE, on_error: str = "drop") -> DataFrame:
    """(path, offset, ip, ts, request, status, bytes) of the well-formed lines.

    ``on_error='fail'`` stops the job at the first malformed line instead of dropping it.
    """
    parsed = parse_access_lines(lines, zone)
    return keep_well_formed(parsed, "well_formed", "access log", on_error).select(
        "path", "offset", "ip", "ts", "request", "status", "bytes"
    )


def malformed_access_lines(lines: DataFrame, zone: str = L.DEFAULT_ZONE) -> DataFrame:
    """(path, offset, value) of the lines that do not parse."""
    return parse_access_lines(lines, zone).where(~F.col("well_formed")).select("path", "offset", "value")


def clean_access_log(records: DataFrame, static_targets: tuple[str, ...] = L.STATIC_TARGETS) -> DataFrame:
    """(path, offset, ip, ts, time, url) for non-static requests; no shuffle."""
    kept = records.where(~L.is_static(F.col("request"), static_targets))
    return kept.select(
        "path",
        "offset",
        "ip",
        "ts",
        L.compact_time(F.col("ts")).alias("time"),
        L.url(F.col("request")).alias("url"),
    )


def cleaned_or_malformed(lines: DataFrame) -> DataFrame:
    """(path, offset, ip, time, url, value) from one parse: page views, and malformed lines with
    their text in ``value``, which is null for page views."""
    parsed = parse_access_lines(lines)
    ok = F.col("well_formed")
    kept = parsed.where(~ok | ~L.is_static(F.col("request")))
    shown = {"ip": F.col("ip"), "time": L.compact_time(F.col("ts")), "url": L.url(F.col("request"))}
    return kept.select(
        "path", "offset", *(F.when(ok, x).alias(name) for name, x in shown.items()), F.when(~ok, F.col("value")).alias("value")
    )


def export_lines(clean: DataFrame) -> DataFrame:
    """(path, line_no, value): 'ip<TAB> time<TAB> url' numbered by offset within each file."""
    rows = clean.select(
        "path", "offset", F.concat_ws("\t ", "ip", "time", "url").alias("value")
    )
    return with_group_position(rows, ["path"], ["offset"], "line_no").select("path", "line_no", "value")


REGISTRATION_PREFIX = "member.php?mod=register"


def is_registration(url: Column) -> Column:
    return url.startswith(REGISTRATION_PREFIX)


def _per_day_ip(views: DataFrame) -> DataFrame:
    """(date, ip, views, registrations); partial aggregation absorbs very active clients.

    ``views`` may hold the flag ``registration`` in place of the url.
    """
    registered = F.col("registration") if "registration" in views.columns else is_registration(F.col("url"))
    return (
        views.withColumn("date", F.substring("time", 1, 8))
        .groupBy("date", "ip")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count(F.when(registered, 1)).alias("registrations"),
        )
    )


def daily_report(views: DataFrame) -> DataFrame:
    """(date, page_views, registrations, unique_ips, bounce_ips) from cleaned page views."""
    return _per_day_ip(views).groupBy("date").agg(
        F.sum("views").alias("page_views"),
        F.sum("registrations").alias("registrations"),
        F.count(F.lit(1)).alias("unique_ips"),
        F.count(F.when(F.col("views") == 1, 1)).alias("bounce_ips"),
    )


def daily_page_views(views: DataFrame) -> DataFrame:
    return (
        views.withColumn("date", F.substring("time", 1, 8))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )


def daily_registrations(views: DataFrame) -> DataFrame:
    regs = views.where(is_registration(F.col("url")))
    return (
        regs.withColumn("date", F.substring("time", 1, 8))
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )


def daily_unique_ips(views: DataFrame) -> DataFrame:
    """Distinct ips per day; repeated lines do not change it, so no de-duplication needed."""
    per = views.select(F.substring("time", 1, 8).alias("date"), "ip").distinct()
    return per.groupBy("date").agg(F.count(F.lit(1)).alias("unique_ips"))


def daily_bounce_ips(views: DataFrame) -> DataFrame:
    """Clients with a single view on a day."""
    per = views.groupBy(F.substring("time", 1, 8).alias("date"), "ip").agg(F.count(F.lit(1)).alias("views"))
    return per.groupBy("date").agg(
        F.count(F.when(F.col("views") == 1, 1)).alias("bounce_ips")
    )


def daily_unique_ips_approx(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ per day; rsd 0.01 keeps the estimate well within 5%."""
    return (
        views.withColumn("date", F.substring("time", 1, 8))
        .groupBy("date")
        .agg(F.approx_count_distinct("ip", rsd).alias("unique_ips_approx"))
    )


def hourly_page_views(views: DataFrame) -> DataFrame:
    """(window_start, page_views) per hour of written time."""
    hours = views.select(F.window("ts", "1 hour")["start"].alias("window_start"))
    return hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("page_views"))


def top_urls(views: DataFrame, n: int = 20) -> DataFrame:
    counts = views.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    order = [F.col("hits").desc(), F.col("url").asc()]
    return rank_rows(counts.orderBy(*order).limit(n), order).select(
        F.col("rank").cast("int"), "url", "hits"
    )


def top_client_ips(records: DataFrame, n: int = 10) -> DataFrame:
    """(rank, ip, requests, share) over well-formed lines, static ones included."""
    counts = records.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    # The total comes from the per-ip counts, so both share one aggregation subtree.
    total = counts.agg(F.sum("requests")).scalar()
    order = [F.col("requests").desc(), F.col("ip").asc()]
    top = rank_rows(counts.orderBy(*order).limit(n), order)
    return top.select(
        F.col("rank").cast("int"),
        "ip",
        "requests",
        (F.col("requests") / total).cast("double").alias("share"),
    )


def status_counts_by_day(records: DataFrame) -> DataFrame:
    return (
        records.withColumn("date", F.substring(L.compact_time(F.col("ts")), 1, 8))
        .groupBy("date", "status")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def bytes_served_by_ip(records: DataFrame) -> DataFrame:
    """(ip, requests, total_bytes); byte fields that are not digits ('-') count 0.

    A total beyond 64 bits fails the job.
    """
    size = F.when(F.col("bytes").rlike(r"\A[0-9]+\z"), F.col("bytes").cast("decimal(38,0)"))
    return records.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def sliding_request_counts(records: DataFrame, length: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """(window_start, requests) for sliding windows aligned to the written clock."""
    windows = records.select(F.window("ts", length, slide).alias("w"))
    return windows.groupBy(F.col("w.start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def session_spans(views: DataFrame, gap_seconds: int = 30 * 60, chunk_seconds: int = 60 * 60) -> DataFrame:
    """(ip, start, end, n): runs of an ip's views with no gap over ``gap_seconds``, in epoch seconds.

    Two levels, so that one very active client is not sessionized in a single task: runs are
    first cut inside (ip, chunk of ``chunk_seconds``) windows, then those of an ip are merged.
    The merge sees one row per local run, bounded by the time span, not by traffic.
    """
    t = views.select("ip", L.epoch_seconds(F.col("ts")).alias("t")).withColumn(
        "chunk", F.floor(F.col("t") / chunk_seconds)
    )
    w1 = Window.partitionBy("ip", "chunk").orderBy("t")
    prev = F.lag("t").over(w1)
    local = (
        t.withColumn("_new", F.when(prev.isNull() | (F.col("t") - prev > gap_seconds), 1).otherwise(0))
        .withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ip", "chunk", "_sid")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("n"))
    )
    return merge_spans(local.select("ip", "start", "end", "n"), gap_seconds)


def merge_spans(spans: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Join an ip's spans (ip, start, end, n) that overlap or lie at most ``gap_seconds`` apart."""
    by_start = Window.partitionBy("ip").orderBy("start")
    end_before = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "_new", F.when(end_before.isNull() | (F.col("start") - end_before > gap_seconds), 1).otherwise(0)
        )
        .withColumn("_gid", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("ip", "_gid")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n"))
        .drop("_gid")
    )


def as_sessions(spans: DataFrame) -> DataFrame:
    """(ip, session_start, session_end, page_views) of merged spans."""
    return spans.select(
        "ip",
        L.from_epoch_seconds(F.col("start")).alias("session_start"),
        L.from_epoch_seconds(F.col("end")).alias("session_end"),
        F.col("n").alias("page_views"),
    )


def sessions(views: DataFrame, gap_seconds: int = 30 * 60, chunk_seconds: int = 60 * 60) -> DataFrame:
    """(ip, session_start, session_end, page_views): runs of an ip's views with no gap
    over ``gap_seconds``."""
    return as_sessions(session_spans(views, gap_seconds, chunk_seconds))


def page(url: Column) -> Column:
    """The url before its first '&'."""
    return F.substring_index(url, "&", 1)


def page_transitions(views: DataFrame, gap_seconds: int = 30 * 60, chunk_seconds: int = 60 * 60) -> DataFrame:
    """(from_page, to_page, transitions): pages that a client opens at most ``gap_seconds`` apart,
    one directly after the other.

    Views of one time are ordered by path and offset.
    Views are put in order inside (ip, chunk of ``chunk_seconds``), then the last view of each
    chunk meets the first of the client's next one, so a very active client is spread over
    many tasks.
    """
    t = views.select(
        "ip", "path", "offset", L.epoch_seconds(F.col("ts")).alias("t"), page(F.col("url")).alias("page")
    ).withColumn("chunk", F.floor(F.col("t") / chunk_seconds))
    inside = Window.partitionBy("ip", "chunk").orderBy("t", "path", "offset")
    steps = t.select(F.lag(F.struct("t", "page")).over(inside).alias("before"), F.struct("t", "page").alias("after"))
    view = F.struct("t", "path", "offset", "page")
    ends = t.groupBy("ip", "chunk").agg(F.min(view).alias("first"), F.max(view).alias("last"))
    across = ends.select(
        F.lag("last").over(Window.partitionBy("ip").orderBy("chunk")).alias("before"), F.col("first").alias("after")
    ).select(*(F.struct(f"{x}.t", f"{x}.page").alias(x) for x in ("before", "after")))
    near = steps.union(across).where(F.col("after.t") - F.col("before.t") <= gap_seconds)
    return near.groupBy(F.col("before.page").alias("from_page"), F.col("after.page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def visitor_retention(views: DataFrame) -> DataFrame:
    """(first_date, days_after, ips): clients first seen on a date that view a page so many days later.

    Views are reduced to one row per client and day first; repeated lines do not change it.
    """
    days = views.select("ip", F.to_date("ts").alias("day")).distinct()
    seen = days.withColumn("first", F.min("day").over(Window.partitionBy("ip")))
    return seen.groupBy(
        F.date_format("first", "yyyyMMdd").alias("first_date"), F.date_diff("day", "first").alias("days_after")
    ).agg(F.count(F.lit(1)).alias("ips"))


THREAD_VIEW = "GET /forum.php?mod=viewthread&"
THREAD_REPLY = "POST /forum.php?mod=post&action=reply&"


def thread_requests(records: DataFrame) -> DataFrame:
    """(path, offset, ip, thread_id, is_view) of requests that read a thread or reply to it.

    The thread is named by the digits after the first '&tid='; without any the line is left out.
    """
    request = F.col("request")
    asked = records.where(request.startswith(THREAD_VIEW) | request.startswith(THREAD_REPLY))
    return asked.select(
        "path", "offset", "ip", F.regexp_extract("request", r"(?s)\A.*?&tid=([0-9]*)", 1).alias("thread_id"),
        request.startswith(THREAD_VIEW).alias("is_view"),
    ).where("thread_id != ''")


def thread_activity(requests: DataFrame) -> DataFrame:
    """(thread_id, views, readers, replies) from ``thread_requests``; readers are distinct clients."""
    per = requests.groupBy("thread_id", "ip").agg(
        F.count(F.when(F.col("is_view"), 1)).alias("views"), F.count(F.when(~F.col("is_view"), 1)).alias("replies")
    )
    return per.groupBy("thread_id").agg(
        F.sum("views").alias("views"), F.count(F.when(F.col("views") > 0, 1)).alias("readers"),
        F.sum("replies").alias("replies"),
    )


def late_lines(records: DataFrame, block_bytes: int = 1 << 20) -> DataFrame:
    """(path, offset, lateness_seconds) of lines written before a line above them.

    latest = the greatest time among earlier lines of the file. It is a running maximum,
    computed per (file, block of ``block_bytes``) and combined with the maxima of earlier
    blocks, so a very large file is scanned by many tasks.
    """
    t = records.select(
        "path", "offset", L.epoch_seconds(F.col("ts")).alias("t"),
        F.floor(F.col("offset") / block_bytes).alias("block"),
    )
    inside = Window.partitionBy("path", "block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_inside = t.withColumn("_inside", F.max("t").over(inside))
    blocks = t.groupBy("path", "block").agg(F.max("t").alias("_block_max"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("path", "block", F.max("_block_max").over(earlier).alias("_before"))
    latest = F.greatest(F.col("_inside"), F.col("_before"))
    return (
        with_inside.join(before, ["path", "block"])
        .withColumn("_latest", latest)
        .where(F.col("_latest") > F.col("t"))
        .select("path", "offset", (F.col("_latest") - F.col("t")).cast("bigint").alias("lateness_seconds"))
    )


def peak_sessions(spans: DataFrame) -> DataFrame:
    """(hour_start, peak_sessions) of ``session_spans``: the most sessions open in one second of each hour.

    A sweep over starts and ends: sessions never meet each other. Changes are added up per second,
    then inside each hour, and the hour begins with the sum of all hours before it.
    """
    hour = lambda t: t - F.pmod(t, F.lit(3600))
    begin, end = F.col("start"), F.col("end")
    change = lambda at, by: F.struct(at.alias("t"), by.cast("bigint").alias("change"))
    # Every hour a session touches gets a change of 0 at its beginning, so quiet hours are there too.
    hours = F.transform(F.sequence(hour(begin), hour(end), F.lit(3600).cast("bigint")), lambda t: change(t, F.lit(0)))
    events = spans.select(F.inline(F.concat(hours, F.array(change(begin, F.lit(1)), change(end + 1, F.lit(-1))))))
    seconds = events.groupBy("t").agg(F.sum("change").alias("change")).withColumn("hour", hour(F.col("t")))
    # One row per hour of the log, whatever its traffic.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = seconds.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    highest = seconds.select("hour", F.sum("change").over(inside).alias("open")).groupBy("hour").agg(F.max("open").alias("open"))
    peaks = highest.join(before, "hour").select(
        L.from_epoch_seconds(F.col("hour")).alias("hour_start"), (F.col("before") + F.col("open")).alias("peak_sessions"))
    return peaks.where("peak_sessions > 0")


def traffic_totals(records: DataFrame) -> DataFrame:
    """(level, date, status, requests, unique_ips, total_bytes) per date and status, per date, per
    status and over all; ``level`` tells them apart, and what a row totals over is null.

    Lines are reduced to one row per date, status and client first, from which all levels follow.
    """
    size = F.when(F.col("bytes").rlike(r"\A[0-9]+\z"), F.col("bytes").cast("decimal(38,0)"))
    clients = records.select(F.substring(L.compact_time(F.col("ts")), 1, 8).alias("date"), "status", "ip", size.alias("size")).groupBy(
        "date", "status", "ip").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    levels = {0: "date_status", 1: "date", 2: "status", 3: "all"}  # by which of (date, status) are totalled over
    totals = clients.groupingSets([["date", "status"], ["date"], ["status"], []], "date", "status").agg(
        F.grouping_id().alias("level"), F.sum("n").alias("requests"), F.count_distinct("ip").alias("unique_ips"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"))
    names = F.create_map(*(F.lit(x) for pair in levels.items() for x in pair))
    return totals.withColumn("level", names[F.col("level").cast("int")]).select("level", "date", "status", "requests", "unique_ips", "total_bytes")


def daily_ip_sketches(views: DataFrame, precision: int = 14) -> DataFrame:
    """(date, ips): a sketch of each day's clients, at most 2**precision bytes, that can be merged.

    The relative error of a count is about 1 / sqrt(2**precision): 0.8% by default. A line that is
    read twice changes nothing.
    """
    days = views.select(F.substring("time", 1, 8).alias("date"), "ip")
    return days.groupBy("date").agg(F.hll_sketch_agg("ip", F.lit(precision)).alias("ips"))


def unique_ips_by_date_range(sketches: DataFrame) -> DataFrame:
    """(first_date, last_date, unique_ips_approx) of every range of dates that have a sketch.

    The sketch of a range is that of the range a day shorter merged with one day's.
    """
    dates = sketches.select(F.to_date("date", "yyyyMMdd").alias("day"), "date", "ips")
    last = dates.agg(F.max("day")).scalar()
    ranges = dates.select(F.col("date").alias("first_date"), F.explode(F.sequence(F.col("day"), last)).alias("day"))
    growing = Window.partitionBy("first_date").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return ranges.join(dates, "day").select(
        "first_date", F.col("date").alias("last_date"), F.hll_sketch_estimate(F.hll_union_agg("ips").over(growing)).alias("unique_ips_approx"))


#: What a visitor asks for at each step from reading the forum to writing in it.
FUNNEL = ("GET /forum.php", "GET /member.php?mod=register", "POST /member.php?mod=register", "POST /forum.php?mod=post&action=reply&")


def funnel_requests(records: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """(step, ip, t): when each client took each step, as the request's beginning tells.

    Of the first step only the earliest time is kept, and a later step once per second, so a client
    that reads a lot has few rows. Repeated lines change nothing.
    """
    request, t = F.col("request"), L.epoch_seconds(F.col("ts"))
    taken = F.array_compact(F.array(*(F.when(request.startswith(x), F.lit(i)) for i, x in enumerate(steps))))
    rows = records.select("ip", t.alias("t"), F.explode(taken).alias("step"))
    return rows.groupBy("step", "ip", F.when(F.col("step") > 0, F.col("t")).alias("_at")).agg(F.min("t").alias("t")).drop("_at")


def funnel(requests: DataFrame, names: tuple[str, ...] = ("visitors", "opened_form", "submitted", "replied")) -> DataFrame:
    """(date, names...): of the clients that took the first step on a date, how many took each
    further one, not before the step before it."""
    reached = requests.where("step = 0").select("ip", F.col("t").alias("t0"))
    for i in range(1, len(names)):
        later = requests.where(F.col("step") == i).join(reached.select("ip", f"t{i - 1}"), "ip").where(F.col("t") >= F.col(f"t{i - 1}"))
        reached = reached.join(later.groupBy("ip").agg(F.min("t").alias(f"t{i}")), "ip", "left")
    date = F.substring(L.compact_time(L.from_epoch_seconds(F.col("t0"))), 1, 8)
    return reached.groupBy(date.alias("date")).agg(*(F.count(f"t{i}").alias(name) for i, name in enumerate(names)))
