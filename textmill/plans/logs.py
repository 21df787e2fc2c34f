"""Jobs over the web access log (table ``access_lines``).

Lines are parsed and filtered before replayed copies are dropped, so the de-duplicating
shuffle carries only the parsed fields a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import logs as ops
from textmill.session import new_run_dir
from textmill.sources.lines import distinct_lines, line_table
from textmill.sources.sinks import commit_table

TABLE = "access_lines"


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, data_dir, TABLE, dedupe=False)


def records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Well-formed lines, each counted once.

    With ``columns``, only these and the line's name cross the shuffle that drops copies.
    """
    parsed = ops.access_log_records(raw_lines(spark, data_dir))
    return distinct_lines(parsed.select("path", "offset", *columns) if columns else parsed)


def all_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned non-static requests; a replayed line occurs again."""
    return ops.clean_access_log(ops.access_log_records(raw_lines(spark, data_dir)))


def page_views(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """Cleaned non-static requests, each line counted once; ``columns`` as for ``records``."""
    views = all_views(spark, data_dir)
    return distinct_lines(views.select("path", "offset", *columns) if columns else views)


def access_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir)


def malformed_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_lines(ops.malformed_access_lines(raw_lines(spark, data_dir)))


def access_log_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine malformed lines, clean the rest and write 'ip<TAB> time<TAB> url' lines
    per source file in offset order (one folder per file)."""
    out = out_dir or new_run_dir(spark, "access_log_cleaning")
    rows = distinct_lines(ops.cleaned_or_malformed(raw_lines(spark, data_dir)))
    parsed = spark.read.parquet(commit_table(rows, f"{out}/parsed"))
    commit_table(parsed.where("value is not null").select("path", "offset", "value"), f"{out}/quarantine")
    result = parsed.where("value is null").select("path", "offset", "ip", "time", "url")
    (
        result.orderBy("path", "offset")
        .select("path", F.concat_ws("\t ", "ip", "time", "url").alias("value"))
        .write.partitionBy("path")
        .text(f"{out}/text")
    )
    return result


def access_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.export_lines(page_views(spark, data_dir, "ip", "time", "url"))


def daily_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_page_views(page_views(spark, data_dir, "time"))


def daily_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    registered = all_views(spark, data_dir).where(ops.is_registration(F.col("url")))
    return ops.daily_registrations(distinct_lines(registered.select("path", "offset", "time", "url")))


def daily_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    views = ops.clean_access_log(ops.access_log_records(raw_lines(spark, data_dir)))
    return ops.daily_unique_ips(views)


def daily_bounce_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_bounce_ips(page_views(spark, data_dir, "ip", "time"))


def daily_log_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily traffic report, written as a table partitioned by date."""
    out = out_dir or new_run_dir(spark, "daily_log_report")
    registration = ops.is_registration(F.col("url")).alias("registration")
    report = ops.daily_report(page_views(spark, data_dir, "ip", "time", registration))
    path = commit_table(report, f"{out}/report", partition_by=["date"])
    return spark.read.parquet(path).select(
        F.col("date").cast("string"), "page_views", "registrations", "unique_ips", "bounce_ips"
    )


def daily_unique_ips_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    views = ops.clean_access_log(ops.access_log_records(raw_lines(spark, data_dir)))
    return ops.daily_unique_ips_approx(views)


def hourly_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per hour of written time (the batch form of the hourly stream)."""
    return ops.hourly_page_views(page_views(spark, data_dir, "ts"))


def top_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_urls(page_views(spark, data_dir, "url"))


def top_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_client_ips(records(spark, data_dir, "ip"))


def status_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_counts_by_day(records(spark, data_dir, "ts", "status"))


def bytes_served_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bytes_served_by_ip(records(spark, data_dir, "ip", "bytes"))


def sliding_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sliding_request_counts(records(spark, data_dir, "ts"))


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sessions(page_views(spark, data_dir, "ip", "ts"))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.late_lines(records(spark, data_dir, "ts"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_transitions(page_views(spark, data_dir, "ip", "ts", ops.page(F.col("url")).alias("url")))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.visitor_retention(all_views(spark, data_dir))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most client sessions open at the same moment, per hour."""
    return ops.peak_sessions(ops.session_spans(page_views(spark, data_dir, "ip", "ts")))


def traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and bytes by day and status, with all subtotals."""
    return ops.traffic_totals(records(spark, data_dir, "ip", "ts", "status", "bytes"))


def unique_ips_by_date_range(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct clients of every range of dates, from sketches written once per date.

    ``out_dir`` keeps the sketches; further ranges need only them (``ops.unique_ips_by_date_range``).
    """
    out = out_dir or new_run_dir(spark, "unique_ips_by_date_range")
    path = commit_table(ops.daily_ip_sketches(all_views(spark, data_dir)), f"{out}/sketches")
    return ops.unique_ips_by_date_range(spark.read.parquet(path))


def registration_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many visitors go on to open the registration form, submit it and write a reply."""
    out = out_dir or new_run_dir(spark, "registration_funnel")
    requests = commit_table(ops.funnel_requests(ops.access_log_records(raw_lines(spark, data_dir))), f"{out}/requests")
    return ops.funnel(spark.read.parquet(requests))


def thread_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = ops.thread_requests(ops.access_log_records(raw_lines(spark, data_dir)))
    return ops.thread_activity(distinct_lines(requests))


# SQL statements of what the jobs above return, over a view per table; the tests run them in DuckDB.
_ACCESS_PARTS = r"""
    SELECT path, "offset", value, v,
           strpos(v, '- -') > 0 AS dashes,
           trim(split_part(v, '- -', 1)) AS ip,
           regexp_matches(v, '(?s)".*"') AS quoted,
           regexp_extract(v, '(?s)"(.*)"', 1) AS request,
           string_split(trim(regexp_extract(v, '"([^"]*)$', 1)), ' ') AS fields,
           trim(regexp_extract(v, '^[^\[]*\[(.*?)\+0800\]', 1)) AS tt
    FROM (SELECT path, "offset", value, regexp_replace(value, '^\x{FEFF}', '') AS v
          FROM (SELECT DISTINCT path, "offset", value FROM access_lines))
"""

_TIME_SHAPE = r"^([0-9]{1,2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"

_ACCESS_TIMED = f"""
    SELECT *, CASE WHEN regexp_matches(tt, '{_TIME_SHAPE}')
                    AND d BETWEEN 1 AND day(last_day(make_date(y, m, 1)))
                    AND hh < 24 AND mi < 60 AND ss < 60
               THEN make_timestamp(y, m, d, hh, mi, CAST(ss AS DOUBLE)) END AS ts
    FROM (SELECT *,
                 TRY_CAST(regexp_extract(tt, '{_TIME_SHAPE}', 1) AS INTEGER) AS d,
                 list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'],
                               regexp_extract(tt, '{_TIME_SHAPE}', 2)) AS m,
                 TRY_CAST(regexp_extract(tt, '{_TIME_SHAPE}', 3) AS INTEGER) AS y,
                 TRY_CAST(regexp_extract(tt, '{_TIME_SHAPE}', 4) AS INTEGER) AS hh,
                 TRY_CAST(regexp_extract(tt, '{_TIME_SHAPE}', 5) AS INTEGER) AS mi,
                 TRY_CAST(regexp_extract(tt, '{_TIME_SHAPE}', 6) AS INTEGER) AS ss
          FROM ({_ACCESS_PARTS}))
"""

_ACCESS_FLAGGED = f"""
    SELECT *, coalesce(dashes AND ip <> '' AND ts IS NOT NULL AND quoted AND len(fields) = 2
                       AND fields[1] <> '' AND fields[2] <> '', false) AS ok
    FROM ({_ACCESS_TIMED})
"""

ACCESS_LOG_RECORDS_SQL = f"""
SELECT path, "offset", ip, ts, request, fields[1] AS status, fields[2] AS bytes
FROM ({_ACCESS_FLAGGED}) WHERE ok
"""

MALFORMED_ACCESS_LINES_SQL = f'SELECT path, "offset", value FROM ({_ACCESS_FLAGGED}) WHERE NOT ok'

_STATIC = " OR ".join(
    f"starts_with(request, 'GET {t}')"
    for t in ("/static/", "/uc_server", "/source", "/images", "/template", "/favicon.ico", "/ HTTP/1.1", "/data")
)

_VIEWS = f"""
    SELECT path, "offset", ip, ts, strftime(ts, '%Y%m%d%H%M%S') AS time,
           regexp_replace(regexp_replace(request, '^(GET|POST) /', ''), ' HTTP/1\\.1$', '') AS url
    FROM ({ACCESS_LOG_RECORDS_SQL}) WHERE NOT ({_STATIC})
"""

ACCESS_LOG_CLEANING_SQL = f'SELECT path, "offset", ip, time, url FROM ({_VIEWS})'

ACCESS_LOG_EXPORT_SQL = f"""
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY "offset") AS BIGINT) AS line_no,
       ip || chr(9) || ' ' || time || chr(9) || ' ' || url AS value
FROM ({_VIEWS})
"""

_PER_DAY_IP = f"""
    SELECT substr(time, 1, 8) AS date, ip, count(*) AS views,
           count(*) FILTER (WHERE starts_with(url, 'member.php?mod=register')) AS regs
    FROM ({_VIEWS}) GROUP BY 1, 2
"""

DAILY_LOG_REPORT_SQL = f"""
SELECT date, CAST(sum(views) AS BIGINT) AS page_views, CAST(sum(regs) AS BIGINT) AS registrations,
       CAST(count(*) AS BIGINT) AS unique_ips, CAST(count(*) FILTER (WHERE views = 1) AS BIGINT) AS bounce_ips
FROM ({_PER_DAY_IP}) GROUP BY date
"""

DAILY_PAGE_VIEWS_SQL = f"SELECT date, page_views FROM ({DAILY_LOG_REPORT_SQL})"
DAILY_UNIQUE_IPS_SQL = f"SELECT date, unique_ips FROM ({DAILY_LOG_REPORT_SQL})"
DAILY_BOUNCE_IPS_SQL = f"SELECT date, bounce_ips FROM ({DAILY_LOG_REPORT_SQL})"
DAILY_REGISTRATIONS_SQL = f"SELECT date, registrations FROM ({DAILY_LOG_REPORT_SQL}) WHERE registrations > 0"

TOP_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits
FROM (SELECT url, CAST(count(*) AS BIGINT) AS hits FROM ({_VIEWS}) GROUP BY url) QUALIFY rank <= 20
"""

TOP_CLIENT_IPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests,
       requests / sum(requests) OVER () AS share
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS requests FROM ({ACCESS_LOG_RECORDS_SQL}) GROUP BY ip)
QUALIFY rank <= 10
"""

STATUS_COUNTS_BY_DAY_SQL = f"""
SELECT strftime(ts, '%Y%m%d') AS date, status, CAST(count(*) AS BIGINT) AS requests
FROM ({ACCESS_LOG_RECORDS_SQL}) GROUP BY 1, 2
"""

HOURLY_STATUS_COUNTS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, status, count(*) AS requests
FROM ({ACCESS_LOG_RECORDS_SQL}) GROUP BY 1, 2
"""

BYTES_SERVED_BY_IP_SQL = f"""
SELECT ip, CAST(count(*) AS BIGINT) AS requests,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END), 0)
            AS BIGINT) AS total_bytes
FROM ({ACCESS_LOG_RECORDS_SQL}) GROUP BY ip
"""

SLIDING_REQUEST_COUNTS_SQL = f"""
SELECT window_start, CAST(count(*) AS BIGINT) AS requests FROM (
    SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start FROM ({ACCESS_LOG_RECORDS_SQL})
    UNION ALL
    SELECT time_bucket(INTERVAL 5 MINUTES, ts) - INTERVAL 5 MINUTES FROM ({ACCESS_LOG_RECORDS_SQL}))
GROUP BY window_start
"""

IP_SESSIONS_SQL = f"""
SELECT ip, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS page_views
FROM (SELECT ip, ts, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT ip, ts, lag(ts) OVER (PARTITION BY ip ORDER BY ts) AS prev FROM ({_VIEWS})))
GROUP BY ip, sid
"""

LATE_LOG_LINES_SQL = f"""
SELECT path, "offset", CAST(epoch(latest) - epoch(ts) AS BIGINT) AS lateness_seconds
FROM (SELECT path, "offset", ts,
             max(ts) OVER (PARTITION BY path ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 AS latest
      FROM ({ACCESS_LOG_RECORDS_SQL}))
WHERE latest > ts
"""

HOURLY_PAGE_VIEWS_SQL = f"""
SELECT date_trunc('hour', ts) AS window_start, CAST(count(*) AS BIGINT) AS page_views
FROM ({_VIEWS}) GROUP BY 1
"""

PAGE_TRANSITIONS_SQL = f"""
SELECT from_page, to_page, count(*) AS transitions
FROM (SELECT split_part(url, '&', 1) AS to_page, ts, lag(split_part(url, '&', 1)) OVER w AS from_page, lag(ts) OVER w AS before
      FROM ({_VIEWS}) WINDOW w AS (PARTITION BY ip ORDER BY ts, path, "offset"))
WHERE epoch(ts) - epoch(before) <= 1800 GROUP BY 1, 2
"""

VISITOR_RETENTION_SQL = f"""
SELECT strftime(first, '%Y%m%d') AS first_date, CAST(day - first AS INTEGER) AS days_after, count(DISTINCT ip) AS ips
FROM (SELECT ip, CAST(ts AS DATE) AS day, min(CAST(ts AS DATE)) OVER (PARTITION BY ip) AS first FROM ({_VIEWS}))
GROUP BY 1, 2
"""

THREAD_ACTIVITY_SQL = f"""
SELECT thread_id, count(*) FILTER (WHERE view) AS views, count(DISTINCT ip) FILTER (WHERE view) AS readers,
       count(*) FILTER (WHERE NOT view) AS replies
FROM (SELECT ip, starts_with(request, 'GET ') AS view,
             regexp_extract(substr(request, strpos(request, '&tid=') + 5), '^[0-9]*') AS thread_id
      FROM ({ACCESS_LOG_RECORDS_SQL})
      WHERE strpos(request, '&tid=') > 0 AND (starts_with(request, 'GET /forum.php?mod=viewthread&')
            OR starts_with(request, 'POST /forum.php?mod=post&action=reply&')))
WHERE thread_id <> '' GROUP BY thread_id
"""

PEAK_OPEN_SESSIONS_SQL = f"""
WITH s AS ({IP_SESSIONS_SQL}),
     hours AS (SELECT DISTINCT unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS t FROM s)
SELECT date_trunc('hour', t) AS hour_start, max(n) AS peak_sessions
FROM (SELECT t, count(*) AS n FROM (SELECT session_start AS t FROM s UNION SELECT t FROM hours) JOIN s ON t BETWEEN session_start AND session_end GROUP BY t)
GROUP BY 1
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT CASE grouping_id(date, status) WHEN 0 THEN 'date_status' WHEN 1 THEN 'date' WHEN 2 THEN 'status' ELSE 'all' END AS level,
       date, status, count(*) AS requests, count(DISTINCT ip) AS unique_ips,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN CAST(bytes AS BIGINT) END), 0) AS BIGINT) AS total_bytes
FROM (SELECT *, strftime(ts, '%Y%m%d') AS date FROM ({ACCESS_LOG_RECORDS_SQL}))
GROUP BY GROUPING SETS ((date, status), (date), (status), ()) HAVING count(*) > 0
"""

EXACT_UNIQUE_IPS_BY_DATE_RANGE_SQL = f"""
WITH v AS (SELECT DISTINCT substr(time, 1, 8) AS date, ip FROM ({_VIEWS})), d AS (SELECT DISTINCT date FROM v)
SELECT a.date AS first_date, b.date AS last_date, count(DISTINCT ip) AS unique_ips
FROM d a JOIN d b ON a.date <= b.date JOIN v ON v.date BETWEEN a.date AND b.date GROUP BY 1, 2
"""

REGISTRATION_FUNNEL_SQL = f"""
WITH r AS ({ACCESS_LOG_RECORDS_SQL}),
     a AS (SELECT ip, min(ts) AS t FROM r WHERE starts_with(request, 'GET /forum.php') GROUP BY ip),
     b AS (SELECT ip, min(ts) AS t FROM r JOIN a USING (ip) WHERE starts_with(request, 'GET /member.php?mod=register') AND ts >= t GROUP BY ip),
     c AS (SELECT ip, min(ts) AS t FROM r JOIN b USING (ip) WHERE starts_with(request, 'POST /member.php?mod=register') AND ts >= t GROUP BY ip),
     d AS (SELECT ip, min(ts) AS t FROM r JOIN c USING (ip) WHERE starts_with(request, 'POST /forum.php?mod=post&action=reply&') AND ts >= t GROUP BY ip)
SELECT strftime(a.t, '%Y%m%d') AS date, count(*) AS visitors, count(b.t) AS opened_form, count(c.t) AS submitted, count(d.t) AS replied
FROM a LEFT JOIN b USING (ip) LEFT JOIN c USING (ip) LEFT JOIN d USING (ip) GROUP BY 1
"""
