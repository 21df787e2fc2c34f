"""Fields of Common Log Format lines:

    IP - - [d/MMM/yyyy:HH:mm:ss +0800] "METHOD target PROTOCOL" status bytes
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# Requests dropped as static content: 'GET ' followed by one of these (case-sensitive).
STATIC_TARGETS = (
    "/static/",
    "/uc_server",
    "/source",
    "/images",
    "/template",
    "/favicon.ico",
    "/ HTTP/1.1",
    "/data",
)

DEFAULT_ZONE = "+0800"
_TIME_SHAPE = (
    r"\A([0-9]{1,2})/(" + "|".join(MONTHS) + r")/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
)


def strip_bom(value: Column) -> Column:
    """Drop one leading U+FEFF."""
    return F.when(value.startswith("\ufeff"), F.substring(value, F.lit(2), F.length(value))).otherwise(value)


def has_ident_dashes(line: Column) -> Column:
    return F.instr(line, "- -") > 0


def client_ip(line: Column) -> Column:
    """Text before the first '- -', trimmed of spaces."""
    return F.trim(F.substring_index(line, "- -", 1))


def time_text(line: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Text between the first '[' and the first '<zone>]' after it, trimmed ('' if absent)."""
    opening = F.instr(line, "[")
    rest = F.substring(line, opening + 1, F.length(line))
    closing = F.instr(rest, zone + "]")
    inside = F.substring(rest, 1, closing - 1)
    return F.when((opening > 0) & (closing > 0), F.trim(inside)).otherwise(F.lit(""))


def written_time(text: Column) -> Column:
    """The written wall-clock time as timestamp_ntz; null unless ``text`` is a valid
    'd/MMM/yyyy:HH:mm:ss' with an English month abbreviation. The zone is not applied.

    One regular expression checks the shape; the fields then sit at fixed distances from
    the end ('/MMM/yyyy:HH:mm:ss' is 18 characters).
    """
    n = F.length(text)

    def tail(start_from_end: int, width: int) -> Column:
        return F.substring(text, n - start_from_end, width)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), tail(16, 3)).cast("int")
    second = tail(1, 2).try_cast("int")
    built = F.try_make_timestamp_ntz(
        tail(12, 4).try_cast("int"),
        month,
        F.substring(text, 1, n - 18).try_cast("int"),
        tail(7, 2).try_cast("int"),
        tail(4, 2).try_cast("int"),
        second,
    )
    return F.when(text.rlike(_TIME_SHAPE) & (second < 60), built)


def first_quote(line: Column) -> Column:
    return F.instr(line, '"')


def last_quote(line: Column) -> Column:
    """Character position of the last double quote (0 if none)."""
    from_end = F.instr(F.reverse(line), '"')
    return F.when(from_end > 0, F.length(line) - from_end + 1).otherwise(F.lit(0))


def is_static(request_col: Column, targets: tuple[str, ...] = STATIC_TARGETS) -> Column:
    cond = F.lit(False)
    for target in targets:
        cond = cond | request_col.startswith("GET " + target)
    return cond


def url(request_col: Column) -> Column:
    """Request minus a leading 'GET /' or 'POST /', then minus a trailing ' HTTP/1.1'."""
    return F.regexp_replace(F.regexp_replace(request_col, r"\A(GET|POST) /", ""), r" HTTP/1\.1\z", "")


def compact_time(ts: Column) -> Column:
    """The written time as yyyyMMddHHmmss, whatever the session's time zone."""
    return F.translate(F.substring(ts.cast("string"), 1, 19), "-: ", "")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a timestamp_ntz (no time zone involved)."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def from_epoch_seconds(seconds: Column) -> Column:
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
