"""Date cutting and parsing for the display formats of each source.

All parsing uses ``try_to_date`` / ``try_to_timestamp`` so one bad value gives null instead of
failing the job under ANSI mode. Zoned times are cut to their first ten characters before parsing,
so the calendar day is the one printed on the page, with no shift to UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: Column | str, pattern: str) -> Column:
    return F.try_to_date(_c(col), pattern)


def first_chars_date(col: Column | str, n: int = 10, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse the first ``n`` characters, e.g. an ISO time cut to its day."""
    return parse_date(F.substring(_c(col), 1, n), pattern)


def parse_utc_timestamp(col: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A zoneless text time read as UTC, whatever the session time zone: the text is parsed
    with an explicit +00:00 offset."""
    return F.try_to_timestamp(F.concat(_c(col), F.lit("+00:00")), F.lit(pattern + "XXX"))


def utc_instant(value: dt.datetime | dt.date) -> Column:
    """A literal instant for a wall-clock time (or midnight of a date) in UTC, independent of
    the session and of the Python process time zones."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    text = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, computed from epoch microseconds so the session time
    zone plays no part."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def epoch_seconds(col: Column | str) -> Column:
    """Epoch seconds with a fraction to a timestamp, rounded to the nearest microsecond; null,
    NaN, infinities and times beyond the timestamp range give null."""
    c = _c(col)
    return F.timestamp_micros(F.round(c * 1_000_000).try_cast("bigint"))


def month_dot_day_year(col: Column | str) -> Column:
    """'Jan. 5, 2020' or 'Sept. 5, 2020' (with a dot) else 'March 5, 2020' (full month name)."""
    c = _c(col)
    short = F.regexp_replace(c, r"^Sept\.", "Sep.")
    return F.when(
        c.contains("."), parse_date(short, "MMM. d, yyyy")
    ).otherwise(parse_date(c, "MMMM d, yyyy"))


def slice_py(col: Column | str, start: int, stop_from_end: int) -> Column:
    """The text from ``start`` up to ``stop_from_end`` characters before the end, like s[a:-b]."""
    c = _c(col)
    length = F.greatest(F.length(c) - F.lit(start + stop_from_end), F.lit(0))
    return F.when(c.isNotNull(), F.substring(c, start + 1, 1 << 30).substr(F.lit(1), length))


def herald_date(raw: Column | str) -> Column:
    """'Fri 5 Jun 2020 10.00 BST' -> cut four leading and ten trailing characters -> 'd MMM yyyy'."""
    return parse_date(slice_py(raw, 4, 10), "d MMM yyyy")


def strait_article_date(raw: Column | str) -> Column:
    """'PublishedOct 30, 2020, 5:00 am SGT' -> from offset 9 to the last comma -> 'MMM d, yyyy'."""
    c = _c(raw)
    last_comma = F.length(c) - F.locate(",", F.reverse(c)) + 1
    cut = F.substring(c, 10, 1 << 30).substr(F.lit(1), last_comma - 10)
    return F.when(F.locate(",", c) > 0, parse_date(cut, "MMM d, yyyy"))
