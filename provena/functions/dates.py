"""Date helpers as Spark SQL expression text."""

from __future__ import annotations


def parse_ymd(c: str) -> str:
    """A YYYY-MM-DD text as a date; NULL for NULL, '', other layouts and impossible days.

    The layout is checked with a pattern first (four-digit year, two-digit
    month and day), then the calendar check rejects days such as 2025-02-30.
    """
    return rf"CASE WHEN {c} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' THEN try_to_date({c}, 'yyyy-MM-dd') END"


def utc_date(ts: str) -> str:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return f"to_date(to_utc_timestamp({ts}, current_timezone()))"


def utc_month(ts: str) -> str:
    """First day of the UTC calendar month of a timestamp."""
    return f"trunc({utc_date(ts)}, 'MM')"
