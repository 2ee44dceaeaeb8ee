"""Bar intervals and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known bar intervals: label and length in seconds.
INTERVAL_SECONDS = {"1m": 60, "5m": 300, "15m": 900, "1h": 3600}


def interval_seconds(level: Column, intervals: dict[str, int] | None = None) -> Column:
    """Length of a bar interval in seconds; NULL for an unknown label."""
    intervals = intervals or INTERVAL_SECONDS
    expr = None
    for label, seconds in intervals.items():
        expr = (F.when(level == F.lit(label), F.lit(seconds)) if expr is None
                else expr.when(level == F.lit(label), F.lit(seconds)))
    return expr.cast("long")


def interval_micros(level: Column, intervals: dict[str, int] | None = None) -> Column:
    return interval_seconds(level, intervals) * F.lit(1_000_000)


def shift_time(ts: Column, micros: Column) -> Column:
    """``ts`` moved by a number of microseconds (exact, no calendar rules)."""
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def bar_key(symbol: Column, start_time: Column) -> Column:
    """``SYMBOL;yyyy-MM-dd HH:mm:ss UTC`` on a 24-hour clock (session time zone UTC)."""
    return F.concat(symbol, F.lit(";"),
                    F.date_format(start_time, "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))


def previous_start(level: Column, start_time: Column, intervals: dict[str, int] | None = None) -> Column:
    """Start of the bar one interval earlier; NULL for an unknown interval."""
    return shift_time(start_time, -interval_micros(level, intervals))
