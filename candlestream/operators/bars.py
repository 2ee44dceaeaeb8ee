"""Bars: the latest revision of every (symbol, interval, start time), and
lookups of the bar one interval earlier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.keys import (INTERVAL_SECONDS, interval_micros,
                                         interval_seconds, previous_start)
from candlestream.schema import BAR_COLUMNS, BAR_KEY, SERIES_KEY

BAR_TABLE_COLUMNS = BAR_COLUMNS + ["seq"]


def bar_upsert(updates: DataFrame) -> DataFrame:
    """One row per bar key holding the update with the greatest ``seq``.

    Last arrival wins, closed or not.  Every column is a partial aggregate of its own, held in a
    hash table, so a bar with very many updates is reduced map-side before the shuffle, and
    identical copies of one ``seq`` collapse to the same winner.
    """
    return updates.groupBy(*BAR_KEY).agg(*_latest()).select(*BAR_TABLE_COLUMNS)


def _latest() -> list[Column]:
    others = [c for c in BAR_TABLE_COLUMNS if c not in [*BAR_KEY, "seq"]]
    return [*[F.max_by(c, "seq").alias(c) for c in others], F.max("seq").alias("seq")]


def counted_bars(rows: DataFrame) -> DataFrame:
    """``bar_upsert`` with the number of ``updates`` of every bar.

    ``rows`` are updates, or tables of this function over different updates, which it brings together.
    """
    number = F.sum("updates") if "updates" in rows.columns else F.count("*")
    return rows.groupBy(*BAR_KEY).agg(*_latest(), number.alias("updates"))


def previous_bar_value(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Attach prev_open, prev_close, prev_volume and prev_closed of the bar
    exactly one interval earlier (an equi-join on the bar key, not an as-of
    match); NULL when absent or the interval is unknown."""
    prev = bars.select(
        F.col("symbol").alias("_p_symbol"), F.col("kline_level").alias("_p_level"),
        F.col("start_time").alias("_p_start"),
        F.col("open").alias("prev_open"), F.col("close").alias("prev_close"),
        F.col("volume").alias("prev_volume"), F.col("closed").alias("prev_closed"))
    probe = bars.withColumn("_prev_start", previous_start(F.col("kline_level"), F.col("start_time"), intervals))
    cond = ((probe["symbol"] == prev["_p_symbol"]) & (probe["kline_level"] == prev["_p_level"])
            & (probe["_prev_start"] == prev["_p_start"]))
    return probe.join(prev, cond, "left").drop("_p_symbol", "_p_level", "_p_start", "_prev_start")


def with_linked(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Attach ``linked``: the bar one interval earlier exists and is closed."""
    return previous_bar_value(bars, intervals).withColumn(
        "linked", F.coalesce(F.col("prev_closed"), F.lit(False)))


def latest_bars(bars: DataFrame, count: int = 25) -> DataFrame:
    """The ``count`` newest bars of every series, rank 1 = newest.

    The rank filter becomes a window group limit, applied per partition before
    the shuffle, so a long series sends at most ``count`` rows per task.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("start_time").desc())
    return (bars.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= count)
            .select("symbol", "kline_level", "rank", "start_time", "open", "close", "volume"))


VALIDATION_CHECKS = ["unknown_interval", "misaligned", "bad_end", "high_below", "low_above", "zero_price"]


def bar_validation(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Bars that break candlestick consistency rules, with the failed checks in order."""
    intervals = intervals or INTERVAL_SECONDS
    level = F.col("kline_level")
    iv = interval_micros(level, intervals)
    start_us = F.unix_micros(F.col("start_time"))
    end_us = F.unix_micros(F.col("end_time"))
    o, c, h, lo = (F.col(x) for x in ("open", "close", "high", "low"))
    checks = [
        interval_seconds(level, intervals).isNull(),
        iv.isNotNull() & (F.pmod(start_us, iv) != 0),
        iv.isNotNull() & ~F.coalesce(end_us == start_us + iv - F.lit(1000), F.lit(False)),
        (h < o) | (h < c),
        (lo > o) | (lo > c),
        (o == 0) | (c == 0) | (h == 0) | (lo == 0),
    ]
    failed = F.array_compact(F.array(*[
        F.when(F.coalesce(check, F.lit(False)), F.lit(name))
        for name, check in zip(VALIDATION_CHECKS, checks)]))
    return (bars.withColumn("failed", failed)
            .filter(F.size("failed") > 0)
            .select("symbol", "kline_level", "start_time", "failed"))
