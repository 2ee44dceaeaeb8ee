"""Signals: indicators for every update of a bar, the published feed, its JSON and screens.

Every update of a bar is evaluated as if it were the bar's final state, stepping
from the previous bar's final values, so revisions never compound.  An average changes by
a fixed share of the change in its newest value, so an update's indicators follow from those
of its bar with plain column arithmetic after one equi-join on the bar key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.gain import gain7, gain_from7
from candlestream.functions.evaluation import evaluate_once
from candlestream.functions.keys import bar_key
from candlestream.operators.indicators import rsi_from_sums
from candlestream.operators.recurrence import Periods, weight_column

KEY = ["symbol", "kline_level", "start_time"]
LIVE_COLUMNS = ["seq", "symbol", "kline_level", "start_time", "n", "close", "gain",
                "ema12", "ema26", "macd_line", "signal_line", "macd", "rsi"]
# A bar has signals once its signal line has been stepped.
FIRST_SIGNAL_N = 36
SIGNAL_COLUMNS = ["seq", "key", "close", "rsi", "macd"]


def _revised(average: str, change: Column, n: Column, period: int) -> Column:
    """A bar's average if its newest value, the n-th, had been another one by ``change``."""
    return F.when(n >= period, F.col(average) + change * weight_column(n, period))


def _rise(g: Column) -> Column:
    return F.when(g > 0, g).otherwise(F.lit(0))


def _fall(g: Column) -> Column:
    return F.when(g < 0, -g).otherwise(F.lit(0))


def live_bar_indicators(updates: DataFrame, indicator_rows: DataFrame,
                        periods: Periods | None = None) -> DataFrame:
    """Indicators of every update, from the bar's row of the indicator table.

    ``indicator_rows`` is the output of ``with_indicators``, which also has depth, gain7 and up7/down7.
    """
    p = periods or Periods()
    bar = indicator_rows.select(
        *KEY, "n", "depth", F.col("gain7").alias("_bar_g7"), "up7", "down7", F.col("close").cast("double").alias("_bar_close"),
        F.col("ema12").alias("_ema12"), F.col("ema26").alias("_ema26"), F.col("macd_line").alias("_line"), F.col("signal_line").alias("_signal"))
    u = updates.select("seq", *KEY, "open", "close").join(bar, KEY, "inner")
    n = F.col("n")
    u = evaluate_once(u, gain7(F.col("open"), F.col("close")), "_g7")
    g7 = F.coalesce(F.col("_g7"), F.lit(0))
    bar_g7 = F.coalesce(F.col("_bar_g7"), F.lit(0))
    up = F.col("up7") - _rise(bar_g7) + _rise(g7)
    down = F.col("down7") - _fall(bar_g7) + _fall(g7)
    c = F.col("close").cast("double")
    moved = c - F.col("_bar_close")
    emas = F.struct(_revised("_ema12", moved, n, p.fast).alias("ema12"), _revised("_ema26", moved, n, p.slow).alias("ema26"))
    u = evaluate_once(u, emas, "_e")
    line = F.when(n >= p.macd_start, F.col("_e.ema12") - F.col("_e.ema26"))
    u = evaluate_once(u, line, "macd_line")
    u = evaluate_once(u, _revised("_signal", F.col("macd_line") - F.col("_line"), n - p.slow, p.signal), "signal_line")
    u = (u.withColumn("gain", gain_from7(F.col("_g7")))
         .withColumn("rsi", F.when(F.col("up7").isNotNull(), rsi_from_sums(up, down)))
         .withColumn("ema12", F.col("_e.ema12")).withColumn("ema26", F.col("_e.ema26"))
         .withColumn("macd", F.col("macd_line") - F.col("signal_line"))
         .withColumn("close", c))
    return u.select(*LIVE_COLUMNS)


def signal_feed(live: DataFrame, first_n: int = FIRST_SIGNAL_N) -> DataFrame:
    """One signal per update whose signal line has been stepped (n >= 36)."""
    return live.filter(F.col("n") >= first_n).select(
        "seq", bar_key(F.col("symbol"), F.col("start_time")).alias("key"), "close", "rsi", "macd")


def signal_json(signals: DataFrame) -> DataFrame:
    """The flat JSON document posted per signal: key, close, rsi, macd (rsi may be null)."""
    doc = F.to_json(F.struct("key", "close", "rsi", "macd"), {"ignoreNullFields": "false"})
    return signals.select("seq", doc.alias("payload"))


def closed_bar_signals(indicator_rows: DataFrame, first_n: int = FIRST_SIGNAL_N) -> DataFrame:
    """One signal per closed bar whose signal line has been stepped."""
    return (indicator_rows.filter((F.col("n") >= first_n) & F.col("closed"))
            .select(*KEY, bar_key(F.col("symbol"), F.col("start_time")).alias("key"),
                    F.col("close").cast("double").alias("close"), "rsi", "macd"))


def crossovers(indicator_rows: DataFrame, value: str, previous: str) -> DataFrame:
    """Bars where ``value`` (rounded half to even at 8 places) changes sign
    against the previous bar of the same run."""
    cur = F.bround(F.col(value), 8)
    prev = F.bround(F.col(previous), 8)
    direction = (F.when((prev <= 0) & (cur > 0), F.lit("up"))
                 .when((prev >= 0) & (cur < 0), F.lit("down")))
    return (indicator_rows.filter(cur.isNotNull() & prev.isNotNull())
            .withColumn("direction", direction).filter(F.col("direction").isNotNull())
            .select(*KEY, "direction", prev.alias("previous_value"), cur.alias("value")))


def newest_bar_per_series(rows: DataFrame) -> DataFrame:
    """The row with the greatest start_time of every series (a window group
    limit: each task keeps one row per series before the shuffle)."""
    w = Window.partitionBy("symbol", "kline_level").orderBy(F.col("start_time").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def rsi_extremes_latest(indicator_rows: DataFrame, upper: float = 70.0, lower: float = 30.0) -> DataFrame:
    """Series whose newest bar has RSI >= upper (overbought) or <= lower (oversold)."""
    newest = newest_bar_per_series(indicator_rows.select(*KEY, "rsi"))
    zone = (F.when(F.col("rsi") >= upper, F.lit("overbought"))
            .when(F.col("rsi") <= lower, F.lit("oversold")))
    return newest.withColumn("zone", zone).filter(F.col("zone").isNotNull()) \
        .select(*KEY, "rsi", "zone")


SNAPSHOT_COLUMNS = ["symbol", "kline_level", "start_time", "closed", "close", "n", "bars",
                    "ema12", "ema26", "macd_line", "signal_line", "macd", "rsi"]


def latest_indicator_snapshot(indicator_rows: DataFrame) -> DataFrame:
    """Newest bar of every series with all indicators, and the series' bar count.

    A partial aggregate (``max_by`` and ``count``) per series: no task sees a
    whole series.
    """
    payload = ["closed", "close", "n", "ema12", "ema26", "macd_line", "signal_line", "macd", "rsi"]
    agg = indicator_rows.groupBy("symbol", "kline_level").agg(
        F.max_by(F.struct("start_time", *payload), F.col("start_time")).alias("_row"),
        F.count(F.lit(1)).alias("bars"))
    return agg.select("symbol", "kline_level", F.col("_row.start_time").alias("start_time"),
                      *[F.col(f"_row.{c}").alias(c) for c in ("closed", "close", "n")], "bars",
                      *[F.col(f"_row.{c}").alias(c) for c in payload[3:]])
