"""Trades and signals judged after the fact: a MACD back-test and how often signals repaint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlestream.schema import BAR_KEY, SERIES_KEY

RUN = [*SERIES_KEY, "run_start"]


def crossover_trades(bars: DataFrame, crossings: DataFrame) -> DataFrame:
    """Buy at an upward crossing, sell at the next downward one of the same run.

    ``bars`` has the bar key, ``close``, ``n`` and ``run_start``; ``crossings`` has the bar key and a
    ``direction``. An upward crossing during a trade and a downward one outside a trade do
    nothing. A trade still open at the end of its run is closed at the run's last bar and
    ``forced``. ``trade_return`` is null when the entry price is 0.

    The window holds crossings alone, which a series has few of at any number of symbols.
    """
    spot = F.struct("start_time", "close", "n")
    ends = bars.groupBy(*RUN).agg(F.max(spot).alias("end"))
    in_run = Window.partitionBy(*RUN).orderBy("start_time")
    turns = (crossings.select(*BAR_KEY, "direction").join(bars.select(*RUN, "start_time", "close", "n"), BAR_KEY)
             .withColumn("before", F.lag("direction").over(in_run))
             .filter(~F.col("direction").eqNullSafe(F.col("before")))
             .withColumn("next", F.lead(spot).over(in_run)))
    trades = (turns.filter(F.col("direction") == "up").join(ends, RUN)
              .withColumn("exit", F.coalesce("next", "end")))
    entry, leave = F.col("close").cast("double"), F.col("exit.close").cast("double")
    return trades.select(
        *SERIES_KEY, F.col("start_time").alias("entry_time"), F.col("exit.start_time").alias("exit_time"),
        F.col("close").alias("entry_close"), F.col("exit.close").alias("exit_close"),
        (F.col("exit.n") - F.col("n")).alias("bars_held"), F.col("next").isNull().alias("forced"),
        F.when(entry != 0, (leave - entry) / entry).alias("trade_return"))


def signal_repaint_report(signals: DataFrame) -> DataFrame:
    """Per series, how often a bar's earlier signals disagreed with its last one.

    ``signals`` has ``seq``, the bar key, ``macd`` and ``rsi``. A signal's side is the sign of its
    ``macd`` at 8 decimal places; the signal with the greatest ``seq`` is the bar's last.
    """
    sided = signals.select("seq", *BAR_KEY, "rsi", F.signum(F.bround("macd", 8)).cast("int").alias("side"))
    last = sided.groupBy(*BAR_KEY).agg(F.max_by(F.struct("side", "rsi"), "seq").alias("last"))
    per_bar = (sided.join(last, BAR_KEY).groupBy(*BAR_KEY)
               .agg(F.count("*").alias("signals"), F.count_if(F.col("side") != F.col("last.side")).alias("flipped"),
                    F.max(F.abs(F.col("rsi") - F.col("last.rsi"))).alias("move")))
    return per_bar.groupBy(*SERIES_KEY).agg(
        F.sum("signals").alias("signals"), F.count("*").alias("bars"), F.sum("flipped").alias("flipped_signals"),
        F.count_if(F.col("flipped") > 0).alias("flipped_bars"), F.round(F.max("move"), 6).alias("max_rsi_move"))


def coarser_bars(bars: DataFrame, level: str, seconds: int, finer_seconds: int = 60) -> DataFrame:
    """Bars of ``seconds`` built from the finer ``bars`` of one interval, labelled ``level``.

    Windows start at whole multiples of ``seconds`` since 1970 UTC. A window counts as closed when its
    last finer bar exists and is closed; other bars may be missing and ``minutes`` counts those present.
    """
    micros = seconds * 1_000_000
    start = F.unix_micros("start_time")
    window = start - F.pmod(start, F.lit(micros))
    is_last = start - window == micros - finer_seconds * 1_000_000
    return (bars.groupBy("symbol", F.timestamp_micros(window).alias("window_start"))
            .agg(F.min_by("open", "start_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", "start_time").alias("close"), F.sum("volume").alias("volume"),
                 F.count("*").alias("minutes"), F.max(is_last & F.col("closed")).alias("closed"))
            .select("symbol", F.lit(level).alias("kline_level"), F.col("window_start").alias("start_time"),
                    "open", "high", "low", "close", "volume", "minutes", "closed"))
