"""Jobs that judge the indicators as a trader would: back-test, repainting, half-hour bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.keys import INTERVAL_SECONDS
from candlestream.operators import indicators as I
from candlestream.operators import signals as S
from candlestream.operators import store
from candlestream.operators import trades as T
from candlestream.plans import common, signal_jobs
from candlestream.schema import BAR_KEY, INDICATOR_COLUMNS
from candlestream.session import scratch_path

HALF_HOUR = {"30m": 1800}
HALF_HOUR_COLUMNS = ["symbol", "start_time", "open", "high", "low", "close", "volume", "minutes", "closed", "n",
                     *INDICATOR_COLUMNS]


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade that buys at an upward MACD crossover and sells at the next downward one, with its return."""
    positioned = common.materialize(I.positioned_bars(common.bars(spark, data_dir)))
    crossings = S.crossovers(I.with_indicators(positioned), "macd", "prev_macd")
    return T.crossover_trades(positioned.select(*BAR_KEY, "close", "n", "run_start"), crossings)


def signal_repaint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how often signals posted while a bar was forming disagreed with the bar's last signal."""
    live = signal_jobs.live_bar_indicators(spark, data_dir).filter(F.col("n") >= S.FIRST_SIGNAL_N)
    return T.signal_repaint_report(common.materialize(live.select("seq", *BAR_KEY, "macd", "rsi")))


def half_hour_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write half-hour bars built from the 1-minute bars, with all indicators; the rows as stored."""
    minute_bars = common.bars(spark, data_dir).filter(F.col("kline_level") == "1m")
    bars = common.materialize(T.coarser_bars(minute_bars, "30m", HALF_HOUR["30m"], INTERVAL_SECONDS["1m"]))
    positioned = I.positioned_bars(bars, intervals=HALF_HOUR)
    rows = I.with_indicators(positioned, keep=[*bars.columns, "n", "depth", "linked", "row_in_series", "gain7"])
    path = scratch_path(spark, "half-hour")
    store.write_partitioned(rows.select("kline_level", *HALF_HOUR_COLUMNS), path)
    return store.read_partitioned(spark, path).select(*HALF_HOUR_COLUMNS)
