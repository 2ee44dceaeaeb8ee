"""Jobs that produce the signal feed and the indicator screens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.operators import indicators as I
from candlestream.operators import signals as S
from candlestream.plans import common


def _indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.with_indicators(I.positioned_bars(common.bars(spark, data_dir)))


def live_bar_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of every update as if it were its bar's final state."""
    ups, bars = common.updates_and_bars(spark, data_dir)
    return S.live_bar_indicators(ups, I.with_indicators(I.positioned_bars(bars)))


def signal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key, close, RSI and MACD record per update of a bar with n >= 36."""
    return S.signal_feed(live_bar_indicators(spark, data_dir))


def signal_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each signal as the flat JSON document that is posted."""
    return S.signal_json(signal_feed(spark, data_dir))


def closed_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One signal per closed bar with n >= 36, for back-testing."""
    return S.closed_bar_signals(_indicator_rows(spark, data_dir))


def macd_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where the MACD histogram changes sign within a run."""
    return S.crossovers(_indicator_rows(spark, data_dir), "macd", "prev_macd")


def ema_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars where EMA-12 crosses EMA-26 within a run (MACD line changes sign)."""
    return S.crossovers(_indicator_rows(spark, data_dir), "macd_line", "prev_macd_line")


def rsi_extremes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose newest bar has RSI >= 70 or <= 30."""
    return S.rsi_extremes_latest(I.with_rsi(I.positioned_bars(common.bars(spark, data_dir))))


def latest_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest bar of every series with all indicators and the bar count."""
    return S.latest_indicator_snapshot(_indicator_rows(spark, data_dir))
