"""Jobs over the trailing bar history and the old store's text layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.numbers import epoch_millis_text, gain_text, trimmed_text
from candlestream.operators import history as H
from candlestream.operators import indicators as I
from candlestream.plans import common


def _positioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.positioned_bars(common.bars(spark, data_dir))


def bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar with open, close, volume and gain of itself and up to 25 earlier bars."""
    return H.bar_history(_positioned(spark, data_dir))


def bar_history_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's history as named text cells, closed-00 to volume-25."""
    return H.bar_history_wide(_positioned(spark, data_dir))


def history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closes and the gains of each bar's history as lists, newest first."""
    return H.history_series(_positioned(spark, data_dir))


def history_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per history slot per bar."""
    return H.history_long_form(_positioned(spark, data_dir))


NUMBER_FORMAT_COLUMNS = ["symbol", "kline_level", "start_time", "start_ms", "end_ms", "gain_text",
                         "ema12", "ema26", "macd_line", "signal_line", "macd", "rsi"]


def indicator_text(rows: DataFrame) -> DataFrame:
    """Indicator rows (with end_time and gain7) rendered as the old store's text cells."""
    cols = [F.col("symbol"), F.col("kline_level"), F.col("start_time"),
            epoch_millis_text(F.col("start_time")).alias("start_ms"),
            epoch_millis_text(F.col("end_time")).alias("end_ms"),
            gain_text(F.col("gain7")).alias("gain_text")]
    cols += [trimmed_text(F.col(c)).alias(c) for c in ("ema12", "ema26", "macd_line", "signal_line", "macd", "rsi")]
    return rows.select(*cols)


def number_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicator table as text: epoch-ms times, 7-place gains, indicators to at most 8 places."""
    positioned = _positioned(spark, data_dir)
    rows = I.with_indicators(positioned, keep=["symbol", "kline_level", "start_time", "end_time", "close",
                                               "n", "depth", "row_in_series", "gain7"])
    return indicator_text(rows)
