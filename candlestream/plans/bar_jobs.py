"""Jobs over the bar table: last-wins bars, previous-bar lookups, runs, keys, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.gain import bar_gain as gain_expr
from candlestream.functions.keys import INTERVAL_SECONDS, bar_key as key_expr, previous_start
from candlestream.operators import bars as B
from candlestream.operators.indicators import positioned_bars
from candlestream.plans import common

KEY = ["symbol", "kline_level", "start_time"]


def bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest update of every (symbol, kline_level, start_time)."""
    return common.bars(spark, data_dir)


def previous_bar_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """open, close, volume and closed of the bar exactly one interval earlier."""
    out = B.previous_bar_value(common.bars(spark, data_dir))
    return out.select(*KEY, "prev_open", "prev_close", "prev_volume", "prev_closed")


def previous_bar_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """linked: the bar one interval earlier exists and is closed."""
    return B.with_linked(common.bars(spark, data_dir)).select(*KEY, "linked")


def bar_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series position, run start, run position n and history depth of every bar."""
    return positioned_bars(common.bars(spark, data_dir)).select(
        *KEY, "linked", "row_in_series", "run_start", "n", "depth")


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 newest bars of every series."""
    return B.latest_bars(common.bars(spark, data_dir), 25)


def bar_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative open-to-close gain of every bar, rounded half to even at 7 places."""
    return common.bars(spark, data_dir).select(*KEY, gain_expr(F.col("open"), F.col("close")).alias("gain"))


def bar_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text key of every bar: symbol, ';', UTC start on a 24-hour clock, ' UTC'."""
    return common.bars(spark, data_dir).select(
        *KEY, key_expr(F.col("symbol"), F.col("start_time")).alias("key"))


def previous_bar_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text key of the bar one interval earlier, for bars of a known interval."""
    b = common.bars(spark, data_dir).filter(F.col("kline_level").isin(*INTERVAL_SECONDS))
    return b.select(*KEY, key_expr(F.col("symbol"),
                                   previous_start(F.col("kline_level"), F.col("start_time"))).alias("previous_key"))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking candlestick consistency rules, with the failed checks."""
    return B.bar_validation(common.bars(spark, data_dir))


def bar_open_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose open differs from the previous bar's close, with the relative jump."""
    b = B.previous_bar_value(common.bars(spark, data_dir))
    jump = F.try_divide((F.col("open") - F.col("prev_close")).cast("double"),
                        F.col("prev_close").cast("double"))
    return (b.filter(F.col("prev_close").isNotNull() & (F.col("open") != F.col("prev_close")))
            .select(*KEY, "prev_close", "open",
                    F.when(F.col("prev_close") != 0, jump).alias("jump")))
