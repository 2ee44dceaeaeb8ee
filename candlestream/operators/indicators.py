"""The indicator table: EMA-12, EMA-26, MACD line, signal line, MACD histogram, RSI-14.

Plan, per bar table:

1. ``linked`` by an equi-join on the previous bar's key, then run positions by
   the blocked scan of :mod:`candlestream.operators.series`.
2. One shuffle into row blocks that begin with the last rows of the block before. Inside each
   block, row-frame windows give the RSI sums (this bar and the 13 rows before it), and over the
   same grouping the prefix scan of :mod:`candlestream.operators.recurrence` gives the averages.

RSI uses the plain 14-bar sums of open-to-close gains (held as exact 1e-7
units), without smoothing, and needs 15 history slots (depth >= 15).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.functions.gain import gain7, gain_from7
from candlestream.operators.bars import with_linked
from candlestream.operators.recurrence import MEMORY, Periods, averages
from candlestream.operators.series import block_window, blocks_with_prefix, series_positions
from candlestream.schema import INDICATOR_COLUMNS, SERIES_KEY

BLOCK_ROWS = 65_536
RSI_BARS = 14
RSI_MIN_DEPTH = 15

INDICATOR_TABLE_COLUMNS = ["symbol", "kline_level", "start_time", "close", "gain", "n",
                           *INDICATOR_COLUMNS]


def positioned_bars(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Bars with linked, row_in_series, run_start, n, depth and gain7.

    ``intervals`` gives the labels and seconds of the bars' intervals, if they are not the feed's own.
    """
    linked = with_linked(bars, intervals)
    return series_positions(linked).withColumn("gain7", gain7(F.col("open"), F.col("close")))


def _rsi_columns(df: DataFrame) -> DataFrame:
    w = block_window().rowsBetween(-(RSI_BARS - 1), 0)
    g = F.col("gain7")
    ready = F.col("depth") >= RSI_MIN_DEPTH
    up = F.sum(F.when(g > 0, g).otherwise(F.lit(0))).over(w)
    down = F.sum(F.when(g < 0, -g).otherwise(F.lit(0))).over(w)
    df = df.withColumn("up7", F.when(ready, up)).withColumn("down7", F.when(ready, down))
    return (df.withColumn("gain_sum", gain_from7(F.col("up7")))
            .withColumn("loss_sum", -gain_from7(F.col("down7")))
            .withColumn("rsi", rsi_from_sums(F.col("up7"), F.col("down7"))))


def rsi_from_sums(up7: Column, down7: Column) -> Column:
    """100 * G / (G + L) from the exact sums of rises and of falls; NULL when both are 0."""
    total = up7 + down7
    return F.when(total > 0, (F.lit(100.0) * up7.cast("double")) / total.cast("double"))


def with_rsi(positioned: DataFrame) -> DataFrame:
    """Positioned bars with gain_sum, loss_sum and rsi alone, which row windows give without the fold."""
    blocked = blocks_with_prefix(positioned, BLOCK_ROWS, RSI_BARS - 1)
    return _rsi_columns(blocked).filter("_home").drop("_home", "_blk")


AVERAGES = ["ema12", "ema26", "macd_line", "signal_line", "macd", "prev_macd_line", "prev_macd"]


def with_indicators(positioned: DataFrame, periods: Periods | None = None, block_rows: int = BLOCK_ROWS,
                    prefix_rows: int = MEMORY, keep: list[str] | None = None) -> DataFrame:
    """Add gain, RSI (with gain_sum / loss_sum) and the averages to positioned bars.

    Also adds ``prev_macd_line`` and ``prev_macd``, the values of the run's bar before.
    ``keep`` names the pass-through columns (default: the indicator table's
    bar columns plus depth, linked, row_in_series and closed).
    """
    periods = periods or Periods()
    keep = keep or ["symbol", "kline_level", "start_time", "close", "closed", "n", "depth",
                    "linked", "row_in_series", "gain7"]
    cols = list(dict.fromkeys(keep + ["symbol", "kline_level", "start_time", "n", "depth",
                                       "row_in_series", "gain7"]))
    blocked = _rsi_columns(blocks_with_prefix(positioned.select(*cols), block_rows, prefix_rows))
    blocked = blocked.withColumn("_close", F.col("close").cast("double")).withColumn("gain", gain_from7(F.col("gain7")))
    passed = [f for f in blocked.schema.fields if f.name not in ("_close", "_home", "_blk")]

    def add_averages(block: pa.Table) -> pa.Table:
        block = block.sort_by("row_in_series")
        close = block.column("_close").to_numpy().astype(np.float64)
        found = averages(close, block.column("n").to_numpy(), periods)
        out = block.select([f.name for f in passed])
        for name in AVERAGES:
            out = out.append_column(name, pa.array(found[name], from_pandas=True))
        return out.filter(block.column("_home"))

    schema = T.StructType([*passed, *[T.StructField(name, T.DoubleType()) for name in AVERAGES]])
    return blocked.groupBy(*SERIES_KEY, "_blk").applyInArrow(add_averages, schema)


def bar_indicator_table(bars: DataFrame, periods: Periods | None = None) -> DataFrame:
    """One row per bar: close, gain, n and the six indicators."""
    return with_indicators(positioned_bars(bars), periods).select(*INDICATOR_TABLE_COLUMNS)
