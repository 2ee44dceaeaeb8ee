"""Positions and trailing windows along a series without putting a whole series in one task.

A series (symbol, interval) can be very long, and one symbol may carry a large
share of all bars, so nothing here partitions by the series key alone:

- ``series_positions`` numbers bars with a two-level scan.  Bars are grouped
  into time blocks of ``BLOCK_BARS`` intervals (a bounded number of bars per
  block); each block numbers its own rows, a small table of per-block counts
  is scanned per series, and the offsets are joined back.  The same scan
  carries the most recent run start, giving the run position ``n``.
- ``blocks_with_prefix`` splits the numbered series into blocks of
  ``block_rows`` rows and copies the last ``prefix_rows`` rows of every
  block into the next one, so any computation that looks back at most
  ``prefix_rows`` rows (row-frame windows, or a recurrence whose memory has
  decayed below double precision) runs per block in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.keys import interval_micros
from candlestream.schema import SERIES_KEY

BLOCK_BARS = 4096          # intervals per time block of the position scan
UNKNOWN_BLOCK_MICROS = 86_400_000_000  # one day for bars of an unknown interval
HISTORY_SLOTS = 26         # the bar itself and up to 25 earlier bars


def _time_block(block_bars: int) -> Column:
    width = F.coalesce(interval_micros(F.col("kline_level")) * F.lit(block_bars),
                       F.lit(UNKNOWN_BLOCK_MICROS))
    return F.floor(F.unix_micros(F.col("start_time")) / width)


def series_positions(bars: DataFrame, block_bars: int = BLOCK_BARS,
                     history_slots: int = HISTORY_SLOTS) -> DataFrame:
    """Attach row_in_series, run_start, n and depth to bars carrying ``linked``.

    row_in_series: 1-based position among all bars of the series by start_time.
    A bar that is not linked starts a run; n is the position in its run and
    run_start the start of the run's first bar.  depth = least(row_in_series,
    history_slots) when linked, else 1.
    """
    anchor = F.struct(F.col("_i").alias("r"), F.col("start_time").alias("t"))
    local_w = Window.partitionBy(*SERIES_KEY, "_tb").orderBy("start_time")
    local = (bars.withColumn("_tb", _time_block(block_bars))
             .withColumn("_i", F.row_number().over(local_w))
             .withColumn("_anchor", F.max(F.when(~F.col("linked"), anchor))
                         .over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    summary = local.groupBy(*SERIES_KEY, "_tb").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max("_anchor").alias("_last_anchor"))
    block_w = Window.partitionBy(*SERIES_KEY).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_cnt").over(block_w), F.lit(0)).cast("long"))
    summary = summary.withColumn("_global_anchor", F.when(
        F.col("_last_anchor").isNotNull(),
        F.struct((F.col("_offset") + F.col("_last_anchor.r")).alias("r"),
                 F.col("_last_anchor.t").alias("t"))))
    summary = summary.withColumn("_carried", F.max("_global_anchor").over(block_w)) \
        .select(*SERIES_KEY, "_tb", "_offset", "_carried")
    joined = local.join(summary, [*SERIES_KEY, "_tb"], "inner")
    r = F.col("_offset") + F.col("_i")
    own = F.when(F.col("_anchor").isNotNull(),
                 F.struct((F.col("_offset") + F.col("_anchor.r")).alias("r"),
                          F.col("_anchor.t").alias("t")))
    run_anchor = F.coalesce(own, F.col("_carried"))
    return (joined.withColumn("row_in_series", r.cast("int"))
            .withColumn("_run", run_anchor)
            .withColumn("run_start", F.col("_run.t"))
            .withColumn("n", (r - F.col("_run.r") + 1).cast("int"))
            .withColumn("depth", F.when(F.col("linked"), F.least(r, F.lit(history_slots)))
                        .otherwise(F.lit(1)).cast("int"))
            .drop("_tb", "_i", "_anchor", "_offset", "_carried", "_run"))


def blocks_with_prefix(df: DataFrame, block_rows: int, prefix_rows: int,
                       order_col: str = "row_in_series") -> DataFrame:
    """Assign row blocks and copy each block's last ``prefix_rows`` rows into the next.

    Adds ``_blk`` (the group) and ``_home`` (False for the copies).  Group by
    (symbol, kline_level, _blk): every home row then sees at least its
    ``prefix_rows`` predecessors in its group, and a group holds at most
    ``block_rows + prefix_rows`` rows.
    """
    if prefix_rows > block_rows:
        raise ValueError("prefix_rows must not exceed block_rows")
    pos = F.col(order_col).cast("long") - 1
    own_block = F.floor(pos / block_rows)
    in_tail = F.pmod(pos, F.lit(block_rows)) >= F.lit(block_rows - prefix_rows)
    copies = F.when(in_tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (df.withColumn("_copy", F.explode(copies))
            .withColumn("_blk", own_block + F.col("_copy"))
            .withColumn("_home", F.col("_copy") == 0)
            .drop("_copy"))


def block_window(order_col: str = "row_in_series") -> Window:
    """Window over one row block, in series order."""
    return Window.partitionBy(*SERIES_KEY, "_blk").orderBy(order_col)
