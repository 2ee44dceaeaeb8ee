"""Trailing bar history: the bar itself and up to 25 earlier stored bars, newest first.

History counts stored rows, so it reaches across older gaps; an unlinked bar
(previous bar missing or unclosed) has only its own slot.  The window runs
per row block with the previous block's last 25 rows copied in, so no task
holds a whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.functions.gain import gain_from7
from candlestream.functions.numbers import fixed_text, gain_text
from candlestream.operators.series import HISTORY_SLOTS, block_window, blocks_with_prefix

HISTORY_BLOCK_ROWS = 65_536

KEY = ["symbol", "kline_level", "start_time"]
CELL_NAMES = ["open", "closed", "volume", "gain"]


def _trailing(positioned: DataFrame, item: Column, slots: int, block_rows: int) -> DataFrame:
    """Add ``history``: ``item`` of the bar itself and of its earlier bars, newest first, ``depth`` items.

    ``item`` is evaluated once per bar, however many histories it is part of.
    """
    cols = [*KEY, "open", "close", "volume", "gain7", "depth", "row_in_series"]
    blocked = blocks_with_prefix(positioned.select(*cols), block_rows, slots - 1)
    w = block_window().rowsBetween(-(slots - 1), 0)
    trail = F.reverse(F.collect_list(item).over(w))
    return (blocked.withColumn("history", F.slice(trail, 1, F.col("depth")))
            .filter(F.col("_home")).drop("_home", "_blk"))


def with_history(positioned: DataFrame, slots: int = HISTORY_SLOTS,
                 block_rows: int = HISTORY_BLOCK_ROWS) -> DataFrame:
    """Add ``history``: array of struct(open, close, volume, gain, start_time, gain7),
    newest first, ``depth`` items."""
    item = F.struct(F.col("open"), F.col("close"), F.col("volume"),
                    gain_from7(F.col("gain7")).alias("gain"),
                    F.col("start_time").alias("slot_start_time"), F.col("gain7"))
    return _trailing(positioned, item, slots, block_rows)


def bar_history(positioned: DataFrame) -> DataFrame:
    """One row per bar with its history items (open, close, volume, gain)."""
    hist = with_history(positioned)
    items = F.transform(F.col("history"), lambda h: F.struct(
        h["open"].alias("open"), h["close"].alias("close"),
        h["volume"].alias("volume"), h["gain"].alias("gain")))
    return hist.select(*KEY, items.alias("history"))


def history_long_form(positioned: DataFrame) -> DataFrame:
    """One row per history slot per bar (slot 0 is the bar itself)."""
    hist = with_history(positioned)
    return (hist.select(*KEY, F.posexplode("history").alias("slot", "h"))
            .select(*KEY, F.col("slot").cast("int"), F.col("h.slot_start_time").alias("slot_start_time"),
                    F.col("h.open").alias("open"), F.col("h.close").alias("close"),
                    F.col("h.volume").alias("volume"), F.col("h.gain").alias("gain")))


def history_series(positioned: DataFrame) -> DataFrame:
    """Two rows per bar: the closes and the gains of its history as lists, newest first."""
    hist = with_history(positioned)
    closes = hist.select(*KEY, F.lit("close").alias("measure"),
                         F.transform("history", lambda h: h["close"].cast("double")).alias("values"))
    gains = hist.select(*KEY, F.lit("gain").alias("measure"),
                        F.transform("history", lambda h: h["gain"]).alias("values"))
    return closes.unionByName(gains)


def bar_history_wide(positioned: DataFrame, slots: int = HISTORY_SLOTS,
                     block_rows: int = HISTORY_BLOCK_ROWS) -> DataFrame:
    """One row per bar with its history as ``cells``, the old store's named text cells.

    These are open-PP, closed-PP (the close), volume-PP and gain-PP; a NULL gain has no cell. A bar's
    numbers are written as text once, not again for each of the histories that show them.
    """
    texts = F.array(fixed_text(F.col("open"), 8), fixed_text(F.col("close"), 8), fixed_text(F.col("volume"), 8),
                    gain_text(F.col("gain7")))
    names = F.array(*[F.lit(f"{name}-{place:02d}") for place in range(slots) for name in CELL_NAMES])
    values = F.flatten("history")
    cells = F.map_from_arrays(F.slice(names, 1, F.size(values)), values)
    present = F.when(F.exists(values, lambda v: v.isNull()), F.map_filter(cells, lambda _, v: v.isNotNull())).otherwise(cells)
    return _trailing(positioned, texts, slots, block_rows).select(*KEY, present.alias("cells"))
