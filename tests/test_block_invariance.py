"""The blocked scans give the same answer whatever the block sizes.

Positions and history are exact for any block size; the averages equal those of a sequential
fold to the precision of doubles.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from candlestream.operators import history as H
from candlestream.operators import indicators as I
from candlestream.operators.bars import with_linked
from candlestream.operators.series import series_positions
from candlestream.plans import common

KEY = ["symbol", "kline_level", "start_time"]


def _bars(spark, data_root):
    return common.bars(spark, os.path.join(data_root, "sf0.01")).cache()


def _rows(df, cols):
    return {tuple(r[k] for k in KEY): tuple(r[c] for c in cols) for r in df.select(*KEY, *cols).collect()}


def test_positions_do_not_depend_on_time_blocks(spark, data_root):
    linked = with_linked(_bars(spark, data_root))
    cols = ["row_in_series", "run_start", "n", "depth"]
    small = _rows(series_positions(linked, block_bars=7), cols)
    large = _rows(series_positions(linked), cols)
    assert small == large and len(large) > 1000


def test_history_does_not_depend_on_row_blocks(spark, data_root):
    positioned = I.positioned_bars(_bars(spark, data_root))
    small = H.with_history(positioned, block_rows=40).select(*KEY, F.to_json("history").alias("h"))
    large = H.with_history(positioned).select(*KEY, F.to_json("history").alias("h"))
    assert _rows(small, ["h"]) == _rows(large, ["h"])


def test_cells_of_the_wide_history_are_written_once_per_bar(spark, data_root):
    positioned = I.positioned_bars(_bars(spark, data_root))
    plan = H.bar_history_wide(positioned)._jdf.queryExecution().optimizedPlan().toString()
    histories, bars = plan.rsplit("collect_list(", 1)
    assert "bround" in bars.split("\n", 1)[1] and "bround" not in histories
    small = H.bar_history_wide(positioned, block_rows=40).select(*KEY, F.to_json("cells").alias("h"))
    assert _rows(small, ["h"]) == _rows(H.bar_history_wide(positioned).select(*KEY, F.to_json("cells").alias("h")), ["h"])
