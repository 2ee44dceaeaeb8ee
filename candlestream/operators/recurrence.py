"""Exponential averages along runs of bars, for whole blocks of a series at once.

The first ``period`` values of a run add up to their mean; every later value moves the average by
``2 / (period + 1)`` of its distance. Either way an average is a multiple of the one before plus
a share of the new value, and two such steps make one of the same kind. So a prefix scan
gives the averages of all bars in a few vector operations, without a loop over bars or runs.

What an average keeps of a value shrinks with every later bar. After ``MEMORY`` bars nothing of it is left in a
double, so a block of bars needs that many earlier ones and no more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# (25/27)**1024 is 1e-34.
MEMORY = 1024
NOTHING = 1e-20


@dataclass(frozen=True)
class Periods:
    """Numbers of bars of the two averages of closes and of the signal line."""
    fast: int = 12
    slow: int = 26
    signal: int = 9

    @property
    def macd_start(self) -> int:
        return self.slow + 1

    @property
    def signal_seed(self) -> int:
        return self.slow + self.signal


def weight(n: int, period: int) -> float:
    """Share of the n-th value in the average once it is added."""
    return 1 / period if n <= period else 2 / (period + 1)


def next_average(previous: float, n: int, value: float, period: int) -> float:
    """The average after the n-th value; before the first one, it is 0."""
    return previous + value * weight(n, period) if n <= period else previous + (value - previous) * weight(n, period)


def weight_column(n: Column, period: int) -> Column:
    """``weight`` as a column."""
    return F.when(n <= period, F.lit(weight(1, period))).otherwise(F.lit(weight(period + 1, period)))


def running_average(values: np.ndarray, n: np.ndarray, period: int) -> np.ndarray:
    """The average of each run's values; ``n`` is each value's place in its run, below 1 for those that don't count.

    It begins with the mean of the first ``period`` values, added up in their order, and is 0 before.
    """
    seeded = np.flatnonzero(n == period)
    means = np.zeros(len(seeded))
    for back in range(period - 1, -1, -1):
        means += values[np.maximum(seeded - back, 0)]
    sums = np.where(n > period, values, 0.0) * weight(period + 1, period)
    sums[seeded] = means / period
    kept = np.where(n > period, 1.0 - weight(period + 1, period), 0.0)
    kept[:1] = 0.0
    span = 1
    while span < len(sums) and kept.max() > NOTHING:
        sums[span:] += kept[span:] * sums[:-span]
        kept[span:] *= kept[:-span].copy()
        span *= 2
    return sums


def averages(close: np.ndarray, n: np.ndarray, periods: Periods) -> dict[str, np.ndarray]:
    """The averages and their differences for bars in the order of their series, NaN where there are none.

    ``n`` is each bar's place in its run. ``prev_macd_line`` and ``prev_macd`` are those of the run's bar before. From
    a bar without a close on, a run has no averages.
    """
    p, place = periods, np.arange(len(close))
    missing = np.isnan(close)
    broken = np.maximum.accumulate(np.where(missing, place, -1)) >= np.maximum(place - n + 1, 0) if len(close) else missing
    known = np.where(missing, 0.0, close)
    fast, slow = running_average(known, n, p.fast), running_average(known, n, p.slow)
    line = fast - slow
    signal = running_average(line, n - p.slow, p.signal)
    macd = line - signal

    def shown(values: np.ndarray, first: int) -> np.ndarray:
        return np.where((n >= first) & ~broken, values, np.nan)

    def earlier(values: np.ndarray) -> np.ndarray:
        return np.concatenate([[np.nan], values[:-1]])[:len(values)]

    return {"ema12": shown(fast, p.fast), "ema26": shown(slow, p.slow), "macd_line": shown(line, p.macd_start),
            "signal_line": shown(signal, p.signal_seed), "macd": shown(macd, p.signal_seed),
            "prev_macd_line": shown(earlier(line), p.macd_start + 1), "prev_macd": shown(earlier(macd), p.signal_seed + 1)}
