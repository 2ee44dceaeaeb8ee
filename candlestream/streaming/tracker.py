"""Live indicator state of one series.

Updates of a series are taken in the order of arrival:

- an update of a later bar than the newest one commits the newest bar at its latest update
  and starts the new bar;
- an update of the newest bar replaces its state (revisions never compound: every update is
  evaluated on top of the committed bars);
- an update of an older bar is late and changes nothing here (batch repair recomputes the
  series from the stored bars).

The state has a fixed size: counters, three averages, the 13 newest gains and the newest bar.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from candlestream.functions.keys import INTERVAL_SECONDS
from candlestream.operators.recurrence import Periods, next_average

RSI_BARS = 14
RSI_MIN_DEPTH = 15
HISTORY_SLOTS = 26


class Update(NamedTuple):
    """One update of a bar; ``position`` orders updates by arrival and ``gain7`` is in units of 1e-7."""
    position: tuple
    start_us: int
    gain7: int | None
    close: float
    price: str
    closed: bool


class Values(NamedTuple):
    """A bar's run position and indicators; None where there is none yet."""
    n: int
    ema12: float | None
    ema26: float | None
    macd_line: float | None
    signal_line: float | None
    macd: float | None
    rsi: float | None


class Committed(NamedTuple):
    """The series as of its last committed bar; the averages are those of its run."""
    rows: int = 0
    n: int = 0
    start_us: int = 0
    closed: bool = False
    fast: float = 0.0
    slow: float = 0.0
    signal: float = 0.0


@dataclass
class SeriesTracker:
    """Evaluates the updates of one series of the interval ``kline_level``."""
    kline_level: str
    committed: Committed = field(default_factory=Committed)
    gains: list[int | None] = field(default_factory=list)
    newest: Update | None = None
    periods: Periods = field(default_factory=Periods)

    def __post_init__(self):
        self.step_us = INTERVAL_SECONDS.get(self.kline_level, 0) * 1_000_000
        self.keep_gains(self.gains)

    def keep_gains(self, gains: list[int | None]) -> None:
        """Take the newest gains of the committed bars, and their sums once for all updates of the next bar."""
        self.gains = gains[1 - RSI_BARS:]
        known = [g for g in self.gains if g is not None]
        self.risen, self.moved = sum(g for g in known if g > 0), sum(abs(g) for g in known)

    def evaluate(self, update: Update) -> tuple[Values, Committed]:
        """The update's indicators as the bar after the committed ones, and the state if it were committed."""
        p, last = self.periods, self.committed
        linked = bool(self.step_us and last.rows and last.closed and last.start_us == update.start_us - self.step_us)
        rows, n = last.rows + 1, last.n + 1 if linked else 1
        fast, slow, signal = (last.fast, last.slow, last.signal) if linked else (0.0, 0.0, 0.0)
        fast = next_average(fast, n, update.close, p.fast)
        slow = next_average(slow, n, update.close, p.slow)
        line = fast - slow if n > p.slow else None
        if line is not None:
            signal = next_average(signal, n - p.slow, line, p.signal)
        seeded = line is not None and n >= p.signal_seed
        values = Values(n, fast if n >= p.fast else None, slow if n >= p.slow else None, line, signal if seeded else None,
                        line - signal if seeded else None, self._rsi(update.gain7) if linked and rows >= RSI_MIN_DEPTH else None)
        return values, Committed(rows, n, update.start_us, update.closed, fast, slow, signal)

    def _rsi(self, gain: int | None) -> float | None:
        gain = gain or 0
        moved = self.moved + abs(gain)
        return 100.0 * (self.risen + max(gain, 0)) / moved if moved else None

    def offer(self, update: Update) -> Iterator[tuple[str, Update, Values]]:
        """Take one update: yields the bar that it commits, if any, and its own values unless it is late."""
        if self.newest is not None and update.start_us < self.newest.start_us:
            return
        if self.newest is not None and update.start_us > self.newest.start_us:
            values, self.committed = self.evaluate(self.newest)
            self.keep_gains([*self.gains, self.newest.gain7])
            yield "bar", self.newest, values
        self.newest = update
        yield "update", update, self.evaluate(update)[0]

    def base(self) -> tuple:
        """What the indicators of the newest bar's updates start from; see ``stepped_values``."""
        return self.committed.n + 1, self.committed.fast, self.committed.slow, self.committed.signal, self.risen, self.moved


def stepped_values(base: np.ndarray, close: np.ndarray, gain: np.ndarray, periods: Periods) -> dict[str, np.ndarray]:
    """The indicators of many updates at once, as ``SeriesTracker.evaluate`` gives them one by one.

    ``base`` has a row for every update, the ``base`` of its bar's tracker. All bars must lie beyond the first value of
    the signal line. A relative strength index without any movement is NaN.
    """
    n, fast, slow, signal, risen, moved = base.T
    beyond = periods.signal_seed + 1
    fast, slow = next_average(fast, beyond, close, periods.fast), next_average(slow, beyond, close, periods.slow)
    line = fast - slow
    signal = next_average(signal, beyond - periods.slow, line, periods.signal)
    moved = moved + np.abs(gain)
    rsi = np.divide(100.0 * (risen + np.maximum(gain, 0)), moved, out=np.full(len(moved), np.nan), where=moved > 0)
    return dict(zip(Values._fields, (n.astype(np.int32), fast, slow, line, signal, line - signal, rsi), strict=True))
