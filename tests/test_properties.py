"""Properties of the indicator rules on random made-up series."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal, localcontext

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlestream.functions.gain import gain7 as gain7_column
from candlestream.streaming.tracker import SeriesTracker, Update, stepped_values

prices = st.decimals(min_value=Decimal("0.00000001"), max_value=Decimal("99999.99999999"), places=8)


def gain7(open_: Decimal, close: Decimal) -> int | None:
    """(close - open) / max(open, close) in 1e-7 units, rounded half to even."""
    top = max(open_, close)
    if top == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 80
        return int(((close - open_) / top * 10_000_000).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.floats(1, 1e5), st.integers(-9, 9)), min_size=37, max_size=60), st.lists(st.tuples(st.floats(1, 1e5), st.integers(-9, 9)), min_size=1))
def test_many_updates_at_once_equal_one_by_one(bars, revisions):
    tracker = SeriesTracker("1m")
    for i, (close, gain) in enumerate(bars):
        list(tracker.offer(Update((i,), i * 60_000_000, gain, close, str(close), True)))
    closes, gains = (np.array(values) for values in zip(*revisions))
    many = stepped_values(np.array([tracker.base()] * len(revisions)), closes, gains, tracker.periods)
    for i, (close, gain) in enumerate(revisions):
        one = tracker.evaluate(tracker.newest._replace(close=close, gain7=gain))[0]
        assert [None if np.isnan(many[name][i]) else many[name][i] for name in one._fields] == list(one)


def test_exact_half_even_gain_matches_decimal_arithmetic(spark):
    # made-up price pairs, including exact ties at the 8th decimal of the gain
    pairs = [("0.99999995", "1"), ("0.99999985", "1"), ("1", "0.99999995"), ("100", "125"), ("125", "100"),
             ("0", "0"), ("5", "5"), ("0", "3"), ("3", "0"), ("12345678901234.12345678", "12345678901234.12345679"),
             ("0.00000001", "0.00000002"), ("99999999999999999999.99999999", "0.00000001")]
    import random
    rng = random.Random(7)
    for _ in range(3000):
        a = Decimal(rng.randint(0, 10**12)) / Decimal(10**rng.randint(0, 8))
        b = a + Decimal(rng.randint(-10**6, 10**6)) / Decimal(10**8)
        if b >= 0:
            pairs.append((str(a), str(b)))
    df = spark.createDataFrame(pairs, "o string, c string").select(
        F.col("o"), F.col("c"),
        gain7_column(F.col("o").cast("decimal(28,8)"), F.col("c").cast("decimal(28,8)")).alias("g7"))
    for row in df.collect():
        assert row["g7"] == gain7(Decimal(row["o"]), Decimal(row["c"])), (row["o"], row["c"], row["g7"])
