"""The relative open-to-close gain of a bar.

A fall is divided by the open and a rise by the close, i.e. the change is
divided by ``greatest(open, close)``.  The gain is rounded half to even at 7
decimal places on the exact decimals, and carried as an integer count of
1e-7 units (``gain7``) so sums over it are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 10_000_000  # 7 decimal places


def gain7(open_: Column, close: Column) -> Column:
    """round_half_even((close - open) / greatest(open, close) * 1e7) as a long.

    NULL when either price is NULL or both are 0.  The quotient is first
    estimated in double precision; only when the estimate lies within 1e-6 of
    a rounding boundary (x.5) is the side of the boundary settled exactly,
    by comparing ``2 * (close - open) * 1e7`` with ``(2 * floor + 1) * max``
    in decimal arithmetic (both products fit 38 digits).
    """
    top = F.greatest(open_, close)
    diff = close - open_
    approx = (diff.cast("double") / top.cast("double")) * F.lit(float(SCALE))
    floor = F.floor(approx)
    near_half = F.abs(approx - floor - F.lit(0.5)) < F.lit(1e-6)
    twice = diff * F.lit(2 * SCALE).cast("decimal(8,0)")
    boundary = (floor * 2 + 1).cast("decimal(9,0)") * top
    sign = F.when(top > 0, F.lit(1)).otherwise(F.lit(-1))
    side = F.when(twice > boundary, F.lit(1)).when(twice < boundary, F.lit(-1)).otherwise(F.lit(0)) * sign
    exact = (F.when(side > 0, floor + 1)
             .when(side < 0, floor)
             .otherwise(F.when(F.pmod(floor, F.lit(2)) == 0, floor).otherwise(floor + 1)))
    value = F.when(near_half, exact).otherwise(F.rint(approx))
    return F.when(open_.isNotNull() & close.isNotNull() & (top != 0), value.cast("long"))


def gain_from7(g7: Column) -> Column:
    """The gain as a double from its 1e-7 count."""
    return g7.cast("double") / F.lit(float(SCALE))


def bar_gain(open_: Column, close: Column) -> Column:
    return gain_from7(gain7(open_, close))
