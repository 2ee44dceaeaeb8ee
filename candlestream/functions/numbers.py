"""Rendering numbers as the old store's text cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis_text(ts: Column) -> Column:
    """Epoch milliseconds as integer text."""
    return F.unix_millis(ts).cast("string")


def fixed_text(value: Column, places: int) -> Column:
    """A decimal rendered with exactly ``places`` fractional digits, no exponent."""
    return F.bround(value.cast(f"decimal(38,{places})"), places).cast(f"decimal(38,{places})").cast("string")


def gain_text(g7: Column) -> Column:
    """A gain held as 1e-7 units, rendered with exactly 7 fractional digits."""
    return (g7.cast("decimal(20,0)") * F.lit("0.0000001").cast("decimal(8,7)")).cast("string")


def trimmed_text(value: Column, places: int = 8) -> Column:
    """``value`` rounded half to even at ``places`` decimals, written without
    exponent, trailing zeros or trailing point (7.000000001 -> "7", 0.5 -> "0.5")."""
    exact = value.cast("decimal(38,18)")
    rounded = F.bround(exact, places).cast(f"decimal(38,{places})").cast("string")
    no_zeros = F.regexp_replace(rounded, "0+$", "")
    return F.regexp_replace(no_zeros, r"\.$", "")


def parse_decimal(text: Column, precision: int = 28, scale: int = 8) -> Column:
    """Text to an exact decimal; NULL when the text is not a number."""
    return text.try_cast(f"decimal({precision},{scale})")
