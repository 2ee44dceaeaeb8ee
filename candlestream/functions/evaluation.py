"""Keeping an expensive column from being copied into every expression that uses it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Attach ``value`` as column ``name``, evaluated exactly once per row.

    The column is produced by a generator (explode of a one-element array),
    which the optimizer never inlines into later filters or projections; a
    plain projection may be copied into every expression that refers to it,
    multiplying its cost and the size of the generated code.
    """
    return df.withColumn(name, F.explode(F.array(value)))
