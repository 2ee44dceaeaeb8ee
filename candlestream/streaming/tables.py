"""Versioned Parquet tables written by micro-batches.

Plain Parquet has no atomic upsert, so every micro-batch writes its own delta
folder ``batch=<id>`` (overwritten when the same batch id is replayed after a
failure, which makes the write idempotent), and readers resolve the latest
row per key across deltas.  ``compact`` folds the deltas into a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _last_wins(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    cols = [c for c in df.columns if c not in key]
    picked = df.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return picked.select(*key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*df.columns)


def write_delta(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as delta ``batch=<id>`` of the table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id:012d}")


def merge_last_wins(spark: SparkSession, path: str, rows: DataFrame, key: list[str], order_col: str,
                    batch_id: int, reducer: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Append a batch's rows, reduced to the latest row per key within the batch."""
    reduced = reducer(rows) if reducer is not None else _last_wins(rows, key, order_col)
    write_delta(reduced, path, batch_id)


def read_resolved(spark: SparkSession, path: str, key: list[str], order_col: str,
                  schema=None) -> DataFrame:
    """The table at ``path``: the latest row per key across all deltas."""
    reader = spark.read
    try:
        df = reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    df = df.drop("batch")
    return _last_wins(df, key, order_col)


def compact(spark: SparkSession, path: str, target: str, key: list[str], order_col: str) -> DataFrame:
    """Fold all deltas of ``path`` into a single table at the new folder ``target``."""
    resolved = read_resolved(spark, path, key, order_col)
    resolved.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
