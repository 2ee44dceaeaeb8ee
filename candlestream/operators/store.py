"""Writing the bar and indicator tables as Parquet, partitioned by interval and UTC day.

Writes use dynamic partition overwrite: only the (interval, day)
partitions present in the written rows are replaced, so a rerun of the same
input is idempotent and a repair rewrites only the partitions it touches.
Rows that must be merged with the current contents of those partitions are
first materialised with ``checkpoint()`` in the session's checkpoint folder,
so the overwrite never reads the files it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from candlestream.session import checkpoint_root

PARTITION_COLUMNS = ["interval", "day"]
KEY = ["symbol", "kline_level", "start_time"]


def with_partition(df: DataFrame) -> DataFrame:
    """``df`` with its partition columns.

    ``interval`` is the bar's label behind a prefix: as a folder name alone, an empty label would be
    read back as null and a numeric one as a number. ``kline_level`` itself stays in the files.
    """
    return df.withColumn("interval", F.concat(F.lit("bars-"), "kline_level")).withColumn("day", F.to_date("start_time"))


def _schema_path(path: str) -> str:
    return path.rstrip("/") + "-schema"


def write_partitioned(df: DataFrame, path: str) -> None:
    """Replace the (interval, day) partitions present in ``df`` at ``path``.

    Rows are rebalanced by partition, so a large day is written by several tasks. A table
    without rows has no files, so its columns are kept in an empty table beside it.
    """
    df.limit(0).write.mode("overwrite").parquet(_schema_path(path))
    (with_partition(df).hint("rebalance", *PARTITION_COLUMNS).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*PARTITION_COLUMNS).parquet(path))


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``, which ``write_partitioned`` wrote; without rows if none were written."""
    columns = with_partition(spark.read.parquet(_schema_path(path))).schema
    return spark.read.schema(columns).parquet(path).drop(*PARTITION_COLUMNS)


def upsert_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Replace the rows of ``rows``' keys at ``path`` and keep the other rows
    of the touched partitions; untouched partitions are not rewritten."""
    try:
        current = read_partitioned(spark, path)
    except AnalysisException:
        write_partitioned(rows, path)
        return read_partitioned(spark, path)
    touched = with_partition(rows).select(*PARTITION_COLUMNS).distinct()
    kept = (with_partition(current).join(touched, PARTITION_COLUMNS, "left_semi").drop(*PARTITION_COLUMNS)
            .join(rows.select(*KEY), KEY, "left_anti"))
    checkpoint_root(spark)
    merged = kept.unionByName(rows.select(*current.columns)).checkpoint()
    write_partitioned(merged, path)
    return read_partitioned(spark, path)


def add_columns(spark: SparkSession, path: str, new_columns: DataFrame, columns: list[str]) -> DataFrame:
    """Set ``columns`` on existing rows (matched by key) without touching their
    other columns; a row absent from ``new_columns`` gets NULLs there, and no
    row is created or dropped.  Only the (interval, day) partitions where
    some value changes are rewritten, so a rerun rewrites nothing."""
    current = read_partitioned(spark, path)
    extra = new_columns.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in columns])
    updated = current.join(extra, KEY, "left")
    changed = F.lit(False)
    for c in columns:
        if c in current.columns:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
        else:
            changed = F.lit(True)
    updated = updated.withColumn("_changed", changed)
    for c in columns:
        updated = updated.withColumn(c, F.col(f"_new_{c}"))
    checkpoint_root(spark)
    updated = with_partition(updated.drop(*[f"_new_{c}" for c in columns])).checkpoint()
    touched = updated.filter(F.col("_changed")).select(*PARTITION_COLUMNS).distinct()
    rewrite = updated.join(touched, PARTITION_COLUMNS, "left_semi").drop("_changed", *PARTITION_COLUMNS)
    write_partitioned(rewrite, path)
    return read_partitioned(spark, path)
