"""Batch readers for the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.schema import DELIVERY_SCHEMA, FEED_SCHEMA, LEGACY_SCHEMA, SUBSCRIPTION_SCHEMA
from candlestream.session import data_path


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all task slots when it has fewer partitions than slots.

    A log stored in few large row groups would otherwise be decoded by one or
    two tasks; a log of many files already has enough partitions and is left
    as it is.  Filters and column pruning still reach the scan below.
    """
    if df.isStreaming:
        return df
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message log (all topics, duplicates included)."""
    return spread(spark.read.schema(FEED_SCHEMA).parquet(data_path(data_dir, "kline_feed")))


def read_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer's topic list."""
    return spark.read.schema(SUBSCRIPTION_SCHEMA).parquet(
        data_path(data_dir, "topic_subscriptions"))


def read_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old bar store's text-cell export."""
    return spark.read.schema(LEGACY_SCHEMA).parquet(data_path(data_dir, "legacy_bars"))


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of attempts to send signals to receivers."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(data_path(data_dir, "signal_deliveries"))
