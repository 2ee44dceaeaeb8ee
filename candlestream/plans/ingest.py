"""Jobs over the raw log: source, decode, event filter, flatten, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlestream.operators import decode as dec
from candlestream.plans import common


def kline_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of active topics, one row per seq: seq, topic, received_at, value."""
    return common.source(spark, data_dir)


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscribed JSON object with its decoded fields."""
    return dec.kline_decode(common.decoded(spark, data_dir)).dropDuplicates(["seq"])


def kline_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded kline events only."""
    return dec.kline_event_filter(common.decoded(spark, data_dir)).dropDuplicates(["seq"])


def kline_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid kline events as typed bar updates, one row per seq."""
    return common.updates(spark, data_dir)


def kline_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed records that are neither updates nor other events, with a reason."""
    return dec.kline_rejects(common.decoded(spark, data_dir)).dropDuplicates(["seq"])
