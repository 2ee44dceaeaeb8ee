"""Monitoring jobs over the log, the bar table and the indicator table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators import bars as B
from candlestream.operators import decode as dec
from candlestream.operators import indicators as I
from candlestream.operators import reports as R
from candlestream.plans import common
from candlestream.sources.tables import read_feed, read_subscriptions


def topic_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, kline updates and rejects per topic per arrival minute, all topics."""
    common.prepare(spark)
    records = read_feed(spark, data_dir).select("seq", "topic", "received_at", "value")
    narrow = dec.decode_messages(records).select("seq", "topic", "received_at", "status")
    return R.topic_message_rates(narrow.dropDuplicates(["seq"]))


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: span, bars present and missing, unclosed bars, runs."""
    return R.series_gap_report(B.with_linked(common.bars(spark, data_dir)))


def bar_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bar: number of updates, closed claims, first and last arrival, reopened."""
    return R.bar_revision_stats(common.updates(spark, data_dir, extra=["received_at"]))


def late_bar_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates arriving after a later bar of their series began, and whether they changed it."""
    return R.late_bar_update(common.materialize(common.updates(spark, data_dir, extra=["received_at"])))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: late updates, changes, bars touched, longest lateness."""
    return R.late_message_report(late_bar_update(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: copies under one seq and messages delivered again under a new seq."""
    common.prepare(spark)
    return R.redelivery_report(read_feed(spark, data_dir))


def unclosed_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unclosed bars followed by a later bar of their series."""
    ups, bars = common.updates_and_bars(spark, data_dir, extra=["received_at"])
    return R.unclosed_bar_report(I.positioned_bars(bars), R.bar_revision_stats(ups))


def series_coverage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and UTC day: bars, closed bars, flat bars and volume sums."""
    return R.series_coverage_daily(common.bars(spark, data_dir))


def symbol_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten symbols by kline updates with their share of all updates."""
    per_symbol = common.updates(spark, data_dir).groupBy("symbol").count().withColumnRenamed("count", "updates")
    return R.symbol_activity_ranking(common.materialize(per_symbol), counted=True)


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active topics without data and data on topics nobody reads."""
    common.prepare(spark)
    return R.subscription_coverage(read_subscriptions(spark, data_dir),
                                   read_feed(spark, data_dir).select("topic", "seq"))


def rsi_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10/50/90th percentiles of RSI per interval and hour."""
    return R.rsi_market_quantiles(I.with_rsi(I.positioned_bars(common.bars(spark, data_dir))))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of closing-message lag per interval."""
    return R.arrival_lag_quantiles(common.updates(spark, data_dir, extra=["received_at"]))


def late_update_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows of every series with a late update, from its earliest late bar on."""
    return repaired_rows(*common.updates_and_bars(spark, data_dir, extra=["received_at"]))


def repaired_rows(updates: DataFrame, bars: DataFrame) -> DataFrame:
    """``late_update_repair`` of updates with their arrival times and the bar table derived from them."""
    late = R.late_bar_update(updates)
    first = common.materialize(late.groupBy("symbol", "kline_level").agg(F.min("start_time").alias("_s0")))
    affected = bars.join(first, ["symbol", "kline_level"], "left_semi")
    rows = I.with_indicators(I.positioned_bars(affected))
    out = rows.join(first, ["symbol", "kline_level"], "inner").filter(F.col("start_time") >= F.col("_s0"))
    return out.select(*I.INDICATOR_TABLE_COLUMNS)


def interval_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarser bars compared with the same window rolled up from the 1-minute bars."""
    return R.interval_rollup_check(common.bars(spark, data_dir))
