"""Streaming jobs run over the stored log as a stream (all available input, then stop).

Each run uses a fresh output and checkpoint folder below the session's
checkpoint root; the same functions with a processing-time trigger and a
fixed checkpoint are the long-running service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators.bars import BAR_TABLE_COLUMNS
from candlestream.operators.indicators import INDICATOR_TABLE_COLUMNS
from candlestream.plans import common
from candlestream.schema import BAR_KEY
from candlestream.session import data_path, scratch_path
from candlestream.sources.kline_source import read_feed_stream
from candlestream.sources.tables import read_subscriptions
from candlestream.streaming import tables
from candlestream.streaming.live import decoded_stream, read_bars, run_ingest, run_live_job
from candlestream.streaming.monitor import read_topic_rates, run_topic_rates
from candlestream.streaming.receivers import FolderReceiver

REPLAY_TRIGGER = {"availableNow": True}


def _feed_glob(data_dir: str) -> str:
    """A pattern that matches the log's table alone; a stream source takes patterns and folders."""
    return data_path(data_dir, "kline_feed").removesuffix("t") + "[t]"


def run_replay(spark: SparkSession, data_dir: str, name: str, send: bool = False) -> str:
    """Run the live job over the stored log until all input is processed; returns its folder."""
    common.prepare(spark)
    out = scratch_path(spark, name)
    receiver = FolderReceiver(f"{out}/outbox") if send else None
    for query in run_live_job(spark, read_feed_stream(spark, _feed_glob(data_dir)), read_subscriptions(spark, data_dir),
                              f"{out}/tables", f"{out}/checkpoints", trigger=REPLAY_TRIGGER, receiver=receiver):
        query.awaitTermination()
    return f"{out}/tables"


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar table built by the streaming ingest over the whole log."""
    common.prepare(spark)
    out = scratch_path(spark, "stream-ingest")
    decoded = decoded_stream(read_feed_stream(spark, _feed_glob(data_dir)), read_subscriptions(spark, data_dir))
    run_ingest(spark, decoded, f"{out}/tables", f"{out}/checkpoints", REPLAY_TRIGGER).awaitTermination()
    return read_bars(spark, f"{out}/tables").select(*BAR_TABLE_COLUMNS)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows kept current by the per-series streaming state."""
    folder = run_replay(spark, data_dir, "stream-indicators")
    return tables.read_resolved(spark, f"{folder}/indicators", BAR_KEY, "seq").select(*INDICATOR_TABLE_COLUMNS)


def live_signal_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals posted by the live job, each also delivered to a folder of documents."""
    folder = run_replay(spark, data_dir, "live-signals", send=True)
    signals = tables.read_resolved(spark, f"{folder}/signals", ["seq"], "seq")
    return signals.select("seq", "key", "close", "rsi", "macd").orderBy(F.col("seq"))


def topic_message_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-topic, per-minute record, update and reject counts, computed as a stream."""
    common.prepare(spark)
    out = scratch_path(spark, "topic-rates")
    query = run_topic_rates(spark, read_feed_stream(spark, _feed_glob(data_dir)), f"{out}/rates",
                            f"{out}/checkpoint", trigger=REPLAY_TRIGGER)
    query.awaitTermination()
    return read_topic_rates(spark, f"{out}/rates")
