"""Jobs over the delivery log of signals: the daily report and sending again what no receiver accepted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.keys import bar_key
from candlestream.operators import deliveries as D
from candlestream.operators import indicators as I
from candlestream.operators.bars import bar_upsert
from candlestream.operators.signals import FIRST_SIGNAL_N, SIGNAL_COLUMNS, live_bar_indicators, signal_json
from candlestream.plans import common
from candlestream.session import scratch_path
from candlestream.sources.tables import read_deliveries
from candlestream.streaming.publish import read_log
from candlestream.streaming.receivers import FolderReceiver, Receiver, send_documents


def signal_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and day: attempts, and signals delivered, failed and retried."""
    common.prepare(spark)
    return D.signal_delivery_report(read_deliveries(spark, data_dir))


def sent_signals(spark: SparkSession, data_dir: str, attempts: DataFrame) -> DataFrame:
    """``signal_feed`` and the interval of each signal, for the signals that ``attempts`` name.

    Bars and their indicators come from the whole log; only the updates that were sent as signals are evaluated.
    """
    updates = common.materialize(common.updates(spark, data_dir, dedupe=False))
    rows = I.with_indicators(I.positioned_bars(common.materialize(bar_upsert(updates))))
    sent = updates.join(attempts.select(F.col("signal_seq").alias("seq")).distinct(), "seq", "left_semi")
    live = live_bar_indicators(common.without_copies(sent), rows).filter(F.col("n") >= FIRST_SIGNAL_N)
    return live.select("seq", bar_key(F.col("symbol"), F.col("start_time")).alias("key"), "close", "rsi", "macd", "kline_level")


def receiver_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver and key: the signal it holds, the newest one it was sent, and whether they are the same."""
    attempts = read_deliveries(spark, data_dir)
    signals = sent_signals(spark, data_dir, attempts).select("seq", "key", "close", "kline_level")
    return D.receiver_states(attempts, signals)


def _as_attempts(log: DataFrame) -> DataFrame:
    """A delivery log's outcomes with the columns of the table of attempts."""
    return log.select(F.xxhash64("receiver", "seq", "sent_at").alias("attempt_id"), F.col("seq").alias("signal_seq"),
                      "receiver", "sent_at", "delivered", "error")


def resend_pending(spark: SparkSession, attempts: DataFrame, signals: DataFrame, receiver: Receiver, log: str) -> DataFrame:
    """Hand every pending signal's document to its receiver once more; the pending rows before sending.

    ``attempts`` are those logged elsewhere. This job's own outcomes, good and bad, are added to the folder
    ``log``, and count in later runs: what was delivered isn't sent again, and what failed is.
    """
    known = attempts.unionByName(_as_attempts(read_log(spark, log)))
    pending = common.materialize(D.pending_deliveries(known, signals))
    documents = signal_json(pending.select(F.struct("receiver", "seq").alias("seq"), "key", "close", "rsi", "macd"))
    send_documents(documents.select("seq.receiver", "seq.seq", "payload"), receiver, log, batch=uuid.uuid4().hex)
    return pending


def signal_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals that a receiver was sent but never accepted; each document is handed to that receiver again."""
    attempts = read_deliveries(spark, data_dir)
    signals = sent_signals(spark, data_dir, attempts).select(*SIGNAL_COLUMNS)
    out = scratch_path(spark, "redelivery")
    return resend_pending(spark, attempts, signals, FolderReceiver(f"{out}/outbox"), f"{out}/attempts")
