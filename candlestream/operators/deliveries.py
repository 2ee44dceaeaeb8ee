"""The delivery log of signals: one row per attempt to send a signal to a receiver.

Attempts have ``attempt_id, signal_seq, receiver, sent_at, delivered, error``; rows with one
``attempt_id`` are copies and count once. A null ``delivered`` is an unknown outcome and
counts as not delivered. Receivers are told apart exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["receiver", "signal_seq"]


def signal_delivery_report(attempts: DataFrame) -> DataFrame:
    """``receiver, day, attempts, delivered, failed, retried`` per receiver and UTC day.

    The last three count signals: first accepted on that day; tried, but not accepted by the end
    of the day; and tried on that day after an earlier attempt.
    """
    accepted = F.coalesce("delivered", F.lit(False))
    daily = (attempts.dropDuplicates(["attempt_id"]).groupBy(*PAIR, F.to_date("sent_at").alias("day"))
             .agg(F.count("*").alias("tries"), F.max(accepted).alias("accepted")))
    pair = Window.partitionBy(*PAIR)
    daily = (daily.withColumn("first_day", F.min("day").over(pair))
             .withColumn("accepted_day", F.min(F.when(F.col("accepted"), F.col("day"))).over(pair)))
    return daily.groupBy("receiver", "day").agg(
        F.sum("tries").alias("attempts"),
        F.count_if(F.col("accepted_day") == F.col("day")).alias("delivered"),
        F.count_if(F.col("accepted_day").isNull() | (F.col("accepted_day") > F.col("day"))).alias("failed"),
        F.count_if((F.col("day") > F.col("first_day")) | (F.col("tries") > 1)).alias("retried"))


def pending_deliveries(attempts: DataFrame, signals: DataFrame) -> DataFrame:
    """Signals that a receiver was sent but never accepted, with their latest attempt.

    ``signals`` has ``seq, key, close, rsi, macd``; attempts for any other signal are left out.
    """
    latest = F.struct("sent_at", "attempt_id")
    open_pairs = (attempts.dropDuplicates(["attempt_id"]).groupBy(*PAIR)
                  .agg(F.count("*").alias("attempts"), F.max(F.coalesce("delivered", F.lit(False))).alias("accepted"),
                       F.max("sent_at").alias("last_sent"), F.max_by(F.struct("error"), latest).alias("last"))
                  .filter(~F.col("accepted")))
    return (open_pairs.join(signals.withColumnRenamed("seq", "signal_seq"), "signal_seq")
            .select("receiver", F.col("signal_seq").alias("seq"), "key", "close", "rsi", "macd",
                    "attempts", "last_sent", F.col("last.error").alias("last_error")))


def receiver_states(attempts: DataFrame, signals: DataFrame) -> DataFrame:
    """What each receiver holds for every key that it was sent, and whether that is the newest signal.

    ``signals`` has ``seq, key, close, kline_level``; attempts for any other signal are left out. A receiver
    holds the document of its latest accepted attempt, so a retry of an old signal can replace a newer one.
    ``levels`` above 1 mean that intervals overwrite each other, as the key doesn't name them.
    """
    document, accepted = F.struct("signal_seq", "close"), F.coalesce("delivered", F.lit(False))
    sent = F.when(accepted, F.struct("sent_at", "attempt_id"))
    states = (attempts.dropDuplicates(["attempt_id"]).join(signals.withColumnRenamed("seq", "signal_seq"), "signal_seq")
              .groupBy("receiver", "key").agg(F.max_by(document, sent).alias("held"), F.max(document).alias("newest"),
                                              F.size(F.collect_set("kline_level")).cast("long").alias("levels")))
    held, newest = F.col("held.signal_seq"), F.col("newest.signal_seq")
    return states.select(
        "receiver", "key", held.alias("held_seq"), F.col("held.close").alias("held_close"), newest.alias("newest_seq"),
        F.col("newest.close").alias("newest_close"),
        F.when(held.isNull(), "missing").when(held == newest, "current").otherwise("outdated").alias("state"), "levels")
