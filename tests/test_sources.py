"""Source adapters: Kafka rows map to the log's columns and decode like stored records."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from builders import BASE_MS, kline
from candlestream.operators import decode as dec
from candlestream.operators.bars import counted_bars
from candlestream.sources.kline_source import kafka_options, kafka_records


def test_kafka_options_read_from_the_earliest_offset():
    opts = kafka_options("broker:9092", ["mkt.aaa", "mkt.bbb"])
    assert opts["subscribe"] == "mkt.aaa,mkt.bbb" and opts["startingOffsets"] == "earliest"


def test_kafka_rows_become_log_records(spark):
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # made-up broker rows in the Kafka source's schema
    rows = [(None, bytearray(kline("AAA", BASE_MS, 1, 2).encode()), "mkt.aaa", 0, 5, at, 0),
            (None, bytearray(b"{bad"), "mkt.aaa", 0, 6, at, 0),
            (None, bytearray(kline("AAA", BASE_MS, 1, 3).encode()), "mkt.aaa", 1, 6, at, 0),
            (None, bytearray(b"{bad"), "mkt.bbb", 0, 6, at, 0)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                     "timestamp timestamp, timestampType int")
    records = kafka_records(df)
    assert records.columns == ["seq", "topic", "received_at", "value"]
    decoded = sorted((tuple(r["seq"])[1:], r["status"]) for r in dec.decode_messages(records).collect())
    assert decoded == [(("mkt.aaa", 0, 5), "update"), (("mkt.aaa", 0, 6), "unparseable"), (("mkt.aaa", 1, 6), "update"),
                       (("mkt.bbb", 0, 6), "unparseable")]


def test_the_last_arrival_wins_whatever_its_topic_and_offset(spark):
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # made-up broker rows: the later message has the smaller offset and comes on another symbol's topic
    rows = [(bytearray(kline("AAA", BASE_MS, 1, 2).encode()), "mkt.aaa", 0, 900, at),
            (bytearray(kline("AAA", BASE_MS, 1, 3).encode()), "mkt.bbb", 2, 4, at + timedelta(hours=3))]
    records = kafka_records(spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp"))
    parts = [counted_bars(dec.to_updates(dec.decode_messages(records.filter(F.col("topic") == t)))) for t in ("mkt.aaa", "mkt.bbb")]
    bar = counted_bars(parts[1].unionByName(parts[0])).first()
    assert (float(bar["close"]), tuple(bar["seq"])[1:], bar["updates"]) == (3.0, ("mkt.bbb", 2, 4), 2)
