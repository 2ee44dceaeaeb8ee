"""Declared schemas of the input tables and of the main derived tables.

Every reader passes one of these schemas, so no job ever infers a schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(28, 8)

# The broker's message log.
FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Export of the old wide-column bar store: one row per row key, text cells.
LEGACY_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("kline_level", T.StringType()),
    T.StructField("btc_volume", T.StringType()),
    T.StructField("closed", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

# The log of attempts to send signals to receivers.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("attempt_id", T.LongType()),
    T.StructField("signal_seq", T.LongType()),
    T.StructField("receiver", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("delivered", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

# The consumer's topic list.
SUBSCRIPTION_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
    T.StructField("removed_at", T.TimestampType()),
])

# Subscribed records as read from the log.
SOURCE_COLUMNS = ["seq", "topic", "received_at", "value"]

# The series key and the bar key.
SERIES_KEY = ["symbol", "kline_level"]
BAR_KEY = ["symbol", "kline_level", "start_time"]

# Columns of a bar (bar table without its seq).
BAR_COLUMNS = [
    "symbol", "kline_level", "start_time", "end_time",
    "open", "close", "high", "low", "volume", "quote_volume", "closed",
]

NUMBER_FIELDS = ["open", "close", "high", "low", "volume", "quote_volume"]

INDICATOR_COLUMNS = ["ema12", "ema26", "macd_line", "signal_line", "macd", "rsi"]

REJECT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
])
