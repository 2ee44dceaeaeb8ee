"""Streaming feed monitor: records, kline updates and rejects per topic per arrival minute.

The stream stores one narrow row for every record, whenever it arrives, and the counts are
taken on reading. So neither a topic that lags behind the others nor a copy of a record in
a later batch changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators import decode as dec
from candlestream.streaming import tables


def record_outcomes(records: DataFrame) -> DataFrame:
    """``seq, topic, window_start, status`` of every log record (all topics)."""
    decoded = dec.decode_messages(records.select("seq", "topic", "received_at", "value"))
    return decoded.select("seq", "topic", F.date_trunc("minute", "received_at").alias("window_start"), "status")


def run_topic_rates(spark: SparkSession, records: DataFrame, out_dir: str, checkpoint: str,
                    trigger: dict | None = None):
    """Start the monitor; each batch's record outcomes go to a delta of the table at ``out_dir``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.write_delta(batch, out_dir, batch_id)

    return (record_outcomes(records).writeStream.outputMode("append").foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_topic_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-minute counts over all records stored so far; copies of one log position count once."""
    rows = spark.read.parquet(out_dir).dropDuplicates(["seq"])
    return rows.groupBy("topic", "window_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "update").alias("kline_updates"),
        F.count_if(F.col("status").isin(*dec.REJECT_REASONS)).alias("rejects"))
