"""The subscribed message log: records of active topics, one row per log position.

A record is read when its topic equals (exactly, case-sensitively) an active
topic of the subscription list.  Records that appear twice under one ``seq``
are identical copies and count once; the same message delivered again under a
new ``seq`` is a separate record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.schema import FEED_SCHEMA, SOURCE_COLUMNS
from candlestream.sources.tables import read_feed, read_subscriptions


def active_topics(subscriptions: DataFrame) -> DataFrame:
    """Distinct topics the consumer reads now."""
    return subscriptions.filter(F.col("active")).select("topic").distinct()


def filter_subscribed(feed: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Keep feed rows whose topic is active in ``subscriptions``.

    One semi join for topic lists of any size, on batches and streams; Spark broadcasts the
    list while it is small.
    """
    return feed.join(active_topics(subscriptions), "topic", "left_semi")


def subscribed_records(feed: DataFrame, subscriptions: DataFrame,
                       dedupe: bool = True) -> DataFrame:
    """Subscribed records with the source columns.

    With ``dedupe`` the result has one row per ``seq``.  Callers that group
    by a key derived from the message may pass ``dedupe=False`` and remove
    the copies inside their own aggregation, which saves one shuffle of the
    raw log.
    """
    rows = filter_subscribed(feed, subscriptions).select(*SOURCE_COLUMNS)
    if dedupe:
        rows = rows.dropDuplicates(["seq"])
    return rows


def kline_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed records of the stored log, one row per seq."""
    return subscribed_records(read_feed(spark, data_dir), read_subscriptions(spark, data_dir))


def kafka_options(bootstrap_servers: str, topics: list[str], group_id: str = "candlestream",
                  max_records: int = 1_000_000) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading ``topics`` from the earliest offset.

    Progress is kept in the query's checkpoint, not in broker-side group
    offsets, so a restart resumes exactly where the last committed batch ended.
    A micro-batch takes ``max_records`` at most, so the history of the topics comes in parts.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(max_records),
        "failOnDataLoss": "true",
        "kafka.group.id": group_id,
    }


def kafka_records(stream: DataFrame) -> DataFrame:
    """Map Kafka source rows of any number of topics to the source columns.

    Offsets repeat across topics and partitions, so only topic, partition and offset together tell a
    record. ``seq`` is a struct of them behind the time of arrival: it is unique, and it orders the
    records of all topics by arrival, ties by topic, partition and offset. Lists of topics may
    change between runs without changing the ``seq`` of any record.
    """
    seq = F.struct(F.col("timestamp").alias("received_at"), "topic", "partition", "offset")
    return stream.select(seq.alias("seq"), "topic", F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))


def read_feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream of Parquet files with the declared schema.

    All files present are one batch, within which updates go by ``seq`` whatever the files'
    times. With ``max_files_per_trigger``, files come in the order of their modification times,
    which must then follow the log. The stream checkpoint records which files were processed,
    so a restart neither loses nor repeats input; old files are never skipped.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_path)
