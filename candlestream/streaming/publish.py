"""At-least-once delivery of signals: what to send, and what to send again.

Documents go out through the sink of :mod:`candlestream.streaming.receivers`. A document is
settled once the log says that its receiver took it; until then later runs and later
micro-batches send it again. So a restart may repeat a document but never skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from candlestream.operators.signals import signal_json
from candlestream.session import checkpoint_root
from candlestream.streaming.receivers import Receiver, send_documents


def read_log(spark: SparkSession, log: str, seq_type: T.DataType | None = None) -> DataFrame:
    """All logged outcomes; none if nothing was sent yet."""
    schema = T.StructType([T.StructField("seq", seq_type or T.LongType())]).add("receiver", "string").add("sent_at", "timestamp") \
        .add("delivered", "boolean").add("attempts", "integer").add("error", "string")
    try:
        return spark.read.schema(schema).parquet(log).select(*schema.names)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def signal_documents(signals: DataFrame, address: str | None = None) -> DataFrame:
    """``seq, receiver, payload``: each signal's JSON document, for one receiver."""
    return signal_json(signals).select("seq", F.lit(address).cast("string").alias("receiver"), "payload")


def _unsettled(documents: DataFrame, log: DataFrame) -> DataFrame:
    done = log.filter("delivered").select(F.col("seq").alias("_seq"), F.col("receiver").alias("_receiver")).distinct()
    same = (documents["seq"] == F.col("_seq")) & documents["receiver"].eqNullSafe(F.col("_receiver"))
    return documents.join(done, same, "left_anti")


def deliver(spark: SparkSession, documents: DataFrame, receiver: Receiver, log: str, batch: str) -> None:
    """Send the documents that no earlier run of this log has delivered."""
    checkpoint_root(spark)
    outcomes = read_log(spark, log, documents.schema["seq"].dataType)
    send_documents(_unsettled(documents, outcomes).checkpoint(), receiver, log, batch)


def deliver_batch(spark: SparkSession, documents: DataFrame, receiver: Receiver, folder: str, batch_id: int) -> None:
    """Send a micro-batch's documents, and those that earlier ones could not deliver.

    ``folder`` gets the log, ``deliveries``, and the documents that are still to be delivered after each
    micro-batch, ``waiting``. Only the last of those tables is read, so the cost of a micro-batch doesn't grow
    with the age of the job. A micro-batch that is repeated after a failure sends what its log doesn't hold yet.
    """
    batch = f"{batch_id:012d}"
    if batch_id:
        earlier = spark.read.schema(documents.schema).parquet(f"{folder}/waiting/batch={batch_id - 1:012d}")
        documents = documents.unionByName(earlier)
    checkpoint_root(spark)
    documents = documents.checkpoint()
    log, seq_type = f"{folder}/deliveries", documents.schema["seq"].dataType
    this_batch = f"{log}/batch={batch}"
    send_documents(_unsettled(documents, read_log(spark, this_batch, seq_type)), receiver, log, batch)
    _unsettled(documents, read_log(spark, this_batch, seq_type)).write.mode("overwrite").parquet(f"{folder}/waiting/batch={batch}")
