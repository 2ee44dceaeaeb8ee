"""Shared building steps of the named jobs: from the stored log to updates and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.operators import decode as dec
from candlestream.operators.bars import bar_upsert
from candlestream.session import checkpoint_root, configure
from candlestream.sources.kline_source import subscribed_records
from candlestream.sources.tables import read_feed, read_subscriptions


def prepare(spark: SparkSession) -> SparkSession:
    configure(spark)
    checkpoint_root(spark)
    return spark


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used at the points where one expensive result feeds several branches of
    a plan (the decoded log, the bar table): without it each branch would scan
    and decode the log again.  The reliable checkpoint also cuts the lineage,
    so a lost executor does not send later stages back to the raw log.
    """
    return df.checkpoint(eager=True)


def source(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Subscribed records of the stored log."""
    prepare(spark)
    return subscribed_records(read_feed(spark, data_dir), read_subscriptions(spark, data_dir), dedupe)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subscribed record with its decoded fields and status.

    Copies of one seq are still present (they decode identically); callers
    drop them after selecting their narrow output columns, so the shuffle
    never moves the raw messages.
    """
    return dec.decode_messages(source(spark, data_dir, dedupe=False))


def decoded_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subscribed kline events and rejects, decoded and materialised: both tables come from these rows.

    Only rejects keep their message text.
    """
    return materialize(without_copies(dec.events_and_rejects(dec.decode_events(source(spark, data_dir, dedupe=False)))))


def without_copies(rows: DataFrame) -> DataFrame:
    """One row per ``seq``. Rows of one seq are identical copies, so texts can be part of the key.

    Spark then removes them by hashing; it would have to sort the rows to carry texts beside the key.
    """
    return rows.dropDuplicates(["seq", *[name for name, kind in rows.dtypes if kind == "string"]])


def updates(spark: SparkSession, data_dir: str, dedupe: bool = True,
            extra: list[str] | None = None) -> DataFrame:
    """Typed bar updates (kline_flatten rows).

    Records that cannot contain the event type ``kline`` are skipped before
    parsing.  With ``dedupe`` copies of one seq are removed after decoding,
    when the rows are narrow; bar-level last-wins needs no dedupe.
    """
    rows = source(spark, data_dir, dedupe=False).filter(dec.may_be_kline(F.col("value")))
    ups = dec.to_updates(dec.decode_events(rows), extra)
    return without_copies(ups) if dedupe else ups


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar table: latest update of every bar key (materialised once)."""
    return materialize(bar_upsert(updates(spark, data_dir, dedupe=False)))


def updates_and_bars(spark: SparkSession, data_dir: str,
                     extra: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Updates (one per seq, materialised) and the bar table derived from them,
    for jobs that need both without decoding the log twice."""
    ups = materialize(updates(spark, data_dir, dedupe=True, extra=extra))
    return ups, materialize(bar_upsert(ups.select(*[c for c in ups.columns if c not in (extra or [])])))
