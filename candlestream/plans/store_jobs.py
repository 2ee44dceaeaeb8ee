"""Batch jobs that write tables: replaying the log into the bar table, publishing signals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.keys import bar_key
from candlestream.operators import decode as dec
from candlestream.operators.bars import BAR_TABLE_COLUMNS, bar_upsert
from candlestream.operators import indicators as I
from candlestream.operators import legacy as L
from candlestream.operators import store
from candlestream.operators import signals as S
from candlestream.plans import common, ingest
from candlestream.plans.report_jobs import late_update_repair, repaired_rows
from candlestream.session import scratch_path
from candlestream.sources.kline_source import subscribed_records
from candlestream.schema import BAR_COLUMNS, INDICATOR_COLUMNS
from candlestream.sources.tables import read_feed, read_legacy, read_subscriptions
from candlestream.streaming import tables
from candlestream.streaming.publish import deliver, signal_documents
from candlestream.streaming.receivers import FolderReceiver, Receiver

BAR_KEY = ["symbol", "kline_level", "start_time"]


def replay_to_bars(spark: SparkSession, data_dir: str, out_dir: str, batch_id: int,
                   seq_from: int | None = None, seq_to: int | None = None) -> None:
    """Replay the stored log (optionally one seq range) into ``out_dir``/bars and /rejects.

    Each run writes one delta per table under ``batch_id``; the bar table
    resolves last-wins by seq across deltas and the rejects by seq, so a rerun,
    or the log split into consecutive seq ranges, gives the same tables.
    """
    common.prepare(spark)
    feed = read_feed(spark, data_dir)
    if seq_from is not None:
        feed = feed.filter(F.col("seq") >= seq_from)
    if seq_to is not None:
        feed = feed.filter(F.col("seq") < seq_to)
    records = subscribed_records(feed, read_subscriptions(spark, data_dir), dedupe=False)
    decoded = common.materialize(dec.events_and_rejects(dec.decode_events(records)))
    tables.merge_last_wins(spark, f"{out_dir}/bars", dec.to_updates(decoded), BAR_KEY, "seq",
                           batch_id, reducer=bar_upsert)
    rejects = dec.kline_rejects(decoded)
    tables.merge_last_wins(spark, f"{out_dir}/rejects", rejects, ["seq"], "seq", batch_id)


def read_bar_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_resolved(spark, f"{out_dir}/bars", BAR_KEY, "seq").select(*BAR_TABLE_COLUMNS)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return tables.read_resolved(spark, f"{out_dir}/rejects", ["seq"], "seq")


def kline_replay_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole stored log into a fresh bar table and rejects table; the bar table."""
    out = scratch_path(spark, "replay")
    replay_to_bars(spark, data_dir, out, batch_id=0)
    return read_bar_table(spark, out)


def publish_signals(spark: SparkSession, signals: DataFrame, out_dir: str, receiver: Receiver,
                    batch_id: int = 0) -> DataFrame:
    """Store the signals and deliver each JSON document at least once.

    The signal table and the delivery log are kept under ``out_dir``; a rerun sends only what the log doesn't
    show as delivered, whether it has the same ``batch_id`` or a later one.
    """
    tables.merge_last_wins(spark, f"{out_dir}/signals", signals, ["seq"], "seq", batch_id)
    stored = tables.read_resolved(spark, f"{out_dir}/signals", ["seq"], "seq").select(*S.SIGNAL_COLUMNS)
    deliver(spark, signal_documents(stored), receiver, f"{out_dir}/deliveries", f"{batch_id:012d}")
    return stored


def signal_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal table of the whole log, each signal also delivered to a folder of documents."""
    out = scratch_path(spark, "publish")
    ups, bars = common.updates_and_bars(spark, data_dir)
    rows = I.with_indicators(I.positioned_bars(bars))
    signals = S.signal_feed(S.live_bar_indicators(ups, rows))
    return publish_signals(spark, signals, out, FolderReceiver(f"{out}/outbox"))


def migrate_legacy_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the typed old store to ``out_dir``/store (partitioned by interval and day)
    and the legacy rows it leaves out, with the reason, to ``out_dir``/excluded."""
    common.prepare(spark)
    legacy = read_legacy(spark, data_dir)
    store.write_partitioned(L.legacy_bar_migration(legacy), f"{out_dir}/store")
    L.legacy_excluded(legacy).write.mode("overwrite").parquet(f"{out_dir}/excluded")
    return store.read_partitioned(spark, f"{out_dir}/store")


def merge_feed_into_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the merged bar table (store rows plus the feed's latest bars) to ``out_dir``/merged.

    Rerunning with the same feed rewrites the same partitions with the same rows.
    """
    store_rows = store.read_partitioned(spark, f"{out_dir}/store").drop("written_at")
    merged = L.bar_store_merge(store_rows, common.bars(spark, data_dir))
    store.write_partitioned(merged, f"{out_dir}/merged")
    return store.read_partitioned(spark, f"{out_dir}/merged")


def write_indicator_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the indicator table of the stored log, partitioned by interval and day."""
    store.write_partitioned(I.bar_indicator_table(common.bars(spark, data_dir)), path)
    return store.read_partitioned(spark, path)


def _write_and_repair(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the indicator table to ``path``; the rows that late updates affect, from the same decoded log."""
    updates, bars = common.updates_and_bars(spark, data_dir, extra=["received_at"])
    store.write_partitioned(I.bar_indicator_table(bars), path)
    return common.materialize(repaired_rows(updates, bars))


def repair_indicator_table(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Overwrite only the rows of series with late updates, from their earliest late bar on."""
    return store.upsert_rows(spark, path, late_update_repair(spark, data_dir))


def upsert_indicators_into_store(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Add the six indicator columns to the merged bar table's rows in place."""
    merged = store.read_partitioned(spark, f"{out_dir}/merged")
    rows = I.with_indicators(I.positioned_bars(merged), keep=BAR_COLUMNS + ["source", "n", "depth", "linked",
                                                                            "row_in_series", "gain7"])
    return store.add_columns(spark, f"{out_dir}/merged", rows, INDICATOR_COLUMNS)


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` partitioned by interval and day, and read them back."""
    store.write_partitioned(rows, path)
    return store.read_partitioned(spark, path).select(*rows.columns)


def stored_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects table of the log; its rows as stored."""
    path = scratch_path(spark, "rejects")
    ingest.kline_rejects(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar table of the log; its rows as stored."""
    common.prepare(spark)
    rows = bar_upsert(common.updates(spark, data_dir, dedupe=False))
    return _stored(spark, rows, scratch_path(spark, "bars"))


def stored_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table and the rejects table of the log; the indicator rows as stored."""
    decoded = common.decoded_once(spark, data_dir)
    dec.kline_rejects(decoded).write.parquet(scratch_path(spark, "rejects"))
    rows = I.bar_indicator_table(common.materialize(bar_upsert(dec.to_updates(decoded))))
    return _stored(spark, rows, scratch_path(spark, "indicators"))


def stored_legacy_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed old store, and the rows it leaves out with their reasons; the typed rows as stored."""
    common.prepare(spark)
    return migrate_legacy_store(spark, data_dir, scratch_path(spark, "legacy")).select(*L.MIGRATED_COLUMNS)


def stored_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the old store with the feed's latest bars upserted; the merged rows as stored."""
    common.prepare(spark)
    out = scratch_path(spark, "merge")
    migrate_legacy_store(spark, data_dir, out)
    return merge_feed_into_store(spark, data_dir, out).select(*BAR_COLUMNS, "source")


def stored_indicator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged bar table, then add the indicators to its rows in place; the rows as stored."""
    common.prepare(spark)
    out = scratch_path(spark, "upsert")
    migrate_legacy_store(spark, data_dir, out)
    merge_feed_into_store(spark, data_dir, out)
    return upsert_indicators_into_store(spark, data_dir, out).select(*BAR_COLUMNS, "source", *INDICATOR_COLUMNS)


def stored_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table, then overwrite the rows that late updates affect; these rows as stored."""
    path = scratch_path(spark, "repair")
    rows = _write_and_repair(spark, data_dir, path)
    return store.upsert_rows(spark, path, rows).join(rows.select(*store.KEY), store.KEY, "left_semi").select(*rows.columns)


def indicator_write_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the indicator table and repair it after late updates; its partitions, and which the repair overwrote."""
    path = scratch_path(spark, "partitions")
    repaired = _write_and_repair(spark, data_dir, path)
    partition = ["kline_level", "day"]
    stored = (store.with_partition(store.upsert_rows(spark, path, repaired)).groupBy(*partition)
              .agg(F.count("*").alias("rows"), F.count_distinct("symbol").alias("symbols")))
    changed = store.with_partition(repaired).groupBy(*partition).agg(F.count("*").alias("changed"))
    return (stored.join(changed, partition, "left")
            .select(*partition, "rows", "symbols", F.coalesce("changed", F.lit(0)).alias("repair_rows"))
            .withColumn("overwritten", F.col("repair_rows") > 0))


def rebuild_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replace the tables ``bars``, ``rejects``, ``indicators`` and ``signals`` in ``out_dir`` from the whole log."""
    decoded = common.decoded_once(spark, data_dir)
    updates = dec.to_updates(decoded)
    bars = common.materialize(bar_upsert(updates))
    rows = common.materialize(I.with_indicators(I.positioned_bars(bars)))
    live = S.live_bar_indicators(updates, rows).filter(F.col("n") >= S.FIRST_SIGNAL_N)
    rejects = dec.kline_rejects(decoded, ["received_at"])
    built = {"bars": bars, "rejects": rejects, "indicators": rows.select(*I.INDICATOR_TABLE_COLUMNS),
             "signals": live.select("seq", *BAR_KEY, bar_key(F.col("symbol"), F.col("start_time")).alias("key"),
                                    "close", "rsi", "macd")}
    for name, table in built.items():
        table.write.option("partitionOverwriteMode", "static").mode("overwrite").parquet(f"{out_dir}/{name}")


def stored_tables_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows, series and exact sum of closes per day of each table that ``rebuild_tables`` stored."""
    series = F.count_distinct("symbol", "kline_level")
    close_sum, nothing = F.sum("close"), F.max(F.lit(None))
    parts = []
    for name, time, n_series, total in [("bars", "start_time", series, close_sum), ("rejects", "received_at", nothing, nothing),
                                        ("indicators", "start_time", series, close_sum), ("signals", "start_time", series, nothing)]:
        parts.append(spark.read.parquet(f"{out_dir}/{name}").groupBy(F.to_date(time).alias("day"))
                     .agg(F.count("*").alias("rows"), n_series.cast("long").alias("series"),
                          total.cast("decimal(38,8)").alias("close_sum"))
                     .select(F.lit(name).alias("table_name"), "day", "rows", "series", "close_sum"))
    return reduce(DataFrame.unionByName, parts)


def stored_tables_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored bar, reject, indicator and signal tables in one run; what each holds, by day."""
    common.prepare(spark)
    out = scratch_path(spark, "rebuild")
    rebuild_tables(spark, data_dir, out)
    return stored_tables_report(spark, out)
