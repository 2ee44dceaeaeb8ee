"""Partitioned table writes: idempotent reruns, partial repairs, adding columns in place."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from candlestream.operators import store
from candlestream.plans import report_jobs, store_jobs

KEY = ["symbol", "kline_level", "start_time"]


def _same(a, b):
    cols = sorted(a.columns)
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_indicator_table_rerun_and_repair(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.01")
    path = os.path.join(scratch_dir, "indicators")
    first = store_jobs.write_indicator_table(spark, data_dir, path).collect()
    again = store_jobs.write_indicator_table(spark, data_dir, path)
    assert len(first) == again.count()

    # Spoil every RSI, then repair: rows of late series from their first late bar are
    # rewritten from the final bars; all other rows keep the spoiled value.
    spoiled = store.read_partitioned(spark, path).withColumn("rsi", F.lit(-1.0)).checkpoint()
    store.write_partitioned(spoiled, path)
    repaired = store_jobs.repair_indicator_table(spark, data_dir, path)
    late = report_jobs.late_update_repair(spark, data_dir)
    fixed = repaired.join(late.select(*KEY), KEY, "left_semi")
    untouched = repaired.join(late.select(*KEY), KEY, "left_anti")
    assert fixed.count() == late.count() > 0
    assert _same(fixed.select(*late.columns), late)
    assert untouched.filter(F.col("rsi") != -1.0).count() == 0
    assert repaired.count() == len(first)


def test_replay_in_two_seq_ranges_equals_one_run(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    whole, parts = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "parts")
    store_jobs.replay_to_bars(spark, data_dir, whole, batch_id=0)
    store_jobs.replay_to_bars(spark, data_dir, whole, batch_id=1)        # rerun: nothing changes
    seqs = sorted(r["seq"] for r in spark.read.parquet(os.path.join(data_dir, "kline_feed.parquet"))
                  .select("seq").distinct().collect())
    middle = seqs[len(seqs) // 2]
    store_jobs.replay_to_bars(spark, data_dir, parts, batch_id=0, seq_to=middle)
    store_jobs.replay_to_bars(spark, data_dir, parts, batch_id=1, seq_from=middle)
    a, b = store_jobs.read_bar_table(spark, whole), store_jobs.read_bar_table(spark, parts)
    assert _same(a, b) and a.count() > 1000
    assert _same(store_jobs.read_rejects(spark, whole), store_jobs.read_rejects(spark, parts))


def test_adding_the_same_columns_again_rewrites_no_partition(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "store")
    store_jobs.migrate_legacy_store(spark, data_dir, out)
    store_jobs.merge_feed_into_store(spark, data_dir, out)
    first = store_jobs.upsert_indicators_into_store(spark, data_dir, out).count()
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(os.path.join(out, "merged"))
                   for f in fs if f.endswith(".parquet"))
    stamps = [os.path.getmtime(f) for f in files]
    second = store_jobs.upsert_indicators_into_store(spark, data_dir, out).count()
    after = sorted(os.path.join(d, f) for d, _, fs in os.walk(os.path.join(out, "merged"))
                   for f in fs if f.endswith(".parquet"))
    assert first == second and after == files and [os.path.getmtime(f) for f in after] == stamps


def test_partitions_keep_every_interval_label(spark, scratch_dir):
    path = os.path.join(scratch_dir, "labels")
    rows = spark.sql("SELECT 'AAA' symbol, explode(array('', '1', '1m', ' 1M')) kline_level, timestamp'2026-03-02' start_time")
    store.write_partitioned(rows, path)
    assert _same(store.read_partitioned(spark, path), rows)


def test_rebuilt_tables_agree_and_a_rerun_replaces_them(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    reports = []
    for _ in range(2):
        store_jobs.rebuild_tables(spark, data_dir, scratch_dir)
        reports.append(sorted(map(tuple, store_jobs.stored_tables_report(spark, scratch_dir).collect()), key=repr))
    assert reports[0] == reports[1]
    bars, indicators = ([r[1:] for r in reports[0] if r[0] == name] for name in ("bars", "indicators"))
    assert bars == indicators != []


def test_write_partitions_cover_all_bars_and_repairs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    parts = store_jobs.indicator_write_partitions(spark, data_dir).collect()
    assert sum(r["rows"] for r in parts) == store_jobs.stored_bars(spark, data_dir).count()
    assert sum(r["repair_rows"] for r in parts) == report_jobs.late_update_repair(spark, data_dir).count()
