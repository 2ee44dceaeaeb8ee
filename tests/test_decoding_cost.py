"""The log is decoded once per job, by code that Java compiles to machine code."""

from __future__ import annotations

import os
import re

import pytest
from builders import Log

from candlestream.operators import decode as dec
from candlestream.plans import common, store_jobs


def test_generated_functions_are_short_enough_to_be_compiled(spark, scratch_dir):
    path = os.path.join(scratch_dir, "messages")
    spark.createDataFrame([(1, "{}")], "seq long, value string").write.parquet(path)
    updates = dec.to_updates(dec.decode_messages(spark.read.parquet(path)))
    text = "\n".join(r[0] for r in _generated(spark, updates))
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", text)]
    assert sizes and max(sizes) < 8000


def _generated(spark, frame):
    frame.createOrReplaceTempView("decoded_updates")
    return spark.sql("EXPLAIN CODEGEN SELECT * FROM decoded_updates").collect()


def _reads_batches(frame):
    return "ArrowEvalPython" in frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [store_jobs.stored_repair, store_jobs.indicator_write_partitions])
def test_a_repair_decodes_the_log_once(spark, scratch_dir, monkeypatch, job):
    log = Log()
    log.bars("ONCE", [100 + k % 5 for k in range(40)])
    folder = log.write(os.path.join(scratch_dir, f"once-{job.__name__}"))
    calls, decode = [], dec.decode_messages
    monkeypatch.setattr(dec, "decode_messages", lambda records: calls.append(1) or decode(records))
    job(spark, folder).collect()
    assert len(calls) == 1


def test_a_replay_writes_both_tables_from_decoded_rows(spark, scratch_dir, monkeypatch):
    log = Log()
    log.bars("TWICE", [100, 101, 102])
    folder = log.write(os.path.join(scratch_dir, "replayed"))
    read = []
    monkeypatch.setattr(store_jobs.tables, "merge_last_wins", lambda spark, path, rows, *args, **options: read.append(rows.inputFiles()))
    store_jobs.replay_to_bars(spark, folder, os.path.join(scratch_dir, "replay"), 0)
    assert read == [[], []]


def test_a_rebuild_reads_regular_messages_in_batches(spark, scratch_dir, monkeypatch):
    log = Log()
    log.bars("MANY", [100, 101])
    monkeypatch.setattr(common, "materialize", lambda rows: rows)
    assert _reads_batches(common.decoded_once(spark, log.write(os.path.join(scratch_dir, "many"))))
