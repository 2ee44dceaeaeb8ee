"""Signal delivery is at least once: failures are recorded and sent again later."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from candlestream.plans.store_jobs import publish_signals
from candlestream.streaming.publish import deliver_batch, read_log, signal_documents
from candlestream.streaming.receivers import FolderReceiver, send_documents


class FlakyReceiver(FolderReceiver):
    """Refuses every document whose key is in ``down`` (a made-up receiver outage)."""

    def __init__(self, folder: str, down: set[str]):
        super().__init__(folder)
        self.down = down

    def send(self, documents, address):
        accepted = [d for d in documents if json.loads(d)["key"] not in self.down]
        if accepted:
            super().send(accepted, address)
        return [("receiver unavailable" if json.loads(d)["key"] in self.down else None) for d in documents]


class BreakingReceiver(FolderReceiver):
    """Takes documents, but the task that sends the one with ``key`` breaks off at its end (a made-up crash)."""

    def __init__(self, folder: str, key: str):
        super().__init__(folder)
        self.key, self.breaks = key, False

    def send(self, documents, address):
        self.breaks |= any(json.loads(d)["key"] == self.key for d in documents)
        return super().send(documents, address)

    def finish(self):
        if self.breaks:
            raise RuntimeError("lost executor")
        return super().finish()


def _signals(spark):
    rows = [(1, "AAA;2026-03-02 00:36:00 UTC", 10.5, 55.0, 0.1),
            (2, "BBB;2026-03-02 00:36:00 UTC", 20.25, None, -0.2),
            (3, "AAA;2026-03-02 00:37:00 UTC", 10.75, 60.0, 0.15)]
    return spark.createDataFrame(rows, "seq long, key string, close double, rsi double, macd double")


def _sent(folder):
    docs = []
    for name in glob.glob(os.path.join(folder, "*.jsonl")):
        with open(name, encoding="utf-8") as handle:
            docs += [json.loads(line) for line in handle if line.strip()]
    return docs


def test_failed_sends_are_logged_and_retried_on_the_next_run(spark, scratch_dir):
    outbox = os.path.join(scratch_dir, "outbox")
    out = os.path.join(scratch_dir, "publish")
    signals = _signals(spark)
    table = publish_signals(spark, signals, out, FlakyReceiver(outbox, {"BBB;2026-03-02 00:36:00 UTC"}), 0)
    assert table.count() == 3
    log = spark.read.parquet(f"{out}/deliveries").collect()
    failed = [r for r in log if not r["delivered"]]
    assert [r["seq"] for r in failed] == [2] and failed[0]["attempts"] == 3 and failed[0]["error"]
    assert sorted(d["key"] for d in _sent(outbox)) == sorted(
        ["AAA;2026-03-02 00:36:00 UTC", "AAA;2026-03-02 00:37:00 UTC"])

    publish_signals(spark, signals, out, FolderReceiver(outbox), 1)
    docs = _sent(outbox)
    assert len(docs) == 3
    bbb = [d for d in docs if d["key"].startswith("BBB")][0]
    assert bbb["rsi"] is None and bbb["close"] == 20.25 and set(bbb) == {"key", "close", "rsi", "macd"}


def test_a_replayed_batch_keeps_its_log_and_sends_nothing_again(spark, scratch_dir):
    outbox, out = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "publish")
    for _ in range(2):
        publish_signals(spark, _signals(spark), out, FolderReceiver(outbox), 0)
    assert len(_sent(outbox)) == 3
    assert spark.read.parquet(f"{out}/deliveries").count() == 3


def test_a_task_that_breaks_off_leaves_nothing_delivered_and_nothing_is_skipped(spark, scratch_dir):
    outbox, log = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "log")
    documents = signal_documents(_signals(spark).repartition(3, "seq"))
    with pytest.raises(Exception, match="lost executor"):
        send_documents(documents, BreakingReceiver(outbox, "BBB;2026-03-02 00:36:00 UTC"), log, "first")
    assert _sent(outbox) == [] and read_log(spark, log).count() == 0
    send_documents(documents, FolderReceiver(outbox), log, "second")
    assert len(_sent(outbox)) == 3 and read_log(spark, log).filter("delivered").count() == 3


def test_micro_batches_carry_undelivered_documents_on(spark, scratch_dir):
    outbox, signals = os.path.join(scratch_dir, "outbox"), _signals(spark)
    down = FlakyReceiver(outbox, {"BBB;2026-03-02 00:36:00 UTC"})
    documents = [signal_documents(signals.filter(f"seq = {seq}")) for seq in (1, 2, 3)]
    for batch_id, receiver in enumerate([down, down, down]):
        deliver_batch(spark, documents[batch_id], receiver, scratch_dir, batch_id)
    assert {r.seq: r.n for r in read_log(spark, f"{scratch_dir}/deliveries").filter("not delivered").groupBy("seq")
            .agg(F.count("*").alias("n")).collect()} == {2: 2}
    for _ in range(2):      # the micro-batch is repeated after a restart
        deliver_batch(spark, documents[0].limit(0), FolderReceiver(outbox), scratch_dir, 3)
    assert sorted(d["close"] for d in _sent(outbox)) == [10.5, 10.75, 20.25]
    assert spark.read.parquet(f"{scratch_dir}/waiting/batch=000000000003").count() == 0
