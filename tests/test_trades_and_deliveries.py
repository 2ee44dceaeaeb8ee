"""Back-test, repainting, half-hour bars and the delivery log, against rows worked out by hand.

All prices, signals, receivers and times are made up for the tests.
"""

from __future__ import annotations

import glob
import os
from datetime import date, datetime, timedelta

from builders import Log
from candlestream.operators import deliveries, trades
from candlestream.plans import delivery_jobs, signal_jobs
from candlestream.streaming.receivers import FolderReceiver, Receiver

T0 = datetime(2026, 3, 2)


def _at(minutes: int) -> datetime:
    return T0 + timedelta(minutes=minutes)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_trades_alternate_and_end_with_their_run(spark):
    closes = [10, 0, 20, 25, 30, 40, 8, 9]
    run = [0, 0, 0, 0, 0, 0, 6, 6]
    bars = spark.createDataFrame(
        [("AAA", "1m", _at(i), float(c), i - run[i] + 1, _at(run[i])) for i, c in enumerate(closes)],
        "symbol string, kline_level string, start_time timestamp, close double, n int, run_start timestamp")
    turns = {0: "down", 1: "up", 2: "up", 3: "down", 4: "up", 7: "up"}
    crossings = spark.createDataFrame([("AAA", "1m", _at(i), d) for i, d in turns.items()],
                                      "symbol string, kline_level string, start_time timestamp, direction string")
    got = _rows(trades.crossover_trades(bars, crossings).select(
        "entry_time", "exit_time", "entry_close", "exit_close", "bars_held", "forced", "trade_return"))
    assert got == [(_at(1), _at(3), 0.0, 25.0, 2, False, None),
                   (_at(4), _at(5), 30.0, 40.0, 1, True, 10 / 30),
                   (_at(7), _at(7), 9.0, 9.0, 0, True, 0.0)]


def test_repainted_signals_are_those_that_differ_from_the_last(spark):
    signals = spark.createDataFrame(
        [(1, "AAA", "1m", _at(0), 0.5, 40.0), (2, "AAA", "1m", _at(0), -0.5, None), (3, "AAA", "1m", _at(0), 0.1, 42.5),
         (4, "AAA", "1m", _at(1), 1e-10, 50.0), (5, "AAA", "1m", _at(1), -1e-10, 50.0), (6, "BBB", "1m", _at(0), 1.0, None)],
        "seq long, symbol string, kline_level string, start_time timestamp, macd double, rsi double")
    assert _rows(trades.signal_repaint_report(signals)) == [("AAA", "1m", 5, 2, 1, 1, 2.5), ("BBB", "1m", 1, 1, 0, 0, None)]


ATTEMPTS = [
    (1, 7, "rx-a", _at(0), False, "timeout"), (1, 7, "rx-a", _at(0), False, "timeout"),
    (2, 7, "rx-a", _at(1500), None, None), (3, 7, "rx-b", _at(5), True, None), (4, 7, "rx-b", _at(9), False, "late"),
    (5, 8, "rx-a", _at(3), False, "refused"), (6, 8, "rx-a", _at(1501), True, None), (7, 9, "rx-a", _at(4), False, "gone"),
]
LOG = "attempt_id long, signal_seq long, receiver string, sent_at timestamp, delivered boolean, error string"


def test_delivery_report_counts_signals_by_day(spark):
    first, second = date(2026, 3, 2), date(2026, 3, 3)
    got = _rows(deliveries.signal_delivery_report(spark.createDataFrame(ATTEMPTS, LOG)))
    assert got == sorted([("rx-a", first, 3, 0, 3, 0), ("rx-a", second, 2, 1, 1, 2), ("rx-b", first, 2, 1, 0, 1)], key=repr)


def test_receivers_hold_their_latest_accepted_document(spark):
    attempts = [*ATTEMPTS, (8, 9, "rx-b", _at(50), True, None), (9, 7, "rx-b", _at(60), True, None)]
    signals = spark.createDataFrame([(7, "AAA;k", 1.5, "1m"), (8, "AAA;l", 2.5, "1m"), (9, "AAA;k", 3.5, "5m")],
                                    "seq long, key string, close double, kline_level string")
    assert _rows(deliveries.receiver_states(spark.createDataFrame(attempts, LOG), signals)) == [
        ("rx-a", "AAA;k", None, None, 9, 3.5, "missing", 2), ("rx-a", "AAA;l", 8, 2.5, 8, 2.5, "current", 1),
        ("rx-b", "AAA;k", 7, 1.5, 9, 3.5, "outdated", 2)]


class Refusing(Receiver):
    def send(self, documents, address):
        raise RuntimeError("made-up outage")


def test_pending_signals_are_sent_once_more_and_then_no_longer(spark, scratch_dir):
    attempts = spark.createDataFrame(ATTEMPTS, LOG)
    signals = spark.createDataFrame([(7, "AAA;k", 1.5, None, 0.25), (8, "AAA;l", 2.5, 50.0, 0.5)],
                                    "seq long, key string, close double, rsi double, macd double")
    outbox, log = os.path.join(scratch_dir, "outbox"), os.path.join(scratch_dir, "attempts")
    pending = delivery_jobs.resend_pending(spark, attempts, signals, Refusing(), log)
    assert _rows(pending) == [("rx-a", 7, "AAA;k", 1.5, None, 0.25, 2, _at(1500), None)]
    again = delivery_jobs.resend_pending(spark, attempts, signals, FolderReceiver(outbox), log).first()
    assert (again["attempts"], again["last_error"]) == (3, "RuntimeError: made-up outage")
    with open(glob.glob(os.path.join(outbox, "rx-a", "*.jsonl"))[0], encoding="utf-8") as sent:
        assert sent.read() == '{"key":"AAA;k","close":1.5,"rsi":null,"macd":0.25}\n'
    assert delivery_jobs.resend_pending(spark, attempts, signals, FolderReceiver(outbox), log).count() == 0
    assert len(glob.glob(os.path.join(outbox, "*", "*.jsonl"))) == 1


def test_only_sent_signals_are_evaluated(spark, scratch_dir, monkeypatch):
    log = Log()
    log.bars("AAA", [100 + k % 7 for k in range(40)])
    folder = log.write(os.path.join(scratch_dir, "sent"))
    # The 10th bar has no signal yet, and no record has the number 5.
    attempts = spark.createDataFrame([(k, seq, "rx-a", _at(k), None, None) for k, seq in enumerate([100, 380, 380, 5])], LOG)
    evaluated, live = [], delivery_jobs.live_bar_indicators
    monkeypatch.setattr(delivery_jobs, "live_bar_indicators", lambda updates, rows: evaluated.append(updates.count()) or live(updates, rows))
    found = delivery_jobs.sent_signals(spark, folder, attempts).drop("kline_level").collect()
    assert found == signal_jobs.signal_feed(spark, folder).filter("seq = 380").collect() and len(found) == 1
    assert evaluated == [2]
