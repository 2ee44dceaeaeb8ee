"""Edge cases of the bar, history and indicator rules on small made-up logs."""

from __future__ import annotations

import os

from builders import BASE_MS, Log, kline
from candlestream.plans import bar_jobs, history_jobs, ingest, report_jobs, stream_jobs


def _write(log: Log, scratch_dir: str, name: str) -> str:
    return log.write(os.path.join(scratch_dir, name))


def test_gain_denominator(spark, scratch_dir):
    log = Log()
    log.bars("GAIN", [125, 100], opens=[100, 125])
    folder = _write(log, scratch_dir, "gain")
    gains = [r["gain"] for r in bar_jobs.bar_gain(spark, folder).orderBy("start_time").collect()]
    assert gains == [0.2, -0.2]


def test_am_and_pm_are_two_bars_with_two_keys(spark, scratch_dir):
    log = Log()
    log.add(kline("AMPM", BASE_MS + 3600_000, 1, 2), symbol="AMPM")
    log.add(kline("AMPM", BASE_MS + 13 * 3600_000, 1, 2), symbol="AMPM")
    folder = _write(log, scratch_dir, "ampm")
    keys = sorted(r["key"] for r in bar_jobs.bar_key(spark, folder).collect())
    assert keys == ["AMPM;2026-03-02 01:00:00 UTC", "AMPM;2026-03-02 13:00:00 UTC"]


def test_revisions_collapse_to_the_last_arrival(spark, scratch_dir):
    log = Log()
    log.add(kline("REV", BASE_MS, 10, 11, False), symbol="REV")
    log.add(kline("REV", BASE_MS, 10, 12, True), symbol="REV")
    last = log.add(kline("REV", BASE_MS, 10, 9, False), symbol="REV")
    log.add(kline("REV", BASE_MS + 60_000, 9, 10, True), symbol="REV")
    folder = _write(log, scratch_dir, "rev")
    bars = bar_jobs.bar_upsert(spark, folder).orderBy("start_time").collect()
    assert len(bars) == 2 and bars[0]["seq"] == last and not bars[0]["closed"]
    assert float(bars[0]["close"]) == 9.0
    hist = history_jobs.bar_history(spark, folder).orderBy("start_time").collect()
    assert [len(h["history"]) for h in hist] == [1, 1]


def test_unclosed_bar_starts_a_new_run(spark, scratch_dir):
    log = Log()
    closed = [True] * 30
    closed[19] = False
    log.bars("OPEN", [100 + i for i in range(30)], closed=closed)
    folder = _write(log, scratch_dir, "open")
    runs = sorted(bar_jobs.bar_runs(spark, folder).collect(), key=lambda r: r["start_time"])
    assert runs[20]["n"] == 1 and not runs[20]["linked"] and runs[19]["n"] == 20
    report = report_jobs.unclosed_bar_report(spark, folder).collect()
    assert len(report) == 1 and report[0]["start_time"] == runs[19]["start_time"]


def test_prefix_symbols_and_two_intervals_are_separate_series(spark, scratch_dir):
    log = Log()
    log.bars("AB", [1, 2, 3])
    log.bars("ABC", [5, 6, 7])
    log.bars("AB", [1, 2], level="5m")
    folder = _write(log, scratch_dir, "prefix")
    runs = bar_jobs.bar_runs(spark, folder).collect()
    series = {(r["symbol"], r["kline_level"]) for r in runs}
    assert series == {("AB", "1m"), ("ABC", "1m"), ("AB", "5m")}
    assert max(r["row_in_series"] for r in runs if r["symbol"] == "AB" and r["kline_level"] == "1m") == 3


def test_bad_input_goes_to_rejects_and_other_events_are_dropped(spark, scratch_dir):
    log = Log()
    # made-up malformed records for the test
    log.add("{bad", symbol="BAD")
    log.add('{"e":"kline","E":1,"s":"BAD"}', symbol="BAD")
    log.add('{"e":"trade","s":"BAD","p":"1.0"}', symbol="BAD")
    log.add(None, symbol="BAD")
    log.add(kline("BAD", BASE_MS, 1, 2, h=3, lo=1).replace('"c": "2.00000000"', '"c": "n/a"'), symbol="BAD")
    log.add(kline("BAD", BASE_MS, 1, 2).replace('"x": true', '"x": "true"'), symbol="BAD")
    log.add(kline("BAD", BASE_MS, 1, 2), symbol="BAD")
    folder = _write(log, scratch_dir, "bad")
    reasons = sorted(r["reason"] for r in ingest.kline_rejects(spark, folder).collect())
    assert reasons == ["bad_value", "bad_value", "missing_field", "unparseable", "unparseable"]
    assert ingest.kline_flatten(spark, folder).count() == 1
    assert ingest.kline_event_filter(spark, folder).count() == 4


def test_late_update_is_detected_and_stored(spark, scratch_dir):
    log = Log()
    log.bars("LATE", [100 + i for i in range(40)])
    seq = log.add(kline("LATE", BASE_MS + 9 * 60_000, 109, 150), symbol="LATE")
    folder = _write(log, scratch_dir, "late")
    late = report_jobs.late_bar_update(spark, folder).collect()
    assert [r["seq"] for r in late] == [seq] and late[0]["changed"]
    bars = sorted(bar_jobs.bar_upsert(spark, folder).collect(), key=lambda r: r["start_time"])
    assert float(bars[9]["close"]) == 150.0
    repair = report_jobs.late_update_repair(spark, folder).count()
    assert repair == 31


def test_only_active_topics_are_read(spark, scratch_dir):
    log = Log()
    log.bars("AAA", [1, 2, 3])
    log.bars("BBB", [4, 5])
    log.add(kline("CCC", BASE_MS, 1, 2), symbol="CCC")
    folder = log.write(os.path.join(scratch_dir, "topics"), topics=["mkt.aaa", "mkt.bbb"])
    assert ingest.kline_source(spark, folder).count() == 5


def test_no_message_stops_the_jobs(spark, scratch_dir):
    log = Log()
    good = kline("AAA", BASE_MS, 1, 2)
    log.add(good, symbol="AAA")
    # made-up corrupted records for the test
    late, early = (good.replace(str(BASE_MS), str(ms)) for ms in (9 * 10**18, -10**17))
    bad = {log.add(late, symbol="AAA"): "bad_value", log.add(early, symbol="AAA"): "bad_value"}
    for text in (f"{good} xyz", f"{good}{good}", f"{good},{good}", f"{good}],[{good}", f"{good},0],[0"):
        bad[log.add(text, symbol="AAA")] = "unparseable"
    log.add(f" {good}\n", symbol="AAA")
    folder = _write(log, scratch_dir, "survive")
    assert {r["seq"]: r["reason"] for r in ingest.kline_rejects(spark, folder).collect()} == bad
    assert bar_jobs.bar_upsert(spark, folder).count() == 1
    assert stream_jobs.stream_ingest(spark, folder).count() == 1
