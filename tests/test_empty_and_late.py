"""Tables without rows, and late updates whose time of arrival doesn't follow the log. All messages are made up."""

from __future__ import annotations

import os
from datetime import timedelta

from builders import BASE, BASE_MS, Log, kline
from candlestream.plans import report_jobs, store_jobs


def test_merge_and_indicators_without_an_old_store(spark, scratch_dir):
    log = Log()
    log.bars("AAA", [10.0 + i % 3 for i in range(40)])
    folder = log.write(os.path.join(scratch_dir, "data"))
    assert store_jobs.stored_legacy_bars(spark, folder).count() == 0
    merged = store_jobs.stored_merge(spark, folder)
    assert merged.count() == merged.filter("source = 'feed'").count() == 40
    assert store_jobs.stored_indicator_upsert(spark, folder).filter("macd is not null").count() == 6


def test_stored_tables_of_an_empty_log_keep_their_columns(spark, scratch_dir):
    folder = Log().write(os.path.join(scratch_dir, "data"), topics=["mkt.aaa"])
    for job in (store_jobs.stored_bars, store_jobs.stored_indicators, store_jobs.stored_merge, store_jobs.stored_repair):
        stored = job(spark, folder)
        assert stored.count() == 0 and {"symbol", "kline_level", "start_time", "close"} <= set(stored.columns)


def test_an_update_is_late_by_its_place_in_the_log(spark, scratch_dir):
    log = Log()
    log.add(kline("AAA", BASE_MS, 1, 2), symbol="AAA", at=BASE + timedelta(minutes=9))
    log.add(kline("AAA", BASE_MS + 60_000, 2, 3), symbol="AAA", at=BASE + timedelta(minutes=8))
    late = log.add(kline("AAA", BASE_MS, 1, 5), symbol="AAA", at=BASE + timedelta(minutes=2))
    found = report_jobs.late_bar_update(spark, log.write(os.path.join(scratch_dir, "data"))).collect()
    assert [(r["seq"], r["changed"]) for r in found] == [(late, True)]
