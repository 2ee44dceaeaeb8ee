"""Jobs without reference SQL: checked by brute force, round trips or their batch equivalents."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from candlestream.plans import (history_jobs, legacy_jobs, report_jobs, signal_jobs,
                                stream_jobs)

KEY = ["symbol", "kline_level", "start_time"]


def _rank_ok(values: list[float], q: float, got: float, tolerance: float) -> bool:
    """``got`` is a value of ``values`` whose rank is within tolerance of ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = math.ceil(tolerance * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return any(abs(r - target) <= slack for r in ranks) or \
        ordered[max(0, target - 1 - slack)] <= got <= ordered[min(n - 1, target - 1 + slack)]


def test_arrival_lag_quantiles_have_ranks_within_a_tenth_of_a_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    from candlestream.plans import common
    ups = common.updates(spark, data_dir, extra=["received_at"]).filter("closed").select(
        "kline_level", ((F.unix_micros("received_at") - F.unix_micros("end_time")) / 1e6).alias("lag")).toPandas()
    got = report_jobs.arrival_lag_quantiles(spark, data_dir).toPandas()
    groups = ups.groupby("kline_level")["lag"].apply(list).to_dict()
    assert set(got.kline_level) == set(groups)
    for r in got.itertuples(index=False):
        values = groups[r.kline_level]
        assert r.updates == len(values) and r.max_lag == max(values)
        assert _rank_ok(values, 0.5, r.p50, 0.001) and _rank_ok(values, 0.99, r.p99, 0.001)


def test_wide_history_cells_round_trip_to_the_history(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    wide = {tuple(r[k] for k in KEY): r["cells"] for r in history_jobs.bar_history_wide(spark, data_dir).collect()}
    hist = {tuple(r[k] for k in KEY): r["history"] for r in history_jobs.bar_history(spark, data_dir).collect()}
    assert wide.keys() == hist.keys()
    for key, items in hist.items():
        cells = wide[key]
        assert len(cells) == 4 * len(items) - sum(1 for h in items if h["gain"] is None)
        for p, h in enumerate(items):
            assert Decimal(cells[f"closed-{p:02d}"]) == h["close"]
            assert Decimal(cells[f"open-{p:02d}"]) == h["open"] and len(cells[f"open-{p:02d}"].split(".")[1]) == 8
            assert Decimal(cells[f"volume-{p:02d}"]) == h["volume"]
            if h["gain"] is not None:
                assert float(cells[f"gain-{p:02d}"]) == h["gain"] and len(cells[f"gain-{p:02d}"].split(".")[1]) == 7


def test_signal_json_parses_back_to_the_signal(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    feed = {r["seq"]: r for r in signal_jobs.signal_feed(spark, data_dir).collect()}
    docs = {r["seq"]: json.loads(r["payload"]) for r in signal_jobs.signal_json(spark, data_dir).collect()}
    assert docs.keys() == feed.keys() and docs
    for seq, doc in docs.items():
        row = feed[seq]
        assert set(doc) == {"key", "close", "rsi", "macd"}
        assert doc["key"] == row["key"] and doc["close"] == row["close"]
        assert doc["rsi"] == row["rsi"] and doc["macd"] == row["macd"]


def test_live_service_equals_signal_feed_where_nothing_is_late(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    late = {(r["symbol"], r["kline_level"]) for r in report_jobs.late_bar_update(spark, data_dir).collect()}
    live = stream_jobs.live_signal_service(spark, data_dir).collect()
    feed = signal_jobs.live_bar_indicators(spark, data_dir).filter("n >= 36").collect()
    keep = {r["seq"] for r in feed if (r["symbol"], r["kline_level"]) not in late}
    got = {r["seq"]: r for r in live if r["seq"] in keep}
    want = {r["seq"]: r for r in signal_jobs.signal_feed(spark, data_dir).collect() if r["seq"] in keep}
    assert got.keys() == want.keys() and len(want) > 100
    for seq, row in want.items():
        for c in ("close", "rsi", "macd"):
            a, b = got[seq][c], row[c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_legacy_wide_export_has_one_row_per_merged_bar(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    export = legacy_jobs.legacy_wide_export(spark, data_dir)
    merged = legacy_jobs.bar_store_merge(spark, data_dir)
    assert export.count() == merged.count()
    row = export.filter(F.size("indexes") > 0).first()
    assert row["row_key"].startswith(row["symbol"] + ";") and "closed-00" in row["history"]
