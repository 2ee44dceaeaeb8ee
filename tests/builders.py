"""Made-up message logs for tests, written as the input tables of a data folder.

All symbols, prices and times here are invented for the tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

BASE = datetime(2026, 3, 2, tzinfo=timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)
STEP_MS = {"1m": 60_000, "5m": 300_000, "15m": 900_000, "1h": 3_600_000}


def fmt(x) -> str:
    return f"{x:.8f}" if not isinstance(x, str) else x


def kline(symbol: str, start_ms: int, o, c, closed: bool = True, level: str = "1m",
          h=None, lo=None, v="1.00000000", q="1.00000000") -> str:
    o_s, c_s = fmt(o), fmt(c)
    h = fmt(h) if h is not None else (o_s if float(o_s) >= float(c_s) else c_s)
    lo = fmt(lo) if lo is not None else (o_s if float(o_s) <= float(c_s) else c_s)
    return json.dumps({"e": "kline", "E": start_ms, "s": symbol, "k": {
        "t": start_ms, "T": start_ms + STEP_MS.get(level, 60_000) - 1, "i": level,
        "o": o_s, "c": c_s, "h": h, "l": lo, "v": fmt(v), "q": fmt(q), "x": closed}})


class Log:
    """Collects records in arrival order; seq and received_at follow that order."""

    def __init__(self):
        self.rows = []

    def add(self, value: str | None, topic: str | None = None, symbol: str | None = None,
            seq: int | None = None, at: datetime | None = None) -> int:
        if topic is None:
            topic = f"mkt.{(symbol or 'x').lower()}"
        seq = seq if seq is not None else (len(self.rows) + 1) * 10
        at = at or (BASE + timedelta(seconds=len(self.rows)))
        self.rows.append({"seq": seq, "topic": topic, "msg_key": None, "received_at": at, "value": value})
        return seq

    def bars(self, symbol: str, closes: list, level: str = "1m", start_index: int = 0,
             opens: list | None = None, closed: list | None = None, skip: set | None = None) -> None:
        step = STEP_MS[level]
        prev = closes[0]
        for i, c in enumerate(closes):
            o = opens[i] if opens is not None else prev
            prev = c
            if skip and i in skip:
                continue
            x = True if closed is None else closed[i]
            self.add(kline(symbol, BASE_MS + (start_index + i) * step, o, c, x, level), symbol=symbol)

    def write(self, folder: str, topics: list[str] | None = None) -> str:
        os.makedirs(folder, exist_ok=True)
        feed = pa.Table.from_pylist(self.rows, schema=pa.schema([
            ("seq", pa.int64()), ("topic", pa.string()), ("msg_key", pa.string()),
            ("received_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())]))
        pq.write_table(feed, os.path.join(folder, "kline_feed.parquet"))
        topics = topics or sorted({r["topic"] for r in self.rows})
        subs = pa.Table.from_pylist([
            {"topic": t, "symbol": t.split(".", 1)[1].upper(), "active": True, "group_id": "tests",
             "added_at": BASE - timedelta(days=30), "removed_at": None} for t in topics],
            schema=pa.schema([("topic", pa.string()), ("symbol", pa.string()), ("active", pa.bool_()),
                              ("group_id", pa.string()), ("added_at", pa.timestamp("us", tz="UTC")),
                              ("removed_at", pa.timestamp("us", tz="UTC"))]))
        pq.write_table(subs, os.path.join(folder, "topic_subscriptions.parquet"))
        legacy = pa.Table.from_pylist([], schema=pa.schema(
            [(c, pa.string()) for c in ["row_key", "start_time", "end_time", "open", "close", "high", "low",
                                        "volume", "kline_level", "btc_volume", "closed"]]
            + [("written_at", pa.timestamp("us", tz="UTC"))]))
        pq.write_table(legacy, os.path.join(folder, "legacy_bars.parquet"))
        return folder
