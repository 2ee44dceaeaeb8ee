"""Streaming jobs: the same tables as the batch jobs, across batch splits and restarts."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq

from candlestream.plans import report_jobs
from candlestream.streaming import tables
from candlestream.streaming.receivers import FolderReceiver

KEY = ["symbol", "kline_level", "start_time"]


def _split_log(src_dir: str, dst_dir: str, parts: int) -> list[str]:
    """Copy the log as ``parts`` files of consecutive seq ranges (the stream's input)."""
    table = pq.read_table(os.path.join(src_dir, "kline_feed.parquet")).sort_by("seq")
    os.makedirs(dst_dir, exist_ok=True)
    size = math.ceil(table.num_rows / parts)
    names = []
    for i in range(parts):
        name = os.path.join(dst_dir, f"kline_feed-{i:03d}.parquet")
        names.append(name)
        pq.write_table(table.slice(i * size, size), name + ".tmp")
    return names


def _publish(names, upto):
    for name in names[:upto]:
        if os.path.exists(name + ".tmp"):
            os.rename(name + ".tmp", name)


def test_topic_rates_stream_equals_batch(spark, data_root):
    from candlestream.plans import stream_jobs
    data_dir = os.path.join(data_root, "odd")
    streamed = {tuple(r) for r in stream_jobs.topic_message_rates_stream(spark, data_dir).collect()}
    batch = {tuple(r) for r in report_jobs.topic_message_rates(spark, data_dir).collect()}
    assert streamed == batch and len(batch) > 100


class OutageReceiver(FolderReceiver):
    """Refuses every document while a made-up outage marker file exists."""

    def __init__(self, folder: str, marker: str):
        super().__init__(folder)
        self.marker = marker

    def send(self, documents, address):
        return ["receiver down"] * len(documents) if os.path.exists(self.marker) else super().send(documents, address)
