"""Regular messages are read in batches; the result is that of parsing each message by itself."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlestream.operators import decode as dec
from candlestream.operators.regular_messages import read_updates
from candlestream.plans import common

BAR = {"t": 60_000, "T": 119_999, "s": "AAA", "i": "1m", "f": 1, "L": 2, "o": "1.5", "c": "2.25000000", "h": "3", "l": "1.0", "v": "10.5",
       "n": 2, "x": True, "q": "20.1", "V": "1.0", "Q": "2.0", "B": "0"}


def message(event: str = "kline", **changes: object) -> str:
    """A message with changed fields of its bar; those set to ``...`` are left out."""
    bar = {name: value for name, value in {**BAR, **changes}.items() if value is not ...}
    return json.dumps({"e": event, "E": 61_000, "s": "AAA", "k": bar}, separators=(",", ":"), ensure_ascii=False)


REGULAR = [message(), message(x=False), message(i="7 weeks"), message(B=...), message(s="Zürich"),
           '{"k":' + json.dumps(dict(reversed(BAR.items())), separators=(",", ":")) + ',"s":"AAA","e":"kline"}']
# Made up for this test: messages that are broken, unusual or no kline events.
OTHERS = [message("trade"), message(o=...), message(o=1.5), message(o="1e3"), message(o="-1.5"), message(o=".5"), message(o="1.123456789"),
          message(o="9" * 21), message(x="true"), message(x=None), message(t="60000"), message(t=-60_000), message(t=10**15), message(t=10**30),
          message(z=1), message(s='A"B'), message(s="A\nB"), message() + " ", message() + "x", message() + message(), message()[:-1],
          message().replace('"f":1', '"f":1,"f":1'), message().replace('"f":1', '"f":01'), message().replace('"t":60000', '"t":60000,"t":60000'),
          message().replace(":", ": "), message(s="A" * 5000), "{}", "[]", "", "kline", None]


def test_equal_to_parsing_each_message(spark):
    rows = [(seq, text) for seq, text in enumerate(REGULAR + OTHERS)]
    records = spark.createDataFrame(rows, "seq long, value string").withColumn("received_at", F.timestamp_seconds(F.lit(61)))
    expected, found = (dec.events_and_rejects(decode(records)).orderBy("seq").collect() for decode in (dec.decode_messages, dec.decode_events))
    assert found == expected
    assert {row["status"] for row in found} == {dec.STATUS_UPDATE, *dec.REJECT_REASONS}


def test_regular_messages_are_read_in_batches():
    assert read_updates(pa.array(REGULAR)).null_count == 0
    assert read_updates(pa.array(REGULAR + OTHERS[:-1]).take(pa.array([0, 6, 1]))).is_valid().to_pylist() == [True, False, True]


@pytest.mark.parametrize("texts", [[], [None], ["{}"]])
def test_batches_without_regular_messages(texts):
    assert read_updates(pa.array(texts, pa.string())).to_pylist() == [None] * len(texts)


def test_copies_are_removed_without_sorting_the_rows(spark, scratch_dir):
    rows = spark.createDataFrame([(1, "AAA", 2), (1, "AAA", 2), (2, None, 3), (2, None, 3)], "seq long, symbol string, n int")
    single = common.without_copies(rows)
    assert sorted(map(tuple, single.collect()), key=lambda r: r[0]) == [(1, "AAA", 2), (2, None, 3)]
    assert "Sort" not in single._jdf.queryExecution().sparkPlan().toString()
