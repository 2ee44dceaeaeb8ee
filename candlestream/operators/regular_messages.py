"""Reading the messages that follow the exchange's format to the letter, many at a time.

Nearly all messages of a feed are compact JSON with the documented fields, each of its documented type. Arrow reads
a whole batch of those at a fraction of the cost of parsing each text into a VARIANT. Whatever differs in any way is
left to :mod:`candlestream.operators.decode`, which knows all the rules.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.json as pj
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlestream.schema import PRICE

TEXT, COUNT = r'"[^"\\\x00-\x1f]*"', r"(?:0|[1-9][0-9]{0,17})"
AMOUNT = r'"[0-9]{1,18}(?:\.[0-9]{1,8})?"'
# The last epoch millisecond of the year 9999, which every timestamp type and writer can hold.
LAST_MS = 253_402_300_799_999

# Every field of a kline event has one pattern. A field that comes twice is found by the reader, so all are read.
_BAR = rf'(?:"[si]":{TEXT}|"[ochlvqVQB]":{AMOUNT}|"[tTfLn]":{COUNT}|"x":(?:true|false))'
_FIELD = rf'(?:"[es]":{TEXT}|"E":{COUNT}|"k":\{{{_BAR}(?:,{_BAR})*\}})'
REGULAR = rf"\A\{{{_FIELD}(?:,{_FIELD})*\}}\z"

BAR_TYPE = pa.struct([*[(name, pa.string()) for name in "siochlvqVQB"], *[(name, pa.int64()) for name in "tTfLn"], ("x", pa.bool_())])
MESSAGE_SCHEMA = pa.schema([("e", pa.string()), ("s", pa.string()), ("E", pa.int64()), ("k", BAR_TYPE)])

# The names of the bar's fields in a message, by output column; ``symbol`` is that of the message.
TIMES = {"start_ms": "t", "end_ms": "T"}
AMOUNTS = {"d_open": "o", "d_close": "c", "d_high": "h", "d_low": "l", "d_volume": "v", "d_quote_volume": "q"}
UPDATE = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("kline_level", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in TIMES], *[T.StructField(name, PRICE) for name in AMOUNTS],
    T.StructField("closed", T.BooleanType())])


def read_updates(texts: pa.Array) -> pa.Array:
    """The bar update of every text that is a regular, complete and valid kline event; null for all others."""
    regular = pc.fill_null(pc.match_substring_regex(texts, REGULAR), False)
    lines = pc.if_else(regular, texts, "{}")
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "\n")[0].as_buffer()
    try:
        messages = pj.read_json(pa.BufferReader(joined), pj.ReadOptions(use_threads=False, block_size=joined.size + 1),
                                pj.ParseOptions(explicit_schema=MESSAGE_SCHEMA, unexpected_field_behavior="error"))
    except pa.ArrowInvalid:
        return pa.nulls(len(texts), pa.struct([(f.name, _arrow_type(f.dataType)) for f in UPDATE]))
    bar = messages["k"].combine_chunks()
    columns = {"symbol": messages["s"].combine_chunks(), "kline_level": bar.field("i"),
               **{name: bar.field(field) for name, field in TIMES.items()},
               **{name: bar.field(field).cast(_arrow_type(PRICE)) for name, field in AMOUNTS.items()},
               "closed": bar.field("x")}
    valid = pc.equal(messages["e"].combine_chunks(), "kline")
    for column in columns.values():
        valid = pc.and_(valid, column.is_valid())
    for name in TIMES:
        valid = pc.and_(valid, pc.less_equal(columns[name], LAST_MS))
    return pa.StructArray.from_arrays([*columns.values()], [*columns], mask=pc.invert(pc.fill_null(valid, False)))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.DecimalType):
        return pa.decimal128(kind.precision, kind.scale)
    return {T.StringType(): pa.string(), T.LongType(): pa.int64(), T.BooleanType(): pa.bool_()}[kind]


updates_of = F.arrow_udf(read_updates, UPDATE)
