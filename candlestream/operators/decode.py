"""Decoding kline messages: parse, keep kline events, type them, quarantine the rest.

Each record's JSON text is parsed once into a VARIANT.  Its fields are read in
one pass by their exact names (``k.t`` and ``k.T`` stay distinct), and the JSON type of every field is checked, so a boolean written as text or a
price written as ``"n/a"`` is caught instead of silently cast.

Every subscribed record gets exactly one ``status``:

- ``update``         a valid kline event; becomes one typed bar update
- ``other_event``    a JSON object whose ``e`` is absent or not ``"kline"``
- ``unparseable``    NULL, not JSON, JSON that is not an object, or an object
                     with anything but white space after it
- ``missing_field``  a kline event lacking ``k`` or one of its fields
- ``bad_value``      a kline event with a field of the wrong type, an
                     invalid number, or a time outside the years 1 to 9999
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlestream.functions.evaluation import evaluate_once
from candlestream.operators.regular_messages import LAST_MS, updates_of
from candlestream.schema import NUMBER_FIELDS, PRICE

# JSON names of the decoded fields, by output column: those of the message and those of its bar ``k``.
MESSAGE_FIELDS = {"event_type": "e", "symbol": "s"}
BAR_FIELDS = {
    "start_ms": "t",
    "end_ms": "T",
    "kline_level": "i",
    "open": "o",
    "close": "c",
    "high": "h",
    "low": "l",
    "volume": "v",
    "quote_volume": "q",
    "closed": "x",
}

# Fields that must be present (not absent, not JSON null) in a kline event.
REQUIRED_FIELDS = ["symbol", *BAR_FIELDS]

# A plain non-negative decimal: digits with at most one point, at most 8
# fractional digits.
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]{0,8})?|\.[0-9]{1,8})\z"

# The first epoch millisecond of the year 1; times from there to LAST_MS are valid.
FIRST_MS = -62_135_596_800_000

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Longer messages, in bytes, are not read in batches, which keeps these small.
LONGEST_REGULAR = 4096

STATUS_UPDATE = "update"
STATUS_OTHER = "other_event"
REJECT_REASONS = ("unparseable", "missing_field", "bad_value")


def parse(records: DataFrame) -> DataFrame:
    """Attach the parsed message (``_v``) and whether it is a JSON object.

    The parser stops after the first complete value. The message is therefore parsed as the
    first item of an array whose second and last item is a hash of the text: if anything
    follows the message, the parser fails or doesn't find the hash in its place.
    """
    closing = F.xxhash64("value")
    wrapped = F.concat(F.lit("["), F.col("value"), F.lit(","), closing.cast("string"), F.lit("]"))
    parsed = evaluate_once(records, F.try_parse_json(wrapped), "_v")
    return parsed.withColumn(
        "_is_object",
        F.coalesce(F.expr("try_variant_get(_v, '$[1]', 'bigint')") == closing, F.lit(False))
        & F.ltrim(F.col("value"), F.lit(" \t\r\n")).startswith("{"))


def _fields() -> Column:
    """The fields of the parsed message as one struct of variants, read in a single pass.

    Names are matched exactly. As ``t`` and ``T`` are one name to Spark, a cast by position renames the fields.
    """
    def struct(message: list[str], bar: list[str]) -> str:
        return f"struct<{', '.join(f'`{f}`: variant' for f in message)}, k: struct<{', '.join(f'`{f}`: variant' for f in bar)}>>"

    wire = struct([*MESSAGE_FIELDS.values()], [*BAR_FIELDS.values()])
    return F.expr(f"cast(try_variant_get(_v, '$[0]', '{wire}') as {struct([*MESSAGE_FIELDS], [*BAR_FIELDS])})")


def _field(name: str) -> str:
    return f"_f.{name}" if name in MESSAGE_FIELDS else f"_f.k.{name}"


def _get(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get({_field(name)}, '$', '{sql_type}')")


def _types_and_texts() -> Column:
    """One struct with the JSON type of every field (STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    VOID for a JSON null, OBJECT<...>; NULL when absent) and the text of every number field."""
    types = [F.expr(f"schema_of_variant({_field(name)})").alias(f"t_{name}") for name in [*MESSAGE_FIELDS, *BAR_FIELDS]]
    return F.struct(*types, *[_get(name, "string").alias(f"raw_{name}") for name in NUMBER_FIELDS])


def _exact_number(field: str) -> Column:
    """The exact decimal of a number field; NULL unless it is valid.

    JSON numbers are judged by value: they are valid if rounding to 8 places and taking off a sign change nothing.
    """
    jtype, raw = F.col("_m")[f"t_{field}"], F.col("_m")[f"raw_{field}"]
    number = F.when(_get(field, "decimal(38,18)") == F.abs(_get(field, PRICE.simpleString())), _get(field, PRICE.simpleString()))
    return (F.when(jtype == F.lit("STRING"), F.when(raw.rlike(PLAIN_DECIMAL), raw.try_cast(PRICE)))
            .when(jtype.rlike(NUMERIC_TYPE), number))


def decode_messages(records: DataFrame) -> DataFrame:
    """Classify and decode subscribed records.

    Input columns: ``seq``, ``value`` (others are carried along).  Output adds
    the decoded fields (as ``kline_decode`` names them), exact decimals
    ``d_<field>`` for the number fields, and ``status``.  The message is
    parsed once, and every field is read once, per row.
    """
    read = evaluate_once(evaluate_once(parse(records), _fields(), "_f"), _types_and_texts(), "_m")
    m = F.col("_m")

    def typed_field(name: str, jtype: str, sql_type: str) -> Column:
        return F.when(m[f"t_{name}"] == F.lit(jtype), _get(name, sql_type)).alias(name)

    # Several small steps instead of one: Java compiles only functions of up to 8,000 bytes to machine code.
    types = F.array(*[F.coalesce(m[f"t_{name}"], F.lit("VOID")) for name in REQUIRED_FIELDS])
    read = evaluate_once(read, F.array_contains(types, "VOID"), "_missing")
    exact = evaluate_once(read, F.struct(*[_exact_number(name).alias(name) for name in NUMBER_FIELDS]), "_n")
    typed = evaluate_once(exact, F.struct(
        typed_field("event_type", "STRING", "string"), typed_field("symbol", "STRING", "string"),
        typed_field("start_ms", "BIGINT", "bigint"), typed_field("end_ms", "BIGINT", "bigint"),
        typed_field("kline_level", "STRING", "string"), typed_field("closed", "BOOLEAN", "boolean")), "_d")
    d, n = F.col("_d"), F.col("_n")
    all_valid = d["start_ms"].between(FIRST_MS, LAST_MS) & d["end_ms"].between(FIRST_MS, LAST_MS)
    for value in [d["symbol"], d["kline_level"], d["closed"], *[n[name] for name in NUMBER_FIELDS]]:
        all_valid = all_valid & value.isNotNull()
    is_kline = d["event_type"] == F.lit("kline")
    status = (F.when(~F.col("_is_object"), F.lit("unparseable"))
              .when(~F.coalesce(is_kline, F.lit(False)), F.lit(STATUS_OTHER))
              .when(F.col("_missing"), F.lit("missing_field"))
              .when(all_valid, F.lit(STATUS_UPDATE))
              .otherwise(F.lit("bad_value")))

    decoded = {name: d[name] for name in ("event_type", "symbol", "start_ms", "end_ms", "kline_level", "closed")}
    for name in NUMBER_FIELDS:
        is_number = (m[f"t_{name}"] == F.lit("STRING")) | m[f"t_{name}"].rlike(NUMERIC_TYPE)
        decoded[name] = F.when(is_number, m[f"raw_{name}"])
        decoded[f"d_{name}"] = n[name]
    out = evaluate_once(typed, status, "status").withColumns(decoded)
    return out.select(*[c for c in out.columns if not c.startswith("_") and c != "status"], "status")


def decode_events(records: DataFrame) -> DataFrame:
    """``decode_messages`` for those who need typed updates and rejects, but not the texts of fields.

    Has the columns carried along, ``TYPED_COLUMNS`` and ``status``. Regular messages are read in batches, and lose
    their ``value``; only the others are parsed one by one.
    """
    short = F.when(F.octet_length("value") <= LONGEST_REGULAR, F.col("value"))
    read = evaluate_once(records, updates_of(short), "regular")
    is_regular = F.col("regular").isNotNull()
    decoded = decode_messages(read.withColumn("value", F.when(~is_regular, F.col("value"))))
    typed = [F.when(is_regular, F.col("regular")[name]).otherwise(F.col(name)).alias(name) for name in TYPED_COLUMNS]
    status = F.when(is_regular, F.lit(STATUS_UPDATE)).otherwise(F.col("status")).alias("status")
    return decoded.select(*records.columns, *typed, status)


DECODE_COLUMNS = ["seq", "event_type", "symbol", "start_ms", "end_ms", "kline_level",
                  "open", "close", "high", "low", "volume", "quote_volume", "closed"]

# What to_updates reads besides seq and status.
TYPED_COLUMNS = ["symbol", "kline_level", "start_ms", "end_ms", *[f"d_{f}" for f in NUMBER_FIELDS], "closed"]

EVENT_COLUMNS = ["seq", "symbol", "start_ms", "end_ms", "kline_level", "close", "closed"]

def kline_decode(decoded: DataFrame) -> DataFrame:
    """Rows whose value is a JSON object, with the decoded fields."""
    return decoded.filter(F.col("status") != F.lit("unparseable")).select(*DECODE_COLUMNS)


def kline_event_filter(decoded: DataFrame) -> DataFrame:
    """Decoded rows whose event type is exactly ``kline``."""
    return (decoded.filter(F.col("status") != F.lit("unparseable"))
            .filter(F.col("event_type") == F.lit("kline"))
            .select(*EVENT_COLUMNS))


def to_updates(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Valid kline events as typed bar updates (UTC timestamps, exact decimals)."""
    extra = extra or []
    def time(ms: str) -> Column:
        return F.timestamp_millis(F.when(F.col(ms).between(FIRST_MS, LAST_MS), F.col(ms)))

    cols = [
        F.col("seq"), F.col("symbol"), F.col("kline_level"),
        time("start_ms").alias("start_time"), time("end_ms").alias("end_time"),
    ] + [F.col(f"d_{f}").alias(f) for f in NUMBER_FIELDS] + [F.col("closed")]
    return decoded.filter(F.col("status") == F.lit(STATUS_UPDATE)).select(
        *cols, *[F.col(c) for c in extra])


def kline_rejects(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records that are neither updates nor other events, each with one reason."""
    return (decoded.filter(F.col("status").isin(*REJECT_REASONS))
            .select("seq", "value", F.col("status").alias("reason"), *(extra or [])))


def events_and_rejects(decoded: DataFrame) -> DataFrame:
    """The columns of decoded records from which updates and rejects are made; other events are left out.

    Only rejects keep their message text.
    """
    text = F.when(F.col("status") != STATUS_UPDATE, F.col("value")).alias("value")
    return (decoded.filter(F.col("status") != STATUS_OTHER)
            .select("seq", "received_at", "status", text, *TYPED_COLUMNS))


def may_be_kline(value: Column) -> Column:
    """Cheap pre-filter: a text without ``kline`` (and without escapes) cannot
    hold the event type ``"kline"``, so it never parses into an update."""
    return (F.instr(value, "kline") > 0) | (F.instr(value, "\\") > 0)
