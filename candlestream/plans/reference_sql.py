"""Reference SQL (DuckDB dialect) stating what the main jobs return.

Each ``*_SQL`` constant is a complete query over the input tables registered
as views named ``kline_feed``, ``topic_subscriptions`` and ``legacy_bars``.
They are written independently of the Spark plans (plain windows, a
recursive CTE for the recurrences, integer arithmetic for exact rounding) and
serve as test oracles for them.
"""

from __future__ import annotations

import re

# Subscribed records, decoded fields and status of every record.
DECODED_CTE = r"""
src AS (
    SELECT seq, any_value(topic) AS topic, any_value(received_at) AS received_at,
           any_value(value) AS value
    FROM kline_feed
    WHERE topic IN (SELECT topic FROM topic_subscriptions WHERE active)
    GROUP BY seq
),
parsed AS (
    SELECT seq, topic, received_at, value,
           COALESCE(json_valid(value), false) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT' AS is_object
    FROM src
),
typed AS (
    SELECT seq, topic, received_at, value, COALESCE(is_object, false) AS is_object,
           CASE WHEN is_object THEN json_type(value, '$.e') END AS t_e,
           CASE WHEN is_object THEN json_type(value, '$.s') END AS t_s,
           CASE WHEN is_object THEN json_type(value, '$.k') END AS t_k,
           CASE WHEN is_object THEN json_type(value, '$.k.t') END AS t_t,
           CASE WHEN is_object THEN json_type(value, '$.k."T"') END AS t_tt,
           CASE WHEN is_object THEN json_type(value, '$.k.i') END AS t_i,
           CASE WHEN is_object THEN json_type(value, '$.k.o') END AS t_o,
           CASE WHEN is_object THEN json_type(value, '$.k.c') END AS t_c,
           CASE WHEN is_object THEN json_type(value, '$.k.h') END AS t_h,
           CASE WHEN is_object THEN json_type(value, '$.k.l') END AS t_l,
           CASE WHEN is_object THEN json_type(value, '$.k.v') END AS t_v,
           CASE WHEN is_object THEN json_type(value, '$.k.q') END AS t_q,
           CASE WHEN is_object THEN json_type(value, '$.k.x') END AS t_x
    FROM parsed
),
fields AS (
    SELECT *,
        CASE WHEN t_e = 'VARCHAR' THEN json_extract_string(CASE WHEN is_object THEN value END, '$.e') END AS event_type,
        CASE WHEN t_s = 'VARCHAR' THEN json_extract_string(CASE WHEN is_object THEN value END, '$.s') END AS symbol,
        CASE WHEN t_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN is_object THEN value END, '$.k.t') AS BIGINT) END AS start_ms,
        CASE WHEN t_tt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(CASE WHEN is_object THEN value END, '$.k."T"') AS BIGINT) END AS end_ms,
        CASE WHEN t_i = 'VARCHAR' THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.i') END AS kline_level,
        CASE WHEN t_x = 'BOOLEAN' THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.x') = 'true' END AS closed,
        CASE WHEN t_o IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.o') END AS open,
        CASE WHEN t_c IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.c') END AS close,
        CASE WHEN t_h IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.h') END AS high,
        CASE WHEN t_l IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.l') END AS low,
        CASE WHEN t_v IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.v') END AS volume,
        CASE WHEN t_q IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract_string(CASE WHEN is_object THEN value END, '$.k.q') END AS quote_volume
    FROM typed
),
checked AS (
    SELECT *, NUMBERS_OK AS numbers_ok
    FROM fields
),
decoded AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'unparseable'
             WHEN event_type IS DISTINCT FROM 'kline' THEN 'other_event'
             WHEN list_bool_or([t IS NULL OR t = 'NULL' FOR t IN [t_k, t_t, t_tt, t_i, t_o, t_c, t_h, t_l, t_v, t_q, t_x, t_s]])
                  THEN 'missing_field'
             WHEN symbol IS NOT NULL AND start_ms IS NOT NULL AND end_ms IS NOT NULL
                  AND kline_level IS NOT NULL AND closed IS NOT NULL AND numbers_ok THEN 'update'
             ELSE 'bad_value' END AS status
    FROM checked
)
"""



def _number_ok(jtype: str, text: str) -> str:
    """A number field is valid: plain decimal text, or a JSON number, with at most
    8 fractional digits, non-negative, fitting decimal(28,8)."""
    return (f"(CASE WHEN {jtype} = 'VARCHAR' "
            f"THEN regexp_full_match({text}, '([0-9]+(\\.[0-9]{{0,8}})?|\\.[0-9]{{1,8}})') "
            f"AND TRY_CAST({text} AS DECIMAL(28,8)) IS NOT NULL "
            f"WHEN {jtype} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST({text} AS DECIMAL(38,18)) >= 0 "
            f"AND TRY_CAST({text} AS DECIMAL(38,18)) = round(TRY_CAST({text} AS DECIMAL(38,18)), 8) "
            f"AND TRY_CAST({text} AS DECIMAL(28,8)) IS NOT NULL "
            f"ELSE false END)")


DECODED_CTE = DECODED_CTE.replace("NUMBERS_OK", " AND ".join(
    _number_ok(t, x) for t, x in [("t_o", "open"), ("t_c", "close"), ("t_h", "high"),
                                  ("t_l", "low"), ("t_v", "volume"), ("t_q", "quote_volume")]))

UPDATES_CTE = DECODED_CTE + r""",
updates AS (
    SELECT seq, received_at, symbol, kline_level,
           make_timestamp(start_ms * 1000) AS start_time,
           make_timestamp(end_ms * 1000) AS end_time,
           TRY_CAST(open AS DECIMAL(28,8)) AS open, TRY_CAST(close AS DECIMAL(28,8)) AS close,
           TRY_CAST(high AS DECIMAL(28,8)) AS high, TRY_CAST(low AS DECIMAL(28,8)) AS low,
           TRY_CAST(volume AS DECIMAL(28,8)) AS volume,
           TRY_CAST(quote_volume AS DECIMAL(28,8)) AS quote_volume, closed
    FROM decoded WHERE status = 'update'
)
"""

BARS_CTE = UPDATES_CTE + r""",
bars AS (
    SELECT symbol, kline_level, start_time,
           arg_max(end_time, seq) AS end_time, arg_max(open, seq) AS open,
           arg_max(close, seq) AS close, arg_max(high, seq) AS high, arg_max(low, seq) AS low,
           arg_max(volume, seq) AS volume, arg_max(quote_volume, seq) AS quote_volume,
           arg_max(closed, seq) AS closed, max(seq) AS seq
    FROM updates GROUP BY symbol, kline_level, start_time
),
iv AS (
    SELECT kline_level, CAST(seconds AS BIGINT) AS seconds
    FROM (VALUES ('1m', 60), ('5m', 300), ('15m', 900), ('1h', 3600)) AS t(kline_level, seconds)
),
prev AS (
    SELECT b.*, p.open AS prev_open, p.close AS prev_close, p.volume AS prev_volume,
           p.closed AS prev_closed, COALESCE(p.closed, false) AS linked
    FROM bars b
    LEFT JOIN iv ON iv.kline_level = b.kline_level
    LEFT JOIN bars p ON p.symbol = b.symbol AND p.kline_level = b.kline_level
         AND p.start_time = b.start_time - to_seconds(iv.seconds)
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time) AS row_in_series,
           max(CASE WHEN NOT linked THEN start_time END)
               OVER (PARTITION BY symbol, kline_level ORDER BY start_time
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_start
    FROM prev
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level, run_start ORDER BY start_time) AS n,
           CASE WHEN linked THEN least(row_in_series, 26) ELSE 1 END AS depth,
           -- exact half-even rounding of (close - open) / greatest(open, close) at 7 places
           CASE WHEN open IS NOT NULL AND close IS NOT NULL AND greatest(open, close) <> 0 THEN (
               WITH_SIGN
           ) END AS gain7
    FROM numbered
)
"""

# Exact half-even quotient in 1e-7 units, on integers scaled by 1e8.
_GAIN7 = r"""
    sign((CAST(close * 100000000 AS HUGEINT) - CAST(open * 100000000 AS HUGEINT)))
      * sign(CAST(greatest(open, close) * 100000000 AS HUGEINT))
      * (abs((CAST(close * 100000000 AS HUGEINT) - CAST(open * 100000000 AS HUGEINT)) * 10000000)
            // abs(CAST(greatest(open, close) * 100000000 AS HUGEINT))
         + CASE
             WHEN 2 * (abs((CAST(close * 100000000 AS HUGEINT) - CAST(open * 100000000 AS HUGEINT)) * 10000000)
                       % abs(CAST(greatest(open, close) * 100000000 AS HUGEINT)))
                  > abs(CAST(greatest(open, close) * 100000000 AS HUGEINT)) THEN 1
             WHEN 2 * (abs((CAST(close * 100000000 AS HUGEINT) - CAST(open * 100000000 AS HUGEINT)) * 10000000)
                       % abs(CAST(greatest(open, close) * 100000000 AS HUGEINT)))
                  < abs(CAST(greatest(open, close) * 100000000 AS HUGEINT)) THEN 0
             ELSE (abs((CAST(close * 100000000 AS HUGEINT) - CAST(open * 100000000 AS HUGEINT)) * 10000000)
                   // abs(CAST(greatest(open, close) * 100000000 AS HUGEINT))) % 2
           END)
"""

BARS_CTE = BARS_CTE.replace("WITH_SIGN", _GAIN7)

INDICATORS_CTE = BARS_CTE + r""",
rsi_sums AS (
    SELECT *,
        sum(CASE WHEN gain7 > 0 THEN gain7 ELSE 0 END) OVER w14 AS up7,
        sum(CASE WHEN gain7 < 0 THEN -gain7 ELSE 0 END) OVER w14 AS down7,
        avg(CAST(close AS DOUBLE)) OVER wr12 AS sma12,
        avg(CAST(close AS DOUBLE)) OVER wr26 AS sma26
    FROM runs
    WINDOW w14 AS (PARTITION BY symbol, kline_level ORDER BY start_time ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           wr12 AS (PARTITION BY symbol, kline_level, run_start ORDER BY start_time ROWS BETWEEN 11 PRECEDING AND CURRENT ROW),
           wr26 AS (PARTITION BY symbol, kline_level, run_start ORDER BY start_time ROWS BETWEEN 25 PRECEDING AND CURRENT ROW)
),
emas AS (
    SELECT symbol, kline_level, run_start, n, CAST(sma12 AS DOUBLE) AS ema12, CAST(NULL AS DOUBLE) AS ema26
    FROM rsi_sums WHERE n = 12
    UNION ALL
    SELECT r.symbol, r.kline_level, r.run_start, r.n,
           e.ema12 + (CAST(r.close AS DOUBLE) - e.ema12) * (2.0 / 13.0),
           CASE WHEN r.n = 26 THEN r.sma26
                WHEN r.n > 26 THEN e.ema26 + (CAST(r.close AS DOUBLE) - e.ema26) * (2.0 / 27.0) END
    FROM emas e JOIN rsi_sums r
      ON r.symbol = e.symbol AND r.kline_level = e.kline_level AND r.run_start = e.run_start AND r.n = e.n + 1
),
lines AS (
    SELECT e.*, CASE WHEN n >= 27 THEN ema12 - ema26 END AS macd_line,
           avg(CASE WHEN n >= 27 THEN ema12 - ema26 END) OVER (
               PARTITION BY symbol, kline_level, run_start ORDER BY n ROWS BETWEEN 8 PRECEDING AND CURRENT ROW) AS signal_seed
    FROM emas e
),
signals AS (
    SELECT symbol, kline_level, run_start, n, signal_seed AS signal_line FROM lines WHERE n = 35
    UNION ALL
    SELECT l.symbol, l.kline_level, l.run_start, l.n, s.signal_line + (l.macd_line - s.signal_line) * 0.2
    FROM signals s JOIN lines l
      ON l.symbol = s.symbol AND l.kline_level = s.kline_level AND l.run_start = s.run_start AND l.n = s.n + 1
),
indicators AS (
    SELECT r.symbol, r.kline_level, r.start_time, r.close, CAST(r.gain7 AS DOUBLE) / 10000000.0 AS gain,
           r.n, r.depth, r.closed, r.seq,
           CASE WHEN r.n >= 12 THEN l.ema12 END AS ema12, CASE WHEN r.n >= 26 THEN l.ema26 END AS ema26,
           l.macd_line, s.signal_line, l.macd_line - s.signal_line AS macd,
           CASE WHEN r.depth >= 15 AND r.up7 + r.down7 > 0
                THEN 100.0 * CAST(r.up7 AS DOUBLE) / CAST(r.up7 + r.down7 AS DOUBLE) END AS rsi,
           CASE WHEN r.depth >= 15 THEN CAST(r.up7 AS DOUBLE) / 10000000.0 END AS gain_sum,
           CASE WHEN r.depth >= 15 THEN -CAST(r.down7 AS DOUBLE) / 10000000.0 END AS loss_sum
    FROM rsi_sums r
    LEFT JOIN lines l ON l.symbol = r.symbol AND l.kline_level = r.kline_level
         AND l.run_start = r.run_start AND l.n = r.n
    LEFT JOIN signals s ON s.symbol = r.symbol AND s.kline_level = r.kline_level
         AND s.run_start = r.run_start AND s.n = r.n
)
"""

KLINE_SOURCE_SQL = "WITH " + DECODED_CTE + "SELECT seq, topic, received_at, value FROM src"

KLINE_DECODE_SQL = "WITH " + DECODED_CTE + r"""
SELECT seq, event_type, symbol, start_ms, end_ms, kline_level, open, close, high, low,
       volume, quote_volume, closed
FROM decoded WHERE status <> 'unparseable'"""

KLINE_EVENT_FILTER_SQL = "WITH " + DECODED_CTE + r"""
SELECT seq, symbol, start_ms, end_ms, kline_level, close, closed
FROM decoded WHERE status <> 'unparseable' AND event_type = 'kline'"""

KLINE_FLATTEN_SQL = "WITH " + UPDATES_CTE + r"""
SELECT seq, symbol, kline_level, start_time, end_time, open, close, high, low, volume,
       quote_volume, closed
FROM updates"""

KLINE_REJECTS_SQL = "WITH " + DECODED_CTE + r"""
SELECT seq, value, status AS reason FROM decoded
WHERE status IN ('unparseable', 'missing_field', 'bad_value')"""

BAR_UPSERT_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume,
       quote_volume, closed, seq FROM bars"""

PREVIOUS_BAR_VALUE_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, prev_open, prev_close, prev_volume, prev_closed FROM prev"""

PREVIOUS_BAR_CLOSED_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, linked FROM prev"""

BAR_RUNS_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, linked, CAST(row_in_series AS INTEGER) AS row_in_series,
       run_start, CAST(n AS INTEGER) AS n, CAST(depth AS INTEGER) AS depth FROM runs"""

BAR_GAIN_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(gain7 AS DOUBLE) / 10000000.0 AS gain FROM runs"""

LATEST_BARS_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, CAST(rank AS INTEGER) AS rank, start_time, open, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC) AS rank
    FROM bars) WHERE rank <= 25"""

BAR_KEY_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time,
       symbol || ';' || strftime(start_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS key FROM bars"""

PREVIOUS_BAR_KEY_SQL = "WITH " + BARS_CTE + r"""
SELECT b.symbol, b.kline_level, b.start_time,
       b.symbol || ';' || strftime(b.start_time - to_seconds(iv.seconds), '%Y-%m-%d %H:%M:%S') || ' UTC' AS previous_key
FROM bars b JOIN iv ON iv.kline_level = b.kline_level"""

BAR_INDICATOR_TABLE_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, close, gain, CAST(n AS INTEGER) AS n,
       ema12, ema26, macd_line, signal_line, macd, rsi FROM indicators"""

RSI14_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, rsi FROM indicators WHERE depth >= 15"""

GAIN_LOSS_SUMS_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, gain_sum, loss_sum FROM indicators WHERE depth >= 15"""

EMA12_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, ema12 FROM indicators WHERE n >= 12"""

EMA26_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, ema26 FROM indicators WHERE n >= 26"""

MACD_LINE_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, macd_line FROM indicators WHERE n >= 27"""

MACD_SIGNAL_LINE_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, signal_line FROM indicators WHERE n >= 35"""

MACD_HISTOGRAM_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, macd FROM indicators WHERE n >= 35"""

SIGNAL_LINE_SEED_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, signal_line AS signal_seed, macd AS first_macd
FROM indicators WHERE n = 35"""

SMA_SEED_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, 12 AS period, ema12 AS sma FROM indicators WHERE n = 12
UNION ALL
SELECT symbol, kline_level, start_time, 26 AS period, ema26 AS sma FROM indicators WHERE n = 26"""

# Reference SQL by job name.
ORACLES = {
    "kline_source": KLINE_SOURCE_SQL,
    "kline_decode": KLINE_DECODE_SQL,
    "kline_event_filter": KLINE_EVENT_FILTER_SQL,
    "kline_flatten": KLINE_FLATTEN_SQL,
    "kline_rejects": KLINE_REJECTS_SQL,
    "kline_replay_to_bars": BAR_UPSERT_SQL,
    "bar_upsert": BAR_UPSERT_SQL,
    "previous_bar_value": PREVIOUS_BAR_VALUE_SQL,
    "previous_bar_closed": PREVIOUS_BAR_CLOSED_SQL,
    "bar_runs": BAR_RUNS_SQL,
    "bar_gain": BAR_GAIN_SQL,
    "latest_bars": LATEST_BARS_SQL,
    "bar_key": BAR_KEY_SQL,
    "previous_bar_key": PREVIOUS_BAR_KEY_SQL,
    "bar_indicator_table": BAR_INDICATOR_TABLE_SQL,
    "rsi14": RSI14_SQL,
    "gain_loss_sums": GAIN_LOSS_SUMS_SQL,
    "ema12": EMA12_SQL,
    "ema26": EMA26_SQL,
    "macd_line": MACD_LINE_SQL,
    "macd_signal_line": MACD_SIGNAL_LINE_SQL,
    "macd_histogram": MACD_HISTOGRAM_SQL,
    "signal_line_seed": SIGNAL_LINE_SEED_SQL,
    "sma_seed": SMA_SEED_SQL,
}


LEGACY_CTE = r"""
legacy AS (
    SELECT row_key, split_part(row_key, ';', 1) AS symbol, kline_level,
           CASE WHEN regexp_full_match(start_time, '-?[0-9]{1,18}')
                THEN make_timestamp(CAST(start_time AS BIGINT) * 1000) END AS start_time,
           CASE WHEN regexp_full_match(end_time, '-?[0-9]{1,18}')
                THEN make_timestamp(CAST(end_time AS BIGINT) * 1000) END AS end_time,
           TRY_CAST(open AS DECIMAL(28,8)) AS open, TRY_CAST(close AS DECIMAL(28,8)) AS close,
           TRY_CAST(high AS DECIMAL(28,8)) AS high, TRY_CAST(low AS DECIMAL(28,8)) AS low,
           TRY_CAST(volume AS DECIMAL(28,8)) AS volume,
           TRY_CAST(btc_volume AS DECIMAL(28,8)) AS quote_volume,
           CASE closed WHEN 'true' THEN true WHEN 'false' THEN false END AS closed,
           written_at
    FROM legacy_bars
),
store AS (
    SELECT * FROM legacy
    WHERE row_key LIKE '%;%' AND start_time IS NOT NULL AND kline_level IN ('1m', '5m', '15m', '1h')
)
"""

LEGACY_BAR_MIGRATION_SQL = "WITH " + LEGACY_CTE + r"""
SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume, quote_volume,
       closed, written_at FROM store"""

LEGACY_KEY_COLLISIONS_SQL = "WITH " + LEGACY_CTE + r"""
SELECT s.row_key, s.symbol, s.start_time,
       s.symbol || ';' || strftime(s.start_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS corrected_key,
       CASE WHEN hour(s.start_time) < 12 THEN s.start_time + INTERVAL 12 HOUR
            ELSE s.start_time - INTERVAL 12 HOUR END AS shadowed_start,
       EXISTS (SELECT 1 FROM store o WHERE o.symbol = s.symbol
               AND o.start_time = CASE WHEN hour(s.start_time) < 12 THEN s.start_time + INTERVAL 12 HOUR
                                       ELSE s.start_time - INTERVAL 12 HOUR END) AS shadowed_present,
       s.row_key <> s.symbol || ';' || strftime(s.start_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS key_mismatch
FROM store s"""

BAR_STORE_MERGE_SQL = "WITH " + BARS_CTE + "," + LEGACY_CTE + r"""
SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume, quote_volume,
       closed, 'feed' AS source FROM bars
UNION ALL
SELECT s.symbol, s.kline_level, s.start_time, s.end_time, s.open, s.close, s.high, s.low, s.volume,
       s.quote_volume, s.closed, 'store' AS source
FROM store s ANTI JOIN bars b USING (symbol, kline_level, start_time)"""

STORE_FEED_DIFF_SQL = "WITH " + BARS_CTE + "," + LEGACY_CTE + r"""
SELECT s.symbol, s.kline_level, s.start_time, s.written_at, b.seq AS feed_seq,
       list_filter([
           CASE WHEN s.end_time IS DISTINCT FROM b.end_time THEN 'end_time' END,
           CASE WHEN s.open IS DISTINCT FROM b.open THEN 'open' END,
           CASE WHEN s.close IS DISTINCT FROM b.close THEN 'close' END,
           CASE WHEN s.high IS DISTINCT FROM b.high THEN 'high' END,
           CASE WHEN s.low IS DISTINCT FROM b.low THEN 'low' END,
           CASE WHEN s.volume IS DISTINCT FROM b.volume THEN 'volume' END,
           CASE WHEN s.quote_volume IS DISTINCT FROM b.quote_volume THEN 'quote_volume' END,
           CASE WHEN s.closed IS DISTINCT FROM b.closed THEN 'closed' END], lambda x: x IS NOT NULL) AS differs
FROM store s JOIN bars b USING (symbol, kline_level, start_time)"""

BAR_LOOKUP_SQL = "WITH " + BARS_CTE + "," + LEGACY_CTE + r"""
SELECT b.symbol, b.kline_level, b.start_time, s.symbol IS NOT NULL AS found,
       s.open AS stored_open, s.close AS stored_close, s.volume AS stored_volume, s.closed AS stored_closed
FROM bars b LEFT JOIN store s USING (symbol, kline_level, start_time)"""

BAR_VALIDATION_SQL = "WITH " + BARS_CTE + r""",
checks AS (
    SELECT b.symbol, b.kline_level, b.start_time, list_filter([
        CASE WHEN iv.seconds IS NULL THEN 'unknown_interval' END,
        CASE WHEN iv.seconds IS NOT NULL AND epoch_us(b.start_time) % (iv.seconds * 1000000) <> 0 THEN 'misaligned' END,
        CASE WHEN iv.seconds IS NOT NULL AND (b.end_time IS NULL OR epoch_us(b.end_time) <> epoch_us(b.start_time) + iv.seconds * 1000000 - 1000) THEN 'bad_end' END,
        CASE WHEN b.high < b.open OR b.high < b.close THEN 'high_below' END,
        CASE WHEN b.low > b.open OR b.low > b.close THEN 'low_above' END,
        CASE WHEN b.open = 0 OR b.close = 0 OR b.high = 0 OR b.low = 0 THEN 'zero_price' END], lambda x: x IS NOT NULL) AS failed
    FROM bars b LEFT JOIN iv ON iv.kline_level = b.kline_level
)
SELECT * FROM checks WHERE len(failed) > 0"""

BAR_OPEN_GAPS_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, prev_close, open,
       CASE WHEN prev_close <> 0 THEN (CAST(open AS DOUBLE) - CAST(prev_close AS DOUBLE)) / CAST(prev_close AS DOUBLE) END AS jump
FROM prev WHERE prev_close IS NOT NULL AND open <> prev_close"""

WARMUP_STAGE_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, CAST(depth AS INTEGER) AS depth,
       CASE WHEN n < 12 THEN 'absent' WHEN n = 12 THEN 'seeded' ELSE 'stepped' END AS ema12_stage,
       CASE WHEN n < 26 THEN 'absent' WHEN n = 26 THEN 'seeded' ELSE 'stepped' END AS ema26_stage,
       CASE WHEN n < 35 THEN 'absent' WHEN n = 35 THEN 'seeded' ELSE 'stepped' END AS signal_stage,
       n >= 27 AS macd_line_ready, depth >= 15 AS rsi_ready FROM runs"""

SERIES_GAP_REPORT_SQL = "WITH " + BARS_CTE + r"""
SELECT r.symbol, r.kline_level, min(r.start_time) AS first_start, max(r.start_time) AS last_start,
       count(*) AS bars,
       CAST((epoch_us(max(r.start_time)) - epoch_us(min(r.start_time))) // (any_value(iv.seconds) * 1000000) + 1 AS BIGINT) AS expected,
       CAST((epoch_us(max(r.start_time)) - epoch_us(min(r.start_time))) // (any_value(iv.seconds) * 1000000) + 1 - count(*) AS BIGINT) AS missing,
       count(*) FILTER (WHERE NOT r.closed) AS unclosed, count(*) FILTER (WHERE r.n = 1) AS runs
FROM runs r JOIN iv ON iv.kline_level = r.kline_level
GROUP BY r.symbol, r.kline_level"""


BAR_REVISION_STATS_SQL = "WITH " + UPDATES_CTE + r"""
SELECT symbol, kline_level, start_time, count(*) AS updates, count(*) FILTER (WHERE closed) AS closed_updates,
       min(received_at) AS first_received, max(received_at) AS last_received,
       arg_max(closed, seq) AS final_closed,
       COALESCE(min(seq) FILTER (WHERE closed) < max(seq) FILTER (WHERE NOT closed), false) AS reopened
FROM updates GROUP BY symbol, kline_level, start_time"""

LATE_BAR_UPDATE_SQL = "WITH " + UPDATES_CTE + r""",
scanned AS (
    SELECT *, max(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_start,
           lag(struct_pack(open, close, high, low, volume, quote_volume, closed)) OVER (
               PARTITION BY symbol, kline_level, start_time ORDER BY seq) AS prior
    FROM updates
)
SELECT seq, symbol, kline_level, start_time, newest_start,
       prior IS NULL OR prior IS DISTINCT FROM struct_pack(open, close, high, low, volume, quote_volume, closed) AS changed,
       (epoch_us(received_at) - epoch_us(end_time)) / 1e6 AS lateness_seconds
FROM scanned WHERE newest_start > start_time"""

LATE_MESSAGE_REPORT_SQL = "WITH " + LATE_BAR_UPDATE_SQL[len("WITH "):].replace(
    "SELECT seq, symbol, kline_level, start_time, newest_start,", ", late AS (SELECT seq, symbol, kline_level, start_time, newest_start,", 1) + r""")
SELECT symbol, kline_level, count(*) AS late_updates, count(*) FILTER (WHERE changed) AS late_changes,
       count(DISTINCT start_time) AS bars_touched, max(lateness_seconds) AS max_lateness_seconds
FROM late GROUP BY symbol, kline_level"""

REDELIVERY_REPORT_SQL = r"""
WITH per_seq AS (
    SELECT seq, any_value(topic) AS topic, count(*) AS copies, any_value(value) AS value
    FROM kline_feed GROUP BY seq
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY seq) AS k FROM per_seq
)
SELECT topic, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND k > 1) AS redelivered,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ranked GROUP BY topic"""

SUBSCRIPTION_COVERAGE_SQL = r"""
WITH counts AS (SELECT topic, count(DISTINCT seq) AS records FROM kline_feed GROUP BY topic)
SELECT COALESCE(s.topic, c.topic) AS topic, s.topic IS NOT NULL AS listed,
       COALESCE(s.active, false) AS active, COALESCE(c.records, 0) AS records,
       CASE WHEN COALESCE(s.active, false) AND COALESCE(c.records, 0) > 0 THEN 'ok'
            WHEN COALESCE(s.active, false) THEN 'no_data'
            WHEN COALESCE(c.records, 0) > 0 THEN 'unread' ELSE 'idle' END AS status
FROM topic_subscriptions s FULL JOIN counts c ON s.topic = c.topic"""

SERIES_COVERAGE_DAILY_SQL = "WITH " + BARS_CTE + r"""
SELECT symbol, kline_level, CAST(start_time AS DATE) AS day, count(*) AS bars,
       count(*) FILTER (WHERE closed) AS closed_bars, count(*) FILTER (WHERE open = close) AS flat_bars,
       CAST(sum(volume) AS DECIMAL(38,8)) AS volume, CAST(sum(quote_volume) AS DECIMAL(38,8)) AS quote_volume
FROM bars GROUP BY ALL"""

SYMBOL_ACTIVITY_RANKING_SQL = "WITH " + UPDATES_CTE + r""",
counts AS (SELECT symbol, count(*) AS updates FROM updates GROUP BY symbol)
SELECT CAST(row_number() OVER (ORDER BY updates DESC, symbol) AS INTEGER) AS rank, symbol, updates,
       updates / (SELECT sum(updates) FROM counts) AS share
FROM counts ORDER BY updates DESC, symbol LIMIT 10"""

UNCLOSED_BAR_REPORT_SQL = "WITH " + BARS_CTE + r""",
stats AS (
    SELECT symbol, kline_level, start_time, bool_or(closed) AS ever_closed, max(received_at) AS last_received
    FROM updates GROUP BY ALL
),
nexts AS (
    SELECT *, lead(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY start_time) AS next_start FROM bars
)
SELECT n.symbol, n.kline_level, n.start_time, n.next_start, s.ever_closed, s.last_received
FROM nexts n JOIN stats s USING (symbol, kline_level, start_time)
WHERE NOT n.closed AND n.next_start IS NOT NULL"""

CLOSED_BAR_SIGNALS_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time,
       symbol || ';' || strftime(start_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS key,
       CAST(close AS DOUBLE) AS close, rsi, macd
FROM indicators WHERE n >= 36 AND closed"""

LATEST_MACD_LINES_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, CAST(rank AS INTEGER) AS rank, start_time, macd_line FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC) AS rank
    FROM indicators WHERE n >= 27) WHERE rank <= 9"""

LATEST_INDICATOR_SNAPSHOT_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, closed, close, CAST(n AS INTEGER) AS n, bars,
       ema12, ema26, macd_line, signal_line, macd, rsi FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC) AS k,
           count(*) OVER (PARTITION BY symbol, kline_level) AS bars
    FROM indicators) WHERE k = 1"""

RSI_EXTREMES_LATEST_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, rsi,
       CASE WHEN rsi >= 70 THEN 'overbought' ELSE 'oversold' END AS zone FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, kline_level ORDER BY start_time DESC) AS k
    FROM indicators) WHERE k = 1 AND (rsi >= 70 OR rsi <= 30)"""


def _crossover_sql(column: str) -> str:
    return "WITH RECURSIVE " + INDICATORS_CTE + f""",
rounded AS (
    SELECT symbol, kline_level, start_time, run_start, n,
           round_even({column}, 8) AS v
    FROM indicators i JOIN (SELECT symbol, kline_level, start_time, run_start FROM runs)
         USING (symbol, kline_level, start_time)
),
paired AS (
    SELECT *, lag(v) OVER (PARTITION BY symbol, kline_level, run_start ORDER BY n) AS pv FROM rounded
)
SELECT symbol, kline_level, start_time,
       CASE WHEN pv <= 0 AND v > 0 THEN 'up' ELSE 'down' END AS direction, pv AS previous_value, v AS value
FROM paired WHERE v IS NOT NULL AND pv IS NOT NULL AND ((pv <= 0 AND v > 0) OR (pv >= 0 AND v < 0))"""


MACD_CROSSOVERS_SQL = _crossover_sql("macd")
EMA_CROSSOVERS_SQL = _crossover_sql("macd_line")

ORACLES.update({
    "legacy_bar_migration": LEGACY_BAR_MIGRATION_SQL,
    "legacy_key_collisions": LEGACY_KEY_COLLISIONS_SQL,
    "bar_store_merge": BAR_STORE_MERGE_SQL,
    "store_feed_diff": STORE_FEED_DIFF_SQL,
    "bar_lookup": BAR_LOOKUP_SQL,
    "bar_validation": BAR_VALIDATION_SQL,
    "bar_open_gaps": BAR_OPEN_GAPS_SQL,
    "warmup_stage": WARMUP_STAGE_SQL,
    "series_gap_report": SERIES_GAP_REPORT_SQL,
    "bar_revision_stats": BAR_REVISION_STATS_SQL,
    "late_bar_update": LATE_BAR_UPDATE_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "subscription_coverage": SUBSCRIPTION_COVERAGE_SQL,
    "series_coverage_daily": SERIES_COVERAGE_DAILY_SQL,
    "symbol_activity_ranking": SYMBOL_ACTIVITY_RANKING_SQL,
    "unclosed_bar_report": UNCLOSED_BAR_REPORT_SQL,
    "closed_bar_signals": CLOSED_BAR_SIGNALS_SQL,
    "latest_macd_lines": LATEST_MACD_LINES_SQL,
    "latest_indicator_snapshot": LATEST_INDICATOR_SNAPSHOT_SQL,
    "rsi_extremes_latest": RSI_EXTREMES_LATEST_SQL,
    "macd_crossovers": MACD_CROSSOVERS_SQL,
    "ema_crossovers": EMA_CROSSOVERS_SQL,
})


# Every update evaluated as its bar's final state, stepping from the previous bar of the run.
LIVE_CTE = INDICATORS_CTE + r""",
dedup AS (
    SELECT seq, symbol, kline_level, start_time, open, close FROM updates
),
prior AS (
    SELECT i.symbol, i.kline_level, i.start_time, i.n, i.depth, r.gain7 AS bar_g7, r.up7, r.down7,
           r.run_start,
           lag(i.ema12) OVER w AS p12, lag(i.ema26) OVER w AS p26, lag(i.signal_line) OVER w AS psig,
           sum(CAST(r.close AS DOUBLE)) OVER (PARTITION BY i.symbol, i.kline_level, r.run_start ORDER BY i.n
               ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING) AS s11,
           sum(CAST(r.close AS DOUBLE)) OVER (PARTITION BY i.symbol, i.kline_level, r.run_start ORDER BY i.n
               ROWS BETWEEN 25 PRECEDING AND 1 PRECEDING) AS s25,
           sum(i.macd_line) OVER (PARTITION BY i.symbol, i.kline_level, r.run_start ORDER BY i.n
               ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS m8
    FROM indicators i JOIN rsi_sums r USING (symbol, kline_level, start_time)
    WINDOW w AS (PARTITION BY i.symbol, i.kline_level, r.run_start ORDER BY i.n)
),
live0 AS (
    SELECT u.seq, u.symbol, u.kline_level, u.start_time, p.n, p.depth, CAST(u.close AS DOUBLE) AS c,
           CASE WHEN u.open IS NOT NULL AND u.close IS NOT NULL AND greatest(u.open, u.close) <> 0 THEN (
               LIVE_GAIN
           ) END AS g7, p.*
    FROM dedup u JOIN prior p USING (symbol, kline_level, start_time)
),
live1 AS (
    SELECT *,
        CASE WHEN n = 12 THEN (s11 + c) / 12.0 WHEN n > 12 THEN p12 + (c - p12) * (2.0 / 13.0) END AS ema12,
        CASE WHEN n = 26 THEN (s25 + c) / 26.0 WHEN n > 26 THEN p26 + (c - p26) * (2.0 / 27.0) END AS ema26,
        CASE WHEN depth >= 15 THEN up7 - greatest(COALESCE(bar_g7, 0), 0) + greatest(COALESCE(g7, 0), 0) END AS u7,
        CASE WHEN depth >= 15 THEN down7 - greatest(-COALESCE(bar_g7, 0), 0) + greatest(-COALESCE(g7, 0), 0) END AS d7
    FROM live0
),
live2 AS (
    SELECT *, CASE WHEN n >= 27 THEN ema12 - ema26 END AS macd_line FROM live1
),
live AS (
    SELECT *, CASE WHEN n = 35 THEN (m8 + macd_line) / 9.0
                   WHEN n > 35 THEN psig + (macd_line - psig) * 0.2 END AS signal_line FROM live2
)
"""

# The same exact gain, on the update's own open and close.
LIVE_CTE = LIVE_CTE.replace("LIVE_GAIN", _GAIN7.replace("close", "u.close").replace("open", "u.open"))

LIVE_BAR_INDICATORS_SQL = "WITH RECURSIVE " + LIVE_CTE + r"""
SELECT seq, symbol, kline_level, start_time, CAST(n AS INTEGER) AS n, c AS close,
       CAST(g7 AS DOUBLE) / 10000000.0 AS gain, ema12, ema26, macd_line, signal_line,
       macd_line - signal_line AS macd,
       CASE WHEN u7 + d7 > 0 THEN 100.0 * CAST(u7 AS DOUBLE) / CAST(u7 + d7 AS DOUBLE) END AS rsi
FROM live"""

SIGNAL_FEED_SQL = "WITH RECURSIVE " + LIVE_CTE + r"""
SELECT seq, symbol || ';' || strftime(start_time, '%Y-%m-%d %H:%M:%S') || ' UTC' AS key, c AS close,
       CASE WHEN u7 + d7 > 0 THEN 100.0 * CAST(u7 AS DOUBLE) / CAST(u7 + d7 AS DOUBLE) END AS rsi,
       macd_line - signal_line AS macd
FROM live WHERE n >= 36"""

BAR_HISTORY_SQL = "WITH " + BARS_CTE + r""",
trail AS (
    SELECT symbol, kline_level, start_time, depth,
           list(struct_pack(open := open, close := close, volume := volume,
                            gain := CAST(gain7 AS DOUBLE) / 10000000.0)) OVER (
               PARTITION BY symbol, kline_level ORDER BY start_time
               ROWS BETWEEN 25 PRECEDING AND CURRENT ROW) AS items
    FROM runs
)
SELECT symbol, kline_level, start_time, list_slice(list_reverse(items), 1, depth) AS history FROM trail"""

HISTORY_LONG_FORM_SQL = "WITH " + BARS_CTE + r"""
SELECT r.symbol, r.kline_level, r.start_time, CAST(r.row_in_series - k.row_in_series AS INTEGER) AS slot,
       k.start_time AS slot_start_time, k.open, k.close, k.volume, CAST(k.gain7 AS DOUBLE) / 10000000.0 AS gain
FROM runs r JOIN runs k ON k.symbol = r.symbol AND k.kline_level = r.kline_level
     AND k.row_in_series <= r.row_in_series AND k.row_in_series > r.row_in_series - r.depth"""

NUMBER_FORMAT_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r""",
txt AS (
    SELECT i.symbol, i.kline_level, i.start_time, CAST(epoch_ms(i.start_time) AS VARCHAR) AS start_ms,
           CAST(epoch_ms(b.end_time) AS VARCHAR) AS end_ms,
           CAST(CAST(r.gain7 AS DECIMAL(20,0)) * CAST('0.0000001' AS DECIMAL(8,7)) AS VARCHAR) AS gain_text,
           i.ema12, i.ema26, i.macd_line, i.signal_line, i.macd, i.rsi
    FROM indicators i JOIN bars b USING (symbol, kline_level, start_time)
         JOIN runs r USING (symbol, kline_level, start_time)
)
SELECT symbol, kline_level, start_time, start_ms, end_ms, gain_text,
       TRIM_ROUNDED(ema12) AS ema12, TRIM_ROUNDED(ema26) AS ema26, TRIM_ROUNDED(macd_line) AS macd_line,
       TRIM_ROUNDED(signal_line) AS signal_line, TRIM_ROUNDED(macd) AS macd, TRIM_ROUNDED(rsi) AS rsi
FROM txt"""


def _trim_rounded(sql: str) -> str:
    """Expand TRIM_ROUNDED(x): x rounded half to even at 8 places, without trailing zeros or point."""
    pattern = re.compile(r"TRIM_ROUNDED\((\w+)\)")
    return pattern.sub(lambda m: (
        "regexp_replace(regexp_replace(CAST(CAST(round_even({0}, 8) AS DECIMAL(38,8)) AS VARCHAR), '0+$', ''), '\\.$', '')"
        .format(m.group(1))), sql)


NUMBER_FORMAT_SQL = _trim_rounded(NUMBER_FORMAT_SQL)

ORACLES.update({
    "live_bar_indicators": LIVE_BAR_INDICATORS_SQL,
    "signal_feed": SIGNAL_FEED_SQL,
    "signal_publish": SIGNAL_FEED_SQL,
    "bar_history": BAR_HISTORY_SQL,
    "history_long_form": HISTORY_LONG_FORM_SQL,
    "number_format": NUMBER_FORMAT_SQL,
})


TOPIC_MESSAGE_RATES_SQL = "WITH " + DECODED_CTE.replace(
    "WHERE topic IN (SELECT topic FROM topic_subscriptions WHERE active)\n", "") + r"""
SELECT topic, date_trunc('minute', received_at) AS window_start, count(*) AS records,
       count(*) FILTER (WHERE status = 'update') AS kline_updates,
       count(*) FILTER (WHERE status IN ('unparseable', 'missing_field', 'bad_value')) AS rejects
FROM decoded GROUP BY ALL"""

LATE_UPDATE_REPAIR_SQL = "WITH RECURSIVE " + INDICATORS_CTE + r""",
scanned AS (
    SELECT symbol, kline_level, start_time,
           max(start_time) OVER (PARTITION BY symbol, kline_level ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_start
    FROM updates
),
first_late AS (
    SELECT symbol, kline_level, min(start_time) AS s0 FROM scanned WHERE newest_start > start_time GROUP BY ALL
)
SELECT i.symbol, i.kline_level, i.start_time, i.close, i.gain, CAST(i.n AS INTEGER) AS n,
       i.ema12, i.ema26, i.macd_line, i.signal_line, i.macd, i.rsi
FROM indicators i JOIN first_late f USING (symbol, kline_level) WHERE i.start_time >= f.s0"""

HISTORY_SERIES_SQL = BAR_HISTORY_SQL.replace(
    "SELECT symbol, kline_level, start_time, list_slice(list_reverse(items), 1, depth) AS history FROM trail",
    "SELECT symbol, kline_level, start_time, 'close' AS measure, "
    "list_transform(list_slice(list_reverse(items), 1, depth), lambda h: CAST(h.close AS DOUBLE)) AS \"values\" FROM trail "
    "UNION ALL "
    "SELECT symbol, kline_level, start_time, 'gain' AS measure, "
    "list_transform(list_slice(list_reverse(items), 1, depth), lambda h: h.gain) AS \"values\" FROM trail")

# The indicator rules over the old store merged with the feed's bars.
_MERGED = r"""
mbars AS (
    SELECT symbol, kline_level, start_time, end_time, open, close, high, low, volume, quote_volume,
           closed, 'feed' AS source, seq FROM bars
    UNION ALL
    SELECT s.symbol, s.kline_level, s.start_time, s.end_time, s.open, s.close, s.high, s.low, s.volume,
           s.quote_volume, s.closed, 'store' AS source, CAST(NULL AS BIGINT) AS seq
    FROM store s ANTI JOIN bars b USING (symbol, kline_level, start_time)
),
prev AS ("""
_head, _tail = INDICATORS_CTE.split("prev AS (", 1)
MERGED_INDICATORS_CTE = (_head + LEGACY_CTE.strip() + ",\n" + _MERGED
                         + _tail.replace("FROM bars b", "FROM mbars b", 1).replace("LEFT JOIN bars p", "LEFT JOIN mbars p", 1))

INDICATOR_BACKFILL_FROM_STORE_SQL = "WITH RECURSIVE " + MERGED_INDICATORS_CTE + r"""
SELECT symbol, kline_level, start_time, close, gain, CAST(n AS INTEGER) AS n,
       ema12, ema26, macd_line, signal_line, macd, rsi FROM indicators"""

INDICATOR_UPSERT_SQL = "WITH RECURSIVE " + MERGED_INDICATORS_CTE + r"""
SELECT m.symbol, m.kline_level, m.start_time, m.end_time, m.open, m.close, m.high, m.low, m.volume,
       m.quote_volume, m.closed, m.source, i.ema12, i.ema26, i.macd_line, i.signal_line, i.macd, i.rsi
FROM mbars m JOIN indicators i USING (symbol, kline_level, start_time)"""

ORACLES.update({
    "topic_message_rates": TOPIC_MESSAGE_RATES_SQL,
    "late_update_repair": LATE_UPDATE_REPAIR_SQL,
    "history_series": HISTORY_SERIES_SQL,
    "indicator_backfill_from_store": INDICATOR_BACKFILL_FROM_STORE_SQL,
    "indicator_upsert": INDICATOR_UPSERT_SQL,
    "stream_ingest": BAR_UPSERT_SQL,
})


INTERVAL_ROLLUP_CHECK_SQL = "WITH " + BARS_CTE + r""",
pairs AS (
    SELECT f.kline_level AS fine, c.kline_level AS coarse, c.seconds AS width, c.seconds // f.seconds AS parts
    FROM iv f JOIN iv c ON c.seconds > f.seconds AND c.seconds % f.seconds = 0
),
windows AS (
    SELECT b.symbol, p.coarse AS kline_level,
           make_timestamp(epoch_us(b.start_time) // (p.width * 1000000) * (p.width * 1000000)) AS start_time,
           p.fine AS base_level, any_value(p.parts) AS parts,
           arg_min(b.open, b.start_time) AS r_open, arg_max(b.close, b.start_time) AS r_close,
           max(b.high) AS r_high, min(b.low) AS r_low, sum(b.volume) AS r_volume,
           sum(b.quote_volume) AS r_quote_volume, count(*) AS base_bars
    FROM bars b JOIN pairs p ON b.kline_level = p.fine
    GROUP BY b.symbol, p.coarse, 3, p.fine
)
SELECT c.symbol, c.kline_level, c.start_time, w.base_level, w.base_bars, w.base_bars = w.parts AS complete,
       list_filter([
           CASE WHEN c.open IS DISTINCT FROM w.r_open THEN 'open' END,
           CASE WHEN c.close IS DISTINCT FROM w.r_close THEN 'close' END,
           CASE WHEN c.high IS DISTINCT FROM w.r_high THEN 'high' END,
           CASE WHEN c.low IS DISTINCT FROM w.r_low THEN 'low' END,
           CASE WHEN c.volume IS DISTINCT FROM w.r_volume THEN 'volume' END,
           CASE WHEN c.quote_volume IS DISTINCT FROM w.r_quote_volume THEN 'quote_volume' END],
           lambda x: x IS NOT NULL) AS differs
FROM bars c JOIN windows w USING (symbol, kline_level, start_time)"""

ORACLES["interval_rollup_check"] = INTERVAL_ROLLUP_CHECK_SQL


SYMBOL_PREFIX_AUDIT_SQL = f"""
WITH counts AS (SELECT symbol, count(*) AS bars FROM ({BAR_UPSERT_SQL}) GROUP BY symbol)
SELECT s.symbol AS short_symbol, l.symbol AS long_symbol, s.bars AS bars_short, l.bars AS bars_long
FROM counts s JOIN counts l ON s.symbol <> l.symbol AND starts_with(l.symbol, s.symbol)
"""
ORACLES["symbol_prefix_audit"] = SYMBOL_PREFIX_AUDIT_SQL
