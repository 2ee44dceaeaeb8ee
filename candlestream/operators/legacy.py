"""The old bar store: migration of its text-cell export, key audit, merge with the feed.

The old store keyed bars by ``SYMBOL;yyyy-MM-dd hh:mm:ss UTC`` on a 12-hour
clock without AM/PM, so 01:xx and 13:xx of one day (and 00:xx with 12:xx)
share one key and only the later-written bar survived.  Migration trusts the
cells (start_time holds the real bar start) and ignores the key's time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlestream.functions.keys import INTERVAL_SECONDS, bar_key, shift_time
from candlestream.operators.decode import FIRST_MS, LAST_MS
from candlestream.schema import BAR_COLUMNS, BAR_KEY, PRICE

MIGRATED_COLUMNS = BAR_COLUMNS + ["written_at"]
TWELVE_HOURS_US = 12 * 3600 * 1_000_000


def _epoch_ms(text: F.Column) -> F.Column:
    digits = F.when(text.rlike(r"^-?[0-9]{1,18}\z"), text.cast("long"))
    return F.timestamp_millis(F.when(digits.between(FIRST_MS, LAST_MS), digits))


def _decimal(text: F.Column) -> F.Column:
    return text.try_cast(PRICE)


def _flag(text: F.Column) -> F.Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def migration_status(legacy: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Every legacy row with its typed columns and ``excluded_reason`` (NULL when kept)."""
    intervals = intervals or INTERVAL_SECONDS
    start = _epoch_ms(F.col("start_time"))
    reason = (F.when(~F.coalesce(F.col("row_key").contains(";"), F.lit(False)), F.lit("bad_row_key"))
              .when(start.isNull(), F.lit("bad_start_time"))
              .when(~F.coalesce(F.col("kline_level").isin(*intervals), F.lit(False)), F.lit("bad_kline_level")))
    return legacy.select(
        F.col("row_key"),
        F.substring_index(F.col("row_key"), ";", 1).alias("symbol"),
        F.col("kline_level"),
        start.alias("start_time"),
        _epoch_ms(F.col("end_time")).alias("end_time"),
        _decimal(F.col("open")).alias("open"), _decimal(F.col("close")).alias("close"),
        _decimal(F.col("high")).alias("high"), _decimal(F.col("low")).alias("low"),
        _decimal(F.col("volume")).alias("volume"),
        _decimal(F.col("btc_volume")).alias("quote_volume"),
        _flag(F.col("closed")).alias("closed"),
        F.col("written_at"),
        reason.alias("excluded_reason"))


def legacy_bar_migration(legacy: DataFrame) -> DataFrame:
    """Typed bars of the old store, one row per valid legacy row."""
    return migration_status(legacy).filter(F.col("excluded_reason").isNull()).select(*MIGRATED_COLUMNS)


def legacy_excluded(legacy: DataFrame) -> DataFrame:
    """The legacy rows migration leaves out, with the reason."""
    return (migration_status(legacy).filter(F.col("excluded_reason").isNotNull())
            .select("row_key", "excluded_reason"))


def legacy_key_collisions(legacy: DataFrame) -> DataFrame:
    """Corrected 24-hour key and the other bar start the 12-hour key also names."""
    migrated = migration_status(legacy).filter(F.col("excluded_reason").isNull())
    shadow = F.when(F.hour(F.col("start_time")) < 12,
                    shift_time(F.col("start_time"), F.lit(TWELVE_HOURS_US))) \
        .otherwise(shift_time(F.col("start_time"), F.lit(-TWELVE_HOURS_US)))
    rows = migrated.select("row_key", "symbol", "start_time",
                           bar_key(F.col("symbol"), F.col("start_time")).alias("corrected_key"),
                           shadow.alias("shadowed_start"))
    starts = migrated.select(F.col("symbol").alias("_s"), F.col("start_time").alias("_t")).distinct()
    present = rows.join(starts, (rows["symbol"] == starts["_s"]) & (rows["shadowed_start"] == starts["_t"]),
                        "left").withColumn("shadowed_present", F.col("_s").isNotNull())
    return present.select("row_key", "symbol", "start_time", "corrected_key", "shadowed_start",
                          "shadowed_present",
                          (F.col("row_key") != F.col("corrected_key")).alias("key_mismatch"))


def bar_store_merge(store: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Every key of either side; feed bars replace store rows whole.

    One shuffle on the bar key: both sides are unioned and the feed row (if
    any) is picked per key by a partial ``max_by`` on a source priority.
    """
    payload = [c for c in BAR_COLUMNS if c not in BAR_KEY] + ["source"]
    both = (feed_bars.select(*BAR_COLUMNS).withColumn("source", F.lit("feed"))
            .withColumn("_rank", F.lit(2))
            .unionByName(store.select(*BAR_COLUMNS).withColumn("source", F.lit("store"))
                         .withColumn("_rank", F.lit(1))))
    picked = both.groupBy(*BAR_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col("_rank")).alias("_row"))
    return picked.select(*BAR_KEY, *[F.col(f"_row.{c}").alias(c) for c in payload])


DIFF_FIELDS = ["end_time", "open", "close", "high", "low", "volume", "quote_volume", "closed"]


def store_feed_diff(store: DataFrame, feed_bars: DataFrame) -> DataFrame:
    """Bars held by both the store and the feed, with the fields that disagree."""
    s = store.select(*BAR_KEY, "written_at", *[F.col(c).alias(f"s_{c}") for c in DIFF_FIELDS])
    f = feed_bars.select(*BAR_KEY, F.col("seq").alias("feed_seq"), *[F.col(c).alias(f"f_{c}") for c in DIFF_FIELDS])
    both = s.join(f, BAR_KEY, "inner")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c)) for c in DIFF_FIELDS]))
    return both.select(*BAR_KEY, "written_at", "feed_seq", differs.alias("differs"))


def bar_lookup(feed_bars: DataFrame, store: DataFrame) -> DataFrame:
    """For every feed bar, the stored bar with the same key, or nothing."""
    s = store.select(*BAR_KEY, F.lit(True).alias("_found"),
                     F.col("open").alias("stored_open"), F.col("close").alias("stored_close"),
                     F.col("volume").alias("stored_volume"), F.col("closed").alias("stored_closed"))
    out = feed_bars.select(*BAR_KEY).join(s, BAR_KEY, "left")
    return out.select(*BAR_KEY, F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
                      "stored_open", "stored_close", "stored_volume", "stored_closed")


def prefix_pairs(bars: DataFrame) -> DataFrame:
    """Symbols that begin with another symbol, which a prefix scan of the old store mixed up with it.

    Every symbol is cut into its own prefixes, and these are looked up among the symbols, so no two
    symbols are compared that don't match.
    """
    counts = bars.groupBy("symbol").agg(F.count("*").alias("bars"))
    lengths = F.filter(F.sequence(F.lit(0), F.length("symbol")), lambda n: n < F.length("symbol"))
    longer = (counts.select(F.col("symbol").alias("long_symbol"), F.col("bars").alias("bars_long"), "symbol", F.explode(lengths).alias("n"))
              .select("long_symbol", "bars_long", F.expr("left(symbol, n)").alias("short_symbol")))
    return (longer.join(counts.select(F.col("symbol").alias("short_symbol"), F.col("bars").alias("bars_short")), "short_symbol")
            .select("short_symbol", "long_symbol", "bars_short", "bars_long"))
