"""Jobs over the old bar store: migration, key audit, merge, diff, lookup, backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlestream.functions.keys import bar_key
from candlestream.functions.numbers import epoch_millis_text, trimmed_text
from candlestream.operators import history as H
from candlestream.operators import indicators as I
from candlestream.operators import legacy as L
from candlestream.plans import common
from candlestream.schema import BAR_COLUMNS, INDICATOR_COLUMNS
from candlestream.sources.tables import read_legacy


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    common.prepare(spark)
    return L.legacy_bar_migration(read_legacy(spark, data_dir))


def legacy_bar_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars of the old store's export, trusting cells over row keys."""
    return _store(spark, data_dir)


def legacy_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each migrated row's corrected key and the start time its 12-hour key shadows."""
    common.prepare(spark)
    return L.legacy_key_collisions(read_legacy(spark, data_dir))


def bar_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old store with the feed's latest bars upserted (feed rows win whole)."""
    return L.bar_store_merge(_store(spark, data_dir), common.bars(spark, data_dir))


def store_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars both the store and the feed hold, with the fields that disagree."""
    return L.store_feed_diff(_store(spark, data_dir), common.bars(spark, data_dir))


def bar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every feed bar, the stored bar with the same key, if any."""
    return L.bar_lookup(common.bars(spark, data_dir), _store(spark, data_dir))


def _merged_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = common.materialize(bar_store_merge(spark, data_dir))
    keep = BAR_COLUMNS + ["source", "n", "depth", "linked", "row_in_series", "gain7"]
    return I.with_indicators(I.positioned_bars(merged), keep=keep)


def indicator_backfill_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators over the merged store and feed bars, so stored bars warm series up."""
    return _merged_indicators(spark, data_dir).select(*I.INDICATOR_TABLE_COLUMNS)


def indicator_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged bar rows with the six indicator columns added, other columns untouched."""
    return _merged_indicators(spark, data_dir).select(*BAR_COLUMNS, "source", *INDICATOR_COLUMNS)


def legacy_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars, history cells and indicators in the old store's wide text layout.

    One row per merged bar, keyed by the bar key on a 24-hour clock (the old
    12-hour keys collide), with the bar cells as text, the history cells and
    the indicator cells rendered as the old store wrote them.
    """
    merged = common.materialize(bar_store_merge(spark, data_dir))
    positioned = common.materialize(I.positioned_bars(merged))
    keep = BAR_COLUMNS + ["n", "depth", "linked", "row_in_series", "gain7"]
    rows = I.with_indicators(positioned, keep=keep)
    hist = H.bar_history_wide(positioned).withColumnRenamed("cells", "history")
    text = F.create_map(
        F.lit("start_time"), epoch_millis_text(F.col("start_time")),
        F.lit("end_time"), epoch_millis_text(F.col("end_time")),
        F.lit("open"), F.col("open").cast("string"), F.lit("close"), F.col("close").cast("string"),
        F.lit("high"), F.col("high").cast("string"), F.lit("low"), F.col("low").cast("string"),
        F.lit("volume"), F.col("volume").cast("string"), F.lit("kline_level"), F.col("kline_level"),
        F.lit("btc_volume"), F.col("quote_volume").cast("string"),
        F.lit("closed"), F.col("closed").cast("string"))
    indexes = F.map_filter(F.create_map(*[x for c in INDICATOR_COLUMNS
                                          for x in (F.lit(c), trimmed_text(F.col(c)))]),
                           lambda k, v: v.isNotNull())
    out = rows.join(hist, ["symbol", "kline_level", "start_time"], "inner")
    return out.select(bar_key(F.col("symbol"), F.col("start_time")).alias("row_key"),
                      "symbol", "kline_level", "start_time",
                      F.map_filter(text, lambda k, v: v.isNotNull()).alias("kline"),
                      "history", indexes.alias("indexes"))


def symbol_prefix_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of symbols of which one begins with the other, with their numbers of bars."""
    return L.prefix_pairs(common.bars(spark, data_dir))
