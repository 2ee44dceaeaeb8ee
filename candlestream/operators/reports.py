"""Feed and series monitoring reports.

All of them are partial aggregations or equi-joins; none needs a series or a
topic in one task.  Running maxima along a series in arrival order use the
same two-level scan as the bar positions, blocked by log position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlestream.functions.keys import INTERVAL_SECONDS, interval_micros
from candlestream.schema import BAR_KEY, SERIES_KEY

ARRIVAL_BLOCK = 1 << 20  # log positions in a block of the running scans


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1e6)


def topic_message_rates(decoded_all_topics: DataFrame) -> DataFrame:
    """Records, kline updates and rejects per topic per minute of arrival.

    Input: every record of the log (all topics, one row per seq) with its
    decode ``status`` and ``received_at``.
    """
    return (decoded_all_topics
            .groupBy("topic", F.date_trunc("minute", F.col("received_at")).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("status") == "update", 1)).alias("kline_updates"),
                 F.count(F.when(F.col("status").isin("unparseable", "missing_field", "bad_value"), 1))
                 .alias("rejects")))


def series_gap_report(linked_bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Span, bars, missing bars, unclosed bars and runs per series of a known interval.

    A run starts at every unlinked bar, so runs = count of unlinked bars.
    """
    intervals = intervals or INTERVAL_SECONDS
    bars = linked_bars.filter(F.col("kline_level").isin(*intervals))
    agg = bars.groupBy(*SERIES_KEY).agg(
        F.min("start_time").alias("first_start"), F.max("start_time").alias("last_start"),
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(~F.col("closed"), 1)).alias("unclosed"),
        F.count(F.when(~F.col("linked"), 1)).alias("runs"))
    span = F.unix_micros(F.col("last_start")) - F.unix_micros(F.col("first_start"))
    expected = (F.floor(span / interval_micros(F.col("kline_level"), intervals)) + 1).cast("long")
    return agg.select(*SERIES_KEY, "first_start", "last_start", "bars",
                      expected.alias("expected"), (expected - F.col("bars")).alias("missing"),
                      "unclosed", "runs")


def bar_revision_stats(updates: DataFrame) -> DataFrame:
    """Per bar: updates, closed updates, first and last arrival, final closed flag, reopened.

    ``updates`` has one row per seq and carries ``received_at``.  A bar was
    reopened when a closed update precedes (by seq) a later unclosed one.
    """
    agg = updates.groupBy(*BAR_KEY).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(F.col("closed"), 1)).alias("closed_updates"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"),
        F.max_by(F.col("closed"), F.col("seq")).alias("final_closed"),
        F.min(F.when(F.col("closed"), F.col("seq"))).alias("_first_closed"),
        F.max(F.when(~F.col("closed"), F.col("seq"))).alias("_last_open"))
    reopened = F.coalesce(F.col("_first_closed") < F.col("_last_open"), F.lit(False))
    return agg.select(*BAR_KEY, "updates", "closed_updates", "first_received", "last_received",
                      "final_closed", reopened.alias("reopened"))


def _newest_start_before(updates: DataFrame) -> DataFrame:
    """Attach ``newest_start``: the greatest start_time among the series'
    updates with a smaller seq (two-level scan by blocks of seq)."""
    block = F.floor(F.col("seq") / F.lit(ARRIVAL_BLOCK))
    local_w = Window.partitionBy(*SERIES_KEY, "_ab").orderBy("seq")
    local = (updates.withColumn("_ab", block)
             .withColumn("_local_max", F.max("start_time").over(local_w.rowsBetween(Window.unboundedPreceding, -1))))
    summary = local.groupBy(*SERIES_KEY, "_ab").agg(F.max("start_time").alias("_block_max"))
    carry_w = Window.partitionBy(*SERIES_KEY).orderBy("_ab").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carried", F.max("_block_max").over(carry_w)).drop("_block_max")
    joined = local.join(summary, [*SERIES_KEY, "_ab"], "inner")
    newest = F.greatest(F.col("_local_max"), F.col("_carried"))
    return joined.withColumn("newest_start", newest).drop("_ab", "_local_max", "_carried")


def late_bar_update(updates: DataFrame) -> DataFrame:
    """Updates that arrive after a later bar of their series has begun.

    ``changed`` compares the update with the same bar's update of the greatest
    smaller seq; that lookup only touches bars with a late update.
    """
    scanned = _newest_start_before(updates)
    late = scanned.filter(F.col("newest_start") > F.col("start_time"))
    late_keys = late.select(*BAR_KEY).distinct()
    fields = ["open", "close", "high", "low", "volume", "quote_volume", "closed"]
    history = updates.join(late_keys, BAR_KEY, "left_semi")
    w = Window.partitionBy(*BAR_KEY).orderBy("seq")
    prior = history.select("seq", *[F.lag(F.struct(*fields)).over(w).alias("_prior")])
    out = late.join(prior, "seq", "left")
    changed = F.lit(False)
    for f in fields:
        changed = changed | ~F.col(f).eqNullSafe(F.col(f"_prior.{f}"))
    changed = F.when(F.col("_prior").isNull(), F.lit(True)).otherwise(changed)
    return out.select("seq", *BAR_KEY, "newest_start", changed.alias("changed"),
                      _seconds_between(F.col("received_at"), F.col("end_time")).alias("lateness_seconds"))


def late_message_report(late: DataFrame) -> DataFrame:
    """Per series with late updates: how many, how many changed a bar, bars touched, max lateness."""
    return late.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("late_updates"),
        F.count(F.when(F.col("changed"), 1)).alias("late_changes"),
        F.countDistinct("start_time").alias("bars_touched"),
        F.max("lateness_seconds").alias("max_lateness_seconds"))


def redelivery_report(feed: DataFrame) -> DataFrame:
    """Per topic: rows, records (distinct seq), duplicate rows, redelivered messages, NULL values.

    A record is redelivered when an earlier record of the topic carried the
    same value; values are grouped by their SHA-256 digest and length, so the
    shuffle moves 40 bytes per record instead of the message.
    """
    per_seq = feed.groupBy("seq").agg(
        F.first("topic").alias("topic"), F.count(F.lit(1)).alias("copies"),
        F.first(F.sha2(F.col("value"), 256)).alias("digest"),
        F.first(F.length("value")).alias("size"),
        F.first(F.col("value").isNull()).alias("is_null"))
    repeats = (per_seq.filter(~F.col("is_null"))
               .groupBy("topic", "digest", "size").agg(F.count(F.lit(1)).alias("same"))
               .groupBy("topic").agg(F.sum(F.col("same") - 1).alias("redelivered")))
    counts = per_seq.groupBy("topic").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("is_null"), 1)).alias("null_values"))
    out = counts.join(repeats, "topic", "left")
    return out.select("topic", F.col("rows").cast("long"), "records",
                      (F.col("rows") - F.col("records")).cast("long").alias("duplicate_rows"),
                      F.coalesce(F.col("redelivered"), F.lit(0)).cast("long").alias("redelivered"),
                      "null_values")


def unclosed_bar_report(positioned: DataFrame, revision_stats: DataFrame) -> DataFrame:
    """Unclosed bars that have a later bar in their series (next row by start time)."""
    nxt = positioned.select(*SERIES_KEY, (F.col("row_in_series") - 1).alias("row_in_series"),
                            F.col("start_time").alias("next_start"))
    open_bars = positioned.filter(~F.col("closed")).select(*BAR_KEY, "row_in_series")
    out = open_bars.join(nxt, [*SERIES_KEY, "row_in_series"], "inner")
    stats = revision_stats.select(*BAR_KEY, (F.col("closed_updates") > 0).alias("ever_closed"), "last_received")
    return out.join(stats, BAR_KEY, "left").select(*BAR_KEY, "next_start", "ever_closed", "last_received")


def series_coverage_daily(bars: DataFrame) -> DataFrame:
    """Per series and UTC day: bars, closed bars, flat bars, exact volume sums."""
    return bars.groupBy(*SERIES_KEY, F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(F.col("closed"), 1)).alias("closed_bars"),
        F.count(F.when(F.col("open") == F.col("close"), 1)).alias("flat_bars"),
        F.sum("volume").cast("decimal(38,8)").alias("volume"),
        F.sum("quote_volume").cast("decimal(38,8)").alias("quote_volume"))


def symbol_activity_ranking(updates: DataFrame, top: int = 10, counted: bool = False) -> DataFrame:
    """Top symbols by number of kline updates, with their share of all updates.

    With ``counted`` the input is already one row per symbol with ``updates``.
    """
    per_symbol = updates if counted else updates.groupBy("symbol").agg(F.count(F.lit(1)).alias("updates"))
    total = per_symbol.select(F.sum("updates")).scalar()
    ranked = per_symbol.orderBy(F.col("updates").desc(), F.col("symbol").asc()).limit(top)
    # ``ranked`` holds at most ``top`` rows, so numbering them in one partition is free.
    w = Window.orderBy(F.col("updates").desc(), F.col("symbol").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "symbol", "updates",
                         (F.col("updates").cast("double") / total.cast("double")).alias("share"))


def subscription_coverage(subscriptions: DataFrame, feed: DataFrame) -> DataFrame:
    """Topics of the list or the log: listed, active, records and a status."""
    records = feed.groupBy("topic").agg(F.countDistinct("seq").alias("records"))
    listed = subscriptions.select("topic", F.lit(True).alias("listed"), F.col("active").alias("_active"))
    out = listed.join(records, "topic", "full")
    active = F.coalesce(F.col("_active"), F.lit(False))
    n = F.coalesce(F.col("records"), F.lit(0)).cast("long")
    status = (F.when(active & (n > 0), F.lit("ok")).when(active, F.lit("no_data"))
              .when(n > 0, F.lit("unread")).otherwise(F.lit("idle")))
    return out.select("topic", F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
                      active.alias("active"), n.alias("records"), status.alias("status"))


def rsi_market_quantiles(indicator_rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of RSI per interval and UTC hour (approximate,
    rank error at most 1/accuracy of the group)."""
    rows = indicator_rows.filter(F.col("rsi").isNotNull())
    q = F.percentile_approx("rsi", [0.1, 0.5, 0.9], accuracy)
    agg = rows.groupBy("kline_level", F.date_trunc("hour", F.col("start_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("bars"), q.alias("_q"))
    return agg.select("kline_level", "hour", "bars", F.col("_q")[0].alias("p10"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def arrival_lag_quantiles(updates: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Median, 99th percentile and maximum of closing-message lag per interval."""
    lag = _seconds_between(F.col("received_at"), F.col("end_time"))
    rows = updates.filter(F.col("closed")).withColumn("lag", lag)
    agg = rows.groupBy("kline_level").agg(
        F.count(F.lit(1)).alias("updates"),
        F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q"),
        F.max("lag").alias("max_lag"))
    return agg.select("kline_level", "updates", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p99"), "max_lag")


ROLLUP_FIELDS = ["open", "close", "high", "low", "volume", "quote_volume"]


def interval_rollup_check(bars: DataFrame, intervals: dict[str, int] | None = None) -> DataFrame:
    """Compare each bar with the same window rolled up from every finer interval that divides it.

    For each (finer, coarser) pair of known intervals, the rollup takes the
    first open and last close by start time, the highest high, the lowest low
    and the summed volumes of the finer bars inside the coarser window (partial
    aggregates per symbol and window) and is joined to the coarser bar on its
    key.  ``complete`` says whether every finer bar of the window is present;
    ``differs`` lists the fields on which the feed's coarser bar disagrees.
    """
    intervals = intervals or INTERVAL_SECONDS
    pairs = [(fine, coarse, intervals[coarse] // intervals[fine]) for fine in intervals for coarse in intervals
             if intervals[coarse] > intervals[fine] and intervals[coarse] % intervals[fine] == 0]
    rollups = None
    for fine, coarse, parts in pairs:
        width = intervals[coarse] * 1_000_000
        window = F.timestamp_micros(F.floor(F.unix_micros("start_time") / width) * width)
        part = (bars.filter(F.col("kline_level") == fine).withColumn("_window", window)
                .groupBy("symbol", "_window").agg(
                    F.min_by("open", "start_time").alias("r_open"), F.max_by("close", "start_time").alias("r_close"),
                    F.max("high").alias("r_high"), F.min("low").alias("r_low"),
                    F.sum("volume").alias("r_volume"), F.sum("quote_volume").alias("r_quote_volume"),
                    F.count(F.lit(1)).alias("base_bars"))
                .select("symbol", F.lit(coarse).alias("kline_level"), F.col("_window").alias("start_time"),
                        F.lit(fine).alias("base_level"), "base_bars",
                        (F.col("base_bars") == parts).alias("complete"), *[f"r_{c}" for c in ROLLUP_FIELDS]))
        rollups = part if rollups is None else rollups.unionByName(part)
    joined = bars.join(rollups, BAR_KEY, "inner")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in ROLLUP_FIELDS]))
    return joined.select(*BAR_KEY, "base_level", F.col("base_bars").cast("long").alias("base_bars"),
                         "complete", differs.alias("differs"))
