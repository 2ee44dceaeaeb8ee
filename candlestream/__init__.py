"""candlestream: market candlestick analytics on Spark.

The library turns an exchange's kline (candlestick) message log into a table
of bars, keeps the latest revision of every bar, attaches a trailing history,
and computes EMA-12, EMA-26, MACD(12, 26, 9) and RSI-14 for every series
(symbol and interval) in parallel.  The same rules run as batch DataFrame jobs
and as Structured Streaming jobs.

Layout:

- ``sources``   reading the message log, the old bar store and the topic list
- ``functions`` column expressions (keys, gains, number rendering, JSON)
- ``operators`` DataFrame -> DataFrame building blocks (decode, bars, runs,
  history, indicators, signals, store migration, reports)
- ``plans``     named jobs of the form ``job(spark, data_dir) -> DataFrame``
- ``streaming`` micro-batch ingest, per-series state and signal publishing
"""

__version__ = "0.1.0"
