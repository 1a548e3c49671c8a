"""barflow: price-series analytics on Spark.

Turns landed quote-feed documents and bar tables into clean, numbered daily
series per symbol, appends moving averages, MACD and RSI, builds look-back
samples, fits and applies regression forests, and rolls them forward into
dated forecasts and per-symbol reports. Every operator is a function from
DataFrames to DataFrames, keyed by ``symbol`` so that many instruments are
processed in one distributed job.
"""

__version__ = "0.1.0"
