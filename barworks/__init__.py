"""barworks: market-data analytics on Spark.

Turns landed price, company, macroeconomic, option and news data into clean
tables, computes technical indicators over any number of symbols, trains a
gradient-boosted return model, produces BUY / HOLD / SELL signals and reports
backtest metrics.  Every job is a DataFrame -> DataFrame function; the modules
are grouped by concern:

* ``barworks.sources``    landed tables, provider payloads, files, documents
* ``barworks.functions``  column expressions (cleaning, parsing, indicators)
* ``barworks.operators``  DataFrame operators (dedup, series layout, reshaping)
* ``barworks.plans``      end-to-end jobs (loads, features, model, backtests)
* ``barworks.streaming``  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
