"""CSV exports, dated snapshots and news headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.dedup import first_arrival
from barworks.session import run_folder, staged
from barworks.sources import files, news
from barworks.sources.landed import read_table

SNAPSHOT_SCHEMA = ("fetch_id bigint, seq int, symbol string, interval string, "
                   "bar_time timestamp_ntz, open double, high double, low double, close double, "
                   "volume double, source string")


def first_daily_bars(feed: DataFrame) -> DataFrame:
    """Daily bars with a symbol and time, first arrival per (symbol, bar_time)."""
    daily = feed.filter((F.col("interval") == "1day") & F.col("symbol").isNotNull()
                        & F.col("bar_time").isNotNull())
    return first_arrival(daily, ["symbol", "bar_time"])


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars exported as one CSV folder per symbol (then the first symbol
    is rewritten on its own, which leaves every other folder as it was) and
    read back."""
    path = f"{run_folder(spark, 'export')}/daily_bars_csv"
    bars = staged(first_daily_bars(read_table(spark, root, "bar_feed")).withColumnRenamed(
        "bar_time", "date"), "daily_bars")
    files.export_by_symbol(bars, path)
    first = bars.agg(F.min("symbol").alias("symbol"))
    files.export_by_symbol(bars.join(first, "symbol", "left_semi"), path)
    return files.read_export(spark, path)


def snapshot_fallback(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Landed bars appended to the dated CSV snapshot of ``stock_daily_prices``
    and read back from that snapshot."""
    folder = run_folder(spark, "snapshots")
    rows = read_table(spark, root, "bar_feed").select(
        "fetch_id", "seq", "symbol", "interval", "bar_time", "open", "high", "low", "close",
        "volume", "source")
    path = files.append_snapshot(rows, folder, "stock_daily_prices", as_of)
    return files.read_snapshot(spark, path, SNAPSHOT_SCHEMA, as_of).select(
        "snapshot_date", *[c.split()[0] for c in SNAPSHOT_SCHEMA.split(", ")])


def extract_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten headlines per page, stored in ``news_sentiment`` (sentiment is
    not computed and stays NULL) and read back."""
    path = f"{run_folder(spark, 'news')}/news_sentiment"
    rows = news.headlines(read_table(spark, root, "news_pages"))
    rows.withColumn("sentiment", F.lit(None).cast("double")) \
        .withColumn("source", F.lit("news_page")).write.parquet(path)
    return spark.read.parquet(path).select("page_id", "symbol", "position", "title", "date")


def headline_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The headlines of every page, stored in ``news_sentiment`` with their sentiment."""
    path = f"{run_folder(spark, 'news')}/news_sentiment"
    rows = news.headlines(read_table(spark, root, "news_pages"))
    rows.withColumn("sentiment", news.sentiment("title")) \
        .withColumn("source", F.lit("news_page")).write.parquet(path)
    return spark.read.parquet(path).select("page_id", "symbol", "position", "title", "date", "sentiment")


def first_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Per page: selector used, headline elements found, and how many the
    ten-item limit keeps."""
    counts = news.headline_counts(read_table(spark, root, "news_pages"))
    return counts.select("page_id", "selector", "found",
                         F.least(F.col("found"), F.lit(news.HEADLINE_LIMIT)).alias("kept"))
