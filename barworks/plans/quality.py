"""Landing quality of the bar feed.

Per (symbol, interval) — a missing symbol is its own group — how many rows
landed and how many carry each kind of defect: verbatim copies of a landed
row, re-fetches of a bar already landed, missing bar times, missing or NaN
values, swapped high and low, zero volume; and the first and last bar time.

The counts are built in three aggregation levels (landed row, bar, series).
Nearly every landed row is a key of its own, so the rows are first dealt out by
bar to tasks of about ``TASK_ROWS`` rows: what a task remembers then does not
grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.columns import PRICE_FIELDS, sql_nan_to_null
from barworks.sources.landed import read_table

SERIES = ["symbol", "interval"]
TASK_ROWS = 250_000


def quality_report(feed: DataFrame) -> DataFrame:
    missing = F.lit(False)
    for c in PRICE_FIELDS:
        missing = missing | F.col(c).isNull() | F.isnan(F.col(c))
    flags = feed.select(
        *SERIES, "bar_time", "fetch_id", "seq",
        missing.cast("int").alias("missing"),
        F.coalesce((F.col("high") < F.col("low")).cast("int"), F.lit(0)).alias("swapped"),
        F.coalesce((F.col("volume") == 0).cast("int"), F.lit(0)).alias("zero_volume"))
    tasks = max(feed.sparkSession.sparkContext.defaultParallelism, -(-feed.count() // TASK_ROWS))
    flags = flags.repartition(tasks, *SERIES, "bar_time")
    counted = ["missing", "swapped", "zero_volume"]
    landed = flags.groupBy(*SERIES, "bar_time", "fetch_id", "seq").agg(
        F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in counted])
    per_bar = landed.groupBy(*SERIES, "bar_time").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("landings"),
        *[F.sum(c).alias(c) for c in counted])
    timed = F.col("bar_time").isNotNull()
    return per_bar.groupBy(*SERIES).agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("landings")).alias("copies"),
        F.sum(F.when(timed, F.col("landings") - 1)).alias("refetched"),
        F.sum(F.when(~timed, F.col("rows"))).alias("null_bar_time"),
        F.sum("missing").alias("missing_values"),
        F.sum("swapped").alias("swapped_high_low"),
        F.sum("zero_volume").alias("zero_volume"),
        F.min("bar_time").alias("first_bar"),
        F.max("bar_time").alias("last_bar"),
    ).select(*SERIES, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in (
        "rows", "copies", "refetched", "null_bar_time", "missing_values", "swapped_high_low",
        "zero_volume")], "first_bar", "last_bar")


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Landing defects of the bar feed per (symbol, interval)."""
    return quality_report(read_table(spark, root, "bar_feed"))


def _missing_sql() -> str:
    return " OR ".join(f"{sql_nan_to_null(c)} IS NULL" for c in PRICE_FIELDS)


# Reference SQL (DuckDB).
FEED_QUALITY_SQL = f"""
SELECT symbol, interval,
  count(*) AS rows,
  count(*) - count(DISTINCT (fetch_id, seq)) AS copies,
  count(DISTINCT (fetch_id, seq)) FILTER (WHERE bar_time IS NOT NULL)
    - count(DISTINCT bar_time) AS refetched,
  count(*) FILTER (WHERE bar_time IS NULL) AS null_bar_time,
  count(*) FILTER (WHERE {_missing_sql()}) AS missing_values,
  count(*) FILTER (WHERE high < low) AS swapped_high_low,
  count(*) FILTER (WHERE volume = 0) AS zero_volume,
  min(bar_time) AS first_bar,
  max(bar_time) AS last_bar
FROM bar_feed GROUP BY symbol, interval
"""
