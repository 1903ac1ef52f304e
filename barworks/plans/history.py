"""Price history jobs: exported files, daily roll-ups, missing sessions, watch-list baskets."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import to_number, utc_wall_time
from barworks.operators.dedup import series_bars
from barworks.operators.dims import broadcast_if_small
from barworks.operators.running import running_totals
from barworks.operators.store import append_rows, insert_ignore, read_if_exists
from barworks.plans.backtest import daily_bars, daily_returns
from barworks.plans.ingest import ingest_provider_payloads
from barworks.session import run_folder, staged
from barworks.sources.landed import read_table

PRICES = ("open", "high", "low", "close", "volume")
EXPORT_COLUMNS = ["symbol", "date", *PRICES, "source"]
DEFAULT_SOURCE = "yahoo_finance"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$"


def export_lines(exports: DataFrame) -> DataFrame:
    """Lines of exported price files as bars, whatever their headers.

    Headers match in any case; a price may carry the file's own symbol as a
    suffix, and of several columns for one field the leftmost counts.  The date
    is the column date, else datetime, else the unnamed index.
    """
    suffix = F.concat(F.lit("_"), F.lower("symbol"))

    def plain(name: Column) -> Column:
        low = F.lower(F.trim(name))
        own = F.endswith(low, suffix)
        return F.when(own, F.substring(low, F.lit(1), F.length(low) - F.length(suffix))).otherwise(low)

    named = exports.withColumn("_names", F.transform(F.coalesce("header", F.array().cast("array<string>")),
                                                     lambda h: plain(F.coalesce(h, F.lit("")))))
    lines = named.select("export_id", "exported_at", "symbol", "_names", F.posexplode("lines").alias("line", "_cells"))

    def cell(*names: str) -> Column:
        at = F.lit(0).cast("long")
        for name in reversed(names):
            found = F.array_position("_names", name)
            at = F.when(found > 0, found).otherwise(at)
        text = F.when(at > 0, F.get("_cells", (at - 1).cast("int")))
        return F.when(text != "", text)

    date = cell("date", "datetime", "date_time", "")
    return lines.select(
        "export_id", "exported_at", "line", F.coalesce(cell("symbol"), "symbol").alias("symbol"),
        F.when(date.rlike(DATE_TEXT), date.try_cast("timestamp_ntz")).alias("date"),
        *[to_number(cell(name)).alias(name) for name in PRICES],
        F.coalesce(cell("source"), F.lit(DEFAULT_SOURCE)).alias("source"))


def load_exports(exports: DataFrame, store: str) -> None:
    """Stores the first arrival per (symbol, date) in ``exported_daily_prices``;
    lines without a date go to ``quarantine_export_lines`` once, with the reason."""
    bars = staged(export_lines(exports), "export_lines")
    rejected = bars.where("date is null").withColumn("reason", F.lit("no valid date"))
    done = read_if_exists(bars.sparkSession, f"{store}/quarantine_export_lines")
    if done is not None:
        rejected = rejected.join(done.select("export_id", "line"), ["export_id", "line"], "left_anti")
    append_rows(rejected, f"{store}/quarantine_export_lines")
    insert_ignore(bars.where("date is not null"), f"{store}/exported_daily_prices", ["symbol", "date"],
                  arrival=("exported_at", "export_id", "line"), identity=("export_id", "line"), time_key="date")


def load_price_exports(spark: SparkSession, root: str) -> DataFrame:
    """Exported price files loaded into an empty daily price table."""
    store = run_folder(spark, "exports")
    load_exports(read_table(spark, root, "price_exports"), store)
    return spark.read.parquet(f"{store}/exported_daily_prices").select(EXPORT_COLUMNS)


def roll_up_days(bars: DataFrame) -> DataFrame:
    """Daily bars from intraday bars, per symbol and interval.  Nulls are skipped."""
    known = lambda name: F.when(F.col(name).isNotNull(), F.col("bar_time"))
    return (bars.where("interval <> '1day'")
            .groupBy("symbol", "interval", F.to_date("bar_time").cast("timestamp_ntz").alias("date"))
            .agg(F.min_by("open", known("open")).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", known("close")).alias("close"),
                 F.sum("volume").alias("volume"), F.count("*").alias("bars")))


def daily_from_intraday(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars for every symbol with intraday bars."""
    feed = read_table(spark, root, "bar_feed").where("interval <> '1day'")
    return roll_up_days(series_bars(feed))


def missing_runs(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per symbol, the runs of sessions without a daily close between its first and last bar."""
    held = (feed.where("interval = '1day' and symbol is not null and close is not null and not isnan(close)")
            .select("symbol", F.to_date("bar_time").alias("date")).where("date is not null").distinct())
    # one row per calendar day: sessions up to it (upto) and before it (before)
    days = (held.select("date").distinct().join(sessions.selectExpr("session_date as date", "1 as open"), "date", "full")
            .withColumn("open", F.coalesce("open", F.lit(0)))
            .withColumn("upto", F.sum("open").over(Window.orderBy("date")))
            .withColumn("before", F.col("upto") - F.col("open")))
    placed = held.join(broadcast_if_small(days), "date")
    ends = placed.groupBy("symbol").agg(F.min("upto").alias("low"), (F.max("before") + 1).alias("high"))
    marks = (placed.where("open = 1").select("symbol", F.col("upto").alias("at"))
             .unionByName(ends.select("symbol", F.explode(F.array("low", "high")).alias("at"))).distinct())
    after = F.lead("at").over(Window.partitionBy("symbol").orderBy("at"))
    gaps = marks.withColumn("next", after).where("next > at + 1").selectExpr(
        "symbol", "at + 1 as first_at", "next - 1 as last_at", "next - at - 1 as sessions")
    dates = broadcast_if_small(days.where("open = 1").select("upto", "date"))
    return (gaps.join(dates.toDF("first_at", "first_missing"), "first_at")
            .join(dates.toDF("last_at", "last_missing"), "last_at")
            .select("symbol", "first_missing", "last_missing", "sessions"))


def plan_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's runs of missing daily bars, to be fetched again."""
    return missing_runs(read_table(spark, root, "bar_feed"), read_table(spark, root, "market_sessions"))


PLAN_BACKFILL_SQL = """
WITH held AS (SELECT DISTINCT symbol, CAST(bar_time AS DATE) AS date FROM bar_feed
  WHERE "interval" = '1day' AND symbol IS NOT NULL AND bar_time IS NOT NULL
    AND CAST(close AS VARCHAR) <> 'nan'),
ends AS (SELECT symbol, min(date) AS low, max(date) AS high FROM held GROUP BY symbol),
numbered AS (SELECT session_date, row_number() OVER (ORDER BY session_date) AS n FROM market_sessions),
missing AS (SELECT symbol, session_date, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run
  FROM ends JOIN numbered ON session_date > low AND session_date < high
  WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.symbol = ends.symbol AND h.date = session_date))
SELECT symbol, min(session_date) AS first_missing, max(session_date) AS last_missing, count(*) AS sessions
FROM missing GROUP BY symbol, run
"""


def basket_returns(returns: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Equally weighted return of each list over its members at the time, and its growth."""
    entries = watchlist.select("list_name", "symbol", utc_wall_time("added_at").alias("_from"),
                               utc_wall_time("removed_at").alias("_to"))
    held = (returns.where("pct_change is not null").join(entries, "symbol")
            .where("_from <= bar_time and (_to is null or _to > bar_time)")
            .select("list_name", "symbol", "bar_time", "pct_change").distinct())
    lists = held.groupBy("list_name", "bar_time").agg(
        F.count("*").alias("members"), F.avg("pct_change").alias("list_return"))
    # one row per list and session
    so_far = Window.partitionBy("list_name").orderBy("bar_time").rowsBetween(Window.unboundedPreceding, 0)
    return lists.withColumn("growth", F.product(F.col("list_return") + 1).over(so_far))


def watchlist_returns(spark: SparkSession, root: str) -> DataFrame:
    """Every watch list followed as a basket of daily returns."""
    return basket_returns(daily_returns(daily_bars(spark, root)), read_table(spark, root, "watchlist"))


def undated_bars(lines: DataFrame, keys: list[str], order: str, start: str) -> DataFrame:
    """Gives the lines of files without dates a day each: line n of a file, counted
    from 0 in the given order, gets ``start`` plus n days."""
    numbered = running_totals(lines, keys, [order], {"line": F.lit(1).cast("long")})
    return numbered.withColumn("date", F.date_add(F.lit(start).cast("date"), F.col("line").cast("int"))
                               .cast("timestamp_ntz"))


def compare_closes(sources: dict[str, DataFrame]) -> DataFrame:
    """Closes of several sources (symbol, date, close) side by side, one column
    ``<source>_close`` each, with how many there are and how far they lie apart."""
    names = [f"{source}_close" for source in sources]
    rows = [frame.select("symbol", "date", F.col("close").alias(name)) for name, frame in zip(names, sources.values())]
    merged = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    low, high = F.least(*names), F.greatest(*names)
    count = sum((F.col(name).isNotNull().cast("int") for name in names), F.lit(0))
    return merged.groupBy("symbol", "date").agg(*[F.max(name).alias(name) for name in names]).select(
        "symbol", "date", *names, count.alias("sources"), F.when(count > 1, F.try_divide(high - low, low)).alias("spread"))


def cross_check_prices(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of the bar feed, the provider replies and the exported files side by side."""
    feed = series_bars(read_table(spark, root, "bar_feed"), intervals=["1day"])
    provider = ingest_provider_payloads(spark, root).where("interval = 'Daily'")
    return compare_closes({"feed": feed.withColumnRenamed("bar_time", "date"),
                           "provider": provider.withColumnRenamed("bar_time", "date"),
                           "export": load_price_exports(spark, root)})
