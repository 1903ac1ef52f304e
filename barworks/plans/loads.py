"""Loading landed bars into the price tables, and the cleaning steps around it.

``load_bars`` is the production load: rows with a NULL key go to a
quarantine table with a reason, NaN prices become NULL, a missing source is
filled, and the rest are insert-ignored into ``stock_daily_prices`` (interval
``1day``) and ``intraday_data`` (every other interval).  It is idempotent: a
second load of the same rows, in any split into batches, adds nothing.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.columns import PRICE_FIELDS, nan_to_null, sql_nan_to_null
from barworks.operators import conform as cf
from barworks.operators.dedup import series_bars
from barworks.operators.store import PART_COL, append_rows, insert_ignore, read_if_exists
from barworks.session import run_folder
from barworks.sources.landed import read_table

BAR_KEY = ["symbol", "interval", "bar_time"]
BAR_COLUMNS = ["symbol", "interval", "bar_time", *PRICE_FIELDS, "source"]
BAR_SCHEMA = ("symbol string, interval string, bar_time timestamp_ntz, open double, high double, "
              "low double, close double, volume double, source string")
PRICE_TABLES = ("stock_daily_prices", "intraday_data")
LOG_SCHEMA = "load_id string, table_name string, received long, inserted long, skipped long"
FEED_COLUMNS = ["fetch_id", "seq", "fetched_at", "symbol", "interval", "bar_time", *PRICE_FIELDS,
                "source"]


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def quarantine_reason() -> F.Column:
    return (F.when(F.col("symbol").isNull(), F.lit("null_symbol"))
            .when(F.col("interval").isNull(), F.lit("null_interval"))
            .when(F.col("bar_time").isNull(), F.lit("null_bar_time")))


def load_bars(feed: DataFrame, store: str, load_id: str | None = None) -> str:
    """Loads landed bars into ``<store>/stock_daily_prices`` and ``<store>/intraday_data``.

    Rejected rows are appended to ``<store>/quarantine_bars`` with a reason, and the
    numbers of accepted rows received, inserted and skipped per table to
    ``<store>/load_log``.  Returns the load id stamped on the inserted rows.
    """
    load_id = load_id or uuid.uuid4().hex
    reason = quarantine_reason()
    rejected = feed.filter(reason.isNotNull()).withColumn("reason", reason) \
        .withColumn("load_id", F.lit(load_id))
    done = read_if_exists(spark_of(feed), f"{store}/quarantine_bars")
    if done is not None:
        # A rerun or retried load must not quarantine the same landed row twice;
        # rows are known by their landing identity (fetch_id, seq).
        rejected = rejected.join(done.select("fetch_id", "seq").distinct(), ["fetch_id", "seq"],
                                 "left_anti")
    append_rows(rejected, f"{store}/quarantine_bars")
    accepted = feed.filter(reason.isNull()).select(
        "fetch_id", "seq", "fetched_at", "symbol", "interval", "bar_time",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        F.coalesce(F.col("source"), cf.default_source()).alias("source"))
    log = []
    for table, own in zip(PRICE_TABLES, (F.col("interval") == "1day", F.col("interval") != "1day")):
        counts: dict[str, int] = {}
        insert_ignore(accepted.filter(own), f"{store}/{table}", BAR_KEY, load_id=load_id, counts=counts)
        log.append((load_id, table, counts["received"], counts["inserted"], counts["skipped"]))
    append_rows(spark_of(feed).createDataFrame(log, LOG_SCHEMA).coalesce(1), f"{store}/load_log")
    return load_id


def stored_bars(spark: SparkSession, store: str, load_id: str | None = None,
                months: Sequence[date] | None = None) -> DataFrame:
    """Both price tables as one bar table: only one load's rows when ``load_id``
    is given, only the partitions of ``months`` when those are."""
    parts = [read_if_exists(spark, f"{store}/{t}") for t in PRICE_TABLES]
    parts = [p for p in parts if p is not None]
    if load_id is not None:
        parts = [p.filter(F.col("load_id") == load_id) for p in parts]
    if months is not None:
        parts = [p.filter(F.col(PART_COL).isin(list(months))) for p in parts]
    if not parts:
        return spark.createDataFrame([], BAR_SCHEMA)
    return functools.reduce(DataFrame.unionByName, [p.select(*BAR_COLUMNS) for p in parts])


def insert_report(received_rows: DataFrame, inserted_rows: DataFrame) -> DataFrame:
    """Rows received, inserted and skipped per (dataset, symbol).

    Datasets are 'daily' (interval 1day) and 'intraday'; a NULL symbol is its
    own group.  Both inputs are aggregated before the (small) join.
    """
    dataset = F.when(F.col("interval") == "1day", F.lit("daily")).otherwise(F.lit("intraday"))
    received = received_rows.groupBy(dataset.alias("dataset"), "symbol").agg(
        F.count(F.lit(1)).alias("received"))
    inserted = (inserted_rows.groupBy(dataset.alias("ins_dataset"),
                                      F.col("symbol").alias("ins_symbol"))
                .agg(F.count(F.lit(1)).alias("inserted")))
    joined = received.join(inserted, (F.col("dataset") == F.col("ins_dataset"))
                           & F.col("symbol").eqNullSafe(F.col("ins_symbol")), "left")
    return joined.select("dataset", "symbol", "received",
                         F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted")) \
        .withColumn("skipped", F.col("received") - F.col("inserted"))


def load_report(spark: SparkSession, feed: DataFrame, store: str, load_id: str) -> DataFrame:
    """Per (dataset, symbol) of one ``load_bars`` run: received, inserted and
    skipped rows (skipped includes quarantined ones).  Inserted counts come from
    the rows the load stamped, not from recomputing the batch."""
    return insert_report(feed, stored_bars(spark, store, load_id))


def load_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Loads the whole feed into empty price tables; returns the stored bars.
    The load's counts per symbol are kept in the ``load_report`` table."""
    store = run_folder(spark, "prices")
    feed = read_table(spark, root, "bar_feed")
    load_id = load_bars(feed, store)
    append_rows(load_report(spark, feed, store, load_id), f"{store}/load_report")
    return stored_bars(spark, store)


def insert_ignore_bars(spark: SparkSession, root: str) -> DataFrame:
    """Insert-ignore of the whole feed, as landed, into one empty bar table."""
    path = f"{run_folder(spark, 'insert-ignore')}/bars"
    feed = read_table(spark, root, "bar_feed")
    insert_ignore(feed, path, BAR_KEY)
    return spark.read.parquet(path).select(*BAR_COLUMNS, "fetch_id", "seq")


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (dataset, symbol): rows received, inserted by first arrival, skipped.

    Rows with a NULL key count as inserted, as insert-ignore stores them."""
    path = f"{run_folder(spark, 'load-summary')}/bars"
    feed = read_table(spark, root, "bar_feed")
    load_id = insert_ignore(feed, path, BAR_KEY)
    return insert_report(feed, spark.read.parquet(path).filter(F.col("load_id") == load_id))


def conform_bars(spark: SparkSession, root: str) -> DataFrame:
    return cf.conform_bars(read_table(spark, root, "bar_feed"))


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return cf.drop_incomplete(read_table(spark, root, "bar_feed")).select(*FEED_COLUMNS)


def resolve_symbol(spark: SparkSession, root: str, default: str = "UNKNOWN") -> DataFrame:
    return cf.resolve_symbol(read_table(spark, root, "bar_feed"), default) \
        .select("fetch_id", "seq", "symbol")


def stamp_metadata(spark: SparkSession, root: str) -> DataFrame:
    return cf.stamp_metadata(read_table(spark, root, "bar_feed")) \
        .select("fetch_id", "seq", "symbol", "source", "created_at")


def ingest_market_history(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    """Each symbol's trailing two calendar years of daily bars, tagged with the
    daily provider.  ``as_of`` defaults to the latest daily bar in the data."""
    feed = read_table(spark, root, "bar_feed")
    bars = series_bars(feed, intervals=["1day"])
    if as_of is None:
        # A scalar subquery over the feed as landed: copies do not change its maximum.
        end = feed.filter("interval = '1day' and symbol is not null").agg(F.max("bar_time")).scalar()
    else:
        end = F.lit(as_of).cast("timestamp_ntz")
    start = end - F.expr("INTERVAL 2 YEARS")
    return bars.filter((F.col("bar_time") >= start) & (F.col("bar_time") <= end)) \
        .select("symbol", "bar_time", *PRICE_FIELDS, F.lit(cf.DEFAULT_SOURCE_DAILY).alias("source"))


def filter_market_hours(spark: SparkSession, root: str) -> DataFrame:
    """Intraday bars stamped inside a trading session, both ends inclusive."""
    from barworks.operators.sessions import within_sessions
    feed = read_table(spark, root, "bar_feed").filter(
        F.col("interval").isin("60min", "1min") & F.col("bar_time").isNotNull())
    sessions = read_table(spark, root, "market_sessions")
    return within_sessions(feed, sessions).select("fetch_id", "seq", "symbol", "interval", "bar_time")


# Reference SQL (DuckDB).
_FIRST_ARRIVALS_SQL = """
SELECT *, row_number() OVER (PARTITION BY symbol, interval, bar_time
                             ORDER BY fetched_at, fetch_id, seq) AS arrival_rank
FROM bar_feed WHERE symbol IS NOT NULL AND interval IS NOT NULL AND bar_time IS NOT NULL
"""

LOAD_PRICE_HISTORY_SQL = f"""
SELECT symbol, interval, bar_time,
  {sql_nan_to_null("open")} AS open, {sql_nan_to_null("high")} AS high,
  {sql_nan_to_null("low")} AS low, {sql_nan_to_null("close")} AS close,
  {sql_nan_to_null("volume")} AS volume,
  coalesce(source, CASE WHEN interval = '1day' THEN 'yahoo_finance' ELSE 'alpha_vantage' END)
    AS source
FROM ({_FIRST_ARRIVALS_SQL}) WHERE arrival_rank = 1
"""

INSERT_IGNORE_BARS_SQL = f"""
SELECT symbol, interval, bar_time, open, high, low, close, volume, source, fetch_id, seq
FROM ({_FIRST_ARRIVALS_SQL}) WHERE arrival_rank = 1
UNION ALL
SELECT symbol, interval, bar_time, open, high, low, close, volume, source, fetch_id, seq
FROM bar_feed WHERE symbol IS NULL OR interval IS NULL OR bar_time IS NULL
"""

INGEST_MARKET_HISTORY_SQL = f"""
WITH daily AS (SELECT * FROM ({_FIRST_ARRIVALS_SQL}) WHERE arrival_rank = 1 AND interval = '1day'),
edge AS (SELECT max(bar_time) AS as_of FROM daily)
SELECT symbol, bar_time,
  {sql_nan_to_null("open")} AS open, {sql_nan_to_null("high")} AS high,
  {sql_nan_to_null("low")} AS low, {sql_nan_to_null("close")} AS close,
  {sql_nan_to_null("volume")} AS volume, 'yahoo_finance' AS source
FROM daily, edge WHERE bar_time BETWEEN as_of - INTERVAL 2 YEAR AND as_of
"""


def _complete_sql(name: str) -> str:
    return f"{name} IS NOT NULL AND CAST({name} AS VARCHAR) NOT IN ('nan', '-nan')"


DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT fetch_id, seq, fetched_at, symbol, interval, bar_time, open, high, low, close, volume,
  source
FROM bar_feed
WHERE {' AND '.join(_complete_sql(c) for c in PRICE_FIELDS)}
"""

FILTER_MARKET_HOURS_SQL = """
SELECT b.fetch_id, b.seq, b.symbol, b.interval, b.bar_time FROM bar_feed b
WHERE b.interval IN ('60min', '1min') AND b.bar_time IS NOT NULL AND EXISTS (
  SELECT 1 FROM market_sessions m
  WHERE m.session_date = CAST(b.bar_time AS DATE)
    AND b.bar_time BETWEEN timezone('UTC', m.open_utc) AND timezone('UTC', m.close_utc))
"""

CONFORM_BARS_SQL = f"""
SELECT symbol, interval, bar_time,
  {sql_nan_to_null("open")} AS open, {sql_nan_to_null("high")} AS high,
  {sql_nan_to_null("low")} AS low, {sql_nan_to_null("close")} AS close,
  {sql_nan_to_null("volume")} AS volume,
  coalesce(source, CASE WHEN interval = '1day' THEN 'yahoo_finance' ELSE 'alpha_vantage' END)
    AS source,
  fetch_id, seq
FROM bar_feed
"""

RESOLVE_SYMBOL_SQL = "SELECT fetch_id, seq, coalesce(symbol, 'UNKNOWN') AS symbol FROM bar_feed"

STAMP_METADATA_SQL = """
SELECT fetch_id, seq, symbol, coalesce(source, 'yahoo_finance') AS source,
  TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM bar_feed
"""

LOAD_SUMMARY_SQL = f"""
WITH received AS (
  SELECT CASE WHEN interval = '1day' THEN 'daily' ELSE 'intraday' END AS dataset, symbol,
    count(*) AS received
  FROM bar_feed GROUP BY 1, 2
), inserted AS (
  SELECT CASE WHEN interval = '1day' THEN 'daily' ELSE 'intraday' END AS dataset, symbol,
    count(*) AS inserted
  FROM ({INSERT_IGNORE_BARS_SQL}) GROUP BY 1, 2
)
SELECT r.dataset, r.symbol, r.received, coalesce(i.inserted, 0) AS inserted,
  r.received - coalesce(i.inserted, 0) AS skipped
FROM received r LEFT JOIN inserted i
  ON i.dataset = r.dataset AND i.symbol IS NOT DISTINCT FROM r.symbol
"""
