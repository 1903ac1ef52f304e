"""Company, macroeconomic and sector jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import nan_to_null, sql_nan_to_null
from barworks.operators.asof import with_closes_around
from barworks.operators.dedup import daily_closes, first_arrival
from barworks.operators.dims import broadcast_if_small
from barworks.operators.store import append_rows, read_if_exists
from barworks.session import run_folder
from barworks.sources import fundamentals as fu
from barworks.sources.landed import read_table

STATEMENT_TABLES = {"financials": "fundamental_financials", "balance": "fundamental_balance",
                    "cashflow": "fundamental_cashflow"}


def melt_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    return fu.melt_statements(read_table(spark, root, "fundamental_responses"))


def transpose_statement(spark: SparkSession, root: str) -> DataFrame:
    return fu.transpose_statements(read_table(spark, root, "fundamental_responses"))


def flatten_company_info(spark: SparkSession, root: str) -> DataFrame:
    return fu.flatten_info(read_table(spark, root, "fundamental_responses"))


def infer_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    return fu.numeric_fields(read_table(spark, root, "fundamental_responses"))


def union_statements(spark: SparkSession, root: str) -> DataFrame:
    return fu.union_statements(read_table(spark, root, "fundamental_responses"))


def write_fundamentals(docs: DataFrame, store: str) -> None:
    """Appends every non-empty document to its table: profiles to
    ``fundamental_info``, each statement kind to its own table, earnings
    records to ``fundamental_earnings``.  Repeated fetches are all kept."""
    append_rows(fu.flatten_info(docs), f"{store}/fundamental_info")
    melted = fu.melt_statements(docs)
    for kind, table in STATEMENT_TABLES.items():
        append_rows(melted.filter(F.col("kind") == kind), f"{store}/{table}")
    records = fu.earnings_records(docs).select(
        "doc_id", "symbol", "position",
        F.transform_values("_rec", lambda k, v: fu.variant_text(v)).alias("record"))
    append_rows(records, f"{store}/fundamental_earnings")


def ingest_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Loads all company documents and reports rows written per (table, symbol)."""
    store = run_folder(spark, "fundamentals")
    write_fundamentals(read_table(spark, root, "fundamental_responses"), store)
    counts = None
    for table in ("fundamental_info", *STATEMENT_TABLES.values(), "fundamental_earnings"):
        stored = read_if_exists(spark, f"{store}/{table}")
        if stored is None:
            continue
        part = stored.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(table).alias("table_name"), "symbol", "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def load_earnings(spark: SparkSession, root: str) -> DataFrame:
    """All earnings records in ``fundamental_earnings``, with the column types found in
    the data; returns the stored values in long form."""
    path = f"{run_folder(spark, 'earnings')}/fundamental_earnings"
    append_rows(fu.typed_earnings(read_table(spark, root, "fundamental_responses")), path)
    return fu.earnings_values(spark.read.parquet(path))


def ratios(statements: DataFrame, closes: DataFrame) -> DataFrame:
    """Profitability, growth, debt and valuation per symbol and reported date.

    ``statements`` are long rows with ``fetched_at``; of several documents the one
    fetched last counts.  A ratio without both parts, or with a divisor of 0, is null."""
    known = statements.where("date is not null and value is not null")
    latest = F.struct("fetched_at", "doc_id")

    def value(metric: str) -> Column:
        own = F.col("metric") == metric
        return F.max_by(F.when(own, F.col("value")), F.when(own, latest))

    periods = known.groupBy("symbol", "date").agg(
        value("Total Revenue").alias("revenue"), value("Net Income").alias("income"),
        value("Free Cash Flow").alias("cash"), value("Total Debt").alias("debt"),
        value("Stockholders Equity").alias("equity"), value("Diluted EPS").alias("eps"))
    before = F.lag("revenue").over(Window.partitionBy("symbol").orderBy("date"))
    return with_closes_around(periods.withColumn("before", before), closes).select(
        "symbol", "date", F.try_divide("income", "revenue").alias("net_margin"),
        F.try_divide("cash", "revenue").alias("cash_margin"), F.try_divide("debt", "equity").alias("debt_to_equity"),
        (F.try_divide("revenue", "before") - 1).alias("revenue_growth"),
        F.try_divide("close_on", "eps").alias("price_earnings"))


def company_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The ratios of every reported period, with the share price of its date."""
    return ratios(fu.melt_statements(read_table(spark, root, "fundamental_responses"), ["fetched_at"]),
                  daily_closes(read_table(spark, root, "bar_feed")))


def trailing_rows(df: DataFrame, column: str, as_of: str, days: int) -> DataFrame:
    """Rows whose ``column`` date lies in [as_of - days, as_of]."""
    end = F.lit(as_of).cast("date")
    return df.filter((F.col(column) >= F.date_sub(end, days)) & (F.col(column) <= end))


def trailing_period(spark: SparkSession, root: str, as_of: str = "2024-12-31",
                    days: int = 1825) -> DataFrame:
    return trailing_rows(read_table(spark, root, "macro_observations"), "obs_date", as_of, days)


def macro_series_frame(observations: DataFrame, series: DataFrame, as_of: str = "2024-12-31",
                       days: int = 1825) -> DataFrame:
    """Known series over the trailing window, latest vintage per observation,
    named from the series table (a small dimension: one row per series)."""
    obs = trailing_rows(observations, "obs_date", as_of, days)
    latest = first_arrival(obs, ["series_id", "obs_date"], [F.col("vintage_date").desc()])
    named = latest.join(broadcast_if_small(series.select("series_id", "title")), "series_id")
    return named.select(F.col("obs_date").alias("date"), F.col("series_id").alias("indicator"),
                        F.col("title").alias("name"), "value")


def ingest_macro_series(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Loads the known macro series over the trailing 1,825 days into
    ``macroeconomic_data`` and returns the stored rows."""
    path = f"{run_folder(spark, 'macro')}/macroeconomic_data"
    frame = macro_series_frame(read_table(spark, root, "macro_observations"),
                               read_table(spark, root, "macro_series"), as_of)
    frame.write.parquet(path)
    return spark.read.parquet(path)


def fund_bars(bar_feed: DataFrame, funds: DataFrame) -> DataFrame:
    """Daily bars of the sector funds with their sector: (etf, sector, bar_time,
    close).  The fund table has one row per sector fund; it is broadcast after
    a row-count check."""
    daily = bar_feed.filter((F.col("interval") == "1day") & F.col("bar_time").isNotNull())
    tagged = daily.join(broadcast_if_small(funds.withColumnRenamed("fund_symbol", "symbol")),
                       "symbol")
    firsts = first_arrival(tagged, ["symbol", "bar_time"])
    return firsts.select(F.col("symbol").alias("etf"), "sector", "bar_time",
                         nan_to_null("close").alias("close"))


def label_series(spark: SparkSession, root: str) -> DataFrame:
    return fund_bars(read_table(spark, root, "bar_feed"), read_table(spark, root, "fund_sectors"))


def sector_performance_frame(bars: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per fund over [as_of - 1 month, as_of]: percent change from the first to
    the last close, last price and date.  ``as_of`` defaults to the latest bar."""
    bars = bars.filter(F.col("close").isNotNull())
    if as_of is None:
        # A scalar subquery: partial maxima per task, one value in the end.
        end = bars.agg(F.max("bar_time")).scalar()
    else:
        end = F.lit(as_of).cast("timestamp_ntz")
    window = bars.filter((F.col("bar_time") >= end - F.expr("INTERVAL 1 MONTH"))
                         & (F.col("bar_time") <= end))
    per_fund = window.groupBy("etf", "sector").agg(
        F.min_by("close", "bar_time").alias("_first"), F.max_by("close", "bar_time").alias("_last"),
        F.max("bar_time").alias("date"))
    return per_fund.select(
        "date", "sector", "etf",
        ((F.try_divide(F.col("_last"), F.col("_first")) - 1) * 100).alias("performance_1mo"),
        F.lit(None).cast("double").alias("performance_3mo"),
        F.col("_last").alias("last_price"))


def sector_performance(spark: SparkSession, root: str) -> DataFrame:
    """Writes and returns each sector fund's one-month performance."""
    path = f"{run_folder(spark, 'sectors')}/sector_performance"
    frame = sector_performance_frame(label_series(spark, root))
    frame.write.parquet(path)
    return spark.read.parquet(path)


def conform_sector_rows_frame(rows: DataFrame) -> DataFrame:
    """Sector rows to the stored shape: the date parsed, one-element array
    values unwrapped to numbers, ``performance_3mo`` added as NULL if absent."""
    def number(name: str):
        c = F.col(name)
        dtype = dict(rows.dtypes).get(name, "")
        if dtype.startswith("array"):
            c = F.get(c, 0)
        return c.cast("string").try_cast("double")
    perf3 = number("performance_3mo") if "performance_3mo" in rows.columns \
        else F.lit(None).cast("double")
    return rows.select(F.col("date").cast("string").try_cast("timestamp_ntz").alias("date"),
                       "sector", "etf", number("performance_1mo").alias("performance_1mo"),
                       perf3.alias("performance_3mo"), number("last_price").alias("last_price"))


FIELDS = ("open", "high", "low", "close", "volume")


def flatten_ticker_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fund bars as one row per date with ``<field>_<ticker>`` columns.

    The wide shape is a pivot on the (small, listed) fund symbols; the pivot
    values are read from the fund table so no pass over the bars is needed to
    find them.
    """
    funds = read_table(spark, root, "fund_sectors")
    tickers = sorted(r["fund_symbol"] for r in funds.select("fund_symbol").collect())
    feed = read_table(spark, root, "bar_feed").filter(
        (F.col("interval") == "1day") & F.col("bar_time").isNotNull()
        & F.col("symbol").isin(tickers))
    bars = first_arrival(feed, ["symbol", "bar_time"])
    wide = bars.groupBy(F.col("bar_time").alias("date")).pivot("symbol", tickers).agg(
        *[F.first(nan_to_null(f)).alias(f) for f in FIELDS])
    return wide.select("date", *[F.col(f"{t}_{f}").alias(f"{f}_{t}") for f in FIELDS
                                 for t in tickers])



# Reference SQL (DuckDB), with the default as-of date and window.
TRAILING_PERIOD_SQL = """
SELECT * FROM macro_observations
WHERE obs_date BETWEEN DATE '2024-12-31' - INTERVAL 1825 DAY AND DATE '2024-12-31'
"""

INGEST_MACRO_SERIES_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, obs_date ORDER BY vintage_date DESC) AS k
  FROM macro_observations
  WHERE obs_date BETWEEN DATE '2024-12-31' - INTERVAL 1825 DAY AND DATE '2024-12-31'
)
SELECT o.obs_date AS date, o.series_id AS indicator, m.title AS name, o.value
FROM o JOIN macro_series m ON m.series_id = o.series_id WHERE o.k = 1
"""

LABEL_SERIES_SQL = f"""
WITH ranked AS (
  SELECT b.*, f.sector, row_number() OVER (PARTITION BY b.symbol, b.bar_time
                                           ORDER BY fetched_at, fetch_id, seq) AS k
  FROM bar_feed b JOIN fund_sectors f ON f.fund_symbol = b.symbol
  WHERE b.interval = '1day' AND b.bar_time IS NOT NULL
)
SELECT symbol AS etf, sector, bar_time, {sql_nan_to_null("close")} AS close
FROM ranked WHERE k = 1
"""

SECTOR_PERFORMANCE_SQL = f"""
WITH bars AS (SELECT * FROM ({LABEL_SERIES_SQL}) WHERE close IS NOT NULL),
edge AS (SELECT max(bar_time) AS as_of FROM bars),
win AS (SELECT bars.* FROM bars, edge
        WHERE bar_time BETWEEN as_of - INTERVAL 1 MONTH AND as_of),
per AS (SELECT etf, sector, arg_min(close, bar_time) AS first_close,
          arg_max(close, bar_time) AS last_close, max(bar_time) AS date
        FROM win GROUP BY etf, sector)
SELECT date, sector, etf, (last_close / nullif(first_close, 0) - 1) * 100 AS performance_1mo,
  CAST(NULL AS DOUBLE) AS performance_3mo, last_close AS last_price
FROM per
"""
