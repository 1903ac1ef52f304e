"""Indicator jobs over landed bars.

Every job starts from the same clean series: landed bars with a symbol,
interval and bar time, NaN read as NULL, and per (symbol, interval, bar_time)
the first arrival.  Indicators are row-framed windows over each
(symbol, interval) ordered by bar_time, computed by the skew-safe block
layout of ``barworks.operators.series``.  The model's five features are
``sma_50`` and ``sma_200`` as ratios to the close, ``rsi``, ``atr`` and ``vwap``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import PRICE_FIELDS, sql_nan_to_null
from barworks.operators.dedup import series_bars
from barworks.operators.series import DEFAULT_BLOCK_ROWS, indicators
from barworks.operators.store import spread_by
from barworks.session import run_folder, staged
from barworks.sources.landed import read_table

KEY = ["symbol", "interval", "bar_time"]
FEATURES = ["sma_50", "sma_200", "rsi", "atr", "vwap"]


def load_series(spark: SparkSession, root: str, fields: Sequence[str] = PRICE_FIELDS,
                intervals: Sequence[str] | None = None) -> DataFrame:
    """The clean series of the landed feed with the given price fields, stored
    once for the run.

    The indicator layout reads the series three ways (the bars, per-month
    counts, per-block carries); reading a stored table avoids deduplicating
    the whole feed three times."""
    bars = series_bars(read_table(spark, root, "bar_feed"), intervals=intervals)
    return staged(bars.select(*KEY, *fields), "series")


def compute_features(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS,
                     start: DataFrame | None = None) -> DataFrame:
    """The five model features per bar: (sma ratios, rsi, atr, vwap).
    ``start`` continues series from earlier rows (see ``indicators``)."""
    out = indicators(bars, ["sma_ratio_50", "sma_ratio_200", "rsi", "atr", "vwap"],
                     block_rows=block_rows, start=start)
    return out.select(*KEY, F.col("sma_ratio_50").alias("sma_50"),
                      F.col("sma_ratio_200").alias("sma_200"), "rsi", "atr", "vwap")


def write_features(features: DataFrame, path: str) -> None:
    """Stores a features table at a new ``path`` (an existing one is an error,
    never replaced); rows are clustered by series and month for later range
    reads, and a long series is written by several tasks."""
    (spread_by(features, ["symbol", "interval"], "bar_time").sortWithinPartitions(*KEY)
     .write.parquet(path))


def feature_set(spark: SparkSession, root: str) -> DataFrame:
    """The five model features for every bar of every series, stored and read back."""
    path = f"{run_folder(spark, 'features')}/collected_features"
    write_features(compute_features(load_series(spark, root)), path)
    return spark.read.parquet(path)


def _indicator_query(spark: SparkSession, root: str, wanted: list[str],
                     rename: dict[str, str] | None = None) -> DataFrame:
    fields = PRICE_FIELDS if {"true_range", "atr", "vwap"} & set(wanted) else ["close"]
    out = indicators(load_series(spark, root, fields), wanted)
    rename = rename or {}
    return out.select(*KEY, *[F.col(c).alias(rename.get(c, c)) for c in wanted])


def sma(spark: SparkSession, root: str) -> DataFrame:
    """50- and 200-row mean close in price units."""
    return _indicator_query(spark, root, ["sma_50", "sma_200"])


def sma_ratio(spark: SparkSession, root: str) -> DataFrame:
    """50- and 200-row mean close divided by the current close."""
    return _indicator_query(spark, root, ["sma_ratio_50", "sma_ratio_200"],
                            {"sma_ratio_50": "sma_50", "sma_ratio_200": "sma_200"})


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """One-row close change and its gain / loss split."""
    return _indicator_query(spark, root, ["change", "gain", "loss"])


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-row relative strength index with simple means."""
    return _indicator_query(spark, root, ["rsi"])


def true_range(spark: SparkSession, root: str) -> DataFrame:
    """True range of each bar against the previous close."""
    return _indicator_query(spark, root, ["true_range"])


def atr(spark: SparkSession, root: str) -> DataFrame:
    """14-row average true range relative to close, 0.01 when undefined."""
    return _indicator_query(spark, root, ["atr"])


def vwap(spark: SparkSession, root: str) -> DataFrame:
    """Running volume-weighted typical price from each series' first bar."""
    return _indicator_query(spark, root, ["vwap"])


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    """One-row change of the last known close."""
    return _indicator_query(spark, root, ["pct_change"])


def growth_index(spark: SparkSession, root: str) -> DataFrame:
    """Running product of 1 + pct_change."""
    return _indicator_query(spark, root, ["growth_index"])


def rsi_proxy(spark: SparkSession, root: str) -> DataFrame:
    """The growth-based strength index: 100 - 100 / (1 + growth_index)."""
    return _indicator_query(spark, root, ["rsi_proxy"])


def future_return(spark: SparkSession, root: str) -> DataFrame:
    """Training label: next close over this close, minus one."""
    return _indicator_query(spark, root, ["future_return"])


def sort_bars(spark: SparkSession, root: str) -> DataFrame:
    """1-based position of each bar in its series, in ascending time."""
    return _indicator_query(spark, root, ["row_number"])


def session_vwap_of(bars: DataFrame) -> DataFrame:
    """VWAP whose sums restart at each UTC calendar day of an intraday series.

    A day holds a bounded number of bars, so (symbol, interval, day) is a
    naturally small window partition even for a hot symbol.
    """
    day = F.to_date("bar_time")
    upto = (Window.partitionBy("symbol", "interval", day).orderBy("bar_time")
            .rowsBetween(Window.unboundedPreceding, 0))
    pv3 = (F.col("high") + F.col("low") + F.col("close")) * F.col("volume")
    return bars.select(*KEY, F.when(pv3.isNotNull(), F.try_divide(
        F.sum(pv3).over(upto), F.sum("volume").over(upto) * 3)).alias("session_vwap"))


def session_vwap(spark: SparkSession, root: str) -> DataFrame:
    return session_vwap_of(series_bars(read_table(spark, root, "bar_feed"), intervals=["60min", "1min"]))


def latest_bars_of(bars: DataFrame, n: int = 100) -> DataFrame:
    """Each series' ``n`` most recent bars.  ``row_number() <= n`` is planned as a
    partial group limit before the shuffle, so a long series never reaches one
    task whole."""
    w = Window.partitionBy("symbol", "interval").orderBy(F.col("bar_time").desc())
    return (bars.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= n)
            .select(*KEY, "open", "high", "low", "close", "volume"))


def latest_bars(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return latest_bars_of(series_bars(read_table(spark, root, "bar_feed")), n)


def training_frame(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Complete bars with price averages, the growth-based index and next-bar return.

    Bars missing any price or volume value are dropped first; rows without a
    label are dropped last.  Warm-up NULLs in the averages stay.
    """
    complete = bars.na.drop(subset=["open", "high", "low", "close", "volume"])
    out = indicators(complete, ["sma_50", "sma_200", "rsi_proxy", "future_return"],
                     block_rows=block_rows)
    return out.filter(F.col("future_return").isNotNull()).select(
        *KEY, "open", "high", "low", "close", "volume", "sma_50", "sma_200", "rsi_proxy",
        "future_return")


def training_set(spark: SparkSession, root: str) -> DataFrame:
    return training_frame(load_series(spark, root))


# Reference SQL (DuckDB) for the indicator jobs.  The clean series: keyed
# rows, first arrival per (symbol, interval, bar_time), NaN read as NULL.
def _series_sql(complete_only: bool = False) -> str:
    keep = ("AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL "
            "AND close IS NOT NULL AND volume IS NOT NULL") if complete_only else ""
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval, bar_time
                               ORDER BY fetched_at, fetch_id, seq) AS arrival_rank
  FROM bar_feed
  WHERE symbol IS NOT NULL AND interval IS NOT NULL AND bar_time IS NOT NULL
), cleaned AS (
  SELECT symbol, interval, bar_time,
         {sql_nan_to_null("open")} AS open,
         {sql_nan_to_null("high")} AS high,
         {sql_nan_to_null("low")} AS low,
         {sql_nan_to_null("close")} AS close,
         {sql_nan_to_null("volume")} AS volume
  FROM ranked WHERE arrival_rank = 1
), bars AS (
  SELECT * FROM cleaned WHERE TRUE {keep}
), s AS (
  SELECT *,
    row_number() OVER w AS n,
    lag(close) OVER w AS prev_close,
    close - lag(close) OVER w AS change
  FROM bars WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
)
"""


SERIES_SQL = _series_sql()

# Every indicator of every bar, as the reference for the indicator queries.
_INDICATORS_BODY = """
, k AS (
  SELECT *,
    CASE WHEN change > 0 THEN change ELSE 0.0 END AS gain,
    CASE WHEN change < 0 THEN -change ELSE 0.0 END AS loss,
    greatest(high - low, abs(high - prev_close), abs(low - prev_close)) AS true_range,
    (high + low + close) * volume AS pv3,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS known,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS known_prev,
    lead(close) OVER w AS next_close
  FROM s WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
), f AS (
  SELECT *,
    CASE WHEN n >= 50 AND count(close) OVER (w ROWS 49 PRECEDING) = 50
         THEN avg(close) OVER (w ROWS 49 PRECEDING) END AS sma_50,
    CASE WHEN n >= 200 AND count(close) OVER (w ROWS 199 PRECEDING) = 200
         THEN avg(close) OVER (w ROWS 199 PRECEDING) END AS sma_200,
    CASE WHEN n >= 14 THEN avg(gain) OVER (w ROWS 13 PRECEDING) END AS gm,
    CASE WHEN n >= 14 THEN avg(loss) OVER (w ROWS 13 PRECEDING) END AS lm,
    CASE WHEN n >= 14 AND count(true_range) OVER (w ROWS 13 PRECEDING) = 14
         THEN avg(true_range) OVER (w ROWS 13 PRECEDING) END AS trm,
    sum(pv3) OVER (w ROWS UNBOUNDED PRECEDING) AS spv3,
    sum(volume) OVER (w ROWS UNBOUNDED PRECEDING) AS svol,
    known / nullif(known_prev, 0) - 1 AS pct_change,
    next_close / nullif(close, 0) - 1 AS future_return
  FROM k WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
), gi AS (
  SELECT *,
    CASE WHEN pct_change IS NOT NULL
         THEN product(1 + pct_change) OVER (w ROWS UNBOUNDED PRECEDING) END AS growth_index
  FROM f WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
)
SELECT symbol, interval, bar_time, open, high, low, close, volume,
  CAST(n AS INTEGER) AS row_number, sma_50, sma_200,
  sma_50 / nullif(close, 0) AS sma_ratio_50,
  sma_200 / nullif(close, 0) AS sma_ratio_200,
  change, gain, loss,
  coalesce(100 * gm / nullif(gm + lm, 0), 50.0) AS rsi,
  true_range,
  coalesce(trm / nullif(close, 0), 0.01) AS atr,
  CASE WHEN pv3 IS NOT NULL THEN spv3 / nullif(3 * svol, 0) END AS vwap,
  pct_change, growth_index,
  100 - 100 / nullif(1 + growth_index, 0) AS rsi_proxy,
  future_return
FROM gi
"""
INDICATORS_SQL = SERIES_SQL + _INDICATORS_BODY


def _pick(*cols: str, source: str = INDICATORS_SQL) -> str:
    return f"SELECT symbol, interval, bar_time, {', '.join(cols)} FROM ({source})"


FEATURE_SET_SQL = _pick("sma_ratio_50 AS sma_50", "sma_ratio_200 AS sma_200", "rsi", "atr",
                        "vwap")
SMA_SQL = _pick("sma_50", "sma_200")
SMA_RATIO_SQL = _pick("sma_ratio_50 AS sma_50", "sma_ratio_200 AS sma_200")
GAIN_LOSS_SQL = _pick("change", "gain", "loss")
RSI_SQL = _pick("rsi")
TRUE_RANGE_SQL = _pick("true_range")
ATR_SQL = _pick("atr")
VWAP_SQL = _pick("vwap")
PCT_CHANGE_SQL = _pick("pct_change")
GROWTH_INDEX_SQL = _pick("growth_index")
RSI_PROXY_SQL = _pick("rsi_proxy")
FUTURE_RETURN_SQL = _pick("future_return")
SORT_BARS_SQL = _pick("row_number")
TRAINING_SET_SQL = (
    "SELECT * FROM (" + _pick("open", "high", "low", "close", "volume", "sma_50", "sma_200",
                              "rsi_proxy", "future_return",
                              source=_series_sql(complete_only=True) + _INDICATORS_BODY)
    + ") WHERE future_return IS NOT NULL")

LATEST_BARS_SQL = SERIES_SQL + """
SELECT symbol, interval, bar_time, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time DESC) AS r
  FROM bars) WHERE r <= 100
"""

SESSION_VWAP_SQL = SERIES_SQL + """
SELECT symbol, interval, bar_time,
  CASE WHEN (high + low + close) * volume IS NOT NULL
       THEN sum((high + low + close) * volume) OVER w / nullif(3 * sum(volume) OVER w, 0)
  END AS session_vwap
FROM bars WHERE interval IN ('60min', '1min')
WINDOW w AS (PARTITION BY symbol, interval, CAST(bar_time AS DATE) ORDER BY bar_time
             ROWS UNBOUNDED PRECEDING)
"""
