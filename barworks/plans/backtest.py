"""Policy actions, strategy returns and backtest metrics.

Metrics follow the trading desk's definitions: Sharpe ratio is the mean
return over the *population* standard deviation (no annualising, no
risk-free rate); "max drawdown" is the worst single-period return, not a
peak-to-trough decline; the win/loss ratio counts up periods over down
periods, zeros counting as neither.  Undefined ratios are NULL.  All of them
are one grouped aggregation with map-side partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import decision, sql_nan_to_null
from barworks.operators.series import indicators
from barworks.plans.features import load_series
from barworks.sources.landed import read_table


def metric_columns(r: Column) -> list[Column]:
    """n, sharpe, max_drawdown, wins, losses, win_loss_ratio over returns ``r``."""
    wins = F.count_if(r > 0)
    losses = F.count_if(r < 0)
    return [
        F.count(r).alias("n"),
        F.try_divide(F.avg(r), F.stddev_pop(r)).alias("sharpe"),
        F.min(r).alias("max_drawdown"),
        wins.alias("wins"),
        losses.alias("losses"),
        F.try_divide(wins, losses).cast("double").alias("win_loss_ratio"),
    ]


def backtest_metrics(returns: DataFrame, r: str = "r", by: list[str] | None = None) -> DataFrame:
    """Backtest metrics over column ``r``, overall or per ``by`` group."""
    cols = metric_columns(F.col(r))
    return returns.groupBy(*by).agg(*cols) if by else returns.agg(*cols)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The closes of the clean daily series."""
    return load_series(spark, root, ["close"], ["1day"])


def daily_returns(bars: DataFrame) -> DataFrame:
    """(symbol, bar_time, pct_change, row_number) of each daily series."""
    return indicators(bars, ["pct_change", "row_number"]).select(
        "symbol", "bar_time", "pct_change", "row_number")


def with_previous_return(returns: DataFrame) -> DataFrame:
    """Adds ``prediction``: the previous bar's pct_change (the naive forecast).

    Returns are daily, so a symbol has one row per trading day at most and its
    window stays small."""
    return returns.withColumn("prediction", F.lag("pct_change").over(
        Window.partitionBy("symbol").orderBy("bar_time")))


def distinct_actions(actions: DataFrame) -> DataFrame:
    return actions.dropDuplicates()


def align(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars paired with the action for the same symbol and date (inner join)."""
    acts = distinct_actions(actions).select("symbol", "bar_date", "action")
    return bars.withColumn("bar_date", F.to_date("bar_time")).join(acts, ["symbol", "bar_date"])


def align_actions(spark: SparkSession, root: str) -> DataFrame:
    return align(daily_bars(spark, root), read_table(spark, root, "policy_actions")) \
        .select("symbol", "bar_date", "close", "action")


def strategy_frame(spark: SparkSession, root: str) -> DataFrame:
    """Daily bars with the naive forecast, paired with policy actions."""
    preds = with_previous_return(daily_returns(daily_bars(spark, root)))
    paired = align(preds, read_table(spark, root, "policy_actions"))
    return paired.withColumn("strategy_return", F.col("prediction") * F.col("action"))


def strategy_returns(spark: SparkSession, root: str) -> DataFrame:
    return strategy_frame(spark, root).select("symbol", "bar_date", "prediction", "action",
                                              "strategy_return")


def trading_decision(spark: SparkSession, root: str) -> DataFrame:
    """BUY / HOLD / SELL from the naive forecast for every daily bar."""
    preds = with_previous_return(daily_returns(daily_bars(spark, root)))
    return preds.select("symbol", "bar_time", "prediction", decision("prediction").alias("decision"))


def _per_symbol_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(daily_bars(spark, root))


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(_per_symbol_returns(spark, root), "pct_change", ["symbol"]) \
        .select("symbol", "n", "sharpe")


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(_per_symbol_returns(spark, root), "pct_change", ["symbol"]) \
        .select("symbol", "max_drawdown")


def win_loss_ratio(spark: SparkSession, root: str) -> DataFrame:
    return backtest_metrics(_per_symbol_returns(spark, root), "pct_change", ["symbol"]) \
        .select("symbol", "wins", "losses", "win_loss_ratio")


def peak_drawdowns(bars: DataFrame) -> DataFrame:
    """Per symbol: the deepest fall of the close from its running peak, as a
    fraction (``peak_drawdown`` <= 0), and the earliest bar at that depth.
    This is the peak-to-trough measure; ``max_drawdown`` is the worst single
    return."""
    dd = indicators(bars, ["drawdown"]).filter(F.col("drawdown").isNotNull())
    worst = F.min(F.struct("drawdown", "bar_time"))
    return dd.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), worst.alias("_w")).select(
        "symbol", "n", F.col("_w.drawdown").alias("peak_drawdown"),
        F.col("_w.bar_time").alias("trough_time"))


def peak_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Peak-to-trough drawdown of each symbol's daily closes."""
    return peak_drawdowns(daily_bars(spark, root))


def realized_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol metrics of realised next-bar return times the policy action."""
    fut = indicators(daily_bars(spark, root), ["future_return"]).select(
        "symbol", "bar_time", "future_return")
    paired = align(fut, read_table(spark, root, "policy_actions")).filter(
        F.col("future_return").isNotNull())
    r = paired.withColumn("r", F.col("future_return") * F.col("action"))
    return backtest_metrics(r, "r", ["symbol"])


def trades(positions: DataFrame) -> DataFrame:
    """Every trade of a policy: a longest run of equal actions other than 0, entered at
    its first close and left at the close of the symbol's next row, if there is one.
    ``positions`` has a row per symbol and trading day at most."""
    by_day = Window.partitionBy("symbol").orderBy("bar_date")
    begins = ~F.col("action").eqNullSafe(F.lag("action").over(by_day))
    runs = positions.withColumns({
        "_begins": begins.cast("int"), "_next": F.lead(F.struct("bar_date", "close")).over(by_day)}).withColumn(
        "_run", F.sum("_begins").over(by_day))
    found = runs.where("action <> 0").groupBy("symbol", "_run").agg(
        F.min("bar_date").alias("entry_date"), F.first("action").alias("action"), F.count("*").alias("bars"),
        F.min_by("close", "bar_date").alias("entry_close"), F.max_by("_next", "bar_date").alias("_exit"))
    return found.select(
        "symbol", "entry_date", F.col("_exit.bar_date").alias("exit_date"), "action", "bars", "entry_close",
        F.col("_exit.close").alias("exit_close"),
        (F.col("action") * (F.try_divide("_exit.close", "entry_close") - 1)).alias("trade_return"))


def trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Every trade of the policy actions, from entry to exit, with its realised return."""
    return trades(align_actions(spark, root))


# Reference SQL (DuckDB) for the per-symbol return statistics.
DAILY_RETURN_STATS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                               ORDER BY fetched_at, fetch_id, seq) AS arrival_rank
  FROM bar_feed
  WHERE interval = '1day' AND symbol IS NOT NULL AND bar_time IS NOT NULL
), bars AS (
  SELECT symbol, bar_time, {sql_nan_to_null("close")} AS close
  FROM ranked WHERE arrival_rank = 1
), known AS (
  SELECT symbol, bar_time,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_time
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
    last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY bar_time
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_prev
  FROM bars
), r AS (
  SELECT symbol, c / nullif(c_prev, 0) - 1 AS r FROM known
)
SELECT symbol, count(r) AS n,
  avg(r) / nullif(stddev_pop(r), 0) AS sharpe,
  min(r) AS max_drawdown,
  count(*) FILTER (WHERE r > 0) AS wins,
  count(*) FILTER (WHERE r < 0) AS losses,
  (count(*) FILTER (WHERE r > 0))::DOUBLE / nullif(count(*) FILTER (WHERE r < 0), 0)
    AS win_loss_ratio
FROM r GROUP BY symbol
"""

# Reference SQL (DuckDB): each daily bar with its return, the naive forecast
# (previous return), the realised next-bar return, and the distinct actions.
_DAILY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, bar_time
                               ORDER BY fetched_at, fetch_id, seq) AS arrival_rank
  FROM bar_feed
  WHERE interval = '1day' AND symbol IS NOT NULL AND bar_time IS NOT NULL
), bars AS (
  SELECT symbol, bar_time, {sql_nan_to_null("close")} AS close
  FROM ranked WHERE arrival_rank = 1
), known AS (
  SELECT symbol, bar_time, close,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS c,
    last_value(close IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
      AS c_prev,
    lead(close) OVER w AS next_close
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
), r AS (
  SELECT symbol, bar_time, close, c / nullif(c_prev, 0) - 1 AS r,
    next_close / nullif(close, 0) - 1 AS future_return
  FROM known
), p AS (
  SELECT *, lag(r) OVER (PARTITION BY symbol ORDER BY bar_time) AS prediction FROM r
), actions AS (
  SELECT DISTINCT symbol, bar_date, action FROM policy_actions
), paired AS (
  SELECT p.*, CAST(p.bar_time AS DATE) AS bar_date, a.action
  FROM p JOIN actions a ON a.symbol = p.symbol AND a.bar_date = CAST(p.bar_time AS DATE)
)
"""

ALIGN_ACTIONS_SQL = _DAILY_SQL + "SELECT symbol, bar_date, close, action FROM paired"

STRATEGY_RETURNS_SQL = _DAILY_SQL + """
SELECT symbol, bar_date, prediction, action, prediction * action AS strategy_return FROM paired
"""

TRADING_DECISION_SQL = _DAILY_SQL + """
SELECT symbol, bar_time, prediction,
  CASE WHEN prediction > 0.02 THEN 'BUY' WHEN prediction < -0.01 THEN 'SELL' ELSE 'HOLD' END
    AS decision
FROM p
"""

REALIZED_BACKTEST_SQL = _DAILY_SQL + """
, m AS (SELECT symbol, future_return * action AS r FROM paired WHERE future_return IS NOT NULL)
SELECT symbol, count(r) AS n,
  avg(r) / nullif(stddev_pop(r), 0) AS sharpe,
  min(r) AS max_drawdown,
  count(*) FILTER (WHERE r > 0) AS wins,
  count(*) FILTER (WHERE r < 0) AS losses,
  (count(*) FILTER (WHERE r > 0))::DOUBLE / nullif(count(*) FILTER (WHERE r < 0), 0)
    AS win_loss_ratio
FROM m GROUP BY symbol
"""

SHARPE_RATIO_SQL = f"SELECT symbol, n, sharpe FROM ({DAILY_RETURN_STATS_SQL})"
MAX_DRAWDOWN_SQL = f"SELECT symbol, max_drawdown FROM ({DAILY_RETURN_STATS_SQL})"
WIN_LOSS_RATIO_SQL = f"SELECT symbol, wins, losses, win_loss_ratio FROM ({DAILY_RETURN_STATS_SQL})"

PEAK_DRAWDOWN_SQL = _DAILY_SQL + """
, dd AS (
  SELECT symbol, bar_time,
    close / nullif(max(close) OVER (PARTITION BY symbol ORDER BY bar_time
                                    ROWS UNBOUNDED PRECEDING), 0) - 1 AS drawdown
  FROM known WHERE close IS NOT NULL
), m AS (SELECT symbol, count(drawdown) AS n, min(drawdown) AS peak_drawdown
         FROM dd WHERE drawdown IS NOT NULL GROUP BY symbol)
SELECT m.symbol, m.n, m.peak_drawdown, min(dd.bar_time) AS trough_time
FROM m JOIN dd ON dd.symbol = m.symbol AND dd.drawdown = m.peak_drawdown
GROUP BY m.symbol, m.n, m.peak_drawdown
"""

TRADE_LOG_SQL = f"""
WITH held AS (SELECT * FROM ({ALIGN_ACTIONS_SQL})),
marked AS (SELECT *, lag(action) OVER w IS DISTINCT FROM action AS begins,
    lead(bar_date) OVER w AS next_date, lead(close) OVER w AS next_close
  FROM held WINDOW w AS (PARTITION BY symbol ORDER BY bar_date)),
runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY symbol ORDER BY bar_date) AS run FROM marked),
ends AS (SELECT *, row_number() OVER (PARTITION BY symbol, run ORDER BY bar_date) AS n,
    count(*) OVER (PARTITION BY symbol, run) AS bars FROM runs WHERE action <> 0)
SELECT a.symbol, a.bar_date, z.next_date, a.action, a.bars, a.close, z.next_close,
  a.action * (z.next_close / nullif(a.close, 0) - 1)
FROM ends a JOIN ends z ON a.symbol = z.symbol AND a.run = z.run AND a.n = 1 AND z.n = z.bars
"""
