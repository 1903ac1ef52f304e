"""First-arrival deduplication.

``first_arrival`` keeps, per key, the row that arrived first.  It is written as
``row_number() = 1`` so Catalyst plans a *partial* window group limit before the
shuffle: each map task already keeps one row per key, so a key repeated a
billion times (a hot group of copies) never reaches one reducer whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.functions.columns import ARRIVAL_ORDER, PRICE_FIELDS, nan_to_null


def first_arrival(df: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (ties broken arbitrarily
    among rows equal in ``order``, which are verbatim copies for landed feeds)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_arrival_rank", F.row_number().over(w))
            .filter(F.col("_arrival_rank") == 1)
            .drop("_arrival_rank"))


def clean_prices(df: DataFrame, fields: Sequence[str] = PRICE_FIELDS) -> DataFrame:
    """NaN in price and volume columns becomes NULL."""
    return df.withColumns({f: nan_to_null(f) for f in fields if f in df.columns})


def series_bars(bar_feed: DataFrame, keys: Sequence[str] = ("symbol", "interval", "bar_time"),
                intervals: Sequence[str] | None = None) -> DataFrame:
    """Bars of a landed feed as clean series.

    Rows with a NULL key are dropped, NaN prices become NULL and, per
    (symbol, interval, bar_time), the earliest arrival by
    (fetched_at, fetch_id, seq) is kept.
    """
    df = bar_feed
    if intervals is not None:
        df = df.filter(F.col("interval").isin(list(intervals)))
    for k in keys:
        df = df.filter(F.col(k).isNotNull())
    return clean_prices(first_arrival(df, keys))


def daily_closes(bar_feed: DataFrame) -> DataFrame:
    """(symbol, date, close) of the clean daily series."""
    return series_bars(bar_feed, intervals=["1day"]).select("symbol", F.to_date("bar_time").alias("date"), "close")
