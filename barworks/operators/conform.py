"""Conforming landed rows: types, NULLs, symbols, metadata, column names.

Each function is a narrow DataFrame transformation (no shuffle) except the
column-profile ones, which run a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import PRICE_FIELDS, nan_to_null

DEFAULT_SOURCE_DAILY = "yahoo_finance"
DEFAULT_SOURCE_INTRADAY = "alpha_vantage"


def default_source(interval_col: str = "interval") -> F.Column:
    """The provider label a bar without one gets: daily bars come from the
    daily history provider, intraday bars from the intraday one."""
    return F.when(F.col(interval_col) == "1day", F.lit(DEFAULT_SOURCE_DAILY)) \
        .otherwise(F.lit(DEFAULT_SOURCE_INTRADAY))


def conform_bars(feed: DataFrame) -> DataFrame:
    """Canonical bar schema; NaN prices become NULL, a missing source is filled.

    No row is dropped or deduplicated; swapped high/low stay as landed.
    """
    return feed.select(
        "symbol", "interval", "bar_time",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        F.coalesce(F.col("source"), default_source()).alias("source"),
        "fetch_id", "seq")


def drop_incomplete(df: DataFrame, subset: Sequence[str] = PRICE_FIELDS) -> DataFrame:
    """Drops rows with a NULL or NaN in any of ``subset``."""
    cond = F.lit(True)
    for c in subset:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)


def resolve_symbol(df: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """Each row keeps its own symbol; a missing one becomes ``default``."""
    return df.withColumn("symbol", F.coalesce(F.col("symbol"), F.lit(default)))


def stamp_metadata(df: DataFrame, source: str = DEFAULT_SOURCE_DAILY,
                   created_at: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Adds load metadata: the row's source or ``source``, and a fixed ``created_at``.

    ``created_at`` is a parameter, not the wall clock, so reruns are identical.
    """
    if created_at.tzinfo is None:
        created_at = created_at.replace(tzinfo=timezone.utc)
    micros = int(created_at.timestamp()) * 1_000_000 + created_at.microsecond
    return df.withColumns({
        "source": F.coalesce(F.col("source"), F.lit(source)) if "source" in df.columns
        else F.lit(source),
        "created_at": F.timestamp_micros(F.lit(micros)),
    })


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: how many values are non-NULL (NaN counts as a value).

    One aggregation pass over the table; the result has one row per column.
    """
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("non_null"))
                      for i, c in enumerate(df.columns)])
    return counts.select(F.inline(pairs)).withColumn("kept", F.col("non_null") > 0)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """The table without the columns that are NULL in every row, order kept."""
    kept = [r["column_name"] for r in column_profile(df).filter("kept").collect()]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c in kept])


# Header aliases a provider export may use, mapped to the canonical bar names.
# Ticker-suffixed forms (Open_SPY, close_aapl) are matched by the suffix rule.
COLUMN_ALIASES = {
    "date": "date", "datetime": "date", "date_time": "date", "timestamp": "date",
    "time": "date", "index": "date", "unnamed: 0": "date", "": "date",
    "open": "open", "high": "high", "low": "low", "close": "close",
    "adj close": "adj_close", "adj_close": "adj_close", "volume": "volume",
    "symbol": "symbol", "ticker": "symbol", "source": "source", "interval": "interval",
}


def canonical_name(name: str, tickers: Collection[str] = ()) -> str | None:
    """The bar column that a header names; a price with a suffix only counts when
    the suffix is one of ``tickers`` (so ``open_interest`` is no open price)."""
    low = name.strip().lower()
    if low in COLUMN_ALIASES:
        return COLUMN_ALIASES[low]
    head, sep, _ = low.partition("_")
    if head in ("open", "high", "low", "close", "volume") and name.strip()[len(head) + len(sep):].upper() in {
            t.upper() for t in tickers}:
        return head
    return None


def normalize_columns(df: DataFrame, tickers: Collection[str] = ()) -> DataFrame:
    """Renames header aliases to canonical bar names, by position.

    Names that differ only by case are ambiguous in Spark, so columns are
    renamed positionally before any is referenced; when several map to the
    same canonical name the leftmost wins and the rest are dropped.  Unknown
    columns keep their names.
    """
    positional = [f"_c{i}" for i in range(len(df.columns))]
    renamed = df.toDF(*positional)
    chosen, seen = [], set()
    for i, name in enumerate(df.columns):
        target = canonical_name(name, tickers) or name
        if target in seen:
            continue
        seen.add(target)
        chosen.append(F.col(positional[i]).alias(target))
    return renamed.select(*chosen)
