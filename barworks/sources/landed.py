"""Landed tables: what the collector jobs receive, before any cleaning.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are plain
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan; nothing here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "market_sessions", "fund_sectors", "macro_series", "macro_observations", "bar_feed",
    "provider_responses", "fundamental_responses", "option_chains", "news_pages",
    "scoring_requests", "policy_actions", "watchlist",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table under ``root``."""
    return spark.read.parquet(table_path(root, name))
