"""Option chains and watch lists.

Expiry ranking never runs a window over a whole chain: the distinct
(symbol, snapshot, expiry) triples are aggregated first (map-side), ranked
on that small table, and joined back, so one huge chain cannot land in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.operators.conform import column_profile
from barworks.session import run_folder
from barworks.sources.landed import read_table

CHAIN_COLUMNS = ["symbol", "snapshot_at", "expiry", "option_type", "contract_symbol", "strike",
                 "last_price", "bid", "ask", "volume", "open_interest", "implied_volatility",
                 "in_the_money"]


def expiry_ranks(chains: DataFrame, group: list[str], n: int = 3) -> DataFrame:
    """(group..., expiry, expiry_rank) for the ``n`` earliest distinct expiries per group."""
    distinct = chains.select(*group, "expiry").distinct()
    w = Window.partitionBy(*group).orderBy("expiry")
    return distinct.withColumn("expiry_rank", F.row_number().over(w)).filter(
        F.col("expiry_rank") <= n)


def nearest_expiries_frame(chains: DataFrame, n: int = 3) -> DataFrame:
    """All contracts of the ``n`` earliest expiries per (symbol, snapshot), duplicates kept."""
    ranks = expiry_ranks(chains, ["symbol", "snapshot_at"], n)
    return chains.join(ranks, ["symbol", "snapshot_at", "expiry"]).select(
        "symbol", "snapshot_at", "expiry", F.col("expiry_rank").cast("int"), "contract_symbol",
        "option_type", "strike")


def nearest_expiries(spark: SparkSession, root: str) -> DataFrame:
    return nearest_expiries_frame(read_table(spark, root, "option_chains"))


def current_chain(chains: DataFrame, n: int = 3) -> DataFrame:
    """Each symbol's latest snapshot, limited to its ``n`` nearest expiries,
    with verbatim duplicate rows collapsed."""
    latest = chains.groupBy("symbol").agg(F.max("snapshot_at").alias("snapshot_at"))
    current = chains.join(latest, ["symbol", "snapshot_at"], "left_semi")
    ranks = expiry_ranks(current, ["symbol", "snapshot_at"], n).drop("expiry_rank")
    return current.join(ranks, ["symbol", "snapshot_at", "expiry"], "left_semi") \
        .dropDuplicates().select(*CHAIN_COLUMNS)


def assemble_option_chain(spark: SparkSession, root: str) -> DataFrame:
    """Writes ``options_data`` with every symbol's current chain and returns it."""
    path = f"{run_folder(spark, 'options')}/options_data"
    current_chain(read_table(spark, root, "option_chains")).write.parquet(path)
    return spark.read.parquet(path)


def union_chains(calls: DataFrame, puts: DataFrame) -> DataFrame:
    """Separately landed calls and puts as one chain, matched by column name;
    a column one side lacks is NULL for that side's rows."""
    return calls.unionByName(puts, allowMissingColumns=True)


def drop_empty_columns(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL count per option-chain column and whether the column is kept."""
    return column_profile(read_table(spark, root, "option_chains"))


def priority_frame(watchlist: DataFrame, n: int = 3) -> DataFrame:
    """Per list, the ``n`` listed symbols with the smallest positions (each
    symbol at its smallest position; symbols compare exactly)."""
    listed = watchlist.filter(F.col("removed_at").isNull())
    firsts = listed.groupBy("list_name", "symbol").agg(F.min("position").alias("position"))
    w = Window.partitionBy("list_name").orderBy("position", "symbol")
    return firsts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .select("list_name", F.col("rank").cast("int"), "symbol", "position")


def priority_symbols(spark: SparkSession, root: str) -> DataFrame:
    return priority_frame(read_table(spark, root, "watchlist"))


# Reference SQL (DuckDB).
NEAREST_EXPIRIES_SQL = """
WITH d AS (SELECT DISTINCT symbol, snapshot_at, expiry FROM option_chains),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, snapshot_at ORDER BY expiry)
        AS expiry_rank FROM d)
SELECT o.symbol, o.snapshot_at, o.expiry, CAST(r.expiry_rank AS INTEGER) AS expiry_rank,
  o.contract_symbol, o.option_type, o.strike
FROM option_chains o JOIN r USING (symbol, snapshot_at, expiry)
WHERE r.expiry_rank <= 3
"""

PRIORITY_SYMBOLS_SQL = """
WITH l AS (SELECT list_name, symbol, min(position) AS position FROM watchlist
           WHERE removed_at IS NULL GROUP BY list_name, symbol),
r AS (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY position, symbol) AS rank
      FROM l)
SELECT list_name, CAST(rank AS INTEGER) AS rank, symbol, position FROM r WHERE rank <= 3
"""

ASSEMBLE_OPTION_CHAIN_SQL = f"""
WITH latest AS (SELECT symbol, max(snapshot_at) AS snapshot_at FROM option_chains GROUP BY symbol),
cur AS (SELECT o.* FROM option_chains o JOIN latest USING (symbol, snapshot_at)),
ex AS (SELECT DISTINCT symbol, snapshot_at, expiry FROM cur),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol, snapshot_at ORDER BY expiry) AS rk
      FROM ex)
SELECT DISTINCT {", ".join("c." + c for c in CHAIN_COLUMNS)}
FROM cur c JOIN r USING (symbol, snapshot_at, expiry) WHERE r.rk <= 3
"""

# Columns of the landed option_chains table, in table order.
OPTION_CHAIN_TABLE_COLUMNS = (
    "contract_symbol", "snapshot_at", "symbol", "option_type", "expiry", "strike", "last_price",
    "bid", "ask", "change", "percent_change", "volume", "open_interest", "implied_volatility",
    "in_the_money", "contract_size", "currency", "last_trade_date")

DROP_EMPTY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count({c}) > 0 AS kept "
    f"FROM option_chains" for c in OPTION_CHAIN_TABLE_COLUMNS)
