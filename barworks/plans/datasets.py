"""Saving datasets by table name, and loading every dataset in one run.

``save_dataset`` is the single write path for collected data.  Each stored
table has a rule: how landed rows are conformed to the table's shape, its
unique key (if any) and its write mode.  Keyed bar tables are insert-ignored
(first arrival wins, reruns add nothing); every other table is appended as
is.  Empty input is skipped without touching the table.

``load_everything`` runs the whole collection over all symbols at once: one
Spark job per dataset rather than one per symbol, each written to its table
and to a CSV copy.  Bad rows never stop a load: null-key bars and
unusable provider replies go to quarantine tables, and a dataset whose job
fails is reported with its error while the other datasets still load.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions.columns import PRICE_FIELDS, nan_to_null
from barworks.operators import conform as cf
from barworks.operators.store import (append_rows, create_tables, insert_ignore, read_if_exists,
                                      rows_to_insert, spread_by)
from barworks.plans import company
from barworks.plans.ingest import load_payloads
from barworks.plans.loads import load_bars
from barworks.plans.options import current_chain
from barworks.session import run_folder
from barworks.sources import fundamentals as fu
from barworks.sources import news
from barworks.sources.files import CSV_TEXT, SNAPSHOT_FILE_ROWS
from barworks.sources.landed import read_table

BAR_KEY = ("symbol", "interval", "bar_time")


def conform_feed(feed: DataFrame) -> DataFrame:
    """Landed bars in the stored bar shape, keeping their arrival columns."""
    return feed.select(
        "fetch_id", "seq", "fetched_at", "symbol", "interval", "bar_time",
        *[nan_to_null(c).alias(c) for c in PRICE_FIELDS],
        F.coalesce(F.col("source"), cf.default_source()).alias("source"))


def statement_rows(kind: str) -> Callable[[DataFrame], DataFrame]:
    def rows(docs: DataFrame) -> DataFrame:
        return fu.melt_statements(docs).filter(F.col("kind") == kind).drop("kind")
    return rows


def earnings_rows(docs: DataFrame) -> DataFrame:
    return fu.earnings_records(docs).select(
        "doc_id", "symbol", "position",
        F.to_json(F.transform_values("_rec", lambda k, v: fu.variant_text(v))).alias("record"))


def headline_rows(pages: DataFrame) -> DataFrame:
    """Headlines of landed pages; no sentiment is computed, so it stays NULL."""
    return news.headlines(pages).withColumn("sentiment", F.lit(None).cast("double")) \
        .withColumn("source", F.lit("news_page"))


@dataclass(frozen=True)
class TableRule:
    """How a dataset becomes rows of one stored table."""
    conform: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ()
    mode: str = "append"  # or "insert_ignore"


TABLE_RULES: dict[str, TableRule] = {
    "stock_daily_prices": TableRule(
        lambda df: conform_feed(df).filter(F.col("interval") == "1day"), BAR_KEY, "insert_ignore"),
    "intraday_data": TableRule(
        lambda df: conform_feed(df).filter(F.col("interval") != "1day"), BAR_KEY, "insert_ignore"),
    "fundamental_info": TableRule(fu.flatten_info),
    "fundamental_financials": TableRule(statement_rows("financials")),
    "fundamental_balance": TableRule(statement_rows("balance")),
    "fundamental_cashflow": TableRule(statement_rows("cashflow")),
    "fundamental_earnings": TableRule(earnings_rows),
    "sector_performance": TableRule(company.conform_sector_rows_frame),
    "news_sentiment": TableRule(headline_rows),
}


def rule_for(table: str) -> TableRule:
    """The table's rule; a table without one is appended as it comes."""
    return TABLE_RULES.get(table, TableRule(lambda df: df))


def save_dataset(df: DataFrame, table: str, store: str) -> dict:
    """Writes ``df`` to ``<store>/<table>`` by the table's rule.

    Returns ``{table_name, mode, saved}``; ``saved`` is False when the input
    was empty and nothing was written.  Emptiness is checked with a one-row
    probe, not a count.
    """
    rule = rule_for(table)
    if df.isEmpty():
        return {"table_name": table, "mode": rule.mode, "saved": False}
    rows = rule.conform(df)
    path = f"{store}/{table}"
    if rule.mode == "insert_ignore":
        insert_ignore(rows, path, list(rule.key))
    else:
        append_rows(rows, path)
    return {"table_name": table, "mode": rule.mode, "saved": True}


def stored_counts(spark: SparkSession, store: str, tables: list[str]) -> DataFrame | None:
    """Rows per (table_name, symbol) of the stored tables, NULL symbol for a
    table without a symbol column; each table is aggregated on its own."""
    parts = []
    for table in tables:
        stored = read_if_exists(spark, f"{store}/{table}")
        if stored is None:
            continue
        symbol = F.col("symbol") if "symbol" in stored.columns else F.lit(None).cast("string")
        parts.append(stored.groupBy(symbol.alias("symbol")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "symbol", "rows"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each stored table's input, derived from the landed tables."""
    feed = read_table(spark, root, "bar_feed")
    docs = read_table(spark, root, "fundamental_responses")
    sectors = company.sector_performance_frame(company.label_series(spark, root))
    macro = company.macro_series_frame(read_table(spark, root, "macro_observations"),
                                       read_table(spark, root, "macro_series"))
    return {
        "stock_daily_prices": feed,
        "intraday_data": feed,
        "fundamental_info": docs,
        "fundamental_financials": docs,
        "fundamental_balance": docs,
        "fundamental_cashflow": docs,
        "fundamental_earnings": docs,
        "macroeconomic_data": macro,
        "sector_performance": sectors,
        "news_sentiment": read_table(spark, root, "news_pages"),
        "options_data": current_chain(read_table(spark, root, "option_chains")),
    }


def save_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Saves every dataset by table name (bars twice: the second save of the
    same rows stores nothing new); returns rows per (table_name, symbol) as
    stored."""
    store = run_folder(spark, "datasets")
    datasets = landed_datasets(spark, root)
    for table, df in datasets.items():
        save_dataset(df, table, store)
    save_dataset(datasets["stock_daily_prices"], "stock_daily_prices", store)
    return stored_counts(spark, store, list(datasets))


def export_copy(stored: DataFrame, path: str) -> None:
    """A header-CSV copy of a stored table at a new ``path``, each symbol's rows
    together.  Symbols share files of at most ``SNAPSHOT_FILE_ROWS`` rows: with a folder
    for each, their number, not the rows, would decide how long a copy takes.  Nested
    values are written as JSON text."""
    flat = stored.select(*[
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in stored.schema.fields])
    if "symbol" in flat.columns:
        flat = spread_by(flat, ["symbol"]).sortWithinPartitions("symbol")
    flat.write.option("maxRecordsPerFile", SNAPSHOT_FILE_ROWS).options(**CSV_TEXT).csv(path)


LOAD_REPORT_SCHEMA = ("dataset string, table_name string, status string, error string")


def load_everything(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Loads every dataset for every symbol into ``store``, with CSV copies of
    the stored tables in a new ``csv/load-<id>`` folder per run.

    Returns one row per (dataset, table_name): ``status`` is ``loaded``,
    ``failed`` or ``copy failed`` (stored, without its CSV copy) with the error text.  A failed dataset does not stop the rest.
    """
    def prices() -> list[str]:
        load_bars(read_table(spark, root, "bar_feed"), store)
        load_payloads(read_table(spark, root, "provider_responses"), store)
        return ["stock_daily_prices", "intraday_data", "payload_daily_prices",
                "payload_intraday_prices"]

    def fundamentals() -> list[str]:
        company.write_fundamentals(read_table(spark, root, "fundamental_responses"), store)
        return ["fundamental_info", *company.STATEMENT_TABLES.values(), "fundamental_earnings"]

    def table_job(table: str, build: Callable[[], DataFrame]) -> Callable[[], list[str]]:
        def job() -> list[str]:
            save_dataset(build(), table, store)
            return [table]
        return job

    jobs: dict[str, Callable[[], list[str]]] = {
        "prices": prices,
        "fundamentals": fundamentals,
        "macro": table_job("macroeconomic_data", lambda: company.macro_series_frame(
            read_table(spark, root, "macro_observations"),
            read_table(spark, root, "macro_series"))),
        "sectors": table_job("sector_performance", lambda: company.sector_performance_frame(
            company.label_series(spark, root))),
        "news": table_job("news_sentiment", lambda: read_table(spark, root, "news_pages")),
        "options": table_job("options_data", lambda: current_chain(
            read_table(spark, root, "option_chains"))),
    }
    copies = f"{store}/csv/load-{uuid.uuid4().hex[:12]}"
    report = []
    for dataset, job in jobs.items():
        try:
            tables = job()
        except Exception as err:
            report.append((dataset, None, "failed", f"{type(err).__name__}: {err}"))
            continue
        for table in tables:
            try:
                stored = read_if_exists(spark, f"{store}/{table}")
                if stored is not None:
                    export_copy(stored, f"{copies}/{table}")
                report.append((dataset, table, "loaded", None))
            except Exception as err:
                report.append((dataset, table, "copy failed", f"{type(err).__name__}: {err}"))
    return spark.createDataFrame(report, LOAD_REPORT_SCHEMA)


def load_all(spark: SparkSession, root: str) -> DataFrame:
    """Loads everything and returns rows per (dataset, table_name, symbol) as
    stored, with each dataset's status."""
    store = run_folder(spark, "load-all")
    report = load_everything(spark, root, store)
    tables = [r["table_name"] for r in report.collect() if r["table_name"]]
    counts = stored_counts(spark, store, tables)
    return report.join(counts, "table_name", "left").select(
        "dataset", "table_name", "status", "error", "symbol", "rows")


STORED_TABLE_INPUTS = ("stock_daily_prices", "intraday_data", "fundamental_info",
                       "fundamental_financials", "fundamental_balance", "fundamental_cashflow",
                       "macroeconomic_data", "news_sentiment", "sector_performance")


def fill_tables(spark: SparkSession, database: str, datasets: dict[str, DataFrame],
                created_at: str = "2025-01-01 00:00:00+00:00") -> None:
    """Inserts each dataset, conformed by its table's rule, into the created
    table of the same name: columns matched by name and cast to the table's
    fixed types, ``created_at`` stamped with the given instant.  Keyed bar
    tables receive the first arrival per key (and every NULL-key row)."""
    stamp = F.lit(created_at).cast("timestamp")
    for table in STORED_TABLE_INPUTS:
        rule = rule_for(table)
        rows = rule.conform(datasets[table])
        if rule.mode == "insert_ignore":
            rows = rows_to_insert(rows, None, list(rule.key))
        rows = rows.withColumnsRenamed({"bar_time": "date"} if table == "stock_daily_prices"
                                       else {"bar_time": "datetime"})
        target = spark.table(f"`{database}`.`{table}`").schema
        rows = rows.withColumn("created_at", stamp)
        rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                      else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]) \
            .write.insertInto(f"`{database}`.`{table}`")


def created_tables(spark: SparkSession, root: str, drop: bool = False) -> DataFrame:
    """Creates the stored tables, fills them from the landed data, then runs
    the creation again (which keeps every table as it is); returns the
    tables' columns and types."""
    folder = run_folder(spark, "tables")
    database = "barworks_" + folder.rsplit("-", 1)[-1]
    create_tables(spark, database, folder, drop=drop)
    fill_tables(spark, database, landed_datasets(spark, root))
    return create_tables(spark, database, folder, drop=False)
