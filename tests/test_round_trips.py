"""Exact round trips through the payload parsers and the company-document loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from barworks.plans import company
from barworks.plans.exports import first_daily_bars
from barworks.sources import fundamentals as fu
from barworks.sources.landed import read_table

FIELD_KEYS = [("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"),
              ("volume", "5. volume")]


def text(c):
    return F.format_number(F.col(c), 2) if c != "volume" else F.col(c).cast("long").cast("string")


def test_statement_union_is_melt_plus_listed_earnings(spark, small_root):
    docs = read_table(spark, small_root, "fundamental_responses")
    union = fu.union_statements(docs)
    assert union.count() == fu.melt_statements(docs).count() + fu.earnings_long(docs).count()
    kinds = {r[0] for r in union.select("data_type").distinct().collect()}
    assert kinds <= {"financials", "balance", "cashflow", "earnings"}


def test_fundamentals_load_stores_every_reshaped_row(spark, small_root):
    docs = read_table(spark, small_root, "fundamental_responses")
    report = {(r["table_name"], r["symbol"]): r["rows"]
              for r in company.ingest_fundamentals(spark, small_root).collect()}
    by_table: dict[str, int] = {}
    for (table, _), n in report.items():
        by_table[table] = by_table.get(table, 0) + n
    melted = fu.melt_statements(docs)
    assert by_table.get("fundamental_info", 0) == fu.flatten_info(docs).count()
    for kind, table in company.STATEMENT_TABLES.items():
        assert by_table.get(table, 0) == melted.filter(F.col("kind") == kind).count()
    assert by_table.get("fundamental_earnings", 0) == fu.earnings_records(docs).count()
