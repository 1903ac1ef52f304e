"""Load, backtest, option, company and session queries against their
reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from barworks.plans import backtest as bt
from barworks.plans import company as co
from barworks.plans import history as hi
from barworks.plans import loads as lo
from barworks.plans import options as op
from barworks.plans import quality as qu
from barworks.plans import revisions as rv

from .conftest import assert_same_rows, duck

CASES = {
    "align_actions": (bt.align_actions, bt.ALIGN_ACTIONS_SQL),
    "strategy_returns": (bt.strategy_returns, bt.STRATEGY_RETURNS_SQL),
    "trading_decision": (bt.trading_decision, bt.TRADING_DECISION_SQL),
    "realized_backtest": (bt.realized_backtest, bt.REALIZED_BACKTEST_SQL),
    "peak_drawdown": (bt.peak_drawdown, bt.PEAK_DRAWDOWN_SQL),
    "plan_backfill": (hi.plan_backfill, hi.PLAN_BACKFILL_SQL),
    "repair_revised_bars": (rv.repair_revised_bars, rv.REPAIR_REVISED_BARS_SQL),
    "feed_quality": (qu.feed_quality, qu.FEED_QUALITY_SQL),
    "sharpe_ratio": (bt.sharpe_ratio, bt.SHARPE_RATIO_SQL),
    "max_drawdown": (bt.max_drawdown, bt.MAX_DRAWDOWN_SQL),
    "win_loss_ratio": (bt.win_loss_ratio, bt.WIN_LOSS_RATIO_SQL),
    "nearest_expiries": (op.nearest_expiries, op.NEAREST_EXPIRIES_SQL),
    "priority_symbols": (op.priority_symbols, op.PRIORITY_SYMBOLS_SQL),
    "trailing_period": (co.trailing_period, co.TRAILING_PERIOD_SQL),
    "ingest_macro_series": (co.ingest_macro_series, co.INGEST_MACRO_SERIES_SQL),
    "label_series": (co.label_series, co.LABEL_SERIES_SQL),
    "sector_performance": (co.sector_performance, co.SECTOR_PERFORMANCE_SQL),
    "load_price_history": (lo.load_price_history, lo.LOAD_PRICE_HISTORY_SQL),
    "insert_ignore_bars": (lo.insert_ignore_bars, lo.INSERT_IGNORE_BARS_SQL),
    "ingest_market_history": (lo.ingest_market_history, lo.INGEST_MARKET_HISTORY_SQL),
    "drop_incomplete_rows": (lo.drop_incomplete_rows, lo.DROP_INCOMPLETE_ROWS_SQL),
    "filter_market_hours": (lo.filter_market_hours, lo.FILTER_MARKET_HOURS_SQL),
    "conform_bars": (lo.conform_bars, lo.CONFORM_BARS_SQL),
    "resolve_symbol": (lo.resolve_symbol, lo.RESOLVE_SYMBOL_SQL),
    "stamp_metadata": (lo.stamp_metadata, lo.STAMP_METADATA_SQL),
    "load_summary": (lo.load_summary, lo.LOAD_SUMMARY_SQL),
    "assemble_option_chain": (op.assemble_option_chain, op.ASSEMBLE_OPTION_CHAIN_SQL),
    "drop_empty_columns": (op.drop_empty_columns, op.DROP_EMPTY_COLUMNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, mid_root, name):
    query, sql = CASES[name]
    df = query(spark, mid_root)
    expected = duck(mid_root).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("name", ["insert_ignore_bars", "load_price_history", "align_actions",
                                  "repair_revised_bars", "feed_quality", "peak_drawdown", "load_summary",
                                  "assemble_option_chain", "conform_bars",
                                  "nearest_expiries", "priority_symbols", "ingest_macro_series"])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    query, sql = CASES[name]
    df = query(spark, odd_root)
    expected = duck(odd_root).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)
