"""Indicator queries against their reference SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from barworks.plans import features as fe

from .conftest import assert_same_rows, duck

CASES = {
    "feature_set": (fe.feature_set, fe.FEATURE_SET_SQL),
    "sma": (fe.sma, fe.SMA_SQL),
    "sma_ratio": (fe.sma_ratio, fe.SMA_RATIO_SQL),
    "gain_loss": (fe.gain_loss, fe.GAIN_LOSS_SQL),
    "rsi": (fe.rsi, fe.RSI_SQL),
    "true_range": (fe.true_range, fe.TRUE_RANGE_SQL),
    "atr": (fe.atr, fe.ATR_SQL),
    "vwap": (fe.vwap, fe.VWAP_SQL),
    "pct_change": (fe.pct_change, fe.PCT_CHANGE_SQL),
    "growth_index": (fe.growth_index, fe.GROWTH_INDEX_SQL),
    "rsi_proxy": (fe.rsi_proxy, fe.RSI_PROXY_SQL),
    "future_return": (fe.future_return, fe.FUTURE_RETURN_SQL),
    "sort_bars": (fe.sort_bars, fe.SORT_BARS_SQL),
    "latest_bars": (fe.latest_bars, fe.LATEST_BARS_SQL),
    "session_vwap": (fe.session_vwap, fe.SESSION_VWAP_SQL),
    "training_set": (fe.training_set, fe.TRAINING_SET_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, mid_root, name):
    query, sql = CASES[name]
    df = query(spark, mid_root)
    expected = duck(mid_root).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)


@pytest.mark.parametrize("name", ["feature_set", "growth_index", "pct_change"])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, name):
    query, sql = CASES[name]
    df = query(spark, odd_root)
    expected = duck(odd_root).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected)
