"""Indicator properties and worked cases on small series built here.

The block layout must give exactly what one whole-series window gives, in
any input order; later bars never change earlier rows; and the edge cases of
each formula (warm-up, flat prices, zero and missing volume, NULL closes)
come out as specified.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barworks.functions.columns import decision
from barworks.operators.series import ALL_INDICATORS, indicators

SCHEMA = ("symbol string, interval string, bar_time timestamp_ntz, open double, high double, "
          "low double, close double, volume double")
T0 = datetime(2024, 1, 1)


def bar_rows(symbol: str, closes: list, interval: str = "1day", volume=1000.0) -> list[tuple]:
    rows = []
    for i, c in enumerate(closes):
        hi = None if c is None else c + 1.0
        lo = None if c is None else c - 1.0
        vol = volume(i) if callable(volume) else volume
        rows.append((symbol, interval, T0 + timedelta(days=i), c, hi, lo, c, vol))
    return rows


def wavy(n: int, seed: int) -> list:
    """Prices with steps up and down, a few missing closes and a zero."""
    out = []
    for i in range(n):
        if (i + seed) % 97 == 5:
            out.append(None)
        elif (i + seed) % 211 == 7:
            out.append(0.0)
        else:
            out.append(round(50 + 10 * math.sin((i + seed) / 7.0) + (i % 5) * 0.25, 2))
    return out


@pytest.fixture(scope="module")
def mixed(spark):
    rows = (bar_rows("LONG", wavy(900, 1), volume=lambda i: float((i % 7) * 100))
            + bar_rows("LONG", wavy(300, 3), interval="60min")
            + bar_rows("SHORT", [10.0, 11.0, None, 12.0, 12.0])
            + bar_rows("ONE", [5.0]))
    return spark.createDataFrame(rows, SCHEMA)


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[1], r[2]))


def assert_rows_close(a, b):
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)


def test_blocks_equal_one_window(mixed):
    """Series cut into 256-row blocks give the same indicators as one window."""
    whole = indicators(mixed, ALL_INDICATORS)
    blocked = indicators(mixed, ALL_INDICATORS, block_rows=256)
    assert_rows_close(collect_sorted(blocked), collect_sorted(whole))


def test_input_order_does_not_matter(mixed):
    base = collect_sorted(indicators(mixed, ["vwap", "rsi", "pct_change", "growth_index"],
                                     block_rows=256))
    shuffled = mixed.orderBy(F.rand(7)).repartition(5)
    again = collect_sorted(indicators(shuffled, ["vwap", "rsi", "pct_change", "growth_index"],
                                      block_rows=256))
    assert_rows_close(again, base)


def test_later_bars_never_change_earlier_rows(spark, mixed):
    wanted = ["sma_50", "sma_200", "rsi", "atr", "vwap", "pct_change", "growth_index"]
    cut = T0 + timedelta(days=600)
    early = collect_sorted(indicators(mixed.filter(F.col("bar_time") < cut), wanted,
                                      block_rows=256))
    full = collect_sorted(indicators(mixed, wanted, block_rows=256).filter(
        F.col("bar_time") < cut))
    assert_rows_close(full, early)


def test_series_do_not_affect_each_other(mixed):
    alone = collect_sorted(indicators(mixed.filter(F.col("symbol") == "SHORT"), ALL_INDICATORS))
    together = collect_sorted(indicators(mixed, ALL_INDICATORS).filter(
        F.col("symbol") == "SHORT"))
    assert_rows_close(together, alone)


def test_rsi_stays_within_bounds(mixed):
    out = indicators(mixed, ["rsi"], block_rows=256)
    bad = out.filter((F.col("rsi") < 0) | (F.col("rsi") > 100) | F.col("rsi").isNull()).count()
    assert bad == 0


def test_rsi_warm_up_flat_and_rising(spark):
    flat = bar_rows("FLAT", [10.0] * 20)
    rising = bar_rows("UP", [10.0 + i for i in range(20)])
    df = spark.createDataFrame(flat + rising, SCHEMA)
    got = {(r["symbol"], r["bar_time"]): r["rsi"] for r in indicators(df, ["rsi"]).collect()}
    for i in range(20):
        assert got[("FLAT", T0 + timedelta(days=i))] == 50.0
    for i in range(13):
        assert got[("UP", T0 + timedelta(days=i))] == 50.0
    for i in range(13, 20):
        assert got[("UP", T0 + timedelta(days=i))] == 100.0


def test_atr_defaults_and_value(spark):
    df = spark.createDataFrame(bar_rows("A", [10.0] * 16), SCHEMA)
    got = sorted(indicators(df, ["atr", "true_range"]).collect(), key=lambda r: r["bar_time"])
    assert [r["atr"] for r in got[:13]] == [0.01] * 13
    # high - low is 2 on every bar and the close never moves: 2 / 10.
    assert all(math.isclose(r["atr"], 0.2) for r in got[13:])
    assert all(r["true_range"] == 2.0 for r in got)


def test_sma_needs_a_full_window_without_nulls(spark):
    closes = [float(i) for i in range(1, 61)]
    closes[54] = None
    df = spark.createDataFrame(bar_rows("S", closes), SCHEMA)
    got = sorted(indicators(df, ["sma_50"]).collect(), key=lambda r: r["bar_time"])
    assert all(r["sma_50"] is None for r in got[:49])
    assert got[49]["sma_50"] == pytest.approx(25.5)
    assert got[53]["sma_50"] == pytest.approx(29.5)
    assert all(r["sma_50"] is None for r in got[54:])


def test_vwap_worked_example(spark):
    rows = [("V", "1day", T0, 10.0, 12.0, 9.0, 11.0, 100.0),
            ("V", "1day", T0 + timedelta(days=1), 11.0, 13.0, 10.0, 12.0, None),
            ("V", "1day", T0 + timedelta(days=2), 12.0, 15.0, 12.0, 15.0, 300.0),
            ("V", "1day", T0 + timedelta(days=3), 12.0, 15.0, 12.0, 15.0, 0.0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(indicators(df, ["vwap"]).collect(), key=lambda r: r["bar_time"])
    assert got[0]["vwap"] == pytest.approx((12 + 9 + 11) / 3)
    assert got[1]["vwap"] is None
    expected = ((12 + 9 + 11) * 100 + (15 + 12 + 15) * 300) / (3 * 400)
    assert got[2]["vwap"] == pytest.approx(expected)
    assert got[3]["vwap"] == pytest.approx(expected)


def test_pct_change_carries_the_last_known_close(spark):
    df = spark.createDataFrame(bar_rows("P", [None, 10.0, None, 12.0, 0.0, 6.0]), SCHEMA)
    got = [r["pct_change"] for r in sorted(indicators(df, ["pct_change", "growth_index"])
                                           .collect(), key=lambda r: r["bar_time"])]
    assert got[0] is None and got[1] is None
    assert got[2] == 0.0
    assert got[3] == pytest.approx(0.2)
    assert got[4] == pytest.approx(-1.0)
    assert got[5] is None


@pytest.mark.parametrize("closes", [
    [0.0, 5.0, None, 10.0, 8.0], [None, 4.0, 0.0, 3.0, 6.0, 9.0], [2.0, 0.0, 0.0, 1.0], [0.0, 0.0, 3.0, 6.0],
    wavy(700, 4)])
def test_growth_is_the_product_of_returns(spark, closes):
    df = spark.createDataFrame(bar_rows("G", closes), SCHEMA)
    rows = sorted(indicators(df, ["pct_change", "growth_index"], block_rows=200).collect(), key=lambda r: r["bar_time"])
    product = 1.0
    for r in rows:
        if r["pct_change"] is None:
            assert r["growth_index"] is None
        else:
            product *= 1 + r["pct_change"]
            assert r["growth_index"] == pytest.approx(product)


def test_decision_thresholds(spark):
    df = spark.createDataFrame([(0.02,), (0.0200001,), (-0.01,), (-0.0100001,), (None,),
                                (float("nan"),), (0.0,)], "p double")
    got = [r[0] for r in df.select(decision("p")).collect()]
    assert got == ["HOLD", "BUY", "HOLD", "SELL", "HOLD", "HOLD", "HOLD"]


def test_features_run_without_python(spark, mixed):
    """The five features are built-in expressions and windows only: no Python
    evaluation in the plan."""
    out = indicators(mixed, ["sma_ratio_50", "sma_ratio_200", "rsi", "atr", "vwap"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_continuing_from_a_start_row_equals_the_whole_series(spark, mixed):
    """The tail of a series, given the 199 rows before it and a start row with
    the count and VWAP sums of everything older, gives the whole-series values."""
    wanted = ["sma_ratio_50", "sma_ratio_200", "rsi", "atr", "vwap", "row_number"]
    series = mixed.filter((F.col("symbol") == "LONG") & (F.col("interval") == "1day"))
    cut, ctx = T0 + timedelta(days=600), T0 + timedelta(days=600 - 199)
    whole = collect_sorted(indicators(series, wanted, block_rows=256).filter(
        F.col("bar_time") >= cut))
    older = series.filter(F.col("bar_time") < ctx)
    pv3 = (F.col("high") + F.col("low") + F.col("close")) * F.col("volume")
    start = older.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("_g0"), F.sum(pv3).alias("_b_pv3"),
        F.sum("volume").alias("_b_vol"))
    tail = indicators(series.filter(F.col("bar_time") >= ctx), wanted, block_rows=256,
                      start=start)
    assert_rows_close(collect_sorted(tail.filter(F.col("bar_time") >= cut)), whole)
    with pytest.raises(ValueError):
        indicators(series, ["pct_change"], start=start)


def test_short_series_need_no_joins(mixed):
    """Numbering bars across blocks takes joins that series of one block can do without."""
    def plan(**blocks):
        return indicators(mixed, ["sma_ratio_200", "vwap"], **blocks)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan() and "Join" in plan(block_rows=256)
