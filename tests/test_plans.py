"""Physical-plan checks: filters and column pruning reach the Parquet scans,
first-arrival dedup is cut map-side, and no Python runs outside page parsing."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from barworks.operators.dedup import series_bars
from barworks.plans import backtest, loads, quality
from barworks.sources.landed import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_dedup_pushes_filters_and_limits_before_the_shuffle(spark, small_root):
    df = series_bars(read_table(spark, small_root, "bar_feed"), intervals=["1day"])
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(interval,1day)" in line and "IsNotNull(symbol)" in line
               for line in pushed)
    # A partial group limit runs in the map tasks, before the exchange, and a
    # final one after it.
    tree = text.split("\n\n")[0]
    assert tree.count("WindowGroupLimit") == 2
    assert tree.index("Exchange") < tree.rindex("WindowGroupLimit")


def test_projection_prunes_the_scan(spark, small_root):
    df = loads.resolve_symbol(spark, small_root)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("close" not in line and "body" not in line
                                for line in read_schema)


def test_no_python_in_the_return_jobs(spark, small_root):
    df = backtest.realized_backtest(spark, small_root)
    plan = plan_of(df)
    assert "Python" not in plan
    sessions = loads.filter_market_hours(spark, small_root)
    assert "BroadcastHashJoin" in plan_of(sessions) or "BroadcastNestedLoopJoin" in plan_of(
        sessions)
    assert plan_of(sessions.filter(F.lit(True))).count("Exchange") <= 1


def test_quality_counts_are_dealt_out_by_rows(spark, small_root, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 500)
    feed = read_table(spark, small_root, "bar_feed")
    plan = plan_of(quality.quality_report(feed))
    assert f"hashpartitioning(symbol, interval, bar_time, {-(-feed.count() // 500)})" in re.sub(r"#\d+", "", plan)
