"""History jobs against plain Python versions on the small tables."""

import collections
import datetime
import math

import pytest

from barworks.plans import features, history
from barworks.plans.loads import load_price_history
from barworks.sources.landed import read_table


def test_missing_runs_match_a_scan_of_the_sessions(spark, mid_root):
    feed = read_table(spark, mid_root, "bar_feed").where("interval = '1day'").collect()
    sessions = sorted(r.session_date for r in read_table(spark, mid_root, "market_sessions").collect())
    held = collections.defaultdict(set)
    for r in feed:
        if r.symbol is not None and r.bar_time is not None and r.close is not None and not math.isnan(r.close):
            held[r.symbol].add(r.bar_time.date())
    expected = set()
    for symbol, days in held.items():
        run = []
        for day in [*sessions, datetime.date(9999, 1, 1)]:
            if min(days) < day < max(days) and day not in days:
                run.append(day)
            elif run:
                expected.add((symbol, run[0], run[-1], len(run)))
                run = []
    assert {tuple(r) for r in history.plan_backfill(spark, mid_root).collect()} == expected and expected


def test_days_roll_up_from_their_bars(spark, small_root):
    groups = collections.defaultdict(list)
    for r in load_price_history(spark, small_root).where("interval <> '1day' and symbol is not null and bar_time is not null").collect():
        groups[r.symbol, r.interval, r.bar_time.date()].append(r)
    found = history.daily_from_intraday(spark, small_root).collect()
    assert len(found) == len(groups) > 0
    for r in found:
        own = sorted(groups[r.symbol, r.interval, r.date.date()], key=lambda b: b.bar_time)
        known = lambda name: [b[name] for b in own if b[name] is not None] or [None]
        assert (r.open, r.close, r.bars) == (known("open")[0], known("close")[-1], len(own))
        assert r.high == max(known("high")) and r.low == min(known("low"))
        assert r.volume == pytest.approx(sum(known("volume")))


def test_exports_load_once_whatever_their_headers(spark, tmp_path):
    at = datetime.datetime(2024, 5, 1)
    rows = [(1, "QMX", at, ["", "date", "Close_QMX", "Close_ABC", "close"], [["0", "2024-01-02", "1.5", "9", "8"], ["1", "n/a", "2", "9", "9"]]),
            (2, "QMX", at, ["Datetime", "Open", "Source"], [["2024-01-02 00:00:00", "7", "x"], ["2024-01-03 00:00:00", "None", ""]]),
            (3, "ABC", at, ["", "OPEN", "Volume"], [["2024-01-02", "3"], ["2024-01-02", "4"]]),
            (4, None, None, None, None)]
    exports = spark.createDataFrame(rows, "export_id long, symbol string, exported_at timestamp, header array<string>, lines array<array<string>>")
    for _ in range(2):
        history.load_exports(exports, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/exported_daily_prices").collect()
    assert sorted((r.symbol, r.date.day, r.open, r.close, r.volume, r.source) for r in stored) == [
        ("ABC", 2, 3.0, None, None, "yahoo_finance"), ("QMX", 2, None, 1.5, None, "yahoo_finance"),
        ("QMX", 3, None, None, None, "yahoo_finance")]
    assert spark.read.parquet(f"{tmp_path}/quarantine_export_lines").count() == 1


def test_baskets_follow_their_members(spark, small_root):
    returns = {(r.symbol, r.bar_time): r.pct_change for r in features.pct_change(spark, small_root).where(
        "interval = '1day' and pct_change is not null").collect()}
    utc = lambda t: None if t is None else t.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    members = collections.defaultdict(set)
    for e in read_table(spark, small_root, "watchlist").collect():
        for symbol, time in returns:
            if symbol == e.symbol and utc(e.added_at) <= time and (e.removed_at is None or utc(e.removed_at) > time):
                members[e.list_name, time].add(symbol)
    found = history.watchlist_returns(spark, small_root).orderBy("list_name", "bar_time").collect()
    assert len(found) == len(members) > 0
    growth = collections.defaultdict(lambda: 1.0)
    for r in found:
        own = [returns[s, r.bar_time] for s in members[r.list_name, r.bar_time]]
        growth[r.list_name] *= 1 + sum(own) / len(own)
        assert (r.members, r.list_return, r.growth) == (
            len(own), pytest.approx(sum(own) / len(own)), pytest.approx(growth[r.list_name]))
