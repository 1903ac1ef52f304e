"""Company, news, price and signal analyses against plain Python versions."""

import bisect
import collections
import datetime
import itertools
import json
import math

import pytest
from pyspark.sql import functions as F

from barworks.operators.asof import with_closes_around
from barworks.operators.conform import drop_empty_columns
from barworks.operators.dedup import daily_closes
from barworks.operators.running import running_totals
from barworks.operators.store import PART_COL, insert_ignore, new_only
from barworks.plans import backtest, company, history, model, research
from barworks.sources import fundamentals
from barworks.sources.landed import read_table

from .conftest import assert_same_rows, duck

AT = datetime.datetime(2024, 5, 1)


def closes_by_symbol(spark, root):
    found = collections.defaultdict(list)
    for r in daily_closes(read_table(spark, root, "bar_feed")).where("close is not null").collect():
        found[r.symbol].append((r.date, r.close))
    return {symbol: sorted(days) for symbol, days in found.items()}


def divided(a, b):
    return None if a is None or b in (None, 0) else a / b


def less_one(x):
    return None if x is None else x - 1


@pytest.mark.parametrize("parts", [1, 7])
def test_running_totals_across_ranges(spark, parts):
    rows = [(k, i, (i * 7 + len(k)) % 5) for k in ("a", "bb") for i in range(300 if k == "a" else 4)]
    frame = spark.createDataFrame(rows, "k string, i int, x int")
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = running_totals(frame, ["k"], ["i"], {"n": F.lit(1), "x_before": F.col("x")}).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert len(found) == len(rows)
    for r in found:
        assert (r.n, r.x_before) == (r.i, sum(x for k, i, x in rows if k == r.k and i < r.i))


def test_lines_without_dates_get_a_day_each(spark):
    rows = [(k, i, None if i % 3 else 1.0) for k, n in (("a", 400), ("b", 1)) for i in range(n)]
    frame = spark.createDataFrame(rows, "symbol string, place int, close double")
    found = history.undated_bars(frame, ["symbol"], "place", "2023-01-01").collect()
    assert len(found) == 401
    assert all(r.line == r.place and r.date == datetime.datetime(2023, 1, 1) + datetime.timedelta(r.line) for r in found)


def test_earnings_columns_take_the_types_found(spark, mid_root):
    """The records are made up for the test."""
    bodies = ['[{"eps": 1.50, "EPS": "n/a", "doc_id": "7", "none": null}, {"eps": "2", "period": "2024-03-31"}]',
              '{"eps": 3e0, "EPS": 4, "deep": {"a": [1.0, true]}, "flag": false}', "{}", "[]"]
    docs = spark.createDataFrame([(i, "AAA", "earnings", AT, b) for i, b in enumerate(bodies)],
                                 "doc_id long, symbol string, kind string, fetched_at timestamp, body string")
    table = fundamentals.typed_earnings(docs)
    kinds = {f.metadata["field"]: f.dataType.simpleString() for f in table.schema if "field" in f.metadata}
    assert kinds == {"eps": "double", "EPS": "string", "doc_id": "double", "period": "string", "deep": "string",
                     "flag": "string"}
    found = {tuple(r) for r in fundamentals.earnings_values(table).collect()}
    assert found == {(0, "AAA", 0, "eps", 1.5, None), (0, "AAA", 0, "EPS", None, "n/a"), (0, "AAA", 0, "doc_id", 7.0, None),
                     (0, "AAA", 1, "eps", 2.0, None), (0, "AAA", 1, "period", None, "2024-03-31"),
                     (1, "AAA", 0, "eps", 3.0, None), (1, "AAA", 0, "EPS", None, "4"),
                     (1, "AAA", 0, "deep", None, '{"a":[1.0,true]}'), (1, "AAA", 0, "flag", None, "false")}
    stored = company.load_earnings(spark, mid_root).collect()
    expected = 0
    for r in read_table(spark, mid_root, "fundamental_responses").where("kind = 'earnings'").collect():
        body = json.loads(r.body)
        expected += sum(v is not None for rec in (body if isinstance(body, list) else [body]) for v in rec.values())
    assert len(stored) == expected > 0
    assert fundamentals.earnings_values(fundamentals.typed_earnings(docs.limit(0))).count() == 0


def test_ratios_of_the_latest_statements(spark, mid_root):
    latest = {}
    docs = read_table(spark, mid_root, "fundamental_responses")
    for r in fundamentals.melt_statements(docs, ["fetched_at"]).where("date is not null and value is not null").collect():
        key = r.symbol, r.date, r.metric
        latest[key] = max(latest.get(key, (datetime.datetime.min, 0, 0)), (r.fetched_at, r.doc_id, r.value))
    values = collections.defaultdict(dict)
    for (symbol, date, metric), row in latest.items():
        values[symbol, date][metric] = row[2]
    closes, expected, before = closes_by_symbol(spark, mid_root), [], {}
    for symbol, date in sorted(values):
        own = values[symbol, date]
        known = [c for d, c in closes.get(symbol, []) if d <= date]
        revenue = own.get("Total Revenue")
        expected.append((symbol, date, divided(own.get("Net Income"), revenue), divided(own.get("Free Cash Flow"), revenue),
                         divided(own.get("Total Debt"), own.get("Stockholders Equity")),
                         less_one(divided(revenue, before.get(symbol))),
                         divided(known[-1] if known else None, own.get("Diluted EPS"))))
        before[symbol] = revenue
    found = company.company_ratios(spark, mid_root)
    assert_same_rows([tuple(r) for r in found.collect()], expected)
    assert found.where("price_earnings is not null and revenue_growth is not null").count() > 0


def test_reactions_skip_the_day_of_the_news(spark, mid_root):
    events = collections.defaultdict(list)
    for r in research.headline_sentiment(spark, mid_root).collect():
        events[r.symbol, r.date].append(r.sentiment)
    closes, expected = closes_by_symbol(spark, mid_root), []
    for (symbol, date), scores in events.items():
        days = closes.get(symbol, [])
        before = next((c for d, c in reversed(days) if d < date), None)
        after = next((c for d, c in days if d > date), None)
        expected.append((symbol, date, len(scores), sum(s > 0 for s in scores), sum(s < 0 for s in scores), before, after,
                         less_one(divided(after, before))))
    assert_same_rows([tuple(r) for r in research.news_reactions(spark, mid_root).collect()], expected)


def test_closes_around_events_without_bars(spark):
    events = spark.createDataFrame([("A", AT.date()), ("B", AT.date())], "symbol string, date date")
    closes = spark.createDataFrame([("A", AT.date(), 2.0), ("A", datetime.date(2024, 4, 1), 1.0), ("A", datetime.date(2024, 4, 2), None)],
                                   "symbol string, date date, close double")
    found = {r.symbol: (r.close_before, r.close_on, r.close_after) for r in with_closes_around(events, closes).collect()}
    assert found == {"A": (1.0, 2.0, None), "B": (None, None, None)}


def test_closes_of_all_sources_side_by_side(spark):
    make = lambda *rows: spark.createDataFrame(rows, "symbol string, date timestamp_ntz, close double")
    found = history.compare_closes({"a": make(("X", AT, 10.0), ("Y", AT, None)), "b": make(("X", AT, 11.0), ("Z", AT, 0.0)),
                                    "c": make(("X", AT, None), ("Z", AT, 1.0))}).collect()
    assert {tuple(r) for r in found} == {("X", AT, 10.0, 11.0, None, 2, 0.1), ("Y", AT, None, None, None, 0, None),
                                         ("Z", AT, None, 0.0, 1.0, 2, None)}


@pytest.mark.parametrize("where", ["mid_root", "odd_root"])
def test_trades_match_reference_sql(spark, request, where):
    root = request.getfixturevalue(where)
    expected = duck(root).execute(backtest.TRADE_LOG_SQL).fetchall()
    assert_same_rows([tuple(r) for r in backtest.trade_log(spark, root).collect()], expected)
    assert any(r[2] is None for r in expected) and any(r[7] for r in expected)


def test_following_signals(spark):
    rows = [("A", i, d, r) for i, (d, r) in enumerate([("HOLD", .1), ("BUY", .2), ("HOLD", -.5), ("SELL", .3), ("BUY", .1), ("BUY", .1)])]
    rows += [("B", 0, "SELL", .5)]
    frame = spark.createDataFrame(rows, "symbol string, bar_time int, decision string, future_return double")
    found = {r.symbol: tuple(r)[1:] for r in model.follow_signals(frame).collect()}
    assert found["A"] == pytest.approx((6, 4, 2, 1.2 * .5 * 1.1 * 1.1, 1.1 * 1.2 * .5 * 1.3 * 1.1 * 1.1))
    assert found["B"] == pytest.approx((1, 0, 0, 1.0, 1.5))


def test_drift_between_trained_and_requested_values(spark):
    names = model.REQUEST_FEATURES
    schema = ", ".join(f"{n} double" for n in names)
    trained = [[float(i % 9), 1.0, math.nan, None, float(i)] for i in range(40)]
    requested = [[float(i % 13), 2.0, 1.0, None, None] for i in range(25)]
    found = {r.feature: r for r in model.feature_drift(
        spark.createDataFrame(trained, schema), spark.createDataFrame(requested, schema)).collect()}
    assert list(sorted(found)) == sorted(names)
    for n, name in enumerate(names):
        sides = [sorted(r[n] for r in rows if r[n] is not None and not math.isnan(r[n])) for rows in (trained, requested)]
        own = found[name]
        assert (own.trained, own.requested) == tuple(map(len, sides))
        if all(sides):
            share = lambda side, x: bisect.bisect_right(side, x) / len(side)
            assert own.distance == pytest.approx(max(abs(share(sides[0], x) - share(sides[1], x)) for x in itertools.chain(*sides)))
            assert own.outside == pytest.approx(sum(not sides[0][0] <= x <= sides[0][-1] for x in sides[1]) / len(sides[1]))
        else:
            assert own.distance is None and own.outside is None


def test_only_months_of_the_batch_are_compared(spark, tmp_path):
    schema = "symbol string, interval string, bar_time timestamp_ntz, fetched_at timestamp, fetch_id long, seq int"
    rows = [("A", "1day", datetime.datetime(2024, m, 1), AT, m, 0) for m in range(1, 7)]
    insert_ignore(spark.createDataFrame(rows, schema), str(tmp_path / "bars"), ["symbol", "interval", "bar_time"])
    batch = spark.createDataFrame([rows[2], ("B", "1day", datetime.datetime(2024, 3, 1), AT, 9, 0)], schema)
    found = new_only(batch, spark.read.parquet(str(tmp_path / "bars")), ["symbol", "interval", "bar_time"])
    assert [r.symbol for r in found.collect()] == ["B"]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert PART_COL in plan.split("PartitionFilters")[1].split("]")[0]


def test_empty_columns_are_dropped(spark):
    frame = spark.createDataFrame([(1, None, "a"), (None, None, None)], "x int, y int, z string")
    assert drop_empty_columns(frame).columns == ["x", "z"]
