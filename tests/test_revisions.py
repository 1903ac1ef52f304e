"""Corrected bars, the research panel and headline sentiment against plain Python versions."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from barworks.plans import company, exports, research
from barworks.plans.loads import BAR_COLUMNS, load_bars, load_price_history, stored_bars
from barworks.plans.revisions import LOG_COLUMNS, repair_bars
from barworks.sources import news
from barworks.sources.landed import read_table


def test_repair_changes_only_revised_fields_and_runs_once(spark, small_root, tmp_path):
    feed, store = read_table(spark, small_root, "bar_feed"), str(tmp_path)
    load_bars(feed, store)
    before = {tuple(r[:3]): r.asDict() for r in stored_bars(spark, store).collect()}
    repair_bars(feed, store)
    log = [tuple(r) for r in spark.read.parquet(f"{store}/bar_revisions").select(*LOG_COLUMNS).collect()]
    assert log
    for symbol, interval, time, field, stored, revised in log:
        bar = before[symbol, interval, time]
        assert bar[field] == stored
        bar[field] = revised
    after = stored_bars(spark, store).select(*BAR_COLUMNS).collect()
    assert len(after) == len(before)
    assert {tuple(r[:3]): r.asDict() for r in after} == before
    repair_bars(feed, store)
    assert spark.read.parquet(f"{store}/bar_revisions").count() == len(log)


def test_panel_shows_what_was_known_that_day(spark, small_root):
    utc = lambda t: t.astimezone(datetime.timezone.utc).date()
    macro = [r for r in read_table(spark, small_root, "macro_observations").collect()
             if r.value is not None and not math.isnan(r.value)]
    fetched = {r.doc_id: r.fetched_at for r in read_table(spark, small_root, "fundamental_responses").collect()}
    eps = [r for r in company.melt_fundamentals(spark, small_root).collect()
           if r.kind == "financials" and r.metric == "Diluted EPS" and r.value is not None]
    heads = exports.extract_headlines(spark, small_root).collect()
    bars = {(r.symbol, r.bar_time): r.close
            for r in load_price_history(spark, small_root).where("interval = '1day'").collect()}
    rows = research.research_panel(spark, small_root).collect()
    assert {(r.symbol, r.bar_time): r.close for r in rows} == bars and len(rows) == len(bars)
    known = {}
    for day in {r.bar_time.date() for r in rows}:
        for name in research.MACRO_SERIES:
            found = [(m.obs_date, m.vintage_date, m.value) for m in macro
                     if m.series_id == name and m.vintage_date <= day]
            known[day, name] = max(found)[2] if found else None
    for r in rows:
        day = r.bar_time.date()
        assert all(r[name.lower()] == known[day, name] for name in research.MACRO_SERIES)
        own = [(e.date, fetched[e.doc_id], e.doc_id, e.value) for e in eps
               if e.symbol == r.symbol and e.date <= day and utc(fetched[e.doc_id]) <= day]
        assert r.diluted_eps == (max(own)[3] if own else None)
        assert r.headlines_7d == sum(h.symbol == r.symbol and 0 <= (day - h.date).days < 7 for h in heads)


def test_panel_looks_back_only(spark):
    """Bars, documents and pages here are made up for the test."""
    day = lambda d, h=12: datetime.datetime(2024, 5, d, h, tzinfo=datetime.timezone.utc)
    bars = spark.createDataFrame([("AAA", d, 1.0) for d in (1, 5, 9)] + [("BBB", 5, None)],
                                 "symbol string, d int, close double").select(
        "symbol", F.make_date(F.lit(2024), F.lit(5), "d").cast("timestamp_ntz").alias("bar_time"), "close")
    date = lambda d: datetime.date(2024, 5, d)
    macro = spark.createDataFrame([("OUTQ", date(1), 1.0, date(5)), ("OUTQ", date(1), 2.0, date(6)),
                                   ("OUTQ", date(2), None, date(6)), ("JOBR", date(9), 7.0, date(20))],
                                  "series_id string, obs_date date, value double, vintage_date date")
    docs = spark.createDataFrame(
        [(1, "AAA", "financials", day(5), '{"Diluted EPS": {"2024-03-31": 1.5, "2023-12-31": "n/a"}}'),
         (2, "AAA", "financials", day(8), '{"Diluted EPS": {"2023-12-31": 9.0, "2024-06-30": 8.0}}')],
        "doc_id long, symbol string, kind string, fetched_at timestamp, body string")
    pages = spark.createDataFrame([(1, "AAA", day(3), "<h3>a</h3><h3>b</h3>"), (2, "AAA", day(9), "<h3>c</h3>"),
                                   (3, "BBB", day(6), "<h3>d</h3>"), (4, "AAA", day(9), None)],
                                  "page_id long, symbol string, fetched_at timestamp, html string")
    found = research.panel(bars, macro, docs, pages).collect()
    assert sorted((r.symbol, r.bar_time.day, r.outq, r.jobr, r.diluted_eps, r.headlines_7d) for r in found) == [
        ("AAA", 1, None, None, None, 0), ("AAA", 5, 1.0, None, 1.5, 2), ("AAA", 9, 2.0, None, 1.5, 3),
        ("BBB", 5, 1.0, None, None, 0)]


@pytest.mark.parametrize("title, expected", [
    ("Growth, RALLY and a lawsuit", 1 / 3), ("growth growth strike", 1 / 3), ("Upgrades everywhere", 0.0),
    ("slump/strike-recall", -1.0), ("", 0.0), (None, 0.0), ("Über-growth2rally", 1.0)])
def test_sentiment_is_the_mean_weight_of_known_words(spark, title, expected):
    row = spark.createDataFrame([(title,)], "title string").select(news.sentiment("title").alias("s")).first()
    assert row.s == pytest.approx(expected)


def test_headlines_are_stored_with_their_sentiment(spark, small_root):
    plain = exports.extract_headlines(spark, small_root).collect()
    scored = exports.headline_sentiment(spark, small_root)
    assert sorted(map(tuple, scored.drop("sentiment").collect())) == sorted(map(tuple, plain)) and plain
    assert scored.where("sentiment is null or abs(sentiment) > 1").count() == 0
