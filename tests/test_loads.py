"""Insert-ignore and price loads: first arrival wins, reruns add nothing."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from barworks.operators.store import insert_ignore
from barworks.plans.loads import load_bars, stored_bars
from barworks.session import run_folder
from barworks.sources.landed import read_table

FEED_SCHEMA = ("fetch_id bigint, seq int, fetched_at timestamp, symbol string, interval string, "
               "bar_time timestamp_ntz, open double, high double, low double, close double, "
               "volume double, source string")
KEY = ["symbol", "interval", "bar_time"]
T0 = datetime(2024, 3, 1)
A0 = datetime(2024, 3, 1, 21, tzinfo=timezone.utc)


def feed_rows():
    day = timedelta(days=1)
    return [
        # fetch 1: two bars, the second a partial one
        (1, 0, A0, "AAA", "1day", T0, 10.0, 11.0, 9.0, 10.5, 100.0, None),
        (1, 1, A0, "AAA", "1day", T0 + day, 10.5, 11.5, 10.0, 11.0, 40.0, "yahoo_finance"),
        # fetch 2, later: repeats the second bar in final form and adds a third
        (2, 0, A0 + day, "AAA", "1day", T0 + day, 10.5, 11.5, 10.0, 11.2, 90.0, "yahoo_finance"),
        (2, 1, A0 + day, "AAA", "1day", T0 + 2 * day, 11.2, 12.0, 11.0, 11.8, 80.0, None),
        # the same row landed twice verbatim
        (2, 1, A0 + day, "AAA", "1day", T0 + 2 * day, 11.2, 12.0, 11.0, 11.8, 80.0, None),
        # keys with a NULL never conflict
        (3, 0, A0, None, "1day", T0, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        (3, 1, A0, "BBB", "60min", None, 1.0, 1.0, 1.0, 1.0, 1.0, None),
        # NaN open, intraday
        (4, 0, A0, "BBB", "60min", T0 + timedelta(hours=15), float("nan"), 2.0, 1.0, 1.5, 5.0,
         None),
    ]


def stored(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(path).select(
        *KEY, "close", "fetch_id", "seq").collect()), key=str)


def test_first_arrival_wins_and_null_keys_are_kept(spark):
    path = f"{run_folder(spark, 'test-ii')}/bars"
    insert_ignore(spark.createDataFrame(feed_rows(), FEED_SCHEMA), path, KEY)
    rows = stored(spark, path)
    closes = {(r[0], r[2]): r[3] for r in rows if r[0] and r[2]}
    assert closes[("AAA", T0 + timedelta(days=1))] == 11.0
    assert len([r for r in rows if r[0] == "AAA"]) == 3
    assert len([r for r in rows if r[0] is None or r[2] is None]) == 2


def test_rerun_and_batch_split_add_nothing(spark):
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    one = f"{run_folder(spark, 'test-ii')}/bars"
    insert_ignore(feed, one, KEY)
    insert_ignore(feed, one, KEY)
    split = f"{run_folder(spark, 'test-ii')}/bars"
    insert_ignore(feed.filter(F.col("fetch_id") == 1), split, KEY)
    insert_ignore(feed.filter(F.col("fetch_id") != 1), split, KEY)
    insert_ignore(feed, split, KEY)
    assert stored(spark, one) == stored(spark, split)
    assert len(stored(spark, one)) == 6


def test_load_bars_quarantines_and_routes(spark):
    store = run_folder(spark, "test-load")
    feed = spark.createDataFrame(feed_rows(), FEED_SCHEMA)
    load_bars(feed, store)
    load_bars(feed, store)
    bars = stored_bars(spark, store)
    assert bars.count() == 4
    intraday = bars.filter(F.col("interval") == "60min").collect()
    assert len(intraday) == 1 and intraday[0]["open"] is None
    assert intraday[0]["source"] == "alpha_vantage"
    daily_sources = {r["source"] for r in bars.filter(F.col("interval") == "1day").collect()}
    assert daily_sources == {"yahoo_finance"}
    quarantined = spark.read.parquet(f"{store}/quarantine_bars")
    assert sorted(r["reason"] for r in quarantined.collect()) == ["null_bar_time", "null_symbol"]


def test_whole_feed_loads_idempotently_in_batches(spark, small_root):
    feed = read_table(spark, small_root, "bar_feed")
    once = run_folder(spark, "test-load")
    load_bars(feed, once)
    parts = run_folder(spark, "test-load")
    edge = datetime(2024, 1, 1, tzinfo=timezone.utc)
    load_bars(feed.filter(F.col("fetched_at") >= edge), parts, load_id=uuid.uuid4().hex)
    load_bars(feed.filter(F.col("fetched_at") < edge), parts)
    load_bars(feed, parts)
    a = stored_bars(spark, once)
    b = stored_bars(spark, parts)
    assert a.count() == b.count()
    assert a.select(*KEY).subtract(b.select(*KEY)).count() == 0


def test_loads_log_what_they_received_inserted_and_skipped(spark, small_root, tmp_path):
    feed = read_table(spark, small_root, "bar_feed")
    accepted = feed.where("symbol is not null and bar_time is not null")
    store = str(tmp_path / "store")
    for load, rows in (("first", feed), ("again", feed), ("none", feed.limit(0))):
        load_bars(rows, store, load)
    log = {(r.load_id, r.table_name): (r.received, r.inserted, r.skipped)
           for r in spark.read.parquet(f"{store}/load_log").collect()}
    assert len(log) == 6
    for table, own in (("stock_daily_prices", "interval = '1day'"), ("intraday_data", "interval <> '1day'")):
        received, stored = accepted.where(own).count(), spark.read.parquet(f"{store}/{table}").count()
        assert log["first", table] == (received, stored, received - stored)
        assert log["again", table] == (received, 0, received) and log["none", table] == (0, 0, 0)


def test_months_are_written_to_few_files(spark, tmp_path):
    bars = spark.range(6000).select(
        F.col("id").alias("fetch_id"), F.lit(0).alias("seq"), F.lit(A0).alias("fetched_at"),
        F.concat(F.lit("S"), F.col("id") % 500).alias("symbol"), F.lit("1day").alias("interval"),
        F.add_months(F.lit(T0.date()), (F.col("id") / 500).cast("int")).cast("timestamp_ntz").alias("bar_time"))
    conf = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        insert_ignore(bars, str(tmp_path / "bars"), KEY)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list(tmp_path.glob("bars/*/*.parquet"))) <= 12 * 8
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 6000
