"""Round trips and consistency checks of the storing and reshaping jobs on
the small tables: what is stored is what was meant to be stored."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from barworks.operators.store import create_tables
from barworks.plans import company, datasets, exports, options
from barworks.plans.exports import first_daily_bars
from barworks.session import run_folder
from barworks.sources import files
from barworks.sources.landed import read_table


def as_set(df):
    def norm(v):
        return None if isinstance(v, float) and math.isnan(v) else v
    return {tuple(norm(v) for v in r) for r in df.collect()}


def test_export_per_symbol_round_trip(spark, small_root):
    out = exports.export_csv(spark, small_root)
    bars = first_daily_bars(read_table(spark, small_root, "bar_feed"))
    expected = bars.select("symbol", F.col("bar_time").alias("date"), "open", "high", "low",
                           "close", "volume", "source")
    assert as_set(out) == as_set(expected)


def test_rewriting_one_symbol_leaves_the_others(spark, small_root):
    bars = first_daily_bars(read_table(spark, small_root, "bar_feed")).withColumnRenamed(
        "bar_time", "date")
    path = f"{run_folder(spark, 'test-export')}/csv"
    files.export_by_symbol(bars, path)
    first = bars.agg(F.min("symbol")).first()[0]
    files.export_by_symbol(bars.filter(F.col("symbol") == first).limit(3), path)
    back = files.read_export(spark, path)
    assert back.filter(F.col("symbol") == first).count() == 3
    others = bars.filter(F.col("symbol") != first)
    assert back.filter(F.col("symbol") != first).count() == others.count()


def test_a_symbol_with_many_months_is_one_file(spark):
    bars = spark.range(2000).select(
        F.concat(F.lit("S"), F.col("id") % 3).alias("symbol"), F.lit("test").alias("source"),
        F.date_add(F.lit("2020-01-01"), F.col("id").cast("int")).cast("timestamp_ntz").alias("date"),
        *[F.lit(1.0).alias(name) for name in ("open", "high", "low", "close", "volume")])
    path = f"{run_folder(spark, 'test-export')}/csv"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.export_by_symbol(bars, path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    back = files.read_export(spark, path)
    assert back.count() == 2000
    assert len(back.inputFiles()) == 3


def test_snapshots_append_without_overwriting(spark, small_root):
    rows = read_table(spark, small_root, "bar_feed").select("fetch_id", "seq", "symbol")
    folder = run_folder(spark, "test-snap")
    path = files.append_snapshot(rows, folder, "t", "2025-01-01")
    files.append_snapshot(rows, folder, "t", "2025-01-02")
    schema = "fetch_id bigint, seq int, symbol string"
    assert files.read_snapshot(spark, path, schema, "2025-01-01").count() == rows.count()
    assert files.read_snapshot(spark, path, schema, "2025-01-02").count() == rows.count()
    assert exports.snapshot_fallback(spark, small_root).count() == rows.count()


def test_long_snapshots_are_cut_into_files(spark, monkeypatch):
    monkeypatch.setattr(files, "SNAPSHOT_FILE_ROWS", 100)
    path = files.append_snapshot(spark.range(0, 950, 1, 1), run_folder(spark, "test-snap"), "t", "2025-01-01")
    back = files.read_snapshot(spark, path, "id bigint", "2025-01-01")
    assert len(back.inputFiles()) == 10
    assert sorted(r.id for r in back.collect()) == list(range(950))


def test_fixed_schema_csv_scan_and_missing_file(spark, small_root):
    bars = first_daily_bars(read_table(spark, small_root, "bar_feed"))
    path = f"{run_folder(spark, 'test-scan')}/bars"
    bars.select("bar_time", "open", "high", "low", "close", "volume", "symbol").toDF(
        "", "open", "high", "low", "close", "volume", "symbol").write.option(
        "header", True).csv(path)
    back = files.scan_bars_csv(spark, path)
    assert as_set(back) == as_set(bars.select("bar_time", "open", "high", "low", "close",
                                              "volume", "symbol"))
    try:
        files.scan_bars_csv(spark, f"{path}-missing").count()
    except Exception as err:
        assert "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)
    else:
        raise AssertionError("a missing file must fail")


def test_create_tables_twice_changes_nothing(spark):
    folder = run_folder(spark, "test-tables")
    database = "barworks_test_" + folder.rsplit("-", 1)[-1]
    first = as_set(create_tables(spark, database, folder))
    second = as_set(create_tables(spark, database, folder))
    assert first == second
    tables = {r[0] for r in first}
    assert len(tables) == 9
    assert {t for t, c, _ in first if c == "created_at"} == tables
    assert ("stock_daily_prices", "date", "timestamp_ntz") in first


def test_statement_transpose_agrees_with_melt(spark, small_root):
    wide = company.transpose_statement(spark, small_root)
    cells = wide.select("doc_id", "date", F.explode("metrics").alias("metric", "value"))
    melted = company.melt_fundamentals(spark, small_root).select(
        "doc_id", "date", "metric", "value")
    # The melt drops JSON nulls; the transposed map keeps them as NULL values.
    assert melted.subtract(cells).count() == 0
    extra = cells.subtract(melted)
    assert extra.filter(F.col("value").isNotNull()).count() == 0


def test_ticker_columns_match_fund_closes(spark, small_root):
    wide = company.flatten_ticker_columns(spark, small_root)
    labelled = company.label_series(spark, small_root)
    assert wide.count() == labelled.select("bar_time").distinct().count()
    fund = labelled.agg(F.min("etf")).first()[0]
    long = wide.select(F.col("date").alias("bar_time"), F.col(f"close_{fund}").alias("close")) \
        .filter(F.col("close").isNotNull())
    expected = labelled.filter((F.col("etf") == fund) & F.col("close").isNotNull()).select(
        "bar_time", "close")
    assert as_set(long) == as_set(expected)


def test_headline_counts_agree_with_stored_headlines(spark, small_root):
    counts = exports.first_headlines(spark, small_root)
    stored = exports.extract_headlines(spark, small_root)
    assert counts.count() == read_table(spark, small_root, "news_pages").count()
    assert counts.agg(F.sum("kept")).first()[0] == stored.count()
    assert counts.filter(F.col("kept") > 10).count() == 0


def test_chain_union_and_append_keep_every_row(spark, small_root):
    chains = read_table(spark, small_root, "option_chains")
    calls = chains.filter(F.col("option_type") == "call")
    puts = chains.filter(F.col("option_type") == "put").drop("in_the_money")
    union = options.union_chains(calls, puts)
    assert union.count() == chains.count()
    assert union.filter((F.col("option_type") == "put") & F.col("in_the_money").isNotNull()) \
        .count() == 0


def test_save_dataset_skips_empty_input_and_routes_by_table(spark, small_root):
    from barworks.operators.store import read_if_exists
    from barworks.plans.datasets import save_dataset

    store = run_folder(spark, "test-save")
    feed = read_table(spark, small_root, "bar_feed")
    empty = feed.filter(F.col("fetch_id").isNull())
    assert save_dataset(empty, "stock_daily_prices", store)["saved"] is False
    assert read_if_exists(spark, f"{store}/stock_daily_prices") is None
    first = save_dataset(feed, "stock_daily_prices", store)
    assert first == {"table_name": "stock_daily_prices", "mode": "insert_ignore", "saved": True}
    stored = spark.read.parquet(f"{store}/stock_daily_prices").count()
    save_dataset(feed, "stock_daily_prices", store)
    assert spark.read.parquet(f"{store}/stock_daily_prices").count() == stored
    assert save_dataset(feed, "bar_copy", store)["mode"] == "append"
    assert spark.read.parquet(f"{store}/bar_copy").count() == feed.count()


def test_csv_copies_of_many_symbols_share_files(spark, tmp_path):
    rows = spark.range(400).selectExpr("concat('S', id % 200) as symbol", "id", "array(id) as ids")
    datasets.export_copy(rows, str(tmp_path / "copy"))
    back = spark.read.option("header", True).csv(str(tmp_path / "copy"))
    assert len(list(tmp_path.glob("copy/**/*.csv"))) < 50
    assert sorted(map(tuple, back.select("symbol", "id", "ids").collect())) == sorted(
        (f"S{i % 200}", str(i), f"[{i}]") for i in range(400))
