"""Text and JSON are stored as they came; the odd replies here are made up for the tests."""

import datetime

import pytest

from barworks.functions.columns import single_json
from barworks.operators import conform
from barworks.operators.store import insert_ignore
from barworks.plans import datasets, model
from barworks.sources import files
from barworks.sources.fundamentals import flatten_info, numeric_fields


def test_only_a_single_json_value_is_valid(spark):
    bodies = {'{"a": 1}': True, '{"a": 1} x': False, '{"a": 1}] x': False, "1, 2": False, "": False, None: False,
              '{"a": 1, "a": 2}': True, "[1, 2]": True, '{"a": ': False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", single_json("body").alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies


def test_requests_with_trailing_text_are_invalid(spark):
    rows = [(1, '{"SMA_50": 1.0} x'), (2, '{"SMA_50": NaN}'), (3, '[{"SMA_50": 1.0}]')]
    found = model.request_records(spark.createDataFrame(rows, "request_id long, body string")).collect()
    assert {r.request_id: r.valid for r in found} == {1: False, 2: True, 3: True}


def test_profile_numbers_stay_as_written(spark):
    body = ('{"pe": 58.0, "beta": 1.50, "cap": 1.5e10, "text": "a -5, \\"7\\": 8.0", "none": null, '
            '"address": {"zip": "0123", "lat": 1.50, "deep": {"b": 2.0, "a": 1}}, "tags": [1.0, "x 2"]}')
    docs = spark.createDataFrame([(1, "Q", "info", body)], "doc_id long, symbol string, kind string, body string")
    assert {r.key: r.value for r in flatten_info(docs).collect()} == {
        "pe": "58.0", "beta": "1.50", "cap": "1.5e10", "text": 'a -5, "7": 8.0', "address.zip": "0123",
        "address.lat": "1.50", "address.deep": '{"b":2.0,"a":1}', "tags": '[1.0,"x 2"]'}


def test_fields_without_a_value_are_listed(spark):
    docs = spark.createDataFrame([(1, "Q", "earnings", '[{"eps": 1.0, "gone": null}, {"gone": null}]')],
                                 "doc_id long, symbol string, kind string, body string")
    assert {r.field: (r.n_values, r.numeric) for r in numeric_fields(docs).collect()} == {
        "eps": (1, True), "gone": (0, False)}


def test_snapshots_keep_white_space_and_empty_text(spark, tmp_path):
    rows = [(1, " SPY "), (2, ""), (3, None), (4, 'a "b", c\\'), (5, "two\nlines")]
    frame = spark.createDataFrame(rows, "id int, symbol string")
    path = files.append_snapshot(frame, str(tmp_path), "t", "2025-01-01")
    back = files.read_snapshot(spark, path, "id int, symbol string", "2025-01-01")
    assert sorted((r.id, r.symbol) for r in back.collect()) == rows


def _replies(spark):
    body = '{{"Time Series (Daily)": {{"2024-01-02": {{"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "{}", "5. volume": "1"}}}}}}'
    at = datetime.datetime(2024, 1, 3, 10, 0, 0, 123456)
    return [spark.createDataFrame(
        [(i, "daily", "Q", "Daily", 200, at + datetime.timedelta(hours=i), body.format(i))],
        "response_id long, job_type string, symbol string, interval string, status int, fetched_at timestamp, body string")
        for i in (1, 2)]


def test_prices_with_a_suffix_need_a_known_ticker(spark):
    frame = spark.createDataFrame([(7, 1.0, 2.0, 3.0)], "open_interest int, Open double, close_time double, close_spy double")
    assert conform.normalize_columns(frame, ["SPY"]).first().asDict() == {
        "open_interest": 7, "open": 1.0, "close_time": 2.0, "close": 3.0}


def test_inserts_read_only_the_months_of_the_batch(spark, tmp_path, monkeypatch):
    from barworks.operators import store
    rows = [(i, 0, "Q", datetime.datetime(2024, 1 + i % 12, 5), datetime.datetime(2025, 1, 1)) for i in range(12)]
    schema = "fetch_id long, seq int, symbol string, bar_time timestamp_ntz, fetched_at timestamp"
    path = str(tmp_path / "bars")
    insert_ignore(spark.createDataFrame(rows, schema), path, ["symbol", "bar_time"])
    batch = spark.createDataFrame(rows[:1], schema)
    new = store.rows_to_insert(batch, spark.read.parquet(path), ["symbol", "bar_time"])
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert new.count() == 0 and "2024-01-01" in plan and "2024-02-01" not in plan


def test_a_failing_copy_does_not_stop_the_load(spark, small_root, tmp_path, monkeypatch):
    def failing(stored, path):
        raise OSError("disk " + "x" * 900)
    monkeypatch.setattr(datasets, "export_copy", failing)
    report = datasets.load_everything(spark, small_root, str(tmp_path)).collect()
    assert {r.status for r in report} == {"copy failed"} and len({r.dataset for r in report}) == 6
    assert all(len(r.error) > 900 for r in report)


def test_a_model_is_saved_over_another(spark, tmp_path):
    train = spark.createDataFrame([(float(i), 1.0, 2.0, 3.0, 4.0, i / 9) for i in range(20)],
                                  ", ".join(f"{c} double" for c in [*model.FEATURES, model.LABEL]))
    fits = [model.fit_model(train, trees=3) for _ in range(2)]
    for fitted in fits:
        model.save_model(fitted, str(tmp_path / "model"))
    predicted = [sorted(r.prediction for r in m.transform(train).collect())
                 for m in (*fits, model.load_first(spark, [str(tmp_path / "none"), str(tmp_path / "model")]))]
    assert predicted[0] == pytest.approx(predicted[1]) and predicted[1] == pytest.approx(predicted[2])
