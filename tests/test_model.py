"""Return model: fit, persistence, scoring of incomplete rows, request answers.

Feature rows and request bodies here are made up for the test.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from barworks.plans import model as mo
from barworks.session import run_folder

ROW_SCHEMA = "sma_50 double, sma_200 double, rsi double, atr double, vwap double, future_return double"


@pytest.fixture(scope="module")
def planted(spark):
    """The label depends on rsi alone; the other features are noise."""
    rng = random.Random(3)
    rows = []
    for _ in range(2000):
        rsi = rng.uniform(0, 100)
        rows.append((rng.uniform(0.9, 1.1), rng.uniform(0.8, 1.2), rsi, rng.uniform(0, 0.05),
                     rng.uniform(10, 20), 0.03 if rsi > 70 else (-0.02 if rsi < 30 else 0.0)))
    return spark.createDataFrame(rows, ROW_SCHEMA)


@pytest.fixture(scope="module")
def fitted(planted):
    return mo.fit_model(planted, trees=10)


def test_beats_the_mean_on_a_planted_signal(planted, fitted):
    scored = fitted.transform(planted)
    mean = planted.agg(F.avg("future_return")).first()[0]
    err = scored.agg(F.avg((F.col("prediction") - F.col("future_return")) ** 2)).first()[0]
    base = planted.agg(F.avg((F.lit(mean) - F.col("future_return")) ** 2)).first()[0]
    assert err < 0.1 * base


def test_reload_gives_identical_predictions(spark, planted, fitted):
    path = f"{run_folder(spark, 'test-model')}/model"
    fitted.write().overwrite().save(path)
    loaded = mo.load_first(spark, [f"{path}-missing", path])
    a = [r[0] for r in fitted.transform(planted).select("prediction").collect()]
    b = [r[0] for r in PipelineModel.load(path).transform(planted).select("prediction").collect()]
    c = [r[0] for r in loaded.transform(planted).select("prediction").collect()]
    assert a == b == c
    with pytest.raises(FileNotFoundError):
        mo.load_first(spark, [f"{path}-missing"])


def test_incomplete_rows_get_no_prediction(spark, fitted):
    rows = spark.createDataFrame([(1.0, 1.0, 80.0, 0.01, 15.0, None),
                                  (1.0, None, 80.0, 0.01, 15.0, None),
                                  (1.0, 1.0, float("nan"), 0.01, 15.0, None)], ROW_SCHEMA)
    got = [r["prediction"] for r in mo.score(fitted, rows).collect()]
    assert len(got) == 3
    assert sum(p is None for p in got) == 2
    assert all(p is None or math.isfinite(p) for p in got)


def test_requests_are_answered_per_record(spark, fitted):
    at = datetime(2024, 5, 1, tzinfo=timezone.utc)
    full = {"SMA_50": 1.0, "SMA_200": 1.0, "RSI": 80, "ATR": 0.01, "VWAP": 15.0}
    bodies = [
        (1, at, json.dumps(full)),
        (2, at, json.dumps([full, {k: v for k, v in full.items() if k != "RSI"}])),
        (3, at, json.dumps({**full, "ATR": None})),
        (4, at, '{"SMA_50": 1.0, '),
        (5, at, "[]"),
        (6, at, json.dumps({**full, "ATR": math.nan})),
        (7, at, json.dumps({**full, "ATR": math.inf})),
        (8, at, json.dumps(full).replace('"', "'")),
        (9, at, json.dumps(full) + ",1] x"),
    ]
    requests = spark.createDataFrame(bodies, "request_id bigint, received_at timestamp, body string")
    got = {(r["request_id"], r["position"]): r for r in mo.answer_requests(fitted, requests).collect()}
    assert got[(1, 0)]["status"] == "success" and got[(1, 0)]["trading_decision"] == "BUY"
    assert got[(2, 0)]["status"] == "success"
    assert got[(2, 1)]["message"] == "missing feature: RSI"
    assert got[(3, 0)]["market_prediction"] is None
    assert got[(4, 0)]["status"] == "error"
    assert (5, 0) not in got
    assert got[(6, 0)]["status"] == "success" and got[(6, 0)]["market_prediction"] is None
    assert all(got[(n, 0)]["message"] == "invalid request" for n in (7, 8, 9))


def test_request_bodies_are_read_once(spark, small_root, fitted):
    requests = spark.read.parquet(f"{small_root}/scoring_requests.parquet")
    plan = mo.answer_requests(fitted, requests)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_scoring_with_a_saved_model_trains_nothing(spark, small_root, fitted, monkeypatch):
    path = f"{run_folder(spark, 'test-model')}/model"
    mo.save_model(fitted, path)
    monkeypatch.setattr(mo, "fit_model", None)
    for job in (mo.score_returns, mo.daily_signals, mo.score_requests, mo.backtest):
        assert job(spark, small_root, path).count() > 0


def test_evaluation_never_learns_from_later_bars(spark, small_root, monkeypatch):
    seen = []
    fit = mo.fit_model
    monkeypatch.setattr(mo, "fit_model", lambda rows: seen.append(rows) or fit(rows, trees=2))
    found = mo.evaluate_return_model(spark, small_root)
    first, last = found.agg(F.min("bar_time"), F.max("bar_time")).first()
    assert seen[0].agg(F.max("bar_time")).first()[0] < datetime(2024, 7, 1) <= first < last
    assert found.where("prediction is null").count() == 0
    assert mo.evaluate_return_model(spark, small_root, "2020-01-01").where("prediction is not null").count() == 0


def test_saved_and_loaded_models_score_rows_in_place(spark, small_root, monkeypatch):
    fit = mo.fit_model
    monkeypatch.setattr(mo, "fit_model", lambda rows: fit(rows, trees=2))
    found = mo.save_load_model(spark, small_root)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() > 0 and found.where("not prediction_saved <=> prediction_loaded").count() == 0


def test_grouped_rows_give_the_trees_of_all_rows(spark):
    """Few distinct values per feature, so that both fits can split at the same places."""
    rng = random.Random(5)
    rows = [(*[float(rng.randrange(4)) for _ in range(5)], rng.gauss(0, 0.01)) for _ in range(6000)]
    rows = [(*r[:5], r[5] + 0.01 * r[0] - 0.02 * (r[2] > 1) * r[4]) for r in rows]
    train = spark.createDataFrame(rows, ROW_SCHEMA)
    _, groups = mo.grouped_by_bins(train)
    assert groups.count() <= 4 ** 5 and groups.agg(F.sum("weight")).first()[0] == len(rows)
    whole, grouped = (mo.fit_model(train, trees=8, group_above=n) for n in (len(rows), 0))
    both = mo.score(grouped, mo.score(whole, train).withColumnRenamed("prediction", "whole"))
    assert both.agg(F.max(F.abs(F.col("prediction") - F.col("whole")))).first()[0] < 1e-12


def test_models_of_grouped_rows_are_saved_and_score_requests(spark, planted):
    model = mo.fit_model(planted, trees=10, group_above=0)
    path = f"{run_folder(spark, 'test-model')}/model"
    mo.save_model(model, path)
    scored = mo.score(mo.load_first(spark, [path]), planted)
    assert scored.columns == [*planted.columns, "prediction"]
    assert scored.agg(F.corr("prediction", "future_return")).first()[0] > 0.95
    assert "<= " in model.stages[-1].toDebugString and " in {" not in model.stages[-1].toDebugString
