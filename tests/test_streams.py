"""Streams of bars and requests that stop and resume, against one pass over all input."""

import pytest
from pyspark.sql import functions as F

from barworks.operators.sessions import within_sessions
from barworks.plans.features import compute_features, feature_set
from barworks.plans.loads import load_price_history, stored_bars
from barworks.plans.model import FEATURES, LABEL, answer_requests, fit_model, save_model
from barworks.sources.landed import read_table
from barworks.streaming import jobs

from .conftest import assert_same_rows


def _land(df, order, folder, resume, parts=3):
    """Lands ``df`` in ``parts`` pieces and resumes the stream after each."""
    for n in range(parts):
        df.where(F.pmod(F.col(order), F.lit(parts)) == n).write.mode("append").parquet(folder)
        resume()


def test_bars_outside_sessions_are_not_collected(spark, small_root, tmp_path):
    sessions = read_table(spark, small_root, "market_sessions")
    source, store = str(tmp_path / "source"), str(tmp_path / "store")
    feed = read_table(spark, small_root, "bar_feed")
    # in arrival order, as the earliest arrival of a bar wins
    cut = feed.select(F.unix_seconds("fetched_at").alias("t")).approxQuantile("t", [0.5], 0.01)[0]
    _land(feed.withColumn("part", (F.unix_seconds("fetched_at") > cut).cast("int")), "part", source,
          lambda: jobs.run_bar_ingest(spark, source, store, str(tmp_path / "checkpoint"), None, sessions), parts=2)
    everything = load_price_history(spark, small_root)
    wanted = everything.where("interval = '1day'").unionByName(
        within_sessions(everything.where("interval <> '1day'"), sessions))
    found = sorted(map(tuple, stored_bars(spark, store).collect()), key=repr)
    assert found == sorted(map(tuple, wanted.collect()), key=repr)
    assert 0 < len(found) < everything.count()


def test_copies_are_archived_once_across_restarts(spark, small_root, tmp_path):
    source, archive, checkpoint = (str(tmp_path / n) for n in ("source", "archive", "checkpoint"))
    feed = read_table(spark, small_root, "bar_feed")
    cuts = feed.select(F.unix_seconds("fetched_at").alias("t")).approxQuantile("t", [0.3, 0.6], 0.01)
    part = sum((F.unix_seconds("fetched_at") > cut).cast("int") for cut in cuts)
    _land(feed.withColumn("part", part), "part", source, lambda: jobs.run_bar_archive(spark, source, archive, checkpoint))
    newest = feed.where(F.col("fetched_at") == feed.agg(F.max("fetched_at")).first()[0])
    newest.write.mode("append").parquet(source)  # the last fetch lands again
    jobs.run_bar_archive(spark, source, archive, checkpoint)
    found = spark.read.parquet(archive)
    assert found.count() == feed.select("fetch_id", "seq").distinct().count() < feed.count()
    assert found.exceptAll(feed.dropDuplicates(["fetch_id", "seq"])).isEmpty()


def test_requests_are_answered_once_by_the_saved_model(spark, small_root, tmp_path):
    rows = spark.range(200).select(*[(F.col("id") * k % 17 / 10.0).alias(f) for k, f in enumerate(FEATURES, 1)],
                                   (F.col("id") % 5 / 100.0).alias(LABEL))
    model = fit_model(rows, trees=3)
    path, source, sink = (str(tmp_path / n) for n in ("model", "source", "sink"))
    requests = read_table(spark, small_root, "scoring_requests")
    resume = lambda: jobs.run_request_answers(spark, source, path, sink, str(tmp_path / "checkpoint"), None)
    with pytest.raises(FileNotFoundError):
        resume()
    save_model(model, path)
    _land(requests, "request_id", source, resume)
    resume()
    found = sorted(map(tuple, spark.read.parquet(sink).collect()), key=repr)
    assert found == sorted(map(tuple, answer_requests(model, requests).collect()), key=repr) and found


def test_feature_refresh_reads_only_the_months_it_needs(spark, small_root, tmp_path, monkeypatch):
    source, store, features = (str(tmp_path / n) for n in ("source", "store", "features"))
    feed = read_table(spark, small_root, "bar_feed").where("symbol is not null and interval = '1day'")
    reads = []

    def recorded(spark, store, load_id=None, months=None):
        reads.append(months)
        return stored_bars(spark, store, load_id, months)

    monkeypatch.setattr(jobs, "stored_bars", recorded)
    run = lambda: jobs.run_feature_refresh(spark, source, store, features, str(tmp_path / "checkpoint"), None)
    late = feed.agg(F.max("bar_time").alias("t")).first().t.replace(day=1)
    feed.where(F.col("bar_time") < F.lit(late)).write.parquet(source)
    run()
    reads.clear()
    feed.where(F.col("bar_time") >= F.lit(late)).write.mode("append").parquet(source)
    run()
    stored_months = spark.read.parquet(f"{store}/stock_daily_prices").select("bar_month").distinct().count()
    assert reads and all(0 < len(months) < stored_months for months in reads)
    wanted = feature_set(spark, small_root).where("interval = '1day'").collect()
    assert_same_rows([tuple(r) for r in jobs.read_features(spark, features).collect()], [tuple(r) for r in wanted])


def test_many_series_share_feature_files(spark, tmp_path):
    source, store, features = (str(tmp_path / n) for n in ("source", "store", "features"))
    n = F.col("id")
    feed = spark.range(600).select(
        n.alias("fetch_id"), F.lit(0).alias("seq"), F.timestamp_seconds(n + 1_700_000_000).alias("fetched_at"),
        F.concat(F.lit("S"), n % 200).alias("symbol"), F.lit("1day").alias("interval"),
        F.date_add(F.lit("2024-03-01"), (n / 200).cast("int")).cast("timestamp_ntz").alias("bar_time"),
        *[(n % 7 + 1.0).alias(c) for c in ("open", "high", "low", "close", "volume")], F.lit("test").alias("source"))

    def resume(rows):
        rows.write.mode("append").parquet(source)
        jobs.run_feature_refresh(spark, source, store, features, str(tmp_path / "checkpoint"), None)

    resume(feed.where("fetch_id >= 1"))
    resume(feed.where("fetch_id = 0"))  # a late bar of one series leaves the others as they were
    found = jobs.read_features(spark, features)
    assert found.count() == 600 and len(found.inputFiles()) <= jobs.SERIES_GROUPS
    wanted = compute_features(feed.drop("fetch_id", "seq", "fetched_at", "source"))
    assert_same_rows([tuple(r) for r in found.collect()], [tuple(r) for r in wanted.collect()])


def test_a_store_without_bars_is_empty(spark, tmp_path):
    assert stored_bars(spark, str(tmp_path)).count() == 0


def _outages_one_by_one(triaged):
    """Outages of each job type, found by walking through its replies in order."""
    found, running = [], {}
    for r in sorted(triaged.collect(), key=lambda r: (r.fetched_at, r.response_id)):
        if r.outcome != "usable":
            running.setdefault(r.job_type, []).append(r)
        elif r.job_type in running:
            found.append((running.pop(r.job_type), r.fetched_at))
    found += [(rows, None) for rows in running.values()]
    return sorted(((rows[0].job_type, rows[0].response_id, rows[0].fetched_at, ended, len(rows),
                    len({r.symbol for r in rows})) for rows, ended in found), key=repr)
