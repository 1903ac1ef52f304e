"""Structured Streaming versions of the recurring jobs.

Landed files arrive in a folder; each job reads them with a file source and
handles every micro-batch with ``foreachBatch`` (or a plain append sink),
checkpointing progress so a stopped job resumes where it left off.  Batches
are replay-safe: if a batch is retried after a failure, insert-ignore skips
the keys it already stored and the quarantine skips rows it already holds,
so nothing is lost or repeated.

The loads use no watermark: a backfill may carry bars of any age, and a late bar
with a new key must still be stored.  Files are taken in arrival order
(``maxFilesPerTrigger`` bounds each batch).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barworks.functions.columns import decision
from barworks.operators.sessions import within_sessions
from barworks.operators.store import PART_COL, month_of, months_of, read_if_exists, write_months
from barworks.plans.features import compute_features
from barworks.plans.ingest import load_payloads, outages
from barworks.plans.loads import load_bars, quarantine_reason, stored_bars
from barworks.plans.model import FEATURES, answer_requests, load_first, score
from barworks.session import staged
from barworks.sources.payloads import triage

BAR_FEED_SCHEMA = ("fetch_id bigint, seq int, fetched_at timestamp, symbol string, "
                   "interval string, bar_time timestamp_ntz, open double, high double, "
                   "low double, close double, volume double, source string")
RESPONSES_SCHEMA = ("response_id bigint, job_type string, symbol string, interval string, "
                    "status int, fetched_at timestamp, body string")
REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, body string"
FEATURES_SCHEMA = ("symbol string, bar_time timestamp_ntz, sma_50 double, sma_200 double, "
                   "rsi double, atr double, vwap double")


def _source(spark: SparkSession, path: str, schema: str, files_per_batch: int | None) -> DataFrame:
    """A Parquet file stream; ``files_per_batch=None`` takes every new file in one batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    return query


def traded_in_session(feed: DataFrame, sessions: DataFrame) -> DataFrame:
    """``feed`` without the intraday bars stamped while the market was closed.
    Rows that a load quarantines stay in."""
    gated = quarantine_reason().isNull() & (F.col("interval") != "1day")
    return within_sessions(feed.filter(gated), sessions).unionByName(
        feed.filter(~F.coalesce(gated, F.lit(False))))


def run_bar_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                   files_per_batch: int | None = 1, sessions: DataFrame | None = None) -> StreamingQuery:
    """Loads every landed bar file into the price tables (all available input,
    then stops).  Each batch is a ``load_bars`` stamped with its batch id.  With
    ``sessions``, intraday bars are taken only if the market was open at their time."""
    def load(batch: DataFrame, batch_id: int) -> None:
        if sessions is not None:
            batch = traded_in_session(batch, sessions)
        load_bars(batch, store, load_id=f"batch-{batch_id}")

    query = (_source(spark, source, BAR_FEED_SCHEMA, files_per_batch).writeStream
             .foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


def run_bar_archive(spark: SparkSession, source: str, archive: str, checkpoint: str,
                    delay: str = "1 day", files_per_batch: int | None = None) -> StreamingQuery:
    """Appends every landed row to ``archive`` once, also if it is landed again.

    Copies are known by ``fetch_id`` and ``seq``, in later batches and after a restart
    too.  What is remembered for that is forgotten once ``fetched_at`` has moved on by
    more than ``delay``; rows older than that count as late and are left out, so
    files must land in order of ``fetched_at``."""
    rows = _source(spark, source, BAR_FEED_SCHEMA, files_per_batch)
    query = (rows.withWatermark("fetched_at", delay).dropDuplicatesWithinWatermark(["fetch_id", "seq"])
             .writeStream.format("parquet").option("path", archive).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


CONTEXT_ROWS = 199  # rows before a recomputed span that its 200-row frames read
GROUP_COL = "series_group"
SERIES_GROUPS = 32


def refresh_month_sums(spark: SparkSession, store: str, months: Sequence[date]) -> DataFrame:
    """Row counts and VWAP sums per series and month of the stored bars, brought up
    to date for ``months`` (for all months when none are kept yet)."""
    path = f"{store}/month_sums"
    known = read_if_exists(spark, path) is not None
    pv3 = (F.col("high") + F.col("low") + F.col("close")) * F.col("volume")
    sums = (stored_bars(spark, store, months=months if known else None)
            .groupBy("symbol", "interval", month_of("bar_time").alias(PART_COL))
            .agg(F.count("*").alias("bars"), F.sum(pv3).alias("pv3"), F.sum("volume").alias("volume")))
    write_months(sums, path, "symbol")
    return spark.read.parquet(path)


def series_group() -> Column:
    """The group of series whose features share files: a file for each series and month
    would make their number, not the rows, decide how long a refresh takes."""
    return F.pmod(F.xxhash64("symbol", "interval"), F.lit(SERIES_GROUPS)).cast("int")


def refresh_features(spark: SparkSession, store: str, features_path: str,
                     touched: DataFrame, sums: DataFrame) -> None:
    """Recomputes the features of the series in ``touched`` (keys and
    ``t_min``, the earliest bar this batch stored) from the start of
    ``t_min``'s month on, and replaces just those months of the features table.

    The table is partitioned by group of series and month.  A partition is always
    written whole, from stored bars alone, so that a batch can be repeated after a
    failure: the other series of a touched group are recomputed along.

    Earlier rows cannot change: every feature reads only its own and earlier
    bars.  The recomputed span reads the months that hold the 199 bars before it
    for its frames; all older bars come in as a start row from ``sums``, so
    their partitions are not read."""
    keys = ["symbol", "interval"]
    groups = touched.groupBy(series_group().alias(GROUP_COL)).agg(month_of(F.min("t_min")).alias("_from"))
    span = (sums.select(*keys, series_group().alias(GROUP_COL)).distinct()
            .join(F.broadcast(groups), GROUP_COL).drop(GROUP_COL))
    later = (Window.partitionBy(*keys).orderBy(F.col(PART_COL).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    context = (sums.join(span, keys).filter(F.col(PART_COL) < F.col("_from"))
               .withColumn("_later", F.coalesce(F.sum("bars").over(later), F.lit(0)))
               .filter(F.col("_later") < CONTEXT_ROWS)
               .groupBy(*keys).agg(F.min(PART_COL).alias("_ctx")))
    span = staged(span.join(context, keys, "left").withColumn("_ctx", F.coalesce("_ctx", "_from")), "spans")
    own = sums.join(span, keys)
    start = (own.filter(F.col(PART_COL) < F.col("_ctx")).groupBy(*keys)
             .agg(F.sum("bars").alias("_g0"), F.sum("pv3").alias("_b_pv3"), F.sum("volume").alias("_b_vol")))
    months = months_of(own.filter(F.col(PART_COL) >= F.col("_ctx")), PART_COL)
    recent = (stored_bars(spark, store, months=months).join(span, keys)
              .filter(month_of("bar_time") >= F.col("_ctx")))
    recent = staged(recent.drop("_ctx", "_from"), "recent_bars")
    feats = compute_features(recent, start=start)
    feats = feats.join(span, keys).filter(month_of("bar_time") >= F.col("_from"))
    (feats.select("bar_time", *FEATURES, "interval", "symbol", series_group().alias(GROUP_COL),
                  month_of("bar_time").alias(PART_COL))
     .repartition(GROUP_COL, PART_COL)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(GROUP_COL, PART_COL).parquet(features_path))


def run_feature_refresh(spark: SparkSession, source: str, store: str, features_path: str,
                        checkpoint: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Stores arriving bars and refreshes the features of every series they touch.

    A late bar changes every later row of its series (VWAP never resets), so
    each touched group of series is recomputed from the month of its earliest new
    bar on; earlier months stay as stored.  No other job may load bars into the
    same ``store`` meanwhile."""
    def process(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        load_bars(batch, store, load_id=load_id)
        months = months_of(batch)
        touched = stored_bars(spark, store, load_id, months).groupBy("symbol", "interval").agg(
            F.min("bar_time").alias("t_min"))
        if not touched.isEmpty():
            refresh_features(spark, store, features_path, touched, refresh_month_sums(spark, store, months))

    query = (_source(spark, source, BAR_FEED_SCHEMA, files_per_batch).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


STORED_FEATURES_SCHEMA = ("bar_time timestamp_ntz, sma_50 double, sma_200 double, rsi double, "
                          "atr double, vwap double, interval string, symbol string, "
                          "series_group int, bar_month date")


def read_features(spark: SparkSession, features_path: str) -> DataFrame:
    df = read_if_exists(spark, features_path, STORED_FEATURES_SCHEMA)
    return df.select("symbol", "interval", "bar_time", *FEATURES)


def run_payload_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                       files_per_batch: int | None = 1) -> StreamingQuery:
    """Triage, parse, quarantine and insert-ignore landed provider replies."""
    def load(batch: DataFrame, batch_id: int) -> None:
        load_payloads(batch, store, load_id=f"batch-{batch_id}")

    query = (_source(spark, source, RESPONSES_SCHEMA, files_per_batch).writeStream
             .foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


def run_signals(spark: SparkSession, source: str, model: PipelineModel, sink: str,
                checkpoint: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Scores arriving daily feature rows and appends decisions to ``sink``.

    Scoring is stateless, so a plain file sink with a checkpoint gives
    exactly-once output across restarts."""
    rows = _source(spark, source, FEATURES_SCHEMA, files_per_batch)
    scored = score(model, rows).select("symbol", "bar_time", "prediction",
                                       decision("prediction").alias("decision"))
    query = (scored.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return _run(query)


def read_signals(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("symbol", "bar_time", "prediction", "decision")


def run_request_answers(spark: SparkSession, source: str, model_path: str, sink: str,
                        checkpoint: str, files_per_batch: int | None = 1) -> StreamingQuery:
    """Answers arriving prediction requests with the model saved at ``model_path``
    and appends the answers to ``sink``.  Fails when no model is saved there."""
    model = load_first(spark, [model_path])
    requests = _source(spark, source, REQUESTS_SCHEMA, files_per_batch)
    query = (answer_requests(model, requests).writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return _run(query)


def run_reply_watch(spark: SparkSession, source: str, replies: str, checkpoint: str,
                    files_per_batch: int | None = 1) -> StreamingQuery:
    """Appends to ``replies`` when each landed provider reply arrived and whether it was
    usable, once per reply across restarts.  Bodies are not kept."""
    landed = triage(_source(spark, source, RESPONSES_SCHEMA, files_per_batch))
    query = (landed.select("job_type", "fetched_at", "response_id", "symbol",
                           (F.col("outcome") == "usable").alias("usable"))
             .writeStream.format("parquet").option("path", replies)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    return _run(query)


def read_outages(spark: SparkSession, replies: str) -> DataFrame:
    """Outages as known from all replies watched so far.  A reply that came late counts at
    its own time, so it may split, join or lengthen outages that were read before."""
    return outages(spark.read.parquet(replies))
