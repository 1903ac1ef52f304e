"""Return model: training, persistence, scoring and request answering.

The model is an MLlib pipeline (``VectorAssembler`` + ``GBTRegressor``) of
next-bar return on the five features, 100 trees of depth at most 5 with
learning rate 0.1, fitted on every complete daily row.  Training rows are
written to the run folder first, so the many passes of boosting read a
stored table instead of recomputing the feature windows, and a lost executor
only recomputes from that table.  Large training sets are grouped by the bins
of their features before boosting (see ``grouped_by_bins``).  Rows with a missing or NaN feature are not
scored: their prediction is NULL and their decision HOLD.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import decision, nan_as_null_json, single_json
from barworks.operators.running import running_totals
from barworks.operators.series import indicators
from barworks.operators.store import read_if_exists
from barworks.plans.backtest import align, backtest_metrics
from barworks.plans.features import load_series
from barworks.session import run_folder, staged
from barworks.sources.fundamentals import variant_number
from barworks.sources.landed import read_table

FEATURES = ["sma_50", "sma_200", "rsi", "atr", "vwap"]
REQUEST_FEATURES = ["SMA_50", "SMA_200", "RSI", "ATR", "VWAP"]
LABEL = "future_return"
SEED = 42
TRAINING_PARTITION_ROWS = 1_000_000
BINS = 32


def daily_features(bars: DataFrame, with_label: bool = False) -> DataFrame:
    """The five features (and optionally the label) of every daily bar."""
    wanted = ["sma_ratio_50", "sma_ratio_200", "rsi", "atr", "vwap"]
    if with_label:
        wanted.append("future_return")
    out = indicators(bars, wanted).withColumnsRenamed(
        {"sma_ratio_50": "sma_50", "sma_ratio_200": "sma_200"})
    return out.select("symbol", "bar_time", *FEATURES, *([LABEL] if with_label else []))


def complete(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


def grouped_by_bins(train: DataFrame) -> tuple[Bucketizer, DataFrame]:
    """Every feature cut into ``BINS`` quantile bins, and the training rows summed up by them.

    Boosted trees split features at bin borders only, so rows that share all five bins
    are never told apart: their number and mean label give the same squared-error
    splits and leaves as the rows themselves.  There are at most ``BINS ** 5`` such
    groups, however many rows there are."""
    bins = [f"{name}_bin" for name in FEATURES]
    binning = QuantileDiscretizer(numBuckets=BINS, relativeError=0.001, inputCols=FEATURES, outputCols=bins).fit(train)
    # the cast drops the mark of a category: bins are ordered
    groups = binning.transform(train).groupBy(*[F.col(b).cast("int").alias(b) for b in bins]).agg(
        F.avg(LABEL).alias(LABEL), F.count("*").cast("double").alias("weight"))
    return binning, staged(groups, "training_groups")


def even_partitions(rows: DataFrame) -> DataFrame:
    """Round-robin partitions: boosting scans every row each level, so one symbol
    with many rows must not make one partition long."""
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallel, -(-rows.count() // TRAINING_PARTITION_ROWS)))


def fit_model(train: DataFrame, trees: int = 100, depth: int = 5, rate: float = 0.1,
              seed: int = SEED, group_above: int = TRAINING_PARTITION_ROWS) -> PipelineModel:
    """Assembler + boosted trees, after binning if there are more than ``group_above`` rows.
    The assembled (features, label) rows are
    cached for the fit: boosting passes over them once per tree level, and
    re-reading and re-assembling the stored rows each time costs more than
    the two numbers per row it keeps.  A lost cached block is recomputed from
    the stored table."""
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                       maxIter=trees, maxDepth=depth, stepSize=rate, seed=seed,
                       lossType="squared")
    if train.count() > group_above:
        binning, groups = grouped_by_bins(train)
        stages = [binning, VectorAssembler(inputCols=binning.getOutputCols(), outputCol="features")]
        # The fit looks for bins in a sample of maxBins squared groups: enough to meet all of them.
        gbt = gbt.setWeightCol("weight").setMaxBins(BINS * BINS)
        vectors = stages[-1].transform(even_partitions(groups)).select("features", LABEL, "weight")
    else:
        stages = [VectorAssembler(inputCols=FEATURES, outputCol="features")]
        vectors = stages[-1].transform(train).select("features", LABEL)
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = gbt.fit(vectors)
    finally:
        vectors.unpersist()
    return PipelineModel(stages=[*stages, fitted])


def score(model: PipelineModel, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds ``prediction``: the model output for complete rows, NULL otherwise."""
    ok = complete(features)
    scored = model.transform(rows.filter(ok)).select(*rows.columns, "prediction")
    missing = rows.filter(~ok).withColumn("prediction", F.lit(None).cast("double"))
    return scored.unionByName(missing)


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily series."""
    return load_series(spark, root, ["high", "low", "close", "volume"], ["1day"])


def feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Features and label of every daily bar, computed once and stored for training and scoring."""
    return staged(daily_features(daily_bars(spark, root), with_label=True), "daily_features")


def fit_and_save(rows: DataFrame, folder: str) -> tuple[PipelineModel, DataFrame]:
    """Writes the complete ones of ``rows`` under ``folder``, fits the model on
    them and saves it to ``folder/model``."""
    spark = rows.sparkSession
    path = f"{folder}/training_rows"
    rows = rows.filter(complete([*FEATURES, LABEL])).select("symbol", "bar_time", *FEATURES, LABEL)
    even_partitions(rows).write.parquet(path)
    train = spark.read.parquet(path)
    model = fit_model(train)
    save_model(model, f"{folder}/model")
    return model, train


def train_on(spark: SparkSession, root: str, folder: str) -> tuple[PipelineModel, DataFrame]:
    """Fits and saves the model on all landed daily bars; returns it with its training rows."""
    return fit_and_save(feature_rows(spark, root), folder)


def model_and_features(spark: SparkSession, root: str, folder: str,
                       model_path: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """The model saved at ``model_path``, or one trained here, and the rows to score."""
    rows = feature_rows(spark, root)
    model = load_first(spark, [model_path]) if model_path else fit_and_save(rows, folder)[0]
    return model, rows.drop(LABEL)


def train_return_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits and saves the model; returns every training row with its fitted value."""
    model, train = train_on(spark, root, run_folder(spark, "model"))
    return model.transform(train).select("symbol", "bar_time", LABEL, "prediction")


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the model at ``path``, in place of a model saved there before."""
    model.write().overwrite().save(path)


def load_first(spark: SparkSession, candidates: Sequence[str]) -> PipelineModel:
    """The model at the first candidate path that exists; fails when none does."""
    last_error = None
    for path in candidates:
        if read_if_exists(spark, f"{path}/metadata", fmt="text") is None:
            continue
        try:
            return PipelineModel.load(path)
        except Exception as err:
            last_error = err
    raise FileNotFoundError(f"no saved model at any of {list(candidates)}") from last_error


def save_load_model(spark: SparkSession, root: str) -> DataFrame:
    """Saves the model to a new path, loads it from the first existing candidate
    path and scores the training rows with both copies."""
    folder = run_folder(spark, "model")
    model, train = train_on(spark, root, folder)
    saved = f"{folder}/saved_model"
    save_model(model, saved)
    loaded = load_first(spark, [f"{folder}/no_model_here", saved])
    # both copies score a row where it is, so that no join has to bring the two values together
    before = model.transform(train).select(*train.columns, F.col("prediction").alias("prediction_saved"))
    after = loaded.transform(before).withColumnRenamed("prediction", "prediction_loaded")
    return after.select("symbol", "bar_time", "prediction_saved", "prediction_loaded")


def score_returns(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predicted next-bar return for every daily feature row."""
    model, rows = model_and_features(spark, root, run_folder(spark, "model"), model_path)
    return score(model, rows).select(
        "symbol", "bar_time", "prediction")


def daily_signals(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Landed bars -> features table -> model -> signals table."""
    folder = run_folder(spark, "signals")
    model, rows = model_and_features(spark, root, folder, model_path)
    signals = score(model, rows).select(
        "symbol", "bar_time", "prediction", decision("prediction").alias("decision"))
    signals_path = f"{folder}/signals"
    signals.write.parquet(signals_path)
    return spark.read.parquet(signals_path)


def request_records(requests: DataFrame) -> DataFrame:
    """Scoring requests as records: ``(request_id, position, valid, _rec)``.

    A body holding an object is one record at position 0; an array gives one
    record per element; any other body (invalid JSON, a scalar) is one row at
    position 0 with ``valid`` false.  A bare NaN is read as the number NaN.
    """
    as_object = F.from_json("body", "map<string,variant>")
    as_array = F.from_json("body", "array<variant>")

    def element(e: Column) -> Column:
        return F.when(F.schema_of_variant(e).startswith("OBJECT"),
                      F.try_variant_get(e, "$", "map<string,variant>"))

    # a bare NaN counts as a number here
    recs = (F.when(~single_json(nan_as_null_json("body")), F.lit(None))
            .when(as_object.isNotNull(), F.array(as_object))
            .when(as_array.isNotNull(), F.transform(as_array, element)))
    # one pass over the bodies: an invalid one becomes a single entry without a record
    entries = F.transform(recs, lambda rec: F.struct(F.lit(True).alias("valid"), rec.alias("_rec")))
    invalid = F.array(F.struct(F.lit(False).alias("valid"), F.lit(None).cast("map<string,variant>").alias("_rec")))
    return requests.select("request_id", F.posexplode(F.coalesce(entries, invalid)).alias("position", "_entry")).select(
        "request_id", "_entry.valid", "position", "_entry._rec")


def with_feature_values(records: DataFrame) -> DataFrame:
    """Adds ``missing`` (absent feature names, in order) and the five values."""
    rec = F.col("_rec")
    missing = F.filter(F.array(*[F.lit(n) for n in REQUEST_FEATURES]),
                       lambda n: ~F.coalesce(F.map_contains_key(rec, n), F.lit(False)))
    values = {n: variant_number(F.element_at(rec, F.lit(n))) for n in REQUEST_FEATURES}
    return records.withColumn("missing", missing).withColumns(values)


def require_features(spark: SparkSession, root: str) -> DataFrame:
    recs = with_feature_values(request_records(read_table(spark, root, "scoring_requests")))
    return recs.filter("valid").select("request_id", F.col("position").cast("int"), "missing",
                                       *REQUEST_FEATURES)


def answer_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """One answer per record: an error naming the first missing feature or the
    request's invalidity, else the predicted return and its decision."""
    recs = with_feature_values(request_records(requests))
    # Every record goes through the model where it is, so that bodies are parsed once;
    # what the model makes of the zeros in incomplete records is dropped.
    known = complete(REQUEST_FEATURES)
    filled = recs.select("request_id", "position", "valid", "missing", known.alias("known"),
                         *[F.when(known, F.col(n)).otherwise(0.0).alias(f) for n, f in zip(REQUEST_FEATURES, FEATURES)])
    answered = F.col("valid") & (F.size("missing") == 0)
    scored = model.transform(filled).withColumn("market_prediction", F.when(answered & F.col("known"), F.col("prediction")))
    return scored.select(
        "request_id", F.col("position").cast("int"),
        F.when(answered, "success").otherwise("error").alias("status"),
        F.when(~F.col("valid"), "invalid request")
        .when(~answered, F.concat(F.lit("missing feature: "), F.get("missing", 0))).alias("message"),
        "market_prediction", F.when(answered, decision("market_prediction")).alias("trading_decision"))


def score_requests(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Answers to all landed requests, by the model at ``model_path`` or one trained here."""
    model = (load_first(spark, [model_path]) if model_path
             else train_on(spark, root, run_folder(spark, "model"))[0])
    return answer_requests(model, read_table(spark, root, "scoring_requests"))


def model_returns(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Daily predictions paired with policy actions: r = prediction x action."""
    model, rows = model_and_features(spark, root, run_folder(spark, "model"), model_path)
    preds = score(model, rows)
    paired = align(preds, read_table(spark, root, "policy_actions"))
    return paired.filter(F.col("prediction").isNotNull()).withColumn(
        "r", F.col("prediction") * F.col("action"))


def backtest(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Sharpe ratio, worst return and win/loss ratio of model predictions times
    policy actions, over all symbols."""
    return backtest_metrics(model_returns(spark, root, model_path), "r")


def per_symbol_backtest(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    return backtest_metrics(model_returns(spark, root, model_path), "r", ["symbol"])


def evaluate_return_model(spark: SparkSession, root: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Predictions for bars from ``cutoff`` on by a model that knows only labels
    from before it.  The model and its mean squared error on the unseen rows are
    saved in the run's folder."""
    folder = run_folder(spark, "evaluation")
    rows = feature_rows(spark, root)
    # daily bars: a series has one row per day
    following = F.lead("bar_time").over(Window.partitionBy("symbol").orderBy("bar_time"))
    rows = rows.withColumn("_known_at", following).filter(complete([*FEATURES, LABEL]))
    limit = F.lit(cutoff).cast("timestamp_ntz")
    past, unseen = rows.filter(F.col("_known_at") < limit), rows.filter(F.col("bar_time") >= limit)
    if past.isEmpty():
        scored = unseen.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = score(fit_and_save(past, folder)[0], unseen)
    scored = staged(scored.select("symbol", "bar_time", LABEL, "prediction",
                                  decision("prediction").alias("decision")), "evaluation")
    scored.agg(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2)).alias("mean_squared_error"),
               F.count("*").alias("rows")).write.parquet(f"{folder}/report")
    return scored


def follow_signals(signals: DataFrame) -> DataFrame:
    """Per symbol, what following the signals earned against holding it throughout.

    BUY takes a position and SELL ends it, from the row's own return on; HOLD changes
    nothing.  ``signals`` are daily: a symbol has one row per trading day at most."""
    by_time = Window.partitionBy("symbol").orderBy("bar_time")
    last = F.last(F.when(F.col("decision") != "HOLD", F.col("decision")), ignorenulls=True).over(by_time)
    held = signals.withColumn("_held", F.coalesce(last == "BUY", F.lit(False)))
    entered = held.withColumn("_entered", F.col("_held") & ~F.lag("_held", 1, False).over(by_time))
    growth = F.col(LABEL) + 1
    return entered.groupBy("symbol").agg(
        F.count("*").alias("bars"), F.count_if("_held").alias("bars_held"), F.count_if("_entered").alias("trades"),
        F.product(F.when(F.col("_held"), growth).otherwise(1.0)).alias("strategy_growth"),
        F.product(growth).alias("hold_growth"))


def paper_trade(spark: SparkSession, root: str) -> DataFrame:
    """The model's signals on bars it has never seen, traded without costs."""
    return follow_signals(evaluate_return_model(spark, root))


def feature_drift(trained: DataFrame, requested: DataFrame) -> DataFrame:
    """Per feature, how far the requested values lie from the trained ones.

    ``outside`` is the share of requested values beyond the trained range, ``distance``
    the greatest difference between the two cumulative distributions.  Equal values
    are counted first, then summed up in order, however many there are."""
    def values(rows: DataFrame, side: str) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value"))
                          for n in REQUEST_FEATURES])
        return rows.select(F.inline(cells)).where("value is not null and not isnan(value)").withColumn("side", F.lit(side))

    counts = values(trained, "t").unionByName(values(requested, "r")).groupBy("feature", "value").agg(
        *[F.count_if(F.col("side") == side).alias(side) for side in "tr"])
    summed = running_totals(counts, ["feature"], ["value"], {"t_below": F.col("t"), "r_below": F.col("r")})
    trained_value = F.when(F.col("t") > 0, F.col("value"))
    totals = counts.groupBy("feature").agg(
        F.sum("t").alias("trained"), F.sum("r").alias("requested"),
        *[F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side)).alias(f"{name}_mean")
          for side, name in (("t", "trained"), ("r", "requested"))],
        F.min(trained_value).alias("_low"), F.max(trained_value).alias("_high"))
    gap = F.abs(F.try_divide(F.col("t_below") + F.col("t"), "trained")
                - F.try_divide(F.col("r_below") + F.col("r"), "requested"))
    beyond = F.when(~F.col("value").between(F.col("_low"), F.col("_high")), F.col("r")).otherwise(0)
    found = summed.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.try_divide(F.sum(beyond), F.first("requested")).alias("_outside"), F.max(gap).alias("distance"))
    names = trained.sparkSession.createDataFrame([(n,) for n in REQUEST_FEATURES], "feature string")
    zero = F.lit(0).cast("long")
    return names.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature", F.coalesce("trained", zero).alias("trained"), F.coalesce("requested", zero).alias("requested"),
        "trained_mean", "requested_mean", F.when(F.col("distance").isNotNull(), F.col("_outside")).alias("outside"),
        "distance")


def request_drift(spark: SparkSession, root: str) -> DataFrame:
    """The features that prediction requests send against those the model is trained on."""
    trained = feature_rows(spark, root).filter(complete([*FEATURES, LABEL]))
    return feature_drift(trained.select(*[F.col(f).alias(n) for f, n in zip(FEATURES, REQUEST_FEATURES)]),
                         require_features(spark, root).where("size(missing) = 0"))
