"""Session helpers: a configured SparkSession and the shared storage folder.

Jobs that store tables (price tables, quarantine, models, CSV exports) write
under a *store root*.  On a cluster that is the shared folder named by the
session's checkpoint directory (``spark.checkpoint.dir`` or
``SparkContext.setCheckpointDir``); ``barworks.store.dir`` overrides it.  Each
job run takes its own fresh sub-folder, so runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "barworks.store.dir"


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def suggested_shuffle_partitions(input_bytes: int,
                                 target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions so each holds about ``target_bytes`` of the input
    (at least 200); adaptive execution merges the ones that turn out small
    and splits skewed ones."""
    return max(200, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "barworks",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  **extra: str) -> SparkSession:
    """A session with the settings every job assumes: UTC, AQE with skew-join
    splitting, Arrow, no UI.  ``input_bytes`` (the landed data a run reads)
    sizes the shuffle partitions when ``shuffle_partitions`` is not given.
    Arrow batches are capped at 1,000 rows because page batches carry whole
    HTML bodies."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is None and input_bytes:
        shuffle_partitions = suggested_shuffle_partitions(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder configured on the session, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            return found
    except Exception:
        pass
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables: ``barworks.store.dir`` or the checkpoint dir."""
    root = spark.conf.get(STORE_CONF, None) or checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or "
            f"{STORE_CONF}) to a location every executor can reach")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/barworks/{job}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the store root and reads it back.

    Later passes over the result (a job that aggregates the same rows several
    ways) then read the stored, column-pruned rows instead of recomputing
    them, and a lost executor recomputes only from the stored table.
    """
    path = f"{run_folder(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
