"""Stored tables on Parquet: fixed schemas, idempotent inserts, plain appends.

Insert-ignore is the load rule for keyed bar tables: per key the first
arrival is stored and any later row with that key, in the same batch or a
later one, is skipped.  It is written as

    first arrival within the batch  ->  left-anti join with the stored keys
    ->  append

Stored bar tables are partitioned by ``bar_month``; the months of a batch are
fetched first (one value per month), so only those partitions are read.  Rows
whose key has a NULL never conflict (as in SQL) and are always inserted; a rerun of the same rows is recognised by
their landing identity (``fetch_id``, ``seq``), so loading twice adds nothing.
Every insert stamps a ``load_id`` so a load's own rows can be counted after
the write without recomputing the batch.

This is safe for one writer per table; concurrent writers need a table format
with transactions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barworks.functions.columns import ARRIVAL_ORDER
from barworks.operators.dedup import first_arrival

PART_COL = "bar_month"
ROWS_PER_FILE = 1_000_000


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
                   fmt: str = "parquet") -> DataFrame | None:
    """The dataset at ``path``, or None when nothing is stored there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.format(fmt).load(path)
        df.schema  # resolves the path now
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def month_of(ts: str | Column) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "MM")


def spread_by(df: DataFrame, keys: Sequence[str], time_col: str | None = None) -> DataFrame:
    """Repartitions ``df`` for a write partitioned by ``keys`` so that a hot key
    is spread over several tasks: by the keys and the month of ``time_col``
    (rows of one series in one month are bounded by its bar interval), or by
    the keys alone when there is no time, where adaptive execution cuts
    partitions above its advisory size."""
    if time_col is not None:
        return df.repartition(*keys, month_of(time_col))
    return df.hint("rebalance", *[F.col(k) for k in keys])


def key_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def month_counts(batch: DataFrame, time_key: str = "bar_time") -> dict[date | None, int]:
    """Rows of ``batch`` in each month it touches, fetched: one value per calendar month."""
    return dict(map(tuple, batch.groupBy(month_of(time_key)).count().collect()))


def months_of(batch: DataFrame, time_key: str = "bar_time") -> list[date]:
    return [month for month in month_counts(batch, time_key) if month is not None]


def in_months(stored: DataFrame, months: Sequence[date | None]) -> DataFrame:
    """``stored`` cut to ``months`` and to rows without a time, so that only their
    partitions are read."""
    return stored.filter(F.col(PART_COL).isin([m for m in months if m is not None]) | F.col(PART_COL).isNull())


def in_months_of(stored: DataFrame, batch: DataFrame, time_key: str = "bar_time") -> DataFrame:
    return in_months(stored, months_of(batch, time_key))


def write_months(rows: DataFrame, path: str, key: str) -> None:
    """Replaces the months of ``rows`` in the stored table at ``path``, and no others."""
    (rows.repartition(PART_COL, key).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART_COL).parquet(path))


def rows_to_insert(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str],
                   arrival: Sequence[str] = ARRIVAL_ORDER,
                   identity: Sequence[str] = ("fetch_id", "seq"),
                   time_key: str | None = "bar_time", earliest: bool = False,
                   months: Sequence[date | None] | None = None) -> DataFrame:
    """Rows of ``batch`` that insert-ignore would store, given the stored table.

    With ``earliest``, a row that arrived before the stored one of its key is
    stored too; readers then take the first arrival per key, whatever the order
    in which batches were loaded.  ``months`` are those of the batch, if known.
    """
    keys = list(keys)
    keyed = batch.filter(key_not_null(keys))
    unkeyed = batch.filter(~key_not_null(keys))
    firsts = first_arrival(keyed, keys, arrival)
    if stored is not None:
        if time_key is not None and PART_COL in stored.columns:
            stored = in_months(stored, months) if months is not None else in_months_of(stored, batch, time_key)
        known = stored.filter(key_not_null(keys)).select(
            *[F.col(k).alias(f"_{k}") for k in keys], F.struct(*arrival).alias("_arrival") if earliest
            else F.lit(None).alias("_arrival"))
        same = F.lit(True)
        for k in keys:
            same = same & (F.col(k) == F.col(f"_{k}"))
        if earliest:
            same = same & (F.col("_arrival") <= F.struct(*arrival))
        firsts = firsts.join(known, same, "left_anti")
        if identity:
            seen = stored.filter(~key_not_null(keys)).select(*identity)
            unkeyed = unkeyed.join(seen, list(identity), "left_anti")
    return firsts.unionByName(unkeyed)


def insert_ignore(batch: DataFrame, path: str, keys: Sequence[str],
                  arrival: Sequence[str] = ARRIVAL_ORDER, time_key: str | None = "bar_time",
                  identity: Sequence[str] = ("fetch_id", "seq"), load_id: str | None = None,
                  earliest: bool = False, counts: dict[str, int] | None = None) -> str:
    """Appends the rows of ``batch`` whose key is new to the table at ``path``.

    Returns the load id stamped on the inserted rows.  ``counts``, if given, gets the
    numbers of rows ``received``, ``inserted`` and ``skipped``: inserted rows are
    counted as they are written, received ones along with the months of the batch.
    """
    spark = batch.sparkSession
    load_id = load_id or uuid.uuid4().hex
    stored = read_if_exists(spark, path)
    by_month = month_counts(batch, time_key) if time_key else None
    new = rows_to_insert(batch, stored, keys, arrival, identity, time_key, earliest, by_month)
    new = new.withColumn("load_id", F.lit(load_id))
    writer_df = new
    partition_by = []
    if time_key is not None:
        writer_df = new.withColumn(PART_COL, month_of(time_key))
        partition_by = [PART_COL]
        # rows without a time share one partition folder, not one task
        timeless = F.when(F.col(PART_COL).isNull(), F.pmod(F.xxhash64(*batch.columns), F.lit(256)))
        # A month's keys share a few files: with each key placed on its own, every task
        # would write a file for every month.
        groups = max(8, -(-max(by_month.values(), default=0) // ROWS_PER_FILE))
        writer_df = writer_df.repartition(PART_COL, F.pmod(F.xxhash64(keys[0]), F.lit(groups)), timeless)
    written = Observation()
    writer_df = writer_df.observe(written, F.count(F.lit(1)).alias("rows"))
    writer_df.write.mode("append").partitionBy(*partition_by).parquet(path)
    if counts is not None:
        received = batch.count() if by_month is None else sum(by_month.values())
        inserted = written.get["rows"]
        counts.update(received=received, inserted=inserted, skipped=received - inserted)
    return load_id


def new_only(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key matches no stored key; a NULL in the key never matches.

    Batch rows are not deduplicated against each other.  Of a stored bar table
    (partitioned by month), only the months of the batch are read.
    """
    if PART_COL in stored.columns:
        stored = in_months_of(stored, batch)
    return batch.join(stored.select(*keys), list(keys), "left_anti")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append: creates the dataset on first write, never deduplicates."""
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


# Stored table schemas.  Prices, volume and values are double, dates of the
# bar tables are wall times, other columns are text; every table has created_at.
def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields]
                        + [T.StructField("created_at", T.TimestampType())])


S, D, NTZ = T.StringType(), T.DoubleType(), T.TimestampNTZType()
_STATEMENT = [("symbol", S), ("date", S), ("metric", S), ("value", D)]
STORED_SCHEMAS: dict[str, T.StructType] = {
    "stock_daily_prices": _schema([("date", NTZ), ("symbol", S), ("open", D), ("high", D),
                                   ("low", D), ("close", D), ("volume", D), ("source", S)]),
    "intraday_data": _schema([("datetime", NTZ), ("symbol", S), ("interval", S), ("open", D),
                              ("high", D), ("low", D), ("close", D), ("volume", D),
                              ("source", S)]),
    "fundamental_info": _schema([("symbol", S), ("key", S), ("value", S)]),
    "fundamental_financials": _schema(_STATEMENT),
    "fundamental_balance": _schema(_STATEMENT),
    "fundamental_cashflow": _schema(_STATEMENT),
    "macroeconomic_data": _schema([("date", S), ("indicator", S), ("name", S), ("value", D)]),
    "news_sentiment": _schema([("date", S), ("symbol", S), ("title", S), ("sentiment", D),
                               ("source", S)]),
    "sector_performance": _schema([("date", S), ("sector", S), ("etf", S),
                                   ("performance_1mo", D), ("performance_3mo", D),
                                   ("last_price", D)]),
}
STORED_KEYS = {
    "stock_daily_prices": ("date", "symbol"),
    "intraday_data": ("datetime", "symbol", "interval"),
}


def create_tables(spark: SparkSession, database: str, location: str, drop: bool = False,
                  only: Sequence[str] | None = None) -> DataFrame:
    """Creates the stored tables in ``database`` (at ``location``).

    Existing tables are kept unless ``drop`` is true, so a second run changes
    nothing.  Returns one row per (table_name, column_name) with its type.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = list(only) if only else list(STORED_SCHEMAS)
    for name in names:
        schema = STORED_SCHEMAS[name]
        if drop:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet")
    rows = []
    for name in names:
        for f in spark.table(f"`{database}`.`{name}`").schema.fields:
            rows.append((name, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string")
