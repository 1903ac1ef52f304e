"""CSV files: bar exports per symbol, dated snapshots, and reading bar CSVs.

Writes are partitioned Spark writes, so every executor writes its own part
files and nothing passes through the driver.  Per-symbol exports use dynamic
partition overwrite: rewriting some symbols replaces only their folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.operators.store import spread_by

# Columns of a bar CSV, in file order; the first header of such files may be empty.
BAR_CSV_SCHEMA = ("date timestamp_ntz, open double, high double, low double, close double, "
                  "volume double, symbol string")
EXPORT_SCHEMA = ("date timestamp_ntz, open double, high double, low double, close double, "
                 "volume double, source string, symbol string")


# Text is written as it is: outer white space stays, and empty text is quoted.
CSV_TEXT = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
            "emptyValue": '""', "escape": '"'}
_EMPTY = "\ue000"


def read_text_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Reads CSV written with ``CSV_TEXT``: quoted empty text stays apart from NULL."""
    df = spark.read.schema(schema).options(**CSV_TEXT | {"emptyValue": _EMPTY, "multiLine": True}).csv(path)
    return df.withColumns({name: F.when(F.col(name) == _EMPTY, F.lit("")).otherwise(F.col(name))
                           for name, kind in df.dtypes if kind == "string"})


def scan_bars_csv(spark: SparkSession, path: str, schema: str = BAR_CSV_SCHEMA) -> DataFrame:
    """Reads a header CSV of bars with a fixed schema (columns by position, so
    an unnamed date column is fine).  A missing path raises an error."""
    return spark.read.schema(schema).option("header", True).option("enforceSchema", True) \
        .option("mode", "PERMISSIVE").csv(path)


def export_by_symbol(bars: DataFrame, path: str) -> None:
    """Writes ``date, open, high, low, close, volume, source`` as header CSV under
    one ``symbol=`` folder per symbol, replacing only the symbols present.

    A symbol's bars go to one file, unless they are too many for one task: with many
    symbols, the number of files takes longer than the rows."""
    (spread_by(bars.select("date", "open", "high", "low", "close", "volume", "source", "symbol"),
               ["symbol"])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_TEXT).partitionBy("symbol").csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return read_text_csv(spark, path, EXPORT_SCHEMA).select(
        "symbol", "date", "open", "high", "low", "close", "volume", "source")


# Quoted text may hold line breaks, so a CSV file is read by one task, whatever its size.
SNAPSHOT_FILE_ROWS = 1_000_000


def append_snapshot(rows: DataFrame, root: str, table: str, snapshot_date: str) -> str:
    """Appends rows as header CSV under ``<root>/<table>/snapshot_date=<date>``.

    Snapshots with other dates are never touched, and rows of different
    symbols share the dated partition instead of overwriting each other.
    Long files are cut at ``SNAPSHOT_FILE_ROWS`` rows.
    """
    path = f"{root}/{table}"
    (rows.withColumn("snapshot_date", F.lit(snapshot_date).cast("date"))
     .write.mode("append").option("maxRecordsPerFile", SNAPSHOT_FILE_ROWS)
     .options(**CSV_TEXT).partitionBy("snapshot_date").csv(path))
    return path


def read_snapshot(spark: SparkSession, path: str, schema: str, snapshot_date: str) -> DataFrame:
    df = read_text_csv(spark, path, schema + ", snapshot_date date")
    return df.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
