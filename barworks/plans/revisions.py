"""Correcting stored bars that later fetches revised, such as a partial last bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.functions.columns import ARRIVAL_ORDER, PRICE_FIELDS
from barworks.operators.store import (PART_COL, append_rows, in_months_of, key_not_null, read_if_exists,
                                      write_months)
from barworks.plans.loads import BAR_KEY, PRICE_TABLES, load_bars
from barworks.session import run_folder, staged
from barworks.sources.landed import read_table

LOG_COLUMNS = [*BAR_KEY, "field", "stored", "revised"]


def latest_values(feed: DataFrame) -> DataFrame:
    """Per bar, the last known value of each price field with its arrival."""
    def latest(name: str):
        known = F.col(name).isNotNull() & ~F.isnan(name)
        return F.max(F.when(known, F.struct(*ARRIVAL_ORDER, F.col(name).alias("value")))).alias(f"_{name}")

    return feed.filter(key_not_null(BAR_KEY)).groupBy(*BAR_KEY).agg(*[latest(c) for c in PRICE_FIELDS])


def revisions(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per stored bar and field whose last known value in ``feed`` is
    another one, with the landed row (fetch_id, seq) that holds it."""
    def change(name: str):
        new = F.col(f"_{name}")
        return F.when(new.isNotNull() & ~new["value"].eqNullSafe(F.col(name)), F.struct(
            F.lit(name).alias("field"), F.col(name).alias("stored"), new["value"].alias("revised"),
            new["fetch_id"].alias("fetch_id"), new["seq"].alias("seq")))

    changes = F.array_compact(F.array(*[change(c) for c in PRICE_FIELDS]))
    return (stored.select(*BAR_KEY, *PRICE_FIELDS).join(latest_values(feed), BAR_KEY)
            .select(*BAR_KEY, F.inline(changes)))


def repair_bars(feed: DataFrame, store: str) -> None:
    """Brings the price tables under ``store`` up to the last known values of
    ``feed`` and appends every change to ``<store>/bar_revisions``.

    Only months with a change are rewritten.  The log is written first and knows
    the landed row of each change, so a repeated run logs nothing twice."""
    spark = feed.sparkSession
    log_path = f"{store}/bar_revisions"
    for table in PRICE_TABLES:
        stored = read_if_exists(spark, f"{store}/{table}")
        if stored is None:
            continue
        changes = staged(revisions(in_months_of(stored, feed), feed), "revisions")
        logged = read_if_exists(spark, log_path)
        new = changes if logged is None else changes.join(
            logged, [*BAR_KEY, "field", "fetch_id", "seq"], "left_anti")
        append_rows(new.select(*LOG_COLUMNS, "fetch_id", "seq"), log_path)
        if changes.isEmpty():
            continue
        # at most one entry per price field
        values = changes.groupBy(*BAR_KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("field", "revised"))).alias("_new"))
        repaired = in_months_of(stored, changes).join(values, BAR_KEY, "left").withColumns(
            {c: F.coalesce(F.element_at("_new", F.lit(c)), F.col(c)) for c in PRICE_FIELDS})
        write_months(staged(repaired.select(*stored.columns), "repaired"), f"{store}/{table}", BAR_KEY[0])


def repair_revised_bars(spark: SparkSession, root: str) -> DataFrame:
    """Loads the feed, first arrivals winning, then corrects the stored bars; returns the log."""
    store = run_folder(spark, "repair")
    feed = read_table(spark, root, "bar_feed")
    load_bars(feed, store)
    repair_bars(feed, store)
    return spark.read.parquet(f"{store}/bar_revisions").select(*LOG_COLUMNS)


def _field_sql(name: str) -> str:
    value = f"CASE WHEN CAST({name} AS VARCHAR) NOT IN ('nan', '-nan') THEN {name} END"
    return f"""
SELECT symbol, interval, bar_time, '{name}' AS field,
  first({value} ORDER BY fetched_at, fetch_id, seq) AS stored,
  last({value} ORDER BY fetched_at, fetch_id, seq) FILTER (WHERE {value} IS NOT NULL) AS revised
FROM bar_feed WHERE symbol IS NOT NULL AND interval IS NOT NULL AND bar_time IS NOT NULL
GROUP BY symbol, interval, bar_time"""


REPAIR_REVISED_BARS_SQL = f"""
SELECT * FROM ({' UNION ALL '.join(_field_sql(c) for c in PRICE_FIELDS)})
WHERE revised IS NOT NULL AND stored IS DISTINCT FROM revised
"""
