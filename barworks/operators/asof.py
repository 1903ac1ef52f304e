"""Closes as they stood around a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_closes_around(events: DataFrame, closes: DataFrame) -> DataFrame:
    """Adds to ``events`` (symbol, date, ...) the symbol's last close before its date
    (``close_before``), up to it (``close_on``) and the first one after it (``close_after``).

    ``closes`` holds one (symbol, date, close) per symbol and day; null closes are
    passed over.  Both sides go through one window per symbol, a few rows for
    each trading day, so no row is paired with a range of others.
    """
    rows = events.withColumn("_event", F.lit(True)).unionByName(
        closes.where("close is not null").select("symbol", "date", F.col("close").alias("_close")), allowMissingColumns=True)
    day = F.unix_date("date")
    rising, falling = (Window.partitionBy("symbol").orderBy(o) for o in (day, -day))
    past, today = Window.unboundedPreceding, Window.currentRow
    near = F.last("_close", ignorenulls=True)
    return rows.withColumns({
        "close_on": near.over(rising.rangeBetween(past, today)), "close_before": near.over(rising.rangeBetween(past, -1)),
        "close_after": near.over(falling.rangeBetween(past, -1))}).where("_event").drop("_event", "_close")
