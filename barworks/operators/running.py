"""Running totals over ordered rows, however many rows one key has."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barworks.session import staged


def running_totals(rows: DataFrame, keys: Sequence[str], order: Sequence[str],
                   totals: Mapping[str, Column]) -> DataFrame:
    """Adds, for each name in ``totals``, the sum of its expression over the earlier
    rows with the same ``keys`` (0 for the first one).

    Rows are sorted into ranges, which cut a long key into several tasks, and
    stored so that their ranges stay the same; totals within a range are then
    raised by those of the ranges before it.  Keys must not be null, and
    ``order`` must be unique within them.
    """
    keys = list(keys)
    placed = staged(rows.withColumns({f"_{name}": value for name, value in totals.items()})
                    .repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ordered")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*keys, "_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals]).select(
        *keys, "_range", *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}")
                           for name in totals])
    within = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.join(before, [*keys, "_range"]).select(*rows.columns, *[
        (F.col(f"_before_{name}") + F.coalesce(F.sum(f"_{name}").over(within), F.lit(0))).alias(name)
        for name in totals])
