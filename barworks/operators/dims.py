"""Broadcasting dimension tables only when they are proven small.

A dimension (trading sessions, sector funds, series titles) is broadcast
after a bounded row count confirms it fits; a larger one is joined as it is,
so Spark plans a shuffle join instead of shipping it to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``dim`` hinted for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim
