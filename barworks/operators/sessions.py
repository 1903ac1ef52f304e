"""Trading-session gate for intraday bars.

A bar stays when a session exists on its UTC date and its stamp lies within
[open, close], both ends inclusive.  The sessions table has one row per
trading day, so it is bounded by the calendar (about 252 rows a year); after
a row-count check it is broadcast and the bars are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import utc_wall_time
from barworks.operators.dims import broadcast_if_small


def within_sessions(bars: DataFrame, sessions: DataFrame, time_col: str = "bar_time",
                    how: str = "left_semi") -> DataFrame:
    """Bars whose ``time_col`` (a UTC wall time) falls inside a session.

    ``how='left_semi'`` filters (duplicates stay duplicated); ``'left'`` keeps
    every bar and adds the session columns.
    """
    s = sessions.select(
        F.col("session_date").alias("_session_date"),
        utc_wall_time("open_utc").alias("_open"),
        utc_wall_time("close_utc").alias("_close"))
    t = F.col(time_col)
    cond = (F.to_date(t) == F.col("_session_date")) & (t >= F.col("_open")) & (t <= F.col("_close"))
    return bars.join(broadcast_if_small(s), cond, how)
