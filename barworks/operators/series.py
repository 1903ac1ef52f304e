"""Skew-safe series windows.

Indicators are row-framed windows over each series (``symbol, interval``
ordered by ``bar_time``).  A plain ``Window.partitionBy(series)`` puts a whole
series in one task, so one hot series (an index fund's one-minute bars, say)
would serialise the job.  ``layout_series`` instead numbers every bar within
its series and cuts the series into blocks of ``block_rows`` rows:

1. the position ``_g`` of a bar is computed without a whole-series window:
   row numbers within (series, day), plus the running count of earlier
   days, taken from a per-day count table.  Bar times are unique within a
   series, so a (series, day) group is bounded by the bar interval (at most
   1,440 one-minute bars), however much of the data one series holds;
2. each bar goes to block ``_g div block_rows`` (role *main*); the last
   ``lookback`` bars of a block are also copied into the next block (role
   *pre*) and the first ``lookahead`` bars into the previous one (role *post*),
   so every row-framed window of up to ``lookback + 1`` rows and every
   ``lead`` of up to ``lookahead`` rows sees exactly the rows it would see in
   the unsplit series;
3. running totals (VWAP sums, last known close, first close) are
   computed within the block and offset by a *carry*: the aggregate of all
   earlier blocks, from a small per-block table.

Each task then holds at most ``block_rows + lookback + lookahead`` rows of a
series, whatever the series' length.  When no series is longer than one block,
which one count per series tells, the numbering and its joins are left out and
plain windows over the series do the same.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16
DEFAULT_LOOKBACK = 199  # enough history for a 200-row frame
SERIES_KEYS = ("symbol", "interval")
PRE, MAIN, POST = 0, 1, 2


def layout_series(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = "bar_time",
                  block_rows: int = DEFAULT_BLOCK_ROWS, lookback: int = DEFAULT_LOOKBACK,
                  lookahead: int = 1, start: DataFrame | None = None) -> DataFrame:
    """Adds ``_g`` (0-based position in the series), ``_blk`` and ``_role``.

    ``order`` must be unique within a series and key columns non-null.
    ``start`` (keys, ``_g0``, ...) gives series that continue earlier rows not
    in ``bars``: their positions start at ``_g0`` and its other columns are
    carried along.
    """
    if block_rows <= max(lookback, lookahead):
        raise ValueError("block_rows must exceed the look-back and look-ahead")
    keys = list(keys)
    b = bars.withColumn("_tb", F.to_date(F.col(order)))
    b = b.withColumn("_li", F.row_number().over(
        Window.partitionBy(*keys, "_tb").orderBy(order)) - 1)
    before = Window.partitionBy(*keys).orderBy("_tb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (b.groupBy(*keys, "_tb").agg(F.count(F.lit(1)).alias("_n"))
               .select(*keys, "_tb", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")))
    b = b.join(offsets, [*keys, "_tb"])
    if start is not None:
        b = b.join(start, keys, "left").withColumn(
            "_off", F.col("_off") + F.coalesce(F.col("_g0"), F.lit(0)))
    b = (b.withColumn("_g", (F.col("_off") + F.col("_li")).cast("long"))
         .drop("_tb", "_li", "_off"))

    g = F.col("_g")
    blk = (g / F.lit(block_rows)).cast("long")
    pos = g % F.lit(block_rows)
    copies = [F.struct(blk.alias("_blk"), F.lit(MAIN).alias("_role"))]
    if lookback:
        copies.append(F.when(pos >= block_rows - lookback,
                             F.struct((blk + 1).alias("_blk"), F.lit(PRE).alias("_role"))))
    if lookahead:
        copies.append(F.when((pos < lookahead) & (blk > 0),
                             F.struct((blk - 1).alias("_blk"), F.lit(POST).alias("_role"))))
    return b.select("*", F.inline(F.filter(F.array(*copies), lambda x: x.isNotNull())))


def fits_one_block(bars: DataFrame, keys: Sequence[str], block_rows: int) -> bool:
    """Whether no series has more than ``block_rows`` rows (runs a count per series)."""
    longest = bars.groupBy(*keys).count().agg(F.max("count")).first()[0]
    return longest is None or longest <= block_rows


def block_window(keys: Sequence[str] = SERIES_KEYS):
    return Window.partitionBy(*keys, "_blk").orderBy("_g")


def is_main() -> Column:
    return F.col("_role") == MAIN


def with_carry(laid: DataFrame, keys: Sequence[str],
               carries: dict[str, tuple[Column, Callable[[Column], Column]]]) -> DataFrame:
    """Joins, for each block, aggregates over the main rows of all earlier blocks.

    ``carries`` maps an output name to (per-block aggregate over main rows,
    function combining those block values over earlier blocks as a window
    aggregate).  The per-block table has one row per block, so it is small.
    """
    keys = list(keys)
    per_block = (laid.filter(is_main()).groupBy(*keys, "_blk")
                 .agg(*[agg.alias(f"_b_{name}") for name, (agg, _) in carries.items()]))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, "_blk", *[
        combine(F.col(f"_b_{name}")).over(earlier).alias(name)
        for name, (_, combine) in carries.items()])
    return laid.join(carry, [*keys, "_blk"], "left")


def roll_mean(x: Column, n: int, w, g: Column) -> Column:
    """Mean of ``x`` over this row and the ``n - 1`` before it; NULL until the
    series has ``n`` rows or when any value in the frame is NULL."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when((g >= n - 1) & (F.count(x).over(frame) == n), F.avg(x).over(frame))


ALL_INDICATORS = (
    "sma_50", "sma_200", "sma_ratio_50", "sma_ratio_200", "change", "gain", "loss", "rsi",
    "true_range", "atr", "vwap", "pct_change", "growth_index", "rsi_proxy", "future_return",
    "row_number", "drawdown",
)


CONTINUABLE = frozenset({"sma_50", "sma_200", "sma_ratio_50", "sma_ratio_200", "change", "gain",
                         "loss", "rsi", "true_range", "atr", "vwap", "future_return",
                         "row_number"})


def indicators(bars: DataFrame, wanted: Sequence[str], keys: Sequence[str] = SERIES_KEYS,
               order: str = "bar_time", block_rows: int = DEFAULT_BLOCK_ROWS,
               rsi_rows: int = 14, atr_rows: int = 14, atr_default: float = 0.01,
               start: DataFrame | None = None) -> DataFrame:
    """Bars plus the requested indicator columns, one row per input bar.

    ``bars`` holds one row per (keys, order) with ``open, high, low, close,
    volume`` (NULL for missing values).  Indicator definitions:

    * ``sma_50``/``sma_200``: mean close of the last 50/200 rows, price units.
    * ``sma_ratio_50``/``sma_ratio_200``: the same mean divided by the close.
    * ``change``, ``gain``, ``loss``: one-row close change split in two; a
      missing change counts as 0 in both.
    * ``rsi``: ``100 G / (G + L)`` from simple 14-row means of gain and loss,
      50 during warm-up or when both are 0.
    * ``true_range``: largest of high-low and the gaps to the previous close.
    * ``atr``: 14-row mean true range over close, 0.01 when not defined.
    * ``vwap``: running sum of typical price x volume over running volume;
      it never resets.
    * ``pct_change``: change of the last known close (gaps carried forward).
    * ``growth_index``: running product of ``1 + pct_change``.
    * ``rsi_proxy``: ``100 - 100 / (1 + growth_index)``.
    * ``future_return``: next row's close over this close, minus one.
    * ``row_number``: 1-based position in the series.
    * ``drawdown``: close over the highest close so far, minus one (0 at a
      new high, NULL for a missing close or a zero peak).

    ``start`` continues series whose earlier rows are not in ``bars``: one row
    per such series with the keys, ``_g0`` (how many rows came before) and
    ``_b_pv3``, ``_b_vol`` (their sums of typical price x 3 x volume and of
    volume).  Rows of ``bars`` must then include at least the look-back of
    any row whose values are used; only the indicators in ``CONTINUABLE``
    can be continued this way.
    """
    wanted = list(dict.fromkeys(wanted))
    unknown = set(wanted) - set(ALL_INDICATORS)
    if unknown:
        raise ValueError(f"unknown indicators: {sorted(unknown)}")
    keys = list(keys)
    need = set(wanted)
    if need & {"growth_index", "rsi_proxy"}:
        need |= {"pct_change", "growth_index"}
    if need & {"rsi"}:
        need |= {"gain", "loss"}
    if need & {"gain", "loss"}:
        need |= {"change"}
    if need & {"atr"}:
        need |= {"true_range"}
    lookback = 199 if need & {"sma_200", "sma_ratio_200"} else 49 if need & {
        "sma_50", "sma_ratio_50"} else max(rsi_rows, atr_rows)
    lookahead = 1 if "future_return" in need else 0
    if start is not None and not need <= CONTINUABLE:
        raise ValueError(f"cannot continue {sorted(need - CONTINUABLE)} from a start row")

    carries: dict[str, tuple[Column, Callable[[Column], Column]]] = {}
    if "vwap" in need:
        pv3 = (F.col("high") + F.col("low") + F.col("close")) * F.col("volume")
        carries["_c_pv3"] = (F.sum(pv3), F.sum)
        carries["_c_vol"] = (F.sum("volume"), F.sum)
    if "drawdown" in need:
        carries["_c_peak"] = (F.max("close"), F.max)
    if "pct_change" in need:
        carries["_c_close"] = (F.max_by("close", F.when(F.col("close").isNotNull(), F.col("_g"))),
                               lambda c: F.last(c, ignorenulls=True))
    nonzero = F.col("close") != 0
    if "growth_index" in need:
        at = F.when(nonzero, F.col("_g"))
        carries["_c_base"] = (F.min_by("close", at), lambda c: F.first(c, ignorenulls=True))
        carries["_c_base_at"] = (F.min(at), F.min)
        carries["_c_zero_at"] = (F.max(F.when(~nonzero, F.col("_g"))), F.max)
    if fits_one_block(bars, keys, block_rows):
        w = Window.partitionBy(*keys).orderBy(order)
        laid, before = bars, F.lit(0)
        if start is not None:
            laid, before = bars.join(start, keys, "left"), F.coalesce("_g0", F.lit(0))
        laid = laid.withColumns({
            "_g": (F.row_number().over(w) - 1 + before).cast("long"), "_role": F.lit(MAIN),
            **{name: F.lit(None).cast("long" if name.endswith("_at") else "double") for name in carries}})
    else:
        w = block_window(keys)
        laid = layout_series(bars, keys, order, block_rows, lookback, lookahead, start)
        if carries:
            laid = with_carry(laid, keys, carries)

    g = F.col("_g")
    close = F.col("close")
    cols: dict[str, Column] = {}
    prev_close = F.lag("close").over(w)
    means = [n for n in (50, 200) if {f"sma_{n}", f"sma_ratio_{n}"} & need]
    if means:
        # A sliding frame adds up all its rows for every row, so it only sums; how many closes
        # in a row are known comes from running values.
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        gap = F.coalesce(F.max(F.when(close.isNull(), g)).over(upto), F.min(g).over(upto) - 1)
        for n in means:
            cols[f"sma_{n}"] = F.when(g - gap >= n, F.sum(close).over(w.rowsBetween(-(n - 1), 0)) / n)
    if "change" in need:
        cols["change"] = close - prev_close
    if "true_range" in need:
        cols["true_range"] = F.greatest(F.col("high") - F.col("low"),
                                        F.abs(F.col("high") - prev_close),
                                        F.abs(F.col("low") - prev_close))
    if "vwap" in need:
        pv3 = (F.col("high") + F.col("low") + F.col("close")) * F.col("volume")
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        num = F.coalesce(F.sum(F.when(is_main(), pv3)).over(upto), F.lit(0.0)) \
            + F.coalesce(F.col("_c_pv3"), F.lit(0.0))
        den = F.coalesce(F.sum(F.when(is_main(), F.col("volume"))).over(upto), F.lit(0.0)) \
            + F.coalesce(F.col("_c_vol"), F.lit(0.0))
        if start is not None:
            num = num + F.coalesce(F.col("_b_pv3"), F.lit(0.0))
            den = den + F.coalesce(F.col("_b_vol"), F.lit(0.0))
        cols["vwap"] = F.when(pv3.isNotNull(), F.try_divide(num, den * 3))
    if "pct_change" in need:
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        before = w.rowsBetween(Window.unboundedPreceding, -1)
        known = F.coalesce(F.last("close", ignorenulls=True).over(upto), F.col("_c_close"))
        known_before = F.coalesce(F.last("close", ignorenulls=True).over(before), F.col("_c_close"))
        cols["pct_change"] = F.try_divide(known, known_before) - 1
    if "growth_index" in need:
        # The factors of the product telescope to close over first close, except
        # that a fall to zero is never made good.
        base = F.coalesce(F.col("_c_base"), F.first(F.when(nonzero, close), ignorenulls=True).over(upto))
        base_at = F.coalesce(F.col("_c_base_at"), F.min(F.when(nonzero, g)).over(upto))
        zero_at = F.greatest(F.col("_c_zero_at"), F.max(F.when(~nonzero, g)).over(upto))
        cols["growth_index"] = F.when(cols["pct_change"].isNotNull(), F.when(
            zero_at > base_at, F.lit(0.0)).otherwise(known / base))
    if "future_return" in need:
        cols["future_return"] = F.try_divide(F.lead("close").over(w), close) - 1
    if "row_number" in need:
        cols["row_number"] = (g + 1).cast("int")
    if "drawdown" in need:
        upto = w.rowsBetween(Window.unboundedPreceding, 0)
        peak = F.greatest(F.max(F.when(is_main(), close)).over(upto), F.col("_c_peak"))
        cols["drawdown"] = F.when(close.isNotNull(), F.try_divide(close, peak) - 1)
    laid = laid.withColumns(cols)

    second: dict[str, Column] = {}
    if "change" in need:
        ch = F.col("change")
        second["gain"] = F.when(ch > 0, ch).otherwise(F.lit(0.0))
        second["loss"] = F.when(ch < 0, -ch).otherwise(F.lit(0.0))
    if "sma_ratio_50" in need:
        second["sma_ratio_50"] = F.try_divide(F.col("sma_50"), close)
    if "sma_ratio_200" in need:
        second["sma_ratio_200"] = F.try_divide(F.col("sma_200"), close)
    if "atr" in need:
        second["atr"] = F.coalesce(
            F.try_divide(roll_mean(F.col("true_range"), atr_rows, w, g), close), F.lit(atr_default))
    if second:
        laid = laid.withColumns(second)
    if "rsi" in need:
        gm = roll_mean(F.col("gain"), rsi_rows, w, g)
        lm = roll_mean(F.col("loss"), rsi_rows, w, g)
        laid = laid.withColumn("rsi", F.coalesce(F.try_divide(gm * 100, gm + lm), F.lit(50.0)))
    if "rsi_proxy" in need:
        laid = laid.withColumn("rsi_proxy", 100 - F.try_divide(F.lit(100.0), F.col("growth_index") + 1))
    helper = [c for c in laid.columns if c.startswith("_")]
    extra = [c for c in ALL_INDICATORS if c not in wanted and c in laid.columns]
    return laid.filter(is_main()).drop(*helper, *extra)
