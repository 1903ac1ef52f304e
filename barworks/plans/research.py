"""Daily bars joined with what was known on their day.

Each kind of news (macro vintages, earnings, headlines) is first reduced to one
row per calendar day, so the running windows that carry it forward stay as short
as the calendar, however many observations, documents or pages there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barworks.functions.columns import utc_date
from barworks.operators.asof import with_closes_around
from barworks.operators.dedup import daily_closes, series_bars
from barworks.operators.dims import broadcast_if_small
from barworks.plans.exports import headline_sentiment
from barworks.session import staged
from barworks.sources.fundamentals import melt_statements
from barworks.sources.landed import read_table
from barworks.sources.news import headline_counts

MACRO_SERIES = ("OUTQ", "JOBR", "PRIX", "PRATE", "CURVE", "FXEU", "VOLX", "EQIX")
NEWS_DAYS = 7


def macro_as_known(observations: DataFrame, days: DataFrame) -> DataFrame:
    """Per ``date`` of ``days``, the latest value of each macro series published by then."""
    found = F.struct("obs_date", "vintage_date", "value")
    published = (observations.where("value is not null and not isnan(value)")
                 .groupBy(F.col("vintage_date").alias("date"))
                 .agg(*[F.max(F.when(F.col("series_id") == s, found)).alias(s) for s in MACRO_SERIES]))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return published.join(days, "date", "full").select(
        "date", *[F.max(s).over(so_far)["value"].alias(s.lower()) for s in MACRO_SERIES])


def company_as_known(documents: DataFrame, pages: DataFrame, days: DataFrame) -> DataFrame:
    """Per (symbol, date) of ``days``, the latest diluted earnings per share fetched
    by then and the number of headlines of the last seven days."""
    earnings = (melt_statements(documents, ["fetched_at"])
                .where("kind = 'financials' and metric = 'Diluted EPS' and value is not null and date is not null")
                .select("symbol", F.greatest("date", utc_date("fetched_at")).alias("date"),
                        F.struct("date", "fetched_at", "doc_id", "value").alias("eps")))
    news = headline_counts(pages).select("symbol", "date", F.size("titles").alias("headlines"))
    events = (days.unionByName(earnings, allowMissingColumns=True).unionByName(news, allowMissingColumns=True)
              .groupBy("symbol", "date").agg(F.max("eps").alias("eps"), F.sum("headlines").alias("headlines")))
    by_day = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    return events.select(
        "symbol", "date",
        F.max("eps").over(by_day.rangeBetween(Window.unboundedPreceding, 0))["value"].alias("diluted_eps"),
        F.coalesce(F.sum("headlines").over(by_day.rangeBetween(1 - NEWS_DAYS, 0)), F.lit(0).cast("long"))
        .alias("headlines_7d"))


def panel(bars: DataFrame, observations: DataFrame, documents: DataFrame, pages: DataFrame) -> DataFrame:
    """``bars`` (symbol, bar_time, close) with the macro, earnings and news columns of their day."""
    dated = bars.withColumn("date", F.to_date("bar_time"))
    macro = macro_as_known(observations, dated.select("date").distinct())
    company = company_as_known(documents, pages, dated.select("symbol", "date").distinct())
    return (dated.join(broadcast_if_small(macro), "date", "left").join(company, ["symbol", "date"], "left")
            .select("symbol", "bar_time", "close", *[s.lower() for s in MACRO_SERIES], "diluted_eps", "headlines_7d"))


def research_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every daily bar with the macro values, earnings and news volume known that day."""
    bars = series_bars(read_table(spark, root, "bar_feed"), intervals=["1day"])
    return panel(staged(bars.select("symbol", "bar_time", "close"), "daily_closes"),
                 read_table(spark, root, "macro_observations"), read_table(spark, root, "fundamental_responses"),
                 read_table(spark, root, "news_pages"))


def reactions(headlines: DataFrame, closes: DataFrame) -> DataFrame:
    """Per symbol and day with headlines: how many were good and bad, and how the close
    moved from the last day before to the first day after."""
    events = headlines.groupBy("symbol", "date").agg(
        F.count("*").alias("headlines"), F.count_if(F.col("sentiment") > 0).alias("good"),
        F.count_if(F.col("sentiment") < 0).alias("bad"))
    return with_closes_around(events, closes).select(
        "symbol", "date", "headlines", "good", "bad", "close_before", "close_after",
        (F.try_divide("close_after", "close_before") - 1).alias("reaction"))


def news_reactions(spark: SparkSession, root: str) -> DataFrame:
    """How each symbol's price moved around the days with news about it."""
    return reactions(headline_sentiment(spark, root), daily_closes(read_table(spark, root, "bar_feed")))
