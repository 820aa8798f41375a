"""Tickers compared in groups: sectors over time, watchlists over a date range."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.returns import daily_return


def sector_index(bars: DataFrame, sectors: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """Daily index per sector: 100 times the compounded mean return of its tickers.

    Returns look back over a ticker's whole series; those dated from ``start`` on
    count.  Tickers without a sector form one of their own.  The returns are
    averaged per day before a sector's days, bounded by the calendar, come together.
    """
    returns = bars.select("ticker", "trade_date", daily_return().alias("r")).where(
        F.col("r").isNotNull() & (F.col("trade_date") >= F.lit(start).cast("date")))
    days = returns.join(sectors, "ticker", "left").groupBy("sector", "trade_date").agg(
        F.count("r").alias("tickers"), F.avg("r").alias("mean_return"))
    so_far = Window.partitionBy("sector").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("index_level", 100 * F.product(1 + F.col("mean_return")).over(so_far))


def watchlist_performance(members: DataFrame, bars: DataFrame) -> DataFrame:
    """Gains of the members (symbol, slug) of each watchlist over ``bars``.

    A member needs two bars to have a gain; among equal gains the smaller ticker
    is the best."""
    gains = bars.groupBy(F.col("ticker").alias("symbol")).agg(
        F.min_by("close", "trade_date").alias("first"), F.max_by("close", "trade_date").alias("last"), F.count("*").alias("n")
    ).where("n > 1").select("symbol", (F.col("last") / F.col("first") - 1).alias("gain"))
    lists = members.where("slug is not null").distinct().join(gains, "symbol", "left").groupBy(F.col("slug").alias("watch_type")).agg(
        F.count("*").alias("symbols"), F.count("gain").alias("traded"), (F.avg("gain") * 100).alias("mean_gain_pct"),
        F.min(F.when(F.col("gain").isNotNull(), F.struct((-F.col("gain")).alias("loss"), "symbol"))).alias("best"))
    return lists.select("watch_type", "symbols", "traded", "mean_gain_pct", F.col("best.symbol").alias("best_ticker"),
                        (F.col("best.loss") * -100).alias("best_gain_pct"))
