"""Per-ticker and per-period statistics over bar series.

Extremes with their dates are grouped ``max``/``min`` over structs
``(value, -day, date)``: the struct order puts the earliest date first on
ties, and the aggregate is partial-then-final, so no group is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.bars import series_window
from barlake.operators.ranking import top_k

def _epoch() -> F.Column:
    return F.lit("1970-01-01").cast("date")


def _day(c: str = "trade_date") -> F.Column:
    return F.datediff(F.col(c), _epoch())


def highest_first(value: str, date: str = "trade_date") -> F.Column:
    """Struct whose max is the largest value, earliest date on ties."""
    return F.max(F.struct(F.col(value).alias("v"), (-_day(date)).alias("k"), F.col(date).alias("d")))


def lowest_first(value: str, date: str = "trade_date") -> F.Column:
    """Struct whose min is the smallest value, earliest date on ties."""
    return F.min(F.struct(F.col(value).alias("v"), _day(date).alias("k"), F.col(date).alias("d")))


def min_max_with_dates(bars: DataFrame) -> DataFrame:
    g = bars.groupBy("ticker").agg(highest_first("close").alias("hi"), lowest_first("close").alias("lo"))
    return g.select(
        "ticker",
        F.col("hi.v").alias("max_close"), F.col("hi.d").alias("max_date"),
        F.col("lo.v").alias("min_close"), F.col("lo.d").alias("min_date"),
    )


def monthly_extremes(bars: DataFrame) -> DataFrame:
    """Highest and lowest close of each month per ticker, earliest on ties."""
    g = bars.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        highest_first("close").alias("hi"), lowest_first("close").alias("lo")
    )
    rows = F.explode(F.array(
        F.struct(F.lit("High").alias("extreme"), F.col("hi.d").alias("trade_date"), F.col("hi.v").alias("close")),
        F.struct(F.lit("Low").alias("extreme"), F.col("lo.d").alias("trade_date"), F.col("lo.v").alias("close")),
    ))
    return g.select("ticker", "month", rows.alias("x")).select("ticker", "month", "x.*")


def overall_mean(df: DataFrame, column: str) -> float | None:
    """A global mean, returned to the driver as one number."""
    return df.agg(F.avg(column)).first()[0]


def normalize_by_mean(bars: DataFrame) -> DataFrame:
    """close - ticker mean + overall mean, so tickers share one level."""
    from pyspark.sql import Window

    overall = overall_mean(bars, "close")
    ticker_mean = F.avg("close").over(Window.partitionBy("ticker"))
    return bars.select(
        "ticker", "trade_date", "close",
        (F.col("close") - ticker_mean + F.lit(overall).cast("double")).alias("normalized_close"),
    )


def price_statistics(bars: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Mean close, sample std of percent returns and the extremes with dates."""
    if start:
        bars = bars.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    if end:
        bars = bars.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    prev = F.lag("close").over(series_window())
    r = bars.select("ticker", "trade_date", "close", ((F.col("close") / prev - 1.0) * 100.0).alias("r_pct"))
    g = r.groupBy("ticker").agg(
        F.count("*").alias("bars"),
        F.avg("close").alias("mean_close"),
        F.stddev_samp("r_pct").alias("return_std_pct"),
        highest_first("close").alias("hi"),
        lowest_first("close").alias("lo"),
    )
    return g.select(
        "ticker", "bars", "mean_close", "return_std_pct",
        F.col("hi.v").alias("max_close"), F.col("hi.d").alias("max_date"),
        F.col("lo.v").alias("min_close"), F.col("lo.d").alias("min_date"),
    )


def ticker_performance(bars: DataFrame, k: int = 15) -> DataFrame:
    g = bars.groupBy("ticker").agg(
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.avg("close").alias("mean_close"),
        F.countDistinct("trade_date").alias("days_traded"),
    )
    return top_k(g, [F.desc("mean_close"), F.asc("ticker")], k)
