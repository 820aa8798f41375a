"""Return series and per-ticker growth summaries.

All functions take a deduplicated bar series (see ``operators.bars``) and
use row frames over ``Window.partitionBy('ticker').orderBy('trade_date')``:
one shuffle on ticker and one sort serve every column computed together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import series_window

def _running() -> Window:
    return series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def daily_return(close: str = "close") -> F.Column:
    """close / previous close - 1 (NULL on the first row of a series)."""
    prev = F.lag(close).over(series_window())
    return F.try_divide(F.col(close), prev) - F.lit(1.0)


def log2_returns(bars: DataFrame) -> DataFrame:
    """Base-2 log of each close and its change from the previous bar."""
    prev = F.lag("close").over(series_window())
    out = bars.select(
        "trade_date", "ticker", "open", "close",
        F.log2("close").alias("log_close"),
        (F.log2("close") - F.log2(prev)).alias("log_diff"),
        prev.alias("_prev"),
    )
    return out.filter(F.col("_prev").isNotNull()).drop("_prev")


def cumulative_return(bars: DataFrame) -> DataFrame:
    """Daily return and running compounded return, first bar dropped."""
    with_r = bars.select("ticker", "trade_date", "close", daily_return().alias("daily_return"))
    growth = F.product(F.lit(1.0) + F.col("daily_return")).over(_running())
    return with_r.select(
        "ticker", "trade_date", "close", "daily_return", (growth - F.lit(1.0)).alias("cumulative_return")
    ).filter(F.col("daily_return").isNotNull())


def return_since_start(bars: DataFrame) -> DataFrame:
    """Percent change of each close from the first close of its series."""
    first = F.first("close").over(_running())
    return bars.select(
        "ticker", "trade_date", "close",
        ((F.col("close") / first - F.lit(1.0)) * 100.0).alias("pct_since_start"),
    )


def investment_value_series(bars: DataFrame, start: str = "2020-01-01") -> DataFrame:
    """Value of one unit invested at ``start``: exp of the running sum of
    ln(1 + r), with the first kept bar worth 1."""
    kept = bars.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    with_r = kept.select("ticker", "trade_date", "close", daily_return().alias("daily_return"))
    value = F.exp(F.sum(F.log1p(F.coalesce(F.col("daily_return"), F.lit(0.0)))).over(_running()))
    return with_r.select("*", value.alias("investment_value"))


def investment_growth(bars: DataFrame, names: DataFrame | None = None, start: str = "2020-01-01") -> DataFrame:
    """Per ticker: final, lowest and highest value of one unit invested,
    annualised return and volatility, total return, range and drawdown."""
    kept = bars.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    r = kept.select("ticker", "trade_date", daily_return().alias("r"))
    value = F.coalesce(F.product(F.lit(1.0) + F.col("r")).over(_running()), F.lit(1.0))
    valued = r.select("*", value.alias("value"))
    peak = F.max("value").over(_running())
    valued = valued.select("*", (F.lit(1.0) - F.col("value") / peak).alias("dd"))
    g = valued.groupBy("ticker").agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.max_by("value", "trade_date").alias("final_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        (F.avg("r") * 252.0 * 100.0).alias("annualized_return_pct"),
        (F.stddev_samp("r") * math.sqrt(252.0) * 100.0).alias("annualized_volatility_pct"),
        (F.max("dd") * 100.0).alias("max_drawdown_pct"),
    )
    g = g.select(
        "ticker", "start_date", "end_date", "final_value", "min_value", "max_value",
        "annualized_return_pct", "annualized_volatility_pct",
        ((F.col("final_value") - 1.0) * 100.0).alias("total_return_pct"),
        ((F.col("max_value") / F.col("min_value") - 1.0) * 100.0).alias("range_pct"),
        "max_drawdown_pct",
    )
    if names is not None:
        g = g.join(names, "ticker", "left")
    else:
        g = g.withColumn("company_name", F.lit(None).cast("string"))
    return g.select(
        "ticker", "company_name", "start_date", "end_date", "final_value", "min_value", "max_value",
        "annualized_return_pct", "annualized_volatility_pct", "total_return_pct", "range_pct",
        "max_drawdown_pct",
    )


def round_numbers(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round every double column half-up, as the gold tables store them."""
    return df.select(*[
        F.round(F.col(f.name), digits).alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name)
        for f in df.schema.fields
    ])
