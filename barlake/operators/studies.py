"""Studies over bar series: price moves around news, trades on RSI signals, and
how two loads of the same history differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import series_window

ARTICLE = ("ticker", "title", "url", "published_at")


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per article with a publication time: the first response with it."""
    first = F.min(F.struct("response_id", "article_idx")).alias("r")
    rows = articles.where("published_at is not null").groupBy(*ARTICLE).agg(first)
    return rows.select("r.response_id", "r.article_idx", *ARTICLE)


def news_reaction(articles: DataFrame, bars: DataFrame) -> DataFrame:
    """For each article the last bar before its day and the first from that day on.

    The days of a ticker's articles are put in order with its bars, before a bar
    of the same day, and look both ways.  Days and bars are bounded by the
    calendar; the articles, which are not, then join by ticker and day."""
    found = distinct_articles(articles).withColumn("day", F.to_date("published_at"))
    bar = F.when(F.col("close").isNotNull(), F.struct("trade_date", "close"))
    days = found.select("ticker", F.col("day").alias("trade_date")).distinct().withColumn("close", F.lit(None).cast("double"))
    order = Window.partitionBy("ticker").orderBy("trade_date", F.col("close").isNotNull())
    near = bars.where("close > 0").select("ticker", "trade_date", "close").unionByName(days).select(
        "ticker", F.col("trade_date").alias("day"), "close",
        F.last(bar, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.first(bar, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("after")).where("close is null")
    return found.join(near.drop("close"), ["ticker", "day"], "left").select(
        "response_id", "article_idx", "ticker", "title", "published_at",
        F.col("before.trade_date").alias("date_before"), F.col("before.close").alias("close_before"),
        F.col("after.trade_date").alias("date_after"), F.col("after.close").alias("close_after"),
        ((F.col("after.close") / F.col("before.close") - 1) * 100).alias("reaction_pct"))


def rsi_trades(bronze: DataFrame, low: float = 30, high: float = 70) -> DataFrame:
    """Trades that open at an RSI below ``low`` and end at the first later one above
    ``high``.

    A trade is open exactly while the last signal was to buy, so looking back to
    that signal tells every bar's part in a trade."""
    w = series_window()
    signal = F.when(F.col("rsi_14") < low, 1).when(F.col("rsi_14") > high, -1)
    past = F.last("signal", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    rows = bronze.select("ticker", "trade_date", "close", signal.alias("signal")).withColumn("held", F.coalesce(past == 1, F.lit(False)))
    opens = F.coalesce(F.col("signal") == 1, F.lit(False)) & ~F.col("held")
    traded = rows.withColumn("trade_no", F.count_if(opens).over(w).cast("int")).where(F.col("held") | opens)
    trades = traded.groupBy("ticker", "trade_no").agg(
        F.min(F.struct("trade_date", "close")).alias("entry"), F.max(F.struct("trade_date", "close", F.coalesce("signal", F.lit(0)).alias("signal"))).alias("last"),
        (F.count("*") - 1).alias("bars_held"))
    ended = F.col("last.signal") == -1
    return trades.select(
        "ticker", "trade_no", F.col("entry.trade_date").alias("entry_date"), F.col("entry.close").alias("entry_close"),
        F.when(ended, F.col("last.trade_date")).alias("exit_date"), F.when(ended, F.col("last.close")).alias("exit_close"),
        "bars_held", ((F.col("last.close") / F.col("entry.close") - 1) * 100).alias("return_pct"))


def reconcile_loads(old: DataFrame, new: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Per ticker, how the closes of ``new`` differ from those of ``old``; both hold
    one row per ticker and date."""
    sides = [rows.where("close > 0").select("ticker", "trade_date", *[
        (F.col("close") if side == own else F.lit(None).cast("double")).alias(side) for side in ("old", "new")])
        for own, rows in (("old", old), ("new", new))]
    days = sides[0].unionByName(sides[1]).groupBy("ticker", "trade_date").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    fetched = F.when(F.col("new").isNotNull(), F.col("trade_date"))
    every = Window.partitionBy("ticker")
    within = F.col("trade_date").between(F.min(fetched).over(every), F.max(fetched).over(every))
    only = lambda a, b: F.col(a).isNotNull() & F.col(b).isNull()
    changed = F.abs(F.col("new") - F.col("old")) > threshold * F.col("old")
    return days.withColumn("within", within).groupBy("ticker").agg(
        F.count("old").alias("old_bars"), F.count("new").alias("new_bars"),
        F.count(F.col("old") + F.col("new")).alias("shared_bars"), F.count_if(changed).alias("changed_bars"),
        F.min(F.when(changed, F.col("trade_date"))).alias("first_changed"), F.avg(F.col("new") / F.col("old")).alias("mean_ratio"),
        F.count_if(only("new", "old")).alias("added_bars"), F.count_if(only("old", "new") & F.col("within")).alias("lost_bars"))
