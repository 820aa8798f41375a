"""Studies over the stored bars, news and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import bars as B
from barlake.operators import forecast, groups, history, outages, peers
from barlake.operators import quality as Q
from barlake.operators import studies as S
from barlake.operators.returns import daily_return
from barlake.plans.extract import news_articles, watch_pairs
from barlake.plans.market import LATEST_BARS_SQL, series
from barlake.plans.medallion import bronze_indicators
from barlake.plans.silver import silver_rows
from barlake.session import use_utc
from barlake.sinks.lake import publish_table
from barlake.sources import tables as T
from barlake.streaming.spot import spot_price


def _between(rows: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """The rows dated from ``start`` to ``end``, both included; None sets no bound."""
    for bound, kept in ((start, F.col("trade_date").__ge__), (end, F.col("trade_date").__le__)):
        rows = rows.where(kept(F.lit(bound).cast("date"))) if bound else rows
    return rows


def news_reaction(spark: SparkSession, base: str) -> DataFrame:
    """How each article's ticker moved from the close before it to the next one."""
    return S.news_reaction(news_articles(spark, base), silver_rows(spark, base))


def backtest_rsi(spark: SparkSession, base: str) -> DataFrame:
    """Every trade of a strategy that buys oversold and sells overbought tickers."""
    return S.rsi_trades(bronze_indicators(spark, base, table=None))


def reconcile_loads(spark: SparkSession, base: str, threshold: float = 0.001) -> DataFrame:
    """Changed, added and lost days of the landed files against the historic load."""
    use_utc(spark)
    historic = T.daily_bars(spark, base)
    landed, _ = Q.ingest_landed_files(T.landed_lines(spark, base))
    return S.reconcile_loads(B.latest_bars(historic, last="close"), B.latest_landed(landed), threshold)


def closest_peers(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
                  min_days: int = 20, k: int = 5) -> DataFrame:
    """The tickers whose daily returns move most closely with those of each ticker."""
    returns = series(spark, base).select("ticker", "trade_date", daily_return().alias("r")).where("r is not null")
    return peers.closest_peers(_between(returns, start, end), min_days, k)


def bar_history(spark: SparkSession, base: str, table: str = "bar_history") -> DataFrame:
    """Write every version of every bar; ``history.known_at`` picks those of an instant."""
    use_utc(spark)
    landed, _ = Q.ingest_landed_files(T.landed_lines(spark, base))
    return publish_table(spark, history.bar_versions(T.daily_bars(spark, base), landed), table)


def walk_forward_test(spark: SparkSession, base: str, table: str = "walk_forward_predictions") -> DataFrame:
    """Whether a forecast refitted every month beats repeating the last close; every
    prediction goes to ``table``."""
    predictions = publish_table(spark, forecast.walk_forward(forecast.lag_rows(series(spark, base))), table)
    return forecast.walk_forward_errors(predictions)


def sector_index(spark: SparkSession, base: str, start: str = "2020-01-01") -> DataFrame:
    """Daily index per sector over the merged loads."""
    return groups.sector_index(silver_rows(spark, base).where("close > 0"), B.ticker_sectors(T.symbols(spark, base)), start)


def watchlist_performance(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """How the members of each published watchlist gained."""
    use_utc(spark)
    return groups.watchlist_performance(watch_pairs(T.read_table(spark, base, "web_pages")), _between(series(spark, base), start, end))


def feed_outages(spark: SparkSession, base: str, max_silence: float = 60) -> DataFrame:
    """When each spot-price feed gave no price for more than ``max_silence`` seconds."""
    use_utc(spark)
    messages = T.read_table(spark, base, "spot_messages").dropDuplicates(["msg_id"])
    return outages.feed_outages(messages.select("feed", "polled_at", spot_price().isNotNull().alias("priced")), max_silence)


# ------------------------------------------------ reference SQL (DuckDB)

CLOSEST_PEERS_SQL = f"""
WITH {LATEST_BARS_SQL},
returns AS (SELECT * FROM (SELECT ticker, trade_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM series)
            WHERE r IS NOT NULL),
pairs AS (SELECT a.ticker, b.ticker AS peer, count(*) AS shared_days, corr(a.r, b.r) AS correlation
          FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker GROUP BY ALL
          HAVING count(*) >= 20 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS rank FROM pairs)
SELECT ticker, rank, peer, shared_days, correlation FROM ranked WHERE rank <= 5
"""
