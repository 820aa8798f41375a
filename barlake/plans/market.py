"""Market jobs over the historic bar load: returns, statistics, questions
and lookups.  Each job reads the stored tables under ``base``."""

from __future__ import annotations

from barlake.report import report
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import bars as B
from barlake.operators import lookups as L
from barlake.operators import questions as Q
from barlake.operators import returns as R
from barlake.operators import statistics as S
from barlake.session import use_utc
from barlake.sinks.lake import publish_table
from barlake.sources import tables as T


def _raw(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return T.daily_bars(spark, base)


def latest(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticker and date, latest load wins."""
    return B.latest_bars(_raw(spark, base), last="low")


def series(spark: SparkSession, base: str, last: str = "close") -> DataFrame:
    """The return series: latest copies with a positive close, with the price
    columns up to ``last`` in the order of the tie-breaks."""
    return B.series(_raw(spark, base), last)


# ------------------------------------------------------------------ returns

def log2_returns(spark: SparkSession, base: str) -> DataFrame:
    return R.log2_returns(series(spark, base, "low"))


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    return R.cumulative_return(series(spark, base))


def return_since_start(spark: SparkSession, base: str) -> DataFrame:
    return R.return_since_start(series(spark, base))


def investment_value_series(spark: SparkSession, base: str, start: str = "2020-01-01") -> DataFrame:
    return R.investment_value_series(series(spark, base), start)


def investment_growth(spark: SparkSession, base: str, start: str = "2020-01-01",
                      table: str | None = "gold_investment_growth") -> DataFrame:
    """Growth of one unit invested per ticker; also publishes the gold growth
    table with values rounded to two decimals."""
    names = B.company_names(T.symbols(spark, base))
    growth = R.investment_growth(series(spark, base), names, start)
    if table:
        publish_table(spark, R.round_numbers(growth, 2), table)
    return growth


# --------------------------------------------------------------- statistics

def monthly_extremes(spark: SparkSession, base: str) -> DataFrame:
    return S.monthly_extremes(series(spark, base))


def normalize_by_mean(spark: SparkSession, base: str) -> DataFrame:
    return S.normalize_by_mean(series(spark, base))


def min_max_with_dates(spark: SparkSession, base: str) -> DataFrame:
    return S.min_max_with_dates(series(spark, base))


def price_statistics(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return S.price_statistics(series(spark, base), start, end)


def ticker_performance(spark: SparkSession, base: str, k: int = 15) -> DataFrame:
    return S.ticker_performance(series(spark, base), k)


# ---------------------------------------------------------------- questions

def peak_by_period(spark: SparkSession, base: str, metric: str = "close", period: str = "year") -> DataFrame:
    return Q.peak_by_period(latest(spark, base), metric, period)


def candles(spark: SparkSession, base: str, ticker: str = "^QIX", start: str | None = None,
            end: str | None = None, period: str = "month") -> DataFrame:
    return Q.candles(latest(spark, base), ticker, start, end, period)


def top_days(spark: SparkSession, base: str, metric: str = "volume", k: int = 5, per_ticker: bool = True) -> DataFrame:
    return Q.top_days(latest(spark, base), metric, k, per_ticker)


def compare_averages(spark: SparkSession, base: str) -> DataFrame:
    return Q.compare_averages(series(spark, base, "volume"), B.ticker_sectors(T.symbols(spark, base)))


def top_gainers(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
                k: int = 10) -> DataFrame:
    return Q.top_gainers(series(spark, base), start, end, k)


def unusual_volume(spark: SparkSession, base: str, z: float = 2.0) -> DataFrame:
    return Q.unusual_volume(latest(spark, base), z)


def most_volatile(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    return Q.most_volatile(series(spark, base), start, end)


def large_moves(spark: SparkSession, base: str, threshold: float = 0.05) -> DataFrame:
    return Q.large_moves(series(spark, base), threshold)


def pair_correlation(spark: SparkSession, base: str, ticker_a: str = "ETSA", ticker_b: str = "FRDE.T") -> DataFrame:
    return Q.pair_correlation(series(spark, base), ticker_a, ticker_b)


def consistent_growth(spark: SparkSession, base: str, year: int = 2024, sector: str | None = None) -> DataFrame:
    tickers = None
    if sector is not None:
        tickers = T.symbols(spark, base).filter(F.col("sector") == F.lit(sector)).select(
            F.col("symbol").alias("ticker")
        )
    return Q.consistent_growth(series(spark, base), year, tickers)


def above_moving_average(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    return Q.above_moving_average(series(spark, base), n)


# ------------------------------------------------------------------ lookups

DEFAULT_FILTERS = (("close", ">", 50.0), ("volume", "IS NOT NULL", None), ("ticker", "LIKE", "%.%"))


def dynamic_filter(spark: SparkSession, base: str, predicates=DEFAULT_FILTERS, sort_column: str = "trade_date",
                   descending: bool = True, limit: int | None = None) -> DataFrame:
    return L.dynamic_filter(_raw(spark, base), list(predicates), sort_column, descending, limit)


def slice_bars(spark: SparkSession, base: str, tickers=(), start: str | None = None, end: str | None = None,
               limit: int = 10000) -> DataFrame:
    return L.slice_bars(latest(spark, base), list(tickers), start, end, limit)


def ticker_history(spark: SparkSession, base: str, ticker: str = "etsa", as_of: str = "2025-11-28",
                   start: str | None = None, end: str | None = None) -> DataFrame:
    return L.ticker_history(latest(spark, base), ticker, as_of, start, end)


def bars_year_range(spark: SparkSession, base: str, year_from: int = 2023, year_to: int = 2024,
                    symbols=()) -> DataFrame:
    return L.bars_year_range(latest(spark, base), year_from, year_to, list(symbols))


def bars_in_month(spark: SparkSession, base: str, month: str = "2025-10") -> DataFrame:
    return L.bars_in_month(latest(spark, base), month)


def symbols_by_country(spark: SparkSession, base: str, country: str = "Others") -> DataFrame:
    return L.symbols_by_country(T.symbols(spark, base), country)


def latest_prices(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    return L.latest_prices(latest(spark, base), as_of)


def row_counts_per_ticker(spark: SparkSession, base: str) -> DataFrame:
    return L.row_counts_per_ticker(_raw(spark, base))


def sector_distribution(spark: SparkSession, base: str) -> DataFrame:
    return L.sector_distribution(T.symbols(spark, base))


def date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return L.date_bounds(latest(spark, base))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    return L.distinct_values(_raw(spark, base))


def sector_coverage(spark: SparkSession, base: str) -> DataFrame:
    return L.sector_coverage(T.symbols(spark, base), latest(spark, base))


def bars_for_sector(spark: SparkSession, base: str, sector: str = "Technology") -> DataFrame:
    return L.bars_for_sector(latest(spark, base), T.symbols(spark, base), sector)


def country_coordinates(spark: SparkSession, base: str) -> DataFrame:
    return L.country_coordinates(T.symbols(spark, base), T.read_table(spark, base, "countries"))


def estimate_row_count(spark: SparkSession, base: str) -> DataFrame:
    return L.estimate_row_count({t: T.read_table(spark, base, t) for t in T.TABLES})


def preview_table(spark: SparkSession, base: str, table: str = "daily_bars", n: int = 10) -> DataFrame:
    return L.preview_table(T.read_table(spark, base, table), n)


def dedup_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """First loaded copy per ticker and date; prints the counts before and after."""
    raw = _raw(spark, base)
    kept = B.first_loaded_bars(raw)
    before = raw.filter(F.col("ticker").isNotNull()).count()
    after = kept.count()
    report(f"dedup_keep_first: {before} rows before, {after} after")
    return kept


# ------------------------------------------------ reference SQL (DuckDB)
# Each constant states in SQL what the job above returns, over views named
# like the stored tables; tests compare the job with it.

LATEST_BARS_SQL = """
raw AS (
  SELECT ticker, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, loaded_at
  FROM daily_bars WHERE ticker IS NOT NULL),
bars AS (
  SELECT ticker, trade_date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC,
      close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST) AS rn FROM raw) WHERE rn = 1),
series AS (SELECT * FROM bars WHERE close > 0)"""

INVESTMENT_GROWTH_SQL = f"""
WITH {LATEST_BARS_SQL},
kept AS (SELECT * FROM series WHERE trade_date >= DATE '2020-01-01'),
r AS (SELECT ticker, trade_date,
        close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM kept),
v AS (SELECT *, exp(sum(ln(1 + coalesce(r, 0))) OVER (PARTITION BY ticker ORDER BY trade_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS value FROM r),
d AS (SELECT *, 1 - value / max(value) OVER (PARTITION BY ticker ORDER BY trade_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dd FROM v),
names AS (SELECT symbol AS ticker, min(long_name) AS company_name FROM symbols GROUP BY symbol)
SELECT d.ticker, any_value(n.company_name) AS company_name, min(trade_date) AS start_date,
       max(trade_date) AS end_date, arg_max(value, trade_date) AS final_value, min(value) AS min_value,
       max(value) AS max_value, avg(r) * 252 * 100 AS annualized_return_pct,
       stddev_samp(r) * sqrt(252) * 100 AS annualized_volatility_pct,
       (arg_max(value, trade_date) - 1) * 100 AS total_return_pct,
       (max(value) / min(value) - 1) * 100 AS range_pct, max(dd) * 100 AS max_drawdown_pct
FROM d LEFT JOIN names n USING (ticker) GROUP BY d.ticker
"""

LOG2_RETURNS_SQL = f"""
WITH {LATEST_BARS_SQL},
x AS (SELECT trade_date, ticker, open, close, log2(close) AS log_close,
        log2(close) - log2(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date)) AS log_diff,
        row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS t FROM series)
SELECT trade_date, ticker, open, close, log_close, log_diff FROM x WHERE t > 1
"""

RETURN_SINCE_START_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, close,
       (close / first_value(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) * 100 AS pct_since_start
FROM series
"""

MIN_MAX_WITH_DATES_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, max(close) AS max_close, arg_min(trade_date, (-close, trade_date)) AS max_date,
       min(close) AS min_close, arg_min(trade_date, (close, trade_date)) AS min_date
FROM series GROUP BY ticker
"""

MONTHLY_EXTREMES_SQL = f"""
WITH {LATEST_BARS_SQL},
m AS (SELECT *, date_trunc('month', trade_date)::DATE AS month FROM series)
SELECT ticker, month, 'High' AS extreme, arg_min(trade_date, (-close, trade_date)) AS trade_date,
       max(close) AS close FROM m GROUP BY ticker, month
UNION ALL
SELECT ticker, month, 'Low', arg_min(trade_date, (close, trade_date)), min(close) FROM m GROUP BY ticker, month
"""

TICKER_PERFORMANCE_SQL = f"""
WITH {LATEST_BARS_SQL},
g AS (SELECT ticker, min(close) AS min_close, max(close) AS max_close, avg(close) AS mean_close,
        count(DISTINCT trade_date) AS days_traded FROM series GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY mean_close DESC, ticker) AS INTEGER) AS rank, * FROM g
ORDER BY mean_close DESC, ticker LIMIT 15
"""

ROW_COUNTS_PER_TICKER_SQL = """
SELECT ticker, count(*) AS rows, count(DISTINCT trade_date) AS distinct_dates, min(trade_date) AS first_date,
       max(trade_date) AS last_date FROM daily_bars GROUP BY ticker
"""

SECTOR_DISTRIBUTION_SQL = """
SELECT sector, count(DISTINCT symbol) AS symbols, count(*) AS listings FROM symbols
WHERE sector IS NOT NULL GROUP BY sector
"""

DATE_BOUNDS_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT min(trade_date) AS first_date, max(trade_date) AS last_date,
       (SELECT count(DISTINCT ticker) FROM bars WHERE trade_date = (SELECT max(trade_date) FROM bars))
         AS tickers_on_last_date
FROM bars
"""

SECTOR_COVERAGE_SQL = f"""
WITH {LATEST_BARS_SQL},
pairs AS (SELECT DISTINCT symbol, sector FROM symbols WHERE sector IS NOT NULL)
SELECT p.sector, count(DISTINCT p.symbol) AS symbols, count(b.ticker) AS bar_rows,
       min(b.trade_date) AS first_date, max(b.trade_date) AS last_date
FROM pairs p LEFT JOIN bars b ON b.ticker = p.symbol GROUP BY p.sector
"""

COUNTRY_COORDINATES_SQL = """
SELECT s.country, c.latitude, c.longitude
FROM (SELECT DISTINCT country FROM symbols WHERE country IS NOT NULL) s
LEFT JOIN countries c ON c.country = s.country
"""

SYMBOLS_BY_COUNTRY_SQL = """
SELECT DISTINCT symbol, long_name, country FROM symbols
WHERE country IS NULL OR country NOT IN ('United States', 'Japan', 'Brazil')
"""

LATEST_PRICES_SQL = f"""
WITH {LATEST_BARS_SQL},
w AS (SELECT ticker, trade_date, close, volume FROM bars
      WHERE trade_date <= (SELECT max(trade_date) FROM bars)
        AND trade_date >= (SELECT max(trade_date) FROM bars) - INTERVAL 6 DAY)
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC, ticker) AS INTEGER) AS rank, ticker, trade_date,
       close, volume FROM w ORDER BY trade_date DESC, ticker LIMIT 20
"""

TOP_GAINERS_SQL = f"""
WITH {LATEST_BARS_SQL},
g AS (SELECT ticker, arg_min(close, trade_date) AS first_close, arg_max(close, trade_date) AS last_close
      FROM series GROUP BY ticker)
SELECT CAST(row_number() OVER (ORDER BY last_close / first_close - 1 DESC, ticker) AS INTEGER) AS rank, ticker,
       first_close, last_close, last_close / first_close - 1 AS gain
FROM g ORDER BY gain DESC, ticker LIMIT 10
"""

PEAK_BY_PERIOD_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, date_trunc('year', trade_date)::DATE AS period_start, max(close) AS peak_value,
       arg_min(trade_date, (-close, trade_date)) AS peak_date
FROM bars WHERE close IS NOT NULL GROUP BY ticker, date_trunc('year', trade_date)
"""

DEDUP_KEEP_FIRST_SQL = """
WITH raw AS (
  SELECT ticker, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume,
         CASE WHEN isnan(dividends) THEN NULL ELSE dividends END AS dividends,
         CASE WHEN isnan(stock_splits) THEN NULL ELSE stock_splits END AS stock_splits,
         CASE WHEN isnan(capital_gains) THEN NULL ELSE capital_gains END AS capital_gains,
         source_file, loaded_at
  FROM daily_bars WHERE ticker IS NOT NULL)
SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits, capital_gains, source_file,
       loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at, close NULLS FIRST,
    volume NULLS FIRST, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST) AS rn FROM raw) WHERE rn = 1
"""

NORMALIZE_BY_MEAN_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, close,
       close - avg(close) OVER (PARTITION BY ticker) + (SELECT avg(close) FROM series) AS normalized_close
FROM series
"""

LARGE_MOVES_SQL = f"""
WITH {LATEST_BARS_SQL},
r AS (SELECT ticker, trade_date, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r
      FROM series),
w AS (SELECT ticker, arg_min(trade_date, (r, trade_date)) AS worst_date FROM r WHERE r IS NOT NULL
      GROUP BY ticker)
SELECT r.ticker, r.trade_date, r.r AS daily_return,
       (r.trade_date = w.worst_date AND r.r < 0) AS worst_drop
FROM r JOIN w USING (ticker) WHERE abs(r.r) > 0.05
"""

CUMULATIVE_RETURN_SQL = f"""
WITH {LATEST_BARS_SQL},
r AS (SELECT ticker, trade_date, close,
        close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return FROM series)
SELECT ticker, trade_date, close, daily_return,
       exp(sum(ln(1 + daily_return)) OVER (PARTITION BY ticker ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS cumulative_return
FROM r QUALIFY daily_return IS NOT NULL
"""

INVESTMENT_VALUE_SERIES_SQL = f"""
WITH {LATEST_BARS_SQL},
k AS (SELECT * FROM series WHERE trade_date >= DATE '2020-01-01'),
r AS (SELECT ticker, trade_date, close,
        close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS daily_return FROM k)
SELECT ticker, trade_date, close, daily_return,
       exp(sum(ln(1 + coalesce(daily_return, 0))) OVER (PARTITION BY ticker ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS investment_value
FROM r
"""

PRICE_STATISTICS_SQL = f"""
WITH {LATEST_BARS_SQL},
r AS (SELECT ticker, trade_date, close,
        100 * (close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) AS r_pct FROM series)
SELECT ticker, count(*) AS bars, avg(close) AS mean_close, stddev_samp(r_pct) AS return_std_pct,
       max(close) AS max_close, arg_min(trade_date, (-close, trade_date)) AS max_date,
       min(close) AS min_close, arg_min(trade_date, (close, trade_date)) AS min_date
FROM r GROUP BY ticker
"""

UNUSUAL_VOLUME_SQL = f"""
WITH {LATEST_BARS_SQL},
v AS (SELECT ticker, trade_date, volume, avg(volume) OVER (PARTITION BY ticker) AS mean_volume,
        stddev_samp(volume) OVER (PARTITION BY ticker) AS std_volume FROM bars WHERE volume IS NOT NULL)
SELECT *, (volume - mean_volume) / std_volume AS z_score FROM v
WHERE std_volume > 0 AND volume > mean_volume + 2 * std_volume
"""

MOST_VOLATILE_SQL = f"""
WITH {LATEST_BARS_SQL},
r AS (SELECT ticker, close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1 AS r FROM series),
g AS (SELECT ticker, count(r) AS returns, stddev_samp(r) AS volatility FROM r GROUP BY ticker
      HAVING count(r) >= 2)
SELECT CAST(row_number() OVER (ORDER BY volatility DESC, ticker) AS INTEGER) AS rank, ticker, returns, volatility
FROM g
"""

ABOVE_MOVING_AVERAGE_SQL = f"""
WITH {LATEST_BARS_SQL},
k AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS k FROM series),
g AS (SELECT ticker, count(*) AS n, max(trade_date) AS last_date, arg_max(close, trade_date) AS close,
        avg(close) AS sma_n FROM k WHERE k <= 30 GROUP BY ticker)
SELECT ticker, last_date, close, sma_n, close > sma_n AS above FROM g WHERE n = 30
"""

COMPARE_AVERAGES_SQL = f"""
WITH {LATEST_BARS_SQL},
sec AS (SELECT symbol AS ticker, min(sector) AS sector FROM symbols GROUP BY symbol)
SELECT sec.sector, count(DISTINCT s.ticker) AS tickers, count(*) AS bars, avg(s.close) AS mean_close,
       avg(s.volume) AS mean_volume
FROM series s LEFT JOIN sec USING (ticker) GROUP BY sec.sector
"""

BARS_IN_MONTH_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, open, high, low, close, volume FROM bars
WHERE trade_date >= DATE '2025-10-01' AND trade_date < DATE '2025-11-01'
"""

BARS_FOR_SECTOR_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, open, high, low, close, volume FROM bars
WHERE ticker IN (SELECT symbol FROM symbols WHERE sector = 'Technology')
"""

TOP_DAYS_SQL = f"""
WITH {LATEST_BARS_SQL},
r AS (SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY volume DESC, trade_date, ticker)
        AS INTEGER) AS rank, trade_date, CAST(volume AS DOUBLE) AS value FROM bars WHERE volume IS NOT NULL)
SELECT * FROM r WHERE rank <= 5
"""

CANDLES_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT date_trunc('month', trade_date)::DATE AS period_start, arg_min(open, trade_date) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, trade_date) AS close, sum(volume)::BIGINT AS volume, count(*) AS bars
FROM bars WHERE ticker = '^QIX' AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
GROUP BY 1
"""

PAIR_CORRELATION_SQL = f"""
WITH {LATEST_BARS_SQL},
pairs AS (SELECT a.trade_date, a.close AS close_a, b.close AS close_b FROM series a JOIN series b USING (trade_date)
          WHERE a.ticker = 'ETSA' AND b.ticker = 'FRDE.T')
SELECT *, (SELECT CASE WHEN count(*) >= 2 AND stddev_pop(close_a) > 0 AND stddev_pop(close_b) > 0
                       THEN corr(close_a, close_b) END FROM pairs) AS correlation
FROM pairs
"""

CONSISTENT_GROWTH_SQL = f"""
WITH {LATEST_BARS_SQL},
months AS (SELECT ticker, month(trade_date) AS m, arg_max(close, trade_date) AS last
           FROM series WHERE year(trade_date) = 2024 GROUP BY ticker, m),
steps AS (SELECT *, last <= lag(last) OVER (PARTITION BY ticker ORDER BY m) AS fell FROM months)
SELECT ticker, arg_min(last, m) AS first_close, arg_max(last, m) AS last_close
FROM steps GROUP BY ticker HAVING count(*) = 12 AND count(*) FILTER (fell) = 0
"""

SLICE_BARS_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, open, high, low, close, volume FROM bars ORDER BY trade_date DESC, ticker LIMIT 10000
"""

TICKER_HISTORY_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT trade_date, open, high, low, close FROM bars
WHERE ticker = 'ETSA' AND trade_date BETWEEN DATE '2025-10-01' AND DATE '2025-11-28'
"""

BARS_YEAR_RANGE_SQL = f"""
WITH {LATEST_BARS_SQL}
SELECT ticker, trade_date, open, high, low, close, volume FROM bars WHERE year(trade_date) IN (2023, 2024)
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'ticker' AS kind, ticker AS value FROM daily_bars WHERE ticker IS NOT NULL
UNION ALL
SELECT DISTINCT 'year', strftime(trade_date, '%Y') FROM daily_bars WHERE ticker IS NOT NULL AND trade_date IS NOT NULL
"""
