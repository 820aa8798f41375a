"""Filters, slices and small reference lookups over bars and symbols.

User values are bound as typed literals on ``Column`` expressions, never
spliced into SQL text, so a value cannot change the query.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from barlake.operators.bars import BAR_COLS
from barlake.operators.ranking import top_k

COMPARISONS = ("=", ">", "<", ">=", "<=", "!=")
OPERATORS = COMPARISONS + ("LIKE", "IN", "IS NULL", "IS NOT NULL")
MAX_PREDICATES = 5


def predicate(df: DataFrame, column: str, op: str, value=None) -> Column:
    """One user predicate as a Column, the value cast to the column's type; a
    fraction compared with whole numbers stays a fraction."""
    if column not in df.columns:
        raise ValueError(f"unknown column {column!r}")
    op = op.upper().strip()
    if op not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}")
    c = F.col(column)
    dtype = df.schema[column].dataType
    if op == "IS NULL":
        return c.isNull()
    if op == "IS NOT NULL":
        return c.isNotNull()
    if op == "LIKE":
        return c.like(str(value))
    whole = isinstance(dtype, IntegralType)
    typed = lambda v: F.lit(v).cast("double" if whole and float(v) != int(float(v)) else dtype)
    if op == "IN":
        return c.isin([typed(v) for v in value])
    v = typed(value)
    return {"=": c == v, ">": c > v, "<": c < v, ">=": c >= v, "<=": c <= v, "!=": c != v}[op]


def dynamic_filter(df: DataFrame, predicates: list, sort_column: str, descending: bool = False,
                   limit: int | None = None) -> DataFrame:
    """AND of up to five predicates, one sort key and an optional limit.

    With a limit, ties on the sort key are broken by every column in table
    order (ascending, NULL first) so the chosen rows are deterministic.
    """
    if len(predicates) > MAX_PREDICATES:
        raise ValueError(f"at most {MAX_PREDICATES} predicates")
    out = df
    for p in predicates:
        out = out.filter(predicate(df, *p))
    key = F.col(sort_column).desc() if descending else F.col(sort_column).asc()
    order = [key] + [F.col(c).asc_nulls_first() for c in df.columns]
    if limit is not None:
        return out.orderBy(*order).limit(limit)
    return out.orderBy(*order)


def slice_bars(bars: DataFrame, tickers: list | None = None, start: str | None = None,
               end: str | None = None, limit: int = 10000) -> DataFrame:
    rows = bars.select(*BAR_COLS)
    if tickers:
        rows = rows.filter(F.col("ticker").isin(list(tickers)))
    if start:
        rows = rows.filter(F.col("trade_date") >= F.lit(start).cast("date"))
    if end:
        rows = rows.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    return rows.orderBy(F.desc("trade_date"), F.asc("ticker")).limit(limit)


def first_of_previous_month(as_of: str) -> str:
    d = _dt.date.fromisoformat(as_of)
    first = d.replace(day=1)
    prev_last = first - _dt.timedelta(days=1)
    return prev_last.replace(day=1).isoformat()


def ticker_history(bars: DataFrame, ticker: str, as_of: str = "2025-11-28", start: str | None = None,
                   end: str | None = None) -> DataFrame:
    start = start or first_of_previous_month(as_of)
    end = end or as_of
    t = ticker.strip().upper()
    rows = bars.filter(
        (F.col("ticker") == F.lit(t))
        & (F.col("trade_date") >= F.lit(start).cast("date"))
        & (F.col("trade_date") <= F.lit(end).cast("date"))
    )
    return rows.select("trade_date", "open", "high", "low", "close").orderBy("trade_date")


def bars_year_range(bars: DataFrame, year_from: int, year_to: int, symbols: list | None = None) -> DataFrame:
    rows = bars.filter(
        (F.col("trade_date") >= F.lit(f"{int(year_from):04d}-01-01").cast("date"))
        & (F.col("trade_date") <= F.lit(f"{int(year_to):04d}-12-31").cast("date"))
    )
    if symbols:
        rows = rows.filter(F.col("ticker").isin(list(symbols)))
    return rows.select(*BAR_COLS)


def bars_in_month(bars: DataFrame, month: str = "2025-10") -> DataFrame:
    first = _dt.date.fromisoformat(f"{month}-01")
    nxt = (first.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    rows = bars.filter(
        (F.col("trade_date") >= F.lit(first.isoformat()).cast("date"))
        & (F.col("trade_date") < F.lit(nxt.isoformat()).cast("date"))
    )
    return rows.select(*BAR_COLS)


OTHER_COUNTRIES_EXCLUDED = ("United States", "Japan", "Brazil")


def symbols_by_country(symbols: DataFrame, country: str = "Others") -> DataFrame:
    if country == "Others":
        cond = F.col("country").isNull() | ~F.col("country").isin(list(OTHER_COUNTRIES_EXCLUDED))
    else:
        cond = F.col("country") == F.lit(country)
    return symbols.filter(cond).select("symbol", "long_name", "country").distinct()


def latest_prices(bars: DataFrame, as_of: str | None = None, k: int = 20) -> DataFrame:
    if as_of is None:
        as_of_col = F.lit(bars.agg(F.max("trade_date")).first()[0])
    else:
        as_of_col = F.lit(as_of).cast("date")
    rows = bars.filter(
        (F.col("trade_date") <= as_of_col) & (F.col("trade_date") >= F.date_sub(as_of_col, 6))
    ).select("ticker", "trade_date", "close", "volume")
    return top_k(rows, [F.desc("trade_date"), F.asc("ticker")], k).select(
        "rank", "ticker", "trade_date", "close", "volume"
    )


def row_counts_per_ticker(raw: DataFrame) -> DataFrame:
    return raw.groupBy("ticker").agg(
        F.count("*").alias("rows"),
        F.countDistinct("trade_date").alias("distinct_dates"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )


def sector_distribution(symbols: DataFrame) -> DataFrame:
    return symbols.filter(F.col("sector").isNotNull()).groupBy("sector").agg(
        F.countDistinct("symbol").alias("symbols"), F.count("*").alias("listings")
    )


def date_bounds(bars: DataFrame) -> DataFrame:
    """First and last date and the tickers on the last date, in one pass:
    per date the distinct tickers are counted, then the last date's count is
    picked with ``max_by``."""
    per_day = bars.groupBy("trade_date").agg(F.countDistinct("ticker").alias("n"))
    return per_day.agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("n", "trade_date").alias("tickers_on_last_date"),
    )


def distinct_values(raw: DataFrame) -> DataFrame:
    rows = raw.filter(F.col("ticker").isNotNull())
    tickers = rows.select(F.lit("ticker").alias("kind"), F.col("ticker").alias("value")).distinct()
    years = rows.filter(F.col("trade_date").isNotNull()).select(
        F.lit("year").alias("kind"), F.format_string("%04d", F.year("trade_date")).alias("value")
    ).distinct()
    return tickers.unionByName(years).orderBy("kind", "value")


def sector_coverage(symbols: DataFrame, bars: DataFrame) -> DataFrame:
    """Per sector: symbols, matched bars and date span.  Bars are reduced to
    one row per ticker before the join, so the join side grows with tickers,
    not with bars."""
    pairs = symbols.filter(F.col("sector").isNotNull()).select("symbol", "sector").distinct()
    per_ticker = bars.groupBy(F.col("ticker").alias("symbol")).agg(
        F.count("*").alias("n"), F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date")
    )
    j = pairs.join(per_ticker, "symbol", "left")
    return j.groupBy("sector").agg(
        F.countDistinct("symbol").alias("symbols"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("bar_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def bars_for_sector(bars: DataFrame, symbols: DataFrame, sector: str = "Technology") -> DataFrame:
    listed = symbols.filter(F.col("sector") == F.lit(sector)).select(F.col("symbol").alias("ticker"))
    return bars.join(listed, "ticker", "left_semi").select(*BAR_COLS)


def country_coordinates(symbols: DataFrame, countries: DataFrame) -> DataFrame:
    names = symbols.filter(F.col("country").isNotNull()).select("country").distinct()
    geo = countries.select("country", "latitude", "longitude")
    return names.join(geo, "country", "left")


def estimate_row_count(tables: dict, fraction: float = 0.01, seed: int = 17, min_sample: int = 100) -> DataFrame:
    """Per table, one scan gives both the Bernoulli sample size and the
    exact count; the estimate is 1/fraction times the sample unless the
    sample is small, then the exact count."""
    parts = []
    for name, df in tables.items():
        g = df.select((F.rand(seed) < F.lit(fraction)).cast("int").alias("s")).agg(
            F.count("*").alias("n"), F.coalesce(F.sum("s"), F.lit(0)).alias("k")
        )
        parts.append(g.select(
            F.lit(name).alias("table_name"),
            F.when(F.col("k") < min_sample, F.col("n"))
            .otherwise(F.round(F.col("k") / F.lit(fraction)).cast("bigint")).cast("bigint").alias("estimate"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_table(df: DataFrame, n: int = 10, max_columns: int = 20) -> DataFrame:
    return df.select(*df.columns[:max_columns]).limit(n)
