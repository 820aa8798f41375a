"""Canonical bar sets derived from the historic load.

Every market job starts from one row per (ticker, trade_date).  The historic
load repeats keys, both as exact copies and as later re-fetches; the latest
load wins.  Deduplication is a grouped ``max`` over a struct, so Spark merges
copies map-side (partial aggregation) before the shuffle: a key with many
copies never lands whole in one task.  After it, a ticker holds at most one
row per calendar day (about 3,700 rows over ten years), which bounds every
per-ticker window and grouped function downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.scalars import nan_to_null

PRICE_COLS = ("open", "high", "low", "close")
BAR_COLS = ("ticker", "trade_date", "open", "high", "low", "close", "volume")
RAW_COLS = (
    "ticker", "trade_date", "open", "high", "low", "close", "volume",
    "dividends", "stock_splits", "capital_gains", "source_file", "loaded_at",
)
DOUBLE_COLS = ("open", "high", "low", "close", "dividends", "stock_splits", "capital_gains")


def series_window(order: str = "trade_date") -> Window:
    """The per-ticker series order; every series operator shares it."""
    return Window.partitionBy("ticker").orderBy(order)


def with_nan_as_null(raw: DataFrame) -> DataFrame:
    """Raw rows with a known ticker and NaN read as NULL, all columns kept."""
    cols = [nan_to_null(c).alias(c) if c in DOUBLE_COLS else F.col(c) for c in raw.columns]
    return raw.filter(F.col("ticker").isNotNull()).select(*cols)


TIE_BREAKS = ("loaded_at", "close", "volume", "open", "high", "low")


def _pick(raw: DataFrame, latest: bool, last: str | None = None) -> DataFrame:
    """One copy per key, with all columns or the tie-breaks up to ``last``.

    Structs compare field by field, so the leading tie-breaks alone pick the
    same values for themselves, and the scan reads only those columns.
    """
    if last:
        packed_cols = TIE_BREAKS[: TIE_BREAKS.index(last) + 1]
        raw = raw.select("ticker", "trade_date", *packed_cols)
    else:
        order = [*TIE_BREAKS, "dividends", "stock_splits", "capital_gains", "source_file"]
        packed_cols = order + [c for c in raw.columns if c not in order and c not in ("ticker", "trade_date")]
    packed = F.struct(*[F.col(c) for c in packed_cols])
    picked = with_nan_as_null(raw).groupBy("ticker", "trade_date").agg((F.max(packed) if latest else F.min(packed)).alias("_r"))
    return picked.select("ticker", "trade_date", *[F.col(f"_r.{c}").alias(c) for c in packed_cols])


def latest_bars(raw: DataFrame, positive_close: bool = False, last: str | None = None) -> DataFrame:
    """One row per (ticker, trade_date): the latest loaded copy.

    Ties on ``loaded_at`` go to the larger close, volume, open, high, low,
    with NULL lowest.  ``last`` names the last of these columns that a job
    needs; without it all columns are kept.  With ``positive_close`` rows whose
    close is NULL or not positive are dropped (the series used by returns).
    """
    bars = _pick(raw, latest=True, last=last)
    if not last:
        bars = bars.select(*RAW_COLS)
    if positive_close:
        bars = bars.filter(F.col("close") > 0)
    return bars


def latest_landed(landed: DataFrame) -> DataFrame:
    """(ticker, trade_date, close) of ingested lines: the last landed copy, then
    the larger file_path and line_no."""
    last = F.max(F.struct("landed_at", "file_path", "line_no", "close")).alias("r")
    return landed.where("trade_date is not null").groupBy("ticker", "trade_date").agg(last).select("ticker", "trade_date", "r.close")


def first_loaded_bars(raw: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the earliest loaded copy.

    Ties go to the smaller close, volume, open, high, low, NULL lowest.
    """
    return _pick(raw, latest=False).select(*RAW_COLS)


def series(raw: DataFrame, last: str | None = None) -> DataFrame:
    """Bars of the return series: latest copies with a positive close."""
    return latest_bars(raw, positive_close=True, last=last)


def ohlcv(bars: DataFrame) -> DataFrame:
    return bars.select(*BAR_COLS)


def company_names(symbols: DataFrame) -> DataFrame:
    """Smallest non-NULL long name per symbol."""
    return symbols.groupBy(F.col("symbol").alias("ticker")).agg(F.min("long_name").alias("company_name"))


def ticker_sectors(symbols: DataFrame) -> DataFrame:
    """Smallest non-NULL sector per symbol (text as stored)."""
    return symbols.groupBy(F.col("symbol").alias("ticker")).agg(F.min("sector").alias("sector"))
