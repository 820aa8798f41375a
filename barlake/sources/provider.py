"""Fetching daily history from a price provider.

Requests are rows (ticker, start, end); ``mapInPandas`` calls the provider
once per ticker on the executors.  The number of request partitions caps
how many tickers are fetched at once, which is how a provider's rate limit
is respected.  Spark may retry a task, so providers must be idempotent
(reading history is).  Failures come back as rows, never as task errors.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = ("ticker string, trade_date date, open double, high double, low double, close double, "
                "volume bigint, dividends double, stock_splits double, status string, error string")
BAR_FIELDS = ("trade_date", "open", "high", "low", "close", "volume", "dividends", "stock_splits")
TRAILING = {"trailing_7": 7, "trailing_30": 30}


def request_ranges(tickers: DataFrame, mode: str = "full", start: str | None = None, end: str | None = None,
                   as_of: str | None = None) -> DataFrame:
    """Requests for a full history, a dated range or a trailing window."""
    if mode == "full":
        lo, hi = None, None
    elif mode == "dated":
        lo, hi = start, end
    elif mode in TRAILING:
        day = _dt.date.fromisoformat(as_of) if as_of else _dt.date.today()
        lo, hi = (day - _dt.timedelta(days=TRAILING[mode])).isoformat(), day.isoformat()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return tickers.select(
        "ticker", F.lit(lo).cast("date").alias("start"), F.lit(hi).cast("date").alias("end")
    )


def _fetcher(provider: Callable):
    def run(batches):
        for pdf in batches:
            parts = []
            for ticker, start, end in zip(pdf["ticker"], pdf["start"], pdf["end"]):
                try:
                    got = provider(ticker, None if pd.isna(start) else start, None if pd.isna(end) else end)
                except Exception as e:
                    parts.append(pd.DataFrame([{"ticker": ticker, "status": "failed", "error": str(e)}]))
                    continue
                if got is None or len(got) == 0:
                    parts.append(pd.DataFrame([{"ticker": ticker, "status": "empty", "error": None}]))
                    continue
                got = got.loc[:, [c for c in BAR_FIELDS if c in got.columns]].copy()
                got["ticker"] = ticker
                got["status"] = "ok"
                got["error"] = None
                parts.append(got)
            out = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()
            for c in ("ticker",) + BAR_FIELDS + ("status", "error"):
                if c not in out.columns:
                    out[c] = None
            if len(out):
                out["volume"] = pd.array(out["volume"], dtype="Int64")
            yield out[["ticker", *BAR_FIELDS, "status", "error"]]
    return run


def fetch_bars(requests: DataFrame, provider: Callable, parallelism: int = 6) -> DataFrame:
    """Fetched bars (status 'ok') plus one row per empty or failed ticker."""
    return requests.repartition(parallelism, "ticker").mapInPandas(_fetcher(provider), FETCH_SCHEMA)


def fetched(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("status") == "ok").drop("status", "error")


def failed(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("status") == "failed").select("ticker", "error")
