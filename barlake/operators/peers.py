"""Closest peers: for every ticker, the tickers whose returns move most like its own.

Returns are compared on the dates that two tickers share.  Tickers are dealt into
blocks, and a task compares two blocks at a time: with missing days as zeros and a
mask beside them, the sums behind all correlations of two blocks are a few matrix
products.  A task returns only the best peers it found for each ticker, so what is
shuffled afterwards grows with the tickers, not with their pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TICKERS = 500
"""Tickers per block; ten years of two blocks take about 60 MB in a task."""
UNSURE = 1e-4
"""Below this share of its sum of squares a variance is computed anew, from the
returns themselves."""

FOUND = "ticker string, peer string, shared_days bigint, correlation double, rounded double"


def _block(rows: pd.DataFrame, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(returns around each ticker's own mean, mask), one row per ticker."""
    values, known = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for k, (on, returns) in enumerate(zip(rows["days"], rows["returns"])):
        at = np.searchsorted(days, on)
        values[k, at], known[k, at] = returns - np.mean(returns), 1.0
    return values, known


def _pearson(x: np.ndarray, y: np.ndarray) -> float:
    """Correlation of two series; NaN if one of them is constant."""
    if (x == x[0]).all() or (y == y[0]).all():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / np.sqrt((x @ x) * (y @ y)))


def _correlations(a: pd.DataFrame, b: pd.DataFrame, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """(correlation, shared days) of each ticker of ``a`` with each of ``b``; NaN
    where the two are not comparable."""
    days = np.unique(np.concatenate([*a["days"], *b["days"]]))
    (x, in_x), (y, in_y) = _block(a, days), _block(b, days)
    shared = in_x @ in_y.T
    n = np.maximum(shared, 1)
    sum_x, sum_y, squares_x, squares_y = x @ in_y.T, in_x @ y.T, (x * x) @ in_y.T, in_x @ (y * y).T
    var_x, var_y = squares_x - sum_x**2 / n, squares_y - sum_y**2 / n
    enough = shared >= max(min_days, 2)
    sure = enough & (var_x > UNSURE * squares_x) & (var_y > UNSURE * squares_y)
    out = np.full(shared.shape, np.nan)
    out[sure] = (x @ y.T - sum_x * sum_y / n)[sure] / np.sqrt(var_x[sure] * var_y[sure])
    for i, j in np.argwhere(enough & ~sure):
        _, at, bt = np.intersect1d(a["days"].iloc[i], b["days"].iloc[j], assume_unique=True, return_indices=True)
        out[i, j] = _pearson(np.asarray(a["returns"].iloc[i])[at], np.asarray(b["returns"].iloc[j])[bt])
    return np.clip(out, -1, 1), shared.astype(np.int64)


def _best(tickers: np.ndarray, peers: np.ndarray, correlation: np.ndarray, shared: np.ndarray, k: int) -> pd.DataFrame:
    """The k best peers of each ticker; ``peers`` are sorted, so ties go to the smaller."""
    rounded = np.round(correlation, 9)
    first = np.argsort(-rounded, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(tickers)), first.shape[1])
    column = first.ravel()
    found = pd.DataFrame({"ticker": tickers[row], "peer": peers[column], "shared_days": shared[row, column],
                          "correlation": correlation[row, column], "rounded": rounded[row, column]})
    return found[found["rounded"].notna()]


def closest_peers(returns: DataFrame, min_days: int = 20, k: int = 5, block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """The ``k`` tickers with the highest correlation for each ticker of ``returns``
    (ticker, trade_date, r), which holds one row per ticker and date.

    Tickers whose returns never change have no peers.  A pair has the same
    correlation from either side.
    """
    day = F.struct(F.datediff("trade_date", F.lit("1970-01-01").cast("date")).alias("day"), "r")
    series = (returns.groupBy("ticker").agg(F.array_sort(F.collect_list(day)).alias("s"), F.min("r").alias("low"), F.max("r").alias("high"))
              .where("low < high").select("ticker", F.col("s.day").alias("days"), F.col("s.r").alias("returns")))
    blocks = returns.agg(F.approx_count_distinct("ticker")).first()[0] // block_tickers + 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("ticker", key=lambda names: names.str.encode("utf-8"))
        a, b = rows[rows["block"] == key[0]], rows[rows["block"] == key[1]]
        if not len(a) or not len(b):
            return pd.DataFrame({"ticker": [], "peer": [], "shared_days": [], "correlation": [], "rounded": []})
        names_a, names_b = a["ticker"].to_numpy(), b["ticker"].to_numpy()
        correlation, shared = _correlations(a, b, min_days)
        if key[0] == key[1]:
            upper = np.triu(correlation, 1)
            correlation = upper + upper.T
            np.fill_diagonal(correlation, np.nan)
            return _best(names_a, names_a, correlation, shared, k)
        return pd.concat([_best(names_a, names_b, correlation, shared, k), _best(names_b, names_a, correlation.T, shared.T, k)])

    found = dealt.select("i", "j", "ticker", "block", "days", "returns").groupBy("i", "j").applyInPandas(compare, FOUND)
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("rounded"), "peer"))
    return found.select("ticker", rank.alias("rank"), "peer", "shared_days", "correlation").where(F.col("rank") <= k)
