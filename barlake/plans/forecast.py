"""Forecast jobs: feature tables, splits, fits, forecasts and losses."""

from __future__ import annotations

from barlake.report import report
from pyspark.sql import DataFrame, SparkSession

from barlake.operators import forecast as FC
from barlake.plans.market import LATEST_BARS_SQL, series
from barlake.sources import tables as T


def lag_features(spark: SparkSession, base: str, first_date: str | None = None,
                 last_date: str | None = None) -> DataFrame:
    return FC.lag_features(series(spark, base), first_date, last_date)


def sequence_windows(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    return FC.sequence_windows(series(spark, base), n)


def _split_rows(spark: SparkSession, base: str, train: float = 0.8, val: float = 0.9) -> DataFrame:
    return FC.chronological_split(FC.lag_rows(series(spark, base)), train, val)


def chronological_split(spark: SparkSession, base: str, train: float = 0.8, val: float = 0.9) -> DataFrame:
    return _split_rows(spark, base, train, val).select("ticker", "target_date", "position", "split")


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    return FC.minmax_scale(_split_rows(spark, base))


def fit_predict(spark: SparkSession, base: str) -> DataFrame:
    """Per-ticker fit on training rows, predictions for every split; prints
    MAE and MSE per split."""
    preds = FC.fit_predict(_split_rows(spark, base))
    for r in FC.split_losses(preds).orderBy("split").collect():
        report(f"fit_predict: {r['split']}: n={r['n']} mae={r['mae']:.6f} mse={r['mse']:.6f}")
    return preds


def recursive_forecast(spark: SparkSession, base: str, horizon: int = 5) -> DataFrame:
    return FC.recursive_forecast(_split_rows(spark, base), horizon)


def regression_losses(spark: SparkSession, base: str) -> DataFrame:
    return FC.regression_losses(T.read_table(spark, base, "predictions"))


def cross_entropy_loss(spark: SparkSession, base: str) -> DataFrame:
    return FC.cross_entropy_loss(T.read_table(spark, base, "predictions"))


# ------------------------------------------------ reference SQL (DuckDB)

REGRESSION_LOSSES_SQL = """
SELECT model, split, count(*) AS n, avg(abs(predicted - actual)) AS mae,
       avg((predicted - actual) * (predicted - actual)) AS mse
FROM predictions WHERE predicted IS NOT NULL AND actual IS NOT NULL GROUP BY model, split
"""

CROSS_ENTROPY_LOSS_SQL = """
WITH p AS (
  SELECT model, split, class_probs[true_class + 1] / list_sum(class_probs) AS p FROM predictions
  WHERE class_probs IS NOT NULL AND list_sum(class_probs) > 0 AND true_class >= 0
    AND true_class < len(class_probs))
SELECT model, split, count(*) AS n, avg(-ln(least(greatest(p, 1e-7), 1 - 1e-7))) AS loss FROM p
GROUP BY model, split
"""

LAG_ROWS_SQL = f"""
WITH {LATEST_BARS_SQL},
lagged AS (SELECT ticker, trade_date AS target_date, lag(close, 3) OVER days AS lag_3, lag(close, 2) OVER days AS lag_2,
                  lag(close) OVER days AS lag_1, close AS target, row_number() OVER days AS day
           FROM series WINDOW days AS (PARTITION BY ticker ORDER BY trade_date)),
kept AS (SELECT * EXCLUDE (day) FROM lagged WHERE day > 3),
placed AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY target_date) AS position,
                  count(*) OVER (PARTITION BY ticker) AS n FROM kept),
parts AS (SELECT *, CASE WHEN position <= floor(n * 0.8::DOUBLE) THEN 'train'
                         WHEN position <= floor(n * 0.9::DOUBLE) THEN 'val' ELSE 'test' END AS split FROM placed)"""

LAG_FEATURES_SQL = f"{LAG_ROWS_SQL} SELECT * FROM kept"

CHRONOLOGICAL_SPLIT_SQL = f"{LAG_ROWS_SQL} SELECT ticker, target_date, position, split FROM parts"

MINMAX_SCALE_SQL = f"""{LAG_ROWS_SQL},
ranges AS (SELECT *, min(target) FILTER (split = 'train') OVER (PARTITION BY ticker) AS lo,
                  max(target) FILTER (split = 'train') OVER (PARTITION BY ticker) AS hi FROM parts)
SELECT ticker, target_date, split, target, lo, hi, CASE WHEN hi <> lo THEN (target - lo) / (hi - lo) END AS scaled FROM ranges
"""
