"""Forecast features, splits, a per-ticker autoregression and losses.

Features only look backwards: every lag is ``lag`` over the ticker's
ordered series, so no later value reaches a feature.  Model fits run per
ticker in ``applyInPandas``; a group is one ticker's series (at most one row
per calendar day), so it is bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.bars import series_window

N_LAGS = 3


def lag_rows(bars: DataFrame, n: int = N_LAGS) -> DataFrame:
    """Bars with n earlier rows: lag_k = close k rows back, target = close."""
    w = series_window()
    cols = [F.lag("close", k).over(w).alias(f"lag_{k}") for k in range(n, 0, -1)]
    rows = bars.select("ticker", F.col("trade_date").alias("target_date"), *cols,
                       F.col("close").alias("target"), F.row_number().over(w).alias("_t"))
    return rows.filter(F.col("_t") > n).drop("_t")


def lag_features(bars: DataFrame, first_date: str | None = None, last_date: str | None = None) -> DataFrame:
    rows = lag_rows(bars)
    if first_date:
        rows = rows.filter(F.col("target_date") >= F.lit(first_date).cast("date"))
    if last_date:
        rows = rows.filter(F.col("target_date") <= F.lit(last_date).cast("date"))
    return rows.select("ticker", "target_date", "lag_3", "lag_2", "lag_1", "target")


def sequence_windows(bars: DataFrame, n: int = 30) -> DataFrame:
    w = series_window()
    window = F.collect_list("close").over(w.rowsBetween(-n, -1))
    rows = bars.select("ticker", F.col("trade_date").alias("target_date"), window.alias("window"),
                       F.col("close").alias("target"))
    return rows.filter(F.size("window") == n)


def chronological_split(rows: DataFrame, train: float = 0.8, val: float = 0.9) -> DataFrame:
    """Position i of n per ticker: train up to floor(train*n), val up to
    floor(val*n), test after."""
    w = Window.partitionBy("ticker").orderBy("target_date")
    n = F.count(F.lit(1)).over(Window.partitionBy("ticker"))
    i = F.row_number().over(w)
    split = (F.when(i <= F.floor(n * F.lit(train)), "train")
             .when(i <= F.floor(n * F.lit(val)), "val").otherwise("test"))
    return rows.select("*", i.cast("bigint").alias("position"), split.alias("split"))


def minmax_scale(split_rows: DataFrame) -> DataFrame:
    per = Window.partitionBy("ticker")
    train = F.when(F.col("split") == "train", F.col("target"))
    out = split_rows.select("*", F.min(train).over(per).alias("lo"), F.max(train).over(per).alias("hi"))
    scaled = F.when(F.col("hi") != F.col("lo"), (F.col("target") - F.col("lo")) / (F.col("hi") - F.col("lo")))
    return out.select("ticker", "target_date", "split", "target", "lo", "hi", scaled.alias("scaled"))


def inverse_minmax(scaled: DataFrame) -> DataFrame:
    return scaled.select("*", (F.col("lo") + F.col("scaled") * (F.col("hi") - F.col("lo"))).alias("restored"))


def fit_coefficients(pdf: pd.DataFrame):
    """OLS of target on (1, lag_1, lag_2, lag_3) over train rows; the
    minimum-norm solution when it is not unique; None under 4 rows."""
    tr = pdf[pdf["split"] == "train"]
    if len(tr) < 4:
        return None
    x = np.column_stack([np.ones(len(tr)), tr["lag_1"], tr["lag_2"], tr["lag_3"]]).astype("float64")
    beta, *_ = np.linalg.lstsq(x, tr["target"].to_numpy(dtype="float64"), rcond=None)
    return beta


PREDICT_SCHEMA = "ticker string, target_date date, split string, actual double, predicted double"


def _predict_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("target_date", kind="mergesort")
    beta = fit_coefficients(pdf)
    if beta is None:
        pred = pd.Series([None] * len(pdf), dtype="object")
    else:
        x = np.column_stack([np.ones(len(pdf)), pdf["lag_1"], pdf["lag_2"], pdf["lag_3"]]).astype("float64")
        pred = pd.Series(x @ beta)
    return pd.DataFrame({
        "ticker": pdf["ticker"].to_numpy(), "target_date": pdf["target_date"].to_numpy(),
        "split": pdf["split"].to_numpy(), "actual": pdf["target"].to_numpy(dtype="float64"),
        "predicted": pred.to_numpy(),
    })


def fit_predict(split_rows: DataFrame) -> DataFrame:
    cols = split_rows.select("ticker", "target_date", "split", "lag_1", "lag_2", "lag_3", "target")
    return cols.groupBy("ticker").applyInPandas(_predict_group, PREDICT_SCHEMA)


WALK_SCHEMA = "ticker string, target_date date, month date, actual double, predicted double, naive double"


def _walk_group(min_rows: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("target_date", ignore_index=True)
        x = np.column_stack([np.ones(len(rows)), rows[["lag_1", "lag_2", "lag_3"]].to_numpy("float64")])
        close, month, predicted = rows["target"].to_numpy("float64"), rows["month"].to_numpy(), np.full(len(rows), np.nan)
        starts = np.flatnonzero(np.append(True, month[1:] != month[:-1]))
        for start, end in zip(starts, np.append(starts[1:], len(rows))):
            if start >= min_rows:
                beta, _, rank, _ = np.linalg.lstsq(x[:start], close[:start], rcond=None)
                if rank == x.shape[1]:
                    predicted[start:end] = x[start:end] @ beta
        out = rows[["ticker", "target_date", "month"]].assign(actual=close, predicted=predicted, naive=rows["lag_1"])
        return out[~np.isnan(predicted)]
    return run


def walk_forward(rows: DataFrame, min_rows: int = 30) -> DataFrame:
    """Predictions of each lag row by a fit on all rows before its month.

    A month with fewer than ``min_rows`` earlier rows has none, nor has one whose
    earlier rows leave the coefficients open, as a flat series does.
    """
    months = rows.select("ticker", "target_date", F.trunc("target_date", "month").alias("month"), "lag_1", "lag_2", "lag_3", "target")
    return months.groupBy("ticker").applyInPandas(_walk_group(min_rows), WALK_SCHEMA)


def walk_forward_errors(predictions: DataFrame) -> DataFrame:
    """Per ticker, the mean relative error of the fit and of repeating the last close."""
    error = lambda c: F.avg(F.abs(F.col(c) - F.col("actual")) / F.col("actual"))
    per = predictions.groupBy("ticker").agg(F.countDistinct("month").alias("months"), F.count("*").alias("predictions"),
                                            error("predicted").alias("model_error"), error("naive").alias("naive_error"))
    return per.withColumn("beats_naive", F.col("model_error") < F.col("naive_error"))


FORECAST_SCHEMA = "ticker string, step int, predicted double"


def _forecast_group(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("target_date", kind="mergesort")
        beta = fit_coefficients(pdf)
        if beta is None:
            return pd.DataFrame([], columns=["ticker", "step", "predicted"], dtype=object)
        last = pdf.iloc[-1]
        v = [float(last["target"]), float(last["lag_1"]), float(last["lag_2"])]  # newest first
        out = []
        for step in range(1, horizon + 1):
            p = beta[0] + beta[1] * v[0] + beta[2] * v[1] + beta[3] * v[2]
            out.append((last["ticker"], step, float(p)))
            v = [p, v[0], v[1]]
        return pd.DataFrame(out, columns=["ticker", "step", "predicted"])
    return run


def recursive_forecast(split_rows: DataFrame, horizon: int = 5) -> DataFrame:
    """Feed each prediction back as the newest lag for ``horizon`` steps,
    starting from the ticker's last three closes."""
    cols = split_rows.select("ticker", "target_date", "split", "lag_1", "lag_2", "lag_3", "target")
    return cols.groupBy("ticker").applyInPandas(_forecast_group(horizon), FORECAST_SCHEMA)


def regression_losses(preds: DataFrame) -> DataFrame:
    rows = preds.filter(F.col("predicted").isNotNull() & F.col("actual").isNotNull())
    e = F.col("predicted") - F.col("actual")
    return rows.groupBy("model", "split").agg(
        F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse")
    )


def split_losses(preds: DataFrame) -> DataFrame:
    rows = preds.filter(F.col("predicted").isNotNull())
    e = F.col("predicted") - F.col("actual")
    return rows.groupBy("split").agg(F.count("*").alias("n"), F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"))


EPS = 1e-7


def cross_entropy_loss(preds: DataFrame) -> DataFrame:
    probs = F.col("class_probs")
    total = F.aggregate(probs, F.lit(0.0), lambda acc, x: acc + x)
    valid = (probs.isNotNull() & (total > 0) & (F.col("true_class") >= 0)
             & (F.col("true_class") < F.size(probs)))
    rows = preds.filter(valid)
    p = F.try_element_at(probs, (F.col("true_class") + 1).cast("int")) / total
    p = F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))
    return rows.groupBy("model", "split").agg(F.count("*").alias("n"), F.avg(-F.log(p)).alias("loss"))
