"""Hand-computed values and invariants of the core formulas."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barlake.functions import scalars as S
from barlake.operators import forecast as FC
from barlake.operators import returns as R
from barlake.operators.ranking import global_row_number


def bars(spark, closes, ticker="T"):
    start = dt.date(2024, 1, 1)
    rows = [(ticker, start + dt.timedelta(days=i), float(c), float(c), float(c), float(c), 100)
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, trade_date date, open double, high double, low double, "
                                       "close double, volume bigint")


def test_log2_differences(spark):
    out = R.log2_returns(bars(spark, [2, 8, 4])).orderBy("trade_date").collect()
    assert [r.log_diff for r in out] == [2.0, -1.0]


def test_growth_summary_example(spark):
    g = R.investment_growth(bars(spark, [100, 110, 99]), start="2000-01-01").first()
    assert math.isclose(g.final_value, 0.99)
    assert math.isclose(g.total_return_pct, -1.0, abs_tol=1e-9)
    assert round(g.range_pct, 2) == 11.11
    assert math.isclose(g.max_drawdown_pct, 10.0)


def test_cumulative_return_drops_first_bar(spark):
    out = R.cumulative_return(bars(spark, [100, 110, 99])).orderBy("trade_date").collect()
    assert len(out) == 2
    assert math.isclose(out[-1].cumulative_return, -0.01)


def test_losses_examples(spark):
    preds = spark.createDataFrame(
        [("m", "test", 1.0, 2.0, 0, [0.75, 0.25, 0.0]), ("m", "test", 0.0, 3.0, 1, [0.25, 0.75, 0.0])],
        "model string, split string, actual double, predicted double, true_class int, class_probs array<double>")
    r = FC.regression_losses(preds).first()
    assert (r.mae, r.mse) == (2.0, 5.0)
    ce = FC.cross_entropy_loss(preds).first()
    assert round(ce.loss, 6) == 0.287682


def test_lag_features_never_see_the_future(spark):
    out = FC.lag_rows(bars(spark, [1, 2, 3, 4, 5, 6])).orderBy("target_date").collect()
    assert [(r.lag_3, r.lag_2, r.lag_1, r.target) for r in out] == [(1, 2, 3, 4), (2, 3, 4, 5), (3, 4, 5, 6)]


def test_split_cut_points(spark):
    rows = FC.chronological_split(FC.lag_rows(bars(spark, list(range(1, 14))))).orderBy("target_date").collect()
    assert [r.split for r in rows] == ["train"] * 8 + ["val"] + ["test"]


def test_fit_predict_recovers_linear_series(spark):
    split = FC.chronological_split(FC.lag_rows(bars(spark, [float(i) for i in range(1, 60)])))
    preds = FC.fit_predict(split).collect()
    assert all(math.isclose(p.predicted, p.actual, rel_tol=1e-9) for p in preds)
    fc = FC.recursive_forecast(split, 3).orderBy("step").collect()
    assert [round(r.predicted, 6) for r in fc] == [60.0, 61.0, 62.0]


def test_series_too_short_to_fit_have_no_forecast(spark):
    short, long = bars(spark, [1, 2, 4, 3, 5], "S"), bars(spark, [float(i) for i in range(1, 60)], "L")
    forecast = lambda rows: FC.recursive_forecast(FC.chronological_split(FC.lag_rows(rows)), 2).collect()
    assert forecast(short) == []
    assert [(r.ticker, r.step) for r in sorted(forecast(short.union(long)), key=lambda r: r.step)] == [("L", 1), ("L", 2)]


def test_scalars(spark):
    df = spark.createDataFrame(
        [("AAPLAAPL", "landing/run=2025-01-01/%5EHSI.csv", "2025-01-02 00:00:00+09:00", 1250000),
         ("Select ABCD", "landing/run=2025-01-01/%255EAEX.csv", "2025-13-02", 1350000),
         ("ABAC", "landing/run=2025-01-01/BRK.B.csv", "nan", 999),
         ("", "x/A.csv.csv", "", 1000),
         ("Q", "x/Q.csv", "2025-02-30", 1050000)],
        "s string, p string, d string, v bigint")
    out = df.select(S.clean_symbol("s").alias("c"), S.file_stem("p").alias("stem"), S.parse_day("d").alias("day"),
                    S.humanize_number("v").alias("h")).collect()
    assert [r.c for r in out] == ["AAPL", "ABCD", "ABAC", "", "Q"]
    assert [r.stem for r in out] == ["^HSI", "%5EAEX", "BRK.B", "A.csv", "Q"]
    assert [r.day for r in out] == [dt.date(2025, 1, 2), None, None, None, None]
    assert [r.h for r in out] == ["1.2M", "1.4M", "999", "1.0K", "1.1M"]


def test_decimal_text(spark):
    df = spark.createDataFrame([("1.5",), ("-2e3",), (".5",), ("nan",), ("N/A",), ("",), ("1,234",), ("123.0",)],
                               "t string")
    got = [r.v for r in df.select(S.parse_decimal("t").alias("v")).collect()]
    assert got == [1.5, -2000.0, 0.5, None, None, None, None, 123.0]


def test_global_rank_matches_single_task_rank(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000, numPartitions=7).select(
        F.col("id"), (F.col("id") * 7919 % 1000).alias("v")).repartition(11)
    got = global_row_number(df, [F.desc("v"), F.asc("id")]).select("rank", "id")
    want = df.select(F.row_number().over(Window.orderBy(F.desc("v"), F.asc("id"))).cast("int").alias("rank"), "id")
    assert got.exceptAll(want).count() == 0 and got.count() == 5000
