"""Studies against plain loops over the same bars, and files with their own headers."""

import datetime as dt
from collections import defaultdict

from barlake.operators import quality as Q
from barlake.operators.studies import reconcile_loads, rsi_trades
from barlake.plans import quality, studies
from barlake.plans.extract import news_articles
from barlake.sources.landed import read_csv_tree
from conftest import assert_same_rows


def series(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.ticker, r.trade_date)):
        out[r.ticker].append(r)
    return out


def plain_trades(bars):
    trades = []
    for ticker, rows in bars.items():
        entry, n = None, 0
        for i, r in enumerate(rows):
            if entry is None and r.rsi_14 is not None and r.rsi_14 < 30:
                entry, n = i, n + 1
            elif entry is not None and r.rsi_14 is not None and r.rsi_14 > 70:
                e = rows[entry]
                trades.append((ticker, n, e.trade_date, e.close, r.trade_date, r.close, i - entry, (r.close / e.close - 1) * 100))
                entry = None
        if entry is not None:
            e = rows[entry]
            trades.append((ticker, n, e.trade_date, e.close, None, None, len(rows) - 1 - entry, (rows[-1].close / e.close - 1) * 100))
    return trades


def test_a_trade_and_an_open_one(spark):
    rows = [("A", dt.date(2025, 1, 1 + i), 10.0 + i, rsi) for i, rsi in enumerate([None, 25.0, 20.0, None, 75.0, 80.0, 28.0])]
    got = rsi_trades(spark.createDataFrame(rows, "ticker string, trade_date date, close double, rsi_14 double")).orderBy("trade_no").collect()
    assert [(r.entry_date.day, r.exit_date and r.exit_date.day, r.bars_held) for r in got] == [(2, 5, 3), (7, None, 0)]


def test_loads_reconcile_as_in_a_loop(spark, sf001):
    new, _ = Q.ingest_landed_files(spark.read.parquet(f"{sf001}/landed_lines.parquet"))
    old_rows = [r for r in spark.read.parquet(f"{sf001}/daily_bars.parquet").collect() if r.ticker]
    sides = {"old": {}, "new": {}}
    low = lambda v: (0, 0) if v is None or v != v else (1, v)
    for r in sorted(old_rows, key=lambda r: (r.loaded_at, low(r.close))):
        sides["old"][r.ticker, r.trade_date] = r.close
    for r in sorted(new.collect(), key=lambda r: (r.landed_at, r.file_path, r.line_no)):
        sides["new"][r.ticker, r.trade_date] = r.close
    per = defaultdict(lambda: {"old": {}, "new": {}})
    for side, rows in sides.items():
        for (ticker, day), close in rows.items():
            if close is not None and close > 0:
                per[ticker][side][day] = close
    want = []
    for ticker, both in per.items():
        old, fresh = both["old"], both["new"]
        shared = sorted(old.keys() & fresh.keys())
        changed = [d for d in shared if abs(fresh[d] - old[d]) > 0.001 * old[d]]
        lost = [d for d in old.keys() - fresh.keys() if fresh and min(fresh) <= d <= max(fresh)]
        want.append((ticker, len(old), len(fresh), len(shared), len(changed), changed[0] if changed else None,
                     sum(fresh[d] / old[d] for d in shared) / len(shared) if shared else None, len(fresh.keys() - old.keys()), len(lost)))
    assert_same_rows(studies.reconcile_loads(spark, sf001).collect(), want)


def test_reconciled_days(spark):
    day = lambda n: dt.date(2025, 1, n)
    old = spark.createDataFrame([("A", day(1), 1.0), ("A", day(2), 1.0), ("A", day(3), 1.0), ("A", day(4), 1.0), ("B", day(1), 2.0)], "ticker string, trade_date date, close double")
    new = spark.createDataFrame([("A", day(2), 2.0), ("A", day(4), 1.0005), ("A", day(5), 1.0), ("C", day(1), -1.0)], old.schema)
    got = {r.ticker: tuple(r)[1:] for r in reconcile_loads(old, new).collect()}
    assert got == {"A": (4, 3, 2, 1, day(2), (2 + 1.0005) / 2, 1, 1), "B": (1, 0, 0, 0, None, None, 0, 0)}


def test_a_tree_of_files_with_their_own_headers(spark, tmp_path):
    # made-up files, each with a fault of its own
    files = {
        "run=1/a b/%5EX+Y.csv": "Close,Date,Ticker\r\n1.5,2025-01-02 00:00:00-05:00,\r\n\r\nClose,Date,Ticker\r\n2,x,ZZ\r\n1,2025-01-03\r\n1,2,3,4\r\n",
        "deep/er/B.csv": "Date,Open,Volume,Capital Gains\n2025-01-02,nan,12.9,1e1\n2025-01-02,nan,12.9,1e1\n",
        "E.csv": "", "header.csv": "Date,Open\n", "skip.txt": "Date\n2025-01-01\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    day = dt.date(2025, 1, 2)
    first, second = "run=1/a b/%5EX+Y.csv", "deep/er/B.csv"
    want = [(first, "^X+Y", day, 0.0, 0.0, 0.0, 1.5, 0, 0.0, 0.0, 0.0), (first, "ZZ", None, 0.0, 0.0, 0.0, 2.0, 0, 0.0, 0.0, 0.0),
            (first, "^X+Y", dt.date(2025, 1, 3), 0.0, 0.0, 0.0, 1.0, 0, 0.0, 0.0, 0.0),
            *[(second, "B", day, None, 0.0, 0.0, 0.0, 12, 0.0, 0.0, 10.0)] * 2]
    assert_same_rows(read_csv_tree(spark, str(tmp_path)).collect(), want)
    assert_same_rows(quality.ingest_csv_tree(spark, f"file:{tmp_path}/", "tree_test").collect(), want)
    assert {r.ticker: r.rows for r in spark.table("tree_test_tickers").collect()} == {"^X+Y": 2, "ZZ": 1, "B": 2}
