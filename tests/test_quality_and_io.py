"""Planted faults in landed files, load precedence, extraction of broken
pages, stream restarts and staged table rewrites."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from barlake.operators import quality as Q
from barlake.plans import quality
from barlake.sources import documents as D
from barlake.sources.landed import LINES_SCHEMA, read_landing_tree

T0 = dt.datetime(2025, 11, 3, 6, 0, 0)
GOOD_HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits,Ticker"


def lines_df(spark, files):
    rows = []
    for path, lines in files.items():
        if not lines:
            rows.append((path, 0, None, T0))
        for i, text in enumerate(lines, start=1):
            rows.append((path, i, text, T0))
    return spark.createDataFrame(rows, LINES_SCHEMA)


def planted(spark):
    # made-up landed files for the test, one fault family per file
    return lines_df(spark, {
        "landing/run=2025-11-03/AAA.csv": [GOOD_HEADER + "\r",
                                            "2025-11-03 00:00:00-05:00,1,2,0.5,1.5,100,0.0,0.0,AAA\r",
                                            GOOD_HEADER + "\r",
                                            "2025-11-04 00:00:00-05:00,1,2,0.5,1.5,0,0.0,0.0,AAA"],
        "landing/run=2025-11-03/BBB.csv": ["Date,Open,High,Low,Close,Dividends,Stock Splits,Ticker",
                                            "2025-11-03,1,0.5,2,1,0.0,0.0,BBB"],
        "landing/run=2025-11-03/%5ECCC.csv": [GOOD_HEADER,
                                               "2025-11-03,nan,2,1,1.5,10,0.0,0.0,CCCCCC",
                                               "2025-11-03,-1,2,1,1.5,10,0.0,0.0,^CCC"],
        "landing/run=2025-11-03/DDD.csv": [],
        "landing/run=2025-11-03/EEE.csv": ["Date,Open,High,Low,Close,Volume,Dividends,Stock Splits",
                                            "2025-11-03,1,2,1,1.5,123.0,0.0,0.0",
                                            "2025-11-04,1,2,1"],
    })


def test_file_checks_find_planted_faults(spark):
    got = {r.file_path.split("/")[-1]: r for r in Q.validate_ticker_files(planted(spark)).collect()}
    assert set(got) == {"AAA.csv", "BBB.csv", "%5ECCC.csv", "EEE.csv"}
    assert got["AAA.csv"].ticker_status == "ok" and got["AAA.csv"].zero_volume == 1
    assert got["BBB.csv"].missing_columns == "Volume" and got["BBB.csv"].high_below_low == 1
    assert got["%5ECCC.csv"].ticker_status == "mixed"
    assert got["%5ECCC.csv"].duplicate_date_lines == 2 and got["%5ECCC.csv"].missing_values == 1
    assert got["%5ECCC.csv"].negative_prices == 1
    assert got["EEE.csv"].ticker_status == "absent" and got["EEE.csv"].missing_values == 2


def test_good_tickers_are_written_by_all_tasks(spark, tmp_path, monkeypatch):
    names = [f"T{i}" for i in range(40)]
    monkeypatch.setattr(quality, "_lines", lambda *_: None)
    monkeypatch.setattr(Q, "good_tickers", lambda _: spark.createDataFrame([(n,) for n in names], "ticker string").repartition(4))
    got = quality.good_tickers(spark, "", f"{tmp_path}/list")
    assert sorted(r.ticker for r in got.collect()) == sorted(names)
    assert len(list((tmp_path / "list").glob("part-*.csv"))) == 4


def test_good_and_problem_tickers(spark):
    lines = planted(spark)
    assert [r.ticker for r in Q.good_tickers(lines).collect()] == ["AAA"]
    issues = {(r.issue, r.ticker) for r in Q.problem_tickers(lines).collect()}
    assert ("empty_file", "DDD") in issues and ("ticker_mixed", "^CCC") in issues
    assert ("any", "AAA") in issues and ("zero_volume", "AAA") in issues


def test_validation_summary_and_missing_tickers(spark):
    lines = planted(spark)
    got = {r.issue: (r.files, r.pct) for r in Q.validation_summary(lines).collect()}
    assert list(got) == list(Q.ISSUES)
    assert {i: n for i, n in got.items() if n[0]} == {
        "empty_file": (1, 20.0), "missing_columns": (2, 40.0), "ticker_absent": (1, 20.0), "ticker_mixed": (1, 20.0), "duplicate_dates": (1, 20.0),
        "missing_values": (2, 40.0), "negative_prices": (1, 20.0), "high_below_low": (1, 20.0), "zero_volume": (1, 20.0)}
    symbols = spark.createDataFrame([("AAA",), ("^CCC",), ("ZZZ",), ("",), (None,), ("ZZZ",)], "symbol string")
    assert [r.symbol for r in Q.missing_tickers(symbols, lines).collect()] == ["ZZZ"]
    assert {r.symbol for r in Q.pending_tickers(symbols, Q.good_tickers(lines)).collect()} == {"^CCC", "ZZZ"}


def test_landed_lines_are_read_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landed_lines.parquet")
    for job in (Q.file_checks, Q.validation_summary, Q.problem_tickers, Q.judged_lines):
        plan = job(lines)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "Join" not in plan


def test_ingest_rejects_whole_files(spark):
    rows, rejects = Q.ingest_landed_files(planted(spark))
    reasons = {r.file_path.split("/")[-1]: r.reason for r in rejects.collect()}
    assert reasons == {"BBB.csv": "missing column Volume", "%5ECCC.csv": "invalid number",
                       "DDD.csv": "no header", "EEE.csv": "missing field"}
    got = rows.orderBy("line_no").collect()
    assert [(r.ticker, r.trade_date, r.volume) for r in got] == [
        ("AAA", dt.date(2025, 11, 3), 100), ("AAA", dt.date(2025, 11, 4), 0)]


def test_landing_tree_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    os.makedirs(os.path.join(root, "run=2025-11-03"))
    with open(os.path.join(root, "run=2025-11-03", "%5EXYZ.csv"), "w", newline="") as f:
        f.write(GOOD_HEADER + "\r\n2025-11-03,1,2,1,1.5,10,0.0,0.0,^XYZ\r\n")
    open(os.path.join(root, "run=2025-11-03", "EMPTY.csv"), "w").close()
    got = read_landing_tree(spark, root).orderBy("file_path", "line_no").collect()
    assert [(r.file_path, r.line_no) for r in got] == [
        ("run=2025-11-03/%5EXYZ.csv", 1), ("run=2025-11-03/%5EXYZ.csv", 2), ("run=2025-11-03/EMPTY.csv", 0)]
    good = Q.good_tickers(read_landing_tree(spark, root)).collect()
    assert [r.ticker for r in good] == ["^XYZ"]


def test_broken_html_gives_rows(spark):
    # made-up pages for the test, one of them deliberately malformed
    pages = spark.createDataFrame([
        (1, "https://x.example.com/u/watchlists/tech", 200,
         "<table class='other'><tr><td>NO</td></tr></table><table class='cwl-symbols x'>"
         "<tr><th>Symbol</th></tr><tr><td>Select AAPL</td></tr><tr><td>MSFTMSFT</td><td>9</td></tr>"),
        (2, "https://x.example.com/dp/B1", 200,
         "<span id='productTitle'>  A &lt;b&gt; </span><div id='availability'><span> In stock </span></div>"),
        (3, "https://x.example.com/dp/B2", 200, "<span id='productTitle'> Lamp </span><span class='a-price-whole'>"
         "12</span><span id='acrCustomerReviewText'>3 ratings</span>"),
    ], "page_id bigint, url string, http_status int, html string")
    cells = D.watchlist_cells(pages).orderBy("row_idx").collect()
    assert [c.raw_symbol for c in cells] == ["Select AAPL", "MSFTMSFT"]
    prods = D.product_listing(pages).collect()
    assert [(p.page_id, p.title, p.price, p.reviews, p.availability) for p in prods] == [
        (3, "Lamp", "12", "3 ratings", "Not Available")]
    tables = D.html_table_cells(pages).collect()
    assert [t.cell for t in sorted(tables, key=lambda t: (t.table_idx, t.row_idx, t.col_idx))] == [
        "NO", "Symbol", "Select AAPL", "MSFTMSFT", "9"]


def test_left_out_end_tags_keep_cells_apart(spark):
    # made-up page without end tags; the inner table's cells are rows of their own
    html = ("<table><thead><tr><th>A<th>B<tbody><tr><td>a<td>b<tr><td>c<table><tr><td>x<td>y</table>d<td>e</table>")
    pages = spark.createDataFrame([(1, "https://x.example.com/p", 200, html)], "page_id bigint, url string, http_status int, html string")
    got = sorted((c.table_idx, c.row_idx, c.col_idx, c.cell) for c in D.html_table_cells(pages).collect())
    assert got == [(0, 0, 0, "A"), (0, 0, 1, "B"), (0, 1, 0, "a"), (0, 1, 1, "b"), (0, 2, 0, "cxyd"), (0, 2, 1, "e"), (1, 0, 0, "x"), (1, 0, 1, "y")]


def test_calendar_gaps_match_a_loop(spark, sf001):
    tables = {t: spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).collect() for t in ("daily_bars", "symbols", "market_holidays")}
    lo, hi = dt.date(2016, 1, 1), dt.date(2025, 11, 28)
    weekdays = [d for d in (lo + dt.timedelta(i) for i in range((hi - lo).days + 1)) if d.weekday() < 5]
    want = {}
    for ticker in {r.ticker for r in tables["daily_bars"] if r.ticker}:
        present = {r.trade_date for r in tables["daily_bars"] if r.ticker == ticker and lo <= r.trade_date <= hi}
        places = {r.exchange for r in tables["symbols"] if r.symbol == ticker}
        closed = {r.holiday_date for r in tables["market_holidays"] if r.exchange in places}
        expected = [d for d in weekdays if d not in closed]
        missing = [d for d in expected if d not in present]
        if present:
            start, end = (sum(map(test, missing)) for test in (lambda d: d < min(present), lambda d: d > max(present)))
            middle = len(missing) - start - end
            label = ("Complete" if not missing else "Scattered" if middle else "Both" if start and end else "Start" if start else "End")
            want[ticker] = (len(expected), len(missing), start, middle, end, ",".join(map(str, missing[:10])), label)
    assert {r.ticker: tuple(r)[1:] for r in quality.calendar_gap_report(spark, sf001).collect()} == want


def test_spot_stream_restart_does_not_repeat(spark, sf001):
    from barlake.streaming import spot

    sink = tempfile.mkdtemp(prefix="spot-sink-", dir="/tmp")
    ck = tempfile.mkdtemp(prefix="spot-ck-", dir="/tmp")
    first = spot.spot_price_stream(spark, sf001, sink, ck).count()
    second = spot.spot_price_stream(spark, sf001, sink, ck)
    assert second.count() == first
    assert second.select("msg_id").distinct().count() == first
    batch = spark.read.parquet(os.path.join(sf001, "spot_messages.parquet")).select(
        "msg_id", spot.spot_price().alias("p")).filter("p IS NOT NULL").select("msg_id").distinct().count()
    assert first == batch


def test_repair_is_bounded_and_repeatable(spark, sf001):
    from barlake.plans import quality

    a = quality.repair_flat_bars(spark, sf001, table=None)
    b = quality.repair_flat_bars(spark, sf001, table=None)
    assert a.exceptAll(b).count() == 0
    fixed = a.filter("is_synthetic").collect()
    for r in fixed:
        assert r.low <= r.open <= r.high and r.low <= r.close <= r.high
        assert r.high <= r.open * 1.02 + 1e-12 and r.low >= r.open * 0.98 - 1e-12


def test_snapshot_reload_replaces(spark, sf001):
    from barlake.plans import exports

    snap = exports.replace_overdue_snapshot(spark, sf001)
    items = spark.read.parquet(os.path.join(sf001, "work_items.parquet"))
    want = items.filter((F.col("status") == "Vencida") & F.col("platform").isNotNull()).count()
    assert snap.agg(F.sum("overdue_count")).first()[0] == want
