"""Fetch plans, reports, indexes, peers, outages and bar versions against plain loops."""

import datetime as dt
from collections import defaultdict

import numpy as np

from barlake.operators import forecast, groups, history, outages, peers
from barlake.operators.bars import ticker_sectors
from barlake.operators.returns import daily_return
from barlake.plans import market, studies
from barlake.plans.extract import watchlist_universe
from barlake.streaming.spot import spot_price
from conftest import assert_same_rows

BARS = "ticker string, trade_date date, close double"


def day(n):
    return dt.date(2025, 1, 1) + dt.timedelta(n - 1)


def test_peers_do_not_depend_on_the_blocks(spark, sf001):
    returns = market.series(spark, sf001).select("ticker", "trade_date", daily_return().alias("r")).where("r is not null")
    assert_same_rows(peers.closest_peers(returns, block_tickers=7).collect(), studies.closest_peers(spark, sf001).collect())


def test_a_ticker_flat_on_the_shared_days_is_no_peer(spark):
    rows = [("A", day(n), float(n % 3)) for n in range(1, 9)] + [("B", day(n), float(n % 3) * 2 + 1) for n in range(1, 9)]
    rows += [("C", day(n), 0.1 if n < 9 else 5.0) for n in range(1, 12)] + [("D", day(n), 0.0) for n in range(1, 12)]
    found = peers.closest_peers(spark.createDataFrame(rows, "ticker string, trade_date date, r double"), min_days=5)
    assert [(r.ticker, r.peer, r.shared_days, round(r.correlation, 9)) for r in found.orderBy("ticker").collect()] == [("A", "B", 8, 1.0), ("B", "A", 8, 1.0)]
    assert peers.closest_peers(spark.createDataFrame([], "ticker string, trade_date date, r double")).count() == 0


def test_versions_of_a_bar(spark):
    at = lambda hour: dt.datetime(2025, 2, 1, hour)
    old = [("A", day(1), at(1), 1.0, 5), ("A", day(1), at(1), 1.0, 5), ("A", day(1), at(2), 1.0 + 1e-12, 5), ("A", day(1), at(3), 2.0, 5),
           ("A", day(1), at(5), float("nan"), 5), ("A", day(1), at(6), None, 5), (None, day(1), at(1), 1.0, 5)]
    new = [("A", day(1), at(3), "f", 2, 1.5, 5), ("A", day(1), at(3), "f", 1, 9.0, 5), ("A", day(1), at(4), "g", 1, 1.0, 5)]
    prices = {c: "close" for c in ("open", "high", "low")}
    wide = lambda rows, schema: spark.createDataFrame(rows, schema).selectExpr("*", *[f"{v} as {k}" for k, v in prices.items()])
    versions = history.bar_versions(wide(old, "ticker string, trade_date date, loaded_at timestamp, close double, volume bigint"),
                                    wide(new, "ticker string, trade_date date, landed_at timestamp, file_path string, line_no int, close double, volume bigint"))
    got = [(r.version, r.known_from.hour, r.known_until and r.known_until.hour, r.close, r.source) for r in versions.orderBy("version").collect()]
    assert got == [(1, 1, 3, 1.0, "old"), (2, 3, 4, 1.5, "new"), (3, 4, 5, 1.0, "new"), (4, 5, None, None, "old")]
    assert [[r.version for r in history.known_at(versions, f"2025-02-01 {h}:00:00").collect()] for h in ("00", "02", "03", "09")] == [[], [1], [2], [4]]


def test_monthly_refits_match_a_loop(spark, sf001):
    want = []
    rows = defaultdict(list)
    for r in market.series(spark, sf001).orderBy("ticker", "trade_date").collect():
        rows[r.ticker].append((r.trade_date, r.close))
    for ticker, bars in rows.items():
        lags = [(bars[i][0], [1.0, *(bars[i - k][1] for k in (1, 2, 3))], bars[i][1]) for i in range(3, len(bars))]
        for month in sorted({d.replace(day=1) for d, _, _ in lags}):
            past = [(x, close) for d, x, close in lags if d < month]
            x, y = np.array([p[0] for p in past]), np.array([p[1] for p in past])
            if len(past) >= 30 and np.linalg.matrix_rank(x) == 4:
                beta = np.linalg.lstsq(x, y, rcond=None)[0]
                want += [(ticker, d, month, close, float(beta @ x), x[1]) for d, x, close in lags if d.replace(day=1) == month]
        if len(want) > 3000:
            break
    seen = {w[0] for w in want}
    got = forecast.walk_forward(forecast.lag_rows(market.series(spark, sf001))).collect()
    assert want
    assert_same_rows([r for r in got if r.ticker in seen], want, rel=1e-6)
    summary = {r.ticker: r for r in studies.walk_forward_test(spark, sf001).collect()}
    one = want[0][0]
    own = [w for w in want if w[0] == one]
    assert summary[one].predictions == len(own) and summary[one].months == len({w[2] for w in own})
    assert np.isclose(summary[one].model_error, np.mean([abs(w[4] - w[3]) / w[3] for w in own]))
    assert np.isclose(summary[one].naive_error, np.mean([abs(w[5] - w[3]) / w[3] for w in own]))


def test_a_flat_series_has_no_refit_predictions(spark):
    bars = spark.createDataFrame([("A", day(n), 7.1) for n in range(1, 90)], BARS)
    assert forecast.walk_forward(forecast.lag_rows(bars)).count() == 0


def test_watchlists_by_the_gains_of_their_members(spark):
    members = spark.createDataFrame([("B", "x"), ("A", "x"), ("A", "x"), ("C", "x"), ("Z", "y"), ("A", None)], "symbol string, slug string")
    bars = spark.createDataFrame([("A", day(1), 1.0), ("A", day(2), 9.0), ("A", day(3), 2.0), ("B", day(1), 2.0), ("B", day(2), 4.0), ("C", day(1), 1.0)], BARS)
    assert_same_rows(groups.watchlist_performance(members, bars).collect(), [("x", 3, 2, 100.0, "A", 100.0), ("y", 1, 0, None, None, None)])


def test_outages_match_a_loop(spark, sf0001):
    messages = spark.read.parquet(f"{sf0001}/spot_messages.parquet").dropDuplicates(["msg_id"]).select("feed", "polled_at", spot_price().isNotNull().alias("priced"))
    feeds = defaultdict(lambda: ([], []))
    for r in messages.collect():
        feeds[r.feed][r.priced].append(r.polled_at)
    want = []
    for feed, (failed, priced) in feeds.items():
        times = sorted(set(priced))
        for a, b in zip(times, times[1:]):
            if b - a > dt.timedelta(seconds=1500):
                want.append((feed, a, b, (b - a).total_seconds(), sum(a < t < b for t in failed)))
    assert any(w[-1] for w in want)
    assert_same_rows(studies.feed_outages(spark, sf0001, 1500).collect(), want)


def test_an_outage_over_hours_counts_failures_between_prices_only(spark):
    at = lambda hour, minute: dt.datetime(2025, 1, 1, hour, minute)
    rows = [(at(1, 0), False), (at(1, 50), True), (at(1, 50), False), (at(1, 55), False), (at(2, 10), False), (at(4, 5), False),
            (at(4, 10), True), (at(4, 10), True), (at(4, 11), True), (at(4, 30), False)]
    found = outages.feed_outages(spark.createDataFrame([("f", *r) for r in rows], "feed string, polled_at timestamp, priced boolean")).collect()
    assert [tuple(r) for r in found] == [("f", at(1, 50), at(4, 10), 8400.0, 3)]
