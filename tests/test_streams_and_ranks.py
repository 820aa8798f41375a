"""Streams over shuffled part files and after a stop, ranks over many tasks, and
the columns that bar jobs read."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake.operators.ranking import global_row_number
from barlake.plans import market
from barlake.sinks import commits
from barlake.streaming import landed, spot

QUERIES = [spot.spot_price_stream, spot.tick_counter, spot.tick_bars_stream, landed.incremental_bars_stream]


@pytest.fixture(scope="module")
def shuffled(spark, sf0001, tmp_path_factory):
    """The stream tables with their rows spread over four part files."""
    root = str(tmp_path_factory.mktemp("parts"))
    for name, key in (("spot_messages", "msg_id"), ("landed_lines", "line")):
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        rows.repartition(4, F.xxhash64(key)).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_one_file_and_shuffled_parts_agree(spark, sf0001, shuffled, query, monkeypatch):
    whole = sorted(query(spark, sf0001).collect(), key=str)
    monkeypatch.setattr(spot.table_stream, "__defaults__", (1,))
    for start in (spot.start_message_store, landed.start_incremental_bars):
        monkeypatch.setattr(start, "__defaults__", (start.__defaults__[0], 1))
    assert whole and sorted(query(spark, shuffled).collect(), key=str) == whole


def test_a_stop_before_the_commit_repeats_nothing(spark, tmp_path, monkeypatch):
    rows, root = spark.range(5), str(tmp_path)
    with monkeypatch.context() as m:
        m.setattr(commits, "_file_system", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        m.setattr(commits, "committed", lambda *_: False)
        with pytest.raises(RuntimeError):
            commits.write_batch(rows, root, 0)
    assert commits.write_batch(rows, root, 0) and not commits.write_batch(rows, root, 0)
    assert commits.read_batches(spark, root, "id long").count() == 5


def test_text_after_the_object_gives_no_price(spark):
    payloads = ['{"data":{"amount":"1234.5"}}', '{"data":{"amount":"1.5"}} x', '{"data":{"amount":"1.5"}} {"a":1}', '{"data":{"amount":2}}', None,
                '{"data":{"amount":"1.5","note":"a } b"}}', '{"data":{"amount":"1","x":{"y":{"z":{"w":[{"q":2}]}}}}}', '{"data":{"amount":"1.5"}', '{"data":{"amount":"1.5"}}}']
    got = spark.createDataFrame([(p,) for p in payloads], "payload string").select(spot.spot_price().alias("p")).collect()
    assert [r.p for r in got] == [1234.5, None, None, 2.0, None, 1.5, 1.0, None, None]


def test_ranks_are_gapless_over_many_tasks(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        rows = spark.range(400_000).select("id", (F.xxhash64("id") % 1000).alias("v"), F.lit("x").alias("extra"))
        ranked = global_row_number(rows, [F.desc("v"), F.asc("id")])
        assert ranked.agg(F.count("*"), F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (400_000, 400_000, 1, 400_000)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_gainers_read_only_the_columns_they_need(spark, sf0001, capsys):
    market.top_gainers(spark, sf0001).explain("formatted")
    schema = next(x for x in capsys.readouterr().out.splitlines() if "ReadSchema" in x and "trade_date" in x)
    assert {c.split(":")[0] for c in schema.split("<")[1].rstrip(">").split(",")} == {"ticker", "trade_date", "close", "loaded_at"}


def test_counts_and_bars_are_current_after_every_batch(spark, tmp_path):
    # made-up messages; the second batch repeats one, and one comes late for its minute
    at = lambda minute, second: dt.datetime(2025, 12, 1, 0, minute, second)
    row = lambda i, when, price: (i, "A-B", 1, when, when, f'{{"data":{{"amount":"{price}"}}}}')
    batches = [[row(1, at(0, 30), 5), row(2, at(1, 0), 7), row(3, at(1, 1), "x")], [row(2, at(1, 0), 7), row(4, at(0, 10), 3)]]
    seen = []
    for epoch, rows in enumerate(batches):
        for _ in range(2):
            spot.store_messages(spark.createDataFrame(rows, spot.SPOT_SCHEMA), str(tmp_path), epoch, {"counts": spot.feed_counts, "bars": spot.minute_bars})
        bars = [tuple(r)[2:] for r in spot.read_bars(spark, str(tmp_path)).orderBy("minute_start").collect()]
        seen.append((tuple(spot.read_counts(spark, str(tmp_path)).first()), bars))
    one, two = (7.0, 7.0, 7.0, 7.0, 1), (5.0, 5.0, 5.0, 5.0, 1)
    assert seen == [(("A-B", 3, 2), [two, one]), (("A-B", 4, 3), [(3.0, 5.0, 3.0, 5.0, 2), one])]
