"""Incremental bar table from landed fetch files.

Fetch runs overlap (each re-fetches a trailing window), so the same
(ticker, date) lands many times, and a file's lines may be spread over
micro-batches.  Each batch commits the headers it brought, the bars of all
lines whose header is known, and the lines that still wait for theirs; a
waiting line is taken up by the batch that brings its header.  Readers get the
earliest landing of each key over all batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.scalars import parse_day, parse_decimal, truncate_to_long
from barlake.sinks.commits import read_batches, write_batch
from barlake.sources.landed import LINES_SCHEMA, data_lines, field, headers
from barlake.streaming.spot import _dirs, _run, table_stream

BAR_SCHEMA = ("ticker string, trade_date date, landed_at timestamp, file_path string, line_no int, "
              "open double, high double, low double, close double, volume bigint")
LINE_SCHEMA = "file_path string, line_no int, line string, landed_at timestamp"
VALUES = ("open", "high", "low", "close", "volume", "file_path", "landed_at")


def usable_bars(lines: DataFrame, header_lines: DataFrame) -> DataFrame:
    """Bars from landed lines whose field count equals their header's and
    whose date and close parse."""
    dl = data_lines(lines, headers(header_lines)).filter(F.size("fields") == F.size("header"))
    tick = field("Ticker")
    return dl.select(
        F.when(tick.isNotNull() & (tick != ""), tick).otherwise(F.col("stem")).alias("ticker"),
        parse_day(field("Date")).alias("trade_date"), "landed_at", "file_path", F.col("line_no").cast("int").alias("line_no"),
        parse_decimal(field("Open")).alias("open"), parse_decimal(field("High")).alias("high"),
        parse_decimal(field("Low")).alias("low"), parse_decimal(field("Close")).alias("close"),
        truncate_to_long(parse_decimal(field("Volume"))).alias("volume"),
    ).filter(F.col("trade_date").isNotNull() & F.col("close").isNotNull())


def store_lines(df: DataFrame, sink: str, epoch: int) -> None:
    """Commit one micro-batch of lines in three steps, each done once."""
    spark, part = df.sparkSession, lambda name: os.path.join(sink, name)
    lines = df.select("file_path", F.col("line_no").cast("int").alias("line_no"), "line", "landed_at")
    new_headers = lines.where("line_no = 1")
    write_batch(new_headers, part("headers"), epoch)
    known = read_batches(spark, part("headers"), LINE_SCHEMA)
    of = lambda rows, heads, how: rows.join(heads.select("file_path").distinct(), "file_path", how).select(*lines.columns)
    waiting = read_batches(spark, part("waiting"), LINE_SCHEMA)
    ready = of(lines, known, "left_semi").unionByName(of(waiting, new_headers, "left_semi"))
    write_batch(usable_bars(ready, of(known, ready, "left_semi")), part("bars"), epoch)
    write_batch(of(lines, known, "left_anti"), part("waiting"), epoch)


def start_incremental_bars(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           trigger: str | None = "1 minute", max_files: int = 64):
    stream = table_stream(spark, source, "landed_lines", LINES_SCHEMA, max_files)
    return _run(stream.writeStream.foreachBatch(lambda df, epoch: store_lines(df, sink, epoch))
                .option("checkpointLocation", checkpoint), trigger)


def read_bar_table(spark: SparkSession, sink: str) -> DataFrame:
    """The earliest landing of each (ticker, trade_date)."""
    rows = read_batches(spark, os.path.join(sink, "bars"), BAR_SCHEMA)
    first = rows.groupBy("ticker", "trade_date").agg(F.min(F.struct(*[c for c in rows.columns if c not in ("ticker", "trade_date")])).alias("r"))
    return first.select("ticker", "trade_date", *[F.col(f"r.{c}").alias(c) for c in VALUES])


def incremental_bars_stream(spark: SparkSession, base: str, sink: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    sink, checkpoint = _dirs(spark, "incremental_bars", sink, checkpoint)
    start_incremental_bars(spark, base, sink, checkpoint, trigger=None)
    return read_bar_table(spark, sink)
