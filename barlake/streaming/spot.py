"""Spot-price streams: prices per message, running counts and minute bars.

All three keep the same kind of message store.  A micro-batch is stored as one
committed batch without the messages that earlier batches hold, so late,
redelivered and replayed messages all count once, however late they come.
Counts and bars are stored per micro-batch too, as partial aggregates of its new
messages; readers merge them, so they are current after every batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.scalars import parse_decimal
from barlake.report import report
from barlake.session import checkpoint_root, fresh_dir, run_id, use_utc
from barlake.sinks.commits import committed, read_batch, read_batches, write_batch

SPOT_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("collector_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])
PAYLOAD_SCHEMA = "message struct<data struct<amount string>>, complete boolean"


def table_stream(spark: SparkSession, folder: str, table: str, schema, max_files: int = 64) -> DataFrame:
    """Stream of a stored table, whether it is one Parquet file or a folder of
    part files: as a pattern, its path matches either."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
            .parquet(os.path.join(folder, f"{table}.parque[t]")))


def spot_price(payload: str = "payload") -> F.Column:
    """data.amount as a number; commas, missing amounts, error payloads,
    broken JSON and text after the closing brace give NULL.

    Spark's parser stops at the end of a value, so the payload is read as one
    field of an object whose next field shows that nothing followed it."""
    whole = F.concat(F.lit('{"message":'), F.col(payload), F.lit(',"complete":true}'))
    read = F.from_json(whole, PAYLOAD_SCHEMA, {"allowSingleQuotes": "false"})
    return F.when(read["complete"], parse_decimal(read["message"]["data"]["amount"]))


MESSAGE_SCHEMA = "msg_id bigint, feed string, polled_at timestamp, received_at timestamp, price double, payload string"


def _dirs(spark: SparkSession, name: str, sink: str | None, checkpoint: str | None):
    sink = sink or fresh_dir(spark, "streams", name)
    checkpoint = checkpoint or os.path.join(checkpoint_root(spark), "streams", name, run_id())
    return sink, checkpoint


def _run(query_builder, trigger: str | None):
    w = query_builder
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    q = w.start()
    if trigger is None:
        q.awaitTermination()
    return q


def store_messages(df: DataFrame, sink: str, epoch: int, summaries: dict | None = None) -> None:
    """Commit the messages of ``df`` that the store does not hold yet, then for
    each of ``summaries`` what it makes of them, under its name.

    A redelivered message repeats its poll time, so only the stored messages
    of the batch's time span are read.
    """
    spark = df.sparkSession
    if not committed(spark, sink, epoch):
        first, last = df.agg(F.min("polled_at"), F.max("polled_at")).first()
        held = read_batches(spark, sink, MESSAGE_SCHEMA).where(F.col("polled_at").between(F.lit(first), F.lit(last)))
        new = df.dropDuplicates(["msg_id"]).join(held.select("msg_id"), "msg_id", "left_anti").withColumn("price", spot_price())
        write_batch(new.select("msg_id", "feed", "polled_at", "received_at", "price",
                               F.when(F.col("price").isNull(), F.col("payload")).alias("payload")), sink, epoch)
    for name, summary in (summaries or {}).items():
        write_batch(summary(read_batch(spark, sink, epoch, MESSAGE_SCHEMA)), os.path.join(sink, name), epoch)


def start_message_store(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        trigger: str | None = "3 seconds", max_files: int = 64, *, summaries: dict | None = None):
    """Store landed messages per micro-batch.  ``trigger=None`` processes what
    has landed and stops."""
    use_utc(spark)
    rows = table_stream(spark, source, "spot_messages", SPOT_SCHEMA, max_files)
    return _run(rows.writeStream.foreachBatch(lambda df, epoch: store_messages(df, sink, epoch, summaries))
                .option("checkpointLocation", checkpoint), trigger)


def _stored(spark: SparkSession, base: str, name: str, sink: str | None, checkpoint: str | None,
            summaries: dict | None = None) -> str:
    """The store after all landed messages are in."""
    sink, checkpoint = _dirs(spark, name, sink, checkpoint)
    start_message_store(spark, base, sink, checkpoint, trigger=None, summaries=summaries)
    return sink


def spot_price_stream(spark: SparkSession, base: str, sink: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Process the landed messages once (as a restartable stream) and return
    the priced rows stored so far."""
    rows = read_batches(spark, _stored(spark, base, "spot_prices", sink, checkpoint), MESSAGE_SCHEMA)
    report(f"spot_price_stream: {rows.where('price is null').count()} unparsable messages")
    return rows.where("price is not null").select("msg_id", "feed", "polled_at", "received_at", "price")


COUNT_SCHEMA = "feed string, messages bigint, priced bigint"
TICK = "struct<polled_at: timestamp, msg_id: bigint, price: double>"
BAR_SCHEMA = f"feed string, minute_start timestamp, first {TICK}, last {TICK}, high double, low double, ticks bigint"


def feed_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("feed").agg(F.count("*").alias("messages"), F.count("price").alias("priced"))


def read_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Messages and priced messages per feed up to the last batch."""
    return (read_batches(spark, os.path.join(sink, "counts"), COUNT_SCHEMA).groupBy("feed")
            .agg(F.sum("messages").alias("messages"), F.sum("priced").alias("priced")))


def tick_counter(spark: SparkSession, base: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Messages and priced messages per feed; every micro-batch adds its counts."""
    return read_counts(spark, _stored(spark, base, "tick_counts", sink, checkpoint, {"counts": feed_counts}))


def minute_bars(messages: DataFrame) -> DataFrame:
    """One-minute bars per feed; the first and last tick carry their times, so
    bars of the same minute can be merged."""
    tick = F.struct("polled_at", "msg_id", "price")
    bars = messages.where("price is not null").groupBy("feed", F.window("polled_at", "1 minute").alias("w")).agg(
        F.min(tick).alias("first"), F.max(tick).alias("last"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.count("*").alias("ticks"))
    return bars.select("feed", F.col("w.start").alias("minute_start"), "first", "last", "high", "low", "ticks")


def read_bars(spark: SparkSession, sink: str) -> DataFrame:
    """Minute bars up to the last batch.  A minute that spans batches, or gets late
    messages, has a bar from each of them; they merge to the bar of all ticks."""
    bars = read_batches(spark, os.path.join(sink, "bars"), BAR_SCHEMA).groupBy("feed", "minute_start").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.sum("ticks").alias("ticks"))
    return bars.select("feed", "minute_start", F.col("first.price").alias("open"), "high", "low",
                       F.col("last.price").alias("close"), "ticks")


def tick_bars_stream(spark: SparkSession, base: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Minute bars of the landed messages; every micro-batch appends the bars of
    its new messages to the bar table, once."""
    return read_bars(spark, _stored(spark, base, "tick_bars", sink, checkpoint, {"bars": minute_bars}))
