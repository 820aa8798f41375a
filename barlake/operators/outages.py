"""Times in which a feed gave no price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feed_outages(messages: DataFrame, max_silence: float = 60) -> DataFrame:
    """Gaps of more than ``max_silence`` seconds between two successive prices of a
    feed, with the number of messages without a price in between.

    ``messages`` (feed, polled_at, priced) holds each message once.  Gaps are
    looked for within each hour of a feed, then between the hours, which are
    bounded by the calendar: no task gets all messages of a busy feed.
    """
    instants = messages.groupBy("feed", F.date_trunc("hour", "polled_at").alias("hour"), "polled_at").agg(
        F.max("priced").alias("priced"), F.count_if(~F.col("priced")).alias("failed"))
    # what fails at the very instant of a price lies in no gap
    failed = F.when(F.col("priced"), 0).otherwise(F.col("failed"))
    within = Window.partitionBy("feed", "hour").orderBy("polled_at")
    counted = instants.select("feed", "hour", "polled_at", "priced", failed.alias("failed")).withColumn("past", F.sum("failed").over(within))
    price = F.struct("polled_at", "past")
    inner = counted.where("priced").select("feed", F.lag(price).over(within).alias("a"), price.alias("b"))

    only = F.when(F.col("priced"), price)
    hours = counted.groupBy("feed", "hour").agg(F.min(only).alias("first"), F.max(only).alias("last"), F.sum("failed").alias("failed"))
    by_hour = Window.partitionBy("feed").orderBy("hour")
    hours = hours.withColumn("earlier", F.sum("failed").over(by_hour) - F.col("failed")).where("first is not null")
    shifted = lambda c: F.struct(F.col(f"{c}.polled_at").alias("polled_at"), (F.col(f"{c}.past") + F.col("earlier")).alias("past"))
    between = hours.select("feed", F.lag(shifted("last")).over(by_hour).alias("a"), shifted("first").alias("b"))

    seconds = (F.unix_micros("b.polled_at") - F.unix_micros("a.polled_at")) / 1e6
    return inner.unionByName(between).select(
        "feed", F.col("a.polled_at").alias("outage_start"), F.col("b.polled_at").alias("outage_end"), seconds.alias("seconds"),
        (F.col("b.past") - F.col("a.past")).alias("failed_messages")).where(F.col("seconds") > max_silence)
