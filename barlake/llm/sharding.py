"""Jump consistent hashing: stable keys to shards without a ring table.

A key walks through a fixed sequence of shard counts at which it would move;
its shard is the last stop below the current count.  When one shard is added,
a key either stays or moves into the new shard, which happens to one key in
``shards``.  The walk is a SQL expression, so the assignment needs no shuffle.

Null keys are hashed by the row's text, so that they spread as well; repeated
keys share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import tables

MAX_STOPS = 80
"""Stops followed per key.  Their number is about ln(shards); more than 80 has
a chance below 1e-30 even for a million shards."""


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 .. shards - 1) of a 64-bit key hash."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def stop(state, _):
        at = state["next"]
        share = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        after = F.least((at + 1) / share, F.lit(float(shards))).cast("int")
        return F.when(at < shards, F.struct(at.alias("shard"), after.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).alias("shard"), F.lit(0).alias("next"))
    stops = F.sequence(F.lit(1), F.lit(min(shards, MAX_STOPS)))
    return F.aggregate(stops, start, stop, lambda state: state["shard"])


def stable_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Hash of the id; rows without an id are told apart by their text."""
    return F.xxhash64(F.col(doc_id), F.when(F.col(doc_id).isNull(), F.col(text)))


def with_shard(docs: DataFrame, shards: int, column: str = "shard") -> DataFrame:
    """``docs`` with the shard of each row; an existing column of that name is
    replaced."""
    return docs.withColumn(column, jump_shard(stable_key(), shards))


def with_slots(rows: DataFrame, key: str, groups: int = 1024) -> DataFrame:
    """Number the rows of each ``shard`` without gaps from 0, as ``slot``.

    A shard's rows are dealt into ``groups`` by the hash in column ``key``;
    rows are ranked within a group and shifted by the sizes of the groups
    before it, so no task sorts a whole shard.
    """
    rows = rows.withColumn("_group", F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(groups)))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_group").agg(F.count("*").alias("_n"))
              .select("shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("shard", "_group").orderBy(key, *[c for c in rows.columns if c not in (key, "shard", "_group")])
    return (rows.withColumn("_rank", F.row_number().over(within).cast("long") - 1)
            .join(starts, ["shard", "_group"])
            .withColumn("slot", F.col("_start") + F.col("_rank"))
            .drop("_group", "_rank", "_start"))


def shard_assignment(spark: SparkSession, base: str, shards: int = 24) -> DataFrame:
    """Shard, place within it and the shard after adding one, per document."""
    key = stable_key()
    text = F.col("text")
    rows = tables.documents(spark, base).select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), key.alias("_key"))
    placed = tables.stored(
        rows.withColumns({"shard": jump_shard(F.col("_key"), shards), "grown_shard": jump_shard(F.col("_key"), shards + 1)}),
        "sharded")
    return with_slots(placed, "_key").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
