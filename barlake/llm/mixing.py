"""Mixing sources to target weights by exact block quotas.

1. *Targets.*  Each source gets a share of the wanted words by weight, but at
   most ``cap`` times its own size; what is cut off is shared out again among
   the rest by weight.
2. *Blocks.*  A source's documents are dealt by hash into a fixed number of
   blocks.  Whole passes over a source take every block; the rest of a target
   is filled with disjoint blocks in a permuted order, each taken if it fits.
3. *Splitting tree.*  All drawn blocks start at the root.  Each node sends a
   random half of its blocks left and the others right, so the numbers per
   source follow a multivariate hypergeometric law while every quota stays
   exact.  The leaves are the output shards.
4. Each shard is shuffled on its own by a hash order.

Every choice is a hash, so reruns agree.  The plan has at most ``blocks`` rows
per source whatever the corpus size.  A null source is a source of its own; null and empty texts have
size 0 and are never drawn more often than their block; an empty table gives
an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm import tables

WEIGHTS = (5, 2, 1)
BLOCKS = 512
BROADCAST_ROWS = 200_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(tables.WORD)), F.lit(0)).cast("long")


def block_of(blocks: int, doc_id: str = "doc_id") -> Column:
    return F.pmod(F.xxhash64(doc_id, F.lit("block")), F.lit(blocks)).cast("int")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Target words per source from a table (source, source_size).

    Sources take the weights in turn by code point, null last.  Sorted by
    size per weight, sources hit their cap first at the front: row i is capped
    when the level that the rows from i on would share reaches its cap.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("_full", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (sizes.withColumn("_weight", weight)
            .withColumn("_cap", F.col("source_size") * cap)
            .withColumn("_full", F.col("_cap") / F.col("_weight"))
            .withColumn("_wanted", F.sum("source_size").over(everything) * share))
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("_wanted") - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))) / F.sum("_weight").over(onward)
    rows = rows.withColumn("_level", level).withColumn("_capped", F.col("_level") >= F.col("_full"))
    open_level = F.min(F.when(~F.col("_capped"), F.struct("_full", "source", "_level"))).over(everything)["_level"]
    return rows.select("source", "source_size",
                       F.when(F.col("_capped"), F.col("_cap")).otherwise(open_level * F.col("_weight")).alias("target"))


def _fitting_blocks(order: Column, room: Column) -> Column:
    """Blocks taken in the given order, each only if its words still fit."""
    empty = F.struct(room.alias("room"), F.array().cast("array<int>").alias("taken"))

    def take(state, b):
        return F.when(b["words"] <= state["room"],
                      F.struct((state["room"] - b["words"]).alias("room"),
                               F.concat(state["taken"], F.array(b["block"])).alias("taken"))).otherwise(state)

    return F.aggregate(order, empty, take, lambda state: state["taken"])


def block_plan(sized: DataFrame, blocks: int = BLOCKS, **shares) -> DataFrame:
    """How often each block is taken: (source, block, source_size, target,
    copies), from a table (source, block, size)."""
    words = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    order = F.sort_array(F.collect_list(F.struct(
        F.xxhash64("source", "block", F.lit("draw")).alias("place"), "block", "words")))
    per_source = words.groupBy("source").agg(F.sum("words").alias("source_size"), order.alias("order"))
    plan = (per_source.join(targets(per_source.select("source", "source_size"), **shares)
                            .withColumnsRenamed({"source": "_source", "source_size": "_size"}),
                            F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("extra", _fitting_blocks(F.col("order"), F.col("target") - F.col("passes") * F.col("source_size"))))
    return (plan.select("source", "source_size", "target", "passes", "extra", F.explode("order").alias("b"))
            .select("source", F.col("b.block").alias("block"), "source_size", "target",
                    F.least(F.col("passes") + F.array_contains("extra", F.col("b.block")).cast("int"), F.lit(2))
                    .cast("int").alias("copies")))


def split_among_shards(plan: DataFrame, depth: int = 6) -> DataFrame:
    """Deal every drawn block to one of ``2 ** depth`` shards down the tree."""
    drawn = plan.where("copies > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    drawn = drawn.withColumn("shard", F.lit(0))
    for level in range(depth):
        here = Window.partitionBy("shard")
        rank = F.row_number().over(here.orderBy(F.xxhash64("source", "block", "copy", F.lit(level)), "source", "block", "copy"))
        left = rank <= F.ceil(F.count("*").over(here) / 2)
        drawn = drawn.withColumn("shard", F.col("shard") * 2 + F.when(left, 0).otherwise(1))
    return drawn


def mix(docs: DataFrame, blocks: int = BLOCKS, depth: int = 6, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as their block is drawn,
    shard by shard, each shard in a shuffled order."""
    sized = docs.select("source", block_of(blocks).alias("block"), word_count(F.col("text")).alias("size"))
    dealt = tables.stored(split_among_shards(tables.stored(block_plan(sized, blocks, **shares), "mix-plan"), depth), "mix-shards")
    if dealt.count() <= BROADCAST_ROWS:
        dealt = F.broadcast(dealt)
    mixed = tables.packed(docs).join(dealt, F.col("row.source").eqNullSafe(F.col("source")) & (block_of(blocks, "row.doc_id") == F.col("block")))
    ordered = mixed.repartition("shard").sortWithinPartitions("shard", F.xxhash64("row.doc_id", "copy", F.lit("order")))
    return tables.unpacked(ordered, docs)


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """Words taken from each document by a mix of half as much again as the
    corpus, with the sources' sizes and targets."""
    sized = tables.stored(
        tables.documents(spark, base).select("doc_id", "source", block_of(BLOCKS).alias("block"),
                                             word_count(F.col("text")).alias("size")), "mix-sized")
    plan = tables.stored(block_plan(sized), "mix-plan")
    shards = (split_among_shards(plan).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    plan = plan.alias("p").join(shards.alias("s"), F.expr("p.source <=> s.source and p.block = s.block"), "left").select("p.*", "s.shards")
    return (sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d.block = p.block"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "shards"))
