"""Distributed ranking helpers.

A window with no partition key moves every row into one task, so a rank
over a growing set (all tickers, all bars) is computed here without one:
the set is range-sorted across tasks, each task numbers its rows, and a
small per-task offset table (one row per task) turns local numbers into
global ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.sinks.lake import materialize


def global_row_number(df: DataFrame, order: list, rank_col: str = "rank") -> DataFrame:
    """Row number 1..N over a total order, without a single-task window.

    ``order`` must be a total order (end it with a unique key).  The sorted rows
    are stored with their task's number once: sorted again for each use, they
    could be cut into tasks at other places.
    """
    local = Window.partitionBy("_pid").orderBy(*order)
    placed = materialize(df.sparkSession, df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "ranked")
    numbered = placed.withColumn("_n", F.row_number().over(local))
    sizes = numbered.groupBy("_pid").agg(F.max("_n").alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # one row per task: a proven small side
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.select(
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_n")).cast("int").alias(rank_col), *df.columns
    )


def top_k(df: DataFrame, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order with ranks 1..k.

    ``orderBy().limit(k)`` plans as TakeOrderedAndProject: each task keeps
    only its k best rows, so at most k rows per task reach the final merge
    and the numbering window sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (groups are bounded ticker series)."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias(rank_col), *df.columns).filter(F.col(rank_col) <= k)
