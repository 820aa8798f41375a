"""Versions of daily bars with the time in which each was the latest known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.scalars import nan_to_null

VALUES = ("open", "high", "low", "close", "volume")


def bar_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every version of each bar of the historic rows ``old`` and the ingested
    landed lines ``new``.

    Of rows known from the same instant the one that the merged view prefers
    counts: a new one before an old one, then the larger file and line, or the
    larger values.  A row that repeats the values of the version before it is none
    of its own.  Copies merge before the shuffle; a bar then has at most one row
    per load.
    """
    def load(is_new: bool, path, line, value):
        return F.struct(F.lit(is_new).alias("is_new"), path.cast("string").alias("file_path"), line.cast("bigint").alias("line_no"),
                        *[value(c).alias(c) for c in ("close", "volume", "open", "high", "low")]).alias("r")

    none = F.lit(None)
    historic = old.where("ticker is not null").select(
        "ticker", "trade_date", F.col("loaded_at").alias("known_from"),
        load(False, none, none, lambda c: F.col(c) if c == "volume" else nan_to_null(c)))
    landed = new.select("ticker", "trade_date", F.col("landed_at").alias("known_from"), load(True, F.col("file_path"), F.col("line_no"), F.col))
    loads = historic.unionByName(landed).groupBy("ticker", "trade_date", "known_from").agg(F.max("r").alias("r"))

    order = Window.partitionBy("ticker", "trade_date").orderBy("known_from")
    seen = F.struct(*[F.col(f"r.{c}").cast("bigint" if c == "volume" else "float").alias(c) for c in VALUES])
    changed = loads.withColumn("seen", seen).withColumn("before", F.lag("seen").over(order)).where(~F.col("seen").eqNullSafe(F.col("before")))
    return changed.select(
        "ticker", "trade_date", F.row_number().over(order).alias("version"), "known_from", F.lead("known_from").over(order).alias("known_until"),
        *[f"r.{c}" for c in VALUES], F.when(F.col("r.is_new"), "new").otherwise("old").alias("source"))


def known_at(versions: DataFrame, instant: str) -> DataFrame:
    """The bars as they were known at ``instant``, at most one per ticker and date."""
    at = F.lit(instant).cast("timestamp")
    return versions.where((F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at)))
