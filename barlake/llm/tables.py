"""Readers for the corpus tables and an empty-safe way to store stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.sinks.lake import materialize
from barlake.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BITMAP = 32_768
BITS_PER_KEY, MOST_BITMAPS = 32, 16_384
"""Of the filter for wanted rows; MOST_BITMAPS take 64 MB."""


def documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def benchmark(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "benchmark")


def labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "labels")


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings")


def conversations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "conversations")


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` as one struct column ``row``, so that columns added beside it
    clash with none of the table's own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def unpacked(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` from ``row``, with another ``text`` if given."""
    return rows.select(*[(text if c == "text" and text is not None else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def likely(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` are in ``wanted``, and a few others, found without
    moving them.

    Each wanted key sets one bit in bitmaps that every task gets.  About one other row
    in 32 meets a set bit; more do if over 16 million keys are wanted."""
    bitmaps = min(MOST_BITMAPS, wanted.count() * BITS_PER_KEY // BITMAP + 1)
    place = F.pmod(F.xxhash64(*keys), F.lit(bitmaps * BITMAP))
    bits = (wanted.select(F.floor(place / BITMAP).alias("_bitmap"), (place % BITMAP).alias("_bit"))
            .groupBy("_bitmap").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumns({"_bitmap": F.floor(place / BITMAP), "_bit": place % BITMAP}).join(F.broadcast(bits), "_bitmap")
            .where(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns))


WHILE_STORING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
"""Shuffle files go once a stage is written, since it is read back from there; long
texts reach Python a few megabytes at a time."""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a stage to the shared checkpoint folder and read it back, so that
    a lost executor costs only a re-read."""
    conf = df.sparkSession.conf
    before = {key: conf.get(key) for key in WHILE_STORING}
    try:
        for key, value in WHILE_STORING.items():
            conf.set(key, value)
        return materialize(df.sparkSession, df, name)
    finally:
        for key, value in before.items():
            conf.set(key, value)
