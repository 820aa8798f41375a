"""Readers for the stored input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers only declare the scan; Catalyst prunes columns and pushes
filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "daily_bars",
    "landed_lines",
    "symbols",
    "spot_messages",
    "news_responses",
    "web_pages",
    "work_items",
    "predictions",
    "market_holidays",
    "countries",
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table."""
    return spark.read.parquet(table_path(base, name))


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "daily_bars")


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "landed_lines")


def symbols(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "symbols")
