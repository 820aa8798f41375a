"""Exports, imports, snapshots and user SQL.

Writers go to new folders under the lake root; round-trip jobs read what
they wrote back and return it, so a test compares content, not counts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.scalars import humanize_number
from barlake.operators import bars as B
from barlake.operators.returns import log2_returns
from barlake.plans.market import latest, series, ticker_performance
from barlake.session import fresh_dir, use_utc
from barlake.sinks.catalog import run_database, save_table
from barlake.sinks.lake import quote
from barlake.sinks.text import read_csv, write_csv
from barlake.sources import tables as T

SQL_ROW_CAP = 10_000


def humanize_volume(spark: SparkSession, base: str) -> DataFrame:
    totals = latest(spark, base).groupBy("ticker").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total")
    )
    return totals.select("ticker", "total", humanize_number("total").alias("text"))


def format_dates(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    d = T.daily_bars(spark, base).select("trade_date").filter(F.col("trade_date").isNotNull()).distinct()
    return d.select(
        "trade_date",
        F.date_format("trade_date", "yyyy-MM-dd").alias("iso"),
        F.date_format("trade_date", "M/d/yyyy").alias("us"),
        F.date_format("trade_date", "yyyyMMdd").alias("compact"),
        F.trunc("trade_date", "month").alias("month_start"),
    )


OVERDUE = "Vencida"


def overdue_counts(items: DataFrame) -> DataFrame:
    rows = items.filter((F.col("status") == F.lit(OVERDUE)) & F.col("platform").isNotNull())
    return rows.groupBy(F.col("extracted_on").alias("run_date"), "platform").agg(
        F.count("*").alias("overdue_count")
    )


def load_snapshot(spark: SparkSession, table: str, counts: DataFrame) -> None:
    """Idempotent load: the run dates present in ``counts`` are replaced,
    other dates are left as they are (dynamic partition overwrite)."""
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        counts.select("platform", "overdue_count", "run_date").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def replace_overdue_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Load every extraction date into a snapshot partitioned by run date,
    then reload the latest date to show that a reload replaces it."""
    use_utc(spark)
    db = run_database(spark)
    table = f"{db}.overdue_snapshot"
    spark.sql(f"CREATE TABLE {quote(table)} (platform STRING, overdue_count BIGINT, run_date DATE) "
              "USING parquet PARTITIONED BY (run_date)")
    counts = overdue_counts(T.read_table(spark, base, "work_items"))
    load_snapshot(spark, table, counts)
    last = counts.agg(F.max("run_date")).first()[0]
    if last is not None:
        load_snapshot(spark, table, counts.filter(F.col("run_date") == F.lit(last)))
    return spark.table(table).select("run_date", "platform", "overdue_count")


IMPORT_TARGET = "item_id BIGINT, platform STRING, status STRING, due DATE, category STRING"
WORK_ITEM_MAPPING = {"item_id": "item_id", "platform": "platform", "status": "status", "due": "due_date"}


def import_mapped(spark: SparkSession, base: str, mode: str = "overwrite", mapping: dict = WORK_ITEM_MAPPING,
                  runs: int = 1) -> DataFrame:
    """Load source rows into a catalog table through a column mapping;
    target columns without a source are typed NULL."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown mode {mode!r}")
    db = run_database(spark)
    table = f"{db}.work_item_import"
    spark.sql(f"CREATE TABLE {quote(table)} ({IMPORT_TARGET}) USING parquet")
    target = spark.table(table).schema
    src = T.read_table(spark, base, "work_items")
    cols = [
        (F.col(mapping[f.name]) if f.name in mapping else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    for _ in range(runs):
        src.select(*cols).write.insertInto(table, overwrite=(mode == "overwrite"))
    return spark.table(table)


CSV_BARS_SCHEMA = "trade_date date, open double, high double, low double, close double, volume bigint, ticker string"


def write_bars_by_ticker(bars: DataFrame, path: str, mode: str = "overwrite", max_records: int = 100_000) -> None:
    """CSV with a header, one folder per ticker, bounded records per file."""
    (bars.select("trade_date", "open", "high", "low", "close", "volume", "ticker")
     .repartition("ticker").write.mode(mode).option("header", True)
     .option("maxRecordsPerFile", max_records).partitionBy("ticker").csv(path))


def read_bars_by_ticker(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(CSV_BARS_SCHEMA).csv(path).select(*B.BAR_COLS)


def export_bars_by_ticker_csv(spark: SparkSession, base: str, mode: str = "overwrite",
                              path: str | None = None) -> DataFrame:
    path = path or fresh_dir(spark, "exports", "bars_by_ticker")
    write_bars_by_ticker(latest(spark, base), path, mode)
    return read_bars_by_ticker(spark, path)


def export_table(df: DataFrame, path: str, fmt: str) -> None:
    w = df.write.mode("errorifexists")
    if fmt == "csv":
        write_csv(df, path)
    elif fmt == "json":
        w.json(path)
    elif fmt in ("parquet", "orc"):
        w.format(fmt).save(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def read_export(spark: SparkSession, path: str, fmt: str, schema) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    return spark.read.format(fmt).load(path)


def export_query_result(spark: SparkSession, base: str, formats=("csv", "json", "parquet")) -> DataFrame:
    result = ticker_performance(spark, base).cache()
    root = fresh_dir(spark, "exports", "query_result")
    out = []
    for fmt in formats:
        path = os.path.join(root, fmt)
        export_table(result, path, fmt)
        back = read_export(spark, path, fmt, result.schema).select(*result.columns)
        same = back.exceptAll(result).count() == 0 and result.exceptAll(back).count() == 0
        out.append((fmt, back.count(), same))
    result.unpersist()
    return spark.createDataFrame(out, "format string, rows bigint, same boolean")


DATE_BOUNDS = ("2025-10-31", "2025-11-03", "2025-11-04", "2025-11-05", "2025-11-06", "2025-11-07")


def date_bucket(bounds=DATE_BOUNDS) -> F.Column:
    lower, *ds = [F.lit(b).cast("date") for b in bounds]
    d = F.col("trade_date")
    expr = F.when((d > lower) & (d <= ds[0]), "Start_1")
    for k in range(1, len(ds)):
        expr = expr.when((d > ds[k - 1]) & (d <= ds[k]), f"Start_{k + 1}")
    return expr.when(d > ds[-1], f"Start_{len(ds) + 1}")


def split_by_date_ranges(spark: SparkSession, base: str, bounds=DATE_BOUNDS, path: str | None = None) -> DataFrame:
    rows = log2_returns(series(spark, base, "low")).select(date_bucket(bounds).alias("bucket"), "*")
    rows = rows.filter(F.col("bucket").isNotNull())
    path = path or fresh_dir(spark, "exports", "date_buckets")
    rows.write.mode("errorifexists").option("header", False).partitionBy("bucket").csv(path)
    back = spark.read.schema("trade_date date, ticker string, open double, close double, log_close double, "
                             "log_diff double, bucket string").csv(path)
    return back.select("bucket", "trade_date", "ticker", "open", "close", "log_close", "log_diff")


def register_tables(spark: SparkSession, base: str) -> None:
    for t in T.TABLES:
        T.read_table(spark, base, t).createOrReplaceTempView(t)


DEFAULT_SQL = ("SELECT ticker, count(*) AS bars, max(close) AS max_close FROM daily_bars "
               "WHERE trade_date >= :start AND ticker IS NOT NULL GROUP BY ticker ORDER BY bars DESC, ticker")


def run_sql(spark: SparkSession, query: str, args: dict | None = None, cap: int = SQL_ROW_CAP) -> DataFrame:
    """User SQL with bound parameters, capped at ``cap`` rows."""
    return spark.sql(query, args=args or {}).limit(cap)


def run_sql_capped(spark: SparkSession, base: str, query: str = DEFAULT_SQL,
                   args: dict | None = None) -> DataFrame:
    use_utc(spark)
    register_tables(spark, base)
    return run_sql(spark, query, args if args is not None else {"start": "2024-01-01"})


def save_query(spark: SparkSession, query: str, path: str) -> None:
    spark.createDataFrame([(query,)], "value string").coalesce(1).write.mode("errorifexists").text(path)


def load_query(spark: SparkSession, path: str) -> str:
    return spark.read.option("wholetext", True).text(path).first()[0]


def run_saved_query(spark: SparkSession, base: str, query: str = DEFAULT_SQL,
                    args: dict | None = None) -> DataFrame:
    """Save the query text, read it back, run it and export the result as
    gzip CSV; returns the exported rows read back."""
    use_utc(spark)
    root = fresh_dir(spark, "saved_queries", "query")
    save_query(spark, query, os.path.join(root, "query"))
    register_tables(spark, base)
    result = spark.sql(load_query(spark, os.path.join(root, "query")),
                       args=args if args is not None else {"start": "2024-01-01"})
    out = os.path.join(root, "result")
    write_csv(result, out, compression="gzip")
    return read_csv(spark, out, result.schema)


# ------------------------------------------------ reference SQL (DuckDB)

FORMAT_DATES_SQL = """
SELECT DISTINCT trade_date, strftime(trade_date, '%Y-%m-%d') AS iso,
       CAST(month(trade_date) AS VARCHAR) || '/' || CAST(day(trade_date) AS VARCHAR) || '/'
         || CAST(year(trade_date) AS VARCHAR) AS us,
       strftime(trade_date, '%Y%m%d') AS compact, date_trunc('month', trade_date)::DATE AS month_start
FROM daily_bars WHERE trade_date IS NOT NULL
"""
