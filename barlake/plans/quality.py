"""Quality jobs over the landing tree and the historic bar load."""

from __future__ import annotations

from barlake.report import report
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import bars as B
from barlake.operators import quality as Q
from barlake.operators.ranking import top_k
from barlake.session import fresh_dir, use_utc
from barlake.sinks.lake import materialize, publish_table
from barlake.sources import tables as T
from barlake.sources.landed import read_csv_tree


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return T.landed_lines(spark, base)


def validate_ticker_files(spark: SparkSession, base: str, report_dir: str | None = None) -> DataFrame:
    """Per-file issue report, also saved as CSV and as JSON."""
    report = Q.validate_ticker_files(_lines(spark, base))
    out = report_dir or fresh_dir(spark, "reports", "file_checks")
    report.write.mode("errorifexists").option("header", True).csv(f"{out}/csv")
    report.write.mode("errorifexists").json(f"{out}/json")
    return spark.read.json(f"{out}/json", schema=report.schema)


def schema_census(spark: SparkSession, base: str) -> DataFrame:
    return Q.schema_census(_lines(spark, base))


def good_tickers(spark: SparkSession, base: str, list_dir: str | None = None) -> DataFrame:
    """Tickers ready to ingest; saved as a one-column CSV."""
    good = Q.good_tickers(_lines(spark, base))
    out = list_dir or fresh_dir(spark, "reports", "good_tickers")
    good.write.mode("errorifexists").option("header", True).csv(out)
    return spark.read.option("header", True).schema("ticker string").csv(out)


def validation_summary(spark: SparkSession, base: str, report_dir: str | None = None) -> DataFrame:
    summary = Q.validation_summary(_lines(spark, base))
    out = report_dir or fresh_dir(spark, "reports", "validation_summary")
    summary.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{out}/csv")
    summary.coalesce(1).write.mode("errorifexists").json(f"{out}/json")
    return spark.read.json(f"{out}/json", schema=summary.schema)


def problem_tickers(spark: SparkSession, base: str) -> DataFrame:
    return Q.problem_tickers(_lines(spark, base))


def missing_tickers(spark: SparkSession, base: str) -> DataFrame:
    return Q.missing_tickers(T.symbols(spark, base), _lines(spark, base))


def pending_tickers(spark: SparkSession, base: str, top_10_only: bool = False) -> DataFrame:
    good = Q.good_tickers(_lines(spark, base))
    return Q.pending_tickers(T.symbols(spark, base), good, top_10_only)


def partition_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.partition_profile(_lines(spark, base))


def ingest_landed_files(spark: SparkSession, base: str, table: str | None = "landed_bars") -> DataFrame:
    """Consolidate accepted files into one Parquet table, which also keeps when
    each line landed, write the reject list and report valid files, invalid files and rows written."""
    judged = Q.judged_lines(_lines(spark, base))
    if not table:
        return Q.accepted_bars(judged).drop("landed_at")
    judged = materialize(spark, judged, "judged-lines")
    written = publish_table(spark, Q.accepted_bars(judged), table)
    bad = publish_table(spark, Q.rejected_files(judged), f"{table}_rejects").count()
    files = judged.where("starts_file").select("file_path").distinct().count()
    report(f"ingest_landed_files: {files - bad} valid files, {bad} invalid files, {written.count()} rows")
    return written.drop("landed_at")


def ingest_csv_tree(spark: SparkSession, root: str, table: str = "csv_tree_bars") -> DataFrame:
    """Read a folder tree of ticker CSV files into one table; rows per ticker go
    to a table beside it."""
    use_utc(spark)
    written = publish_table(spark, read_csv_tree(spark, root), table)
    tickers = publish_table(spark, written.groupBy("ticker").agg(F.count("*").alias("rows")), f"{table}_tickers")
    files, rows = written.agg(F.countDistinct("file_path"), F.count("*")).first()
    report(f"ingest_csv_tree: {files} files with rows, {rows} rows, {tickers.count()} tickers")
    return written


def calendar_gap_report(spark: SparkSession, base: str, start: str = "2016-01-01",
                        end: str = "2025-11-28") -> DataFrame:
    use_utc(spark)
    return Q.calendar_gap_report(
        T.daily_bars(spark, base), T.symbols(spark, base), T.read_table(spark, base, "market_holidays"), start, end
    )


def detect_flat_bars(spark: SparkSession, base: str) -> DataFrame:
    """Flat share per ticker and year; prints the ten worst tickers."""
    use_utc(spark)
    flat = Q.detect_flat_bars(B.latest_bars(T.daily_bars(spark, base)))
    worst = top_k(Q.flat_share(B.latest_bars(T.daily_bars(spark, base))), [F.desc("value"), F.asc("ticker")], 10)
    for r in worst.collect():
        report(f"detect_flat_bars: #{r['rank']} {r['ticker']} {r['value']:.2f}% flat")
    return flat


def repair_flat_bars(spark: SparkSession, base: str, year: int | None = None,
                     table: str | None = "repaired_bars") -> DataFrame:
    """Back up the bars, then write them with flat bars of flagged tickers
    given a deterministic spread."""
    use_utc(spark)
    bars = B.latest_bars(T.daily_bars(spark, base))
    flat = Q.detect_flat_bars(bars)
    if year is None:
        year = bars.agg(F.max(F.year("trade_date"))).first()[0]
    flagged = flat.filter((F.col("year") == F.lit(year)) & F.col("flagged")).select("ticker")
    repaired = Q.repair_flat_bars(bars, flagged)
    if not table:
        return repaired
    backup = fresh_dir(spark, "backups", table)
    B.ohlcv(bars).write.mode("errorifexists").parquet(backup)
    return publish_table(spark, repaired, table)


def worst_tickers(spark: SparkSession, base: str, metric: str = "flat_pct") -> DataFrame:
    use_utc(spark)
    if metric == "flat_pct":
        values = Q.flat_share(B.latest_bars(T.daily_bars(spark, base)))
    elif metric == "issues":
        values = Q.issue_points(_lines(spark, base))
    elif metric == "missing_days":
        values = calendar_gap_report(spark, base).select("ticker", F.col("missing_days").cast("double").alias("value"))
    else:
        raise ValueError(f"unknown metric {metric!r}")
    return top_k(values, [F.desc("value"), F.asc("ticker")], 10).select("rank", "ticker", "value")


# ------------------------------------------------ reference SQL (DuckDB)

DETECT_FLAT_BARS_SQL = """
WITH raw AS (
  SELECT ticker, trade_date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, loaded_at
  FROM daily_bars WHERE ticker IS NOT NULL),
bars AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY loaded_at DESC,
      close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
      low DESC NULLS LAST) AS rn FROM raw) WHERE rn = 1
    AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)
SELECT ticker, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS bars,
       count(*) FILTER (WHERE open = high AND high = low AND low = close) AS flat_bars,
       100.0 * count(*) FILTER (WHERE open = high AND high = low AND low = close) / count(*) AS flat_pct,
       100.0 * count(*) FILTER (WHERE open = high AND high = low AND low = close) / count(*) > 90 AS flagged
FROM bars GROUP BY ticker, year(trade_date)
"""

PARTITION_PROFILE_SQL = """
SELECT CASE WHEN regexp_extract(file_path, '^(.*)/[^/]*$', 1) LIKE '%run=%'
            THEN regexp_extract(regexp_extract(file_path, '^(.*)/[^/]*$', 1), 'run=([^/]*)', 1) END AS run,
       count(DISTINCT file_path) AS files, count(*) AS rows
FROM landed_lines GROUP BY 1
"""

SCHEMA_CENSUS_SQL = """
WITH expected AS (SELECT ['Close', 'Date', 'Dividends', 'High', 'Low', 'Open', 'Stock Splits', 'Ticker', 'Volume'] AS wanted),
headers AS (SELECT list_sort(string_split(regexp_replace(line, '\\r$', ''), ',')) AS names
            FROM landed_lines WHERE line_no = 1 AND line IS NOT NULL)
SELECT array_to_string(names, ',') AS columns, count(*) AS files,
       round(count(*) * 100.0 / (SELECT count(*) FROM headers), 2) AS pct, names = wanted AS matches_expected,
       array_to_string([x FOR x IN wanted IF NOT list_contains(names, x)], ',') AS missing,
       array_to_string([x FOR x IN names IF NOT list_contains(wanted, x)], ',') AS extra
FROM headers, expected GROUP BY names, wanted
"""
