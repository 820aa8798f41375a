"""Data-quality checks over landed files and bar series.

All file checks, and the ingest, read the landed lines once: one shuffle brings
a file's lines together, and the header, the repeated dates and the verdict on
the file are windows over them.  A file has at most one line per trading day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.scalars import parse_day, parse_decimal, truncate_to_long
from barlake.sources.landed import (
    EXPECTED_COLUMNS, PRICE_COLUMNS, REQUIRED_COLUMNS, VALUE_COLUMNS, all_files, bound_lines, expected_array,
    field, has_column, headers, joined_sorted,
)

MISSING_TOKENS = ("", "nan", "N/A")


def _missing(name: str) -> F.Column:
    v = field(name)
    return F.col("fields").isNotNull() & has_column(name) & (v.isNull() | v.isin(list(MISSING_TOKENS)))


def _num(name: str) -> F.Column:
    return parse_decimal(field(name))


def file_checks(lines: DataFrame) -> DataFrame:
    """Per file: column, ticker, duplicate-date, missing-value and price-sanity
    issue counts; ``header`` is NULL for a file without one."""
    tick, date_text = field("Ticker"), field("Date")
    per_line = bound_lines(lines).select(
        "file_path", "stem", "header", date_text.alias("day"),
        F.when(tick != "", tick).alias("tick"),
        sum((F.coalesce(_missing(c).cast("int"), F.lit(0)) for c in VALUE_COLUMNS), F.lit(0)).alias("miss"),
        sum((F.coalesce((_num(c) < 0).cast("int"), F.lit(0)) for c in PRICE_COLUMNS), F.lit(0)).alias("neg"),
        F.coalesce(_num("High") < _num("Low"), F.lit(False)).alias("hbl"),
        F.coalesce(_num("Volume") == 0, F.lit(False)).alias("zv"),
    )
    # lines that share their Date text; the file's rows are together already
    copies = F.count("day").over(Window.partitionBy("file_path", "day"))
    checks = per_line.withColumn("copies", copies).groupBy("file_path").agg(
        F.first("stem").alias("stem"), F.first("header").alias("header"),
        F.collect_set("tick").alias("ticks"),
        F.count_if(F.col("copies") > 1).alias("duplicate_date_lines"),
        F.sum("miss").cast("bigint").alias("missing_values"),
        F.sum("neg").cast("bigint").alias("negative_prices"),
        F.count_if("hbl").alias("high_below_low"),
        F.count_if("zv").alias("zero_volume"),
    )
    status = (
        F.when(~F.array_contains("header", "Ticker"), "absent")
        .when(F.size("ticks") > 1, "mixed")
        .when((F.size("ticks") == 1) & (F.get("ticks", 0) != F.col("stem")), "mismatch")
        .otherwise("ok")
    )
    return checks.select(
        "file_path", "stem", "header",
        joined_sorted(F.array_except(expected_array(), F.col("header"))).alias("missing_columns"),
        joined_sorted(F.array_except(F.col("header"), expected_array())).alias("extra_columns"),
        status.alias("ticker_status"),
        "duplicate_date_lines", "missing_values", "negative_prices", "high_below_low", "zero_volume",
    )


REPORT_COLUMNS = (
    "file_path", "missing_columns", "extra_columns", "ticker_status", "duplicate_date_lines",
    "missing_values", "negative_prices", "high_below_low", "zero_volume",
)


def validate_ticker_files(lines: DataFrame) -> DataFrame:
    return file_checks(lines).where("header is not null").select(*REPORT_COLUMNS)


def schema_census(lines: DataFrame) -> DataFrame:
    hdr = headers(lines)
    per = hdr.select(
        F.array_join(F.array_sort("header"), ",").alias("columns"),
        (F.array_sort("header") == F.array_sort(expected_array())).alias("matches_expected"),
        joined_sorted(F.array_except(expected_array(), F.col("header"))).alias("missing"),
        joined_sorted(F.array_except(F.col("header"), expected_array())).alias("extra"),
    )
    g = per.groupBy("columns").agg(
        F.count("*").alias("files"),
        F.first("matches_expected").alias("matches_expected"),
        F.first("missing").alias("missing"),
        F.first("extra").alias("extra"),
    )
    total = hdr.count()
    return g.select(
        "columns", "files",
        F.round(F.col("files") * 100.0 / F.lit(max(total, 1)), 2).alias("pct"),
        "matches_expected", "missing", "extra",
    )


def good_tickers(lines: DataFrame) -> DataFrame:
    """Stems all of whose files have the full header and a matching ticker."""
    passes = F.coalesce((F.col("missing_columns") == "") & (F.col("ticker_status") == "ok"), F.lit(False))
    return file_checks(lines).groupBy(F.col("stem").alias("ticker")).agg(F.bool_and(passes).alias("ok")).where("ok").select("ticker")


ISSUES = (
    "empty_file", "missing_columns", "extra_columns", "ticker_absent", "ticker_mixed", "ticker_mismatch",
    "duplicate_dates", "missing_values", "negative_prices", "high_below_low", "zero_volume",
)


def file_issues(lines: DataFrame) -> DataFrame:
    """(file_path, stem, issues) with the names of all issues a file shows."""
    status = F.col("ticker_status")
    shown = {
        "missing_columns": F.col("missing_columns") != "", "extra_columns": F.col("extra_columns") != "",
        "ticker_absent": status == "absent", "ticker_mixed": status == "mixed", "ticker_mismatch": status == "mismatch",
        "duplicate_dates": F.col("duplicate_date_lines") > 0,
        **{c: F.col(c) > 0 for c in ("missing_values", "negative_prices", "high_below_low", "zero_volume")},
    }
    found = F.array_compact(F.array(*[F.when(shown[i], i) for i in ISSUES if i in shown]))
    issues = F.when(F.col("header").isNull(), F.array(F.lit("empty_file"))).otherwise(found)
    return file_checks(lines).select("file_path", "stem", issues.alias("issues"))


def validation_summary(lines: DataFrame) -> DataFrame:
    """Files per issue and their share of all files, in the order of ``ISSUES``."""
    counts = file_issues(lines).agg(F.count("*").alias("total"), *[F.count_if(F.array_contains("issues", i)).alias(i) for i in ISSUES])
    rows = F.array(*[F.struct(F.lit(i).alias("issue"), F.col(i).alias("files")) for i in ISSUES])
    return counts.select("total", F.inline(rows)).select(
        "issue", "files", F.round(F.col("files") * 100.0 / F.greatest("total", F.lit(1)), 2).alias("pct"))


def problem_tickers(lines: DataFrame) -> DataFrame:
    """(issue, ticker), with the issue ``any`` for each ticker that has one."""
    issues = file_issues(lines).where(F.size("issues") > 0)
    return issues.select(F.explode(F.array_append("issues", "any")).alias("issue"), F.col("stem").alias("ticker")).distinct()


def missing_tickers(symbols: DataFrame, lines: DataFrame) -> DataFrame:
    expected = symbols.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).select("symbol").distinct()
    stems = all_files(lines).select(F.col("stem").alias("symbol"))
    return expected.join(stems, "symbol", "left_anti")


def pending_tickers(symbols: DataFrame, good: DataFrame, top_10_only: bool = False) -> DataFrame:
    cand = symbols.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).select("symbol").distinct()
    out = cand.join(good.select(F.col("ticker").alias("symbol")), "symbol", "left_anti")
    if top_10_only:
        out = out.orderBy("symbol").limit(10)
    return out


def partition_profile(lines: DataFrame) -> DataFrame:
    directory = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    run = F.regexp_extract(directory, r"run=([^/]*)", 1)
    return lines.select(F.when(F.instr(directory, "run=") > 0, run).alias("run"), "file_path").groupBy("run").agg(
        F.countDistinct("file_path").alias("files"), F.count("*").alias("rows")
    )


# ------------------------------------------------------------------- ingest

def judged_lines(lines: DataFrame) -> DataFrame:
    """Typed bars of all accepted files, and the first line of every file with
    the ``reason`` for which the file is rejected, if any.

    A file is rejected whole if it has no header, lacks a required column,
    or keeps a line with a missing field, an invalid date or a non-numeric
    price or volume.  Lines longer than their header are skipped.
    """
    whole_file = Window.partitionBy("file_path")
    bad_value = F.lit(False)
    for c in VALUE_COLUMNS:
        bad_value = bad_value | (field(c).isNotNull() & parse_decimal(field(c)).isNull())
    is_bar = F.coalesce(F.size("fields") <= F.size("header"), F.lit(False)) & F.col("fields").isNotNull()
    line_reason = F.when(F.col("is_bar"), F.when(F.size("fields") < F.size("header"), "missing field")
                         .when(parse_day(field("Date")).isNull(), "invalid date")
                         .when(bad_value, "invalid number"))
    first_reason = F.min(F.when(F.col("line_reason").isNotNull(), F.struct("line_no", "line_reason"))).over(whole_file)["line_reason"]
    lacking = F.get(F.array_except(F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]), F.col("header")), F.lit(0))
    reason = F.when(F.col("header").isNull(), "no header").otherwise(F.coalesce(F.concat(F.lit("missing column "), lacking), first_reason))
    judged = (bound_lines(lines).withColumn("is_bar", is_bar).withColumn("line_reason", line_reason)
              .withColumn("starts_file", F.col("line_no") == F.min("line_no").over(whole_file)).withColumn("reason", reason)
              .where("starts_file or (is_bar and reason is null)"))
    tick = field("Ticker")

    def optional(name: str, default) -> F.Column:
        return F.when(has_column(name), parse_decimal(field(name))).otherwise(F.lit(default).cast("double"))

    return judged.select(
        "file_path", "line_no",
        F.when(tick != "", tick).otherwise(F.col("stem")).alias("ticker"),
        parse_day(field("Date")).alias("trade_date"),
        _num("Open").alias("open"), _num("High").alias("high"), _num("Low").alias("low"),
        _num("Close").alias("close"),
        truncate_to_long(_num("Volume")).alias("volume"),
        optional("Dividends", 0.0).alias("dividends"),
        optional("Stock Splits", 0.0).alias("stock_splits"),
        optional("Capital Gains", None).alias("capital_gains"),
        "landed_at", "starts_file", "is_bar", "reason",
    )


def accepted_bars(judged: DataFrame) -> DataFrame:
    return judged.where("is_bar and reason is null").drop("starts_file", "is_bar", "reason")


def rejected_files(judged: DataFrame) -> DataFrame:
    """(file_path, reason) of each rejected file, with its first reason."""
    return judged.where("starts_file and reason is not null").select("file_path", "reason").distinct()


def ingest_landed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed bars from accepted files and a reject list (file, first reason)."""
    judged = judged_lines(lines)
    return accepted_bars(judged), rejected_files(judged)


# --------------------------------------------------------- calendar and flat

def calendar_gap_report(raw_bars: DataFrame, symbols: DataFrame, holidays: DataFrame,
                        start: str = "2016-01-01", end: str = "2025-11-28") -> DataFrame:
    """Missing weekday trading dates per ticker and where they lie.

    A ticker's dates and its exchanges' holidays are sets bounded by the calendar;
    they are taken from the weekdays of the range as arrays, one row per ticker.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    present = raw_bars.where(F.col("ticker").isNotNull() & F.col("trade_date").between(lo, hi)).groupBy("ticker").agg(
        F.collect_set("trade_date").alias("present"))
    closed = (symbols.select(F.col("symbol").alias("ticker"), "exchange").distinct()
              .join(holidays.groupBy("exchange").agg(F.collect_set("holiday_date").alias("days")), "exchange")
              .groupBy("ticker").agg(F.flatten(F.collect_list("days")).alias("closed")))
    weekdays = F.filter(F.sequence(lo, hi), lambda d: F.weekday(d) < 5)
    expected = F.array_except(weekdays, F.coalesce("closed", F.array().cast("array<date>")))
    days = present.join(closed, "ticker", "left").select("ticker", "present", expected.alias("expected")).select(
        "ticker", F.size("expected").cast("bigint").alias("expected_days"), F.array_min("present").alias("first"),
        F.array_max("present").alias("last"), F.array_except("expected", "present").alias("missing"))
    count = lambda test: F.size(F.filter("missing", test)).cast("bigint")
    out = days.select("ticker", "expected_days", F.size("missing").cast("bigint").alias("missing_days"),
                      count(lambda d: d < F.col("first")).alias("missing_start"), count(lambda d: d > F.col("last")).alias("missing_end"),
                      F.array_join(F.slice("missing", 1, 10).cast("array<string>"), ",").alias("first_missing"))
    out = out.withColumn("missing_middle", F.col("missing_days") - F.col("missing_start") - F.col("missing_end"))
    pattern = (F.when(F.col("missing_days") == 0, "Complete").when(F.col("missing_middle") > 0, "Scattered")
               .when((F.col("missing_start") > 0) & (F.col("missing_end") > 0), "Both")
               .when(F.col("missing_start") > 0, "Start").otherwise("End"))
    return out.select("ticker", "expected_days", "missing_days", "missing_start", "missing_middle", "missing_end", "first_missing",
                      pattern.alias("pattern"))


def _is_flat() -> F.Column:
    return (F.col("open") == F.col("high")) & (F.col("high") == F.col("low")) & (F.col("low") == F.col("close"))


def _priced(bars: DataFrame) -> DataFrame:
    return bars.filter(F.col("open").isNotNull() & F.col("high").isNotNull()
                       & F.col("low").isNotNull() & F.col("close").isNotNull())


def detect_flat_bars(bars: DataFrame, threshold: float = 90.0) -> DataFrame:
    g = _priced(bars).groupBy("ticker", F.year("trade_date").cast("int").alias("year")).agg(
        F.count("*").alias("bars"), F.count_if(_is_flat()).alias("flat_bars")
    )
    pct = F.col("flat_bars") * 100.0 / F.col("bars")
    return g.select("ticker", "year", "bars", "flat_bars", pct.alias("flat_pct"), (pct > threshold).alias("flagged"))


def flat_share(bars: DataFrame) -> DataFrame:
    g = _priced(bars).groupBy("ticker").agg(F.count("*").alias("bars"), F.count_if(_is_flat()).alias("flat"))
    return g.select("ticker", (F.col("flat") * 100.0 / F.col("bars")).alias("value"))


def _spread() -> F.Column:
    o = F.col("open")
    return (F.when(o > 100, 0.005).when(o > 10, 0.0075).when(o > 1, 0.01).when(o > 0.1, 0.015).otherwise(0.02))


def _unit(salt: str) -> F.Column:
    """A deterministic uniform number in [0, 1) from the bar's key."""
    h = F.xxhash64(F.col("ticker"), F.col("trade_date"), F.lit(salt))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def repair_flat_bars(bars: DataFrame, flagged: DataFrame) -> DataFrame:
    """Give flat bars of flagged tickers a bounded, deterministic spread."""
    marked = bars.join(flagged.select("ticker", F.lit(True).alias("_flag")).distinct(), "ticker", "left")
    fix = F.coalesce(F.col("_flag"), F.lit(False)) & F.coalesce(_is_flat(), F.lit(False)) & (F.col("open") > 0.001)
    f = _spread()
    o = F.col("open")
    high = o * (1.0 + f * _unit("high"))
    low = o * (1.0 - f * _unit("low"))
    close = o * (1.0 + (f / 2.0) * (2.0 * _unit("close") - 1.0))
    close = F.least(F.greatest(close, low), high)
    return marked.select(
        "ticker", "trade_date", "open",
        F.when(fix, high).otherwise(F.col("high")).alias("high"),
        F.when(fix, low).otherwise(F.col("low")).alias("low"),
        F.when(fix, close).otherwise(F.col("close")).alias("close"),
        "volume", fix.alias("is_synthetic"),
    )


def issue_points(lines: DataFrame) -> DataFrame:
    """Per stem: the summed per-file counts plus one per non-empty column
    list and per non-'ok' ticker status."""
    c = file_checks(lines)
    pts = (F.col("duplicate_date_lines") + F.col("missing_values") + F.col("negative_prices")
           + F.col("high_below_low") + F.col("zero_volume")
           + (F.col("missing_columns") != "").cast("int") + (F.col("extra_columns") != "").cast("int")
           + (F.col("ticker_status") != "ok").cast("int"))
    return c.groupBy(F.col("stem").alias("ticker")).agg(F.sum(pts).cast("double").alias("value"))
