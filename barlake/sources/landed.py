"""Landed CSV files as lines, bound to their own header.

A landing tree holds one CSV per ticker and fetch run.  Files disagree on
their header (columns missing, reordered or added), so a positional CSV
reader would silently mis-bind columns.  Instead every file is read as
lines; line 1 is its header and each later line binds to it by position.

Files are small (at most one line per trading day), so reading a file whole
keeps line numbers without any cross-file ordering.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.functions.scalars import file_stem, parse_day, parse_decimal, truncate_to_long

EXPECTED_COLUMNS = ("Date", "Open", "High", "Low", "Close", "Volume", "Dividends", "Stock Splits", "Ticker")
REQUIRED_COLUMNS = ("Date", "Open", "High", "Low", "Close", "Volume")
PRICE_COLUMNS = ("Open", "High", "Low", "Close")
VALUE_COLUMNS = ("Open", "High", "Low", "Close", "Volume")

LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("line", T.StringType(), True),
    T.StructField("landed_at", T.TimestampType(), False),
])


def read_landing_tree(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Read every CSV under ``root`` as numbered lines (the landed-lines shape).

    ``file_path`` is relative to ``root``; a file without content gives one
    row with line number 0 and a NULL line.  Files are read whole with the
    ``binaryFile`` source (one row per file, empty files included).
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        .load(root).select("path", "modificationTime", "content")
    )
    path = F.regexp_replace(F.col("path"), r"^file:(//)?", "")
    prefix = os.path.abspath(root).rstrip("/") + "/"
    rel = F.when(F.instr(path, prefix) > 0, F.substring(path, F.instr(path, prefix) + len(prefix), 1 << 30)) \
        .otherwise(path)
    text = F.decode(F.col("content"), "UTF-8")
    body = F.regexp_replace(text, r"\n$", "")
    lines = F.when(F.length(text) == 0, F.array(F.lit(None).cast("string"))).otherwise(F.split(body, "\n", -1))
    out = files.select(rel.alias("file_path"), F.col("modificationTime").alias("landed_at"),
                       F.posexplode(lines).alias("pos", "line"))
    empty = empty_files(spark, root, glob)
    if empty:
        out = out.unionByName(spark.createDataFrame(
            [(p[len(prefix):] if p.startswith(prefix) else p, t, 0, None) for p, t in empty],
            "file_path string, landed_at timestamp, pos int, line string"))
    return out.select(
        "file_path",
        F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.col("pos") + 1).cast("int").alias("line_no"),
        "line", "landed_at",
    )


def empty_files(spark: SparkSession, root: str, glob: str) -> list:
    """(path, modification time) of zero-length files, which file sources
    skip; found from the file listing, so no content reaches the driver."""
    import datetime as _dt
    import fnmatch

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if st.getLen() == 0 and fnmatch.fnmatch(name, glob):
            path = str(st.getPath().toUri().getPath())
            out.append((path, _dt.datetime.fromtimestamp(st.getModificationTime() / 1000.0, _dt.timezone.utc)))
    return out


def read_csv_tree(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Bars of every CSV file under ``root``, in one scan that binds each file's
    fields to its own header.

    Nothing is rejected: what is no number or date is NULL, a number column that
    the header lacks is 0, fields missing at a line's end are NULL.  Repeated
    header lines, blank lines and lines longer than the header are skipped.
    ``file_path`` is relative to ``root``.
    """
    bare = lambda path: re.sub(r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "", path)
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(place, r"^[a-zA-Z][\w+.-]*:(//[^/]*)?", "")
    lines = F.filter(F.transform(F.split("value", "\n", -1), lambda x: F.regexp_replace(x, r"\r$", "")), lambda x: F.trim(x) != "")
    files = (spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=glob)
             .select(F.substr(path, F.lit(len(bare(root).rstrip("/")) + 2)).alias("file_path"), lines.alias("lines")))
    bound = (files.select("file_path", F.get("lines", 0).alias("first"), F.explode("lines").alias("line")).where("line != first")
             .select("file_path", F.split("first", ",", -1).alias("header"), F.split("line", ",", -1).alias("fields"))
             .where(F.size("fields") <= F.size("header")))
    number = lambda name: F.when(has_column(name), parse_decimal(field(name))).otherwise(F.lit(0.0))
    ticker = field("Ticker")
    return bound.select(
        "file_path", F.when(ticker != "", ticker).otherwise(file_stem("file_path")).alias("ticker"),
        parse_day(field("Date")).alias("trade_date"), number("Open").alias("open"), number("High").alias("high"),
        number("Low").alias("low"), number("Close").alias("close"), truncate_to_long(number("Volume")).alias("volume"),
        number("Dividends").alias("dividends"), number("Stock Splits").alias("stock_splits"),
        number("Capital Gains").alias("capital_gains"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header: its names and stem."""
    h = lines.filter((F.col("line_no") == 1) & F.col("line").isNotNull())
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    return h.select(
        "file_path",
        text.alias("header_text"),
        F.split(text, ",", -1).alias("header"),
        file_stem("file_path").alias("stem"),
    )


def all_files(lines: DataFrame) -> DataFrame:
    return lines.select("file_path").distinct().select("file_path", file_stem("file_path").alias("stem"))


def bound_lines(lines: DataFrame) -> DataFrame:
    """Every landed line beside its file's ``header``, in one scan.

    ``fields`` is NULL for what is no data line: the header, its repetitions,
    and all lines of a file without a header.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    header_text = F.max(F.when(F.col("line_no") == 1, F.col("text"))).over(Window.partitionBy("file_path"))
    rows = lines.select("file_path", "line_no", "landed_at", text.alias("text")).withColumn("header_text", header_text)
    return rows.select(
        "file_path", "line_no", "landed_at", file_stem("file_path").alias("stem"), F.split("header_text", ",", -1).alias("header"),
        F.when((F.col("line_no") > 1) & (F.col("text") != F.col("header_text")), F.split("text", ",", -1)).alias("fields"))


def data_lines(lines: DataFrame, hdr: DataFrame) -> DataFrame:
    """Lines after the header, CR removed, repeated header lines dropped,
    with fields split on commas."""
    body = lines.filter((F.col("line_no") > 1) & F.col("line").isNotNull()).select(
        "file_path", "line_no", "landed_at", F.regexp_replace(F.col("line"), r"\r$", "").alias("text")
    )
    j = body.join(hdr, "file_path")
    j = j.filter(F.col("text") != F.col("header_text"))
    return j.select("*", F.split(F.col("text"), ",", -1).alias("fields"))


def field(name: str) -> F.Column:
    """The value bound to header column ``name`` (first occurrence), NULL
    when the header lacks it or the line is too short."""
    idx = F.array_position(F.col("header"), F.lit(name))
    return F.when(idx > 0, F.try_element_at(F.col("fields"), idx.cast("int")))


def has_column(name: str) -> F.Column:
    return F.array_contains(F.col("header"), F.lit(name))


def expected_array() -> F.Column:
    return F.array(*[F.lit(c) for c in EXPECTED_COLUMNS])


def joined_sorted(arr: F.Column) -> F.Column:
    return F.array_join(F.array_sort(arr), ",")
