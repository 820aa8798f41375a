"""Layout decisions for table rewrites: file counts, range buckets, sort
keys and Bloom-filter columns.  Each decision is one aggregate pass over
the table (or only its schema)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
SORT_HINTS = ("date", "time", "day", "id", "key")
BLOOM_HINTS = ("id", "key", "code")
BLOOM_FPP = 0.05


def target_files(size_bytes: int | None = None) -> int:
    """10 files, or in size mode 2 per GiB clamped to 10..200."""
    if size_bytes is None:
        return 10
    return min(200, max(10, int(math.floor(2 * size_bytes / float(1 << 30)))))


def numeric_columns(df: DataFrame) -> list:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def profile_distribution(df: DataFrame, spark: SparkSession, first_n: int = 3) -> DataFrame:
    cols = numeric_columns(df)[:first_n]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"), F.avg(x).alias(f"{c}__mean")]
    stats = df.agg(*aggs).first() if aggs else None
    rows, chosen_done = [], False
    for c in cols:
        lo, hi, mean = stats[f"{c}__min"], stats[f"{c}__max"], stats[f"{c}__mean"]
        ok = (not chosen_done) and lo is not None and 0 < (hi - lo) < 1_000_000
        buckets = min(32, max(8, int(math.floor((hi - lo) / 10_000)))) if ok else None
        chosen_done = chosen_done or ok
        rows.append((c, lo, hi, mean, bool(ok), buckets))
    if not chosen_done:
        date_col = next((f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType))),
                        None)
        if date_col:
            rows.append((date_col, None, None, None, True, None))
    return spark.createDataFrame(rows, "column_name string, min_value double, max_value double, "
                                       "mean_value double, chosen boolean, buckets int")


def sort_column(df: DataFrame) -> str | None:
    return next((c for c in df.columns if any(h in c.lower() for h in SORT_HINTS)), None)


def bloom_candidates(name: str, df: DataFrame, spark: SparkSession) -> DataFrame:
    cands = [c for c in df.columns if any(h in c.lower() for h in BLOOM_HINTS)]
    schema = ("table_name string, column_name string, rows bigint, distinct_values bigint, ratio double, "
              "eligible boolean, chosen boolean")
    if not cands:
        return spark.createDataFrame([], schema)
    r = df.agg(F.count("*").alias("_rows"), *[F.countDistinct(c).alias(c) for c in cands]).first()
    n = r["_rows"]
    stats = []
    for c in cands:
        ratio = (r[c] / n) if n else None
        stats.append([name, c, n, r[c], ratio, ratio is not None and 0.001 < ratio < 0.1])
    eligible = [s for s in stats if s[5]]
    best = min(eligible, key=lambda s: s[4])[1] if eligible else None
    return spark.createDataFrame([tuple(s) + (s[1] == best,) for s in stats], schema)


def shared_columns(schemas: dict, spark: SparkSession) -> DataFrame:
    """Lower-cased column names found in two or more tables."""
    pairs = [(c.lower(), t) for t, cols in schemas.items() for c in cols]
    df = spark.createDataFrame(pairs, "column_name string, table_name string").distinct()
    g = df.groupBy("column_name").agg(F.array_sort(F.collect_set("table_name")).alias("t"))
    return g.filter(F.size("t") >= 2).select(
        "column_name", F.array_join("t", ",").alias("tables"), F.size("t").cast("int").alias("table_count")
    )
