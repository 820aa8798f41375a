"""Writing job outputs.

Every write goes to a new versioned folder under the lake root, and the
catalog name is pointed at it afterwards.  Nothing is deleted: an earlier
version stays readable until its owner removes it, and a reader never sees
a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.session import checkpoint_root, fresh_dir, lake_root


def quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def point_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Register (or re-point) an external catalog table over ``path``."""
    if spark.catalog.tableExists(name):
        t = spark.catalog.getTable(name)
        if t.tableType not in ("EXTERNAL", "VIEW", "TEMPORARY"):
            raise ValueError(f"{name} is a managed table; refusing to replace it")
        if t.tableType == "VIEW":
            spark.sql(f"DROP VIEW {quote(name)}")
        else:
            spark.sql(f"DROP TABLE {quote(name)}")
    spark.catalog.createTable(name, path=path, source=fmt)
    return spark.table(name)


def publish_table(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet",
                  partition_by: list | None = None, options: dict | None = None) -> DataFrame:
    """Write ``df`` as a new version of catalog table ``name``; return it."""
    lake_root(spark)
    path = fresh_dir(spark, "tables", name)
    w = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)
    table = point_table(spark, name, path, fmt)
    if partition_by:
        spark.sql(f"REPAIR TABLE {quote(name)}")
        table = spark.table(name)
    return table


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read
    it back, cutting lineage so later stages (and task retries after a lost
    executor) start from stored data rather than recomputing the plan."""
    import os

    from barlake.session import run_id

    path = os.path.join(checkpoint_root(spark), "stages", name, f"v={run_id()}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
