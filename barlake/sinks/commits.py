"""Batches that readers see whole or not at all, and only once.

A batch is written to a folder of its own attempt; then a small commit file,
named for the batch and holding that folder's name, is moved into place, which
fails if the batch has one already.  Readers open the folders that commit files
name and nothing else.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _commit_file(root: str, batch: int) -> str:
    return os.path.join(root, "_commits", f"{batch:012d}")


def committed(spark: SparkSession, root: str, batch: int) -> bool:
    files, place = _file_system(spark, _commit_file(root, batch))
    return files.exists(place)


def write_batch(df: DataFrame, root: str, batch: int) -> bool:
    """Write and commit a batch; False if it was committed before."""
    if committed(spark := df.sparkSession, root, batch):
        return False
    attempt = f"{batch:012d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(os.path.join(root, "attempts", attempt))
    files, place = _file_system(spark, _commit_file(root, batch))
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "_drafts", attempt))
    out = files.create(draft, False)
    out.write(bytearray(attempt.encode()))
    out.close()
    files.mkdirs(place.getParent())
    return not files.exists(place) and files.rename(draft, place)


def batch_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders of the committed batches, oldest first."""
    folder = os.path.join(root, "_commits")
    files, place = _file_system(spark, folder)
    if not files.exists(place):
        return []
    rows = spark.read.text(folder, wholetext=True, pathGlobFilter="[0-9]*").collect()
    return [os.path.join(root, "attempts", r.value) for r in sorted(rows)]


def read_batch(spark: SparkSession, root: str, batch: int, schema: str) -> DataFrame:
    """The rows of one committed batch."""
    attempt = spark.read.text(_commit_file(root, batch), wholetext=True).first().value
    return spark.read.schema(schema).parquet(os.path.join(root, "attempts", attempt))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed rows as one dataset."""
    paths = batch_paths(spark, root)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
