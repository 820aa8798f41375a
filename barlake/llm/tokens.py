"""Token totals kept up to date by signed changes.

A ledger holds the token count of every document.  Each batch compares the
documents with the ledger and writes signed changes: +tokens for inserts,
-tokens for deletes, both for a revised text, source, language or tokenizer
version.  Equal rows share an entry that counts them, so further copies add and
lost copies subtract.  Each batch also adds its changes up by source, language
and version and appends these few rows to a rollup; the totals are read from there
and never need a second look at documents.  A batch is committed by one small
file written last; a repeated batch is skipped and an unfinished one is never
read.

Only new or changed texts are tokenized, but for a few others that are dropped
afterwards, and texts never leave the task that reads them.  Null and empty texts
count 0 tokens.
Rows without a doc_id, which later batches could not find again, share one
entry by their text.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables
from barlake.session import fresh_dir
from barlake.sinks.commits import committed, read_batch, read_batches, write_batch

KEYS = ("source", "lang", "version")
ENTRY = ("doc", "text_hash", *KEYS)
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHANGES = "doc string, text_hash long, source string, lang string, version string, tokens long, docs long, batch long"
ROLLUP, TOTALS = "totals", "source string, lang string, version string, n_docs long, n_tokens long"


def token_counts(texts: DataFrame, ranks: str) -> DataFrame:
    """``texts`` with ``tokens`` in place of ``text``, by the byte-pair ranks in
    file ``ranks``, which every executor must be able to read."""
    columns = [c for c in texts.columns if c != "text"]

    def count(batches):
        import tiktoken

        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        for batch in batches:
            counts = [len(coder.encode_ordinary(t)) if t else 0 for t in batch.column("text").to_pylist()]
            yield batch.select(columns).append_column("tokens", pa.array(counts, pa.int64()))

    schema = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in columns)
    return texts.mapInArrow(count, f"{schema}, tokens long")


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """The entries that the committed changes leave standing."""
    return (read_batches(spark, root, CHANGES).groupBy(*ENTRY).agg(F.sum("tokens").alias("tokens"), F.sum("docs").alias("docs"))
            .where("docs <> 0"))


def _changes(docs: DataFrame, before: DataFrame, ranks: str) -> DataFrame:
    """Signed changes from the entries ``before`` to ``docs``.

    Entries are compared without their texts; then the texts that a filter takes for
    new are tokenized where they are read, and the counts of really new entries stay."""
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    now = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text:"), text_hash.cast("string"))).alias("doc"),
                      text_hash.alias("text_hash"), "source", "lang", F.lit(os.path.basename(ranks)).alias("version"), "text")
    same = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ENTRY]
    fresh, recounted = token_counts(now, ranks), before
    if before.take(1):
        counts = now.groupBy(*ENTRY).agg(F.count("*").alias("rows"))
        new = tables.stored(counts.alias("n").join(before.alias("o"), same, "left_anti").select(*ENTRY), "new-entries")
        fresh = token_counts(tables.likely(now, new, ENTRY), ranks).alias("n").join(new.alias("o"), same, "left_semi")
        recounted = (before.alias("o").join(counts.alias("n"), same, "left")
                     .select("o.*", (F.coalesce("n.rows", F.lit(0)) - F.col("o.docs")).alias("change")).where("change <> 0")
                     .withColumns({"tokens": F.expr("tokens div docs * change"), "docs": F.col("change")}).drop("change"))
    return fresh.withColumn("docs", F.lit(1).cast("long")).unionByName(recounted)


def update(docs: DataFrame, root: str, batch: int, ranks: str) -> None:
    """Commit the difference between ``docs`` and the ledger as ``batch``, then its
    sums to the rollup.  After a stop between the two, a repeat adds what is missing."""
    spark = docs.sparkSession
    if not committed(spark, root, batch):
        write_batch(_changes(docs, ledger(spark, root), ranks).withColumn("batch", F.lit(batch).cast("long")), root, batch)
    sums = read_batch(spark, root, batch, CHANGES).groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
    write_batch(sums, os.path.join(root, ROLLUP), batch)


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version."""
    return (read_batches(spark, os.path.join(root, ROLLUP), TOTALS).groupBy(*KEYS)
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs <> 0"))


def totals_after(states: list[DataFrame], tokenizers: str | None = None) -> DataFrame:
    """Token totals of the last of ``states``, successive states of one table that a
    new ledger takes in batch by batch.

    ``tokenizers`` is the folder of vocabulary files; by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    spark = states[0].sparkSession
    root = fresh_dir(spark, "token-ledger")
    for batch, docs in enumerate(states, 1):
        update(docs, root, batch, ranks)
    return totals(spark, root)


def token_totals(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token totals of all documents, from a first batch into a new ledger."""
    return totals_after([tables.documents(spark, base)], tokenizers)
