"""Line deduplication by winnowing over line hashes.

A run of lines that occurred earlier in the corpus is deleted if it has SHORTEST
lines or more, or LONG_RUN words or more, or is one line of LONG_LINE words.

1. *Fingerprints.*  Every GRAM lines in a row have a hash, and of each window of two
   neighbouring ones the smaller is a fingerprint.  So two documents that share
   GRAM + 1 = SHORTEST lines in a row are certain to share one.  Long lines
   and runs of few lines with LONG_RUN words are fingerprints of their own.
2. *Positions.*  Fingerprints that occur more than once are joined back to the
   documents that hold them.
3. *Extension.*  Those documents are compared piece by piece: each shortest run that
   would be deleted on its own is looked up at its first place in the corpus.  The
   later ones overlap to whole runs, extended both ways as far as any earlier
   document reaches, also where several hold different parts.

Lines without a word are passed over: they neither start, end nor break a run, and go
where the lines before and after them go.  All work is by rows of single pieces, so it grows with
the number of lines however often one repeats.

Null texts have no lines; rows with the same doc_id, or without one, are told apart
by a key of their own and count as copies in the order of the table; an empty table
gives an empty result; extra columns, whatever their names, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables

GRAM, LONG_LINE, LONG_RUN = 3, 30, 51
SHORTEST = GRAM + 1
PIECE = "array<struct<hash: bigint, first: int, last: int>>"


def _piece(first: Column, last: Column) -> Column:
    """A run of lines by its places in ``h``."""
    return F.struct(F.xxhash64(F.slice("h", first + 1, last - first + 1)).alias("hash"), first.cast("int").alias("first"), last.cast("int").alias("last"))


def _grams(size: int) -> Column:
    starts = F.when(F.size("h") >= size, F.sequence(F.lit(0), F.size("h") - size))
    return F.coalesce(F.transform(starts, lambda i: _piece(i, i + (size - 1))), F.array().cast(PIECE))


def _long_pieces() -> Column:
    """Lines of LONG_LINE words, and for every line the shortest runs of LONG_RUN
    words that start and that end with it.

    ``at`` holds the line of each word; of a line's words, LONG_RUN are enough."""
    last = LONG_RUN - 1
    starts = F.when(F.size("at") > last, F.sequence(F.lit(0), F.size("at") - LONG_RUN)).otherwise(F.array().cast("array<int>"))
    edge = lambda p: ~F.get("at", p).eqNullSafe(F.get("at", p - 1)) | ~F.get("at", p + last).eqNullSafe(F.get("at", p + LONG_RUN))
    runs = F.transform(F.filter(starts, edge), lambda p: _piece(F.get("at", p), F.get("at", p + last)))
    lines = F.filter(F.transform("w", lambda w, i: F.when(w >= LONG_LINE, _piece(i, i))), lambda x: x.isNotNull())
    return F.concat(lines, runs)


def _repeated(pieces: DataFrame) -> DataFrame:
    """(hash, place) of the hashes that occur more than once, at their first place."""
    place = F.struct("doc_id", "row", "first")
    return pieces.groupBy("hash").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1").select("hash", "place")


def _pieces(hashed: DataFrame, kinds: Column) -> DataFrame:
    return hashed.select("doc_id", "row", F.explode(kinds).alias("p")).select("doc_id", "row", "p.*")


def _repeats(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_lines, removed) per row of ``docs`` (row, doc_id, text),
    in which ``row`` is unique."""
    lines = F.transform(F.split("text", "\n", -1), lambda x, i: F.struct(
        F.xxhash64(x).alias("h"), F.regexp_count(x, F.lit(tables.WORD)).alias("w"), i.alias("place")))
    split = docs.select("row", "doc_id", lines.alias("lines"))
    worded = F.filter("lines", lambda x: x["w"] > 0)
    #: Stored before its arrays are read place by place: an expression in their stead would be worked out for each place.
    hashed = tables.stored(
        split.select("row", "doc_id", F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), worded.alias("lines"))
        .select("row", "doc_id", "n_lines", F.col("lines.h").alias("h"), F.col("lines.w").alias("w"), F.col("lines.place").alias("places")), "line-hashes")
    of_word = F.flatten(F.transform("w", lambda n, i: F.array_repeat(i, F.least(n, F.lit(LONG_RUN)))))

    below = lambda g, i: F.coalesce(g < F.get("grams", i), F.lit(False))
    minima = F.filter("grams", lambda g, i: (F.size("grams") == 1) | below(g, i - 1) | below(g, i + 1))
    prints = _pieces(hashed.withColumns({"grams": _grams(GRAM), "at": of_word}), F.concat(minima, _long_pieces()))
    holders = prints.join(_repeated(prints).select("hash"), "hash", "left_semi").select("row").distinct()

    pieces = _pieces(hashed.join(holders, "row", "left_semi").withColumn("at", of_word), F.concat(_grams(SHORTEST), _long_pieces()))
    later = pieces.join(_repeated(pieces), "hash").where(F.struct("doc_id", "row", "first") > F.col("place"))
    runs = later.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    gone = runs.select("row", F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"]))))).alias("gone"))
    place = lambda i: F.get("places", i)
    with_blanks = F.flatten(F.transform("gone", lambda i, k: F.when(
        F.get("gone", k + 1) == i + 1, F.sequence(place(i), place(i + 1) - 1)).otherwise(F.array(place(i)))))
    return hashed.select("row", "doc_id", "n_lines", "places").join(gone, "row", "left").select(
        "row", "doc_id", "n_lines", F.coalesce(with_blanks, F.array().cast("array<int>")).alias("removed"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, removed) per row; ``removed`` lists the places, from
    0, of lines in runs that occurred earlier in the corpus."""
    return _repeats(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")).drop("row")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later repeated runs cut from their texts."""
    keyed = tables.stored(tables.packed(docs).withColumn("key", F.monotonically_increasing_id()), "keyed-documents")
    removed = _repeats(keyed.select(F.col("key").alias("row"), "row.doc_id", "row.text")).where("size(removed) > 0").select(
        F.col("row").alias("key"), "removed")
    kept = F.filter(F.split("row.text", "\n", -1), lambda _, i: ~F.array_contains("removed", i))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return tables.unpacked(keyed.join(removed, "key", "left"), docs, text)


def line_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Lines to delete from every document."""
    found = repeated_lines(tables.documents(spark, base).select("doc_id", "text"))
    return found.withColumn("n_removed", F.size("removed").cast("long"))
