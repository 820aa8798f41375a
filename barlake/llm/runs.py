"""Periodic runs: stretches of words that repeat with a fixed period.

A word that equals the one ``lag`` words before it extends the match length of
that lag; where a lag's matches end, a stretch of (length + lag) words with that
period ends too, and is a run if it is long enough.  These diagonals are followed
sparsely.  A run of period p has 3 * p matching words in a row, so for lags from
b on only earlier occurrences of the last 3 * b words count, and of those the
nearest is enough: a nearer one would give the run a smaller period.  The lags
are taken in bands that grow by half, so the work grows with the number of words
times the logarithm of the largest period, also where one word fills a text.

A run is a stretch with smallest period q and length of at least SHORTEST and
REPEATS * q words that no neighbouring word extends.  Null texts have no words
and no runs.  Every row gives one row, also where rows or doc_ids repeat; an empty
table gives an empty result; columns other than doc_id and text are not read by
``periodic_runs`` and are kept by ``without_repetitions``.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.words import U64, mixed

SHORTEST, REPEATS = 6, 4
#: Texts are searched together until they hold this many bytes.
BLOCK_BYTES = 4_000_000
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _matches_needed(lag):
    return np.maximum(SHORTEST - lag, (REPEATS - 1) * lag)


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a series of word numbers, by start,
    then period."""
    found = []
    #: Hashes of the last ``span`` words at each place.
    span, spans = 1, mixed(words.astype(U64) + U64(1))
    places, lag = np.arange(len(words)), 1
    while True:
        width = int(_matches_needed(lag))
        beyond = (width + 4) // 2
        while 2 * span <= width:
            spans[span:] = mixed(spans[:-span] * U64(0x9E3779B97F4A7C15) + spans[span:])
            span *= 2
        places = places[places >= width - 1]
        last_words = mixed(spans[places - width + span] * U64(0xD6E8FEB86659FD93) + spans[places])
        order = np.argsort(last_words, kind="stable")
        places, last_words = places[order], last_words[order]
        again = last_words[1:] == last_words[:-1]
        lags = np.diff(places)
        near = again & (lags >= lag) & (lags < beyond)
        found += _ended(places[1:][near], lags[near], width)
        repeated = np.zeros(len(places), dtype=bool)
        repeated[1:] = again
        repeated[:-1] |= again
        places, lag = np.sort(places[repeated]), beyond
        if not len(places):
            return sorted(found, key=lambda run: (run[0], run[2]))


def _ended(places: np.ndarray, lags: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """The runs whose last ``width`` words match those ``lags`` before: where the
    next place has no match at the same lag, the diagonal ends."""
    if not len(places):
        return []
    order = np.argsort(places)
    places, lags = places[order], lags[order]
    ends = np.flatnonzero((np.diff(places, append=-1) != 1) | (np.diff(lags, append=-1) != 0))
    starts = np.concatenate(([0], ends[:-1] + 1))
    period, matches = lags[ends], ends - starts + width
    enough = matches >= _matches_needed(period)
    first, length = places[ends] - matches - period + 1, matches + period
    return list(zip(first[enough].tolist(), length[enough].tolist(), period[enough].tolist()))


def _searched(texts: list[bytes]) -> list[tuple[list, bytes]]:
    """(runs, words without the repetitions) per text.  All texts form one series,
    in which the same word has another number in each text: no run crosses them."""
    number = defaultdict(count().__next__)
    split = [text.split() for text in texts]
    sizes = [len(words) for words in split]
    starts = np.concatenate(([0], np.cumsum(sizes)))
    words = np.fromiter((number[w] for words in split for w in words), np.int64, starts[-1])
    runs = [[] for _ in texts]
    for start, length, period in runs_of(words + (np.repeat(np.arange(len(texts)), sizes) << 32)):
        k = int(np.searchsorted(starts, start, side="right")) - 1
        runs[k].append((start - int(starts[k]), length, period))
    for k, own in enumerate(runs):
        if own:
            keep = np.ones(sizes[k], dtype=bool)
            for start, length, period in own:
                keep[start + period : start + length] = False
            split[k] = [split[k][i] for i in np.flatnonzero(keep)]
    return [(own, b" ".join(words)) for own, words in zip(runs, split)]


def _search(batches):
    """(part of a batch, runs, collapsed texts), at most BLOCK_BYTES or one text at
    a time."""
    for batch in batches:
        texts, size, first = [], 0, 0
        for i, text in enumerate(batch.column("text")):
            texts.append((text.as_py() or "").encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= BLOCK_BYTES or i + 1 == batch.num_rows:
                found = _searched(texts)
                runs = [[dict(zip(("start", "length", "period"), run)) for run in own] for own, _ in found]
                yield batch.slice(first, len(texts)), pa.array(runs, pa.list_(RUN)), pa.array([t.decode() for _, t in found], pa.string())
                texts, size, first = [], 0, i + 1


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) per row of ``docs``: all runs by start, then
    period, and the words without the repetitions, joined by single spaces.

    A word goes if a run contains it after the run's first period."""

    def search(batches):
        for batch, runs, collapsed in _search(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def without_repetitions(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut down to its first period.  Texts without a run
    stay as they are; in the others, single spaces part the words."""

    def cut(batches):
        for batch, runs, collapsed in _search(batches):
            place = batch.schema.get_field_index("text")
            texts = [new if own else old for own, new, old in zip(runs.to_pylist(), collapsed.to_pylist(), batch.column("text").to_pylist())]
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(cut, docs.schema)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the run with the most repetitions
    for its period (of equal ones the first, then the shortest period), and
    digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longer = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    best = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", 0), lambda a, b: F.when(longer(b, a), b).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
