"""Benchmark decontamination with a generalised suffix automaton.

All normalised test items go into one automaton over words.  A document's
words are streamed through it while the length of the longest match ending at
each word is tracked; wherever it reaches the window width, the last ``width``
words are a passage of some item.  An item shorter than the window counts when
all of it occurs.

The items are split by hash into slices of bounded size; each slice's
automaton is broadcast and read by its own pass over the documents, all within
one stage without a shuffle.  Null and empty texts have no words and no hits;
items without words match nothing; repeated items count once per item_id.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.llm import tables
from barlake.llm.words import NOT_ALPHANUMERIC, Words

WIDTH = 10
SLICE_BYTES = 16_000_000
SPANS = "array<struct<first:int,last:int>>"
ARROW_SPANS = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


class ItemAutomaton:
    """Suffix automaton of many word sequences; states are list positions."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        self.width, self.words = width, Words(NOT_ALPHANUMERIC)
        self.step, self.link, self.longest = [{}], [-1], [0]
        texts = [(name, self.words.hashes(text.encode()).tolist()) for name, text in items]
        texts = [(name, words) for name, words in texts if words]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.vocabulary = np.unique(np.array([w for _, words in texts for w in words], dtype=np.uint64))
        self.shortest = min((min(len(words), width) for _, words in texts), default=width)
        self.items, self.short = defaultdict(set), defaultdict(set)
        for name, words in texts:
            if len(words) < width:
                self.short[self._state(words)].add((len(words), name))
            for _, state, _ in self._windows(words):
                self.items[state].add(name)
        self.items, self.short = dict(self.items), dict(self.short)

    def _new(self, longest: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` that holds only the suffixes of ``state`` + word."""
        copy = self._new(self.longest[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None:
            return known if self.longest[known] == self.longest[last] + 1 else self._split(last, word, known)
        new, state = self._new(self.longest[last] + 1, {}, 0), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            exact = self.longest[target] == self.longest[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _state(self, words: list[int]) -> int:
        state = 0
        for word in words:
            state = self.step[state][word]
        return state

    def _matches(self, words: list[int]):
        """(place, state, length) of the longest match ending at each word."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield place, state, length

    def _windows(self, words: list[int]):
        """(last word, state of the window, width) of each item passage."""
        for place, state, length in self._matches(words):
            if length >= self.width:
                while self.longest[self.link[state]] >= self.width:
                    state = self.link[state]
                yield place, state, self.width

    def _short_items(self, words: list[int]):
        for place, state, length in self._matches(words):
            while state > 0:
                for size, name in self.short.get(state, ()):
                    if size <= length:
                        yield place, size, name
                state = self.link[state]

    def find(self, text: str) -> tuple[int, np.ndarray, set[str]]:
        """(number of words, mask of hit words, items that occur)."""
        hashes = self.words.hashes(text.encode("utf-8", "replace"))
        hit, found = np.zeros(len(hashes), dtype=bool), set()
        if not len(hashes) or not len(self.vocabulary):
            return len(hashes), hit, found
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = np.zeros(len(hashes) + 2, dtype=np.int8)
        known[1:-1] = self.vocabulary[at] == hashes
        edges = np.flatnonzero(np.diff(known))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            run = hashes[start:end].tolist()
            for place, state, size in self._windows(run):
                hit[start + place + 1 - size : start + place + 1] = True
                found |= self.items[state]
            if self.short:
                for place, size, name in self._short_items(run):
                    hit[start + place + 1 - size : start + place + 1] = True
                    found.add(name)
        return len(hashes), hit, found


def _runs(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


def with_hits(docs: DataFrame, items: DataFrame, width: int = WIDTH, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with n_words, ``spans`` (first and last word of each run of hit
    words) and ``items`` (ids of the items that occur), in struct ``_hits``."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = total // slice_bytes + 1
    empty = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(SPANS).alias("spans"),
                     F.array().cast("array<string>").alias("items"))
    out = docs.withColumn("_hits", empty)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in out.schema])
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).collect()
        automaton = ItemAutomaton([(r.item_id, r.text) for r in part], width)

        def find(batches, automaton=automaton):
            for batch in batches:
                place = batch.schema.get_field_index("_hits")
                rows = []
                for text, before in zip(batch.column("text").to_pylist(), batch.column(place).to_pylist()):
                    n, mask, names = automaton.find(text or "")
                    for span in before["spans"]:
                        mask[span["first"] : span["last"] + 1] = True
                    rows.append({"n_words": n, "spans": _runs(mask), "items": sorted(names.union(before["items"]))})
                kind = pa.struct([("n_words", pa.int64()), ("spans", ARROW_SPANS), ("items", pa.list_(pa.string()))])
                yield batch.set_column(place, "_hits", pa.array(rows, kind))

        out = out.mapInArrow(find, schema)
    return out


def _hit_words():
    return F.aggregate("_hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def decontaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, longest_span: int = 0,
                   most_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Runs of more than ``longest_span`` hit words are cut out of the texts.
    Documents with more than ``most_coverage`` of their words hit are dropped.
    """
    texts = tables.packed(docs).select("row", F.col("row.text").alias("text")).withColumn("row", F.col("row").dropFields("text"))
    found = with_hits(texts, items, width).where(_hit_words() <= F.lit(most_coverage) * F.col("_hits.n_words"))

    def cut(batches):
        words = Words(NOT_ALPHANUMERIC)
        for batch in batches:
            texts = []
            for text, hits in zip(batch.column("text").to_pylist(), batch.column("_hits").to_pylist()):
                spans = [s for s in hits["spans"] if s["last"] - s["first"] + 1 > longest_span]
                if spans:
                    data = text.encode("utf-8", "replace")
                    _, starts, ends = words.spans(data)
                    edges = [0, *[e for s in spans for e in (starts[s["first"]], ends[s["last"]])], len(data)]
                    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode("utf-8", "replace")
                texts.append(text)
            place = batch.schema.get_field_index("text")
            out = batch.set_column(place, "text", pa.array(texts, pa.string()))
            yield out.select(["row", "text"])

    return tables.unpacked(found.mapInArrow(cut, texts.schema), docs, F.col("text"))


def contamination(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hold ten-word passages of benchmark items, and whose."""
    hits = with_hits(tables.documents(spark, base).select("doc_id", "text"), tables.benchmark(spark, base))
    return (hits.withColumn("n_hit", _hit_words())
            .select("doc_id", F.col("_hits.n_words").alias("n_words"), "n_hit",
                    F.size("_hits.items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", F.array_sort("_hits.items")), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), F.col("_hits.spans").alias("spans")))
