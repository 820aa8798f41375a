"""Language identification in two steps: family, then language.

A text becomes the square roots of its byte-pair shares, which separates
languages by their letters, accents and endings.  A linear machine per family
picks the family; inside it, a linear support vector machine for each pair of
languages votes.  All of a text is read.  The machines are fitted on a bounded
sample of labelled rows.

Texts that are null or hold no letter are ``und`` with score 0.  Languages that
no family lists are families of their own.
"""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables

FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "pl", "cs", "uk", "bg", "sk"),
}
#: A letter, or a number sign such as ½, which is told apart by isalpha().
LETTER = re.compile(r"[^\W\d_]")
TRAINING_ROWS = 4_000
"""Most labelled rows that the machines are fitted on."""
SIZE = 4096


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs; capital ASCII letters
    count as small ones, and the length of the vector is 1."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.int64)
    pairs = (raw[:-1] * 257 + raw[1:]) * 2654435761 >> 7 & (SIZE - 1)
    counts = np.bincount(pairs, minlength=SIZE).astype(np.float32)
    return np.sqrt(counts / max(1.0, counts.sum()))


def fit_svm(x: np.ndarray, positive: np.ndarray, strength: float = 1e-4, steps: int = 4_000, seed: int = 3) -> np.ndarray:
    """Weights (the last one the offset) by stochastic subgradient descent on
    the hinge loss, averaged over the second half of the steps."""
    rng = np.random.default_rng(seed)
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    sides = [np.flatnonzero(y > 0), np.flatnonzero(y < 0)]
    weights, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(side, 8) for side in sides])
        wrong = rows[y[rows] * (x[rows] @ weights) < 1]
        rate = 1 / (strength * (step + 1 / strength))
        weights *= 1 - rate * strength
        weights += rate * (y[wrong] @ x[wrong]) / len(rows) * 10
        if step > steps // 2:
            mean += weights / (steps - steps // 2)
    return mean.astype(np.float32)


class LanguageTree:
    """A machine per family against the rest and one per pair of languages of
    a family."""

    def __init__(self, texts: list[str], languages: list[str]):
        x, names = np.array([features(t) for t in texts], dtype=np.float32), np.array(languages)
        families = np.array([family_of(n) for n in names])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(names[families == f])) for f in self.families}
        self.family_machines = {f: fit_svm(x, families == f) for f in self.families if len(self.families) > 1}
        self.pairs = {}
        for f in self.families:
            for a, b in itertools.combinations(self.members[f], 2):
                rows = (names == a) | (names == b)
                self.pairs[a, b] = fit_svm(x[rows], names[rows] == a)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(m[0].isalpha() for m in LETTER.finditer(text)) or not self.families:
            return "und", 0.0
        x = np.append(features(text), np.float32(1))
        margins = {f: float(x @ w) for f, w in self.family_machines.items()}
        family = max(margins, key=margins.get) if margins else self.families[0]
        votes = dict.fromkeys(self.members[family], 0.0)
        sure = [margins.get(family, 1.0)]
        for (a, b), w in self.pairs.items():
            if a in votes:
                margin = float(x @ w)
                votes[a if margin > 0 else b] += 1 + min(abs(margin), 100) / 1000
        best = max(votes, key=votes.get)
        sure += [float(x @ w) * (1 if best == a else -1) for (a, b), w in self.pairs.items() if best in (a, b)]
        return best, float(1 / (1 + np.exp(-4 * np.clip(min(sure), -10, 10))))


def labelled_sample(docs: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled texts (at most twice as many), spread evenly over
    the languages and picked by a hash of the text."""
    counts = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    each = rows / max(1, len(counts))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    picked = F.lit(False)
    for name, count in counts.items():
        picked = picked | ((F.col("lang") == name) & (place < min(1.0, each / count)))
    return docs.where(picked).select("text", "lang").limit(2 * rows)


def with_language(docs: DataFrame, training: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``."""
    training = training.where("lang is not null and text is not null")
    rows = labelled_sample(training).collect() if training.take(1) else []
    tree = LanguageTree([r.text for r in rows], [r.lang for r in rows])

    def predict(batches):
        for batch in batches:
            found = [tree.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, base: str, folds: int = 5) -> DataFrame:
    """Predicted language of every document; every fifth is held out."""
    docs = tables.documents(spark, base)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    held_out = F.coalesce(fold == 0, F.lit(False))
    found = with_language(docs, docs.where(fold != 0))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
