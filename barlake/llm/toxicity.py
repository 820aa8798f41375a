"""Toxicity by a small bidirectional recurrent network with attention pooling.

Every word enters with two inputs: how strongly it marks toxic training texts,
and the mean of its characters' codes.  Gated recurrent units read overlapping
windows of words from both sides, attention pools their states, and the window
with the highest output decides the document's score, so that a short insult
in a long text counts.  All windows of a text are scored.

The network is trained in numpy on a bounded sample of labelled rows.  Texts
that are null or hold no word score 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables
from barlake.llm.words import NOT_ALPHANUMERIC, Words

TRAINING_ROWS = 6_000
"""Most labelled rows that the network is trained on."""
WIDTH, STRIDE, UNITS, CHAR_CODES = 32, 16, 6, 4
VOCABULARY = 50_000
BATCH = 4_096


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Gru:
    """One direction; arrays are (time, rows, units) in float32."""

    def __init__(self, inputs: int, units: int, rng):
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"w": draw(inputs, 3 * units), "gates": draw(units, 2 * units), "new": draw(units, units),
                        "b": np.zeros(3 * units, np.float32)}

    def run(self, x: np.ndarray, keep: bool = False):
        p, units = self.weights, self.weights["new"].shape[0]
        driven = x @ p["w"] + p["b"]
        h = np.zeros((x.shape[1], units), np.float32)
        states, kept = np.empty((*x.shape[:2], units), np.float32), []
        for t in range(len(x)):
            gates = _sigmoid(driven[t, :, : 2 * units] + h @ p["gates"])
            update, reset = gates[:, :units], gates[:, units:]
            new = np.tanh(driven[t, :, 2 * units :] + (reset * h) @ p["new"])
            if keep:
                kept.append((h, update, reset, new))
            h = h + update * (new - h)
            states[t] = h
        return states, kept

    def gradients(self, x: np.ndarray, kept, d_states: np.ndarray) -> dict[str, np.ndarray]:
        p, units = self.weights, self.weights["new"].shape[0]
        out = {k: np.zeros_like(v) for k, v in p.items()}
        d_h = np.zeros_like(d_states[0])
        for t in reversed(range(len(x))):
            h, update, reset, new = kept[t]
            d_h = d_h + d_states[t]
            d_new = d_h * update * (1 - new**2)
            d_reset_h = d_new @ p["new"].T
            d_gates = np.hstack([d_h * (new - h) * update * (1 - update), d_reset_h * h * reset * (1 - reset)])
            d_driven = np.hstack([d_gates, d_new])
            out["w"] += x[t].T @ d_driven
            out["b"] += d_driven.sum(0)
            out["gates"] += h.T @ d_gates
            out["new"] += (reset * h).T @ d_new
            d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ p["gates"].T
        return out


class WindowNet:
    """Forward and backward units, attention over their states, one output."""

    def __init__(self, inputs: int, units: int = UNITS, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.sides = Gru(inputs, units, rng), Gru(inputs, units, rng)
        self.head = {"look": np.zeros(2 * units, np.float32), "out": rng.normal(size=2 * units).astype(np.float32) / 3,
                     "b": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        ahead, kept_a = self.sides[0].run(x, keep)
        back, kept_b = self.sides[1].run(x[::-1], keep)
        h = np.concatenate([ahead, back[::-1]], axis=2)
        look = np.where(there, h @ self.head["look"], -1e9)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * h).sum(0)
        return pooled @ self.head["out"] + self.head["b"][0], (h, share, pooled, kept_a, kept_b)

    def train_step(self, x, there, y, moments: dict, step: int, rate: float = 0.02):
        logit, (h, share, pooled, kept_a, kept_b) = self.forward(x, there, keep=True)
        d = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        d_pooled = d[:, None] * self.head["out"]
        d_look = share * ((h - pooled) * d_pooled).sum(2)
        d_h = share[:, :, None] * d_pooled + d_look[:, :, None] * self.head["look"]
        units = h.shape[2] // 2
        gradients = [
            (self.head, {"look": np.einsum("tb,tbu->u", d_look, h), "out": d @ pooled, "b": np.array([d.sum()])}),
            (self.sides[0].weights, self.sides[0].gradients(x, kept_a, d_h[:, :, :units])),
            (self.sides[1].weights, self.sides[1].gradients(x[::-1], kept_b, d_h[::-1, :, units:]))]
        for place, (weights, found) in enumerate(gradients):
            for name, g in found.items():
                m, v = moments.get((place, name), (0.0, 0.0))
                m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
                moments[place, name] = m, v
                weights[name] -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


class ToxicityModel:
    """Word marks, the network, and the scale from its output to a score."""

    def __init__(self, texts: list[str], toxic: list[int], steps: int = 300, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.words = Words(NOT_ALPHANUMERIC)
        self.codes = rng.normal(size=(256, CHAR_CODES)).astype(np.float32)
        self.codes[65:91] = self.codes[97:123]
        y = np.array(toxic, dtype=np.float32)
        self.net, self.scale = WindowNet(1 + CHAR_CODES), (1.0, 0.0)
        self.trained = 0 < y.sum() < len(y)
        sets = [np.unique(self.words.hashes(t.encode("utf-8", "replace"))) for t in texts]
        if self.trained:
            self._train(self._unseen_inputs(texts, sets, y, rng), y, steps, rng)
        self.vocabulary, self.marks = self._word_marks(sets, y)

    def _unseen_inputs(self, texts, sets, y, rng, folds: int = 5) -> list[np.ndarray]:
        """Inputs of the training texts with word marks learned from the other
        folds, as a new text would have them."""
        fold, rows = rng.permutation(len(texts)) % folds, [None] * len(texts)
        for k in range(folds):
            others = np.flatnonzero(fold != k)
            self.vocabulary, self.marks = self._word_marks([sets[i] for i in others], y[others])
            for i in np.flatnonzero(fold == k):
                rows[i] = self.inputs(texts[i])
        return rows

    def _word_marks(self, sets, y):
        """Signed excess of toxic texts among those that hold a word, over
        what chance gives, for the words that show the largest."""
        if not len(sets) or not sum(map(len, sets)):
            return np.zeros(1, np.uint64), np.zeros(1, np.float32)
        words, place = np.unique(np.concatenate(sets), return_inverse=True)
        label = np.repeat(y, [len(s) for s in sets])
        count, bad = np.bincount(place), np.bincount(place, weights=label)
        wanted = count * max(y.mean(), 1e-6)
        mark = np.clip((bad - wanted) / np.sqrt(wanted) / 8, -2, 2).astype(np.float32)
        best = np.sort(np.argsort(-np.abs(mark), kind="stable")[:VOCABULARY])
        return words[best], mark[best]

    def inputs(self, text: str | None) -> np.ndarray:
        """(words, 1 + character codes) of a text."""
        data = (text or "").encode("utf-8", "replace")
        hashes = self.words.hashes(data)
        out = np.zeros((len(hashes), 1 + CHAR_CODES), np.float32)
        if len(hashes):
            raw, starts, ends = self.words.spans(data)
            at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
            out[:, 0] = np.where(self.vocabulary[at] == hashes, self.marks[at], 0)
            letters = raw[self.words.is_word[raw]]
            firsts = np.concatenate(([0], np.cumsum(ends - starts)[:-1]))
            out[:, 1:] = np.add.reduceat(self.codes[letters], firsts) / (ends - starts)[:, None]
        return out

    @staticmethod
    def window_starts(words: int) -> np.ndarray:
        return np.arange(0, max(1, words - WIDTH + STRIDE), STRIDE) if words else np.empty(0, int)

    def _windows(self, x: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        """(time, windows, inputs) and which places hold a word."""
        at = starts + np.arange(WIDTH)[:, None]
        there = at < ends
        return x[np.where(there, at, 0)] * there[:, :, None], there

    def _train(self, inputs, y, steps, rng):
        rows = [(x, label) for x, label in zip(inputs, y) if len(x)]
        picked = {0: [], 1: []}
        for x, label in rows:
            starts = self.window_starts(len(x))
            peak = starts[np.argmax([x[s : s + WIDTH, 0].max() for s in starts])]
            for s in {peak} if label else {peak, rng.choice(starts)}:
                window = np.zeros((WIDTH, x.shape[1]), np.float32)
                part = x[s : s + WIDTH]
                window[: len(part)] = part
                picked[int(label)].append((window, np.arange(WIDTH) < len(part)))
        moments = {}
        for step in range(1, steps + 1):
            rows_of = [(k, i) for k in (0, 1) for i in rng.integers(len(picked[k]), size=64)]
            x = np.stack([picked[k][i][0] for k, i in rows_of], axis=1)
            there = np.stack([picked[k][i][1] for k, i in rows_of], axis=1)
            self.net.train_step(x, there, np.array([k for k, _ in rows_of], np.float32), moments, step, 0.02 * (1 - step / (steps + 1)))
        self._fit_scale(self.outputs([x for x, _ in rows]), np.array([label for _, label in rows]))

    def _fit_scale(self, logit: np.ndarray, y: np.ndarray):
        """Logistic regression of the labels on the highest window output."""
        a, b = 1.0, 0.0
        for _ in range(2_000):
            error = _sigmoid(a * logit + b) - y
            a, b = a - 0.05 * (error * logit).mean(), b - 0.3 * error.mean()
        self.scale = max(a, 1e-3), b

    def outputs(self, rows: list[np.ndarray]) -> np.ndarray:
        """The highest window output of each text, -inf without words."""
        best = np.full(len(rows), -np.inf, np.float32)
        counts = [len(r) for r in rows]
        offsets = np.concatenate(([0], np.cumsum(counts)[:-1])).astype(int) if rows else []
        starts = [self.window_starts(n) for n in counts]
        owner = np.repeat(np.arange(len(rows)), [len(s) for s in starts])
        if not len(owner):
            return best
        x = np.concatenate(rows)
        first = np.concatenate(starts) + offsets[owner]
        end = (offsets + counts)[owner]
        for k in range(0, len(owner), BATCH):
            logit, _ = self.net.forward(*self._windows(x, first[k : k + BATCH], end[k : k + BATCH]))
            np.maximum.at(best, owner[k : k + BATCH], logit)
        return best

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores of many texts, a few hundred at a time."""
        if not self.trained:
            return np.zeros(len(texts))
        a, b = self.scale
        out = [_sigmoid(a * self.outputs([self.inputs(t) for t in texts[k : k + 256]]).astype(float) + b) for k in range(0, len(texts), 256)]
        return np.concatenate(out) if out else np.zeros(0)


def with_toxicity(docs: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) for every row, by a model of ``labelled`` (text, toxic)."""
    labelled = labelled.where("toxic is not null and text is not null").select("text", "toxic")
    share = min(1.0, rows / max(1, labelled.count()))
    place = F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))
    sample = labelled.where(place <= share).limit(2 * rows).collect()
    sample.sort(key=lambda r: (r.text, r.toxic))
    model = ToxicityModel([r.text for r in sample], [int(r.toxic) for r in sample])

    def score(batches):
        for batch in batches:
            found = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out."""
    docs = tables.documents(spark, base)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))
    labelled = docs.where(fold != 2).join(tables.labels(spark, base).select("doc_id", "toxic"), "doc_id")
    found = with_toxicity(docs, labelled)
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
