"""Periodic runs against a version that tries every period at every word."""

import random
import re
import time
from fractions import Fraction
from hashlib import sha256

import numpy as np

from barlake.llm.runs import periodic_runs, run_summary, runs_of, without_repetitions

SCHEMA = "doc_id long, text string, runs string, collapsed string"


def plain(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = period
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - period]:
                j += 1
            start, length = i - period, j - i + period
            run = words[start : start + length]
            if length >= max(6, 4 * period) and not any(run[q:] == run[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def looping(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        block = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(1, rng.choice([3, 12, 30])))]
        words += block * rng.choice([1, 1, 4, 5, 7]) + block[: rng.randint(0, len(block))]
    return words


def test_all_runs_are_found():
    rng = random.Random(1)
    for _ in range(1500):
        words = looping(rng)
        assert runs_of(np.array(words, dtype=np.int64)) == plain(words), words


def test_one_word_repeated_takes_time_in_step_with_the_length():
    began = time.process_time()
    assert runs_of(np.zeros(400_000, dtype=np.int64)) == [(0, 400_000, 1)]
    assert time.process_time() - began < 20


def test_summary_and_texts_match_the_plain_version(spark):
    rng = random.Random(2)
    texts = [rng.choice([" ", "\n", "\t "]).join(f"w{w}é" for w in looping(rng)) for _ in range(120)]
    texts += [None, "", " \n", "a a a a a", "a a a a a a", "x " * 3000, "A a A a A a A a", "a b " * 6, texts[3]]
    rows = [(i % 125, t, "x", None) for i, t in enumerate(texts)] + [(None, "b b b b b b b", "x", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    want = []
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        want.append((i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                     sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest(),
                     sha256(" ".join(w for i, w in enumerate(words) if i not in gone).encode()).hexdigest()))
    assert sorted(map(tuple, run_summary(docs).collect()), key=str) == sorted(want, key=str)
    cut = without_repetitions(docs)
    assert cut.schema == docs.schema
    assert [r.text for r in cut.where("doc_id in (121, 122, 124) or doc_id is null").orderBy("doc_id", "text").collect()] == [
        "b", "", " \n", "a"]


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
