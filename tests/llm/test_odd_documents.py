"""Corpus operators on texts that are hard for them, and on extra columns with any
name.  All texts are made up for the tests."""

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import decontaminate, language, lines, mixing, neardup, pii, quality

INTERNAL = ("copy", "removed", "_hits", "_row", "row", "key", "block", "shard", "size", "found", "hash", "lines", "turns")


def prose(rng, n, words=10**6):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def brute_removed(texts):
    """Places of lines in runs that occurred earlier, by trying every run."""
    seen, out = set(), []
    for text in texts:
        rows = [(i, x, len(x.split())) for i, x in enumerate(text.split("\n")) if x.split()]
        gone = set()
        for a in range(len(rows)):
            for b in range(a, len(rows)):
                run = rows[a : b + 1]
                words = sum(min(w, 51) for _, _, w in run)
                if len(run) >= 4 or words >= 51 or run[0][2] >= 30 and a == b:
                    key = tuple(x for _, x, _ in run)
                    if key in seen:
                        gone |= set(range(a, b + 1))
                    seen.add(key)
        out.append(sorted({p for k in gone for p in range(rows[k][0], rows[k + 1][0] if k + 1 in gone else rows[k][0] + 1)}))
    return out


def test_repeated_runs_match_brute_force(spark):
    rng = random.Random(1)
    pool = [prose(rng, n) for n in (1, 1, 2, 3, 5, 8, 20, 28, 31, 60)] + ["", "", " "]
    runs = [[rng.choice(pool) for _ in range(rng.randint(2, 7))] for _ in range(9)]
    texts = []
    for k in range(120):
        body = []
        for _ in range(rng.randint(0, 3)):
            run = rng.choice(runs)
            body += [f"own {k} {len(body)}"] * rng.randint(0, 1) + run[rng.randint(0, 1) : len(run) - rng.randint(0, 1)]
        texts.append("\n".join(body))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.removed for r in lines.repeated_lines(docs).collect()}
    want = dict(enumerate(brute_removed(texts)))
    sure = {i for i, places in want.items() if places == got[i]}
    assert sum(map(bool, want.values())) > 40 and sure == set(want), [(i, want[i], got[i]) for i in set(want) - sure][:3]


def test_blank_lines_are_no_run_and_whole_runs_go(spark):
    run = ["one a", "two b", "three c", "four d"]
    texts = ["a\n\n\n\n\nb", "c\n\n\n\n\nd", "\n".join(run[:3]), "\n".join(run), "\n".join(["x", *run, "y"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in lines.without_repeated_lines(docs).orderBy("doc_id").collect()] == [*texts[:4], "x\ny"]


def test_one_line_repeated_takes_time_in_step_with_the_length(spark):
    began = time.monotonic()
    docs = spark.createDataFrame([(1, "same line\n" * 20_000)], "doc_id long, text string")
    row = lines.repeated_lines(docs).first()
    assert row.n_lines == 20_001 and row.removed == list(range(1, 20_000)) and time.monotonic() - began < 90


def test_long_digit_runs_are_no_address():
    texts = ["0" * 5000 + ".1.1.1", "1" * 5000 + ".1.1.1", "000.0000.0.0255", "1.1.1.256"]
    assert [[s[0] for s in pii.find_spans(t, pii.anchors()) if s[0] == "ip"] for t in texts] == [["ip"], [], ["ip"], []]


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame(list(enumerate(["½ ² ①", "½ a", "the cat", "the dog"])), "doc_id long, text string").withColumn("lang", F.lit("en"))
    assert [r.lang_pred for r in language.with_language(docs, docs).orderBy("doc_id").collect()] == ["und", "en", "en", "en"]


def test_near_copies_around_the_threshold_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_NODES", 40)
    monkeypatch.setattr(neardup, "CROSSING_ROWS", 500)
    rng = random.Random(3)
    base, texts = [f"w{i}" for i in range(120)], []
    for _ in range(120):
        text = list(base)
        for i in rng.sample(range(120), rng.choice([2, 3, 4, 5])):
            text[i] = f"n{rng.randrange(10**6)}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = neardup.near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == root and 1 < len(set(root)) < 120


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Documents that have every internal name as an extra column."""
    rng, root = random.Random(4), str(tmp_path_factory.mktemp("crowded"))
    item = prose(rng, 20)
    clean = [prose(rng, 80) for _ in range(40)]
    texts = [*clean, clean[0], clean[1] + " end", f"{clean[2][::-1]} {item} {prose(rng, 80)}", "short", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *[F.lit("x").alias(name) for name in INTERNAL]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, item, clean


def test_extra_columns_keep_their_values(spark, crowded):
    root, _, _ = crowded
    docs, bench = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    for out in (quality.passing(docs), neardup.without_near_duplicates(docs), decontaminate.decontaminated(docs, bench), mixing.mix(docs),
                lines.without_repeated_lines(docs)):
        assert out.columns == docs.columns and out.where(" and ".join(f"`{name}` = 'x'" for name in INTERNAL)).count() == out.count() > 0


def test_the_pipeline_keeps_clean_documents(spark, crowded):
    root, item, clean = crowded
    spark.read.parquet(f"{root}/documents.parquet").drop("shard").write.parquet(f"{root}/plain/documents.parquet")
    spark.read.parquet(f"{root}/benchmark.parquet").write.parquet(f"{root}/plain/benchmark.parquet")
    rows = corpus_pipeline.run(spark, f"{root}/plain").collect()
    texts = Counter(r.text for r in rows)
    assert len({r.doc_id for r in rows} & set(range(40, 46))) <= 1 and not any(item in t for t in texts)
    assert len(set(clean) & set(texts)) >= 30 and max(texts.values()) <= 2 and {r.shard for r in rows} <= set(range(24))
