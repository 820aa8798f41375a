"""Corpus operators against brute-force versions on small rows made up here."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest

from barlake.llm import decontaminate, language, lines, mixing, neardup, pii, quality, sharding, tables, tokens, toxicity
from barlake.llm.decontaminate import contamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, shard string, node string"
LOWER = {c: c + 32 for c in range(65, 91)}


def table(spark, texts, sources=("a", "b", None)):
    """Documents with ids from 0 and three extra columns with clashing names."""
    rows = [(i, t, "en", sources[i % len(sources)], None, 1, "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng, n, words=400):
    return [f"w{rng.randrange(words)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    long = " ".join(prose(rng, 3000))
    return [None, "", " \n\t ", "one", "a b c a b c a b c", "Ünï 𝄞 x " * 20, long, long, "same\nsame\n\nsame\nother", "1.2.3.4 a@b.co", "!!!"]


def test_contamination_matches_brute_force(spark, tmp_path, odd_texts):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (30, 25, 12, 10, 4, 1)] + [[]]
    items.append(items[0][5:20] + prose(rng, 5))
    docs = [" ".join(prose(rng, 50) + random.Random(k).choice(items[:6])[k % 3 :] + prose(rng, 20)) for k in range(40)] + odd_texts
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, " ".join(w).upper()) for i, w in enumerate(items)] + [(99, None)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    windows = {}
    for i, words in enumerate(items):
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    got = {r.doc_id: r for r in contamination(spark, str(tmp_path)).collect()}
    for i, text in enumerate(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(found), digest, bool(hit))


def test_slices_of_items_give_the_same_hits(spark):
    rng = random.Random(3)
    items = [" ".join(prose(rng, 20)) for _ in range(12)]
    docs = table(spark, [" ".join(prose(rng, 9)) + " " + i + " end" for i in items])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    whole, sliced = (sorted(decontaminate.with_hits(docs, bench, slice_bytes=b).select("doc_id", "_hits").collect()) for b in (10**6, 300))
    assert whole == sliced


def test_passages_are_cut_and_clean_texts_stay(spark):
    rng = random.Random(4)
    item, clean = " ".join(prose(rng, 20)), " ".join(prose(rng, 60))
    docs = table(spark, [clean, f"{clean}, {item}! {clean}", item, None, ""])
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    out = decontaminate.decontaminated(docs, bench)
    assert out.schema == docs.schema
    assert {r.doc_id: r.text for r in out.collect()} == {0: clean, 1: f"{clean}, ! {clean}", 3: None, 4: ""}


def test_personal_data_matches_plain_patterns(spark):
    card = "4539578763621486"  # a made-up number that passes the check digit
    texts = [None, "", f"a.b@c.d@e.f x@y me@host.example.com {card[:4]} {card[4:8]}-{card[8:]} 1.2.3.4.5 256.1.1.1 1.2.3 0001.02.3.4",
             "+1 (555) 010-9999 and +12 +123456789012345678 call+49 30 1234567.", f"é𝄞 {card}1 12 {card} @ + @a.b"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    got = {r.doc_id: r for r in pii.with_spans(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        want = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text or ""):
                digits = re.sub("[^0-9]", "", m[0])
                good = (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == "card" and 16 <= len(digits) <= 19 and pii.luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15)
                want += [f"{kind}:{m.start()}:{m.end()}"] * good
        assert got[i].base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), (got[i], want)


def test_account_numbers_are_validated():
    spans = pii.find_spans("IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432", pii.anchors())
    assert [s for s in spans if s[0] == "iban"] == [("iban", 6, 33)]


def test_account_cues_in_any_case_and_urls():
    # all numbers and addresses are made up for the test
    text = ("Iban: GB82 WEST 1234 5698 7654 32 and more, iban no. gb82west12345698765432. Account number: 12345678, ACCT 12-3456-789; "
            "account 12 (see https://jane:pw@example.org:8080/~jane?x=1#me). ftp://1.2.3.4/a, http://bücher.example. :// a://")
    got = [(kind, text[a:b]) for kind, a, b in pii.find_spans(text, pii.anchors()) if kind not in pii.BASE_KINDS]
    assert got == [("iban", "GB82 WEST 1234 5698 7654 32"), ("iban", "gb82west12345698765432"), ("account", "12345678"), ("account", "12-3456-789"),
                   ("url", "https://jane:pw@example.org:8080/~jane?x=1#me"), ("url", "ftp://1.2.3.4/a"), ("url", "http://bücher.example")]


def brute_components(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_near_duplicates_match_brute_force(spark, odd_texts):
    rng = random.Random(5)
    passage, texts = prose(rng, 60), list(odd_texts)
    for size in (3, 5, 7, 9, 14, 30, 80, 200, 700):
        base = prose(rng, size)
        for copy in range(14):
            text = list(base)
            for _ in range(rng.randrange(1 + size // 18 + copy // 5)):
                text[rng.randrange(len(text))] = f"new{rng.randrange(9)}"
            texts.append(" ".join(text))
    texts += [" ".join(prose(rng, 25) + passage) for _ in range(30)]
    got = sorted(map(tuple, neardup.near_duplicates(table(spark, texts)).collect()))
    assert got == brute_components(texts)


def test_common_shingles_are_counted_over_all_documents(spark):
    import numpy as np

    rng = random.Random(12)
    passage = " ".join(prose(rng, 12))
    # more documents than a sample would take; the passage stands in one of 250
    docs = spark.range(12_000).selectExpr("id AS doc_id", f"concat_ws(' ', id, 'a', id, 'b', id, if(id % 250 = 0, '{passage}', 'c')) AS text").coalesce(2)
    measured = neardup._sets(docs).cache()
    assert measured.where("shingle is null").count() == 12_000
    common = neardup._common_shingles(measured.where("shingle is not null"), 12_000)
    assert common.tolist() == neardup.shingles(neardup.Words(neardup.WHITE_SPACE), passage).tolist()
    assert measured.where("shingle is not null").groupBy("shingle").sum("n_shingles").first()[1] == 48
    measured.unpersist()


def test_signatures_that_no_other_set_of_a_batch_has_take_twelve_bytes():
    import numpy as np

    node = np.arange(5000)
    rows = neardup._packed(neardup.mixed(node.astype(np.uint64)), node, node, 7).to_pylist()
    assert sum(len(r[c]) for r in rows for c in ("signature", "lead", "node")) == 12 * 5000


def test_stored_stages_leave_no_shuffle_files(spark, tmp_path):
    import time

    from barlake.llm import tables

    files = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting = files(), spark.conf.get(key)
    assert len(tables.stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts").collect()) == 7
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.2)
    assert files() <= before and spark.conf.get(key) == setting


def test_near_copies_of_one_signature_are_dealt_out():
    import numpy as np

    node = np.arange(1000)
    rows = neardup._packed(np.full(1000, 77, np.uint64), np.zeros(1000, np.int64), node, 10).to_pylist()
    sizes = [len(r["node"]) // 8 for r in rows]
    assert sum(sizes) == 1000 and max(sizes) < 200
    leads = neardup._packed(np.full(1000, 77, np.uint64), node, node, 10)
    assert leads.num_rows == 1


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    a, b, c = (" ".join(prose(random.Random(k), 40)) for k in (10, 11, 12))
    rows = [(None, a), (5, a), (5, a), (3, a + " more"), (None, b), (None, b), (7, c), (7, b + " c"), (8, None), (None, "")]
    kept = neardup.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(3, a + " more"), (7, b + " c"), (7, c), (8, None), (None, "")])


def test_linked_sets_share_a_signature():
    import numpy as np

    rng = np.random.default_rng(6)
    for n in [*range(1, 40), 100, 127, 128, 170, 500]:
        for _ in range(20):
            base = rng.integers(2**63, size=2 * n).astype(np.uint64)
            gone = rng.integers(0, n // 4 + 1)
            extra = int((n - gone) / 0.75) - n
            a, b = np.sort(base[:n]), np.sort(base[gone : n + max(0, extra)])
            common = np.sort(rng.choice(base, n // 2, replace=False))
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 75 * (len(a) + len(b) - shared) and shared:
                assert len(np.intersect1d(neardup.signatures(a, common), neardup.signatures(b, common)))


def test_quality_measures_and_cascade(spark, tmp_path, odd_texts):
    rng = random.Random(7)
    texts = odd_texts + [" ".join(prose(rng, 80)), "x## " * 90, "a b c d e f g " * 20, " ".join(w.upper() + "!!" for w in prose(rng, 90))]
    docs = table(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in quality.quality_verdicts(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        rows = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""), len(rows) - len(set(rows)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    kept = quality.passing(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept} == {6, 7, 11}


def test_mix_meets_its_targets(spark, tmp_path, odd_texts):
    rng = random.Random(8)
    texts = odd_texts + [" ".join(prose(rng, rng.randrange(20, 60))) for _ in range(900)]
    docs = table(spark, texts, ("a", "b", "b", "c", "d", None))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = mixing.mixed_sources(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and sorted(rows) == sorted(mixing.mixed_sources(spark, str(tmp_path)).collect())
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken, by_source = Counter(), {}
    for r in rows:
        source = ("a", "b", "b", "c", "d", None)[r.doc_id % 6]
        taken[source] += r.taken
        by_source[source] = (r.source_size, r.target)
    assert sum(t for _, t in by_source.values()) == pytest.approx(1.5 * sum(s for s, _ in by_source.values()))
    for source, (size, target) in by_source.items():
        assert target <= 2 * size + 1e-6 and abs(taken[source] - target) <= 60
    assert Counter(r.doc_id for r in mixing.mix(docs).collect()) == Counter({r.doc_id: n for r in rows if (n := len(r.shards or ()))})


def test_new_shard_takes_rows_only_into_itself(spark, tmp_path, odd_texts):
    table(spark, odd_texts * 60).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sharding.shard_assignment(spark, str(tmp_path)).collect()
    assert all(r.grown_shard in (r.shard, 24) for r in rows) and any(r.grown_shard == 24 for r in rows)
    for shard in range(24):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_language_and_toxicity_on_held_out_rows(spark, sf001):
    rows = language.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out and r.lang]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    scores = [(r.score, labels[r.doc_id]) for r in toxicity.document_toxicity(spark, sf001).collect() if r.held_out and labels.get(r.doc_id) is not None]
    pairs = [(a > b) + (a == b) / 2 for a, x in scores if x for b, y in scores if not y]
    assert sum(pairs) / len(pairs) > 0.85


def test_texts_without_letters_are_undetermined(spark):
    docs = table(spark, [None, "", "123 !?", "the cat", "the dog"])
    got = language.with_language(docs, docs).collect()
    assert [r.lang_pred for r in sorted(got)] == ["und"] * 3 + ["en"] * 2


def test_repeated_runs_are_removed_once(spark):
    run = ["first line", "second line", "third line", "fourth line", "fifth line"]
    long = " ".join(f"w{i}" for i in range(50))
    texts = ["\n".join(["start", *run, "end"]), "\n".join(["other", *run]), f"alone\n{long}", f"{long}\nafter", "second line\nnew", None, ""]
    got = {r.doc_id: r.removed for r in lines.repeated_lines(table(spark, texts)).collect()}
    assert got == {0: [], 1: [1, 2, 3, 4, 5], 2: [], 3: [0], 4: [], 5: [], 6: []}
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(table(spark, texts)).collect()}
    assert kept[1] == "other" and kept[3] == "after" and kept[0] == texts[0] and kept[5] is None


def test_long_passages_of_few_lines_are_removed(spark):
    rng = random.Random(9)
    a, b, c, d, e = (" ".join(prose(rng, n, 10**6)) for n in (29, 28, 20, 20, 3))
    texts = [f"x\n{a}\n{b}\ny", f"{a}\n{b}", f"{c}\n\n{d}\n{c[::-1]}", f"new\n{c}\n\n{d}\n{c[::-1]}\nend", f"{a}\nz\n{b}",
             f"{a}\n{b}\n{e}", f"{a}\n{b}\n{e}", f"{c}\n{d}"]
    got = {r.doc_id: r.removed for r in lines.repeated_lines(table(spark, texts)).collect()}
    assert got == {0: [], 1: [0, 1], 2: [], 3: [1, 2, 3, 4], 4: [], 5: [0, 1], 6: [0, 1, 2], 7: []}


def test_repeats_are_found_in_rows_without_an_id_or_with_the_same_one(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, f"{long}\na"), (1, f"b\n{long}"), (2, f"{long}\nc"), (2, f"{long}\nc"), (None, f"d\n{long}")],
                                 "doc_id long, text string").coalesce(1)
    got = [(r.doc_id, r.removed) for r in lines.repeated_lines(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, []), (1, [1]), (2, [0]), (2, [0, 1]), (None, [1])], key=str)
    kept = Counter(r.text for r in lines.without_repeated_lines(docs).collect())
    assert kept == Counter([f"{long}\na", "b", "c", "", "d"])


def test_token_totals_follow_inserts_deletes_and_revisions(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    total = lambda: {r.source: (r.n_docs, r.n_tokens) for r in tokens.totals(spark, str(tmp_path)).collect()}
    first = table(spark, ["one", "one two", None, "three"])
    tokens.update(first, str(tmp_path), 1, ranks)
    before = total()
    tokens.update(table(spark, ["one"]), str(tmp_path), 1, ranks)
    assert total() == before and {k: v[0] for k, v in before.items()} == {"a": 2, "b": 1, None: 1}
    second = table(spark, ["one", "one two one two", None])
    tokens.update(second, str(tmp_path), 2, ranks)
    assert total()["b"] == (1, 2 * before["b"][1]) and total()[None] == (1, 0)
    assert total()["a"][0] == 1 and 0 < total()["a"][1] < before["a"][1]
    tokens.update(first.limit(0), str(tmp_path), 3, ranks)
    assert total() == {}


def test_a_repeated_batch_adds_the_sums_that_a_stop_left_out(spark, tmp_path, monkeypatch):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs, root, write = table(spark, ["one", "two three"]), str(tmp_path), tokens.write_batch

    def stop(df, path, batch):
        if path != root:
            raise RuntimeError("stopped")
        return write(df, path, batch)

    monkeypatch.setattr(tokens, "write_batch", stop)
    with pytest.raises(RuntimeError):
        tokens.update(docs, root, 1, ranks)
    assert tokens.totals(spark, root).count() == 0
    monkeypatch.undo()
    for _ in range(2):
        tokens.update(docs, root, 1, ranks)
        assert sum(r.n_docs for r in tokens.totals(spark, root).collect()) == 2


def test_totals_of_the_last_state_equal_a_fresh_count(spark, odd_texts):
    last = table(spark, [*odd_texts, "new", "one two"])
    first = table(spark, [*reversed(odd_texts), "old", "one two", "gone"])
    fresh = {tuple(r) for r in tokens.totals_after([last]).collect()}
    assert len(fresh) == 3 and {tuple(r) for r in tokens.totals_after([first, last]).collect()} == fresh


def test_token_totals_follow_the_number_of_copies(spark, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "one two", "a", None), (None, "three", "a", None)]
    seen = []
    for batch, copies in enumerate((1, 3, 2, 0), 1):
        docs = spark.createDataFrame(rows * copies, "doc_id long, text string, source string, lang string")
        tokens.update(docs, str(tmp_path), batch, ranks)
        seen.append([(r.n_docs, r.n_tokens) for r in tokens.totals(spark, str(tmp_path)).collect()])
    each = seen[0][0][1]
    assert each > 0 and seen == [[(2, each)], [(6, 3 * each)], [(4, 2 * each)], []]


def test_texts_are_tokenized_where_they_are_read(spark, tmp_path, capsys):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens.update(table(spark, ["one", "two"]), str(tmp_path), 1, ranks)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tokens._changes(table(spark, ["one", "three"]), tokens.ledger(spark, str(tmp_path)), ranks).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out, re.M)
    assert moved and not [columns for columns in moved if re.search(r"\btext#", columns)]


def test_the_filter_for_wanted_rows_keeps_them_all_and_few_others(spark):
    rows, keys = spark.range(40_000).selectExpr("id", "if(id % 3 = 0, null, 'a') as source", "string(id) as text"), ["id", "source"]
    kept = {r.id for r in tables.likely(rows, rows.where("id % 10 = 7"), keys).collect()}
    assert set(range(7, 40_000, 10)) <= kept and len(kept) < 4_000 + 36_000 / 20
    assert tables.likely(rows, rows.limit(0), keys).count() == 0


def test_only_texts_that_may_link_travel(spark, monkeypatch, capsys):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 80, 20)) for _ in range(60)]
    stored, sent = tables.stored, []

    def watched(df, name):
        df.explain("formatted")
        out = stored(df, name)
        if name == "texts":
            sent.append(out.count())
        return out

    monkeypatch.setattr(tables, "stored", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = neardup.near_duplicates(table(spark, [*texts, texts[7] + " more"])).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(60)} | {60: 7}
    assert sent == [2, 0, 0]
    assert not re.search(r"^\(\d+\) Exchange\nInput \[\d+\]: .*\btext#", capsys.readouterr().out, re.M)


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    labelled = docs.selectExpr("text", "1 as toxic")
    for out in (decontaminate.decontaminated(docs, bench), pii.with_spans(docs), neardup.without_near_duplicates(docs), quality.passing(docs),
                mixing.mix(docs), sharding.with_shard(docs, 5), language.with_language(docs, docs), toxicity.with_toxicity(docs, labelled),
                lines.repeated_lines(docs)):
        assert out.count() == 0
