"""Quality rules as a short-circuit cascade.

Each rule says when a document fails.  On a sample the cascade measures what
every rule costs and how much it rejects, then asks the rules in order of
rejections per second; a document leaves at the first rule that it fails.  The
order changes the time only: a document is kept when no rule rejects it.

Null and empty texts have no words and fail the length rule.  Every row is judged
by itself, also where rows or ids repeat; an empty table gives an empty result;
extra columns stay as they are, but none may be called ``_m``.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import tables

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """``measures`` names the columns of ``with_measures`` that it reads."""

    name: str
    fails: str
    measures: tuple[str, ...]


RULES = (
    Rule("short", "n_words < 50", ("n_words",)),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words", ("n_words", "n_repeat_words")),
    Rule("symbols", "100 * n_symbols > 25 * n_words", ("n_words", "n_symbols")),
    Rule("shouting", "100 * n_shouts > 20 * n_words", ("n_words", "n_shouts")),
    Rule("repeated_lines", "n_dup_lines > 3 and 100 * n_dup_lines > 30 * n_lines", ("n_lines", "n_dup_lines")),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 30 * n_words", ("n_words", "word_chars")),
)
BASE_RULES = ("short", "repeated_words")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(name: str) -> Column:
    """One measure of column ``text`` as a SQL expression."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: _without(x, SPACES) != "")
    return {
        "n_words": lambda: F.regexp_count(text, F.lit(tables.WORD)).cast("long"),
        "word_chars": lambda: F.length(_without(text, SPACES)).cast("long"),
        "n_symbols": lambda: (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long"),
        "n_shouts": lambda: F.regexp_count(text, F.lit("!!")).cast("long"),
        "n_lines": lambda: F.size(lines).cast("long"),
        "n_dup_lines": lambda: _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": lambda: repeated_words(text),
    }[name]()


def with_measures(docs: DataFrame, names) -> DataFrame:
    """``docs`` with the named measures of its texts, as struct ``_m``."""
    return docs.withColumn("_m", F.struct(*[measure(n).alias(n) for n in sorted(names)]))


def _bound(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often it is used and
    wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, tables.SPACE), lambda w: w != "")


def repeated_words(text: Column) -> Column:
    """Number of words inside three-word windows that occur more than once.

    The windows' hashes are sorted with their places; equal neighbours are the
    repeated ones.  A repeated window adds as many words as lie between the
    repeated start before it and its own, three at most.
    """

    def sorted_windows(words):
        window = lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(3)]).alias("h"), i.alias("i"))
        starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3))
        return F.sort_array(F.transform(starts, window))

    def repeated_starts(windows):
        same = lambda w, k: F.coalesce(F.get(windows, k)["h"] == w["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"]))

    def covered(starts):
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
                           lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")),
                           lambda s: s["n"])

    count = _bound(words_of(text), lambda words: _bound(sorted_windows(words), lambda w: covered(repeated_starts(w))))
    return F.coalesce(count, F.lit(0)).cast("long")


def cascade_order(docs: DataFrame, rules=RULES, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejections per second on a sample, best first."""
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = docs.select("text").sample(min(1.0, sample_rows / rows), seed=7).cache()
    sample.count()
    scores = {}
    for rule in rules:
        began = time.perf_counter()
        failed = with_measures(sample, rule.measures).where(_rejects(rule)).count()
        scores[rule.name] = failed / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda r: -scores[r.name])


def _rejects(rule: Rule) -> Column:
    text = rule.fails
    for name in sorted(rule.measures, key=len, reverse=True):
        text = text.replace(name, f"_m.{name}")
    return F.expr(text)


def passing(docs: DataFrame, rules=RULES) -> DataFrame:
    """The documents that no rule rejects.

    Each rule filters what the rules before it left, and a measure is taken
    only when a rule that needs it is reached.
    """
    kept = docs
    for rule in cascade_order(docs, rules):
        kept = with_measures(kept, rule.measures).where(~_rejects(rule)).drop("_m")
    return kept.select(*docs.columns)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Measures of every document and whether the cascade keeps it."""
    docs = tables.documents(spark, base).select("doc_id", "text")
    order = cascade_order(docs)
    measured = with_measures(docs, {m for r in RULES for m in r.measures})
    verdict = F.lit(None).cast("string")
    for rule in reversed(order):
        verdict = F.when(_rejects(rule), F.lit(rule.name)).otherwise(verdict)
    base_failed = F.lit(False)
    for rule in RULES:
        if rule.name in BASE_RULES:
            base_failed = base_failed | _rejects(rule)
    return measured.select(
        "doc_id", *[F.col(f"_m.{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), verdict.isNull().alias("kept"))
