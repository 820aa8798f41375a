"""Personal data by anchor expansion.

One Aho-Corasick automaton finds the anchors of a text: at-signs, plus signs,
digits, the "://" after a scheme and account cues in any case.  From each anchor
a small parser expands to the boundaries of an email address, network address,
card, phone or bank account number or URL and validates it.  A text without anchors is read once and left alone.

Spans are in code points with an exclusive end.  Within a kind they do not
overlap; the leftmost one wins.  Null and empty texts have no spans.  Every row
gives one row, also where rows or ids repeat; an empty table gives an empty
result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barlake.llm import tables

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "account", "url")
CUES = {"iban": ("iban",), "account": ("account", "acct", "a/c")}

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9][0-9. -]*")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_CUE = r"(?: ?(?:number|no|nr)\.?)?(?: is)?[:=#]? ?"
IBAN = re.compile(rf"iban{NUMBER_CUE}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})(?![A-Z0-9])", re.A | re.I)
ACCOUNT = re.compile(rf"(?:account|acct\.?|a/c){NUMBER_CUE}([0-9](?:[ -]?[0-9]){{5,16}})(?![ -]?[0-9]|[A-Z])", re.A | re.I)
SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+")
URL = re.compile(r"""://(?:[^\s/?#@<>"]*@)?(?:\w(?:[\w.-]*\w)?|\[[0-9A-Fa-f:.]+\])(?::[0-9]+)?(?:[/?#](?:[^\s<>"]*[^\s<>".,;:!?')\]])?)?""")


def luhn(digits: str) -> bool:
    """Card check digit: every second digit from the right counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_valid(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def iban_span(text: str, at: int) -> tuple[int, int] | None:
    """The valid account number behind the cue at ``at``; words that follow it
    may look like more of it."""
    m = IBAN.match(text, at)
    account = m[1] if m else ""
    while len(account) >= 15:
        if iban_valid(account):
            return m.start(1), m.start(1) + len(account)
        account = account.rpartition(" ")[0]
    return None


def anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in {"email": "@", "phone": "+", "number": "0123456789", "url": ("://",)}.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    for kind, words in CUES.items():
        for word in words:
            for cased in product(*({c, c.upper()} for c in word)):
                found.add_word("".join(cased), (kind, len(word)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of a text by kind as listed, then start."""
    spans = {kind: [] for kind in KINDS}
    done = dict.fromkeys((*KINDS, "number"), 0)
    for last, (kind, size) in automaton.iter(text):
        at = last + 1 - size
        if at < done[kind]:
            continue
        if kind == "number":
            region = NUMBERS.match(text, at)
            done[kind] = end = region.end()
            for m in IP.finditer(text, at, end):
                if all(len(part) <= 3 and int(part or 0) <= 255 for part in (x.lstrip("0") for x in m[0].split("."))):
                    spans["ip"].append(m.span())
            for m in CARD.finditer(text, at, end) if end - at >= 16 else ():
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(m.span())
            continue
        if kind == "email":
            start = at
            while start > done[kind] and text[start - 1] in LOCAL_PART:
                start -= 1
            domain = DOMAIN.match(text, at + 1)
            found = (start, domain.end()) if domain and start < at else None
            done[kind] = found[1] if found else at + 1
        elif kind == "phone":
            m = PHONE.match(text, at)
            done[kind] = m.end() if m else at + 1
            found = m.span() if m and 8 <= sum(c.isdigit() for c in m[0]) <= 15 else None
        elif kind == "url":
            start = at
            while start > done[kind] and text[start - 1] in SCHEME:
                start -= 1
            m = URL.match(text, at)
            found = (start, m.end()) if m and start < at else None
            done[kind] = found[1] if found else at + 1
        elif kind == "account":
            m = ACCOUNT.match(text, at)
            found = m.span(1) if m else None
        else:
            found = iban_span(text, at)
        if found:
            spans[kind].append(found)
    return [(kind, *span) for kind in KINDS for span in spans[kind]]


def _joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def with_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, counts per base kind, digest of the base spans, all spans)."""

    def scan(batches):
        automaton = anchors()
        for batch in batches:
            found = [find_spans(text or "", automaton) for text in batch.column("text").to_pylist()]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in BASE_KINDS]
            base = [_joined(s for s in spans if s[0] in BASE_KINDS) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([_joined(spans) for spans in found], pa.string())],
                names=["doc_id", *[f"n_{k}" for k in BASE_KINDS], "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return with_spans(tables.documents(spark, base))
