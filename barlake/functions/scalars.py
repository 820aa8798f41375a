"""Scalar column expressions.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  'nan', 'inf', '' and 'N/A' fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values (and NULL) pass through."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def parse_decimal(text) -> Column:
    """Text to double when it is a plain decimal number, else NULL."""
    t = F.trim(col_(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_day(text) -> Column:
    """The local trading day from date text such as '2025-11-03 00:00:00+09:00'.

    Only the first ten characters count, so the exchange offset never moves
    a bar to another day.
    """
    head = F.substring(col_(text), 1, 10)
    return F.when(head.rlike(ISO_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def truncate_to_long(d) -> Column:
    """Double to bigint, truncated toward zero; NULL when out of range."""
    d = col_(d)
    return F.when((d >= F.lit(-(2.0**63))) & (d < F.lit(2.0**63)), d.try_cast("bigint"))


def file_name(path) -> Column:
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def file_stem(path) -> Column:
    """Ticker from a landed file path: URL-decoded once, final '.csv' removed.

    '+' is protected so that decoding keeps it as a plus sign.
    """
    name = F.regexp_replace(file_name(path), r"\+", "%2B")
    decoded = F.coalesce(F.try_url_decode(name), file_name(path))
    return F.regexp_replace(decoded, r"\.csv$", "")


def clean_symbol(c) -> Column:
    """Scraped symbol cell to symbol: drop every 'Select ', then halve a
    doubled text ('ABCDABCD' -> 'ABCD') when both halves are equal."""
    s = F.replace(col_(c), F.lit("Select "), F.lit(""))
    n = F.length(s)
    half = F.substring(s, 1, (n / 2).cast("int"))
    other = F.substring(s, ((n / 2).cast("int") + 1), (n / 2).cast("int"))
    doubled = (n % 2 == 0) & (n >= 2) & (n <= 18) & (half == other)
    return F.when(doubled, half).otherwise(s)


def url_slug(url) -> Column:
    """Text after the first 's/', else 'd/', else 'm/'; NULL when none."""
    u = col_(url)

    def after(tok: str) -> Column:
        pos = F.instr(u, tok)
        return F.when(pos > 0, F.substring(u, pos + F.lit(len(tok)), F.lit(1 << 30)))

    return F.coalesce(after("s/"), after("d/"), after("m/"))


def last_segment(url) -> Column:
    return F.regexp_extract(col_(url), r"([^/]*)$", 1)


def _humanize_values(totals):
    def one(t):
        if t is None:
            return None
        t = int(t)
        if t >= 1_000_000:
            return f"{t / 1_000_000:.1f}M"
        if t >= 1_000:
            return f"{t / 1_000:.1f}K"
        return str(t)

    return totals.map(lambda t: None if t is None or t != t else one(t))


def humanize_number(total) -> Column:
    """1.2M, 3.4K or the plain integer.

    The one decimal is the nearest to the exact binary quotient with ties to
    even (1,250,000 gives 1.2M, 1,050,000 gives 1.1M).  Java's formatter
    rounds half-up on decimal digits instead, so this small formatter runs
    as an Arrow-batched pandas function; it sees one value per ticker.
    """
    from pyspark.sql.functions import pandas_udf

    fmt = pandas_udf(_humanize_values, "string")
    return fmt(col_(total).cast("bigint"))


def safe_ratio(num, den) -> Column:
    return F.try_divide(col_(num), col_(den))
