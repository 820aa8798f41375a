"""Extraction jobs: web pages, watchlists, news and encoded pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.scalars import clean_symbol, url_slug
from barlake.session import use_utc
from barlake.sinks.lake import publish_table
from barlake.sources import documents as D
from barlake.sources import news as N
from barlake.sources import tables as T


def _pages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return T.read_table(spark, base, "web_pages")


def html_table_cells(spark: SparkSession, base: str) -> DataFrame:
    return D.html_table_cells(_pages(spark, base))


def extract_links(spark: SparkSession, base: str, link_class: str = "a-link-normal s-no-outline") -> DataFrame:
    return D.extract_links(_pages(spark, base), link_class)


def product_listing(spark: SparkSession, base: str) -> DataFrame:
    return D.product_listing(_pages(spark, base))


def page_metrics(spark: SparkSession, base: str) -> DataFrame:
    return D.page_metrics(_pages(spark, base))


def watch_pairs(pages: DataFrame) -> DataFrame:
    """Distinct (symbol, slug) pairs found on watchlist and screener pages."""
    cells = D.watchlist_cells(pages)
    pairs = cells.select(clean_symbol("raw_symbol").alias("symbol"), url_slug("url").alias("slug"))
    return pairs.filter(F.col("symbol") != "").distinct()


def watchlist_universe(spark: SparkSession, base: str, table: str | None = "watchlist") -> DataFrame:
    """Symbols from watch pages merged with the reference list; writes the
    (symbol, type) watchlist table sorted by symbol."""
    pairs = watch_pairs(_pages(spark, base))
    listed = T.symbols(spark, base).filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")).select(
        "symbol", F.lit(True).alias("listed")
    ).distinct()
    found = pairs.groupBy("symbol").agg(
        F.array_join(F.array_sort(F.collect_set("slug")), ",").alias("watch_types")
    )
    out = found.join(listed, "symbol", "full").select(
        "symbol", F.coalesce("watch_types", F.lit("")).alias("watch_types"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    )
    if table:
        publish_table(spark, pairs.select("symbol", F.col("slug").alias("type")).orderBy("symbol", "type"), table)
    return out


def merge_symbol_info(spark: SparkSession, base: str) -> DataFrame:
    left = T.symbols(spark, base).select("symbol", "long_name", "country").distinct()
    right = watch_pairs(_pages(spark, base)).select("symbol", F.col("slug").alias("watch_type"))
    j = left.join(right, "symbol", "full")
    other = F.lit("Other")
    return j.select(
        "symbol",
        F.coalesce("long_name", other).alias("long_name"),
        F.coalesce("country", other).alias("country"),
        F.coalesce("watch_type", other).alias("watch_type"),
    )


def news_articles(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return N.news_articles(T.read_table(spark, base, "news_responses"))


def contact_emails(spark: SparkSession, base: str) -> DataFrame:
    return N.contact_emails(news_articles(spark, base))


def encode_pages_base64(spark: SparkSession, base: str) -> DataFrame:
    return N.encode_base64(_pages(spark, base))


# ------------------------------------------------ reference SQL (DuckDB)

ENCODE_PAGES_BASE64_SQL = """
SELECT page_id, to_base64(encode(html)) AS encoded FROM web_pages WHERE html IS NOT NULL
"""
