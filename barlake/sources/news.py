"""News API responses to one row per article.

Bodies are parsed with ``from_json`` in the JVM.  Articles are first read as
raw JSON objects so that a missing ``description`` key (which gets a
default text) can be told apart from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_DESCRIPTION = "No description available."
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def news_articles(responses: DataFrame) -> DataFrame:
    ok = responses.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    parsed = ok.select(
        "response_id", "ticker",
        F.from_json("body", "articles array<string>").alias("b"),
    )
    items = parsed.select("response_id", "ticker", F.posexplode("b.articles").alias("article_idx", "a"))
    keys = F.json_object_keys("a")
    fields = F.from_json("a", "title string, description string, url string, publishedAt string")
    return items.select(
        "response_id", F.col("article_idx").cast("int").alias("article_idx"), "ticker",
        fields.alias("f"), F.array_contains(keys, F.lit("description")).alias("has_desc"),
    ).select(
        "response_id", "article_idx", "ticker",
        F.col("f.title").alias("title"),
        F.when(F.col("has_desc"), F.col("f.description")).otherwise(F.lit(NO_DESCRIPTION)).alias("description"),
        F.col("f.url").alias("url"),
        F.col("f.publishedAt").try_cast("timestamp").alias("published_at"),
    )


def contact_emails(articles: DataFrame) -> DataFrame:
    email = F.regexp_extract(F.col("description"), EMAIL_PATTERN, 0)
    return articles.filter(F.col("description").isNotNull()).select(
        "response_id", "article_idx", email.alias("email")
    ).filter(F.col("email") != "")


def encode_base64(pages: DataFrame) -> DataFrame:
    """Standard Base64 of each page's UTF-8 bytes, without line breaks."""
    enc = F.regexp_replace(F.base64(F.encode(F.col("html"), "UTF-8")), r"[\r\n]", "")
    return pages.filter(F.col("html").isNotNull()).select("page_id", enc.alias("encoded"))
