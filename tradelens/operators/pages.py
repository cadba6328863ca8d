"""Crawling stored search-result pages.

Pages were fetched once and stored (url, category, html, fetched_at); a NULL html is a
failed fetch. The crawl checkpoint is a one-column table of url hashes. Planning the
crawl, skipping seen pages, counting outcomes and advancing the checkpoint are joins and
aggregates; only reading the cards out of the HTML runs Python, one Arrow batch of pages at
a time inside the tasks.
"""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

from tradelens import defaults as D
from tradelens.functions.ids import hash_id
from tradelens.functions.numbers import parse_price
from tradelens.operators import html_cards
from tradelens.operators.html_cards import extract_cards

# The card reader travels with the tasks, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(html_cards)


def url_uid(url="url"):
    """The checkpoint id of a url: first 14 hex digits of its MD5."""
    return hash_id(url)


def crawl_frontier(pages: DataFrame, pages_per_category: int = D.FRONTIER_PAGES,
                   base: str = D.SEARCH_BASE) -> DataFrame:
    """The first result pages of every distinct category: category, page, url, uid."""
    url = F.concat(F.lit(base + "?ss="), F.col("category"), F.lit("&page="), F.col("page").cast("string"))
    return (
        pages.where(F.col("category").isNotNull()).select("category").distinct()
        .select("category", F.explode(F.sequence(F.lit(1), F.lit(pages_per_category))).alias("page"))
        .select("category", F.col("page").cast("int").alias("page"), url.alias("url"))
        .withColumn("uid", url_uid())
    )


def page_outcomes(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """One row per distinct url: uid, category, fetches, fetched_ok and whether it was seen."""
    per_url = pages.groupBy("url").agg(
        F.first("category", ignorenulls=True).alias("category"),
        F.countDistinct(F.struct("fetched_at", "html")).alias("fetches"),
        F.bool_or(F.col("html").isNotNull()).alias("fetched_ok"),
    ).withColumn("uid", url_uid())
    marks = seen.select("uid").distinct().withColumn("seen", F.lit(True))
    return per_url.join(marks, "uid", "left").withColumn("seen", F.coalesce("seen", F.lit(False)))


def unseen_pages(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored pages whose url is not in the checkpoint."""
    return page_outcomes(pages, seen).where(~F.col("seen")).select("url", "uid", "category", "fetches", "fetched_ok")


def crawl_stats(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """One row: total, attempted, success, skipped and failed urls of a pass."""
    o = page_outcomes(pages, seen)
    attempted = ~F.col("seen")
    return o.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(attempted).alias("attempted"),
        F.count_if(attempted & F.col("fetched_ok")).alias("success"),
        F.count_if(F.col("seen")).alias("skipped"),
        F.count_if(attempted & ~F.col("fetched_ok")).alias("failed"),
    )


def advance_checkpoint(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """The old checkpoint plus the uid of every url fetched successfully at least once."""
    fetched = pages.where(F.col("html").isNotNull()).select(url_uid().alias("uid"))
    return seen.select("uid").unionByName(fetched).distinct()


CARD_SCHEMA = StructType([
    StructField("url", StringType()), StructField("fetched_at", TimestampNTZType()),
    StructField("category", StringType()), StructField("card_pos", IntegerType()),
    StructField("title", StringType()), StructField("price_raw", StringType()),
    StructField("supplier", StringType()), StructField("location", StringType()),
    StructField("href", StringType()), StructField("error", StringType()),
])


def parsed_pages(pages: DataFrame, card_selectors=None, field_selectors=None) -> DataFrame:
    """For every distinct fetched page, one row with ``card_pos`` 0 and one per product card with its raw field text.

    A page that cannot be parsed has no cards, and its own row says why in ``error``.
    """
    card_selectors = list(card_selectors or D.CARD_SELECTORS)
    field_selectors = dict(field_selectors or D.FIELD_SELECTORS)
    for selector in [*card_selectors, *field_selectors.values()]:
        html_cards.compile_selector(selector)  # a wrong selector is the caller's error, not the page's

    def cards(batches):
        for batch in batches:
            rows = []
            for page in zip(batch["url"], batch["fetched_at"], batch["category"], batch["html"]):
                found, error = [], None
                try:
                    found = extract_cards(page[3], card_selectors, field_selectors)
                except Exception as reason:  # one bad page must not end the job
                    error = f"{type(reason).__name__}: {reason}"
                rows.append((*page[:3], 0, None, None, None, None, None, error))
                rows += [(*page[:3], pos, *(fields.get(name, "") for name in ("title", "price", "supplier", "location")), href, None)
                         for pos, fields, href in found]
            yield pd.DataFrame(rows, columns=[f.name for f in CARD_SCHEMA.fields])

    fetched = (pages.where(F.col("html").isNotNull())
               .select("url", "fetched_at", "category", "html")
               .distinct())
    return fetched.mapInPandas(cards, CARD_SCHEMA)


def page_cards(pages: DataFrame, **selectors) -> DataFrame:
    """One row per product card of every distinct fetched page, with its raw field text."""
    return parsed_pages(pages, **selectors).where(F.col("card_pos") > 0).drop("error")


def monitor_selectors(pages: DataFrame, card_selectors=None, field_selectors=None) -> DataFrame:
    """Per day and card selector that supplied a page's cards: pages, cards, missed cards, and cards without a field or link.

    Pages that no selector matches, or that cannot be parsed, are counted under "none". Growing
    counts there, or of missed cards and fields, show that the site's HTML has changed.
    """
    card_selectors = list(card_selectors or D.CARD_SELECTORS)
    field_selectors = dict(field_selectors or D.FIELD_SELECTORS)
    counts = ["cards", "missed_cards", *(f"no_{field}" for field in field_selectors), "no_link"]

    def fits(batches):
        for batch in batches:
            rows = []
            for fetched_at, html in zip(batch["fetched_at"], batch["html"]):
                try:
                    selector, found = html_cards.selector_fit(html, card_selectors, field_selectors)
                except Exception:  # an unreadable page fits no selector
                    selector = None
                rows.append((fetched_at, selector or "none", *(found if selector else [0] * len(counts))))
            yield pd.DataFrame(rows, columns=["fetched_at", "card_selector", *counts])

    fetched = pages.where(F.col("html").isNotNull()).distinct().select("fetched_at", "html")
    fit = fetched.mapInPandas(fits, f"fetched_at timestamp_ntz, card_selector string, {' long, '.join(counts)} long")
    return fit.groupBy(F.to_date("fetched_at").alias("fetch_date"), "card_selector").agg(
        F.count(F.lit(1)).alias("pages"), *[F.sum(c).alias(c) for c in counts])


def resolve_url(href, base: str = D.SITE_BASE):
    """An href kept when it starts with "http", else appended to the site base verbatim."""
    h = F.col(href) if isinstance(href, str) else href
    return F.when(h.startswith("http"), h).otherwise(F.concat(F.lit(base), F.coalesce(h, F.lit(""))))


def card_listings(cards: DataFrame, base: str = D.SITE_BASE) -> DataFrame:
    """Raw listing rows from product cards; cards without a title are dropped."""
    return cards.where(F.col("title") != "").select(
        "url", "fetched_at", "card_pos",
        hash_id("title", "supplier", "category").alias("id"),
        "title", "category", "price_raw",
        parse_price("price_raw").alias("price"),
        F.lit(D.DEFAULT_CURRENCY).alias("currency"),
        "supplier", "location",
        F.lit("search_html").alias("source"),
        resolve_url(F.col("href"), base).alias("listing_url"),
    )


def extract_page_listings(pages: DataFrame, base: str = D.SITE_BASE, **selectors) -> DataFrame:
    """Raw listing rows from the product cards of stored pages; cards without a title are dropped."""
    return card_listings(page_cards(pages, **selectors), base)


def resolve_urls(pages: DataFrame, base: str = D.SITE_BASE) -> DataFrame:
    """Per extracted card: its href and absolute listing url."""
    c = page_cards(pages).where(F.col("title") != "")
    return c.select("url", "fetched_at", "card_pos", "href", resolve_url(F.col("href"), base).alias("listing_url"))


def pages_to_crawl(pages: DataFrame, seen: DataFrame) -> DataFrame:
    """Stored page rows whose url hash is not in the checkpoint."""
    return pages.join(seen.select("uid").distinct(), url_uid() == F.col("uid"), "left_anti")
