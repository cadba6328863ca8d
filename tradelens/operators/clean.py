"""Cleaning of listings: ordered dedup, price repair, lookups, bands and quality scores.

``clean_listings`` is the whole step. Each piece is also a column expression or a small
``DataFrame -> DataFrame`` function so it can be used and tested alone. All of it is
native Spark expressions; the only shuffle is the dedup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.bands import left_closed_band, lookup, right_closed_band
from tradelens.functions.numbers import coerce_number, exact_mean, parse_price, percent, round_half_away
from tradelens.functions.text import col_of, fill_and_strip
from tradelens.schemas import CLEAN_LISTING


def first_per_key(df: DataFrame, keys, order: str = "seq", sort: bool = True) -> DataFrame:
    """The row with the lowest ``order`` per key; NULL keys form one group. ``order`` must be
    unique across the rows (seq is).

    The lowest ``order`` per key is a hash aggregate over two columns with map-side partial
    minimums, so a key holding a large share of the rows (such as the NULL id) never brings
    its rows into one task; the whole rows are then kept by a semi-join on the unique
    ``order``, which cannot be skewed. ``sort=False`` joins by hash tables of ``order``, so that
    tables too large to broadcast it are not sorted, and spilled, as whole rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    firsts = df.groupBy(*[F.col(k) for k in keys]).agg(F.min(order).alias(order)).select(order)
    return df.join(firsts if sort else firsts.hint("shuffle_hash"), order, "left_semi")


def dedup_listings(df: DataFrame) -> DataFrame:
    """One row per listing id, the first arrived (lowest seq); NULL ids form one group."""
    return first_per_key(df, "id")


def repaired_price(price="price", price_raw="price_raw") -> Column:
    """The coerced price field, else the price parsed from the display text."""
    return F.coalesce(coerce_number(price), parse_price(price_raw))


def price_anomaly(price) -> Column:
    """True when the price lies outside [PRICE_MIN, PRICE_MAX]; NULL is not an anomaly."""
    p = col_of(price)
    return F.coalesce((p < F.lit(D.PRICE_MIN)) | (p > F.lit(D.PRICE_MAX)), F.lit(False))


def blank_anomaly(price) -> Column:
    """The price, or NULL when it is an anomaly."""
    return F.when(~price_anomaly(price), col_of(price))


def category_label(category="category") -> Column:
    """Display label of a category slug; an unknown slug is its own label; NULL stays NULL."""
    return F.coalesce(lookup(category, D.CATEGORY_LABELS), col_of(category))


def sales_region(state="state") -> Column:
    """Sales region of a normalised state name (exact match), else "Other"."""
    mapping = {s: region for region, states in D.REGION_STATES.items() for s in states}
    return F.coalesce(lookup(state, mapping), F.lit(D.OTHER_REGION))


def price_bucket(price="price") -> Column:
    return left_closed_band(price, D.PRICE_BANDS)


def response_tier(rate="response_rate_pct") -> Column:
    return left_closed_band(rate, D.RESPONSE_TIERS)


def clip_rating(rating="rating") -> Column:
    """Clamp a numeric rating to [RATING_MIN, RATING_MAX]; NULL stays NULL."""
    r = col_of(rating)
    return (F.when(r < F.lit(D.RATING_MIN), F.lit(D.RATING_MIN))
            .when(r > F.lit(D.RATING_MAX), F.lit(D.RATING_MAX))
            .otherwise(r))


def supplier_maturity(years="years_in_business") -> Column:
    return right_closed_band(years, D.MATURITY_BANDS)


def quality_score(price, supplier, city, rating, rate, source) -> Column:
    """Percent of key fields present, 1 dp: page rows score price, supplier and city; others add
    rating and response rate."""
    base = [col_of(price), col_of(supplier), col_of(city)]
    extra = [col_of(rating), col_of(rate)]

    def present(cols):
        total = F.lit(0)
        for c in cols:
            total = total + c.isNotNull().cast("int")
        return total

    from_page = F.coalesce(col_of(source) == F.lit("search_html"), F.lit(False))
    score = F.when(from_page, present(base) * F.lit(100.0) / F.lit(3.0)).otherwise(
        present(base + extra) * F.lit(100.0) / F.lit(5.0)
    )
    return round_half_away(score, 1)


def clean_rows(df: DataFrame) -> DataFrame:
    """Per-row cleaning of (deduplicated, enriched) listings into the clean listing columns.

    Columns absent from the input (such as page rows without rating) are treated as NULL.
    """
    def c(name, kind="string"):
        return (F.col(name) if name in df.columns else F.lit(None).cast(kind)).alias(name)

    cleaned = df.select(
        *[c(name) for name in ("seq", "batch_id", "id", "title", "category", "price_raw")],
        repaired_price(c("price"), c("price_raw")).alias("_repaired"),
        *[c(name) for name in ("currency", "unit")],
        c("moq", "int"),
        *[c(name) for name in ("supplier",)],
        fill_and_strip(c("city")).alias("city"),
        fill_and_strip(c("state")).alias("state"),
        fill_and_strip(c("location")).alias("location"),
        clip_rating(coerce_number(c("rating"))).alias("rating"),
        coerce_number(c("response_rate_pct")).alias("response_rate_pct"),
        *[c(name) for name in ("response_time", "certification")],
        coerce_number(c("years_in_business")).alias("years_in_business"),
        *[c(name) for name in ("listed_date", "source", "url")],
        *[c(name, "double") for name in ("price_usd", "price_eur")],
        *[c(name) for name in ("related_keywords", "country_region", "country_subregion")],
    )
    out = (
        cleaned.withColumn("price_anomaly", price_anomaly("_repaired"))
        .withColumn("price", blank_anomaly("_repaired"))
        .withColumn("category_label", category_label("category"))
        .withColumn("currency", F.coalesce("currency", F.lit(D.DEFAULT_CURRENCY)))
        .withColumn("region", sales_region("state"))
        .withColumn("response_tier", response_tier("response_rate_pct"))
        .withColumn("supplier_maturity", supplier_maturity("years_in_business"))
        .withColumn("price_bucket", price_bucket("price"))
        .withColumn("quality_score", quality_score("price", "supplier", "city", "rating",
                                                   "response_rate_pct", "source"))
        .withColumn("schema_version", F.lit(D.SCHEMA_VERSION))
    )
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_LISTING.fields])


def clean_listings(enriched: DataFrame, keys=("id",)) -> DataFrame:
    """The clean listing batch: first arrival per id, then repaired, flagged, labelled, banded
    and scored. ``keys`` widens the dedup key, e.g. to (batch_id, id) for per-batch cleaning."""
    return clean_rows(first_per_key(enriched, list(keys)))


def enrich_then_clean(raw: DataFrame, responses: DataFrame, lookups: DataFrame,
                      keys=("id",), sort: bool = True) -> DataFrame:
    """Enrich and clean raw listings. Enrichment is per row, so it runs after the dedup and only
    on the rows that survive it; the result equals enriching first. ``sort`` is that of ``first_per_key``."""
    from tradelens.operators.enrich import enrich_listings

    first = first_per_key(raw.drop("landed_at", "scraped_at"), list(keys), sort=sort)
    return clean_rows(enrich_listings(first, responses, lookups))


def transform_metrics(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: rows_in, duplicates_removed, rows_out, priced_pct and avg_quality (1 dp)."""
    before = raw.agg(F.count(F.lit(1)).alias("rows_in"))
    after = clean.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count("price").alias("_priced"),
        exact_mean("quality_score", 1).alias("avg_quality"),
    )
    return before.crossJoin(after).select(
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("duplicates_removed"),
        "rows_out",
        percent("_priced", "rows_out", 1).alias("priced_pct"),
        "avg_quality",
    )
