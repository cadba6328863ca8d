"""Enrichment of raw listings from stored service responses.

Exchange-rate, country and related-keyword responses were fetched once and stored as
tables. Enrichment is therefore a set of joins: each listing meets the responses of its
batch (rates, country) and of its title query (keywords). A missing or broken response
never drops a listing; it falls back to fixed defaults. The response tables hold one row
per batch or per query, so Spark's size-based join selection (and AQE at run time)
broadcasts them when they are small and shuffles otherwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.numbers import coerce_number, round_half_away
from tradelens.functions.text import WS

# Printable ASCII comes first, so that most characters are settled by one comparison.
NOT_WS = f"[!-~[^{WS[1:]}]"


def json_value(body) -> F.Column:
    """``body`` as a variant if all of it is one JSON value, else NULL.

    The text is parsed as the first item of a longer array, since a parser stops at the end of the
    first value and would miss text after it. An object that repeats a key is not valid.
    """
    items = json_items(F.try_parse_json(F.concat(F.lit("["), body, F.lit(", null]"))))
    return F.when(F.size(items) == 2, F.get(items, F.lit(0)))


def json_items(value) -> F.Column:
    """The items of a variant array; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_string(value, path: str) -> F.Column:
    """The string at ``path``; NULL if there is none or it is of another type."""
    found = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(found == "STRING", F.try_variant_get(value, path, "string"))


def json_number(value, path: str) -> F.Column:
    """The number at ``path`` as a double; NULL if there is none or it is of another type."""
    found = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(found.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, path, "double"))


def latest_responses(responses: DataFrame) -> DataFrame:
    """Per batch, the body of the latest fx and of the latest geo response (latest fetched_at,
    tie: greatest response_id): batch_id, fx_body, geo_body. One aggregate serves both."""
    order = F.struct("fetched_at", "response_id")

    def latest(service):
        return F.max_by("body", F.when(F.col("service") == service, order))

    return responses.where(F.col("service").isin("fx", "geo")).groupBy("batch_id").agg(
        latest("fx").alias("fx_body"), latest("geo").alias("geo_body"))


def latest_response(responses: DataFrame, service: str) -> DataFrame:
    """Per batch, the ``service`` response body with the latest fetched_at (tie: greatest response_id)."""
    return latest_responses(responses).select("batch_id", F.col(f"{service}_body").alias("body"))


def batch_rates(responses: DataFrame) -> DataFrame:
    """Rates per batch that has a response: (batch_id, usd_rate, eur_rate, from_service)."""
    return batch_rates_from(latest_response(responses, "fx"))


def batch_rates_from(latest: DataFrame,
                     usd_fallback: float = D.FALLBACK_USD_RATE,
                     eur_fallback: float = D.FALLBACK_EUR_RATE) -> DataFrame:
    """Rates from (batch_id, body) rate responses: (batch_id, usd_rate, eur_rate, from_service).

    A success body supplies each rate present as a number; a missing rate falls back alone.
    Any other body gives both fallbacks. The JSON is parsed once per batch, not per listing.
    """
    kept = [c for c in latest.columns if c not in ("batch_id", "body")]
    parsed = F.col("__json")
    success = F.coalesce(json_string(parsed, "$.result") == "success", F.lit(False))

    def rate(code, fallback):
        return F.coalesce(F.when(success, json_number(parsed, f"$.rates.{code}")), F.lit(fallback))

    return latest.withColumn("__json", json_value(F.col("body"))).select(
        "batch_id", *kept,
        rate("USD", usd_fallback).alias("usd_rate"),
        rate("EUR", eur_fallback).alias("eur_rate"),
        success.alias("from_service"),
    )


def resolve_fx_rates(batches: DataFrame, responses: DataFrame,
                     usd_fallback: float = D.FALLBACK_USD_RATE,
                     eur_fallback: float = D.FALLBACK_EUR_RATE) -> DataFrame:
    """INR to USD and EUR rates for each batch in ``batches``, with fallbacks for batches without one."""
    rates = batch_rates_from(latest_response(responses, "fx"), usd_fallback, eur_fallback)
    return batches.join(rates, "batch_id", "left").select(
        "batch_id",
        F.coalesce("usd_rate", F.lit(usd_fallback)).alias("usd_rate"),
        F.coalesce("eur_rate", F.lit(eur_fallback)).alias("eur_rate"),
        F.coalesce("from_service", F.lit(False)).alias("from_service"),
    )


def batch_country(responses: DataFrame) -> DataFrame:
    """Country region and subregion per batch that has a response, with fallbacks per key."""
    return batch_country_from(latest_response(responses, "geo"))


def batch_country_from(latest: DataFrame, keep=()) -> DataFrame:
    """Country context from (batch_id, body) country responses, with fallbacks per key."""
    first = F.get(json_items(json_value(F.col("body"))), F.lit(0))
    return latest.withColumn("__first", first).select(
        "batch_id", *keep,
        F.coalesce(json_string(F.col("__first"), "$.region"), F.lit(D.FALLBACK_COUNTRY_REGION)).alias("country_region"),
        F.coalesce(json_string(F.col("__first"), "$.subregion"), F.lit(D.FALLBACK_COUNTRY_SUBREGION)).alias("country_subregion"),
    )


def batch_context(responses: DataFrame) -> DataFrame:
    """Per batch with any response: its rates and country context from one pass over the
    responses (batch_id, usd_rate, eur_rate, country_region, country_subregion)."""
    latest = latest_responses(responses)
    rates = batch_rates_from(latest.withColumnRenamed("fx_body", "body")).drop("from_service")
    return batch_country_from(rates.withColumnRenamed("geo_body", "body"), keep=["usd_rate", "eur_rate"])


def with_country(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Adds country_region and country_subregion from each row's batch, falling back when absent."""
    return (
        listings.join(batch_country(responses), "batch_id", "left")
        .withColumn("country_region", F.coalesce("country_region", F.lit(D.FALLBACK_COUNTRY_REGION)))
        .withColumn("country_subregion", F.coalesce("country_subregion", F.lit(D.FALLBACK_COUNTRY_SUBREGION)))
    )


def country_context(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Country region and subregion for each batch in ``batches``."""
    return with_country(batches.select("batch_id"), responses)


def convert_prices(listings: DataFrame, responses: DataFrame, context: DataFrame = None) -> DataFrame:
    """Adds price_usd and price_eur: the coerced price times its batch's rate, 2 dp, halves away.

    ``context`` may carry further per-batch columns (see ``batch_context``); they are kept.
    """
    p = coerce_number("price")
    usd = F.coalesce("usd_rate", F.lit(D.FALLBACK_USD_RATE))
    eur = F.coalesce("eur_rate", F.lit(D.FALLBACK_EUR_RATE))
    return (
        listings.join(context if context is not None else batch_rates(responses).drop("from_service"),
                      "batch_id", "left")
        .withColumn("price_usd", round_half_away(p * usd, 2))
        .withColumn("price_eur", round_half_away(p * eur, 2))
        .drop("usd_rate", "eur_rate")
    )


# The first two whitespace-delimited words of at least four characters; matching stops after
# the second, so long titles are not scanned to the end.
_LONG_WORD = f"(?<!{NOT_WS})({NOT_WS}{{4,}})(?!{NOT_WS})"
FIRST_TWO_LONG_WORDS = f"(?s){_LONG_WORD}(?:.*?{_LONG_WORD})?"


def keyword_query(title) -> F.Column:
    """The lookup query of a title: its first two lower-cased words longer than 3 characters.

    One scan of the title finds the span from the first such word to the second; the words
    are then taken from that short span, so every regex runs once per row.
    """
    span = F.regexp_extract(F.lower(title), FIRST_TWO_LONG_WORDS, 0)
    return F.nullif(F.array_join(F.regexp_extract_all(span, F.lit(_LONG_WORD), 1), " "), F.lit(""))


def keyword_answers(lookups: DataFrame) -> DataFrame:
    """One row per stored query: its related words from the latest response, joined by ", "."""
    latest = lookups.groupBy("query").agg(
        F.max(F.struct("fetched_at", "payload"))["payload"].alias("payload")
    )
    items = json_items(json_value(F.col("payload")))
    words = F.transform(items, lambda item: json_string(item, "$.word"))  # array_join skips NULLs
    return latest.select(
        "query",
        F.coalesce(F.array_join(words, ", "), F.lit("")).alias("related_keywords"),
    )


def related_keywords(listings: DataFrame, lookups: DataFrame, keep_query: bool = False) -> DataFrame:
    """Adds related_keywords from the stored response for each title's query; "" when none."""
    with_query = listings.withColumn("query", keyword_query(F.col("title")))
    joined = with_query.join(keyword_answers(lookups), "query", "left").withColumn(
        "related_keywords", F.coalesce(F.col("related_keywords"), F.lit(""))
    )
    return joined if keep_query else joined.drop("query")


def enrich_listings(listings: DataFrame, responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Raw listings plus price_usd, price_eur, related_keywords, country_region, country_subregion.

    Every input row is kept. Rates and country context are resolved once per batch and
    keywords once per stored query, then joined to the listings.
    """
    columns = listings.columns
    out = convert_prices(listings, responses, context=batch_context(responses))
    out = related_keywords(out, lookups)
    out = (out.withColumn("country_region", F.coalesce("country_region", F.lit(D.FALLBACK_COUNTRY_REGION)))
           .withColumn("country_subregion", F.coalesce("country_subregion", F.lit(D.FALLBACK_COUNTRY_SUBREGION))))
    return out.select(*columns, "price_usd", "price_eur", "related_keywords",
                      "country_region", "country_subregion")
