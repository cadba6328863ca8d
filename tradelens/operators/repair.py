"""Repairing stored products: derived prices that no longer fit, and enrichment that never came.

An upsert replaces a product's INR and USD price but not its EUR price, price band or anomaly flag, nor
does it fill fields that were empty when the product was first loaded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.numbers import round_half_away
from tradelens.functions.times import utc_instant
from tradelens.operators.clean import blank_anomaly, price_anomaly, price_bucket
from tradelens.operators.enrich import json_items, json_number, json_string, json_value, related_keywords

FALLBACK_RATES = {"USD": D.FALLBACK_USD_RATE, "EUR": D.FALLBACK_EUR_RATE}


def rate_history(responses: DataFrame, currencies) -> DataFrame:
    """Every successful rate response: when it was fetched, its id, and its rate per currency, NULL if absent."""
    parsed = responses.where(F.col("service") == "fx").withColumn("__json", json_value(F.col("body")))
    return parsed.where(json_string(F.col("__json"), "$.result") == "success").select(
        "fetched_at", "response_id", *[json_number(F.col("__json"), f"$.rates.{c}").alias(c) for c in currencies])


def _micros(time: str) -> Column:
    return F.unix_micros(utc_instant(F.col(time)))


def _hour(time: str) -> Column:
    return F.floor(_micros(time) / F.lit(3_600_000_000))


def hourly_rates(hours: DataFrame, responses: DataFrame, fallbacks: dict[str, float] = FALLBACK_RATES) -> DataFrame:
    """For each distinct ``__hour`` of ``hours``: ``__rates``, the rates in force from its start on, oldest first.

    The first has the rates known before that hour; one more follows for every response fetched in it, as ``since``
    (microseconds) and a rate per currency. A response without a currency leaves that currency's last rate in
    force; before the first rate the fallback holds. Hours are few however many products were loaded in them, so one
    task may merge them with the responses.
    """
    known = rate_history(responses, fallbacks).select(
        _hour("fetched_at").alias("__hour"), _micros("fetched_at").alias("since"), "response_id", *fallbacks)
    merged = known.unionByName(hours.distinct().withColumn("__asked", F.lit(True)), allowMissingColumns=True)
    # The start of an hour comes before the responses fetched in it.
    order = Window.orderBy("__hour", F.col("since").asc_nulls_first(), F.col("response_id").asc_nulls_first())
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    latest = merged.select("__hour", "__asked", F.struct("since", "response_id", *[
        F.coalesce(F.last(code, ignorenulls=True).over(until), F.lit(fallback)).alias(code)
        for code, fallback in fallbacks.items()]).alias("__rate"))
    return latest.groupBy("__hour").agg(
        F.array_sort(F.collect_list("__rate")).alias("__rates"), F.bool_or("__asked").alias("__asked")
    ).where("__asked").select("__hour", "__rates")


def with_rates(products: DataFrame, responses: DataFrame) -> DataFrame:
    """``products`` with ``__rates``, the rates known when each was last loaded."""
    rates = hourly_rates(products.select(_hour("ingested_at").alias("__hour")), responses)
    # Responses fetched at the very time of the load count. An hour's start has no time of its own.
    known = F.filter("__rates", lambda rate: rate["since"].isNull() | (rate["since"] <= _micros("ingested_at")))
    joined = products.withColumn("__hour", _hour("ingested_at")).join(F.broadcast(rates), "__hour", "left")
    return joined.withColumn("__rates", F.element_at(known, -1)).drop("__hour")


def latest_country(responses: DataFrame) -> dict[str, str]:
    """Region and subregion of the latest country response that has each, with the fixed fallbacks."""
    first = F.get(json_items(json_value(F.col("body"))), F.lit(0))
    found = responses.where(F.col("service") == "geo").withColumn("__first", first).select(
        "fetched_at", "response_id", *[F.nullif(json_string(F.col("__first"), f"$.{key}"), F.lit("")).alias(key)
                                       for key in ("region", "subregion")])
    order = F.struct("fetched_at", "response_id")
    latest = found.agg(*[F.max_by(key, F.when(F.col(key).isNotNull(), order)).alias(key) for key in ("region", "subregion")]).first()
    return {"country_region": latest["region"] or D.FALLBACK_COUNTRY_REGION,
            "country_subregion": latest["subregion"] or D.FALLBACK_COUNTRY_SUBREGION}


def backfilled_products(products: DataFrame, lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Products with their empty enrichment fields filled from the responses stored by now; all else stays.

    The fields are related keywords, USD and EUR price, and the country's region and subregion. Each is
    filled alone. Filling again from the same responses changes nothing.
    """
    price = F.nanvl("price", F.lit(None).cast("double"))
    new = {"related_keywords": F.col("__found.related_keywords"),
           "price_usd": round_half_away(price * F.col("__rates.USD"), 2),
           "price_eur": round_half_away(price * F.col("__rates.EUR"), 2),
           **{column: F.lit(value) for column, value in latest_country(responses).items()}}
    keywords = related_keywords(products.select("id", "title"), lookups).select("id", F.struct("related_keywords").alias("__found"))
    joined = with_rates(products, responses).join(keywords, "id", "left")

    def filled(column: str) -> Column:
        empty = F.col(column).isNull() if column.startswith("price") else F.coalesce(F.col(column) == "", F.lit(True))
        return F.when(empty, new[column]).otherwise(F.col(column))

    return joined.select(*[filled(c).alias(c) if c in new else F.col(c) for c in products.columns])


def repaired_products(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Products with anomaly flag, band, USD and EUR price derived anew from their price.

    A price outside the plausible bounds is blanked and flagged; the flag of a product without a price stays.
    Prices are converted at the rates known when the product was last loaded. Every other column
    stays, but for the schema version. Repairing repaired products changes nothing.
    """
    price = blank_anomaly("price")

    def converted(code: str) -> Column:
        return round_half_away(price * F.col(f"__rates.{code}"), 2)

    new = {
        "price": price,
        "price_anomaly": F.when(F.col("price").isNull(), F.col("price_anomaly")).otherwise(price_anomaly("price")),
        "price_bucket": price_bucket(price),
        "price_usd": converted("USD"),
        "price_eur": converted("EUR"),
        "schema_version": F.lit(D.SCHEMA_VERSION),
    }
    return with_rates(products, responses).select(*[new.get(c, F.col(c)).alias(c) for c in products.columns])
