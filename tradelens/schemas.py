"""Spark schemas of the listing tables, in column order."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


S, D, I, L, B = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()

# A listing record as it lands: loosely typed text, plus its arrival order and batch.
RAW_LISTING = _schema([
    ("seq", L), ("batch_id", S), ("landed_at", TS), ("scraped_at", TS), ("id", S),
    ("title", S), ("category", S), ("price_raw", S), ("price", S), ("currency", S),
    ("unit", S), ("moq", I), ("supplier", S), ("city", S), ("state", S), ("location", S),
    ("rating", S), ("response_rate_pct", S), ("response_time", S), ("certification", S),
    ("years_in_business", S), ("listed_date", S), ("source", S), ("url", S),
])

ENRICHED_COLUMNS = ["price_usd", "price_eur", "related_keywords", "country_region", "country_subregion"]

# The clean listing batch used by loading and profiling.
CLEAN_LISTING = _schema([
    ("seq", L), ("batch_id", S), ("id", S), ("title", S), ("category", S),
    ("category_label", S), ("price_raw", S), ("price", D), ("price_anomaly", B),
    ("currency", S), ("unit", S), ("moq", I), ("supplier", S), ("city", S), ("state", S),
    ("location", S), ("region", S), ("rating", D), ("response_rate_pct", D),
    ("response_tier", S), ("response_time", S), ("certification", S),
    ("years_in_business", D), ("supplier_maturity", S), ("listed_date", S), ("source", S),
    ("url", S), ("price_usd", D), ("price_eur", D), ("related_keywords", S),
    ("country_region", S), ("country_subregion", S), ("price_bucket", S),
    ("quality_score", D), ("schema_version", S),
])

# Clean columns that describe a listing (all but its arrival order and batch).
PROFILED_COLUMNS = [f.name for f in CLEAN_LISTING.fields if f.name not in ("seq", "batch_id")]

SUPPLIER_DIM = _schema([
    ("supplier_id", S), ("name", S), ("city", S), ("state", S), ("region", S),
    ("rating", D), ("response_rate_pct", D), ("years_in_business", I),
    ("supplier_maturity", S), ("certification", S), ("first_seen", DT), ("last_seen", DT),
])

PRODUCT_FACT = _schema([
    ("id", S), ("title", S), ("category", S), ("category_label", S), ("price", D),
    ("price_usd", D), ("price_eur", D), ("price_raw", S), ("price_bucket", S),
    ("price_anomaly", B), ("currency", S), ("unit", S), ("moq", I), ("supplier_id", S),
    ("location", S), ("city", S), ("state", S), ("region", S), ("rating", D),
    ("response_rate_pct", D), ("response_tier", S), ("related_keywords", S),
    ("country_region", S), ("country_subregion", S), ("certification", S),
    ("listed_date", DT), ("url", S), ("source", S), ("quality_score", D),
    ("schema_version", S), ("ingested_at", TS),
])

LOAD_RUNS = _schema([
    ("run_id", S), ("batch_id", S), ("source", S), ("started_at", TS), ("finished_at", TS),
    ("records_in", L), ("records_out", L), ("status", S),
])

# A stored answer of the exchange-rate or country service.
SERVICE_RESPONSE = _schema([
    ("response_id", L), ("batch_id", S), ("service", S), ("fetched_at", TS), ("http_status", I), ("body", S),
])

SEARCH_PAGES = _schema([("url", S), ("category", S), ("html", S), ("fetched_at", TS)])

# Raw listing rows extracted from search-result pages.
PAGE_LISTING = _schema([
    ("url", S), ("fetched_at", TS), ("card_pos", I), ("id", S), ("title", S),
    ("category", S), ("price_raw", S), ("price", D), ("currency", S), ("supplier", S),
    ("location", S), ("source", S), ("listing_url", S),
])

# A listing found by a daily crawl pass.
DAILY_LISTING = StructType([StructField("pass_date", DT), *PAGE_LISTING.fields])
