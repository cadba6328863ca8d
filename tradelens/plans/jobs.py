"""Jobs over the stored listing tables.

Each job takes a Spark session and the folder holding the tables (``<name>.parquet``) and
returns a lazy DataFrame. Jobs that persist results write below the shared folder named
by ``spark.checkpoint.dir`` (see ``tradelens.session``).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions.ids import hash_id
from tradelens.functions.numbers import parse_price
from tradelens.functions.text import clean_text as clean_text_expr
from tradelens.operators import approx, charts, clean as C, enrich as E, offers, profile as P
from tradelens.operators import warehouse as W
from tradelens.plans import loading, views
from tradelens.plans.store import Warehouse
from tradelens.schemas import CLEAN_LISTING
from tradelens.session import fresh_dir
from tradelens.sources.tables import read_table

# Run of the warehouse jobs: id, load date (supplier first/last seen) and load time (ingested_at).
RUN_ID = "r-test-0001"
LOAD_DATE = "2027-01-01"
LOAD_TIME = "2027-01-01 00:00:00"


def _raw(spark, d):
    return read_table(spark, d, "listings_raw")


def clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listing batch over the whole raw listing table."""
    return C.enrich_then_clean(_raw(spark, tables_dir), read_table(spark, tables_dir, "service_responses"),
                               read_table(spark, tables_dir, "keyword_lookups"))


def stored_clean_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listing batch, computed once, for jobs that read it many times."""
    path = fresh_dir(spark, "clean-batch")
    clean_batch(spark, tables_dir).write.parquet(path)
    return spark.read.parquet(path)


# --- per-row cleaning steps over the raw table ------------------------------------------

def parse_prices(spark, tables_dir):
    return _raw(spark, tables_dir).select("seq", "price_raw", parse_price("price_raw").alias("parsed_price"))


def clean_text(spark, tables_dir):
    return _raw(spark, tables_dir).select("seq", clean_text_expr("title").alias("title_clean"))


def listing_ids(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    from_page = F.coalesce(F.col("source") == "search_html", F.lit(False))
    computed = F.when(from_page, hash_id("title", "supplier", "category")).otherwise(hash_id("title", "supplier", "city"))
    return raw.select("seq", computed.alias("computed_id"),
                      F.coalesce(computed == F.col("id"), F.lit(False)).alias("matches"))


def repair_prices(spark, tables_dir):
    from tradelens.functions.numbers import coerce_number

    return _raw(spark, tables_dir).select(
        "seq", C.repaired_price().alias("price"), coerce_number("price").isNull().alias("repaired"))


def flag_price_anomalies(spark, tables_dir):
    p = C.repaired_price()
    return _raw(spark, tables_dir).select("seq", C.blank_anomaly(p).alias("price"), C.price_anomaly(p).alias("price_anomaly"))


def label_categories(spark, tables_dir):
    return _raw(spark, tables_dir).select("seq", C.category_label().alias("category_label"))


def normalize_locations(spark, tables_dir):
    from tradelens.functions.text import fill_and_strip

    return _raw(spark, tables_dir).select("seq", *[fill_and_strip(c).alias(c) for c in ("city", "state", "location")])


def map_regions(spark, tables_dir):
    from tradelens.functions.text import fill_and_strip

    return _raw(spark, tables_dir).select("seq", C.sales_region(fill_and_strip("state")).alias("region"))


def price_buckets(spark, tables_dir):
    p = C.blank_anomaly(C.repaired_price())
    return _raw(spark, tables_dir).select("seq", p.alias("price"), C.price_bucket(p).alias("price_bucket"))


def response_tiers(spark, tables_dir):
    from tradelens.functions.numbers import coerce_number

    r = coerce_number("response_rate_pct")
    return _raw(spark, tables_dir).select("seq", r.alias("response_rate_pct"), C.response_tier(r).alias("response_tier"))


def clip_ratings(spark, tables_dir):
    from tradelens.functions.numbers import coerce_number

    return _raw(spark, tables_dir).select("seq", C.clip_rating(coerce_number("rating")).alias("rating"))


def supplier_maturity(spark, tables_dir):
    from tradelens.functions.numbers import coerce_number

    y = coerce_number("years_in_business")
    return _raw(spark, tables_dir).select("seq", y.alias("years_in_business"), C.supplier_maturity(y).alias("supplier_maturity"))


def quality_scores(spark, tables_dir):
    return C.clean_rows(_raw(spark, tables_dir)).select("seq", "quality_score")


def dedup_listings(spark, tables_dir):
    return C.dedup_listings(_raw(spark, tables_dir))


def transform_metrics(spark, tables_dir):
    return C.transform_metrics(_raw(spark, tables_dir), clean_batch(spark, tables_dir))


def clean_listings(spark, tables_dir):
    return clean_batch(spark, tables_dir)


# --- enrichment --------------------------------------------------------------------------

def _batches(spark, tables_dir):
    return _raw(spark, tables_dir).select("batch_id").distinct()


def resolve_fx_rates(spark, tables_dir):
    return E.resolve_fx_rates(_batches(spark, tables_dir), read_table(spark, tables_dir, "service_responses"))


def country_context(spark, tables_dir):
    return E.country_context(_batches(spark, tables_dir), read_table(spark, tables_dir, "service_responses"))


def convert_prices(spark, tables_dir):
    raw = _raw(spark, tables_dir).select("seq", "batch_id", "price")
    return E.convert_prices(raw, read_table(spark, tables_dir, "service_responses")).select("seq", "price_usd", "price_eur")


def keyword_queries(spark, tables_dir):
    return _raw(spark, tables_dir).select("seq", E.keyword_query(F.col("title")).alias("query"))


def related_keywords(spark, tables_dir):
    raw = _raw(spark, tables_dir).select("seq", "title")
    return E.related_keywords(raw, read_table(spark, tables_dir, "keyword_lookups"), keep_query=True) \
        .select("seq", "query", "related_keywords")


def enrich_listings(spark, tables_dir):
    return E.enrich_listings(_raw(spark, tables_dir), read_table(spark, tables_dir, "service_responses"),
                             read_table(spark, tables_dir, "keyword_lookups"))


# --- profile, charts and estimates of the clean batch ---------------------------------------

def _on_clean(fn, batch=clean_batch):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(batch(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


dataset_overview = _on_clean(P.dataset_overview)
missing_values = _on_clean(P.missing_values)
price_statistics = _on_clean(P.price_statistics)
price_by_category = _on_clean(P.price_by_category)
usd_by_category = _on_clean(P.usd_by_category)
keyword_sample = _on_clean(P.keyword_sample)
category_quality_gaps = _on_clean(P.category_quality_gaps)


def keyword_coverage(spark, tables_dir):
    """Per label: listings with related keywords, titles without a query, and unanswered queries."""
    return P.keyword_coverage(clean_batch(spark, tables_dir), read_table(spark, tables_dir, "keyword_lookups"))


region_distribution = _on_clean(P.region_distribution)
top_cities = _on_clean(P.top_cities)
title_keywords = _on_clean(P.title_keywords)
quality_statistics = _on_clean(P.quality_statistics)
batch_summary = _on_clean(P.batch_summary)
profile_batch = _on_clean(P.profile_batch, stored_clean_batch)
category_distribution = _on_clean(charts.category_distribution)
log_price_histogram = _on_clean(charts.log_price_histogram)
price_bucket_crosstab = _on_clean(charts.price_bucket_crosstab)
rating_histogram = _on_clean(charts.rating_histogram)
response_boxplot = _on_clean(charts.response_boxplot)
missing_severity = _on_clean(charts.missing_severity)
quality_histogram = _on_clean(charts.quality_histogram)
price_vs_rating = _on_clean(charts.price_vs_rating)
maturity_breakdown = _on_clean(charts.maturity_breakdown)
median_usd_ranking = _on_clean(charts.median_usd_ranking)
chart_tables = _on_clean(charts.chart_tables, stored_clean_batch)
approx_price_percentiles = _on_clean(approx.approx_price_percentiles)
approx_distinct_suppliers = _on_clean(approx.approx_distinct_suppliers)
approx_title_keywords = _on_clean(approx.approx_title_keywords)


# --- warehouse ----------------------------------------------------------------------------

def supplier_dimension(spark, tables_dir, load_date=LOAD_DATE):
    return W.supplier_dimension(clean_batch(spark, tables_dir), load_date)


def upsert_suppliers(spark, tables_dir, load_date=LOAD_DATE):
    return W.upsert_suppliers(read_table(spark, tables_dir, "supplier_dim"),
                              W.supplier_dimension(clean_batch(spark, tables_dir), load_date))


def build_product_fact(spark, tables_dir, load_time=LOAD_TIME):
    return W.build_product_fact(clean_batch(spark, tables_dir), load_time)


def upsert_products(spark, tables_dir, load_time=LOAD_TIME):
    return W.upsert_products(read_table(spark, tables_dir, "product_fact"),
                             W.build_product_fact(clean_batch(spark, tables_dir), load_time))


def constraint_violations(spark, tables_dir, load_date=LOAD_DATE, load_time=LOAD_TIME):
    clean = stored_clean_batch(spark, tables_dir)
    products = W.upsert_products(read_table(spark, tables_dir, "product_fact"), W.build_product_fact(clean, load_time))
    suppliers = W.upsert_suppliers(read_table(spark, tables_dir, "supplier_dim"), W.supplier_dimension(clean, load_date))
    return W.constraint_violations(clean, products, suppliers)


def ingestion_audit(spark, tables_dir):
    return W.ingestion_audit(read_table(spark, tables_dir, "load_runs"))


def open_warehouse(spark: SparkSession, tables_dir: str, root: str = None) -> Warehouse:
    """A warehouse folder (a fresh one below the shared folder unless ``root`` is given) whose
    tables start as the stored product, supplier and audit tables."""
    return Warehouse(spark, root or fresh_dir(spark, "warehouse"),
                     base_products=read_table(spark, tables_dir, "product_fact"),
                     base_suppliers=read_table(spark, tables_dir, "supplier_dim"),
                     base_audit=read_table(spark, tables_dir, "load_runs"),
                     base_checkpoint=read_table(spark, tables_dir, "seen_urls"))


def load_batch(spark, tables_dir, warehouse_root=None, run_id=RUN_ID, load_date=LOAD_DATE, load_time=LOAD_TIME):
    warehouse = open_warehouse(spark, tables_dir, warehouse_root)
    return loading.load_batch(warehouse, clean_batch(spark, tables_dir), run_id, load_date, load_time)


def _loaded_products(spark, tables_dir, load_time=LOAD_TIME):
    return W.upsert_products(read_table(spark, tables_dir, "product_fact"),
                             W.build_product_fact(clean_batch(spark, tables_dir), load_time))


def category_summary(spark, tables_dir):
    return views.category_summary(_loaded_products(spark, tables_dir))


def region_summary(spark, tables_dir):
    return views.region_summary(_loaded_products(spark, tables_dir))


def category_region_usd(spark, tables_dir):
    return views.category_region_usd(_loaded_products(spark, tables_dir))


def top_suppliers(spark, tables_dir, load_date=LOAD_DATE, load_time=LOAD_TIME):
    clean = clean_batch(spark, tables_dir)
    products = W.upsert_products(read_table(spark, tables_dir, "product_fact"), W.build_product_fact(clean, load_time))
    suppliers = W.upsert_suppliers(read_table(spark, tables_dir, "supplier_dim"), W.supplier_dimension(clean, load_date))
    return views.top_suppliers(products, suppliers)


def supplier_summary(spark, tables_dir, load_date=LOAD_DATE, load_time=LOAD_TIME):
    """Every supplier profile that has warehouse listings, with their number and mean price."""
    clean = stored_clean_batch(spark, tables_dir)
    products = W.upsert_products(read_table(spark, tables_dir, "product_fact"), W.build_product_fact(clean, load_time))
    suppliers = W.upsert_suppliers(read_table(spark, tables_dir, "supplier_dim"), W.supplier_dimension(clean, load_date))
    return views.top_suppliers(products, suppliers, n=None)


def supplier_price_spread(spark, tables_dir):
    """Suppliers that sell in several categories, priced against the median of each."""
    return views.supplier_price_spread(stored_clean_batch(spark, tables_dir))


def category_price_index(spark, tables_dir):
    """Monthly price index per category label over all landed records."""
    return views.category_price_index(_raw(spark, tables_dir).select(
        "id", C.category_label().alias("category_label"), F.to_date(F.date_trunc("month", "landed_at")).alias("month"),
        C.blank_anomaly(C.repaired_price()).alias("price")))


# Which regions list above the mean price of all regions, and their share of all listings.
EXAMPLE_SQL = """
SELECT region, total_listings, avg_price_inr,
       ROUND(100 * total_listings / SUM(total_listings) OVER (), 1) AS listings_pct
FROM v_region_summary
WHERE avg_price_inr > (SELECT AVG(avg_price_inr) FROM v_region_summary)
ORDER BY avg_price_inr DESC, region
"""


def warehouse_sql(spark, tables_dir, sql=EXAMPLE_SQL, load_date=LOAD_DATE, load_time=LOAD_TIME):
    clean = stored_clean_batch(spark, tables_dir)  # the caller's query may use several views
    products = W.upsert_products(read_table(spark, tables_dir, "product_fact"), W.build_product_fact(clean, load_time))
    suppliers = W.upsert_suppliers(read_table(spark, tables_dir, "supplier_dim"), W.supplier_dimension(clean, load_date))
    return views.warehouse_sql(sql, products, suppliers, read_table(spark, tables_dir, "load_runs"))


# --- many batches ------------------------------------------------------------------------

def _inputs(spark, tables_dir):
    return (_raw(spark, tables_dir), read_table(spark, tables_dir, "service_responses"),
            read_table(spark, tables_dir, "keyword_lookups"))


def replay_warehouse(spark, tables_dir, warehouse_root=None):
    return loading.replay_warehouse(open_warehouse(spark, tables_dir, warehouse_root), *_inputs(spark, tables_dir))


def supplier_history(spark, tables_dir):
    """Every profile a supplier had in the supplier table over all landed batches, and when."""
    raw = _raw(spark, tables_dir)
    clean = loading.clean_each_batch(*_inputs(spark, tables_dir))
    return loading.supplier_history(read_table(spark, tables_dir, "supplier_dim"), clean, loading.batch_order(raw))


def repair_stale_products(spark, tables_dir, warehouse_root=None):
    """Replays every batch, then derives USD and EUR prices, band and anomaly flag anew from each price."""
    warehouse = open_warehouse(spark, tables_dir, warehouse_root)
    loading.replay_warehouse(warehouse, *_inputs(spark, tables_dir))
    return loading.repair_products(warehouse, read_table(spark, tables_dir, "service_responses"))


def compact_listing_lake(spark, tables_dir, warehouse_root=None):
    """Loads every batch, then keeps only the latest copy of each listing in the lake."""
    warehouse = open_warehouse(spark, tables_dir, warehouse_root)
    loading.run_batches(warehouse, *_inputs(spark, tables_dir))
    compact = loading.compact_lake(warehouse, loading.batch_order(_raw(spark, tables_dir)))
    return compact.select([field.name for field in CLEAN_LISTING.fields])


def match_split_offers(spark, tables_dir):
    """Per product page, the offer it belongs to, with the offer's listing ids and records."""
    return offers.match_split_offers(_raw(spark, tables_dir))


def suspect_prices(spark, tables_dir):
    """Listing prices far from what the same product page usually asks."""
    return offers.suspect_prices(_raw(spark, tables_dir))


def compare_offers(spark, tables_dir):
    """Each listing beside the cheapest offer of the same product by another supplier."""
    return offers.compare_offers(stored_clean_batch(spark, tables_dir))


def fill_missing_categories(spark, tables_dir):
    """A category for listings without one, and for every tenth as a check, from the words of their titles."""
    from tradelens.operators.categories import suggest_categories

    return suggest_categories(stored_clean_batch(spark, tables_dir))


def backfill_enrichment(spark, tables_dir, warehouse_root=None):
    """Fills keywords, converted prices and country of stored products that were loaded without them."""
    return loading.backfill_products(open_warehouse(spark, tables_dir, warehouse_root),
                                     read_table(spark, tables_dir, "keyword_lookups"),
                                     read_table(spark, tables_dir, "service_responses"))


def product_price_history(spark, tables_dir):
    """Per product and each landed batch that carried it: offered, previous and resulting price."""
    raw, responses, lookups = _inputs(spark, tables_dir)
    facts = loading.batch_facts(loading.clean_each_batch(raw, responses, lookups), loading.batch_order(raw))
    return loading.price_history(read_table(spark, tables_dir, "product_fact"), facts)


def run_listing_batches(spark, tables_dir, warehouse_root=None):
    raw, responses, lookups = _inputs(spark, tables_dir)
    return loading.run_batches(open_warehouse(spark, tables_dir, warehouse_root), raw, responses, lookups)


def resume_interrupted_loads(spark, tables_dir, warehouse_root=None):
    raw, responses, lookups = _inputs(spark, tables_dir)
    return loading.resume_loads(open_warehouse(spark, tables_dir, warehouse_root), raw, responses, lookups)


def late_listing_report(spark, tables_dir):
    return loading.late_listing_report(_raw(spark, tables_dir))


def supplier_churn(spark, tables_dir):
    """Per landed batch: its suppliers, the new, the returning and those no later batch carries."""
    return loading.supplier_churn(_raw(spark, tables_dir), read_table(spark, tables_dir, "supplier_dim"))


def batch_duplicate_rate(spark, tables_dir):
    """Per landed batch: its records, ids, repeats within the batch and ids re-sent from earlier batches."""
    return loading.batch_duplicate_report(_raw(spark, tables_dir))


# --- crawling stored search pages -----------------------------------------------------------

def _pages(spark, tables_dir):
    return read_table(spark, tables_dir, "search_pages"), read_table(spark, tables_dir, "seen_urls")


def crawl_frontier(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.crawl_frontier(read_table(spark, tables_dir, "search_pages"))


def unseen_pages(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.unseen_pages(*_pages(spark, tables_dir))


def advance_checkpoint(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.advance_checkpoint(*_pages(spark, tables_dir))


def crawl_stats(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.crawl_stats(*_pages(spark, tables_dir))


def extract_page_listings(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.extract_page_listings(read_table(spark, tables_dir, "search_pages"))


def resolve_urls(spark, tables_dir):
    from tradelens.operators import pages as PG

    return PG.resolve_urls(read_table(spark, tables_dir, "search_pages"))


def ingest_search_pages(spark, tables_dir, crawl_root=None):
    """One incremental crawl pass: the listings of pages that neither the stored checkpoint nor
    an earlier pass in ``crawl_root`` (a fresh folder by default) covers."""
    from tradelens.plans.crawl import crawl_pass

    return crawl_pass(*_pages(spark, tables_dir), crawl_root or fresh_dir(spark, "crawl"))


def monitor_selectors(spark, tables_dir):
    """How well the card and field selectors fit the stored pages, day by day."""
    from tradelens.operators import pages as PG

    return PG.monitor_selectors(read_table(spark, tables_dir, "search_pages"))


def crawl_daily_passes(spark, tables_dir, crawl_root=None):
    """Daily crawl passes over all stored pages, from the stored checkpoint on; the listings found."""
    from tradelens.plans.crawl import crawl_daily

    return crawl_daily(*_pages(spark, tables_dir), crawl_root or fresh_dir(spark, "daily-crawl"))


def load_crawled_listings(spark, tables_dir, warehouse_root=None, run_id=RUN_ID, load_date=LOAD_DATE, load_time=LOAD_TIME):
    """From stored pages to the warehouse: crawl, enrich, clean and load; the product table after it."""
    warehouse = open_warehouse(spark, tables_dir, warehouse_root)
    return loading.load_crawl(warehouse, read_table(spark, tables_dir, "search_pages"),
                              read_table(spark, tables_dir, "keyword_lookups"), run_id, load_date, load_time)


# --- files and the lake ---------------------------------------------------------------------

def clean_csv_round_trip(spark, tables_dir, csv_dir=None):
    """Writes the clean batch as header CSV (overwriting ``csv_dir``) and reads it back with the
    clean schema."""
    from tradelens.schemas import CLEAN_LISTING
    from tradelens.sources.files import read_csv, write_csv

    path = csv_dir or fresh_dir(spark, "clean-csv")
    write_csv(clean_batch(spark, tables_dir), path)
    return read_csv(spark, path, CLEAN_LISTING)


def flat_parquet_export(spark, tables_dir, partition_column="brand", export_dir=None, run_id=RUN_ID):
    """Exports the clean batch by ``partition_column`` and reads it back: rows without that column
    replace one flat Parquet folder, others join the partitioned lake."""
    from tradelens.sources.lake import export_listings

    root = export_dir or fresh_dir(spark, "export")
    clean = clean_batch(spark, tables_dir)
    return spark.read.parquet(export_listings(clean, f"{root}/lake", f"{root}/flat", run_id, partition_column))


def scan_partition_pruned(spark, tables_dir, category="textile-fabric", lake_dir=None, run_id=RUN_ID):
    """Appends the clean batch to a category-partitioned lake and reads back one category."""
    from tradelens.sources.lake import append_lake, scan_category

    path = lake_dir or fresh_dir(spark, "lake")
    append_lake(clean_batch(spark, tables_dir), path, run_id)
    return scan_category(spark, path, category).select(
        "seq", "id", "category", "category_label", "price", "quality_score", "run_id")
