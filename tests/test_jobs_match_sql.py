"""Every job with a DuckDB statement returns the same rows as the statement."""

import pytest

from tests.compare import assert_same_rows
from tradelens.operators import duckdb_sql as Q
from tradelens.plans import jobs

# Job name -> (statement, whether row order is part of the result)
CASES = {
    "parse_prices": (Q.PARSE_PRICES, False),
    "clean_text": (Q.CLEAN_TEXT, False),
    "listing_ids": (Q.LISTING_IDS, False),
    "repair_prices": (Q.REPAIR_PRICES, False),
    "flag_price_anomalies": (Q.FLAG_PRICE_ANOMALIES, False),
    "label_categories": (Q.LABEL_CATEGORIES, False),
    "normalize_locations": (Q.NORMALIZE_LOCATIONS, False),
    "map_regions": (Q.MAP_REGIONS, False),
    "price_buckets": (Q.PRICE_BUCKETS, False),
    "response_tiers": (Q.RESPONSE_TIERS, False),
    "clip_ratings": (Q.CLIP_RATINGS, False),
    "supplier_maturity": (Q.SUPPLIER_MATURITY, False),
    "quality_scores": (Q.QUALITY_SCORES, False),
    "keyword_queries": (Q.KEYWORD_QUERIES, False),
    "related_keywords": (Q.RELATED_KEYWORDS, False),
    "resolve_fx_rates": (Q.RESOLVE_FX_RATES, False),
    "country_context": (Q.COUNTRY_CONTEXT, False),
    "convert_prices": (Q.CONVERT_PRICES, False),
    "enrich_listings": (Q.ENRICH_LISTINGS, False),
    "dedup_listings": (Q.DEDUP_LISTINGS, False),
    "clean_listings": (Q.CLEAN_LISTINGS, False),
    "transform_metrics": (Q.TRANSFORM_METRICS, False),
    "dataset_overview": (Q.DATASET_OVERVIEW, False),
    "missing_values": (Q.MISSING_VALUES, True),
    "price_statistics": (Q.PRICE_STATISTICS, False),
    "price_by_category": (Q.PRICE_BY_CATEGORY, False),
    "usd_by_category": (Q.USD_BY_CATEGORY, False),
    "keyword_sample": (Q.KEYWORD_SAMPLE, True),
    "keyword_coverage": (Q.KEYWORD_COVERAGE, False),
    "category_quality_gaps": (Q.CATEGORY_QUALITY_GAPS, False),
    "region_distribution": (Q.REGION_DISTRIBUTION, True),
    "top_cities": (Q.TOP_CITIES, True),
    "title_keywords": (Q.TITLE_KEYWORDS, True),
    "quality_statistics": (Q.QUALITY_STATISTICS, False),
    "batch_summary": (Q.BATCH_SUMMARY, False),
    "category_distribution": (Q.CATEGORY_DISTRIBUTION, True),
    "log_price_histogram": (Q.LOG_PRICE_HISTOGRAM, False),
    "price_bucket_crosstab": (Q.PRICE_BUCKET_CROSSTAB, False),
    "rating_histogram": (Q.RATING_HISTOGRAM, False),
    "quality_histogram": (Q.QUALITY_HISTOGRAM, False),
    "response_boxplot": (Q.RESPONSE_BOXPLOT, False),
    "missing_severity": (Q.MISSING_SEVERITY, True),
    "price_vs_rating": (Q.PRICE_VS_RATING, False),
    "maturity_breakdown": (Q.MATURITY_BREAKDOWN, True),
    "median_usd_ranking": (Q.MEDIAN_USD_RANKING, True),
    "supplier_dimension": (Q.SUPPLIER_DIMENSION, False),
    "upsert_suppliers": (Q.UPSERT_SUPPLIERS, False),
    "build_product_fact": (Q.BUILD_PRODUCT_FACT, False),
    "upsert_products": (Q.UPSERT_PRODUCTS, False),
    "constraint_violations": (Q.CONSTRAINT_VIOLATIONS, False),
    "ingestion_audit": (Q.INGESTION_AUDIT, False),
    "category_summary": (Q.CATEGORY_SUMMARY, False),
    "region_summary": (Q.REGION_SUMMARY, True),
    "top_suppliers": (Q.TOP_SUPPLIERS, True),
    "category_region_usd": (Q.CATEGORY_REGION_USD, True),
    "supplier_summary": (Q.SUPPLIER_SUMMARY, False),
    "supplier_price_spread": (Q.SUPPLIER_PRICE_SPREAD, False),
    "category_price_index": (Q.CATEGORY_PRICE_INDEX, False),
    "late_listing_report": (Q.LATE_LISTING_REPORT, False),
    "batch_duplicate_rate": (Q.BATCH_DUPLICATE_RATE, False),
    "supplier_churn": (Q.SUPPLIER_CHURN, False),
    "product_price_history": (Q.PRODUCT_PRICE_HISTORY, False),
    "supplier_history": (Q.SUPPLIER_HISTORY, False),
    "compact_listing_lake": (Q.COMPACT_LISTING_LAKE, False),
    "match_split_offers": (Q.MATCH_SPLIT_OFFERS, False),
    "suspect_prices": (Q.SUSPECT_PRICES, False),
    "compare_offers": (Q.COMPARE_OFFERS, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, scale, name):
    import os
    medium = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(medium):
        pytest.skip(f"no {scale} tables")
    sql, ordered = CASES[name]
    assert_same_rows(getattr(jobs, name)(spark, medium), medium, sql, ordered=ordered)


CRAWL_CASES = {
    "crawl_frontier": Q.CRAWL_FRONTIER,
    "unseen_pages": Q.UNSEEN_PAGES,
    "advance_checkpoint": Q.ADVANCE_CHECKPOINT,
    "crawl_stats": Q.CRAWL_STATS,
    "clean_csv_round_trip": Q.CLEAN_LISTINGS,
    "scan_partition_pruned": Q.SCAN_PARTITION_PRUNED,
}


@pytest.mark.parametrize("name", sorted(CRAWL_CASES))
def test_crawl_and_file_jobs_match_sql(spark, medium, name):
    assert_same_rows(getattr(jobs, name)(spark, medium), medium, CRAWL_CASES[name])


def test_exact_supplier_counts_within_estimate(spark, medium):
    from tests.compare import duckdb_rows

    _, exact = duckdb_rows(medium, Q.APPROX_DISTINCT_SUPPLIERS)
    est = {r["region"]: (r["listings"], r["suppliers_est"]) for r in jobs.approx_distinct_suppliers(spark, medium).collect()}
    assert set(est) == {r[0] for r in exact}
    for region, listings, suppliers in exact:
        assert est[region][0] == listings
        assert abs(est[region][1] - suppliers) <= 0.05 * suppliers
