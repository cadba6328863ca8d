"""One odd value, page or half-written table leaves every other row as it is."""

import pytest
from pyspark.sql import functions as F

from tradelens.functions.numbers import exact_mean
from tradelens.operators.html_cards import parse
from tradelens.operators.pages import page_outcomes
from tradelens.plans.views import top_suppliers


def test_mean_with_a_value_beyond_decimals(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", 1e40), ("b", None)], "k string, x double")
    means = dict(rows.groupBy("k").agg(exact_mean("x", 2)).collect())
    assert means["a"] == 1.5 and means["b"] == pytest.approx(1e40)


def test_marked_section_does_not_end_the_page():
    root = parse("<p>one</p><![foo[x]]><p>two</p>")
    assert [child.tag for child in root.children if not isinstance(child, str)] == ["p", "p"]


def test_page_versions_count_content_and_time(spark):
    rows = [("u", "c", "a", "2026-01-01"), ("u", "c", "b", "2026-01-01"), ("u", "c", None, "2026-01-01"), ("u", "c", "a", "2026-01-01")]
    pages = spark.createDataFrame(rows, "url string, category string, html string, fetched_at string")
    assert page_outcomes(pages, spark.createDataFrame([], "uid string")).first()["fetches"] == 3


def test_all_suppliers_are_ranked_without_a_limit(spark):
    products = spark.range(30).select(F.col("id").cast("string").alias("supplier_id"), F.lit(2.0).alias("price"))
    suppliers = products.select(
        "supplier_id", F.col("supplier_id").alias("name"), F.lit("c").alias("city"), F.lit("s").alias("state"),
        F.lit(1.0).alias("rating"), F.lit(1.0).alias("response_rate_pct"), F.lit(1).alias("years_in_business"),
    )
    every = top_suppliers(products, suppliers, n=None)
    assert every.count() == 30
    assert "limit" not in every._jdf.queryExecution().executedPlan().toString().lower()
