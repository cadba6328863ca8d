"""Daily crawl passes and loading what they find; the pages are made up for the tests."""

import datetime as dt

import pytest
from tradelens.plans import jobs, loading
from tradelens.plans.crawl import crawl_daily, stored_checkpoint
from tradelens.schemas import SEARCH_PAGES

UNREADABLE = f"<p>&#{'9' * 5000};</p>"  # a character number with too many digits


def page(title, price="₹500"):
    return (f'<div class="prd-card"><a class="prd-name" href="/{title}">{title}</a><span class="price">{price}</span>'
            '<div class="supplier">Acme</div></div>')


def day(number, hour=0):
    return dt.datetime(2026, 1, number, hour)


PAGES = [
    ("seen", "tools", page("Old"), day(1)),
    ("a", "tools", None, day(1, 1)), ("a", "tools", page("A"), day(1, 2)), ("a", "tools", page("A-later"), day(1, 3)),
    ("b", "tools", UNREADABLE, day(1)), ("b", "tools", page("B"), day(3)), ("b", "tools", page("B"), day(3)),
    ("b", "tools", UNREADABLE, day(4)),
    ("c", "tools", None, day(2)), ("empty", "tools", "<p>none</p>", day(2)), ("empty", "tools", page("E"), day(3)),
]


@pytest.mark.parametrize("passes_per_write", [1, 100])
def test_each_page_is_taken_at_its_first_success(spark, tmp_path, passes_per_write):
    from tradelens.functions.ids import hash_id

    root = str(tmp_path / "crawl")
    pages = spark.createDataFrame(PAGES, SEARCH_PAGES)
    seen = pages.where("url = 'seen'").select(hash_id("url").alias("uid"))
    found = crawl_daily(pages, seen, root, passes_per_write)
    assert sorted((r.pass_date.day, r.url, r.title) for r in found.collect()) == [(1, "a", "A"), (3, "b", "B")]

    stats = {r.pass_date.day: (r.attempted, r.success, r.skipped, r.failed) for r in spark.read.parquet(f"{root}/stats/*").collect()}
    assert stats == {1: (2, 1, 1, 1), 2: (2, 1, 0, 1), 3: (1, 1, 1, 0), 4: (0, 0, 1, 0)}
    failure, = spark.read.parquet(f"{root}/failures/*").collect()
    assert (failure.url, failure.fetched_at, failure.error[:10]) == ("b", day(1), "ValueError")
    assert stored_checkpoint(spark, root).count() == 4

    assert crawl_daily(pages, seen, root, passes_per_write).count() == 2
    later = spark.createDataFrame([("c", "tools", page("C"), day(9))], SEARCH_PAGES)
    assert sorted(r.title for r in crawl_daily(pages.unionByName(later), seen, root, passes_per_write).collect()) == ["A", "B", "C"]


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], SEARCH_PAGES)
    assert crawl_daily(none, spark.createDataFrame([], "uid string"), str(tmp_path / "crawl")).count() == 0


def load(spark, warehouse, pages=PAGES, run_id="r1"):
    lookups = spark.createDataFrame([], "query string, payload string, fetched_at timestamp_ntz")
    return loading.load_crawl(warehouse, spark.createDataFrame(pages, SEARCH_PAGES), lookups, run_id, jobs.LOAD_DATE, jobs.LOAD_TIME)
