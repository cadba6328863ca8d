"""Reading product cards out of hand-written search pages."""

import datetime as dt

from tradelens import defaults as D
from tradelens.operators import pages as PG
from tradelens.operators.html_cards import extract_cards

FIELDS = D.FIELD_SELECTORS


def cards(html):
    return [(pos, f["title"], f["price"], f["supplier"], f["location"], href)
            for pos, f, href in extract_cards(html, D.CARD_SELECTORS, FIELDS)]


def test_first_matching_card_selector_wins():
    html = ('<div class="prd-card"><a class="prd-name" href="/p/1">A</a></div>'
            '<li class="listing"><h2>B</h2></li>')
    assert [c[1] for c in cards(html)] == ["A"]


def test_first_field_in_document_order_and_links():
    html = ('<div class="prd-card"><h3>Title &amp; Co</h3><a class="prd-name" href="/p/2">Other</a>'
            '<span class="price">₹1,200<br>/ kg</span><div class="comp-name">  S  Ltd </div>'
            '<span class="loc-x">Pune,\n MH</span></div>'
            '<div class="prd-card"><a class="prd-name" href="https://x/y">Abs</a></div>'
            '<div class="prd-card"><a class="prd-name">No href</a></div>'
            '<div class="prd-card"><span class="price">₹5</span></div>')
    got = cards(html)
    assert got[0] == (1, "Title & Co", "₹1,200/ kg", "S Ltd", "Pune, MH", "/p/2")
    assert got[1][1] == "Abs" and got[1][5] == "https://x/y"
    assert got[2][1] == "No href" and got[2][5] is None
    assert got[3][1] == "" and got[3][0] == 4


def test_nested_and_class_contains_cards():
    html = ('<div class="product-list"><div class="prod-x"><h2>Inner</h2></div></div>'
            '<p>text</p>')
    assert [c[1] for c in cards(html)] == ["Inner", "Inner"]
    assert cards("<html><body><p>nothing</p></body></html>") == []


def test_listing_rows_from_pages(spark):
    page = ('<div class="prd-card"><a class="prd-name" href="/p/1">Drill</a><span class="price">₹1,500</span>'
            '<div class="supplier">S</div></div><div class="prd-card"><span>no title</span></div>')
    t = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame(
        [("u1", "tools", page, t), ("u1", "tools", page, t), ("u2", "tools", None, t)],
        "url string, category string, html string, fetched_at timestamp_ntz")
    rows = PG.extract_page_listings(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.card_pos, r.title, r.price, r.currency, r.source, r.listing_url) == (
        1, "Drill", 1500.0, "INR", "search_html", D.SITE_BASE + "/p/1")
    import hashlib
    assert r.id == hashlib.md5("Drill|S|tools".encode()).hexdigest()[:14]


def test_second_crawl_pass_continues_from_the_first(spark, small, tmp_path):
    from tradelens.plans import jobs
    from tradelens.plans.crawl import crawled_listings

    root = str(tmp_path / "crawl")
    found = jobs.ingest_search_pages(spark, small, root).count()
    assert found > 0
    assert jobs.ingest_search_pages(spark, small, root).count() == 0
    assert crawled_listings(spark, root).count() == found


def test_selector_report_counts_gaps_and_missed_cards(spark):
    t = dt.datetime(2026, 1, 1, 5)
    mixed = ('<div class="prd-card"><a class="prd-name" href="">A</a><span class="price">5</span></div>'
             '<div class="prd-card"><li class="listing">inside</li></div><li class="listing"><h2>B</h2></li>'
             '<div class="product-item"><div class="prd-card"><h3>C</h3><a href="/c">c</a></div></div>')
    rows = [("u1", "c", mixed, t), ("u1", "c", mixed, t), ("u2", "c", "<p>none</p>", t), ("u3", "c", f"&#{'9' * 5000};", t), ("u4", "c", None, t)]
    pages = spark.createDataFrame(rows, "url string, category string, html string, fetched_at timestamp_ntz")
    got = {r.card_selector: tuple(r)[2:] for r in PG.monitor_selectors(pages).collect()}
    assert got == {D.CARD_SELECTORS[0]: (1, 3, 1, 1, 2, 3, 3, 2), "none": (2, 0, 0, 0, 0, 0, 0, 0)}


def test_links_become_absolute(spark):
    t = dt.datetime(2026, 1, 1)
    cards = "".join(f'<div class="prd-card"><h3>T</h3>{link}</div>' for link in (
        '<a href="/p/1">x</a>', '<a href="https://else.where/2">x</a>', "<a>x</a>", '<a href="p 3">x</a>'))
    pages = spark.createDataFrame([("u", "c", cards, t)], "url string, category string, html string, fetched_at timestamp_ntz")
    got = {r.card_pos: (r.href, r.listing_url) for r in PG.resolve_urls(pages).collect()}
    assert got == {1: ("/p/1", D.SITE_BASE + "/p/1"), 2: ("https://else.where/2", "https://else.where/2"),
                   3: (None, D.SITE_BASE), 4: ("p 3", D.SITE_BASE + "p 3")}
