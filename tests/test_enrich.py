"""Enrichment with good, partial, broken and absent stored responses."""

import datetime as dt

from tradelens.operators import enrich as E

T0 = dt.datetime(2026, 1, 1, 0, 0)


def responses(spark, rows):
    return spark.createDataFrame(
        [(i, b, s, T0 + dt.timedelta(minutes=m), 200, body) for i, (b, s, m, body) in enumerate(rows)],
        "response_id long, batch_id string, service string, fetched_at timestamp_ntz, http_status int, body string")


def test_rates_fall_back_per_key_and_take_latest(spark):
    resp = responses(spark, [
        ("good", "fx", 0, '{"result": "success", "rates": {"USD": 0.5, "EUR": 0.4}}'),
        ("good", "fx", 5, '{"result": "success", "rates": {"USD": 0.02, "EUR": 0.01}}'),
        ("usd_only", "fx", 0, '{"result": "success", "rates": {"USD": 0.013}}'),
        ("error", "fx", 0, '{"result": "error", "error-type": "quota-reached"}'),
        ("truncated", "fx", 0, '{"result": "success", "rates": {"USD": 0.0118'),
        ("html", "fx", 0, "<html><body>503</body></html>"),
        ("null", "fx", 0, None),
        ("array", "fx", 0, '[{"result": "success", "rates": {"USD": 1}}]'),
        ("text_rate", "fx", 0, '{"result": "success", "rates": {"USD": "0.5", "EUR": 1}}'),
        ("trailing", "fx", 0, '{"result": "success", "rates": {"USD": 0.5}} oops'),
    ])
    batches = spark.createDataFrame([(b,) for b in ["good", "usd_only", "error", "truncated", "html", "null",
                                                     "array", "text_rate", "trailing", "absent"]], "batch_id string")
    got = {r.batch_id: (r.usd_rate, r.eur_rate, r.from_service) for r in E.resolve_fx_rates(batches, resp).collect()}
    assert got == {
        "good": (0.02, 0.01, True), "usd_only": (0.013, 0.011, True), "error": (0.012, 0.011, False),
        "truncated": (0.012, 0.011, False), "html": (0.012, 0.011, False), "null": (0.012, 0.011, False),
        "text_rate": (0.012, 1.0, True), "trailing": (0.012, 0.011, False),
        "array": (0.012, 0.011, False), "absent": (0.012, 0.011, False),
    }


def test_country_context(spark):
    resp = responses(spark, [
        ("ok", "geo", 0, '[{"region": "Europe", "subregion": "Western Europe", "population": 1}]'),
        ("no_sub", "geo", 0, '[{"region": "Asia"}]'),
        ("empty", "geo", 0, "[]"),
        ("object", "geo", 0, '{"region": "Mars", "subregion": "Crater"}'),
        ("bad", "geo", 0, '[{"region": '),
        ("mixed", "geo", 0, '[{"region": "Europe", "subregion": 5}, "oops"]'),
        ("trailing", "geo", 0, '[{"region": "Europe"}] oops'),
    ])
    batches = spark.createDataFrame([(b,) for b in ["ok", "no_sub", "empty", "object", "bad", "mixed", "trailing", "absent"]], "batch_id string")
    got = {r.batch_id: (r.country_region, r.country_subregion) for r in E.country_context(batches, resp).collect()}
    fb = ("Asia", "Southern Asia")
    assert got == {"ok": ("Europe", "Western Europe"), "no_sub": ("Asia", "Southern Asia"), "empty": fb,
                   "object": fb, "bad": fb, "mixed": ("Europe", "Southern Asia"), "trailing": fb, "absent": fb}


def test_related_keywords_payloads(spark):
    lookups = spark.createDataFrame([
        ("heavy duty", '[{"word": "a"}, {"score": 1}, {"word": "b c"}]', T0),
        ("heavy duty", '[{"word": "older"}]', T0 - dt.timedelta(days=1)),
        ("empty list", "[]", T0),
        ("error obj", '{"error": "quota exceeded"}', T0),
        ("html page", "<html><body>429</body></html>", T0),
        ("null body", None, T0),
        ("mixed items", '["x", {"word": "a"}, null, {"word": 5}, {"word": "b"}]', T0),
        ("trailing text", '[{"word": "a"}] oops', T0),
    ], "query string, payload string, fetched_at timestamp_ntz")
    titles = ["Heavy Duty Lathe", "Empty List", "Error Obj", "HTML Page", "Null Body", "Mixed Items", "Trailing Text", "No Match Here", "LED", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "seq long, title string")
    got = [r.related_keywords for r in E.related_keywords(df, lookups).orderBy("seq").collect()]
    assert got == ["a, b c", "", "", "", "", "a, b", "", "", "", ""]


def test_enrichment_keeps_every_row_and_converts(spark):
    raw = spark.createDataFrame([(1, "b", "1000", "X"), (2, "b", "on request", "Y"), (3, "none", "157.1", None)],
                                "seq long, batch_id string, price string, title string")
    resp = responses(spark, [("b", "fx", 0, '{"result": "success", "rates": {"USD": 0.012168, "EUR": 0.010844}}')])
    lookups = spark.createDataFrame([], "query string, payload string, fetched_at timestamp_ntz")
    out = E.enrich_listings(raw, resp, lookups).orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 2, 3]
    assert (out[0].price_usd, out[0].price_eur) == (12.17, 10.84)
    assert (out[1].price_usd, out[1].price_eur) == (None, None)
    assert (out[2].price_usd, out[2].price_eur) == (1.89, 1.73)
    assert out[2].country_region == "Asia" and out[2].related_keywords == ""


def test_keyword_coverage_counts_missing_queries_and_answers(spark):
    from tradelens.operators.profile import keyword_coverage

    clean = spark.createDataFrame([
        ("Tools", "steel pipe fittings", "pipe, tube"),
        ("Tools", "steel pipe fittings", ""),         # answered with no words
        ("Tools", "a to b", ""),                      # no word longer than 3 characters
        ("Tools", "brass valve", ""),                 # query never looked up
        ("Tools", None, None),
        (None, "steel pipe", "pipe"),                 # unlabelled: left out
    ], "category_label string, title string, related_keywords string")
    lookups = spark.createDataFrame([("steel pipe", "[]"), ("steel pipe", "[]"), (None, "[]")],
                                    "query string, payload string")
    rows = keyword_coverage(clean, lookups).collect()
    assert [r.asDict() for r in rows] == [{
        "category_label": "Tools", "listings": 5, "with_keywords": 1, "keyword_pct": 20.0,
        "no_query": 2, "unanswered": 1}]
