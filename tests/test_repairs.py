"""Repaired products, supplier history and the compacted lake on hand-worked rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tradelens.operators import repair
from tradelens.operators.repair import backfilled_products, repaired_products
from tradelens.plans import jobs, loading
from tradelens.schemas import CLEAN_LISTING, PRODUCT_FACT, RAW_LISTING, SERVICE_RESPONSE, SUPPLIER_DIM


def at(day):
    return dt.datetime(2026, 1, day)


def rows(spark, schema, *records):
    return spark.createDataFrame([tuple(record.get(f.name) for f in schema.fields) for record in records], schema)


def test_prices_follow_the_rate_of_their_load(spark):
    def answer(number, day, body, service="fx"):
        return {"response_id": number, "batch_id": "b", "service": service, "fetched_at": at(day), "http_status": 200, "body": body}

    def ok(rates):
        return '{"result": "success", "rates": {%s}}' % rates

    responses = rows(
        spark, SERVICE_RESPONSE, answer(1, 2, ok('"USD": 0.5, "EUR": 0.25')), answer(2, 4, ok('"USD": 0.1')),
        answer(3, 4, ok('"USD": 0.2')), answer(4, 5, '{"result": "error", "rates": {"USD": 9}}'), answer(5, 5, ok('"USD": "9"')),
        answer(6, 5, "[1"), answer(7, 5, None), answer(8, 5, ok('"USD": 7'), "geo"),
    )
    cases = {  # price, flag, day of load -> price, flag, band, USD, EUR
        "before any rate": ((1000.0, None, 1), (1000.0, False, "1K–10K", 12.0, 11.0)),
        "at the first rate": ((999.99, True, 2), (999.99, False, "<1K", 500.0, 250.0)),
        "newer USD, old EUR": ((100.0, False, 5), (100.0, False, "<1K", 20.0, 25.0)),
        "too low": ((0.5, False, 5), (None, True, None, None, None)),
        "too high": ((5.1e7, None, 5), (None, True, None, None, None)),
        "blanked before": ((None, True, 5), (None, True, None, None, None)),
        "never priced": ((None, None, 5), (None, None, None, None, None)),
    }
    products = rows(spark, PRODUCT_FACT, *[
        {"id": name, "title": "t", "price": price, "price_anomaly": flag, "ingested_at": at(day), "price_bucket": "old",
         "price_usd": 1.0, "price_eur": 1.0, "schema_version": "v1", "city": "c"} for name, ((price, flag, day), _) in cases.items()])
    fixed = repaired_products(products, responses)
    got = {r.id: (r.price, r.price_anomaly, r.price_bucket, r.price_usd, r.price_eur) for r in fixed.collect()}
    assert got == {name: expected for name, (_, expected) in cases.items()}
    assert {(r.schema_version, r.city) for r in fixed.collect()} == {("v2", "c")} and fixed.columns == products.columns
    assert sorted(map(str, repaired_products(fixed, responses).collect())) == sorted(map(str, fixed.collect()))


def test_only_empty_enrichment_is_filled(spark):
    def answer(number, service, day, body):
        return {"response_id": number, "batch_id": "b", "service": service, "fetched_at": at(day), "http_status": 200, "body": body}

    responses = rows(
        spark, SERVICE_RESPONSE, answer(1, "fx", 1, '{"result": "success", "rates": {"USD": 0.5}}'),
        answer(2, "geo", 1, '[{"region": "Europe", "subregion": "Old"}]'), answer(3, "geo", 2, '[{"region": "", "subregion": "New"}]'),
        answer(4, "geo", 3, '{"region": "Africa"}'), answer(5, "geo", 4, '[1, {"region": "Africa"}]'))
    lookups = spark.createDataFrame([("steel pipe", '[{"word": "tube"}]', at(1))], "query string, payload string, fetched_at timestamp_ntz")
    full = {"title": "t", "related_keywords": "k", "price_usd": 1.0, "price_eur": 2.0, "country_region": "r", "country_subregion": "s"}
    products = rows(
        spark, PRODUCT_FACT, {"id": "full", "price": 10.0, "ingested_at": at(5), **full},
        {"id": "empty", "title": "Steel Pipe 5", "price": 10.0, "ingested_at": at(5), "country_region": ""},
        {"id": "unpriced", "title": "x", "price": float("nan"), "ingested_at": at(5), "price_usd": 3.0})
    filled = backfilled_products(products, lookups, responses)
    columns = ["id", "related_keywords", "price_usd", "price_eur", "country_region", "country_subregion"]
    assert sorted(map(tuple, filled.select(columns).collect())) == [
        ("empty", "tube", 5.0, 0.11, "Europe", "New"), ("full", "k", 1.0, 2.0, "r", "s"), ("unpriced", "", 3.0, None, "Europe", "New")]
    assert sorted(map(str, backfilled_products(filled, lookups, responses).collect())) == sorted(map(str, filled.collect()))


def test_repaired_warehouse_keeps_its_products(spark, small, tmp_path):
    root = str(tmp_path / "store")
    fixed = jobs.repair_stale_products(spark, small, root)
    replayed = jobs.replay_warehouse(spark, small)
    same = [c for c in replayed.columns if not c.startswith(("price", "schema_version"))] + ["price_raw"]
    assert sorted(map(str, fixed.select(same).collect())) == sorted(map(str, replayed.select(same).collect()))
    assert jobs.open_warehouse(spark, small, root).latest_version("products") == 2


def clean_rows(spark, *records):
    return rows(spark, CLEAN_LISTING, *[{"seq": i, "title": "t", **record} for i, record in enumerate(records)])


def batch_times(spark, **days):
    times = spark.createDataFrame([(batch, at(day)) for batch, day in days.items()], "batch_id string, landed_at timestamp_ntz")
    return loading.batch_order(times)


def test_supplier_versions_start_where_the_stored_profile_changes(spark):
    stored = rows(spark, SUPPLIER_DIM, {"supplier_id": "old", "name": "Old", "rating": 3.0})
    def seen(batch, rating, rate):
        return {"batch_id": batch, "supplier": "New", "rating": rating, "response_rate_pct": rate}

    clean = clean_rows(spark, seen("z", None, None), seen("y", 4.0, None), seen("x", None, None), seen("w", 4.0, 80.0), seen("v", 4.0, 80.0))
    found = loading.supplier_history(stored, clean, batch_times(spark, z=1, y=2, x=3, w=4, v=5))
    assert sorted((r.name, r.version, r.rating, r.response_rate_pct, r.valid_from, r.valid_to) for r in found.collect()) == [
        ("New", 1, None, None, at(1), at(2)), ("New", 2, 4.0, None, at(2), at(4)), ("New", 3, 4.0, 80.0, at(4), None),
        ("Old", 1, 3.0, None, None, None),
    ]


def test_last_supplier_versions_equal_the_replayed_suppliers(spark, small, tmp_path):
    root = str(tmp_path / "store")
    jobs.replay_warehouse(spark, small, root)
    columns = ["supplier_id", "name", "rating", "response_rate_pct"]
    last = jobs.supplier_history(spark, small).where("valid_to IS NULL").select(columns)
    now = jobs.open_warehouse(spark, small, root).suppliers().select(columns)
    assert sorted(map(str, last.collect())) == sorted(map(str, now.collect()))


def test_load_times_of_one_hour_share_one_row_of_rates(spark):
    body = '{{"result": "success", "rates": {{"USD": {0}, "EUR": {0}}}}}'
    answers = [("2026-03-01 09:00:00", 1, 0.5), ("2026-03-01 10:30:00", 2, 0.25), ("2026-03-01 10:30:00", 3, 0.125)]
    responses = spark.createDataFrame([(at, i, "fx", body.format(rate)) for at, i, rate in answers],
                                      "fetched_at string, response_id long, service string, body string")
    responses = responses.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    start = F.lit("2026-03-01 10:00:00").cast("timestamp_ntz")
    products = spark.range(3600).select((start + F.make_dt_interval(secs=F.col("id"))).alias("ingested_at"), "id")
    hours = products.select(repair._hour("ingested_at").alias("__hour"))
    assert repair.hourly_rates(hours, responses).count() == 1
    rates = {row["id"]: row["__rates"]["USD"] for row in repair.with_rates(products, responses).collect()}
    assert rates == {second: 0.5 if second < 1800 else 0.125 for second in range(3600)}


def test_clean_rows_stay_in_place_to_meet_their_batch(spark):
    clean = rows(spark, CLEAN_LISTING, {"seq": 1, "batch_id": "b", "id": "i", "title": "t"})
    order = loading.batch_order(rows(spark, RAW_LISTING, {"seq": 1, "batch_id": "b", "landed_at": at(1)}))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        plan = loading.batch_facts(clean, order)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
