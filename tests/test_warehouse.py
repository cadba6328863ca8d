"""Upsert policies, idempotent loads and the ordered fold of many batches."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradelens.operators import warehouse as W
from tradelens.plans import jobs, loading
from tradelens.schemas import CLEAN_LISTING, PRODUCT_FACT, SUPPLIER_DIM


def supplier(spark, sid, city, rating, last_seen):
    row = (sid, "N", city, None, None, rating, None, None, None, None, dt.date(2025, 1, 1), last_seen)
    return spark.createDataFrame([row], SUPPLIER_DIM)


def test_supplier_upsert_policy(spark):
    stored = supplier(spark, "s1", "A", 4.0, dt.date(2025, 1, 1))
    new = supplier(spark, "s1", "B", None, dt.date(2027, 1, 1)).unionByName(
        supplier(spark, "s2", "C", 3.0, dt.date(2027, 1, 1)))
    got = {r.supplier_id: r for r in W.upsert_suppliers(stored, new).collect()}
    assert (got["s1"].city, got["s1"].rating, got["s1"].last_seen) == ("A", 4.0, dt.date(2027, 1, 1))
    assert got["s2"].city == "C"
    again = W.upsert_suppliers(W.upsert_suppliers(stored, new), new)
    assert sorted(again.collect()) == sorted(W.upsert_suppliers(stored, new).collect())


def product(spark, pid, price, bucket, quality, at):
    values = {f.name: None for f in PRODUCT_FACT.fields}
    values.update(id=pid, title="t", price=price, price_bucket=bucket, quality_score=quality, ingested_at=at)
    return spark.createDataFrame([tuple(values[f.name] for f in PRODUCT_FACT.fields)], PRODUCT_FACT)


def test_product_upsert_policy(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2027, 1, 1)
    stored = product(spark, "p1", 100.0, "<1K", 50.0, t0).unionByName(product(spark, "p2", 100.0, "<1K", 50.0, t0))
    new = product(spark, "p1", None, None, 80.0, t1).unionByName(product(spark, "p2", 5000.0, "1K–10K", 90.0, t1))
    got = {r.id: r for r in W.upsert_products(stored, new).collect()}
    assert (got["p1"].price, got["p1"].quality_score, got["p1"].ingested_at) == (100.0, 80.0, t1)
    assert (got["p2"].price, got["p2"].price_bucket) == (5000.0, "<1K")


def test_fold_equals_sequential_upserts(spark):
    """The one-pass ordered fold gives the table that upserting batch after batch gives."""
    t = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    base = product(spark, "a", 10.0, "<1K", 1.0, t[0])
    batches = [
        [product(spark, "a", None, None, 2.0, t[1]), product(spark, "b", 20.0, "<1K", 3.0, t[1])],
        [product(spark, "b", None, None, 4.0, t[2]), product(spark, "c", None, None, 5.0, t[2])],
        [product(spark, "a", 30.0, "<1K", 6.0, t[3]), product(spark, "c", 40.0, "<1K", 7.0, t[3])],
    ]
    table = base
    for rows in batches:
        new = rows[0]
        for r in rows[1:]:
            new = new.unionByName(r)
        table = W.upsert_products(table, new)
    facts = None
    for i, rows in enumerate(batches):
        for r in rows:
            r = r.withColumn("__ord", F.struct(F.lit(1).alias("k"), F.lit(t[i + 1]).cast("timestamp_ntz").alias("t"),
                                               F.lit(f"b{i}").alias("b")))
            facts = r if facts is None else facts.unionByName(r)
    folded = loading.fold_products(base, facts)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, table.collect()))


def test_load_batch_twice_adds_nothing(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    first = jobs.load_batch(spark, small, warehouse_root=root)
    n_products = first.count()
    n_suppliers = jobs.open_warehouse(spark, small, root).suppliers().count()
    second = jobs.load_batch(spark, small, warehouse_root=root, run_id="r-test-0002")
    wh = jobs.open_warehouse(spark, small, root)
    assert second.count() == n_products and wh.suppliers().count() == n_suppliers
    drop = ["ingested_at"]
    assert sorted(map(tuple, first.drop(*drop).collect())) == sorted(map(tuple, second.drop(*drop).collect()))
    audit = {r.run_id: r for r in wh.audit().collect()}
    assert audit["r-test-0001"].status == "success" and audit["r-test-0001"].records_out == n_products
    assert os.path.isdir(os.path.join(root, "lake")) and os.path.isdir(os.path.join(root, "csv"))


def test_failed_load_is_recorded(spark, small, tmp_path, monkeypatch):
    def full_disk(*_):
        raise OSError("disk full")

    root = str(tmp_path / "wh")
    monkeypatch.setattr(loading.Warehouse, "quarantine", full_disk)
    with pytest.raises(OSError, match="disk full"):
        jobs.load_batch(spark, small, warehouse_root=root, run_id="r-test-0003")
    audit = {r.run_id: r.status for r in jobs.open_warehouse(spark, small, root).audit().collect()}
    assert audit["r-test-0003"] == "failed"


def test_returned_products_match_pure_upsert(spark, small, tmp_path):
    loaded = jobs.load_batch(spark, small, warehouse_root=str(tmp_path / "wh"))
    pure = jobs.upsert_products(spark, small)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, pure.collect()))


def test_batches_then_resume_finds_nothing(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    pending = jobs.resume_interrupted_loads(spark, small, warehouse_root=root).collect()
    raw_batches = {r[0] for r in jobs._raw(spark, small).select("batch_id").distinct().collect()}
    loaded_before = {r.batch_id for r in jobs.ingestion_audit(spark, small).collect() if r.loaded}
    assert {r.batch_id for r in pending} == raw_batches - loaded_before
    assert jobs.resume_interrupted_loads(spark, small, warehouse_root=root).count() == 0


def test_run_batches_end_state_equals_replay(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    metrics = jobs.run_listing_batches(spark, small, warehouse_root=root).collect()
    assert all(m.status == "success" and m.rows_in == m.rows_out + m.duplicates_removed for m in metrics)
    stored = jobs.open_warehouse(spark, small, root).products()
    replay = jobs.replay_warehouse(spark, small)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, replay.collect()))


def test_one_batch_per_group_ends_like_one_fold(spark, small, tmp_path):
    alone, together = (jobs.open_warehouse(spark, small, str(tmp_path / name)) for name in ("alone", "together"))
    inputs = jobs._inputs(spark, small)
    loading.run_batches(alone, *inputs, group_size=1)
    loading.replay_warehouse(together, *inputs)
    for table in ("products", "suppliers"):
        assert sorted(map(str, alone.table(table).collect())) == sorted(map(str, together.table(table).collect()))
    batches = inputs[0].select("batch_id").distinct().count()
    assert alone.latest_version("products") == batches


def test_batch_duplicate_report_counts_resent_and_repeated_ids(spark):
    from tradelens.schemas import RAW_LISTING

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    empty = {f.name: None for f in RAW_LISTING.fields}
    # (seq, batch, landed, id): b1 lands first; b2 re-sends x and the NULL id and repeats y;
    # b0 lands last although its name sorts first, and re-sends x.
    records = [(1, "b1", t0, "x"), (2, "b1", t0, None), (3, "b1", t0, "z"),
               (4, "b2", t1, "x"), (5, "b2", t1, None), (6, "b2", t1, "y"), (7, "b2", t1, "y"),
               (8, "b0", t1 + dt.timedelta(hours=1), "x"), (9, "b0", t1 + dt.timedelta(hours=1), "w")]
    rows = [tuple(dict(empty, seq=s, batch_id=b, landed_at=t, scraped_at=t, id=i)[f.name]
                  for f in RAW_LISTING.fields) for s, b, t, i in records]
    report = {r["batch_id"]: r.asDict() for r in
              loading.batch_duplicate_report(spark.createDataFrame(rows, RAW_LISTING)).collect()}
    assert {b: (r["records"], r["distinct_ids"], r["repeated_in_batch"], r["resent_ids"], r["resent_pct"])
            for b, r in report.items()} == {
        "b1": (3, 3, 0, 0, 0.0),
        "b2": (4, 3, 1, 2, 66.67),
        "b0": (2, 2, 0, 1, 50.0),
    }


def test_price_history_ends_at_the_replayed_price(spark, small):
    from pyspark.sql import Window

    history = jobs.product_price_history(spark, small)
    last = Window.partitionBy("id").orderBy(F.desc("landed_at"), F.desc("batch_id"))
    final = history.withColumn("__r", F.row_number().over(last)).where("__r = 1").select("id", "price_after")
    replayed = jobs.replay_warehouse(spark, small).select("id", "price")
    mismatched = final.join(replayed, "id", "left").where(~F.col("price_after").eqNullSafe(F.col("price")))
    assert mismatched.count() == 0
    # Each batch's row starts from the previous row's result.
    chained = Window.partitionBy("id").orderBy("landed_at", "batch_id")
    broken = history.withColumn("__prev", F.lag("price_after").over(chained)).where(
        F.col("__prev").isNotNull() & ~F.col("__prev").eqNullSafe(F.col("price_before")))
    assert broken.count() == 0


def test_supplier_churn_marks_new_returning_and_last_batches(spark):
    from tradelens.schemas import RAW_LISTING

    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    empty = {f.name: None for f in RAW_LISTING.fields}
    records = [(1, "b1", t[0], "Acme"), (2, "b1", t[0], "Bolt"), (3, "b1", t[0], "Acme"),
               (4, "b2", t[1], "Acme"), (5, "b2", t[1], "Cord"), (6, "b2", t[1], None),
               (7, "b3", t[2], None)]
    rows = [tuple(dict(empty, seq=s, batch_id=b, landed_at=ts, scraped_at=ts, supplier=n)[f.name]
                  for f in RAW_LISTING.fields) for s, b, ts, n in records]
    stored = spark.createDataFrame([("x1", "Bolt")], "supplier_id string, name string")
    report = {r["batch_id"]: (r["suppliers"], r["new_suppliers"], r["returning_suppliers"], r["not_seen_again"])
              for r in loading.supplier_churn(spark.createDataFrame(rows, RAW_LISTING), stored).collect()}
    # Bolt is already stored, so only Acme is new in b1; Acme returns in b2; b3 names nobody.
    assert report == {"b1": (2, 1, 1, 1), "b2": (2, 1, 1, 2), "b3": (0, 0, 0, 0)}


def test_many_batches_share_few_loads(spark):
    def loads(batches):
        order = spark.range(batches).selectExpr("CAST(id AS STRING) AS batch_id", "TIMESTAMP_SECONDS(id) AS landed_at")
        return loading.landing_groups(order).select("load_group").distinct().count()

    assert [loads(n) for n in (1, 50, 60, 1000)] == [1, 1, 2, 2]


def test_fold_does_not_sort_whole_rows(spark, capsys):
    rows = spark.createDataFrame([("a", 2, "new", 3.0), ("a", 0, "old", 1.0), ("a", 3, "last", None)],
                                 "id string, __ord int, title string, price double")
    folded = loading.fold_ordered(rows, "id", ["id", "title", "price"], latest_non_null=("price",))
    assert folded.collect() == [("a", "old", 3.0)]
    folded.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_many_batches_are_counted_and_reduced_without_sorting_rows(spark, capsys):
    base = spark.createDataFrame([("a",), ("b",)], "id string")
    facts = spark.createDataFrame([("a", 1), ("c", 1), ("c", 2), ("d", 2), ("e", 2)], "id string, __ord int")
    order = spark.createDataFrame([("y", dt.datetime(2026, 1, 1), 1), ("x", dt.datetime(2026, 1, 2), 2)],
                                  "batch_id string, landed_at timestamp_ntz, __ord int")
    totals = loading.products_after_each(base, facts, order)
    assert {r["batch_id"]: r["records_out"] for r in totals.collect()} == {"y": 3, "x": 5}
    totals.explain()
    assert "SortAggregate" not in capsys.readouterr().out
    clean = spark.range(3).select(F.col("id").alias("seq"), F.lit("b").alias("batch_id"), *[
        F.lit("s").cast(f.dataType).alias(f.name) for f in CLEAN_LISTING.fields if f.name == "supplier"], *[
        F.lit(None).cast(f.dataType).alias(f.name) for f in CLEAN_LISTING.fields if f.name not in ("seq", "batch_id", "supplier")])
    suppliers = W.supplier_dimension(clean, "2026-01-01", keys=["batch_id"])
    assert suppliers.count() == 1
    suppliers.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
