"""Loading clean listings into the warehouse, one batch or many.

``load_batch`` loads one clean batch. ``fold_batches`` applies many landed batches, in
landing order, through the same upserts without looping over them on the driver: the
upsert rules make the final value of every column a first, latest, or latest-non-NULL
value over the ordered sequence of rows that touched a key, so the whole fold is one
grouped aggregate keyed by id (and one keyed by supplier_id). Each key sees at most one row
per batch, which keeps groups small whatever the skew in other columns.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.ids import hash_id
from tradelens.functions.numbers import exact_mean, percent, round_half_away
from tradelens.functions.times import utc_instant
from tradelens.operators.clean import enrich_then_clean
from tradelens.operators.repair import backfilled_products, repaired_products
from tradelens.operators.warehouse import (
    PRODUCT_COLUMNS,
    SUPPLIER_COLUMNS,
    build_product_fact,
    supplier_dimension,
    upsert_products,
    upsert_suppliers,
    valid_products,
)
from tradelens.plans.crawl import crawl_daily, stored_checkpoint
from tradelens.plans.store import Warehouse
from tradelens.schemas import SERVICE_RESPONSE
from tradelens.session import fresh_dir, open_folders
from tradelens.sources.lake import latest_copies


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


def audit_row(spark, run_id, batch_id, source, started_at, finished_at, records_in, records_out, status) -> DataFrame:
    from tradelens.schemas import LOAD_RUNS

    return spark.createDataFrame(
        [(run_id, batch_id, source, started_at, finished_at, records_in, records_out, status)], LOAD_RUNS)


def load_batch(warehouse: Warehouse, clean: DataFrame, run_id: str, load_date, load_time,
               batch_id: str = None, source: str = "listings", also: dict[str, DataFrame] = None) -> DataFrame:
    """Loads one clean batch and returns the product table after the load.

    Steps: stage the clean rows once as Parquet (every later step reads the staged copy, so
    the batch is computed once and lineage is cut), record the run as running, write the
    clean CSV, append the lake, quarantine rows breaking a product constraint, upsert the
    supplier dimension and the product fact as new table versions, switch to both at once (and
    to the tables in ``also``), and record success with the rows read and the product table's total. Loading the same rows again adds no
    product or supplier row. A load that raises is recorded as failed, and the error goes on
    to the caller.
    """
    spark = clean.sparkSession
    started = _now()
    batch_id = batch_id or run_id
    stage = f"{warehouse.root}/staging/{run_id}-{started:%Y%m%d%H%M%S}"
    clean.write.mode("overwrite").parquet(stage)
    rows = spark.read.parquet(stage)
    records_in = rows.count()
    warehouse.append_audit(audit_row(spark, run_id, batch_id, source, started, None, records_in, None, "running"))

    try:
        warehouse.write_csv(rows)
        warehouse.append_lake(rows, run_id)
        warehouse.quarantine(rows.where(~valid_products(rows)), run_id)
        suppliers = upsert_suppliers(warehouse.suppliers(), supplier_dimension(rows, load_date))
        products = upsert_products(warehouse.products(), build_product_fact(rows, load_time))
        warehouse.write_tables(suppliers=suppliers, products=products, **(also or {}))
        loaded = warehouse.products()
        total = loaded.count()
    except Exception:
        warehouse.append_audit(audit_row(spark, run_id, batch_id, source, started, _now(), records_in, None, "failed"))
        raise
    warehouse.append_audit(audit_row(spark, run_id, batch_id, source, started, _now(), records_in, total, "success"))
    return loaded


# ---------------------------------------------------------------------------------------
# Many batches at once


def batch_order(raw: DataFrame) -> DataFrame:
    """One row per batch: batch_id, landed_at (smallest in the batch) and the landing order key."""
    return raw.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at")).withColumn(
        "__ord", F.struct(F.lit(1).alias("k"), F.col("landed_at").alias("t"), F.col("batch_id").alias("b")))


def numbered(order: DataFrame) -> DataFrame:
    """``order`` with each batch's place in it, from 1, as its order key."""
    # One row per batch: a single-partition window over the (small) batch list is fine.
    return order.withColumn("__ord", F.row_number().over(Window.orderBy("__ord")))


def base_order(batches: DataFrame = None) -> Column:
    """The order key of stored rows: before every batch. It is 0 if those of ``batches`` are numbers."""
    if batches is not None and dict(batches.dtypes)["__ord"] == "int":
        return F.lit(0)
    return F.struct(F.lit(0).alias("k"), F.lit(None).cast("timestamp_ntz").alias("t"),
                    F.lit(None).cast("string").alias("b"))


def fold_ordered(rows: DataFrame, key: str, columns, latest_non_null=(), latest=()) -> DataFrame:
    """Result of applying ordered upserts to ``rows`` (one per key and ``__ord``).

    Per key: every column keeps the value of the first row, except ``latest_non_null``
    columns (the last non-NULL value) and ``latest`` columns (the last row's value).

    Only the changing columns are aggregated. With a number as ``__ord`` that needs no sort, and each
    key's first row then joins them whole, so whole rows are shuffled once and never sorted.
    """
    keep_first = [c for c in columns if c not in latest_non_null and c not in latest]
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("__ord"))).alias(c) for c in latest_non_null]
    aggs += [F.max_by(c, "__ord").alias(c) for c in latest]
    last = rows.groupBy(F.col(key).alias("__key")).agg(F.min("__ord").alias("__first"), *aggs)
    first = rows.select("__ord", *keep_first)
    same = (F.col(key) == F.col("__key")) & (F.col("__ord") == F.col("__first"))
    return first.join(last.hint("shuffle_hash"), same).select(*columns)


def clean_each_batch(raw: DataFrame, responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every batch enriched and cleaned alone: dedup is by (batch_id, id)."""
    return enrich_then_clean(raw, responses, lookups, keys=("batch_id", "id"), sort=False)


def batch_facts(clean: DataFrame, order: DataFrame) -> DataFrame:
    """Product fact rows of every batch, ingested at the batch's landing time, with its order."""
    with_order = clean.join(F.broadcast(order.select("batch_id", "landed_at", "__ord")), "batch_id")
    return build_product_fact(with_order, F.col("landed_at"), keep=["__ord"])


def fold_products(base: DataFrame, facts: DataFrame) -> DataFrame:
    """The product table after upserting every batch's facts, in order, into ``base``."""
    rows = base.select(*PRODUCT_COLUMNS, base_order(facts).alias("__ord")).unionByName(
        facts.select(*PRODUCT_COLUMNS, "__ord"))
    return fold_ordered(rows, "id", PRODUCT_COLUMNS,
                        latest_non_null=("price", "price_usd"), latest=("quality_score", "ingested_at"))


def supplier_rows(base: DataFrame, clean: DataFrame, order: DataFrame) -> DataFrame:
    """Stored suppliers and every batch's supplier rows, each with its order."""
    with_order = clean.join(F.broadcast(order.select("batch_id", "landed_at", "__ord")), "batch_id")
    dims = supplier_dimension(with_order, F.to_date("landed_at"), keys=["batch_id", "__ord"])
    return base.select(*SUPPLIER_COLUMNS, base_order(order).alias("__ord")).unionByName(
        dims.select(*SUPPLIER_COLUMNS, "__ord"))


def fold_suppliers(base: DataFrame, clean: DataFrame, order: DataFrame) -> DataFrame:
    """The supplier table after upserting every batch's supplier rows, in order, into ``base``."""
    return fold_ordered(supplier_rows(base, clean, order), "supplier_id", SUPPLIER_COLUMNS,
                        latest_non_null=("rating", "response_rate_pct"), latest=("last_seen",))


def supplier_history(base: DataFrame, clean: DataFrame, order: DataFrame) -> DataFrame:
    """Every profile (rating and response rate) that a supplier had in the supplier table, and when.

    The batches' supplier rows are upserted in order: a value replaces the stored one unless it is
    NULL. A new version starts only where that changes the stored profile; ``valid_from`` is the
    landing time of the batch that changed it, NULL for a profile from ``base``, and ``valid_to``
    that of the next version. A supplier has at most one row per batch, so its window is small.
    """
    profile = ("rating", "response_rate_pct")
    by_supplier = Window.partitionBy("supplier_id").orderBy("__ord")
    so_far = by_supplier.rowsBetween(Window.unboundedPreceding, 0)
    stored = supplier_rows(base, clean, order).select(
        "supplier_id", "__ord", F.first("name").over(so_far).alias("name"),
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in profile])
    same = F.lag(F.struct(*profile)).over(by_supplier).eqNullSafe(F.struct(*profile))
    changes = stored.withColumn("__same", same).where(~F.col("__same"))
    return changes.select(
        "supplier_id", F.row_number().over(by_supplier).alias("version"), "name", *profile,
        F.col("__ord.t").alias("valid_from"), F.lead("__ord.t").over(by_supplier).alias("valid_to"))


def replay_warehouse(warehouse: Warehouse, raw: DataFrame, responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Folds every landed batch, in landing order, into the supplier and product tables of
    ``warehouse`` and returns the product table."""
    stage = fresh_dir(raw.sparkSession, "replay")
    clean_each_batch(raw, responses, lookups).write.parquet(stage)
    fold_into(warehouse, raw.sparkSession.read.parquet(stage), batch_order(raw))
    return warehouse.products()


def fold_into(warehouse: Warehouse, clean: DataFrame, order: DataFrame) -> None:
    """Writes the supplier and product tables as they are after the batches of ``clean``. Folding
    the same batches in again changes nothing."""
    order = numbered(order)
    suppliers = fold_suppliers(warehouse.suppliers(), clean, order)
    products = fold_products(warehouse.products(), batch_facts(clean, order))
    warehouse.write_tables(suppliers=suppliers, products=products)


def compact_lake(warehouse: Warehouse, order: DataFrame) -> DataFrame:
    """Replaces the warehouse's lake by its latest copy of each listing and returns it.

    ``order`` tells which batch landed last (see ``batch_order``). Readers see the old lake until the
    new one is complete. Compacting again changes nothing.
    """
    warehouse.replace_lake(latest_copies(warehouse.lake(), order))
    return warehouse.lake()


def repair_products(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Commits the product table with what depends on a price derived anew, and returns it."""
    warehouse.write_tables(products=repaired_products(warehouse.products(), responses))
    return warehouse.products()


def backfill_products(warehouse: Warehouse, lookups: DataFrame, responses: DataFrame) -> DataFrame:
    """Commits the product table with empty enrichment fields filled, and returns it."""
    warehouse.write_tables(products=backfilled_products(warehouse.products(), lookups, responses))
    return warehouse.products()


def load_crawl(warehouse: Warehouse, pages: DataFrame, lookups: DataFrame, run_id: str, load_date, load_time) -> DataFrame:
    """Crawls the stored pages that the warehouse's checkpoint lacks and loads the listings found.

    All listings form one batch in the order they were fetched. Products, suppliers and checkpoint
    change together once the load is complete, so after a failure the same pages are crawled
    again. No rate or country response belongs to a crawl; the fallbacks hold.
    """
    spark = pages.sparkSession
    root = fresh_dir(spark, "crawl")
    found = crawl_daily(pages, warehouse.table("checkpoint"), f"{root}/passes")
    placed = found.repartitionByRange("fetched_at", "url", "card_pos").sortWithinPartitions("fetched_at", "url", "card_pos")
    columns = [c for c in found.columns if c not in ("url", "listing_url", "pass_date", "fetched_at", "card_pos")]
    placed.select(F.monotonically_increasing_id().alias("seq"), F.lit(run_id).alias("batch_id"),
                  F.col("listing_url").alias("url"), *columns).write.parquet(f"{root}/listings")
    no_responses = spark.createDataFrame([], SERVICE_RESPONSE)
    clean = enrich_then_clean(spark.read.parquet(f"{root}/listings"), no_responses, lookups)
    return load_batch(warehouse, clean, run_id, load_date, load_time, source="crawl",
                      also={"checkpoint": stored_checkpoint(spark, f"{root}/passes")})


def batch_metrics(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per batch: rows_in, duplicates_removed, rows_out, priced_pct (1 dp) and avg_quality (1 dp)."""
    rows_in = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_in"))
    out = clean.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count("price").alias("__priced"),
        exact_mean("quality_score", 1).alias("avg_quality"),
    )
    return rows_in.join(out, "batch_id", "left").select(
        "batch_id", "rows_in",
        (F.col("rows_in") - F.coalesce("rows_out", F.lit(0))).alias("duplicates_removed"),
        F.coalesce("rows_out", F.lit(0)).cast("long").alias("rows_out"),
        percent("__priced", "rows_out", 1).alias("priced_pct"),
        "avg_quality",
    )


def products_after_each(base: DataFrame, facts: DataFrame, order: DataFrame) -> DataFrame:
    """Per batch: the product table's row count right after that batch was applied. The batches
    of ``facts`` and ``order`` are ``numbered``, so that no ids are sorted to find their first."""
    base_ids = base.select("id", base_order(order).alias("__ord"))
    firsts = base_ids.unionByName(facts.select("id", "__ord")).groupBy("id").agg(F.min("__ord").alias("__ord"))
    new_ids = firsts.groupBy("__ord").agg(F.count(F.lit(1)).alias("__new"))
    base_total = new_ids.where("__ord = 0").select(F.col("__new").alias("__base"))
    per_batch = order.join(new_ids, "__ord", "left")
    # One row per batch: a single-partition window over the (small) batch list is fine.
    running = Window.orderBy("landed_at", "batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.crossJoin(base_total.agg(F.coalesce(F.sum("__base"), F.lit(0)).alias("__base"))).select(
        "batch_id", "landed_at",
        (F.col("__base") + F.sum(F.coalesce("__new", F.lit(0))).over(running)).alias("records_out"),
    )


def landing_groups(order: DataFrame, size: int = None) -> DataFrame:
    """``order`` with ``load_group``: the number, from 0, of each batch's run of ``size`` consecutive batches.

    Without a size, runs have ``BATCHES_PER_LOAD`` batches, or more if there would be over ``LOADS_PER_RUN`` of them.
    """
    # One row per batch: a single-partition window over the (small) batch list is fine.
    place = F.row_number().over(Window.orderBy("landed_at", "batch_id")) - 1
    share = F.ceil(F.count(F.lit(1)).over(Window.partitionBy()) / F.lit(D.LOADS_PER_RUN))
    size = F.lit(size) if size else F.greatest(F.lit(D.BATCHES_PER_LOAD), share)
    return order.withColumn("load_group", F.floor(place / size).cast("int"))


def run_batches(warehouse: Warehouse, raw: DataFrame, responses: DataFrame, lookups: DataFrame,
                run_tag: str = None, source: str = "listings", group_size: int = None) -> DataFrame:
    """Loads every batch of ``raw`` into ``warehouse`` in landing order; returns per-batch metrics.

    Each batch is enriched and cleaned alone, in one pass over all of them, and upserted after
    the batches that landed before it. Up to ``group_size`` consecutive batches (see ``landing_groups``) share one new
    version of the product and supplier tables. Each group ends with an audit row per batch, so
    a stopped run has lost no finished group. A group that raises is recorded as failed.
    """
    spark = raw.sparkSession
    run_tag = run_tag or _now().strftime("%Y%m%d%H%M%S")
    stage = fresh_dir(spark, "batches")
    landing_groups(batch_order(raw), group_size).write.parquet(f"{stage}/order")
    order = spark.read.parquet(f"{stage}/order")
    rows = clean_each_batch(raw, responses, lookups).join(F.broadcast(order.select("batch_id", "load_group")), "batch_id")
    with open_folders(spark):
        rows.write.partitionBy("load_group").parquet(f"{stage}/clean")
    clean = spark.read.schema(rows.schema).parquet(f"{stage}/clean")
    batch_metrics(raw, clean).write.parquet(f"{stage}/metrics")
    metrics = spark.read.parquet(f"{stage}/metrics")

    groups = order.groupBy("load_group").agg(F.min_by("batch_id", "__ord").alias("first")).orderBy("load_group")
    for group, first in groups.collect():
        mine = F.col("load_group") == group
        load_group(warehouse, clean.where(mine).drop("load_group"), order.where(mine).drop("load_group"), metrics,
                   run_tag, source, f"{source}-{run_tag}-{first}")
    return metrics.withColumn("status", F.lit("success"))


def batch_run_id(source: str, run_tag: str) -> Column:
    """Audit id of one batch's load within a run, from its ``batch_id``."""
    return F.concat(F.lit("run-"), hash_id(F.lit(source), F.col("batch_id"), F.lit(run_tag), length=D.AUDIT_ID_HEX))


def late_runs(counts: DataFrame, source: str, run_tag: str) -> DataFrame:
    """Audit rows, from ``(batch_id, rows)``, for records that came after their batch was loaded."""
    now = F.lit(_now()).cast("timestamp_ntz")
    return counts.select(
        batch_run_id(source, run_tag).alias("run_id"), "batch_id", F.lit(source).alias("source"), now.alias("started_at"),
        now.alias("finished_at"), F.col("rows").alias("records_in"), F.lit(None).alias("records_out"), F.lit("late").alias("status"))


def load_group(warehouse: Warehouse, clean: DataFrame, order: DataFrame, metrics: DataFrame,
               run_tag: str, source: str, load_id: str) -> None:
    """Loads the clean rows of some consecutive batches: the lake (each batch tagged with its own
    run id), the clean CSV, rows breaking a product constraint, new supplier and product tables,
    and one audit row per batch with the rows it read and the product total after it.

    Doing it again under the same ``load_id``, after a stop, neither loses nor repeats a row.
    """
    started = _now()
    run_id = batch_run_id(source, run_tag)

    def record(totals: DataFrame, status: str) -> None:
        warehouse.append_audit(metrics.join(totals, "batch_id").select(
            run_id.alias("run_id"), "batch_id", F.lit(source).alias("source"),
            F.lit(started).cast("timestamp_ntz").alias("started_at"),
            F.lit(_now()).cast("timestamp_ntz").alias("finished_at"),
            F.col("rows_out").alias("records_in"), "records_out", F.lit(status).alias("status")))

    try:
        warehouse.append_lake(clean, run_id, load_id)
        warehouse.write_csv(clean)
        warehouse.quarantine(clean.where(~valid_products(clean)), load_id)
        before = warehouse.products()
        fold_into(warehouse, clean, order)
    except Exception:
        record(order.select("batch_id", F.lit(None).cast("long").alias("records_out")), "failed")
        raise
    placed = numbered(order)
    record(products_after_each(before, batch_facts(clean, placed), placed), "success")


def pending_batches(raw: DataFrame, audit: DataFrame) -> DataFrame:
    """Batches of ``raw`` with no successful load: attempts, last status and start, interrupted."""
    order = F.struct("started_at", "run_id")
    state = audit.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("status", "started_at"), order).alias("__last"),
        F.bool_or(F.col("status") == "success").alias("__loaded"),
    )
    batches = raw.select("batch_id").distinct()
    return (
        batches.join(state, "batch_id", "left")
        .where(~F.coalesce("__loaded", F.lit(False)))
        .select(
            "batch_id",
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            F.col("__last.status").alias("last_status"),
            F.col("__last.started_at").alias("last_started_at"),
            F.coalesce(F.col("__last.status").isin("running", "failed"), F.lit(False)).alias("interrupted"),
        )
    )


def resume_loads(warehouse: Warehouse, raw: DataFrame, responses: DataFrame, lookups: DataFrame,
                 source: str = "listings") -> DataFrame:
    """Finds the batches still to load, marks stale running attempts failed, and loads only
    the pending batches. Returns the pending list as it was before loading; a second call
    after a successful one returns no rows."""
    spark = raw.sparkSession
    audit = warehouse.audit()
    pending_path = fresh_dir(spark, "pending")
    pending_batches(raw, audit).write.parquet(pending_path)
    pending = spark.read.parquet(pending_path)
    if pending.isEmpty():
        return pending
    stale = audit.where(F.col("status") == "running").select(
        "run_id", "batch_id", "source", "started_at",
        F.lit(_now()).cast("timestamp_ntz").alias("finished_at"),
        "records_in", "records_out", F.lit("failed").alias("status"))
    warehouse.append_audit(stale)
    todo = raw.join(pending.select("batch_id"), "batch_id", "left_semi")
    run_batches(warehouse, todo, responses, lookups, source=source)
    return pending


def late_listing_report(raw: DataFrame, late_after_hours: float = D.LATE_AFTER_HOURS) -> DataFrame:
    """Per batch: landing time, records, records scraped more than ``late_after_hours`` before
    landing, and the largest lag in hours."""
    lag_hours = (F.unix_micros(utc_instant(F.col("landed_at")))
                 - F.unix_micros(utc_instant(F.col("scraped_at")))) / F.lit(3.6e9)
    return raw.groupBy("batch_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag_hours > F.lit(float(late_after_hours))).alias("late_rows"),
        F.max(lag_hours).alias("max_lag_hours"),
    )


def batch_duplicate_report(raw: DataFrame) -> DataFrame:
    """Per batch: landing time, records, distinct listing ids, records repeating an id already
    in the same batch, ids first delivered by an earlier batch (re-sent), and the re-sent share
    of the batch's ids in percent, 2 dp. Batches are ordered by landing time, then batch_id;
    records with a NULL id count as one id, as in the dedup.

    Every step is a grouped aggregate with map-side partial results or a join on keys that
    carry at most one row per batch, so an id repeated across a large share of the rows adds
    one row per batch, not one per record.
    """
    order = batch_order(raw)
    per_batch_id = raw.groupBy("batch_id", "id").agg(F.count(F.lit(1)).alias("__records"))
    with_order = per_batch_id.join(order.select("batch_id", "landed_at", "__ord"), "batch_id")
    first = with_order.groupBy(F.col("id").alias("__id")).agg(F.min("__ord").alias("__first"))
    marked = with_order.join(first, with_order["id"].eqNullSafe(first["__id"]))
    resent = F.col("__first") < F.col("__ord")
    report = marked.groupBy("batch_id").agg(
        F.min("landed_at").alias("landed_at"),
        F.sum("__records").alias("records"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum(F.col("__records") - F.lit(1)).alias("repeated_in_batch"),
        F.count_if(resent).alias("resent_ids"),
    )
    return report.select(
        "batch_id", "landed_at", "records", "distinct_ids", "repeated_in_batch", "resent_ids",
        percent(F.col("resent_ids"), F.col("distinct_ids"), 2).alias("resent_pct"))


def price_history(base: DataFrame, facts: DataFrame) -> DataFrame:
    """Per product id and each batch that carried it, in landing order: the price the batch
    offered, the stored price before and after the batch, and the change.

    ``facts`` are product fact rows with their batch order (see ``batch_facts``); ``base`` is
    the stored product table. The stored price follows the product upsert: a batch's price
    replaces it unless the batch offers none. Each id has one row per batch that carried it,
    so the per-id window stays small whatever the skew in other columns, and the join with
    the stored table already partitions the rows by id for it.
    """
    touches = facts.where(F.col("id").isNotNull()).select("id", "__ord", "price")
    stored = base.select("id", F.col("price").alias("__stored"))
    by_id = Window.partitionBy("id").orderBy("__ord")
    so_far = by_id.rowsBetween(Window.unboundedPreceding, 0)
    after = F.coalesce(F.last("price", ignorenulls=True).over(so_far), F.col("__stored"))
    hist = touches.join(stored, "id", "left").withColumn("price_after", after)
    before = F.coalesce(F.lag("price_after").over(by_id), F.col("__stored"))
    return hist.select(
        "id", F.col("__ord.b").alias("batch_id"), F.col("__ord.t").alias("landed_at"),
        F.col("price").alias("offered_price"), before.alias("price_before"), "price_after",
    ).withColumn("price_change", round_half_away(F.col("price_after") - F.col("price_before"), 2))


def supplier_churn(raw: DataFrame, stored_suppliers: DataFrame) -> DataFrame:
    """Per landed batch, in landing order terms: the distinct supplier names its records
    carry, how many are new (in no earlier batch and not in the stored supplier dimension),
    how many return, and how many no later batch carries again. Every batch appears, with
    zeros when its records name no supplier.

    Suppliers are reduced to one row per (batch, name) before any join, so a supplier named
    on a large share of the records adds one row per batch.
    """
    order = batch_order(raw)
    per = (raw.where(F.col("supplier").isNotNull()).select("batch_id", "supplier").distinct()
           .join(order.select("batch_id", "__ord"), "batch_id"))
    span = per.groupBy("supplier").agg(F.min("__ord").alias("__first"), F.max("__ord").alias("__last"))
    known = (stored_suppliers.where(F.col("name").isNotNull()).select(F.col("name").alias("supplier"))
             .distinct().withColumn("__known", F.lit(True)))
    marked = per.join(span, "supplier").join(known, "supplier", "left")
    new = (F.col("__first") == F.col("__ord")) & F.col("__known").isNull()
    counts = marked.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("suppliers"),
        F.count_if(new).alias("new_suppliers"),
        F.count_if(~new).alias("returning_suppliers"),
        F.count_if(F.col("__last") == F.col("__ord")).alias("not_seen_again"),
    )
    zero = F.lit(0).cast("long")
    return order.join(counts, "batch_id", "left").select(
        "batch_id", "landed_at",
        *[F.coalesce(c, zero).alias(c) for c in ("suppliers", "new_suppliers", "returning_suppliers", "not_seen_again")])
