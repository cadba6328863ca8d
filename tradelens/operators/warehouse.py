"""Star-schema operators: supplier dimension, product fact, upserts, constraints and audit.

Upserts are pure functions: a full outer join of the stored table with the new rows on the
key, with an explicit presence marker on each side, and a per-column policy for matched
keys. Nothing is updated in place, so a failed job leaves the stored table untouched.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.ids import hash_id
from tradelens.operators.clean import first_per_key
from tradelens.schemas import PRODUCT_FACT, SUPPLIER_DIM

SUPPLIER_COLUMNS = [f.name for f in SUPPLIER_DIM.fields]
PRODUCT_COLUMNS = [f.name for f in PRODUCT_FACT.fields]


def _date(value) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def _timestamp(value) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def supplier_dimension(clean: DataFrame, load_date, keys=()) -> DataFrame:
    """One row per supplier name, from its first-arrived clean listing.

    ``load_date`` is a date, an ISO date string or a column (e.g. a batch's landing date).
    ``keys`` adds grouping columns such as batch_id for per-batch dimensions.
    """
    keys = list(keys)
    named = clean.where(F.col("supplier").isNotNull())
    first = first_per_key(named, keys + ["supplier"], sort=not keys)  # many batches have too many rows to sort
    return first.select(
        *keys,
        hash_id("supplier").alias("supplier_id"),
        F.col("supplier").alias("name"),
        "city", "state", "region", "rating", "response_rate_pct",
        F.round("years_in_business", 0).try_cast("int").alias("years_in_business"),
        "supplier_maturity", "certification",
        _date(load_date).alias("first_seen"),
        _date(load_date).alias("last_seen"),
    )


def _merge(stored: DataFrame, new: DataFrame, key: str, columns, policy) -> DataFrame:
    """Full outer merge on ``key``: stored-only rows stay, new-only rows are inserted, and for
    matched keys ``policy(column, stored_col, new_col)`` decides each column."""
    s = stored.select(*[F.col(c).alias(f"s__{c}") for c in columns], F.lit(True).alias("s__present"))
    n = new.select(*[F.col(c).alias(f"n__{c}") for c in columns], F.lit(True).alias("n__present"))
    joined = s.join(n, F.col(f"s__{key}") == F.col(f"n__{key}"), "full_outer")
    in_stored, in_new = F.col("s__present").isNotNull(), F.col("n__present").isNotNull()
    out = []
    for c in columns:
        sc, nc = F.col(f"s__{c}"), F.col(f"n__{c}")
        out.append(F.when(~in_new, sc).when(~in_stored, nc).otherwise(policy(c, sc, nc)).alias(c))
    return joined.select(*out)


def upsert_suppliers(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Matched suppliers take last_seen from the new row and rating and response rate from it
    when not NULL; every other column, NULLs included, stays as stored."""
    def policy(c, sc, nc):
        if c == "last_seen":
            return nc
        if c in ("rating", "response_rate_pct"):
            return F.coalesce(nc, sc)
        return sc

    return _merge(stored, new, "supplier_id", SUPPLIER_COLUMNS, policy)


def listed_date(text) -> Column:
    """The text parsed strictly as yyyy-MM-dd, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def valid_products(clean: DataFrame) -> Column:
    """Rows that satisfy the product constraints: non-NULL id and title."""
    return F.col("id").isNotNull() & F.col("title").isNotNull()


def build_product_fact(clean: DataFrame, load_time, keep=()) -> DataFrame:
    """Product fact rows from clean listings with non-NULL id and title.

    Adds the hashed supplier key (a NULL supplier hashes as "None"), a typed listed_date and
    ingested_at = ``load_time`` (a datetime, ISO string or column). ``keep`` names extra input
    columns to carry along.
    """
    return clean.where(valid_products(clean)).select(*[
        hash_id("supplier").alias(c) if c == "supplier_id"
        else listed_date("listed_date").alias(c) if c == "listed_date"
        else _timestamp(load_time).alias(c) if c == "ingested_at"
        else F.col(c)
        for c in PRODUCT_COLUMNS
    ], *keep)


def upsert_products(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Matched products take price and price_usd from the new row when not NULL, and
    quality_score and ingested_at from it; every other column stays as stored."""
    def policy(c, sc, nc):
        if c in ("price", "price_usd"):
            return F.coalesce(nc, sc)
        if c in ("quality_score", "ingested_at"):
            return nc
        return sc

    return _merge(stored, new, "id", PRODUCT_COLUMNS, policy)


def constraint_violations(clean: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rows breaking each warehouse rule: (table_name, rule, n_rows) where n_rows > 0.

    clean: null_id, null_title, null_supplier_name. products: duplicate_key (rows whose id
    occurs more than once), missing_supplier (supplier_id with no supplier row). suppliers:
    duplicate_key.
    """
    def rules(table, df, exprs):
        counts = df.agg(*[e.alias(name) for name, e in exprs])
        return counts.unpivot([], [name for name, _ in exprs], "rule", "n_rows") \
            .select(F.lit(table).alias("table_name"), "rule", "n_rows")

    def duplicate_rows(df, key):
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1) \
            .agg(F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("duplicate_key")) \
            .unpivot([], ["duplicate_key"], "rule", "n_rows")

    clean_rules = rules("clean", clean, [
        ("null_id", F.count_if(F.col("id").isNull())),
        ("null_title", F.count_if(F.col("title").isNull())),
        ("null_supplier_name", F.count_if(F.col("supplier").isNull())),
    ])
    product_dups = duplicate_rows(products, "id").select(F.lit("products").alias("table_name"), "rule", "n_rows")
    supplier_dups = duplicate_rows(suppliers, "supplier_id").select(F.lit("suppliers").alias("table_name"), "rule", "n_rows")
    missing = (
        products.select("supplier_id")
        .join(suppliers.select("supplier_id"), "supplier_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("products").alias("table_name"), F.lit("missing_supplier").alias("rule"), "n_rows")
    )
    return (
        clean_rules.unionByName(product_dups).unionByName(supplier_dups).unionByName(missing)
        .where(F.col("n_rows") > 0)
    )


def ingestion_audit(load_runs: DataFrame) -> DataFrame:
    """Latest state of each batch's load attempts: attempts, the last attempt's run id, status
    and times (latest started_at, tie: greatest run_id), and whether any attempt succeeded."""
    order = F.struct("started_at", "run_id")
    last = F.max_by(F.struct("run_id", "status", "started_at", "finished_at"), order)
    return load_runs.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        last.alias("__last"),
        F.bool_or(F.col("status") == "success").alias("loaded"),
    ).select(
        "batch_id", "attempts",
        F.col("__last.run_id").alias("last_run_id"),
        F.col("__last.status").alias("last_status"),
        F.col("__last.started_at").alias("last_started_at"),
        F.col("__last.finished_at").alias("last_finished_at"),
        F.coalesce("loaded", F.lit(False)).alias("loaded"),
    )
