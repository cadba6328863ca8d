"""Warehouse summaries and SQL access.

The summaries aggregate the product fact (joined to suppliers for the supplier ranking).
``warehouse_sql`` registers the tables and summaries as temporary views so callers can ask
their own questions in Spark SQL.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import DECIMAL_LIMIT, exact_mean, exact_ratio_mean, exact_value, round_half_away
from tradelens.functions.stats import ranked_quantiles, with_quantiles


def category_summary(products: DataFrame) -> DataFrame:
    """Per category_label (NULL a group of its own): listing counts, INR price statistics (2 dp)
    and mean quality (1 dp)."""
    summary = products.groupBy("category_label").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count("price").alias("priced_listings"),
        exact_mean("price", 2).alias("avg_price_inr"),
        round_half_away(F.min("price"), 2).alias("min_price_inr"),
        round_half_away(F.max("price"), 2).alias("max_price_inr"),
        exact_mean("quality_score", 1).alias("avg_quality_score"),
    )
    return with_quantiles(summary, products, "price", [0.5], ["__median"], ["category_label"]).select(
        "category_label", "total_listings", "priced_listings", "avg_price_inr",
        round_half_away("__median", 2).alias("median_price_inr"), "min_price_inr", "max_price_inr",
        "avg_quality_score")


def region_summary(products: DataFrame) -> DataFrame:
    """Per region: distinct suppliers, listings, mean INR price (2 dp), mean quality (1 dp);
    busiest first."""
    return (
        products.groupBy("region").agg(
            F.countDistinct("supplier_id").alias("unique_suppliers"),
            F.count(F.lit(1)).alias("total_listings"),
            exact_mean("price", 2).alias("avg_price_inr"),
            exact_mean("quality_score", 1).alias("avg_quality"),
        )
        .orderBy(F.desc("total_listings"), F.asc_nulls_last("region"))
    )


SUPPLIER_PROFILE = ["name", "city", "state", "rating", "response_rate_pct", "years_in_business"]


def top_suppliers(products: DataFrame, suppliers: DataFrame, n: int | None = 10) -> DataFrame:
    """Suppliers ranked by their number of listings, with profile and mean price (2 dp); all without ``n``.

    Products are first counted per supplier_id (map-side partial aggregation absorbs a supplier
    holding many listings), so the join to the dimension carries one row per supplier.
    """
    per_supplier = products.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum(exact_value("price")).alias("__sum"),
        F.sum("price").alias("__rough"),
        F.max(F.abs("price")).alias("__most"),
        F.count("price").alias("__priced"),
    )
    joined = per_supplier.join(suppliers.select("supplier_id", *SUPPLIER_PROFILE), "supplier_id")
    grouped = joined.groupBy(*SUPPLIER_PROFILE).agg(
        F.sum("__n").alias("listing_count"),
        F.when(F.max("__most") >= DECIMAL_LIMIT, F.round(F.try_divide(F.sum("__rough"), F.sum("__priced")), 2))
        .otherwise(exact_ratio_mean(F.sum("__sum"), F.sum("__priced"), 2)).alias("avg_price"),
        F.min("supplier_id").alias("__id"),
    )
    ranked = grouped.orderBy(F.desc("listing_count"), F.asc("name"), F.asc("__id"))
    return (ranked if n is None else ranked.limit(n)).select(*SUPPLIER_PROFILE, "listing_count", "avg_price")


def supplier_price_spread(clean: DataFrame) -> DataFrame:
    """Suppliers with priced listings under several category labels, against their market.

    A listing's ratio is its price over the median price of its label, so 2 is twice as dear as
    the market. Per supplier: labels, listings, and the least, median and greatest ratio.
    """
    priced = clean.where(F.col("price").isNotNull() & F.col("category_label").isNotNull()) \
        .select("category_label", "supplier", "price")
    market = ranked_quantiles(priced, "price", [0.5], ["category_label"], ["market"])
    ratios = (priced.where(F.col("supplier").isNotNull()).join(market, "category_label")
              .select("supplier", "category_label", (F.col("price") / F.col("market")).alias("ratio")))
    spread = ratios.groupBy("supplier").agg(
        F.countDistinct("category_label").alias("categories"),
        F.count(F.lit(1)).alias("listings"),
        F.min("ratio").alias("min_ratio"),
        F.max("ratio").alias("max_ratio"),
    ).where(F.col("categories") >= 2)
    return with_quantiles(spread, ratios, "ratio", [0.5], ["median_ratio"], ["supplier"]).select(
        "supplier", "categories", "listings", "min_ratio", "median_ratio", "max_ratio")


def category_price_index(prices: DataFrame) -> DataFrame:
    """Monthly price index per category label, from ids priced in both months.

    ``prices`` has ``(id, category_label, month, price)``, one row per record. An id's price in a
    month is its mean there. ``price_ratio`` is the geometric mean, over the ids priced in the
    label's previous month as well, of the new price over the old one; the index starts at 100
    and moves by that ratio only, so new or missing products leave it alone.
    """
    known = prices.where(F.col("id").isNotNull() & F.col("category_label").isNotNull() & F.col("price").isNotNull())
    monthly = known.groupBy("category_label", "month", "id").agg(F.avg("price").alias("price"))
    by_month = Window.partitionBy("category_label").orderBy("month")
    months = monthly.groupBy("category_label", "month").agg(F.count(F.lit(1)).alias("listings")) \
        .withColumn("next", F.lead("month").over(by_month))
    # Each id's price, moved to the month that it is compared in.
    before = (monthly.join(months.where(F.col("next").isNotNull()), ["category_label", "month"])
              .select("category_label", F.col("next").alias("month"), "id", F.col("price").alias("old")))
    change = monthly.join(before, ["category_label", "month", "id"]).groupBy("category_label", "month").agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.log(F.col("price") / F.col("old"))).alias("log_ratio"))
    so_far = F.sum(F.coalesce("log_ratio", F.lit(0.0))).over(by_month)
    return months.join(change, ["category_label", "month"], "left").select(
        "category_label", "month", "listings", F.coalesce("matched", F.lit(0)).cast("long").alias("matched"),
        F.exp("log_ratio").alias("price_ratio"), (F.lit(100.0) * F.exp(so_far)).alias("price_index"))


def category_region_usd(products: DataFrame) -> DataFrame:
    """Priced listings and mean USD price (2 dp) per category label and region."""
    return (
        products.where(F.col("price").isNotNull())
        .groupBy("category_label", "region")
        .agg(F.count(F.lit(1)).alias("listings"),
             exact_mean("price_usd", 2).alias("avg_usd"))
        .orderBy(F.desc("listings"), F.asc_nulls_last("category_label"), F.asc_nulls_last("region"))
    )


def register_views(products: DataFrame, suppliers: DataFrame, audit: DataFrame = None) -> None:
    """Registers products, suppliers, ingestion_runs and the three summary views."""
    products.createOrReplaceTempView("products")
    suppliers.createOrReplaceTempView("suppliers")
    if audit is not None:
        audit.createOrReplaceTempView("ingestion_runs")
    category_summary(products).createOrReplaceTempView("v_category_summary")
    region_summary(products).createOrReplaceTempView("v_region_summary")
    top_suppliers(products, suppliers, n=None).createOrReplaceTempView("v_top_suppliers")


def warehouse_sql(sql: str, products: DataFrame, suppliers: DataFrame, audit: DataFrame = None) -> DataFrame:
    """Runs the caller's Spark SQL over the warehouse tables and summary views."""
    register_views(products, suppliers, audit)
    return products.sparkSession.sql(sql)
