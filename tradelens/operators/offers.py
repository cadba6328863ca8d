"""Offers of the same product: split over ids and pages, from rival suppliers, or oddly priced."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.components import connected_components, with_group
from tradelens.functions.stats import ranked_quantiles
from tradelens.functions.text import clean_text
from tradelens.operators.clean import blank_anomaly, repaired_price
from tradelens.session import fresh_dir


def has_page(site: str) -> Column:
    """Whether a record's ``url`` is a product page: not empty and not only the site's address."""
    return F.col("url").isNotNull() & ~F.col("url").isin("", site)


def match_split_offers(listings: DataFrame, site: str = D.SITE_BASE) -> DataFrame:
    """Per distinct ``url``: the smallest url of its offer, and the offer's listing ids and records.

    Two records are the same offer if they share a url or an id, also through a chain of other records. A record
    without a product page (an empty url, or only the site's address) is left out. An id counts only on records that
    have a title and a supplier too, since it is a hash of those.

    Urls and ids are the nodes of a link table, with a mark before them so that every url sorts before every id. An
    id or an offer with a large share of all records adds one row per page, which stays spread over the tasks.
    """
    spark, path = listings.sparkSession, fresh_dir(listings.sparkSession, "offers")
    pages = listings.where(has_page(site))
    has_id = F.lit(True)
    for column in ("id", "title", "supplier"):
        has_id &= F.coalesce(F.col(column) != "", F.lit(False))
    links = pages.where(has_id).select(F.concat(F.lit("0"), "url"), F.concat(F.lit("1"), "id"))
    linked = connected_components(links)

    urls = pages.groupBy("url").agg(F.count(F.lit(1)).alias("records"))
    root = linked.select(F.substring("node", 2, 2**31 - 1).alias("url"), F.substring("root", 2, 2**31 - 1).alias("offer_url"),
                         F.col("node").startswith("1").alias("is_id"))
    labelled = urls.join(root.where("NOT is_id").drop("is_id"), "url", "left")
    labelled.withColumn("offer_url", F.coalesce("offer_url", "url")).write.parquet(path)
    labelled = spark.read.parquet(path)

    ids = root.where("is_id").groupBy("offer_url").agg(F.count(F.lit(1)).alias("offer_ids"))
    offers = labelled.groupBy("offer_url").agg(F.count(F.lit(1)).alias("__size"), F.sum("records").alias("offer_records"))
    offers = offers.join(ids, "offer_url", "left").withColumn("offer_ids", F.coalesce("offer_ids", F.lit(0).cast("long")))
    return with_group(labelled, offers, "offer_url", labelled.count()).select("url", "offer_url", "offer_ids", "offer_records")


def suspect_prices(listings: DataFrame, site: str = D.SITE_BASE, factor: float = 10.0) -> DataFrame:
    """Each priced record's price beside the usual one of its product page, the median, and whether it is suspect.

    A price is suspect if it is ``factor`` times the usual one or more, or at most that part of it. A record that was
    delivered twice counts once in the median. A page with fewer than three prices has no usual one.
    """
    columns = [c for c in listings.columns if c not in ("seq", "url", "price")]
    priced = listings.where(has_page(site)).withColumn("__price", blank_anomaly(repaired_price())).where("__price IS NOT NULL")
    once = priced.select("url", "__price", "price", *columns).distinct().select("url", "__price")
    known = once.groupBy("url").agg(F.count(F.lit(1)).alias("__prices"))
    usual = ranked_quantiles(once, "__price", [0.5], ["url"], ["usual_price"]).join(known, "url")
    usual = usual.select("url", F.when(F.col("__prices") >= 3, F.col("usual_price")).alias("usual_price"))
    pages = priced.groupBy("url").agg(F.count(F.lit(1)).alias("__size")).join(usual, "url")
    rows = with_group(priced.select("seq", "url", F.col("__price").alias("price")), pages, "url", priced.count())
    far = (F.col("price") >= F.col("usual_price") * factor) | (F.col("price") <= F.col("usual_price") / factor)
    return rows.select("seq", "url", "price", "usual_price", far.alias("suspect"))


def compare_offers(clean: DataFrame) -> DataFrame:
    """Each priced listing beside the cheapest offer of the same product by another supplier.

    The same product has the same set of title words, whatever their order and case, and the same unit. ``suppliers`` counts
    the product's suppliers, its own included. The rival is given whether or not it is cheaper; ties go to the
    lowest ``seq``. ``clean`` is read several times and should be stored.
    """
    title, rival = F.lower(clean_text("title")), F.lower(clean_text("supplier"))
    known = (title != "") & (rival != "") & (clean_text("unit") != "") & F.col("price").isNotNull()
    words = F.array_join(F.array_sort(F.array_distinct(F.split(title, " "))), " ")
    offers = clean.where(known).select("seq", "price", "supplier", rival.alias("__rival"),
                                       F.concat(words, F.lit("\n"), "unit").alias("__product"))
    best = offers.groupBy("__product", "__rival").agg(
        F.min(F.struct("price", "seq", "supplier")).alias("__offer"), F.count(F.lit(1)).alias("__offers"))
    # The two cheapest suppliers are enough: at least one of them is another one.
    place = F.row_number().over(Window.partitionBy("__product").orderBy("__offer"))
    top = best.withColumn("__place", place).where("__place <= 2")
    top = top.groupBy("__product").agg(*[
        F.max(F.when(F.col("__place") == n, F.struct("__rival", "__offer"))).alias(f"__top{n}") for n in (1, 2)])
    products = best.groupBy("__product").agg(F.sum("__offers").alias("__size"), F.count(F.lit(1)).alias("suppliers"))
    rows = with_group(offers, products.join(top, "__product"), "__product", offers.count())
    other = F.when(F.col("__top1.__rival") != F.col("__rival"), F.col("__top1.__offer")).otherwise(F.col("__top2.__offer"))
    return rows.select("seq", "price", "suppliers", other["seq"].alias("rival_seq"), other["supplier"].alias("rival_supplier"),
                       other["price"].alias("rival_price"))
