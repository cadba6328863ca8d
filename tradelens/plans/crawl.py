"""Crawl passes over stored search pages, each continuing where the last one ended.

A crawl folder holds ``listings/``, ``checkpoint/`` and ``stats/``, each with one ``version=N``
folder per pass or run of daily passes. The checkpoint is written last, and a version counts only once
its checkpoint is complete, so a pass that was stopped is done again and its listings are ignored.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.operators.pages import (
    advance_checkpoint,
    card_listings,
    crawl_stats,
    extract_page_listings,
    pages_to_crawl,
    parsed_pages,
    url_uid,
)
from tradelens.plans.store import stored_versions
from tradelens.schemas import DAILY_LISTING
from tradelens.session import fresh_dir


def finished_passes(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the passes below ``root`` whose checkpoint is complete, oldest first."""
    return sorted(number for number, complete in stored_versions(spark, f"{root}/checkpoint").items() if complete)


def crawl_pass(pages: DataFrame, seen: DataFrame, root: str) -> DataFrame:
    """Extracts the listings of all pages not crawled yet and returns them.

    ``seen`` is the checkpoint of the first pass; later ones start from the checkpoint stored
    below ``root``. Pages whose fetch failed stay eligible.
    """
    spark = pages.sparkSession
    done = finished_passes(spark, root)
    if done:
        seen = spark.read.parquet(f"{root}/checkpoint/version={done[-1]}")
    begun = [*stored_versions(spark, f"{root}/listings"), *done]
    this = f"version={max(begun, default=0) + 1}"
    extract_page_listings(pages_to_crawl(pages, seen)).write.parquet(f"{root}/listings/{this}")
    crawl_stats(pages, seen).write.parquet(f"{root}/stats/{this}")
    advance_checkpoint(pages, seen).write.parquet(f"{root}/checkpoint/{this}")
    return spark.read.parquet(f"{root}/listings/{this}")


def crawled_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings of all finished passes below ``root``."""
    passes = [spark.read.parquet(f"{root}/listings/version={number}") for number in finished_passes(spark, root)]
    return reduce(DataFrame.unionByName, passes)


def stored_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The checkpoint that the last finished pass left."""
    return spark.read.parquet(f"{root}/checkpoint/version={finished_passes(spark, root)[-1]}")


def crawl_daily(pages: DataFrame, seen: DataFrame, root: str, passes_per_write: int = D.PASSES_PER_WRITE) -> DataFrame:
    """Crawls stored pages in one pass per day of ``fetched_at``, in date order, and returns all listings found.

    A pass skips urls in the checkpoint that the pass before left; the first starts from ``seen``, or from the last
    checkpoint below ``root``. It takes a url's fetches of that day in time order until one succeeds. A failed fetch (no
    HTML) or a page that cannot be parsed is a failure; the url stays eligible for later days.

    Up to ``passes_per_write`` consecutive days are worked out together and written as one version: ``listings``;
    ``failures``, the pages that cannot be parsed; ``stats``, the urls attempted, succeeded, skipped and failed in each pass;
    and last ``checkpoint``, where ``pass_date`` tells which pass added a url. A stopped run goes on after the last
    complete version. Running it again on the same pages adds no listings.
    """
    spark, stage = pages.sparkSession, fresh_dir(pages.sparkSession, "pages")
    day = F.to_date("fetched_at")
    # One row per day: a single-partition window is fine.
    days = pages.select(day.alias("pass_date")).distinct()
    days = days.withColumn("run", F.floor((F.row_number().over(Window.orderBy("pass_date")) - 1) / F.lit(passes_per_write)))
    fetches = pages.groupBy("url", "fetched_at").agg(F.max(F.struct("html", "category")).alias("page"))
    fetches = fetches.select("url", "fetched_at", "page.*", day.alias("pass_date"), url_uid().alias("uid"))
    fetches = fetches.join(days, "pass_date")
    fetches.write.partitionBy("run").parquet(stage)
    stored = spark.read.schema(fetches.schema).parquet(stage)
    for (run,) in stored.select("run").distinct().orderBy("run").collect():
        if finished_passes(spark, root):
            seen = stored_checkpoint(spark, root)
        crawl_days(stored.where(F.col("run") == run).drop("run"), seen, root)
    return daily_listings(spark, root)


def crawl_days(fetches: DataFrame, seen: DataFrame, root: str) -> None:
    """Writes one version with the passes of all days in ``fetches`` (see ``crawl_daily``).

    Within it, a url's first successful fetch decides: it is attempted on each day up to that one, and
    skipped afterwards.
    """
    spark = fetches.sparkSession
    begun = [*stored_versions(spark, f"{root}/parsed"), *finished_passes(spark, root)]
    this = f"version={max(begun, default=0) + 1}"
    if "pass_date" not in seen.columns:
        seen = seen.withColumn("pass_date", F.lit(None).cast("date"))
    known = seen.groupBy("uid").agg(F.min("pass_date").alias("pass_date"))
    parsed_pages(fetches.join(known, "uid", "left_anti")).write.parquet(f"{root}/parsed/{this}")
    parsed = spark.read.parquet(f"{root}/parsed/{this}")
    success = parsed.where("card_pos = 0 AND error IS NULL").groupBy("url").agg(F.min("fetched_at").alias("success"))

    pass_date = F.to_date("fetched_at").alias("pass_date")
    listings = card_listings(parsed.where("card_pos > 0").join(success, "url").where("fetched_at = success"))
    listings.select(pass_date, "*").write.parquet(f"{root}/listings/{this}")
    failures = parsed.where("error IS NOT NULL").join(success, "url", "left").where("success IS NULL OR fetched_at < success")
    failures.select(pass_date, "url", "fetched_at", "error").write.parquet(f"{root}/failures/{this}")

    visits = fetches.select("pass_date", "url", "uid").distinct().join(success, "url", "left")
    visits = visits.join(known.select("uid", F.lit(True).alias("known")), "uid", "left")
    before = F.col("known").isNotNull() | F.coalesce(F.to_date("success") < F.col("pass_date"), F.lit(False))
    now = ~before & F.coalesce(F.to_date("success") == F.col("pass_date"), F.lit(False))
    visits.groupBy("pass_date").agg(
        F.count_if(~before).alias("attempted"), F.count_if(now).alias("success"),
        F.count_if(before).alias("skipped"), F.count_if(~before & ~now).alias("failed"),
    ).write.parquet(f"{root}/stats/{this}")
    added = success.select(url_uid().alias("uid"), F.to_date("success").alias("pass_date"))
    known.unionByName(added).write.parquet(f"{root}/checkpoint/{this}")


def daily_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listings of all finished daily passes below ``root``."""
    finished = [f"{root}/listings/version={number}" for number in finished_passes(spark, root)]
    return spark.read.schema(DAILY_LISTING).parquet(*finished) if finished else spark.createDataFrame([], DAILY_LISTING)
