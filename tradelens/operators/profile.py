"""Statistical profile of a clean listing batch.

Each section is a small aggregate over the clean batch. Grouped sections drop NULL group
keys, as a profile of labelled data does. Ties in rankings are broken by the key, so
results are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens import defaults as D
from tradelens.functions.numbers import exact_mean, percent, round_half_away
from tradelens.functions.stats import exact_percentiles, with_quantiles
from tradelens.schemas import PROFILED_COLUMNS


def dataset_overview(clean: DataFrame) -> DataFrame:
    """Rows, the number of listing columns, and distinct labels, suppliers and cities."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.lit(len(PROFILED_COLUMNS)).cast("int").alias("n_columns"),
        F.countDistinct("category_label").alias("n_categories"),
        F.countDistinct("supplier").alias("n_suppliers"),
        F.countDistinct("city").alias("n_cities"),
    )


def null_counts(clean: DataFrame, columns) -> DataFrame:
    """One row per column: (column_name, nulls, rows), from a single pass over the data."""
    counts = clean.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    return counts.unpivot("__rows", list(columns), "column_name", "nulls").withColumnRenamed("__rows", "rows")


def missing_values(clean: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Percent NULL per column, 2 dp, for columns above 0 after rounding; worst first."""
    pct = percent("nulls", "rows", 2)
    return (
        null_counts(clean, columns)
        .select("column_name", pct.alias("missing_pct"))
        .where(F.col("missing_pct") > 0)
        .orderBy(F.desc("missing_pct"), F.asc("column_name"))
    )


def price_statistics(clean: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, p10/p25/p50/p75/p90 and max of the clean price, 2 dp."""
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    names = ["p10", "p25", "p50", "p75", "p90"]
    stats = clean.agg(
        F.count("price").alias("count"),
        exact_mean("price", 2).alias("mean"),
        F.stddev_samp("price").alias("std"),
        F.min("price").alias("min"),
        F.max("price").alias("max"),
    )
    stats = with_quantiles(stats, clean, "price", qs, names)
    return stats.select(
        "count", "mean",
        *[round_half_away(c, 2).alias(c) for c in ("std", "min", *names, "max")],
    )


def labelled(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("category_label").isNotNull())


def price_by_category(clean: DataFrame) -> DataFrame:
    """Per label: non-NULL price count, mean, median, min and max, 2 dp."""
    rows = labelled(clean)
    summary = rows.groupBy("category_label").agg(
        F.count("price").alias("price_count"),
        exact_mean("price", 2).alias("mean_price"),
        round_half_away(F.min("price"), 2).alias("min_price"),
        round_half_away(F.max("price"), 2).alias("max_price"),
    )
    return with_quantiles(summary, rows, "price", [0.5], ["__median"], ["category_label"]).select(
        "category_label", "price_count", "mean_price",
        round_half_away("__median", 2).alias("median_price"), "min_price", "max_price")


def usd_by_category(clean: DataFrame) -> DataFrame:
    """Per label: mean and median USD price, 4 dp."""
    rows = labelled(clean)
    summary = rows.groupBy("category_label").agg(exact_mean("price_usd", 4).alias("mean_usd"))
    return with_quantiles(summary, rows, "price_usd", [0.5], ["__median"], ["category_label"]).select(
        "category_label", "mean_usd", round_half_away("__median", 4).alias("median_usd"))


def keyword_coverage(clean: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per label, how well the keyword lookups covered the batch: listings, listings with
    related keywords and their percent (1 dp), titles that yield no lookup query, and
    queries with no stored response.

    The stored queries are reduced to one row per query before the join, so the join keeps
    every listing and never multiplies one.
    """
    from tradelens.operators.enrich import keyword_query

    stored = lookups.where(F.col("query").isNotNull()).select("query").distinct() \
        .withColumn("__stored", F.lit(True))
    rows = labelled(clean).select("category_label", "related_keywords",
                                  keyword_query(F.col("title")).alias("query")).join(stored, "query", "left")
    with_keywords = F.coalesce(F.col("related_keywords"), F.lit("")) != ""
    counts = rows.groupBy("category_label").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(with_keywords).alias("with_keywords"),
        F.count_if(F.col("query").isNull()).alias("no_query"),
        F.count_if(F.col("query").isNotNull() & F.col("__stored").isNull()).alias("unanswered"),
    )
    return counts.select("category_label", "listings", "with_keywords",
                         percent("with_keywords", "listings", 1).alias("keyword_pct"), "no_query", "unanswered")


# The fields the quality score counts, in its order.
QUALITY_FIELDS = ["price", "supplier", "city", "rating", "response_rate_pct"]


def category_quality_gaps(clean: DataFrame, fields=QUALITY_FIELDS) -> DataFrame:
    """Per label and scored field: listings, listings missing the field, and their percent
    (2 dp), so the fields that pull a category's quality score down stand out.

    One grouped aggregate counts every field at once, then the counts are unpivoted to one
    row per label and field.
    """
    counts = labelled(clean).groupBy("category_label").agg(
        F.count(F.lit(1)).alias("listings"), *[F.count_if(F.col(f).isNull()).alias(f) for f in fields])
    long = counts.unpivot(["category_label", "listings"], list(fields), "field", "missing")
    return long.select("category_label", "field", "listings", "missing",
                       percent("missing", "listings", 2).alias("missing_pct"))


def keyword_sample(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` listings, by arrival, that received related keywords."""
    return (
        clean.where(F.col("related_keywords").isNotNull() & (F.col("related_keywords") != ""))
        .select("seq", "title", "related_keywords")
        .orderBy("seq")
        .limit(n)
    )


def region_distribution(clean: DataFrame) -> DataFrame:
    """Listings per region and their share of the batch (1 dp); busiest first."""
    counts = clean.groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("__total"))
    return (
        counts.crossJoin(total)
        .select("region", "n", percent("n", "__total", 1).alias("pct"))
        .orderBy(F.desc("n"), F.asc("region"))
    )


def top_cities(clean: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` cities with the most listings, leaving out the empty city."""
    return (
        clean.where(F.col("city") != "")
        .groupBy("city").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("city"))
        .limit(n)
    )


def title_words(clean: DataFrame, stop_words=D.STOP_WORDS, min_length: int = D.MIN_KEYWORD_LENGTH) -> DataFrame:
    """One row per kept title word occurrence: lower-cased, non [a-z0-9 ] characters as spaces,
    stop words and words shorter than ``min_length`` left out."""
    text = F.regexp_replace(F.lower("title"), "[^a-z0-9 ]", " ")
    words = clean.where(F.col("title").isNotNull()).select(F.explode(F.split(text, " ")).alias("word"))
    return words.where((F.char_length("word") >= min_length) & ~F.col("word").isin(list(stop_words)))


def title_keywords(clean: DataFrame, n: int = 30, **kwargs) -> DataFrame:
    """The ``n`` most frequent title words with their counts; ties by word."""
    return (
        title_words(clean, **kwargs)
        .groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("word"))
        .limit(n)
    )


def quality_statistics(clean: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of quality_score (1 dp), and anomalies."""
    stats = clean.agg(
        F.count("quality_score").alias("count"),
        exact_mean("quality_score", 1).alias("mean"),
        F.stddev_samp("quality_score").alias("std"),
        F.min("quality_score").alias("min"),
        exact_percentiles("quality_score", [0.25, 0.5, 0.75]).alias("__p"),
        F.max("quality_score").alias("max"),
        F.count_if(F.col("price_anomaly")).alias("anomalies"),
    )
    return stats.select(
        "count", "mean",
        *[round_half_away(c, 1).alias(c) for c in ("std", "min")],
        *[round_half_away(F.col("__p")[i], 1).alias(n) for i, n in enumerate(["p25", "p50", "p75"])],
        round_half_away("max", 1).alias("max"),
        "anomalies",
    )


def batch_summary(clean: DataFrame) -> DataFrame:
    """One-row summary for run reporting."""
    enriched = "price_usd" in clean.columns
    return clean.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("category_label").alias("n_categories"),
        F.countDistinct("supplier").alias("n_suppliers"),
        F.count("price").alias("__priced"),
        exact_mean("quality_score", 1).alias("avg_quality_score"),
    ).select(
        "n_records", "n_categories", "n_suppliers",
        percent("__priced", "n_records", 1).alias("price_coverage_pct"),
        "avg_quality_score",
        F.lit(enriched).alias("api_enriched"),
    )


def _long(df: DataFrame, section: str, key_cols, value_cols) -> DataFrame:
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in key_cols]) \
        if key_cols else F.lit("")
    stacked = df.select(
        key.alias("key"),
        F.explode(F.array(*[F.struct(F.lit(v).alias("metric"), F.col(v).cast("string").alias("value"))
                            for v in value_cols])).alias("__m"),
    )
    return stacked.select(F.lit(section).alias("section"), "key", "__m.metric", "__m.value")


def profile_batch(clean: DataFrame) -> DataFrame:
    """The whole profile as one long table: section, key, metric, value (as text).

    Every section reads ``clean`` on its own, so pass a stored batch, not one still to be computed.
    """
    parts = [
        _long(dataset_overview(clean), "overview", [], ["n_records", "n_columns", "n_categories", "n_suppliers", "n_cities"]),
        _long(missing_values(clean), "missing_values", ["column_name"], ["missing_pct"]),
        _long(price_statistics(clean), "price_statistics", [], ["count", "mean", "std", "min", "p10", "p25", "p50", "p75", "p90", "max"]),
        _long(price_by_category(clean), "price_by_category", ["category_label"], ["price_count", "mean_price", "median_price", "min_price", "max_price"]),
        _long(usd_by_category(clean), "usd_by_category", ["category_label"], ["mean_usd", "median_usd"]),
        _long(keyword_sample(clean), "keyword_sample", ["seq"], ["title", "related_keywords"]),
        _long(region_distribution(clean), "region_distribution", ["region"], ["n", "pct"]),
        _long(top_cities(clean), "top_cities", ["city"], ["n"]),
        _long(title_keywords(clean), "title_keywords", ["word"], ["n"]),
        _long(quality_statistics(clean), "quality_statistics", [], ["count", "mean", "std", "min", "p25", "p50", "p75", "max", "anomalies"]),
        _long(batch_summary(clean), "summary", [], ["n_records", "n_categories", "n_suppliers", "price_coverage_pct", "avg_quality_score", "api_enriched"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
