"""Bounded-memory estimates for very large listing batches.

These answer the same questions as the exact profile with sketches whose memory does not
grow with the data: quantile summaries for percentiles and HyperLogLog for distinct counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators.profile import labelled, title_words


def approx_price_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per label: the exact price count and p25, p50, p75, p90 within a rank error of n / accuracy.

    Each returned percentile is an actual price of the label.
    """
    return (
        labelled(clean).where(F.col("price").isNotNull())
        .groupBy("category_label")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy).alias("__p"))
        .select("category_label", "n",
                *[F.col("__p")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])
    )


def approx_distinct_suppliers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: the exact listing count and a HyperLogLog estimate of distinct suppliers."""
    return clean.groupBy("region").agg(
        F.count(F.lit(1)).alias("listings"),
        F.approx_count_distinct("supplier", rsd).alias("suppliers_est"),
    )


def approx_title_keywords(clean: DataFrame, n: int = 30, tracked_words: int = 10_000) -> DataFrame:
    """The ``n`` most frequent title words with their estimated counts.

    Every task keeps a frequent-items summary of at most ``tracked_words`` words, and the summaries are
    merged, so memory and shuffle depend on the allowed error and not on the vocabulary. A count is off by
    less than 4 / ``tracked_words`` of all words, and exact while no more different words than that occur.
    """
    top = title_words(clean).agg(F.expr(f"approx_top_k(word, {n}, {tracked_words})").alias("top"))
    return top.select(F.inline("top").alias("word", "n_est"))
