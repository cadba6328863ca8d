"""tradelens: marketplace listing analytics on Spark.

Listings arrive as landed batches and stored search pages. The package turns them into
a clean, deduplicated, enriched listing batch, loads that batch into a product and
supplier star schema on Parquet, and answers profiling, category, region and supplier
questions. Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own expressions, so Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
