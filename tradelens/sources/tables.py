"""Reading the stored listing tables.

Each table is one Parquet dataset named ``<name>.parquet`` below a tables folder. Reads are
lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listings_raw", "search_pages", "seen_urls", "keyword_lookups", "service_responses",
    "supplier_dim", "product_fact", "load_runs",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The stored table ``name`` below ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
