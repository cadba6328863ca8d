"""Connected components of a link table, whatever the number of links at one node."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.session import fresh_dir

#: A key with over this share of all rows is joined by broadcast; there can be at most 1,000 of them.
LARGEST_SHARE = 1 / 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with the one row that ``groups`` has for their ``key``.

    ``groups`` has the number of rows of each key as ``__size``, and ``total`` is the number of all rows. The few keys
    that are common are broadcast, so their rows stay where they are; the others are too small to fill a task.
    """
    common = F.col("__size") > total * LARGEST_SHARE
    few = F.broadcast(groups.where(common))
    rest = rows.join(few.select(key), key, "left_anti").join(groups.where(~common), key)
    return rows.join(few, key).unionByName(rest).drop("__size")


def _towards_least(links: DataFrame, total: int, keep: Column) -> DataFrame:
    """Links from the other ends at each node ``a`` to the least of all its ends and itself."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"), F.count(F.lit(1)).alias("__size"))
    moved = with_group(links, least, "a", total).where(keep)
    return moved.select(F.col("b").alias("a"), F.col("root").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the two-column ``links``: root is the least node that links lead to.

    In turn, each node hangs its greater and then its smaller neighbours on the least one, which about halves every
    path, so chains of any length need few rounds. A round's links are written to the shared folder. Repeated links do
    no harm; a node linked only to itself is left out.
    """
    spark, path = links.sparkSession, fresh_dir(links.sparkSession, "links")

    def written(table: DataFrame, name: str) -> tuple[DataFrame, int]:
        table.distinct().write.parquet(f"{path}/{name}")
        stored = spark.read.parquet(f"{path}/{name}")
        return stored, stored.count()

    links = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, total = written(links, "given")
    turn, before = 0, None
    while total:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links, total = written(_towards_least(both, 2 * total, F.col("b") > F.col("a")), f"{turn}-greater")
        own = links.groupBy("a").agg(F.min("b").alias("b"))
        smaller = _towards_least(links, total, F.col("b") != F.col("root"))
        links, total = written(smaller.unionByName(own), f"{turn}-smaller")
        state = links.agg(F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()[0], total
        if state == before:
            break
        turn, before = turn + 1, state
    return links.toDF("node", "root")
