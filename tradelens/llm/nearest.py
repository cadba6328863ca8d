"""Approximate nearest neighbours by cosine, with an adaptive scan over rotated dimensions.

Vectors are assigned to lists around centroids. They are rotated at random, so the distance over the
first few dimensions estimates the whole one. Within each probed list the scan goes through blocks of
columns and abandons a candidate as soon as a hypothesis test says that it is farther than the current
k-th neighbour. What remains is scored exactly on the original vectors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import staged

#: Columns per block of the scan, and how sure the test is before it abandons a candidate.
BLOCK = 16
CERTAINTY = 2.1
#: Vectors per shard of a list.
SHARD = 20_000


@dataclass
class Lists:
    """Rotation, centroids of the lists (rotated, unit length) and how many lists to probe."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, in double precision and safe for very large or small values."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float, seed: int = 7) -> Lists:
    """Centroids by spherical k-means, and the fewest probes that reach ``recall`` within the sample."""
    random = np.random.default_rng(seed)
    rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
    rows = np.unique(unit(sample) @ rotation, axis=0)
    centroids = rows[random.permutation(len(rows))[:lists]]
    for _ in range(10):
        nearest = (rows @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        filled = np.abs(sums).max(axis=1) > 1e-9
        centroids[filled] = unit(sums[filled])
    tests = rows[random.permutation(len(rows))[:500]]
    near = np.argsort(-(tests @ rows.T), axis=1)[:, 1 : k + 1]
    order = np.argsort(np.argsort(-(tests @ centroids.T), axis=1), axis=1)
    ranks = np.take_along_axis(order, (rows @ centroids.T).argmax(axis=1)[near], axis=1)
    probes = int(np.quantile(ranks, recall)) + 1 if ranks.size else 1
    return Lists(rotation, centroids, min(len(centroids), probes))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _placed(vectors: DataFrame, lists: Lists, probes: int) -> DataFrame:
    """``vectors(id, vector)`` with ``list`` for each of the nearest ``probes`` lists and their rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(unit(_matrix(batch.column(1))) @ lists.rotation @ lists.centroids.T), axis=1)
                near = near[:, :probes].astype(np.int32)
                found = pa.ListArray.from_arrays(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32), near.ravel())
                yield pa.record_batch([batch.column(0), batch.column(1), found], ["id", "vector", "lists"])

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = vectors.mapInArrow(run, f"id long, vector {kind}, lists array<int>")
    return placed.select("id", "vector", F.posexplode("lists").alias("rank", "list"))


def scan_list(
    base: np.ndarray, base_ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray,
    rotation: np.ndarray, k: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query id, neighbour ids, cosines)`` of up to ``k`` neighbours of each query within one list.

    ``bounds`` are cosines that a neighbour must reach. An id that occurs more than once counts once.
    """
    base_ids, first = np.unique(base_ids, return_index=True)
    base = base[first]
    exact, wanted = unit(base), unit(queries)
    turned, aims = exact @ rotation, wanted @ rotation
    size = turned.shape[1]
    edges = [*range(0, size, BLOCK), size]
    blocks = [np.ascontiguousarray(turned[:, a:b]) for a, b in zip(edges, edges[1:])]
    for query, aim, query_id, bound in zip(wanted, aims, query_ids, bounds):
        alive = np.flatnonzero(base_ids != query_id)
        if bound <= -1 and len(alive) > 4 * k:
            some = alive[:: max(1, len(alive) // (4 * k))]
            bound = np.sort((exact[some] * query).sum(axis=1))[-k]
        limit, seen = 2 - 2 * bound + 1e-9, np.zeros(len(alive))
        for block, a, b in zip(blocks, edges, edges[1:]):
            seen += ((block[alive] - aim[a:b]) ** 2).sum(axis=1)
            slack = (1 + CERTAINTY / np.sqrt(b)) ** 2 if b < size else 1
            keep = seen <= limit * b / size * slack
            alive, seen = alive[keep], seen[keep]
        cosines = (exact[alive] * query).sum(axis=1)
        best = np.lexsort((base_ids[alive], -cosines))[:k]
        if len(best):
            yield int(query_id), base_ids[alive][best], cosines[best]


def _search(index: DataFrame, probes: DataFrame, lists: Lists, k: int) -> DataFrame:
    """The ``k`` best neighbours of each probe ``(id, vector, list, bound)`` over its lists."""

    def run(key: tuple, base: pa.Table, wanted: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(base) and len(wanted):
            found = scan_list(
                _matrix(base["vector"]), base["id"].to_numpy(), _matrix(wanted["vector"]), wanted["id"].to_numpy(),
                wanted["bound"].to_numpy(), lists.rotation, k,
            )
            rows = [(query, int(i), float(c)) for query, ids, cosines in found for i, c in zip(ids, cosines)]
        names = ["query_id", "vec_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 3, kinds)], names)

    kinds = (pa.int64(), pa.int64(), pa.float64())
    shards = index.groupBy("list").agg((F.max("shard") + 1).alias("shards"))
    spread = probes.join(shards, "list").withColumn("shard", F.explode(F.expr("sequence(0, shards - 1)")))
    pairs = index.groupBy("list", "shard").cogroup(spread.drop("shards", "rank").groupBy("list", "shard"))
    found = pairs.applyInArrow(run, "query_id long, vec_id long, score double")
    return best_of(found, k)


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query, each id once, ties to the smaller id, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` without null, empty, zero or non-finite vectors."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    table = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return table.where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    sample_rows: int = 20_000, recall: float = 0.985,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest cosines of each query to all other rows.

    ``is_query`` is a condition on the column ``id``. Ranks count from 1, ties go to the smaller id; fewer
    candidates give fewer rows. Null, empty, zero and non-finite vectors take no part, nor do those whose
    length is not the most common one. Lists are fitted on ``sample_rows`` vectors, the first by hash of their
    id, and so many are probed that ``recall`` of the sample's neighbours are found; every vector is indexed. Queries
    with fewer than ``k`` neighbours in those lists go on to the next nearest ones until they have ``k`` or no list is left.
    An id that occurs more than once is one candidate and one query (with its least vector).
    """
    table = usable(vectors, id_col, vector_col)
    sizes = table.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    table = table.where(F.size("vector") == sizes["size"])
    sample = table.select("vector", F.xxhash64("id").alias("at")).orderBy("at").limit(sample_rows).collect()
    count = int(np.clip(np.sqrt(sizes["count"]), 1, max(1, len(sample) // 8)))
    lists = fit_lists(np.array([row.vector for row in sample], np.float64), count, k, recall)

    first = staged(_placed(table, lists, 1).drop("rank"), "vector-lists")
    shares = first.groupBy("list").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    index = first.join(shares, "list").select("list", F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard"), "id", "vector")
    queries = table.where(is_query).groupBy("id").agg(F.min("vector").alias("vector"))
    probes = staged(_placed(queries, lists, lists.probes), "vector-probes")
    near = probes.where("rank = 0").withColumn("bound", F.lit(-2.0))
    near = staged(_search(index, near, lists, k), "vector-near")
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).otherwise(-2.0).alias("bound"))
    rest = probes.where("rank > 0").join(bounds, F.col("id") == F.col("query_id"), "left").drop("query_id")
    far = _search(index, rest.withColumn("bound", F.coalesce("bound", F.lit(-2.0))), lists, k)
    found = staged(best_of(near.drop("rank").union(far.drop("rank")), k), "vector-found")

    probed, own = lists.probes, probes.where("rank = 0").select("id", "vector")
    while probed < len(lists.centroids):
        done = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        short = staged(own.join(done, "id", "left_anti"), "vector-short")
        if short.isEmpty():
            break
        wider = min(4 * probed, len(lists.centroids))
        more = _placed(short, lists, wider).where(F.col("rank") >= probed).withColumn("bound", F.lit(-2.0))
        found = staged(best_of(found.drop("rank").union(_search(index, more, lists, k)), k), "vector-found")
        probed = wider
    return found.select("query_id", "rank", "vec_id", "score")
