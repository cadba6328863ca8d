"""Clusters of vectors around centroids, in whole numbers, so that a result never depends on the order of sums.

Every vector keeps its exact dot product with each centroid. When centroids move, only their changed components are
multiplied: the product with the difference is added to the stored one, and the nearest centroid is found anew. The
vectors and their products are a table in the shared folder, written once a round, so a lost executor costs one round's part.
"""

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import staged

#: Largest size of a component after scaling, so that squared distances of 64 components fit 64 bits.
MAX_COMPONENT = 2**27
STATE = "id {id}, vector array<int>, norm long, products array<long>, cluster int"


def scaled_vectors(rows: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``(id, vector)`` with each component multiplied by ``scale`` and rounded down.

    Vectors of another size, or with a component that is null, not finite or of ``MAX_COMPONENT`` and more after
    scaling, are left out.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MAX_COMPONENT, F.lit(False)))
    rows = rows.where((F.size(vector_col) == size) & usable)
    return rows.select(F.col(id_col).alias("id"), whole.cast("array<int>").alias("vector"))


def matrix_of(column: pa.Array) -> np.ndarray:
    """A column of number lists of equal size as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def moved_products(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """``state`` after its centroids moved from ``before`` to ``after``: new products and nearest centroids."""
    step, lengths = after - before, (after**2).sum(axis=1)
    changed = [np.flatnonzero(row) for row in step]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors, products = matrix_of(batch["vector"]), matrix_of(batch["products"])
            for centroid, components in enumerate(changed):
                if len(components):
                    products[:, centroid] += vectors[:, components] @ step[centroid, components]
            nearest = (lengths - 2 * products).argmin(axis=1).astype(np.int32)
            ends = pa.array(np.arange(0, products.size + 1, len(after)), pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(products.ravel()))
            columns = [batch["id"], batch["vector"], batch["norm"], lists, pa.array(nearest)]
            yield pa.record_batch(columns, ["id", "vector", "norm", "products", "cluster"])

    return state.mapInArrow(run, STATE.format(id=dict(state.dtypes)["id"]))


def cluster_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's sum divided by its size, rounded down; an empty cluster keeps its centroid.

    A task adds up its vectors first, so that few rows meet, whatever the size of a cluster.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, found = matrix_of(batch["vector"]), batch["cluster"].to_numpy()
            clusters, sizes = np.unique(found, return_counts=True)
            sums = [vectors[found == cluster].sum(axis=0) for cluster in clusters]
            columns = [pa.array(clusters, pa.int32()), pa.array(sizes, pa.int64()), pa.array(sums, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["cluster", "rows", "sums"])

    sums = state.select("vector", "cluster").mapInArrow(run, "cluster int, rows long, sums array<long>")
    exact = "decimal(38,0)"
    total = sums.select("cluster", "rows", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at").agg(
        F.sum(F.col("part").cast(exact)).alias("total"), F.sum("rows").alias("rows")
    )
    means = centroids.copy()
    for row in total.collect():  # one short row per centroid and component
        means[row.cluster, row.at] = int(row.total) // row.rows
    return means


def clusters(
    rows: DataFrame, start: Column, n_clusters: int, rounds: int, size: int, scale: int = 1024,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Nearest centroid of every vector after ``rounds`` moves of ``n_clusters`` centroids.

    Returns ``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)``: squared distances, their sums over
    the cluster and over all, and a hash of the centroid's components. The first centroids are the vectors with the
    smallest ``start``, a column over the id named ``id``. Ties go to the centroid with the smaller number.

    Vectors that :func:`scaled_vectors` leaves out get no row. Repeated rows are vectors like others and may start equal
    centroids, of which the later ones stay empty. With fewer vectors than centroids each vector starts one; an empty
    table gives no rows. Other columns are ignored. The rounds end early once no centroid moves, since nothing would
    change any more.
    """
    vectors = scaled_vectors(rows, id_col, vector_col, size, scale)
    norm = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    first = vectors.orderBy(start.asc_nulls_last(), "vector").limit(n_clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, size)
    zero = np.zeros_like(centroids)
    state = vectors.select("id", "vector", norm.alias("norm"), F.array_repeat(F.lit(0).cast("long"), len(first)).alias("products"))
    state = staged(moved_products(state, zero, centroids), "clusters") if first else state.withColumn("cluster", F.lit(0))
    for _ in range(rounds if first else 0):
        moved = cluster_means(state, centroids)
        if (moved == centroids).all():
            break
        state, centroids = staged(moved_products(state, centroids, moved), "clusters"), moved

    lengths = [int(total) for total in (centroids**2).sum(axis=1)]
    hashes = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    length = F.get(F.array(*map(F.lit, lengths)).cast("array<long>"), "cluster")
    found = state.select(
        F.col("id").alias("vec_id"), "cluster", (F.col("norm") - 2 * F.get("products", F.col("cluster")) + length).alias("distance")
    )
    # One row per centroid, so one task may hold them all.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).select(
        "*", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.get(F.array(*map(F.lit, hashes)).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )
    return found.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", *sums.columns[1:])
