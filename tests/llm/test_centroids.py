"""Clusters against plain k-means in whole numbers; all vectors are made up for the tests."""

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tradelens.llm import centroids

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(ids, table, n_clusters, rounds):
    whole = np.floor(np.asarray(table, np.float32).astype(float) * 1024).astype(np.int64)
    middle = whole[np.argsort(ids, kind="stable")[:n_clusters]]
    for _ in range(rounds):
        nearest = ((whole[:, None] - middle) ** 2).sum(axis=2).argmin(axis=1)
        for number in set(nearest.tolist()):
            mine = whole[nearest == number]
            middle[number] = mine.sum(axis=0) // len(mine)
    apart = ((whole[:, None] - middle) ** 2).sum(axis=2)
    nearest, distance = apart.argmin(axis=1), apart.min(axis=1)
    hashes = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in middle.tolist()]
    return sorted(
        (int(i), int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), hashes[c])
        for i, c, d in zip(ids, nearest, distance)
    )


def found_clusters(spark, rows, n_clusters=4, rounds=5, size=6):
    table = spark.createDataFrame([(i, row, "mine") for i, row in rows], VECTORS).repartition(3)
    return sorted(map(tuple, centroids.clusters(table, F.col("id"), n_clusters, rounds, size).collect()))


def test_clusters_equal_plain_rounds(spark):
    table = np.random.default_rng(4).normal(size=(300, 6)).round(2)
    table[50:120] = table[7]  # copies, and ties between equal centroids
    table[1] = table[0]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [3e38] * 6)]
    for rounds in (0, 1, 5):
        found = found_clusters(spark, [*enumerate(table.tolist()), *odd], rounds=rounds)
        assert found == plain_clusters(np.arange(300), table, 4, rounds)


def test_few_and_repeated_vectors(spark):
    assert found_clusters(spark, []) == []
    two = [[0.5] * 6, [-0.25] * 6]
    assert found_clusters(spark, list(enumerate(two))) == plain_clusters(np.arange(2), two, 4, 5)
    same = [[0.1] * 6] * 5
    assert found_clusters(spark, [(7, row) for row in same]) == plain_clusters(np.full(5, 7), same, 4, 5)
