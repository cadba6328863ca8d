"""Manifests against a plain tree in memory; all texts are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradelens.llm import jobs, manifest


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_over(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings_above(levels, place):
    for level in levels[:-1]:
        first = place // 3 * 3
        yield level[first:place], level[place + 1 : first + 3]
        place //= 3


def expected(rows):
    """(id, leaf, subroot, root, proof, folded root, verified) of ``(id, source, digest, claimed)`` rows, sorted."""
    sources = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    leaves = {name: sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for name in sources}
    trees = {name: tree_over([row[2] for row in leaves[name]]) for name in sources}
    top = tree_over([trees[name][-1][0] for name in sources])
    root, found = top[-1][0], []
    for at, name in enumerate(sources):
        for place, (row_id, _, digest, claimed) in enumerate(leaves[name]):
            steps = [*siblings_above(trees[name], place), *siblings_above(top, at)]
            for left, right in steps:
                claimed = hashed(*left, claimed, *right)
            proof = hashed(*(part for left, right in steps for part in left + right))
            found.append((row_id, digest, trees[name][-1][0], root, proof, claimed, claimed == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("block_levels", [1, 2, 7])
def test_manifest_equals_a_tree_in_memory(spark, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**block_levels)
    sources = ["big"] * 40 + ["é"] * 9 + [None] * 4 + ["", "z", "A"]
    rows = [(i * 7 % 60, name, hashed("leaf", str(i)), hashed("leaf", str(i if i % 4 else -i))) for i, name in enumerate(sources)]
    rows += [rows[3], rows[3], (None, "big", hashed("x"), hashed("x"))]  # a row three times, and one without an id
    table = spark.createDataFrame(rows, "row_id long, source string, digest string, claimed string").repartition(5)
    found = manifest.manifest(table, F.col("source"), F.col("row_id"), F.col("digest"), F.col("claimed"))
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_documents_that_changed_since_are_found(spark):
    texts = ["a\nb", "same", None, "", "x" * 300_000, "été\n"]
    now = ["ab", "same", None, None, "x" * 300_000, "été"]
    rows = [(i, text, changed, "en", None if i == 1 else "s", 5, "mine") for i, (text, changed) in enumerate(zip(texts, now))]
    kinds = "doc_id long, text string, text_now string, lang string, source string, n_chars long, {} string"
    for clashing in ("tree", "root", "leaf"):
        found = jobs.verified_documents(spark.createDataFrame(rows, kinds.format(clashing))).orderBy("doc_id").collect()
        assert [row.verified for row in found] == [False, True, True, False, True, False]
    assert found[1].leaf == hashed("1:1", "-", "2:en", "1:5", "4:same")
    assert jobs.verified_documents(spark.createDataFrame([], kinds.format("tree"))).count() == 0
