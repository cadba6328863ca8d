"""Merkle manifest of a table: one digest that stands for every row, and a check of single rows against it.

Rows are the leaves of one tree per source; the roots of those trees are the leaves of a last tree over all
sources. Every parent is the SHA-256 of up to three consecutive children, given as hexadecimal text. While a parent
is hashed, it keeps a copy of the hash state before each child slot. To see what root a changed row would lead to, the
state before its slot is resumed with the new digest and the children to the right; those to the left are not hashed again.

Trees are cut into blocks of seven levels (2,187 rows), which are Spark's units of work: however large a source is,
its blocks spread over all tasks, and each further round has 2,187 times fewer rows.
"""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import staged

FANOUT = 3
BLOCK_LEVELS = 7
BLOCK = FANOUT**BLOCK_LEVELS
STEPS = "array<struct<left: string, right: string>>"


class Parent:
    """The digest of some children, and the hash states before each of them."""

    def __init__(self, children: list[str]):
        state, self.states = sha256(), []
        for child in children:
            self.states.append(state.copy())
            state.update(child.encode())
        self.children, self.digest = children, state.hexdigest()

    def folded(self, slot: int, replacement: str) -> str:
        """The digest with another child in ``slot``."""
        state = self.states[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """The other children before and after ``slot``, joined."""
        return "".join(self.children[:slot]), "".join(self.children[slot + 1 :])


def parents_above(digests: list[str], height: int) -> list[list[Parent]]:
    """The parents on each of ``height`` levels above ``digests``."""
    levels = []
    for _ in range(height):
        levels.append([Parent(digests[first : first + FANOUT]) for first in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def path_of(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents above the leaf at ``place``, each with the slot that the path comes from."""
    for parents in levels:
        place, slot = divmod(place, FANOUT)
        yield parents[place], slot


def block_root(blocks: pa.Array, heights: pa.Array) -> pa.Array:
    """Digest at the top of each block."""
    roots = []
    for block, height in zip(blocks, heights.to_pylist()):
        digests = block.as_py()
        roots.append(parents_above(digests, height)[-1][0].digest if height else digests[0])
    return pa.array(roots, pa.string())


def block_paths(blocks: pa.Array, heights: pa.Array) -> pa.Array:
    """For each node of a block, the siblings on each level up to the top of the block."""
    found = []
    for block, height in zip(blocks, heights.to_pylist()):
        digests = block.as_py()
        levels = parents_above(digests, height)
        steps = [[parent.siblings(slot) for parent, slot in path_of(levels, place)] for place in range(len(digests))]
        found.append([[{"left": left, "right": right} for left, right in path] for path in steps])
    return pa.array(found, pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))


def members_with_steps(blocks: DataFrame, *kept: str) -> DataFrame:
    """Each node of each block as ``node``, with the siblings up to the manifest's root as ``path``."""
    steps = F.arrow_udf(block_paths, f"array<{STEPS}>")("nodes.digest", "levels")
    listed = blocks.select(*kept, "nodes", "path", F.posexplode(steps).alias("at", "steps"))
    return listed.select(*kept, F.col("nodes")[F.col("at")].alias("node"), F.concat("steps", "path").alias("path"))


def height_of(size: Column) -> Column:
    """Levels above ``size`` leaves until one node is left."""
    return F.size(F.filter(F.sequence(F.lit(0), F.lit(39)), lambda level: F.pow(F.lit(float(FANOUT)), level) < size))


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``tree`` by ``order``, and the ``height`` of their tree.

    The rows are sorted over all tasks and written once; a tree's rows are then numbered from the counts of its runs,
    so a tree with most of the rows needs no task of its own.
    """
    placed = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = staged(placed.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("row", 33).alias("part")
    runs = placed.groupBy(tree, part).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "part", (before - F.col("first")).alias("shift"), height_of(F.sum("rows").over(whole)).alias("height"))
    joined = placed.withColumn("part", part).join(runs, [tree, "part"])
    return joined.withColumn("place", F.col("row") + F.col("shift")).drop("row", "shift", "part")


def in_blocks(nodes: DataFrame, *kept: str) -> DataFrame:
    """One row per block: its tree and number, the levels within and above it, and its nodes in order.

    ``nodes`` has ``tree, place, height, digest``; ``kept`` columns stay with their node.
    """
    number = F.floor(F.col("place") / BLOCK).alias("block")
    blocks = nodes.groupBy("tree", number).agg(
        F.first("height").alias("height"), F.sort_array(F.collect_list(F.struct("place", "digest", *kept))).alias("nodes")
    )
    levels = F.least("height", F.lit(BLOCK_LEVELS))
    return blocks.select("tree", "block", levels.alias("levels"), (F.col("height") - levels).alias("above"), "nodes")


def with_roots(blocks: DataFrame) -> DataFrame:
    """``blocks`` with the digest at the top of each, written once."""
    return staged(blocks.withColumn("digest", F.arrow_udf(block_root, "string")("nodes.digest", "levels")), "manifest-blocks")


def block_rounds(nodes: DataFrame, *kept: str) -> list[DataFrame]:
    """Blocks over ``nodes``, blocks over the tops of those, and so on until each tree has one top."""
    rounds = [with_roots(in_blocks(nodes, *kept))]
    while not rounds[-1].where("above > 0").isEmpty():
        tops = rounds[-1].select("tree", F.col("block").alias("place"), F.col("above").alias("height"), "digest")
        rounds.append(with_roots(in_blocks(tops)))
    return rounds


def tops_with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first round's blocks with ``path``: the siblings from their top up to the manifest's root.

    ``above`` has the path of each tree's root, with other columns that stay: ``tree, path, ...``.
    """
    kept = [name for name in above.columns if name not in ("tree", "path")]
    last = rounds[-1].join(above, "tree")
    for lower, upper in zip(rounds[-2::-1], rounds[:0:-1]):
        paths = members_with_steps(last, "tree", *kept).select("tree", F.col("node.place").alias("block"), "path", *kept)
        last = lower.join(paths, ["tree", "block"])
    return last


def folded(blocks: DataFrame, id_type: str) -> DataFrame:
    """Each leaf with the hash of its proof and the root that its claimed digest leads to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                nodes, levels, path, subroot, root = (column[row].as_py() for column in batch.columns)
                inside = parents_above([node["digest"] for node in nodes], levels)
                beyond = [(sha256(step["left"].encode()), step["right"].encode()) for step in path]
                siblings_beyond = "".join(step["left"] + step["right"] for step in path).encode()
                found = []
                for place, node in enumerate(nodes):
                    digest, proof = node["claimed"], []
                    for parent, slot in path_of(inside, place):
                        digest = parent.folded(slot, digest)
                        proof += parent.siblings(slot)
                    for left, right in beyond:
                        state = left.copy()
                        state.update(digest.encode() + right)
                        digest = state.hexdigest()
                    whole = sha256("".join(proof).encode() + siblings_beyond).hexdigest()
                    found.append((node["id"], node["digest"], subroot, root, whole, digest))
                ids = pa.array([line[0] for line in found], nodes_type(batch))
                texts = [pa.array(column, pa.string()) for column in list(zip(*found))[1:]]
                yield pa.record_batch([ids, *texts], ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    def nodes_type(batch: pa.RecordBatch) -> pa.DataType:
        return batch.schema.field("nodes").type.value_type.field("id").type

    schema = f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return blocks.select("nodes", "levels", "path", "subroot", "root").mapInArrow(run, schema)


def digest_of(*values: Column) -> Column:
    """SHA-256 of values as text: each is its length in bytes, a colon and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def manifest(rows: DataFrame, source: Column, row_id: Column, leaf: Column, claimed: Column) -> DataFrame:
    """One row per row of ``rows``: ``(id, leaf, subroot, root, proof_sha256, folded_root, verified)``.

    ``leaf`` is the digest that the manifest records, ``claimed`` the one that the row has at hand now. ``subroot``
    stands for the rows of the same source, ``root`` for all. ``proof_sha256`` is the hash of all siblings on the way from
    the leaf to the root. A row is verified if its claimed digest leads to the root.

    A source's leaves are ordered by id, then digest, null ids first; sources by the bytes of their name, null first. So
    repeated ids and repeated whole rows are leaves like others. An empty table has no root and gives no rows. Texts of
    any length are hashed where they are read; only digests are moved.
    """
    tree = F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), row_id.alias("id"), leaf.alias("digest"), claimed.alias("claimed"))
    rounds = block_rounds(numbered(leaves, "tree", "id", "digest"), "id", "claimed")
    sources = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper = block_rounds(numbered(sources, "tree", "source"), "source")
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("path"))
    subroots = members_with_steps(tops_with_paths(upper, top), "root")
    above = subroots.select(F.col("node.source").alias("tree"), "path", F.col("node.digest").alias("subroot"), "root")
    found = folded(tops_with_paths(rounds, staged(above, "manifest-sources")), dict(leaves.dtypes)["id"])
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
