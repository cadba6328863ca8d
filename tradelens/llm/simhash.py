"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint holds, per bit, the majority vote of its word shingles' 64-bit hashes.
Two fingerprints within ``max_bits`` of each other must agree closely on at least one of several
groups of bits. Correlated bits share a group, and each group gets its own threshold, chosen by
dynamic programming on the candidate pairs that the corpus would yield. Candidates are then verified
on the whole fingerprint.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.functions.components import connected_components
from tradelens.llm.texts import staged, text_bytes, utf8_blocks

BITS = 64
SEED = 42
#: Buckets up to this many distinct fingerprints are compared pairwise; larger ones by shared neighbours.
PAIRWISE_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes of all word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [tuple(words)]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], np.uint64)
    votes = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        octets = part.astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` per row of ``docs``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                fingerprint(text, shingle_words)
                for _, _, octets, offsets in utf8_blocks(batch.column(1))
                for text in text_bytes(octets, offsets)
            ]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    table = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
    return table.mapInArrow(run, "doc_id long, fingerprint long")


def bit_agreement(prints: DataFrame) -> np.ndarray:
    """64 x 64 absolute correlations between fingerprint bits, over all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            both += bits.T @ bits
        yield pa.record_batch([np.arange(BITS * BITS), both.ravel()], ["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(run, "cell long, n double")
    both, rows = np.zeros(BITS * BITS), max(1, prints.count())
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():  # 4,096 rows at any size
        both[cell] = n
    both = both.reshape(BITS, BITS) / rows
    mean = both.diagonal()
    spread = np.sqrt(mean * (1 - mean)) + 1e-9
    return np.abs((both - np.outer(mean, mean)) / np.outer(spread, spread))


def correlated_groups(agreement: np.ndarray, groups: int) -> list[list[int]]:
    """The bit positions in ``groups`` near-equal groups, each grown by its most correlated free bit."""
    free, found = set(range(len(agreement))), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        group = [min(free)]
        free.remove(group[0])
        while len(group) < size:
            best = max(sorted(free), key=lambda bit: agreement[bit, group].sum())
            group.append(best)
            free.remove(best)
        found.append(group)
    return found


def signed_mask(bits: list[int]) -> int:
    """The 64-bit mask of bit positions, as a signed number."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def masks_for(group: list[int], threshold: int) -> list[int]:
    """Masks under which two values within ``threshold`` bits on ``group`` agree at least once."""
    if threshold < 0:
        return []
    return [signed_mask([b for b in group if b not in out]) for out in combinations(group, threshold)]


def allocate(groups: list[list[int]], pairs: list[float], rows: int, max_bits: int) -> tuple[float, list[int]]:
    """Cheapest thresholds whose sum of ``threshold + 1`` is ``max_bits + 1``, and their cost.

    By the pigeonhole principle some group of a matching pair then stays within its threshold. A
    threshold costs one signature per row and mask, and the estimated candidate pairs: those that
    agree on the whole group, doubled for each bit that a mask leaves out.
    """
    best = {0: (0.0, [])}
    for group, same in zip(groups, pairs):
        step = {}
        for used, (cost, chosen) in best.items():
            for threshold in range(-1, max_bits - used + 1):
                n = len(masks_for(group, threshold)) if threshold < 3 else float("inf")
                total = cost + n * (rows + same * 2 ** max(0, threshold))
                key = used + threshold + 1
                if key not in step or total < step[key][0]:
                    step[key] = (total, [*chosen, threshold])
        best = step
    return best[max_bits + 1]


def signature_masks(prints: DataFrame, max_bits: int) -> list[int]:
    """The masks to probe, from the cheapest grouping of the 64 bits for these fingerprints."""
    agreement, rows = bit_agreement(prints), prints.count()
    plans = [correlated_groups(agreement, n) for n in range(max(1, max_bits), max_bits + 2)]
    every = [group for plan in plans for group in plan]
    keys = _masked(prints, [signed_mask(group) for group in every])
    same = keys.groupBy("mask", "key").count().groupBy("mask")
    same = dict(same.agg(F.sum(F.expr("count * (count - 1D) / 2"))).collect())  # one row per mask
    choices, at = [], 0
    for plan in plans:
        pairs = [same.get(at + i, 0.0) for i in range(len(plan))]
        choices.append((*allocate(plan, pairs, rows, max_bits), plan))
        at += len(plan)
    _, thresholds, plan = min(choices, key=lambda choice: choice[0])
    return [mask for group, threshold in zip(plan, thresholds) for mask in masks_for(group, threshold)]


def _masked(prints: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks))
    return prints.select("fingerprint", F.posexplode(keys).alias("mask", "key"))


def _flips(column: Column, radius: int) -> Column:
    """Struct array of all values within ``radius`` bits of ``column`` and their distance."""
    near = [(signed_mask(list(bits)), n) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("m"), F.lit(n).alias("n")) for m, n in near))
    return F.transform(masks, lambda x: F.struct(column.bitwiseXOR(x.m).alias("key"), x.n.alias("away")))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Every link is verified, and any two such values are linked directly or through others. In a
    bucket of many values, pairs are not enumerated: two values within ``max_bits`` have a common
    neighbour half way, and each neighbour has a bounded number of values around it.
    """
    keys = _masked(prints, signature_masks(prints, max_bits))
    sizes = keys.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = staged(keys.join(sizes, ["mask", "key"]), "buckets")
    small = buckets.where(F.col("size") <= PAIRWISE_BUCKET).groupBy("mask", "key")
    pairs = small.agg(F.collect_list("fingerprint").alias("all")).select(F.explode("all").alias("a"), "all")
    near = pairs.select("a", F.expr(f"filter(all, b -> b > a AND bit_count(a ^ b) <= {max_bits})").alias("b"))
    links = [near.select("a", F.explode("b").alias("b"))]
    dense = buckets.where(F.col("size") > PAIRWISE_BUCKET).select("fingerprint").distinct()
    around = dense.select("fingerprint", F.inline(_flips(F.col("fingerprint"), (max_bits + 1) // 2)))
    centre = F.min(F.when(F.col("away") <= max_bits // 2, F.col("fingerprint")))
    hubs = around.groupBy("key").agg(centre.alias("a"), F.collect_set("fingerprint").alias("all"))
    hubs = hubs.where("a IS NOT NULL AND size(all) > 1")
    links.append(hubs.select("a", F.explode("all").alias("b")).where("a != b").distinct())
    return reduce(DataFrame.union, links)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; the component
    id is the smallest document id reachable over links. Words are separated by ASCII white space and
    A-Z count as a-z. A null, empty or blank text has fingerprint 0. Repeated rows each get a row.
    Null ids are never a component id unless the component has no other. Other columns are ignored.
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = staged(groups, "fingerprint-groups")
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    owners = rooted.join(first, "root").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
