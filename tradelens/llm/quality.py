"""Text quality scores from gradient-boosted trees over statistics of the whole document.

Trees are grown on binned statistics by histogram sums and kept as flat arrays, so a batch of
documents walks all trees at once.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.quality_rules import labelled_sample
from tradelens.llm.texts import text_bytes, utf8_blocks

BINS = 64
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "blank": b" \t",
    "line": b"\n\r",
    "stop": b".,;:?!'\"()-",
    "mark": b"#$%&*+/<=>@[\\]^_`{|}~",
    "bar": b"|",
    "shout": b"!",
    "other": bytes(range(0x80, 0x100)),
}
CLASS_OF = np.zeros((256, len(BYTE_CLASSES)))
for _column, _bytes in enumerate(BYTE_CLASSES.values()):
    CLASS_OF[list(_bytes), _column] = 1
N_STATISTICS = len(BYTE_CLASSES) + 12


def statistics(text: bytes) -> np.ndarray:
    """Shares of byte classes, and lengths, variety and repetition of words and lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = counts / max(1, len(text))
    seen = shares[shares > 0]
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n, kinds = max(1, len(words)), len(set(words))
    common = Counter(words).most_common(1)[0][1] if words else 0
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return np.concatenate([
        shares @ CLASS_OF,
        [
            np.log1p(len(text)), np.log1p(len(words)), -(seen * np.log(seen)).sum(),
            sum(map(len, words)) / n, max(map(len, words), default=0),
            kinds / n, np.log1p(kinds) / np.log1p(n), common / n, repeats / n,
            len(lines), len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
        ],
    ])


@dataclass
class Forest:
    """Trees of equal depth as flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    edges: np.ndarray
    depth: int
    base: float
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Bin number of each statistic."""
        return np.stack([np.searchsorted(edge, column) for edge, column in zip(self.edges, rows.T)], axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        binned, total = self.bins(rows), np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[every, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, ridge: float = 2.0
) -> Forest:
    """Boost ``trees`` trees on the logistic loss; each split maximises the gain over histogram sums."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = np.quantile(rows, quantiles, axis=0).T if len(rows) else np.zeros((N_STATISTICS, BINS - 1))
    forest = Forest(edges, depth, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return forest
    binned, total = forest.bins(rows), np.full(len(rows), forest.base)
    width = rows.shape[1]
    cells = binned + BINS * np.arange(width)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        features, cuts = np.zeros(2**depth - 1, int), np.full(2**depth - 1, BINS)
        node = np.zeros(len(rows), int)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            spot = (cells + (node - first)[:, None] * width * BINS).ravel()
            sums = [
                np.bincount(spot, np.repeat(value, width), size * width * BINS).reshape(size, width, BINS).cumsum(axis=2)
                for value in (slope, curve)
            ]
            (g, h), (all_g, all_h) = sums, (part[:, :, -1:] for part in sums)
            gain = g**2 / (h + ridge) + (all_g - g) ** 2 / (all_h - h + ridge) - all_g**2 / (all_h + ridge)
            gain[(h < 1) | (all_h - h < 1)] = 0
            best = gain.reshape(size, -1).argmax(axis=1)
            useful = gain.reshape(size, -1).max(axis=1) > 1e-6
            features[first : first + size] = best // BINS
            cuts[first : first + size] = np.where(useful, best % BINS, BINS)
            node = 2 * node + 1 + (binned[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - len(features)
        leaves = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, curve, 2**depth) + ridge)
        total += leaves[leaf]
        forest.features.append(features)
        forest.cuts.append(cuts)
        forest.leaves.append(leaves)
    return forest


def _table_statistics(batch: pa.RecordBatch) -> np.ndarray:
    found = [
        statistics(text) for _, _, octets, offsets in utf8_blocks(batch.column(1)) for text in text_bytes(octets, offsets)
    ]
    return np.stack(found) if found else np.zeros((0, N_STATISTICS))


def train(
    docs: DataFrame, labels: DataFrame, order: Column, max_rows: int, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality",
) -> Forest:
    """A forest from up to ``max_rows`` labelled documents, the first by ``order`` of the label rows."""
    chosen = F.broadcast(labelled_sample(labels, id_col, label_col, order, max_rows))  # never the texts
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in _table_statistics(batch)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["label", "row"])

    joined = texts.join(chosen, "id").select("label", "text").mapInArrow(run, "label int, row binary")
    rows = joined.collect()  # max_rows short rows
    table = np.stack([np.frombuffer(row.row) for row in rows]) if rows else np.zeros((0, N_STATISTICS))
    return fit(table, np.array([row.label for row in rows], float))


def score(docs: DataFrame, forest: Forest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: how likely its text has quality label 1.

    Null texts are scored like empty ones. Other columns are ignored; repeated rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = forest.score(_table_statistics(batch))
            yield pa.record_batch([batch.column(0), scores], ["doc_id", "score"])

    table = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return table.mapInArrow(run, "doc_id long, score double")
