"""Which documents to keep: plain counts with fixed limits, then boosted trees over shares of those counts.

The trees learn from labelled documents, but may use a share of repetition, symbols or capitals only in one direction:
more of it never speaks for a text. All trees lie in flat arrays, so a batch of documents walks them together.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.texts import text_bytes, utf8_blocks

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Statistics that the trees see: -1 for those that may only speak against a text, 1 for those that may only speak for it.
DIRECTIONS = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "commonest_word": -1,
    "different_words": 1,
    "capitals": -1,
    "digits": 0,
    "marks": -1,
    "words_per_line": 0,
}
SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"#$%&'()*+/<=>?@[\\]^_`{|}~"
BINS = 48


def kinds_of_bytes(*kinds: bytes) -> np.ndarray:
    """For each byte value, whether it is in each of ``kinds``."""
    table = np.zeros((256, len(kinds)), bool)
    for column, members in enumerate(kinds):
        table[list(members), column] = True
    return table


CONTINUED = bytes(range(0x80, 0xC0))
BLANK = b" \t\n\x0b\x0c\r"
BYTE_KINDS = kinds_of_bytes(SYMBOLS, BLANK, CONTINUED, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", MARKS)


def words_in_repeats(words: np.ndarray, kinds: int) -> int:
    """How many of the numbered words lie in a run of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    pairs = words[:-1] * kinds + words[1:]
    if kinds >= 2**20:  # three such numbers would not fit 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    runs = pairs[:-1] * kinds + words[2:]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    repeated, inside = np.isin(runs, again), np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : len(runs) + shift] |= repeated
    return int(inside.sum())


def text_counts(text: bytes) -> tuple[list[int], np.ndarray]:
    """The counts named in ``COUNTS`` and the statistics named in ``DIRECTIONS`` of one text."""
    symbols, blank, continued, capitals, digits, marks = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ BYTE_KINDS).tolist()
    words, number = text.split(), defaultdict()
    number.default_factory = number.__len__
    numbered = np.fromiter((number[word] for word in words), np.int64, len(words))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    chars, repeats = len(text) - blank - continued, words_in_repeats(numbered, len(number))
    counts = [len(words), chars, symbols, len(lines) - len(set(lines)), repeats]
    n, letters = max(1, len(words)), max(1, chars)
    common = np.bincount(numbered).max() if words else 0
    return counts, np.array([
        np.log1p(len(words)), chars / n, symbols / n, repeats / n, counts[3] / max(1, len(lines)), common / n,
        np.log1p(len(number)) / np.log1p(n), capitals / letters, digits / letters, marks / letters, n / max(1, len(lines)),
    ])


@dataclass
class Trees:
    """All nodes of all trees: a row goes from ``node`` to ``left[node]``, or to the node after it if beyond the cut.

    A leaf leads to itself.
    """

    edges: np.ndarray
    depth: int
    base: float = 0.0
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add(self) -> int:
        """A new leaf."""
        self.feature.append(0)
        self.cut.append(BINS)
        self.left.append(len(self.left))
        self.value.append(0.0)
        return len(self.left) - 1

    def bins(self, rows: np.ndarray) -> np.ndarray:
        """Bin number of each statistic."""
        return np.stack([np.searchsorted(edge, column) for edge, column in zip(self.edges, rows.T)], axis=1)

    def total(self, binned: np.ndarray, roots: list[int]) -> np.ndarray:
        """Sum of the values that the trees at ``roots`` give each row of bin numbers."""
        feature, cut, left, value = (np.array(part) for part in (self.feature, self.cut, self.left, self.value))
        node, every = np.tile(roots, (len(binned), 1)), np.arange(len(binned))[:, None]
        for _ in range(self.depth):
            node = left[node] + (binned[every, feature[node]] > cut[node])
        return value[node].sum(axis=1)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total = self.total(self.bins(rows), self.roots) if self.roots and len(rows) else np.zeros(len(rows))
        return 1 / (1 + np.exp(-self.base - total))


def grow(trees: Trees, binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, signs: np.ndarray, rate: float, ridge: float) -> int:
    """Add one tree that lowers the loss with gradients ``slope`` and ``curve``, and return its root.

    A split whose sides would order their values against ``signs`` is not taken, and the values below it stay on their
    side of the middle, so the whole tree keeps each direction.
    """
    width = binned.shape[1]
    cells = binned + BINS * np.arange(width)
    root = trees.add()
    trees.roots.append(root)
    open_nodes = [(root, np.arange(len(binned)), -np.inf, np.inf, 0)]
    while open_nodes:
        node, rows, low, high, level = open_nodes.pop()

        def best_value(g, h):
            return np.clip(g / (h + ridge), low, high)

        def gain_of(g, h):
            value = best_value(g, h)
            return g * value - (h + ridge) * value**2 / 2

        all_g, all_h = slope[rows].sum(), curve[rows].sum()
        trees.value[node] = rate * float(best_value(all_g, all_h))
        if level == trees.depth:
            continue
        spots = cells[rows].ravel()
        g, h = (np.bincount(spots, np.repeat(part[rows], width), width * BINS).reshape(width, BINS).cumsum(axis=1) for part in (slope, curve))
        below, above = best_value(g, h), best_value(all_g - g, all_h - h)
        gain = gain_of(g, h) + gain_of(all_g - g, all_h - h) - gain_of(all_g, all_h)
        gain[(h < 1) | (all_h - h < 1) | (signs[:, None] * (above - below) < 0)] = 0
        feature, cut = divmod(int(gain.argmax()), BINS)
        if gain[feature, cut] <= 1e-6:
            continue
        left, right = trees.add(), trees.add()
        trees.feature[node], trees.cut[node], trees.left[node] = feature, cut, left
        beyond = binned[rows, feature] > cut
        middle = (below[feature, cut] + above[feature, cut]) / 2
        sides = {-1: ((middle, high), (low, middle)), 0: ((low, high),) * 2, 1: ((low, middle), (middle, high))}[int(signs[feature])]
        open_nodes += [(left, rows[~beyond], *sides[0], level + 1), (right, rows[beyond], *sides[1], level + 1)]
    return root


def fit(rows: np.ndarray, labels: np.ndarray, signs: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boosted trees for the chance of label 1, which never falls in a statistic of sign 1 nor rises in one of sign -1.

    Rows that all have the same label teach nothing: every score is then 0.5.
    """
    if len(set(labels.tolist())) < 2:
        return Trees(np.zeros((len(signs), BINS - 1)), depth)
    share = labels.mean()
    trees = Trees(np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T, depth, float(np.log(share / (1 - share))))
    binned, total = trees.bins(rows), np.full(len(rows), trees.base)
    for _ in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        total += trees.total(binned, [grow(trees, binned, labels - chance, chance * (1 - chance), signs, rate, ridge)])
    return trees


def table_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts and statistics of each text of an Arrow column."""
    found = [text_counts(text) for _, _, octets, offsets in utf8_blocks(column) for text in text_bytes(octets, offsets)]
    counts = np.array([counts for counts, _ in found], np.int64).reshape(-1, len(COUNTS))
    return counts, np.array([row for _, row in found]).reshape(-1, len(DIRECTIONS))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, order: Column, max_rows: int) -> DataFrame:
    """``(id, label)`` of up to ``max_rows`` rows labelled 0 or 1, the first by ``order``, a hash of the row.

    A larger table is first thinned by that hash, so that no task ranks more than about ``max_rows`` rows.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), order.alias("position"))
    place = F.col("position") / F.lit(2.0**64) + 0.5
    rows = rows.where(place * max(1, rows.count()) <= 1.2 * max_rows + 100)
    return rows.orderBy("position", "id", "label").limit(max_rows).dropDuplicates(["id"])


def train(
    docs: DataFrame, labels: DataFrame, order: Column, max_rows: int, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality",
) -> Trees:
    """Trees from up to ``max_rows`` labelled documents. Only the sample's ids are sent around, never texts."""
    chosen = F.broadcast(labelled_sample(labels, id_col, label_col, order, max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for row in table_counts(batch.column(1))[1]]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary())], ["label", "row"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = texts.join(chosen, "id").select("label", "text").mapInArrow(run, "label int, row binary").collect()
    table = np.array([np.frombuffer(row.row) for row in rows]).reshape(-1, len(DIRECTIONS))
    return fit(table, np.array([row.label for row in rows], float), np.array(list(DIRECTIONS.values())))


def judge(docs: DataFrame, trees: Trees, min_score: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, score)`` per row.

    Words are runs of anything but ASCII white space. A text fails the fixed limits with fewer than ``MIN_WORDS`` words, or
    if more than ``MAX_REPEATED_PERCENT`` of its words lie in repeated runs of three. Others are kept if the trees
    give them at least ``min_score``.

    Whole texts are read, one at a time. A null text counts as empty, so it fails. Other columns are ignored; repeated
    rows each get a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rows = table_counts(batch.column(1))
            words, repeats, scores = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")], trees.score(rows)
            failed = (words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words)
            found = [*counts.T, failed, ~failed & (scores >= min_score), scores]
            names = ["doc_id", *COUNTS, "base_failed", "kept", "score"]
            yield pa.record_batch([batch.column(0), *(pa.array(np.ascontiguousarray(column)) for column in found)], names)

    table = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    counts = ", ".join(f"{name} long" for name in COUNTS)
    return table.mapInArrow(run, f"doc_id {dict(table.dtypes)['doc_id']}, {counts}, base_failed boolean, kept boolean, score double")
