"""SentencePiece token ids of whole texts from a relational lattice, and texts from ids.

Words that the corpus repeats are encoded once, by Spark: a word's substrings are joined to the piece table,
which gives the edges of its lattice, and a fold over the edges picks the path: the best sum of scores
(Viterbi) for a unigram model, merges in order of score for a BPE model. The encoded words are sent to every
executor, where each text is put together from them. Rare and very long words take the same path where they
stand, since moving them through the cluster would cost more than the texts themselves.
"""

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tradelens.llm.texts import smaller_batches, staged

SPACE = "▁"
#: Pieces never join text across the starts of these: a run of spaces with its word, or a line break.
WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
#: Words sent to every executor, at most, and how often one batch of texts must repeat them.
SHARED_WORDS = 100_000
REPEATS = 8
#: Longer words are never shared: a fold over their edges would take quadratic time.
LONG_WORD = 200
#: Further encoded words that a task remembers.
REMEMBERED_WORDS = 100_000
MOST_PIECES = 1_000_000
#: Texts whose ids a task holds at once.
TEXTS_HELD = 500
#: Cost of a character without a piece.
UNKNOWN = 1e12


@dataclass
class Pieces:
    """Pieces of a model: text and score by id, the ids of the 256 bytes, and whether it merges (BPE)."""

    texts: list[str]
    scores: list[float]
    usable: list[bool]
    byte_ids: list[int]
    merges: bool

    @classmethod
    def load(cls, model_path: str) -> "Pieces":
        """Read a SentencePiece model file with byte fallback and no text normalisation."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        settings = ModelProto.FromString(model.serialized_model_proto())
        return cls(texts, [model.get_score(i) for i in ids], usable, byte_ids, settings.trainer_spec.model_type == 2)

    def table(self) -> dict[str, tuple[float, int]]:
        """Score and id of each piece that text can have."""
        rows = enumerate(zip(self.texts, self.scores, self.usable))
        return {text: (score, i) for i, (text, score, usable) in rows if usable}

    def __post_init__(self) -> None:
        if len(self.texts) > MOST_PIECES:
            raise ValueError(f"a model of {len(self.texts)} pieces is too large to send to every executor")
        if any(len(WORD.findall(text)) > 1 for text, usable in zip(self.texts, self.usable) if usable):
            raise ValueError("pieces that join words or lines are not supported")


def repeated_words(texts: DataFrame, most: int = SHARED_WORDS) -> DataFrame:
    """``(word)``: up to ``most`` words of ``texts(text)``, those with the most places in batches that repeat them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(text_words(text.as_py()))
            often = [(word, n) for word, n in counts.items() if n >= REPEATS and 0 < len(word) <= LONG_WORD]
            words, places = zip(*often) if often else ((), ())
            yield pa.record_batch([pa.array(words, pa.string()), pa.array(places, pa.int64())], ["word", "n"])

    counts = texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word")


def text_words(text: str | None) -> list[str]:
    """The words of a text as the model sees it: with a leading space, and spaces written as a mark.

    Some may be empty.
    """
    if not text:
        return []
    text = f" {text}"
    if "  " in text or SPACE in text or "\0" in text:
        return WORD.findall(text.replace(" ", SPACE))
    return text.replace(" ", f"\0{SPACE}").replace("\n", "\0\n\0").split("\0")  # the same, but faster


def lattice(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``(word, edges)``: for each distinct word the pieces in it, and byte ids for characters without a piece."""
    rows = [(text, float(score), i) for text, (score, i) in pieces.table().items()]
    table = F.broadcast(words.sparkSession.createDataFrame(rows, "piece string, score double, id int"))
    longest = max(len(text) for text, _, _ in rows)
    ahead = F.expr(f"transform(sequence(0, length(word) - 1), s -> substring(word, s + 1, {longest}))")
    split = words.select("word", F.posexplode(ahead).alias("start", "ahead"))
    split = split.select("word", "start", "ahead", F.explode(F.expr("sequence(1, length(ahead))")).alias("size"))
    split = split.select("word", "start", (F.col("start") + F.col("size")).alias("end"), F.expr("left(ahead, size)").alias("piece"))
    split = split.join(table, "piece", "left")
    octets = F.regexp_extract_all(F.hex(F.encode("piece", "utf-8")), F.lit("(..)"), F.lit(1))
    byte_ids = F.array(*map(F.lit, pieces.byte_ids))
    spelt = F.transform(octets, lambda octet: F.get(byte_ids, F.conv(octet, 16, 10).cast("int")))
    ids = F.when(F.col("id").isNotNull(), F.array("id")).when(F.col("end") == F.col("start") + 1, spelt)
    edge = F.struct((-F.coalesce("score", F.lit(-UNKNOWN))).alias("cost"), "start", "end", ids.alias("ids"))
    return split.where("id IS NOT NULL OR end = start + 1").groupBy("word").agg(F.collect_list(edge).alias("edges"))


#: Word boundaries left after applying the merges, cheapest and leftmost first. A merge needs two neighbours,
#: so its end is the second boundary after its start.
MERGED = """aggregate(array_sort(filter(edges, e -> e.end > e.start + 1)), sequence(0, length(word)), (cuts, e) ->
    if(array_contains(cuts, e.start) AND get(cuts, int(array_position(cuts, e.start)) + 1) = e.end,
       array_remove(cuts, get(cuts, int(array_position(cuts, e.start)))), cuts))"""
#: Cheapest path to each position: its cost, where its last edge starts.
CHEAPEST = """aggregate(sequence(1, length(word)), array(struct(0D AS cost, 0 AS start)), (best, at) ->
    concat(best, array(array_min(transform(filter(edges, e -> e.end = at),
        e -> struct(best[e.start].cost + e.cost AS cost, e.start AS start))))))"""
WALKED = """aggregate(sequence(1, length(word)), array(length(word)), (cuts, i) ->
    if(cuts[0] = 0, cuts, concat(array(best[cuts[0]].start), cuts)))"""


def merge_word(word: str, pieces: dict[str, tuple[float, int]], byte_ids: list[int]) -> list[int]:
    """Ids of a word by repeated merges of the best-scored, leftmost pair of neighbours."""
    parts = merged_parts(word, pieces) if len(word) <= LONG_WORD else merged_parts_of_long(word, pieces)
    ids = []
    for text in parts:
        ids += [pieces[text][1]] if text in pieces else [byte_ids[octet] for octet in text.encode()]
    return ids


def merged_parts(word: str, pieces: dict[str, tuple[float, int]]) -> list[str]:
    """The merged parts of a word, by a search through all neighbours for each merge."""
    parts, none = list(word), (float("-inf"), 0)
    scores = [pieces.get(pair, none)[0] for pair in map("".join, pairwise(parts))]
    while scores and (best := max(scores)) > none[0]:
        at = scores.index(best)
        parts[at] = joined = parts[at] + parts.pop(at + 1)
        del scores[at]
        if at < len(scores):
            scores[at] = pieces.get(joined + parts[at + 1], none)[0]
        if at:
            scores[at - 1] = pieces.get(parts[at - 1] + joined, none)[0]
    return parts


def merged_parts_of_long(word: str, pieces: dict[str, tuple[float, int]]) -> list[str]:
    """The same for long words: a heap holds the possible merges, so the time grows little faster than the word."""
    after = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    alive = [True] * len(word)
    queue: list[tuple[float, int, int, int]] = []

    def offer(left: int) -> None:
        middle = after[left] if left >= 0 else len(word)
        if middle < len(word) and (found := pieces.get(word[left : after[middle]])):
            heapq.heappush(queue, (-found[0], left, middle, after[middle]))

    for start in range(len(word)):
        offer(start)
    while queue:
        _, left, middle, end = heapq.heappop(queue)
        if alive[left] and alive[middle] and after[left] == middle and after[middle] == end:
            alive[middle], after[left] = False, end
            if end < len(word):
                before[end] = left
            offer(before[left])
            offer(left)
    return [word[start : after[start]] for start, here in enumerate(alive) if here]


def best_path(word: str, pieces: dict[str, tuple[float, int]], byte_ids: list[int]) -> list[int]:
    """Ids of a word along the path with the best sum of scores; characters without a piece become bytes."""
    longest = max(map(len, pieces))
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        starts = range(max(0, end - longest), end)
        costs = ((best[at][0] - pieces[word[at:end]][0], at) for at in starts if word[at:end] in pieces)
        best.append(min(costs, default=(best[end - 1][0] + UNKNOWN, end - 1)))
    ids: list[list[int]] = []
    end = len(word)
    while end:
        start = best[end][1]
        text = word[start:end]
        ids.append([pieces[text][1]] if text in pieces else [byte_ids[octet] for octet in text.encode()])
        end = start
    return [i for part in reversed(ids) for i in part]


class WordIds(dict):
    """Ids of words as packed 32-bit numbers; words that are not shared are encoded when they are met."""

    def __init__(self, shared: dict[str, bytes], pieces: Pieces) -> None:
        super().__init__(shared)
        self.shared, self.pieces, self.table = shared, pieces, pieces.table()

    def __missing__(self, word: str) -> bytes:
        if len(self) > len(self.shared) + REMEMBERED_WORDS:
            self.clear()
            self.update(self.shared)
        path = merge_word if self.pieces.merges else best_path
        self[word] = ids = np.array(path(word, self.table, self.pieces.byte_ids), np.int32).tobytes()
        return ids


def encode_words(words: DataFrame, pieces: Pieces) -> DataFrame:
    """``(word, ids)`` for distinct ``words``, by a fold over each word's lattice."""
    paths = lattice(words, pieces)
    if pieces.merges:
        paths = paths.withColumn("cuts", F.expr(MERGED))
    else:
        paths = paths.withColumn("best", F.expr(CHEAPEST)).withColumn("cuts", F.expr(WALKED))
    ids = F.expr(
        """flatten(transform(slice(cuts, 1, size(cuts) - 1), (s, i) ->
            filter(edges, e -> e.start = s AND e.end = cuts[i + 1])[0].ids))"""
    )
    return paths.select("word", ids.alias("ids"))


def encode(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, token_ids)`` for every row of ``docs``, over the whole text.

    A null text has null ids, an empty one none. Repeated rows each get a row; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # A word is small but brings many edges, so its partitions are not to be merged by their size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = staged(repeated_words(texts.select("text")), "words").repartition(tasks, "word")
    known = encode_words(words, pieces).collect()  # SHARED_WORDS rows at most
    shared = {row.word: np.array(row.ids, np.int32).tobytes() for row in known}
    sent = docs.sparkSession.sparkContext.broadcast((shared, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(*sent.value)
        for batch in smaller_batches(batches, TEXTS_HELD):
            found = [b"".join(map(ids.__getitem__, text_words(text.as_py()))) for text in batch.column("text")]
            offsets = np.cumsum([0, *map(len, found)]) // 4
            values = np.frombuffer(b"".join(found), np.int32)
            tokens = pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32)), pa.array(values), mask=batch.column("text").is_null()
            )
            yield pa.record_batch([batch.column("doc_id"), tokens], ["doc_id", "token_ids"])

    return texts.mapInArrow(run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, pieces: Pieces, tokens_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``tokens`` with the text of each row's ids as ``text_col``; null ids give a null text.

    Ids of control pieces have no text. Bytes that are no valid UTF-8 become replacement characters.
    """
    spelt = [text.replace(SPACE, " ").encode() if ok else b"" for text, ok in zip(pieces.texts, pieces.usable)]
    for value, at in enumerate(pieces.byte_ids):
        spelt[at] = bytes([value])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column(tokens_col):
                octets = None if not ids.is_valid else b"".join(map(spelt.__getitem__, ids.values.to_numpy().tolist()))
                texts.append(None if octets is None else octets.removeprefix(b" ").decode(errors="replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    tokens = tokens.drop(text_col)
    return tokens.mapInArrow(run, StructType([*tokens.schema, StructField(text_col, StringType())]))
