"""Benchmark decontamination over a positional inverted index of the training documents.

The index is a table of segments. Each segment covers a run of documents and lists, for every word,
the sorted positions where it stands, so one index serves any benchmark. A benchmark window is found by
intersecting its words' position lists, each shifted by the word's offset, from the corpus's rarest word
on. A large benchmark is searched in blocks of items; the places found are put together per document.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tradelens.llm.texts import alnum_words, staged, text_bytes, utf8_blocks
from tradelens.session import setting

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, starts array<int>, lengths array<int>, "
    "terms array<binary>, counts array<int>, steps array<int>"
)
HITS = pa.schema(
    [("segment", pa.int64()), ("row", pa.int32()), ("item_ids", pa.list_(pa.int64())), ("near_item_ids", pa.list_(pa.int64())),
     ("runs", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]
)
HITS_SCHEMA = (
    "segment long, row int, item_ids array<long>, near_item_ids array<long>, runs array<struct<start:int,end:int>>"
)
#: Segments that a task holds at once while the index is written or read, whatever the size of its input.
SEGMENTS_HELD = 2


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def build_index(docs: DataFrame, gap: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words of ``docs``, one row per segment of about 8 MB of text.

    ``steps`` holds the positions of ``terms[0]``, then ``terms[1]`` and so on (``counts`` each), as
    differences. Documents lie ``gap`` positions apart, so that no match spans two of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first, end, octets, offsets in utf8_blocks(batch.column(1)):
                at, starts, lengths, codes, places, known = 0, [], [], [], [], _Numbers()
                for text in text_bytes(octets, offsets):
                    codes.append(known.of(alnum_words(text)))
                    places.append(np.arange(at, at + len(codes[-1]), dtype=np.int32))
                    starts.append(at)
                    lengths.append(len(codes[-1]))
                    at += lengths[-1] + gap
                code = np.concatenate(codes)
                steps = np.diff(np.concatenate(places)[np.argsort(code, kind="stable")], prepend=np.int32(0))
                counts = np.bincount(code, minlength=len(known)).astype(np.int32)
                rows = [batch.column(0)[first:end].to_pylist(), starts, lengths, list(known), counts, steps]
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
                columns = [pa.array([row], pa.list_(kind)) for row, kind in zip(rows, kinds)]
                names = ["segment", "doc_ids", "starts", "lengths", "terms", "counts", "steps"]
                yield pa.record_batch([pa.array([segment]), *columns], names)
                segment += 1

    table = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return table.mapInArrow(run, INDEX_SCHEMA)


class Windows(NamedTuple):
    """Windows of benchmark items: ``codes[start : start + size]`` are the words of one, numbered by ``vocabulary``."""

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: list[int | None]
    frequency: np.ndarray  # of each word in the corpus


def item_windows(index: DataFrame, items: list[Row], window: int) -> Windows:
    """All windows of ``window`` words of the ``(id, text)`` items; a shorter item is one window."""
    vocabulary, codes, starts, sizes, owners, at = _Numbers(), [np.zeros(0, np.int32)], [], [], [], 0
    for item, text in items:
        code = vocabulary.of(alnum_words(text.encode()))
        n = max(1, len(code) - window + 1) if len(code) else 0
        starts += range(at, at + n)
        sizes += [min(window, len(code))] * n
        owners += [item] * n
        codes.append(code)
        at += len(code)
    words = index.sparkSession.createDataFrame([(bytearray(word),) for word in vocabulary], "word binary")
    counts = index.select(F.inline(F.arrays_zip("terms", "counts"))).join(F.broadcast(words), F.col("terms") == F.col("word"))
    frequency = np.zeros(len(vocabulary), np.int64)
    for word, count in counts.groupBy("word").agg(F.sum("counts")).collect():  # one row per word of the items at most
        frequency[vocabulary[bytes(word)]] = count
    places = (np.array(numbers, np.int64) for numbers in (starts, sizes))
    return Windows(dict(vocabulary), np.concatenate(codes), *places, owners, frequency)


def _matches(lists: list[tuple[int, np.ndarray]], reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of exact places of a window, and places of its first word with all others within ``reach``.

    ``lists`` are ``(offset, positions)`` of the window's words, from the rarest on.
    """
    offset, near = lists[0]
    for _, list_ in lists[1:]:
        if not len(near):
            return near, near
        near = near[np.searchsorted(list_, near + reach, "right") > np.searchsorted(list_, near - reach)]
    starts = near - offset
    for offset, list_ in lists[1:]:
        if not len(starts):
            break
        at = np.searchsorted(list_, starts + offset)
        starts = starts[list_[np.minimum(at, len(list_) - 1)] == starts + offset]
    return starts, near


def _segment_hits(row: dict[str, np.ndarray], terms: list[bytes], windows: Windows, reach: int) -> Iterator[tuple]:
    """``(row, item ids, near item ids, runs of hit words)`` of each document of a segment with any."""
    number = np.fromiter(map(windows.vocabulary.get, terms, repeat(-1)), np.int64, len(terms))
    known = np.flatnonzero(number >= 0)
    count, slot = np.zeros((2, len(windows.vocabulary)), np.int64)
    count[number[known]], slot[number[known]] = row["counts"][known], known
    seen = count[windows.codes]
    least = np.full(len(windows.starts), np.iinfo(np.int64).max)
    for shift in range(windows.sizes.max(initial=0)):
        least = np.minimum(least, seen[windows.starts + np.minimum(shift, windows.sizes - 1)])

    places = np.cumsum(row["steps"], dtype=np.int64)
    ends = np.cumsum(row["counts"], dtype=np.int64)
    starts = row["starts"]
    edges = np.zeros(int(starts[-1] + row["lengths"][-1]) + 2, np.int32)
    exact, close = defaultdict(set), defaultdict(set)
    for at in np.flatnonzero(least > 0).tolist():
        first, size, item = windows.starts[at], windows.sizes[at], windows.items[at]
        codes = windows.codes[first : first + size]
        order = np.argsort(windows.frequency[codes], kind="stable").tolist()
        lists = [(offset, places[ends[s] - row["counts"][s] : ends[s]]) for offset in order for s in [slot[codes[offset]]]]
        found, near = _matches(lists, reach)
        np.add.at(edges, found, 1)
        np.add.at(edges, found + size, -1)
        for docs, at_ in ((exact, found), (close, near)):
            for doc in np.unique(np.searchsorted(starts, at_, "right") - 1).tolist():
                docs[doc].add(item)

    turns = np.diff(np.cumsum(edges) > 0, prepend=False).nonzero()[0].reshape(-1, 2)  # start and end of each run
    owner = np.searchsorted(starts, turns[:, 0], "right") - 1
    for doc in sorted(close):
        runs = turns[slice(*np.searchsorted(owner, [doc, doc + 1]))].tolist()
        named = exact[doc] - {None}
        yield doc, list(named), list(close[doc] - {None}), [{"start": start, "end": end} for start, end in runs]


def search_index(index: DataFrame, windows: Windows, reach: int) -> DataFrame:
    """Places of the ``windows`` in each document of ``index`` that has any, exact or within ``reach`` words."""
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                names = ["starts", "lengths", "counts", "steps"]
                row = {name: batch.column(name)[i].values.to_numpy(zero_copy_only=False) for name in names}
                found = list(_segment_hits(row, batch.column("terms")[i].values.to_pylist(), shared.value, reach))
                if found:
                    columns = [[batch.column("segment")[i].as_py()] * len(found), *zip(*found)]
                    yield pa.record_batch([pa.array(column, field.type) for column, field in zip(columns, HITS)], HITS.names)

    return index.drop("doc_ids").mapInArrow(run, HITS_SCHEMA)


def _words_in(runs: Column) -> Column:
    """Number of words inside any of the ``runs``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def step(done: Column, run: Column) -> Column:
        more = F.greatest(F.lit(0), run.end - F.greatest(done.end, run.start))
        return F.struct(F.greatest(done.end, run.end).alias("end"), (done.words + more).alias("words"))

    return F.aggregate(F.array_sort(runs), start, step, lambda done: done.words)


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    slop: int = 5,
    block_chars: int = 8_000_000,
) -> DataFrame:
    """Benchmark passages in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any place of a benchmark window),
    ``n_items`` and ``item_ids`` (items with a window in the text), ``items_sha256`` (of the ids as
    sorted strings, comma-joined), ``contaminated`` (``n_hit > 0``) and ``near_item_ids``: further
    items that have a window whose words all stand within ``window + slop`` words of its rarest one,
    in any order. A window is ``window`` consecutive words of an item; a shorter item is one window.

    The documents are indexed once. The benchmark is searched in blocks of about ``block_chars``
    characters, one pass over the index each, so workers hold one block at a time.

    Null and blank texts have no words; null item ids count as hits but are not named; repeated rows
    each get a row; a text of any length lies in one segment; other columns are ignored.
    """
    index = staged(build_index(docs, window + slop + 1, id_col, text_col), "postings", group_rows=SEGMENTS_HELD)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.where("text IS NOT NULL").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    hits = []
    for block in range(blocks):
        chosen = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()  # about block_chars
        found = search_index(index, item_windows(index, chosen, window), window + slop)
        with setting(index.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", SEGMENTS_HELD):
            hits.append(staged(found, "benchmark-hits"))

    together = lambda name: F.flatten(F.collect_list(name)).alias(name)
    found = reduce(DataFrame.union, hits).groupBy("segment", "row").agg(*map(together, ["item_ids", "near_item_ids", "runs"]))
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("row", "doc"))
    none = F.array().cast("array<long>")
    ids, near = (F.array_sort(F.array_distinct(F.coalesce(name, none))) for name in ("item_ids", "near_item_ids"))
    table = rows.join(found, ["segment", "row"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").cast("long").alias("n_words"),
        F.coalesce(_words_in(F.col("runs")), F.lit(0)).alias("n_hit"), ids.alias("item_ids"), F.array_except(near, ids).alias("near_item_ids"),
    )
    names = F.array_sort(F.col("item_ids").cast("array<string>"))
    return table.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "item_ids", "near_item_ids",
    )
