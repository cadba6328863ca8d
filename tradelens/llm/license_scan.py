"""License phrases and notices in texts, found by diagonal voting.

Rolling hashes of all word k-grams are joined to the positions of the same k-grams in license
templates. Matches of one template at a fixed distance between text and template position lie on one
diagonal. A phrase stands where all its k-grams vote for one diagonal; for a longer notice, votes on
neighbouring diagonals count together, so words may be added or left out. Each k-gram of the notice votes
once there: words that a text repeats are no proof of those that it lacks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import alnum_words, text_bytes, utf8_blocks

#: Phrases that name a license, and their labels; every place counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that grant or limit rights, and their labels; most of the words must be there.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files": "mit-notice",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met": "bsd-notice",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published "
    "by the free software foundation": "gpl-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
}
PHRASE_GRAM, NOTICE_GRAM = 2, 4
BASE = 0x9E3779B97F4A7C15
GRAM_SCHEMA = "doc_id long, row long, n_words long, place int, gram long"


class _WordHashes(dict):
    """XXH64 of each word that was asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word)
        return code


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Rolling hashes of ``size`` neighbouring word hashes."""
    n = max(0, len(codes) - size + 1)
    total = np.full(n, size, np.uint64)
    for shift in range(size):
        total = total * np.uint64(BASE) + codes[shift : shift + n]
    return total.view(np.int64)


def word_grams(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All k-grams of each text with their places, and one row with a null gram per document.

    ``row`` tells documents of equal id apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch.column(0)
            for first, end, octets, offsets in utf8_blocks(batch.column(1), 1 << 20):
                known, counts, places, grams, sizes = _WordHashes(), [], [], [], []
                for text in text_bytes(octets, offsets):
                    words = alnum_words(text)
                    codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    pairs, longer = gram_hashes(codes, PHRASE_GRAM), gram_hashes(codes, NOTICE_GRAM)
                    counts.append(len(words))
                    places += [[-1], np.arange(len(pairs)), np.arange(len(longer))]
                    grams += [[0], pairs, longer]
                    sizes.append(1 + len(pairs) + len(longer))
                place = np.concatenate(places).astype(np.int32)
                owner = np.repeat(np.arange(end - first), sizes)
                columns = [
                    ids.take(pa.array(owner + first)), owner + row, np.repeat(np.array(counts, np.int64), sizes), place,
                    pa.array(np.concatenate(grams).astype(np.int64), mask=place < 0),
                ]
                yield pa.record_batch(columns, ["doc_id", "row", "n_words", "place", "gram"])
                row += end - first

    table = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return table.mapInArrow(run, GRAM_SCHEMA)


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``(gram, template, label, exact, at, grams)`` for each k-gram of the templates."""
    rows = []
    for exact, size, texts in ((True, PHRASE_GRAM, phrases), (False, NOTICE_GRAM, notices)):
        for text, label in texts.items():
            codes = np.array([xxhash.xxh64_intdigest(word) for word in alnum_words(text.encode())], np.uint64)
            if len(codes) < size:
                raise ValueError(f"a template needs {size} words or more: {text!r}")
            grams = gram_hashes(codes, size).tolist()
            rows += [(gram, text, label, exact, at, len(grams)) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "gram long, template string, label string, exact boolean, at int, grams int")


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id",
    text_col: str = "text", slack: int = 8, least_share: float = 0.6,
) -> DataFrame:
    """License phrases and notices in every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the ``phrases``), ``first_word`` and ``last_word``
    (their smallest and largest first word, null without any), ``base_labels`` and ``labels`` (of phrases,
    and of both; distinct, sorted, comma-joined) and ``score``: 1 with a phrase, else the largest share of
    a notice's k-grams found within ``slack`` words of one diagonal, 0 without any. A notice counts from
    ``least_share`` on.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as a-z. Null texts have no words;
    repeated rows each get a row; other columns are ignored.
    """
    key = ["doc_id", "row", "n_words"]
    templates = template_grams(docs.sparkSession, phrases, notices)
    votes = word_grams(docs, id_col, text_col).join(F.broadcast(templates), "gram", "left")  # a row per template word
    votes = votes.where("place < 0 OR template IS NOT NULL").withColumn("diagonal", F.col("place") - F.col("at"))
    lines = votes.groupBy(*key, "template", "label", "exact", "grams", "diagonal").agg(
        F.count("*").alias("votes"), F.collect_set("at").alias("found")
    )
    near = Window.partitionBy(*key, "template").orderBy("diagonal").rangeBetween(-slack, slack)
    different = F.size(F.array_distinct(F.flatten(F.collect_list("found").over(near))))
    lines = lines.withColumn("share", different / F.col("grams"))
    place = F.when(F.col("exact") & (F.col("votes") == F.col("grams")), F.col("diagonal"))
    noticed = ~F.col("exact") & (F.col("share") >= least_share)
    found = lines.withColumns({"start": place, "noticed": noticed}).groupBy(*key).agg(
        F.count("start").alias("n_base"), F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"),
        F.collect_set(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base"),
        F.collect_set(F.when(F.col("noticed"), F.col("label"))).alias("more"),
        F.max(F.when(~F.col("exact"), F.col("share"))).alias("share"),
    )
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.array_union("base", "more")).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
