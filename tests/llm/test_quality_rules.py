"""Counts against regular expressions, and what the trees learn; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tradelens.llm import quality_rules

DOCS = "doc_id long, text string, score string, kept string"


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often, inside, lines, repeated = Counter(runs), set(), set(), 0
    for at, run in enumerate(runs):
        if often[run] > 1:
            inside |= {at, at + 1, at + 2}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)


def test_counts_and_fixed_limits(spark):
    pick = random.Random(2)
    texts = ["".join(pick.choice(["a ", "b ", "é", "\n", "a b a\n", "\x0b", "# ", "\x1c", " "]) for _ in range(pick.randrange(90))) for _ in range(150)]
    texts += [None, "", " \n\n ", "a b c a b c", "x y\r\nx y\r\n", "w " * 49, "one two three " * 40, " ".join(map(str, range(30_000))) * 2]
    table = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], DOCS)
    untrained = quality_rules.train(table, spark.createDataFrame([], "doc_id long, quality int"), F.xxhash64("doc_id"), 50)
    for row in quality_rules.judge(table, untrained, 0.3).collect():
        counts = plain_counts(texts[row.doc_id])
        failed = counts[0] < 50 or 100 * counts[4] > 50 * counts[0]
        assert (*row[1:6], row.base_failed, row.kept) == (*counts, failed, not failed)
    assert quality_rules.judge(table.limit(0), untrained, 0.3).count() == 0


def test_repeats_are_found_among_very_many_different_words():
    words = np.concatenate([np.arange(3000), [5, 6, 7], np.arange(9, 3, -1)])
    assert quality_rules.words_in_repeats(words, 3000) == quality_rules.words_in_repeats(words, 2**20) == 6


def test_trees_learn_and_keep_their_directions(spark):
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]

    def text_of(good):
        return " ".join(pick.choice(words) + ("" if good or pick.random() < 0.5 else "###") for _ in range(80))

    rows = [(i, text_of(i % 3), "x", "y") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400)] * 2 + [(3, None), (None, 1)], "doc_id long, quality int")
    trees = quality_rules.train(docs, labels, F.xxhash64("doc_id"), 300)
    kept = {row.doc_id: row.kept for row in quality_rules.judge(docs, trees, 0.5).collect()}
    assert sum(kept[i] == (i % 3 > 0) for i in range(400, 600)) >= 195

    signs = np.array(list(quality_rules.DIRECTIONS.values()))
    source = np.random.default_rng(5)
    table = source.random((2000, len(signs)))
    noisy = (table @ np.where(signs == 0, 1, -signs) + source.normal(size=2000) > 0).astype(float)
    fitted = quality_rules.fit(table, noisy, signs, n_trees=30)
    for feature in np.flatnonzero(signs):
        low, high = table.copy(), table.copy()
        low[:, feature], high[:, feature] = source.random((2, 2000)).cumsum(axis=0)
        assert (signs[feature] * (fitted.score(high) - fitted.score(low)) >= -1e-12).all()
