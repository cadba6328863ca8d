"""Corpus operators against brute force on small rows; all texts and credentials are made up for the tests."""

import random
import re
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tradelens.llm import (
    decontaminate, html_extract, language_id, license_scan, nearest, piece_tokens, quality, secret_scan, simhash, url_filters,
)
from tradelens.functions.components import connected_components
from tradelens.llm.texts import smaller_batches, staged

DOCS = "doc_id long, text string, score string"


def rows_of(table, *columns):
    return sorted(tuple(row[c] for c in columns) for row in table.collect())


def test_tasks_hold_few_large_rows_at_once(spark):
    table = staged(spark.range(10).coalesce(1), "few-rows", group_rows=3)
    groups = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in map(unquote, map(str, table.inputFiles()))]
    sizes = [group.row_group(i).num_rows for group in groups for i in range(group.num_row_groups)]
    assert sum(sizes) == 10 and max(sizes) <= 3


def test_url_rules_nest_by_host_and_path(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "a.net/en/x": "block", "b.com/": "allow"}
    urls = [
        "http://a.net/en/1", "http://w.A.net/en/xy?q", "http://a.net/de", "http://net/", "http://xa.net/en/", "http://b.com",
        "http://b.com#/", None, "no scheme", "ftp://com/b.com/", "http://a.net/en/1", "", "http://./a",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("mine"))

    def longest(url):
        if not url or "://" not in url:
            return None
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
        fits = [r for r in rules for h, p in [r.split("/", 1)] if f".{host}".endswith(f".{h}") and path.startswith(f"/{p}")]
        return max(fits, key=len, default=None)

    found = url_filters.judge_urls(pages, url_filters.rule_table(spark, rules), default="keep")
    expected = [(i, longest(url), rules.get(longest(url), "keep")) for i, url in enumerate(urls)]
    got = {row.page_id: (row.page_id, row.rule, row.verdict) for row in found.collect()}
    assert [got[i] for i in range(len(urls))] == expected
    assert url_filters.judge_urls(pages.limit(0), url_filters.rule_table(spark, rules)).count() == 0


def test_page_text_without_its_frame(spark):
    page = (
        "<html><head><title>t</title></head><body><nav>Menu</nav><div class='ad'>Buy</div><article><h1>A &amp;  b</h1>"
        "<p>one<br>two <b>bold</b><p>three<script>if (a</p>b) x</script></article><div id=comments>me too</div><footer>f</footer>"
    )
    plain = [f"<body><div class=top>Slogan</div><p>text {i}</p>" for i in range(4)]
    plain[3] += "<div id=comments><article>a reply</article></div>"
    texts = [page, None, "", *plain, "<p>open <i>tag &lt;b&gt;"]
    rows = [(i, f"http://{'s' if 2 < i < 7 else i}.org/", text) for i, text in enumerate(texts)]
    found = html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = [text for _, text in rows_of(found, "page_id", "text")]
    assert got == ["A & b\none two bold\nthree", "", "", "text 0", "text 1", "text 2", "text 3", "open tag <b>"]


def test_text_of_one_page_is_not_its_hosts_template(spark):
    page = "<body><h1>Title</h1><p>one</p><div class=top>Slogan</div><blockquote>Quote</blockquote>"
    copies = [("copies", page)] * 4
    varied = [("varied", f"<body><div class=top>Slogan</div><p>text {i}</p>{'<h2>Only here</h2>' * (i == 2)}") for i in range(4)]
    rows = [(i, f"http://{host}.org/{i}", text) for i, (host, text) in enumerate(copies + varied)]
    found = html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = [text for _, text in rows_of(found, "page_id", "text")]
    assert got == ["Title\none\nSlogan\nQuote"] * 4 + ["text 0", "text 1", "text 2\nOnly here", "text 3"]


def test_template_text_inside_articles_goes(spark):
    pages = [
        f"<article><h1>Title {i}</h1><p>one {i}</p>{'<p>more</p>' * (i % 2)}<div class=teaser><p>Read on</p></div>"
        f"<p>two {i}</p><p>Thanks for reading</p></article><div class=latest>Latest {i}</div>"
        for i in range(5)
    ]
    table = spark.createDataFrame([(i, "http://a.org/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    got = [text.split("\n") for _, text in rows_of(html_extract.extract(table), "page_id", "text")]
    assert got == [[f"Title {i}", f"one {i}", *["more"] * (i % 2), f"two {i}"] for i in range(5)]


@pytest.mark.parametrize("pages", [2, 3, 30])
def test_recipes_keep_their_headings_and_odd_class_names(spark, pages):
    frames = [
        '<div class="site no-sidebar">{}</div>', '<article class="post has-header-image">{}</article>', '<div class="market-share">{}</div>',
        '<div class="sidebar"><article id="post-17">{}</article></div>',
    ]
    text = "<h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><h3>First</h3><p>Beat {0} eggs</p><div class='site-footer'>f</div>"
    rows = [
        (at * 100 + i, f"http://host{at}.org/{i}", frame.format(f"<section id=part-{i}>{text.format(i)}</section>"))
        for at, frame in enumerate(frames) for i in range(pages)
    ]
    found = html_extract.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    for page_id, got in rows_of(found, "page_id", "text"):
        i = page_id % 100
        assert got == f"Ingredients\n{i} eggs\nMethod\nFirst\nBeat {i} eggs"


def test_wrapper_does_not_grow_with_ids(spark):
    pages = [f"<div id=post-{i} class='post-{i} post'><h1>Title {i}</h1><p>text {i}</p><p>Read more</p></div>" for i in range(50)]
    wrappers = [html_extract.page_wrapper(html_extract.page_blocks(page)) for page in pages]
    whole = wrappers[0]
    for wrapper in wrappers[1:]:
        whole = html_extract.align(whole, wrapper)
    assert len(whole) == len(wrappers[0]) and len(html_extract.fixed_texts(whole)) == 1


def test_secret_spans(spark):
    key, digest = "AKIA" + "Q7" * 8, "0f" * 14
    texts = [f"é password = 'hunter22' {key} {digest}", f"{key}{key}", "token=abc", None, "", "the_long_ordinary_name_of_things_12"]
    samples = [(word * 3, False) for word in ("ordinary_", "name_of_", "things_1", "long_the_")] * 9
    samples += [(xxhash.xxh64_hexdigest(str(i)) * 2, True) for i in range(60)]
    model = secret_scan.train(spark.createDataFrame(samples, "text string, random boolean"))
    scanned = secret_scan.scan(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS), model)
    found = [spans for _, spans in rows_of(secret_scan.report(scanned), "doc_id", "spans")]
    assert found == ["assign:2:22,access:24:44,hex:45:73", "access:0:40", "", "", "", ""]
    assert rows_of(secret_scan.redact(scanned), "doc_id", "text")[0][1] == "é [secret]' [secret] [secret]"


def test_models_judge_keys_without_digits_and_leave_names(spark):
    pick = random.Random(7)
    words = "the state of art methods international business usr local share application get element by name meeting notes".split()
    docs = [(i, " ".join(pick.choice(words) for _ in range(400)), "x") for i in range(40)] + [(90, None, "x"), (91, "one", "x"), (92, "", "x")]
    model = secret_scan.train(secret_scan.identifier_samples(spark.createDataFrame(docs, DOCS), "text", F.col("doc_id"), 50))
    made_up = ["".join(pick.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ") for _ in range(n)) for n in (16, 20, 40)]
    names = ["/usr/local/share/applications", "-" * 40, "_" * 16, "INTERNATIONAL_BUSINESS", "getElementsByName", "state-of-the-art-methods"]
    table = spark.createDataFrame([(i, f"see {run} here", "x") for i, run in enumerate(made_up + names)], DOCS)
    found = [spans for _, spans in rows_of(secret_scan.report(secret_scan.scan(table, model)), "doc_id", "spans")]
    assert found == [f"random:4:{4 + len(key)}" for key in made_up] + [""] * len(names)


def test_neighbours_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    table = random_.normal(size=(400, 24)).astype(np.float32)
    table[10:40] = table[9]
    rows = [(i, row.tolist()) for i, row in enumerate(table)]
    rows += [(900, None), (950, [0.0] * 24), (1000, [float("nan")] * 24), (1050, [None] * 24), (1100, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, F.col("id") % 10 == 0, k=5)
    unit = nearest.unit(table)
    hits = 0
    for query, group in found.toPandas().groupby("query_id"):
        scores = (unit * unit[query]).sum(axis=1)
        scores[query] = -9
        best = np.lexsort((np.arange(400), -scores.round(12)))[:5]
        hits += len(set(best) & set(group.vec_id))
        assert sorted(group["rank"]) == [1, 2, 3, 4, 5]
        if 9 <= query < 40:
            assert set(group.vec_id) == set([i for i in range(9, 40) if i != query][:5])
    assert hits >= 0.9 * 5 * 40
    assert nearest.nearest_neighbours(vectors.where("vec_id >= 900 AND vec_id < 1100"), F.lit(True)).count() == 0


def test_each_query_finds_enough_neighbours_once(spark):
    random_ = np.random.default_rng(8)
    centres = random_.normal(size=(40, 16))
    table = np.repeat(centres, 60, axis=0) + random_.normal(size=(2400, 16)) / 100
    alone = -centres[:3] * 5  # far from everything, so their lists are almost empty
    rows = [(i, row.tolist()) for i, row in enumerate(np.concatenate([alone, table]).astype(np.float32))]
    vectors = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(vectors, (F.col("id") < 3) | (F.col("id") % 100 == 0), k=5).toPandas()
    ranks, ids = (found.groupby("query_id")[column].apply(list) for column in ("rank", "vec_id"))
    assert len(ranks) == 3 + 24 and all(sorted(rank) == [1, 2, 3, 4, 5] for rank in ranks)
    assert all(len(set(near)) == 5 for near in ids)


@pytest.mark.parametrize("merges", [True, False])
def test_tokens_round_trip_and_shared_words_agree(spark, merges):
    texts = ["<u>", "▁", "a", "b", "ab", "▁a", "ba", "▁ab", "bab"]
    pieces = piece_tokens.Pieces(texts, [0, -9, -8, -7.5, -2, -3, -2.2, -5, -3.1], [False] + [True] * 8, list(range(9, 265)), merges)
    pieces.texts += [f"<{i}>" for i in range(256)]
    pieces.scores += [0.0] * 256
    pieces.usable += [False] * 256
    pick = random.Random(5)
    docs = ["".join(pick.choice("ab  \né") for _ in range(pick.randrange(40))) for _ in range(60)] + [None, "", "ab" * 500, "ab ab " * 40]
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(docs)], DOCS)
    tokens = piece_tokens.encode(table, pieces)
    assert [text for _, text in sorted((r.doc_id, r.text) for r in piece_tokens.decode(tokens, pieces).collect())] == docs
    words = sorted({w for text in docs[:60] for w in piece_tokens.text_words(text) if w})
    path = piece_tokens.merge_word if merges else piece_tokens.best_path
    folded = piece_tokens.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces)
    assert dict(folded.collect()) == {w: path(w, pieces.table(), pieces.byte_ids) for w in words}
    long = "ab" * 150
    assert piece_tokens.merged_parts(long, pieces.table()) == piece_tokens.merged_parts_of_long(long, pieces.table())


def test_fingerprint_links_lose_no_pair(spark):
    pick = random.Random(1)
    centre = pick.getrandbits(63)
    near = {centre ^ (1 << pick.randrange(30)) ^ (1 << pick.randrange(30)) for _ in range(300)}
    values = sorted(near | {pick.getrandbits(63) for _ in range(200)} | {0, 3})
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert all((a ^ b).bit_count() <= 2 for a, b in links.collect())
    found = dict(connected_components(links).collect())
    assert {v: found.get(v, v) for v in values} == {v: find(v) for v in values}


def test_near_duplicates_of_odd_rows(spark):
    texts = ["a b c d", "A  b\nc d", None, "", " ", "x y", "x y"]
    found = simhash.near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    assert [c for _, c in rows_of(found, "doc_id", "component_id")] == [0, 0, 2, 2, 2, 5, 5]


def test_license_phrases_and_notices(spark):
    notice = next(text for text, label in license_scan.NOTICES.items() if label == "mit-notice")
    texts = ["The MIT License. apache license, mit license", notice.replace("free", "quite free"), None, "gnu general public", ""]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS))
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found.collect())
    assert got[0] == (0, 7, 3, 1, 5, "apache,mit", "apache,mit")
    assert got[1][2:] == (0, None, None, "", "mit-notice")
    assert [row[1:3] for row in got[2:]] == [(0, 0), (3, 0), (0, 0)]


def test_repeated_words_do_not_make_a_notice(spark):
    start = "this work is licensed under "
    texts = [start * 2, start * 40, start + "a creative commons attribution", f"{start}a creative commons attribution " * 3]
    found = license_scan.scan_licenses(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 2)], DOCS))
    labels = {row.doc_id: (row.labels, round(row.score, 2)) for row in found.collect()}
    assert labels == {i: [("", 0.33), ("", 0.33), ("cc-notice", 1.0), ("cc-notice", 1.0)][i % 4] for i in range(8)}


def test_language_families_and_pairs(spark):
    words = {"en": "the and that with have", "de": "der und nicht mit haben", "fr": "le et que avec avoir", "es": "el y los con haber"}
    pick = random.Random(2)
    text = lambda lang: " ".join(pick.choice(words[lang].split()) for _ in range(30))
    samples = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(30)], "text string, lang string")
    model = language_id.train(samples, "text", "lang", F.xxhash64("text"), 25)
    tests = [(i, text(lang), lang) for i, lang in enumerate(list(words) * 5)] + [(90, None, "und"), (91, "12 …", "und"), (92, "", "und")]
    found = language_id.identify(spark.createDataFrame(tests, DOCS), model)
    assert rows_of(found, "doc_id", "lang_pred") == [(i, lang) for i, _, lang in tests]


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    texts = ["some words", None, "12 …", "", "слово", "some words"]
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert rows_of(kept, "doc_id") == [(0,), (4,), (5,)]


@pytest.mark.parametrize("block_chars", [8_000_000, 20])
def test_contamination_matches_brute_force(spark, block_chars):
    pick = random.Random(4)
    words = lambda n: " ".join(pick.choice("ab c d é 1".split()) for _ in range(n))
    items = [(i, words(n)) for i, n in enumerate([3, 4, 5, 9, 12])] + [(7, None), (8, "…")]
    docs = [(i, words(pick.randrange(60)), "x") for i in range(40)] + [(50, None, "x"), (51, "", "x")]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), window=4,
        block_chars=block_chars,
    )
    expected = []
    for doc, text, _ in docs:
        body, hit, seen = (text or "").split(), set(), set()
        for item, phrase in items:
            terms = (phrase or "").replace("…", "").split()
            for start in range(max(1, len(terms) - 3) if terms else 0):
                part = terms[start : start + 4]
                for at in range(len(body) - len(part) + 1):
                    if body[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        seen.add(item)
        expected.append((doc, len(body), len(hit), sorted(seen)))
    assert rows_of(found, "doc_id", "n_words", "n_hit", "item_ids") == expected


def test_quality_forest_learns_a_split(spark):
    pick = random.Random(6)
    good = lambda: " ".join(pick.choice("one two three four five six".split()) for _ in range(40))
    docs = [(i, good() if i % 2 else "% $ " * 30 + good(), "x") for i in range(300)]
    table, labels = spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    forest = quality.train(table, labels, F.col("doc_id"), 150)
    odd = spark.createDataFrame([(900, None, "x"), (901, "", "x")], DOCS)
    scores = {row.doc_id: row.score for row in quality.score(table.union(odd), forest).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300))
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1


def test_search_sends_few_index_segments_at_a_time(spark, monkeypatch):
    key, rows = "spark.sql.execution.arrow.maxRecordsPerBatch", {}
    before = spark.conf.get(key)

    def watched(table, purpose, **options):
        rows[purpose] = spark.conf.get(key)
        return staged(table, purpose, **options)

    monkeypatch.setattr(decontaminate, "staged", watched)
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert decontaminate.contamination(docs, items).first()["n_hit"] == 2
    assert rows["benchmark-hits"] == str(decontaminate.SEGMENTS_HELD)
    assert rows["postings"] == spark.conf.get(key) == before


def test_batches_are_cut_into_smaller_ones():
    whole = pa.record_batch([pa.array(range(7))], ["n"])
    assert [part.column("n").to_pylist() for part in smaller_batches([whole], 3)] == [[0, 1, 2], [3, 4, 5], [6]]
