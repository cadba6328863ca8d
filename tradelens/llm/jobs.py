"""Corpus jobs over a folder of stored tables: ``documents``, ``pages``, ``benchmark`` and others.

Each job takes ``(spark, tables_dir)``, applies one operator with production settings to the whole
table and returns its full result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import (
    centroids,
    decontaminate,
    html_extract,
    language_id,
    license_scan,
    manifest,
    nearest,
    piece_tokens,
    quality,
    quality_rules,
    secret_scan,
    simhash,
    url_filters,
)
from tradelens.sources.tables import read_table

SIMHASH = {"shingle_words": 3, "max_bits": 2}
LANGUAGE_SAMPLES = 600
QUALITY_SAMPLES = 20_000
QUALITY_THRESHOLD = 0.3
IDENTIFIER_DOCS = 200
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold number of a document, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), **SIMHASH)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in every document, by windows of ten words."""
    documents, benchmark = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return decontaminate.contamination(documents, benchmark, window=10)


def language_model(documents: DataFrame) -> language_id.LanguageModel:
    """A language model learnt from the labelled documents outside fold 1 of 3."""
    learnt = documents.where(fold_of("doc_id", 3) != 1)
    return language_id.train(learnt, "text", "lang", F.xxhash64("doc_id"), LANGUAGE_SAMPLES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out of training."""
    documents = read_table(spark, tables_dir, "documents")
    found = language_id.identify(documents, language_model(documents))
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it was held out of training."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    learnt = labels.where(fold_of("doc_id", 5) != 0)
    forest = quality.train(documents, learnt, F.xxhash64("doc_id"), QUALITY_SAMPLES)
    return quality.score(documents, forest).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def documents_to_keep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it is good enough to keep, learnt from the labels outside fold 0 of 5."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    learnt = labels.where(fold_of("doc_id", 5) != 0)
    trees = quality_rules.train(documents, learnt, F.xxhash64("doc_id"), QUALITY_SAMPLES)
    return quality_rules.judge(documents, trees, QUALITY_THRESHOLD)


def verified_documents(documents: DataFrame) -> DataFrame:
    """Manifest over ``documents``, and whether each document is still as recorded there.

    ``text`` is what the manifest records of a document, ``text_now`` the text at hand.
    """
    recorded, now = ([F.col(name) for name in ("doc_id", "source", "lang", "n_chars", text)] for text in ("text", "text_now"))
    leaf = manifest.digest_of(*recorded)
    claimed = F.when(F.col("text").eqNullSafe(F.col("text_now")), leaf).otherwise(manifest.digest_of(*now))
    found = manifest.manifest(documents, F.col("source"), F.col("doc_id"), leaf, claimed)
    return found.withColumnRenamed("id", "doc_id")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding after ten rounds, from eight centroids drawn by a hash of the id."""
    start = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")).cast("binary"), 256)
    return centroids.clusters(read_table(spark, tables_dir, "embeddings"), start, n_clusters=8, rounds=10, size=64)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest matching URL rule and verdict of every page."""
    return url_filters.judge_urls(read_table(spark, tables_dir, "pages"), url_filters.rule_table(spark, URL_RULES))


def secret_model(documents: DataFrame) -> Column:
    """Character models of random strings and of identifiers made of the documents' words."""
    samples = secret_scan.identifier_samples(documents, "text", F.xxhash64("doc_id"), IDENTIFIER_DOCS)
    return secret_scan.train(samples)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_scan.report(secret_scan.scan(documents, secret_model(documents)))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_extract.extract(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth embedding among all others."""
    return nearest.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def load_pieces(model_path: str | None = None) -> piece_tokens.Pieces:
    """A SentencePiece model, by default the 32k one in the folder that ``TOKENIZER_DIR`` names."""
    return piece_tokens.Pieces.load(model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, their number, and the text decoded from them."""
    pieces = load_pieces(model_path)
    tokens = piece_tokens.encode(read_table(spark, tables_dir, "documents"), pieces)
    return piece_tokens.decode(tokens, pieces).withColumn("n_tokens", F.size("token_ids"))
