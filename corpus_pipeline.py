"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all documents that the stage before it kept. All but
the last return the columns of ``docs``. Rows are told apart by id and text, so repeated ids do no harm.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm import decontaminate, jobs, language_id, piece_tokens, secret_scan, simhash
from tradelens.llm.texts import staged
from tradelens.sources.tables import read_table

KEY = "_document_key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in a language, known or not; only null texts and those without a letter go."""
    found = language_id.language_of(F.col("text"), jobs.language_model(docs))
    return docs.withColumn(KEY, found).where(F.col(KEY)["letters"]).drop(KEY)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, id_col=KEY, **jobs.SIMHASH)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias(KEY))
    return keyed.join(chosen, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = _keyed(docs)
    found = decontaminate.contamination(keyed, read_table(spark, tables_dir, "benchmark"), id_col=KEY)
    # Written first, so that Spark knows how few they are and leaves the texts where they are.
    leaks = staged(found.where("contaminated").select(F.col("doc_id").alias(KEY)), "benchmark-leaks")
    return keyed.join(leaks, KEY, "left_anti").select(docs.columns)


def no_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` of changed texts counted anew."""
    table = docs.select(F.struct("*").alias("row"), "text")
    clean = secret_scan.redact(secret_scan.scan(table, jobs.secret_model(docs)))
    changed = ~F.col("row.text").eqNullSafe(F.col("text"))
    new = {"text": F.col("text"), "n_chars": F.when(changed, F.length("text")).otherwise(F.col("row.n_chars"))}
    kinds = dict(docs.dtypes)
    return clean.select(*(new.get(name, F.col("row")[name]).cast(kinds[name]).alias(name) for name in docs.columns))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and their number."""
    return piece_tokens.encode(docs, jobs.load_pieces()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", no_benchmark),
    ("secrets", no_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read by the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
