"""Suggesting a category for listings without one, from the words of their titles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import clean_text

#: Score points per unit of log-likelihood: whole numbers add up the same in any order.
POINTS = 1_000_000


def word_weights(titles: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Naive Bayes weights from ``(words, category)``: ``category, prior, per_word, weights``.

    ``prior`` counts once per title and ``per_word`` for each of its words. ``word`` adds ``weight`` for a word that the
    category has; other words add nothing. So only words and categories that occur together are stored.
    """
    pairs = titles.select("category", F.explode("words").alias("word")).groupBy("category", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = titles.groupBy("category").agg(F.count(F.lit(1)).alias("titles"), F.sum(F.size("words")).alias("words"))
    vocabulary = pairs.select("word").distinct().count()

    def points(value):
        return F.round(value * POINTS).cast("long")

    sizes = sizes.select("category", points(F.log("titles")).alias("prior"),
                         points(F.log(F.lit(smoothing) / (F.col("words") + smoothing * vocabulary))).alias("per_word"))
    return pairs.join(sizes, "category").select(
        "category", "word", points(F.log((F.col("n") + smoothing) / smoothing)).alias("weight"), "prior", "per_word")


def suggest_categories(clean: DataFrame, held_out=None) -> DataFrame:
    """``(seq, known_category, suggested_category)`` for titled listings that lack a category or are held out.

    Categories and titles count without regard to case and white space. The suggestion is the most likely category by the
    words of the title, learned from all listings with a category but those where ``held_out`` holds (by default those
    whose ``seq`` ends in 0, so that the suggestions can be checked); ties go to the first by name. A title whose
    words are all new gets the most common category. ``clean`` is read several times and should be stored.
    """
    held_out = F.col("seq") % 10 == 0 if held_out is None else held_out
    title, category = F.lower(clean_text("title")), F.nullif(F.lower(clean_text("category")), F.lit(""))
    titled = clean.select("seq", title.alias("title"), category.alias("category"), held_out.alias("held_out")).where("title <> ''")
    words = F.array_distinct(F.split("title", " "))
    weights = word_weights(titled.where("category IS NOT NULL AND NOT held_out").select("category", words.alias("words")))

    asked = titled.where("category IS NULL OR held_out")
    distinct = asked.select("title").distinct().select("title", F.size(words).alias("length"), F.explode(words).alias("word"))
    scores = distinct.join(weights, "word").groupBy("title", "category").agg(
        (F.sum("weight") + F.max("prior") + F.max(F.col("per_word") * F.col("length"))).alias("score"))
    best = Window.partitionBy("title").orderBy(F.desc("score"), "category")
    best = scores.withColumn("place", F.row_number().over(best)).where("place = 1").select("title", F.col("category").alias("suggested"))
    common = weights.groupBy("category").agg(F.max("prior").alias("prior")).orderBy(F.desc("prior"), "category").first()
    fallback = F.lit(common["category"] if common else None).cast("string")
    return asked.join(best, "title", "left").select(
        "seq", F.col("category").alias("known_category"), F.coalesce("suggested", fallback).alias("suggested_category"))
