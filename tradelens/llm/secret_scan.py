"""Secrets in texts: known patterns, and random-looking strings told from ordinary identifiers.

Two character Markov models, one of random strings and one of ordinary identifiers, are learnt from
labelled samples. A long run of key characters is a secret if the first explains it better.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind: pattern, and the least length of its last group (or of the whole match).
PATTERNS = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
#: Runs of key characters that the models judge; the least length goes in.
CANDIDATE = r"((?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}+)"
RANDOM = "random"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
STATES = len(ALPHABET) + 1
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def identifier_samples(docs: DataFrame, text_col: str, order: Column, max_docs: int, max_pairs: int = 50) -> DataFrame:
    """``(text, random)``: names, paths and rules made of neighbouring words of up to ``max_docs`` texts, and digests.

    Up to ``max_pairs`` pairs of words come from each text, spread evenly over all of it.
    """
    text = F.col(text_col).cast("string")
    table = docs.where(text.isNotNull()).select(F.regexp_extract_all(text, F.lit(r"[A-Za-z]{3,}"), F.lit(0)).alias("words"), order.alias("at"))
    count = F.size("words") - 1
    places = F.sequence(F.lit(0), count - 1, F.ceil(count / max_pairs).cast("int"))
    pair = lambda at: F.struct(F.get("words", at).alias("word"), F.get("words", at + 1).alias("after"))
    chosen = table.where(count > 0).select(F.transform(places, pair).alias("pairs"), "at")
    pairs = chosen.orderBy("at", F.xxhash64("pairs")).limit(max_docs).select(F.inline("pairs"))
    word, after, number = F.col("word"), F.col("after"), F.pmod(F.xxhash64("word"), F.lit(1000)).cast("string")
    digest = F.sha2(F.concat_ws(" ", word, after), 256)
    samples = {
        False: [
            F.concat_ws("_", word, after, number), F.concat(word, F.initcap(after), number), F.concat_ws("-", number, word, after),
            F.concat(word, after), F.upper(F.concat_ws("_", word, after)), F.concat_ws("/", F.lit(""), word, after),
            F.lit("----"), F.lit("____"),
        ],
        True: [digest, F.upper(F.substring(digest, 1, 40)), F.regexp_replace(F.base64(F.unhex(digest)), "=", "")],
    }
    rows = [F.struct(sample.alias("text"), F.lit(random).alias("random")) for random in samples for sample in samples[random]]
    return pairs.select(F.inline(F.array(*rows)))


def _state(text: Column, at: Column) -> Column:
    return F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1)))


def _pairs(text: Column) -> Column:
    """Numbers of the character pairs of ``text``."""
    places = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - 1))
    return F.transform(places, lambda at: (_state(text, at) * STATES + _state(text, at + 1)).cast("int"))


def train(samples: DataFrame) -> Column:
    """Log-likelihood ratio of each character pair under the two models, as an array literal.

    ``samples`` has a ``text`` and whether it is ``random``. Unseen pairs count as seen half a time.
    """
    pairs = samples.where("length(text) > 1").select("random", F.explode(_pairs(F.col("text"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    seen = {row.pair: (row.r, row.o) for row in counts.collect()}  # at most one row per pair of states
    cells = [seen.get(pair, (0, 0)) for pair in range(STATES * STATES)]
    rows = [cells[first * STATES : (first + 1) * STATES] for first in range(STATES)]
    totals = [[sum(cell[side] for cell in row) + STATES / 2 for side in (0, 1)] for row in rows]
    ratios = [f"{(r + 0.5) / total[0] / ((o + 0.5) / total[1]):.6g}" for row, total in zip(rows, totals) for r, o in row]
    return F.split(F.lit(",".join(ratios)), ",").cast("array<double>")


def log_ratio(text: Column, model: Column) -> Column:
    """Mean log-likelihood ratio of ``text``: above 0 if it looks random."""
    total = F.aggregate(_pairs(text), F.lit(0.0), lambda sum_, pair: sum_ + F.log(F.get(model, pair)))
    return total / F.greatest(F.lit(1), F.length(text) - 1)


def _matches(text: Column, kind: str, rank: int, pattern: str, keep) -> Column:
    """Spans of the leftmost, non-overlapping matches whose text passes ``keep``.

    Each match is taken together with the text since the last one, so lengths add up to positions.
    """
    ahead = F.lit(rf"\G(?s:.*?)({pattern})")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, ahead, F.lit(0)).alias("run"), F.regexp_extract_all(text, ahead, F.lit(1)).alias("own")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        end = done.at + F.length(part["run"])
        span = F.struct(
            (end - F.length(part["own"])).alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind")
        )
        spans = F.when(keep(part["own"]), F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(end.alias("at"), spans.cast(SPAN).alias("spans"))

    found = F.aggregate(parts, start, step, lambda done: done.spans)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(text: Column, model: Column, least_random: int) -> dict[str, Column]:
    """Sorted spans of every kind in ``text``; those of ``random`` strings touch no other span."""
    found = {}
    for rank, (kind, (pattern, least)) in enumerate(PATTERNS.items()):
        if kind == "hex":
            pattern = pattern.replace("+)", f"{{{least},}}+)")  # a shorter run holds no long one
        long_enough = lambda own, p=pattern, n=least: F.length(F.regexp_extract(own, p, 1)) >= n
        found[kind] = _matches(text, kind, rank, pattern, long_enough)
    found[RANDOM] = _matches(text, RANDOM, len(PATTERNS), CANDIDATE % least_random, lambda own: log_ratio(own, model) > 0)
    return found


def scan(docs: DataFrame, model: Column, text_col: str = "text", least_random: int = 16) -> DataFrame:
    """``docs`` with the secrets found in each whole text.

    Adds ``secret_spans`` (all spans in order of start, then kind; code points, end exclusive) and
    ``known_spans`` (those of the fixed patterns). The models judge runs of ``least_random`` key characters
    or more: shorter ones say too little. A null text has no spans; columns of these names are
    replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kinds = secret_spans(text, model, least_random)
    table = docs.withColumns({f"_{kind}": spans for kind, spans in kinds.items()})
    table = table.withColumn("known_spans", F.array_sort(F.concat(*(f"_{kind}" for kind in PATTERNS))))
    apart = lambda s: ~F.exists("known_spans", lambda k: (k.start < s.end) & (s.start < k.end))
    table = table.withColumn(
        "secret_spans", F.array_sort(F.concat("known_spans", F.filter(f"_{RANDOM}", apart)))
    )
    return table.drop(*(f"_{kind}" for kind in kinds))


def report(scanned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per kind, a digest of the known spans and all spans as text, per scanned document."""
    count = lambda kind: F.size(F.filter("known_spans", lambda s: s.kind == kind)).cast("long")
    return scanned.select(
        F.col(id_col).alias("doc_id"), *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_joined(F.col("known_spans")), 256).alias("base_sha256"), _joined(F.col("secret_spans")).alias("spans"),
    )


def redact(scanned: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``scanned`` with each run of overlapping secret spans replaced by ``mark``."""
    text = F.col(text_col)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done.at + 1, span.start - done.at)
        more = F.when(span.start >= done.at, F.concat(done.text, gap, F.lit(mark))).otherwise(done.text)
        return F.struct(F.greatest(done.at, span.end).alias("at"), more.alias("text"))

    rest = lambda done: F.concat(done.text, F.substring(text, done.at + 1, F.length(text)))
    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, step, rest)).otherwise(text)
    return scanned.withColumn(text_col, clean).drop("secret_spans", "known_spans")
