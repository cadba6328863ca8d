"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines over letter trigrams of the whole text. Families are
told apart by one machine against the rest each; within a family, one machine per pair of languages
votes, so that closely related languages are separated by what differs between just those two.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.texts import utf8_blocks

UNDETERMINED = "und"
FEATURES = 4096
#: Bytes of text scored at once; each takes about 40 bytes of memory.
SCORED_BYTES = 2 << 20

#: Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk tr uz",
    "uralic": "et fi hu",
    "indo-aryan": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

#: Byte table: letters lower-cased, bytes of non-ASCII characters kept, everything else a space.
LETTERS = np.array(
    [code if code >= 0x80 or chr(code).isalpha() else 0x20 for code in bytes(range(256)).lower()], np.uint8
)


def letter_trigrams(octets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of a block of texts, and where each text's trigrams begin and end.

    Runs of other characters count as one space. A text of fewer than three characters has none.
    """
    letters = LETTERS[octets]
    blank = letters == 0x20
    keep = np.ones(len(letters), bool)
    keep[1:] = ~(blank[1:] & blank[:-1])
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    letters = letters[keep].astype(np.int32)
    codes = (letters[:-2] * 1009 + letters[1:-1] * 31 + letters[2:]) * 40503 >> 6 & (FEATURES - 1)
    return codes, np.minimum([ends[:-1], np.maximum(ends[:-1], ends[1:] - 2)], len(codes))


def has_letter(text: bytes) -> bool:
    """Whether the text has a letter of any script."""
    return text.isalpha() or any(map(str.isalpha, text.decode()))


def linear_svm(inner: np.ndarray, signs: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """How much each row counts in the weights that minimise the mean squared hinge loss.

    ``inner`` has the rows' inner products, plus one for the bias. Accelerated gradient descent on a combination of the rows
    costs one product with them a step.
    """
    balance = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum()))
    rate = 1 / (2 * float(inner.diagonal().max()) + penalty)
    w = ahead = np.zeros(len(signs))
    for step in range(steps):
        loss = np.maximum(0, 1 - signs * (inner @ ahead.astype(np.float32)))
        moved = ahead - rate * (penalty * ahead - 2 * balance * signs * loss)
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    return w


def svm_machines(rows: np.ndarray, tasks: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Weights (a column each) and biases of one machine per task: the numbers of its rows, and their signs.

    ``rows`` are 32-bit numbers and are scaled in place, once for all machines, which also share the inner products.
    """
    mean = rows.mean(axis=0)
    rows -= mean
    scale = (np.sqrt(np.einsum("ij,ij->j", rows, rows) / len(rows)) + 1e-4) * np.sqrt(rows.shape[1], dtype=np.float32)
    rows /= scale
    inner = rows @ rows.T
    inner += 1
    weights, biases = np.zeros((rows.shape[1], len(tasks))), np.zeros(len(tasks))
    for machine, (chosen, signs) in enumerate(tasks):
        share = np.zeros(len(rows))
        share[chosen] = linear_svm(inner if len(chosen) == len(rows) else inner[np.ix_(chosen, chosen)], signs)
        weights[:, machine] = share.astype(np.float32) @ rows / scale
        biases[machine] = share.sum() - weights[:, machine] @ mean
    return weights, biases


@dataclass
class LanguageModel:
    """Families, their languages, and one column of ``weights`` per machine."""

    families: list[list[str]]
    pairs: list[tuple[int, int, int]]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each row of machine outputs."""
        n = len(self.families)
        confidence = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
        family = margins[:, :n].argmax(axis=1) if n > 1 else np.zeros(len(margins), int)
        votes = [np.zeros((len(margins), len(languages))) for languages in self.families]
        for column, (at, a, b) in enumerate(self.pairs, n if n > 1 else 0):
            won = confidence[:, column]
            votes[at][:, a] += won + (won > 0.5)
            votes[at][:, b] += 1 - won + (won <= 0.5)
        names, scores = np.empty(len(margins), object), np.ones(len(margins))
        for at, languages in enumerate(self.families):
            rows = np.flatnonzero(family == at)
            best = votes[at][rows].argmax(axis=1)
            names[rows] = np.array(languages, object)[best]
            if len(languages) > 1:
                scores[rows] = votes[at][rows, best] / (2 * (len(languages) - 1))
            if n > 1:
                scores[rows] *= confidence[rows, at]
        return names.tolist(), scores


def train(samples: DataFrame, text_col: str, lang_col: str, order: Column, per_language: int, max_texts: int = 4000) -> LanguageModel:
    """A model from up to ``per_language`` texts of each language, and fewer if there would be over ``max_texts`` in all.

    The Spark driver then holds at most ``max_texts`` rows of 32-bit shares, and their inner products.

    A language with many more texts is first thinned by a hash of ``order`` and text to about twice as many as
    wanted, so that few texts meet in the task that takes the first by ``order``. Equal rows stay or go together.
    """
    first = Window.partitionBy("lang").orderBy("position")
    chosen = samples.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), order.alias("position")
    ).where("lang IS NOT NULL AND text IS NOT NULL")
    place = F.xxhash64("position", "text") / F.lit(2.0**64) + 0.5
    wanted = F.greatest(F.lit(1), F.least(F.lit(per_language), F.floor(max_texts / F.count("*").over(Window.partitionBy()))))
    sizes = chosen.groupBy("lang").agg(F.count("*").alias("texts")).withColumn("wanted", wanted)
    # One short row per language: far less than the samples and weights that the model holds of each.
    chosen = chosen.join(F.broadcast(sizes), "lang").where(place * F.col("texts") <= 2 * F.col("wanted") + 100)
    chosen = chosen.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= F.col("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, octets, offsets in utf8_blocks(batch.column(1)):
                codes, (starts, ends) = letter_trigrams(octets, offsets)
                for start, end in zip(starts, ends):
                    shares = np.bincount(codes[start:end], minlength=FEATURES) / max(1, end - start)
                    found.append(shares.astype(np.float32).tobytes())
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["lang", "shares"])

    rows = chosen.select("lang", "text").mapInArrow(run, "lang string, shares binary").collect()
    if not rows:
        return LanguageModel([[UNDETERMINED]], [], np.zeros((FEATURES, 0)), np.zeros(0))
    langs = np.array([row.lang for row in rows])
    shares = np.frombuffer(b"".join(row.shares for row in rows), np.float32).reshape(-1, FEATURES).copy()
    del rows
    grouped: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        grouped.setdefault(FAMILY_OF.get(lang.lower()[:2], lang), []).append(lang)
    families, tasks, pairs = list(grouped.values()), [], []
    if len(families) > 1:
        tasks += [(np.arange(len(langs)), np.where(np.isin(langs, family), 1, -1)) for family in families]
    for at, family in enumerate(families):
        for a, b in combinations(range(len(family)), 2):
            chosen = np.flatnonzero(np.isin(langs, [family[a], family[b]]))
            tasks.append((chosen, np.where(langs[chosen] == family[a], 1, -1)))
            pairs.append((at, a, b))
    return LanguageModel(families, pairs, *svm_machines(shares, tasks))


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``letters`` (whether it has any) for a whole text.

    A null text, or one without a letter of any script, is ``und`` with score 0. A model that learnt from no text
    gives ``und`` for the others as well; ``letters`` tells them apart.
    """

    @F.arrow_udf("lang string, score double, letters boolean")
    def found(texts: pa.Array) -> pa.Array:
        names, scores, lettered = [], [np.zeros(0)], []
        for _, _, octets, offsets in utf8_blocks(texts, SCORED_BYTES):
            codes, (starts, ends) = letter_trigrams(octets, offsets)
            margins = np.tile(model.biases, (len(starts), 1))
            for machine in range(margins.shape[1]):
                total = np.concatenate([[0], np.cumsum(model.weights[:, machine][codes])])
                margins[:, machine] += (total[ends] - total[starts]) / np.maximum(1, ends - starts)
            langs, sure = model.predict(margins)
            letters = [True] * len(langs)
            ascii_letters = np.concatenate([[0], np.cumsum((LETTERS[octets] != 0x20) & (octets < 0x80))])[offsets]
            for row in np.flatnonzero(np.diff(ascii_letters) == 0).tolist():
                if not has_letter(octets[offsets[row] : offsets[row + 1]].tobytes()):
                    langs[row], sure[row], letters[row] = UNDETERMINED, 0.0, False
            names += langs
            lettered += letters
            scores.append(sure)
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(lettered, pa.bool_())]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "letters"])

    return found(text.cast("string"))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, as :func:`language_of` tells from the text alone.

    Other columns are ignored and repeated rows each get a row.
    """
    table = docs.select(F.col(id_col).alias("doc_id"), language_of(F.col(text_col), model).alias("found"))
    return table.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
