"""The language of a text: first its family, then the language within the family.

Languages of one family share many letter groups, so a single classifier over all
languages spends itself on telling families apart.  Here linear support vector
machines first choose the family; others, one for each pair of languages of a
family, then choose the language.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlmarker.llm.common import bound_batches, free_name, written

UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 400
FEATURES = 4096
LETTER = regex.compile(r"\p{L}")

# Families of widely used languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# Digits, punctuation and control characters say nothing of the language.
LETTERS_ONLY = bytes(byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256))


def letter_groups(text: str) -> np.ndarray:
    """Shares of groups of three bytes, hashed to FEATURES places; the vector has length 1."""
    letters = b" ".join(text.lower().encode().translate(LETTERS_ONLY).split())
    codes = np.frombuffer(b" " + letters + b" ", np.uint8).astype(np.uint32)
    codes = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    counts = np.bincount(codes, minlength=FEATURES)
    return np.sqrt(counts / max(1, len(codes))).astype(np.float32)


class Duels:
    """Linear classifiers for all pairs of some classes."""

    def __init__(self, samples: DataFrame, column: str, classes: list[str]):
        self.classes = classes
        self.pairs = list(combinations(range(len(classes)), 2))
        weights, offsets = [], []
        for first, second in self.pairs:
            rows = samples.where(F.col(column).isin(classes[first], classes[second]))
            rows = rows.select("features", (F.col(column) == classes[first]).cast("double").alias("label"))
            model = LinearSVC(maxIter=40, regParam=1e-4, standardization=False).fit(rows)
            weights.append(model.coefficients.toArray())
            offsets.append(model.intercept)
        self.weights = np.array(weights, np.float32).reshape(len(self.pairs), FEATURES)
        self.offsets = np.array(offsets, np.float32)

    def winner(self, features: np.ndarray) -> tuple[str, float]:
        """The class that wins most duels, and how clearly it won its closest one (0 to 1)."""
        margins = self.weights @ features + self.offsets
        wins = np.zeros(len(self.classes))
        closest = np.full(len(self.classes), np.inf)
        for (first, second), margin in zip(self.pairs, margins, strict=True):
            wins[first if margin >= 0 else second] += 1
            closest[first], closest[second] = min(closest[first], margin), min(closest[second], -margin)
        best = max(range(len(self.classes)), key=lambda i: (wins[i], closest[i]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * closest[best])))


class LanguageModel:
    """The fitted classifiers: one set for the families, one for each family."""

    def __init__(self, samples: DataFrame, languages: list[str]):
        members: dict[str, list[str]] = {}
        for language in languages:
            members.setdefault(FAMILY_OF.get(language, language), []).append(language)
        self.families = Duels(samples, "family", list(members))
        self.languages = {family: Duels(samples, "lang", own) for family, own in members.items()}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        features = letter_groups(text)
        family, clear = self.families.winner(features)
        language, clearer = self.languages[family].winner(features)
        return language, min(clear, clearer)


def held_out(doc_id: str = "doc_id"):
    """Documents that are never learned from: a fixed quarter, by the CRC of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from labelled documents (text and lang) outside the held-out quarter.

    About ``per_language`` documents of each language are used, chosen by a hash of
    their id; more would not change the classifiers much.
    """
    bound_batches(docs.sparkSession)
    known = docs.where(~held_out() & F.col("lang").isNotNull() & (F.trim(F.coalesce("text", F.lit(""))) != ""))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for language, count in counts.items():
        share = F.when(F.col("lang") == language, per_language / count).otherwise(share)
    features = F.pandas_udf(lambda texts: texts.map(letter_groups), "array<float>")
    samples = known.select("doc_id", "text", "lang").where(drawn < share).select("lang", features("text").alias("features"))
    samples = written(samples, "language_samples")
    found = sorted(row["lang"] for row in samples.select("lang").distinct().collect())
    family = F.col("lang")
    for language, name in FAMILY_OF.items():
        family = F.when(F.col("lang") == language, name).otherwise(family)
    samples = samples.select("lang", family.alias("family"), array_to_vector("features").alias("features"))
    return LanguageModel(samples, found)


def with_language(docs: DataFrame, model: LanguageModel, name: str = "language") -> DataFrame:
    """Add a column of that name: lang_pred and score of the text."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(shared.value.predict, texts), columns=["lang_pred", "score"])

    return docs.withColumn(name, predict("text"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every row, from its text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text if no labelled document was there to learn from.  Repeated rows and null
    ids are returned as they come; other columns of ``docs`` are ignored.
    """
    return with_language(docs.select("doc_id", "text"), model).select("doc_id", "language.*")


def keep_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language can be told, with all their columns."""
    language = free_name(docs, "language")
    return with_language(docs, model, language).where(F.col(f"{language}.lang_pred") != UNKNOWN).drop(language)
