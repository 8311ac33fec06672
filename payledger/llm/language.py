"""Language identification in two steps: the family first, then the language.

Texts become counts of hashed byte n-grams. One-versus-one linear support
vector machines, fitted with Spark ML on a bounded sample of labelled texts,
separate the families; others separate the languages within each family, so
that close relatives are told apart by machines that see nothing else. The
machines' outputs vote at each step.

Defined cases: null texts and texts without a letter are ``und`` with score 0,
as is everything if no labelled text was given; with one language learned, it
is the answer for every other text. Rows with null in other columns are
labelled like any; rows repeated in full get the same answer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payledger.llm.scratch import small_batches, written
from payledger.llm.words import chunks, portions

#: Language families by ISO 639-1 code. A code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "celtic": ("br", "cy", "ga", "gd"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

#: Labelled texts of each language that a model is fitted on, about.
SAMPLE_PER_LANGUAGE = 1000
FEATURES = 4096
#: Texts whose features are held at once.
AT_ONCE = 64
UNKNOWN = "und"

_FOLD = np.full(256, 32, dtype=np.uint64)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def features(texts: Sequence[str | None]) -> np.ndarray:
    """A row of unit length for each text: counts of its hashed n-grams of one to four bytes."""
    encoded = [(t or "").lower().encode("utf-8", "surrogatepass") for t in texts]
    data = _FOLD[np.frombuffer(b"   ".join(encoded) + b"   ", dtype=np.uint8)]
    owner = np.repeat(np.arange(len(texts)) * FEATURES, [len(e) + 3 for e in encoded])
    counts = np.zeros(len(texts) * FEATURES)
    gram = np.zeros(len(data), dtype=np.uint64)
    for n in range(1, 5):
        gram = gram[: len(data) - n + 1] * np.uint64(257) + data[n - 1 :]
        spread = (gram * np.uint64(0x9E3779B97F4A7C15 + 2 * n)) >> np.uint64(52)
        counts += np.bincount(owner[: len(gram)] + spread.astype(np.int64), minlength=len(counts))
    table = np.sqrt(counts).reshape(len(texts), FEATURES)
    return (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)


@dataclass
class LanguageModel:
    """Separating planes between pairs of families and pairs of languages of a family."""

    languages: list[str]
    planes: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    @staticmethod
    def family(language: str) -> str:
        """The family a language belongs to."""
        return _FAMILY_OF.get(language.lower(), f"only {language}")

    def _vote(self, table: np.ndarray, names: list[str]) -> np.ndarray:
        """Mean support, from 0 to 1, of each name against the others."""
        support = np.zeros((len(table), len(names)))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            plane, offset = self.planes[a, b]
            for_b = 1 / (1 + np.exp(-np.clip(4 * (table @ plane + offset), -50, 50)))
            support[:, i] += 1 - for_b
            support[:, j] += for_b
        return support / (len(names) - 1) if len(names) > 1 else support + 1

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        table = features(texts)
        families = sorted({self.family(x) for x in self.languages})
        of_family = self._vote(table, families)
        best = of_family.argmax(axis=1)
        found, scores = np.empty(len(texts), dtype=object), np.zeros(len(texts))
        for i, family in enumerate(families):
            rows = np.flatnonzero(best == i)
            members = [x for x in self.languages if self.family(x) == family]
            votes = self._vote(table[rows], members)
            found[rows] = np.array(members, dtype=object)[votes.argmax(axis=1)]
            scores[rows] = votes.max(axis=1) * of_family[rows, i]
        blank = [not any(map(str.isalpha, t or "")) for t in texts]
        found[blank], scores[blank] = UNKNOWN, 0.0
        return found.tolist(), scores.tolist()


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` distinct texts of each language, chosen by a hash of the text, however often they are repeated."""
    distinct = F.greatest(F.approx_count_distinct(F.xxhash64("text")), F.lit(1))
    counts = labelled.groupBy("lang").agg((F.lit(float(per_language)) / distinct).alias("share"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labelled.join(F.broadcast(counts), "lang").where(draw < F.col("share"))
    return drawn.select("lang", "text").dropDuplicates()


def fit_language_model(
    documents: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn every non-null value of ``lang_col`` from the texts that carry it."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            values = batch.column(1).to_pylist()
            for a, b in chunks(values, rows=AT_ONCE):
                table = features(values[a:b])
                lists = pa.ListArray.from_arrays(np.arange(0, table.size + 1, FEATURES, dtype=np.int32), table.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], names=["lang", "features"])

    small_batches(documents.sparkSession)
    labelled = documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = written(_sample(labelled, per_language).mapInArrow(vectors, "lang string, features array<float>"), "language-sample")
    model = LanguageModel(sorted(r[0] for r in sample.select("lang").distinct().collect()))
    rows = sample.withColumn("features", array_to_vector("features"))
    groups: dict[str, list[str]] = {}
    for language in model.languages:
        groups.setdefault(model.family(language), []).append(language)

    def separate(a: str, b: str, in_a: Column, in_b: Column) -> None:
        pair = rows.where(in_a | in_b).select("features", F.when(in_b, 1.0).otherwise(0.0).alias("label"))
        fitted = LinearSVC(maxIter=20, regParam=1e-4, standardization=False).fit(pair)
        model.planes[a, b] = fitted.coefficients.toArray().astype(np.float32), float(fitted.intercept)

    for a, b in combinations(sorted(groups), 2):
        separate(a, b, F.col("lang").isin(groups[a]), F.col("lang").isin(groups[b]))
    for members in groups.values():
        for a, b in combinations(members, 2):
            separate(a, b, F.col("lang") == a, F.col("lang") == b)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents in ``row`` with ``lang_pred`` and ``score`` (0 to 1)."""
    small_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            parts = [shared.value.predict(values[a:b]) for a, b in chunks(values, rows=AT_ONCE)]
            yield pd.DataFrame({"lang_pred": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})
        # Workers live on: Arrow's idle memory goes back to the machine.
        pa.default_memory_pool().release_unused()

    # Of a deterministic function Spark makes a second call for a filter on its result, with workers of its own.
    once = predict.asNondeterministic()
    found = documents.select(F.struct("*").alias("row"), once(F.col(text_col)).alias("found"))
    return found.select("row", "found.lang_pred", "found.score")
