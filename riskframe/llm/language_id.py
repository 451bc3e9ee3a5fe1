"""Language identification by sparse logistic regression on TF-IDF character n-grams.

A bounded, balanced sample of labelled texts trains the model (follow-the-regularised-leader
with elastic-net penalties); a fifth of it is held back to calibrate the scores by a
temperature. Every whole text is then scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm import linear

FEATURES = 1 << 16
UNKNOWN = "und"


def ngrams(text: str, longest: int = 3) -> linear.Row:
    """Hashed character n-grams of the lower-cased text, and how often each occurs."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    counts, state = np.zeros(FEATURES, np.int64), np.zeros(len(points) + 1, np.uint32)
    for n in range(1, longest + 1):
        state = state[:-1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
        counts += np.bincount((state * np.uint32(0x9E3779B1)) >> np.uint32(16), minlength=FEATURES)
    index = np.nonzero(counts)[0]
    return index, counts[index]


def weighted(row: linear.Row, rarity: np.ndarray) -> linear.Row:
    """TF-IDF values of unit length."""
    index, counts = row
    values = (1 + np.log(counts)) * rarity[index]
    return index, values / max(float(np.linalg.norm(values)), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    model: linear.Linear | None

    def predict(self, text: Column) -> Column:
        """A struct of ``lang`` and ``score``. Texts that are null or hold no letters, and all
        texts if nothing could be learned, are ``und`` with score 0."""

        @F.arrow_udf("lang string, score double")
        def predicted(texts: pa.Array) -> pa.Array:
            langs, scores = [], []
            for text in texts.to_pylist():
                if self.model is None or not text or not any(map(str.isalpha, text)):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chances = self.model.chances(weighted(ngrams(text), self.rarity))
                langs.append(self.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

        return predicted.asNondeterministic()(text.cast("string"))


def _sampled(docs: DataFrame, lang_col: str, id_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, chosen by a hash of id and text."""
    wanted, draw = F.lit(False), F.pmod(F.xxhash64(F.lit("sample"), id_col, "text"), F.lit(1_000_000))
    for language, count in docs.groupBy(lang_col).count().collect():
        wanted |= (F.col(lang_col) == language) & (draw < int(1_000_000 * per_language / count) + 1)
    return docs.where(wanted)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                    per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language; rows without text or language are left out."""
    known = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    known = known.toDF("id", "text", "lang").where("text is not null and lang is not null")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [ngrams(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["place"], batch["lang"], pa.array([i for i, _ in rows], pa.list_(pa.int32())),
                                              pa.array([c for _, c in rows], pa.list_(pa.int32()))], ["place", "lang", "index", "counts"])

    # Training depends on the order of the rows, which Spark doesn't promise.
    sample = _sampled(known, "lang", "id", per_language).withColumn("place", F.xxhash64("id", "text"))
    sample = sample.mapInArrow(grams, "place bigint, lang string, index array<int>, counts array<int>").toArrow().sort_by("place")
    rows = [(index.values.to_numpy(), counts.values.to_numpy()) for index, counts in zip(sample["index"], sample["counts"])]
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.ones(FEATURES), None)
    seen = np.zeros(FEATURES)
    for index, _ in rows:
        seen[index] += 1
    rarity = np.log((1 + len(rows)) / (1 + seen)) + 1
    labels = np.array([languages.index(language) for language in sample["lang"].to_pylist()])
    rows = [weighted(row, rarity) for row in rows]
    held = np.random.default_rng(1).random(len(rows)) < 0.2
    model = linear.fit([r for r, h in zip(rows, held) if not h], labels[~held], FEATURES, len(languages))
    model.calibrate([r for r, h in zip(rows, held) if h], labels[held])
    return LanguageModel(languages, rarity, model)
