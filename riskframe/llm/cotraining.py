"""Document quality by co-training a content classifier and a metadata classifier.

The two views start from the same bounded sample of labelled documents. In each round both
score all unlabelled documents, and the ones a view is most sure of join the training rows
of the other view. Only these few leave the tasks that score. At the end each view is
calibrated on labelled documents that neither was trained on, and their evidence is added up
to score every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import repeat
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import linear

#: Lower-cases A-Z and turns other ASCII characters than letters and digits into spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
STYLE = 260
META = 1 << 12


def style(raw: bytes, words: list[bytes]) -> np.ndarray:
    """Shares of each byte, of repeated words and of repeated lines, on a scale on which they
    weigh about as much as the words of a text."""
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / max(1, len(raw))
    lines = raw.split(b"\n")
    extra = [sum(map(eq, words, words[1:])) / max(1, len(words)), 1 - len(set(lines)) / len(lines),
             1 / (1 + len(words)), 1.0]
    return 4 * np.sqrt(np.concatenate([shares, extra]))


def description(text: bytes | None) -> tuple[np.ndarray, set[bytes]]:
    """The style of a text and its distinct words."""
    words = (text or b"").translate(PLAIN).split()
    return style(text or b"", words), set(words)


@dataclass
class ContentView:
    """Style of the text, and which words of the learned vocabulary it holds."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)

    def row(self, text: bytes | None) -> linear.Row:
        return self.described(*description(text))

    def described(self, marks: np.ndarray, words: set[bytes]) -> linear.Row:
        known = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))
        known = np.sort(known[known >= 0])
        return np.concatenate([np.arange(STYLE), known]), np.concatenate([marks, np.ones(len(known))])


def metadata_row(lang: str | None, source: str | None, chars: int | None) -> linear.Row:
    """Language, source and order of magnitude of the length, each as one hashed feature."""
    marks = (f"lang {lang}", f"source {source}", f"chars {(chars or 0).bit_length()}", f"{lang} {source}")
    index = np.unique([crc32(mark.encode()) % META for mark in marks])
    return index, np.ones(len(index))


def platt(odds: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make log-odds fit held-out labels, by Newton's method."""
    x, fit = np.column_stack([odds, np.ones(len(odds))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - good) + 1e-3 * (fit - [1, 0]))
        fit = fit - np.clip(step, -2, 2)
    return max(0.0, float(fit[0])), float(fit[1])


@dataclass
class View:
    """One view's classifier and the calibration of its log-odds."""

    model: linear.Linear
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, row: linear.Row) -> float:
        bad, good = self.model.logits(row)
        return self.slope * float(good - bad) + self.shift

    @staticmethod
    def learn(rows: list[linear.Row], marks: np.ndarray, features: int, held: list[linear.Row], held_marks: np.ndarray) -> View:
        # A strict penalty leaves few words, so that one telling word outweighs a long harmless text.
        view = View(linear.fit(rows, marks, features, 2, epochs=10, l1=4))
        view.slope, view.shift = platt(np.array([view.odds(row) for row in held]), held_marks)
        return view


def chance(odds: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


@dataclass
class QualityModel:
    words: ContentView
    content: View | None = None
    metadata: View | None = None
    prior: float = 0.0  # log-odds of a good document, which both views' odds include

    def content_odds(self, text: bytes | None) -> float:
        return self.content.odds(self.words.row(text))

    def metadata_odds(self, lang: str | None, source: str | None, chars: int | None) -> float:
        return self.metadata.odds(metadata_row(lang, source, chars))

    def judge(self, text: bytes | None, lang: str | None, source: str | None, chars: int | None) -> tuple[float, float, float]:
        content, metadata = self.content_odds(text), self.metadata_odds(lang, source, chars)
        return chance(content), chance(metadata), chance(content + metadata - self.prior)

    def score(self, docs: DataFrame, keep: float = 0.5) -> DataFrame:
        """``doc_id``, the chance of a good document by content, by metadata and by both
        (``score``), and ``kept``, of each row.

        A null text counts as empty and null metadata as a value of its own. If nothing could
        be learned, scores are null and every document is kept.
        """

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, *columns = batch.columns
                rows = zip(*(column.to_pylist() for column in columns))
                found = [self.judge(*row) if self.content else (None, None, None) for row in rows]
                scores = [pa.array([row[i] for row in found], pa.float64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([ids, *scores], ["doc_id", "content_score", "metadata_score", "score"])

        kinds = "doc_id bigint, content_score double, metadata_score double, score double"
        return _columns(docs).mapInArrow(scored, kinds).withColumn("kept", F.coalesce(F.col("score") >= keep, F.lit(True)))


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), "lang", "source", F.col("n_chars").cast("bigint"))


def surest(docs: DataFrame, labelled: DataFrame, odds: Callable[..., float], columns: list[str], taught: list[int], count: int,
           sure: float) -> dict[int, int]:
    """``key`` and class of up to ``count`` documents that aren't in ``labelled`` or ``taught``,
    those whose class, by the ``odds`` of ``columns``, is most and at least ``sure``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, *values = batch.columns
            found = [odds(*row) for row in zip(*(column.to_pylist() for column in values))]
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(found, pa.float64())], ["doc_id", "key", "odds"])

    found = docs.select("doc_id", "key", *columns).mapInArrow(scored, "doc_id bigint, key bigint, odds double")
    found = found.where((F.abs("odds") >= float(np.log(sure / (1 - sure)))) & ~F.col("key").isin(taught))
    # Labelled documents go out after scoring, so that no text is shuffled; repeated rows count once.
    found = found.join(labelled, "doc_id", "left_anti").groupBy("key").agg(F.first("odds").alias("odds"))
    return {row["key"]: int(row["odds"] > 0) for row in found.orderBy(F.desc(F.abs("odds")), "key").limit(count).collect()}


def _described(docs: DataFrame) -> list[dict]:
    """``key``, metadata, ``good``, ``style`` and distinct ``words`` of a few documents, in a
    fixed order. Texts are read in the tasks and stay there."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, texts = batch.columns
            found = [description(text) for text in texts.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array([marks for marks, _ in found], pa.list_(pa.float64())), pa.array([sorted(words) for _, words in found], pa.list_(pa.binary()))],
                ["key", "lang", "source", "n_chars", "good", "style", "words"])

    kinds = "key bigint, lang string, source string, n_chars bigint, good int, style array<double>, words array<binary>"
    rows = docs.select("key", "lang", "source", "n_chars", "good", "text").mapInArrow(describe, kinds).toArrow().to_pylist()
    return sorted((row | {"words": set(row["words"])} for row in rows), key=lambda row: (row["key"], row["style"]))


def learn_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 3000, rounds: int = 3, exchanged: int = 300,
                  sure: float = 0.95) -> QualityModel:
    """Learn from a sample of about ``labelled_rows`` labelled documents and from all unlabelled ones.

    A document is good if its ``quality`` is 1 and it isn't marked ``toxic``; an id with
    several labels is good only if all of them say so. In each round a view passes on up to
    ``exchanged`` unlabelled documents, those whose class it is most and at least ``sure`` of.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = labels.where("quality is not null")
    marks = labels.groupBy("doc_id").agg(F.min(good.cast("int")).alias("good"))
    share = int(1_000_000 * labelled_rows / max(1, marks.count())) + 1
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id").cast("bigint")), F.lit(1_000_000)) < share
    docs = _columns(docs)
    # Without the text, so that the metadata view needs no text at all.
    docs = docs.withColumn("key", F.xxhash64("doc_id", "lang", "source", "n_chars"))
    sample = _described(docs.where(drawn).join(marks.where(drawn), "doc_id"))
    marked = np.array([row["good"] for row in sample])
    if not {0, 1} <= set(marked.tolist()):
        return QualityModel(ContentView())
    held = np.random.default_rng(1).random(len(sample)) < 0.25
    share = float(np.clip(marked.mean(), 0.01, 0.99))

    passed: dict[int, dict] = {}  # unlabelled documents that a view was taught, by key
    taught: dict[str, dict[int, int]] = {"content": {}, "metadata": {}}

    def learn() -> QualityModel:
        seen = Counter(word for row in [*sample, *passed.values()] for word in row["words"])
        often = sorted(word for word, n in seen.items() if n >= 5)
        words = ContentView({word: STYLE + i for i, word in enumerate(often)})

        def view(name: str, features: Callable[[dict], linear.Row], size: int) -> View:
            rows = [features(row) for row in sample]
            more = [features(passed[key]) for key in taught[name]]
            return View.learn([rows[i] for i in np.nonzero(~held)[0]] + more, np.array([*marked[~held], *taught[name].values()], int), size,
                              [rows[i] for i in np.nonzero(held)[0]], marked[held])

        return QualityModel(words, view("content", lambda row: words.described(row["style"], row["words"]), STYLE + len(often)),
                            view("metadata", lambda row: metadata_row(row["lang"], row["source"], row["n_chars"]), META),
                            float(np.log(share / (1 - share))))

    for _ in range(rounds):
        model = learn()
        by_content = surest(docs, labels, model.content_odds, ["text"], list(taught["metadata"]), exchanged, sure)
        by_metadata = surest(docs, labels, model.metadata_odds, ["lang", "source", "n_chars"], list(taught["content"]), exchanged, sure)
        taught["metadata"] |= by_content
        taught["content"] |= by_metadata
        new = [key for key in by_content | by_metadata if key not in passed]
        if new:
            rows = docs.where(F.col("key").isin(new)).dropDuplicates(["key"]).withColumn("good", F.lit(None).cast("int"))
            passed |= {row["key"]: row for row in _described(rows)}
    return learn()
