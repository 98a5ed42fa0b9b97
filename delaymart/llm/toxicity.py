"""Toxicity scores from a small convolutional text classifier, trained here in NumPy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters, so that inflected forms share most of it.  Filters of several widths
slide over the words of the whole text, each keeps its strongest response
anywhere in the text, and a linear layer turns these into one logit.  Every
language has its own threshold, which is moved to the score 0.5; the language
is recognized from the text's function words.

Training reads a bounded sample of labelled documents on the driver.  Scoring
is one pass over the documents with the small model in every task, and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 18
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
PREFIXES = (3, 4, 5, 6)
EPOCHS, BATCH = 8, 32
# Words and prefixes in fewer labelled texts say nothing about other texts and are not trained.
MIN_TEXTS = 4
# Labelled documents used for training, at most, per class and in length.
TOXIC_ROWS, CLEAN_ROWS, MAX_CHARS = 3000, 4500, 100_000
# Every fifth document is held out from training, by a checksum of its id.
FOLDS = 5
SCHEMA = "doc_id long, held_out boolean, score double, predicted int"

# Frequent function words by which a text's language is recognized.
FUNCTION_WORDS = {
    "en": "the of and to in is that it was for on are with as this be by from",
    "de": "der die das und den von zu mit sich des auf für ist im dem nicht ein eine",
    "fr": "le la les des du et un une est que qui dans pour par sur avec au ne",
    "es": "el los las del y en una por con para no se lo como más o al es",
}
LANGUAGES = (None, *FUNCTION_WORDS)
_LANGUAGE_OF = {w: i for i, words in enumerate(FUNCTION_WORDS.values(), 1) for w in words.split()}
_EDGE = ".,;:!?\"'()[]{}<>*|&$%#-_=+/\\«»„“”‘’…"

_COLUMNS = [(w, j) for w in WIDTHS for j in range(w)]
_PIECE = 1 << 15  # words handled at once
_MEMORY = 150_000  # distinct words a task remembers


def _features(word: str) -> list[int]:
    """Hashed rows of a word: itself, then its prefixes (or itself again where it is short)."""
    word = word.strip(_EDGE)
    if not word:
        return [0] * (1 + len(PREFIXES))
    own = 1 + crc32(word.encode()) % (BUCKETS - 1)
    return [own] + [1 + crc32(f"{word[:n]}-".encode()) % (BUCKETS - 1) if len(word) >= n else own for n in PREFIXES]


class Words(dict):
    """Numbers distinct words; 0 is the padding between texts."""

    def __init__(self):
        super().__init__()
        self.features = [[0] * (1 + len(PREFIXES))]
        self.language = [0]

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.features)
        self.features.append(_features(word))
        self.language.append(_LANGUAGE_OF.get(word, 0))
        return number

    def numbers(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def _responses(table: np.ndarray, padded: np.ndarray) -> Iterator[np.ndarray]:
    """Each width's filter responses at every word; the last words of ``padded`` are padding."""
    n = len(padded) - max(WIDTHS) + 1
    at, added = 0, table.take(padded, axis=0)
    for width in WIDTHS:
        total = added[:n, at : at + FILTERS]
        for j in range(1, width):
            total = total + added[j : j + n, at + j * FILTERS : at + (j + 1) * FILTERS]
        yield total
        at += width * FILTERS


@dataclass
class Model:
    embedding: np.ndarray
    kernel: np.ndarray  # (columns, filters, dimensions)
    bias: np.ndarray
    weight: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    @classmethod
    def fresh(cls, seed: int = 1) -> Model:
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
        embedding[0] = 0
        kernel = rng.normal(0, 0.5, (len(_COLUMNS), FILTERS, DIMENSIONS)).astype(np.float32)
        count = len(WIDTHS) * FILTERS
        weight = np.where(np.arange(count) % 2, 0.5, -0.5).astype(np.float32)
        return cls(embedding, kernel, np.full(count, 0.1, np.float32), weight, 0.0)

    def table(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each place of its window."""
        return self.embedding[features].sum(axis=1) @ self.kernel.reshape(-1, DIMENSIONS).T

    def strongest(self, table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The filters' strongest responses over a whole text, read piece by piece."""
        best = np.full(len(self.bias), -np.inf, np.float32)
        pad = np.zeros(max(WIDTHS) - 1, np.int32)
        numbers = np.concatenate([numbers if len(numbers) else pad[:1], pad])
        for start in range(0, len(numbers) - len(pad), _PIECE):
            piece = numbers[start : start + _PIECE + len(pad)]
            best = np.maximum(best, np.concatenate([r.max(axis=0) for r in _responses(table, piece)]))
        return best

    def logits(self, strongest: np.ndarray) -> np.ndarray:
        return np.maximum(strongest + self.bias, 0) @ self.weight + self.offset

    def scores(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Logits and languages of the texts."""
        strongest, languages = [], []
        words = None
        for text in texts:
            if words is None or len(words.features) > _MEMORY:
                words, done = Words(), 0
                table = np.empty((1024, len(_COLUMNS) * FILTERS), np.float32)
                language = np.empty(1024, np.int8)
            numbers = words.numbers(text)
            count = len(words.features)
            if count > len(table):
                room = 2 * count - len(table)
                table, language = np.pad(table, ((0, room), (0, 0))), np.pad(language, (0, room))
            if count > done:
                table[done:count] = self.table(np.array(words.features[done:]))
                language[done:count] = words.language[done:]
                done = count
            votes = np.bincount(language[numbers], minlength=len(LANGUAGES))
            languages.append(int(votes[1:].argmax()) + 1 if votes[1:].any() else 0)
            strongest.append(self.strongest(table, numbers))
        if not strongest:
            return np.empty(0), np.empty(0, np.int64)
        return self.logits(np.array(strongest)), np.array(languages)

    def probabilities(self, texts: Iterable[str | None]) -> np.ndarray:
        logits, languages = self.scores(texts)
        return 1 / (1 + np.exp(-np.clip(logits - self.thresholds[languages], -40, 40).astype(np.float64))) if len(logits) else logits


def train(texts: list[str | None], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 1) -> Model:
    """Fit the classifier on whole texts by stochastic gradient descent with per-row step sizes.

    Every fifth text is kept out of the descent and used to set the thresholds.
    """
    labels = np.asarray(labels, np.float32)
    rng = np.random.default_rng(seed)
    model = Model.fresh(seed)
    if len(set(labels.tolist())) < 2:
        # Nothing to tell apart: every text gets the one label seen, or 0.
        model.weight[:] = 0
        model.offset = 5.0 if len(labels) and labels[0] else -5.0
        return model
    words = Words()
    numbers = [words.numbers(t) for t in texts]
    features = np.array(words.features)
    seen, toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for own, label in zip(numbers, labels, strict=True):
        rows = np.unique(features[own])
        seen[rows] += 1
        toxic[rows] += label
    frozen = seen < MIN_TEXTS
    frozen[0] = True
    # One filter starts from how much more often than by chance a row's texts
    # are toxic, in standard deviations, so that few labelled texts suffice.
    chance = seen * labels.mean()
    model.embedding[:, 0] = np.clip((toxic - chance) / np.sqrt(chance * (1 - labels.mean()) + 1), -6, 6) / 6
    model.embedding[frozen] = 0
    model.kernel[0, 0] = np.eye(DIMENSIONS)[0]
    model.weight[0], model.offset = 2.0, -4.0
    fit = np.array([i for i in range(len(texts)) if i % 5] or range(len(texts)))
    pad = np.zeros(max(WIDTHS) - 1, np.int32)
    squares = [np.full_like(x, 1e-3) for x in (model.embedding, model.kernel, model.bias, model.weight)]
    for _ in range(epochs):
        rng.shuffle(fit)
        for start in range(0, len(fit), BATCH):
            batch = fit[start : start + BATCH]
            own = [np.concatenate([numbers[i] if len(numbers[i]) else pad[:1], pad]) for i in batch]
            distinct, flat = np.unique(np.concatenate(own), return_inverse=True)
            vectors = model.embedding[features[distinct]].sum(axis=1)
            table = vectors @ model.kernel.reshape(-1, DIMENSIONS).T
            best, places, at = [], [], 0
            for text in own:
                piece = flat[at : at + len(text)]
                responses = list(_responses(table, piece))
                top = [r.argmax(axis=0) for r in responses]
                best.append(np.concatenate([r[t, np.arange(FILTERS)] for r, t in zip(responses, top, strict=True)]))
                places.append(np.concatenate(top) + at)
                at += len(text)
            best, places = np.array(best), np.array(places)
            active = np.maximum(best + model.bias, 0)
            error = (1 / (1 + np.exp(-(active @ model.weight + model.offset))) - labels[batch]).astype(np.float32) / len(batch)
            back = error[:, None] * model.weight * (active > 0)
            d_vectors, d_kernel = np.zeros_like(vectors), np.zeros_like(model.kernel)
            for column, (width, j) in enumerate(_COLUMNS):
                own_filters = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
                used = flat[places[:, own_filters] + j]
                share = back[:, own_filters]
                d_kernel[column] = np.einsum("nf,nfd->fd", share, vectors[used])
                np.add.at(d_vectors, used, share[:, :, None] * model.kernel[column])
            touched = np.flatnonzero(np.abs(d_vectors).sum(axis=1))
            rows, back_to = np.unique(features[distinct[touched]], return_inverse=True)
            d_rows = np.zeros((len(rows), DIMENSIONS), np.float32)
            np.add.at(d_rows, back_to.reshape(len(touched), -1), d_vectors[touched][:, None, :])
            d_rows[frozen[rows]] = 0
            squares[0][rows] += d_rows**2
            model.embedding[rows] -= 0.2 * d_rows / np.sqrt(squares[0][rows])
            for value, square, gradient in zip(
                (model.kernel, model.bias, model.weight), squares[1:], (d_kernel, back.sum(axis=0), error @ active), strict=True
            ):
                square += gradient**2
                value -= 0.05 * gradient / np.sqrt(square)
            model.offset -= 0.2 * float(error.sum())
    held = [i for i in range(len(texts)) if i % 5 == 0]
    model.thresholds = calibrated(*model.scores(texts[i] for i in held), labels[held])
    return model


def calibrated(logits: np.ndarray, languages: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per language, the threshold with the best F1; few examples fall back to all languages' threshold."""

    def best(x: np.ndarray, y: np.ndarray) -> float:
        order = np.argsort(-x)
        x, y = x[order], y[order]
        f1 = 2 * np.cumsum(y) / (np.arange(1, len(y) + 1) + y.sum())
        f1[:-1][x[:-1] == x[1:]] = -1
        cut = int(f1.argmax())
        return float((x[cut] + x[cut + 1]) / 2) if cut + 1 < len(x) else float(x[cut]) - 1

    common = best(logits, labels) if labels.any() else 0.0
    out = np.full(len(LANGUAGES), common)
    for i in range(len(LANGUAGES)):
        own = languages == i
        if labels[own].sum() >= 10 and (1 - labels[own]).sum() >= 10:
            out[i] = best(logits[own], labels[own])
    return out


def _remainder(doc_id: F.Column) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on at most TOXIC_ROWS + CLEAN_ROWS labelled documents outside the held-out fifth."""
    known = labels.where(F.col("toxic").isin(0, 1) & (_remainder(F.col("doc_id")) != 0)).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")
    )
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = known.where("toxic = 1").orderBy(*order).limit(TOXIC_ROWS).union(
        known.where("toxic = 0").orderBy(*order).limit(CLEAN_ROWS)
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # At most TOXIC_ROWS + CLEAN_ROWS rows of two numbers are broadcast.
    sample = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= MAX_CHARS).join(F.broadcast(chosen), "doc_id").toArrow()
    rows = sorted(zip(*(sample[c].to_pylist() for c in ("doc_id", "toxic", "text")), strict=True), key=lambda r: (crc32(b"%d" % r[0]), r[1], r[2] or ""))
    return train([r[2] for r in rows], np.array([r[1] for r in rows]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every document's whole text: doc_id, held_out, score, predicted.

    ``held_out`` marks the fifth of the documents that training never sees.
    NULL and empty texts are scored like a text without words.  Repeated rows
    give repeated results; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.probabilities(t.as_py() for t in batch["text"])
            columns = [batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(_remainder(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
        F.col("text").cast("string").alias("text"),
    ).mapInArrow(run, SCHEMA)


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxic_score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(texts))

    return docs.where(toxic_score(F.coalesce(F.col("text"), F.lit(""))) < 0.5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score(docs, fit(docs, spark.read.parquet(f"{root}/labels.parquet")))
