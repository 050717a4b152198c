"""Toxicity of whole texts by a small convolutional classifier.

Every word is a sum of hashed embeddings: of the word itself and of its first
letters, so that inflected forms share what was learned. Filters of one, two and
three words slide over the text, each keeps its highest response, and a logistic
layer weighs them. The network is trained in NumPy on labelled documents;
because only the word at a filter's maximum gets a gradient, training on whole
texts stays cheap.

Texts of different languages reach different responses. The language is guessed
from a text's own function words, and the threshold of each language is set on
the labelled documents and folded into the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm.quality_ranking import held_out, labelled_rows
from liveviews.llm.tables import read
from liveviews.llm.words import LETTERS_ONLY, Words, small_batches, span_hashes, split_words, text_chunks

#: A score at or above this marks a document as toxic.
TOXIC_FROM = 0.3
BUCKETS = 1 << 17
PREFIXES = (4, 6)  # bytes
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 8

#: Frequent function words that tell the languages apart.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was this",
    "de": "der die und das ist nicht ein den mit von",
    "fr": "le les des une et est dans pour qui du",
    "es": "el los las una y con por se del para",
}


def language_of(words: Words, names: np.ndarray) -> np.ndarray:
    """Index into :data:`FUNCTION_WORDS` of each text's likeliest language, or
    one past the last if it has none of the words."""
    owner, texts = words.owners(), len(words.first) - 1
    hits = []
    for listed in FUNCTION_WORDS.values():
        data = np.frombuffer(listed.encode(), dtype=np.uint8)
        known = split_words(data, np.array([0, len(data)])).hashes()
        hits.append(np.bincount(owner, weights=np.isin(names, known), minlength=texts))
    hits = np.stack(hits, axis=1)
    return np.where(hits.max(axis=1) > 0, hits.argmax(axis=1), len(FUNCTION_WORDS))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each word (its own and its prefixes'), where each
    text's words begin, and the texts' languages. Texts are lower-case."""
    words = split_words(data, offsets, LETTERS_ONLY)
    names = words.hashes()
    kinds = [names]
    for size in PREFIXES:
        kinds.append(span_hashes(data, words.start, np.minimum(words.end, words.start + size)) + np.uint64(size))
    rows = np.stack([k >> np.uint64(64 - 17) for k in kinds], axis=1).astype(np.int32)
    return rows, words.first, language_of(words, names)


@dataclass
class Network:
    """Weights of the classifier; ``cuts`` has the threshold logit per language."""

    embedding: np.ndarray
    filters: np.ndarray  # one slice per width and place in it: DIMENSIONS x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    intercept: float
    cuts: np.ndarray

    def responses(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter in each text and the word where its
        window starts. Windows at a text's end may be cut short; a text without
        words responds with zeros."""
        vectors = self.embedding[rows].sum(axis=1)
        filled = np.flatnonzero(np.diff(first))
        last = np.repeat(first[1:], np.diff(first))
        texts = len(first) - 1
        best = np.zeros((texts, len(WIDTHS) * FILTERS), dtype=np.float32)
        where = np.zeros((texts, len(WIDTHS) * FILTERS), dtype=np.int64)
        at = np.arange(len(rows))
        place = 0
        for k, width in enumerate(WIDTHS):
            total = np.repeat(self.bias[None, k * FILTERS : (k + 1) * FILTERS], len(rows), axis=0)
            for step in range(width):
                part = vectors[step:] @ self.filters[place]
                part[at[step:] >= last[: len(rows) - step]] = 0
                total[: len(rows) - step] += part
                place += 1
            span = slice(k * FILTERS, (k + 1) * FILTERS)
            if len(filled):
                top = np.maximum.reduceat(total, first[filled], axis=0)
                best[filled, span] = top
                if self.wants_places:
                    hit = total == np.repeat(top, np.diff(first)[filled], axis=0)
                    row, column = np.nonzero(hit)
                    owner = np.repeat(np.arange(texts), np.diff(first))[row]
                    where[owner[::-1], k * FILTERS + column[::-1]] = row[::-1]
        return best, where

    wants_places = False

    def logits(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        best, _ = self.responses(rows, first)
        return np.maximum(best, 0) @ self.weights + self.intercept

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """0 to 1, :data:`TOXIC_FROM` at the threshold of the text's language."""
        rows, first, language = hashed_words(data, offsets)
        beyond = self.logits(rows, first) - self.cuts[language]
        return 1 / (1 + np.exp(-np.clip(beyond + np.log(TOXIC_FROM / (1 - TOXIC_FROM)), -30, 30)))


def _first_embedding(texts: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first component is how much likelier a toxic
    document has the bucket than another, which gives the filters a start."""
    counts = np.zeros((2, BUCKETS))
    for rows, label in zip(texts, toxic):
        counts[int(label), np.unique(rows)] += 1
    share = (counts + 0.5) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 1)
    sure = counts.sum(axis=0) / (counts.sum(axis=0) + 3)
    embedding = rng.normal(scale=0.05, size=(BUCKETS, DIMENSIONS))
    embedding[:, 0] += sure * np.clip(np.log(share[1] / share[0]), -2, 4) / 4
    return embedding.astype(np.float32)


def _best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """Threshold with the fewest errors, midway between its neighbours."""
    order = np.argsort(logits)
    errors = np.cumsum(np.where(toxic[order], 1, -1))
    best = int(np.argmin(np.concatenate([[0], errors])))
    around = logits[order[max(best - 1, 0) : best + 1]]
    return float(around.mean())


def train(texts: list[np.ndarray], toxic: np.ndarray, language: np.ndarray, epochs: int = 12, rate: float = 0.02) -> Network:
    """Adam on the logistic loss over whole documents. With fewer than two kinds
    of labels there is nothing to tell apart, and no text is toxic."""
    rng = np.random.default_rng(11)
    slices = sum(WIDTHS)
    network = Network(
        _first_embedding(texts, toxic, rng),
        rng.normal(scale=0.3, size=(slices, DIMENSIONS, FILTERS)).astype(np.float32),
        np.zeros(len(WIDTHS) * FILTERS, dtype=np.float32),
        np.full(len(WIDTHS) * FILTERS, 0.3, dtype=np.float32),
        -1.0,
        np.full(len(FUNCTION_WORDS) + 1, 1e3 if not toxic.any() else 0.0),
    )
    if toxic.all() or not toxic.any():
        return network
    network.filters[:, 0] = np.abs(network.filters[:, 0]) + 0.5
    network.wants_places = True
    dense = {"filters": network.filters, "bias": network.bias, "weights": network.weights}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in (dense | {"embedding": network.embedding}).items()}
    heavier = float((~toxic).sum() / toxic.sum()) ** 0.5
    step = 0

    def adam(name: str, value: np.ndarray, slope: np.ndarray, rows=slice(None)) -> None:
        m, v = moments[name]
        m[rows] = 0.9 * m[rows] + 0.1 * slope
        v[rows] = 0.99 * v[rows] + 0.01 * slope**2
        value[rows] -= rate * (m[rows] / (1 - 0.9**step)) / (np.sqrt(v[rows] / (1 - 0.99**step)) + 1e-6)

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for some in np.array_split(order, max(1, len(order) // 64)):
            step += 1
            rows = np.concatenate([texts[i] for i in some])
            first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in some])])
            best, where = network.responses(rows, first)
            active = np.maximum(best, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ network.weights + network.intercept, -30, 30)))
            error = (p - toxic[some]) * np.where(toxic[some], heavier, 1) / len(some)
            back = error[:, None] * network.weights * (best > 0)
            slope_filters = np.zeros_like(network.filters)
            touched, slopes = [], []
            place = 0
            for k, width in enumerate(WIDTHS):
                span = slice(k * FILTERS, (k + 1) * FILTERS)
                text, column = np.nonzero(back[:, span])
                start, amount = where[:, span][text, column], back[:, span][text, column]
                for offset in range(width):
                    inside = start + offset < first[text + 1]
                    word, f, g = start[inside] + offset, column[inside], amount[inside]
                    vectors = network.embedding[rows[word]].sum(axis=1)
                    np.add.at(slope_filters[place].T, f, g[:, None] * vectors)
                    touched.append(rows[word])
                    slopes.append(g[:, None] * network.filters[place].T[f])
                    place += 1
            if touched:
                buckets, at = np.unique(np.concatenate(touched), return_inverse=True)
                slope = np.zeros((len(buckets), DIMENSIONS), dtype=np.float32)
                np.add.at(slope, at.reshape(-1), np.repeat(np.concatenate(slopes), 1 + len(PREFIXES), axis=0))
                adam("embedding", network.embedding, slope, buckets)
            adam("filters", network.filters, slope_filters)
            adam("bias", network.bias, back.sum(axis=0))
            adam("weights", network.weights, active.T @ error + 1e-4 * network.weights)
            network.intercept -= rate * float(error.sum())
    network.wants_places = False
    logits = np.array([network.logits(rows, np.array([0, len(rows)]))[0] for rows in texts])
    common = _best_cut(logits, toxic)
    for k in range(len(network.cuts)):
        own = language == k
        enough = toxic[own].sum() >= 20 and (~toxic[own]).sum() >= 20
        network.cuts[k] = _best_cut(logits[own], toxic[own]) if enough else common
    return network


def scored(documents: DataFrame, labels: DataFrame, most_labelled: int = 6_000) -> DataFrame:
    """``documents(doc_id, text)`` to ``(doc_id, held_out, score, predicted)``.

    Labels are learned from at most ``most_labelled`` documents outside the
    held-out quarter, always on their whole texts. One row per input row; null
    and empty texts are scored as texts without words; a row without doc_id is
    scored and not held out. Other columns are ignored."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").cast("binary").alias("text")
    )

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                rows, first, language = hashed_words(data, offsets)
                bounds = pa.array((first * rows.shape[1]).astype(np.int32))
                columns = [batch.column("label").slice(row, stop - row), pa.array(language.astype(np.int32))]
                columns.append(pa.ListArray.from_arrays(bounds, pa.array(rows.ravel())))
                yield pa.RecordBatch.from_arrays(columns, names=["label", "language", "rows"])

    sample = labelled_rows(texts, labels, "toxic", ~held_out(4, 2), most_labelled)
    table = sample.select("label", "text").mapInArrow(hashed, "label int, language int, rows array<int>").toArrow()
    rows = [r.values.to_numpy().reshape(-1, 1 + len(PREFIXES)) for r in table["rows"]]
    network = train(rows, table["label"].to_numpy() == 1, table["language"].to_numpy())
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                ids = batch.column("doc_id").slice(row, stop - row)
                scores = pa.array(shared.value.scores(data, offsets).astype(np.float64))
                yield pa.RecordBatch.from_arrays([ids, scores], names=["doc_id", "score"])

    return texts.mapInArrow(score, "doc_id long, score double").select(
        "doc_id",
        F.coalesce(held_out(4, 2), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    return scored(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
