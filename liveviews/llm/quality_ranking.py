"""Document quality by Bradley-Terry pairwise ranking.

Each document is described by language-independent measures of its whole text.
A linear score is learned from preference pairs, a good document against a
poor one, by logistic loss on the difference of their measures: the pair's
winner is the likelier the further its score lies ahead. Only the order of
scores matters to such a model, so the cut between keep and reject is set
afterwards, as a quantile of the labelled documents' scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.llm.tables import read, stored
from liveviews.llm.words import small_batches, split_words, text_chunks

MEASURES = [
    "upper-case share of letters",
    "symbol share",
    "words ending in a symbol",
    "words without letters",
    "digit share",
    "repeated neighbours",
    "new words",
    "mean word length",
    "log of words",
    "words per line",
    "words per sentence",
]
#: A score at or above this keeps a document.
KEEP_FROM = 0.3

_UPPER, _LOWER, _DIGIT, _SYMBOL = (np.zeros(256, dtype=bool) for _ in range(4))
_UPPER[65:91] = True
_LOWER[97:123] = True
_DIGIT[48:58] = True
_SYMBOL[33:127] = True
_SYMBOL &= ~(_UPPER | _LOWER | _DIGIT)
_SYMBOL[[ord(c) for c in ".,;:?'\"()-"]] = False


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`MEASURES` for each text; a text without words is all 0."""
    words = split_words(data, offsets)
    owner, texts = words.owners(), len(offsets) - 1
    counts = np.maximum(words.counts, 1)
    length = words.end - words.start

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    def per_owner(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=texts)

    names = words.hashes()
    beside = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((names, owner))
    new = np.ones(len(names), dtype=bool)
    new[1:] = (names[order][1:] != names[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    plain = np.concatenate([[0], np.cumsum(_UPPER[data] | _LOWER[data] | (data > 127))])
    size = np.maximum(np.diff(offsets), 1)
    upper, lower = per_text(_UPPER[data]), per_text(_LOWER[data])
    columns = [
        upper / np.maximum(upper + lower, 1),
        per_text(_SYMBOL[data]) / size,
        per_owner(_SYMBOL[data[words.end - 1]]) / counts,
        per_owner(plain[words.end] == plain[words.start]) / counts,
        per_text(_DIGIT[data]) / size,
        np.bincount(owner[1:], weights=beside, minlength=texts) / counts,
        np.bincount(owner[order], weights=new, minlength=texts) / counts,
        per_owner(length) / counts / 10,
        np.log(counts) / 10,
        np.log(counts / (1 + per_text(data == ord("\n")))) / 5,
        np.log(counts / (1 + per_owner(data[words.end - 1] == ord(".")))) / 5,
    ]
    return np.where(words.counts[:, None] > 0, np.stack(columns, axis=1), 0.0)


def measured(documents: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``documents(doc_id, text)`` to ``(doc_id, measures)``, whole texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                values = text_measures(data, offsets)
                bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                lists = pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))
                columns = [batch.column(c).slice(row, stop - row) for c in ("doc_id", *also)]
                yield pa.RecordBatch.from_arrays([*columns, lists], names=["doc_id", *also, "measures"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"), *also)
    schema = T.StructType([f for f in texts.schema if f.name != "text"]).add("measures", T.ArrayType(T.DoubleType()))
    return texts.mapInArrow(run, schema)


@dataclass
class Ranking:
    """A fitted ranking: ``weights`` on the measures and the latent ``cut``."""

    weights: list[float]
    cut: float

    def score(self, measures: str = "measures") -> Column:
        """0 to 1, higher for better texts, :data:`KEEP_FROM` at the cut."""
        terms = F.zip_with(F.col(measures), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        latent = F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) - F.lit(self.cut)
        at_cut = float(np.log(KEEP_FROM / (1 - KEEP_FROM)))
        return 1 / (1 + F.exp(-(latent + at_cut)))


def fit_ranking(
    measures: np.ndarray, good: np.ndarray, pairs: int = 100_000, rounds: int = 60, ridge: float = 1e-4
) -> Ranking:
    """Learn from rows of measures and whether each is good. Without both kinds
    of rows there is no preference to learn, and every document is kept."""
    better, worse = measures[good], measures[~good]
    if not len(better) or not len(worse):
        return Ranking([0.0] * measures.shape[1], -1.0)
    rng = np.random.default_rng(7)
    apart = better[rng.integers(len(better), size=pairs)] - worse[rng.integers(len(worse), size=pairs)]
    spread = measures.std(axis=0) + 1e-9
    apart = apart / spread
    weights = np.zeros(apart.shape[1])
    for _ in range(rounds):  # Newton steps on the convex pairwise loss
        p = 1 / (1 + np.exp(-np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ (1 - p) / pairs - ridge * weights
        curve = (apart * (p * (1 - p))[:, None]).T @ apart / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    latent = measures @ (weights / spread)
    order = np.argsort(latent, kind="stable")
    # The quantile at which rejecting everything below agrees best with the labels, both kinds weighing alike.
    gain = np.cumsum(np.where(good[order], -1 / good.sum(), 1 / (~good).sum()))
    best = int(np.argmax(gain))
    cut = latent[order[best : best + 2]].mean()
    return Ranking((weights / spread).tolist(), float(cut))


def labelled_rows(features: DataFrame, labels: DataFrame, label: str, allowed: Column, most: int) -> DataFrame:
    """At most ``most`` rows of ``features(doc_id, ...)`` with a 0/1 label, a
    pseudo-random choice by doc_id. A document labelled twice counts as 1 if any label says so."""
    marks = (
        labels.filter(allowed & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return features.join(marks, "doc_id")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no label is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def ranked(
    documents: DataFrame, labels: DataFrame, most_labelled: int = 20_000, also: tuple[str, ...] = ()
) -> DataFrame:
    """``documents(doc_id, text)`` to ``(doc_id, held_out, score, predicted)`` and the
    columns named in ``also``.

    Labels are learned from at most ``most_labelled`` rows outside the held-out
    fifth. One row per input row; null and empty texts are scored like any
    other (all measures 0); a row without doc_id is scored and not held out."""
    features = stored(measured(documents, also))
    rows = labelled_rows(features, labels, "quality", ~held_out(5, 0), most_labelled).select("measures", "label")
    table = rows.toPandas()
    measures = np.array(table["measures"].tolist(), dtype=float).reshape(-1, len(MEASURES))
    ranking = fit_ranking(measures, table["label"].to_numpy() == 1)
    scored = features.select(
        "doc_id", F.coalesce(held_out(5, 0), F.lit(False)).alias("held_out"), ranking.score().alias("score"), *also
    )
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def quality_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score and keep decision of every document."""
    return ranked(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
