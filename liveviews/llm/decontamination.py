"""Benchmark leaks found by greedy string tiling.

A leak is a document that holds most words of a benchmark item in passages of
five words or more, in whatever order the passages stand. Seeds are hashes of
five consecutive words, lower-cased and without punctuation; a character of a
script without spaces counts as a word. Documents and
items that share seeds are joined; each such pair is then tiled: the longest
match is marked in both texts, over and over, with matches that overlap marked
words cut down to what is still free. The share of the item's words under tiles
decides.

Documents are read once. A bit table of the benchmark's seeds, of fixed size
whatever the benchmark holds, lets the scan pass on only texts that may share
one; the seed join then finds the pairs exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm.marks import broadcast_marks, is_marked
from liveviews.llm.tables import read, stored
from liveviews.llm.words import LETTERS_ONLY, small_batches, span_hashes, split_words, text_chunks

#: Scripts that write words without spaces between them.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"


def seed_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words."""
    start = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, start, start + size)


def _free_windows(words: np.ndarray, marked: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of ``size`` words without a marked one."""
    before = np.concatenate([[0], np.cumsum(marked)])
    start = np.flatnonzero(before[size:] == before[: len(before) - size])
    return start, span_hashes(words, start, start + size)


def covered_words(item: np.ndarray, text: np.ndarray, shortest: int = 5) -> int:
    """Words of ``item`` under greedy tiles shared with ``text``, both given as word hashes.

    Each run of Karp-Rabin hashing looks for shared windows of one length among the
    words still free; halving finds the longest one. All its matches that do not
    overlap are marked before shorter ones are tried. Memory follows the sum of both
    lengths, however often words repeat."""
    item_marked, text_marked = np.zeros(len(item), dtype=bool), np.zeros(len(text), dtype=bool)

    def shared(size: int) -> bool:
        ours, theirs = _free_windows(item, item_marked, size)[1], _free_windows(text, text_marked, size)[1]
        return bool(np.isin(ours, theirs).any())

    longest = min(len(item), len(text))
    while longest >= shortest and shared(shortest):
        low, high = shortest, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if shared(middle) else (low, middle - 1)
        at, ours = _free_windows(item, item_marked, low)
        there, theirs = _free_windows(text, text_marked, low)
        order = np.argsort(theirs, kind="stable")
        there, theirs = there[order], theirs[order]
        first, last = np.searchsorted(theirs, ours, side="left"), np.searchsorted(theirs, ours, side="right")
        # Windows that were once taken stay so: each hash goes on where it stopped.
        untried: dict[int, int] = {}
        free_from = 0
        for k in np.flatnonzero(first < last).tolist():
            i, group = int(at[k]), int(first[k])
            if i < free_from:
                continue
            n = untried.get(group, group)
            while n < last[k] and (text_marked[there[n]] or text_marked[there[n] + low - 1]):
                n += 1
            untried[group] = n
            if n < last[k]:
                item_marked[i : i + low] = text_marked[there[n] : there[n] + low] = True
                free_from = i + low
        longest = low - 1
    return int(item_marked.sum())


def _seeded(key: str, shortest: int, table=None):
    """Per text its word hashes and seeds. With a bit table: distinct seeds, only
    those marked in it, and only texts that have one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value if table is not None else None
        for batch in small_batches(batches):
            keys, words_out, seeds_out = [], [], []
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets, LETTERS_ONLY)
                names = words.hashes()
                seeds = seed_hashes(names, shortest)
                start = np.arange(len(seeds))
                owner = words.owners()
                inside = start + shortest <= words.first[1:][owner[: len(seeds)]]
                if bits is not None:
                    inside &= is_marked(bits, seeds)
                hits = np.flatnonzero(inside)
                bounds = np.searchsorted(hits, words.first)
                for i in np.flatnonzero(np.diff(bounds)).tolist():
                    keys.append(row + i)
                    words_out.append(names[words.first[i] : words.first[i + 1]].view(np.int64))
                    own = seeds[hits[bounds[i] : bounds[i + 1]]]
                    seeds_out.append((own if bits is None else np.unique(own)).view(np.int64))
            lists = pa.list_(pa.int64())
            columns = [batch.column(key).take(pa.array(keys, pa.int64())), pa.array(words_out, lists), pa.array(seeds_out, lists)]
            yield pa.RecordBatch.from_arrays(columns, names=[key, "words", "seeds"])

    return run


def _texts(table: DataFrame, key: str) -> DataFrame:
    """Lower-cased texts as bytes. Punctuation of any script separates words, and in
    scripts that write no spaces every character is a word."""
    text = F.lower("text")
    apart = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "), f"([{UNSPACED}])", " $1 ")
    text = F.when(text.rlike(r"[^\x00-\x7F]"), apart).otherwise(text)
    return table.filter(F.col(key).isNotNull() & F.col("text").isNotNull()).select(
        F.col(key).cast("long").alias(key), text.cast("binary").alias("text")
    )


def leaks(documents: DataFrame, benchmark: DataFrame, least_coverage: float = 0.8, shortest: int = 5) -> DataFrame:
    """``(doc_id, item_ids, coverage)`` for each document that covers at least
    ``least_coverage`` of the words of a benchmark item; other documents have no row.

    ``item_ids`` lists the items found, in order, and ``coverage`` is the highest
    share. Items with the same words count as the one with the smallest id.
    Texts and items of fewer than ``shortest`` words match nothing, since any text may
    hold them by chance; nor do null texts and rows without id; several texts under one doc_id are reported together."""
    schema = "long, words array<long>, seeds array<long>"
    items = stored(
        _texts(benchmark, "item_id")
        .mapInArrow(_seeded("item_id", shortest), f"item_id {schema}")
        .groupBy("words", "seeds")
        .agg(F.min("item_id").alias("item_id"))
    )
    item_seeds = (
        items.select("item_id", F.size("words").alias("length"), F.explode("seeds").alias("seed"))
        .groupBy("item_id", "length", "seed")
        .agg(F.count("*").alias("times"))
    )
    table = broadcast_marks(item_seeds, "seed")
    texts = stored(
        _texts(documents, "doc_id")
        .mapInArrow(_seeded("doc_id", shortest, table), f"doc_id {schema}")
        .withColumn("version", F.xxhash64("words"))
    )
    pairs = (
        texts.select("doc_id", "version", F.explode("seeds").alias("seed"))
        .join(item_seeds, "seed")
        .groupBy("doc_id", "version", "item_id")
        .agg(F.sum("times").alias("shared"), F.first("length").alias("length"))
        .filter(F.col("shared") * shortest >= F.col("length") * least_coverage)
        .select("doc_id", "version", "item_id")
    )

    def tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for item, text in zip(batch.column("item_words"), batch.column("words")):
                words = item.values.to_numpy().view(np.uint64)
                shares.append(covered_words(words, text.values.to_numpy().view(np.uint64), shortest) / len(words))
            columns = [batch.column("doc_id"), batch.column("item_id"), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "coverage"])

    tiled = (
        pairs.join(items.select("item_id", F.col("words").alias("item_words")), "item_id")
        .join(texts.select("doc_id", "version", "words"), ["doc_id", "version"])
        .select("doc_id", "item_id", "item_words", "words")
        .mapInArrow(tile, "doc_id long, item_id long, coverage double")
    )
    return (
        tiled.filter(F.col("coverage") >= least_coverage)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"), F.max("coverage").alias("coverage"))
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
