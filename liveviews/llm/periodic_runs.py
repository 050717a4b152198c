"""Stretches of words that repeat themselves: ``a b c a b c a b c ...``.

A run is a stretch with a smallest period q (words q apart are equal) that no
neighbouring word extends. Runs are found as maximal pairs: two places of a
text that read alike for l words, while both the words before them and the
words after them differ. If such places lie d apart and l >= 2 * d, the text
from the first place to the end of the second match has period d, repeats it
at least three times, and cannot be extended, since the pair is maximal.

The suffixes of each text are sorted, and the tree of their common prefixes is
gone through from the bottom. Every node keeps the places below it by the word
on their left. Where two nodes meet, places of the smaller one look for places
of the other one nearby with another word on the left; each such pair is
maximal. Only suffixes that share ``least_length`` words less a period with
another one of their text get that far, which few texts have.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.llm.suffixes import SuffixOrder
from liveviews.llm.words import Words, mixed, small_batches, split_words, text_chunks

#: A run has this many words at least, and this many times its period.
LEAST_LENGTH = 24
LEAST_REPEATS = 3


class _Places:
    """Places below a node of the tree: all in order, and in order for each word on the left."""

    def __init__(self, place: int, word: int):
        self.all = [place]
        self.by_word = {word: [place]}

    def unlike(self, place: int, word: int, reach: int) -> Iterator[int]:
        """Places at most ``reach`` away with another word on the left."""
        for step in (1, -1):
            at = bisect_left(self.all, place) - (step < 0)
            while 0 <= at < len(self.all) and abs(self.all[at] - place) <= reach:
                if word not in self.by_word or not self._has(word, self.all[at]):
                    yield self.all[at]
                    at += step
                    continue
                # Neighbours with the same word are skipped together: as long as both lists go on alike.
                same = self.by_word[word]
                first = bisect_left(same, self.all[at])
                low, high = 0, (len(same) - 1 - first if step > 0 else first)
                while low < high:
                    middle = (low + high + 1) // 2
                    other = at + step * middle
                    alike = 0 <= other < len(self.all) and self.all[other] == same[first + step * middle]
                    low, high = (middle, high) if alike else (low, middle - 1)
                at += step * (low + 1)

    def _has(self, word: int, place: int) -> bool:
        same = self.by_word[word]
        at = bisect_left(same, place)
        return at < len(same) and same[at] == place

    def take(self, other: _Places) -> None:
        for place in other.all:
            insort(self.all, place)
        for word, places in other.by_word.items():
            mine = self.by_word.setdefault(word, [])
            for place in places:
                insort(mine, place)


def maximal_pairs(places: list[int], common: list[int], before: list[int], repeats: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs ``(first place, second place, length)`` at most ``length / (repeats - 1)``
    apart, among sorted suffixes. ``common`` has the common prefix of each with
    the one before it, 0 where none counts; ``before`` the words on their left."""
    open_nodes: list[tuple[int, _Places]] = []
    for place, shared, word in zip([*places, -1], [*common, 0], [*before, -1]):
        while len(open_nodes) > 1 and open_nodes[-1][0] >= max(shared, 1):
            length, node = open_nodes.pop()
            depth, large = open_nodes.pop()
            small = node
            if len(small.all) > len(large.all):
                small, large = large, small
            for left, members in small.by_word.items():
                for member in members:
                    for other in large.unlike(member, left, length // (repeats - 1)):
                        yield min(member, other), max(member, other), length
            large.take(small)
            open_nodes.append((depth, large))
        if not shared:
            open_nodes = []
        open_nodes.append((shared, _Places(place, word)))


def runs_of_texts(words: Words, least_length: int = LEAST_LENGTH, repeats: int = LEAST_REPEATS) -> dict[int, list[tuple[int, int, int]]]:
    """Runs ``(start, length, period)`` in order of start and period, for each text that has any."""
    if not len(words.start):
        return {}
    owner, names = words.owners(), words.hashes()
    left = words.first[owner + 1] - np.arange(len(owner))
    symbols = np.unique(mixed(names + mixed(owner.astype(np.uint64))), return_inverse=True)[1]
    suffixes = SuffixOrder(symbols, left)

    # A run of n words with period q makes places q apart read alike for n - q words.
    least_common = least_length - least_length // repeats
    order = suffixes.order
    span, rank = max((level for level in suffixes.levels if level[0] <= least_common), key=lambda level: level[0])
    alike = rank[order[1:]] == rank[order[:-1]]
    near = np.flatnonzero(alike)
    common = np.zeros(len(order), dtype=np.int64)
    common[near + 1] = suffixes.common(order[near], order[near + 1])
    common[common < least_common] = 0
    used = common > 0
    used[:-1] |= used[1:]
    chosen = order[used]
    if not len(chosen):
        return {}
    before = np.where(words.first[owner[chosen]] < chosen, symbols[chosen - 1], -1 - chosen)
    shortest: dict[tuple[int, int], int] = {}
    for first, second, length in maximal_pairs(chosen.tolist(), common[used].tolist(), before.tolist(), repeats):
        if second - first + length >= least_length:
            stretch = (first, second + length)
            shortest[stretch] = min(second - first, shortest.get(stretch, second))
    found: dict[int, list[tuple[int, int, int]]] = {}
    for (start, end), period in shortest.items():
        text = int(owner[start])
        found.setdefault(text, []).append((start - int(words.first[text]), end - start, period))
    return {text: sorted(runs, key=lambda r: (r[0], r[2])) for text, runs in found.items()}


def _with_runs(least_length: int, repeats: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            runs, collapsed, sizes = [], [], []
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets)
                found = runs_of_texts(words, least_length, repeats)
                for text in range(stop - row):
                    body = (batch.column("text")[row + text].as_py() or b"").split()
                    drop = np.zeros(len(body) + 1, dtype=np.int64)
                    for start, length, period in found.get(text, []):
                        drop[start + period] += 1
                        drop[start + length] -= 1
                    if text in found:
                        body = [body[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
                    collapsed.append(b" ".join(body))
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.get(text, [])])
                sizes += words.counts.tolist()
            kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
            columns = [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(runs, kind)]
            columns += [pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "n_words", "runs", "collapsed"])

    return run


def with_periodic_runs(documents: DataFrame, least_length: int = LEAST_LENGTH, repeats: int = LEAST_REPEATS) -> DataFrame:
    """``documents(text, ...)`` with every column kept, and

    * ``n_words``: the words of the text, maximal runs of bytes other than ASCII white space,
    * ``runs``: its runs of ``least_length`` words or more that repeat their
      period ``repeats`` times or more, as (start, length, period), numbered from word 0,
    * ``collapsed``: the words joined by one space, each run cut down to its first period.

    Input columns of these names are replaced. Null and empty texts have no
    words, no runs and an empty ``collapsed``. Runs may overlap; a word stays if
    it lies beyond the first period of none. Each row is judged on its own, so
    repeated rows and rows without an id get equal results. One row per input row."""
    added = ["n_words", "runs", "collapsed"]
    names = [c for c in documents.columns if c not in added]
    rows = documents.select(
        F.col("text").cast("binary").alias("text"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")
    )
    schema = T.StructType(
        [
            rows.schema["row"],
            T.StructField("n_words", T.LongType()),
            T.StructField("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))),
            T.StructField("collapsed", T.StringType()),
        ]
    )
    done = rows.mapInArrow(_with_runs(least_length, repeats), schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in names], *added)


def run_digest(documents: DataFrame) -> DataFrame:
    """Per document how many runs it has, the one that repeats its period most
    often (ties: smallest start, then period), and digests of all runs and of
    the collapsed text."""
    found = with_periodic_runs(documents.select("doc_id", "text"))
    runs = F.col("runs")

    # Ratios compare exactly as products of whole numbers.
    def more(best, r):
        ahead = r.length * best.period > best.length * r.period
        return F.when(best.isNull() | ahead, r).otherwise(best)

    top = F.aggregate(runs, F.lit(None).cast("struct<start:long,length:long,period:long>"), more)
    lines = F.transform(runs, lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listing = F.when(F.size(runs) == 0, F.lit("")).otherwise(F.concat(F.array_join(lines, "\n"), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        top.alias("top"),
        F.sha2(listing.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256",
    )
