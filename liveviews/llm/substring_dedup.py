"""Removal of long word passages that an earlier document already has.

A word goes when it lies in a window of ``window`` consecutive words whose
word sequence also starts in a document with a smaller doc_id.

Long repeats are found by recompression (locally consistent parsing). Every
text starts as one symbol per word. The first round names runs of equal words;
each round then names adjacent pairs whose symbols fall on the left and right
side of a split of the alphabet. A name is a hash of what it stands for, so
all tasks name alike without exchanging a dictionary, and a passage gets the
same interior symbols wherever it stands. Each symbol carries the stretch of
words that decided it. After ``ROUNDS`` rounds a symbol spans about eight words.

Spark then finds the symbols that occur in several documents and marks them in
a bit table of fixed size. A window that holds a whole symbol of one document
only cannot repeat elsewhere. The windows left over are verified by 128-bit
hashes of all their words, grouped over the corpus. Windows without a whole
symbol (inside long runs of one word) are verified too, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.llm.marks import broadcast_marks, is_marked
from liveviews.llm.tables import read, stored
from liveviews.llm.words import WORD_BASES, Words, mixed, small_batches, span_hashes, split_words, text_chunks

ROUNDS = 7
#: Rows that the table of very frequent windows has at most.
MOST_FREQUENT = 100_000
ROUND_SALT = 0x9E3779B97F4A7C15


def _neighbours(owner: np.ndarray, at: np.ndarray, step: int) -> np.ndarray:
    """Those of ``at`` that have a neighbour ``step`` away in the same text."""
    inside = at[(at + step >= 0) & (at + step < len(owner))]
    return inside[owner[inside] == owner[inside + step]]


def high_symbols(words: Words, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of the texts after all rounds: name, owner, and the stretch
    ``low:high`` of words that fixes the symbol wherever these words stand."""
    name, owner = words.hashes(), words.owners()
    low = np.arange(len(name))
    high = low + 1
    if not len(name):
        return name, owner, low, high
    same = np.zeros(len(name), dtype=bool)
    same[1:] = (name[1:] == name[:-1]) & (owner[1:] == owner[:-1])
    head = np.flatnonzero(~same)
    length = np.diff(np.append(head, len(name)))
    name = np.where(length > 1, mixed(name[head] + length.astype(np.uint64)), name[head])
    # The words beside a run show where it ends. At the ends of a text they are
    # missing, so such a symbol is never whole: elsewhere it may go on.
    owner, low, high = owner[head], head - 1, head + length + 1
    for number in range(rounds):
        salt = np.uint64((number + 1) * ROUND_SALT % (1 << 64))
        on_left = (mixed(name ^ salt) & np.uint64(1)).astype(bool)
        first = np.zeros(len(name), dtype=bool)
        first[:-1] = on_left[:-1] & ~on_left[1:] & (owner[1:] == owner[:-1])
        second = np.zeros(len(name), dtype=bool)
        second[1:] = first[:-1]
        alone = ~first & ~second
        after = _neighbours(owner, np.flatnonzero(alone & on_left), 1)
        before = _neighbours(owner, np.flatnonzero(alone & ~on_left), -1)
        pair = np.flatnonzero(first)
        new_name, new_low, new_high = name.copy(), low.copy(), high.copy()
        new_name[pair] = mixed(mixed(name[pair] + salt) + name[pair + 1])
        new_low[pair] = np.minimum(low[pair], low[pair + 1])
        new_high[pair] = np.maximum(high[pair], high[pair + 1])
        new_high[after] = np.maximum(high[after], high[after + 1])
        new_low[before] = np.minimum(low[before], low[before - 1])
        left = ~second
        name, owner, low, high = new_name[left], owner[left], new_low[left], new_high[left]
    return name, owner, low, high


def _long_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _symbols(window: int):
    """The distinct symbols of each text that a window can hold whole."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                name, owner, low, high = high_symbols(split_words(data, offsets))
                whole = high - low <= window
                order = np.lexsort((name[whole], owner[whole]))
                name, owner = name[whole][order], owner[whole][order]
                new = np.ones(len(name), dtype=bool)
                new[1:] = (name[1:] != name[:-1]) | (owner[1:] != owner[:-1])
                ids = batch.column("doc_id").slice(row, stop - row).take(pa.array(owner[new]))
                yield pa.RecordBatch.from_arrays([_long_array(name[new]), ids], names=["symbol", "doc_id"])

    return run


def _open_windows(window: int, common):
    """Windows of each text whose whole symbols all are marked in ``common``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                words = split_words(data, offsets)
                count = len(words.start)
                if count < window:
                    continue
                name, owner, low, high = high_symbols(words)
                single = (high - low <= window) & ~is_marked(common.value, name)
                closed = np.zeros(count + 1, dtype=np.int64)
                np.add.at(closed, np.maximum(high[single] - window, 0), 1)
                np.add.at(closed, low[single] + 1, -1)
                inside = np.arange(count) + window <= np.repeat(words.first[1:], words.counts)
                start = np.flatnonzero(inside & (np.cumsum(closed[:-1]) == 0))
                if not len(start):
                    continue
                hashes = words.hashes()
                of = words.owners()[start]
                columns = [_long_array(span_hashes(hashes, start, start + window, base)) for base in WORD_BASES]
                columns += [batch.column(c).slice(row, stop - row).take(pa.array(of)) for c in ("doc_id", "row_id")]
                columns.append(pa.array((start - words.first[of]).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, names=["w1", "w2", "doc_id", "row_id", "start"])

    return run


def _touched(table):
    """Rows whose ``row_id`` is marked in the table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row_id").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(is_marked(table.value, ids)))

    return run


def _kept_words(window: int, untouched=None):
    """Texts without the words that the listed windows cover. With a table:
    only rows not marked in it, which lose nothing."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if untouched is not None:
                ids = batch.column("row_id").to_numpy(zero_copy_only=False)
                batch = batch.filter(pa.array(~is_marked(untouched.value, ids)))
            kept, n_words, n_removed = [], [], []
            texts, copies = batch.column("text"), batch.column("is_copy").to_pylist()
            for text, starts, is_copy in zip(texts, batch.column("starts"), copies):
                words = (text.as_py() or b"").split()
                gone = 0
                if is_copy and len(words) >= window:
                    gone, words_left = len(words), []
                elif starts.is_valid:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + window, -1)
                    stay = np.cumsum(change[:-1]) == 0
                    words_left = [words[i] for i in np.flatnonzero(stay).tolist()]
                    gone = len(words) - len(words_left)
                else:
                    words_left = words
                kept.append(b" ".join(words_left))
                n_words.append(len(words))
                n_removed.append(gone)
            columns = [batch.column("row"), batch.column("text")]
            columns += [pa.array(kept, pa.binary()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "text", "kept", "n_words", "n_removed"])

    return run


def _with_first(windows: DataFrame) -> DataFrame:
    """``windows`` whose words several documents have, with ``first_id``, the smallest
    doc_id among these. Very frequent windows would all meet in one task of a join,
    so they are looked up in a broadcast table instead: at most ``MOST_FREQUENT`` rows,
    since each of them stands for more than that share of all windows."""
    repeated = stored(
        windows.groupBy("w1", "w2")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count(F.lit(1)).alias("times"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    often = F.col("times") > max(windows.count() // MOST_FREQUENT, 1000)
    frequent = F.broadcast(repeated.filter(often).drop("times"))
    others = windows.join(frequent, ["w1", "w2"], "left_anti").join(repeated.filter(~often).drop("times"), ["w1", "w2"])
    return windows.join(frequent, ["w1", "w2"]).unionByName(others)


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents(doc_id, text, ...)`` with every column kept, ``text`` cut
    down where words were removed, and ``n_words`` and ``n_removed`` added (input
    columns of these names are replaced).

    Words are maximal runs of bytes other than ASCII white space. ``kept_words``
    holds the words that stay, joined by one space; ``text`` is the same where
    words were removed and the input text elsewhere. A null text has no words
    and stays null. Rows without doc_id are compared with nothing and stay as
    they are. Equal doc_ids are never earlier than each other, so repeated rows
    keep their words unless a smaller doc_id has them. One row per input row."""
    added = ["kept_words", "n_words", "n_removed"]
    names = [c for c in documents.columns if c not in added]
    rows = documents.select(
        F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("binary").alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("row"),
    )
    texts = rows.select("row_id", "doc_id", "text").filter("doc_id is not null and text is not null")

    # A text that an earlier document has as a whole loses all its windows.
    content = texts.select("row_id", "doc_id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2"))
    firsts = content.groupBy("t1", "t2").agg(F.min("doc_id").alias("first_id"))
    copies = content.join(firsts, ["t1", "t2"]).filter("doc_id > first_id").select("row_id").distinct()

    symbols = texts.select("doc_id", "text").mapInArrow(_symbols(window), "symbol long, doc_id long")
    common = symbols.groupBy("symbol").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    marked = broadcast_marks(common.filter("least < most"), "symbol")
    windows = stored(
        texts.mapInArrow(_open_windows(window, marked), "w1 long, w2 long, doc_id long, row_id long, start int")
    )
    starts = (
        _with_first(windows)
        .filter("doc_id > first_id")
        .groupBy("row_id")
        .agg(F.collect_set("start").alias("starts"))
    )
    decisions = stored(
        starts.join(copies.withColumn("is_copy", F.lit(True)), "row_id", "full").select("row_id", "starts", "is_copy")
    )

    # Only texts that lose words are shuffled to meet their decisions.
    table = broadcast_marks(decisions, "row_id")
    keyed = rows.select("row_id", "text", "row")
    changed = keyed.mapInArrow(_touched(table), keyed.schema).join(decisions, "row_id", "left")
    nothing = {"starts": F.lit(None).cast("array<int>"), "is_copy": F.lit(None).cast("boolean")}
    schema = T.StructType(
        [
            keyed.schema["row"],
            T.StructField("text", T.BinaryType()),
            T.StructField("kept", T.BinaryType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
        ]
    )
    done = changed.mapInArrow(_kept_words(window), schema).union(
        keyed.withColumns(nothing).mapInArrow(_kept_words(window, table), schema)
    )
    kept = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, kept).otherwise(F.col("text").cast("string"))
    return done.select(
        *[text.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in names],
        kept.alias("kept_words"),
        "n_words",
        "n_removed",
    )


def substring_dedup_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many go because an earlier document has
    the same 50 words, and a digest of the words that stay."""
    kept = without_repeats(read(spark, source_dir, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_words").cast("binary"), 256).alias("kept_sha256"))
