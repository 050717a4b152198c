"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when a string of ``window`` bytes that covers it also starts
anywhere else, in the same text or another one.

Repeats are found in run-length indexes: Burrows-Wheeler transforms of which
only the runs of equal letters count. Where a run ends and the next begins, the
two neighbouring suffixes are sampled, and the length of their match is the
matching statistic there. At every other position the match with the
neighbour is the one of the position before, less its first byte. So one pass
over the text streams the longest match of every position from the samples.
Copies lengthen runs but add none, so equal pieces enter an index once.

One index cannot hold a corpus. Each window is therefore dealt out by an
anchor, the smallest hash among its substrings of a fixed length, which equal
windows have in common wherever they stand. Neighbouring windows with one
anchor make a piece of text, and all pieces of an anchor meet in one index.
An anchor with very many different pieces is split by longer anchors, the last
of which are whole windows, so no index grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.llm.suffixes import SuffixOrder
from liveviews.llm.tables import read, stored
from liveviews.llm.words import WORD_BASES, small_batches, span_hashes, text_chunks

#: Bytes of different pieces that one index takes, unless one anchor has more.
INDEX_BYTES = 1 << 20
#: Different pieces of one anchor that go into one index; beyond, the anchor is split.
MOST_PIECES = 2000
#: Bytes that the first sort of suffixes compares.
FIRST_SPAN = 4


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` consecutive values, at the first of them."""
    out, span = values.copy(), 1
    while span * 2 <= width:
        out[:-span] = pick(out[:-span], out[span:])
        span *= 2
    rest = width - span
    if rest:
        out[:-rest] = pick(out[:-rest], out[rest:])
    return out


def anchored_pieces(data: np.ndarray, offsets: np.ndarray, window: int, anchor: int):
    """Runs of windows with the same anchor in texts ``data[offsets[i]:offsets[i + 1]]``:
    anchor, first window, number of windows, and whether the anchor occurs
    twice within a window's length, so that a piece may match itself."""
    starts = len(data) - window + 1
    if starts <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, bool))
    at = np.arange(len(data) - anchor + 1)
    grams = span_hashes(data, at, at + anchor)
    width = window - anchor + 1
    least = _sliding(grams, width, np.minimum)[:starts]
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    whole = np.flatnonzero(np.diff(offsets) >= window)
    np.add.at(inside, offsets[whole], 1)
    np.add.at(inside, offsets[whole + 1] - window + 1, -1)
    inside = np.cumsum(inside[:starts]) > 0
    new = inside.copy()
    if width > 1:
        new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = np.append(first[1:], starts)
    filled = np.concatenate([[0], np.cumsum(inside)])
    count = filled[ends] - filled[first]
    key = least[first]

    # Positions whose hash is the anchor of some window that holds them.
    highest = np.zeros(len(grams) + width - 1, dtype=np.uint64)
    highest[width - 1 : width - 1 + starts] = np.where(inside, least, 0)
    hits = np.flatnonzero(_sliding(highest, width, np.maximum)[: len(grams)] == grams)
    hits = hits[np.argsort(grams[hits], kind="stable")]
    near = (grams[hits[1:]] == grams[hits[:-1]]) & (np.diff(hits) < window)
    return key, first, count, np.isin(key, grams[hits[1:][near]])


def _pieces(window: int, anchor: int):
    """Where the pieces of each text lie, with their anchor and a hash of their content."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, stop, data, offsets in text_chunks(batch.column("text")):
                key, first, count, loops = anchored_pieces(data, offsets, window, anchor)
                of = np.searchsorted(offsets, first, side="right") - 1
                same = span_hashes(data, first, first + count + window - 1, WORD_BASES[0])
                part = batch.slice(row, stop - row)
                columns = [pa.array(key.view(np.int64)), pa.array(same.view(np.int64))]
                columns += [part.column(c).take(pa.array(of)) for c in ("t1", "t2", "copies")]
                columns += [pa.array((first - offsets[of]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(loops)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "same", "t1", "t2", "copies", "start", "windows", "loops"])

    return run


def _cut(window: int):
    """The bytes of the pieces listed with each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            of = pc.list_parent_indices(batch.column("pieces")).to_pylist()
            pieces = batch.column("pieces").flatten()
            texts = batch.column("text")
            begin, count = (pieces.field(c).to_pylist() for c in ("start", "windows"))
            held, text = None, b""
            cut = []
            for i, s, n in zip(of, begin, count):
                if i != held:
                    held, text = i, texts[i].as_buffer()
                cut.append(text.slice(s, n + window - 1).to_pybytes())
            columns = [pieces.field(c) for c in ("key", "same", "copies", "different")] + [pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "same", "copies", "different", "text"])

    return run


def _first_letters(letters: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each position a number that orders the next letters of its text."""
    first = np.zeros(len(left), dtype=np.int64)
    for step in range(FIRST_SPAN):
        first <<= 9
        first |= np.where(left > step, letters[step : step + len(left)], 0)
    return first


def longest_reach(data: np.ndarray, offsets: np.ndarray, copied: np.ndarray) -> np.ndarray:
    """For each position of the texts, where the longest match that starts there
    and also starts elsewhere ends. ``copied`` texts stand for several equal ones."""
    size = len(data)
    left = (np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)).astype(np.int32)
    letters = np.append(data, np.zeros(FIRST_SPAN, dtype=np.uint8)).astype(np.int16) + np.int16(1)
    suffixes = SuffixOrder(_first_letters(letters, left), left, FIRST_SPAN)
    order = suffixes.order

    # The transform: the letter before each suffix. The beginnings of texts
    # have none, and each makes a run of its own.
    letters = np.append(np.int16(0), letters)
    letters[offsets[1:-1]] = 0
    before = letters[order]
    change = 1 + np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0))
    a, b = order[change - 1], order[change]
    length = suffixes.common(a, b)
    most = np.minimum(left[a], left[b])
    growing = np.arange(len(a))
    for _ in range(FIRST_SPAN - 1):
        at = length[growing]
        growing = growing[at < most[growing]]
        at = length[growing]
        growing = growing[data[a[growing] + at] == data[b[growing] + at]]
        length[growing] += 1
    del suffixes, order, before

    with_previous, with_next = np.arange(size), np.arange(size)
    with_previous[b] += length
    with_next[a] += length
    begins = offsets[:-1][copied]
    with_next[begins] = begins + left[begins]
    return np.maximum(np.maximum.accumulate(with_previous), np.maximum.accumulate(with_next))


def _indexed(window: int):
    """Builds run-length indexes over pieces sorted by anchor and gives the
    stretches of each piece that repeated windows cover."""

    def matches(rows: list[tuple]) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(r[3]) for r in rows])])
        reach = longest_reach(data, offsets, np.array([r[2] > 1 for r in rows]))
        marked = np.zeros(len(data) + 2, dtype=bool)
        marked[1:-1] = reach - np.arange(len(data)) >= window
        begin = np.flatnonzero(marked[1:] & ~marked[:-1])
        end = np.flatnonzero(~marked[1:] & marked[:-1]) + window - 1
        of = np.searchsorted(offsets, begin, side="right") - 1
        keys, same = (np.array([r[c] for r in rows], dtype=np.int64)[of] for c in (0, 1))
        columns = [pa.array(keys), pa.array(same)]
        columns += [pa.array((x - offsets[of]).astype(np.int32)) for x in (begin, end)]
        return pa.RecordBatch.from_arrays(columns, names=["key", "same", "low", "high"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "same", "copies", "text"))):
                if size >= INDEX_BYTES and row[0] != rows[-1][0]:
                    yield matches(rows)
                    rows, size = [], 0
                if not rows or row[:2] != rows[-1][:2]:
                    rows.append(row)
                    size += len(row[3])
        if rows:
            yield matches(rows)

    return run


def repeated_stretches(texts: DataFrame, window: int, anchors: list[int], most_pieces: int = MOST_PIECES) -> DataFrame:
    """Stretches ``(t1, t2, low, high)`` of ``texts(t1, t2, copies, text)`` that
    repeated windows cover; they may overlap. Texts are named by ``t1`` and
    ``t2``, and ``copies`` says how many equal ones a row stands for."""
    schema = "key long, same long, t1 long, t2 long, copies long, start int, windows int, loops boolean"
    pieces = stored(texts.mapInArrow(_pieces(window, anchors[0]), schema))
    place = F.struct("t1", "t2", "start", "windows")
    kinds = pieces.groupBy("key", "same").agg(
        F.sum("copies").alias("copies"), F.min(place).alias("at"), F.bool_or("loops").alias("loops")
    )
    counts = kinds.groupBy("key").agg(
        F.sum("copies").alias("all"), F.count(F.lit(1)).alias("different"), F.bool_or("loops").alias("any_loops")
    )
    wanted = (
        kinds.drop("loops").join(counts.filter("all > 1 or any_loops"), "key")
        .groupBy("at.t1", "at.t2")
        .agg(F.collect_list(F.struct("key", "same", "copies", "different", "at.start", "at.windows")).alias("pieces"))
    )
    cut = stored(
        texts.select("t1", "t2", "text").join(wanted, ["t1", "t2"])
        .select("text", "pieces")
        .mapInArrow(_cut(window), "key long, same long, copies long, different long, text binary")
    )
    few = cut.filter(F.col("different") <= most_pieces) if anchors[1:] else cut
    found = few.repartition("key").sortWithinPartitions("key", "same").mapInArrow(
        _indexed(window), "key long, same long, low int, high int"
    )
    many = cut.filter(F.col("different") > most_pieces)
    if anchors[1:] and not many.isEmpty():
        parts = many.select(F.col("key").alias("t1"), F.col("same").alias("t2"), "copies", "text").dropDuplicates(["t1", "t2"])
        deeper = repeated_stretches(parts, window, anchors[1:], most_pieces)
        found = found.union(deeper.select("t1", "t2", "low", "high"))
    return pieces.join(found, ["key", "same"]).select(
        "t1", "t2", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")
    )


def _remaining(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the listed stretches, and the stretches joined where they meet."""
    for batch in small_batches(batches):
        kept, sizes, spans = [], [], []
        for text, stretches in zip(batch.column("text"), batch.column("stretches")):
            whole = text.as_py() or b""
            runs: list[dict] = []
            if stretches.is_valid:
                found = stretches.values
                low, high = (found.field(c).to_numpy() for c in ("low", "high"))
                by = np.argsort(low)
                low, high = low[by], np.maximum.accumulate(high[by])
                new = np.append(True, low[1:] > high[:-1])
                runs = [
                    {"start": s, "end": e}
                    for s, e in zip(low[new].tolist(), high[np.append(new[1:], True)].tolist())
                ]
            edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(whole)]
            kept.append(b"".join(whole[s:e] for s, e in zip(edges[::2], edges[1::2])))
            sizes.append(len(whole))
            spans.append(runs)
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        columns = [batch.column("row"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(spans, span)]
        yield pa.RecordBatch.from_arrays(columns, names=["row", "kept", "n_bytes", "removed"])


def without_repeated_bytes(documents: DataFrame, window: int = 400, most_pieces: int = MOST_PIECES) -> DataFrame:
    """``documents(doc_id, text, ...)`` with every column but ``text`` kept, and

    * ``kept``: the bytes of the UTF-8 text that stay (binary, since a cut may
      fall inside a character),
    * ``n_bytes``: the bytes of the whole text,
    * ``removed``: the stretches that go, as an array of (start, end).

    Input columns of these names are replaced. A null or empty text has no bytes
    and loses none. Repeated rows repeat each other's text, so all of it goes if
    it has ``window`` bytes; so it does for rows without doc_id. One row per
    input row."""
    added = ["kept", "n_bytes", "removed"]
    names = [c for c in documents.columns if c not in [*added, "text"]]
    body = F.col("text").cast("binary")
    rows = documents.select(
        F.xxhash64("doc_id", body).alias("t1"),
        F.xxhash64(F.lit(1), "doc_id", body).alias("t2"),
        body.alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
    )
    long_enough = F.octet_length("text") >= window
    texts = rows.filter(long_enough).select("t1", "t2", F.lit(1).cast("long").alias("copies"), "text")
    anchors = sorted({max(window // 3, 1), max(window - window // 25, 1), window})
    stretches = repeated_stretches(texts, window, anchors, most_pieces).distinct()
    per_text = stored(stretches.groupBy("t1", "t2").agg(F.collect_list(F.struct("low", "high")).alias("stretches")))
    joined = rows.join(per_text, ["t1", "t2"], "left").select("row", "text", "stretches")
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
    schema = T.StructType(
        [
            joined.schema["row"],
            T.StructField("kept", T.BinaryType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("removed", span),
        ]
    )
    done = joined.mapInArrow(_remaining, schema)
    return done.select(*[F.col("row").getField(c).alias(c) for c in names], *added)


def repeated_bytes_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of every document, how many go because the same 400 bytes stand
    elsewhere too, in how many stretches, and a digest of the bytes that stay."""
    cut = without_repeated_bytes(read(spark, source_dir, "documents").select("doc_id", "text"), window=400)
    lengths = F.transform("removed", lambda r: (r.end - r.start).cast("long"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
