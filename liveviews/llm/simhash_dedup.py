"""SimHash near-duplicates by exact tiled comparison of fingerprints.

Every document gets a 64-bit fingerprint of its word shingles; two documents
are linked when their fingerprints differ in at most ``max_bits`` bits, and a
component is everything reachable by links. Copies with one fingerprint are
collapsed first, so the comparison sees each fingerprint once.

The fingerprints are laid out in tiles by the population counts of their four
16-bit quarters. Two fingerprints can differ by r bits only if these counts
differ by r at most in sum, so tiles further apart are never compared. Tiles
that may hold links meet in a cell half-way between them. A cell with many
fingerprints is cut into parts, and each pair of parts is one group of rows,
compared in a task by exclusive-or and bit counts. A group returns one edge
for each row that it links, never all pairs.

The table of tile sizes has at most 17**4 rows whatever the input, so it can
be broadcast.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.llm.groups import linked_labels, sorted_groups
from liveviews.llm.tables import read, stored
from liveviews.llm.words import small_batches
from liveviews.operators.components import component_labels

QUARTERS = 4
COUNTS = 17  # a quarter of 16 bits has 0 to 16 bits set
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of one text: A-Z lower-cased, words between ASCII white
    space, a bit set where it is set in more than half of the shingle hashes.
    Texts shorter than a shingle count as one shingle; without words it is 0."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    total, ones = 0, np.zeros(64, dtype=np.int64)
    while part := [xxhash.xxh64_intdigest(s, seed) for s in itertools.islice(shingles, SHINGLES_AT_ONCE)]:
        bits = np.unpackbits(np.array(part, dtype="<u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total).view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3, seed: int = 42, also: tuple[str, ...] = ()) -> DataFrame:
    """``documents(doc_id, text)`` to ``(doc_id, bits)``, ``bits`` being the
    fingerprint as a signed long. A null text has the fingerprint 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bits = [fingerprint(t or b"", shingle_words, seed) for t in batch.column("text").to_pylist()]
            column = pa.array(np.array(bits, dtype=np.uint64).view(np.int64))
            columns = [batch.column(c) for c in ("doc_id", *also)]
            yield pa.RecordBatch.from_arrays([*columns, column], names=["doc_id", *also, "bits"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *also)
    schema = T.StructType([f for f in texts.schema if f.name != "text"]).add("bits", T.LongType())
    return texts.mapInArrow(run, schema)


def _quarter_counts() -> list:
    return [
        F.bit_count(F.shiftrightunsigned("bits", 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int") for i in range(QUARTERS)
    ]


def _cells(radius: int) -> DataFrame:
    """Steps from a tile to every cell at most ``radius`` counts away."""
    span = range(-radius, radius + 1)
    return [s for s in itertools.product(span, repeat=QUARTERS) if sum(map(abs, s)) <= radius]


def near_edges(classes: DataFrame, max_bits: int = 2, part_rows: int = 8192) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints ``classes(bits)``
    exactly as links of at most ``max_bits`` differing bits would."""
    steps = F.array(
        *[F.struct(*[F.lit(x).alias(f"s{i}") for i, x in enumerate(s)]) for s in _cells((max_bits + 1) // 2)]
    )
    inside = F.lit(True)
    cell = F.lit(0)
    for i in range(QUARTERS):
        at = F.col("tile")[i] + F.col(f"step.s{i}")
        inside = inside & at.between(0, COUNTS - 1)
        cell = cell * COUNTS + at

    def to_cells(rows: DataFrame, *keep: str) -> DataFrame:
        moved = rows.select(*keep, "tile", F.explode(steps).alias("step"))
        return moved.filter(inside).select(*keep, cell.cast("int").alias("cell"))

    tiled = classes.select("bits", F.array(*_quarter_counts()).alias("tile"))
    tile_sizes = tiled.groupBy("tile").agg(F.count("*").alias("n"))
    parts = (
        to_cells(tile_sizes, "n")
        .groupBy("cell")
        .agg(F.ceil(F.sum("n") / part_rows).cast("int").alias("parts"), F.sum("n").alias("rows"))
        .filter("rows > 1")
    )
    placed = to_cells(tiled, "bits").join(F.broadcast(parts), "cell")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    meeting = (
        placed.withColumn("own", own)
        .select("bits", "cell", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("bits", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"))
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "meeting"):
            bits = group.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            if len(bits) < 2:
                continue
            labels = np.arange(len(bits))
            rows_at_once = max(1, (1 << 21) // len(bits))
            for begin in range(0, len(bits) - 1, rows_at_once):
                rows = bits[begin : begin + rows_at_once]
                close = np.bitwise_count(rows[:, None] ^ bits[None, begin:]) <= max_bits
                left, right = np.nonzero(close)
                apart = left < right
                if apart.any():
                    labels = linked_labels(labels, left[apart] + begin, right[apart] + begin)
            linked = np.flatnonzero(labels != np.arange(len(bits)))
            if len(linked):
                signed = bits.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed[labels[linked]]), pa.array(signed[linked])], names=["a", "b"]
                )

    return meeting.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compare, "a long, b long")


def simhash_components(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, seed: int = 42, part_rows: int = 8192,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """``documents(doc_id, text, ...)`` to ``(doc_id, fingerprint, component_id)``
    and the columns named in ``also``.

    One row per input row, repeated rows included. ``fingerprint`` has 16
    lower-case hex digits; ``component_id`` is the smallest doc_id reachable by
    links, itself included. Null and empty texts share the fingerprint 0. A row
    without doc_id gets the component of its fingerprint. An empty table gives
    no rows; columns not named are ignored."""
    prints = stored(fingerprints(documents, shingle_words, seed, also))
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    labels = component_labels(near_edges(classes, max_bits, part_rows))
    named = classes.join(labels, classes.bits == labels.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(members, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id", *also
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: shingles of
    three words, at most two differing bits."""
    return simhash_components(read(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
