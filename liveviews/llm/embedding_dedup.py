"""Near-duplicate embeddings by a subspace pigeonhole join.

On the unit sphere a cosine of at least c means a squared distance of at most
2 - 2c. All vectors of one length are turned by a fixed random rotation, which spreads
them evenly, and cut into ``BLOCKS`` low-dimensional blocks. If two vectors
are that close, they are in at least one block within the block's proportional
share of the squared distance.

Each block is therefore joined on its own: vectors are laid out in bins along
the block's first coordinate, as wide as the block's radius, and a bin meets
itself and the next one. Large bins are cut into parts. A task compares the
blocks of two parts and verifies each pair within the budget by its exact cosine.
A pair close in several blocks counts in the one where it is closest. Tasks return link
counts and one edge for each linked row, never the pairs.

How much the bins spare depends on the spread of the data against the radius;
for unclustered vectors of many dimensions most bins do meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm.groups import linked_labels, sorted_groups
from liveviews.llm.tables import read, stored
from liveviews.operators.components import component_labels

BLOCKS = 4
SLACK = 1e-5  # for single-precision block distances; pairs are verified in double precision


#: Longer vectors are compared as they are: a rotation only spares work, and its matrix grows with the square.
LONGEST_TURNED = 4096


@lru_cache(maxsize=4)
def rotation(dimensions: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(17).normal(size=(dimensions, dimensions)))[0]


def _turned(column: pa.Array) -> np.ndarray:
    """Unit vectors of one length, turned."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # lengths of tiny and huge vectors stay finite
    vectors = vectors / largest
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors @ rotation(vectors.shape[1]) if vectors.shape[1] <= LONGEST_TURNED else vectors


def _spans(dimensions: int) -> list[slice]:
    edges = np.linspace(0, dimensions, min(BLOCKS, dimensions) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def close_links(classes: DataFrame, least_cosine: float, part_rows: int) -> DataFrame:
    """``classes(id, size, embedding)`` to ``(id, links, other)``: vectors linked
    to each class in one comparison, and one of the classes it is reachable from.
    Only vectors of the same length meet."""

    def blocks(dimensions: int) -> tuple[list[slice], list[float]]:
        spans = _spans(dimensions)
        return spans, [(2 - 2 * least_cosine) * (s.stop - s.start) / dimensions for s in spans]

    def bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for dimensions in np.unique(lengths).tolist():
                alike = batch if (lengths == dimensions).all() else batch.filter(pa.array(lengths == dimensions))
                turned = _turned(alike.column("embedding"))
                places = [np.floor(turned[:, s.start] / np.sqrt(b + SLACK)) for s, b in zip(*blocks(dimensions))]
                lists = pa.array(np.stack(places, axis=1).astype(np.int32).tolist(), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*alike.columns, lists], names=[*batch.schema.names, "bins"])

    kind = classes.schema["embedding"].dataType.simpleString()
    placed = stored(classes.mapInArrow(bins, f"id long, size long, embedding {kind}, bins array<int>"))
    dimensions = F.size("embedding").alias("dimensions")
    homes = placed.select("id", dimensions, F.posexplode("bins").alias("block", "bin"))
    visits = F.explode(
        F.array(*[F.struct((F.col("bin") - n).alias("bin"), F.lit(n == 1).alias("guest")) for n in (0, 1)])
    )
    # At most BLOCKS * 2 / radius bins exist for one length, whatever the number of vectors.
    parts = (
        homes.select("dimensions", "block", visits.alias("at"))
        .groupBy("dimensions", "block", F.col("at.bin").alias("bin"))
        .agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"), F.min("at.guest").alias("only_guests"))
        .filter("not only_guests")
        .select("dimensions", "block", "bin", "parts")
    )
    visiting = (
        placed.select("id", "size", "embedding", dimensions, F.posexplode("bins").alias("block", "bin"))
        .select("id", "size", "embedding", "dimensions", "block", visits.alias("at"))
        .select("id", "size", "embedding", "dimensions", "block", "at.bin", "at.guest")
        .join(F.broadcast(parts), ["dimensions", "block", "bin"])
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("meeting", F.xxhash64("dimensions", "block", "bin", F.least("part", "other"), F.greatest("part", "other")))
        .withColumn("second", F.col("part") > F.col("other"))
        .withColumn("alone", F.col("part") == F.col("other"))
        .select("meeting", "block", "guest", "second", "alone", "id", "size", "embedding")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in sorted_groups(batches, "meeting"):
            ids, sizes, guest, second = (
                group.column(c).to_numpy(zero_copy_only=False) for c in ("id", "size", "guest", "second")
            )
            alone, block = group.column("alone")[0].as_py(), group.column("block")[0].as_py()
            turned = _turned(group.column("embedding"))
            spans, budgets = blocks(turned.shape[1])
            near = turned[:, spans[block]].astype(np.float32)
            # |x - y|^2 <= b is x.y - |x|^2 / 2 - |y|^2 / 2 >= -b / 2: one matrix product decides.
            half, one = (near * near).sum(axis=1, keepdims=True) / 2, np.ones((len(near), 1), dtype=np.float32)
            ours, theirs = np.hstack([near, -half, one]), np.hstack([near, one, -half])
            right = np.arange(len(ids)) if alone else np.flatnonzero(second)
            left = np.arange(len(ids)) if alone else np.flatnonzero(~second)
            links, labels = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
            step = max(1, (1 << 21) // max(1, len(right)))
            for begin in range(0, len(left), step):
                rows, others = left[begin : begin + step], right[begin:] if alone else right
                close = ours[rows] @ theirs[others].T >= -(budgets[block] + SLACK) / 2
                a, b = np.divmod(np.flatnonzero(close), max(1, len(others)))
                a, b = rows[a], others[b]
                fits = ~(guest[a] & guest[b])
                if alone:
                    fits &= a < b
                a, b = a[fits], b[fits]
                for some in range(0, len(a), 1 << 16):
                    x, y = a[some : some + (1 << 16)], b[some : some + (1 << 16)]
                    exact = (turned[x] * turned[y]).sum(axis=1) >= least_cosine
                    x, y = x[exact], y[exact]
                    difference = (turned[x] - turned[y]) ** 2
                    within = np.stack([difference[:, s].sum(axis=1) / b for s, b in zip(spans, budgets)], axis=1)
                    first = within.argmin(axis=1) == block  # a pair counts where it is closest for the budget
                    x, y = x[first], y[first]
                    links += np.bincount(x, weights=sizes[y], minlength=len(ids)).astype(np.int64)
                    links += np.bincount(y, weights=sizes[x], minlength=len(ids)).astype(np.int64)
                    labels = linked_labels(labels, x, y)
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[labels[linked]])],
                    names=["id", "links", "other"],
                )

    return (
        visiting.repartition("meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(compare, "id long, links long, other long")
    )


def linked_vectors(embeddings: DataFrame, least_cosine: float = 0.9, part_rows: int = 8192) -> DataFrame:
    """``embeddings(vec_id, embedding, ...)`` to ``(vec_id, n_links, component_id, kept)``.

    Vectors are linked when their cosine is at least ``least_cosine``.
    ``component_id`` is the smallest vec_id reachable by links, itself included,
    and a vector is kept if that is its own. Null and zero vectors, vectors with
    null or non-finite components link with nothing, others with vectors of their
    own length. One row per input row: repeated rows are linked copies, and
    rows without vec_id link like others but name no component. Other columns are
    ignored."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)
    rows = rows.withColumn("id", F.when(usable, F.xxhash64("embedding")))
    classes = stored(
        rows.filter("id is not null")
        .groupBy("id")
        .agg(F.count("*").alias("size"), F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"))
    )
    found = stored(close_links(classes.select("id", "size", "embedding"), least_cosine, part_rows))
    labels = component_labels(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        classes.select("id", "size", "first_id")
        .join(counts, "id", "left")
        .join(labels.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("least"))
    members = named.join(smallest, "component").select(
        "id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "least"
    )
    return rows.select("vec_id", "id").join(members, "id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("least", "vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.9 or more."""
    return linked_vectors(read(spark, source_dir, "embeddings"), least_cosine=0.9)
