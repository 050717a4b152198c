"""A manifest that proves which documents a dataset holds.

Every row becomes a leaf digest. In each group (a language, say) leaves are put
in order, and every eight neighbours become the digest of their digests, level
by level, until one digest of the group is left. The groups' digests become the
root of the dataset in the same way. Whoever knows the root can check one row
with the few digests beside its way up.

A row's rank in its group, written in base 8, says where it stands at each
level. Rows are cut into blocks of 8**3 neighbours. Within a block the digits
of the rank are grouped away one after the other, and each group nests its
members as structs, so one shuffle serves all three levels and no block grows
with the data. The blocks' digests are the leaves of the next three levels. On
the way down, each block meets the digests beside its own way, and a transform
and an explode turn its nested rows into rows with their proofs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveviews.llm.tables import stored

FAN = 8
DIGITS = 3
BLOCK = FAN**DIGITS

PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values as text: ``-`` for null, else the number
    of UTF-8 bytes, a colon and the value."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        sized = F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        parts.append(F.coalesce(sized, F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def proof_text(path: Column | str) -> Column:
    """The digests of a proof one after the other, from the leaf up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), "")


def root_from(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf digest leads to by the digests of its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, step: _digest(F.concat(step.before, node, step.after)))


def _ranked(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows(group, place, ...)`` with their ``rank`` by ``place`` in the group
    and the group's size ``n``; and the size of the largest group. Rows are
    sorted over all partitions, and only one count per partition and group
    passes through a window."""
    spread = rows.repartitionByRange("group", "place").sortWithinPartitions("group", "place")
    placed = stored(spread.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    parts = placed.groupBy(F.col("group").alias("of"), part.alias("part")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("size")
    )
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(
        parts.select(
            "of",
            "part",
            (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("first")).alias("offset"),
            F.sum("size").over(whole).alias("n"),
        )
    )
    here = F.col("group").eqNullSafe(F.col("of")) & (part == F.col("part"))
    ranked = placed.join(offsets, here).withColumn("rank", F.col("at") + F.col("offset"))
    largest = offsets.agg(F.max("n")).first()[0] or 0
    return ranked.drop("at", "place", "of", "part", "offset"), largest


def _in_order(a: Column, b: Column) -> Column:
    return (a.digit - b.digit).cast("int")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes(group, n, rank, digest, row)`` nested into blocks of neighbours,
    with the digest of each. Levels above a group's last digest add none."""
    digits = [F.floor(F.col("rank") / F.lit(FAN**level)) % F.lit(FAN) for level in range(DIGITS)]
    rows = nodes.select(
        "group",
        F.floor(F.col("rank") / F.lit(BLOCK)).alias("block"),
        "n",
        *[digits[level].alias(f"digit{level}") for level in range(1, DIGITS)],
        F.struct(digits[0].alias("digit"), "digest", "row").alias("node"),
    ).repartition("group", "block")
    for level in range(DIGITS):
        above = [f"digit{upper}" for upper in range(level + 1, DIGITS)]
        members = F.array_sort(F.collect_list("node"), _in_order).alias("members")
        joined = F.array_join("members.digest", "")
        digest = F.when(F.col("n") > FAN**level, _digest(joined)).otherwise(F.get("members", F.lit(0)).digest)
        rows = rows.groupBy("group", "block", "n", *above).agg(members).withColumn("digest", digest)
        if above:
            node = F.struct(F.col(above[0]).alias("digit"), "digest", "members").alias("node")
            rows = rows.select("group", "block", "n", *above, node)
    return rows


def _unnested(blocks: DataFrame) -> DataFrame:
    """The rows of ``blocks(members, n, path, subroot, root)``, with the digests
    beside their way through the block put before the block's own ``path``."""

    def beside(member: Column, i: Column) -> Column:
        digests = F.col("members.digest")
        before, after = F.slice(digests, F.lit(1), i), F.slice(digests, i + F.lit(2), F.lit(FAN))
        step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
        return F.struct(member.alias("node"), step.alias("step"))

    for level in reversed(range(DIGITS)):
        rows = blocks.select("n", "path", "subroot", "root", F.explode(F.transform("members", beside)).alias("at"))
        path = F.when(F.col("n") > FAN**level, F.concat(F.array("at.step"), "path")).otherwise(F.col("path"))
        inner = ["at.node.members"] if level else ["at.node.digest", "at.node.row"]
        blocks = rows.select("n", path.alias("path"), "subroot", "root", *inner)
    return blocks.drop("n")


def _proofs(nodes: DataFrame, largest: int, grouped: bool) -> DataFrame:
    """``(row, digest, path, subroot, root)`` of ``nodes(group, n, rank, digest, row)``.
    ``grouped`` says whether the groups' digests still have to meet in one root."""
    blocks = _blocks(nodes)
    nothing = F.lit(None).cast("string")
    if largest <= BLOCK and not grouped:
        ends = blocks.select("members", "n", F.array().cast(PATH).alias("path"), nothing.alias("subroot"), F.col("digest").alias("root"))
        return _unnested(ends)
    blocks = stored(blocks)
    name = F.struct("group", "block").alias("row")
    if largest > BLOCK:
        size = F.ceil(F.col("n") / F.lit(BLOCK)).alias("n")
        upper = blocks.select("group", size, F.col("block").alias("rank"), "digest", name)
        above = _proofs(upper, -(-largest // BLOCK), grouped)
    else:
        tops, groups = _ranked(blocks.select(F.lit(0).alias("group"), F.col("group").alias("place"), "digest", name))
        above = _proofs(tops, groups, False).withColumn("subroot", F.col("digest"))
    # Each block meets its own way up: one row per block, and no join of rows.
    known = above.select("row", "path", "subroot", "root")
    met = blocks.select(name, "members", "n").unionByName(known, allowMissingColumns=True).groupBy("row")
    return _unnested(met.agg(*[F.any_value(c, True).alias(c) for c in ("members", "n", "path", "subroot", "root")]))


def with_proofs(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """``rows`` with every column kept, and

    * ``subroot``: the digest of the row's group,
    * ``root``: the digest of the whole table,
    * ``path``: the digests beside the way from the row's ``leaf`` digest to
      the root, as those before and those after it at each level.

    Input columns of these names are replaced. In a group, rows stand by
    ``order``, then by leaf digest, nulls first; groups stand by their value, null
    first, as a group of its own. Repeated rows are leaves of their own. The root
    of a table with one row is its leaf. An empty table gives no rows."""
    added = ["path", "subroot", "root"]
    names = [c for c in rows.columns if c not in added]
    placed = rows.select(
        F.col(f"`{group}`").alias("group"),
        F.struct(*[F.col(f"`{c}`") for c in [*order, leaf]]).alias("place"),
        F.col(f"`{leaf}`").alias("digest"),
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"),
    )
    ranked, largest = _ranked(placed)
    proofs = _proofs(ranked, largest, grouped=True)
    return proofs.select(*[F.col("row").getField(c).alias(c) for c in names], *added)
