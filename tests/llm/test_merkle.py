"""The manifest of a dataset against one built plainly."""

import hashlib
from collections import defaultdict

import pytest
from liveviews.llm.merkle import leaf_digest, proof_text, root_from, with_proofs
from pyspark.sql import functions as F


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_plainly(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_plainly(nodes):
    """The root, and the digests beside the way of each node, level by level."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            first = i - i % 8
            beside[leaf] += [n for j, n in enumerate(nodes[first : first + 8], first) if j != i]
            at[leaf] = i // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 8}, {"a": 700, "b": 1, None: 65, "ä": 64, "Z": 513}])
def test_roots_and_proofs_equal_plain_ones(spark, sizes):
    rows = [(i * 7 % 5000, lang, f"text {i}" if i % 5 else None) for i, lang in enumerate(g for g, n in sizes.items() for _ in range(n))]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, root string").repartition(5)
    leaves = frame.withColumn("leaf", leaf_digest("doc_id", "lang", "root")).drop("root").withColumn("path", F.lit(1))
    found = {r.doc_id: r for r in with_proofs(leaves, "lang", ["doc_id"], "leaf").select(
        "*", proof_text("path").alias("proof"), root_from("leaf", "path").alias("again"),
        root_from(F.lit("0" * 64), "path").alias("forged")).collect()}
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: root_plainly([leaf_plainly(*r) for r in groups[g]]) for g in names}
    root, above = root_plainly([trees[g][0] for g in names])
    assert len(found) == len(rows)
    for name, beyond in zip(names, above):
        subroot, proofs = trees[name]
        for row, proof in zip(groups[name], proofs):
            r = found[row[0]]
            assert (r.leaf, r.subroot, r.root, r.again) == (leaf_plainly(*row), subroot, root, root)
            assert r.proof == "".join(proof + beyond) and r.forged != root


def test_repeated_rows_rows_without_id_and_empty_tables(spark):
    rows = [(None, None)] * 3 + [(1, "x")] * 10
    frame = spark.createDataFrame(rows, "doc_id long, lang string").withColumn("leaf", leaf_digest("doc_id", "lang"))
    found = with_proofs(frame, "lang", ["doc_id"], "leaf").withColumn("again", root_from("leaf", "path")).collect()
    assert len(found) == 13 and len({r.root for r in found}) == 1 and all(r.again == r.root for r in found)
    assert with_proofs(frame.limit(0), "lang", ["doc_id"], "leaf").count() == 0
