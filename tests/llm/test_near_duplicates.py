"""SimHash and embedding near-duplicates against comparisons of all pairs."""

import random

import numpy as np
from liveviews.llm.embedding_dedup import linked_vectors
from liveviews.llm.simhash_dedup import fingerprint, simhash_components


def smallest_reachable(ids, linked):
    labels = np.array(ids)
    while True:
        new = np.array([labels[row].min() for row in linked])
        if (new == labels).all():
            return dict(zip(ids, labels.tolist()))
        labels = new


def made_up_texts(count):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    texts = ["", None, "one", "ONE", "two words", " \t\n", "x " * 5000]
    while len(texts) < count:
        text = [rnd.choice(words) for _ in range(rnd.randint(3, 60))]
        texts.append(" ".join(text))
        if rnd.random() < 0.4:  # a copy with one word more
            texts.append(" ".join([*text, rnd.choice(words)]))
    return texts


def test_simhash_components_equal_all_pairs(spark):
    texts = made_up_texts(300)
    ids = list(range(10, 10 + len(texts)))
    rows = [(i, t, "clash") for i, t in zip(ids, texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    prints = np.array([fingerprint((t or "").encode()) for t in texts], dtype=np.uint64)
    expected = smallest_reachable(ids, np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    for part_rows in (8192, 7):  # small parts meet in many groups
        found = simhash_components(frame, part_rows=part_rows).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: int(r.fingerprint, 16) for r in found} == dict(zip(ids, prints.tolist()))


def test_fingerprint_takes_the_majority_of_bits():
    import xxhash

    one = xxhash.xxh64_intdigest(b"a b c", 42)
    assert fingerprint(b"A b\n C") == one
    assert fingerprint(b"") == 0
    assert fingerprint(b"a b c d") == one & xxhash.xxh64_intdigest(b"b c d", 42)


def test_simhash_of_an_empty_table(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [c + rng.normal(scale=s, size=8) for c in centres for s in (0.1, 0.2, 0.4, 0.4, 0.8)]
    vectors += [vectors[0], vectors[0] * 3]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    unusable = [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [float("inf")] * 8, [1.0, 2.0], []]
    frame = spark.createDataFrame(rows + list(enumerate(unusable, 1000)), "vec_id int, embedding array<float>")
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    expected = smallest_reachable([i for i, _ in rows], linked)
    for part_rows in (8192, 5):
        found = {r.vec_id: r for r in linked_vectors(frame, part_rows=part_rows).collect()}
        assert len(found) == len(rows) + len(unusable)
        assert {i: found[i].component_id for i in expected} == expected
        assert [found[i].n_links for i, _ in rows] == (linked.sum(axis=1) - 1).tolist()
        assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1000 + len(unusable)))


def test_embeddings_link_within_their_length(spark):
    # Vectors made up for the test; the longest are malformed.
    rng = np.random.default_rng(2)
    long, short = rng.normal(size=64).tolist(), rng.normal(size=3).tolist()
    vectors = [long, [2 * x for x in long], short, [3 * x for x in short], [1.0], [float("nan")] * 65, [1.0] * 66, [1.0] * 5000]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id int, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in linked_vectors(frame).collect()}
    assert found == {0: (1, 0, True), 1: (1, 0, False), 2: (1, 2, True), 3: (1, 2, False)} | {i: (0, i, True) for i in range(4, 8)}


def test_embeddings_of_an_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0
