"""Each stage of the corpus pipeline on repeated ids, repeated rows, nulls and empty tables."""

import random

import corpus_pipeline as pipeline
import pytest

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("r", "st", "n", "lm", "ck")]


def prose(seed, words=60):
    # Words made up for the test.
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) for _ in range(words))


@pytest.fixture()
def source(spark, scratch):
    """Labels and a benchmark for made-up documents: those of one repeated word are poor."""
    labels = [(100 + i, int(i % 2), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    items = [(1, prose("item", 30))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def run(spark, stage, rows, source, schema="doc_id long, text string, lang string"):
    docs = spark.createDataFrame(rows, schema)
    out = stage(spark, docs, source)
    assert stage(spark, docs.limit(0), source).count() == 0
    return sorted(out.collect(), key=str), out.columns


def test_quality_judges_each_text_under_a_repeated_id(spark, source):
    poor = "buy " * 60
    rows = [(100 + i, prose(i) if i % 2 else poor + str(i), "x") for i in range(200)]
    odd = [(1, prose("good"), "x"), (1, poor + "7", "x"), (None, prose("other"), "x"), (None, poor + "8", "x")]
    kept, columns = run(spark, pipeline.keep_good_documents, rows + odd, source)
    assert columns == ["doc_id", "text", "lang"]
    assert {tuple(r) for r in kept} == {r for r in rows + odd if not (r[1] or "").startswith("buy")}


def test_one_of_each_group_stays(spark, source):
    a, b, c = prose("a"), prose("b"), prose("c")
    rows = [(1, a, "x"), (2, a, "y"), (2, b, "x"), (2, b, "x"), (None, b, "x"), (None, c, "x"), (None, c, "x"), (3, None, "x"), (4, "", "x")]
    kept, _ = run(spark, pipeline.keep_one_of_each_group, rows, source)
    assert {tuple(r) for r in kept} == {(1, a, "x"), (2, b, "x"), (None, c, "x"), (3, None, "x")} and len(kept) == 4


def test_passages_are_cut_with_and_without_lengths(spark, source):
    shared = prose("shared")
    rows = [(1, shared, 5), (2, "before " + shared + " after", 9), (None, shared, 3), (3, None, None)]
    kept, columns = run(spark, pipeline.cut_repeated_passages, rows, source, "doc_id long, text string, n_chars long")
    assert columns == ["doc_id", "text", "n_chars"]
    assert {tuple(r) for r in kept} == {rows[0], (2, "before after", 12), rows[2], rows[3]}
    short, _ = run(spark, pipeline.cut_repeated_passages, [r[:2] for r in rows], source, "doc_id long, text string")
    assert {tuple(r) for r in short} == {rows[0][:2], (2, "before after"), rows[2][:2], rows[3][:2]}


def test_leaking_texts_go_alone(spark, source):
    leak = prose("x") + " " + prose("item", 30)
    rows = [(1, leak, "x"), (1, prose("y"), "x"), (None, leak, "x"), (None, prose("z"), "x"), (2, None, "x"), (3, "", "x")]
    kept, _ = run(spark, pipeline.drop_benchmark_leaks, rows, source)
    assert {tuple(r) for r in kept} == {r for r in rows if r[1] != leak}


def test_every_row_is_encoded(spark, source):
    rows = [(1, prose("a"), "x"), (1, prose("a"), "x"), (None, "b", "x"), (2, None, "x"), (3, "", "x")]
    encoded, columns = run(spark, pipeline.encode_pieces, rows, source)
    assert columns == ["doc_id", "pieces", "n_pieces"] and len(encoded) == 5
    assert {r.doc_id for r in encoded if not r.n_pieces} == {2, 3}
