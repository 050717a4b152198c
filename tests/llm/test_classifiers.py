"""Learned scores: accuracy on documents whose labels were held out."""

import pytest
from liveviews.llm.quality_ranking import ranked
from liveviews.llm.tables import read
from liveviews.llm.toxicity import scored

ODD = [(None, None), (1, ""), (2, None), (3, "word " * 50_000), (4, "plain text"), (4, "plain text")]


def held_out_rates(scores, labels, label):
    rows = scores.filter("held_out").join(labels, "doc_id").select(label, "predicted").collect()
    good, poor = ([r.predicted for r in rows if r[label] == k] for k in (1, 0))
    return sum(good) / len(good), sum(poor) / len(poor)


def test_quality_of_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    labels = read(spark, source, "labels")
    kept, kept_poor = held_out_rates(ranked(read(spark, source, "documents"), labels), labels, "quality")
    assert kept > 0.98 and kept_poor < 0.03


def test_toxicity_of_held_out_documents(spark, data_root):
    source = str(data_root / "sf0.1")
    labels = read(spark, source, "labels")
    caught, accused = held_out_rates(scored(read(spark, source, "documents"), labels), labels, "toxic")
    assert caught > 0.8 and accused < 0.03


@pytest.mark.parametrize("classifier", [ranked, scored])
def test_odd_rows_get_a_score(spark, classifier):
    documents = spark.createDataFrame([(*r, 1, 2) for r in ODD], "doc_id long, text string, score int, label int")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    some = spark.createDataFrame([(1, 0, 1), (3, 1, 0), (4, 1, 0), (None, 1, 1), (2, None, None)], none.schema)
    for labels in (none, some):
        found = classifier(documents, labels).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert classifier(documents.limit(0), some).count() == 0
