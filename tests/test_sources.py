"""File sources and sinks, schema alignment, cohorts and stored-view SQL."""


import pytest

from liveviews.operators.cohorts import cohort_intersect, cohort_union, reached_but_not, sessions_with
from liveviews.plans import commerce, jobs
from liveviews.schemas import SENTENCE_SOURCE
from liveviews.sources.files import align_to_schema, evolve, read_files, write_files
from liveviews.sources.store import register_views, table_root
from liveviews.sources.tables import read_table


def test_json_round_trip_keeps_rows(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    sentences = read_table(spark, src, "sentence_source")
    write_files(sentences, f"{scratch}/json", "json")
    back = read_files(spark, f"{scratch}/json", "sentence_source", "json")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, sentences.collect()), key=str)


def test_align_and_evolve(spark):
    partial = spark.createDataFrame([(1, "a b")], "id long, content string")
    aligned = align_to_schema(partial, SENTENCE_SOURCE)
    assert aligned.schema == SENTENCE_SOURCE and aligned.first().event_time is None
    with pytest.raises(ValueError):
        align_to_schema(spark.createDataFrame([(1,)], "nope int"), SENTENCE_SOURCE)
    wider = partial.withColumn("lang", partial.content)
    assert evolve(partial, wider).columns == ["id", "content", "lang"]


def test_cohorts(spark, data_root):
    events = commerce._events(spark, str(data_root / "sf0.01"))
    carts, buys = sessions_with(events, "add_to_cart"), sessions_with(events, "purchase")
    abandon = {r.session_id for r in reached_but_not(events, "add_to_cart", "purchase").collect()}
    assert abandon == {r.session_id for r in commerce.cart_abandon_sessions(events).collect()}
    assert cohort_intersect(carts, buys).count() + len(abandon) == carts.count()
    assert cohort_union(carts, buys).count() >= max(carts.count(), buys.count())


def test_stored_views_answer_sql(spark, data_root, scratch):
    jobs.text_views_job(spark, str(data_root / "sf0.001"), scratch)
    names = register_views(spark, table_root(spark, scratch, "views"), jobs.TEXT_VIEWS)
    assert names == jobs.TEXT_VIEWS
    top = spark.sql("SELECT word, total_count FROM total_word_counts ORDER BY total_count DESC, word LIMIT 3").collect()
    assert len(top) == 3 and top[0].total_count >= top[-1].total_count


