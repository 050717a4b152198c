"""Approximate queries stay within their stated error bounds of exact answers."""

from pyspark.sql import functions as F

from liveviews.plans import commerce, sensors, text


def _sf(data_root):
    return str(data_root / "sf0.01")


def test_distinct_words_within_five_percent(spark, data_root):
    words = text._words(spark, _sf(data_root))
    est = text.approx_distinct_words_per_hour(words)
    exact = words.groupBy(
        text.tumble_start("event_time_with_watermark", "1 hour").alias("hour_start")
    ).agg(F.count_distinct("word").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = est.join(exact, "hour_start").collect()
    assert rows and all(abs(r.est_distinct_words - r.exact) <= 0.05 * r.exact for r in rows)
    assert all(r.occurrences == r.n for r in rows)


def test_heavy_hitters_bounds(spark, data_root):
    words = text._words(spark, _sf(data_root))
    n = words.count()
    totals = {r.word: r.total_count for r in text.total_word_counts(words).collect()}
    reported = {r.word: r.est_count for r in text.heavy_hitter_words(words).collect()}
    for w, c in totals.items():
        if c >= 0.001 * n:
            assert w in reported
    for w, est in reported.items():
        assert totals[w] >= 0.0005 * n
        assert abs(est - totals[w]) <= 0.0001 * n


def test_unique_visitors_within_five_percent(spark, data_root):
    events = commerce._events(spark, _sf(data_root))
    est = commerce.approx_unique_visitors_per_page(events)
    exact = events.filter("event_type = 'pageview'").groupBy("page_url").agg(F.count_distinct("user_id").alias("x"))
    rows = est.join(exact, est.page_url.eqNullSafe(exact.page_url)).collect()
    assert rows and all(abs(r.est_visitors - r.x) <= 0.05 * r.x for r in rows)


def _rank_ok(values, v, q):
    n = len(values)
    lo = sum(1 for x in values if x < v)
    hi = sum(1 for x in values if x <= v)
    tol = max(1, 0.01 * n)
    return lo - tol <= q * n <= hi + tol


def test_session_length_percentiles(spark, data_root):
    events = commerce._events(spark, _sf(data_root))
    out = {r.day: r for r in commerce.session_length_percentiles_approx(events).collect()}
    lengths = (
        events.filter("session_id is not null")
        .groupBy(F.to_date("event_time").alias("day"), "session_id")
        .count()
        .groupBy("day")
        .agg(F.collect_list("count").alias("xs"))
        .collect()
    )
    for r in lengths:
        row = out[r.day]
        assert row.session_days == len(r.xs)
        assert _rank_ok(r.xs, row.p50_events, 0.5) and _rank_ok(r.xs, row.p95_events, 0.95)


def test_reading_percentiles(spark, data_root):
    readings = sensors._readings(spark, _sf(data_root))
    out = sensors.approx_reading_percentiles(readings).orderBy("sensor_id", "reading_type", "day").limit(300).collect()
    groups = (
        readings.filter("reading_value is not null")
        .groupBy("sensor_id", "reading_type", F.to_date("reading_time").alias("day"))
        .agg(F.collect_list("reading_value").alias("xs"))
        .collect()
    )
    by_key = {(g.sensor_id, g.reading_type, g.day): g.xs for g in groups}
    for r in out:
        xs = by_key[(r.sensor_id, r.reading_type, r.day)]
        assert r.n == len(xs)
        assert _rank_ok(xs, r.p50, 0.5) and _rank_ok(xs, r.p95, 0.95)
