"""Streams equal batch: files split, shuffled, redelivered, with a restart."""

from pyspark.sql import functions as F

from liveviews.plans import commerce, jobs, sensors, text
from liveviews.sources.current import current_events, current_readings, valid_sentences
from liveviews.sources.tables import read_table
from liveviews.streaming import pipelines
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.runner import job_root

import oracle


def _land_in_parts(df, folder, parts, seed):
    """Write ``df`` plus a redelivered slice as ``parts`` files in random order."""
    again = df.sample(fraction=0.2, seed=seed)
    shuffled = df.unionByName(again).withColumn("__r", F.rand(seed)).orderBy("__r").drop("__r")
    paths = []
    for i, piece in enumerate(shuffled.randomSplit([1.0] * parts, seed)):
        path = f"{folder}/part{i:03d}"
        piece.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    return oracle.normalize([tuple(r) for r in a.collect()]) == oracle.normalize([tuple(r) for r in b.collect()])


def _store(spark, job, input_path, target):
    return BatchStore(spark, f"{job_root(spark, job, input_path, target)}/state")


def test_text_stream_equals_batch(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    raw = read_table(spark, src, "sentence_source")
    landing = f"{scratch}/landing"
    files = _land_in_parts(raw, f"{scratch}/staged", 4, 7)
    for phase in (files[:2], files[2:]):
        for f in phase:
            spark.read.parquet(f).write.mode("append").parquet(landing)
        pipelines.text_views_stream(spark, landing, scratch, max_files_per_trigger=1)
    store = _store(spark, "text_views", landing, scratch)
    words = text.words_stream(text.sentence_source_with_watermark(valid_sentences(raw)))
    assert _same(store.read("word_counts"), text.word_counts(words))
    assert _same(store.read("total_word_counts"), text.total_word_counts(words))
    assert store.read("words_stream").count() == words.count()


def test_commerce_stream_equals_batch(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    raw = read_table(spark, src, "user_events")
    landing = f"{scratch}/landing"
    files = _land_in_parts(raw, f"{scratch}/staged", 3, 11)
    for phase in (files[:1], files[1:]):
        for f in phase:
            spark.read.parquet(f).write.mode("append").parquet(landing)
        pipelines.commerce_views_stream(spark, landing, src, scratch, max_files_per_trigger=1)
    store = _store(spark, "commerce_views", landing, scratch)
    events = current_events(raw)
    products = read_table(spark, src, "products")
    expected = {
        "user_events_watermarked": commerce.user_events_watermarked(events),
        "pageview_metrics": commerce.pageview_metrics(events),
        "product_view_metrics": commerce.product_view_metrics(events, products),
        "funnel_analysis": commerce.funnel_analysis(events),
        "revenue_tracker": commerce.revenue_tracker(events),
        "product_performance": commerce.product_performance(products, events),
        "anomaly_detection": commerce.anomaly_detection(events),
    }
    for name, want in expected.items():
        assert _same(store.read(name).select(*want.columns), want), name


def test_sensor_stream_equals_batch(spark, data_root, scratch):
    src = str(data_root / "sf0.001")
    raw = read_table(spark, src, "sensor_readings")
    landing = f"{scratch}/landing"
    files = _land_in_parts(raw, f"{scratch}/staged", 3, 5)
    for phase in (files[:1], files[1:]):
        for f in phase:
            spark.read.parquet(f).write.mode("append").parquet(landing)
        counts = pipelines.sensor_views_stream(spark, landing, src, scratch, max_files_per_trigger=1)
    store = _store(spark, "sensor_views", landing, scratch)
    readings = current_readings(raw)
    dims = read_table(spark, src, "sensors")
    maint = read_table(spark, src, "maintenance_events")
    status = sensors.current_sensor_status(readings, dims)
    expected = {
        "sensor_readings_watermarked": sensors.sensor_readings_watermarked(readings),
        "current_sensor_status": status,
        "hourly_temperature_stats": sensors.hourly_temperature_stats(readings),
        "regional_temperature": sensors.regional_temperature(readings, dims),
        "battery_level_trends": sensors.battery_level_trends(readings),
        "temperature_anomalies": sensors.temperature_anomalies(readings),
        "maintenance_needed": sensors.maintenance_needed(dims, status, maint),
        "geo_readings": sensors.geo_readings(readings, dims),
    }
    for name, want in expected.items():
        assert _same(store.read(name).select(*want.columns), want), name
    assert sorted(r.view_name for r in counts.collect()) == sorted(jobs.SENSOR_VIEWS)


def test_finalized_counts_emit_closed_windows_once(spark, data_root, scratch):
    from liveviews.streaming.finalized import word_counts_finalized

    src = str(data_root / "sf0.001")
    raw = read_table(spark, src, "sentence_source")
    landing = f"{scratch}/landing"
    ordered = raw.filter("event_time is not null").orderBy("event_time")
    early, late = ordered.randomSplit([0.7, 0.3], 3)
    early.write.parquet(landing)
    first = word_counts_finalized(spark, landing, scratch).collect()
    words = text.words_stream(text.sentence_source_with_watermark(valid_sentences(early)))
    exact = {(r.window_start, r.word): r["count"] for r in text.word_counts(words).collect()}
    assert first and all(exact[(r.window_start, r.word)] == r["count"] for r in first)
    late.write.mode("append").parquet(landing)
    second = word_counts_finalized(spark, landing, scratch).collect()
    keys = [(r.window_start, r.word) for r in second]
    assert len(keys) == len(set(keys)) and len(second) >= len(first)


def test_finalized_counts_drop_words_later_than_the_watermark(spark, scratch):
    from datetime import datetime, timedelta

    from liveviews.schemas import SENTENCE_SOURCE
    from liveviews.streaming.finalized import word_counts_finalized

    t0 = datetime(2025, 3, 3, 12, 0, 0)
    landing = f"{scratch}/landing"
    on_time = [(i, "alpha beta", t0 + timedelta(minutes=i)) for i in range(10)]
    spark.createDataFrame(on_time, SENTENCE_SOURCE).write.parquet(f"{landing}/a")
    word_counts_finalized(spark, f"{landing}/*", scratch)
    # A sentence ten minutes behind the watermark, and one that moves it on.
    late = [(100, "gamma", t0 + timedelta(minutes=1)), (101, "delta", t0 + timedelta(minutes=30))]
    spark.createDataFrame(late, SENTENCE_SOURCE).write.parquet(f"{landing}/b")
    out = word_counts_finalized(spark, f"{landing}/*", scratch).collect()
    words = {r.word for r in out}
    assert "gamma" not in words and {"alpha", "beta"} <= words
    keys = [(r.window_start, r.word) for r in out]
    assert len(keys) == len(set(keys))


def _purchase(event_id, event_type="purchase", time=None):
    """An event made up for the test."""
    from datetime import datetime

    at = datetime(2025, 3, 4, 10)
    values = {"event_id": event_id, "event_type": event_type, "event_time": time or at, "arrival_time": at, "session_id": "s1"}
    return values | {"user_id": "u1", "product_id": "p1", "event_data": "{}"}


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(name) for name in schema.fieldNames()) for r in rows], schema)


def test_commerce_stream_takes_any_first_batch_and_new_products(spark, scratch):
    from liveviews.schemas import PRODUCTS, USER_EVENTS

    landing = f"{scratch}/landing"
    _rows(spark, PRODUCTS, [{"product_id": "p1"}]).write.parquet(f"{scratch}/dims/products.parquet")
    _rows(spark, USER_EVENTS, [_purchase("e1")]).write.parquet(f"{landing}/a")
    counts = pipelines.commerce_views_stream(spark, f"{landing}/*", f"{scratch}/dims", scratch)
    found = {r.view_name: r.row_count for r in counts.collect()}
    assert found["pageview_metrics"] == 0 and found["product_performance"] == 1 and found["funnel_analysis"] == 1
    _rows(spark, USER_EVENTS, [_purchase("e2", "product_view")]).write.parquet(f"{landing}/b")
    pipelines.commerce_views_stream(spark, f"{landing}/*", f"{scratch}/dims", scratch)
    _rows(spark, PRODUCTS, [{"product_id": "p2"}]).write.mode("append").parquet(f"{scratch}/dims/products.parquet")
    counts = pipelines.commerce_views_stream(spark, f"{landing}/*", f"{scratch}/dims", scratch)
    found = {r.view_name: r.row_count for r in counts.collect()}
    assert found["product_performance"] == 2 and found["product_view_metrics"] == 1


def test_sensor_stream_takes_any_first_batch_and_moved_sensors(spark, scratch):
    from datetime import datetime

    from liveviews.schemas import MAINTENANCE_EVENTS, SENSOR_READINGS, SENSORS

    at = datetime(2025, 3, 4, 10)
    landing, dims = f"{scratch}/landing", f"{scratch}/dims"
    reading = {"reading_id": "r1", "reading_type": "temperature", "reading_value": 20.0, "arrival_time": at, "reading_time": at}
    _rows(spark, SENSORS, [{"sensor_id": "s1", "location_name": "Here"}]).write.parquet(f"{dims}/sensors.parquet")
    _rows(spark, MAINTENANCE_EVENTS, []).write.parquet(f"{dims}/maintenance_events.parquet")
    _rows(spark, SENSOR_READINGS, [reading]).write.parquet(f"{landing}/a")  # no sensor: quarantined
    counts = pipelines.sensor_views_stream(spark, f"{landing}/*", dims, scratch)
    assert {r.view_name: r.row_count for r in counts.collect()}["current_sensor_status"] == 0
    assert pipelines.temperature_anomalies_stream(spark, f"{landing}/*", scratch).count() == 0
    _rows(spark, SENSOR_READINGS, [reading | {"reading_id": "r2", "sensor_id": "s2"}]).write.parquet(f"{landing}/b")
    pipelines.sensor_views_stream(spark, f"{landing}/*", dims, scratch)
    _rows(spark, SENSORS, [{"sensor_id": "s2", "location_name": "There"}]).write.mode("append").parquet(f"{dims}/sensors.parquet")
    counts = pipelines.sensor_views_stream(spark, f"{landing}/*", dims, scratch)
    found = {r.view_name: r.row_count for r in counts.collect()}
    assert found["current_sensor_status"] == found["geo_readings"] == found["regional_temperature"] == 1


def test_late_reading_rewrites_only_the_days_it_affects(spark, scratch):
    from datetime import datetime, timedelta

    from liveviews.schemas import SENSOR_READINGS

    def reading(name, time, value, arrival=0):
        at = datetime(2025, 3, 1) + timedelta(hours=time)
        kind = {"reading_id": name, "sensor_id": name[:2], "reading_type": "temperature", "reading_value": value}
        return kind | {"reading_time": at, "arrival_time": datetime(2025, 6, 1) + timedelta(seconds=arrival)}

    # One sensor measures every two hours, the other once in five days.
    rows = [reading(f"s1-{i}", 2 * i, 20.0 + i % 7) for i in range(480)] + [reading(f"s2-{i}", 120 * i, float(i)) for i in range(8)]
    store = BatchStore(spark, f"{scratch}/state")
    batches = [rows, [reading("s1-late", 241, 90.0)], [reading("s1-100", 500, 50.0, 1), reading("s2-late", 1, 9.0)]]
    folders, seen = [], []
    for number, batch in enumerate(batches):
        pipelines.process_anomaly_readings(store, _rows(spark, SENSOR_READINGS, batch), number)
        store.commit(number)
        store.release()
        seen += batch
        want = sensors.temperature_anomalies(current_readings(_rows(spark, SENSOR_READINGS, seen)))
        assert _same(store.read("temperature_anomalies").select(*want.columns), want), number
        folders.append(dict(zip(store.slots("temperature_anomalies"), store.paths("temperature_anomalies"))))
    rewritten = {day for day in folders[1] if folders[1][day] != folders[0].get(day)}
    assert rewritten == {"2025-03-11", "2025-03-12", "2025-03-13"}
