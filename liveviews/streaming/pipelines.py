"""Streaming jobs that keep the pipeline views current.

* Text: sentences are immutable and keyed by id, so every view is maintained
  incrementally. New ids (redelivered ids are dropped against the stored
  ones) are added to the sentence, watermark and word tables, and their word
  counts are added to the stored counts by key. A late sentence simply adds to
  the old window it belongs to.
* Commerce and sensors: each batch is upserted into the stored latest-version
  table, kept in day slots (latest arrival wins, so redeliveries and
  corrections are idempotent and order-free). The versions a batch changed
  decide what is recomputed: time-keyed views for the touched days only,
  other views for the touched pages, products, sessions or sensors only.
  Small per-group tables are joined to the dimension tables once per run, after
  its last batch. Temperature anomalies are revised from each touched
  sensor's earliest changed reading onward.

Every job returns one row per stored view with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from liveviews.operators.latest import latest_per_key
from liveviews.plans import commerce, jobs, sensors, text
from liveviews.schemas import SENSOR_READINGS, SENTENCE_SOURCE, USER_EVENTS
from liveviews.sources.current import event_is_valid, reading_is_valid
from liveviews.sources.tables import read_table
from liveviews.operators.funnel import STAGES
from liveviews.streaming.anomalies import refresh_temperature_anomalies
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import (
    add_to_counts,
    append_to_slots,
    apply_count_deltas,
    bucket_slot,
    day_slot,
    maintain_group_activity,
    distinct_slots,
    neighbour_days,
    refresh_days,
    refresh_groups,
    rows_of_groups,
    upsert_by_day,
)
from liveviews.streaming.runner import job_root, run_until_caught_up, table_files, view_counts


# --- text ----------------------------------------------------------------------------


def process_sentences(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Land new sentence ids and add their words to the stored counts.

    Every table is slotted (sentences and words by event day, per-minute
    counts by window day, totals by word hash), so a batch rewrites only the
    slots it touches."""
    valid = batch.filter(F.col("event_time").isNotNull())
    append_to_slots(
        store, "quarantine_sentence_source", batch.filter(F.col("event_time").isNull()), F.lit("none"), batch_id
    )
    fresh = latest_per_key(valid, ["id"], [F.col("event_time").desc()])
    stored = store.read("sentence_source", SENTENCE_SOURCE)
    if stored is not None:
        fresh = fresh.join(stored.select("id"), "id", "left_anti")
    fresh = fresh.persist()
    watermarked = text.sentence_source_with_watermark(fresh)
    words = text.words_stream(watermarked).persist()
    add_to_counts(
        store, "word_counts", ["window_start", "window_end", "word"], text.word_counts(words), "count",
        day_slot("window_start"), batch_id,
    )
    add_to_counts(store, "total_word_counts", ["word"], text.total_word_counts(words), "total_count", bucket_slot(["word"]), batch_id)
    append_to_slots(store, "sentence_source", fresh, day_slot("event_time"), batch_id)
    append_to_slots(store, "sentence_source_with_watermark", watermarked, day_slot("event_time"), batch_id)
    append_to_slots(store, "words_stream", words, day_slot("event_time"), batch_id)
    words.unpersist()
    fresh.unpersist()


def text_views_stream(
    spark: SparkSession, input_path: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the four text views current from a folder of sentence files; one row per view with its row count."""
    root = job_root(spark, "text_views", input_path, target_dir)
    store = run_until_caught_up(spark, input_path, "sentence_source", root, process_sentences, max_files_per_trigger)
    return view_counts(spark, store, jobs.TEXT_VIEWS)


# --- commerce --------------------------------------------------------------------------


def process_events(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    """Upsert a batch of clickstream rows and revise what the seven views are made of."""
    added, removed = upsert_by_day(store, "latest_user_events", USER_EVENTS, "event_id", "event_time", batch, batch_id)
    added = store.cached(added.filter(event_is_valid(added)))
    removed = store.cached(removed.filter(event_is_valid(removed)))
    changed = store.cached(added.unionByName(removed))

    def current(days: list[str] | None = None) -> DataFrame:
        rows = _or_empty(store.read("latest_user_events", USER_EVENTS, slots=days), USER_EVENTS)
        return rows.filter(event_is_valid(rows))

    days = distinct_slots(changed, day_slot("event_time"))
    refresh_days(
        store, "user_events_watermarked", days,
        lambda d: commerce.user_events_watermarked(current(d)), day_slot("event_time"), batch_id,
    )

    # Page and product activity: per-day rows plus retractable member counts,
    # so distinct visitors and sessions stay exact without a full scan.
    page_keys = ["page_url", "device_type", "referrer_url"]
    pageview = F.col("event_type") == F.lit("pageview")
    page_days = distinct_slots(changed.filter(pageview), day_slot("event_time"))
    pages = maintain_group_activity(
        store, "page_activity", page_keys, ["user_id", "session_id"], "event_time",
        added.filter(pageview), removed.filter(pageview), page_days,
        lambda d: current(d).filter(pageview), batch_id,
    )
    page_rows = pages.select(
        *page_keys,
        F.col("rows").alias("view_count"),
        F.col("distinct_user_id").alias("unique_visitors"),
        F.col("distinct_session_id").alias("session_count"),
        F.col("first").alias("first_view"),
        F.col("last").alias("last_view"),
    )
    touched_pages = added.filter(pageview).select(*page_keys).union(removed.filter(pageview).select(*page_keys)).distinct()
    refresh_groups(store, "pageview_metrics", touched_pages, page_keys, page_rows.filter(F.col("view_count") > 0), batch_id)

    viewing = (F.col("event_type") == F.lit("product_view")) & F.col("product_id").isNotNull()
    view_days = distinct_slots(changed.filter(viewing), day_slot("event_time"))
    products_seen = maintain_group_activity(
        store, "product_activity", ["product_id"], ["user_id", "session_id"], "event_time",
        added.filter(viewing), removed.filter(viewing), view_days,
        lambda d: current(d).filter(viewing), batch_id,
    )
    view_stats = products_seen.select(
        "product_id",
        F.col("rows").alias("view_count"),
        F.col("distinct_user_id").alias("unique_viewers"),
        F.col("distinct_session_id").alias("session_count"),
    )
    touched_viewed = added.filter(viewing).select("product_id").union(removed.filter(viewing).select("product_id")).distinct()
    refresh_groups(store, "product_view_stats", touched_viewed, ["product_id"], view_stats.filter(F.col("view_count") > 0), batch_id)

    # Plain counts retract: apply +1 for new versions and -1 for replaced ones.
    with_product = F.col("product_id").isNotNull()
    apply_count_deltas(
        store, "product_event_counts", ["product_id"], added.filter(with_product), removed.filter(with_product),
        {"n": F.lit(True), "v": _is("product_view"), "c": _is("add_to_cart"), "p": _is("purchase")}, batch_id,
    )
    stage_counts = {"events": F.lit(True)}
    stage_counts.update({f"n_{name}": _is(event_type) for event_type, name in STAGES})
    apply_count_deltas(store, "session_stage_counts", ["session_id"], added, removed, stage_counts, batch_id)

    purchases = changed.filter(F.col("event_type") == F.lit("purchase"))
    window_days = distinct_slots(commerce.revenue_tracker(purchases), day_slot("window_start"))
    refresh_days(
        store, "revenue_tracker", window_days,
        lambda d: commerce.revenue_tracker(current(neighbour_days(d, 0, 1))), day_slot("window_start"), batch_id,
    )
    hour_days = distinct_slots(purchases, day_slot("event_time"))
    refresh_days(
        store, "hourly_purchases", hour_days,
        lambda d: commerce.hourly_purchase_counts(current(d)), day_slot("hour"), batch_id,
    )


def finish_commerce_views(store: BatchStore, products: DataFrame, batch_id: int) -> None:
    """Views over the small per-group tables, joined to the products as they are now."""
    view_stats = _or_empty(store.read("product_view_stats"), "product_id string, view_count long, unique_viewers long, session_count long")
    counts = _or_empty(store.read("product_event_counts"), "product_id string, n long, v long, c long, p long")
    stages = ", ".join(f"n_{name} long" for _, name in STAGES)
    stage_counts = _or_empty(store.read("session_stage_counts"), f"session_id string, {stages}")
    hourly = _or_empty(store.read("hourly_purchases"), "hour timestamp_ntz, event_count long")
    store.replace("product_view_metrics", commerce.product_view_metrics_from_stats(view_stats, products), batch_id)
    store.replace("product_performance", commerce.product_performance_from_counts(products, counts), batch_id)
    flags = stage_counts.select(
        "session_id", *[(F.col(f"n_{name}") > 0).alias(f"reached_{name}") for _, name in STAGES]
    )
    store.replace("funnel_analysis", commerce.funnel_from_flags(flags), batch_id)
    store.replace("anomaly_detection", commerce.anomalies_from_hourly(hourly), batch_id)


def _is(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def _or_empty(df: DataFrame | None, schema: str | StructType) -> DataFrame:
    if df is not None:
        return df
    return SparkSession.getActiveSession().createDataFrame([], schema)


def commerce_views_stream(
    spark: SparkSession,
    input_path: str,
    products_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the seven commerce views current from a folder of clickstream files; one row per view with its row count."""
    root = job_root(spark, "commerce_views", input_path, target_dir)
    store = run_until_caught_up(spark, input_path, "user_events", root, process_events, max_files_per_trigger)
    # Done once per run, with or without new events: the products may have changed.
    if store.last_batch >= 0:
        finish_commerce_views(store, read_table(spark, products_dir, "products"), store.last_batch)
        store.commit(store.last_batch)
    return view_counts(spark, store, jobs.COMMERCE_VIEWS)


# --- sensors ---------------------------------------------------------------------------


def sensor_batch_processor(spark: SparkSession, dimensions_dir: str):
    """Upsert a batch of readings and revise the eight views."""

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        added, removed = upsert_by_day(store, "latest_sensor_readings", SENSOR_READINGS, "reading_id", "reading_time", batch, batch_id)
        added = store.cached(added.filter(reading_is_valid(added)))
        removed = store.cached(removed.filter(reading_is_valid(removed)))
        changed = store.cached(added.unionByName(removed))

        def current(days: list[str] | None = None) -> DataFrame:
            return _stored_readings(store, days)

        dims = read_table(spark, dimensions_dir, "sensors")
        days = distinct_slots(changed, day_slot("reading_time"))
        by_day = {
            "sensor_readings_watermarked": (sensors.sensor_readings_watermarked, "reading_time"),
            "hourly_temperature_stats": (sensors.hourly_temperature_stats, "hour"),
            "sensor_hour_temperature_sums": (sensors.sensor_hour_temperature_sums, "hour"),
        }
        for name, (view, time_col) in by_day.items():
            refresh_days(store, name, days, lambda d, view=view: view(current(d)), day_slot(time_col), batch_id)

        refresh_geo_readings(store, dims, days, batch_id)

        window_days = distinct_slots(sensors.battery_level_trends(changed), day_slot("window_start"))
        refresh_days(
            store, "battery_level_trends", window_days,
            lambda d: sensors.battery_level_trends(current(neighbour_days(d, 0, 1))), day_slot("window_start"), batch_id,
        )

        refresh_latest_per_sensor(store, added, removed, current, batch_id)
        refresh_temperature_anomalies(
            store, "temperature_anomalies", changed, current, store.slots("latest_sensor_readings"), batch_id
        )

    return process


def _stored_readings(store: BatchStore, days: list[str] | None = None) -> DataFrame:
    """Current readings, of some days only if given."""
    rows = _or_empty(store.read("latest_sensor_readings", SENSOR_READINGS, slots=days), SENSOR_READINGS)
    return rows.filter(reading_is_valid(rows))


def refresh_latest_per_sensor(store: BatchStore, added: DataFrame, removed: DataFrame, current, batch_id: int) -> None:
    """Keep each sensor's newest reading. New rows compete with the stored
    newest row; only a sensor whose stored newest reading was itself replaced
    is looked up again in the current table."""
    touched = added.select("sensor_id").union(removed.select("sensor_id")).distinct()
    stored = store.read("latest_reading_per_sensor")
    if stored is None:
        latest = sensors.latest_reading_per_sensor(added)
    else:
        lost = stored.join(removed.select("reading_id"), "reading_id", "left_semi").select("sensor_id").distinct()
        kept = stored.join(touched, "sensor_id", "left_semi").join(lost, "sensor_id", "left_anti")
        fresh = added.join(lost, "sensor_id", "left_anti").select(*kept.columns)
        rescanned = rows_of_groups(current(), lost, ["sensor_id"]).select(*kept.columns)
        latest = sensors.latest_reading_per_sensor(kept.unionByName(fresh).unionByName(rescanned))
    refresh_groups(store, "latest_reading_per_sensor", touched, ["sensor_id"], latest, batch_id)


def refresh_geo_readings(store: BatchStore, dims: DataFrame, days: list[str], batch_id: int) -> None:
    """Recompute the readings with position of ``days`` and of days with readings
    of sensors that moved."""
    days = sorted(set(days) | set(_days_of_changed_sensors(store, dims, batch_id)))
    refresh_days(
        store, "geo_readings", days, lambda d: sensors.geo_readings(_stored_readings(store, d), dims),
        day_slot("reading_time"), batch_id,
    )


def _days_of_changed_sensors(store: BatchStore, dims: DataFrame, batch_id: int) -> list[str]:
    """Days holding readings of sensors whose position or place changed since
    the last batch; keeps a snapshot of the sensor columns the views use."""
    cols = ["sensor_id", "latitude", "longitude", "location_name"]
    now = dims.select(*cols)
    before = store.read("sensor_snapshot")
    store.replace("sensor_snapshot", now, batch_id)
    if before is None:
        return []
    moved = now.exceptAll(before).select("sensor_id").union(before.exceptAll(now).select("sensor_id")).distinct()
    if moved.isEmpty():
        return []
    return distinct_slots(_stored_readings(store).join(moved, "sensor_id", "left_semi"), day_slot("reading_time"))


def finish_sensor_views(store: BatchStore, dims: DataFrame, maintenance: DataFrame, batch_id: int) -> None:
    """Views that join small per-sensor tables to the sensors and their
    maintenance as they are now."""
    refresh_geo_readings(store, dims, [], batch_id)
    sums = store.read("sensor_hour_temperature_sums")
    if sums is not None:
        store.replace("regional_temperature", sensors.regional_from_sums(sums, dims), batch_id)
    latest = _or_empty(store.read("latest_reading_per_sensor"), SENSOR_READINGS)
    store.replace("current_sensor_status", sensors.status_from_latest(latest, dims), batch_id)
    triage = sensors.maintenance_needed(dims, store.read("current_sensor_status"), maintenance)
    store.replace("maintenance_needed", triage, batch_id)


def sensor_views_stream(
    spark: SparkSession,
    input_path: str,
    dimensions_dir: str,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the eight sensor views current from a folder of reading files; one row per view with its row count."""
    root = job_root(spark, "sensor_views", input_path, target_dir)
    process = sensor_batch_processor(spark, dimensions_dir)
    store = run_until_caught_up(spark, input_path, "sensor_readings", root, process, max_files_per_trigger)
    # Done once per run, with or without new readings: sensors or maintenance may have changed.
    if store.last_batch >= 0:
        dims, maintenance = (read_table(spark, dimensions_dir, name) for name in ("sensors", "maintenance_events"))
        finish_sensor_views(store, dims, maintenance, store.last_batch)
        store.commit(store.last_batch)
    return view_counts(spark, store, jobs.SENSOR_VIEWS)


def process_anomaly_readings(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
    added, removed = upsert_by_day(store, "latest_sensor_readings", SENSOR_READINGS, "reading_id", "reading_time", batch, batch_id)
    changed = added.unionByName(removed)
    changed = changed.filter(reading_is_valid(changed))
    refresh_temperature_anomalies(
        store,
        "temperature_anomalies",
        changed,
        lambda days: _stored_readings(store, days),
        store.slots("latest_sensor_readings"),
        batch_id,
    )


def temperature_anomalies_stream(
    spark: SparkSession, input_path: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the temperature anomaly view current from a folder of reading files; returns the stored view."""
    root = job_root(spark, "temperature_anomalies", input_path, target_dir)
    store = run_until_caught_up(spark, input_path, "sensor_readings", root, process_anomaly_readings, max_files_per_trigger)
    nothing = sensors.temperature_anomalies(spark.createDataFrame([], SENSOR_READINGS))
    return _or_empty(store.read("temperature_anomalies"), nothing.schema)


# --- queries over a source folder ----------------------------------------------------


def text_views_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_views_stream(spark, table_files(source_dir, "sentence_source"))


def commerce_views_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce_views_stream(spark, table_files(source_dir, "user_events"), source_dir)


def sensor_views_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_views_stream(spark, table_files(source_dir, "sensor_readings"), source_dir)


def temperature_anomalies_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_anomalies_stream(spark, table_files(source_dir, "sensor_readings"))
