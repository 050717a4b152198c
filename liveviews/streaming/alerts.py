"""Streaming alert jobs: checkouts that were left unpaid and sensors that fell silent.

Both must take back what they said: a late purchase pays for a checkout, and a
late or corrected reading ends, moves or removes a silence. A watermark would
drop such rows. So each batch is merged into the stored current rows, and only
days near a changed row are looked at again. Whether an alert is due is decided
when the alerts are read, by the newest time seen so far; nothing has to arrive
for the silent sensor or the session itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.payload import json_number
from liveviews.functions.time import MICROS_PER_DAY, add_micros, floor_micros, parse_duration, shift, to_micros
from liveviews.schemas import SENSOR_READINGS, USER_EVENTS
from liveviews.sources.current import event_is_valid, reading_is_valid
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import day_slot, distinct_slots, neighbour_days, refresh_days, upsert_by_day
from liveviews.streaming.runner import job_root, run_until_caught_up, table_files

HORIZON = "30 minutes"
SILENCE_DAYS = 1
SILENCE_NOTE = "No data received for over 24 hours"


def newest_time(store: BatchStore, table: str, schema, time_col: str) -> Column:
    """The greatest time stored, looked up in the newest day only."""
    days = [d for d in store.slots(table) if d[:1].isdigit()]
    if not days:
        return F.lit(None).cast("timestamp_ntz")
    return store.read(table, schema, slots=[max(days)]).agg(F.max(time_col)).scalar()


# --- abandoned checkouts -------------------------------------------------------------


def unpaid_checkouts(events: DataFrame, horizon: str = HORIZON) -> DataFrame:
    """Checkouts of a session that no purchase of it followed within ``horizon``.

    Purchases are also sent to the stretch of time before their own, where they
    may pay for a checkout. So a window partition holds two such stretches of one
    session, however long or busy the session is."""
    span = parse_duration(horizon)
    steps = events.filter(F.col("session_id").isNotNull() & F.col("event_type").isin("checkout", "purchase"))
    is_purchase = F.col("event_type") == F.lit("purchase")
    stretch = floor_micros(F.col("t"), span)
    places = F.when(is_purchase, F.array(stretch, stretch - F.lit(span))).otherwise(F.array(stretch))
    spread = steps.withColumn("t", to_micros("event_time")).withColumn("stretch", F.explode(places))
    later = Window.partitionBy("session_id", "stretch").orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, 0)
    paid_at = F.min(F.when(is_purchase, F.col("t"))).over(later)
    open_ = spread.withColumn("paid_at", paid_at).filter(
        ~is_purchase & (F.col("paid_at").isNull() | (F.col("paid_at") > F.col("t") + F.lit(span)))
    )
    return open_.select(
        F.col("event_id").alias("checkout_event_id"),
        "session_id",
        "user_id",
        F.col("event_time").alias("checkout_time"),
        shift("event_time", span).alias("abandoned_at"),
        json_number("event_data", "cart_value").alias("cart_value"),
    )


def abandoned_checkouts(
    spark: SparkSession,
    input_path: str,
    target_dir: str | None = None,
    horizon: str = HORIZON,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every file now under ``input_path`` and return the checkouts whose
    ``horizon`` has passed without a purchase. Stops and restarts lose and repeat nothing."""
    days_ahead = -(-parse_duration(horizon) // MICROS_PER_DAY)

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        added, removed = upsert_by_day(store, "events", USER_EVENTS, "event_id", "event_time", batch, batch_id)
        changed = added.unionByName(removed).filter(F.col("event_type").isin("checkout", "purchase"))
        changed = changed.filter(event_is_valid(changed))
        # A purchase decides about checkouts of its own day and just before it.
        days = neighbour_days(distinct_slots(changed, day_slot("event_time")), before=days_ahead)
        refresh_days(
            store,
            "unpaid",
            days,
            lambda d: unpaid_checkouts(store.read("events", USER_EVENTS, slots=neighbour_days(d, after=days_ahead)), horizon),
            day_slot("checkout_time"),
            batch_id,
        )

    name = f"abandoned_checkouts_{parse_duration(horizon)}"
    store = run_until_caught_up(spark, input_path, "user_events", job_root(spark, name, input_path, target_dir), process, max_files_per_trigger)
    unpaid = store.read("unpaid")
    if unpaid is None:
        unpaid = unpaid_checkouts(spark.createDataFrame([], USER_EVENTS), horizon)
    return unpaid.filter(F.col("abandoned_at") < newest_time(store, "events", USER_EVENTS, "event_time"))


# --- silent sensors ------------------------------------------------------------------


def reading_days(readings: DataFrame) -> DataFrame:
    """First and last reading of every sensor and day. A silence of a day or more
    begins with the last reading of a day and ends with the first of another."""
    return readings.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(
        F.min("reading_time").alias("first_time"), F.max(F.struct("reading_time", "reading_id")).alias("last")
    )


def silences(days: DataFrame, newest: Column) -> DataFrame:
    """A critical alert for every silence of more than a day among ``days``, resolved if
    the sensor came back. ``newest`` is the latest reading time of any sensor."""
    back = F.lead("first_time").over(Window.partitionBy("sensor_id").orderBy("day"))
    rows = days.select("sensor_id", F.col("last.reading_time").alias("seen"), F.col("last.reading_id").alias("reading_id"), back.alias("back"))
    due = add_micros("seen", F.lit(SILENCE_DAYS * MICROS_PER_DAY))
    silent = rows.withColumn("due", due).filter((F.col("due") < newest) & (F.col("back").isNull() | (F.col("back") > F.col("due"))))
    return silent.select(
        F.concat(F.lit("connection_lost:"), "reading_id").alias("alert_id"),
        "sensor_id",
        F.lit("connection_lost").alias("alert_type"),
        F.lit("critical").alias("severity"),
        F.col("due").alias("alert_time"),
        F.col("back").alias("resolved_time"),
        F.col("back").isNotNull().alias("is_resolved"),
        F.lit(SILENCE_NOTE).alias("notes"),
    )


def connection_lost_alerts(
    spark: SparkSession, input_path: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take in every file now under ``input_path`` and return the alerts for
    sensors that fell silent for over 24 hours, resolved where they returned."""

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        added, removed = upsert_by_day(store, "readings", SENSOR_READINGS, "reading_id", "reading_time", batch, batch_id)
        changed = added.unionByName(removed)
        days = distinct_slots(changed.filter(reading_is_valid(changed)), day_slot("reading_time"))

        def recompute(touched: list[str]) -> DataFrame:
            rows = store.read("readings", SENSOR_READINGS, slots=touched)
            return reading_days(rows.filter(reading_is_valid(rows)))

        refresh_days(store, "reading_days", days, recompute, F.col("day").cast("string"), batch_id)

    root = job_root(spark, "connection_lost", input_path, target_dir)
    store = run_until_caught_up(spark, input_path, "sensor_readings", root, process, max_files_per_trigger)
    days = store.read("reading_days")
    if days is None:
        days = reading_days(spark.createDataFrame([], SENSOR_READINGS))
    return silences(days, days.agg(F.max("last.reading_time")).scalar())


# --- queries over a source folder ----------------------------------------------------


def abandoned_checkouts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return abandoned_checkouts(spark, table_files(source_dir, "user_events"))


def connection_lost_alerts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return connection_lost_alerts(spark, table_files(source_dir, "sensor_readings"))
