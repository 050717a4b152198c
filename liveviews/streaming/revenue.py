"""Streaming revenue jobs: windows that are delivered once and never revised, and
each hour next to the same hour a week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_sum, safe_ratio
from liveviews.functions.time import MICROS_PER_DAY, add_micros, hour_of, parse_duration, shift, wall_clock
from liveviews.operators.windows import expand_to_windows, pane_start
from liveviews.plans.commerce import amount
from liveviews.schemas import USER_EVENTS
from liveviews.sources.current import event_is_valid, latest_versions
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import day_slot, distinct_slots, refresh_days, upsert_by_day
from liveviews.streaming.runner import job_root, run_until_caught_up, table_files

SIZE, SLIDE, DELAY = "1 hour", "5 minutes", "2 minutes"
WEEK_DAYS = 7

VERSION = "event_id string, user_id string, event_time timestamp_ntz, amount double, counts boolean, arrival_time timestamp_ntz"


def event_versions(events: DataFrame) -> DataFrame:
    """What revenue windows need of each version of an event. ``counts`` says
    whether the version is a purchase with a time."""
    counts = (F.col("event_type") == F.lit("purchase")) & F.col("event_time").isNotNull()
    return events.select(
        "event_id", "user_id", "event_time", amount().alias("amount"), F.coalesce(counts, F.lit(False)).alias("counts"), "arrival_time"
    )


def closing_windows(versions: DataFrame, since: Column, until: Column, delay: str = DELAY) -> DataFrame:
    """Revenue windows that close in ``[since, until)``, each from the versions that
    had arrived when it closed. ``since`` may be null: from the beginning."""
    once = versions.dropDuplicates(["event_id", "arrival_time"])
    replaced = F.lead("arrival_time").over(Window.partitionBy("event_id").orderBy("arrival_time"))
    purchases = once.withColumn("replaced_at", replaced).filter("counts").withColumn("pane", pane_start("event_time", SLIDE))
    copied = expand_to_windows(purchases, "pane", SIZE, SLIDE).withColumn("closed_at", shift("window_end", parse_duration(delay)))
    closed = F.col("closed_at")
    in_force = (F.col("arrival_time") <= closed) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > closed))
    due = copied.filter(in_force & (since.isNull() | (closed >= since)) & (closed < until))
    return due.groupBy("window_start", "window_end", "closed_at").agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.lit(1)).alias("purchase_count"),
        exact_sum("amount").alias("revenue"),
    )


def finalized_revenue_windows(
    spark: SparkSession,
    input_path: str,
    target_dir: str | None = None,
    delay: str = DELAY,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in every file now under ``input_path`` (files follow each other in arrival
    time) and return all windows delivered so far, each exactly once.

    Between batches only the latest version of each purchase in a window that is
    still open is kept, so the state does not grow with history."""

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        clock = store.read("clock")
        since = None if clock is None else clock.first()["seen"]
        newest = batch.agg(F.max("arrival_time")).first()[0]
        if newest is None or (since is not None and newest < since):
            newest = since
        if newest is None:
            return
        kept = store.read("open_purchases", spark.createDataFrame([], VERSION).schema)
        versions = event_versions(batch) if kept is None else event_versions(batch).unionByName(kept)
        versions = store.cached(versions)
        start = F.lit(None).cast("timestamp_ntz") if since is None else wall_clock(since)
        store.append("windows", closing_windows(versions, start, wall_clock(newest), delay), batch_id)
        last_close = add_micros(pane_start("event_time", SLIDE), F.lit(parse_duration(SIZE) + parse_duration(delay)))
        still_open = latest_versions(versions, "event_id").filter(F.col("counts") & (last_close >= wall_clock(newest)))
        store.replace("open_purchases", still_open, batch_id)
        store.replace("clock", spark.range(1).select(wall_clock(newest).alias("seen")), batch_id)

    name = f"finalized_revenue_{parse_duration(delay)}"
    store = run_until_caught_up(spark, input_path, "user_events", job_root(spark, name, input_path, target_dir), process, max_files_per_trigger)
    windows = store.read("windows")
    if windows is None:
        never = wall_clock("1970-01-01")
        windows = closing_windows(spark.createDataFrame([], VERSION), never, never, delay)
    return windows


def hourly_revenue(events: DataFrame) -> DataFrame:
    """Purchases and revenue per clock hour that has a purchase."""
    purchases = events.filter(F.col("event_type") == F.lit("purchase"))
    return purchases.groupBy(hour_of("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"), exact_sum(amount()).alias("revenue")
    )


def with_last_week(hours: DataFrame) -> DataFrame:
    """Each hour next to the one exactly seven days before it."""
    before = hours.select(
        shift("hour", WEEK_DAYS * MICROS_PER_DAY).alias("hour"),
        F.col("purchases").alias("last_week_purchases"),
        F.col("revenue").alias("last_week_revenue"),
    )
    return hours.join(before, "hour", "left").select(
        "hour",
        "purchases",
        "revenue",
        F.coalesce("last_week_purchases", F.lit(0)).cast("long").alias("last_week_purchases"),
        "last_week_revenue",
        safe_ratio("revenue", "last_week_revenue").alias("revenue_ratio"),
    )


def live_revenue_vs_last_week(
    spark: SparkSession, input_path: str, target_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load the files that exist at the first run as one table, carry on with later
    ones as a stream, and return each hour's revenue next to last week's.

    The first run lists its files and stores the list before it reads them. The
    stream skips exactly those, so a file that lands while the history loads comes
    with the stream, and a run that dies in between starts from the same list."""
    root = job_root(spark, "live_revenue", input_path, target_dir)

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        added, removed = upsert_by_day(store, "events", USER_EVENTS, "event_id", "event_time", batch, batch_id)
        changed = added.unionByName(removed).filter(F.col("event_type") == F.lit("purchase"))
        days = distinct_slots(changed.filter(event_is_valid(changed)), day_slot("event_time"))
        refresh_days(
            store, "hours", days, lambda d: hourly_revenue(store.read("events", USER_EVENTS, slots=d)), day_slot("hour"), batch_id
        )

    store = run_until_caught_up(spark, input_path, "user_events", root, process, max_files_per_trigger, history=True)
    hours = store.read("hours")
    return with_last_week(hourly_revenue(spark.createDataFrame([], USER_EVENTS)) if hours is None else hours)


# --- queries over a source folder ----------------------------------------------------


def finalized_revenue_windows_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return finalized_revenue_windows(spark, table_files(source_dir, "user_events"))


def live_revenue_vs_last_week_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return live_revenue_vs_last_week(spark, table_files(source_dir, "user_events"))
