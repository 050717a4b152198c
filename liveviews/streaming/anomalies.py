"""Incremental revision of the temperature anomaly view.

A reading's row depends on the 24 readings of its sensor before it. A new, late
or corrected reading therefore changes its own row and those of the next 24
readings, and these need 24 readings more as context. The number of temperature
readings per sensor and day is kept beside the view; it tells which days hold
all of these, so a batch reads and rewrites those days only, however long the
history is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liveviews.operators.latest import top_k_per_group
from liveviews.plans import sensors
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import day_slot, distinct_slots, refresh_days

LOOKBACK_ROWS = 24


def temperatures(readings: DataFrame) -> DataFrame:
    """The readings that the view is about."""
    placed = F.col("reading_time").isNotNull() & F.col("sensor_id").isNotNull()
    return readings.filter((F.col("reading_type") == F.lit("temperature")) & placed)


def changed_spans(changed: DataFrame) -> DataFrame:
    """First and last changed time of each sensor with changed temperatures."""
    times = F.min("reading_time").alias("first"), F.max("reading_time").alias("last")
    return temperatures(changed).groupBy("sensor_id").agg(*times)


def days_around(counts: DataFrame, spans: DataFrame, rows: int = LOOKBACK_ROWS) -> DataFrame:
    """``counts(sensor_id, day, readings)`` reduced to the days from a sensor's first
    to its last change and, on either side, the nearest days that hold ``rows`` readings."""
    first, last = F.to_date("first"), F.to_date("last")
    side = F.when(F.col("day") < first, -1).when(F.col("day") > last, 1).otherwise(0)
    nearer = Window.partitionBy("sensor_id", "side").orderBy(F.abs(F.datediff("day", first))).rowsBetween(Window.unboundedPreceding, -1)
    sided = counts.join(spans, "sensor_id").withColumn("side", side)
    return sided.withColumn("nearer", F.coalesce(F.sum("readings").over(nearer), F.lit(0))).filter(
        (F.col("side") == 0) | (F.col("nearer") < rows)
    )


def anomaly_revision(spans: DataFrame, readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each sensor the times between which its rows change (``until`` is null if
    that is to the end), and the recomputed rows between them."""
    temps = temperatures(readings).select("sensor_id", "reading_time", "reading_id", "reading_value", "reading_type")
    touched = temps.join(spans, "sensor_id")
    time, earliest_first = F.col("reading_time"), [F.col("reading_time"), F.col("reading_id")]
    following = top_k_per_group(touched.filter(time > F.col("last")), ["sensor_id"], earliest_first, LOOKBACK_ROWS)
    ends = following.filter(F.col("rank") == LOOKBACK_ROWS).select("sensor_id", time.alias("until"))
    revised = spans.join(ends, "sensor_id", "left").select("sensor_id", F.col("first").alias("since"), "until")

    latest_first = [c.desc() for c in earliest_first]
    context = top_k_per_group(touched.filter(time < F.col("first")), ["sensor_id"], latest_first, LOOKBACK_ROWS)
    rows = touched.filter(time >= F.col("first")).unionByName(context.drop("rank")).drop("first", "last")
    bounded = rows.join(revised, "sensor_id").filter(F.col("until").isNull() | (time <= F.col("until")))
    recomputed = sensors.temperature_anomalies(bounded.drop("since", "until"))
    return revised, recomputed.join(revised, "sensor_id").filter(_in_span()).drop("since", "until")


def _in_span():
    time = F.col("reading_time")
    return (time >= F.col("since")) & (F.col("until").isNull() | (time <= F.col("until")))


def refresh_temperature_anomalies(
    store: BatchStore, table: str, changed: DataFrame, readings_of: Callable[[list[str]], DataFrame], all_days: list[str], batch_id: int
) -> None:
    """Replace the rows that the ``changed`` readings affect. ``readings_of(days)`` gives
    the current readings of some of the stored ``all_days``."""
    slot, counted = day_slot("reading_time"), f"{table}_days"
    spans = store.cached(changed_spans(changed))
    changed_days = distinct_slots(temperatures(changed), slot)
    if not changed_days:
        return
    refresh_days(
        store,
        counted,
        changed_days if store.slots(counted) else all_days,
        lambda days: temperatures(readings_of(days))
        .groupBy("sensor_id", F.to_date("reading_time").alias("day"))
        .agg(F.count("*").alias("readings")),
        F.col("day").cast("string"),
        batch_id,
    )
    counts = store.read(counted)
    around = distinct_slots(days_around(counts, spans), F.col("day").cast("string")) if counts is not None else []
    days = sorted({*changed_days, *around})

    revised, recomputed = (store.cached(df) for df in anomaly_revision(spans, readings_of(days)))
    touched = set(distinct_slots(recomputed, slot))
    old = store.read(table, slots=days)
    if old is not None:
        touched |= set(distinct_slots(old.join(revised, "sensor_id").filter(_in_span()), slot))
    if not touched:
        return
    content, old = recomputed, store.read(table, slots=sorted(touched))
    if old is not None:
        kept = old.join(revised, "sensor_id", "left").filter(F.col("since").isNull() | ~_in_span())
        content = kept.drop("since", "until").unionByName(recomputed)
    store.replace_slots(table, content, slot, sorted(touched), batch_id)
