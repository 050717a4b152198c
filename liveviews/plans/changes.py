"""Change records of the live sensor status, for systems that keep a copy of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.sources.tables import read_table
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import day_slot, distinct_slots
from liveviews.streaming.runner import job_root, table_files

READING = ["reading_time", "reading_id", "reading_type", "reading_value", "reading_unit", "battery_level", "signal_strength"]
#: Columns of the sensor status after ``sensor_id``.
STATUS = [
    "sensor_type", "location_name", "latitude", "longitude", "reading_type", "reading_value",
    "reading_unit", "battery_level", "signal_strength", "reading_time", "status",
]


def latest_reading_by_day(raw_readings: DataFrame) -> DataFrame:
    """The newest reading of each sensor as known at the end of an arrival day:
    ``(sensor_id, batch_date, latest)``, for every day on which it may have changed.

    A version of a reading is in force from its arrival day until the day its next
    version arrives. Versions never replaced can only be overtaken, so a running
    maximum serves for them. The few that are replaced later are repeated for each
    day they were in force. All are reduced to one per sensor and stretch of days first."""
    day = F.to_date("arrival_time")
    last_of_day = Window.partitionBy("reading_id", "arrived").orderBy(F.desc("arrival_time"))
    versions = raw_readings.withColumn("arrived", day).withColumn("r", F.row_number().over(last_of_day)).filter("r = 1")
    replaced = F.lead("arrived").over(Window.partitionBy("reading_id").orderBy("arrived"))
    in_force = versions.withColumn("replaced", replaced).filter("sensor_id is not null and reading_time is not null")
    best = in_force.groupBy("sensor_id", "arrived", "replaced").agg(F.max(F.struct(*READING)).alias("best"))

    nothing = F.lit(None).cast(best.schema["best"].dataType)
    lasting = best.filter("replaced is null").select("sensor_id", F.col("arrived").alias("batch_date"), F.col("best").alias("lasting"), nothing.alias("passing"))
    passing = best.filter("replaced is not null").select(
        "sensor_id",
        F.explode(F.sequence("arrived", "replaced")).alias("batch_date"),
        nothing.alias("lasting"),
        "best",
        "replaced",
    )
    passing = passing.select("sensor_id", "batch_date", "lasting", F.when(F.col("batch_date") < F.col("replaced"), F.col("best")).alias("passing"))
    days = lasting.unionByName(passing).groupBy("sensor_id", "batch_date").agg(F.max("lasting").alias("lasting"), F.max("passing").alias("passing"))
    so_far = F.max("lasting").over(Window.partitionBy("sensor_id").orderBy("batch_date"))
    return days.select("sensor_id", "batch_date", F.greatest(so_far, F.col("passing")).alias("latest"))


def sensor_status_changes(raw_readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Insert, update and delete records between the sensor status after each arrival
    day and the one before. Applied in order of ``batch_date`` to an empty table, they
    give the status after every day."""
    known = latest_reading_by_day(raw_readings).select("sensor_id", "batch_date", F.col("latest").isNotNull().alias("present"), "latest.*")
    placed = known.join(sensors.select("sensor_id", "sensor_type", "location_name", "latitude", "longitude", "status"), "sensor_id")
    now = F.when(F.col("present"), F.struct(*STATUS))
    states = placed.select("sensor_id", "batch_date", now.alias("new"))
    before = F.lag("new").over(Window.partitionBy("sensor_id").orderBy("batch_date"))
    changed = states.withColumn("old", before).filter(~F.col("new").eqNullSafe(F.col("old")))

    def record(name: str, side: str):
        return F.struct(F.lit(name).alias("change"), F.col(side).alias("row"))

    records = (
        F.when(F.col("old").isNull(), F.array(record("insert", "new")))
        .when(F.col("new").isNull(), F.array(record("delete", "old")))
        .otherwise(F.array(record("update_before", "old"), record("update_after", "new")))
    )
    out = changed.select("batch_date", "sensor_id", F.inline(records))
    return out.select("batch_date", "change", "sensor_id", *[F.col("row").getField(c).alias(c) for c in STATUS])


def deliver_status_changes(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the change records to files, one folder per arrival day, and return all
    that were delivered. Days delivered by an earlier run are left alone."""
    path = table_files(source_dir, "sensor_readings")
    store = BatchStore(spark, f"{job_root(spark, 'sensor_status_changes', path, target_dir)}/delivered")
    raw = read_table(spark, source_dir, "sensor_readings")
    changes = sensor_status_changes(raw, read_table(spark, source_dir, "sensors"))
    done = set(store.slots("changes"))
    due = [d for d in distinct_slots(raw, day_slot("arrival_time")) if d not in done]
    if due:
        batch = store.last_batch + 1
        fresh = changes.filter(F.col("batch_date").cast("string").isin(due))
        store.replace_slots("changes", fresh, F.col("batch_date").cast("string"), due, batch)
        store.commit(batch)
    delivered = store.read("changes")
    return changes.limit(0) if delivered is None else delivered.select(*changes.columns)


def sensor_status_changes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return deliver_status_changes(spark, source_dir)
