"""Feature store jobs: what was known at a point in time, and how sensors compare with their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_mean, exact_parts
from liveviews.functions.time import MICROS_PER_HOUR, hour_of, micros_between
from liveviews.plans.commerce import amount
from liveviews.sources.current import load_current_events, load_current_readings
from liveviews.sources.tables import read_table

#: Running totals of a user's history.
TOTALS = ["events", "sessions", "purchases", "spent", "spent_rest"]


def purchase_training_set(events: DataFrame) -> DataFrame:
    """Each session of each user with what was known about the user when it began,
    and whether it ended in a purchase.

    Totals before an instant are those of earlier hours plus those of the same hour
    up to the instant. So a window partition over events holds one hour of one user,
    and the one over a user's whole history sees a row per hour."""
    rows = events.filter(F.col("user_id").isNotNull())
    is_purchase = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    sessions = rows.filter(F.col("session_id").isNotNull()).groupBy("user_id", "session_id").agg(
        F.min("event_time").alias("t"), F.bool_or(is_purchase).alias("purchased")
    )
    spent, rest = exact_parts(F.when(is_purchase, amount()))
    steps = rows.select(
        "user_id", F.col("event_time").alias("t"), F.lit(1).alias("events"), is_purchase.cast("int").alias("purchases"),
        spent.alias("spent"), rest.alias("spent_rest"), F.col("event_time").alias("seen"),
    )
    # A session counts from its first event on, and asks for the totals before it.
    steps = steps.unionByName(sessions.withColumn("sessions", F.lit(1)), allowMissingColumns=True).withColumn("hour", hour_of("t"))

    hours = steps.groupBy("user_id", "hour").agg(*[F.sum(c).alias(c) for c in TOTALS], F.max("seen").alias("seen"))
    earlier_hours = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("user_id", "hour", *_totals_over(earlier_hours, "until_"))
    # A range up to the row before in time: rows of the same instant do not count.
    in_hour = Window.partitionBy("user_id", "hour").orderBy(micros_between("hour", "t")).rangeBetween(Window.unboundedPreceding, -1)
    asked = steps.select("user_id", "hour", "session_id", "t", "purchased", *_totals_over(in_hour, "within_"))
    known = asked.filter(F.col("session_id").isNotNull()).join(offsets, ["user_id", "hour"])

    def total(name: str) -> Column:
        parts = [F.col(f"until_{name}"), F.col(f"within_{name}")]
        zero = F.lit(0)
        return F.when(F.coalesce(*parts).isNotNull(), F.coalesce(parts[0], zero) + F.coalesce(parts[1], zero))

    last_seen = F.greatest("until_seen", "within_seen")
    return known.select(
        "user_id",
        "session_id",
        F.col("t").alias("session_start"),
        *[F.coalesce(total(c), F.lit(0)).cast("long").alias(f"{c}_before") for c in ("events", "sessions", "purchases")],
        (total("spent").cast("double") + total("spent_rest")).alias("spent_before"),
        (micros_between(last_seen, "t") / F.lit(float(MICROS_PER_HOUR))).alias("hours_since_last_event"),
        "purchased",
    )


def _totals_over(window, prefix: str) -> list[Column]:
    return [F.sum(c).over(window).alias(prefix + c) for c in TOTALS] + [F.max("seen").over(window).alias(f"{prefix}seen")]


def sensor_calibration_check(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Each sensor's daily values next to those of the other sensors at its place.

    Per hour, the values of a place are added up once, and what is left without the
    sensor's own value belongs to its peers; no pair of sensors is formed."""
    value = F.col("reading_value")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    places = sensors.filter(F.col("location_name").isNotNull()).select("sensor_id", "location_name")
    series = ["reading_type", "reading_unit", "hour"]
    hourly = (
        readings.filter(finite & F.col("reading_type").isNotNull())
        .groupBy("sensor_id", "reading_type", "reading_unit", hour_of("reading_time").alias("hour"))
        .agg(exact_mean(value).alias("value"))
        .join(places, "sensor_id")
    )
    whole, rest = exact_parts("value")
    hourly = hourly.withColumns({"whole": whole, "rest": rest})
    shared = ["location_name", *series]
    of_place = hourly.groupBy(*[F.col(c).alias(f"of_{c}") for c in shared]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("whole").alias("all_whole"), F.sum("rest").alias("all_rest")
    )
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in shared]
    peers = (F.col("all_whole") - F.col("whole")).cast("double") + (F.col("all_rest") - F.col("rest"))
    compared = hourly.join(of_place.filter("n > 1"), same).select(
        "sensor_id", "reading_type", "reading_unit", F.to_date("hour").alias("day"), "value",
        (peers / (F.col("n") - F.lit(1))).alias("peers"),
    )
    return compared.groupBy("sensor_id", "reading_type", "reading_unit", "day").agg(
        F.count(F.lit(1)).alias("hours"), exact_mean("value").alias("sensor_mean"), exact_mean("peers").alias("peers_mean")
    )


# --- queries over a source folder ----------------------------------------------------


def purchase_training_set_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_training_set(load_current_events(spark, source_dir))


def sensor_calibration_check_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_calibration_check(load_current_readings(spark, source_dir), read_table(spark, source_dir, "sensors"))
