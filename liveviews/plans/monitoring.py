"""Monitoring of the sensor network: gaps in coverage, battery incidents, fast
changes, measurements that move together, and neighbours of urgent sensors.

All views read the *current* readings (see :mod:`liveviews.sources.current`).
Orders within a sensor are decided per sensor and hour; only one or two rows
of each hour take part in what spans hours, so a busy sensor is spread over
many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_mean
from liveviews.functions.time import MICROS_PER_HOUR, hour_of, micros_between, shift, to_micros
from liveviews.plans import sensors
from liveviews.session import cut_lineage
from liveviews.sources.current import load_current_readings
from liveviews.sources.tables import read_table

EARTH_RADIUS_KM = 6371.0
LOW_BATTERY = 20


def sensor_gap_report(readings: DataFrame) -> DataFrame:
    """Stretches of whole hours without readings between a sensor's first and last reading."""
    hours = readings.select("sensor_id", hour_of("reading_time").alias("hour")).distinct()
    following = F.lead("hour").over(Window.partitionBy("sensor_id").orderBy("hour"))
    gaps = hours.select("sensor_id", shift("hour", MICROS_PER_HOUR).alias("gap_start"), following.alias("gap_end"))
    return gaps.filter(F.col("gap_end") > F.col("gap_start")).select(
        "*", F.floor(micros_between("gap_start", "gap_end") / F.lit(MICROS_PER_HOUR)).cast("long").alias("gap_hours")
    )


def low_battery_incidents(readings: DataFrame, threshold: float = LOW_BATTERY) -> DataFrame:
    """Runs of consecutive moments with a battery below ``threshold``: when each
    opened, when the next good moment resolved it, its length and lowest level."""
    level = F.col("battery_level")
    moments = (
        readings.filter(level.isNotNull() & ~F.isnan(level))
        .groupBy("sensor_id", "reading_time")
        .agg(F.min("battery_level").alias("battery"))
        .withColumn("hour", hour_of("reading_time"))
        .withColumn("low", F.col("battery") < F.lit(threshold))
    )
    in_hour = Window.partitionBy("sensor_id", "hour").orderBy("reading_time")
    turns = F.coalesce(F.col("low") != F.lag("low").over(in_hour), F.lit(False)).cast("int")
    runs = (
        moments.withColumn("turns", turns)
        .withColumn("run", F.sum("turns").over(in_hour))
        .groupBy("sensor_id", "hour", "run", "low")
        .agg(
            F.min("reading_time").alias("start"),
            F.count(F.lit(1)).alias("moments"),
            F.min("battery").alias("lowest"),
        )
    )
    by_run = Window.partitionBy("sensor_id", "hour").orderBy("run")
    runs = runs.select("*", F.lead("start").over(by_run).alias("next_start"), (F.col("run") == 0).alias("first"))
    inner = runs.filter("low and not first and next_start is not null")

    # Only the first and last run of an hour can go on in another hour.
    edges = runs.filter("first or next_start is null")
    by_time = Window.partitionBy("sensor_id").orderBy("start")
    goes_on = F.col("first") & (F.col("low") == F.lag("low").over(by_time))
    edges = edges.select(
        "*",
        F.coalesce("next_start", F.lead("start").over(by_time)).alias("after"),
        F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1).alias("opens"),
    ).withColumn("incident", F.sum("opens").over(by_time))
    spanning = (
        edges.filter("low")
        .groupBy("sensor_id", "incident")
        .agg(
            F.min("start").alias("opened_at"),
            F.max_by("after", "start").alias("resolved_at"),
            F.sum("moments").alias("low_moments"),
            F.min("lowest").alias("lowest_battery"),
        )
        .drop("incident")
    )
    return spanning.unionByName(
        inner.select(
            "sensor_id",
            F.col("start").alias("opened_at"),
            F.col("next_start").alias("resolved_at"),
            F.col("moments").alias("low_moments"),
            F.col("lowest").alias("lowest_battery"),
        )
    )


def reading_rate_of_change(readings: DataFrame) -> DataFrame:
    """Change per hour of each reading since the previous one of the same sensor,
    type and unit. Readings at the same time never precede each other."""
    series = ["sensor_id", "reading_type", "reading_unit"]
    rows = readings.filter(F.col("reading_value").isNotNull()).select(
        *series, "reading_id", "reading_time", "reading_value", hour_of("reading_time").alias("hour")
    )
    said = F.struct("reading_time", "reading_id", "reading_value")
    # The last reading of an hour is handed on to the next hour that has any.
    last = rows.groupBy(*series, "hour").agg(F.max(said).alias("said"))
    next_hour = F.lead("hour").over(Window.partitionBy(*series).orderBy("hour"))
    handed_on = last.withColumn("hour", next_hour).filter("hour is not null").select(*series, "hour", "said", F.lit(False).alias("own"))
    both = rows.select(*series, "hour", said.alias("said"), F.lit(True).alias("own")).unionByName(handed_on)
    earlier = Window.partitionBy(*series, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("at", to_micros("said.reading_time")).withColumn("before", F.max("said").over(earlier))
    change = F.col("said.reading_value") - F.col("before.reading_value")
    hours = micros_between("before.reading_time", "said.reading_time") / F.lit(float(MICROS_PER_HOUR))
    return both.filter("own").select(
        "said.reading_id",
        "sensor_id",
        "reading_type",
        "said.reading_time",
        "said.reading_value",
        F.col("before.reading_value").alias("previous_value"),
        (change / hours).alias("change_per_hour"),
    )


def reading_type_correlation(readings: DataFrame, sensor_table: DataFrame) -> DataFrame:
    """Pearson correlation of the hourly means of two reading types at one place,
    over the hours that have both; null where one of them does not vary."""
    value = F.col("reading_value")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    means = (
        readings.filter(finite & F.col("reading_type").isNotNull())
        .join(sensor_table.select("sensor_id", "location_name"), "sensor_id")
        .groupBy("location_name", hour_of("reading_time").alias("hour"), "reading_type")
        .agg(exact_mean("reading_value").alias("mean"))
    )
    # One entry per reading type: a place and hour has a handful.
    found = F.sort_array(F.collect_list(F.struct("reading_type", "mean")))
    types = means.groupBy("location_name", "hour").agg(found.alias("types"))
    pairs = (
        types.select("location_name", "types", F.posexplode("types").alias("at", "a"))
        .select("location_name", "a", F.explode(F.slice("types", F.col("at") + 2, F.size("types"))).alias("b"))
        .select("location_name", F.col("a.reading_type").alias("type_a"), F.col("b.reading_type").alias("type_b"),
                F.col("a.mean").alias("x"), F.col("b.mean").alias("y"))
    )
    varies = (F.max("x") - F.min("x") >= 1e-6) & (F.max("y") - F.min("y") >= 1e-6)
    # By its definition, since corr() fails where all means of one side are equal.
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    return pairs.groupBy("location_name", "type_a", "type_b").agg(
        F.count(F.lit(1)).alias("hours"), F.when(varies, bounded).alias("correlation")
    )


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Haversine distance on a sphere; arguments in degrees."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    return F.asin(F.least(F.lit(1.0), F.sqrt(half))) * F.lit(2 * EARTH_RADIUS_KM)


def on_unit_sphere(places: DataFrame) -> DataFrame:
    """``places(latitude, longitude, ...)`` with their points ``x``, ``y``, ``z`` on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def cell_of(side: float) -> list[Column]:
    """The cube with edges of ``side`` that holds a point: ``cx``, ``cy``, ``cz``."""
    return [F.floor(F.col(axis) / F.lit(side)).alias(f"c{axis}") for axis in "xyz"]


def reach_km(side: float) -> float:
    """Distance up to which a cube and those touching it hold every place around a point."""
    return math.inf if side >= 2 else 2 * EARTH_RADIUS_KM * math.asin(side / 2) * (1 - 1e-9)


def nearby_pairs(asking: DataFrame, points: DataFrame, name: str, side: float) -> DataFrame:
    """Each row of ``asking`` with every other position of ``points`` in its own and the
    touching cubes: ``lat_b``, ``lon_b``, ``other`` (its ``name``) and ``distance_km``."""
    homes = points.select(
        F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), F.col(name).alias("other"), *cell_of(side)
    )
    cells = [f"c{axis}" for axis in "xyz"]
    asking = asking.select("*", *cell_of(side))
    for cell in cells:
        asking = asking.withColumn("step", F.explode(F.array(*map(F.lit, (-1, 0, 1))))).withColumn(cell, F.col(cell) + F.col("step"))
        asking = asking.drop("step")
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
    return asking.join(homes, cells).filter("latitude != lat_b or longitude != lon_b").withColumn("distance_km", km)


def nearest_places(places: DataFrame, first_cell: float = 2.0**-12, growth: int = 4) -> DataFrame:
    """``places(latitude, longitude, least_id)``, each position once, to the
    nearest other place: ``(latitude, longitude, nearest_id, distance_km)``.

    Positions are points on the unit sphere in a grid of cubes. A point whose best
    match within its own and the touching cubes is no further than a cube's side
    is done; the others go on with larger cubes, until one cube holds the sphere."""
    points = cut_lineage(on_unit_sphere(places))
    waiting, done, side = points, None, first_cell
    while True:
        best = (
            nearby_pairs(waiting, points, "least_id", side)
            .groupBy("latitude", "longitude")
            .agg(F.min(F.struct("distance_km", F.col("other").alias("nearest_id"))).alias("best"))
            .select("latitude", "longitude", "best.nearest_id", "best.distance_km")
        )
        found = cut_lineage(best.filter(F.col("distance_km") <= F.lit(reach_km(side))))
        done = found if done is None else done.unionByName(found)
        waiting = cut_lineage(waiting.join(found.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti"))
        if side >= 2 or waiting.isEmpty():
            return done
        side *= growth


def valid_positions(urgent: DataFrame) -> DataFrame:
    """Sensors whose latitude and longitude are on the globe, each position under one name."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return urgent.filter(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "sensor_id",
        "maintenance_priority",
        (lat + F.lit(0.0)).alias("latitude"),
        # -180 is 180, and a pole has no longitude.
        F.when(F.abs(lat) == 90, 0.0).when(lon == -180, 180.0).otherwise(lon + F.lit(0.0)).alias("longitude"),
    )


def urgent_sensor_neighbours(urgent: DataFrame) -> DataFrame:
    """The nearest other sensor in urgent need of maintenance for each of them;
    ties go to the smallest sensor_id. Sensors without a valid position are left out."""
    at = cut_lineage(valid_positions(urgent))
    places = cut_lineage(
        at.groupBy("latitude", "longitude").agg(
            F.min("sensor_id").alias("least_id"), F.count(F.lit(1)).alias("here")
        )
    )
    # The second smallest id serves the sensor that is itself the smallest here.
    second = (
        at.join(places.filter("here > 1"), ["latitude", "longitude"])
        .filter("sensor_id > least_id")
        .groupBy("latitude", "longitude")
        .agg(F.min("sensor_id").alias("second_id"))
    )
    nearest = nearest_places(places.select("latitude", "longitude", "least_id"))
    place = ["latitude", "longitude"]
    rows = at.join(places, place).join(second, place, "left").join(nearest, place, "left")
    shared = F.col("here") > 1
    neighbour = F.when(F.col("sensor_id") == F.col("least_id"), F.col("second_id")).otherwise(F.col("least_id"))
    return rows.select(
        "sensor_id",
        "maintenance_priority",
        F.when(shared, neighbour).otherwise(F.col("nearest_id")).alias("nearest_sensor_id"),
        F.when(shared, 0.0).otherwise(F.col("distance_km")).alias("distance_km"),
    )


# --- queries over a source folder ------------------------------------------------


def sensor_gap_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_gap_report(load_current_readings(spark, source_dir))


def low_battery_incidents_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return low_battery_incidents(load_current_readings(spark, source_dir))


def reading_rate_of_change_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_rate_of_change(load_current_readings(spark, source_dir))


def reading_type_correlation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_type_correlation(load_current_readings(spark, source_dir), read_table(spark, source_dir, "sensors"))


def urgent_sensor_neighbours_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return urgent_sensor_neighbours(sensors.urgent_maintenance_query(spark, source_dir))
