"""Learned scores on the event tables, trained and applied with Spark ML.

Features are built with DataFrame aggregates; models are Spark ML estimators
whose training passes are distributed aggregations, so neither the features
nor the training data pass through the driver. Training reads its examples many
times, so they are stored once, and no pass works them out from the events again.

* purchase propensity: will an open session end in a purchase?
* sensor failure: will a sensor need a repair within the next days?
* temperature forecast: next-hour mean temperature of each sensor.
* custom scoring: a user's pandas function over every event row.

Each ``*_model_data`` function returns the labelled examples and the rows to
score, so tests can measure held-out accuracy on the same features.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.time import MICROS_PER_HOUR, micros_between, parse_duration, shift
from liveviews.operators.scoring import engagement_score, reading_deviation, score
from liveviews.plans import commerce, sensors
from liveviews.session import cut_lineage
from liveviews.sources.current import load_current_events, load_current_readings
from liveviews.sources.tables import read_table

SESSION_FEATURES = ["events", "pageviews", "product_views", "cart_adds", "cart_removes", "checkouts", "minutes", "products"]


def _t(event_type: str):
    return F.col("event_type") == F.lit(event_type)


def session_model_data(events: DataFrame, users: DataFrame, idle: str = "30 minutes") -> tuple[DataFrame, DataFrame]:
    """Finished sessions, labelled, and open sessions, with features from the events
    before the session's first purchase (so the label does not leak). A session is
    open while its last event is at most ``idle`` older than the newest event and
    it has no purchase; how it ends is unknown, so nothing is learned from it."""
    events = cut_lineage(events.select("session_id", "user_id", "event_type", "event_time", "product_id", "device_type"))
    s = events.filter(F.col("session_id").isNotNull())
    first_buy = s.filter(_t("purchase")).groupBy("session_id").agg(F.min("event_time").alias("bought_at"))
    before = s.join(first_buy, "session_id", "left").filter(
        F.col("bought_at").isNull() | (F.col("event_time") < F.col("bought_at"))
    )
    feats = before.groupBy("session_id").agg(
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_if(_t("pageview")).cast("double").alias("pageviews"),
        F.count_if(_t("product_view")).cast("double").alias("product_views"),
        F.count_if(_t("add_to_cart")).cast("double").alias("cart_adds"),
        F.count_if(_t("remove_from_cart")).cast("double").alias("cart_removes"),
        F.count_if(_t("checkout")).cast("double").alias("checkouts"),
        (micros_between(F.min("event_time"), F.max("event_time")) / F.lit(60e6)).alias("minutes"),
        F.count_distinct("product_id").cast("double").alias("products"),
        F.max_by("user_id", "event_time").alias("user_id"),
        F.max_by("device_type", "event_time").alias("device"),
        F.max("event_time").alias("last_event_time"),
    )
    labelled = feats.join(first_buy.select("session_id", F.lit(1.0).alias("label")), "session_id", "left").fillna(
        {"label": 0.0}
    )
    profile = users.select("user_id", F.coalesce("country", F.lit("unknown")).alias("country"))
    labelled = labelled.join(profile, "user_id", "left").fillna({"country": "unknown", "device": "unknown"})
    recent = F.col("last_event_time") >= shift(events.agg(F.max("event_time")).scalar(), -parse_duration(idle))
    sessions = cut_lineage(labelled.withColumn("is_open", (F.col("label") == F.lit(0.0)) & recent))
    return sessions.filter("not is_open").drop("is_open"), sessions.filter("is_open").drop("is_open")


def _classifier(features: list[str], categorical: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    assembler = VectorAssembler(inputCols=features + [f"{c}_idx" for c in categorical], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, assembler, model])


def purchase_propensity(events: DataFrame, users: DataFrame) -> DataFrame:
    """Open sessions (no purchase yet) with their probability of purchasing."""
    labelled, open_sessions = session_model_data(events, users)
    model = _classifier(SESSION_FEATURES, ["device", "country"]).fit(labelled)
    scored = model.transform(open_sessions)
    return scored.select(
        "session_id", "user_id", "events", "cart_adds", "checkouts",
        vector_to_array("probability")[1].alias("purchase_probability"),
    )


FAILURE_FEATURES = ["readings", "min_battery", "avg_battery", "avg_signal", "min_signal", "value_spread", "days_since_service", "days_installed"]
FAILURE_KINDS = ["sensor_type", "battery_type"]


def sensor_day_model_data(
    readings: DataFrame, devices: DataFrame, maintenance: DataFrame, horizon_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Sensor-days labelled 1 when a repair follows within ``horizon_days``;
    the second frame holds each sensor's last day, to score. ``devices`` tells how
    old a sensor is and of which kind; one that it does not list counts as new and unknown."""
    days = readings.groupBy("sensor_id", F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("readings"),
        F.min("battery_level").alias("min_battery"),
        F.avg("battery_level").alias("avg_battery"),
        F.avg("signal_strength").alias("avg_signal"),
        F.min("signal_strength").cast("double").alias("min_signal"),
        F.stddev_pop("reading_value").alias("value_spread"),
    )
    visits = maintenance.filter(F.col("event_time").isNotNull() & F.col("sensor_id").isNotNull()).select(
        "sensor_id", F.to_date("event_time").alias("day"), F.lower(F.trim("event_type")).alias("kind")
    )
    # One ordered series per sensor of its days and visits (a visit sorts
    # before a day row of the same date). The next repair strictly after a day
    # labels it; the last visit on or before it gives its age. Rows are
    # sensor-days, not readings, so a busy sensor adds no skew here.
    series = days.withColumn("is_day", F.lit(1)).unionByName(visits.withColumn("is_day", F.lit(0)), allowMissingColumns=True)
    order = Window.partitionBy("sensor_id").orderBy("day", "is_day")
    repair_day = F.when(F.col("kind") == F.lit("repair"), F.col("day"))
    visit_day = F.when(F.col("is_day") == F.lit(0), F.col("day"))
    series = series.select(
        "*",
        F.first(repair_day, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("next_repair"),
        F.last(visit_day, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("last_visit"),
    )
    out = series.filter(F.col("is_day") == F.lit(1)).drop("is_day", "kind")
    soon = F.col("next_repair").isNotNull() & (F.col("next_repair") <= F.date_add("day", horizon_days))
    out = out.withColumn("label", F.when(soon, F.lit(1.0)).otherwise(F.lit(0.0)))
    out = out.withColumn("days_since_service", F.coalesce(F.datediff("day", "last_visit").cast("double"), F.lit(365.0)))
    described = devices.groupBy("sensor_id").agg(F.min("installation_date").alias("installed"), *[F.max(c).alias(c) for c in FAILURE_KINDS])
    out = out.join(described, "sensor_id", "left").withColumn("days_installed", F.datediff("day", "installed").cast("double"))
    out = cut_lineage(out.drop("installed").fillna(0.0, subset=FAILURE_FEATURES).fillna("unknown", subset=FAILURE_KINDS))
    newest = out.agg(F.max("day")).scalar()
    horizon_start = F.date_sub(newest, horizon_days)
    train = out.filter(F.col("day") <= horizon_start)
    last_day = Window.partitionBy("sensor_id").orderBy(F.col("day").desc())
    current = out.withColumn("__r", F.row_number().over(last_day)).filter("__r = 1").drop("__r")
    return train, current


def sensor_failure_prediction(
    readings: DataFrame, devices: DataFrame, maintenance: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Each sensor's probability of needing a repair within ``horizon_days``
    after its newest day of readings."""
    train, current = sensor_day_model_data(readings, devices, maintenance, horizon_days)
    model = _classifier(FAILURE_FEATURES, FAILURE_KINDS).fit(train)
    return model.transform(current).select(
        "sensor_id", F.col("day").alias("as_of_day"), "min_battery", "days_since_service",
        vector_to_array("probability")[1].alias("repair_probability"),
    )


FORECAST_FEATURES = ["lag1", "lag2", "lag24", "sensor_mean", "day_sin", "day_cos"]


def _time_of_day(hour: str) -> dict[str, Column]:
    """The hour as a point on the day's circle, for the daily course of temperatures."""
    angle = F.hour(hour) * F.lit(math.pi / 12)
    return {"day_sin": F.sin(angle), "day_cos": F.cos(angle)}


def hourly_means(readings: DataFrame) -> DataFrame:
    """Mean temperature ``y`` of every sensor and hour that has one."""
    hourly = sensors.hourly_temperature_stats(readings).select("sensor_id", "hour", F.col("avg_temp").alias("y"))
    return hourly.filter(F.col("y").isNotNull())


def hourly_forecast_data(readings: DataFrame) -> DataFrame:
    """Examples to learn a sensor's next hourly mean temperature from."""
    return with_lags(cut_lineage(hourly_means(readings)))


def with_lags(hourly: DataFrame) -> DataFrame:
    """Hourly mean temperature per sensor with lagged features.

    Lags are looked up by clock hour (a missing hour gives NULL and falls back
    to the sensor's mean), through equi-joins on (sensor, hour) rather than a
    per-sensor window, so a very busy sensor is spread over many tasks.
    """
    # The mean so far: an hour may not know itself or what follows. One row per hour of a sensor.
    earlier = Window.partitionBy("sensor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    out = hourly.withColumn("sensor_mean", F.avg("y").over(earlier)).filter(F.col("sensor_mean").isNotNull())
    for lag in (1, 2, 24):
        shifted = hourly.select(
            "sensor_id", shift("hour", lag * MICROS_PER_HOUR).alias("hour"), F.col("y").alias(f"lag{lag}")
        )
        out = out.join(shifted, ["sensor_id", "hour"], "left")
    for lag in (1, 2, 24):
        out = out.withColumn(f"lag{lag}", F.coalesce(f"lag{lag}", "sensor_mean"))
    return out.withColumns(_time_of_day("hour"))


def temperature_forecast(readings: DataFrame) -> DataFrame:
    """Next-hour mean temperature of each sensor from a linear model on its
    recent hourly means, same hour yesterday and long-run mean."""
    hourly = cut_lineage(hourly_means(readings))
    data = cut_lineage(with_lags(hourly))
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="y", regParam=0.01)]).fit(data)
    feats = hourly.groupBy("sensor_id").agg(
        shift(F.max("hour"), MICROS_PER_HOUR).alias("forecast_hour"), F.avg("y").alias("sensor_mean")
    )
    for lag in (1, 2, 24):
        prev = hourly.select("sensor_id", shift("hour", lag * MICROS_PER_HOUR).alias("forecast_hour"), F.col("y").alias(f"lag{lag}"))
        feats = feats.join(prev, ["sensor_id", "forecast_hour"], "left").withColumn(
            f"lag{lag}", F.coalesce(f"lag{lag}", "sensor_mean")
        )
    feats = feats.withColumns(_time_of_day("forecast_hour"))
    return model.transform(feats).select("sensor_id", "forecast_hour", F.col("prediction").alias("forecast_temp"))


# --- queries over a source folder ------------------------------------------------


def purchase_propensity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_propensity(load_current_events(spark, source_dir), read_table(spark, source_dir, "users"))


def sensor_failure_prediction_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_failure_prediction(
        load_current_readings(spark, source_dir),
        read_table(spark, source_dir, "sensors"),
        read_table(spark, source_dir, "maintenance_events"),
    )


def temperature_forecast_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_forecast(load_current_readings(spark, source_dir))



def custom_scoring(events: DataFrame, readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Example of user-supplied scoring over both event tables: an engagement
    score per clickstream event and, per reading, its distance from the sensor's
    temperature baseline; other readings and sensors without a baseline get a
    NULL score. Any pandas function can take their place."""
    scored_events = score(
        events.withColumn("amount", commerce.amount()), engagement_score, ["event_type", "amount"]
    ).select(F.lit("user_events").alias("table_name"), F.col("event_id").alias("row_id"), "score")
    usual = F.when(F.col("reading_type") == F.lit("temperature"), F.col("baseline")).alias("baseline")
    compared = readings.join(baselines.select("sensor_id", "baseline"), "sensor_id", "left").select(
        "reading_id", "reading_value", usual
    )
    scored_readings = score(compared, reading_deviation, ["reading_value", "baseline"]).select(
        F.lit("sensor_readings").alias("table_name"), F.col("reading_id").alias("row_id"), "score"
    )
    return scored_events.unionByName(scored_readings)


def custom_scoring_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return custom_scoring(
        load_current_events(spark, source_dir),
        load_current_readings(spark, source_dir),
        read_table(spark, source_dir, "sensor_baselines"),
    )
