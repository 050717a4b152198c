"""Sensor pipeline: latest status, hourly rollups, battery trends, anomalies,
maintenance triage and alert rules.

Views read the *current* readings (one row per reading_id, latest version,
with reading time and sensor). Reading types compare exactly. Measurements are
aggregated per sensor before the sensor dimension is joined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_mean, exact_sum, one_decimal, partial_sum, total_sum
from liveviews.functions.payload import json_number
from liveviews.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hour_of,
    micros_between,
    wall_clock,
    parse_duration,
    shift,
    to_micros,
    week_start,
)
from liveviews.operators.joins import asof_join
from liveviews.operators.latest import latest_per_key
from liveviews.operators.ranges import trailing_statistics
from liveviews.operators.trailing import bucket_window, own_rows, with_row_context
from liveviews.operators.windows import expand_to_windows, pane_start
from liveviews.schemas import ALERTS
from liveviews.sources.current import load_current_readings
from liveviews.sources.store import read_latest, table_root, write_version
from liveviews.sources.tables import read_table

# The "watermark" of the readings stream: reading time moved back 1 minute.
SENSOR_DELAY_MICROS = MICROS_PER_MINUTE

READING_COLUMNS = [
    "reading_id",
    "sensor_id",
    "reading_type",
    "reading_value",
    "reading_unit",
    "battery_level",
    "signal_strength",
    "reading_time",
    "reading_data",
]

# Top-level payload keys that reading_payload_flat turns into columns.
PAYLOAD_KEYS = ["humidity", "pressure", "temperature", "altitude", "pm25", "pm10", "o3", "no2", "depth", "direction"]

# Triage thresholds: battery percent, signal dBm and sensor age.
BATTERY_CRITICAL = 20
BATTERY_LOW = 40
SIGNAL_WEAK = -90
INSPECTION_AGE_DAYS = 365


def _is_temperature() -> Column:
    return F.col("reading_type") == F.lit("temperature")


# --- the eight views -------------------------------------------------------------


def sensor_readings_watermarked(readings: DataFrame, delay_micros: int = SENSOR_DELAY_MICROS) -> DataFrame:
    """Current readings with ``reading_time_watermark``, the reading time moved back by the delay."""
    return readings.select(*READING_COLUMNS, shift("reading_time", -delay_micros).alias("reading_time_watermark"))


def latest_reading_per_sensor(readings: DataFrame) -> DataFrame:
    """Newest reading of each sensor; ties on time go to the greatest reading_id."""
    return latest_per_key(readings, ["sensor_id"], [F.col("reading_time").desc(), F.col("reading_id").desc()])


def current_sensor_status(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Newest reading of every known sensor, with the sensor's type, place and status."""
    return status_from_latest(latest_reading_per_sensor(readings), sensors)


def status_from_latest(latest: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join each sensor's newest reading to the sensor's dimension row."""
    latest = latest.select(
        "sensor_id", "reading_type", "reading_value", "reading_unit", "battery_level", "signal_strength", "reading_time"
    )
    dims = sensors.select("sensor_id", "sensor_type", "location_name", "latitude", "longitude", "status")
    joined = latest.join(dims, "sensor_id", "inner")
    return joined.select(
        "sensor_id",
        "sensor_type",
        "location_name",
        "latitude",
        "longitude",
        "reading_type",
        "reading_value",
        "reading_unit",
        "battery_level",
        "signal_strength",
        "reading_time",
        "status",
    )


def hourly_temperature_stats(readings: DataFrame) -> DataFrame:
    """Mean, minimum, maximum and count of temperature readings per sensor and hour."""
    v = F.col("reading_value")
    return (
        readings.filter(_is_temperature())
        .groupBy("sensor_id", hour_of("reading_time").alias("hour"))
        .agg(
            exact_mean(v).alias("avg_temp"),
            F.min(v).alias("min_temp"),
            F.max(v).alias("max_temp"),
            F.count(F.lit(1)).alias("reading_count"),
        )
    )


def sensor_hour_temperature_sums(readings: DataFrame) -> DataFrame:
    """Exact sum and count of temperature values per sensor and hour."""
    v = F.col("reading_value")
    return (
        readings.filter(_is_temperature())
        .groupBy("sensor_id", hour_of("reading_time").alias("hour"))
        .agg(*partial_sum(v, "s"), F.count(v).alias("n"))
    )


def regional_from_sums(sums: DataFrame, sensors: DataFrame) -> DataFrame:
    placed = sums.join(sensors.select("sensor_id", "location_name"), "sensor_id", "inner")
    return placed.groupBy("location_name", "hour").agg((total_sum("s") / F.sum("n")).alias("avg_temp"))


def regional_temperature(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Mean temperature per place and hour, each reading weighing the same."""
    return regional_from_sums(sensor_hour_temperature_sums(readings), sensors)


def battery_status(min_battery: Column) -> Column:
    return (
        F.when(min_battery < F.lit(BATTERY_CRITICAL), F.lit("Critical"))
        .when(min_battery < F.lit(BATTERY_LOW), F.lit("Warning"))
        .otherwise(F.lit("Normal"))
    )


def battery_level_trends(
    readings: DataFrame, delay_micros: int = SENSOR_DELAY_MICROS, size: str = "24 hours", slide: str = "1 hour"
) -> DataFrame:
    """Battery statistics per sensor and 24-hour window sliding by one hour on
    the shifted time. Readings are first reduced to one row per sensor and
    one-hour pane, and only those rows fan out into the 24 windows."""
    b = F.col("battery_level")
    panes = readings.groupBy(
        "sensor_id", pane_start(shift("reading_time", -delay_micros), slide).alias("pane")
    ).agg(*partial_sum(b, "s"), F.count(b).alias("n"), F.min(b).alias("lo"), F.max(b).alias("hi"))
    windows = expand_to_windows(panes, "pane", size, slide)
    out = windows.groupBy("window_start", "window_end", "sensor_id").agg(
        (total_sum("s") / F.sum("n")).alias("avg_battery"),
        F.min("lo").alias("min_battery"),
        F.max("hi").alias("max_battery"),
    )
    return out.withColumn("battery_status", battery_status(F.col("min_battery")))


def temperature_anomalies(readings: DataFrame, lookback_rows: int = 24, threshold: float = 10.0) -> DataFrame:
    """Each temperature reading against the sensor's previous ``lookback_rows``
    readings (ordered by time, then reading_id); rows without history dropped."""
    temps = readings.filter(_is_temperature()).select("sensor_id", "reading_time", "reading_id", "reading_value")
    framed = with_row_context(temps, "sensor_id", ["reading_time", "reading_id"], lookback_rows)
    w = bucket_window("sensor_id", ["reading_time", "reading_id"]).rowsBetween(-lookback_rows, -1)
    v = F.col("reading_value")
    stats = framed.select(
        "*",
        (exact_sum(v, w) / F.count(v).over(w)).alias("avg_temp"),
        F.min(v).over(w).alias("min_temp"),
        F.max(v).over(w).alias("max_temp"),
    )
    rows = own_rows(stats).filter(F.col("avg_temp").isNotNull())
    high = v > F.col("avg_temp") + F.lit(threshold)
    low = v < F.col("avg_temp") - F.lit(threshold)
    return rows.select(
        "sensor_id",
        "reading_time",
        v.alias("current_temp"),
        "avg_temp",
        "min_temp",
        "max_temp",
        F.coalesce(high | low, F.lit(False)).alias("is_anomaly"),
        F.when(high, F.lit("High temperature anomaly"))
        .when(low, F.lit("Low temperature anomaly"))
        .otherwise(F.lit("Normal"))
        .alias("anomaly_type"),
    )


def last_maintenance(maintenance: DataFrame) -> DataFrame:
    return maintenance.groupBy("sensor_id").agg(F.max("event_time").alias("last_maintenance"))


def maintenance_needed(sensors: DataFrame, status: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Triage of each sensor's newest reading; the first matching rule wins."""
    s = status.join(sensors.select("sensor_id", "installation_date"), "sensor_id", "inner")
    battery, signal = F.col("battery_level"), F.col("signal_strength")
    old = F.col("reading_time") > F.timestamp_add("DAY", F.lit(INSPECTION_AGE_DAYS), F.col("installation_date"))
    priority = (
        F.when(battery < F.lit(BATTERY_CRITICAL), F.lit("Immediate"))
        .when(battery < F.lit(BATTERY_LOW), F.lit("Soon"))
        .when(signal < F.lit(SIGNAL_WEAK), F.lit("Soon"))
        .when(old, F.lit("Routine"))
        .otherwise(F.lit("Not needed"))
    )
    kind = (
        F.when(battery < F.lit(BATTERY_LOW), F.lit("Battery replacement"))
        .when(signal < F.lit(SIGNAL_WEAK), F.lit("Signal check"))
        .when(old, F.lit("Annual inspection"))
    )
    triaged = s.join(last_maintenance(maintenance), "sensor_id", "left")
    return triaged.select(
        "sensor_id",
        "location_name",
        "latitude",
        "longitude",
        "sensor_type",
        "battery_level",
        "signal_strength",
        "reading_time",
        priority.alias("maintenance_priority"),
        kind.alias("maintenance_type"),
        "last_maintenance",
    )


def geo_readings(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Every reading of a known sensor with the sensor's position and place name."""
    joined = readings.join(sensors.select("sensor_id", "latitude", "longitude", "location_name"), "sensor_id", "inner")
    return joined.select(
        "reading_id",
        "sensor_id",
        "latitude",
        "longitude",
        "location_name",
        "reading_type",
        "reading_value",
        "reading_unit",
        "reading_time",
    )


# --- alert rules ---------------------------------------------------------------------


def _alert_rows(rows: DataFrame, rule: str, notes: Column) -> DataFrame:
    return rows.select(
        F.concat(F.lit(f"{rule}:"), F.col("reading_id")).alias("alert_id"),
        "sensor_id",
        F.lit(rule).alias("alert_type"),
        F.lit("warning").alias("severity"),
        F.col("reading_time").alias("alert_time"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_time"),
        F.lit(False).alias("is_resolved"),
        notes.alias("notes"),
    )


def low_battery_alerts(readings: DataFrame, threshold: float = 20) -> DataFrame:
    """An unresolved warning for every reading with battery below ``threshold``."""
    low = readings.filter(F.col("battery_level") < F.lit(threshold))
    note = F.concat(F.lit(f"Battery level below {threshold:g}% ("), one_decimal("battery_level"), F.lit("%)"))
    return _alert_rows(low, "low_battery", note)


def high_temperature_alerts(readings: DataFrame, baselines: DataFrame, delta: float = 8.0) -> DataFrame:
    """An unresolved warning for every temperature more than ``delta`` above
    its sensor's baseline."""
    temps = readings.filter(_is_temperature()).join(baselines.select("sensor_id", "baseline"), "sensor_id", "inner")
    hot = temps.filter(F.col("reading_value") > F.col("baseline") + F.lit(delta))
    note = F.concat(F.lit("Temperature spike detected: "), one_decimal("reading_value"), F.lit("°C"))
    return _alert_rows(hot, "high_temperature", note)


def raise_sensor_alerts(readings: DataFrame, baselines: DataFrame, alerts: DataFrame) -> DataFrame:
    """New alerts from both rules whose alert_id is not yet in the alert log."""
    candidates = low_battery_alerts(readings).unionByName(high_temperature_alerts(readings, baselines))
    return candidates.join(alerts.select("alert_id"), "alert_id", "left_anti")


# --- dashboard queries ---------------------------------------------------------------


def anomalous_temperatures(anomalies: DataFrame) -> DataFrame:
    """Dashboard: the temperature readings flagged as anomalous."""
    return anomalies.filter(F.col("is_anomaly"))


def urgent_maintenance(triage: DataFrame) -> DataFrame:
    """Dashboard: sensors whose maintenance priority is Immediate or Soon."""
    return triage.filter(F.col("maintenance_priority").isin("Immediate", "Soon"))


def top_regional_temperature(regional: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard: regional hourly temperatures, newest hour first, then warmest, then place."""
    return regional.orderBy(
        F.col("hour").desc(), F.col("avg_temp").desc_nulls_first(), F.col("location_name").asc_nulls_first()
    ).limit(k)


# --- further sensor analytics --------------------------------------------------------


def sensor_daily_health(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Readings, covered hours, lowest battery, mean signal and alerts per sensor-day."""
    per_hour = readings.groupBy("sensor_id", F.to_date("reading_time").alias("day"), hour_of("reading_time").alias("h")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("battery_level").alias("min_battery"),
        F.sum("signal_strength").alias("sig_sum"),
        F.count("signal_strength").alias("sig_n"),
    )
    daily = per_hour.groupBy("sensor_id", "day").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("hours_with_readings"),
        F.min("min_battery").alias("min_battery"),
        (F.sum("sig_sum") / F.sum("sig_n")).cast("double").alias("avg_signal"),
    )
    raised = (
        alerts.filter(F.col("alert_time").isNotNull() & F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", F.to_date("alert_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    out = daily.join(raised, ["sensor_id", "day"], "left")
    return out.select(
        "sensor_id",
        "day",
        "readings",
        "hours_with_readings",
        "min_battery",
        "avg_signal",
        F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
    )


def alert_resolution_stats(alerts: DataFrame) -> DataFrame:
    """Per alert type and severity: alerts, resolved, open, and mean hours to resolve."""
    resolved = F.col("is_resolved") == F.lit(True)
    took = micros_between("alert_time", "resolved_time")
    qualifies = resolved & (took >= F.lit(0))
    return alerts.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(resolved).alias("resolved"),
        F.count_if(~F.coalesce(resolved, F.lit(False))).alias("open"),
        (F.sum(F.when(qualifies, took)) / F.count(F.when(qualifies, took)) / F.lit(float(MICROS_PER_HOUR))).alias(
            "avg_hours_to_resolve"
        ),
    )


def open_alerts_by_sensor(alerts: DataFrame, sensors: DataFrame, triage: DataFrame) -> DataFrame:
    """Unresolved alerts per known sensor, with critical ones, the oldest, and the sensor's triage priority."""
    open_ = alerts.filter(~F.coalesce(F.col("is_resolved"), F.lit(False)) & F.col("resolved_time").isNull())
    per_sensor = open_.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("open_alerts"),
        F.count_if(F.col("severity") == F.lit("critical")).alias("critical_open"),
        F.min("alert_time").alias("oldest_open_time"),
    )
    known = per_sensor.join(sensors.select("sensor_id", "location_name"), "sensor_id", "inner")
    out = known.join(triage.select("sensor_id", "maintenance_priority"), "sensor_id", "left")
    return out.select("sensor_id", "location_name", "open_alerts", "critical_open", "oldest_open_time", "maintenance_priority")


def technician_workload(maintenance: DataFrame) -> DataFrame:
    """Jobs, distinct sensors and battery jobs per technician and week (weeks start on Monday)."""
    rows = maintenance.filter(F.col("technician_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy("technician_id", week_start("event_time").alias("week_start")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.count_if(F.col("event_type") == F.lit("battery_replacement")).alias("battery_jobs"),
    )


def maintenance_intervals(maintenance: DataFrame, sensors: DataFrame) -> DataFrame:
    """Per known sensor: visits, first and last visit, and mean days between visits."""
    visits = maintenance.filter(F.col("event_time").isNotNull()).join(
        sensors.select("sensor_id"), "sensor_id", "left_semi"
    )
    out = visits.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("event_time").alias("first_visit"),
        F.max("event_time").alias("last_visit"),
    )
    span_days = micros_between("first_visit", "last_visit") / F.lit(float(MICROS_PER_DAY))
    return out.withColumn(
        "mean_days_between", F.when(F.col("visits") > 1, span_days / (F.col("visits") - F.lit(1)))
    )


def air_quality_hourly_by_location(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Hourly readings, reporting sensors, mean and peak air quality index per place name."""
    v = F.col("reading_value")
    per_sensor = (
        readings.filter(F.col("reading_type") == F.lit("air_quality"))
        .groupBy("sensor_id", hour_of("reading_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            *partial_sum(v, "s"),
            F.count(v).alias("nv"),
            F.max(v).alias("hi"),
        )
    )
    placed = per_sensor.join(sensors.select("sensor_id", "location_name"), "sensor_id", "inner")
    return placed.groupBy("location_name", "hour").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("sensors"),
        (total_sum("s") / F.sum("nv")).alias("avg_aqi"),
        F.max("hi").alias("max_aqi"),
    )


def approx_reading_percentiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per sensor, reading type and day: value count and approximate median and 95th percentile."""
    q = F.percentile_approx("reading_value", [0.5, 0.95], accuracy)
    out = (
        readings.filter(F.col("reading_value").isNotNull())
        .groupBy("sensor_id", "reading_type", F.to_date("reading_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    )
    return out.select("sensor_id", "reading_type", "day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def readings_with_last_maintenance(readings: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Each reading with the latest maintenance of its sensor at or before it."""
    left = readings.select("reading_id", "sensor_id", "reading_time")
    right = maintenance.select(
        "sensor_id",
        F.col("event_id").alias("maintenance_event_id"),
        F.col("event_type").alias("maintenance_type"),
        F.col("event_time").alias("maintenance_time"),
    )
    return asof_join(
        left, right, "sensor_id", "reading_time", "maintenance_time", [F.col("maintenance_event_id").desc()]
    )


def silent_sensors(readings: DataFrame, sensors: DataFrame, as_of=None, horizon: str = "24 hours") -> DataFrame:
    """Known sensors without a reading in ``(as_of - horizon, as_of]``, with their last reading time."""
    end = readings.agg(F.max("reading_time")).scalar() if as_of is None else wall_clock(as_of)
    start = F.timestamp_add("MICROSECOND", F.lit(-parse_duration(horizon)), end)
    recent = readings.filter((F.col("reading_time") > start) & (F.col("reading_time") <= end)).select("sensor_id")
    last_seen = (
        readings.filter(F.col("reading_time") <= end)
        .groupBy("sensor_id")
        .agg(F.max("reading_time").alias("last_reading_time"))
    )
    quiet = sensors.select("sensor_id", "location_name", "status").join(recent, "sensor_id", "left_anti")
    return quiet.join(last_seen, "sensor_id", "left")


def temperature_rolling_zscore(readings: DataFrame, lookback: str = "24 hours") -> DataFrame:
    """Each temperature reading against the same sensor's readings of the
    previous ``lookback`` (clock time, the reading's own instant excluded)."""
    temps = readings.filter(_is_temperature()).select("reading_id", "sensor_id", "reading_time", "reading_value")
    v = F.col("reading_value")
    stats = trailing_statistics(temps, "sensor_id", "reading_time", v, lookback, name="baseline")
    deviation = F.col("baseline.stddev")
    return stats.select(
        "reading_id", "sensor_id", "reading_time", "reading_value",
        F.col("baseline.n").alias("baseline_count"),
        F.col("baseline.mean").alias("baseline_mean"),
        deviation.alias("baseline_stddev"),
        F.when(deviation != F.lit(0.0), (v - F.col("baseline.mean")) / deviation).alias("zscore"),
    )


def temperature_day_range(readings: DataFrame, lookback: str = "24 hours") -> DataFrame:
    """Each temperature reading with the lowest and highest one of its sensor in
    the ``lookback`` before it, and whether it lies outside them: a record of the day."""
    temps = readings.filter(_is_temperature()).select("reading_id", "sensor_id", "reading_time", "reading_value")
    v, low, high = F.col("reading_value"), F.col("day.low"), F.col("day.high")
    stats = trailing_statistics(temps, "sensor_id", "reading_time", v, lookback, name="day")
    return stats.select(
        "reading_id", "sensor_id", "reading_time", "reading_value",
        low.alias("lowest_before"), high.alias("highest_before"),
        F.coalesce((v < low) | (v > high), F.lit(False)).alias("is_record"),
    )


def sensor_hourly_coverage(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Complete sensor-by-hour grid of reading counts from the first to the last hour."""
    bounds = readings.agg(F.min(hour_of("reading_time")).alias("lo"), F.max(hour_of("reading_time")).alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    hours = F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))
    grid = sensors.select("sensor_id", F.explode(hours).alias("hour"))
    counts = readings.groupBy("sensor_id", hour_of("reading_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("reading_count")
    )
    out = grid.join(counts, ["sensor_id", "hour"], "left")
    return out.select("sensor_id", "hour", F.coalesce("reading_count", F.lit(0)).cast("long").alias("reading_count"))


def reading_payload_flat(readings: DataFrame) -> DataFrame:
    """Readings with the numeric keys of their JSON payload as columns (NULL when absent or not a number)."""
    return readings.select(
        "reading_id",
        "sensor_id",
        "reading_type",
        "reading_time",
        *[json_number("reading_data", key).alias(key) for key in PAYLOAD_KEYS],
    )


def battery_drain_rate(readings: DataFrame) -> DataFrame:
    """Least-squares battery slope per sensor, in percentage points per day."""
    days = to_micros("reading_time") / F.lit(float(MICROS_PER_DAY))
    rows = readings.filter(F.col("battery_level").isNotNull())
    out = rows.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("battery_readings"),
        F.regr_slope(F.col("battery_level"), days).alias("slope_per_day"),
        F.min("reading_time").alias("first_reading_time"),
        F.max("reading_time").alias("last_reading_time"),
    )
    flat = F.col("first_reading_time") == F.col("last_reading_time")
    return out.withColumn("slope_per_day", F.when(~flat, F.col("slope_per_day")))


def late_reading_stats(raw_readings: DataFrame, late_after_micros: int = 10 * MICROS_PER_MINUTE) -> DataFrame:
    """How late raw readings (every version and copy) land, per reading day."""
    rows = raw_readings.filter(F.col("reading_time").isNotNull())
    lateness = micros_between("reading_time", "arrival_time")
    return rows.groupBy(F.to_date("reading_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > F.lit(late_after_micros)).alias("late_rows"),
        F.count_if(lateness < F.lit(0)).alias("early_rows"),
        (F.max(lateness) / F.lit(1e6)).alias("max_lateness_seconds"),
    )


def alert_storms(alerts: DataFrame, min_alerts: int = 3, span: str = "1 hour") -> DataFrame:
    """Alerts that complete a storm: the sensor raised at least ``min_alerts``
    alerts within the ``span`` ending at this alert, (t - span, t]."""
    rows = alerts.filter(F.col("sensor_id").isNotNull() & F.col("alert_time").isNotNull()).select(
        "alert_id", "sensor_id", "alert_time"
    )
    counted = trailing_statistics(rows, "sensor_id", "alert_time", F.lit(1.0), span, include_end=True)
    return counted.select("sensor_id", "alert_id", "alert_time", F.col("trailing.n").alias("alerts_in_span")).filter(
        F.col("alerts_in_span") >= F.lit(min_alerts)
    )


# --- queries over a source folder ------------------------------------------------


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_current_readings(spark, source_dir)


def _sensors(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sensors")


def _maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "maintenance_events")


def sensor_readings_watermarked_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_readings_watermarked(_readings(spark, source_dir))


def current_sensor_status_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_sensor_status(_readings(spark, source_dir), _sensors(spark, source_dir))


def hourly_temperature_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_temperature_stats(_readings(spark, source_dir))


def regional_temperature_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional_temperature(_readings(spark, source_dir), _sensors(spark, source_dir))


def battery_level_trends_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return battery_level_trends(_readings(spark, source_dir))


def temperature_anomalies_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_anomalies(_readings(spark, source_dir))


def maintenance_needed_query(spark: SparkSession, source_dir: str) -> DataFrame:
    sensors = _sensors(spark, source_dir)
    status = current_sensor_status(_readings(spark, source_dir), sensors)
    return maintenance_needed(sensors, status, _maintenance(spark, source_dir))


def geo_readings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo_readings(_readings(spark, source_dir), _sensors(spark, source_dir))


def low_battery_alerts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return low_battery_alerts(_readings(spark, source_dir))


def high_temperature_alerts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return high_temperature_alerts(_readings(spark, source_dir), read_table(spark, source_dir, "sensor_baselines"))


def append_to_alert_log(spark: SparkSession, new_alerts: DataFrame, alerts: DataFrame, target_dir: str | None = None) -> None:
    """Publish ``alerts`` plus the ``new_alerts`` not yet logged as a new
    version of the stored alert log. Alert ids are deterministic, so running
    the rules again adds nothing twice."""
    path = f"{table_root(spark, target_dir, 'tables')}/alert_log"
    log = read_latest(spark, path, ALERTS)
    if log is not None:  # an alert may have been resolved since it was logged
        alerts = alerts.unionByName(log.join(alerts.select("alert_id"), "alert_id", "left_anti"))
    fresh = new_alerts.join(alerts.select("alert_id"), "alert_id", "left_anti")
    write_version(alerts.unionByName(fresh.select(*ALERTS.fieldNames())), path)


def raise_sensor_alerts_job(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Evaluate both alert rules and append the new alerts to the stored log;
    returns the alerts whose id the input alert table does not hold yet."""
    alerts = read_table(spark, source_dir, "alerts")
    new = raise_sensor_alerts(
        _readings(spark, source_dir), read_table(spark, source_dir, "sensor_baselines"), alerts
    ).persist()
    append_to_alert_log(spark, new, alerts, target_dir)
    return new


def raise_sensor_alerts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return raise_sensor_alerts_job(spark, source_dir)


def anomalous_temperatures_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalous_temperatures(temperature_anomalies_query(spark, source_dir))


def urgent_maintenance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return urgent_maintenance(maintenance_needed_query(spark, source_dir))


def top_regional_temperature_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_regional_temperature(regional_temperature_query(spark, source_dir))


def sensor_daily_health_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_daily_health(_readings(spark, source_dir), read_table(spark, source_dir, "alerts"))


def alert_resolution_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_resolution_stats(read_table(spark, source_dir, "alerts"))


def open_alerts_by_sensor_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_alerts_by_sensor(
        read_table(spark, source_dir, "alerts"), _sensors(spark, source_dir), maintenance_needed_query(spark, source_dir)
    )


def technician_workload_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return technician_workload(_maintenance(spark, source_dir))


def maintenance_intervals_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return maintenance_intervals(_maintenance(spark, source_dir), _sensors(spark, source_dir))


def air_quality_hourly_by_location_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return air_quality_hourly_by_location(_readings(spark, source_dir), _sensors(spark, source_dir))


def approx_reading_percentiles_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_reading_percentiles(_readings(spark, source_dir))


def readings_with_last_maintenance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return readings_with_last_maintenance(_readings(spark, source_dir), _maintenance(spark, source_dir))


def silent_sensors_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return silent_sensors(_readings(spark, source_dir), _sensors(spark, source_dir))


def temperature_day_range_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_day_range(_readings(spark, source_dir))


def temperature_rolling_zscore_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return temperature_rolling_zscore(_readings(spark, source_dir))


def sensor_hourly_coverage_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_hourly_coverage(_readings(spark, source_dir), _sensors(spark, source_dir))


def reading_payload_flat_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return reading_payload_flat(_readings(spark, source_dir))


def battery_drain_rate_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return battery_drain_rate(_readings(spark, source_dir))


def late_reading_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_reading_stats(read_table(spark, source_dir, "sensor_readings"))


def alert_storms_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return alert_storms(read_table(spark, source_dir, "alerts"))
