"""Current versions of the event tables, and their quarantine.

Event feeds redeliver rows and send corrected versions later. The current
table keeps, per key, the version with the greatest ``arrival_time`` (versions
sharing key and arrival time are identical copies). A current version without
the fields every view needs (event time, and for readings the sensor) goes to
quarantine instead of the views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.operators.latest import latest_per_key
from liveviews.sources.tables import read_table


def latest_versions(raw: DataFrame, key: str, arrival: str = "arrival_time") -> DataFrame:
    """One row per ``key``: the version that arrived last."""
    return latest_per_key(raw, [key], [F.col(arrival).desc()])


def event_is_valid(df: DataFrame) -> Column:
    return F.col("event_time").isNotNull()


def reading_is_valid(df: DataFrame) -> Column:
    return F.col("reading_time").isNotNull() & F.col("sensor_id").isNotNull()


def current_events(raw_events: DataFrame) -> DataFrame:
    """Current clickstream events: latest version per event_id, valid ones only."""
    latest = latest_versions(raw_events, "event_id")
    return latest.filter(event_is_valid(latest))


def quarantined_events(raw_events: DataFrame) -> DataFrame:
    latest = latest_versions(raw_events, "event_id")
    return latest.filter(~event_is_valid(latest))


def current_readings(raw_readings: DataFrame) -> DataFrame:
    """Current sensor readings: latest version per reading_id, valid ones only."""
    latest = latest_versions(raw_readings, "reading_id")
    return latest.filter(reading_is_valid(latest))


def quarantined_readings(raw_readings: DataFrame) -> DataFrame:
    latest = latest_versions(raw_readings, "reading_id")
    return latest.filter(~reading_is_valid(latest))


def valid_sentences(sentences: DataFrame) -> DataFrame:
    return sentences.filter(F.col("event_time").isNotNull())


def quarantined_sentences(sentences: DataFrame) -> DataFrame:
    return sentences.filter(F.col("event_time").isNull())


def load_current_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_events(read_table(spark, source_dir, "user_events"))


def load_current_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_readings(read_table(spark, source_dir, "sensor_readings"))


def load_sentences(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_sentences(read_table(spark, source_dir, "sentence_source"))
