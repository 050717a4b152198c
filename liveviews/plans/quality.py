"""Data-quality reports for the event feeds and the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.functions.time import MICROS_PER_MINUTE, micros_between
from liveviews.sources.current import latest_versions
from liveviews.sources.tables import read_table

LATE_AFTER_MICROS = 10 * MICROS_PER_MINUTE
DIMENSIONS = ["products", "users", "sensors", "sensor_baselines"]


def feed_quality(
    name: str,
    raw: DataFrame,
    key: str,
    event_time: str,
    valid: Column,
    ref: str,
    dim: DataFrame,
    dim_key: str,
) -> DataFrame:
    """One report row for an event feed: copies, versions, quarantine, lateness
    and references to unknown dimension rows."""
    distinct_rows = raw.distinct()
    lateness = micros_between(event_time, "arrival_time")
    distinct_stats = distinct_rows.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count_if(F.col(event_time).isNotNull() & (lateness > F.lit(LATE_AFTER_MICROS))).alias("late_rows"),
    )
    latest = latest_versions(raw, key)
    quarantined = latest.filter(~valid).agg(F.count(F.lit(1))).scalar()
    kept = latest.filter(valid & F.col(ref).isNotNull())
    unknown = kept.join(dim.select(F.col(dim_key).alias(ref)), ref, "left_anti").agg(F.count(F.lit(1))).scalar()
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    return distinct_stats.select(
        F.lit(name).alias("table_name"),
        raw_rows.alias("raw_rows"),
        F.col("distinct_keys"),
        (raw_rows - F.col("distinct_rows")).alias("redelivered_rows"),
        (F.col("distinct_rows") - F.col("distinct_keys")).alias("superseded_versions"),
        quarantined.alias("quarantined"),
        F.col("late_rows"),
        unknown.alias("unknown_refs"),
    )


def ingest_quality_report(events: DataFrame, readings: DataFrame, users: DataFrame, sensors: DataFrame) -> DataFrame:
    """One row per event feed: raw rows, keys, redeliveries, superseded versions, quarantined, late and orphan rows."""
    ev = feed_quality(
        "user_events", events, "event_id", "event_time", F.col("event_time").isNotNull(), "user_id", users, "user_id"
    )
    rd = feed_quality(
        "sensor_readings",
        readings,
        "reading_id",
        "reading_time",
        F.col("reading_time").isNotNull() & F.col("sensor_id").isNotNull(),
        "sensor_id",
        sensors,
        "sensor_id",
    )
    return ev.unionByName(rd)


def key_report(name: str, table: DataFrame) -> DataFrame:
    """Rows, distinct, null and duplicated values of the table's first column."""
    key = table.columns[0]
    per_key = table.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    keyed = per_key.filter(F.col(key).isNotNull())
    return per_key.agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(key).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_keys",
        "null_keys",
        keyed.agg(F.count_if(F.col("n") > 1)).scalar().alias("duplicate_keys"),
    )


def dimension_report(spark: SparkSession, source_dir: str) -> DataFrame:
    reports = [key_report(name, read_table(spark, source_dir, name)) for name in DIMENSIONS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def ingest_quality_report_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_quality_report(
        read_table(spark, source_dir, "user_events"),
        read_table(spark, source_dir, "sensor_readings"),
        read_table(spark, source_dir, "users"),
        read_table(spark, source_dir, "sensors"),
    )
