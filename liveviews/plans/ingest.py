"""Landing raw files into current tables, with quarantine.

Each ingest reads a table with its declared schema, keeps one current row per
key (the version that arrived last) and splits off rows the views cannot use.
Both parts are written as new versions of stored tables; replaying the same
files, or loading them in several batches in any order, yields the same
current table because "latest arrival wins" does not depend on load order.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.operators.latest import latest_per_key
from liveviews.plans.quality import DIMENSIONS, key_report
from liveviews.schemas import TABLES
from liveviews.session import state_root
from liveviews.sources.current import (
    event_is_valid,
    latest_versions,
    reading_is_valid,
)
from liveviews.sources.store import read_latest, table_root, write_version
from liveviews.sources.tables import read_table


def merge_latest(current: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``current``: per key, the greatest arrival_time wins."""
    both = incoming if current is None else current.unionByName(incoming)
    return latest_versions(both, key)


def _land(
    spark: SparkSession, name: str, latest: DataFrame, valid, target_dir: str | None
) -> DataFrame:
    tables = table_root(spark, target_dir, "tables")
    quarantine = table_root(spark, target_dir, "quarantine")
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    write_version(latest.filter(~valid), f"{quarantine}/{name}")
    path = write_version(latest.filter(valid), f"{tables}/{name}")
    latest.unpersist()
    return spark.read.schema(TABLES[name]).parquet(path)


def ingest_user_events(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, incoming: DataFrame | None = None
) -> DataFrame:
    """Upsert raw clickstream rows into the current events table.

    ``incoming`` defaults to the whole ``user_events`` table of ``source_dir``.
    Rows already stored (current and quarantined) take part in the upsert, so a
    later batch can correct or quarantine an event landed earlier.
    """
    raw = incoming if incoming is not None else read_table(spark, source_dir, "user_events")
    stored = _stored(spark, target_dir, "user_events")
    latest = merge_latest(stored, raw, "event_id")
    return _land(spark, "user_events", latest, event_is_valid(latest), target_dir)


def ingest_sensor_readings(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, incoming: DataFrame | None = None
) -> DataFrame:
    """Upsert raw readings into the current readings table (latest arrival wins), quarantining rows without time or sensor."""
    raw = incoming if incoming is not None else read_table(spark, source_dir, "sensor_readings")
    stored = _stored(spark, target_dir, "sensor_readings")
    latest = merge_latest(stored, raw, "reading_id")
    return _land(spark, "sensor_readings", latest, reading_is_valid(latest), target_dir)


def ingest_sentences(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, incoming: DataFrame | None = None
) -> DataFrame:
    """Land sentences; a reloaded id replaces its stored row instead of adding one."""
    raw = incoming if incoming is not None else read_table(spark, source_dir, "sentence_source")
    stored = _stored(spark, target_dir, "sentence_source")
    both = raw if stored is None else raw.withColumn("__new", F.lit(1)).unionByName(stored.withColumn("__new", F.lit(0)))
    if stored is not None:
        both = latest_per_key(both, ["id"], [F.col("__new").desc()]).drop("__new")
    else:
        both = latest_per_key(both, ["id"], [F.col("event_time").desc_nulls_last()])
    return _land(spark, "sentence_source", both, F.col("event_time").isNotNull(), target_dir)


def _stored(spark: SparkSession, target_dir: str | None, name: str) -> DataFrame | None:
    """Everything stored for a table so far: current rows plus quarantined ones."""
    current = read_latest(spark, f"{table_root(spark, target_dir, 'tables')}/{name}", TABLES[name])
    held = read_latest(spark, f"{table_root(spark, target_dir, 'quarantine')}/{name}", TABLES[name])
    parts = [p for p in (current, held) if p is not None]
    if not parts:
        return None
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def load_dimensions(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Check the key of each dimension table; store the tables whose key is
    present and unique, and report all of them."""
    reports = []
    tables = table_root(spark, target_dir, "tables")
    for name in DIMENSIONS:
        table = read_table(spark, source_dir, name)
        report = key_report(name, table).cache()
        row = report.first()
        if row["null_keys"] == 0 and row["duplicate_keys"] == 0:
            write_version(table, f"{tables}/{name}")
        reports.append(report)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def landing_of(spark: SparkSession, source_dir: str) -> str:
    """Where the tables fed from one source folder are kept; every load from that
    folder upserts into them."""
    return f"{state_root(spark)}/landed/{hashlib.sha1(source_dir.rstrip('/').encode()).hexdigest()[:12]}"


def ingest_user_events_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_user_events(spark, source_dir, landing_of(spark, source_dir))


def ingest_sensor_readings_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_sensor_readings(spark, source_dir, landing_of(spark, source_dir))


def ingest_sentences_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_sentences(spark, source_dir, landing_of(spark, source_dir))


def load_dimensions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_dimensions(spark, source_dir)
