"""Batch jobs: land the inputs, then write every view of a pipeline as a table.

A job reads its tables with their declared schemas, writes the current input
(and its quarantine) once, and computes all views from that stored copy, so
the deduplication runs once per job rather than once per view. Each view is
written as a new version of its stored table; a rerun publishes new versions
and therefore replaces, never appends. The job returns one row per view with
its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.plans import commerce, sensors, text
from liveviews.schemas import TABLES
from liveviews.sources.current import event_is_valid, latest_versions, reading_is_valid
from liveviews.sources.store import new_version, table_root, write_version
from liveviews.sources.tables import read_table

REPORT_SCHEMA = T.StructType(
    [T.StructField("view_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)

TEXT_VIEWS = ["sentence_source_with_watermark", "words_stream", "word_counts", "total_word_counts"]
COMMERCE_VIEWS = [
    "user_events_watermarked",
    "pageview_metrics",
    "product_view_metrics",
    "funnel_analysis",
    "revenue_tracker",
    "product_performance",
    "anomaly_detection",
]
SENSOR_VIEWS = [
    "sensor_readings_watermarked",
    "current_sensor_status",
    "hourly_temperature_stats",
    "regional_temperature",
    "battery_level_trends",
    "temperature_anomalies",
    "maintenance_needed",
    "geo_readings",
]
PIPELINES = {"text": TEXT_VIEWS, "commerce": COMMERCE_VIEWS, "sensors": SENSOR_VIEWS}


def _store_input(spark: SparkSession, name: str, latest: DataFrame, valid, target_dir: str | None, version: str) -> DataFrame:
    """Write the current rows and the quarantine of one input, deduplicating
    once for both writes; views then read the stored current rows."""
    latest = latest.persist(StorageLevel.MEMORY_AND_DISK)
    write_version(latest.filter(~valid), f"{table_root(spark, target_dir, 'quarantine')}/{name}", version)
    path = write_version(latest.filter(valid), f"{table_root(spark, target_dir, 'tables')}/{name}", version)
    latest.unpersist()
    return spark.read.schema(TABLES[name]).parquet(path)


def write_views(
    spark: SparkSession, views: dict[str, Callable[[], DataFrame]], target_dir: str | None, version: str
) -> DataFrame:
    """Write each view as a new version and report its row count."""
    root = table_root(spark, target_dir, "views")
    counts = []
    for name, build in views.items():
        path = write_version(build(), f"{root}/{name}", version)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def text_views_job(spark: SparkSession, source_dir: str, target_dir: str | None = None, version: str | None = None) -> DataFrame:
    """Land the sentence table and write the four text views; one row per view with its row count."""
    version = version or new_version()
    raw = read_table(spark, source_dir, "sentence_source")
    sentences = _store_input(spark, "sentence_source", raw, raw["event_time"].isNotNull(), target_dir, version)
    watermarked = text.sentence_source_with_watermark(sentences)
    words = text.words_stream(watermarked)
    return write_views(
        spark,
        {
            "sentence_source_with_watermark": lambda: watermarked,
            "words_stream": lambda: words,
            "word_counts": lambda: text.word_counts(words),
            "total_word_counts": lambda: text.total_word_counts(words),
        },
        target_dir,
        version,
    )


def commerce_views_job(spark: SparkSession, source_dir: str, target_dir: str | None = None, version: str | None = None) -> DataFrame:
    """Land the clickstream and write the seven commerce views; one row per view with its row count."""
    version = version or new_version()
    latest = latest_versions(read_table(spark, source_dir, "user_events"), "event_id")
    events = _store_input(spark, "user_events", latest, event_is_valid(latest), target_dir, version)
    products = read_table(spark, source_dir, "products")
    return write_views(
        spark,
        {
            "user_events_watermarked": lambda: commerce.user_events_watermarked(events),
            "pageview_metrics": lambda: commerce.pageview_metrics(events),
            "product_view_metrics": lambda: commerce.product_view_metrics(events, products),
            "funnel_analysis": lambda: commerce.funnel_analysis(events),
            "revenue_tracker": lambda: commerce.revenue_tracker(events),
            "product_performance": lambda: commerce.product_performance(products, events),
            "anomaly_detection": lambda: commerce.anomaly_detection(events),
        },
        target_dir,
        version,
    )


def sensor_views_job(spark: SparkSession, source_dir: str, target_dir: str | None = None, version: str | None = None) -> DataFrame:
    """Land the readings and write the eight sensor views; one row per view with its row count."""
    version = version or new_version()
    latest = latest_versions(read_table(spark, source_dir, "sensor_readings"), "reading_id")
    readings = _store_input(spark, "sensor_readings", latest, reading_is_valid(latest), target_dir, version)
    dims = read_table(spark, source_dir, "sensors")
    maintenance = read_table(spark, source_dir, "maintenance_events")
    root = table_root(spark, target_dir, "views")

    def triage() -> DataFrame:
        status = spark.read.parquet(f"{root}/current_sensor_status/v={version}")
        return sensors.maintenance_needed(dims, status, maintenance)

    return write_views(
        spark,
        {
            "sensor_readings_watermarked": lambda: sensors.sensor_readings_watermarked(readings),
            "current_sensor_status": lambda: sensors.current_sensor_status(readings, dims),
            "hourly_temperature_stats": lambda: sensors.hourly_temperature_stats(readings),
            "regional_temperature": lambda: sensors.regional_temperature(readings, dims),
            "battery_level_trends": lambda: sensors.battery_level_trends(readings),
            "temperature_anomalies": lambda: sensors.temperature_anomalies(readings),
            "maintenance_needed": triage,
            "geo_readings": lambda: sensors.geo_readings(readings, dims),
        },
        target_dir,
        version,
    )


def refresh_all_views(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Recompute all nineteen views from the current inputs under one new version.

    Stored views and stream progress of earlier versions are no longer read:
    streaming jobs start a new checkpoint generation at the same version.
    Input tables are only read.
    """
    version = new_version()
    parts = [
        text_views_job(spark, source_dir, target_dir, version).withColumn("pipeline", F.lit("text")),
        commerce_views_job(spark, source_dir, target_dir, version).withColumn("pipeline", F.lit("commerce")),
        sensor_views_job(spark, source_dir, target_dir, version).withColumn("pipeline", F.lit("sensors")),
    ]
    write_version(
        spark.createDataFrame([(version,)], "generation string"), f"{table_root(spark, target_dir, 'generations')}", version
    )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("view_name", "pipeline", "row_count")


def text_views_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return text_views_job(spark, source_dir)


def commerce_views_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return commerce_views_job(spark, source_dir)


def sensor_views_job_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_views_job(spark, source_dir)


def refresh_all_views_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh_all_views(spark, source_dir)
