"""Scoring readings with a user's function as they arrive on a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.schemas import SENSOR_READINGS
from liveviews.sources.current import latest_versions, reading_is_valid
from liveviews.sources.tables import read_table
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.incremental import upsert_by_day
from liveviews.streaming.runner import job_root, run_until_caught_up, table_files

#: Takes reading_type, reading_value and the sensor's baseline, each maybe None.
ReadingScore = Callable[[str | None, float | None, float | None], float | None]

KEPT = ["reading_id", "sensor_id", "reading_type", "reading_time", "arrival_time"]
SCORES = T.StructType([SENSOR_READINGS[name] for name in KEPT] + [T.StructField("score", T.DoubleType())])


def above_baseline(reading_type: str | None, value: float | None, baseline: float | None) -> float | None:
    """How far a temperature lies above its sensor's baseline."""
    if reading_type != "temperature" or value is None or baseline is None:
        return None
    return value - baseline


def score_readings(readings: DataFrame, baselines: DataFrame, fn: ReadingScore) -> DataFrame:
    """Readings with ``score``, the result of ``fn``; rows without a score are kept."""

    def as_double(*values):
        result = fn(*values)
        return None if result is None else float(result)

    scorer = F.udf(as_double, "double", useArrow=True)
    known = readings.join(baselines.select("sensor_id", "baseline"), "sensor_id", "left")
    return known.select(*KEPT, scorer("reading_type", "reading_value", "baseline").alias("score"))


def score_readings_stream(
    spark: SparkSession,
    input_path: str,
    baselines_dir: str,
    fn: ReadingScore = above_baseline,
    target_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score every reading of a folder of reading files; a corrected reading
    replaces its earlier score. Each function keeps scores and progress of its own,
    told apart by its name."""

    def process(store: BatchStore, batch: DataFrame, batch_id: int) -> None:
        newest = latest_versions(batch, "reading_id")
        scored = score_readings(newest, read_table(spark, baselines_dir, "sensor_baselines"), fn)
        upsert_by_day(store, "scores", SCORES, "reading_id", "reading_time", scored, batch_id)

    root = job_root(spark, f"scores_{fn.__name__}", input_path, target_dir)
    store = run_until_caught_up(spark, input_path, "sensor_readings", root, process, max_files_per_trigger)
    scores = store.read("scores", SCORES)
    if scores is None:
        scores = spark.createDataFrame([], SCORES)
    return scores.filter(reading_is_valid(scores)).drop("arrival_time")


def score_readings_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return score_readings_stream(spark, table_files(source_dir, "sensor_readings"), source_dir)
