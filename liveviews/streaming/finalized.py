"""Per-minute word counts with a real event-time watermark.

Unlike the word_counts view, which revises any old window when a late
sentence arrives (and so keeps every window in state forever), this job
declares how late data may be: each window is emitted once, after the
watermark passes its end, words arriving later than the delay are dropped,
and state holds only windows that are still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.functions.text import tokens
from liveviews.functions.time import shift
from liveviews.plans.text import TEXT_DELAY_MICROS
from liveviews.sources.tables import read_table_stream
from liveviews.streaming.runner import job_root, table_files


def finalized_word_counts(sentences: DataFrame, delay: str = "5 seconds", size: str = "1 minute") -> DataFrame:
    """Streaming aggregate for append mode: windows of the shifted time,
    finalized once the watermark (max shifted time seen minus ``delay``)
    passes their end."""
    # The watermark needs a zoned timestamp; the wall-clock value is kept and
    # converted back for output, so the windows match word_counts.
    shifted = shift("event_time", -TEXT_DELAY_MICROS).cast("timestamp")
    words = sentences.filter(F.col("event_time").isNotNull()).select(
        shifted.alias("t"), F.explode(tokens("content")).alias("word")
    )
    counts = (
        words.withWatermark("t", delay)
        .groupBy(F.window("t", size).alias("w"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.select(
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "word",
        "count",
    )


def word_counts_finalized(
    spark: SparkSession,
    input_path: str,
    target_dir: str | None = None,
    delay: str = "5 seconds",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the finalized count over every file now landed; returns all
    windows emitted so far (each exactly once)."""
    root = job_root(spark, "word_counts_finalized", input_path, target_dir)
    out = f"{root}/output"
    query = (
        finalized_word_counts(read_table_stream(spark, input_path, "sentence_source", max_files_per_trigger), delay)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(out)


def word_counts_finalized_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_counts_finalized(spark, table_files(source_dir, "sentence_source"))
