"""Text pipeline: word counts over the sentence stream.

``sentence_source -> sentence_source_with_watermark -> words_stream ->
word_counts, total_word_counts``, plus dashboard and vocabulary queries on the
same word occurrences. Every function here maps DataFrames to a DataFrame; the
``*_query`` functions read the tables from a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.functions.text import tokens
from liveviews.functions.time import MICROS_PER_SECOND, parse_duration, shift
from liveviews.operators.latest import top_k_per_group
from liveviews.operators.windows import tumble_start
from liveviews.sources.current import load_sentences

# The "watermark" of the text stream: event time moved back 5 seconds.
TEXT_DELAY_MICROS = 5 * MICROS_PER_SECOND


def sentence_source_with_watermark(sentences: DataFrame, delay_micros: int = TEXT_DELAY_MICROS) -> DataFrame:
    """Sentences with ``event_time_with_watermark = event_time - delay``; drops nothing."""
    return sentences.select(
        "id", "content", "event_time", shift("event_time", -delay_micros).alias("event_time_with_watermark")
    )


def words_stream(watermarked: DataFrame) -> DataFrame:
    """One row per lower-cased, space-separated token occurrence."""
    return watermarked.select(
        "id", "event_time", "event_time_with_watermark", F.explode(tokens("content")).alias("word")
    )


def word_counts(words: DataFrame, size: str = "1 minute") -> DataFrame:
    """Occurrences per word per tumbling window of the shifted time."""
    start = tumble_start("event_time_with_watermark", size)
    counted = words.groupBy(start.alias("window_start"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(
        "window_start", shift("window_start", parse_duration(size)).alias("window_end"), "word", "count"
    )


def total_word_counts(words: DataFrame) -> DataFrame:
    """Occurrences per word over all time."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total_count"))


def latest_word_counts_top10(counts: DataFrame, k: int = 10) -> DataFrame:
    """The first rows of word_counts: newest window, then highest count, then word."""
    return counts.orderBy(F.col("window_start").desc(), F.col("count").desc(), F.col("word").asc()).limit(k)


def top_words_top10(totals: DataFrame, k: int = 10) -> DataFrame:
    """The most frequent words over all time: highest count first, ties by word."""
    return totals.orderBy(F.col("total_count").desc(), F.col("word").asc()).limit(k)


def top_words_per_hour(words: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words in every hour of shifted time."""
    hourly = words.groupBy(tumble_start("event_time_with_watermark", "1 hour").alias("hour_start"), "word").agg(
        F.count(F.lit(1)).alias("count")
    )
    ranked = top_k_per_group(hourly, ["hour_start"], [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("hour_start", F.col("rank").cast("int"), "word", "count")


def daily_new_words(words: DataFrame) -> DataFrame:
    """Vocabulary growth per day: first-seen words, distinct words, occurrences."""
    per_day_word = words.groupBy(F.to_date("event_time").alias("day"), "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    first_day = per_day_word.groupBy("word").agg(F.min("day").alias("first_day"))
    daily = per_day_word.groupBy("day").agg(
        F.count(F.lit(1)).alias("distinct_words"), F.sum("n").alias("occurrences")
    )
    new = first_day.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_words"))
    return daily.join(new, "day", "left").select(
        "day", F.coalesce("new_words", F.lit(0)).alias("new_words"), "distinct_words", "occurrences"
    )


def heavy_hitter_words(words: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all occurrences, with their counts.

    Counting is a partial (map-side combined) aggregate, so the shuffle carries
    one row per word and task, not one per occurrence. The counts reported are
    exact, which meets any error bound an estimate would have to meet.
    """
    totals = total_word_counts(words)
    n = words.agg(F.count(F.lit(1))).scalar()
    return totals.filter(F.col("total_count") >= F.lit(support) * n).select(
        "word", F.col("total_count").alias("est_count")
    )


def approx_distinct_words_per_hour(words: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact occurrences and a HyperLogLog++ distinct-word estimate per hour."""
    return words.groupBy(tumble_start("event_time_with_watermark", "1 hour").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct("word", rsd).alias("est_distinct_words"),
    )


# --- queries over a source folder -------------------------------------------------


def _words(spark: SparkSession, source_dir: str) -> DataFrame:
    return words_stream(sentence_source_with_watermark(load_sentences(spark, source_dir)))


def sentence_source_with_watermark_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sentence_source_with_watermark(load_sentences(spark, source_dir))


def words_stream_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return _words(spark, source_dir)


def word_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_counts(_words(spark, source_dir))


def total_word_counts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_word_counts(_words(spark, source_dir))


def latest_word_counts_top10_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_word_counts_top10(word_counts(_words(spark, source_dir)))


def top_words_top10_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_words_top10(total_word_counts(_words(spark, source_dir)))


def top_words_per_hour_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_words_per_hour(_words(spark, source_dir))


def daily_new_words_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_new_words(_words(spark, source_dir))


def heavy_hitter_words_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitter_words(_words(spark, source_dir))


def approx_distinct_words_per_hour_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_words_per_hour(_words(spark, source_dir))

