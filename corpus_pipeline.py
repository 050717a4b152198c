"""A training corpus made from raw documents, step by step.

Poor documents go, near-duplicates are reduced to one, passages that an earlier
document already has are cut out, documents that leak a benchmark go, and what
is left is turned into model pieces. Each stage is a function of (spark,
documents, source folder); its result is written and read again as the next
stage's documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.llm import decontamination, pieces, quality_ranking, simhash_dedup, substring_dedup
from liveviews.llm.tables import read
from liveviews.session import state_root

#: Column that names a row while a stage decides about it.
ROW = "__row"


def _with_row_id(docs: DataFrame) -> DataFrame:
    """Rows named by their doc_id and text together, so that a decision about one
    text never falls on another one with the same doc_id, or none."""
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality ranking keeps.

    Null and empty texts are scored like any other. Each text under a repeated
    doc_id is judged on its own, and so are rows without doc_id."""
    named = _with_row_id(docs)
    scored = quality_ranking.ranked(named, read(spark, source_dir, "labels"), also=(ROW,))
    return named.join(scored.filter("predicted = 0").select(ROW), ROW, "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates.

    Rows that repeat another one exactly go. Of several near-duplicates under the
    smallest doc_id one stays; a different text under the same doc_id is in another
    group and stays too. Null and empty texts are near-duplicates of each other. A
    row without doc_id stays only if no row of its group has one."""
    named = _with_row_id(docs)
    groups = simhash_dedup.simhash_components(named, shingle_words=3, max_bits=2, also=(ROW,))
    without_ids = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    firsts = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = firsts.groupBy("component_id", without_ids.alias("alone")).agg(F.min(ROW).alias(ROW))
    return named.join(kept.select(ROW), ROW, "left_semi").dropDuplicates([ROW]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one has.

    Every row stays, if with fewer words; null texts stay null, and rows without
    doc_id keep all words. ``n_chars`` follows the text where the table has it."""
    kept = substring_dedup.without_repeats(docs, window=50)
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length)
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. Null and empty texts hold none; each
    text under a repeated doc_id is judged on its own, and so are rows without doc_id."""
    named = _with_row_id(docs)
    texts = named.select(F.col(ROW).alias("doc_id"), "text")
    leaks = decontamination.leaks(texts, read(spark, source_dir, "benchmark"))
    return named.join(leaks.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The remaining documents as SentencePiece ids, one row per document; null and
    empty texts have none."""
    return pieces.encoded(docs, pieces.default_model()).select("doc_id", "pieces", "n_pieces")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Stage results are stored as
    Parquet in a new folder of the cluster's shared state."""
    base = f"{state_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
