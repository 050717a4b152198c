"""Shared steps of the corpus operators: table paths and stored intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liveviews.session import cut_lineage
from liveviews.sources.tables import table_path


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder."""
    return spark.read.parquet(table_path(source_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there,
    so that several uses and lost executors repeat none of its work."""
    return cut_lineage(df)
