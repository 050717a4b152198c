"""File ingest and delivery: JSON lines and Parquet, batch and streaming.

Inputs are always read with a declared schema (no inference), so a backfill
from files and the live stream produce identical columns and can be unioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.schemas import TABLES

FORMATS = ("parquet", "json")
# Wall-clock timestamps in JSON keep all six fraction digits.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_files(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read files of one table in ``fmt`` with the table's declared schema."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt}")
    reader = spark.read.schema(TABLES[table])
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("timestampNTZFormat", JSON_TIME_FORMAT)
    return reader.format(fmt).load(path)


def read_files_stream(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt}")
    reader = spark.readStream.schema(TABLES[table])
    if fmt == "json":
        reader = reader.option("timestampNTZFormat", JSON_TIME_FORMAT)
    return reader.format(fmt).load(path)


def write_files(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Deliver a result as files; fails rather than overwrite an existing folder."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt}")
    writer = df.write.mode("error").format(fmt)
    if fmt == "json":
        writer = writer.option("timestampNTZFormat", JSON_TIME_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows shaped like ``schema``: omitted columns become typed NULLs, present
    ones are cast; unknown columns are an error."""
    unknown = set(df.columns) - set(schema.fieldNames())
    if unknown:
        raise ValueError(f"columns not in the table: {sorted(unknown)}")
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def evolve(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union two versions of a table whose columns drifted; columns missing on
    either side are NULL there."""
    return old.unionByName(new, allowMissingColumns=True)
