"""Versioned Parquet tables: write a new version, then publish it.

Each write goes to a fresh folder ``<table>/v=<version>``; Spark's commit
protocol leaves ``_SUCCESS`` in it only when every task has committed. Readers
take the newest committed version, so a rerun replaces a table without ever
overwriting or deleting a folder that someone may be reading, and a job that
dies half-way leaves the previous version in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from liveviews.session import state_root

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def new_version() -> str:
    """Sortable, unique version id."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    versions = [c for c in list_children(spark, table_path) if c.startswith(VERSION_PREFIX)]
    return [v for v in versions if path_exists(spark, f"{table_path}/{v}/_SUCCESS")]


def latest_version_path(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return f"{table_path}/{versions[-1]}" if versions else None


def write_version(df: DataFrame, table_path: str, version: str | None = None) -> str:
    """Write ``df`` as a new version of the table; returns the version's path."""
    path = f"{table_path}/{VERSION_PREFIX}{version or new_version()}"
    df.write.mode("error").parquet(path)
    return path


def read_latest(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    path = latest_version_path(spark, table_path)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_root(spark: SparkSession, target_dir: str | None, kind: str) -> str:
    """Folder holding one kind of stored table (views, tables, quarantine ...)."""
    base = target_dir.rstrip("/") if target_dir else state_root(spark)
    return f"{base}/{kind}"


def register_views(spark: SparkSession, views_root: str, names: list[str]) -> list[str]:
    """Expose the newest committed version of stored views as temporary views
    for ad-hoc SQL; returns the names registered."""
    registered = []
    for name in names:
        df = read_latest(spark, f"{views_root.rstrip('/')}/{name}")
        if df is not None:
            df.createOrReplaceTempView(name)
            registered.append(name)
    return registered
