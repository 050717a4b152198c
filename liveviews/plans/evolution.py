"""Tables that follow their payloads: every key found becomes a typed column."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liveviews.functions.payload import INTEGER_PATTERN, payload_entries
from liveviews.sources.current import latest_versions
from liveviews.sources.store import table_root, write_version
from liveviews.sources.tables import read_table

#: Event tables with their key and the column that holds their payload.
PAYLOADS = {"user_events": ("event_id", "event_data"), "sensor_readings": ("reading_id", "reading_data")}


def payload_report(rows: DataFrame, payload: str) -> DataFrame:
    """For every top-level key of the payloads: how often it holds which kind of
    value, the column type that takes them all, and whether kinds conflict."""
    entries = rows.select(F.explode(payload_entries(payload)).alias("e")).select("e.*")
    number = F.col("kind") == "number"
    whole = F.coalesce(F.col("text").rlike(INTEGER_PATTERN), F.lit(False))
    counts = entries.groupBy(F.col("key").alias("payload_key")).agg(
        F.count_if(number & whole).alias("integers"),
        F.count_if(number & ~whole).alias("decimals"),
        *[F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("text", "texts"), ("boolean", "booleans"), ("nested", "nested"), ("null", "nulls"))],
        F.count_if(number & whole & F.col("text").try_cast("long").isNull()).alias("too_long"),
    )
    numbers = F.col("integers") + F.col("decimals")
    others = F.col("texts") + F.col("nested")
    kinds = [numbers, F.col("texts"), F.col("booleans"), F.col("nested")]
    column_type = (
        F.when((others > 0) | ((numbers > 0) & (F.col("booleans") > 0)), F.lit("string"))
        .when(F.col("booleans") > 0, F.lit("boolean"))
        .when((F.col("decimals") > 0) | (F.col("too_long") > 0), F.lit("double"))
        .when(numbers > 0, F.lit("bigint"))
        .otherwise(F.lit("string"))
    )
    conflict = sum((k > 0).cast("int") for k in kinds) > 1
    return counts.select(
        "payload_key", column_type.alias("column_type"), "integers", "decimals", "texts", "booleans", "nested", "nulls",
        conflict.alias("has_conflict"),
    )


def column_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for every key. Names do not tell capitals apart, so a key that
    meets a column or another key gets a number."""
    names, used = {}, {c.lower() for c in taken}
    for key in keys:
        name, number = key, 1
        while name.lower() in used:
            number += 1
            name = f"{key}_{number}"
        used.add(name.lower())
        names[key] = name
    return names


def with_payload_columns(rows: DataFrame, payload: str, types: dict[str, str]) -> DataFrame:
    """``rows`` with a column for each key of ``types``. Where kinds conflict the type
    is string and the column holds the value's JSON text, so nothing is lost.
    Rows without a valid payload stay, with null in these columns."""
    names = column_names(sorted(types), rows.columns)
    held = F.map_from_entries(F.transform(payload_entries(payload), lambda e: F.struct(e.key, e.text)))
    parsed = rows.withColumn("__payload", held)
    values = [F.try_element_at("__payload", F.lit(key)).try_cast(types[key]).alias(name) for key, name in names.items()]
    return parsed.select(*rows.columns, *values)


def payload_columns(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write both event tables with a typed column per payload key, and report the
    keys. A new key needs no code change: its column is there after the next run."""
    source = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    reports = []
    for table, (key, payload) in PAYLOADS.items():
        rows = latest_versions(read_table(spark, source_dir, table), key)
        report = payload_report(rows, payload)
        types = {r.payload_key: r.column_type for r in report.select("payload_key", "column_type").collect()}
        folder = f"{table_root(spark, target_dir, 'typed')}/{source}/{table}"
        write_version(with_payload_columns(rows, payload, types), folder)
        reports.append(report.select(F.lit(table).alias("table_name"), "*"))
    return reports[0].unionByName(reports[1])


def payload_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return payload_columns(spark, source_dir)
