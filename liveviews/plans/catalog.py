"""Product catalog maintenance from its change feed, and point-in-time tables.

The change feed carries ``insert``, ``update`` (a full new image) and
``delete`` records. Redelivered records repeat their ``change_seq`` and count
once; other operations are ignored. The last change of a product (greatest
``changed_at``, then greatest ``change_seq``) decides its state.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_sum
from liveviews.functions.time import MICROS_PER_SECOND, floor_micros, from_micros, to_micros, wall_clock
from liveviews.operators.joins import asof_join
from liveviews.operators.latest import latest_per_key
from liveviews.plans.sensors import current_sensor_status
from liveviews.sources.current import latest_versions, load_current_events, reading_is_valid
from liveviews.sources.store import table_root, write_version
from liveviews.sources.tables import read_table

CHANGE_OPS = ["insert", "update", "delete"]
IMAGE_COLUMNS = ["name", "category", "price", "inventory_count", "is_active"]
PRODUCT_COLUMNS = ["product_id", "name", "category", "price", "inventory_count", "created_at", "is_active"]


def valid_changes(changes: DataFrame) -> DataFrame:
    """Known operations, one row per change_seq."""
    known = changes.filter(F.col("op").isin(*CHANGE_OPS))
    return latest_per_key(known, ["change_seq"], [F.col("changed_at").desc()])


def apply_product_changes(products: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after applying every change of the feed."""
    feed = valid_changes(changes)
    last = latest_per_key(feed, ["product_id"], [F.col("changed_at").desc(), F.col("change_seq").desc()])
    first_upsert = (
        feed.filter(F.col("op") != F.lit("delete"))
        .groupBy("product_id")
        .agg(F.min("changed_at").alias("first_upsert"))
    )
    untouched = products.select(*PRODUCT_COLUMNS).join(last.select("product_id"), "product_id", "left_anti")
    existing = products.select("product_id", F.col("created_at").alias("old_created_at"), F.lit(True).alias("existed"))
    upserts = (
        last.filter(F.col("op") != F.lit("delete"))
        .join(existing, "product_id", "left")
        .join(first_upsert, "product_id", "left")
    )
    created = F.when(F.col("existed"), F.col("old_created_at")).otherwise(F.col("first_upsert"))
    upserted = upserts.select(
        "product_id", "name", "category", "price", "inventory_count", created.alias("created_at"), "is_active"
    )
    return untouched.unionByName(upserted)


def _differs(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


def product_changes_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Insert, update and delete records between two catalog states."""
    o = old.select("product_id", *[F.col(c).alias(f"o_{c}") for c in IMAGE_COLUMNS], F.lit(True).alias("in_old"))
    n = new.select("product_id", *[F.col(c).alias(f"n_{c}") for c in IMAGE_COLUMNS], F.lit(True).alias("in_new"))
    both = o.join(n, "product_id", "full_outer")
    changed = F.lit(False)
    for c in IMAGE_COLUMNS:
        changed = changed | _differs(F.col(f"o_{c}"), F.col(f"n_{c}"))
    kind = (
        F.when(F.col("in_old").isNull(), F.lit("insert"))
        .when(F.col("in_new").isNull(), F.lit("delete"))
        .when(changed, F.lit("update"))
    )
    out = both.select("product_id", kind.alias("change"), F.col("o_price").alias("old_price"), F.col("n_price").alias("new_price"))
    return out.filter(F.col("change").isNotNull())


def _midpoint_second(df: DataFrame, col: str) -> Column:
    """Midpoint of the column's range, truncated to the whole second (a scalar)."""
    lo, hi = to_micros(F.min(col)), to_micros(F.max(col))
    mid = floor_micros(F.floor((lo + hi) / F.lit(2)).cast("long"), MICROS_PER_SECOND)
    return df.agg(from_micros(mid)).scalar()


def products_as_of(products: DataFrame, changes: DataFrame, at: datetime | None = None) -> DataFrame:
    """The catalog as it stood at ``at`` (default: midpoint of the feed)."""
    cutoff = _midpoint_second(changes, "changed_at") if at is None else wall_clock(at)
    return apply_product_changes(products, changes.filter(F.col("changed_at") <= cutoff))


def readings_as_of(raw_readings: DataFrame, at: datetime | None = None) -> DataFrame:
    """The readings table as it stood at arrival instant ``at`` (default: midpoint)."""
    cutoff = _midpoint_second(raw_readings, "arrival_time") if at is None else wall_clock(at)
    return latest_versions(raw_readings.filter(F.col("arrival_time") <= cutoff), "reading_id")


# --- queries over a source folder ------------------------------------------------


def store_table(df: DataFrame, name: str, target_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the new version of a stored table and return it as stored."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(write_version(df, f"{table_root(spark, target_dir, 'tables')}/{name}"))


def apply_product_changes_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalog after the change feed, stored as table ``product_catalog``."""
    products, changes = read_table(spark, source_dir, "products"), read_table(spark, source_dir, "product_changes")
    return store_table(apply_product_changes(products, changes), "product_catalog")


def product_history(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every product with the time it was valid. The catalog row
    held before every change (no ``valid_from``); a delete ends a version and
    starts none. Of changes at one instant the last one counts."""
    feed = latest_per_key(valid_changes(changes), ["product_id", "changed_at"], [F.col("change_seq").desc()])
    columns = ["product_id", *IMAGE_COLUMNS]
    versions = products.select(*columns, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("catalog").alias("op"))
    versions = versions.unionByName(feed.select(*columns, F.col("changed_at").alias("valid_from"), "op"))
    following = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(following))
    return versions.filter(F.col("op") != F.lit("delete")).drop("op")


def product_history_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history, stored as table ``product_history``."""
    products, changes = read_table(spark, source_dir, "products"), read_table(spark, source_dir, "product_changes")
    return store_table(product_history(products, changes), "product_history")


def product_changes_diff_query(spark: SparkSession, source_dir: str) -> DataFrame:
    products = read_table(spark, source_dir, "products")
    return product_changes_diff(products, apply_product_changes(products, read_table(spark, source_dir, "product_changes")))


def products_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_as_of(read_table(spark, source_dir, "products"), read_table(spark, source_dir, "product_changes"))


def sensor_readings_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return readings_as_of(read_table(spark, source_dir, "sensor_readings"))


def sensor_status_as_of(raw_readings: DataFrame, sensors: DataFrame, at: datetime | None = None) -> DataFrame:
    """current_sensor_status as it stood at arrival instant ``at`` (default:
    midpoint of the arrivals): the view computed on the readings table as of
    then, with the usual quarantine of rows lacking time or sensor."""
    table = readings_as_of(raw_readings, at)
    return current_sensor_status(table.filter(reading_is_valid(table)), sensors)


def sensor_status_as_of_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensor_status_as_of(read_table(spark, source_dir, "sensor_readings"), read_table(spark, source_dir, "sensors"))


# Versions taken from the catalog table itself are in force from this instant on.
CATALOG_START = datetime(1900, 1, 1)


def price_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every price a product has had: the catalog row from the start, then one
    version per insert or update (its price) or delete (no price), with the
    instant it took effect."""
    base = products.select(
        "product_id",
        wall_clock(CATALOG_START).alias("valid_from"),
        F.lit(-1).cast("long").alias("version_seq"),
        "price",
    )
    feed = valid_changes(changes).select(
        "product_id",
        F.col("changed_at").alias("valid_from"),
        F.col("change_seq").alias("version_seq"),
        F.when(F.col("op") != F.lit("delete"), F.col("price")).alias("price"),
    )
    return base.unionByName(feed)


def product_price_at_purchase(events: DataFrame, products: DataFrame, changes: DataFrame) -> DataFrame:
    """Purchases and revenue per product and day at the price in force when
    each purchase happened (latest version at or before it; ties on time go to
    the greater change_seq). Purchases of products without a price then count
    in purchases but not in priced_purchases or revenue."""
    purchases = events.filter((F.col("event_type") == F.lit("purchase")) & F.col("product_id").isNotNull()).select(
        "event_id", "product_id", "event_time"
    )
    versions = price_versions(products, changes).withColumnRenamed("price", "price_then")
    priced = asof_join(purchases, versions, "product_id", "event_time", "valid_from", [F.col("version_seq").desc()])
    return priced.groupBy(F.to_date("event_time").alias("day"), "product_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count("price_then").alias("priced_purchases"),
        exact_sum("price_then").alias("revenue_at_purchase_price"),
    )


def product_price_at_purchase_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_at_purchase(
        load_current_events(spark, source_dir),
        read_table(spark, source_dir, "products"),
        read_table(spark, source_dir, "product_changes"),
    )
