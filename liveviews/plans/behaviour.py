"""Shopper behaviour and stock planning: navigation paths, retention, market
baskets and how long the stock lasts.

All views read the *current* events (see :mod:`liveviews.sources.current`).
Event types and ids compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.payload import json_integer
from liveviews.functions.time import week_start
from liveviews.sources.current import load_current_events
from liveviews.sources.tables import read_table


def page_type(url: str) -> Column:
    """First non-empty part of a URL's path, or ``home``; scheme, host, query and
    fragment don't count."""
    plain = F.regexp_replace(F.col(url), r"(?s)[?#].*", "")
    path = F.regexp_replace(plain, r"(?s)\A.*?://[^/]*", "")
    first = F.regexp_extract(path, "[^/]+", 0)
    return F.when(first == F.lit(""), F.lit("home")).otherwise(first)


def session_paths(events: DataFrame) -> DataFrame:
    """How many sessions took each sequence of page types, most frequent first in
    ``path_rank``. Consecutive events on one page are one visit."""
    pages = events.filter(F.col("session_id").isNotNull() & F.col("page_url").isNotNull())
    in_order = Window.partitionBy("session_id").orderBy("event_time", "event_id")
    visits = pages.select(
        "session_id",
        F.struct("event_time", "event_id", page_type("page_url").alias("page")).alias("visit"),
        F.col("page_url").eqNullSafe(F.lag("page_url").over(in_order)).alias("stays"),
    ).filter(~F.col("stays"))
    steps = F.transform(F.sort_array(F.collect_list("visit")), lambda v: v.page)
    paths = visits.groupBy("session_id").agg(F.array_join(steps, " > ").alias("path"))
    counted = paths.groupBy("path").agg(F.count(F.lit(1)).alias("sessions"))
    # Ranks come from one row per session count, however many paths there are.
    above = Window.orderBy(F.col("sessions").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.groupBy("sessions").agg(F.count(F.lit(1)).alias("paths"))
    ranks = ranks.select("sessions", (F.coalesce(F.sum("paths").over(above), F.lit(0)) + 1).alias("path_rank"))
    return counted.join(ranks, "sessions").select("path", "sessions", "path_rank")


def weekly_user_retention(events: DataFrame) -> DataFrame:
    """Share of each week's new users who are active again in later weeks."""
    week = F.to_date(week_start("event_time"))
    users = events.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(week).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counted = active.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int").alias("weeks_after")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    first_week = F.when(F.col("weeks_after") == 0, F.col("active_users"))
    cohort_users = F.max(first_week).over(Window.partitionBy("cohort_week"))
    return counted.select(
        "cohort_week",
        "weeks_after",
        cohort_users.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def cart_product_pairs(events: DataFrame) -> DataFrame:
    """Products put into the cart in the same session, and ``lift``: how much more
    often than if carts were filled by chance."""
    carted = (F.col("event_type") == F.lit("add_to_cart")) & F.col("session_id").isNotNull() & F.col("product_id").isNotNull()
    baskets = events.filter(carted).select("session_id", "product_id").distinct()
    total = baskets.agg(F.count_distinct("session_id")).scalar()
    sessions = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    together = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "session_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("sessions_together"))
    )
    with_counts = together.join(
        sessions.select(F.col("product_id").alias("product_a"), F.col("sessions").alias("sessions_a")), "product_a"
    ).join(sessions.select(F.col("product_id").alias("product_b"), F.col("sessions").alias("sessions_b")), "product_b")
    lift = F.col("sessions_together") * total.cast("double") / (F.col("sessions_a").cast("double") * F.col("sessions_b"))
    return with_counts.select(
        "product_a", "product_b", "sessions_together", "sessions_a", "sessions_b", lift.alias("lift")
    )


def stock_days_left(events: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product, taken from the carts of sessions that buy at that
    moment or later, and the days the stock lasts at that rate."""
    bought = (
        events.filter((F.col("event_type") == F.lit("purchase")) & F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.max("event_time").alias("last_purchase"))
    )
    quantity = F.coalesce(json_integer("event_data", "quantity", "bigint"), F.lit(0))
    carts = events.filter(
        F.col("event_type").isin("add_to_cart", "remove_from_cart") & F.col("product_id").isNotNull()
    ).select(
        "session_id",
        "product_id",
        "event_time",
        F.when(F.col("event_type") == F.lit("add_to_cart"), quantity).otherwise(-quantity).alias("units"),
    )
    sold = (
        carts.join(bought, "session_id")
        .filter(F.col("event_time") <= F.col("last_purchase"))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units_sold"))
    )
    days = events.agg(F.datediff(F.max("event_time"), F.min("event_time")) + 1).scalar()
    stock = products.select("product_id", "inventory_count").join(sold, "product_id", "left")
    stock = stock.withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
    per_day = F.coalesce(F.col("units_sold") / days, F.lit(0.0))
    stock = stock.withColumn("units_per_day", per_day)
    left = F.when(F.col("units_per_day") > 0, F.col("inventory_count") / F.col("units_per_day"))
    return stock.select("product_id", "inventory_count", "units_sold", "units_per_day", left.alias("days_left"))


# --- queries over a source folder ------------------------------------------------


def session_paths_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_paths(load_current_events(spark, source_dir))


def weekly_user_retention_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_user_retention(load_current_events(spark, source_dir))


def cart_product_pairs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_product_pairs(load_current_events(spark, source_dir))


def stock_days_left_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return stock_days_left(load_current_events(spark, source_dir), read_table(spark, source_dir, "products"))
