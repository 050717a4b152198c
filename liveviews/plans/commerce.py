"""Commerce pipeline: clickstream traffic, funnels, revenue and anomalies.

Every view reads the *current* events (one row per event_id, latest version,
valid event time; see :mod:`liveviews.sources.current`). Event types compare
exactly: ``'page_view'`` is not ``'pageview'``. Aggregates are taken before
joins with the product dimension, so joins see one row per product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_sum, partial_sum, safe_ratio, total_sum
from liveviews.functions.payload import json_integer, json_number, json_scalar_text
from liveviews.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    add_micros,
    floor_time,
    hour_of,
    micros_between,
    wall_clock,
    parse_duration,
    seconds_between,
    shift,
)
from liveviews.operators.components import connected_components
from liveviews.operators.funnel import STAGES, count_reached, stage_flags
from liveviews.operators.joins import interval_join
from liveviews.operators.latest import top_k_per_group
from liveviews.operators.windows import distinct_changes, expand_to_windows, pane_start, tumble_start
from liveviews.sources.current import load_current_events
from liveviews.sources.tables import read_table

# The "watermark" of the clickstream: event time moved back 2 minutes.
COMMERCE_DELAY_MICROS = 2 * MICROS_PER_MINUTE


def _type_is(event_type: str) -> Column:
    return F.col("event_type") == F.lit(event_type)


def amount(doc: str = "event_data") -> Column:
    """Purchase amount from the payload's ``total_amount``."""
    return json_number(doc, "total_amount")


def item_count(doc: str = "event_data") -> Column:
    return json_integer(doc, "item_count")


# --- the seven views -------------------------------------------------------------


def user_events_watermarked(events: DataFrame, delay_micros: int = COMMERCE_DELAY_MICROS) -> DataFrame:
    """Current events with ``event_time_watermark = event_time - delay``."""
    cols = [
        "event_id",
        "user_id",
        "session_id",
        "event_type",
        "product_id",
        "page_url",
        "referrer_url",
        "device_type",
        "event_time",
        "event_data",
    ]
    return events.select(*cols, shift("event_time", -delay_micros).alias("event_time_watermark"))


def pageview_metrics(events: DataFrame) -> DataFrame:
    """Views, distinct visitors and sessions per page, device and referrer."""
    return (
        events.filter(_type_is("pageview"))
        .groupBy("page_url", "device_type", "referrer_url")
        .agg(
            F.count(F.lit(1)).alias("view_count"),
            F.count_distinct("user_id").alias("unique_visitors"),
            F.count_distinct("session_id").alias("session_count"),
            F.min("event_time").alias("first_view"),
            F.max("event_time").alias("last_view"),
        )
    )


def product_view_stats(events: DataFrame) -> DataFrame:
    """Views, distinct viewers and sessions per viewed product id."""
    return (
        events.filter(_type_is("product_view") & F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("view_count"),
            F.count_distinct("user_id").alias("unique_viewers"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def product_view_metrics_from_stats(stats: DataFrame, products: DataFrame) -> DataFrame:
    return products.select("product_id", "name", "category", "price").join(stats, "product_id", "inner")


def product_view_metrics(events: DataFrame, products: DataFrame) -> DataFrame:
    """Views, distinct viewers and sessions per known, viewed product."""
    return product_view_metrics_from_stats(product_view_stats(events), products)


def funnel_from_flags(sessions: DataFrame) -> DataFrame:
    """The one-row funnel from per-session stage flags."""
    counts = sessions.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        count_reached("pageview").alias("pageview_count"),
        count_reached("product_view").alias("product_view_count"),
        count_reached("cart").alias("add_to_cart_count"),
        count_reached("checkout").alias("checkout_count"),
        count_reached("purchase").alias("purchase_count"),
    )
    return counts.select(
        "*",
        safe_ratio("product_view_count", "pageview_count").alias("pageview_to_product_view_rate"),
        safe_ratio("add_to_cart_count", "product_view_count").alias("product_view_to_cart_rate"),
        safe_ratio("checkout_count", "add_to_cart_count").alias("cart_to_checkout_rate"),
        safe_ratio("purchase_count", "checkout_count").alias("checkout_to_purchase_rate"),
        safe_ratio("purchase_count", "pageview_count").alias("overall_conversion_rate"),
    )


def funnel_analysis(events: DataFrame) -> DataFrame:
    """One row: sessions reaching each stage and the stage-to-stage rates."""
    return funnel_from_flags(stage_flags(events, ["session_id"]))


def _purchase_windows(
    events: DataFrame, delay_micros: int, size: str = "1 hour", slide: str = "5 minutes"
) -> DataFrame:
    """Purchases, distinct buyers, revenue and items per hopping window of
    (shifted) event time. Purchases are summed per slide before they are copied
    into windows. Buyers are counted by where they come and go; the running sum
    over window starts sees one row per slide of time (105,120 a year)."""
    purchases = events.filter(_type_is("purchase")).select(
        "user_id",
        amount().alias("amount"),
        item_count().alias("items"),
        pane_start(shift("event_time", -delay_micros), slide).alias("pane"),
    )
    panes = purchases.groupBy("pane").agg(
        F.count(F.lit(1)).alias("purchases"), *partial_sum("amount", "revenue"), F.sum("items").alias("items")
    )
    changes = distinct_changes(purchases, "user_id", "pane", size, slide)
    copied = expand_to_windows(panes, "pane", size, slide).drop("pane", "window_end")
    windows = copied.unionByName(changes, allowMissingColumns=True).groupBy("window_start").agg(
        F.sum("purchases").alias("purchases"),
        total_sum("revenue").alias("revenue"),
        F.sum("items").cast("long").alias("items"),
        F.sum("change").alias("change"),
    )
    buyers = F.coalesce(F.sum("change").over(Window.orderBy("window_start")), F.lit(0))
    return (
        windows.withColumn("buyers", buyers)
        .filter(F.col("purchases").isNotNull())
        .withColumn("window_end", add_micros("window_start", F.lit(parse_duration(size))))
    )


def revenue_tracker(events: DataFrame, delay_micros: int = COMMERCE_DELAY_MICROS) -> DataFrame:
    """Purchases, customers, revenue and items per 1-hour window sliding by
    5 minutes on the shifted time."""
    return _purchase_windows(events, delay_micros).select(
        "window_start",
        "window_end",
        F.col("purchases").alias("purchase_count"),
        F.col("buyers").alias("unique_customers"),
        F.col("revenue").alias("total_revenue"),
        F.col("items").alias("items_sold"),
    )


def product_event_counts(events: DataFrame) -> DataFrame:
    """Product views, cart adds and purchases per product id."""
    return (
        events.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count_if(_type_is("product_view")).alias("v"),
            F.count_if(_type_is("add_to_cart")).alias("c"),
            F.count_if(_type_is("purchase")).alias("p"),
        )
    )


def product_performance_from_counts(products: DataFrame, counts: DataFrame) -> DataFrame:
    joined = products.select("product_id", "name", "category", "price").join(counts, "product_id", "left")
    views = F.coalesce("v", F.lit(0)).cast("long")
    carts = F.coalesce("c", F.lit(0)).cast("long")
    buys = F.coalesce("p", F.lit(0)).cast("long")
    return joined.select(
        "product_id",
        "name",
        "category",
        "price",
        views.alias("view_count"),
        carts.alias("cart_adds"),
        buys.alias("purchases"),
        safe_ratio(carts, views, 0.0).alias("view_to_cart_ratio"),
        safe_ratio(buys, carts, 0.0).alias("cart_to_purchase_ratio"),
        (buys * F.col("price")).alias("estimated_revenue"),
    )


def product_performance(products: DataFrame, events: DataFrame) -> DataFrame:
    """Every product with its view, cart and purchase counts, ratios and
    estimated revenue at the current price."""
    return product_performance_from_counts(products, product_event_counts(events))


def hourly_purchase_counts(events: DataFrame) -> DataFrame:
    """Purchases per hour of raw event time, for hours with a purchase."""
    return (
        events.filter(_type_is("purchase"))
        .groupBy(hour_of("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def anomaly_detection(events: DataFrame, lookback_rows: int = 24, factor: int = 3) -> DataFrame:
    """Hourly purchases against the previous ``lookback_rows`` hourly rows.

    The trailing frame runs over one ordered series with one row per hour
    (about 8,760 rows a year), so it is evaluated in a single partition after
    the hourly aggregate has shrunk the data.
    """
    return anomalies_from_hourly(hourly_purchase_counts(events), lookback_rows, factor)


def anomalies_from_hourly(hourly: DataFrame, lookback_rows: int = 24, factor: int = 3) -> DataFrame:
    """Anomaly rows from the hourly purchase counts (hour, event_count)."""
    w = Window.orderBy("hour").rowsBetween(-lookback_rows, -1)
    stats = hourly.select(
        "hour",
        "event_count",
        F.avg("event_count").over(w).alias("avg_count"),
        F.max("event_count").over(w).alias("max_count"),
        F.min("event_count").over(w).alias("min_count"),
    )
    half_range = F.greatest(F.lit(1).cast("long"), F.expr("(max_count - min_count) div 2"))
    n, avg = F.col("event_count"), F.col("avg_count")
    return stats.select(
        "hour",
        "event_count",
        "avg_count",
        "max_count",
        "min_count",
        ((n - avg) / half_range.cast("double")).alias("deviation_score"),
        F.coalesce((n > F.lit(factor) * avg) | (F.lit(factor) * n < avg), F.lit(False)).alias("is_anomaly"),
    )


# --- article variants --------------------------------------------------------------


def hourly_funnel(events: DataFrame) -> DataFrame:
    """Distinct sessions per stage per 1-hour tumbling window of raw time."""
    per_session = stage_flags(events.withColumn("window_start", tumble_start("event_time", "1 hour")), ["window_start", "session_id"])
    has_session = F.col("session_id").isNotNull()
    counts = per_session.groupBy("window_start").agg(
        count_reached("pageview", has_session).alias("pageview_sessions"),
        count_reached("product_view", has_session).alias("product_view_sessions"),
        count_reached("cart", has_session).alias("cart_sessions"),
        count_reached("purchase", has_session).alias("purchase_sessions"),
    )
    return counts.select(
        "*",
        safe_ratio("purchase_sessions", "pageview_sessions").alias("overall_conversion_rate"),
        safe_ratio("purchase_sessions", "product_view_sessions").alias("product_to_purchase_rate"),
    )


def revenue_by_event_time(events: DataFrame) -> DataFrame:
    """Buyers, purchases and revenue per 1-hour window sliding by 5 minutes on raw time."""
    return _purchase_windows(events, 0).select(
        "window_start",
        "window_end",
        F.col("buyers").alias("unique_users"),
        F.col("purchases").alias("purchase_count"),
        "revenue",
    )


# --- dashboard queries ---------------------------------------------------------------


def top_products_by_revenue(performance: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard: the products with the highest estimated revenue (NULL revenue first), ties by product id."""
    return performance.orderBy(F.col("estimated_revenue").desc_nulls_first(), F.col("product_id").asc()).limit(k)


def anomalous_purchase_hours(anomalies: DataFrame) -> DataFrame:
    """Dashboard: the purchase hours flagged as anomalous, with all their columns."""
    return anomalies.filter(F.col("is_anomaly"))


def max_event_number(raw_events: DataFrame) -> DataFrame:
    """Ingest high-water mark: greatest numeric suffix of ``event_id``."""
    suffix = F.substring(F.col("event_id"), 2, 1 << 30)
    number = F.when(suffix.rlike(r"\A[0-9]+\z"), suffix.try_cast("long"))
    return raw_events.agg(F.max(number).alias("max_event_number"))


# --- further commerce analytics --------------------------------------------------


def referrer_attribution(events: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions, revenue and conversion per entry referrer."""
    sessions = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min_by("referrer_url", F.struct("event_time", "event_id")).alias("entry_referrer"),
            F.bool_or(_type_is("purchase")).alias("purchased"),
            *partial_sum(F.when(_type_is("purchase"), amount()), "revenue"),
        )
    )
    out = sessions.groupBy("entry_referrer").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("purchased").alias("purchasing_sessions"),
        total_sum("revenue").alias("revenue"),
    )
    return out.withColumn("conversion_rate", safe_ratio("purchasing_sessions", "sessions"))


def daily_commerce_kpis(events: DataFrame) -> DataFrame:
    """Daily events, users, sessions, purchases, revenue and session conversion."""
    dated = events.withColumn("day", F.to_date("event_time"))
    per_session = dated.groupBy("day", "session_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_type_is("purchase")).alias("purchases"),
        *partial_sum(F.when(_type_is("purchase"), amount()), "revenue"),
        F.bool_or(_type_is("purchase")).alias("bought"),
        F.bool_or(_type_is("pageview")).alias("viewed"),
    )
    has_session = F.col("session_id").isNotNull()
    days = per_session.groupBy("day").agg(
        F.sum("n").cast("long").alias("events"),
        F.count("session_id").alias("sessions"),
        F.sum("purchases").cast("long").alias("purchases"),
        total_sum("revenue").alias("revenue"),
        F.count_if(has_session & F.col("bought")).alias("buying_sessions"),
        F.count_if(has_session & F.col("viewed")).alias("viewing_sessions"),
    )
    users = dated.filter(F.col("user_id").isNotNull()).select("day", "user_id").distinct()
    user_counts = users.groupBy("day").agg(F.count(F.lit(1)).alias("users"))
    out = days.join(user_counts, "day", "left")
    return out.select(
        "day",
        "events",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        "sessions",
        "purchases",
        "revenue",
        safe_ratio("buying_sessions", "viewing_sessions").alias("conversion_rate"),
    )


def category_daily_revenue(events: DataFrame, products: DataFrame) -> DataFrame:
    """Daily purchases, revenue and items per category of the named product."""
    per_product = (
        events.filter(_type_is("purchase") & F.col("product_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "product_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            *partial_sum(amount(), "revenue"),
            F.sum(item_count()).alias("items"),
        )
    )
    joined = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    return joined.groupBy("day", "category").agg(
        F.sum("purchases").cast("long").alias("purchases"),
        total_sum("revenue").alias("revenue"),
        F.sum("items").cast("long").alias("items"),
    )


#: Time zones of the shop's countries; customers elsewhere count by UTC.
COUNTRY_ZONES = {
    "Germany": "Europe/Berlin",
    "France": "Europe/Paris",
    "Spain": "Europe/Madrid",
    "Poland": "Europe/Warsaw",
    "Canada": "America/Toronto",
    "Mexico": "America/Mexico_City",
    "Brazil": "America/Sao_Paulo",
    "India": "Asia/Kolkata",
    "Japan": "Asia/Tokyo",
    "Kenya": "Africa/Nairobi",
}


def revenue_by_local_day(events: DataFrame, users: DataFrame, zones: dict[str, str] = COUNTRY_ZONES) -> DataFrame:
    """Purchases and revenue per country and day by the customers' own clocks.
    Event times are UTC. ``day_hours`` is the day's true length: 23 or 25 where
    clocks change. Purchases of unknown users have no country."""
    purchases = events.filter(_type_is("purchase")).select("user_id", "event_time", amount().alias("amount"))
    placed = purchases.join(users.select("user_id", "country"), "user_id", "left")
    utc = F.lit("UTC")
    zone_of = F.create_map(*[F.lit(text) for pair in zones.items() for text in pair])
    zone = F.coalesce(F.try_element_at(zone_of, "country"), utc)
    local = placed.withColumn("zone", zone).withColumn("local_day", F.to_date(F.convert_timezone(utc, F.col("zone"), F.col("event_time"))))
    days = local.groupBy("country", "zone", "local_day").agg(F.count(F.lit(1)).alias("purchases"), exact_sum("amount").alias("revenue"))

    def midnight(day: Column) -> Column:
        return F.convert_timezone(F.col("zone"), utc, day.cast("timestamp_ntz"))

    length = micros_between(midnight(F.col("local_day")), midnight(F.date_add("local_day", 1)))
    return days.select("country", "local_day", (length / F.lit(float(MICROS_PER_HOUR))).alias("day_hours"), "purchases", "revenue")


def top_pages_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """The ten most viewed pages of each day (ties by URL), ranked 1 to 10."""
    views = (
        events.filter(_type_is("pageview") & F.col("page_url").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "page_url")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    ranked = top_k_per_group(views, ["day"], [F.col("views").desc(), F.col("page_url").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "page_url", "views")


def approx_unique_visitors_per_page(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact pageviews and a HyperLogLog++ estimate of distinct visitors per page (relative error about 1%)."""
    return (
        events.filter(_type_is("pageview"))
        .groupBy("page_url")
        .agg(F.count(F.lit(1)).alias("views"), F.approx_count_distinct("user_id", rsd).alias("est_visitors"))
    )


def session_length_percentiles_approx(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: the number of session-days and approximate median and 95th percentile of events per session."""
    lengths = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy(F.to_date("event_time").alias("day"), "session_id")
        .agg(F.count(F.lit(1)).alias("length"))
    )
    q = F.percentile_approx("length", [0.5, 0.95], accuracy)
    out = lengths.groupBy("day").agg(F.count(F.lit(1)).alias("session_days"), q.alias("q"))
    return out.select("day", "session_days", F.col("q")[0].alias("p50_events"), F.col("q")[1].alias("p95_events"))


def user_identity_clusters(events: DataFrame) -> DataFrame:
    """Users linked by shared sessions, grouped into connected components."""
    links = events.filter(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()).select(
        F.col("user_id").alias("node"), F.col("session_id").alias("via")
    )
    nodes = events.filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("node"))
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def cohort_overlap(events: DataFrame) -> DataFrame:
    """For each pair of funnel stages, how many users reached both, either or
    only one of them. Always one row per pair, zeros included."""
    stages = ["pageview", "product_view", "add_to_cart", "checkout", "purchase"]
    users = (
        events.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(stages))
        .groupBy("user_id")
        .agg(*[F.max(F.col("event_type") == s).alias(s) for s in stages])
    )
    pairs = [(a, b) for i, a in enumerate(stages) for b in stages[i + 1 :]]
    counts = users.agg(
        *[
            F.struct(
                F.lit(a).alias("cohort_a"),
                F.lit(b).alias("cohort_b"),
                F.count_if(F.col(a) & F.col(b)).alias("in_both"),
                F.count_if(F.col(a) | F.col(b)).alias("in_either"),
                F.count_if(F.col(a) & ~F.col(b)).alias("only_a"),
                F.count_if(F.col(b) & ~F.col(a)).alias("only_b"),
            ).alias(f"{a}_{b}")
            for a, b in pairs
        ]
    )
    return counts.select(F.inline(F.array(*[f"{a}_{b}" for a, b in pairs])))


def late_arrival_stats(raw_events: DataFrame, late_after: str = "10 minutes") -> DataFrame:
    """How late raw rows (every version and copy) land, per event day."""
    rows = raw_events.filter(F.col("event_time").isNotNull())
    lateness = micros_between("event_time", "arrival_time")
    return rows.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lateness > F.lit(parse_duration(late_after))).alias("late_rows"),
        F.count_if(lateness < F.lit(0)).alias("early_rows"),
        (F.max(lateness) / F.lit(1e6)).alias("max_lateness_seconds"),
    )


def cumulative_daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue so far today at every hour: 24 growing windows per purchase day."""
    hourly = (
        events.filter(_type_is("purchase"))
        .groupBy(hour_of("event_time").alias("pane"))
        .agg(F.count(F.lit(1)).alias("n"), *partial_sum(amount(), "revenue"))
    )
    day_start = floor_time("pane", 24 * MICROS_PER_HOUR)
    pane_index = (micros_between(day_start, "pane") / F.lit(MICROS_PER_HOUR) + F.lit(1)).cast("int")
    expanded = hourly.select(
        day_start.alias("window_start"), pane_index.alias("first_k"), "n", "revenue", "revenue_rest",
        F.explode(F.sequence(F.lit(1), F.lit(24))).alias("k"),
    )
    inside = F.col("k") >= F.col("first_k")
    out = expanded.groupBy("window_start", "k").agg(
        F.sum(F.when(inside, F.col("n")).otherwise(F.lit(0))).cast("long").alias("purchase_count"),
        total_sum("revenue", inside).alias("revenue"),
    )
    return out.select(
        "window_start",
        add_micros("window_start", F.col("k").cast("long") * F.lit(MICROS_PER_HOUR)).alias("window_end"),
        "purchase_count",
        "revenue",
    )


def checkout_to_purchase_pairs(events: DataFrame, horizon: str = "30 minutes") -> DataFrame:
    """Each checkout with the purchases of its session that follow within ``horizon``."""
    with_session = events.filter(F.col("session_id").isNotNull())
    checkouts = with_session.filter(_type_is("checkout")).select(
        "session_id", F.col("event_id").alias("checkout_event_id"), F.col("event_time").alias("checkout_time")
    )
    purchases = with_session.filter(_type_is("purchase")).select(
        "session_id", F.col("event_id").alias("purchase_event_id"), F.col("event_time").alias("purchase_time")
    )
    pairs = interval_join(checkouts, purchases, ["session_id"], "checkout_time", "purchase_time", horizon)
    return pairs.select(
        "session_id",
        "checkout_event_id",
        "purchase_event_id",
        "checkout_time",
        "purchase_time",
        seconds_between("checkout_time", "purchase_time").alias("seconds_to_purchase"),
    )


def active_users_recent(events: DataFrame, as_of=None, horizon: str = "5 minutes") -> DataFrame:
    """Users with events in ``(as_of - horizon, as_of]``; ``as_of`` defaults to the newest event."""
    end = events.agg(F.max("event_time")).scalar() if as_of is None else wall_clock(as_of)
    start = F.timestamp_add("MICROSECOND", F.lit(-parse_duration(horizon)), end)
    recent = events.filter(F.col("user_id").isNotNull() & (F.col("event_time") > start) & (F.col("event_time") <= end))
    return recent.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.max("event_time").alias("last_event_time")
    )


def user_sessions_by_gap(events: DataFrame, gap: str = "30 minutes", bucket: str = "1 hour") -> DataFrame:
    """Sessions rebuilt per user from inactivity gaps longer than ``gap``.

    Two passes keep a very active user from landing in one task: Spark's
    session windows first build partial sessions per (user, hour bucket);
    then, per user, consecutive partial sessions closer than ``gap`` are
    stitched together, a pass over one row per partial session rather than
    one per event. A gap of exactly ``gap`` continues the session, hence the
    extra microsecond in the session window.
    """
    gap_us = parse_duration(gap)
    rows = events.filter(F.col("user_id").isNotNull()).withColumn(
        "__bucket", floor_time("event_time", parse_duration(bucket))
    )
    window = F.session_window("event_time", f"{gap_us + 1} microseconds")
    partial = rows.groupBy("user_id", "__bucket", window.alias("s")).agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(_type_is("purchase")).alias("buys"),
    )
    order = Window.partitionBy("user_id").orderBy("first", "last")
    prev_last = F.lag("last").over(order)
    opens = F.when(prev_last.isNull() | (micros_between(prev_last, "first") > F.lit(gap_us)), 1)
    numbered = partial.withColumn("__open", F.coalesce(opens, F.lit(0))).withColumn(
        "__sid", F.sum("__open").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    sessions = numbered.groupBy("user_id", "__sid").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("last"),
        F.sum("n").cast("long").alias("event_count"),
        F.sum("buys").cast("long").alias("purchase_count"),
    )
    return sessions.select(
        "user_id", "session_start", shift("last", gap_us).alias("session_end"), "event_count", "purchase_count"
    )


def purchase_hourly_zscore(events: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Each purchase hour against the previous ``lookback_hours`` clock hours
    (hours without purchases count as 0)."""
    hourly = hourly_purchase_counts(events)
    first_hour = hourly.agg(F.min("hour")).scalar()
    # Each hour's count feeds the baselines of the following lookback_hours hours.
    fed = hourly.select(
        F.col("event_count").alias("c"),
        F.explode(F.sequence(F.lit(1), F.lit(lookback_hours))).alias("lag"),
        "hour",
    ).select(F.timestamp_add("HOUR", F.col("lag"), F.col("hour")).alias("hour"), "c")
    baseline = fed.groupBy("hour").agg(F.sum("c").alias("s"), F.sum(F.col("c") * F.col("c")).alias("ss"))
    n = float(lookback_hours)
    joined = hourly.join(baseline, "hour", "left").select(
        "hour", "event_count", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("ss", F.lit(0)).alias("ss")
    )
    complete = F.timestamp_add("HOUR", F.lit(-lookback_hours), F.col("hour")) >= first_hour
    mean = F.when(complete, F.col("s") / F.lit(n))
    var = (F.lit(n) * F.col("ss") - F.col("s") * F.col("s")) / F.lit(n * (n - 1))
    std = F.when(complete, F.sqrt(var))
    out = joined.select("hour", "event_count", mean.alias("baseline_mean"), std.alias("baseline_stddev"))
    z = F.when(F.col("baseline_stddev") != F.lit(0.0), (F.col("event_count") - F.col("baseline_mean")) / F.col("baseline_stddev"))
    return out.withColumn("zscore", z)


def cart_abandon_sessions(events: DataFrame) -> DataFrame:
    """Sessions with a cart add and no purchase."""
    sessions = (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count_if(_type_is("add_to_cart")).alias("cart_adds"),
            F.max(F.when(_type_is("add_to_cart"), F.col("event_time"))).alias("last_cart_time"),
            F.bool_or(_type_is("purchase")).alias("bought"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    return sessions.filter((F.col("cart_adds") > 0) & ~F.col("bought")).drop("bought")


def user_features(events: DataFrame, users: DataFrame) -> DataFrame:
    """Per-user activity and spend, joined to every user's profile."""
    is_purchase = _type_is("purchase")
    paid = F.when(is_purchase, amount())
    stats = (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.count_if(is_purchase).alias("purchase_count"),
            exact_sum(paid).alias("spent"),
            F.count(paid).alias("paid_orders"),
            F.max("event_time").alias("last_event_time"),
        )
    )
    joined = users.select("user_id", "country", "device_type").join(stats, "user_id", "left")
    spent = F.col("spent")
    return joined.select(
        "user_id",
        "country",
        "device_type",
        F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count"),
        F.coalesce("session_count", F.lit(0)).cast("long").alias("session_count"),
        F.coalesce("purchase_count", F.lit(0)).cast("long").alias("purchase_count"),
        spent.alias("total_spent"),
        F.when(F.col("paid_orders") > 0, spent / F.col("paid_orders")).alias("avg_order_value"),
        "last_event_time",
    )


def purchase_payload_flat(events: DataFrame) -> DataFrame:
    """Purchases with payload keys as typed columns; bad payloads give NULLs."""
    return events.filter(_type_is("purchase")).select(
        "event_id",
        "user_id",
        "session_id",
        "product_id",
        "event_time",
        json_scalar_text("event_data", "order_id").alias("order_id"),
        amount().alias("total_amount"),
        item_count().alias("item_count"),
        json_scalar_text("event_data", "payment_method").alias("payment_method"),
    )


def device_funnel(events: DataFrame) -> DataFrame:
    """Funnel stage counts and overall conversion per device type."""
    flags = stage_flags(events, ["device_type", "session_id"])
    counts = flags.groupBy("device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        count_reached("pageview").alias("pageview_sessions"),
        count_reached("product_view").alias("product_view_sessions"),
        count_reached("cart").alias("cart_sessions"),
        count_reached("checkout").alias("checkout_sessions"),
        count_reached("purchase").alias("purchase_sessions"),
    )
    return counts.withColumn("overall_conversion_rate", safe_ratio("purchase_sessions", "pageview_sessions"))


def product_daily_revenue(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases, revenue and items per known product and day, for purchases
    that name a product; the whole purchase is attributed to that product."""
    per_product = (
        events.filter(_type_is("purchase") & F.col("product_id").isNotNull())
        .groupBy("product_id", F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            exact_sum(amount()).alias("revenue"),
            F.sum(item_count()).cast("long").alias("items"),
        )
    )
    named = per_product.join(products.select("product_id", "name", "category"), "product_id", "inner")
    return named.select("day", "product_id", "name", "category", "purchases", "revenue", "items")


def funnel_cohorts(events: DataFrame) -> DataFrame:
    """Sizes of the drop-off cohorts between consecutive funnel stages: sessions
    that reached a stage but never the next one (the set difference of the two
    session cohorts), read off one per-session stage-flag aggregate."""
    flags = stage_flags(events.filter(F.col("session_id").isNotNull()), ["session_id"])
    names = [name for _, name in STAGES]
    counts = flags.agg(
        *[
            F.count_if(F.col(f"reached_{a}") & ~F.col(f"reached_{b}")).alias(f"{a}__{b}")
            for a, b in zip(names, names[1:])
        ]
    )
    pairs = list(zip([t for t, _ in STAGES], [t for t, _ in STAGES][1:]))
    stacked = ", ".join(
        f"'{a}', '{b}', `{na}__{nb}`" for (a, b), na, nb in zip(pairs, names, names[1:])
    )
    return counts.selectExpr(f"stack({len(pairs)}, {stacked}) as (reached, not_reached, sessions)")


# --- queries over a source folder ------------------------------------------------


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_current_events(spark, source_dir)


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "products")


def user_events_watermarked_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_events_watermarked(_events(spark, source_dir))


def pageview_metrics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return pageview_metrics(_events(spark, source_dir))


def product_view_metrics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_view_metrics(_events(spark, source_dir), _products(spark, source_dir))


def funnel_analysis_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_analysis(_events(spark, source_dir))


def revenue_tracker_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_tracker(_events(spark, source_dir))


def product_performance_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_performance(_products(spark, source_dir), _events(spark, source_dir))


def anomaly_detection_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomaly_detection(_events(spark, source_dir))


def hourly_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_funnel(_events(spark, source_dir))


def revenue_by_event_time_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_event_time(_events(spark, source_dir))


def top_products_by_revenue_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(product_performance_query(spark, source_dir))


def anomalous_purchase_hours_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return anomalous_purchase_hours(anomaly_detection_query(spark, source_dir))


def max_event_number_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return max_event_number(read_table(spark, source_dir, "user_events"))


def referrer_attribution_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return referrer_attribution(_events(spark, source_dir))


def daily_commerce_kpis_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_commerce_kpis(_events(spark, source_dir))


def category_daily_revenue_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_daily_revenue(_events(spark, source_dir), _products(spark, source_dir))


def top_pages_per_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_pages_per_day(_events(spark, source_dir))


def approx_unique_visitors_per_page_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_unique_visitors_per_page(_events(spark, source_dir))


def session_length_percentiles_approx_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_length_percentiles_approx(_events(spark, source_dir))


def user_identity_clusters_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_identity_clusters(_events(spark, source_dir))


def late_arrival_stats_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_stats(read_table(spark, source_dir, "user_events"))


def cumulative_daily_revenue_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_daily_revenue(_events(spark, source_dir))


def checkout_to_purchase_pairs_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return checkout_to_purchase_pairs(_events(spark, source_dir))


def active_users_recent_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return active_users_recent(_events(spark, source_dir))


def user_sessions_by_gap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_sessions_by_gap(_events(spark, source_dir))


def purchase_hourly_zscore_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_hourly_zscore(_events(spark, source_dir))


def cart_abandon_sessions_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cart_abandon_sessions(_events(spark, source_dir))


def user_features_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_features(_events(spark, source_dir), read_table(spark, source_dir, "users"))


def cohort_overlap_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_overlap(_events(spark, source_dir))


def purchase_payload_flat_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_payload_flat(_events(spark, source_dir))


def device_funnel_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return device_funnel(_events(spark, source_dir))


def product_daily_revenue_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_daily_revenue(_events(spark, source_dir), _products(spark, source_dir))


def funnel_cohorts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel_cohorts(_events(spark, source_dir))


def revenue_by_local_day_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_local_day(load_current_events(spark, source_dir), read_table(spark, source_dir, "users"))
