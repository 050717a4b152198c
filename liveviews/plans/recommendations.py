"""Products to recommend to each user, learned from views, carts and purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.functions.time import hour_of, to_micros
from liveviews.operators.latest import top_k_per_group
from liveviews.session import cut_lineage
from liveviews.sources.current import load_current_events
from liveviews.sources.tables import read_table

#: How much an action says about interest in a product.
INTEREST = {"product_view": 1.0, "add_to_cart": 3.0, "purchase": 5.0}
#: Products looked at so many steps apart in a session belong together.
STEPS = 2
RELATED = 50
#: Meetings that a product needs before they outweigh what sells best anyway.
PATIENCE = 20
#: Ways to blend the chances by best sellers, by what belongs to a user's products,
#: and by these themselves. The one that would have found most later purchases is used.
BLENDS = [(0.5, 0.4, 0.1), (0.7, 0.25, 0.05), (0.9, 0.08, 0.02)]
#: Share of the time span whose purchases decide between them.
JUDGED = 0.25
#: Products weighed by one task, at most. Each product of a user brings up to :data:`RELATED` more.
WEIGHED_AT_ONCE = 1_000_000


def user_interest(events: DataFrame) -> DataFrame:
    """How interested each user is in each product, and whether they bought it."""
    weights = F.create_map(*[F.lit(x) for pair in INTEREST.items() for x in pair])
    weight = F.try_element_at(weights, "event_type")
    acts = events.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_type").isin(list(INTEREST)))
    return acts.groupBy("user_id", "product_id").agg(
        F.log1p(F.sum(weight)).alias("interest"), F.bool_or(F.col("event_type") == "purchase").alias("bought")
    )


def related_products(events: DataFrame, most: int = RELATED) -> DataFrame:
    """For each product the ``most`` products most often looked at right before or
    after it in a session, as a share of all it meets there.

    Each event meets only the next few of its session, so the work grows with
    the events and not with the square of a session's length."""
    acts = events.filter(F.col("session_id").isNotNull() & F.col("product_id").isNotNull() & F.col("event_type").isin(list(INTEREST)))
    in_order = Window.partitionBy("session_id", hour_of("event_time")).orderBy("event_time", "event_id")
    following = F.array(*[F.lead("product_id", step).over(in_order) for step in range(1, STEPS + 1)])
    steps = acts.select(F.col("product_id").alias("a"), following.alias("next")).select("a", F.explode("next").alias("b")).filter("a <> b")
    once = steps.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    both = once.unionByName(once.select(F.col("b").alias("a"), F.col("a").alias("b"), "n")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    seen = both.groupBy("a").agg(F.sum("n").alias("seen"))
    weighed = both.join(seen, "a").select("a", "b", (F.col("n") / (F.col("seen") + F.lit(PATIENCE))).alias("likeness"))
    return top_k_per_group(weighed, ["a"], [F.desc("likeness"), F.asc("b")], most).drop("rank")


def chances(events: DataFrame, offered: DataFrame, k: int) -> DataFrame:
    """``(user_id, product_id, popular, related, own)``: for products that a user did
    not buy yet, the chance that they buy it next, estimated in three ways.

    A user's products are weighed in one task, and the number of tasks follows the
    number of products, so that none needs more memory as the shop grows."""
    interest = user_interest(events)
    all_of_user = interest.groupBy("user_id").agg(F.sum("interest").alias("all"))
    own = cut_lineage(
        interest.join(all_of_user, "user_id").select("user_id", "product_id", (F.col("interest") / F.col("all")).alias("own"), "bought")
    )
    on_offer = related_products(events).join(offered, F.col("b") == offered["product_id"], "left_semi")
    related = own.join(on_offer, F.col("product_id") == F.col("a")).select(
        "user_id", F.col("b").alias("product_id"), (F.col("own") * F.col("likeness")).alias("related")
    )
    # More best sellers than asked for, since a user may have bought some.
    sales = events.filter((F.col("event_type") == "purchase") & F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    total = sales.agg(F.sum("sold")).scalar()
    seller = F.struct("product_id", (F.col("sold") / total).alias("popular"))
    best = sales.join(offered, "product_id").orderBy(F.desc("sold"), "product_id").limit(2 * k).agg(F.collect_list(seller)).scalar()
    popular = own.select("user_id").distinct().select("user_id", F.inline(best))
    ways = popular.unionByName(related, allowMissingColumns=True).unionByName(
        own.join(offered, "product_id", "left_semi"), allowMissingColumns=True
    )
    tasks = 1 + own.count() * (RELATED + 2 * k) // WEIGHED_AT_ONCE
    together = ways.repartition(tasks, "user_id").groupBy("user_id", "product_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("popular", "related", "own")], F.bool_or("bought").alias("bought")
    )
    return together.filter(~F.coalesce("bought", F.lit(False))).drop("bought")


def blended(blend: tuple[float, float, float]) -> Column:
    """One score from the three chances."""
    popular, related, own = blend
    return F.col("popular") * popular + F.col("related") * related + F.col("own") * own


def best_of(rated: DataFrame, blend: tuple[float, float, float], k: int) -> DataFrame:
    """The ``k`` best products of each user by one blend of the chances."""
    scored = rated.select("user_id", "product_id", blended(blend).alias("score"))
    return top_k_per_group(scored, ["user_id"], [F.desc("score"), F.asc("product_id")], k).select("user_id", "rank", "product_id", "score")


def fitting_blend(events: DataFrame, offered: DataFrame, k: int) -> tuple[float, float, float]:
    """The blend that, knowing the earlier events only, finds most purchases of the last :data:`JUDGED` of the time."""
    t = to_micros("event_time")
    span = events.agg(F.min(t).alias("low"), F.max(t).alias("high")).first()
    if span.low is None:
        return BLENDS[0]
    cut = int(span.high - (span.high - span.low) * JUDGED)
    bought = events.filter((t >= cut) & (F.col("event_type") == "purchase")).select("user_id", "product_id").distinct()
    rated = chances(events.filter(t < cut), offered, k)
    # All blends rank the products where they were weighed.
    of_user = Window.partitionBy("user_id")
    among_best = [F.row_number().over(of_user.orderBy(F.desc(blended(blend)), "product_id")) <= k for blend in BLENDS]
    chosen = rated.select("user_id", "product_id", F.array(*among_best).alias("chosen")).filter(F.array_contains("chosen", True))
    found = chosen.join(bought, ["user_id", "product_id"])
    hits = list(found.agg(*[F.count_if(F.col("chosen")[i]) for i in range(len(BLENDS))]).first())
    return BLENDS[hits.index(max(hits))]


def product_recommendations(events: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that each user who looked at any is most likely to buy
    next. Products they bought and products that are gone or inactive are left out."""
    offered = products.filter(F.coalesce("is_active", F.lit(True))).select("product_id")
    events = cut_lineage(events.select("event_id", "user_id", "session_id", "product_id", "event_type", "event_time"))
    return best_of(chances(events, offered, k), fitting_blend(events, offered, k), k)


def product_recommendations_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_recommendations(load_current_events(spark, source_dir), read_table(spark, source_dir, "products"))
