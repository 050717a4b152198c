"""Routes past places: a walk around the minimum spanning tree.

Visiting places in the order in which a walk around their minimum spanning tree
first meets them takes at most twice the tree's length. Every step is a Spark
job on the whole set:

* links: in each of eight directions, only the nearest place can be a place's
  neighbour in the tree, so a place has at most eight candidates;
* tree: every part of the forest takes its shortest link to another part, until
  one part is left (Borůvka);
* walk: after arriving at a node, leave it by its next link. Each step knows the
  step after it, and doubling that distance again and again numbers all steps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from liveviews.operators.components import component_labels
from liveviews.plans import sensors
from liveviews.plans.monitoring import cell_of, great_circle_km, nearby_pairs, on_unit_sphere, reach_km, valid_positions
from liveviews.session import cut_lineage

DIRECTIONS = 8
#: Steps of a walk that are numbered together.
BLOCK = 1 << 16


def direction(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Which eighth of the compass leads from a to b; arguments in degrees."""
    a, b, turn = F.radians(lat_a), F.radians(lat_b), F.radians(lon_b - lon_a)
    bearing = F.atan2(F.sin(turn) * F.cos(b), F.cos(a) * F.sin(b) - F.sin(a) * F.cos(b) * F.cos(turn))
    return F.pmod(F.floor(bearing / F.lit(2 * math.pi / DIRECTIONS)), F.lit(DIRECTIONS))


def first_side(points: DataFrame, crowd: int, growth: int, levels: int = 13) -> float:
    """Side of the largest cubes none of which holds more than ``crowd`` points."""
    sides = [2.0 * growth**-level for level in range(levels)]
    cells = F.array(*[F.struct(F.lit(side).alias("side"), *cell_of(side)) for side in sides])
    counts = points.select(F.explode(cells).alias("cell")).groupBy("cell").count()
    crowded = counts.filter(F.col("count") > crowd).agg(F.min("cell.side")).first()[0]
    return sides[0] if crowded is None else max(crowded / growth, sides[-1])


def links_by_direction(places: DataFrame, crowd: int = 100, growth: int = 4) -> DataFrame:
    """``places(node, latitude, longitude)``, each position once, to links
    ``(a, b, km)`` that hold a minimum spanning tree.

    The search starts in small cubes. Places with a neighbour in every direction
    drop out, also as partners, since a link must be the nearest one from both its
    ends; the others go on in larger cubes until all places are connected."""
    points = cut_lineage(on_unit_sphere(places))
    side = first_side(points, crowd, growth)
    total, waiting, found = points.count(), points, None
    while True:
        towards = direction(F.col("latitude"), F.col("longitude"), F.col("lat_b"), F.col("lon_b"))
        nearest = (
            nearby_pairs(waiting, waiting, "node", side)
            .filter(F.col("distance_km") <= F.lit(reach_km(side)))
            .groupBy("node", towards.alias("direction"))
            .agg(F.min(F.struct("distance_km", "other")).alias("best"))
            .select("node", "direction", "best.other", "best.distance_km")
        )
        nearest = cut_lineage(nearest)
        found = nearest if found is None else found.unionByName(nearest)
        links = found.select(
            F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"), F.col("distance_km").alias("km")
        )
        links = links.groupBy("a", "b").agg(F.min("km").alias("km"))
        if side >= 2:
            return links
        parts = component_labels(links.select("a", "b")).agg(F.count("*"), F.count_distinct("component")).first()
        if tuple(parts) == (total, 1):
            return links
        closed = found.groupBy("node").agg(F.count_distinct("direction").alias("n")).filter(F.col("n") == DIRECTIONS)
        waiting = cut_lineage(waiting.join(closed, "node", "left_anti"))
        side *= growth


def spanning_tree(links: DataFrame) -> DataFrame:
    """``links(a, b, km)``, each pair once, to those ``(a, b)`` of a minimum spanning tree."""
    links = cut_lineage(links.withColumns({"part_a": F.col("a"), "part_b": F.col("b")}))
    tree = links.select("a", "b").limit(0)
    while not links.isEmpty():
        by_part = links.select(F.col("part_a").alias("part"), F.struct("km", "a", "b", F.col("part_b").alias("other")).alias("link")).union(
            links.select("part_b", F.struct("km", "a", "b", "part_a"))
        )
        taken = cut_lineage(by_part.groupBy("part").agg(F.min("link").alias("link")).select("part", "link.*"))
        tree = tree.union(taken.select("a", "b").distinct())
        merged = _merged_parts(taken.select("part", "other"))
        for part in ("part_a", "part_b"):
            links = links.join(merged.withColumnRenamed("part", part), part).drop(part).withColumnRenamed("whole", part)
        links = cut_lineage(links.filter("part_a != part_b"))
    return tree


def _merged_parts(taken: DataFrame) -> DataFrame:
    """``taken(part, other)``, the part that each part joins, to ``(part, whole)``. In every new
    whole exactly two parts join each other; it is named after the smaller of them."""
    back = taken.select(F.col("part").alias("other"), F.col("other").alias("back"))
    names_it = (F.col("back") == F.col("part")) & (F.col("part") < F.col("other"))
    merged = cut_lineage(
        taken.join(back, "other").select("part", F.when(names_it, F.col("part")).otherwise(F.col("other")).alias("whole"))
    )
    while True:
        above = merged.select(F.col("part").alias("whole"), F.col("whole").alias("higher"))
        moved = cut_lineage(
            merged.join(above, "whole").select("part", F.col("higher").alias("whole"), (F.col("higher") != F.col("whole")).alias("moved"))
        )
        merged = moved.select("part", "whole")
        if moved.filter("moved").isEmpty():
            return merged


def walk_order(tree: DataFrame, root: str) -> DataFrame:
    """``tree(a, b)`` to ``(node, stop)``: its nodes numbered from 1 in the order in
    which a walk around the tree from ``root`` first meets them.

    Nodes have few links each; there may be any number of nodes."""
    ways = tree.select(F.col("a").alias("at"), F.col("b").alias("to")).union(tree.select("b", "a"))
    around = Window.partitionBy("at").orderBy("to")
    onward = F.lead("to").over(around)
    # The walk ends where it would leave the root by its first link again.
    onward = F.when(onward.isNull() & (F.col("at") != root), F.first("to").over(around)).otherwise(onward)
    steps = ways.select(F.struct(F.col("to").alias("from"), F.col("at").alias("to")).alias("step"), "at", onward.alias("onward"))
    steps = steps.select(
        "step", F.when(F.col("onward").isNotNull(), F.struct(F.col("at").alias("from"), F.col("onward").alias("to"))).alias("next"),
        F.lit(1).cast("long").alias("left"),
    )
    steps = cut_lineage(steps)
    while not steps.filter("next is not null").isEmpty():
        ahead = steps.select(F.col("step").alias("next"), F.col("next").alias("after"), F.col("left").alias("more"))
        steps = cut_lineage(
            steps.join(ahead, "next", "left").select(
                "step", F.col("after").alias("next"), (F.col("left") + F.coalesce("more", F.lit(0))).alias("left")
            )
        )
    total = steps.count()
    met = steps.filter(F.col("step.to") != root).groupBy(F.col("step.to").alias("node")).agg((total - F.max("left") + 1).alias("at"))
    met = met.union(steps.sparkSession.createDataFrame([(root, 0)], "node string, at long"))
    met = cut_lineage(met.withColumn("block", F.floor(F.col("at") / BLOCK)))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = met.groupBy("block").agg(F.count("*").alias("n")).select("block", earlier.alias("earlier"))
    in_block = F.row_number().over(Window.partitionBy("block").orderBy("at"))
    return met.join(blocks, "block").select("node", (F.col("earlier") + in_block).alias("stop"))


def technician_route(urgent: DataFrame) -> DataFrame:
    """One route past all sensors in urgent need of maintenance, at most twice as
    long as the shortest one. Sensors without a valid position are left out."""
    place = ["latitude", "longitude"]
    at = cut_lineage(valid_positions(urgent))
    root = at.agg(F.min("sensor_id")).first()[0]
    places = at.groupBy(*place).agg(F.min("sensor_id").alias("node"), F.count("*").alias("here"))
    # Sensors at one position form chains of a few thousand, whose heads form one more chain.
    chain = F.pmod(F.xxhash64("sensor_id"), F.ceil(F.col("here") / 4096))
    crowds = at.join(places.filter("here > 1"), place).withColumn("chain", chain)
    heads = crowds.groupBy(*place, "chain").agg(F.min("sensor_id").alias("sensor_id"))
    before = F.lag("sensor_id").over(Window.partitionBy(*place, "chain").orderBy("sensor_id"))
    before_head = F.lag("sensor_id").over(Window.partitionBy(*place).orderBy("sensor_id"))
    chained = crowds.select(before.alias("a"), F.col("sensor_id").alias("b")).union(heads.select(before_head, "sensor_id"))
    between = spanning_tree(links_by_direction(places.select("node", *place)))
    stops = cut_lineage(walk_order(between.union(chained.filter("a is not null")), root).join(at.withColumnRenamed("sensor_id", "node"), "node"))
    previous = stops.select((F.col("stop") + 1).alias("stop"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    km = great_circle_km(F.col("lat_a"), F.col("lon_a"), F.col("latitude"), F.col("longitude"))
    return stops.join(previous, "stop", "left").select(
        F.col("stop").cast("long").alias("stop"),
        F.col("node").alias("sensor_id"),
        "maintenance_priority",
        F.when(F.col("stop") > 1, km).alias("km_from_previous"),
    )


# --- queries over a source folder ------------------------------------------------


def technician_route_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return technician_route(sensors.urgent_maintenance_query(spark, source_dir))
