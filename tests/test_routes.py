"""Routes against a plain minimum spanning tree over all pairs."""

import math
import random

import pytest

from liveviews.plans import routes

COLUMNS = "sensor_id string, maintenance_priority string, latitude double, longitude double"


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [tuple(map(math.radians, p)) for p in (a, b)]
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def tree_length(places):
    """Prim's algorithm."""
    rest = dict.fromkeys(range(1, len(places)), math.inf)
    at, length = 0, 0.0
    while rest:
        rest = {i: min(d, km(places[at], places[i])) for i, d in rest.items()}
        at = min(rest, key=rest.get)
        length += rest.pop(at)
    return length


def check_route(found, places):
    """``found`` visits every one of ``places`` once and keeps the promised length."""
    found = sorted(found, key=lambda r: r.stop)
    assert [r.stop for r in found] == list(range(1, len(places) + 1))
    assert {r.sensor_id for r in found} == set(places)
    assert [r.km_from_previous for r in found[:1]] == [None] * len(found[:1])
    for before, row in zip(found, found[1:]):
        assert row.km_from_previous == pytest.approx(km(places[before.sensor_id], places[row.sensor_id]), abs=1e-6)
    length = sum(r.km_from_previous for r in found[1:])
    assert length <= 2 * tree_length(list(places.values())) + 1e-6 if places else not found


def test_tree_is_minimal_when_found_in_growing_cubes(spark):
    # Made-up towns, a straight road, a grid and far-off places.
    draw = random.Random(5)
    places = [(lat + draw.gauss(0, 0.02), lon + draw.gauss(0, 0.02)) for lat, lon in [(50, 8), (50.3, 8.2), (-33, 179.99)] for _ in range(40)]
    places += [(10.0, 0.01 * i) for i in range(30)] + [(20 + i / 8, 30 + j / 8) for i in range(5) for j in range(5)]
    places += [(90.0, 0.0), (-90.0, 0.0), (-33.0, -179.99), (0.0, 180.0)]
    rows = [(f"n{i:03}", *p) for i, p in enumerate(places)]
    links = routes.links_by_direction(spark.createDataFrame(rows, "node string, latitude double, longitude double"), crowd=30, growth=16)
    at = {name: (lat, lon) for name, lat, lon in rows}
    tree = routes.spanning_tree(links).collect()
    assert len(tree) == len(places) - 1
    assert sum(km(at[r.a], at[r.b]) for r in tree) == pytest.approx(tree_length(places))


def test_route_crosses_the_date_line_and_poles_and_skips_bad_positions(spark):
    places = {"a": (0.0, 179.9), "b": (0.0, -179.9), "c": (89.9, 0.0), "d": (89.9, 180.0), "e": (10.0, 10.0), "f": (10.0, 10.0),
              "g": (10.0, 10.0), "j": (-60.0, 20.0), "k": (0.0, 180.0), "l": (0.0, -180.0)}
    bad = {"h": (None, 1.0), "i": (91.0, 1.0), "m": (float("nan"), 1.0), "n": (1.0, 180.5)}
    rows = [(name, "Soon", *at) for name, at in {**places, **bad}.items()]
    urgent = spark.createDataFrame(rows, COLUMNS)
    found = routes.technician_route(urgent).collect()
    check_route(found, places)
    assert sorted(found) == sorted(routes.technician_route(urgent.repartition(5)).collect())


@pytest.mark.parametrize("count", [0, 1])
def test_route_of_none_or_one(spark, count):
    rows = [("a", "Immediate", 1.0, 2.0)][:count]
    check_route(routes.technician_route(spark.createDataFrame(rows, COLUMNS)).collect(), {r[0]: r[2:] for r in rows})


def test_many_sensors_at_one_position(spark):
    rows = spark.range(10_000).selectExpr("cast(id as string) sensor_id", "'Soon' maintenance_priority", "1D latitude", "2D longitude")
    found = routes.technician_route(rows).selectExpr("count(distinct sensor_id)", "min(stop)", "max(stop)", "sum(km_from_previous)").first()
    assert tuple(found) == (10_000, 1, 10_000, 0.0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_route_past_urgent_sensors(spark, data_root, folder):
    source = str(data_root / folder)
    urgent = routes.valid_positions(routes.sensors.urgent_maintenance_query(spark, source)).collect()
    places = {r.sensor_id: (r.latitude, r.longitude) for r in urgent}
    assert len(places) == len(urgent)
    check_route(routes.technician_route_query(spark, source).collect(), places)
