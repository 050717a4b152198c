"""Small cases of the monitoring views that the tables may not hold."""

from datetime import datetime, timedelta

from liveviews.plans import monitoring

T0 = datetime(2025, 3, 3, 10, 0)


def test_incidents_run_over_hours(spark):
    # Minutes after ten o'clock and battery levels, made up for the test.
    levels = [(0, 10.0), (50, 12.0), (70, 11.0), (80, 50.0), (90, 20.0), (100, 5.0), (300, 4.0), (310, 90.0), (320, 3.0)]
    rows = [("s", T0 + timedelta(minutes=m), level) for m, level in levels]
    readings = spark.createDataFrame(rows, "sensor_id string, reading_time timestamp_ntz, battery_level double")
    found = monitoring.low_battery_incidents(readings).orderBy("opened_at").collect()
    minutes = [[(t - T0).seconds // 60 if t else None for t in (r.opened_at, r.resolved_at)] for r in found]
    assert minutes == [[0, 80], [100, 310], [320, None]]
    assert [(r.low_moments, r.lowest_battery) for r in found] == [(3, 10.0), (2, 4.0), (1, 3.0)]


def test_correlation_of_readings_that_do_not_vary(spark):
    # Hourly values of three types at one place, made up for the test; the pressure stays the same.
    values = {"humidity": [1.0, 2.0, 4.0], "pressure": [7.0, 7.0, 7.0], "temperature": [-1.0, -2.0, -4.0]}
    rows = [("s", T0 + timedelta(hours=h), kind, v) for kind, hours in values.items() for h, v in enumerate(hours)]
    readings = spark.createDataFrame(rows, "sensor_id string, reading_time timestamp_ntz, reading_type string, reading_value double")
    places = spark.createDataFrame([("s", "Pier")], "sensor_id string, location_name string")
    found = {(r.type_a, r.type_b): r for r in monitoring.reading_type_correlation(readings, places).collect()}
    assert {pair: r.hours for pair, r in found.items()} == {
        ("humidity", "pressure"): 3, ("humidity", "temperature"): 3, ("pressure", "temperature"): 3
    }
    assert found["humidity", "pressure"].correlation is None and found["pressure", "temperature"].correlation is None
    assert abs(found["humidity", "temperature"].correlation + 1) < 1e-12


def test_neighbours_cross_the_date_line_and_share_places(spark):
    places = {"a": (0.0, 179.9), "b": (0.0, -179.9), "c": (89.9, 0.0), "d": (89.9, 180.0), "e": (10.0, 10.0), "f": (10.0, 10.0),
              "g": (10.0, 10.0), "h": (None, 1.0), "i": (91.0, 1.0), "j": (-60.0, 20.0)}
    rows = [(name, "Soon", *at) for name, at in places.items()]
    urgent = spark.createDataFrame(rows, "sensor_id string, maintenance_priority string, latitude double, longitude double")
    found = {r.sensor_id: (r.nearest_sensor_id, r.distance_km) for r in monitoring.urgent_sensor_neighbours(urgent).collect()}
    assert {k: v[0] for k, v in found.items()} == dict(a="b", b="a", c="d", d="c", e="f", f="e", g="e", j="e")
    assert 22 < found["a"][1] < 22.5 and 22 < found["c"][1] < 22.5 and found["g"][1] == 0
    alone = monitoring.urgent_sensor_neighbours(urgent.filter("sensor_id = 'a'")).collect()
    assert [(r.nearest_sensor_id, r.distance_km) for r in alone] == [(None, None)]
