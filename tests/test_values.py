"""Payload reads, sums and means on values that are easy to get wrong."""

import math
import statistics
from decimal import Decimal

import pytest
from liveviews.functions.numeric import exact_mean, exact_sum
from liveviews.functions.payload import json_integer, json_number
from liveviews.plans import commerce, sensors
from liveviews.plans.commerce import max_event_number
from liveviews.plans.sensors import temperature_rolling_zscore
from pyspark.sql import functions as F


def test_payload_numbers(spark):
    # Payloads made up for the test, some of them broken on purpose.
    expected = {
        '{"n": 5}': 5.0,
        '{"n": "12.50"}': 12.5,
        '{"n": null, "n": 5}': None,
        '{"n": 4, "n": 5}': 4.0,
        '{"n": 5} trailing': None,
        '{"n": 5}, {"n": 6}': None,
        '{"n": "12\\n"}': None,
        '{"n": 5': None,
        '{"m": {"n": 5}}': None,
        "[]": None,
        "": None,
        None: None,
    }
    frame = spark.createDataFrame([(d,) for d in expected], "doc string")
    assert [r[0] for r in frame.select(json_number("doc", "n")).collect()] == list(expected.values())
    assert frame.filter("doc like '%12.50%'").select(json_integer("doc", "n")).first()[0] is None


def test_sums_keep_every_digit_and_kind_of_value(spark):
    groups = {"nan": [float("nan"), 20.0], "huge": [1e30, 1.0], "fine": [0.123456789012, 0.1], "plain": [0.1, 0.2, None]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None)]
    frame = spark.createDataFrame(rows, "g string, v double").groupBy("g")
    found = {r.g: (r.s, r.m) for r in frame.agg(exact_sum("v").alias("s"), exact_mean("v").alias("m")).collect()}
    assert math.isnan(found["nan"][1]) and found["huge"][0] == 1e30 and found["none"] == (None, None)
    assert found["fine"][0] == 0.223456789012 and found["plain"] == (0.3, 0.15)


ODD_VALUES = {
    "nan": ([20.0, math.nan], math.nan),
    "huge": ([1e30, 1.0], 1e30),
    "large": ([9e28, 9e28], 1.8e29),
    "digits": ([0.123456789012], 0.123456789012),
}


def alike(a, b):
    return math.isclose(a, b, rel_tol=1e-15) or (math.isnan(a) and math.isnan(b))


@pytest.mark.parametrize("kind", ODD_VALUES)
def test_odd_amounts_stop_no_revenue_view(spark, kind):
    values, total = ODD_VALUES[kind]
    # Payloads made up for the test; JSON has no NaN, so that amount does not count.
    values = [v for v in values if not math.isnan(v)]
    total = math.fsum(values)
    rows = [(f"E{i}", f"U{i}", "S", "purchase", "P", "x", f'{{"total_amount": {v!r}}}') for i, v in enumerate(values)]
    events = spark.createDataFrame(
        rows, "event_id string, user_id string, session_id string, event_type string, product_id string, referrer_url string, event_data string"
    ).withColumn("event_time", F.lit("2025-03-03 10:02:00").cast("timestamp_ntz"))
    users = spark.createDataFrame([("U0", "x", "y")], "user_id string, country string, device_type string")
    products = spark.createDataFrame([("P", "n", "c", 1.0)], "product_id string, name string, category string, price double")
    assert all(alike(r.total_revenue, total) for r in commerce.revenue_tracker(events).collect())
    assert alike(commerce.revenue_by_event_time(events).first().revenue, total)
    assert alike(commerce.daily_commerce_kpis(events).first().revenue, total)
    assert alike(commerce.referrer_attribution(events).first().revenue, total)
    assert alike(commerce.category_daily_revenue(events, products).first().revenue, total)
    assert alike(commerce.product_daily_revenue(events, products).first().revenue, total)
    last = commerce.cumulative_daily_revenue(events).orderBy(F.desc("window_end")).first()
    assert alike(last.revenue, total)
    assert alike(commerce.user_features(events, users).first().total_spent, values[0])


@pytest.mark.parametrize("kind", ODD_VALUES)
def test_odd_readings_stop_no_sensor_view(spark, kind):
    values, total = ODD_VALUES[kind]
    rows = [(f"R{i}", "S", "temperature", v, v, f"2025-03-03 10:1{i}:00") for i, v in enumerate([*values, 5.0])]
    readings = spark.createDataFrame(
        rows, "reading_id string, sensor_id string, reading_type string, reading_value double, battery_level double, t string"
    ).withColumn("reading_time", F.col("t").cast("timestamp_ntz"))
    places = spark.createDataFrame([("S", "x")], "sensor_id string, location_name string")
    mean = total / len(values)
    with_five = (total + 5.0) / (len(values) + 1)
    assert alike(sensors.regional_temperature(readings, places).first().avg_temp, with_five)
    assert alike(sensors.battery_level_trends(readings).orderBy("window_start").first().avg_battery, with_five)
    anomaly = {r.current_temp: r for r in sensors.temperature_anomalies(readings).collect()}[5.0]
    assert alike(anomaly.avg_temp, mean)
    scored = {r.reading_id: r for r in sensors.temperature_rolling_zscore(readings).collect()}[f"R{len(values)}"]
    assert scored.baseline_count == len(values) and alike(scored.baseline_mean, mean)


def test_event_numbers_are_digits_only(spark):
    frame = spark.createDataFrame([("E12",), ("E99\n",), ("Ex",), (None,)], "event_id string")
    assert max_event_number(frame).first()[0] == 12


def test_a_constant_baseline_has_no_deviation(spark):
    rows = [
        (f"{stuck} {i}", f"{stuck}", "temperature", stuck if i < 12 else 35.0, f"2025-03-03 {i:02d}:00:00")
        for stuck in (20.1, 20.1234567, -20.123456789012345)
        for i in range(13)
    ]
    frame = spark.createDataFrame(rows, "reading_id string, sensor_id string, reading_type string, reading_value double, t string")
    scored = temperature_rolling_zscore(frame.withColumn("reading_time", F.col("t").cast("timestamp_ntz"))).collect()
    assert all(r.baseline_stddev in (None, 0.0) and r.zscore is None for r in scored)


def test_deviations_keep_small_digits(spark):
    values = [20.1234567, 20.1234569, 20.12345670001, 1000.5, 3.0]
    rows = [(f"r{i}", "s", "temperature", v, f"2025-03-03 {i:02d}:00:00") for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "reading_id string, sensor_id string, reading_type string, reading_value double, t string")
    scored = temperature_rolling_zscore(frame.withColumn("reading_time", F.col("t").cast("timestamp_ntz"))).collect()
    found = {r.reading_id: r.baseline_stddev for r in scored}
    for i in range(2, 5):
        assert math.isclose(found[f"r{i}"], statistics.stdev(map(Decimal, map(str, values[:i]))), rel_tol=1e-9)
