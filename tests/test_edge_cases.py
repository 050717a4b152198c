"""Hand-computed answers on small rows built here, including odd rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from liveviews.plans import catalog, commerce, sensors, text
from liveviews.schemas import PRODUCT_CHANGES, PRODUCTS, SENSOR_READINGS, SENSORS, SENTENCE_SOURCE, USER_EVENTS

T0 = datetime(2025, 3, 3, 12, 0, 0)


def events_df(spark, rows):
    """rows: (event_id, user, session, type, product, time, data); other columns NULL."""
    full = [
        (eid, user, sess, etype, prod, "/p", None, "mobile", ts, data, ts + timedelta(seconds=1))
        for eid, user, sess, etype, prod, ts, data in rows
    ]
    return spark.createDataFrame(full, USER_EVENTS)


def readings_df(spark, rows):
    """rows: (reading_id, sensor, type, value, battery, signal, time)."""
    full = [(rid, s, t, v, "C", b, sig, ts, None, ts) for rid, s, t, v, b, sig, ts in rows]
    return spark.createDataFrame(full, SENSOR_READINGS)


def test_tokens_keep_punctuation_and_drop_empty(spark):
    df = spark.createDataFrame([(1, "Ab  ab ab.", T0), (2, "", T0), (3, None, T0)], SENTENCE_SOURCE)
    words = text.words_stream(text.sentence_source_with_watermark(df))
    assert sorted(r.word for r in words.collect()) == ["ab", "ab", "ab."]


def test_unicode_lowercase(spark):
    df = spark.createDataFrame([(1, "İSTANBUL ΟΔΟΣ\tX", T0)], SENTENCE_SOURCE)
    words = [r.word for r in text.words_stream(text.sentence_source_with_watermark(df)).collect()]
    assert words == ["i̇stanbul", "οδος\tx"]


def test_word_windows_use_shifted_time(spark):
    df = spark.createDataFrame(
        [(1, "a", T0 + timedelta(seconds=4)), (2, "a", T0 + timedelta(seconds=5))], SENTENCE_SOURCE
    )
    counts = text.word_counts(text.words_stream(text.sentence_source_with_watermark(df))).collect()
    starts = sorted(r.window_start for r in counts)
    assert starts == [T0 - timedelta(minutes=1), T0]


def test_funnel_on_no_events(spark):
    row = commerce.funnel_analysis(events_df(spark, [])).collect()
    assert len(row) == 1
    assert row[0].total_sessions == 0
    assert all(row[0][c] is None for c in row[0].__fields__[1:])


def test_funnel_purchase_only_session(spark):
    row = commerce.funnel_analysis(events_df(spark, [("E1", "U1", "S1", "purchase", None, T0, "{}")])).first()
    assert row.purchase_count == 1 and row.pageview_count == 0
    assert row.overall_conversion_rate is None and row.checkout_to_purchase_rate is None


def test_pageview_null_referrer_and_user(spark):
    out = commerce.pageview_metrics(events_df(spark, [("E1", None, "S1", "pageview", None, T0, None)])).first()
    assert out.referrer_url is None and out.view_count == 1 and out.unique_visitors == 0


def test_purchase_falls_in_twelve_windows(spark):
    ev = events_df(spark, [("E1", "U1", "S1", "purchase", None, T0 + timedelta(minutes=3), "{}")])
    rows = commerce.revenue_tracker(ev).orderBy("window_start").collect()
    assert len(rows) == 12
    assert rows[0].window_start == T0 - timedelta(minutes=55) and rows[-1].window_start == T0
    assert all(r.total_revenue is None and r.items_sold is None and r.purchase_count == 1 for r in rows)


def test_payload_numbers(spark):
    # Payloads made up for the test: numbers as strings, a float item count,
    # a repeated key, truncated JSON and a non-numeric string.
    payloads = [
        ('{"total_amount": "12.50", "item_count": "2"}', 12.5, 2),
        ('{"total_amount": 3, "item_count": 2.0}', 3.0, None),
        ('{"total_amount": 1, "total_amount": 9}', 1.0, None),
        ('{"total_amount": 12.5, "item_co', None, None),
        ('{"total_amount": "12d", "item_count": "NaN"}', None, None),
    ]
    ev = events_df(spark, [(f"E{i}", "U", "S", "purchase", None, T0, p) for i, (p, _, _) in enumerate(payloads)])
    got = {r.event_id: (r.total_amount, r.item_count) for r in commerce.purchase_payload_flat(ev).collect()}
    for i, (_, amount, items) in enumerate(payloads):
        assert got[f"E{i}"] == (amount, items)


def test_anomaly_scores(spark):
    rows = []
    n = 0
    for hour, count in [(0, 1), (2, 6), (5, 11)]:
        for _ in range(count):
            rows.append((f"E{n}", "U", "S", "purchase", None, T0 + timedelta(hours=hour), "{}"))
            n += 1
    out = commerce.anomaly_detection(events_df(spark, rows)).orderBy("hour").collect()
    assert [r.deviation_score for r in out] == [None, 5.0, 3.75]
    assert [r.is_anomaly for r in out] == [False, True, True]


def test_exactly_three_times_is_not_anomalous(spark):
    rows = [(f"E{i}", "U", "S", "purchase", None, T0, "{}") for i in range(2)]
    rows += [(f"F{i}", "U", "S", "purchase", None, T0 + timedelta(hours=1), "{}") for i in range(6)]
    out = commerce.anomaly_detection(events_df(spark, rows)).orderBy("hour").collect()
    assert out[1].is_anomaly is False


def test_latest_reading_tie_goes_to_greatest_id(spark):
    r = readings_df(spark, [("R1", "S1", "temperature", 1.0, 50.0, -50, T0), ("R2", "S1", "humidity", 2.0, 50.0, -50, T0)])
    dims = spark.createDataFrame([("S1",) + (None,) * 11], SENSORS)
    assert sensors.current_sensor_status(r, dims).first().reading_type == "humidity"


def test_regional_mean_weights_readings(spark):
    r = readings_df(
        spark,
        [
            ("R1", "A", "temperature", 10.0, 50.0, -50, T0),
            ("R2", "A", "temperature", 10.0, 50.0, -50, T0),
            ("R3", "B", "temperature", 40.0, 50.0, -50, T0),
        ],
    )
    dims = spark.createDataFrame([("A", None, "X"), ("B", None, "X")], "sensor_id string, sensor_type string, location_name string")
    assert sensors.regional_temperature(r, dims).first().avg_temp == 20.0


@pytest.mark.parametrize("low, status", [(19.9, "Critical"), (20.0, "Warning"), (40.0, "Normal"), (None, "Normal")])
def test_battery_status(spark, low, status):
    r = readings_df(spark, [("R1", "S1", "humidity", 1.0, low, -50, T0)])
    rows = sensors.battery_level_trends(r).collect()
    assert len(rows) == 24 and {x.battery_status for x in rows} == {status}


def test_temperature_anomaly_example(spark):
    for value, kind in [(30.0, "Normal"), (30.5, "High temperature anomaly"), (9.5, "Low temperature anomaly")]:
        r = readings_df(
            spark,
            [("R1", "S1", "temperature", 20.0, 50.0, -50, T0), ("R2", "S1", "temperature", value, 50.0, -50, T0 + timedelta(minutes=1))],
        )
        out = sensors.temperature_anomalies(r).collect()
        assert len(out) == 1 and out[0].anomaly_type == kind


def test_temperature_anomalies_match_plain_window(spark):
    """The day-bucketed frame equals a single per-sensor window, on sparse and
    dense sensors, with ties in time."""
    rows = []
    for i in range(400):
        gap = timedelta(hours=7 * i) if i % 3 else timedelta(minutes=i)
        rows.append((f"R{i:04d}", f"S{i % 3}", "temperature", float((i * 37) % 50), 50.0, -50, T0 + gap))
    rows.append(("Rtie", "S1", "temperature", 99.0, 50.0, -50, rows[4][6]))
    r = readings_df(spark, rows)
    from pyspark.sql import Window

    w = Window.partitionBy("sensor_id").orderBy("reading_time", "reading_id").rowsBetween(-24, -1)
    plain = r.select("sensor_id", "reading_time", F.avg("reading_value").over(w).alias("a"), F.min("reading_value").over(w).alias("lo"))
    plain = {(x.sensor_id, x.reading_time, round(x.a, 9), x.lo) for x in plain.collect() if x.a is not None}
    got = {(x.sensor_id, x.reading_time, round(x.avg_temp, 9), x.min_temp) for x in sensors.temperature_anomalies(r).collect()}
    assert got == plain


def test_triage_rules(spark):
    installed = T0 - timedelta(days=365)
    cases = [("S1", 30.0, -95, "Soon", "Battery replacement"), ("S2", 40.0, -90, "Not needed", None)]
    r = readings_df(spark, [(f"R{s}", s, "temperature", 1.0, b, sig, T0) for s, b, sig, _, _ in cases])
    dims = spark.createDataFrame([(s, "t", "X", 0.0, 0.0, 0.0, installed) + (None,) * 5 for s, *_ in cases], SENSORS)
    maint = spark.createDataFrame([], "event_id string, sensor_id string, event_type string, technician_id string, event_time timestamp_ntz, notes string")
    out = {x.sensor_id: x for x in sensors.maintenance_needed(dims, sensors.current_sensor_status(r, dims), maint).collect()}
    for s, _, _, priority, kind in cases:
        assert (out[s].maintenance_priority, out[s].maintenance_type) == (priority, kind)
    assert out["S2"].last_maintenance is None


def test_alert_boundaries(spark):
    r = readings_df(spark, [("R1", "S1", "temperature", 28.0, 20.0, -50, T0), ("R2", "S1", "temperature", 28.05, 12.25, -50, T0)])
    base = spark.createDataFrame([("S1", 20.0)], "sensor_id string, baseline double")
    low = sensors.low_battery_alerts(r).collect()
    assert [x.alert_id for x in low] == ["low_battery:R2"] and low[0].notes == "Battery level below 20% (12.3%)"
    high = sensors.high_temperature_alerts(r, base).collect()
    assert [x.alert_id for x in high] == ["high_temperature:R2"] and high[0].notes == "Temperature spike detected: 28.1°C"


def test_readings_with_last_maintenance_brute_force(spark):
    reads = [(f"R{i}", f"S{i % 2}", "x", 1.0, 1.0, -1, T0 + timedelta(hours=5 * i)) for i in range(30)]
    maint = [
        (f"M{j}", f"S{j % 2}", "repair", "T1", T0 + timedelta(hours=11 * j) if j != 3 else None, None) for j in range(12)
    ] + [("M99", "S0", "cleaning", "T1", T0 + timedelta(hours=22), None)]
    r = readings_df(spark, reads)
    m = spark.createDataFrame(maint, "event_id string, sensor_id string, event_type string, technician_id string, event_time timestamp_ntz, notes string")
    got = {x.reading_id: x.maintenance_event_id for x in sensors.readings_with_last_maintenance(r, m).collect()}
    for rid, sid, *_, ts in reads:
        cands = [(mt, mid) for mid, ms, _, _, mt, _ in maint if ms == sid and mt is not None and mt <= ts]
        assert got[rid] == (max(cands)[1] if cands else None)


def test_checkout_pairs_brute_force(spark):
    rows = []
    for i in range(40):
        etype = "checkout" if i % 3 == 0 else "purchase"
        rows.append((f"E{i:02d}", "U", f"S{i % 2}", etype, None, T0 + timedelta(minutes=7 * i), "{}"))
    rows.append(("Eedge", "U", "S0", "purchase", None, rows[0][5] + timedelta(minutes=30), "{}"))
    got = {(x.checkout_event_id, x.purchase_event_id) for x in commerce.checkout_to_purchase_pairs(events_df(spark, rows)).collect()}
    want = {
        (c[0], p[0])
        for c in rows
        for p in rows
        if c[3] == "checkout" and p[3] == "purchase" and c[2] == p[2] and c[5] <= p[5] <= c[5] + timedelta(minutes=30)
    }
    assert got == want and ("E00", "Eedge") in got


def test_sessions_by_gap_exact_gap_continues(spark):
    rows = [
        ("E1", "U1", None, "pageview", None, T0, None),
        ("E2", "U1", None, "purchase", None, T0 + timedelta(minutes=30), None),
        ("E3", "U1", None, "pageview", None, T0 + timedelta(minutes=61), None),
    ]
    out = commerce.user_sessions_by_gap(events_df(spark, rows)).orderBy("session_start").collect()
    assert [(x.event_count, x.purchase_count) for x in out] == [(2, 1), (1, 0)]
    assert out[0].session_end == T0 + timedelta(minutes=60)


def test_components_brute_force(spark):
    links = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"), ("e", "s4"), ("f", "s4"), ("c", "s5"), ("g", None)]
    rows = [(f"E{i}", u, s, "pageview", None, T0, None) for i, (u, s) in enumerate(links)]
    out = {x.user_id: (x.cluster_id, x.cluster_size) for x in commerce.user_identity_clusters(events_df(spark, rows)).collect()}
    assert out == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 2), "f": ("e", 2), "g": ("g", 1),
    }


def test_change_feed(spark):
    products = spark.createDataFrame(
        [("P1", "a", "c", 1.0, 1, T0, True), ("P2", "b", "c", 2.0, 2, T0, True), ("P3", "x", "c", 3.0, 3, None, True)], PRODUCTS
    )
    t = T0 + timedelta(days=1)
    changes = spark.createDataFrame(
        [
            (1, "update", "P1", "a2", "c", 1.5, 1, True, t),
            (1, "update", "P1", "a2", "c", 1.5, 1, True, t),
            (2, "delete", "P2", None, None, None, None, None, t),
            (3, "insert", "P8", "n", "c", 9.0, 9, True, t),
            (4, "update", "P8", "n2", "c", 9.0, 9, True, t + timedelta(hours=1)),
            (5, "upsert", "P3", "zzz", "c", 0.0, 0, True, t),
            (6, "delete", "P1", None, None, None, None, None, t - timedelta(days=2)),
        ],
        PRODUCT_CHANGES,
    )
    after = {x.product_id: x for x in catalog.apply_product_changes(products, changes).collect()}
    assert set(after) == {"P1", "P3", "P8"}
    assert after["P1"].name == "a2" and after["P1"].created_at == T0
    assert after["P8"].name == "n2" and after["P8"].created_at == t
    assert after["P3"].name == "x"
    diff = {x.product_id: x.change for x in catalog.product_changes_diff(products, catalog.apply_product_changes(products, changes)).collect()}
    assert diff == {"P1": "update", "P2": "delete", "P8": "insert"}
    before = catalog.products_as_of(products, changes, T0 - timedelta(days=5))
    assert sorted(x.product_id for x in before.collect()) == ["P1", "P2", "P3"]


def test_rolling_zscore_uses_clock_hours(spark):
    rows = [
        ("R1", "S1", "temperature", 10.0, 1.0, -1, T0),
        ("R2", "S1", "temperature", 20.0, 1.0, -1, T0 + timedelta(hours=1)),
        ("R3", "S1", "temperature", 30.0, 1.0, -1, T0 + timedelta(hours=2)),
        ("R4", "S1", "temperature", 40.0, 1.0, -1, T0 + timedelta(hours=26)),
    ]
    out = {x.reading_id: x for x in sensors.temperature_rolling_zscore(readings_df(spark, rows)).collect()}
    assert out["R1"].baseline_count == 0 and out["R1"].baseline_mean is None
    assert out["R3"].baseline_count == 2 and out["R3"].baseline_mean == 15.0
    assert out["R4"].baseline_count == 1 and out["R4"].baseline_stddev is None


def test_sessions_stitch_across_hour_buckets(spark):
    times = [T0 + timedelta(minutes=m) for m in (50, 70, 95, 120, 151, 200)]
    rows = [(f"E{i}", "U1", None, "pageview", None, t, None) for i, t in enumerate(times)]
    out = commerce.user_sessions_by_gap(events_df(spark, rows)).orderBy("session_start").collect()
    assert [(x.session_start, x.event_count) for x in out] == [(times[0], 4), (times[4], 1), (times[5], 1)]


def test_components_on_a_long_chain(spark):
    """A path of 60 users through overlapping sessions is one component."""
    rows = []
    for i in range(60):
        rows.append((f"E{i}a", f"U{i:03d}", f"S{i}", "pageview", None, T0, None))
        rows.append((f"E{i}b", f"U{i + 1:03d}", f"S{i}", "pageview", None, T0, None))
    out = commerce.user_identity_clusters(events_df(spark, rows)).collect()
    assert len(out) == 61 and {(x.cluster_id, x.cluster_size) for x in out} == {("U000", 61)}


def test_trailing_context_with_fine_buckets_matches_plain_window(spark):
    """Forcing hourly buckets for a busy key gives the same frames."""
    from pyspark.sql import Window

    from liveviews.operators.trailing import bucket_window, own_rows, with_row_context

    rows = [(f"R{i:04d}", "S1" if i % 4 else "S2", float((i * 13) % 40), T0 + timedelta(minutes=7 * i)) for i in range(700)]
    df = spark.createDataFrame(rows, "reading_id string, sensor_id string, v double, reading_time timestamp_ntz")
    framed = with_row_context(df, "sensor_id", ["reading_time", "reading_id"], 24, max_rows_per_bucket=50)
    w = bucket_window("sensor_id", ["reading_time", "reading_id"]).rowsBetween(-24, -1)
    got = own_rows(framed.withColumn("s", F.sum("v").over(w)).withColumn("c", F.count("v").over(w)))
    plain_w = Window.partitionBy("sensor_id").orderBy("reading_time", "reading_id").rowsBetween(-24, -1)
    want = df.withColumn("s", F.sum("v").over(plain_w)).withColumn("c", F.count("v").over(plain_w))
    assert sorted((r.reading_id, r.s, r.c) for r in got.collect()) == sorted((r.reading_id, r.s, r.c) for r in want.collect())


def test_time_buckets_ignore_the_session_time_zone(spark):
    """Wall-clock buckets are the same whatever the session zone, also inside
    a daylight-saving gap of that zone."""
    from liveviews.functions.time import hour_of, to_micros, week_start

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT timestamp_ntz'2025-03-09 02:30:00' AS t")
        row = df.select(to_micros("t").alias("us"), hour_of("t").alias("h"), week_start("t").alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.us == 1741487400000000
    assert row.h == datetime(2025, 3, 9, 2, 0) and row.w == datetime(2025, 3, 3)


def test_payload_round_trip_and_validation(spark):
    from liveviews.functions.payload import build_payload, is_json_object, json_integer, json_number

    # Made-up readings for the test, including a NULL value and a broken payload.
    df = spark.createDataFrame([(21.5, 3), (None, 7)], "humidity double, depth int")
    docs = df.select(build_payload(humidity=F.col("humidity"), depth=F.col("depth")).alias("doc"))
    back = docs.select(json_number("doc", "humidity").alias("h"), json_integer("doc", "depth").alias("d"), "doc").collect()
    assert [(r.h, r.d) for r in back] == [(21.5, 3), (None, 7)]
    assert back[1].doc == '{"humidity":null,"depth":7}'
    checks = spark.createDataFrame([('{"a": 1}',), ('{"a": 1, "b',), ("[1]",), (None,)], "doc string")
    assert [r.ok for r in checks.select(is_json_object("doc").alias("ok")).collect()] == [True, False, False, False]
