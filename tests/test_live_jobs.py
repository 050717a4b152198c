"""Alert and revenue streams: any grouping of files, stops and restarts give one result."""

from datetime import datetime, timedelta

import pytest
from liveviews.plans import changes, commerce, evolution, sensors
from liveviews.schemas import SENSOR_READINGS, USER_EVENTS
from liveviews.sources.current import current_events, current_readings
from liveviews.sources.tables import read_table
from liveviews.streaming import alerts, revenue
from liveviews.streaming.batch_store import BatchStore
from liveviews.streaming.runner import job_root
from pyspark.sql import functions as F

import oracle
from test_streaming import _land_in_parts, _same

T0 = datetime(2025, 3, 3, 10, 0)


def rows_like(spark, schema, rows):
    """Rows given as dicts; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def land(frame, folder):
    frame.coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize(
    "job, table, name",
    [
        (alerts.abandoned_checkouts, "user_events", "abandoned_checkouts"),
        (alerts.connection_lost_alerts, "sensor_readings", "connection_lost_alerts"),
        (revenue.live_revenue_vs_last_week, "user_events", "live_revenue_vs_last_week"),
    ],
)
def test_late_and_repeated_files_give_the_same_rows(spark, data_root, scratch, job, table, name):
    source = str(data_root / "sf0.001")
    landing = f"{scratch}/landing"
    files = _land_in_parts(read_table(spark, source, table), f"{scratch}/staged", 4, 3)
    for phase in (files[:2], files[2:3], files[3:], []):
        for file in phase:
            spark.read.parquet(file).write.mode("append").parquet(landing)
        result = job(spark, landing, scratch)
    assert oracle.diff(result, source, name) is None


def test_a_late_purchase_takes_an_alert_back(spark, scratch):
    landing = f"{scratch}/landing"

    def event(number, kind, minutes, session="S"):
        time = T0 + timedelta(minutes=minutes)
        return {"event_id": f"E{number}", "session_id": session, "event_type": kind, "event_time": time, "arrival_time": time}

    def alerted():
        return sorted(r.checkout_event_id for r in alerts.abandoned_checkouts(spark, landing, scratch).collect())

    land(rows_like(spark, USER_EVENTS, [event(1, "checkout", 0), event(2, "pageview", 30)]), landing)
    assert alerted() == []
    land(rows_like(spark, USER_EVENTS, [event(3, "checkout", 31, "T"), event(4, "purchase", 31)]), landing)
    assert alerted() == ["E1"]
    assert alerted() == ["E1"]
    land(rows_like(spark, USER_EVENTS, [event(5, "purchase", 30), event(6, "pageview", 90)]), landing)
    assert alerted() == ["E3"]


def test_a_silent_sensor_is_reported_before_it_returns(spark, scratch):
    landing = f"{scratch}/landing"

    def reading(number, sensor, hours):
        time = T0 + timedelta(hours=hours)
        return {"reading_id": f"R{number}", "sensor_id": sensor, "reading_time": time, "arrival_time": time}

    def alerted():
        found = alerts.connection_lost_alerts(spark, landing, scratch).collect()
        return sorted((r.alert_id, r.resolved_time and (r.resolved_time - T0).total_seconds() / 3600) for r in found)

    land(rows_like(spark, SENSOR_READINGS, [reading(1, "A", 0), reading(2, "B", 24)]), landing)
    assert alerted() == []
    land(rows_like(spark, SENSOR_READINGS, [reading(3, "B", 25)]), landing)
    assert alerted() == [("connection_lost:R1", None)]
    land(rows_like(spark, SENSOR_READINGS, [reading(4, "A", 30)]), landing)
    assert alerted() == [("connection_lost:R1", 30.0)]
    land(rows_like(spark, SENSOR_READINGS, [reading(5, "A", 24)]), landing)
    assert alerted() == []


def test_finalized_windows_never_change(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    raw = read_table(spark, source, "user_events")
    cut = datetime(2025, 3, 10, 8, 0, 30)
    bounds = [cut, cut + timedelta(days=5), cut + timedelta(days=5, minutes=3), datetime(2100, 1, 1)]
    landing, start, earlier = f"{scratch}/landing", datetime(1970, 1, 1), set()
    for bound in bounds:
        land(raw.filter((F.col("arrival_time") > start) & (F.col("arrival_time") <= bound)), landing)
        start = bound
        result = revenue.finalized_revenue_windows(spark, landing, scratch)
        now = {tuple(r) for r in result.collect()}
        assert earlier <= now
        earlier = now
    assert oracle.diff(result, source, "finalized_revenue_windows") is None
    # State holds the open windows' purchases only.
    root = job_root(spark, "finalized_revenue_120000000", landing, scratch)
    kept = BatchStore(spark, f"{root}/state").read("open_purchases")
    assert kept.count() < raw.filter("event_type = 'purchase'").count() / 10


def test_history_is_cut_where_its_files_were_listed(spark, scratch):
    landing = f"{scratch}/landing"

    def purchase(number, hours, value):
        time = T0 + timedelta(hours=hours)
        data = f'{{"total_amount": {value}}}'
        return {"event_id": f"E{number}", "event_type": "purchase", "event_time": time, "arrival_time": time, "event_data": data}

    land(rows_like(spark, USER_EVENTS, [purchase(1, 0, 10), purchase(2, 0, 5)]), landing)
    first = revenue.live_revenue_vs_last_week(spark, landing, scratch).collect()
    assert [(r.purchases, r.revenue, r.last_week_purchases) for r in first] == [(2, 15.0, 0)]
    land(rows_like(spark, USER_EVENTS, [purchase(3, 168, 30), purchase(1, 0, 10)]), landing)
    for _ in range(2):
        rows = sorted(revenue.live_revenue_vs_last_week(spark, landing, scratch).collect())
        assert [(r.purchases, r.revenue, r.revenue_ratio) for r in rows] == [(2, 15.0, None), (1, 30.0, 2.0)]


def test_change_records_rebuild_the_status(spark, data_root, scratch):
    source = str(data_root / "sf0.001")
    first = changes.deliver_status_changes(spark, source, scratch)
    copy = {}
    for r in sorted(first.collect(), key=lambda r: (r.batch_date, r.change)):
        if r.change in ("insert", "update_after"):
            copy[r.sensor_id] = tuple(r)[2:]
        elif r.change == "delete":
            del copy[r.sensor_id]
    status = sensors.current_sensor_status(current_readings(read_table(spark, source, "sensor_readings")), read_table(spark, source, "sensors"))
    assert oracle.normalize(copy.values()) == oracle.normalize(tuple(r) for r in status.collect())
    assert _same(changes.deliver_status_changes(spark, source, scratch), first)


def test_new_payload_keys_become_typed_columns(spark, scratch):
    # Payloads made up for the test.
    docs = ['{"n": 1, "m": 1, "N": true, "x": "[1]"}', '{"n": 2.5, "m": "a", "x": [1], "n": "again"}', '{"n": 3} tail', None, "{'n': 1}"]
    events = rows_like(spark, USER_EVENTS, [{"event_id": f"E{i}", "arrival_time": T0, "event_data": d} for i, d in enumerate(docs)])
    events.write.parquet(f"{scratch}/in/user_events.parquet")
    rows_like(spark, SENSOR_READINGS, []).write.parquet(f"{scratch}/in/sensor_readings.parquet")
    report = {r.payload_key: (r.column_type, r.has_conflict) for r in evolution.payload_columns(spark, f"{scratch}/in", scratch).collect()}
    assert report == {"n": ("double", False), "m": ("string", True), "N": ("boolean", False), "x": ("string", True)}
    types = {key: kind for key, (kind, _) in report.items()}
    typed = {r.event_id: r for r in evolution.with_payload_columns(events, "event_data", types).collect()}
    assert [typed[f"E{i}"].n_2 for i in range(5)] == [1.0, 2.5, None, None, None]
    assert (typed["E0"].N, typed["E0"].m, typed["E1"].m, typed["E0"].x, typed["E1"].x) == (True, "1", "a", "[1]", "[1]")


@pytest.mark.parametrize(
    "country, changes_at, hours, before, after",
    [
        ("Germany", "2025-03-30 01:00:00", 23.0, "2025-03-29 23:00:00", "2025-03-30 22:00:00"),
        ("Germany", "2025-10-26 01:00:00", 25.0, "2025-10-25 22:00:00", "2025-10-26 23:00:00"),
        ("Canada", "2025-03-09 07:00:00", 23.0, "2025-03-09 05:00:00", "2025-03-10 04:00:00"),
        ("Canada", "2025-11-02 06:00:00", 25.0, "2025-11-02 04:00:00", "2025-11-03 05:00:00"),
    ],
)
def test_local_days_around_clock_changes(spark, country, changes_at, hours, before, after):
    users = spark.createDataFrame([("U", country)], "user_id string, country string")
    # The first and last instant of the local day, and one just outside at each end.
    start, end = datetime.fromisoformat(before), datetime.fromisoformat(after)
    tick = timedelta(microseconds=1)
    times = [start - tick, start, datetime.fromisoformat(changes_at), end - tick, end]
    events = rows_like(
        spark, USER_EVENTS, [{"event_id": str(i), "user_id": "U", "event_type": "purchase", "event_time": t, "arrival_time": t} for i, t in enumerate(times)]
    )
    found = sorted((r.local_day, r.purchases, r.day_hours) for r in commerce.revenue_by_local_day(current_events(events), users).collect())
    assert [(n, h) for _, n, h in found] == [(1, 24.0), (3, hours), (1, 24.0)]
