"""Ingest is order- and batch-independent; alert appends are idempotent."""

from pyspark.sql import functions as F

from liveviews.plans import ingest, sensors
from liveviews.schemas import ALERTS
from liveviews.sources.current import current_events
from liveviews.sources.store import read_latest, table_root
from liveviews.sources.tables import read_table

import oracle


def _rows(df):
    return oracle.normalize([tuple(r) for r in df.collect()])


def test_ingest_in_batches_any_order_equals_whole(spark, data_root, scratch):
    raw = read_table(spark, str(data_root / "odd"), "user_events")
    parts = raw.withColumn("__r", F.rand(3)).randomSplit([1.0, 1.0, 1.0], 5)
    for part in reversed(parts):
        ingest.ingest_user_events(spark, "", scratch, incoming=part.drop("__r"))
    # Replaying a batch changes nothing.
    landed = ingest.ingest_user_events(spark, "", scratch, incoming=parts[0].drop("__r"))
    assert _rows(landed) == _rows(current_events(raw))


def test_alert_log_appends_once(spark, data_root, scratch):
    src = str(data_root / "sf0.01")
    first = sensors.raise_sensor_alerts_job(spark, src, scratch)
    second = sensors.raise_sensor_alerts_job(spark, src, scratch)
    assert _rows(first) == _rows(second)
    log = read_latest(spark, f"{table_root(spark, scratch, 'tables')}/alert_log", ALERTS)
    alerts = read_table(spark, src, "alerts")
    assert log.count() == alerts.count() + first.count()
    assert log.select("alert_id").distinct().count() == log.count()


def test_load_dimensions_reports_and_stores_clean_tables(spark, data_root, scratch):
    from liveviews.schemas import PRODUCTS

    report = {r.table_name: r for r in ingest.load_dimensions(spark, str(data_root / "odd"), scratch).collect()}
    assert set(report) == {"products", "users", "sensors", "sensor_baselines"}
    for name, row in report.items():
        stored = read_latest(spark, f"{table_root(spark, scratch, 'tables')}/{name}")
        clean = row.null_keys == 0 and row.duplicate_keys == 0
        assert (stored is not None) == clean
        assert row.rows >= row.distinct_keys
    products = read_latest(spark, f"{table_root(spark, scratch, 'tables')}/products", PRODUCTS)
    assert products.count() == report["products"].rows


def test_alert_log_takes_later_resolutions(spark, scratch):
    def alerts(resolved):
        rows = [tuple({"alert_id": "a1", "is_resolved": resolved}.get(name) for name in ALERTS.fieldNames())]
        return spark.createDataFrame(rows, ALERTS)

    for resolved in (False, True):
        sensors.append_to_alert_log(spark, alerts(False).limit(0), alerts(resolved), scratch)
    log = read_latest(spark, f"{table_root(spark, scratch, 'tables')}/alert_log", ALERTS)
    assert [r.is_resolved for r in log.collect()] == [True]
