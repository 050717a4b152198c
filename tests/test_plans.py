"""Physical plans of the pipeline views: no Python UDF, no cartesian or
nested-loop join, and only the needed columns read from Parquet."""

import pytest

from liveviews.plans import commerce, sensors, text

VIEWS = {
    "sentence_source_with_watermark": text.sentence_source_with_watermark_query,
    "words_stream": text.words_stream_query,
    "word_counts": text.word_counts_query,
    "total_word_counts": text.total_word_counts_query,
    "user_events_watermarked": commerce.user_events_watermarked_query,
    "pageview_metrics": commerce.pageview_metrics_query,
    "product_view_metrics": commerce.product_view_metrics_query,
    "funnel_analysis": commerce.funnel_analysis_query,
    "revenue_tracker": commerce.revenue_tracker_query,
    "product_performance": commerce.product_performance_query,
    "anomaly_detection": commerce.anomaly_detection_query,
    "sensor_readings_watermarked": sensors.sensor_readings_watermarked_query,
    "current_sensor_status": sensors.current_sensor_status_query,
    "hourly_temperature_stats": sensors.hourly_temperature_stats_query,
    "regional_temperature": sensors.regional_temperature_query,
    "battery_level_trends": sensors.battery_level_trends_query,
    "temperature_anomalies": sensors.temperature_anomalies_query,
    "maintenance_needed": sensors.maintenance_needed_query,
    "geo_readings": sensors.geo_readings_query,
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(VIEWS))
def test_view_plan_stays_in_the_jvm_without_pair_joins(spark, data_root, name):
    plan = _plan(VIEWS[name](spark, str(data_root / "sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_narrow_view_reads_only_its_columns(spark, data_root):
    df = commerce.revenue_tracker_query(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The payload and purchase fields are read; page, referrer, device and product are not.
    read_schema = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert read_schema and "event_data:" in read_schema[0]
    for unused in ["page_url", "referrer_url", "device_type", "product_id"]:
        assert f"{unused}:" not in read_schema[0]


def test_filters_reach_the_dimension_scan(spark, data_root):
    df = sensors.regional_temperature_query(spark, str(data_root / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sensor_id)" in plan
