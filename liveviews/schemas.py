"""Declared schemas of the input tables.

Every table has a one-column key (its first column). Event tables carry an
``arrival_time`` (when the row landed) next to their event time; together with
the key it identifies one version of a row.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_I = T.IntegerType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SENTENCE_SOURCE = _schema(("id", _L), ("content", _S), ("event_time", _TS))

PRODUCTS = _schema(
    ("product_id", _S),
    ("name", _S),
    ("category", _S),
    ("price", _D),
    ("inventory_count", _I),
    ("created_at", _TS),
    ("is_active", _B),
)

USERS = _schema(
    ("user_id", _S),
    ("email", _S),
    ("country", _S),
    ("city", _S),
    ("device_type", _S),
    ("created_at", _TS),
    ("last_login", _TS),
)

USER_EVENTS = _schema(
    ("event_id", _S),
    ("user_id", _S),
    ("session_id", _S),
    ("event_type", _S),
    ("product_id", _S),
    ("page_url", _S),
    ("referrer_url", _S),
    ("device_type", _S),
    ("event_time", _TS),
    ("event_data", _S),
    ("arrival_time", _TS),
)

SENSORS = _schema(
    ("sensor_id", _S),
    ("sensor_type", _S),
    ("location_name", _S),
    ("latitude", _D),
    ("longitude", _D),
    ("elevation", _D),
    ("installation_date", _TS),
    ("manufacturer", _S),
    ("model", _S),
    ("firmware_version", _S),
    ("battery_type", _S),
    ("status", _S),
)

SENSOR_BASELINES = _schema(("sensor_id", _S), ("baseline", _D))

SENSOR_READINGS = _schema(
    ("reading_id", _S),
    ("sensor_id", _S),
    ("reading_type", _S),
    ("reading_value", _D),
    ("reading_unit", _S),
    ("battery_level", _D),
    ("signal_strength", _I),
    ("reading_time", _TS),
    ("reading_data", _S),
    ("arrival_time", _TS),
)

MAINTENANCE_EVENTS = _schema(
    ("event_id", _S),
    ("sensor_id", _S),
    ("event_type", _S),
    ("technician_id", _S),
    ("event_time", _TS),
    ("notes", _S),
)

ALERTS = _schema(
    ("alert_id", _S),
    ("sensor_id", _S),
    ("alert_type", _S),
    ("severity", _S),
    ("alert_time", _TS),
    ("resolved_time", _TS),
    ("is_resolved", _B),
    ("notes", _S),
)

PRODUCT_CHANGES = _schema(
    ("change_seq", _L),
    ("op", _S),
    ("product_id", _S),
    ("name", _S),
    ("category", _S),
    ("price", _D),
    ("inventory_count", _I),
    ("is_active", _B),
    ("changed_at", _TS),
)

TABLES: dict[str, T.StructType] = {
    "sentence_source": SENTENCE_SOURCE,
    "products": PRODUCTS,
    "users": USERS,
    "user_events": USER_EVENTS,
    "sensors": SENSORS,
    "sensor_baselines": SENSOR_BASELINES,
    "sensor_readings": SENSOR_READINGS,
    "maintenance_events": MAINTENANCE_EVENTS,
    "alerts": ALERTS,
    "product_changes": PRODUCT_CHANGES,
}

# Key column of each table: the first column.
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in TABLES.items()}
