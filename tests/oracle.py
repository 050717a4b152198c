"""Compare a Spark result with the same query written in SQL and run by DuckDB.

Both engines read the same Parquet tables, registered under their names.
Rows are compared as multisets; doubles are compared after rounding to a
relative precision, since summation order may differ in the last bits.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "liveviews" / "plans" / "sql"
TABLES = [
    "sentence_source",
    "products",
    "users",
    "user_events",
    "sensors",
    "sensor_baselines",
    "sensor_readings",
    "maintenance_events",
    "alerts",
    "product_changes",
]


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(source_dir) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0.0:
            return 0.0
        return float(f"{value:.9g}")
    if hasattr(value, "to_integral_value"):
        return _norm(float(value))
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_df, source_dir: str, name: str, limit: int = 5) -> str | None:
    """None when the Spark frame equals the oracle; else a short report."""
    cols, expected = duckdb_rows(source_dir, name)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark={spark_df.columns} oracle={cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalize(actual), normalize(expected)
    if a == e:
        return None
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"rows spark={len(actual)} oracle={len(expected)}; only in spark: {extra}; only in oracle: {missing}"
