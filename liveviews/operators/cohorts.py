"""Session cohorts and their set operations.

A cohort is a set of session ids, for example the sessions that added to
cart. Set operations are Spark's distinct set operators, each one shuffle on
the session id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sessions_with(events: DataFrame, event_type: str) -> DataFrame:
    """Distinct non-null sessions having at least one event of ``event_type``."""
    return (
        events.filter((F.col("event_type") == F.lit(event_type)) & F.col("session_id").isNotNull())
        .select("session_id")
        .distinct()
    )


def cohort_union(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.union(b).distinct()


def cohort_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def cohort_except(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def reached_but_not(events: DataFrame, reached: str, not_reached: str) -> DataFrame:
    """Sessions with an event of type ``reached`` and none of ``not_reached``."""
    return cohort_except(sessions_with(events, reached), sessions_with(events, not_reached))
