"""Time-bounded joins that Spark has no native operator for.

Both joins add a time bucket to the equi-join key. A hot key (one session or
sensor holding a large share of rows) is thereby split across many join
partitions, and the number of candidate pairs per bucket stays bounded by the
events that are actually close in time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveviews.functions.time import floor_micros, parse_duration, to_micros


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    upper: str | int,
) -> DataFrame:
    """Pairs with equal ``keys`` and ``left_time <= right_time <= left_time + upper``.

    Time is cut into buckets of length ``upper``. A left row in bucket b can
    only match right rows in buckets b and b + 1, so each right row is sent to
    its own bucket and the one before; every pair is then found exactly once,
    under the left row's bucket. Columns of ``right`` other than the keys must
    not clash with those of ``left``.
    """
    width = parse_duration(upper)
    lb = left.withColumn("__bucket", floor_micros(to_micros(left_time), width))
    own = floor_micros(to_micros(right_time), width)
    rb = right.withColumn("__bucket", F.explode(F.array(own, own - F.lit(width))))
    lower_ok = F.col(right_time) >= F.col(left_time)
    upper_ok = to_micros(right_time) <= to_micros(left_time) + F.lit(width)
    joined = lb.join(rb, [*keys, "__bucket"], "inner").filter(lower_ok & upper_ok)
    return joined.drop("__bucket")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_tiebreak: Sequence[Column],
    bucket: str | int = "1 day",
) -> DataFrame:
    """Each left row with the latest right row of the same ``key`` at or before it.

    ``right`` (a slowly changing side, such as maintenance visits) is turned
    into validity intervals ``[right_time, next right_time)`` per key; ties on
    time keep the first row in ``right_tiebreak``. Intervals are cut into time
    buckets, bounded by the last left bucket of each key, and equi-joined on
    ``(key, bucket)``. Each left row lies in at most one interval, so the
    result has exactly one row per left row; right columns are NULL where no
    right row precedes it. Right columns other than ``key`` must not clash
    with left columns.
    """
    width = parse_duration(bucket)
    right_cols = [c for c in right.columns if c != key]
    left_bucket = floor_micros(to_micros(left_time), width)

    # First and last bucket of each key on the left: intervals are cut to this
    # span, so an early version (or an open last one) adds no idle buckets.
    bounds = left.groupBy(key).agg(
        F.min(left_bucket).alias("__first_bucket"), F.max(left_bucket).alias("__last_bucket")
    )

    r = right.filter(F.col(right_time).isNotNull() & F.col(key).isNotNull())
    tie = Window.partitionBy(key, right_time).orderBy(*right_tiebreak)
    r = r.withColumn("__tie", F.row_number().over(tie)).filter("__tie = 1").drop("__tie")
    nxt = Window.partitionBy(key).orderBy(right_time)
    r = r.withColumn("__next", F.lead(right_time).over(nxt))
    r = r.join(bounds, key, "inner")
    first = F.greatest(floor_micros(to_micros(right_time), width), F.col("__first_bucket"))
    last = F.least(
        F.coalesce(floor_micros(to_micros(F.col("__next")), width), F.col("__last_bucket")), F.col("__last_bucket")
    )
    buckets = F.when(first <= last, F.sequence(first, last, F.lit(width))).otherwise(F.array())
    intervals = r.select(key, *right_cols, "__next", F.explode(buckets).alias("__bucket"))

    lb = left.withColumn("__bucket", left_bucket)
    cond = [lb[key] == intervals[key], lb["__bucket"] == intervals["__bucket"]]
    in_interval = (intervals[right_time] <= lb[left_time]) & (
        intervals["__next"].isNull() | (lb[left_time] < intervals["__next"])
    )
    joined = lb.join(intervals, [*cond, in_interval], "left")
    return joined.select(lb["*"], *[intervals[c] for c in right_cols]).drop("__bucket")
