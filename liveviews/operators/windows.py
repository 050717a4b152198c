"""Tumbling and hopping windows on ``timestamp_ntz`` time.

Windows are epoch-aligned and half-open, ``[start, start + size)``. Hopping
windows are built from panes (one slide long): callers aggregate per pane
first, then :func:`expand_to_windows` copies each pane row into the
``size / slide`` windows that contain it, so the fan-out applies to partial
aggregates instead of raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveviews.functions.time import add_micros, floor_time, parse_duration


def tumble_start(ts: Column | str, size: str | int) -> Column:
    """Start of the tumbling window of length ``size`` holding ``ts``."""
    return floor_time(ts, parse_duration(size))


def pane_start(ts: Column | str, slide: str | int) -> Column:
    return floor_time(ts, parse_duration(slide))


def expand_to_windows(
    df: DataFrame,
    pane_col: str,
    size: str | int,
    slide: str | int,
    start_col: str = "window_start",
    end_col: str = "window_end",
) -> DataFrame:
    """Copy each row (keyed by its pane start) into every hopping window that
    contains the pane, adding ``start_col`` and ``end_col``."""
    size_us, slide_us = parse_duration(size), parse_duration(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    n = size_us // slide_us
    offsets = F.sequence(F.lit(0), F.lit(n - 1))
    out = df.withColumn("__k", F.explode(offsets))
    out = out.withColumn(start_col, add_micros(F.col(pane_col), F.col("__k").cast("long") * F.lit(-slide_us)))
    out = out.withColumn(end_col, add_micros(F.col(start_col), F.lit(size_us)))
    return out.drop("__k")


def distinct_changes(
    df: DataFrame, member: str, pane_col: str, size: str | int, slide: str | int, start_col: str = "window_start"
) -> DataFrame:
    """How the number of distinct members changes from one hopping window to the
    next: rows ``(start_col, change)`` whose running sum up to a window start is
    the number of distinct members in that window.

    A member seen in some panes lies in all windows that start from
    ``size - slide`` before a pane up to the pane. Stretches of neighbouring panes
    are united by letting each begin after the previous one ends, so a member adds
    one row where it comes and one where it goes, and no row per window."""
    size_us, slide_us = parse_duration(size), parse_duration(slide)
    seen = df.filter(F.col(member).isNotNull()).select(member, F.col(pane_col).alias("__p")).distinct()
    previous = F.lag("__p").over(Window.partitionBy(member).orderBy("__p"))
    gone = add_micros("__p", F.lit(slide_us))
    comes = F.greatest(add_micros("__p", F.lit(slide_us - size_us)), add_micros(previous, F.lit(slide_us)))
    steps = seen.select(comes.alias("__comes"), gone.alias("__gone"))
    changes = [F.struct(F.col(at).alias(start_col), F.lit(by).cast("long").alias("change")) for at, by in (("__comes", 1), ("__gone", -1))]
    return steps.select(F.inline(F.array(*changes)))
