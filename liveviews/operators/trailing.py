"""Frames over the rows before each row of a key, split by row number.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task; a
sensor holding a third of all readings would then serialize the job. Here every
row first gets its number within the key: its place in its hour plus the rows
of earlier hours, of which there is one count per hour. The numbers cut a key
into blocks of equal size, and each block also receives, as read-only context,
the last rows of the block before it. However rows are spread over time, each is
copied once at most.

Frames over a span of time use :mod:`liveviews.operators.ranges`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveviews.functions.time import hour_of

BUCKET = "__bucket"
CONTEXT = "__context"


def numbered(df: DataFrame, key: str, order: Sequence[str], name: str = "__number") -> DataFrame:
    """``df`` with each row's number within its key, from 0, in ``order``, whose
    first column is a time. Rows without a key or time are dropped."""
    rows = df.withColumn("__hour", hour_of(order[0])).filter(F.col(key).isNotNull() & F.col("__hour").isNotNull())
    counts = rows.groupBy(key, "__hour").agg(F.count(F.lit(1)).alias("__rows"))
    earlier = Window.partitionBy(key).orderBy("__hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "__hour", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    place = F.row_number().over(Window.partitionBy(key, "__hour").orderBy(*order))
    placed = rows.withColumn("__place", place).join(offsets, [key, "__hour"])
    number = F.col("__before") + F.col("__place") - F.lit(1)
    return placed.withColumn(name, number).drop("__hour", "__place", "__before")


def with_row_context(df: DataFrame, key: str, order: Sequence[str], n: int, max_rows_per_bucket: int = 100_000) -> DataFrame:
    """Rows of ``df`` (``__context`` false) in blocks of a key, plus, for every
    block, copies of the ``n`` rows before it (``__context`` true)."""
    if n > max_rows_per_bucket:
        raise ValueError("a block must hold the whole context of the next one")
    size = F.lit(max_rows_per_bucket)
    block = F.floor(F.col("__number") / size)
    into_next = F.pmod(F.col("__number"), size) >= size - F.lit(n)
    copies = F.when(into_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    spread = numbered(df, key, order).withColumn("__copy", F.explode(copies))
    return (
        spread.withColumn(BUCKET, block + F.col("__copy"))
        .withColumn(CONTEXT, F.col("__copy") == 1)
        .drop("__number", "__copy")
    )


def bucket_window(key: str, order: Sequence[Column | str]) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(~F.col(CONTEXT)).drop(BUCKET, CONTEXT)
