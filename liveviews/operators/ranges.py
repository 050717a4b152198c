"""Count, mean, deviation and extremes of a key's rows over a trailing span of time.

Statistics of disjoint parts can be merged: counts add, means are weighed, and
squared deviations add together with the squared distance of the means. So the
span before a row is made of three parts:

* the rows of the row's own hour before it,
* the whole hours in between, merged once per hour of the key,
* the rows of the hour in which the span begins, from that instant on.

The third part meets the row in one window partition, since every row is also
sent forward by the length of the span. A partition holds two hours of one key,
whatever share of all rows the key has. Nothing is subtracted, so an odd
value (NaN, or one far beyond the rest) affects only the spans that hold it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liveviews.functions.numeric import exact_difference
from liveviews.functions.time import floor_micros, parse_duration, to_micros


def _part(n: Column, mean: Column, variance: Column, low: Column, high: Column) -> Column:
    """Mergeable statistics. The mean is kept as its distance from the lowest
    value, which is exactly 0 while all values are equal."""
    above = F.when(low == high, F.lit(0.0)).otherwise(mean - low)
    return F.struct(
        n.alias("n"), low.alias("base"), above.alias("above"), (variance * n).alias("squares"), low.alias("low"), high.alias("high")
    )


def _statistics(value: Column, window=None) -> Column:
    parts = [F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)]
    return _part(*[p.over(window) for p in parts] if window is not None else parts)


def merged(a: Column, b: Column) -> Column:
    """Statistics of two disjoint parts together."""
    n = a.n + b.n
    apart = exact_difference(b.base, a.base) + (b.above - a.above)
    both = F.struct(
        n.alias("n"),
        a.base.alias("base"),
        (a.above + apart * b.n / n).alias("above"),
        (a.squares + b.squares + apart * apart * (a.n * b.n / n)).alias("squares"),
        F.least(a.low, b.low).alias("low"),
        F.greatest(a.high, b.high).alias("high"),
    )
    return F.when(F.coalesce(b.n, F.lit(0)) == 0, a).when(F.coalesce(a.n, F.lit(0)) == 0, b).otherwise(both)


def trailing_statistics(
    df: DataFrame,
    key: str,
    time_col: str,
    value: Column,
    lookback: str | int,
    include_end: bool = False,
    bucket: str | int = "1 hour",
    name: str = "trailing",
) -> DataFrame:
    """``df`` with a struct ``name`` of ``n, mean, stddev, low, high``: statistics of
    the non-null ``value`` of the key's rows with time in ``[t - lookback, t)``, or
    ``(t - lookback, t]`` with ``include_end``. ``stddev`` is the sample deviation,
    null for fewer than two values. Rows without a key or time are dropped."""
    width, span = parse_duration(bucket), parse_duration(lookback)
    if span % width:
        raise ValueError("the lookback must be a multiple of the bucket")
    t = to_micros(time_col)
    rows = df.withColumns({"__t": t, "__v": value}).filter(F.col(key).isNotNull() & F.col("__t").isNotNull())

    own_hour = floor_micros(F.col("__t"), width)
    hours = rows.groupBy(key, own_hour.alias("__b")).agg(_statistics(F.col("__v")).alias("__hour"))
    between = Window.partitionBy(key).orderBy("__b").rangeBetween(width - span, -width)
    # At most one entry per hour of the span.
    gathered = hours.select(key, "__b", F.collect_list("__hour").over(between).alias("__hours"))
    nothing = F.lit(None).cast(hours.schema["__hour"].dataType)
    middle = gathered.select(key, "__b", F.aggregate("__hours", nothing, merged).alias("__middle"))

    ahead = F.explode(F.array(F.lit(0).cast("long"), F.lit(span).cast("long")))
    sent = rows.withColumn("__ahead", ahead).withColumn("__x", F.col("__t") + F.col("__ahead"))
    sent = sent.withColumn("__b", floor_micros(F.col("__x"), width))
    is_own = F.col("__ahead") == 0
    in_hour = Window.partitionBy(key, "__b")
    before = in_hour.orderBy("__x").rangeBetween(Window.unboundedPreceding, 0 if include_end else -1)
    after = in_hour.orderBy(F.col("__x").desc()).rangeBetween(Window.unboundedPreceding, -1 if include_end else 0)
    framed = sent.withColumn("__near", _statistics(F.when(is_own, F.col("__v")), before)).withColumn(
        "__far", _statistics(F.when(~is_own, F.col("__v")), after)
    )
    joined = framed.filter(is_own).join(middle, [key, "__b"], "left")
    total = joined.withColumn("__all", reduce(merged, [F.col("__far"), F.col("__middle"), F.col("__near")]))
    n, squares = F.col("__all.n"), F.col("__all.squares")
    result = F.struct(
        n.alias("n"),
        (F.col("__all.base") + F.col("__all.above")).alias("mean"),
        F.when(n > 1, F.sqrt(squares / (n - F.lit(1)))).alias("stddev"),
        F.col("__all.low").alias("low"),
        F.col("__all.high").alias("high"),
    )
    return total.select(*[F.col(c) for c in df.columns], result.alias(name))
