"""Applying a user's Python function across a table or a stream.

The function receives pandas Series (one per input column) for a whole Arrow
batch and returns a Series of scores, so Python runs once per batch of
thousands of rows rather than once per row. The same call works on a batch
DataFrame and on a streaming one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ScoreFn = Callable[..., pd.Series]


def score(df: DataFrame, fn: ScoreFn, columns: Sequence[str], output: str = "score", return_type: str = "double") -> DataFrame:
    """``df`` with a column ``output`` = ``fn(*columns)`` evaluated batch-wise."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in columns]))


# Engagement weight of each clickstream event type, used by the example scorer.
EVENT_WEIGHTS = {
    "pageview": 1.0,
    "product_view": 2.0,
    "add_to_cart": 4.0,
    "remove_from_cart": -1.0,
    "checkout": 6.0,
    "purchase": 10.0,
}


def engagement_score(event_type: pd.Series, amount: pd.Series) -> pd.Series:
    """Example user function: event weight plus the log of any purchase amount."""
    weight = event_type.map(EVENT_WEIGHTS).fillna(0.0)
    spend = amount.clip(lower=0).fillna(0.0)
    return weight + np.log1p(spend)


def reading_deviation(value: pd.Series, baseline: pd.Series) -> pd.Series:
    """Example user function for readings: distance from the sensor's baseline."""
    return (value - baseline).abs()
