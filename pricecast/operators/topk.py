"""First and last rows of every series.

Top-k per series runs in two steps so that no task orders a whole series:
first the k best rows of every bounded time bucket of a series, then the k
best of those candidates per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.operators.ordered import DEFAULT_BARS_PER_BUCKET, time_bucket


def _top_k(df: DataFrame, keys, time_col: str, k: int, latest: bool, bars_per_bucket: int) -> DataFrame:
    order = F.col(time_col).desc() if latest else F.col(time_col).asc()
    bucketed = df.withColumn("_tb", time_bucket(time_col, "bar_interval" if "bar_interval" in df.columns else None, bars_per_bucket))
    first_pass = bucketed.withColumn("_r", F.row_number().over(Window.partitionBy(*keys, "_tb").orderBy(order)))
    candidates = first_pass.where(F.col("_r") <= k).drop("_r", "_tb")
    ranked = candidates.withColumn("_r", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
    return ranked.where(F.col("_r") <= k)


def head(
    df: DataFrame,
    n: int = 5,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
) -> DataFrame:
    """The ``n`` earliest rows of each series, with ``pos`` 1 for the earliest."""
    top = _top_k(df, list(keys), time_col, n, False, bars_per_bucket)
    return top.withColumn("pos", F.col("_r").cast("int")).drop("_r")


def tail(
    df: DataFrame,
    n: int = 5,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
) -> DataFrame:
    """The ``n`` latest rows of each series; ``pos`` ascends with time, so the
    latest row of a long series has ``pos`` = n."""
    top = _top_k(df, list(keys), time_col, n, True, bars_per_bucket)
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return top.withColumn("pos", (size - F.col("_r") + 1).cast("int")).drop("_r")
