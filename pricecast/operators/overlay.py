"""Long-form chart data: a price and its moving averages as labelled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.operators.features import STRICT_START, WINDOWS, avg_name, blocked_series, strict_average
from pricecast.operators.ordered import HALO, block_window


def unpivot_lines(df: DataFrame, keys: Sequence[str], time_col: str, lines: Sequence[str]) -> DataFrame:
    """One row per (key, time, line) with the line's value; NULL values are left out."""
    long = df.unpivot([*keys, time_col], list(lines), "line", "value")
    return long.where(F.col("value").isNotNull())


def price_overlay(
    history: DataFrame,
    start=STRICT_START,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    **block_options,
) -> DataFrame:
    """The close and its complete-window averages, unpivoted for a price chart."""
    keys = list(keys)
    blocked = blocked_series(history, start, max(windows) - 1 or 1, keys, time_col, **block_options)
    w = block_window(keys)
    averaged = blocked.select("*", *[strict_average("close", n, w).alias(avg_name(n)) for n in windows])
    owned = averaged.where(~F.col(HALO))
    lines = ["close", *[avg_name(n) for n in windows]]
    return unpivot_lines(owned.select(*keys, time_col, *lines), keys, time_col, lines)
