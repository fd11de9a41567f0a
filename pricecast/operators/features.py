"""Moving-average and return features over ordered price series.

Two feature tables exist:

- **partial** averages: the mean of whatever non-NULL closes lie in the last
  ``n`` rows, from a series' first row on; returns are plain one-row ratios.
- **strict** averages: NULL unless all ``n`` rows exist with a close; returns
  are taken after carrying the last non-NULL value forward over gaps; volume
  is kept.

Frames count rows, not days, so a missing bar stretches a window. Every window
runs per series over bounded blocks (see ``pricecast.operators.ordered``), so a
very long series is spread over many tasks; a block carries the ``max(windows)``
rows before it, enough for an average and its one-row lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.functions.columns import instant, ratio_change
from pricecast.operators.ordered import (
    BLOCK,
    BUCKET,
    DEFAULT_BARS_PER_BUCKET,
    DEFAULT_BLOCK_ROWS,
    HALO,
    RN,
    block_window,
    carry_last,
    number_rows,
    with_halo,
)

WINDOWS = (7, 25, 99)
PARTIAL_START = "2019-01-01"
STRICT_START = "2022-01-01"
PRICE_COLS = ("open", "high", "low", "close")


def avg_name(n: int) -> str:
    return f"m_avg_{n}"


def diff_name(c: str) -> str:
    return f"{c}_diff"


def partial_average(value: str, n: int, w: Window) -> F.Column:
    """Mean of the non-NULL values among the current and ``n - 1`` previous rows."""
    return F.avg(F.col(value)).over(w.rowsBetween(1 - n, 0))


def strict_average(value: str, n: int, w: Window) -> F.Column:
    """Mean over the last ``n`` rows; NULL unless all ``n`` exist and are non-NULL."""
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(value)).over(frame) == F.lit(n), F.avg(F.col(value)).over(frame))


def blocked_series(
    history: DataFrame,
    start,
    halo: int,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Rows of ``history`` from ``start`` on, numbered and cut into halo blocks.

    The start filter is applied before any window, so warm-up begins at
    ``start``, and it is pushed into the Parquet scan.
    """
    rows = history if start is None else history.where(F.col(time_col) >= instant(start))
    numbered = number_rows(rows, keys, time_col, bars_per_bucket=bars_per_bucket)
    return with_halo(numbered, halo, block_rows)


def _finish(df: DataFrame, columns: Sequence[str], keep_order: bool) -> DataFrame:
    owned = df.where(~F.col(HALO))
    extra = [RN, BLOCK] if keep_order else []
    return owned.select(*columns, *extra).na.drop(how="any", subset=list(columns))


def features_partial(
    history: DataFrame,
    start=PARTIAL_START,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    keep_order: bool = False,
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The model feature table: partial averages of close and one-row returns.

    Volume and corporate-action columns are dropped, then every row with a NULL
    in a remaining column. ``keep_order`` keeps the ``_rn``/``_block`` columns
    for ordered work downstream.
    """
    keys = list(keys)
    blocked = blocked_series(history, start, max(windows), keys, time_col, bars_per_bucket, block_rows)
    w = block_window(keys)
    averaged = blocked.select(
        "*", *[partial_average("close", n, w).alias(avg_name(n)) for n in windows]
    )
    changing = ["close", *[avg_name(n) for n in windows]]
    returns = averaged.select(
        "*", *[ratio_change(F.col(c), F.lag(c).over(w)).alias(diff_name(c)) for c in changing]
    )
    columns = [*keys, time_col, *PRICE_COLS, *[avg_name(n) for n in windows], *[diff_name(c) for c in changing]]
    return _finish(returns, columns, keep_order)


def features_strict(
    history: DataFrame,
    start=STRICT_START,
    windows: Sequence[int] = WINDOWS,
    close_diff: bool = True,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = TIME_COL,
    keep_order: bool = False,
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The strict feature table: complete-window averages, forward-filled returns.

    For close and each average, the last non-NULL value is carried forward over
    NULLs, and the return is the carried value over the previous row's carried
    value, minus 1. Corporate-action columns are dropped, volume is kept, then
    every row with a NULL anywhere. ``close_diff=False`` gives the exploratory
    variant without the close return.
    """
    keys = list(keys)
    blocked = blocked_series(history, start, max(windows), keys, time_col, bars_per_bucket, block_rows)
    w = block_window(keys)
    averaged = blocked.select("*", *[strict_average("close", n, w).alias(avg_name(n)) for n in windows])
    changing = (["close"] if close_diff else []) + [avg_name(n) for n in windows]
    carried = carry_last(averaged, keys, changing)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    filled = carried.select(
        "*",
        *[
            F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"_carry_{c}")).alias(f"_ff_{c}")
            for c in changing
        ],
    )
    returns = filled.select(
        "*", *[ratio_change(F.col(f"_ff_{c}"), F.lag(f"_ff_{c}").over(w)).alias(diff_name(c)) for c in changing]
    )
    columns = [
        *keys,
        time_col,
        *PRICE_COLS,
        *[avg_name(n) for n in windows],
        *[diff_name(c) for c in changing],
        "volume",
    ]
    return _finish(returns, columns, keep_order)


__all__ = [
    "BUCKET",
    "WINDOWS",
    "features_partial",
    "features_strict",
    "partial_average",
    "strict_average",
]


def _history_cte() -> str:
    from pricecast.operators.history import BAR_HISTORY_SQL

    return BAR_HISTORY_SQL


# DuckDB statement of the partial feature table over a view named price_bars.
FEATURES_PARTIAL_SQL = f"""
WITH h AS ({_history_cte()}),
a AS (
  SELECT symbol, bar_interval, bar_time, open, high, low, close,
         avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m_avg_7,
         avg(close) OVER (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) AS m_avg_25,
         avg(close) OVER (w ROWS BETWEEN 98 PRECEDING AND CURRENT ROW) AS m_avg_99
  FROM h WHERE bar_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00'
  WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time)),
r AS (
  SELECT *,
         close / NULLIF(lag(close) OVER w, 0) - 1 AS close_diff,
         m_avg_7 / NULLIF(lag(m_avg_7) OVER w, 0) - 1 AS m_avg_7_diff,
         m_avg_25 / NULLIF(lag(m_avg_25) OVER w, 0) - 1 AS m_avg_25_diff,
         m_avg_99 / NULLIF(lag(m_avg_99) OVER w, 0) - 1 AS m_avg_99_diff
  FROM a WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time))
SELECT * FROM r
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND m_avg_7 IS NOT NULL AND m_avg_25 IS NOT NULL AND m_avg_99 IS NOT NULL
  AND close_diff IS NOT NULL AND m_avg_7_diff IS NOT NULL AND m_avg_25_diff IS NOT NULL
  AND m_avg_99_diff IS NOT NULL
"""


def _strict_sql(start: str, close_diff: bool) -> str:
    diffs = (["close"] if close_diff else []) + ["m_avg_7", "m_avg_25", "m_avg_99"]
    fills = ",\n         ".join(f"last_value({c} IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ff_{c}" for c in diffs)
    ratios = ",\n         ".join(f"ff_{c} / NULLIF(lag(ff_{c}) OVER w, 0) - 1 AS {c}_diff" for c in diffs)
    out = ", ".join(["symbol", "bar_interval", "bar_time", "open", "high", "low", "close", "m_avg_7",
                     "m_avg_25", "m_avg_99", *[f"{c}_diff" for c in diffs], "volume"])
    checks = " AND ".join(f"{c} IS NOT NULL" for c in out.split(", "))
    return f"""
WITH h AS ({_history_cte()}),
a AS (
  SELECT symbol, bar_interval, bar_time, open, high, low, close, volume,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) = 7
              THEN avg(close) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) END AS m_avg_7,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) = 25
              THEN avg(close) OVER (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW) END AS m_avg_25,
         CASE WHEN count(close) OVER (w ROWS BETWEEN 98 PRECEDING AND CURRENT ROW) = 99
              THEN avg(close) OVER (w ROWS BETWEEN 98 PRECEDING AND CURRENT ROW) END AS m_avg_99
  FROM h WHERE bar_time >= TIMESTAMPTZ '{start} 00:00:00+00'
  WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time)),
f AS (
  SELECT *,
         {fills}
  FROM a WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time)),
r AS (
  SELECT *,
         {ratios}
  FROM f WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY bar_time))
SELECT {out} FROM r WHERE {checks}
"""


# DuckDB statements of the strict feature table and its exploratory variant.
FEATURES_STRICT_SQL = _strict_sql(STRICT_START, True)
FEATURES_STRICT_NOTEBOOK_SQL = _strict_sql(STRICT_START, False)


def change(value: str, w: Window) -> F.Column:
    """``x / previous x - 1`` over ``w``; NULL if either is NULL or previous is 0."""
    return ratio_change(F.col(value), F.lag(value).over(w))


def filled_change(value: str, w: Window) -> F.Column:
    """The same ratio after carrying the last non-NULL value forward over NULLs."""
    filled = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    previous = F.lag(F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))).over(w)
    return ratio_change(filled, previous)
