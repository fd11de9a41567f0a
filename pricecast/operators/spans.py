"""Features of intraday bars over spans of time, where a missing bar is a gap and not a skipped row.

A series is cut into blocks of equal length in time. Each block also gets the
rows of the last ``max(windows) + 1`` intervals before it, enough for an average
and the average one interval earlier. So windows never run over a whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.functions.columns import instant, interval_micros, ratio_change
from pricecast.operators.features import PARTIAL_START, PRICE_COLS, WINDOWS, avg_name, diff_name
from pricecast.operators.history import BAR_HISTORY_SQL
from pricecast.operators.rollup import INTRADAY

#: Ticks of the common time scale per bar interval; every interval code has a whole number of microseconds.
TICKS = 3_600_000_000
BLOCK_INTERVALS = 1 << 16


def features_by_interval(history: DataFrame, start=PARTIAL_START, windows: Sequence[int] = WINDOWS, intervals: Sequence[str] = INTRADAY,
                         keys: Sequence[str] = SERIES_KEYS, time_col: str = TIME_COL, block_intervals: int = BLOCK_INTERVALS) -> DataFrame:
    """Averages of the closes in the last ``n`` intervals, and changes against exactly one interval earlier.

    A change is NULL if there is no bar at that time. Rows with a NULL in any
    column are dropped.
    """
    keys = list(keys)
    if block_intervals <= max(windows) + 1:
        raise ValueError("a block must be longer than the longest window")
    rows = history.where(F.col("bar_interval").isin(*intervals) & (F.col(time_col) >= instant(start))).select(*keys, time_col, *PRICE_COLS)
    # On a scale of ticks all intervals are equally long, so one window serves them all.
    scaled = rows.withColumn("_at", (F.unix_micros(time_col) - F.unix_micros(instant(start))) * F.floor(F.lit(TICKS) / interval_micros("bar_interval")))
    span, reach = block_intervals * TICKS, (max(windows) + 1) * TICKS
    block = F.floor(F.col("_at") / span)
    copies = F.when(F.pmod("_at", F.lit(span)) >= span - reach, F.array(block, block + 1)).otherwise(F.array(block))
    blocked = scaled.withColumn("_own", block).withColumn("_block", F.explode(copies))

    w = Window.partitionBy(*keys, "_block").orderBy("_at")
    averaged = blocked.withColumns({avg_name(n): F.avg("close").over(w.rangeBetween(1 - n * TICKS, 0)) for n in windows})
    changing = ["close", *map(avg_name, windows)]
    earlier = w.rangeBetween(-TICKS, -TICKS)
    changes = averaged.withColumns({diff_name(c): ratio_change(F.col(c), F.max(c).over(earlier)) for c in changing})
    columns = [*keys, time_col, *PRICE_COLS, *map(avg_name, windows), *map(diff_name, changing)]
    return changes.where("_own = _block").select(*columns).na.drop("any")


# DuckDB statement of the same features over a view named price_bars.
FEATURES_BY_INTERVAL_SQL = f"""
WITH h AS (
  SELECT *, CASE bar_interval WHEN '1h' THEN 60 ELSE 1 END AS minutes, epoch_us(bar_time) / 60000000 AS start
  FROM ({BAR_HISTORY_SQL}) WHERE bar_interval IN ('1h', '1m') AND bar_time >= TIMESTAMPTZ '2019-01-01 00:00:00+00'),
a AS (
  SELECT symbol, bar_interval, bar_time, open, high, low, close, minutes, start,
         avg(close) OVER (w RANGE BETWEEN 7 * minutes - 0.5 PRECEDING AND CURRENT ROW) AS m_avg_7,
         avg(close) OVER (w RANGE BETWEEN 25 * minutes - 0.5 PRECEDING AND CURRENT ROW) AS m_avg_25,
         avg(close) OVER (w RANGE BETWEEN 99 * minutes - 0.5 PRECEDING AND CURRENT ROW) AS m_avg_99
  FROM h WINDOW w AS (PARTITION BY symbol, bar_interval ORDER BY start))
SELECT a.symbol, a.bar_interval, a.bar_time, a.open, a.high, a.low, a.close, a.m_avg_7, a.m_avg_25, a.m_avg_99,
       a.close / NULLIF(b.close, 0) - 1 AS close_diff, a.m_avg_7 / NULLIF(b.m_avg_7, 0) - 1 AS m_avg_7_diff,
       a.m_avg_25 / NULLIF(b.m_avg_25, 0) - 1 AS m_avg_25_diff, a.m_avg_99 / NULLIF(b.m_avg_99, 0) - 1 AS m_avg_99_diff
FROM a JOIN a b ON a.symbol = b.symbol AND a.bar_interval = b.bar_interval AND a.start = b.start + a.minutes
WHERE a.open IS NOT NULL AND a.high IS NOT NULL AND a.low IS NOT NULL AND close_diff IS NOT NULL
  AND m_avg_7_diff IS NOT NULL AND m_avg_25_diff IS NOT NULL AND m_avg_99_diff IS NOT NULL
"""
