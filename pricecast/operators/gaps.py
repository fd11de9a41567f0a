"""Ranges of bars that are missing inside a series' history, so that they can be fetched again.

Only neighbouring bars are compared. The first and last missing bar and their
number follow from the two times, weekends included, so a long gap costs no more
than a short one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.functions.columns import MICROS_PER_DAY, interval_micros
from pricecast.operators.history import BAR_HISTORY_SQL
from pricecast.operators.ordered import DEFAULT_BLOCK_ROWS, HALO, block_window, number_rows, with_halo

INTERVALS = ("1d", "1h", "1m")
#: Asset classes without bars on Saturdays and Sundays (UTC).
CLOSED_ON_WEEKENDS = ("equity", "index")


def _weekday(micros: Column) -> Column:
    """Monday is 0; the epoch was a Thursday."""
    return F.pmod(F.floor(micros / MICROS_PER_DAY) + 3, F.lit(7))


def _week_bars(micros: Column, step: Column) -> Column:
    """Bars on Mondays to Fridays from a fixed Monday up to and including the one at ``micros``."""
    day = F.floor(micros / MICROS_PER_DAY) + 3
    weekdays = F.floor(day / 7) * 5 + F.least(F.pmod(day, F.lit(7)), F.lit(5))
    today = F.when(_weekday(micros) < 5, F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / step) + 1).otherwise(0)
    return weekdays * F.floor(F.lit(MICROS_PER_DAY) / step) + today


def missing_bar_ranges(history: DataFrame, instruments: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = TIME_COL,
                       block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One row per pair of neighbouring bars with at least one expected bar between them.

    A bar is expected at every whole interval after the earlier bar, but not on
    weekends for instruments that are closed then. Returns ``first_missing``,
    ``last_missing`` and ``missing_bars``.
    """
    keys = list(keys)
    bars = history.where(F.col("bar_interval").isin(*INTERVALS)).select(*keys, time_col)
    blocked = with_halo(number_rows(bars, keys, time_col), 1, block_rows)
    pairs = blocked.withColumn("_from", F.unix_micros(F.lag(time_col).over(block_window(keys)))).where(~F.col(HALO))
    pairs = pairs.withColumn("_to", F.unix_micros(time_col)).withColumn("_step", interval_micros("bar_interval")).where("_to - _from > _step")
    closed = instruments.where(F.col("asset_class").isin(*CLOSED_ON_WEEKENDS)).select("symbol", F.lit(True).alias("_closed"))
    gaps = pairs.join(closed, "symbol", "left").withColumn("_closed", F.coalesce("_closed", F.lit(False)))

    step, day = F.col("_step"), F.lit(MICROS_PER_DAY)
    first = F.col("_from") + step
    last = F.col("_from") + F.floor((F.col("_to") - F.col("_from") - 1) / step) * step
    phase = F.pmod(F.col("_from"), step)
    monday = F.floor(first / day) * day + (7 - _weekday(first)) * day + phase
    friday = F.floor(last / day) * day - (_weekday(last) - 5) * day - step + phase
    count = F.when(F.col("_closed"), _week_bars(last, step) - _week_bars(F.col("_from"), step)).otherwise(F.floor((last - F.col("_from")) / step))
    return gaps.select(
        *keys,
        F.timestamp_micros(F.when(F.col("_closed") & (_weekday(first) >= 5), monday).otherwise(first)).alias("first_missing"),
        F.timestamp_micros(F.when(F.col("_closed") & (_weekday(last) >= 5), friday).otherwise(last)).alias("last_missing"),
        count.cast("long").alias("missing_bars"),
    ).where("missing_bars > 0")


# DuckDB statement of the missing ranges over views named price_bars and instruments; it lists every expected bar.
MISSING_BAR_RANGES_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL}),
p AS (
  SELECT symbol, bar_interval, lag(bar_time) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_time) AS a, bar_time AS b,
         CASE bar_interval WHEN '1d' THEN INTERVAL 24 HOUR WHEN '1h' THEN INTERVAL 1 HOUR ELSE INTERVAL 1 MINUTE END AS step
  FROM h WHERE bar_interval IN ('1d', '1h', '1m')),
e AS (
  SELECT symbol, bar_interval, a, unnest(generate_series(a + step, b - INTERVAL 1 MICROSECOND, step)) AS expected
  FROM p WHERE b - a > step)
SELECT e.symbol, e.bar_interval, min(expected) AS first_missing, max(expected) AS last_missing, count(*) AS missing_bars
FROM e LEFT JOIN instruments i ON e.symbol = i.symbol
WHERE NOT coalesce(i.asset_class IN ('equity', 'index'), false) OR isodow(expected AT TIME ZONE 'UTC') < 6
GROUP BY e.symbol, e.bar_interval, a
"""
