"""Prices adjusted for later splits and dividends.

A bar's prices are multiplied by the factors of all later bars. Series are cut
into blocks: a block's product is one number, so only those numbers run over a
whole series, and the rows of a long series stay spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast import SERIES_KEYS, TIME_COL
from pricecast.operators.history import BAR_HISTORY_SQL
from pricecast.operators.ordered import BLOCK, DEFAULT_BLOCK_ROWS, HALO, RN, carry_last, number_rows, with_halo

PRICES = ("open", "high", "low", "close")


def adjusted_bars(history: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = TIME_COL, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every bar with its ``adjustment`` and adjusted prices.

    A bar with split ratio ``s`` and dividend ``v`` has the factor ``1/s - v/c``,
    where ``c`` is the latest positive close before it, or ``1/s`` if there is no
    such close or the difference is not positive. A missing or non-positive
    ratio counts as 1, a missing or negative dividend as 0.
    """
    keys = list(keys)
    positive = F.when(F.col("close") > 0, F.col("close"))
    blocked = with_halo(number_rows(history.withColumn("_positive", positive), keys, time_col), 1, block_rows)
    carried = carry_last(blocked, keys, ["_positive"])
    forward = Window.partitionBy(*keys, BLOCK).orderBy(RN)
    before = F.coalesce(F.last("_positive", ignorenulls=True).over(forward.rowsBetween(Window.unboundedPreceding, -1)), F.col("_carry__positive"))
    split = F.lit(1.0) / F.when(F.col("stock_splits") > 0, F.col("stock_splits")).otherwise(1.0)
    paid = split - F.greatest(F.coalesce("dividends", F.lit(0.0)), F.lit(0.0)) / F.col("_before")
    rows = carried.withColumn("_before", before).where(~F.col(HALO)).withColumn("_factor", F.when(paid > 0, paid).otherwise(split))

    # Running products from the end backwards: of later blocks, then of later rows in the block.
    earlier = (Window.unboundedPreceding, -1)
    later_blocks = F.product("_product").over(Window.partitionBy(*keys).orderBy(F.desc(BLOCK)).rowsBetween(*earlier))
    blocks = rows.groupBy(*keys, BLOCK).agg(F.product("_factor").alias("_product")).select(*keys, BLOCK, F.coalesce(later_blocks, F.lit(1.0)).alias("_later"))
    later_rows = F.product("_factor").over(Window.partitionBy(*keys, BLOCK).orderBy(F.desc(RN)).rowsBetween(*earlier))
    adjusted = rows.join(blocks, [*keys, BLOCK]).withColumn("adjustment", F.coalesce(later_rows, F.lit(1.0)) * F.col("_later"))
    return adjusted.select(*keys, time_col, *[(F.col(c) * F.col("adjustment")).alias(c) for c in PRICES], "adjustment")


# DuckDB statement of the adjusted bars over a view named price_bars.
ADJUSTED_BARS_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL}),
c AS (
  SELECT *, last_value(CASE WHEN close > 0 THEN close END IGNORE NULLS) OVER (
           PARTITION BY symbol, bar_interval ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c,
         1.0 / CASE WHEN stock_splits > 0 THEN stock_splits ELSE 1 END AS s,
         CASE WHEN dividends > 0 THEN dividends ELSE 0 END AS v
  FROM h),
f AS (SELECT *, CASE WHEN s - v / c > 0 THEN s - v / c ELSE s END AS factor FROM c),
a AS (
  SELECT *, coalesce(product(factor) OVER (
           PARTITION BY symbol, bar_interval ORDER BY bar_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS adjustment
  FROM f)
SELECT symbol, bar_interval, bar_time, open * adjustment AS open, high * adjustment AS high, low * adjustment AS low,
       close * adjustment AS close, adjustment
FROM a
"""
