"""Daily bars made from hourly and one-minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast import TIME_COL
from pricecast.functions.columns import date_start, utc_date
from pricecast.operators.history import BAR_HISTORY_SQL

INTRADAY = ("1h", "1m")


def daily_bars(history: DataFrame, intervals=INTRADAY, time_col: str = TIME_COL) -> DataFrame:
    """One row per series and UTC date: the first open, last close, extremes, total volume and number of ``bars``.

    NULL values are skipped, column by column. First and last values are kept
    with their times, so they are reduced before the shuffle like sums are, and
    a long series is no burden for any one task.
    """
    def at(column: str) -> F.Column:
        return F.when(F.col(column).isNotNull(), F.col(time_col))

    rows = history.where(F.col("bar_interval").isin(*intervals))
    return rows.groupBy("symbol", F.col("bar_interval").alias("source_interval"), date_start(utc_date(time_col)).alias(time_col)).agg(
        F.min_by("open", at("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", at("close")).alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"))


# DuckDB statement of the daily bars over a view named price_bars.
DAILY_BARS_SQL = f"""
WITH h AS ({BAR_HISTORY_SQL})
SELECT symbol, bar_interval AS source_interval, date_trunc('day', bar_time) AS bar_time,
       first(open ORDER BY bar_time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY bar_time) FILTER (close IS NOT NULL) AS close, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM h WHERE bar_interval IN ('1h', '1m') GROUP BY ALL
"""
