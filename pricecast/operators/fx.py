"""Prices in US dollars by the latest daily rate of the quote currency.

The rate of a bar is an as-of lookup: the latest non-NULL rate on or before
the bar's UTC date. Instead of a range join, the rates are expanded into a
calendar with one forward-filled row per currency and day between each
currency's first and last rate; a bar after a currency's last rate looks up
that last day. The bar side then needs only equi-joins on small tables, so a
currency holding most of the bars is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import utc_date

BASE_CURRENCY = "USD"


def daily_rate_calendar(fx_rates: DataFrame) -> DataFrame:
    """(currency, day, usd_per_unit): the last known rate on or before each day."""
    known = fx_rates.where(F.col("usd_per_unit").isNotNull()).select("currency", "rate_date", "usd_per_unit").distinct()
    spans = known.groupBy("currency").agg(F.min("rate_date").alias("first"), F.max("rate_date").alias("last"))
    days = spans.select("currency", F.explode(F.sequence("first", "last")).alias("day"))
    joined = days.join(known.withColumnRenamed("rate_date", "day"), ["currency", "day"], "left")
    upto = Window.partitionBy("currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("currency", "day", F.last("usd_per_unit", ignorenulls=True).over(upto).alias("usd_per_unit"))


def usd_bars(history: DataFrame, instruments: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every bar's close in US dollars, with the quote currency and the rate used."""
    quotes = instruments.select("symbol", "quote_currency").dropDuplicates(["symbol"])
    calendar = daily_rate_calendar(fx_rates)
    last_day = calendar.groupBy("currency").agg(F.max("day").alias("_last_day"))
    bars = history.select("symbol", "bar_interval", "bar_time", "close").join(quotes, "symbol", "left")
    bars = bars.withColumn("_day", utc_date("bar_time"))
    bars = bars.join(last_day, bars["quote_currency"] == last_day["currency"], "left").drop("currency")
    lookup = calendar.withColumnRenamed("currency", "_cur").withColumnRenamed("day", "_lookup_day")
    rated = bars.join(
        lookup,
        (bars["quote_currency"] == lookup["_cur"]) & (F.least(bars["_day"], bars["_last_day"]) == lookup["_lookup_day"]),
        "left",
    )
    rate = F.when(F.col("quote_currency") == F.lit(BASE_CURRENCY), F.lit(1.0)).otherwise(F.col("usd_per_unit"))
    return rated.select(
        "symbol",
        "bar_interval",
        "bar_time",
        "quote_currency",
        "close",
        rate.alias("usd_per_unit"),
        (F.col("close") * rate).alias("close_usd"),
    )
