"""Bars that each fetch request asks for.

A request names a symbol as typed, an interval and a date range. Matching is a
range join; to keep it an equi-join, each request is expanded into the time
buckets its range covers, and bars are joined on (symbol, interval, bucket)
before the exact range test. A long series is thus split over many tasks, and
no request is paired with bars outside its buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.functions.columns import date_start
from pricecast.operators.ordered import DAY_MICROS, DEFAULT_BARS_PER_BUCKET, time_bucket
from pricecast.functions.columns import interval_micros

# Leading and trailing white space of any kind, Unicode included.
EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"


def canonical_symbol(raw) -> F.Column:
    """A typed symbol with surrounding white space removed and letters upper-cased."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.upper(F.regexp_replace(col, EDGE_SPACE, ""))


def price_history(
    requests: DataFrame, history: DataFrame, bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET
) -> DataFrame:
    """One row per (request, matching bar) with the bar's prices and volume."""
    lo = date_start("start_date")
    hi = F.coalesce(date_start("end_date"), F.col("requested_at"))
    width = F.coalesce(interval_micros("bar_interval"), F.lit(DAY_MICROS)) * F.lit(bars_per_bucket)
    first_b = F.floor(F.unix_micros(lo) / width).cast("long")
    last_b = F.floor((F.unix_micros(hi) - 1) / width).cast("long")
    wanted = requests.select(
        "request_id",
        canonical_symbol("symbol_raw").alias("symbol"),
        "bar_interval",
        lo.alias("_lo"),
        hi.alias("_hi"),
        F.explode(F.sequence(first_b, F.greatest(first_b, last_b))).alias("_tb"),
    ).where(F.col("_hi") > F.col("_lo"))
    bars = history.select(
        "symbol", "bar_interval", "bar_time", "open", "high", "low", "close", "volume",
        time_bucket("bar_time", "bar_interval", bars_per_bucket).alias("_tb"),
    )
    matched = wanted.join(bars, ["symbol", "bar_interval", "_tb"], "inner").where(
        (F.col("bar_time") >= F.col("_lo")) & (F.col("bar_time") < F.col("_hi"))
    )
    return matched.select("request_id", "symbol", "bar_interval", "bar_time", "open", "high", "low", "close", "volume")
