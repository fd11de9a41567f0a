"""Validation of raw bar rows: pass the valid, quarantine the rest with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricecast.sources.bars import ingest_bars

# Rules in the order they are checked; a row gets the first one it breaks.
RULES = ("unknown_symbol", "missing_price", "nonpositive_price", "high_below_low", "bad_volume")


def classify_bars(raw_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw bar rows (NaN read as NULL) with ``reason``: NULL when valid."""
    bars = ingest_bars(raw_bars)
    known = instruments.select("symbol", "bar_interval").distinct().withColumn("_known", F.lit(True))
    joined = bars.join(known, ["symbol", "bar_interval"], "left")
    prices = [F.col(c) for c in ("open", "high", "low", "close")]
    missing = F.lit(False)
    nonpositive = F.lit(False)
    for p in prices:
        missing = missing | p.isNull()
        nonpositive = nonpositive | (p <= 0)
    reason = (
        F.when(F.col("_known").isNull(), F.lit(RULES[0]))
        .when(missing, F.lit(RULES[1]))
        .when(nonpositive, F.lit(RULES[2]))
        .when(F.col("high") < F.col("low"), F.lit(RULES[3]))
        .when(F.col("volume").isNull() | (F.col("volume") < 0), F.lit(RULES[4]))
    )
    return joined.withColumn("reason", reason).drop("_known").select(*bars.columns, "reason")


def split_valid(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows in the input's columns, quarantined rows with their reason)."""
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    quarantined = classified.where(F.col("reason").isNotNull()).select(
        "symbol", "bar_interval", "bar_time", "request_id", "fetched_at", "reason"
    )
    return clean, quarantined
