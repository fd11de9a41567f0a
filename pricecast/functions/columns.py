"""Column expressions that stay inside Spark's generated code.

All time arithmetic goes through epoch micros and epoch days, so results do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Micros per unit for bar interval codes such as "1m", "15m", "1h", "1d", "1wk".
UNIT_MICROS = {
    "s": 1_000_000,
    "m": 60_000_000,
    "h": 3_600_000_000,
    "d": 86_400_000_000,
    "wk": 7 * 86_400_000_000,
    "mo": 30 * 86_400_000_000,
}


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio_change(current, previous) -> Column:
    """``current / previous - 1``; NULL when either is NULL or previous is 0."""
    return F.try_divide(col_of(current), col_of(previous)) - F.lit(1.0)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp instant in UTC."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def date_start(d) -> Column:
    """Instant of 00:00 UTC on a date column."""
    return F.timestamp_micros(F.unix_date(col_of(d)).cast("long") * F.lit(MICROS_PER_DAY))


def instant(value) -> Column:
    """A literal UTC instant from a date, datetime or ISO string."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        micros = (value - epoch) // dt.timedelta(microseconds=1)
    else:
        micros = (value - dt.date(1970, 1, 1)).days * MICROS_PER_DAY
    return F.timestamp_micros(F.lit(int(micros)))


def interval_micros(interval) -> Column:
    """Length of a bar interval code in micros; NULL for an unknown code."""
    c = col_of(interval)
    count = F.regexp_extract(c, r"^(\d+)", 1)
    unit = F.regexp_extract(c, r"^\d+([a-z]+)$", 1)
    per_unit = F.lit(None).cast("long")
    for code, micros in UNIT_MICROS.items():
        per_unit = F.when(unit == code, F.lit(micros)).otherwise(per_unit)
    return F.when(count == "", F.lit(None).cast("long")).otherwise(
        count.cast("long") * per_unit
    )
