"""Column expressions shared by the operators."""

from pricecast.functions.columns import (
    date_start,
    interval_micros,
    nan_to_null,
    ratio_change,
    utc_date,
)

__all__ = ["date_start", "interval_micros", "nan_to_null", "ratio_change", "utc_date"]
