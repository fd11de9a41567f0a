"""Helpers to compare Spark results with DuckDB statements and small tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import types as T

RAW_TABLES = ("price_bars", "instruments", "fetch_requests", "fx_rates")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def assert_frames_match(spark_df, expected: pd.DataFrame, key, rtol=1e-9, atol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    for c in got.columns:
        if str(got[c].dtype).startswith("datetime64") or str(expected[c].dtype).startswith("datetime64"):
            got[c] = pd.to_datetime(got[c], utc=True)
            expected[c] = pd.to_datetime(expected[c], utc=True)
    got = got.sort_values(list(key)).reset_index(drop=True)
    expected = expected.sort_values(list(key)).reset_index(drop=True)
    for c in got.columns:
        if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f":
            a = got[c].to_numpy(dtype=float)
            b = expected[c].to_numpy(dtype=float)
            assert np.allclose(a, b, rtol=rtol, atol=atol, equal_nan=True), c
        else:
            assert (got[c].astype(str).to_numpy() == expected[c].astype(str).to_numpy()).all(), c


UTC = dt.timezone.utc


def day(i: int) -> dt.datetime:
    """The i-th daily bar start from 2023-01-01, as a UTC instant."""
    return dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(days=i)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)


def history_frame(spark, closes_by_symbol: dict, interval: str = "1d"):
    """A history table with one daily bar per close value, per symbol.

    Open, high and low equal the close; volume is 1.
    """
    rows = []
    for symbol, closes in closes_by_symbol.items():
        for i, c in enumerate(closes):
            price = None if c is None else float(c)
            rows.append((symbol, interval, day(i), price, price, price, price, 1, 0.0, 0.0, 1, day(i)))
    return spark.createDataFrame(rows, HISTORY_SCHEMA)
