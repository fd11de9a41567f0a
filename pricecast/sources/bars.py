"""Declared schemas of the raw inputs, and typed reads of them.

A file is read only under its declared schema: one whose column names or types
differ is rejected instead of being coerced, so a provider change fails loudly
at the scan rather than silently downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricecast.functions.columns import nan_to_null

PRICE_BARS_SCHEMA = T.StructType(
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

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

FETCH_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol_raw", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

FX_RATES_SCHEMA = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("usd_per_unit", T.DoubleType()),
    ]
)

PRICE_COLUMNS = ("open", "high", "low", "close")


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` under ``schema``; reject a file that differs.

    The stored schema comes from the file footers, which costs no data scan.
    """
    stored = spark.read.parquet(path).schema
    if _shape(stored) != _shape(schema):
        raise SchemaMismatch(
            f"{path}: stored columns {_shape(stored)} differ from declared {_shape(schema)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from a folder holding ``<name>.parquet``."""
    schema = {
        "price_bars": PRICE_BARS_SCHEMA,
        "instruments": INSTRUMENTS_SCHEMA,
        "fetch_requests": FETCH_REQUESTS_SCHEMA,
        "fx_rates": FX_RATES_SCHEMA,
    }[name]
    return read_declared(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema)


def ingest_bars(raw: DataFrame) -> DataFrame:
    """Typed bar rows with NaN prices read as NULL; nothing else changes.

    Repeats and revisions are kept, symbols are not trimmed or recased, and
    times keep their UTC instant.
    """
    cols = []
    for field in PRICE_BARS_SCHEMA.fields:
        c = raw[field.name].cast(field.dataType)
        if field.name in PRICE_COLUMNS:
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return raw.select(*cols)
