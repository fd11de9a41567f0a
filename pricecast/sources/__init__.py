"""Reading raw tables under declared schemas, and writing Parquet tables."""

from pricecast.sources.bars import (
    FETCH_REQUESTS_SCHEMA,
    FX_RATES_SCHEMA,
    INSTRUMENTS_SCHEMA,
    PRICE_BARS_SCHEMA,
    SchemaMismatch,
    ingest_bars,
    read_declared,
    read_table,
)
from pricecast.sources.tables import PartitionedTable, VersionedTable

__all__ = [
    "FETCH_REQUESTS_SCHEMA",
    "FX_RATES_SCHEMA",
    "INSTRUMENTS_SCHEMA",
    "PRICE_BARS_SCHEMA",
    "PartitionedTable",
    "SchemaMismatch",
    "VersionedTable",
    "ingest_bars",
    "read_declared",
    "read_table",
]
