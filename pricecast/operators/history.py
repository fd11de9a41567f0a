"""The clean bar history: one row per bar, where the latest fetch wins.

Every fetch returns the whole range it asked for, so one bar arrives several
times, and a bar fetched before its period ended is provisional. The history
keeps, for each (symbol, bar_interval, bar_time), the row with the greatest
(fetched_at, request_id). ``max_by`` over that pair is associative and
commutative, so merging batches in any order, or the same rows twice, gives
the same table; and it aggregates map-side before the shuffle, which collapses
repeats early. The grouping key includes bar_time, so a symbol holding a large
share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast import BAR_KEY, SERIES_KEYS, TIME_COL
from pricecast.functions.columns import utc_date
from pricecast.operators.ordered import BUCKET, DEFAULT_BARS_PER_BUCKET, time_bucket
from pricecast.session import materialize
from pricecast.sources.bars import PRICE_BARS_SCHEMA, ingest_bars
from pricecast.sources.tables import PartitionedTable

HISTORY_VALUES = (
    "open",
    "high",
    "low",
    "close",
    "volume",
    "dividends",
    "stock_splits",
    "request_id",
    "fetched_at",
)


def latest_fetch(rows: DataFrame, key=BAR_KEY, values=HISTORY_VALUES) -> DataFrame:
    """Reduce bar rows to one per key, keeping the greatest (fetched_at, request_id).

    ``rows`` must already have NaN prices as NULL. A later fetch wins even where
    its values are NULL. If ``rows`` are already clustered on a subset of
    ``key`` (see ``bucketed_history``), Spark plans no new shuffle.
    ``values`` names the columns carried from the winning row; a caller that
    needs fewer passes only those, so the scan reads only those (the optimizer
    cannot prune fields of the winning struct by itself).
    """
    winner = F.max_by(
        F.struct(*[F.col(c) for c in values]),
        F.struct(F.col("fetched_at"), F.col("request_id")),
    ).alias("_w")
    merged = rows.groupBy(*key).agg(winner)
    return merged.select(*key, *[F.col(f"_w.{c}").alias(c) for c in values])


def bucketed_history(bars: DataFrame, values=HISTORY_VALUES, bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
                     keys=SERIES_KEYS, time_col: str = TIME_COL) -> DataFrame:
    """The history with each bar's time bucket, clustered by (series, bucket).

    ``bars`` must already have NaN prices as NULL. The rows are shuffled once
    by series and time bucket; the latest-fetch reduction (grouped by the bar
    key plus its bucket, which the bar key determines) and the row numbering
    of ordered windows, whose counts and in-bucket ranks group by (series,
    bucket) too, then all run on that one partitioning instead of shuffling
    the whole table again. A bucket spans a bounded number of bar intervals,
    so a series holding many rows still spreads over many tasks.
    """
    keys = list(keys)
    with_bucket = bars.withColumn(BUCKET, time_bucket(time_col, "bar_interval", bars_per_bucket))
    clustered = with_bucket.repartition(*keys, BUCKET)
    reduced = latest_fetch(clustered, key=[*keys, BUCKET, time_col], values=values)
    return reduced.select(*keys, time_col, *values, BUCKET)


def merge_bar_history(raw_bars: DataFrame, values=HISTORY_VALUES) -> DataFrame:
    """History H from raw provider rows (NaN read as NULL), with the given value columns."""
    return latest_fetch(ingest_bars(raw_bars), values=values)


def month_of(time: str) -> Column:
    """The UTC month of an instant, such as '2024-03'."""
    return F.date_format(utc_date(time), "yyyy-MM")


def monthly_table(spark: SparkSession, root: str, schema: T.StructType) -> PartitionedTable:
    """A stored table of bars, laid out by bar interval and UTC month of the bar."""
    return PartitionedTable(spark, root, schema, ["bar_interval", "month"], {"month": month_of(TIME_COL)})


def history_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The stored history."""
    fields = {f.name: f for f in PRICE_BARS_SCHEMA.fields}
    return monthly_table(spark, root, T.StructType([fields[c] for c in (*BAR_KEY, *HISTORY_VALUES)]))


def apply_load(table: PartitionedTable, rows: DataFrame, load: str | int | None = None, fingerprint: str | None = None) -> list[dict]:
    """Merge a load of raw bar rows into the stored history and say what changed.

    Only the months for which the load holds rows are read and written. One entry
    per such month: ``bar_interval, month``, the bars ``added``, those
    ``replaced`` (fetched again, even with equal values) and its ``bars`` now. A
    load that was stopped can be run again, as the table only changes when the
    commit is complete. A named load and its entries are kept with the table.
    """
    incoming = materialize(latest_fetch(ingest_bars(rows)))
    fetched, held, log = table.count_partitions(incoming), table.partitions(), []

    def describe(bars: dict[tuple, int]) -> dict | None:
        for key in sorted(fetched):
            added = bars[key] - held.get(key, 0)
            log.append({"bar_interval": key[0], "month": key[1], "added": added, "replaced": fetched[key] - added, "bars": bars[key]})
        return None if load is None else {"load": load, "fingerprint": fingerprint, "log": log}

    if fetched:
        table.replace(latest_fetch(incoming.unionByName(table.read(partitions=fetched))), describe=describe)
    return log


def load_by_year(table: PartitionedTable, raw_bars: DataFrame) -> list[dict]:
    """Apply the rows of each year of ``fetched_at`` as one load, in ascending order, and log what each changed.

    A load that the table already holds with the same rows is not applied again.
    """
    year = F.year(utc_date("fetched_at"))
    digest = F.sum(F.xxhash64(*raw_bars.columns).cast("decimal(38,0)")).cast("string")
    loads = sorted(map(tuple, raw_bars.groupBy(year).agg(digest, F.count("*")).collect()))
    known, log = {(note["load"], note["fingerprint"]): note["log"] for note in table.manifest()["notes"]}, []
    for load, *found in loads:
        fingerprint = "-".join(map(str, found))
        changed = known.get((load, fingerprint)) or apply_load(table, raw_bars.where(year == load), load, fingerprint)
        table.remove_replaced()
        log += [{"load": load, **entry} for entry in changed]
    return log


# DuckDB statement of the history over a view named price_bars.
BAR_HISTORY_SQL = """
SELECT symbol, bar_interval, bar_time, open, high, low, close, volume, dividends,
       stock_splits, request_id, fetched_at
FROM (
  SELECT symbol, bar_interval, bar_time,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume, dividends, stock_splits, request_id, fetched_at,
         row_number() OVER (PARTITION BY symbol, bar_interval, bar_time
                            ORDER BY fetched_at DESC, request_id DESC) AS rk
  FROM price_bars)
WHERE rk = 1
"""
