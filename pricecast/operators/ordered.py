"""Row numbering and blocking for ordered windows over long series.

A window partitioned only by series runs each series in one task, and a series
can hold a large share of all rows (one-minute bars of a single contract, say).
These helpers let row-count windows run over bounded blocks instead:

1. ``number_rows`` gives every row its 1-based position in its series. Rows are
   grouped into time buckets that hold a bounded number of bars (a bucket spans
   ``bars_per_bucket`` bar intervals). Per-bucket counts form a small table whose
   running sums are each bucket's offset; a row's position is its bucket offset
   plus its rank inside the bucket. Only the bucket-sized rank window and the
   small counts table are ordered, never a whole series.
2. ``with_halo`` cuts each series into blocks of ``block_rows`` positions and
   copies the last ``halo`` rows of every block into the next one, marked
   ``_halo``. A window that looks back at most ``halo`` rows then gives the same
   values inside a block as over the whole series; the caller drops halo rows.
3. ``carry_last`` carries the last non-NULL value of a column across blocks, for
   forward fills whose reach is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricecast.functions.columns import interval_micros

RN = "_rn"
BUCKET = "_bucket"
BLOCK = "_block"
HALO = "_halo"

DEFAULT_BARS_PER_BUCKET = 4096
DEFAULT_BLOCK_ROWS = 1 << 17
DAY_MICROS = 86_400_000_000


def time_bucket(time_col: str, interval_col: str | None, bars_per_bucket: int) -> F.Column:
    """Bucket number of a bar: its start time over ``bars_per_bucket`` intervals."""
    width = F.lit(DAY_MICROS)
    if interval_col is not None:
        width = F.coalesce(interval_micros(interval_col), F.lit(DAY_MICROS))
    span = width * F.lit(bars_per_bucket)
    return F.floor(F.unix_micros(F.col(time_col)) / span).cast("long")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str | Sequence[str],
    interval_col: str | None = "bar_interval",
    bars_per_bucket: int = DEFAULT_BARS_PER_BUCKET,
    bucket: F.Column | None = None,
) -> DataFrame:
    """Add ``_rn``, the 1-based position of each row in its series.

    Rows are ordered by ``time_col`` (one name or several); that order must be
    unique within a series. The bucket of a row defaults to its time bucket;
    a caller may pass any ``bucket`` that is non-decreasing in that order.
    With ``keys=[]`` the whole table is one series, and the counts table then
    holds one row per bucket. Adds ``_bucket`` as well.
    """
    keys = list(keys)
    order = [time_col] if isinstance(time_col, str) else list(time_col)
    if bucket is None:
        bucket = time_bucket(order[0], interval_col, bars_per_bucket)
    bucketed = df if BUCKET in df.columns else df.withColumn(BUCKET, bucket)
    counts = bucketed.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, BUCKET, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start")
    )
    joined = bucketed.join(offsets, on=[*keys, BUCKET], how="inner")
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return joined.withColumn(RN, F.col("_start") + F.row_number().over(in_bucket)).drop("_start")


def number_within_blocks(df: DataFrame, keys: Sequence[str], name: str = "_pos") -> DataFrame:
    """Add ``name``, the 1-based position of each row among the rows of ``df``
    in its series, and ``_total``, the series' row count.

    ``df`` must carry ``_block`` and ``_rn`` (for instance a filtered blocked
    table); positions follow ``_rn`` across blocks. Only a per-block counts
    table is ordered at series level.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys,
        BLOCK,
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_start"),
        F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"),
    )
    joined = df.join(offsets, on=[*keys, BLOCK], how="inner")
    return joined.withColumn(name, F.col("_start") + F.row_number().over(block_window(keys))).drop("_start")


def next_value(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Add ``name``: ``column`` of the next row in series order, across blocks.

    Needs ``_block`` and ``_rn`` and no halo rows. The last row of a block takes
    the first row of the next non-empty block from a one-row-per-block table.
    """
    keys = list(keys)
    firsts = df.groupBy(*keys, BLOCK).agg(F.min_by(F.col(column), F.col(RN)).alias("_first"))
    ahead = Window.partitionBy(*keys).orderBy(BLOCK)
    following = firsts.select(*keys, BLOCK, F.lead("_first").over(ahead).alias("_next_first"))
    joined = df.join(following, on=[*keys, BLOCK], how="left")
    w = block_window(keys)
    return joined.withColumn(
        name,
        F.when(F.lead(F.col(RN)).over(w).isNotNull(), F.lead(F.col(column)).over(w)).otherwise(
            F.col("_next_first")
        ),
    ).drop("_next_first")


def with_halo(df: DataFrame, halo: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``_block`` and copy each block's last ``halo`` rows into the next block.

    Needs ``_rn``. Copies carry ``_halo = true``; originals ``false``. The copy
    overhead is ``halo / block_rows`` of the input.
    """
    if block_rows <= halo:
        raise ValueError("block_rows must exceed halo")
    block = F.floor((F.col(RN) - 1) / F.lit(block_rows)).cast("long")
    in_tail = ((F.col(RN) - 1) % F.lit(block_rows)) >= F.lit(block_rows - halo)
    copies = F.when(
        in_tail,
        F.array(
            F.struct(block.alias("b"), F.lit(False).alias("h")),
            F.struct((block + 1).alias("b"), F.lit(True).alias("h")),
        ),
    ).otherwise(F.array(F.struct(block.alias("b"), F.lit(False).alias("h"))))
    exploded = df.withColumn("_copy", F.explode(copies))
    return exploded.withColumn(BLOCK, F.col("_copy.b")).withColumn(HALO, F.col("_copy.h")).drop("_copy")


def block_window(keys: Sequence[str]) -> Window:
    """Window over one block of one series, in series order."""
    return Window.partitionBy(*keys, BLOCK).orderBy(RN)


def carry_last(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``_carry_<c>``: the last non-NULL ``c`` in earlier blocks of the series.

    Only original (non-halo) rows count. The per-block table is small: one row
    per block.
    """
    keys = list(keys)
    owned = df.where(~F.col(HALO))
    per_block = owned.groupBy(*keys, BLOCK).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(RN))).alias(f"_last_{c}") for c in columns]
    )
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(
        *keys,
        BLOCK,
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns],
    )
    return df.join(carried, on=[*keys, BLOCK], how="left")
