"""Keep the bar history, the feature table and forecasts current from a stream of bar files.

Raw bar files are read with Structured Streaming's file source. Each trigger
picks up the files not read before and hands their rows to ``foreachBatch``,
which does three idempotent steps:

1. **History.** The batch is merged into the months of the history for which it
   holds rows: each becomes the latest-fetch reduction of the stored month and
   the batch together. A row replaces a stored bar only with a greater (fetched_at, request_id); there is
   no watermark, so a late row is never dropped, and batches give the same
   table in any order or grouping.
2. **Features.** For each series the batch touches, the earliest bar time in
   the batch, ``t0``, marks the first feature row that can change: a revised or
   late bar moves the windows of the rows after it. Those rows are recomputed
   from the new history, starting ``max(windows)`` rows before ``t0`` so the
   windows and their lags are whole, and they replace the stored rows of the
   series from ``t0`` on. Untouched series and earlier rows are kept as stored,
   and months before the earliest ``t0`` are not rewritten.
3. **Forecasts** (when a model is given). The recomputed feature rows are scored
   and replace the stored forecasts from ``t0`` on in the same way.

Every table is a ``PartitionedTable``: a batch becomes visible only once
committed, so a stop at any point leaves the last complete version. Progress
(the files read) lives in the stream's checkpoint folder; after a restart the
unfinished batch is replayed, and since every step only depends on the batch
and the stored tables, the replay gives the same tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast import BAR_KEY, SERIES_KEYS, TIME_COL
from pricecast.functions.columns import instant
from pricecast.operators.features import PARTIAL_START, PRICE_COLS, WINDOWS, avg_name, diff_name, features_partial
from pricecast.operators.history import apply_load, history_table, month_of, monthly_table
from pricecast.operators.ordered import BUCKET, RN, number_rows
from pricecast.session import materialize, source_key, tables_root
from pricecast.sources.bars import PRICE_BARS_SCHEMA, ingest_bars
from pricecast.sources.tables import PartitionedTable, VersionedTable

FIRST = "_t0"
BAR_FILES = "price_bars*.parquet"


class BarStreamState:
    """The folders of one stream: its checkpoint and its three tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/checkpoint"
        keys = T.StructType([f for f in PRICE_BARS_SCHEMA.fields if f.name in BAR_KEY])
        features = [*PRICE_COLS, *map(avg_name, WINDOWS), *(diff_name(c) for c in ("close", *map(avg_name, WINDOWS)))]

        def table(name: str, columns: Sequence[str]) -> PartitionedTable:
            return monthly_table(spark, f"{self.root}/{name}", T.StructType([*keys.fields, *[T.StructField(c, T.DoubleType()) for c in columns]]))

        self.history = history_table(spark, f"{self.root}/history")
        self.features = table("features", features)
        self.forecasts = table("forecasts", ["prediction"])
        self.scored_by = VersionedTable(spark, f"{self.root}/scored_by")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, name: str) -> "BarStreamState":
        """State under the tables root, one folder per source folder and job name."""
        return cls(spark, f"{tables_root(spark)}/streams/{name}-{source_key(source_dir)}")


def bar_file_stream(spark: SparkSession, source_dir: str, files: str = BAR_FILES,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw bar rows of the Parquet tables in ``source_dir`` matching ``files``, as a stream.

    A table is a single file or a folder of part files. The name always goes to
    Spark as a pattern, since it takes a plain name for a folder.
    """
    reader = spark.readStream.schema(PRICE_BARS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{files if any(c in files for c in '*?[{') else f'{files[:-1]}[{files[-1]}]'}")


def earliest_changes(bars: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = TIME_COL) -> DataFrame:
    """Per touched series, the earliest bar time among the given rows."""
    return bars.groupBy(*keys).agg(F.min(time_col).alias(FIRST))


def replace_from(table: PartitionedTable, fresh: DataFrame, changed: DataFrame,
                 keys: Sequence[str] = SERIES_KEYS, time_col: str = TIME_COL) -> None:
    """Put ``fresh`` in the place of each touched series' rows from its ``t0`` on.

    Only months from the earliest ``t0`` of their bar interval on are read and written.
    """
    earliest = dict(changed.groupBy("bar_interval").agg(month_of(F.min(FIRST))).collect())
    touched = [p for p in table.partitions() if p[0] in earliest and p[1] >= earliest[p[0]]]
    kept = table.read(partitions=touched).join(changed, list(keys), "left").where(
        F.col(FIRST).isNull() | (F.col(time_col) < F.col(FIRST))
    ).drop(FIRST)
    table.replace(kept.select(*fresh.columns).unionByName(fresh), emptied=touched)


def recompute_features(history: DataFrame, changed: DataFrame, start=PARTIAL_START,
                       windows: Sequence[int] = WINDOWS, keys: Sequence[str] = SERIES_KEYS,
                       time_col: str = TIME_COL) -> DataFrame:
    """Feature rows at or after each touched series' ``t0``, from the whole history.

    Rows are numbered per touched series; the window input starts
    ``max(windows)`` rows before the first row at or after ``t0``, which is
    enough for the longest average at that row's predecessor, whose value the
    first recomputed return needs.
    """
    keys = list(keys)
    rows = history if start is None else history.where(F.col(time_col) >= instant(start))
    touched = rows.join(changed, keys, "inner")
    numbered = number_rows(touched, keys, time_col)
    first = numbered.where(F.col(time_col) >= F.col(FIRST)).groupBy(*keys).agg(F.min(RN).alias("_r0"))
    needed = numbered.join(first, keys, "inner").where(F.col(RN) >= F.col("_r0") - max(windows))
    computed = features_partial(needed.drop(RN, BUCKET, "_r0", FIRST), start=None, windows=windows, keys=keys,
                                time_col=time_col)
    return computed.join(changed, keys, "inner").where(F.col(time_col) >= F.col(FIRST)).drop(FIRST)


def apply_bar_batch(batch: DataFrame, state: BarStreamState, model: PipelineModel | None = None,
                    features: bool = True, prediction: str = "prediction") -> None:
    """Merge one batch of raw bar rows into the history and, if asked, the
    features and forecasts."""
    bars = materialize(ingest_bars(batch))
    if bars.isEmpty():
        return
    apply_load(state.history, bars)
    if not features and model is None:
        return
    changed = materialize(earliest_changes(bars))
    fresh = materialize(recompute_features(state.history.read(), changed))
    replace_from(state.features, fresh, changed)
    if model is not None:
        scored = model.transform(fresh).select(*BAR_KEY, F.col(prediction).cast("double").alias("prediction"))
        replace_from(state.forecasts, scored, changed)


def run_bar_stream(spark: SparkSession, source_dir: str, state: BarStreamState, model: PipelineModel | None = None,
                   features: bool = True, files: str = BAR_FILES, max_files_per_trigger: int | None = None,
                   timeout_seconds: float | None = None) -> bool:
    """Process every bar file not yet read, then stop; True when the run finished.

    Uses the available-now trigger, so each call is one restartable run: the
    checkpoint remembers the files already read and the next call continues
    from there.
    """
    def apply(batch: DataFrame, _batch_id: int) -> None:
        apply_bar_batch(batch, state, model, features)
        for table in (state.history, state.features, state.forecasts):
            table.remove_replaced()

    stream = bar_file_stream(spark, source_dir, files, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", state.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        return False
    return True


def model_fingerprint(model: PipelineModel, digits: int = 12) -> str:
    """A digest of every stage's parameters, numbers rounded to ``digits``
    significant digits, so refitting on the same rows gives the same digest."""

    def show(v):
        if isinstance(v, float):
            return f"{v:.{digits}g}"
        if isinstance(v, (list, tuple)):
            return "[" + ",".join(show(x) for x in v) + "]"
        return repr(v)

    parts = []
    for stage in model.stages:
        params = sorted((p.name, show(v)) for p, v in stage.extractParamMap().items())
        parts.append(type(stage).__name__ + repr(params))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def rescore_if_model_changed(state: BarStreamState, model: PipelineModel, model_id: str,
                             prediction: str = "prediction") -> bool:
    """Score every stored feature row again when ``model_id`` differs from the
    model that made the stored forecasts, and record ``model_id``; True when
    it rescored.

    Call it before a run, so rows the run does not touch are never left with
    an older model's forecasts. The id is recorded after the forecasts are
    written, so a stop in between only repeats the rescoring.
    """
    spark = state.history.spark
    recorded = state.scored_by.read()
    if recorded is not None and recorded.first()["model_id"] == model_id:
        return False
    stored = bool(state.features.version())
    if stored:
        scored = model.transform(state.features.read()).select(*BAR_KEY, F.col(prediction).cast("double").alias("prediction"))
        state.forecasts.replace(scored, emptied=state.forecasts.partitions())
    state.scored_by.write(spark.createDataFrame([(model_id,)], "model_id string").coalesce(1))
    return stored

