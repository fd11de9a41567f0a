"""Streams of bar files: every run's tables equal the batch jobs over the rows seen so far.

The bars are made up for the test: two series with repeated fetches, a
revision of an old bar, a bar arriving late inside a series, a NaN close and
a repeated row.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from pricecast.operators.features import features_partial
from pricecast.operators.history import merge_bar_history
from pricecast.sources.bars import PRICE_BARS_SCHEMA
from pricecast.streaming.bars import BarStreamState, apply_bar_batch, run_bar_stream

ARROW_SCHEMA = pa.schema([
    ("symbol", pa.string()), ("bar_interval", pa.string()), ("bar_time", pa.timestamp("us", tz="UTC")),
    ("open", pa.float64()), ("high", pa.float64()), ("low", pa.float64()), ("close", pa.float64()),
    ("volume", pa.int64()), ("dividends", pa.float64()), ("stock_splits", pa.float64()),
    ("request_id", pa.int64()), ("fetched_at", pa.timestamp("us", tz="UTC")),
])


def bars(symbol: str, days: range, request_id: int, fetched: dt.datetime, shift: float = 0.0) -> pd.DataFrame:
    start = dt.datetime(2023, 1, 2, tzinfo=dt.timezone.utc)
    close = np.array([100.0 + 3 * np.sin(d / 5.0) + d * 0.1 + shift for d in days])
    return pd.DataFrame({
        "symbol": symbol, "bar_interval": "1d",
        "bar_time": [start + dt.timedelta(days=d) for d in days],
        "open": close - 0.5, "high": close + 1.0, "low": close - 1.0, "close": close,
        "volume": np.arange(len(close), dtype="int64") * 10, "dividends": 0.0, "stock_splits": 0.0,
        "request_id": request_id, "fetched_at": fetched,
    })


def arrivals() -> list[pd.DataFrame]:
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    first = pd.concat([bars("AAA", range(0, 120), 1, t), bars("BBB", range(0, 60), 2, t)])
    first = pd.concat([first, first.iloc[[5]]])  # an exact repeat
    gap = set(range(60, 140)) - {90}
    second = bars("BBB", range(60, 140), 3, t + dt.timedelta(days=1))
    second = second[[i in gap for i in range(60, 140)]]
    # A later fetch revising old AAA bars, one of them with a NaN close.
    revised = bars("AAA", range(30, 40), 4, t + dt.timedelta(days=2), shift=5.0)
    revised.loc[revised.index[3], "close"] = float("nan")
    # An older fetch of AAA bars, which must lose to what is stored.
    stale = bars("AAA", range(100, 110), 0, t - dt.timedelta(days=30), shift=-50.0)
    # The BBB bar missing from the second file arrives late.
    late = bars("BBB", range(90, 91), 5, t + dt.timedelta(days=3))
    return [first, second, pd.concat([revised, stale]), late]


def write_file(folder: str, i: int, frame: pd.DataFrame) -> None:
    table = pa.Table.from_pandas(frame.reset_index(drop=True), schema=ARROW_SCHEMA, preserve_index=False)
    pq.write_table(table, f"{folder}/price_bars-{i:04d}.parquet")


def batch_result(spark, frames):
    raw = spark.createDataFrame(pd.concat(frames).reset_index(drop=True), PRICE_BARS_SCHEMA)
    history = merge_bar_history(raw)
    return history, features_partial(history)


def same_rows(a, b) -> bool:
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_runs_match_batch_results_after_each_arrival(spark):
    source = tempfile.mkdtemp(prefix="run-")
    state = BarStreamState(spark, tempfile.mkdtemp(prefix="run-"))
    seen = []
    for i, frame in enumerate(arrivals()):
        write_file(source, i, frame)
        seen.append(frame)
        # A new state object per run is what a restart looks like.
        state = BarStreamState(spark, state.root)
        assert run_bar_stream(spark, source, state, timeout_seconds=300)
        history, features = batch_result(spark, seen)
        assert same_rows(state.history.read(), history)
        assert same_rows(state.features.read(), features)


def test_one_file_per_batch_gives_the_same_tables(spark):
    source = tempfile.mkdtemp(prefix="run-")
    for i, frame in enumerate(arrivals()):
        write_file(source, i, frame)
    state = BarStreamState(spark, tempfile.mkdtemp(prefix="run-"))
    assert run_bar_stream(spark, source, state, max_files_per_trigger=1, timeout_seconds=300)
    history, features = batch_result(spark, arrivals())
    assert state.history.version() == 4
    assert same_rows(state.history.read(), history)
    assert same_rows(state.features.read(), features)


def test_replayed_batch_changes_nothing(spark):
    state = BarStreamState(spark, tempfile.mkdtemp(prefix="run-"))
    frames = arrivals()
    for frame in frames:
        apply_bar_batch(spark.createDataFrame(frame.reset_index(drop=True), PRICE_BARS_SCHEMA), state)
    before_h, before_f = state.history.read(), state.features.read()
    apply_bar_batch(spark.createDataFrame(frames[2].reset_index(drop=True), PRICE_BARS_SCHEMA), state)
    assert same_rows(state.history.read(), before_h)
    assert same_rows(state.features.read(), before_f)
    assert state.history.read().where("symbol = 'AAA' and request_id = 0").count() == 0
