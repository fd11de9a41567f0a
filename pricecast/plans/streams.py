"""Streaming jobs over a folder of bar files: history, features and forecasts.

Each job call is one available-now run of its stream: it reads the bar files
not read by earlier runs, updates its tables and returns the latest snapshot.
Every job keeps its own state folder per source folder, so the three jobs can
run side by side over the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.plans.experiments import save_linear_model, saved_linear_model
from pricecast.plans.modeling import model_inputs
from pricecast.streaming.bars import BarStreamState, model_fingerprint, rescore_if_model_changed, run_bar_stream


def stream_bar_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bar history kept by a restartable stream over the folder's bar files."""
    state = BarStreamState.for_source(spark, data_dir, "bar_history")
    run_bar_stream(spark, data_dir, state, features=False)
    return state.history.read()


def incremental_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, updated from the bar files added since the last run."""
    state = BarStreamState.for_source(spark, data_dir, "features")
    run_bar_stream(spark, data_dir, state)
    return state.features.read()


def stream_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-close forecasts of every feature row, kept current as bar files arrive.

    The least-squares model is fitted on the stored training rows, saved as a
    new version and loaded back from that version before the stream runs. When
    that version differs from the one behind the stored forecasts, every stored
    feature row is scored again, so all forecasts come from one model.
    """
    model = saved_linear_model(spark, save_linear_model(spark, model_inputs(spark, data_dir)))
    state = BarStreamState.for_source(spark, data_dir, "forecasts")
    rescore_if_model_changed(state, model, model_fingerprint(model))
    run_bar_stream(spark, data_dir, state, model=model)
    return state.forecasts.read()
