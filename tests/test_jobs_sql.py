"""Batch jobs against DuckDB statements of what they return, on stored tables."""

from __future__ import annotations

import os

import pytest

from pricecast.operators import features as ft
from pricecast.operators.adjust import ADJUSTED_BARS_SQL
from pricecast.operators.gaps import MISSING_BAR_RANGES_SQL
from pricecast.operators.rollup import DAILY_BARS_SQL
from pricecast.operators.spans import FEATURES_BY_INTERVAL_SQL
from pricecast.plans import jobs, streams
from pricecast.plans import statements as st
from tests.helpers import assert_frames_match, duck_frame

K = ["symbol", "bar_interval", "bar_time"]

CASES = {
    "null_profile": (jobs.null_profile_job, st.NULL_PROFILE_SQL, ["column"]),
    "ingest_bars": (jobs.ingest_bars_job, st.INGEST_BARS_SQL, K + ["request_id", "fetched_at", "close", "volume"]),
    "merge_bar_history": (jobs.merge_bar_history_job, st.MERGE_BAR_HISTORY_SQL, K),
    "load_history_by_month": (jobs.load_history_by_month_job, st.LOAD_HISTORY_BY_MONTH_SQL, ["load", "bar_interval", "month"]),
    "stream_bar_history": (streams.stream_bar_history_job, st.MERGE_BAR_HISTORY_SQL, K),
    "incremental_features": (streams.incremental_features_job, ft.FEATURES_PARTIAL_SQL, K),
    "features_partial": (jobs.features_partial_job, ft.FEATURES_PARTIAL_SQL, K),
    "features_strict": (jobs.features_strict_job, ft.FEATURES_STRICT_SQL, K),
    "features_strict_notebook": (jobs.features_strict_notebook_job, ft.FEATURES_STRICT_NOTEBOOK_SQL, K),
    "training_set": (jobs.training_set_job, st.TRAINING_SET_SQL, K),
    "features_by_interval": (jobs.features_by_interval_job, FEATURES_BY_INTERVAL_SQL, K),
    "adjusted_bars": (jobs.adjusted_bars_job, ADJUSTED_BARS_SQL, K),
    "feature_drift": (jobs.feature_drift_job, st.FEATURE_DRIFT_SQL, ["symbol", "bar_interval", "feature"]),
    "missing_bar_ranges": (jobs.missing_bar_ranges_job, MISSING_BAR_RANGES_SQL, ["symbol", "bar_interval", "first_missing"]),
    "daily_bars_from_intraday": (jobs.daily_bars_from_intraday_job, DAILY_BARS_SQL, ["symbol", "source_interval", "bar_time"]),
    "price_history": (jobs.price_history_job, st.PRICE_HISTORY_SQL, ["request_id", "bar_time"]),
    "quarantine_invalid_bars": (
        jobs.quarantine_invalid_bars_job,
        st.QUARANTINE_INVALID_BARS_SQL,
        K + ["request_id", "fetched_at", "reason"],
    ),
    "head_bars": (jobs.head_bars_job, st.HEAD_BARS_SQL, K),
    "tail_bars": (jobs.tail_bars_job, st.TAIL_BARS_SQL, K),
    "price_overlay": (jobs.price_overlay_job, st.PRICE_OVERLAY_SQL, K + ["line"]),
    "usd_bars": (jobs.usd_bars_job, st.USD_BARS_SQL, K),
    "correlation_matrix": (jobs.correlation_matrix_job, st.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    "correlation_by_series": (
        jobs.correlation_by_series_job,
        st.CORRELATION_BY_SERIES_SQL,
        ["symbol", "bar_interval", "col_a", "col_b"],
    ),
    "label_histogram": (jobs.label_histogram_job, st.LABEL_HISTOGRAM_SQL, ["bin"]),
    "label_kernel_density": (jobs.label_kernel_density_job, st.LABEL_KERNEL_DENSITY_SQL, ["point"]),
    "regression_metrics": (jobs.regression_metrics_job, st.REGRESSION_METRICS_SQL, ["symbol", "bar_interval"]),
    "standard_scale": (jobs.standard_scale_job, st.STANDARD_SCALE_SQL, K),
    "write_features_by_month": (jobs.write_features_by_month_job, st.WRITE_FEATURES_BY_MONTH_SQL, K),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, sf001, name):
    job, sql, key = CASES[name]
    assert_frames_match(job(spark, sf001), duck_frame(sf001, sql), key, rtol=1e-7)


@pytest.mark.parametrize("name", ["features_partial", "features_strict", "training_set", "usd_bars", "price_history",
                                  "stream_bar_history", "incremental_features", "load_history_by_month",
                                  "features_by_interval", "adjusted_bars", "feature_drift", "missing_bar_ranges",
                                  "daily_bars_from_intraday"])
def test_job_matches_statement_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    job, sql, key = CASES[name]
    assert_frames_match(job(spark, odd), duck_frame(odd, sql), key, rtol=1e-7)
