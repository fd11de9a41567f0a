"""Adjusted prices, gaps, roll-ups, drift, time-span features and walk-forward tests on small cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricecast import FEATURES
from pricecast.operators.adjust import adjusted_bars
from pricecast.operators.drift import feature_drift
from pricecast.operators.features import features_partial
from pricecast.operators.gaps import missing_bar_ranges
from pricecast.operators.ordered import with_halo
from pricecast.operators.spans import features_by_interval
from tests.helpers import HISTORY_SCHEMA, day


def test_splits_and_dividends_change_earlier_prices(spark):
    rows = [("AAA", "1d", day(i), c, c, c, c, 1, v, s, 1, day(i)) for i, (c, v, s) in enumerate([(100.0, 0.0, 0.0), (50.0, 0.0, 2.0), (50.0, 5.0, None)])]
    found = adjusted_bars(spark.createDataFrame(rows, HISTORY_SCHEMA)).orderBy("bar_time").collect()
    assert [r["adjustment"] for r in found] == pytest.approx([0.45, 0.9, 1])
    assert [r["close"] for r in found] == pytest.approx([45, 45, 50])


def test_adjustments_do_not_depend_on_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [("AAA", "1d", day(i), 1.0, 1.0, 1.0, float(rng.choice([0, 10, 20])), 1, float(rng.choice([0, 0, 1])), float(rng.choice([0, 0, 2, 0.5])), 1, day(i))
            for i in range(60)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    whole, cut = (adjusted_bars(history, block_rows=n).orderBy("bar_time").collect() for n in (1000, 7))
    assert [r["adjustment"] for r in cut] == pytest.approx([r["adjustment"] for r in whole])


@pytest.mark.parametrize("days, expected", [((5, 10), ("2023-01-06", "2023-01-09", 2)), ((6, 9), None), ((4, 6), ("2023-01-05", "2023-01-05", 1))])
def test_weekends_are_no_gap_for_equities(spark, days, expected):
    rows = [("AAA", "1d", dt.datetime(2023, 1, d, tzinfo=dt.timezone.utc), *[None] * 7, 1, day(0)) for d in days]  # 2023-01-05 is a Thursday
    kinds = spark.createDataFrame([("AAA", "equity")], "symbol string, asset_class string")
    found = missing_bar_ranges(spark.createDataFrame(rows, HISTORY_SCHEMA), kinds).collect()
    assert [(str(r["first_missing"])[:10], str(r["last_missing"])[:10], r["missing_bars"]) for r in found] == ([expected] if expected else [])


def test_drift_of_known_values(spark):
    rows = [("AAA", "1d", split, float(v)) for split, values in (("train", (1, 2, 3, 4)), ("test", (3, 4, 5, 6))) for v in values]
    rows += [("BBB", "1d", "test", 1.0)]
    found = feature_drift(spark.createDataFrame(rows, "symbol string, bar_interval string, split string, x double"), ["x"]).orderBy("symbol").collect()
    assert [tuple(r)[3:] for r in found] == [(4, 4, 0.5, 0.5), (0, 1, None, None)]


def test_time_spans_equal_row_windows_without_gaps(spark):
    rng = np.random.default_rng(2)
    rows = [("AAA", unit, day(0) + i * step, 1.0, 1.0, 1.0, float(rng.integers(1, 99)), 1, 0.0, 0.0, 1, day(0))
            for unit, step in (("1h", dt.timedelta(hours=1)), ("1m", dt.timedelta(minutes=1))) for i in range(400)]
    history = spark.createDataFrame(rows, HISTORY_SCHEMA)
    order = ["bar_interval", "bar_time"]
    expected = features_partial(history).orderBy(*order).toPandas()
    found = features_by_interval(history, block_intervals=130).orderBy(*order).toPandas()
    assert list(found.columns) == list(expected.columns) and len(found) == len(expected) == 798
    assert np.allclose(found[list(FEATURES)], expected[list(FEATURES)])


def labelled(spark, sizes: dict, inputs=("a", "b")):
    rng = np.random.default_rng(3)
    rows = []
    for symbol, n in sizes.items():
        x = rng.normal(100, 5, (n, len(inputs)))
        y = x @ np.arange(1, len(inputs) + 1) + rng.normal(0, 1, n)
        rows += [(symbol, "1d", day(i), *map(float, x[i]), float(y[i]), i + 1) for i in range(n)]
    columns = ", ".join(f"{c} double" for c in (*inputs, "label"))
    return with_halo(spark.createDataFrame(rows, f"symbol string, bar_interval string, bar_time timestamp, {columns}, _rn bigint"), 1, 8).where(~F.col("_halo"))
