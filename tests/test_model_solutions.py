"""Fitted models and statistics against direct NumPy computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pricecast.operators.stats import order_statistics
from pricecast.plans.modeling import per_series_least_squares


def test_least_squares_per_series_equals_a_direct_solve(spark):
    rng = np.random.default_rng(1)
    rows, expected = [], {}
    for symbol, level in (("cheap", 0.01), ("dear", 50_000.0), ("flat", 1.0)):
        x = level * (1 + 0.05 * rng.standard_normal((80, 2)))
        y = x @ [0.7, 0.4] + 0.01 * level * rng.standard_normal(80)
        b = np.linalg.lstsq(np.column_stack([np.ones(60), x[:60] / level]), y[:60] / level, rcond=None)[0]
        for i in range(80):
            rows.append((symbol, "1d", i, *map(float, x[i]), float(y[i]), "train" if i < 60 else "test"))
            expected[symbol, i] = level * (b[0] + x[i] / level @ b[1:])
    df = spark.createDataFrame(rows, "symbol string, bar_interval string, bar_time int, a double, b double, label double, split string")
    found = per_series_least_squares(df, ["a", "b"]).collect()
    assert len(found) == 60
    for r in found:
        assert r["prediction"] == pytest.approx(expected[r["symbol"], r["bar_time"]], rel=1e-9)


def test_order_statistics_with_heavy_ties(spark):
    values = [1.0] * 900 + [2.0, 3.0, 5.0] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ranks = [0, 450, 899, 900, 930, 959]
    assert order_statistics(df, "v", ranks, read_rows=10, splits=8) == {r: sorted(values)[r] for r in ranks}


def test_many_ranks_take_as_many_passes_as_one(spark):
    df = spark.range(50_000).selectExpr("cast(id * 7919 % 50000 as double) as v")

    def jobs(name: str, ranks: list[int]) -> int:
        spark.sparkContext.setJobGroup(name, name)
        assert order_statistics(df, "v", ranks, read_rows=50, splits=16) == {r: float(r) for r in ranks}
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))

    assert jobs("four ranks", [3, 12_500, 25_000, 49_999]) <= jobs("one rank", [12_500]) + 3  # ranges end in different rounds
    with pytest.raises(ValueError):
        order_statistics(df, "v", [50_000])
