"""Feature windows: hand-sized cases, start and warm-up rules, block invariance."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricecast.operators import features as ft
from pricecast.operators.history import merge_bar_history
from pricecast.sources.bars import read_table
from tests.helpers import history_frame


def window():
    return Window.partitionBy("s").orderBy("t")


def series(spark, values, name="a"):
    return spark.createDataFrame(
        [(name, i, None if v is None else float(v)) for i, v in enumerate(values)], "s string, t int, v double"
    )


def column(df, expr):
    return [r[0] for r in df.select(expr.alias("x"), "t").orderBy("t").collect()]


def test_strict_average_needs_complete_window(spark):
    assert column(series(spark, [1, 2, 3, 4]), ft.strict_average("v", 3, window())) == [None, None, 2.0, 3.0]
    assert column(series(spark, [1, 2, None, 4, 5, 6]), ft.strict_average("v", 2, window())) == [
        None, 1.5, None, None, 4.5, 5.5,
    ]


def test_partial_average_uses_what_exists(spark):
    assert column(series(spark, [1, 2, 3, 4]), ft.partial_average("v", 3, window())) == [1.0, 1.5, 2.0, 3.0]


def test_filled_and_plain_change(spark):
    df = series(spark, [1, None, 2, 0, 0, 3])
    assert column(df, ft.filled_change("v", window())) == [None, 0.0, 1.0, -1.0, None, None]
    assert column(df, ft.change("v", window())) == [None, None, None, -1.0, None, None]


def test_next_period_target_per_series(spark):
    df = series(spark, [1, 2], "a").unionByName(series(spark, [7, 8], "b"))
    got = {(r.s, r.t): r.x for r in df.select("s", "t", F.lead("v").over(window()).alias("x")).collect()}
    assert got == {("a", 0): 2.0, ("a", 1): None, ("b", 0): 8.0, ("b", 1): None}


@pytest.mark.parametrize("n,expected", [(99, 0), (100, 1)])
def test_strict_rows_after_warm_up(spark, n, expected):
    h = history_frame(spark, {"X": list(range(1, n + 1))})
    assert ft.features_strict(h).count() == expected


@pytest.mark.parametrize("n,expected", [(99, 98), (100, 99)])
def test_partial_rows_after_first(spark, n, expected):
    h = history_frame(spark, {"X": list(range(1, n + 1))})
    assert ft.features_partial(h).count() == expected


def test_series_do_not_affect_each_other(spark):
    both = history_frame(spark, {"A": list(range(1, 150)), "B": list(range(500, 300, -1))})
    alone = history_frame(spark, {"A": list(range(1, 150))})
    got = ft.features_partial(both).where(F.col("symbol") == "A").orderBy("bar_time").collect()
    want = ft.features_partial(alone).orderBy("bar_time").collect()
    assert got == want


def test_changing_a_bar_changes_no_earlier_row(spark):
    closes = list(range(100, 260))
    changed = closes[:120] + [999] + closes[121:]
    a = ft.features_strict(history_frame(spark, {"A": closes})).orderBy("bar_time").collect()
    b = ft.features_strict(history_frame(spark, {"A": changed})).orderBy("bar_time").collect()
    cut = 120 - 99  # output rows start at the 100th bar
    assert a[:cut] == b[:cut]
    assert a[cut] != b[cut]


@pytest.mark.parametrize("builder", [ft.features_partial, ft.features_strict])
def test_blocks_do_not_change_results(spark, sf001, builder):
    h = merge_bar_history(read_table(spark, sf001, "price_bars"))
    whole = builder(h)
    blocked = builder(h, bars_per_bucket=8, block_rows=101)
    assert whole.exceptAll(blocked).count() == 0
    assert blocked.exceptAll(whole).count() == 0


def test_plan_has_no_python_and_no_single_partition(spark, sf001):
    h = merge_bar_history(read_table(spark, sf001, "price_bars"))
    plan = ft.features_partial(h)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(bar_time), GreaterThanOrEqual(bar_time" in plan
