"""Every fitted model, search and record against a direct NumPy computation.

The rows are made up for the test: two series with the ten model inputs, a
label that depends on three of them, one constant input, and later test rows
on another level, which must not move the scaler.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from pricecast import BAR_KEY, FEATURES
from pricecast.operators.prepare import kfold_assign, polynomial_features
from pricecast.plans import experiments
from pricecast.plans.jobs import training_set_of
from pricecast.plans.modeling import knn_predict, train_rows

N_TRAIN, N_TEST = 160, 40


class Rows:
    """The made-up rows as arrays, and standardized by their training rows alone."""

    def __init__(self, frame):
        frame = frame.sort_values("bar_time")
        train = (frame["split"] == "train").to_numpy()
        self.x, self.y = frame[list(FEATURES)].to_numpy(float)[train], frame["label"].to_numpy(float)[train]
        self.x_test, self.y_test = frame[list(FEATURES)].to_numpy(float)[~train], frame["label"].to_numpy(float)[~train]
        self.z, self.z_test = standardized(self.x, self.x_test)


def standardized(train, test):
    deviation = train.std(axis=0)
    deviation[deviation < 1e-12] = 1.0
    return (train - train.mean(axis=0)) / deviation, (test - train.mean(axis=0)) / deviation


def products(x):
    pairs = itertools.combinations_with_replacement(range(x.shape[1]), 2)
    return np.column_stack([x, *[x[:, i] * x[:, j] for i, j in pairs]])


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(N_TRAIN + N_TEST):
        x = rng.uniform(1, 3, len(FEATURES)) + (2 if i >= N_TRAIN else 0)
        x[4] = 1.5
        y = 10 + 3 * x[0] - 2 * x[1] + x[2] ** 2 + 0.3 * rng.standard_normal()
        rows.append(("S" if i % 2 else "T", "1d", dt.datetime(2024, 1, 1) + dt.timedelta(days=i), *map(float, x), float(y),
                     "train" if i < N_TRAIN else "test"))
    inputs = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, f"symbol string, bar_interval string, bar_time timestamp, {inputs}, label double, split string").cache()


@pytest.fixture(scope="module")
def known(table):
    return Rows(table.toPandas())


def predicted(scored, column="prediction"):
    return scored.orderBy("bar_time").toPandas()[column].to_numpy()


def least_squares(z, y, z_test):
    return y.mean() + z_test @ np.linalg.lstsq(z, y - y.mean(), rcond=None)[0]


def test_products_of_inputs(table, known):
    widened, names = polynomial_features(train_rows(table), FEATURES)
    assert len(names) == len(set(names)) == 65
    assert widened.orderBy("bar_time").toPandas()[names].to_numpy() == pytest.approx(products(known.x), rel=1e-12)


@pytest.mark.parametrize("weights", ["uniform", "distance"])
def test_nearest_neighbours(table, known, weights):
    distance = np.sqrt(((known.z_test[:, None] - known.z[None]) ** 2).sum(axis=2))
    near = distance.argsort(axis=1)[:, :5]
    weight = 1 / np.take_along_axis(distance, near, axis=1) if weights == "distance" else np.ones(near.shape)
    assert predicted(knn_predict(table, 5, weights)) == pytest.approx((known.y[near] * weight).sum(axis=1) / weight.sum(axis=1), rel=1e-9)


def test_folds_are_balanced_and_depend_on_keys_alone(table):
    twelve = train_rows(table).orderBy("bar_time").limit(12).select(*BAR_KEY)
    folds = {tuple(r)[:3]: r["fold"] for r in kfold_assign(twelve).collect()}
    assert sorted(np.bincount(list(folds.values()), minlength=5)) == [2, 2, 2, 3, 3]
    turned = kfold_assign(twelve.orderBy("bar_time", ascending=False).repartition(3), hash_bits=2)
    assert {tuple(r)[:3]: r["fold"] for r in turned.collect()} == folds
    assert [folds[k] for k in sorted(folds, key=lambda k: k[2])] != sorted(folds.values())


def test_stored_bars_give_the_predictions_of_both_models(spark, sf0001):
    rows = training_set_of(spark, sf0001).toPandas().sort_values(list(BAR_KEY))
    train = (rows["split"] == "train").to_numpy()
    x, y = rows[list(FEATURES)].to_numpy(float), rows["label"].to_numpy(float)
    z, z_test = standardized(x[train], x[~train])
    found = experiments.actual_vs_predicted_job(spark, sf0001).toPandas().sort_values(["model", *BAR_KEY])
    linear, neighbours = (found[found["model"] == m] for m in ("linear_regression", "knn_regression"))
    assert linear["label"].to_numpy() == pytest.approx(y[~train]) and len(neighbours) == (~train).sum()
    assert linear["prediction"].to_numpy() == pytest.approx(least_squares(z, y[train], z_test), rel=1e-5, abs=1e-5)
    near = ((z_test[:, None] - z[None]) ** 2).sum(axis=2).argsort(axis=1, kind="stable")[:, :5]
    assert neighbours["prediction"].to_numpy() == pytest.approx(y[train][near].mean(axis=1), rel=1e-6)
