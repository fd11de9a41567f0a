"""Model jobs: fit on a training set's 'train' rows, predict its 'test' rows.

All series are pooled into one model unless a job says otherwise. The
training set is materialized once in the shared checkpoint folder, because
fitting reads it several times.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast import BAR_KEY, FEATURES, SERIES_KEYS
from pricecast.models.bayes import BayesianLinearRegressor
from pricecast.models.glm import TweedieRegressor
from pricecast.models.linear import LinearRegressor, linear_solution
from pricecast.models.moments import group_moments, moment_sums
from pricecast.models.neighbors import nearest_neighbours, neighbour_prediction
from pricecast.models.pipeline import model_pipeline
from pricecast.models.trees import TreeEnsembleRegressor
from pricecast.operators.prepare import LABEL, SPLIT
from pricecast.plans.jobs import training_set_of
from pricecast.session import materialize

PREDICTION = "prediction"


def model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set, materialized for repeated reads."""
    return materialize(training_set_of(spark, data_dir))


def train_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col(SPLIT) == "train")


def test_rows(table: DataFrame) -> DataFrame:
    return table.where(F.col(SPLIT) == "test")


def fit_predict(table: DataFrame, regressor, inputs: Sequence[str] = FEATURES, degree: int = 1, extra=()):
    """Fit ``[terms ->] scaler -> regressor`` on train rows; score the test rows.

    Returns the fitted pipeline and the test rows' key, label and prediction.
    """
    pipeline = model_pipeline(regressor, inputs, degree)
    fitted = pipeline.fit(train_rows(table))
    scored = fitted.transform(test_rows(table))
    return fitted, scored.select(*BAR_KEY, LABEL, PREDICTION, *extra)


def linear_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept on the ten standardized inputs."""
    _, scored = fit_predict(model_inputs(spark, data_dir), LinearRegressor(fitIntercept=True))
    return scored


def linear_regression_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with non-negative feature coefficients and a free intercept."""
    _, scored = fit_predict(model_inputs(spark, data_dir), LinearRegressor(fitIntercept=True, positive=True))
    return scored


def elastic_net_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net with alpha 0.1 and l1_ratio 0.5."""
    _, scored = fit_predict(model_inputs(spark, data_dir), LinearRegressor(alpha=0.1, l1Ratio=0.5))
    return scored


def per_series_least_squares(table: DataFrame, inputs: Sequence[str] = FEATURES, keys=SERIES_KEYS) -> DataFrame:
    """One least-squares model per series on its own standardized training rows.

    Every series is centred on its own means first, so that low-priced series
    keep their digits. The sums of products are added per series, and each
    series' small system is solved where its sums are.
    """
    keys, inputs = list(keys), list(inputs)
    train = train_rows(table)
    means = train.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean_{c}") for c in inputs], F.avg(LABEL).alias("_mean_label"))

    def centred(c: str):
        return (F.col(c) - F.col(f"_mean_{c}")).alias(c)

    rows = train.join(means, keys).select(*keys, *map(centred, inputs), (F.col(LABEL) - F.col("_mean_label")).alias(LABEL))

    def solve(key: tuple, sums: pd.DataFrame) -> pd.DataFrame:
        scaled, shifts, sds = group_moments(sums, len(inputs)).standardized()
        b, intercept = linear_solution(scaled, True, False, 0.0, 0.5)
        slopes = np.asarray(b) / sds
        return pd.DataFrame([(*key, float(intercept - slopes @ shifts), slopes.tolist())], columns=[*keys, "_b0", "_b"])

    kinds = ", ".join(f"`{k}` {table.schema[k].dataType.simpleString()}" for k in keys)
    solved = moment_sums(rows, inputs, LABEL, keys).groupBy(*keys).applyInPandas(solve, f"{kinds}, _b0 double, _b array<double>")
    pred = F.col("_mean_label") + F.col("_b0")
    for i, c in enumerate(inputs):
        pred = pred + F.col("_b")[i] * centred(c)
    scored = test_rows(table).join(means.join(solved, keys), keys, "left")
    return scored.select(*BAR_KEY, LABEL, pred.alias(PREDICTION))


def linear_regression_by_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model per series; each test row scored by its own series' model."""
    return per_series_least_squares(model_inputs(spark, data_dir))


def gamma_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamma model, log link, L2 penalty 1; labels <= 0 left out of the fit."""
    _, scored = fit_predict(model_inputs(spark, data_dir), TweedieRegressor(power=2.0, alpha=1.0, link="log"))
    return scored


def tweedie_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson-power Tweedie model, log link, L2 penalty 1; labels < 0 left out."""
    _, scored = fit_predict(model_inputs(spark, data_dir), TweedieRegressor(power=1.0, alpha=1.0, link="log"))
    return scored


def bayesian_ridge_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian ridge on the 65 standardized degree-2 terms, with predictive deviations."""
    _, scored = fit_predict(
        model_inputs(spark, data_dir), BayesianLinearRegressor(perTerm=False), degree=2, extra=["prediction_std"]
    )
    return scored


def ard_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARD regression on the 65 standardized degree-2 terms, with predictive deviations."""
    _, scored = fit_predict(
        model_inputs(spark, data_dir), BayesianLinearRegressor(perTerm=True), degree=2, extra=["prediction_std"]
    )
    return scored


def scaled_split(table: DataFrame, inputs: Sequence[str] = FEATURES):
    """Train and test rows with inputs standardized by training statistics."""
    from pricecast.operators.prepare import StandardScale

    scaler = StandardScale(list(inputs)).fit(train_rows(table))
    return scaler.transform(train_rows(table)), scaler.transform(test_rows(table))


def knn_predict(table: DataFrame, k: int = 5, weights: str = "uniform", approximate: bool = False) -> DataFrame:
    """Nearest-neighbour predictions for the test rows of a training set."""
    train, test = scaled_split(table)
    nb = nearest_neighbours(train, test, FEATURES, BAR_KEY, LABEL, k, approximate=approximate)
    pred = neighbour_prediction(nb, BAR_KEY, k, weights)
    return test.select(*BAR_KEY, LABEL).join(pred, list(BAR_KEY), "left")


def knn_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean label of the five nearest training rows, exact search."""
    return knn_predict(model_inputs(spark, data_dir), 5, "uniform")


def knn_regression_distance_weighted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse-distance-weighted mean label of the five nearest training rows."""
    return knn_predict(model_inputs(spark, data_dir), 5, "distance")


def approx_knn_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-nearest-neighbour prediction probing only the nearest cells."""
    return knn_predict(model_inputs(spark, data_dir), 5, "uniform", approximate=True)


def random_forest_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 bootstrapped trees, depth up to 9, every feature at every split."""
    model = TreeEnsembleRegressor(kind="forest", numTrees=100, maxDepth=9, minSamplesSplit=2)
    return fit_predict(model_inputs(spark, data_dir), model)[1]


def adaboost_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost.R2 with 50 depth-3 trees, learning rate 1, linear loss."""
    model = TreeEnsembleRegressor(kind="adaboost", numTrees=50, maxDepth=3, learningRate=1.0)
    return fit_predict(model_inputs(spark, data_dir), model)[1]


def gradient_boosting_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss gradient boosting: 100 depth-3 trees, learning rate 0.1."""
    model = TreeEnsembleRegressor(kind="boost", numTrees=100, maxDepth=3, learningRate=0.1, minSamplesSplit=2)
    return fit_predict(model_inputs(spark, data_dir), model)[1]


def regularized_boosting_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-order boosting: 100 trees of depth up to 6, rate 0.3, leaves shrunk by H + 1."""
    model = TreeEnsembleRegressor(kind="boost", numTrees=100, maxDepth=6, learningRate=0.3, leafLambda=1.0,
                                  minChildWeight=1.0, minSamplesSplit=2, criterion="second_order")
    return fit_predict(model_inputs(spark, data_dir), model)[1]
